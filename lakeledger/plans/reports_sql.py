"""Reference SQL (DuckDB dialect) for the reports of ``lakeledger.plans.reports``."""

from __future__ import annotations

from lakeledger.plans.gold_sql import GOLD_COLUMNS_SQL, GOLD_CTES
from lakeledger.plans.silver_sql import READS_TRUE_SQL, SILVER_CTES

_G = f"WITH {GOLD_CTES}\n"
_S = f"WITH {SILVER_CTES}\n"
_MONTH = "CAST(date_trunc('month', transaction_date) AS DATE)"

DAILY_BRANCH_TOTALS_SQL = _G + """SELECT transaction_date, branch_name, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM gold GROUP BY transaction_date, branch_name"""

MONTHLY_REGION_CATEGORY_TOTALS_SQL = _G + f"""SELECT {_MONTH} AS month, region, product_category, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT customer_id) AS customers
FROM gold GROUP BY ALL"""

CHANNEL_MIX_BY_MONTH_SQL = _G + f"""SELECT month, channel, txn_count, total_amount,
       CAST(txn_count AS DOUBLE) / sum(txn_count) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, channel, count(*) AS txn_count,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM gold GROUP BY ALL)"""

TRANSACTION_TYPE_SUMMARY_SQL = _G + f"""SELECT {_MONTH} AS month, upper(trim(transaction_type)) AS transaction_type,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM gold GROUP BY ALL"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = _G + f"""SELECT customer_id, {_MONTH} AS month, count(*) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) = 'DEBIT'), 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) = 'CREDIT'), 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE upper(trim(transaction_type)) IS DISTINCT FROM 'DEBIT'
                                          AND upper(trim(transaction_type)) IS DISTINCT FROM 'CREDIT'), 0)
            AS DECIMAL(28,2)) AS other_amount
FROM gold WHERE customer_id IS NOT NULL GROUP BY ALL"""

HIGH_RISK_EXPOSURE_BY_COUNTRY_SQL = _G + f"""SELECT country, {_MONTH} AS month, count(DISTINCT customer_id) AS customers,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM gold WHERE upper(trim(risk_rating)) = 'HIGH' GROUP BY ALL"""

LARGE_TRANSACTION_REPORT_SQL = _G + f"SELECT {GOLD_COLUMNS_SQL} FROM gold WHERE abs(amount) >= 10000.00"

BRANCH_RANK_WITHIN_REGION_SQL = _G + f"""SELECT month, region, branch_name, abs_amount,
       CAST(rank() OVER (PARTITION BY month, region ORDER BY abs_amount DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {_MONTH} AS month, region, branch_name, CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS abs_amount
      FROM gold WHERE branch_name IS NOT NULL GROUP BY ALL)"""

REGION_DAY_OVER_DAY_SQL = _G + """SELECT region, transaction_date, total_amount,
       lag(total_amount) OVER w AS prev_amount,
       CAST(total_amount - lag(total_amount) OVER w AS DECIMAL(28,2)) AS change
FROM (SELECT region, transaction_date, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
      FROM gold GROUP BY ALL)
WINDOW w AS (PARTITION BY region ORDER BY transaction_date)"""

ROLLING_7DAY_CHANNEL_VOLUME_SQL = _G + """, days AS (
  SELECT CAST(d AS DATE) AS window_end FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
channels AS (SELECT DISTINCT channel FROM gold)
SELECT c.channel, d.window_end,
       (SELECT count(*) FROM gold g WHERE g.channel IS NOT DISTINCT FROM c.channel
          AND g.transaction_date BETWEEN d.window_end - 6 AND d.window_end) AS txn_count,
       CAST(coalesce((SELECT sum(amount) FROM gold g WHERE g.channel IS NOT DISTINCT FROM c.channel
          AND g.transaction_date BETWEEN d.window_end - 6 AND d.window_end), 0) AS DECIMAL(28,2)) AS total_amount
FROM channels c CROSS JOIN days d"""

CUSTOMER_FIRST_LAST_ACTIVITY_SQL = _G + """SELECT customer_id, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date, count(DISTINCT transaction_date) AS active_days,
       count(DISTINCT transaction_id) AS txn_ids
FROM gold WHERE customer_id IS NOT NULL GROUP BY customer_id"""

PRODUCT_CATEGORY_SHARE_SQL = _G + f"""SELECT month, region, product_category, abs_amount,
       CASE WHEN sum(abs_amount) OVER (PARTITION BY month, region) <> 0
            THEN CAST(abs_amount AS DOUBLE) / CAST(sum(abs_amount) OVER (PARTITION BY month, region) AS DOUBLE)
       END AS share
FROM (SELECT {_MONTH} AS month, region, product_category, CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS abs_amount
      FROM gold GROUP BY ALL)"""

CUSTOMER_TRANSACTION_LOOKUP_SQL = _G + f"""SELECT {GOLD_COLUMNS_SQL} FROM gold
WHERE customer_id = (SELECT customer_id FROM gold WHERE customer_id IS NOT NULL
                     GROUP BY customer_id ORDER BY count(*) DESC, customer_id DESC LIMIT 1)"""

TOP_ACCOUNTS_BY_MONTH_SQL = _S + f"""SELECT month, CAST(rk AS INTEGER) AS rank, account_id, txn_count, abs_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY abs_amount DESC NULLS LAST, account_id) AS rk
  FROM (SELECT {_MONTH} AS month, account_id, count(*) AS txn_count,
               CAST(sum(abs(amount)) AS DECIMAL(28,2)) AS abs_amount
        FROM fact WHERE account_id IS NOT NULL GROUP BY ALL))
WHERE rk <= 10"""

DORMANT_ACCOUNTS_SQL = _S + """SELECT account_id, customer_id, account_type, open_date FROM dim_accounts a
WHERE status = 'OPEN' AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.account_id = a.account_id)"""

ACCOUNT_STATUS_SUMMARY_SQL = _S + """SELECT account_type, currency, status, count(*) AS accounts
FROM dim_accounts GROUP BY ALL"""

NEW_ACCOUNTS_BY_MONTH_SQL = _S + """SELECT CAST(date_trunc('month', open_date) AS DATE) AS month, account_type, currency,
       count(*) AS accounts
FROM dim_accounts WHERE open_date IS NOT NULL GROUP BY ALL"""

CUSTOMER_RISK_DISTRIBUTION_SQL = _S + """SELECT country, risk_rating, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM dim_customer WHERE is_current = 'TRUE' GROUP BY ALL"""

RETIRED_CUSTOMERS_SQL = _S + f"""SELECT customer_id, count(*) AS rows, max(effective_end_date) AS last_end
FROM dim_customer GROUP BY customer_id
HAVING NOT bool_or({READS_TRUE_SQL.format(c='is_current')})"""

RUNNING_ACCOUNT_TOTALS_SQL = _S + """SELECT account_id, transaction_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY account_id ORDER BY transaction_date) AS DECIMAL(28,2)) AS running_amount
FROM (SELECT account_id, transaction_date, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS day_amount
      FROM fact WHERE account_id IS NOT NULL GROUP BY ALL)"""

HOT_ACCOUNT_DAILY_PROFILE_SQL = _S + """, busy AS (
  SELECT account_id FROM fact WHERE account_id IS NOT NULL GROUP BY account_id
  HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact WHERE account_id IS NOT NULL))
SELECT account_id, transaction_date, upper(trim(transaction_type)) AS transaction_type, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact WHERE account_id IN (SELECT account_id FROM busy) GROUP BY ALL"""

STREAMING_DAILY_TOTALS_SQL = _S + """SELECT transaction_date, count(*) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM fact GROUP BY transaction_date"""
