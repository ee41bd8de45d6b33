"""Reference SQL (DuckDB dialect) for the silver tables, over the landed feed
tables registered as views under their own names.

The CTE constants are shared by the reference SQL of every report built on
silver or gold. They state the load rules directly (a correlated subquery
for each delivery's watermark, ``row_number`` for winners) rather than
mirroring the Spark plans.
"""

from __future__ import annotations


def _id(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END AS {col}"


def _date(col: str, regex: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}", fmt: str = "%Y-%m-%d") -> str:
    return f"CASE WHEN regexp_full_match({col}, '{regex}') THEN CAST(TRY_STRPTIME({col}, '{fmt}') AS DATE) END AS {col}"


DELIVERY_SQL = "CAST(timezone('UTC', landed_at) AS DATE) AS delivery_date"
MONEY_SQL = (
    "CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN TRY_CAST(trim(amount) AS DECIMAL(18,2)) END AS amount"
)
READS_TRUE_SQL = "coalesce(lower(trim({c})) IN ('true', 't', 'yes', 'y', '1'), false)"

TXN_TYPED_CTE = f"""txn_typed AS (
  SELECT {_id('transaction_id')}, {_id('account_id')}, {_id('product_id')}, {_id('branch_id')},
         {_date('transaction_date')}, {MONEY_SQL}, transaction_type, channel,
         source_file, landed_at, {DELIVERY_SQL},
         transaction_id AS raw_id, transaction_date AS raw_date, amount AS raw_amount
  FROM txn_feed)"""

FACT_CTE = f"""{TXN_TYPED_CTE},
txn_valid AS (SELECT * FROM txn_typed WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL),
txn_wm AS (
  SELECT d.delivery_date,
         CAST((SELECT max(v.transaction_date) FROM txn_valid v WHERE v.delivery_date < d.delivery_date)
              - INTERVAL 2 DAY AS DATE) AS watermark
  FROM (SELECT DISTINCT delivery_date FROM txn_typed) d),
txn_eligible AS (
  SELECT v.*, w.watermark FROM txn_valid v JOIN txn_wm w USING (delivery_date)
  WHERE w.watermark IS NULL OR v.transaction_date > w.watermark),
txn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_date,
           account_id DESC NULLS LAST, product_id DESC NULLS LAST, branch_id DESC NULLS LAST, transaction_date DESC,
           amount DESC NULLS LAST, transaction_type DESC NULLS LAST, channel DESC NULLS LAST) AS rn
  FROM txn_eligible),
fact AS (
  SELECT transaction_id, account_id, product_id, branch_id, transaction_date, amount, transaction_type, channel,
         delivery_date
  FROM txn_ranked WHERE rn = 1)"""

ACCOUNTS_CTE = f"""acc_typed AS (
  SELECT {_id('account_id')}, {_id('customer_id')}, account_type, currency, {_date('open_date')}, status,
         {DELIVERY_SQL}
  FROM account_feed),
dim_accounts AS (
  SELECT account_id, customer_id, account_type, currency, open_date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY delivery_date DESC,
             customer_id DESC NULLS LAST, account_type DESC NULLS LAST, currency DESC NULLS LAST,
             open_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM acc_typed WHERE account_id IS NOT NULL) WHERE rn = 1)"""

CUSTOMER_COLUMNS = (
    "customer_id, first_name, last_name, email, phone, country, risk_rating, "
    "effective_start_date, effective_end_date, is_current"
)

CUSTOMERS_CTE = f"""cust_typed AS (
  SELECT {_id('customer_id')}, first_name, last_name, email, phone, country, risk_rating,
         {_date('effective_start_date', '[0-9]{2}-[0-9]{2}-[0-9]{4}', '%d-%m-%Y')},
         CASE WHEN regexp_full_match(effective_end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_STRPTIME(effective_end_date, '%Y-%m-%d %H:%M:%S') END AS effective_end_date,
         is_current, {DELIVERY_SQL}
  FROM customer_feed),
cust_rows AS (
  SELECT DISTINCT {CUSTOMER_COLUMNS}, delivery_date, {READS_TRUE_SQL.format(c='is_current')} AS cur
  FROM cust_typed WHERE customer_id IS NOT NULL),
cust_winner AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, delivery_date ORDER BY cur DESC,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
             country DESC NULLS LAST, risk_rating DESC NULLS LAST, effective_start_date DESC NULLS LAST,
             effective_end_date DESC NULLS LAST, is_current DESC NULLS LAST) AS rn
    FROM cust_rows) WHERE rn = 1),
cust_step AS (
  SELECT customer_id, delivery_date, count(*) AS n_rows, sum(CAST(cur AS INTEGER)) AS n_cur
  FROM cust_rows GROUP BY customer_id, delivery_date),
cust_seq AS (
  SELECT *,
         coalesce(lag(n_cur > 0) OVER (PARTITION BY customer_id ORDER BY delivery_date), false) AS had_current,
         lead(delivery_date) OVER (PARTITION BY customer_id ORDER BY delivery_date) IS NULL AS is_last
  FROM cust_step),
cust_run AS (
  SELECT *, last_value(CASE WHEN NOT had_current THEN n_cur END IGNORE NULLS) OVER (
              PARTITION BY customer_id ORDER BY delivery_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_run
  FROM cust_seq),
dim_customer AS (
  SELECT r.customer_id, r.first_name, r.last_name, r.email, r.phone, r.country, r.risk_rating,
         r.effective_start_date, r.effective_end_date, r.is_current
  FROM cust_rows r JOIN cust_run s USING (customer_id, delivery_date)
  WHERE NOT s.had_current AND (NOT r.cur OR (s.is_last AND s.n_cur > 0))
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, country, risk_rating,
         effective_start_date, effective_end_date, is_current
  FROM (SELECT w.*, unnest(range(CAST(s.n_run AS BIGINT))) AS copy_no
        FROM cust_run s JOIN cust_winner w USING (customer_id, delivery_date)
        WHERE s.had_current AND (NOT w.cur OR s.is_last)))"""

BRANCH_CTE = f"""dim_branch AS (
  SELECT * FROM (SELECT {_id('branch_id')}, branch_name, region FROM branch_feed) WHERE branch_id IS NOT NULL)"""

PRODUCT_CTE = f"""dim_product AS (
  SELECT * FROM (SELECT {_id('product_id')}, product_name, product_category FROM product_feed)
  WHERE product_id IS NOT NULL)"""

SILVER_CTES = ",\n".join([FACT_CTE, ACCOUNTS_CTE, CUSTOMERS_CTE, BRANCH_CTE, PRODUCT_CTE])

FACT_COLUMNS = "transaction_id, account_id, product_id, branch_id, transaction_date, amount, transaction_type, channel"

SILVER_TRANSACTIONS_SQL = f"WITH {FACT_CTE}\nSELECT {FACT_COLUMNS} FROM fact"
SILVER_ACCOUNTS_SQL = f"WITH {ACCOUNTS_CTE}\nSELECT * FROM dim_accounts"
SILVER_CUSTOMERS_SQL = f"WITH {CUSTOMERS_CTE}\nSELECT * FROM dim_customer"
SILVER_BRANCHES_SQL = f"WITH {BRANCH_CTE}\nSELECT * FROM dim_branch"
SILVER_PRODUCTS_SQL = f"WITH {PRODUCT_CTE}\nSELECT * FROM dim_product"

FACT_DATE_RANGE_SCAN_SQL = (
    f"WITH {FACT_CTE}\nSELECT {FACT_COLUMNS} FROM fact\n"
    "WHERE transaction_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"
)
