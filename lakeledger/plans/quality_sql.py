"""Reference SQL (DuckDB dialect) for the audit reports of ``lakeledger.plans.quality``."""

from __future__ import annotations

from lakeledger.plans.gold_sql import GOLD_CTES
from lakeledger.plans.silver_sql import FACT_CTE, READS_TRUE_SQL, SILVER_CTES, _date, _id

_S = f"WITH {SILVER_CTES}\n"

LATE_TRANSACTION_DROPS_SQL = f"""WITH {FACT_CTE}
SELECT v.transaction_id, v.transaction_date, v.delivery_date AS landed_date, w.watermark, v.source_file
FROM txn_valid v JOIN txn_wm w USING (delivery_date)
WHERE v.transaction_date <= w.watermark"""

DELIVERY_LOAD_METRICS_SQL = f"""WITH {FACT_CTE}
SELECT w.delivery_date,
       (SELECT count(*) FROM txn_typed t WHERE t.delivery_date = w.delivery_date) AS input_rows,
       (SELECT count(*) FROM fact f WHERE f.delivery_date = w.delivery_date) AS admitted,
       (SELECT count(*) FROM txn_typed t WHERE t.delivery_date = w.delivery_date
          AND (t.transaction_id IS NULL OR t.transaction_date IS NULL)) AS invalid,
       (SELECT count(*) FROM txn_valid v WHERE v.delivery_date = w.delivery_date
          AND v.transaction_date <= w.watermark) AS late,
       (SELECT count(*) FROM txn_eligible e WHERE e.delivery_date = w.delivery_date)
         - (SELECT count(*) FROM fact f WHERE f.delivery_date = w.delivery_date) AS duplicate,
       w.watermark
FROM txn_wm w"""

DUPLICATE_TRANSACTION_REPORT_SQL = f"""WITH ids AS (
  SELECT {_id('transaction_id')}, account_id, product_id, branch_id, transaction_date, amount,
         transaction_type, channel, landed_at
  FROM txn_feed)
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT (account_id, product_id, branch_id, transaction_date, amount, transaction_type, channel))
         AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM ids WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""


def _quality(feed: str, table: str, key: str, date_col: str | None, regex: str = "", fmt: str = "") -> str:
    bad_date = (
        f"count(*) FILTER (WHERE {date_col} IS NOT NULL AND NOT (regexp_full_match({date_col}, '{regex}') "
        f"AND TRY_STRPTIME({date_col}, '{fmt}') IS NOT NULL))"
        if date_col
        else "0"
    )
    return f"""SELECT '{feed}' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim({key}), '[+-]?[0-9]+')
                                         AND TRY_CAST(trim({key}) AS INTEGER) IS NOT NULL, false)) AS bad_key,
       CAST({bad_date} AS BIGINT) AS bad_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeats
FROM {table}"""


_ISO = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality("transactions", "txn_feed", "transaction_id", "transaction_date", _ISO, "%Y-%m-%d"),
        _quality("accounts", "account_feed", "account_id", "open_date", _ISO, "%Y-%m-%d"),
        _quality("customer", "customer_feed", "customer_id", "effective_start_date", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
        _quality("branch", "branch_feed", "branch_id", None),
        _quality("product", "product_feed", "product_id", None),
    ]
)

UPSERT_SOURCE_CONFLICTS_SQL = _S + """SELECT 'accounts' AS feed, delivery_date, account_id AS id,
       count(DISTINCT (account_id, customer_id, account_type, currency, open_date, status)) AS versions,
       count(*) AS copies
FROM acc_typed WHERE account_id IS NOT NULL GROUP BY delivery_date, account_id
HAVING count(DISTINCT (account_id, customer_id, account_type, currency, open_date, status)) >= 2
UNION ALL
SELECT 'customers', delivery_date, customer_id,
       count(DISTINCT (customer_id, first_name, last_name, email, phone, country, risk_rating,
                       effective_start_date, effective_end_date, is_current)),
       count(*)
FROM cust_typed WHERE customer_id IS NOT NULL GROUP BY delivery_date, customer_id
HAVING count(DISTINCT (customer_id, first_name, last_name, email, phone, country, risk_rating,
                       effective_start_date, effective_end_date, is_current)) >= 2"""

DIMENSION_KEY_DUPLICATES_SQL = _S + """SELECT 'branches' AS table_name, branch_id AS id, count(*) AS rows,
       count(DISTINCT (branch_id, branch_name, region)) AS versions
FROM dim_branch GROUP BY branch_id HAVING count(*) >= 2
UNION ALL
SELECT 'products', product_id, count(*), count(DISTINCT (product_id, product_name, product_category))
FROM dim_product GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'current_customers', customer_id, count(*),
       count(DISTINCT (customer_id, first_name, last_name, email, phone, country, risk_rating,
                       effective_start_date, effective_end_date, is_current))
FROM dim_customer WHERE is_current = 'TRUE' GROUP BY customer_id HAVING count(*) >= 2"""

CUSTOMER_FLAG_CONFLICTS_SQL = _S + f"""SELECT customer_id, is_current, {READS_TRUE_SQL.format(c='is_current')} AS upsert_current,
       false AS gold_current
FROM dim_customer WHERE is_current IS NULL OR is_current NOT IN ('TRUE', 'FALSE')"""

ORPHAN_ACCOUNT_CUSTOMERS_SQL = _S + """SELECT account_id, customer_id, reason FROM (
  SELECT a.account_id, a.customer_id,
         CASE WHEN a.customer_id IS NULL THEN 'null_customer'
              WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = a.customer_id) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = a.customer_id
                                 AND c.is_current = 'TRUE') THEN 'not_current'
         END AS reason
  FROM dim_accounts a)
WHERE reason IS NOT NULL"""


def _orphans(ref: str, key: str, dim: str) -> str:
    return f"""SELECT transaction_date, '{ref}' AS ref,
       count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dim})) AS orphan_rows,
       CAST(sum(amount) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dim}))
            AS DECIMAL(28,2)) AS orphan_amount,
       count(*) FILTER (WHERE {key} IS NULL) AS null_refs
FROM fact GROUP BY transaction_date
HAVING count(*) FILTER (WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {dim})) > 0"""


ORPHAN_TRANSACTION_REFS_SQL = _S + "\nUNION ALL\n".join(
    [
        _orphans("account", "account_id", "dim_accounts"),
        _orphans("branch", "branch_id", "dim_branch"),
        _orphans("product", "product_id", "dim_product"),
    ]
)

LAYER_RECONCILIATION_SQL = f"""WITH {GOLD_CTES},
feed_days AS (SELECT {_date('transaction_date')} FROM txn_feed),
f1 AS (SELECT transaction_date, count(*) AS feed_rows FROM feed_days WHERE transaction_date IS NOT NULL GROUP BY ALL),
f2 AS (SELECT transaction_date, count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS fact_amount
       FROM fact GROUP BY ALL),
f3 AS (SELECT transaction_date, count(*) AS gold_rows, count(DISTINCT transaction_id) AS gold_ids,
              CAST(sum(amount) AS DECIMAL(28,2)) AS gold_amount FROM gold GROUP BY ALL),
days AS (SELECT transaction_date FROM f1 UNION SELECT transaction_date FROM f2 UNION SELECT transaction_date FROM f3)
SELECT d.transaction_date, coalesce(feed_rows, 0) AS feed_rows, coalesce(fact_rows, 0) AS fact_rows, fact_amount,
       coalesce(gold_rows, 0) AS gold_rows, coalesce(gold_ids, 0) AS gold_ids, gold_amount
FROM days d LEFT JOIN f1 USING (transaction_date) LEFT JOIN f2 USING (transaction_date)
LEFT JOIN f3 USING (transaction_date)"""

GOLD_FANOUT_CHECK_SQL = f"""WITH {GOLD_CTES},
multi AS (SELECT transaction_id, count(*) AS gold_rows FROM gold GROUP BY transaction_id HAVING count(*) > 1),
flat AS (SELECT a.account_id FROM (SELECT * FROM dim_customer WHERE is_current = 'TRUE') c
         LEFT JOIN dim_accounts a ON c.customer_id = a.customer_id)
SELECT m.transaction_id, m.gold_rows,
       (SELECT count(*) FROM flat x WHERE x.account_id = f.account_id) AS account_matches,
       (SELECT count(*) FROM dim_branch b WHERE b.branch_id = f.branch_id) AS branch_matches,
       (SELECT count(*) FROM dim_product p WHERE p.product_id = f.product_id) AS product_matches
FROM multi m JOIN fact f USING (transaction_id)"""

DIMENSION_CHANGE_LOG_SQL = _S + """, acc_keys AS (
  SELECT DISTINCT account_id, delivery_date FROM acc_typed WHERE account_id IS NOT NULL)
SELECT 'accounts' AS feed, delivery_date, account_id AS id,
       CASE WHEN prior THEN 'update' ELSE 'insert' END AS action,
       CAST(CASE WHEN prior THEN 1 ELSE 0 END AS BIGINT) AS rows_replaced,
       CAST(CASE WHEN prior THEN 0 ELSE 1 END AS BIGINT) AS rows_inserted
FROM (SELECT *, EXISTS (SELECT 1 FROM acc_keys p WHERE p.account_id = k.account_id
                          AND p.delivery_date < k.delivery_date) AS prior
      FROM acc_keys k)
UNION ALL
SELECT 'customers', delivery_date, customer_id,
       CASE WHEN had_current THEN 'update' ELSE 'insert' END,
       CAST(CASE WHEN had_current THEN n_run ELSE 0 END AS BIGINT),
       CAST(CASE WHEN had_current THEN 0 ELSE n_rows END AS BIGINT)
FROM cust_run"""

SILVER_ROW_COUNTS_SQL = _S + """SELECT 'transactions' AS table_name, count(*) AS row_count FROM fact
UNION ALL SELECT 'customers', count(*) FROM dim_customer
UNION ALL SELECT 'accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'branches', count(*) FROM dim_branch
UNION ALL SELECT 'products', count(*) FROM dim_product"""
