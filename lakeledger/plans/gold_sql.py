"""Reference SQL (DuckDB dialect) for the wide table and its lookups."""

from __future__ import annotations

from lakeledger.plans.silver_sql import CUSTOMER_COLUMNS, SILVER_CTES

GOLD_COLUMNS_SQL = (
    "customer_id, first_name, last_name, risk_rating, country, account_type, transaction_id, transaction_date, "
    "amount, transaction_type, channel, branch_name, region, product_name, product_category"
)

# A customer without an account can never match a fact row, so the pairs
# used by the wide table are an inner join of accounts to current customers.
GOLD_CTES = f"""{SILVER_CTES},
cur_customer AS (SELECT * FROM dim_customer WHERE is_current = 'TRUE'),
pairs AS (
  SELECT a.account_id, a.customer_id, a.account_type, c.first_name, c.last_name, c.risk_rating, c.country
  FROM dim_accounts a JOIN cur_customer c ON a.customer_id = c.customer_id),
gold AS (
  SELECT p.customer_id, p.first_name, p.last_name, p.risk_rating, p.country, p.account_type,
         f.transaction_id, f.transaction_date, f.amount, f.transaction_type, f.channel,
         b.branch_name, b.region, pr.product_name, pr.product_category,
         f.account_id AS fact_account_id, f.branch_id AS fact_branch_id, f.product_id AS fact_product_id
  FROM fact f
  LEFT JOIN pairs p ON f.account_id = p.account_id
  LEFT JOIN dim_branch b ON f.branch_id = b.branch_id
  LEFT JOIN dim_product pr ON f.product_id = pr.product_id)"""

GOLD_TRANSACTIONS_SQL = f"WITH {GOLD_CTES}\nSELECT {GOLD_COLUMNS_SQL} FROM gold"

CURRENT_CUSTOMERS_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM dim_customer WHERE is_current = 'TRUE'"

CUSTOMER_ACCOUNTS_FLAT_SQL = f"""WITH {SILVER_CTES}
SELECT a.account_id, a.customer_id, c.first_name, c.last_name, c.risk_rating, c.country,
       a.account_type, a.open_date, a.status
FROM (SELECT * FROM dim_customer WHERE is_current = 'TRUE') c
LEFT JOIN dim_accounts a ON c.customer_id = a.customer_id"""

CUSTOMERS_BY_ID_SQL = f"WITH {SILVER_CTES}\nSELECT {CUSTOMER_COLUMNS} FROM dim_customer ORDER BY customer_id"
