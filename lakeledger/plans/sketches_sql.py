"""Reference SQL (DuckDB dialect) for the exact sketch report (heavy hitters)."""

from __future__ import annotations

from lakeledger.plans.silver_sql import SILVER_CTES

HEAVY_HITTER_ACCOUNTS_SQL = f"""WITH {SILVER_CTES},
per AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, account_id, count(*) AS n
        FROM fact WHERE account_id IS NOT NULL GROUP BY ALL),
tot AS (SELECT month, sum(n) AS total FROM per GROUP BY month)
SELECT month, account_id, CAST(n AS DOUBLE) / total AS share_est
FROM per JOIN tot USING (month) WHERE n >= 0.01 * total"""
