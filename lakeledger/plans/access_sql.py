"""Reference SQL (DuckDB dialect) for the user-independent access reports."""

from __future__ import annotations

from lakeledger.plans.gold_sql import GOLD_CTES

ACCESS_AUDIT_SQL = f"""WITH {GOLD_CTES},
users AS (SELECT user_name FROM access_grants UNION SELECT user_name FROM access_levels),
granted AS (SELECT DISTINCT user_name, branch_name FROM access_grants WHERE branch_name IS NOT NULL)
SELECT u.user_name,
       EXISTS (SELECT 1 FROM access_levels l WHERE l.user_name = u.user_name AND l.access_level = 'admin') AS is_admin,
       (SELECT count(*) FROM granted g WHERE g.user_name = u.user_name) AS grants,
       EXISTS (SELECT 1 FROM granted g WHERE g.user_name = u.user_name AND g.branch_name = '*') AS all_branches,
       (SELECT count(*) FROM gold r WHERE EXISTS (
           SELECT 1 FROM granted g WHERE g.user_name = u.user_name
             AND (g.branch_name = '*' OR g.branch_name = r.branch_name))) AS visible_rows
FROM users u"""

STALE_GRANTS_SQL = f"""WITH {GOLD_CTES},
names AS (SELECT DISTINCT branch_name FROM gold WHERE branch_name IS NOT NULL)
SELECT DISTINCT g.user_name, g.branch_name,
       EXISTS (SELECT 1 FROM names n WHERE upper(trim(n.branch_name)) = upper(trim(g.branch_name))) AS near_match
FROM access_grants g
WHERE g.branch_name IS NULL
   OR (g.branch_name <> '*' AND NOT EXISTS (SELECT 1 FROM names n WHERE n.branch_name = g.branch_name))"""
