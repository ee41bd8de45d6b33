"""Every registered batch query equals its reference SQL on the test folders."""

from __future__ import annotations

import pytest

from lakeledger.plans import (
    access,
    access_sql,
    gold,
    gold_sql,
    layout,
    quality,
    quality_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
    sketches,
    sketches_sql,
)
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import folder

CASES = [
    (gold.gold_transactions, gold_sql.GOLD_TRANSACTIONS_SQL),
    (gold.current_customers, gold_sql.CURRENT_CUSTOMERS_SQL),
    (gold.customer_accounts_flat, gold_sql.CUSTOMER_ACCOUNTS_FLAT_SQL),
    (silver.silver_transactions, silver_sql.SILVER_TRANSACTIONS_SQL),
    (silver.silver_accounts, silver_sql.SILVER_ACCOUNTS_SQL),
    (silver.silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    (silver.silver_branches, silver_sql.SILVER_BRANCHES_SQL),
    (silver.silver_products, silver_sql.SILVER_PRODUCTS_SQL),
    (reports.daily_branch_totals, reports_sql.DAILY_BRANCH_TOTALS_SQL),
    (reports.monthly_region_category_totals, reports_sql.MONTHLY_REGION_CATEGORY_TOTALS_SQL),
    (reports.channel_mix_by_month, reports_sql.CHANNEL_MIX_BY_MONTH_SQL),
    (reports.transaction_type_summary, reports_sql.TRANSACTION_TYPE_SUMMARY_SQL),
    (reports.customer_monthly_activity, reports_sql.CUSTOMER_MONTHLY_ACTIVITY_SQL),
    (reports.high_risk_exposure_by_country, reports_sql.HIGH_RISK_EXPOSURE_BY_COUNTRY_SQL),
    (reports.large_transaction_report, reports_sql.LARGE_TRANSACTION_REPORT_SQL),
    (reports.branch_rank_within_region, reports_sql.BRANCH_RANK_WITHIN_REGION_SQL),
    (reports.region_day_over_day, reports_sql.REGION_DAY_OVER_DAY_SQL),
    (reports.rolling_7day_channel_volume, reports_sql.ROLLING_7DAY_CHANNEL_VOLUME_SQL),
    (reports.customer_first_last_activity, reports_sql.CUSTOMER_FIRST_LAST_ACTIVITY_SQL),
    (reports.product_category_share, reports_sql.PRODUCT_CATEGORY_SHARE_SQL),
    (layout.customer_transaction_lookup, reports_sql.CUSTOMER_TRANSACTION_LOOKUP_SQL),
    (layout.gold_zorder_layout, gold_sql.GOLD_TRANSACTIONS_SQL),
    (layout.fact_date_range_scan, silver_sql.FACT_DATE_RANGE_SCAN_SQL),
    (reports.top_accounts_by_month, reports_sql.TOP_ACCOUNTS_BY_MONTH_SQL),
    (reports.dormant_accounts, reports_sql.DORMANT_ACCOUNTS_SQL),
    (reports.account_status_summary, reports_sql.ACCOUNT_STATUS_SUMMARY_SQL),
    (reports.new_accounts_by_month, reports_sql.NEW_ACCOUNTS_BY_MONTH_SQL),
    (reports.customer_risk_distribution, reports_sql.CUSTOMER_RISK_DISTRIBUTION_SQL),
    (reports.retired_customers, reports_sql.RETIRED_CUSTOMERS_SQL),
    (reports.running_account_totals, reports_sql.RUNNING_ACCOUNT_TOTALS_SQL),
    (reports.hot_account_daily_profile, reports_sql.HOT_ACCOUNT_DAILY_PROFILE_SQL),
    (reports.streaming_daily_totals_final, reports_sql.STREAMING_DAILY_TOTALS_SQL),
    (quality.late_transaction_drops, quality_sql.LATE_TRANSACTION_DROPS_SQL),
    (quality.delivery_load_metrics, quality_sql.DELIVERY_LOAD_METRICS_SQL),
    (quality.duplicate_transaction_report, quality_sql.DUPLICATE_TRANSACTION_REPORT_SQL),
    (quality.feed_quality_report, quality_sql.FEED_QUALITY_REPORT_SQL),
    (quality.upsert_source_conflicts, quality_sql.UPSERT_SOURCE_CONFLICTS_SQL),
    (quality.dimension_key_duplicates, quality_sql.DIMENSION_KEY_DUPLICATES_SQL),
    (quality.customer_flag_conflicts, quality_sql.CUSTOMER_FLAG_CONFLICTS_SQL),
    (quality.orphan_account_customers, quality_sql.ORPHAN_ACCOUNT_CUSTOMERS_SQL),
    (quality.orphan_transaction_refs, quality_sql.ORPHAN_TRANSACTION_REFS_SQL),
    (quality.layer_reconciliation, quality_sql.LAYER_RECONCILIATION_SQL),
    (quality.gold_fanout_check, quality_sql.GOLD_FANOUT_CHECK_SQL),
    (quality.dimension_change_log, quality_sql.DIMENSION_CHANGE_LOG_SQL),
    (quality.silver_row_counts, quality_sql.SILVER_ROW_COUNTS_SQL),
    (access.access_audit, access_sql.ACCESS_AUDIT_SQL),
    (access.stale_grants, access_sql.STALE_GRANTS_SQL),
    (sketches.heavy_hitter_accounts, sketches_sql.HEAVY_HITTER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, where):
    path = folder(where)
    assert_same_rows(query(spark, path).collect(), duckdb_rows(sql, path))


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_customers_by_id_is_ordered(spark, where):
    path = folder(where)
    got = gold.customers_by_id(spark, path).collect()
    ids = [r["customer_id"] for r in got]
    assert ids == sorted(ids)
    assert_same_rows(got, duckdb_rows(gold_sql.CUSTOMERS_BY_ID_SQL, path))
