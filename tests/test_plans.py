"""Physical plans: built-in functions only, partial aggregation before
shuffles, rank limits before the window's shuffle, pushed filters."""

import pytest

from stockwise.plans import (
    account_jobs, alert_jobs, catalog_jobs, intake_jobs, purchasing_jobs, reorder_jobs, stock_jobs,
)

LAZY_JOBS = [
    stock_jobs.inventory_kpis, stock_jobs.kpi_report, stock_jobs.expiring_products,
    stock_jobs.low_stock_products, stock_jobs.orphan_batches, reorder_jobs.recent_receipts,
    reorder_jobs.monthly_receipts, reorder_jobs.low_stock_with_suggestions, reorder_jobs.reorder_by_name,
    catalog_jobs.resolve_product_names, catalog_jobs.product_name_index, purchasing_jobs.po_listing,
    purchasing_jobs.po_total_audit, purchasing_jobs.validate_order_requests, intake_jobs.validate_batch_feed,
    intake_jobs.conform_batch_feed, alert_jobs.low_stock_alerts, alert_jobs.expiry_alerts,
    account_jobs.account_registry_normalize, account_jobs.account_roles,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_kpis_scan_each_table_once_and_aggregate_before_shuffle(spark, sf0001):
    df = stock_jobs.inventory_kpis(spark, sf0001)
    plan = plan_of(df)
    assert plan.count("FileScan parquet") == 2 or plan.count("Scan parquet") == 2
    assert "partial_sum" in plan


def test_recent_receipts_limits_rows_before_the_shuffle(spark, sf0001):
    plan = plan_of(reorder_jobs.recent_receipts(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_status_filter_reaches_the_scan(spark, sf0001):
    df = stock_jobs.active_batches(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in text
