"""Plan shape: no Python UDFs, lookups broadcast, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from loanpulse import jobs

BATCH_JOBS = [
    "stg_customers", "stg_loan_applications", "stg_transactions", "customer_risk_profile",
    "loan_application_summary", "customer_transactions_summary", "customer_risk_assessment",
    "customer_360", "loan_portfolio", "latest_application_per_customer", "dq_staging_suite",
    "dq_intermediate_suite", "dq_mart_suite", "daily_transaction_volume", "monthly_application_funnel",
    "review_turnaround_by_product", "rolling_30d_customer_flows", "credit_score_change_between_applications",
    "monthly_transaction_type_pivot", "exposure_by_country", "balance_before_application", "portfolio_rollup",
    "risk_debt_segment_matrix", "approx_distinct_customers_daily", "approx_amount_quantiles_by_type",
    "approx_review_hours_percentiles", "approx_top_customers_by_volume", "transaction_amount_outliers",
    "application_score_band", "income_discrepancy_report", "applications_last_30d", "monthly_balance_snapshot",
    "merchant_refund_ratio", "vintage_default_rates", "orphan_reference_report", "duplicate_record_report",
    "shared_email_report", "label_variant_report", "late_arrival_report", "score_band_distribution",
    "top_merchants_by_payment_volume", "age_band_profile", "band_default_backtest",
    "point_in_time_risk_assessment", "mart_snapshot_changes", "band_migration_matrix", "ingest_file_report",
    "ingest_loan_applications", "ingest_transactions", "mock_loan_applications", "mock_transactions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan, name


def test_lookups_are_broadcast(spark, small_dir):
    plan = _plan(jobs.loan_application_summary(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "loan_products" in plan
    plan = _plan(jobs.customer_risk_profile(spark, small_dir))
    assert "BroadcastNestedLoopJoin" in plan


def test_point_in_time_filter_reaches_scan(spark, small_dir):
    plan = _plan(jobs.point_in_time_risk_assessment(spark, small_dir))
    assert "PushedFilters: [IsNotNull(extracted_at), LessThanOrEqual(extracted_at" in plan


def test_staging_prunes_columns(spark, small_dir):
    plan = _plan(jobs.customer_transactions_summary(spark, small_dir))
    scan = [line for line in plan.splitlines() if "account_transactions.parquet" in line][0]
    assert "description" not in scan and "merchant" not in scan


def test_current_state_key_lookup(spark):
    from pyspark.sql import functions as F

    from loanpulse.config import fresh_subdir
    from loanpulse.plans.upsert import CurrentStateTable

    # Made-up versioned rows.
    rows = spark.createDataFrame(
        [(1, "a", "2025-01-01 00:00:00"), (1, "b", "2025-01-02 00:00:00"), (2, "c", "2025-01-01 00:00:00"), (3, "d", "2025-01-01 00:00:00")],
        "id long, v string, extracted_at string",
    ).withColumn("extracted_at", F.col("extracted_at").cast("timestamp_ntz"))
    table = CurrentStateTable(spark, fresh_subdir(spark, "test-keys"), rows.schema, key="id")
    table.merge(rows)
    got = sorted((r["id"], r["v"]) for r in table.read_keys(spark.createDataFrame([(1,), (3,), (9,)], "id long")).collect())
    assert got == [(1, "b"), (3, "d")]
