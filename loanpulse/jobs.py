"""Runnable jobs: each takes a session and the folder holding the stored tables.

A job loads the lending tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns the result as a lazy DataFrame; callers decide whether to collect,
write or publish it. Parameters that a job needs beyond the tables use the
defaults documented on each function; the underlying operators accept them
explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import DEFAULT_AS_OF, fresh_subdir, tables_dir
from loanpulse.operators import evidence, exposure, identity, layers, learning, models, quality, reports, sketches, staging
from loanpulse.plans import check_history, history, quarantine, refresh
from loanpulse.sinks import exports
from loanpulse.sinks.publish import TableStore
from loanpulse.sources import feed_load, feeds, synthetic
from loanpulse.sources.tables import LendingTables, read_table

AS_OF = DEFAULT_AS_OF


def _tables(spark: SparkSession, root: str) -> LendingTables:
    return LendingTables.load(spark, root)


# ---------------------------------------------------------------- staging

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers with full name and age at 2026-01-01."""
    return staging.stg_customers(read_table(spark, root, "customers"), AS_OF)


def stg_loan_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_loan_products(read_table(spark, root, "loan_products"))


def stg_credit_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_credit_score_bands(read_table(spark, root, "credit_score_bands"))


def stg_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_loan_applications(read_table(spark, root, "loan_applications"))


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_transactions(read_table(spark, root, "account_transactions"))


# ---------------------------------------------------------------- models and marts

def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return models.customer_risk_profile(t.customers, t.loan_applications, t.credit_score_bands, AS_OF)


def loan_application_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return models.loan_application_summary(t.loan_applications, t.loan_products)


def customer_transactions_summary(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_transactions_summary(read_table(spark, root, "account_transactions"))


def _stored_mart(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the stored table ``lending.<name>``, and read it back."""
    store = TableStore(spark, tables_dir(spark))
    return store.read(name, store.publish(rows, name))


def _risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return models.customer_risk_assessment(
        t.customers, t.loan_applications, t.credit_score_bands, t.account_transactions, AS_OF
    )


def customer_risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    """The stored risk assessment mart, rebuilt in full."""
    return _stored_mart(spark, "customer_risk_assessment", _risk_assessment(spark, root))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer 360 mart, rebuilt in full."""
    t = _tables(spark, root)
    rows = models.customer_360(
        t.customers, t.loan_applications, t.credit_score_bands, t.account_transactions, t.loan_products, AS_OF
    )
    return _stored_mart(spark, "customer_360", rows)


def loan_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The stored loan portfolio mart, rebuilt in full."""
    t = _tables(spark, root)
    return _stored_mart(spark, "loan_portfolio", models.loan_portfolio(t.loan_applications, t.loan_products))


def latest_application_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return models.latest_application_from_summary(
        models.loan_application_summary(t.loan_applications, t.loan_products)
    )


# ---------------------------------------------------------------- data quality

def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the staged customers' (lower-cased) email."""
    return quality.dq_unique(stg_customers(spark, root), "email")


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged applications without a customer id."""
    return quality.dq_not_null(stg_loan_applications(spark, root), "customer_id").select("application_id")


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Staged transaction types outside the accepted list."""
    return quality.dq_accepted_values(stg_transactions(spark, root), "transaction_type", schemas.TRANSACTION_TYPE)


def dq_staging_suite(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_suite(spark, layers.build_staging(_tables(spark, root), AS_OF), quality.STAGING_CHECKS)


def dq_intermediate_suite(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_suite(spark, layers.build_intermediate(_tables(spark, root), AS_OF), quality.INTERMEDIATE_CHECKS)


def dq_mart_suite(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_suite(spark, layers.build_marts(_tables(spark, root), AS_OF), quality.MART_CHECKS)


# ---------------------------------------------------------------- reports

def _staged_apps(spark, root):
    return staging.current_applications(read_table(spark, root, "loan_applications"))


def _staged_txns(spark, root):
    return staging.current_transactions(read_table(spark, root, "account_transactions"))


def daily_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_transaction_volume(_staged_txns(spark, root))


def monthly_application_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_application_funnel(_staged_apps(spark, root), read_table(spark, root, "loan_products"))


def review_turnaround_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_turnaround_by_product(_staged_apps(spark, root), read_table(spark, root, "loan_products"))


def rolling_30d_customer_flows(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_30d_customer_flows(_staged_txns(spark, root))


def credit_score_change_between_applications(spark: SparkSession, root: str) -> DataFrame:
    return reports.credit_score_change_between_applications(_staged_apps(spark, root))


def monthly_transaction_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_transaction_type_pivot(_staged_txns(spark, root))


def exposure_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.exposure_by_country(_staged_apps(spark, root), read_table(spark, root, "customers"))


def balance_before_application(spark: SparkSession, root: str) -> DataFrame:
    return reports.balance_before_application(_staged_apps(spark, root), _staged_txns(spark, root))


def portfolio_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.portfolio_rollup(loan_application_summary(spark, root))


def risk_debt_segment_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_debt_segment_matrix(_risk_assessment(spark, root))


def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_customers_daily(_staged_txns(spark, root))


def approx_amount_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_amount_quantiles_by_type(_staged_txns(spark, root))


def approx_review_hours_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_review_hours_percentiles(_staged_apps(spark, root), read_table(spark, root, "loan_products"))


def approx_top_customers_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_customers_by_volume(_staged_txns(spark, root))


def default_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    return learning.default_risk_classifier(
        _staged_apps(spark, root), read_table(spark, root, "loan_products"), read_table(spark, root, "customers"), AS_OF
    )


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return learning.customer_kmeans_segments(customer_risk_profile(spark, root))


def customer_identity_components(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_identity_components(read_table(spark, root, "customers"))


def transaction_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.transaction_amount_outliers(_staged_txns(spark, root))


def application_score_band(spark: SparkSession, root: str) -> DataFrame:
    return reports.application_score_band(
        _staged_apps(spark, root), read_table(spark, root, "credit_score_bands")
    ).drop("loan_status")


def income_discrepancy_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.income_discrepancy_report(_staged_apps(spark, root), read_table(spark, root, "customers"))


def applications_last_30d(spark: SparkSession, root: str) -> DataFrame:
    return reports.applications_last_30d(_staged_apps(spark, root))


def monthly_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_balance_snapshot(_staged_txns(spark, root))


def merchant_refund_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.merchant_refund_ratio(_staged_txns(spark, root))


def vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.vintage_default_rates(_staged_apps(spark, root), read_table(spark, root, "loan_products"))


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_reference_report(
        _staged_apps(spark, root),
        _staged_txns(spark, root),
        read_table(spark, root, "customers"),
        read_table(spark, root, "loan_products"),
    )


def duplicate_record_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_record_report(
        read_table(spark, root, "loan_applications"), "loan_applications", "application_id"
    ).unionByName(
        reports.duplicate_record_report(
            read_table(spark, root, "account_transactions"), "account_transactions", "transaction_id"
        )
    )


def shared_email_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.shared_email_report(read_table(spark, root, "customers"))


def label_variant_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.label_variant_report(
        {
            "customers": t.customers,
            "loan_applications": t.loan_applications,
            "account_transactions": t.account_transactions,
        }
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(read_table(spark, root, "account_transactions"))


def score_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.score_band_distribution(customer_risk_profile(spark, root))


def top_merchants_by_payment_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_merchants_by_payment_volume(_staged_txns(spark, root))


def age_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.age_band_profile(read_table(spark, root, "customers"), _staged_apps(spark, root), AS_OF)


def band_default_backtest(spark: SparkSession, root: str) -> DataFrame:
    bands = read_table(spark, root, "credit_score_bands")
    return reports.band_default_backtest(reports.application_score_band(_staged_apps(spark, root), bands), bands)


# ---------------------------------------------------------------- point in time

#: Instants used by the history jobs: mid-year and year end of the activity year.
HISTORY_FROM = "2025-07-01 00:00:00"
HISTORY_TO = "2026-01-01 00:00:00"


def point_in_time_risk_assessment(spark: SparkSession, root: str) -> DataFrame:
    """The risk assessment as known at 2025-07-01."""
    return history.point_in_time_risk_assessment(_tables(spark, root), HISTORY_FROM)


def mart_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return history.mart_snapshot_changes(_tables(spark, root), HISTORY_FROM, HISTORY_TO)


def band_migration_matrix(spark: SparkSession, root: str) -> DataFrame:
    return history.band_migration_matrix(_tables(spark, root), HISTORY_FROM, HISTORY_TO)


# ---------------------------------------------------------------- feed ingest

def _records(spark, root):
    return read_table(spark, root, "api_records")


def ingest_file_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_file_report(_records(spark, root))


def ingest_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_required_fields(_records(spark, root))


def ingest_type_contract(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_type_contract(_records(spark, root))


def ingest_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_primary_key(_records(spark, root))


def _loaded_feed(spark: SparkSession, root: str, spec: schemas.FeedSpec) -> DataFrame:
    """Replace the feed's stored raw table and the report on its files; returns the table's new rows."""
    store = TableStore(spark, tables_dir(spark))
    feed_load.load_records(store, _records(spark, root), [spec])
    return store.read(feed_load.raw_table(spec)).drop("extracted_at")


def ingest_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw applications table by the records of accepted feed files."""
    return _loaded_feed(spark, root, schemas.APPLICATION_FEED)


def ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw transactions table by the records of accepted feed files."""
    return _loaded_feed(spark, root, schemas.TRANSACTION_FEED)


# ---------------------------------------------------------------- refresh plans and exports

def gated_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full gated refresh of the stored tables plus the feed records, into a new target folder.

    The target is a fresh folder below the session's shared folder
    (``spark.checkpoint.dir``); the returned report is stored there too.
    """
    target = fresh_subdir(spark, "refresh")
    return refresh.gated_refresh(spark, _records(spark, root), _tables(spark, root), target, AS_OF)


def layer_rebuild(spark: SparkSession, root: str, layer: str = "mart") -> DataFrame:
    """Rebuild and check one layer (default: the marts) from the stored tables at ``root``."""
    target = fresh_subdir(spark, "rebuild")
    return refresh.layer_rebuild(spark, _tables(spark, root), target, layer, AS_OF)


def quarantining_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publish the marts from the rows that keep all checks, into a new target folder; returns the rows set aside."""
    target = fresh_subdir(spark, "refresh")
    return quarantine.quarantining_refresh(spark, _records(spark, root), _tables(spark, root), target, AS_OF)


def quality_check_history(spark: SparkSession, root: str) -> DataFrame:
    """The reports of all daily runs over the stored tables, as a new history."""
    return check_history.record_runs(TableStore(spark, fresh_subdir(spark, "history")), _tables(spark, root))


def export_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export raw transactions as JSON Lines to a fresh shared folder and read them back."""
    path = fresh_subdir(spark, "export") + "/account_transactions"
    exports.write_json_lines(read_table(spark, root, "account_transactions"), path)
    return exports.read_json_lines(spark, path, schemas.ACCOUNT_TRANSACTIONS)


def load_jdbc_table(spark: SparkSession, root: str) -> DataFrame:
    """Replace the database table ``stg_loan_applications`` with the staged applications and read it back.

    Connection settings come from the environment (see :mod:`loanpulse.sinks.exports`).
    """
    settings = exports.jdbc_settings_from_env()
    staged = stg_loan_applications(spark, root)
    exports.write_jdbc_table(staged, "stg_loan_applications", settings)
    low, high = staged.agg(F.min("application_id"), F.max("application_id")).first()
    bounds = (low, high) if low is not None else None
    return exports.read_jdbc_table(
        spark, "stg_loan_applications", settings, schemas.APPLICATION_FIELDS, "application_id", bounds
    )


# ---------------------------------------------------------------- mock data

#: Rows generated per customer by the mock jobs (so the mock data grows with the tables).
MOCK_APPLICATIONS_PER_CUSTOMER = 5
MOCK_TRANSACTIONS_PER_CUSTOMER = 20


def mock_loan_applications(spark: SparkSession, root: str) -> DataFrame:
    """Mock applications over the stored customers and products (five per customer, seed 42)."""
    customers = read_table(spark, root, "customers")
    n = customers.count() * MOCK_APPLICATIONS_PER_CUSTOMER
    return synthetic.mock_loan_applications(spark, customers, read_table(spark, root, "loan_products"), n, 42, AS_OF)


def mock_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Mock transactions over the stored customers (twenty per customer, seed 42)."""
    customers = read_table(spark, root, "customers")
    n = customers.count() * MOCK_TRANSACTIONS_PER_CUSTOMER
    return synthetic.mock_transactions(spark, customers, n, 42, AS_OF)


# ---------------------------------------------------------------- added reports

def eligibility_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.eligibility_by_product(loan_application_summary(spark, root))


def recommended_action_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.recommended_action_summary(_risk_assessment(spark, root))


def customer_exposure_limits(spark: SparkSession, root: str) -> DataFrame:
    return exposure.customer_exposure_limits(read_table(spark, root, "customers"), _staged_apps(spark, root))


def expected_loss_by_product(spark: SparkSession, root: str) -> DataFrame:
    return exposure.expected_loss_by_product(
        _staged_apps(spark, root), read_table(spark, root, "loan_products"), read_table(spark, root, "credit_score_bands")
    )


def merged_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per person; which customer id was merged into which is stored as ``lending.customer_merges``."""
    customers = read_table(spark, root, "customers")
    merges = _stored_mart(spark, "customer_merges", exposure.customer_merges(customers, identity.customer_identity_components(customers)))
    return exposure.merged_customer_records(customers, merges, _staged_apps(spark, root), _staged_txns(spark, root))


def refresh_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Every step of every refresh run, from the stored run events."""
    return exposure.refresh_run_log(read_table(spark, root, "refresh_run_events"))


def application_evidence(spark: SparkSession, root: str) -> DataFrame:
    """For every application, what was known about its customer when it was made."""
    t = _tables(spark, root)
    return evidence.application_evidence(t.loan_applications, t.account_transactions)
