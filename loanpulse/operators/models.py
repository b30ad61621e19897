"""Intermediate models and marts.

Shapes chosen for scale:

* Every per-customer statistic is aggregated *before* it is joined to the
  customer table, so applications never multiply transactions and joins see
  one row per customer on each side. Aggregations run partial (map-side) and
  final phases, which absorbs hot customers.
* Lookup tables (products, score bands) carry no hint: adaptive
  execution broadcasts them while their measured size allows it.
* The score-band match compares exact integer sums with the bounds
  (``score_min * n <= sum <= score_max * n``), so a fractional mean such as
  789.5 matches no band, as it would with the unrounded mean.
* "Latest application per customer" is an aggregation (``max`` over a struct
  ordered by the tie-break keys) rather than a window, so a customer holding a
  large share of applications is reduced map-side instead of landing in one
  task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.functions import (
    amount_eligibility,
    annual_interest,
    debt_category,
    exact_mean_double,
    has_defaults,
    risk_score,
    rounded_mean,
)
from loanpulse.operators.staging import (
    current_applications,
    current_transactions,
    stg_customers,
)

RISK_PROFILE_COLUMNS = [
    "customer_id", "full_name", "age", "country", "city", "employment_status", "annual_income",
    "avg_credit_score", "avg_debt_to_income_ratio", "total_applications", "total_defaults",
    "total_approved", "credit_band", "risk_level", "recommended_action", "default_probability",
]

APPLICATION_SUMMARY_COLUMNS = [
    "application_id", "customer_id", "loan_status", "requested_amount", "credit_score",
    "debt_to_income_ratio", "employment_status", "applied_at", "reviewed_at", "product_name",
    "product_type", "base_interest_rate", "risk_category", "min_amount", "max_amount",
    "amount_eligibility", "estimated_annual_interest",
]

TRANSACTION_SUMMARY_COLUMNS = [
    "customer_id", "total_transactions", "total_amount", "avg_transaction_amount",
    "max_transaction_amount", "total_deposits", "total_withdrawals", "total_payments",
    "total_failed_transactions", "last_transaction_at", "first_transaction_at",
]

RISK_ASSESSMENT_COLUMNS = [
    "customer_id", "full_name", "age", "country", "city", "employment_status", "annual_income",
    "avg_credit_score", "avg_debt_to_income_ratio", "credit_band", "risk_level",
    "recommended_action", "default_probability", "total_applications", "total_defaults",
    "total_approved", "total_transactions", "total_deposits", "total_withdrawals",
    "total_payments", "total_failed_transactions", "last_transaction_at", "risk_score",
    "has_defaults", "debt_category",
]

CUSTOMER_360_COLUMNS = [
    "customer_id", "full_name", "age", "employment_status", "annual_income", "city", "country",
    "credit_band", "risk_level", "recommended_action", "avg_credit_score",
    "avg_debt_to_income_ratio", "total_applications", "total_approved", "total_defaults",
    "total_transactions", "total_deposits", "total_withdrawals", "total_failed_transactions",
    "avg_transaction_amount", "last_transaction_at", "latest_product", "latest_product_type",
    "latest_loan_status", "latest_requested_amount", "latest_applied_at",
]

LOAN_PORTFOLIO_COLUMNS = [
    "product_type", "risk_category", "total_applications", "total_approved", "total_rejected",
    "total_defaulted", "total_disbursed", "avg_requested_amount", "total_requested_amount",
    "avg_credit_score", "avg_debt_to_income_ratio", "avg_interest_rate",
    "total_estimated_interest",
]


# --------------------------------------------------------------------------
# Aggregations
# --------------------------------------------------------------------------

def customer_application_stats(staged_applications: DataFrame, *extra_aggs) -> DataFrame:
    """Per customer: exact score and ratio sums and counts, totals and outcome counts.

    Statuses are matched exactly; a disbursed loan does not count as approved.
    ``extra_aggs`` are computed in the same aggregation (one shuffle).
    """
    status = F.col("loan_status")
    return staged_applications.groupBy("customer_id").agg(
        *extra_aggs,
        F.sum(F.col("credit_score").cast("long")).alias("_score_sum"),
        F.count("credit_score").alias("_score_n"),
        F.sum("debt_to_income_ratio").alias("_ratio_sum"),
        F.count("debt_to_income_ratio").alias("_ratio_n"),
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(status == "defaulted").alias("total_defaults"),
        F.count_if(status == "approved").alias("total_approved"),
    )


def transaction_summary(staged_transactions: DataFrame) -> DataFrame:
    """Per customer id seen in transactions: counts, gross sums, activity span.

    Type sums take ``amount`` for matching rows and 0 otherwise, so a type that
    is absent sums to 0 while a customer whose only matching rows have null
    amounts keeps a null sum. Sums are gross: every status and currency.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")

    def type_sum(label):
        return F.sum(F.when(kind == label, amount).otherwise(F.lit(0).cast(schemas.MONEY)))

    return staged_transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("total_amount"),
        exact_mean_double(F.sum(amount), F.count(amount)).alias("avg_transaction_amount"),
        F.max(amount).alias("max_transaction_amount"),
        type_sum("deposit").alias("total_deposits"),
        type_sum("withdrawal").alias("total_withdrawals"),
        type_sum("payment").alias("total_payments"),
        F.count_if(F.col("status") == "failed").alias("total_failed_transactions"),
        F.max("created_at").alias("last_transaction_at"),
        F.min("created_at").alias("first_transaction_at"),
    )


# --------------------------------------------------------------------------
# Intermediate models
# --------------------------------------------------------------------------

def band_match(profile: DataFrame, bands: DataFrame) -> DataFrame:
    """Left-join the band whose inclusive integer bounds hold the exact mean score.

    ``profile`` carries ``_score_sum`` and ``_score_n``. A range join
    has no key to shuffle on, so every task holds the handful of bands.
    """
    b = bands.select(
        F.col("band_name").alias("credit_band"),
        "score_min",
        "score_max",
        "risk_level",
        "recommended_action",
        "default_probability",
    )
    cond = (
        (F.col("_score_n") > 0)
        & (F.col("_score_sum") >= F.col("score_min").cast("long") * F.col("_score_n"))
        & (F.col("_score_sum") <= F.col("score_max").cast("long") * F.col("_score_n"))
    )
    return profile.join(b, cond, "left").drop("score_min", "score_max")


def risk_profile_wide(
    customers: DataFrame,
    staged_applications: DataFrame,
    bands: DataFrame,
    as_of: _dt.date | str | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Risk profile with the exact sums needed downstream (private ``_`` columns).

    ``stats`` may carry precomputed :func:`customer_application_stats` (with
    extra columns), in which case ``staged_applications`` is not read.
    """
    cust = stg_customers(customers, as_of).select(
        "customer_id", "full_name", "age", "country", "city", "employment_status", "annual_income"
    )
    if stats is None:
        stats = customer_application_stats(staged_applications)
    profile = cust.join(stats, "customer_id", "left")
    profile = band_match(profile, bands)
    return profile.withColumn(
        "avg_credit_score", exact_mean_double("_score_sum", "_score_n")
    ).withColumn("avg_debt_to_income_ratio", exact_mean_double("_ratio_sum", "_ratio_n"))


def customer_risk_profile(
    customers: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Per customer: application history, mean score and ratio, outcomes and credit band.

    ``applications`` is the raw (multi-version) table; it is staged here.
    Customers without applications keep nulls in every history column.
    """
    wide = risk_profile_wide(customers, current_applications(applications), bands, as_of)
    return wide.select(*RISK_PROFILE_COLUMNS)


def loan_application_summary_from_staged(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    prod = products.select(
        F.col("product_id").alias("_product_id"),
        "product_name",
        "product_type",
        "base_interest_rate",
        "risk_category",
        "min_amount",
        "max_amount",
    )
    joined = staged_applications.join(prod, F.col("product_id") == F.col("_product_id"), "left")
    return joined.select(
        "application_id",
        "customer_id",
        "loan_status",
        "requested_amount",
        "credit_score",
        "debt_to_income_ratio",
        "employment_status",
        "applied_at",
        "reviewed_at",
        "product_name",
        "product_type",
        "base_interest_rate",
        "risk_category",
        "min_amount",
        "max_amount",
        amount_eligibility("requested_amount", "min_amount", "max_amount").alias("amount_eligibility"),
        annual_interest("requested_amount", "base_interest_rate").alias("estimated_annual_interest"),
    )


def loan_application_summary(applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per staged application: product terms, amount eligibility and simple annual interest.

    Unknown or null products keep the application with null product columns
    (and therefore 'within_range' eligibility).
    """
    return loan_application_summary_from_staged(current_applications(applications), products)


def customer_transactions_summary(transactions: DataFrame) -> DataFrame:
    """Per customer id seen in staged transactions (null ids form one row)."""
    return transaction_summary(current_transactions(transactions)).select(*TRANSACTION_SUMMARY_COLUMNS)


# --------------------------------------------------------------------------
# Marts
# --------------------------------------------------------------------------

def risk_assessment_from_parts(profile_wide: DataFrame, txn_summary: DataFrame) -> DataFrame:
    activity = txn_summary.select(
        "customer_id",
        "total_transactions",
        "total_deposits",
        "total_withdrawals",
        "total_payments",
        "total_failed_transactions",
        "last_transaction_at",
    )
    joined = profile_wide.join(activity, "customer_id", "left")
    return joined.select(
        *[c for c in RISK_ASSESSMENT_COLUMNS if c not in ("risk_score", "has_defaults", "debt_category")],
        risk_score("risk_level").alias("risk_score"),
        has_defaults("total_defaults").alias("has_defaults"),
        debt_category("_ratio_sum", "_ratio_n").alias("debt_category"),
    )


def customer_risk_assessment(
    customers: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    transactions: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Risk profile plus account activity, risk score, default flag and debt category."""
    wide = risk_profile_wide(customers, current_applications(applications), bands, as_of)
    summary = transaction_summary(current_transactions(transactions))
    return risk_assessment_from_parts(wide, summary)


def latest_application_agg():
    """Aggregate: the newest application as a struct (undated first, then time, then id)."""
    return F.max(
        F.struct(
            F.col("applied_at").isNull().alias("k_undated"),
            F.col("applied_at").alias("k_applied"),
            F.col("application_id").alias("application_id"),
            F.col("product_name").alias("product_name"),
            F.col("product_type").alias("product_type"),
            F.col("loan_status").alias("loan_status"),
            F.col("requested_amount").alias("requested_amount"),
        )
    ).alias("_latest")


def latest_application_from_summary(app_summary: DataFrame) -> DataFrame:
    """Per customer_id: the newest application (null ``applied_at`` counts as newest).

    Ties on ``applied_at`` go to the greatest ``application_id``. Implemented as
    ``max`` over a struct whose leading fields are the ordering keys, which
    Spark aggregates partially before the shuffle.
    """
    return app_summary.groupBy("customer_id").agg(latest_application_agg()).select(
        "customer_id",
        F.col("_latest.application_id").alias("application_id"),
        F.col("_latest.product_name").alias("product_name"),
        F.col("_latest.product_type").alias("product_type"),
        F.col("_latest.loan_status").alias("latest_loan_status"),
        F.col("_latest.requested_amount").alias("latest_requested_amount"),
        F.col("_latest.k_applied").alias("latest_applied_at"),
    )


def _latest_columns():
    return [
        F.col("_latest.product_name").alias("latest_product"),
        F.col("_latest.product_type").alias("latest_product_type"),
        F.col("_latest.loan_status").alias("latest_loan_status"),
        F.col("_latest.requested_amount").alias("latest_requested_amount"),
        F.col("_latest.k_applied").alias("latest_applied_at"),
    ]


def customer_360_from_parts(profile_wide: DataFrame, txn_summary: DataFrame, app_summary: DataFrame | None = None) -> DataFrame:
    """Customer 360 from the wide profile, the transaction summary and the latest application.

    When ``profile_wide`` already carries the ``_latest`` struct (computed in
    the same aggregation as the application statistics), ``app_summary`` is
    not needed; otherwise the latest application is aggregated from it.
    """
    if "_latest" in profile_wide.columns:
        joined_latest = profile_wide.select("*", *_latest_columns())
    else:
        latest = latest_application_from_summary(app_summary).select(
            "customer_id",
            F.col("product_name").alias("latest_product"),
            F.col("product_type").alias("latest_product_type"),
            "latest_loan_status",
            "latest_requested_amount",
            "latest_applied_at",
        )
        joined_latest = profile_wide.join(latest, "customer_id", "left")
    activity = txn_summary.select(
        "customer_id",
        "total_transactions",
        "total_deposits",
        "total_withdrawals",
        "total_failed_transactions",
        "avg_transaction_amount",
        "last_transaction_at",
    )
    joined = joined_latest.join(activity, "customer_id", "left")
    return joined.select(*CUSTOMER_360_COLUMNS)


def customer_360(
    customers: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Profile, credit band, activity summary and latest application per customer.

    Application statistics and the latest application come from one
    aggregation over the application summary, so the applications are
    de-duplicated and shuffled by customer only once.
    """
    apps = loan_application_summary_from_staged(current_applications(applications), products)
    stats = customer_application_stats(apps, latest_application_agg())
    wide = risk_profile_wide(customers, None, bands, as_of, stats=stats)
    summary = transaction_summary(current_transactions(transactions))
    return customer_360_from_parts(wide, summary)


def portfolio_from_summary(app_summary: DataFrame) -> DataFrame:
    status = F.col("loan_status")
    return app_summary.groupBy("product_type", "risk_category").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(status == "approved").alias("total_approved"),
        F.count_if(status == "rejected").alias("total_rejected"),
        F.count_if(status == "defaulted").alias("total_defaulted"),
        F.count_if(status == "disbursed").alias("total_disbursed"),
        rounded_mean("requested_amount", 2, "decimal(18,2)").alias("avg_requested_amount"),
        F.sum("requested_amount").alias("total_requested_amount"),
        rounded_mean("credit_score", 2, "decimal(10,2)").alias("avg_credit_score"),
        rounded_mean("debt_to_income_ratio", 4, "decimal(9,4)").alias("avg_debt_to_income_ratio"),
        rounded_mean("base_interest_rate", 2, "decimal(7,2)").alias("avg_interest_rate"),
        F.sum("estimated_annual_interest").alias("total_estimated_interest"),
    )


def loan_portfolio(applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per (product_type, risk_category): volume, outcomes, amounts, means and interest.

    Applications of unknown customers count; unknown products form the group
    with null type and category.
    """
    return portfolio_from_summary(loan_application_summary(applications, products)).select(
        *LOAN_PORTFOLIO_COLUMNS
    )
