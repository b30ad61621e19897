"""Staging models: one row per entity in its current state, plus derived columns.

Raw application and transaction tables hold every extracted version of a
record (exact repeats and re-extractions after a status change). Staging keeps
the version with the greatest ``extracted_at`` per primary key. Rows tied on
``extracted_at`` are identical, so any one of them may be kept.

The de-duplication is a window ``row_number() == 1`` partitioned by the primary
key. Spark plans it with a ``WindowGroupLimit`` on both sides of the single
hash exchange on the key, so repeated versions are dropped before the shuffle
where possible. Primary keys are not skewed (a handful of versions per id).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import as_date
from loanpulse.functions import age_years, full_name, lower_email, range_width


def latest_version(df: DataFrame, key: str, version_col: str = "extracted_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version_col``."""
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_applications(applications: DataFrame, keep_extracted: bool = False) -> DataFrame:
    """Latest extracted version of each application (all raw columns)."""
    df = latest_version(applications, "application_id")
    cols = [f.name for f in schemas.APPLICATION_FIELDS.fields]
    return df.select(*(cols + (["extracted_at"] if keep_extracted else [])))


def current_transactions(transactions: DataFrame, keep_extracted: bool = False) -> DataFrame:
    """Latest extracted version of each transaction (all raw columns)."""
    df = latest_version(transactions, "transaction_id")
    cols = [f.name for f in schemas.TRANSACTION_FIELDS.fields]
    return df.select(*(cols + (["extracted_at"] if keep_extracted else [])))


def stg_customers(customers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Customers with ``full_name``, ``age`` at ``as_of`` and a lower-cased email.

    Every input row is kept; no value is trimmed.
    """
    as_of_col = F.lit(as_date(as_of))
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        lower_email("email").alias("email"),
        "phone",
        "date_of_birth",
        age_years("date_of_birth", as_of_col).alias("age"),
        "country",
        "city",
        "employment_status",
        "annual_income",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def stg_loan_products(products: DataFrame) -> DataFrame:
    """Loan products with ``amount_range = max_amount - min_amount``."""
    return products.select(
        "product_id",
        "product_name",
        "product_type",
        "min_amount",
        "max_amount",
        "min_term_months",
        "max_term_months",
        "base_interest_rate",
        "risk_category",
        range_width("min_amount", "max_amount").alias("amount_range"),
    )


def stg_credit_score_bands(bands: DataFrame) -> DataFrame:
    """Score bands with ``score_range = score_max - score_min`` after ``score_max``."""
    return bands.select(
        "band_id",
        "band_name",
        "score_min",
        "score_max",
        range_width("score_min", "score_max").alias("score_range"),
        "risk_level",
        "description",
        "default_probability",
        "recommended_action",
    )


def stg_loan_applications(applications: DataFrame) -> DataFrame:
    """Current state of each application: its most recently extracted version."""
    return current_applications(applications).select(
        "application_id",
        "customer_id",
        "product_id",
        "requested_amount",
        "credit_score",
        "annual_income",
        "debt_to_income_ratio",
        "employment_status",
        "loan_status",
        F.col("applied_at").cast("timestamp_ntz").alias("applied_at"),
        F.col("reviewed_at").cast("timestamp_ntz").alias("reviewed_at"),
    )


def stg_transactions(transactions: DataFrame) -> DataFrame:
    """Current state of each transaction: its most recently extracted version."""
    return current_transactions(transactions).select(
        "transaction_id",
        "customer_id",
        "transaction_type",
        "amount",
        "balance_after",
        "currency",
        "status",
        "merchant",
        "description",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )
