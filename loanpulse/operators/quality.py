"""Declarative data-quality checks: unique, not-null and accepted values.

A check passes when its violation query returns no rows. Standalone checks
(:func:`dq_unique`, :func:`dq_not_null`, :func:`dq_accepted_values`) return
those violation rows. Suites count failures for many checks of one model in
a **single pass**: every row emits a small item per check it could fail
(its value for ``unique``; only violating rows for the other two), the items
are counted with one partially aggregated shuffle on ``(check, value)``, and
the per-check failure counts are joined to the declared check list so that
passing checks report 0.

Failure counts follow the usual test semantics: for ``unique`` the number of
distinct non-null values that occur more than once; for ``not_null`` the
number of null rows; for ``accepted_values`` the number of distinct non-null
values outside the list (exact match; nulls pass).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpulse import schemas

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class Check:
    """One declared column check."""

    column: str
    check_name: str  # 'unique', 'not_null' or 'accepted_values'
    values: tuple[str, ...] = field(default=())


def unique(column: str) -> Check:
    return Check(column, "unique")


def not_null(column: str) -> Check:
    return Check(column, "not_null")


def accepted_values(column: str, values) -> Check:
    return Check(column, "accepted_values", tuple(values))


# ---------------------------------------------------------------- standalone checks

def dq_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value of ``column`` that occurs more than once: (value, n)."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def dq_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null (all columns kept)."""
    return df.where(F.col(column).isNull())


def dq_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """One row per distinct non-null value outside ``values``: (value, n). Nulls pass."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------- suites

def _violation_item(index: int, check: Check):
    c = F.col(check.column)
    if check.check_name == "unique":
        cond, value = c.isNotNull(), c.cast("string")
    elif check.check_name == "not_null":
        cond, value = c.isNull(), F.lit(None).cast("string")
    elif check.check_name == "accepted_values":
        cond, value = c.isNotNull() & ~c.isin(list(check.values)), c.cast("string")
    else:
        raise ValueError(f"unknown check {check.check_name!r}")
    return F.when(cond, F.struct(F.lit(index).alias("check"), value.alias("value")))


def violation_items(df: DataFrame, checks: list[Check], first_index: int, *keep: str) -> DataFrame:
    """``(check, value)`` items a model's rows emit for the given checks (one scan), with the columns ``keep``."""
    items = F.filter(
        F.array(*[_violation_item(first_index + i, ch) for i, ch in enumerate(checks)]),
        lambda x: x.isNotNull(),
    )
    return df.select(*keep, F.explode(items).alias("item")).select(*keep, "item.check", "item.value")


def _report(spark: SparkSession, parts: list[tuple[str, DataFrame, list[Check]]]) -> DataFrame:
    """Failure counts for every (model, check), all counted in one aggregation."""
    declared_rows, item_frames, kinds = [], [], {}
    index = 0
    for model, df, checks in parts:
        item_frames.append(violation_items(df, checks, index))
        for ch in checks:
            declared_rows.append((index, model, ch.column, ch.check_name))
            kinds[index] = ch.check_name
            index += 1
    items = reduce(DataFrame.unionByName, item_frames)
    counted = items.groupBy("check", "value").agg(F.count(F.lit(1)).alias("n"))
    unique_ids = [i for i, k in kinds.items() if k == "unique"]
    not_null_ids = [i for i, k in kinds.items() if k == "not_null"]
    contribution = (
        F.when(F.col("check").isin(unique_ids), (F.col("n") > 1).cast("long"))
        .when(F.col("check").isin(not_null_ids), F.col("n"))
        .otherwise(F.lit(1).cast("long"))
    )
    per_check = counted.groupBy("check").agg(F.sum(contribution).alias("_failures"))
    declared = spark.createDataFrame(
        declared_rows, "check int, model string, column_name string, check_name string"
    )
    failures = F.coalesce(F.col("_failures"), F.lit(0).cast("long"))
    return (
        F.broadcast(declared)
        .join(per_check, "check", "left")
        .select(
            "model",
            "column_name",
            "check_name",
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
    )


def check_model(spark: SparkSession, df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """Failure counts of ``checks`` on ``df``, one report row per check, in one scan."""
    return _report(spark, [(model, df, checks)])


def run_suite(spark: SparkSession, models: dict[str, DataFrame], checks: dict[str, list[Check]]) -> DataFrame:
    """Report for every declared check of every model (model, column_name, check_name, failures, passed).

    Each model is scanned once; the violation items of all models are counted
    by a single partially aggregated shuffle.
    """
    return _report(spark, [(name, models[name], model_checks) for name, model_checks in checks.items()])


# Declared checks per layer. Models are named as in the published catalog.
STAGING_CHECKS: dict[str, list[Check]] = {
    "stg_customers": [
        unique("customer_id"),
        not_null("customer_id"),
        unique("email"),
        not_null("email"),
        not_null("annual_income"),
        accepted_values("employment_status", schemas.EMPLOYMENT_STATUS),
    ],
    "stg_loan_products": [
        unique("product_id"),
        not_null("product_id"),
        accepted_values("risk_category", schemas.RISK_CATEGORY),
    ],
    "stg_credit_score_bands": [
        unique("band_id"),
        not_null("band_id"),
        accepted_values("risk_level", schemas.RISK_LEVEL),
        accepted_values("recommended_action", schemas.RECOMMENDED_ACTION),
    ],
    "stg_loan_applications": [
        unique("application_id"),
        not_null("application_id"),
        not_null("customer_id"),
        accepted_values("loan_status", schemas.LOAN_STATUS),
    ],
    "stg_transactions": [
        unique("transaction_id"),
        not_null("transaction_id"),
        not_null("customer_id"),
        accepted_values("transaction_type", schemas.TRANSACTION_TYPE),
    ],
}

INTERMEDIATE_CHECKS: dict[str, list[Check]] = {
    "customer_risk_profile": [
        unique("customer_id"),
        not_null("customer_id"),
        not_null("avg_credit_score"),
        not_null("total_applications"),
        accepted_values("risk_level", schemas.RISK_LEVEL),
        accepted_values("recommended_action", schemas.RECOMMENDED_ACTION),
    ],
    "loan_application_summary": [
        unique("application_id"),
        not_null("application_id"),
        not_null("customer_id"),
        accepted_values("amount_eligibility", schemas.AMOUNT_ELIGIBILITY),
        accepted_values("loan_status", schemas.LOAN_STATUS),
    ],
    "customer_transactions_summary": [
        unique("customer_id"),
        not_null("customer_id"),
        not_null("total_transactions"),
        not_null("total_amount"),
    ],
}

MART_CHECKS: dict[str, list[Check]] = {
    "customer_risk_assessment": [
        unique("customer_id"),
        not_null("customer_id"),
        not_null("risk_score"),
        accepted_values("risk_level", schemas.RISK_LEVEL),
        accepted_values("debt_category", schemas.DEBT_CATEGORY),
    ],
    "loan_portfolio": [
        not_null("product_type"),
        not_null("total_applications"),
        accepted_values("risk_category", schemas.RISK_CATEGORY),
    ],
    "customer_360": [
        unique("customer_id"),
        not_null("customer_id"),
        not_null("full_name"),
        accepted_values("risk_level", schemas.RISK_LEVEL),
    ],
}

LAYER_CHECKS = {
    "staging": STAGING_CHECKS,
    "intermediate": INTERMEDIATE_CHECKS,
    "mart": MART_CHECKS,
}
