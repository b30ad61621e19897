"""Point-in-time rebuilds and comparisons of the risk assessment mart.

The raw tables keep every extracted version with its ``extracted_at``, so
the mart as of any past instant is the ordinary mart over the rows extracted
by then: Parquet filter pushdown on ``extracted_at`` prunes the scan, and
staging then picks the latest version known at that instant. Late arrivals
extracted after the instant cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse.config import as_timestamp
from loanpulse.operators import models
from loanpulse.sources.tables import LendingTables


def tables_as_of(t: LendingTables, as_of) -> LendingTables:
    """The lending tables restricted to what was known at ``as_of``."""
    ts = F.lit(as_timestamp(as_of)).cast("timestamp_ntz")
    return t.replace(
        customers=t.customers.where(F.col("created_at") <= ts),
        loan_applications=t.loan_applications.where(F.col("extracted_at") <= ts),
        account_transactions=t.account_transactions.where(F.col("extracted_at") <= ts),
    )


def point_in_time_risk_assessment(t: LendingTables, as_of) -> DataFrame:
    """The customer risk assessment as it would have been built at ``as_of``."""
    ts = as_timestamp(as_of)
    past = tables_as_of(t, ts)
    return models.customer_risk_assessment(
        past.customers, past.loan_applications, past.credit_score_bands, past.account_transactions, ts.date()
    )


def mart_snapshot_changes(t: LendingTables, d1, d2) -> DataFrame:
    """Customers added, removed or changed (band, risk score, debt category) between two instants."""
    keep = ["customer_id", "credit_band", "risk_score", "debt_category"]
    old = point_in_time_risk_assessment(t, d1).select(*keep).withColumn("_in_old", F.lit(True))
    new = point_in_time_risk_assessment(t, d2).select(*keep).withColumn("_in_new", F.lit(True))
    o = old.select(*[F.col(c).alias("old_" + c) if c != "customer_id" else F.col(c) for c in keep], "_in_old")
    n = new.select(*[F.col(c).alias("new_" + c) if c != "customer_id" else F.col(c) for c in keep], "_in_new")
    j = o.join(n, "customer_id", "full")
    same = (
        F.col("old_credit_band").eqNullSafe(F.col("new_credit_band"))
        & F.col("old_risk_score").eqNullSafe(F.col("new_risk_score"))
        & F.col("old_debt_category").eqNullSafe(F.col("new_debt_category"))
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(
        "customer_id",
        change.alias("change"),
        "old_credit_band",
        "new_credit_band",
        "old_risk_score",
        "new_risk_score",
        "old_debt_category",
        "new_debt_category",
    ).where(F.col("change").isNotNull())


def band_migration_matrix(t: LendingTables, d1, d2) -> DataFrame:
    """Customer counts moving from their band at ``d1`` to their band at ``d2``."""
    old = point_in_time_risk_assessment(t, d1).select("customer_id", F.col("credit_band").alias("_old"), F.lit(True).alias("_seen"))
    new = point_in_time_risk_assessment(t, d2).select("customer_id", F.col("credit_band").alias("_new"))
    j = new.join(old, "customer_id", "left")
    from_band = F.when(F.col("_seen").isNull(), F.lit("absent")).otherwise(F.coalesce("_old", F.lit("none")))
    to_band = F.coalesce("_new", F.lit("none"))
    return j.groupBy(from_band.alias("from_band"), to_band.alias("to_band")).agg(F.count(F.lit(1)).alias("customers"))
