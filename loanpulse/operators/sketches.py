"""Approximate reports built on Spark's mergeable sketches.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation; each group keeps a fixed-size register array,
  so memory does not grow with the data.
* Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``
  with accuracy 10,000 (rank error at most n / 10,000). Returned values are
  actual input values.
* Heavy hitters: per-customer counts are combined map-side by a hash
  aggregation, then filtered against a threshold derived from the total
  through a scalar subquery (no driver round trip).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse.functions import hours_between
from loanpulse.operators.reports import with_product_type

QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(staged_transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per transaction day: estimated number of distinct active customers."""
    return staged_transactions.groupBy(F.to_date("created_at").alias("created_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")
    )


def approx_amount_quantiles_by_type(staged_transactions: DataFrame) -> DataFrame:
    """Per transaction type: approximate 50th, 90th and 99th percentile amounts."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return staged_transactions.groupBy("transaction_type").agg(q.alias("_q")).select(
        "transaction_type",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_review_hours_percentiles(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per product type: approximate median and 95th percentile of non-negative review delays."""
    hours = hours_between("applied_at", "reviewed_at")
    apps = with_product_type(staged_applications, products).select("product_type", hours.alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        apps.where(F.col("hours").isNotNull() & (F.col("hours") >= 0))
        .groupBy("product_type")
        .agg(q.alias("_q"))
        .select("product_type", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p95_hours"))
    )


def approx_top_customers_by_volume(staged_transactions: DataFrame, share: float = 0.0075) -> DataFrame:
    """Customers holding at least ``share`` of all transactions with a known customer.

    The default threshold sits between the 0.5% floor and the 1% guarantee of
    the heavy-hitter report. Counts are exact, which is within any error
    bound.
    """
    known = staged_transactions.where(F.col("customer_id").isNotNull())
    counts = known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    total = counts.select(F.sum("_c")).scalar()
    return counts.where(F.col("_c") >= total * F.lit(share)).select(
        "customer_id", F.col("_c").cast("double").alias("est_transactions")
    )
