"""What a lender could know about a customer when an application was made.

Two times matter for every record: when it happened and when it was extracted. A
version of a record is known from its extraction until a newer version replaces
it. Within that span it adds to its customer's totals, so each version becomes two
entries in the customer's ledger: one that adds it and one that takes it back. The
totals at any moment are the sum of all entries until then, and one pass in order of
time answers every application. A transaction counts for 90 days at most, which only
moves its two entries.

Running sums are taken within a customer's day; earlier days come in as one row
each. A customer with a large share of all records is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.operators.staging import stg_loan_applications

#: Days for which a transaction counts as recent account activity.
RECENT_DAYS = 90
_MEASURES = ["prior_applications", "prior_defaults", "transactions_90d", "failed_90d", "deposits_90d"]
#: Types of single entries and of their sums: all but a sum of amounts take eight bytes.
_KINDS = {m: "decimal(18,2)" if m == "deposits_90d" else "long" for m in _MEASURES}
_SUMS = _KINDS | {"deposits_90d": "decimal(28,2)"}


def known_versions(rows: DataFrame, key: str) -> DataFrame:
    """Each extracted version once, with ``known_until``: when a newer version replaced it, null for the latest."""
    # Repeated records follow each other; the last of them is followed by the newer version.
    following = F.lead(F.struct("extracted_at")).over(Window.partitionBy(key).orderBy("extracted_at"))
    last = F.col("_next").isNull() | ~F.col("_next.extracted_at").eqNullSafe(F.col("extracted_at"))
    return rows.withColumn("_next", following).where(last).withColumn("known_until", F.col("_next.extracted_at")).drop("_next")


def _entries(versions: DataFrame, since: Column, until: Column, measures: dict[str, Column]) -> DataFrame:
    """Two ledger entries per version that counts from ``since`` until just before ``until``."""
    amounts = [F.coalesce(measures.get(m, F.lit(0)), F.lit(0)).cast(_KINDS[m]).alias(m) for m in _MEASURES]
    counted = versions.select("customer_id", since.alias("since"), until.alias("until"), *amounts).where("customer_id IS NOT NULL AND (until IS NULL OR since < until)")
    sides = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    return counted.select("customer_id", sides.alias("side"), *_MEASURES).where("side.at IS NOT NULL").select(
        "customer_id", F.col("side.at").alias("at"), *((F.col(m) * F.col("side.sign")).cast(_KINDS[m]).alias(m) for m in _MEASURES)
    )


def _totals_at(entries: DataFrame, questions: DataFrame) -> DataFrame:
    """The sum of a customer's entries up to and including each question's ``at``."""
    # Many entries of one moment are one row; questions come after the entries of their moment.
    entries = entries.groupBy("customer_id", "at").agg(*(F.sum(m).alias(m) for m in _MEASURES))
    asked = questions.select("customer_id", "at", "application_id", *(F.lit(0).cast(_SUMS[m]).alias(m) for m in _MEASURES))
    ledger = entries.withColumn("application_id", F.lit(None).cast("long")).unionByName(asked).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("application_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    today = ledger.select("customer_id", "day", "application_id", *(F.sum(m).over(in_day).alias(m) for m in _MEASURES)).where("application_id IS NOT NULL")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ledger.groupBy("customer_id", "day").agg(*(F.sum(m).alias(m) for m in _MEASURES))
    before = days.select("customer_id", "day", *(F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_{m}") for m in _MEASURES))
    return today.join(before, ["customer_id", "day"]).select("application_id", *((F.col(m) + F.col(f"_{m}")).alias(m) for m in _MEASURES))


def application_evidence(applications: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per current application with what was known about its customer at ``applied_at``.

    ``applications`` and ``transactions`` hold every extracted version. Records extracted
    later change nothing. Counts and the sum are 0 where nothing was known; without a
    customer or a time they are null.
    """
    staged = stg_loan_applications(applications).select("application_id", "customer_id", "applied_at")
    versions = known_versions(applications, "application_id")
    defaulted = (F.col("loan_status") == "defaulted").cast("int")
    loans = _entries(versions, F.col("extracted_at"), F.col("known_until"), {"prior_applications": F.lit(1), "prior_defaults": defaulted})
    ends = F.col("created_at") + F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    activity = _entries(
        known_versions(transactions, "transaction_id"),
        F.greatest("extracted_at", "created_at"),
        F.least("known_until", ends),
        {
            "transactions_90d": F.lit(1),
            "failed_90d": (F.col("status") == "failed").cast("int"),
            "deposits_90d": F.when(F.col("transaction_type") == "deposit", F.col("amount")),
        },
    )
    asked = staged.where("customer_id IS NOT NULL AND applied_at IS NOT NULL").withColumnRenamed("applied_at", "at")
    totals = _totals_at(loans.unionByName(activity), asked)

    # An application that was already known at its own time is no earlier one.
    own = versions.select("application_id", F.col("customer_id").alias("_customer"), "extracted_at", "known_until", defaulted.alias("_default"))
    known = (F.col("extracted_at") <= F.col("at")) & (F.col("known_until").isNull() | (F.col("at") < F.col("known_until"))) & (F.col("_customer") == F.col("customer_id"))
    itself = asked.join(own, "application_id").where(known).select("application_id", F.lit(1).alias("_own"), "_default")
    less = {"prior_applications": "_own", "prior_defaults": "_default"}
    return staged.join(totals, "application_id", "left").join(itself, "application_id", "left").select(
        "application_id", "customer_id", "applied_at",
        *((F.col(m) - (F.coalesce(less[m], F.lit(0)) if m in less else F.lit(0))).cast(_SUMS[m]).alias(m) for m in _MEASURES),
    )
