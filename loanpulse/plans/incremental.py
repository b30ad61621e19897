"""Keep the per-customer transaction summary current, one extraction batch at a time.

A batch changes the summary by the transactions that it brings and by the earlier
versions that these replace: counts and sums are adjusted by the difference, and
the extremes (largest amount, first and last activity) are compared. Only where a
replaced version held an extreme and its successor does not reach it are the
customer's transactions read again.

Each batch appends its transactions and the new state of the customers that it
touches, in one commit (see :mod:`loanpulse.plans.changes`). A batch interrupted
before the commit is simply applied again, and one that is committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.functions.columns import exact_mean_double
from loanpulse.operators.models import TRANSACTION_SUMMARY_COLUMNS
from loanpulse.operators.staging import latest_version
from loanpulse.plans.changes import ChangeLog, rows_of_keys
from loanpulse.sinks.publish import new_version_name

TRANSACTIONS, KNOWN, ADJUSTED, SUMMARY = "transactions", "known", "adjusted", "summary"
#: What a transaction adds to the summary, and what tells its versions apart.
COUNTED = ["transaction_id", "extracted_at", "customer_id", "transaction_type", "amount", "status", "created_at"]
#: Summary column and transaction type of each gross sum.
TYPE_SUMS = {"total_deposits": "deposit", "total_withdrawals": "withdrawal", "total_payments": "payment"}
#: Extremes: summary column, transaction column, and what picks the extreme of two values or of many.
EXTREMES = {
    "max_transaction_amount": ("amount", F.greatest, F.max),
    "last_transaction_at": ("created_at", F.greatest, F.max),
    "first_transaction_at": ("created_at", F.least, F.min),
}
_COUNTS = ["total_transactions", "known_amounts", "total_failed_transactions", *(f"unknown_{c}" for c in TYPE_SUMS)]
_SUMS = ["total_amount", *TYPE_SUMS]
STATE = ", ".join(
    ["customer_id long", *(f"{c} long" for c in _COUNTS), *(f"{c} decimal(28,2)" for c in _SUMS)]
    + ["max_transaction_amount decimal(18,2)", "last_transaction_at timestamp_ntz", "first_transaction_at timestamp_ntz", "batch long"]
)


def _differences(changes: DataFrame) -> DataFrame:
    """Per customer, what to add to the stored counts and sums, and the extremes of the rows that come and go."""
    kind, amount, sign = F.col("transaction_type"), F.col("amount"), F.col("_sign")

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, sign).otherwise(0))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition & amount.isNotNull(), amount * sign).otherwise(0)).cast("decimal(28,2)")

    found = {
        "total_transactions": F.sum(sign),
        "known_amounts": count(amount.isNotNull()),
        "total_failed_transactions": count(F.col("status") == "failed"),
        "total_amount": total(F.lit(True)),
    }
    for name, label in TYPE_SUMS.items():
        found[name] = total(kind == label)
        found[f"unknown_{name}"] = count((kind == label) & amount.isNull())
    for name, (column, _, of_many) in EXTREMES.items():
        found[f"come_{name}"] = of_many(F.when(sign > 0, F.col(column)))
        found[f"gone_{name}"] = of_many(F.when(sign < 0, F.col(column)))
    return changes.groupBy("customer_id").agg(*(c.alias(name) for name, c in found.items()))


class IncrementalTransactionSummary:
    """Per-customer transaction summary maintained from extraction batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = ChangeLog(spark, root)

    def _state(self) -> DataFrame:
        return latest_version(self.log.read(SUMMARY, STATE), "customer_id", "batch")

    def _stored_transactions(self) -> DataFrame:
        return self.log.read(TRANSACTIONS, schemas.ACCOUNT_TRANSACTIONS)

    def summary(self) -> DataFrame:
        """The summary of all transactions applied so far, one row per customer id seen in them."""
        state = self._state().where("total_transactions > 0")
        total = F.when(F.col("known_amounts") > 0, F.col("total_amount"))
        shown = {"total_amount": total, "avg_transaction_amount": exact_mean_double(total, "known_amounts")}
        # A sum is unknown only if every transaction is of its type and has no amount.
        shown |= {c: F.when(F.col(f"unknown_{c}") < F.col("total_transactions"), F.col(c)) for c in TYPE_SUMS}
        return state.select(*(shown.get(c, F.col(c)).alias(c) for c in TRANSACTION_SUMMARY_COLUMNS))

    def apply(self, batch_id: str, batch: DataFrame) -> bool:
        """Fold in one batch of extracted transaction records; False if it was already applied."""
        if self.log.holds(batch_id):
            return False
        version = f"{new_version_name()}.{batch_id}"
        stored = self._stored_transactions()
        incoming = latest_version(batch, "transaction_id")
        earlier = rows_of_keys(stored.select(*COUNTED), batch.where("transaction_id IS NOT NULL"), "transaction_id")
        known = self.log.write(version, KNOWN, latest_version(earlier, "transaction_id"))
        known_at = known.select("transaction_id", F.col("extracted_at").alias("_known_at"))
        newer = incoming.join(known_at, "transaction_id", "left").where("_known_at IS NULL OR extracted_at > _known_at").drop("_known_at")
        news = self.log.write(version, TRANSACTIONS, newer)
        replaced = known.join(news.select("transaction_id"), "transaction_id", "left_semi")
        changes = news.select(*COUNTED, F.lit(1).alias("_sign")).unionByName(replaced.withColumn("_sign", F.lit(-1)))
        rows = self.log.write(version, ADJUSTED, self._adjusted(_differences(changes)))
        lost = rows.where("_lost").select("customer_id")
        state = rows if lost.isEmpty() else self._with_extremes(rows, lost, stored.unionByName(news))
        typed = [F.col(name).cast(kind).alias(name) for name, kind in map(str.split, STATE.split(", "))]
        self.log.write(version, SUMMARY, state.withColumn("batch", F.lit(self.log.commits())).select(*typed))
        self.log.commit(version)
        return True

    def compact(self) -> None:
        """Store the current state as one version, for faster reading."""
        transactions = latest_version(self._stored_transactions(), "transaction_id")
        self.log.add({TRANSACTIONS: transactions, SUMMARY: self._state()}, replaces=self.log.versions())

    def _adjusted(self, differences: DataFrame) -> DataFrame:
        """The new state of every customer in ``differences``; ``_lost`` marks those whose extremes are unsure."""
        old = self._state().select(*(F.col(c).alias(f"old_{c}") for c in [*_COUNTS, *_SUMS, *EXTREMES]), F.col("customer_id").alias("_id"))
        rows = differences.join(old, F.col("customer_id").eqNullSafe(F.col("_id")), "left")
        new = {c: (F.coalesce(f"old_{c}", F.lit(0)) + F.col(c)).alias(c) for c in [*_COUNTS, *_SUMS]}
        lost = F.lit(False)
        for name, (_, of_two, _) in EXTREMES.items():
            come, gone = F.col(f"come_{name}"), F.col(f"gone_{name}")
            reached = F.coalesce(of_two(come, gone) == come, F.lit(False))
            lost = lost | (F.coalesce(gone == F.col(f"old_{name}"), F.lit(False)) & ~reached)
            new[name] = of_two(f"old_{name}", come).alias(name)
        return rows.select("customer_id", *new.values(), lost.alias("_lost"))

    @staticmethod
    def _with_extremes(rows: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
        """Work out the extremes of ``customers`` from their current transactions."""
        theirs = F.col("customer_id").eqNullSafe(F.col("_id"))
        narrow = transactions.select("transaction_id", "customer_id", "amount", "created_at", "extracted_at")
        ids = rows_of_keys(narrow, customers, "customer_id").where("transaction_id IS NOT NULL")
        current = rows_of_keys(latest_version(rows_of_keys(narrow, ids, "transaction_id"), "transaction_id"), customers, "customer_id")
        exact = current.groupBy(F.col("customer_id").alias("_id")).agg(*(of_many(column).alias(f"exact_{name}") for name, (column, _, of_many) in EXTREMES.items()))
        joined = rows.join(exact, theirs, "left")
        return joined.withColumns({name: F.when(F.col("_lost"), F.col(f"exact_{name}")).otherwise(F.col(name)) for name in EXTREMES})
