"""Reproducible mock applications and transactions, generated in parallel.

Rows come from ``spark.range``; every field is derived from a 64-bit hash of
``(seed, row id, field name)``, so the same parameters give the same rows
whatever the partitioning (unlike ``rand(seed)``, whose stream depends on
the partition layout). Customer and product ids are drawn uniformly from the
ids present in the given tables: ids get an exact dense rank (sorted range
partitions plus per-partition offsets, no single-partition window), and each
generated row joins the id whose rank equals its hashed draw.

Value domains follow the source system's mock feed: amounts and incomes with
two decimals in fixed ranges, scores 300..850, ratios 0.05..0.65, label
fields uniform over their accepted lists, times within the year before
``as_of``, about a fifth of applications unreviewed, merchants only on
payments and refunds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import as_timestamp, ensure_checkpoint_dir

# Syllables and company suffixes used to invent merchant names and descriptions.
SYLLABLES = ["bel", "cor", "dan", "fen", "gar", "hol", "kal", "lem", "mor", "nor",
             "pal", "quo", "ril", "sel", "tam", "ul", "ven", "wen", "yor", "zan"]
COMPANY_SUFFIXES = ["Holdings", "Market", "Labs", "Studio", "GmbH", "Ltd", "& Co", "Group"]

_SECONDS_PER_YEAR = 365 * 24 * 3600


def _h(seed: int, field: str):
    """Non-negative 63-bit hash of (seed, id, field)."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)) % F.lit(2**62))


def _uniform_int(seed: int, field: str, low: int, high: int):
    """Integer uniform in [low, high] (inclusive)."""
    return F.lit(low) + F.pmod(_h(seed, field), F.lit(high - low + 1))


def _pick(seed: int, field: str, values: list[str]):
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_h(seed, field), F.lit(len(values))) + 1).cast("int"))


def _cents(seed: int, field: str, low: int, high: int):
    return (_uniform_int(seed, field, low * 100, high * 100) / F.lit(100)).cast(schemas.MONEY)


def dense_ids(ids: DataFrame, column: str) -> tuple[DataFrame, int]:
    """``(rank, id)`` with rank 0..n-1 in id order, computed without a global window.

    Range partitions are drawn from a sample that can differ each time, so they
    are stored before they are counted and ranked.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    distinct = ids.select(F.col(column).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    ranged = distinct.repartitionByRange("_id").withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = {r["_pid"]: r["count"] for r in ranged.groupBy("_pid").count().collect()}
    offsets, total = {}, 0
    for pid in sorted(counts):
        offsets[pid] = total
        total += counts[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("_pid").orderBy("_id")) - 1
    ranked = ranged.select((F.element_at(offset_map, F.col("_pid")) + local).cast("long").alias("_rank"), "_id")
    return ranked, total


def _draw_ids(rows: DataFrame, ids: DataFrame, column: str, seed: int, field: str) -> DataFrame:
    ranked, total = dense_ids(ids, column)
    if total == 0:
        raise ValueError(f"no {column} values to draw from")
    draw = rows.withColumn("_draw", F.pmod(_h(seed, field), F.lit(total)).cast("long"))
    return draw.join(ranked.withColumnRenamed("_rank", "_draw"), "_draw", "left").drop("_draw").withColumnRenamed(
        "_id", column
    )


def _words(seed: int, field: str, count: int):
    """An invented sentence of ``count`` two-syllable words."""
    words = []
    for i in range(count):
        a = _pick(seed, f"{field}:{i}:a", SYLLABLES)
        b = _pick(seed, f"{field}:{i}:b", SYLLABLES)
        words.append(F.concat(a, b))
    sentence = F.concat_ws(" ", *words)
    return F.concat(F.upper(F.substring(sentence, 1, 1)), F.substr(sentence, F.lit(2)), F.lit("."))


def _time_before(seed: int, field: str, as_of: _dt.datetime):
    base = F.lit(as_of).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", -_uniform_int(seed, field, 1, _SECONDS_PER_YEAR), base)


def mock_loan_applications(
    spark: SparkSession, customers: DataFrame, products: DataFrame, n: int = 50, seed: int = 42, as_of=None
) -> DataFrame:
    """``n`` mock applications with ids 1..n (see the module notes for the domains)."""
    as_of = as_timestamp(as_of or _dt.datetime(2026, 1, 1))
    rows = spark.range(1, n + 1)
    rows = _draw_ids(rows, customers, "customer_id", seed, "application:customer_id")
    rows = _draw_ids(rows, products, "product_id", seed, "application:product_id")
    applied = _time_before(seed, "applied_at", as_of)
    span = F.timestamp_diff("SECOND", F.col("applied_at"), F.lit(as_of).cast("timestamp_ntz"))
    reviewed = F.when(
        F.pmod(_h(seed, "reviewed"), F.lit(5)) != 0,
        F.timestamp_add("SECOND", F.pmod(_h(seed, "reviewed_at"), span + 1), F.col("applied_at")),
    )
    out = rows.withColumn("applied_at", applied).select(
        F.col("id").alias("application_id"),
        "customer_id",
        "product_id",
        _cents(seed, "requested_amount", 1_000, 500_000).alias("requested_amount"),
        _uniform_int(seed, "credit_score", 300, 850).cast("int").alias("credit_score"),
        _cents(seed, "annual_income", 20_000, 200_000).alias("annual_income"),
        (_uniform_int(seed, "debt_to_income_ratio", 5, 65) / F.lit(100)).cast(schemas.RATIO).alias("debt_to_income_ratio"),
        _pick(seed, "employment_status", schemas.EMPLOYMENT_STATUS).alias("employment_status"),
        _pick(seed, "loan_status", schemas.LOAN_STATUS).alias("loan_status"),
        "applied_at",
        reviewed.alias("reviewed_at"),
    )
    return out


def mock_transactions(spark: SparkSession, customers: DataFrame, n: int = 200, seed: int = 42, as_of=None) -> DataFrame:
    """``n`` mock transactions with ids 1..n (see the module notes for the domains)."""
    as_of = as_timestamp(as_of or _dt.datetime(2026, 1, 1))
    rows = _draw_ids(spark.range(1, n + 1), customers, "customer_id", seed, "transaction:customer_id")
    kind = _pick(seed, "transaction_type", schemas.TRANSACTION_TYPE)
    merchant = F.concat(
        F.initcap(F.concat(_pick(seed, "m1", SYLLABLES), _pick(seed, "m2", SYLLABLES))),
        F.lit(" "),
        _pick(seed, "m3", COMPANY_SUFFIXES),
    )
    return rows.withColumn("transaction_type", kind).select(
        F.col("id").alias("transaction_id"),
        "customer_id",
        "transaction_type",
        _cents(seed, "amount", 10, 50_000).alias("amount"),
        _cents(seed, "balance_after", 0, 100_000).alias("balance_after"),
        F.lit("USD").alias("currency"),
        _pick(seed, "status", schemas.TRANSACTION_STATUS).alias("status"),
        F.when(F.col("transaction_type").isin("payment", "refund"), merchant).alias("merchant"),
        _words(seed, "description", 6).alias("description"),
        _time_before(seed, "created_at", as_of).alias("created_at"),
    )
