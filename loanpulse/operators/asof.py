"""As-of lookup: for each left row, the latest right row at or before its time.

Spark has no native as-of join. This one is composed from windows and
aggregations whose partitions stay bounded even when one key (for example a
corporate customer) owns a large share of the right side:

1. **Same day.** Left and right rows are unioned and windowed per
   ``(key, day)``: the last right row seen in time order (right rows sort
   before left rows at the same instant, so the bound is inclusive). A
   partition holds one key's rows of one day.
2. **Earlier days.** The right side is reduced to its last row per
   ``(key, day)`` with an aggregation (partial, so hot keys are combined
   map-side). Those daily rows and the distinct ``(key, day)`` pairs of the
   left side are windowed per key, which holds at most one row per calendar
   day and key, to carry the last earlier day forward.
3. The day result wins; otherwise the carried earlier-day row applies.

Ordering among right rows is ``(time, tie_break)``: the greatest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tie_break: str,
    payload: list[str],
) -> DataFrame:
    """Left rows with non-null key and time, plus ``payload`` of the matching right row.

    Returns ``left`` columns plus ``payload`` columns (null when no right row
    of the same key is at or before ``left_time``). Left columns travel through
    the windows as one struct, so no join back to ``left`` is needed.
    """
    value_fields = [right_time, tie_break] + [p for p in payload if p not in (right_time, tie_break)]
    left_struct_type = left.select(F.struct(*[F.col(c) for c in left.columns]).alias("l")).schema["l"].dataType
    match_type = right.select(F.struct(*[F.col(c) for c in value_fields]).alias("m")).schema["m"].dataType

    lft = left.select(
        F.col(key).alias("_k"),
        F.to_date(F.col(left_time)).alias("_day"),
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("long").alias("_tb"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
        F.lit(None).cast(match_type).alias("_m"),
    ).where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    rgt = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.to_date(F.col(right_time)).alias("_day"),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(tie_break).cast("long").alias("_tb"),
        F.lit(None).cast(left_struct_type).alias("_l"),
        F.struct(*[F.col(c) for c in value_fields]).alias("_m"),
    )

    # 1. same-day match, windowed per (key, day)
    w_day = (
        Window.partitionBy("_k", "_day")
        .orderBy("_t", "_side", "_tb")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = (
        lft.unionByName(rgt)
        .withColumn("_same", F.last("_m", ignorenulls=True).over(w_day))
        .where(F.col("_side") == 1)
        .select("_l", "_k", "_day", "_same")
    )

    # 2. last right row of each earlier day, carried forward per key over days
    daily_last = rgt.groupBy("_k", "_day").agg(F.max("_m").alias("_m")).withColumn("_side", F.lit(1))
    left_days = lft.select("_k", "_day").distinct().withColumn("_m", F.lit(None).cast(match_type)).withColumn(
        "_side", F.lit(0)
    )
    w_key = (
        Window.partitionBy("_k")
        .orderBy("_day", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        left_days.unionByName(daily_last)
        .withColumn("_prev", F.last("_m", ignorenulls=True).over(w_key))
        .where(F.col("_side") == 0)
        .select("_k", "_day", "_prev")
    )

    matched = same_day.join(carried, ["_k", "_day"], "left").withColumn(
        "_match", F.coalesce("_same", "_prev")
    )
    return matched.select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_match.{p}").alias(p) for p in payload],
    )
