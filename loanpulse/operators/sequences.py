"""Per-customer sequence operators whose partitions stay bounded under skew.

A plain window ``PARTITION BY customer_id`` sends all of one customer's rows
to one task, which does not scale when a single customer holds a large share
of the rows. These operators split the work by calendar day instead:

* :func:`previous_in_group` - the previous row of the same key in
  ``(time, tie)`` order. Inside a day, a window per ``(key, day)`` finds it;
  for the first row of a day, the last row of the key's previous active day
  comes from a per-``(key, day)`` aggregate, windowed per key over at most one
  row per calendar day.
* :func:`trailing_30d_counts` - for every row, rows of the same key in the
  30 days up to it and their distinct values of one column. The interval
  ``(t - 30 days, t]`` is split into the rest of the row's own day (window per
  ``(key, day)``), the 29 whole days before it (range window over one row per
  key and day) and the part of the boundary day after ``t - 30 days``
  (window per ``(key, day)`` over two days' rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day_micros(ts: str):
    """Microseconds since midnight of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.to_date(F.col(ts)).cast("timestamp_ntz"), F.col(ts))


def previous_in_group(df: DataFrame, key: str, time: str, tie: str, payload: list[str]) -> DataFrame:
    """``df`` plus ``prev_<c>`` for ``c`` in ``[time, tie] + payload`` (null for a key's first row).

    Rows with a null key or time are dropped.
    """
    fields = [time, tie] + [p for p in payload if p not in (time, tie)]
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_day", F.to_date(F.col(time)))
    row_struct = F.struct(*[F.col(c).alias(c) for c in fields])

    in_day = Window.partitionBy(key, "_day").orderBy(time, tie)
    rows = rows.withColumn("_prev_same_day", F.lag(row_struct).over(in_day))

    daily_last = rows.groupBy(key, "_day").agg(F.max(row_struct).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    carried = daily_last.select(key, "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))

    out = rows.join(carried, [key, "_day"], "left").withColumn(
        "_prev", F.coalesce("_prev_same_day", "_prev_day_last")
    )
    return out.select(
        *[F.col(c) for c in df.columns],
        *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in fields],
    )


def trailing_30d_counts(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``df`` plus ``n_30d`` and ``distinct_30d`` over rows of the same key in ``(time - 30d, time]``.

    Rows at the same instant count for each other. Nulls of ``value`` are not
    counted as distinct values. Rows with a null key or time are dropped.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        *[F.col(c) for c in df.columns],
        F.to_date(F.col(time)).alias("_day"),
        _day_micros(time).alias("_tod"),
    )

    # 1. same day, up to and including the row's instant (peers included)
    same_day = Window.partitionBy(key, "_day").orderBy("_tod").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_n_same", F.count(F.lit(1)).over(same_day)).withColumn(
        "_v_same", F.collect_set(value).over(same_day)
    )

    # 2. the 29 whole days before the row's day
    daily = rows.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.collect_set(value).alias("_vals"))
    previous_days = Window.partitionBy(key).orderBy(F.unix_date("_day")).rangeBetween(-29, -1)
    middle = daily.select(
        key,
        "_day",
        F.coalesce(F.sum("_n").over(previous_days), F.lit(0)).alias("_n_mid"),
        F.array_distinct(F.flatten(F.collect_list("_vals").over(previous_days))).alias("_v_mid"),
    )
    rows = rows.join(middle, [key, "_day"], "left")

    # 3. the boundary day (30 days before), after the row's time of day
    row_cols = [c for c in rows.columns]
    lookups = rows.select(
        F.col(key).alias("_k"),
        F.date_sub("_day", 30).alias("_bday"),
        F.col("_tod").alias("_btod"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(rows.schema[value].dataType).alias("_bval"),
        F.struct(*[F.col(c) for c in row_cols]).alias("_row"),
    )
    targets = rows.select(
        F.col(key).alias("_k"),
        F.col("_day").alias("_bday"),
        F.col("_tod").alias("_btod"),
        F.lit(1).alias("_side"),
        F.col(value).alias("_bval"),
        F.lit(None).cast(lookups.schema["_row"].dataType).alias("_row"),
    )
    later_first = (
        Window.partitionBy("_k", "_bday")
        .orderBy(F.col("_btod").desc(), F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    edge = (
        lookups.unionByName(targets)
        .withColumn("_n_edge", F.sum("_side").over(later_first))
        .withColumn("_v_edge", F.collect_set(F.when(F.col("_side") == 1, F.col("_bval"))).over(later_first))
        .where(F.col("_side") == 0)
    )
    out = edge.select("_row.*", "_n_edge", "_v_edge")
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_n_same") + F.col("_n_mid") + F.col("_n_edge")).cast("long").alias("n_30d"),
        F.size(F.array_distinct(F.concat("_v_same", F.coalesce("_v_mid", F.array()), "_v_edge"))).cast("long").alias(
            "distinct_30d"
        ),
    )
