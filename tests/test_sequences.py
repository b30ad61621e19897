"""Skew-safe sequence operators against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from loanpulse.operators.sequences import previous_in_group, trailing_30d_counts


def _rows():
    # Made-up event rows: one busy key, exact 30-day boundaries, same-instant peers, null values.
    rng = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    rows = []
    rid = 0
    for key, count in ((1, 400), (2, 30), (3, 5)):
        for _ in range(count):
            rid += 1
            t = base + dt.timedelta(seconds=rng.randrange(0, 120 * 86400))
            rows.append((rid, key, t, rng.choice([None, 10, 11, 12, 13])))
    anchor = base + dt.timedelta(days=50, hours=7)
    for offset in (dt.timedelta(0), dt.timedelta(days=30), dt.timedelta(days=30, microseconds=-1), dt.timedelta(0)):
        rid += 1
        rows.append((rid, 4, anchor - offset, 20 + rid % 3))
    rows.append((rid + 1, None, anchor, 1))
    rows.append((rid + 2, 4, None, 1))
    return rows


def test_trailing_30d_counts_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v long")
    got = {r["id"]: (r["n_30d"], r["distinct_30d"]) for r in trailing_30d_counts(df, "k", "t", "v").collect()}
    expected = {}
    for rid, k, t, _ in rows:
        if k is None or t is None:
            continue
        window = [r for r in rows if r[1] == k and r[2] is not None and t - dt.timedelta(days=30) < r[2] <= t]
        expected[rid] = (len(window), len({r[3] for r in window if r[3] is not None}))
    assert got == expected


def test_previous_in_group_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t timestamp_ntz, v long")
    got = {r["id"]: r["prev_id"] for r in previous_in_group(df, "k", "t", "id", ["v"]).collect()}
    expected = {}
    for rid, k, t, _ in rows:
        if k is None or t is None:
            continue
        earlier = [r for r in rows if r[1] == k and r[2] is not None and (r[2], r[0]) < (t, rid)]
        expected[rid] = max(earlier, key=lambda r: (r[2], r[0]))[0] if earlier else None
    assert got == expected
