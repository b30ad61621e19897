"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

pytest.importorskip("loanpulse.llm")

from loanpulse.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, v string"


def _expected(rows) -> list[tuple]:
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for a, anchor, label in (r for r in kept if r[0] % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(anchor, v, strict=False)) for i, v, _ in kept}
        of = {i: other for i, _, other in kept}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if of[i] == label and i != a][:5]:
            close = [i for i in order if of[i] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            result += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(close, 1)]
    return sorted(result)


def _rows(kind: str) -> list[tuple]:
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 12))
    if kind == "clustered":  # most rows score far below an anchor's own cluster, so that their coordinates rule them out
        centres = 9 * np.eye(12)[draw.integers(0, 12, 300)]
        vectors = centres + 0.6 * vectors * (1 + draw.integers(0, 3, 300))[:, None]
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 3)), "other") for i, v in enumerate(vectors)]
    rows[40:60] = [(i, rows[40][1], i % 2, "copy") for i in range(40, 60)]
    odd = [(300, None, 1), (310, [1.0, None], 1), (320, [float("nan")] * 12, 1), (330, [float("inf")] * 12, 0), (340, [1.0] * 12, None), (350, [0.0] * 12, 1), (360, [2.0, 1.0], 2), (370, [], 0)]
    return rows + [(*r, "odd") for r in odd]


@pytest.mark.parametrize("kind", ["spread", "clustered"])
def test_negatives_match_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "WAVE", 2)
    rows = _rows(kind)
    given = spark.createDataFrame(rows + rows[:20], ROWS)
    assert sorted(tuple(r) for r in hard_negatives.hard_negatives(given, F.col("vec_id") % 10 == 0).collect()) == _expected(rows)


def test_intersected_lists_lose_nothing(monkeypatch):
    rows = [r for r in _rows("clustered") if r[0] < 300]
    table = pd.DataFrame({"part": 0, "vec_id": [r[0] for r in rows], "label": [r[2] for r in rows], "v": [np.floor(256 * np.array(r[1])).astype(np.int64) for r in rows]})
    bucket = hard_negatives._unpacked(next(hard_negatives._pack_buckets(iter([table])))["bucket"][0])
    anchors = table.iloc[::10].assign(block=0, low=[[7_000_000 - 90_000 * k, 0] for k in range(30)], high=[[1 << 40, -1]] * 30)
    block = hard_negatives._unpacked(hard_negatives._pack_anchors(anchors)["anchors"][0])
    _, begin, end = hard_negatives._feasible(bucket, block["vectors"], block["low"][:, 0].astype(float))
    assert (end - begin).min(axis=1).mean() < 100
    found = []
    for share in (0, 1.1):
        monkeypatch.setattr(hard_negatives, "WORTHWHILE", share)
        parts = [tuple(r) for part in hard_negatives._searched(bucket, block, False, 5) for r in part.to_numpy().tolist()]
        found.append(sorted(parts))
    assert found[0] == found[1] and len(found[0]) > 20


def test_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame(_rows("spread"), ROWS), F.lit(False)).count() == 0
