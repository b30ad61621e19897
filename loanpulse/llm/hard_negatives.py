"""Mine hard negatives: vectors of another label that score close below an anchor's positives.

Searching by inner product, in the manner of LEMP: vectors lie in buckets of
similar length, longest first. What a row must score to matter to an anchor gives,
for a bucket of known greatest length, an upper limit for the angle between
the two. That angle leaves a range of feasible values in every coordinate. A
bucket holds a sorted list of values per coordinate, so the ranges of the
anchor's *focus* coordinates, where it is largest, cut candidate sets out of these
lists; rows in all of them are then scored exactly.

Buckets are searched in waves, each several times as large as all before. After
a wave, the scores found so far become the least that later rows must
reach. Where an anchor's ranges exclude little, as between unrelated vectors of
many dimensions, its whole bucket is scored in one matrix product. Nothing is
approximate.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir, fresh_subdir

#: Components are scored as whole numbers of this fraction of one.
SCALE = 256
#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows of a bucket, and anchors that are searched together.
BUCKET_ROWS, BLOCK_ANCHORS = 5000, 4096
#: Anchors whose scores with a bucket are held at once.
SCORED_ANCHORS = 256
#: Coordinates whose lists are intersected, and the share of a bucket that makes this worthwhile.
FOCUS, WORTHWHILE = 4, 0.2
#: Each wave takes so many times the buckets of all waves before.
WAVE = 16
#: Bytes of anchors that are broadcast at once.
BROADCAST_BYTES = 8 << 20

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of whole numbers in the smallest type that holds them; shorter vectors end in zeros."""
    width = max(map(len, vectors))
    rows = np.stack([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in vectors])
    return rows.astype(np.promote_types(np.min_scalar_type(rows.min(initial=0)), np.min_scalar_type(-1 - rows.max(initial=0))))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


# ------------------------------------------------------------ one bucket


def _pack_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for at in range(0, len(batch), BUCKET_ROWS):
            part = batch.iloc[at : at + BUCKET_ROWS]
            vectors = _matrix(part["v"])
            lengths = _lengths(vectors)
            shares = (vectors / np.maximum(lengths, 1e-9)[:, None]).T.astype(np.float32)
            order = np.argsort(shares, axis=1).astype(np.uint16)
            arrays = {"ids": part["vec_id"].to_numpy(np.int64), "labels": part["label"].to_numpy(np.int64), "vectors": vectors}
            rows.append((int(part["part"].iloc[0]), _packed(**arrays, order=order, values=np.take_along_axis(shares, order.astype(np.int64), axis=1), longest=lengths.max())))
        yield pd.DataFrame(rows, columns=["part", "bucket"])


def _feasible(bucket: dict, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Focus coordinates of each anchor, and where the feasible values begin and end in their sorted lists.

    A row that scores ``least`` has at most the angle arccos(least / (both lengths)) to
    the anchor, and so has each of its coordinates to the anchor's.
    """
    lengths = np.maximum(_lengths(anchors), 1e-9)
    cosine = least / (lengths * max(float(bucket["longest"]), 1e-9))
    reach = np.where(cosine > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi) + 1e-4
    shares = anchors / lengths[:, None]
    focus = np.argsort(-np.abs(shares), axis=1)[:, :FOCUS]
    angle = np.arccos(np.clip(np.take_along_axis(shares, focus, axis=1), -1, 1))
    lowest = np.cos(np.minimum(np.pi, angle + reach[:, None]))
    highest = np.cos(np.maximum(0, angle - reach[:, None]))
    begin, end = np.zeros_like(focus), np.zeros_like(focus)
    for coordinate in np.unique(focus):
        here = focus == coordinate
        begin[here] = np.searchsorted(bucket["values"][coordinate], lowest[here] - 1e-6, "left")
        end[here] = np.searchsorted(bucket["values"][coordinate], highest[here] + 1e-6, "right")
    end[cosine > 1 + 1e-9] = 0
    return focus, begin, np.maximum(begin, end)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where it holds every sum, else in integers."""
    if _lengths(anchors).max(initial=0) * _lengths(rows).max(initial=0) < 1 << 52:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _first_in_windows(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> Iterator[tuple]:
    """For every anchor and window, the ``most`` allowed rows of highest score, ties by smaller id."""
    for window in range(low.shape[1]):
        fits = allowed & (scores >= low[:, window, None]) & (scores <= high[:, window, None])
        if fits.shape[1] > most:
            least = np.partition(np.where(fits, scores, _LOWEST), -most, axis=1)[:, -most]
            fits &= scores >= least[:, None]
        anchor, row = np.nonzero(fits)
        order = np.lexsort((ids[row], -scores[anchor, row], anchor))
        anchor, row = anchor[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        anchor, row = anchor[rank < most], row[rank < most]
        yield anchor, window, ids[row], scores[anchor, row]


def _searched(bucket: dict, block: dict, same_label: bool, most: int) -> Iterator[pd.DataFrame]:
    width = min(bucket["vectors"].shape[1], block["vectors"].shape[1])
    vectors, anchors = bucket["vectors"][:, :width], block["vectors"][:, :width]
    ids, labels, low, high = bucket["ids"], bucket["labels"], block["low"], block["high"]
    focus, begin, end = _feasible(bucket, anchors, np.where(low <= high, low, _HIGHEST).min(axis=1).astype(np.float64))
    feasible = (end - begin).min(axis=1)

    def found(at: np.ndarray, rows: np.ndarray | slice) -> Iterator[pd.DataFrame]:
        allowed = (labels[rows] == block["labels"][at, None]) == same_label
        allowed &= ids[rows] != block["ids"][at, None]
        for anchor, window, row_ids, scores in _first_in_windows(_scores(anchors[at], vectors[rows]), allowed, ids[rows], low[at], high[at], most):
            yield pd.DataFrame({"anchor_id": block["ids"][at][anchor], "window": window, "row_id": row_ids, "score": scores})

    few = feasible < WORTHWHILE * len(ids)
    for at in np.flatnonzero(few & (feasible > 0)):
        sets = [bucket["order"][c, b:e] for c, b, e in zip(focus[at], begin[at], end[at], strict=True)]
        rows = min(sets, key=len)
        for other in sets:
            if len(rows) and other is not rows and len(other) < len(ids):
                held = np.zeros(len(ids), bool)
                held[other] = True
                rows = rows[held[rows]]
        if len(rows):
            yield from found(np.array([at]), rows)
    many = np.flatnonzero(~few)
    for at in range(0, len(many), SCORED_ANCHORS):
        yield from found(many[at : at + SCORED_ANCHORS], slice(None))


# ------------------------------------------------------------ all buckets


def _pack_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    windows = max(map(len, rows["low"]))
    padded = {k: np.stack([np.pad(np.asarray(x, np.int64), (0, windows - len(x)), constant_values=fill) for x in rows[k]]) for k, fill in (("low", 1), ("high", 0))}
    data = _packed(ids=rows["vec_id"].to_numpy(np.int64), labels=rows["label"].to_numpy(np.int64), vectors=_matrix(rows["v"]), **padded)
    return pd.DataFrame([(int(rows["block"].iloc[0]), data)], columns=["block", "anchors"])


def _search(index: DataFrame, parts: int, anchors: DataFrame, windows: DataFrame, most: int, same_label: bool) -> DataFrame:
    """``(anchor_id, window, row_id, score)``: the best ``most`` rows of every anchor's windows.

    ``windows`` holds ``(anchor_id, window, low, high)`` with windows numbered from
    0 per anchor; ``same_label`` says whether rows of the anchor's label or of others count.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket, block in zip(batch["bucket"], batch["anchors"], strict=True):
                yield from _searched(_unpacked(bucket), _unpacked(block), same_label, most)

    n_blocks = 1 + anchors.count() // BLOCK_ANCHORS
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    best, begin, end = None, 0, 1
    while begin < parts:
        listed = windows.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "low", "high"))).alias("w"))
        given = anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).select("vec_id", "label", "v", F.col("w.low").alias("low"), F.col("w.high").alias("high"), block.alias("block"))
        blocks = given.groupBy("block").applyInPandas(_pack_anchors, "block int, anchors binary").checkpoint()
        wave = index.where(F.col("part").between(begin, end - 1)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        if (blocks.agg(F.sum(F.octet_length("anchors"))).first()[0] or 0) <= BROADCAST_BYTES:
            pairs = wave.join(F.broadcast(blocks), "block")
        else:
            pairs = wave.join(blocks.withColumn("part", F.explode(F.sequence(F.lit(begin), F.lit(min(parts, end) - 1)))), ["block", "part"])
        found = pairs.select("bucket", "anchors").mapInPandas(search, "anchor_id long, window int, row_id long, score long")
        found = found if best is None else best.unionByName(found)
        best = found.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank").checkpoint()
        begin, end = end, end * (1 + WAVE)
        if begin < parts:
            full = best.groupBy("anchor_id", "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == most).drop("n")
            windows = windows.join(full, ["anchor_id", "window"], "left").select("anchor_id", "window", F.coalesce("least", "low").alias("low"), "high").checkpoint()
    return best


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A score is the inner product of two vectors of whole numbers, floor(``SCALE`` * x) of
    each component x, and must fit in 64 bits. The positives of an anchor are the
    ``POSITIVES`` other rows of its label that score highest with it. For each, the
    result holds the ``NEGATIVES`` highest rows of other labels between ``LEAST_PERCENT``
    and ``MOST_PERCENT`` of the positive's score, ranked from 1; ties go to the
    smaller id. There are fewer where fewer exist.

    ``vectors`` has ``vec_id`` and ``label`` (integers) and ``embedding`` (an array of
    numbers); other columns are ignored. ``is_anchor`` is a condition on these
    columns. Rows with a null in any of them, or with a null or non-finite component, take no part. Of
    rows that repeat an id, the greatest by label and vector counts. Where
    vectors differ in size, the missing components are zeros. An empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("r"))
    rows = rows.groupBy("vec_id").agg(F.max("r").alias("r")).select("vec_id", "r.*").checkpoint()

    parts = 1 + rows.count() // BUCKET_ROWS
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    by_length = rows.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    folder = fresh_subdir(spark, "length-buckets")
    by_length.select("vec_id", "label", "v", F.spark_partition_id().alias("part")).mapInPandas(_pack_buckets, "part int, bucket binary").write.parquet(folder)
    index = spark.read.schema("part int, bucket binary").parquet(folder)
    parts = 1 + (index.agg(F.max("part")).first()[0] or 0)

    anchors = rows.where("anchor").select("vec_id", "label", "v").checkpoint()
    anywhere = anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(0).alias("window"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high"))
    positives = _search(index, parts, anchors, anywhere, POSITIVES, same_label=True)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")) - 1
    positives = positives.select("anchor_id", place.alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    low = F.ceil(F.col("positive_score").cast("decimal(38,0)") * LEAST_PERCENT / 100).cast("long")
    high = F.floor(F.col("positive_score").cast("decimal(38,0)") * MOST_PERCENT / 100).cast("long")
    between = positives.select("anchor_id", "window", low.alias("low"), high.alias("high"))
    negatives = _search(index, parts, anchors, between, NEGATIVES, same_label=False)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return (
        negatives.withColumn("rank", rank)
        .join(positives, ["anchor_id", "window"])
        .select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
