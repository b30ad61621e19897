"""Near-duplicate documents through an LSH forest over MinHash signatures.

Two documents are linked when their sets of five-word shingles (see
:mod:`loanpulse.llm.shingles`) overlap by at least ``MIN_SIMILARITY`` percent of
their union; documents linked directly or through others form a group. The
steps:

1. One pass over the texts gives every document its set size, a fingerprint of
   the set and ``SIGNATURE`` minimum hashes. Documents with equal fingerprints
   have equal sets and go on as one.
2. Each tree of the forest reads the signature in an order of its own. Documents
   that share a tree's first values form a region; a region with more than
   ``REGION_ROWS`` documents is split at greater depth, as deep as it takes, and
   documents alike at full depth are dealt over salted parts.
3. Candidates are the neighbours in a region's sorted order (longest common
   prefix) and the region's centres, at every depth that it was split: the members
   that share most regions over all trees. Edited copies of one text agree with
   the text itself more than with each other, so centres join groups of any size
   with a number of candidates that grows with the documents, not with pairs.
4. Candidates whose signatures rule the similarity out are dropped, the others
   are confirmed on their full sets, and links become groups.
5. A search over the sets themselves finds what the forest missed. Shingles have one order for all
   documents, rare ones first, and two similar sets share a shingle among the
   first 15 percent of each. Only shingles that occur in several groups matter
   then. Their holders are first compared with the holder that has the fewest rare
   shingles, which is the original among edited copies; holders that are in
   different groups even after that are compared pair by pair. Step 4's test on
   signatures applies here too; it drops a few in a million pairs at the threshold.

Null texts and texts without a word have an empty set and are never
linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir, fresh_subdir
from loanpulse.llm.shingles import Shingler, mixed
from loanpulse.llm.sizes import broadcast_if_small, is_small
from loanpulse.operators.components import connected_components
from loanpulse.sinks.publish import remove_own_path

#: Percent of the union that two linked documents share at least.
MIN_SIMILARITY = 85
#: Minimum hashes per document; every tree starts with three of its own.
SIGNATURE = 64
TREES = 21
#: Signature values that a region's members share, from shallow to deep.
DEPTHS = (3, 5, 8)
#: Documents in a region that is not split further.
REGION_ROWS = 1000
#: Centres of a region, each from its own share of the members.
CENTRES = 4
#: Following documents in a region's order that each document is compared with.
NEIGHBOURS = 4
#: Equal signature values below which a pair is ruled out (4.5 standard deviations below the threshold).
LEAST_AGREEING = 41
#: Documents whose shingles tell which ones are frequent, and how many of these are put last.
SAMPLED, FREQUENT = 2000, 50_000

#: Texts whose shingles a task holds at once.
PIECE_ROWS = 500

_MULTIPLIER = np.random.default_rng(7).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at : at + 2048, None] * _MULTIPLIER).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches: what is made of a text's shingles can be larger than the text."""
    for batch in batches:
        for at in range(0, len(batch), PIECE_ROWS):
            yield batch.iloc[at : at + PIECE_ROWS]


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in _pieces(batches):
        sizes, prints, signatures = [], [], []
        for s in shingler.sets(batch["text"].tolist()):
            sizes.append(len(s))
            prints.append(s.sum(dtype=np.uint64).tobytes() + mixed(s).sum(dtype=np.uint64).tobytes() if len(s) else None)
            signatures.append(_signature(s) if len(s) else None)
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_shingles": sizes, "set_print": prints, "signature": signatures})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shingler = Shingler()
    for batch in _pieces(batches):
        sets = [s.view(np.int64) for s in shingler.sets(batch["text"].tolist())]
        yield pd.DataFrame({"id": batch["doc_id"].array, "shingles": sets})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per row of ``documents``.

    component_id is the smallest doc_id of the document's group, itself
    included; the document with that id is kept. Rows that repeat an id count
    as one document. A null id is in no group: component_id is null and the row
    is kept. Needs the columns ``doc_id`` (integer) and ``text``; others are
    ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInPandas(_describe, "doc_id long, n_shingles long, set_print binary, signature array<int>").checkpoint()
    distinct = (
        described.where("set_print IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("set_print")
        .agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("id"))
        .checkpoint()
    )
    pairs = _agreeing(_candidates(distinct.select("id", "signature")), distinct).checkpoint()
    labels = _merged(distinct.select("id", F.col("id").alias("component")), _confirmed(pairs, texts))
    groups = _with_missed_links(labels, distinct, texts)
    labelled = distinct.join(groups, "id").select("set_print", F.col("component").alias("component_id"))
    alone = F.when(F.col("component_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        described.drop("signature")
        .join(labelled, "set_print", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay when each group keeps one document; columns are unchanged.

    Of rows that repeat an id, one stays. Rows with a null id all stay.
    """
    kept = near_duplicate_groups(documents).where("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_kept")).distinct()
    once = Window.partitionBy("_kept").orderBy("_kept")
    found = documents.join(kept, F.col("doc_id") == F.col("_kept")).withColumn("_row", F.row_number().over(once)).where("_row = 1")
    return found.select(*(F.col(f"`{c}`") for c in documents.columns)).unionByName(documents.where("doc_id IS NULL"))


def _orders() -> list[list[int]]:
    """The signature positions that each tree reads first: three of its own, then others."""
    own = [list(range(t * DEPTHS[0], (t + 1) * DEPTHS[0])) for t in range(TREES)]
    rest = np.random.default_rng(11)
    return [o + [int(x) for x in rest.permutation([i for i in range(SIGNATURE) if i not in o])[: DEPTHS[-1] - len(o)]] for o in own]


def _candidates(documents: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, a < b, of neighbours and centres in all regions.

    Only documents that share a region go on with their signature values; the
    others are told apart by the region's hash alone.
    """
    orders = F.array(*(F.array(*map(F.lit, order)) for order in _orders()))

    def path(tree: str, depth: int) -> Column:
        return F.transform(F.slice(F.element_at(orders, F.col(tree) + 1), 1, depth), lambda at: F.element_at("signature", at + 1))

    rows = documents.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    settled, centres = [], []
    popularity = None
    for depth in DEPTHS:
        rows = rows.select("id", "tree", F.xxhash64("tree", path("tree", depth)).alias("region"))
        sizes = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = rows.join(sizes, "region").checkpoint()
        if popularity is None:
            popularity = rows.groupBy("id").agg(F.sum("n").alias("popularity")).checkpoint()
        share = F.pmod(F.xxhash64("id"), F.lit(CENTRES))
        top = rows.join(popularity, "id").groupBy("region", share).agg(F.max_by("id", F.struct("popularity", "id")).alias("b")).select("region", "b")
        centres.append(rows.join(top, "region").select(F.col("id").alias("a"), "b"))
        last = depth == DEPTHS[-1]
        settled.append(rows if last else rows.where(F.col("n") <= REGION_ROWS))
        rows = rows.where(F.col("n") > REGION_ROWS)
        if last or rows.isEmpty():
            break
        rows = rows.drop("region", "n").join(documents, "id")
    salt = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.floor(F.col("n") / REGION_ROWS)))
    order = Window.partitionBy("region", "salt").orderBy("path", "id")
    near = F.array(*(F.lead("id", k).over(order) for k in range(1, NEIGHBOURS + 1)))
    found = []
    for part in settled:
        sorted_by = part.join(documents, "id").select("id", "region", salt.alias("salt"), path("tree", DEPTHS[-1]).alias("path"))
        found.append(sorted_by.select(F.col("id").alias("a"), near.alias("near")).select("a", F.explode("near").alias("b")))
    pairs = found[0]
    for more in [*found[1:], *centres]:
        pairs = pairs.unionByName(more)
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _agreeing(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs whose signatures do not rule the similarity out."""
    left = documents.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    right = documents.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
    equal = F.size(F.filter(F.zip_with("sa", "sb", lambda x, y: x == y), lambda same: same))
    return pairs.join(left, "a").join(right, "b").where(equal >= LEAST_AGREEING).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    # Where the ids can go to the texts, the texts themselves are not shuffled.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    sets = texts.join(broadcast_if_small(needed), "doc_id", "left_semi").mapInPandas(_shingle_sets, "id long, shingles array<long>").checkpoint()
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= MIN_SIMILARITY * union).select("a", "b")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) with the components joined that ``links`` (a, b) connect."""
    left = labels.select(F.col("id").alias("a"), F.col("component").alias("ca"))
    right = labels.select(F.col("id").alias("b"), F.col("component").alias("cb"))
    edges = links.join(left, "a").join(right, "b").where("ca <> cb").select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct()
    joined = connected_components(edges).withColumnRenamed("component", "joined")
    return labels.join(joined, F.col("component") == F.col("node"), "left").select("id", F.coalesce("joined", "component").alias("component")).checkpoint()


def _frequent_shingles(texts: DataFrame, ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that several documents of a sample of ``ids`` hold, and in how many."""
    sampled = ids.sample(min(1.0, SAMPLED / max(1, ids.count())), seed=5)
    sample = texts.join(F.broadcast(sampled), "doc_id", "left_semi")
    counts = sample.mapInPandas(_shingle_sets, "id long, shingles array<long>").select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    rows = counts.where("count > 1").orderBy(F.desc("count"), "shingle").limit(FREQUENT).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["count"].to_numpy(np.int64)[order]


def _first_shingles(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, shingle, n, rare, rest)``: the shingles of which similar sets share one, the set's size and its rare shingles.

    Holds the documents in ``ids`` at least: if these are too many to go to the texts, it
    holds all documents, because shuffling the texts takes more space than a few more shingles.

    ``rest`` counts the set's shingles from this one on. All that two sets have in common
    comes from the first shared shingle on, so ``rest`` there is the most that they can share.
    """
    frequent, counts = _frequent_shingles(texts, ids)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in _pieces(batches):
            taken, sizes, rare, rest = [], [], [], []
            for s in shingler.sets(batch["text"].tolist()):
                rank = np.zeros(len(s), np.int64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    rank = np.where(frequent[at] == s, counts[at], 0)
                least_shared = (MIN_SIMILARITY * len(s) + 99) // 100
                taken.append(s[np.argsort(rank, kind="stable")[: len(s) - least_shared + 1]] if len(s) else s)
                sizes.append(len(s))
                rare.append(int((rank == 0).sum()))
                rest.append(len(s) - np.arange(len(taken[-1])))
            each = [len(t) for t in taken]
            columns = {"id": batch["doc_id"].to_numpy(), "n": np.array(sizes, np.int64), "rare": np.array(rare, np.int64)}
            repeated = {k: np.repeat(v, each) for k, v in columns.items()}
            made = {"shingle": np.concatenate([*taken, np.zeros(0, np.uint64)]).view(np.int64), "rest": np.concatenate([*rest, np.zeros(0, np.int64)])}
            yield pd.DataFrame(repeated | made)

    wanted = texts.join(F.broadcast(ids), "doc_id", "left_semi") if is_small(ids) else texts.where("doc_id IS NOT NULL")
    return wanted.mapInPandas(first, "id long, n long, rare long, shingle long, rest long")


def _with_missed_links(labels: DataFrame, documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``labels`` after a search over the sets for similar documents in different components."""
    folder = fresh_subdir(texts.sparkSession, "first-shingles")
    _first_shingles(texts, labels.select(F.col("id").alias("doc_id"))).write.option("compression", "zstd").parquet(folder)
    held = texts.sparkSession.read.parquet(folder)
    # Similar sets share this part of both sizes together; in the smaller set, as much must be left.
    early = (100 + MIN_SIMILARITY) * F.col("rest") >= 2 * MIN_SIMILARITY * F.col("n")

    def crossing(held: DataFrame, labels: DataFrame) -> DataFrame:
        """What is held by several components, with the components."""
        labelled = held.join(broadcast_if_small(labels), "id")
        shared = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(early).alias("any")).where("low < high AND any").select("shingle")
        return labelled.join(broadcast_if_small(shared.checkpoint()), "shingle").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return _merged(labels, _confirmed(_agreeing(ordered, documents).checkpoint(), texts))

    open_ends = crossing(held, labels)
    remove_own_path(texts.sparkSession, folder)
    if open_ends.isEmpty():
        return labels
    centre = F.min_by(F.struct("id", "component"), F.struct(F.col("rare") / F.col("n"), "id")).alias("centre")
    centres = open_ends.groupBy("shingle").agg(centre)
    labels = linked(open_ends.join(centres, "shingle").where("component <> centre.component").select(F.col("id").alias("a"), F.col("centre.id").alias("b")))
    open_ends = crossing(open_ends.drop("component"), labels)
    if open_ends.isEmpty():
        return labels
    left = open_ends.where(early).select("shingle", F.col("id").alias("a"), F.col("n").alias("na"), F.col("rest").alias("ra"), F.col("component").alias("ca"))
    right = open_ends.select("shingle", F.col("id").alias("b"), F.col("n").alias("nb"), F.col("rest").alias("rb"), F.col("component").alias("cb"))
    sizes = (F.col("na") <= F.col("nb")) & (100 * F.col("na") >= MIN_SIMILARITY * F.col("nb")) & (F.col("ca") != F.col("cb"))
    enough = (100 + MIN_SIMILARITY) * F.least("ra", "rb") >= MIN_SIMILARITY * (F.col("na") + F.col("nb"))
    return linked(left.join(right, "shingle").where(sizes & enough).select("a", "b"))
