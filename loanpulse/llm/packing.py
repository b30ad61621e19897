"""Pack tokenised documents into training sequences with a steady mixture of sources.

Sources wait in queues, and a deficit round-robin fills windows of many
sequences from them: a window takes from each queue its share of the tokens, and
the fraction of a token that a share leaves over is carried to the next window.
With shares in proportion to the queues' sizes, the tokens that a queue has
given after w windows are a closed formula of w. Every document can therefore
compute its place from its queue's running total alone: no task has to wait for
another's deficit, and nothing depends on how rows are partitioned.

The stream of windows is cut into sequences of ``SEQUENCE`` tokens without gaps;
only the last sequence of a corpus can be short. Token ids are stored once below
the session's shared folder, two bytes each where the vocabulary allows, and
fetched when all places are known.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.config import fresh_subdir

#: Tokens in a sequence.
SEQUENCE = 1024
#: Sequences in a window that holds the target mixture.
WINDOW_SEQUENCES = 1024
#: Sources are dealt to at most so many queues.
QUEUES = 1024
#: Rows that one task adds up in a queue's running total.
BLOCK_ROWS = 100_000
#: Id that ends every document.
END_ID = 0
#: Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 500_000
#: What the tokenizer takes as a unit before it merges bytes.
UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


class WordTokenizer:
    """Token ids of a text, remembering the ids of words.

    The tokenizer starts a new unit at every space that follows a character
    other than white space and precedes one, so words can be encoded apart.
    Texts with a space before white space are encoded whole. Texts with an added
    token, such as an end mark, go through the vocabulary's full definition.
    """

    _WIDE = re.compile(r" \s")

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as ranks:
            order = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
        self._encode = tiktoken.Encoding("corpus", pat_str=UNITS, mergeable_ranks=order, special_tokens={}).encode_ordinary
        self._size = np.zeros(max(order.values()) + 1, np.int64)
        self._size[list(order.values())] = [len(token) for token in order]
        self._known: dict[str, bytes] = {}
        self._definition = _definition(path)
        self._added = list(_added_tokens(path))
        self._full = None

    def _learn(self, words: list[str]) -> None:
        """Encode words in one go, and tell their ids apart by the bytes that each id stands for."""
        ids = np.array(self._encode(" " + " ".join(words)), "<u4")
        ends = np.cumsum([1 + len(w.encode("utf-8", "replace")) for w in words])
        cuts = 4 * (np.searchsorted(np.cumsum(self._size[ids]), ends) + 1)
        data, at = ids.tobytes(), 0
        for word, cut in zip(words, cuts.tolist(), strict=True):
            self._known[word] = data[at:cut]
            at = cut

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def _ids_with_added(self, text: str) -> bytes:
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_file(self._definition)
        return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, with the end id."""
        end = END_ID.to_bytes(4, "little")
        if not text:
            return end
        if any(token in text for token in self._added):
            return self._ids_with_added(text) + end
        if self._WIDE.search(text):
            return self._ids(text) + end
        first, *words = text.split(" ")
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.setdefault("", self._ids(" "))
        if missing := [w for w in dict.fromkeys(words) if w not in known]:
            self._learn(missing)
        return b"".join([self._ids(first), *map(known.__getitem__, words), end])


def _with_running_total(sizes: DataFrame) -> DataFrame:
    """Add ``before``: the tokens that the same queue holds before the document.

    A queue is added up in blocks, so one that holds most of the corpus is
    spread over many tasks.
    """
    blocks = 1 + sizes.count() // BLOCK_ROWS
    sizes = sizes.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    in_queue = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    heads = sizes.groupBy("queue", "block").agg(F.sum("tokens").alias("n")).select("queue", "block", F.coalesce(F.sum("n").over(in_queue), F.lit(0)).alias("head"))
    in_block = Window.partitionBy("queue", "block").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("inside", F.coalesce(F.sum("tokens").over(in_block), F.lit(0))).join(heads, ["queue", "block"]).withColumn("before", F.col("head") + F.col("inside"))


def _places(before: int, tokens: int, low: int, high: int, total: int, window: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(start, place, length)`` of a document in the stream of windows.

    The queue holds the tokens ``low`` to ``high`` of the corpus laid end to end.
    After w windows it has given ``(w * window * high) // total - (w * window * low) // total`` tokens.
    """

    def given(w: int) -> int:
        filled = min(w * window, total)
        return filled * high // total - filled * low // total

    at, w = 0, before * total // ((high - low) * window)
    while given(w) > before:
        w -= 1
    while at < tokens:
        while given(w + 1) <= before + at:
            w += 1
        filled, upto = min(w * window, total), min((w + 1) * window, total)
        ahead = (upto * low // total) - (filled * low // total)
        n = min(tokens - at, given(w + 1) - before - at)
        yield at, filled + ahead + before + at - given(w), n
        at += n


def pack(documents: DataFrame, tokenizer: str, window_sequences: int = WINDOW_SEQUENCES) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its sequence and offset there.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit integers, ``doc_tokens`` the document's ids with the end id. Null
    texts count as empty and take one token. ``tokenizer`` is the path of a
    byte-level vocabulary, as merge ranks, that every executor can read; its full
    definition lies beside it under the same name with ``.json``. Rows that repeat an id are documents of their own; a null source is a source. Other columns are
    ignored; an empty table gives an empty result.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in documents.columns else F.lit("")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), "text").withColumn("row", F.xxhash64("source", "text"))

    narrow = "<u2" if vocabulary_size(tokenizer) <= 1 << 16 else "<u4"

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = WordTokenizer(tokenizer).encode
        for batch in batches:
            ids = [np.frombuffer(encode(t), "<u4") for t in batch["text"]]
            yield batch.drop(columns="text").assign(tokens=[len(x) for x in ids], ids=[x.astype(narrow).tobytes() for x in ids])

    folder = fresh_subdir(documents.sparkSession, "token-ids")
    made = texts.mapInPandas(tokenise, "doc_id long, source string, row long, tokens long, ids binary")
    made.write.option("compression", "zstd").parquet(folder)
    stored = documents.sparkSession.read.parquet(folder)
    sizes = stored.select("doc_id", "row", F.pmod(F.xxhash64("source"), F.lit(QUEUES)).alias("queue"), "tokens")
    queues = {r["queue"]: r["n"] for r in sizes.groupBy("queue").agg(F.sum("tokens").alias("n")).collect()}
    total, low, share = sum(queues.values()), 0, {}
    for queue, n in sorted(queues.items()):
        share[queue] = (low, low + n)
        low += n
    window = window_sequences * SEQUENCE

    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, source, packed, queue, before in zip(*(batch[c] for c in ("doc_id", "source", "ids", "queue", "before")), strict=True):
                ids = np.frombuffer(packed, narrow).astype("<u4").tobytes()
                for start, place, n in _places(int(before), len(ids) // 4, *share[queue], total, window):
                    while n:
                        take = min(n, SEQUENCE - place % SEQUENCE)
                        crc = zlib.crc32(ids[4 * start : 4 * (start + take)])
                        rows.append((doc, start, take, crc, len(ids) // 4, place // SEQUENCE, place % SEQUENCE, source))
                        start, place, n = start + take, place + take, n - take
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    placed = _with_running_total(sizes).select(F.col("doc_id").alias("_id"), F.col("row").alias("_row"), "queue", "before")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row"))
    if not sizes.groupBy("doc_id", "row").count().where("count > 1").isEmpty():
        placed = placed.withColumn("_copy", F.row_number().over(Window.partitionBy("_id", "_row").orderBy("before")))
        stored = stored.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id", "row").orderBy("tokens")))
        same = same & (F.col("copy") == F.col("_copy"))
    return stored.join(placed, same).select("doc_id", "source", "ids", "queue", "before").mapInPandas(lay, PIECES)


def vocabulary_size(path: str) -> int:
    """One more than the greatest id."""
    with open(path, "rb") as ranks:
        return 1 + max(*_added_tokens(path).values(), *(int(line.split()[1]) for line in ranks))


def _definition(path: str) -> str:
    return os.path.splitext(path)[0] + ".json"


def _added_tokens(path: str) -> dict[str, int]:
    """Ids of the texts that stand for one token as they are."""
    with open(_definition(path), encoding="utf-8") as definition:
        return {token["content"]: token["id"] for token in json.load(definition)["added_tokens"]}


def default_tokenizer() -> str:
    """The ranks of the 50,257-id byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
