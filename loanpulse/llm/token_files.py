"""Token ids of a corpus in compact files, written and read in parallel.

Every id takes the least number of bits that the vocabulary allows. A file holds

* the ids of its documents, end to end, in blocks of ``BLOCK_IDS`` ids that begin
  at a byte;
* an index: where each block begins, where each document begins (counted in ids)
  and the documents' own ids;
* a footer of fixed size that tells where the index lies.

Eight ids fill a whole number of bytes whatever their width, so numpy packs and
unpacks a block with a few array operations. The index makes any run of ids
readable without the rest of the file: see :class:`TokenFile`.

Documents lie in ascending order of their id, within a file and from file to file.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir
from loanpulse.llm.packing import WordTokenizer, vocabulary_size
from loanpulse.llm.stores import open_store

#: Ids in a block; a multiple of eight.
BLOCK_IDS = 1 << 16
#: Ids that one reading task takes from a file.
RANGE_IDS = 1 << 23
#: Stands for a null document id in a file.
NULL_ID = -(1 << 63)

_MAGIC = b"TOKENIDS"
#: Bits of an id, blocks, documents, where the index begins, magic.
_FOOTER = struct.Struct("<QQQQ8s")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``bits`` bits per id, lowest first; the last group of eight is filled with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        out[:, at : at + 8] |= (groups[:, lane] << np.uint64(shift)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return out[:, :bits].tobytes()


def unpack_ids(data: bytes, bits: int) -> np.ndarray:
    """The ids of :func:`pack_ids`, with the zeros that fill the last group."""
    packed = np.frombuffer(data, np.uint8).reshape(-1, bits)
    raw = np.zeros((len(packed), bits + 8), np.uint8)
    raw[:, :bits] = packed
    ids = np.empty((len(packed), 8), "<u4")
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        word = np.ascontiguousarray(raw[:, at : at + 8]).view("<u8")[:, 0]
        ids[:, lane] = (word >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.reshape(-1)


class _Writer:
    """Writes documents to an open file, a block at a time."""

    def __init__(self, out, bits: int) -> None:
        self._out, self._bits = out, bits
        self._waiting: list[np.ndarray] = []
        self._held = self._at = 0
        self._blocks, self._starts, self._documents = [0], [0], []

    @property
    def size(self) -> tuple[int, int]:
        """Documents and ids so far."""
        return len(self._documents), self._starts[-1]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._documents.append(doc_id)
        self._starts.append(self._starts[-1] + len(ids))
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            self._flush(self._held - self._held % BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self._waiting, np.zeros(0, np.uint32)])
        for at in range(0, count, BLOCK_IDS):
            data = pack_ids(ids[at : min(count, at + BLOCK_IDS)], self._bits)
            self._out.write(data)
            self._at += len(data)
            self._blocks.append(self._at)
        self._waiting, self._held = [ids[count:].copy()], len(ids) - count

    def close(self) -> None:
        self._flush(self._held)
        for values, kind in ((self._blocks, "<u8"), (self._starts, "<u8"), (self._documents, "<i8")):
            self._out.write(np.array(values, kind).tobytes())
        self._out.write(_FOOTER.pack(self._bits, len(self._blocks) - 1, len(self._documents), self._at, _MAGIC))
        self._out.close()


class TokenFile:
    """Random access to one file: ``ids(a, b)`` reads only the blocks that hold the ids from a to b."""

    def __init__(self, file) -> None:
        self._file = file
        file.seek(file.size() - _FOOTER.size)
        self.bits, blocks, documents, at, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _MAGIC:
            raise ValueError("this is not a file of token ids")
        file.seek(at)
        self._blocks = np.frombuffer(file.read(8 * (blocks + 1)), "<u8")
        self.starts = np.frombuffer(file.read(8 * (documents + 1)), "<u8").astype(np.int64)
        self.documents = np.frombuffer(file.read(8 * documents), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        first, last = start // BLOCK_IDS, -(-end // BLOCK_IDS)
        self._file.seek(int(self._blocks[first]))
        data = self._file.read(int(self._blocks[last] - self._blocks[first]))
        return unpack_ids(data, self.bits)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]

    def document(self, place: int) -> np.ndarray:
        """The ids of the file's document number ``place``, from 0."""
        return self.ids(int(self.starts[place]), int(self.starts[place + 1]))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of all documents and return the files as ``(path, documents, tokens, token_start)``.

    ``token_start`` counts the ids in all files before. Every document ends with
    the end id; a null text is empty and has that id alone. Rows that repeat a
    doc_id are documents of their own, in the order of their texts, and a null
    doc_id comes first. Columns other than ``doc_id`` (integer) and ``text`` are
    ignored; an empty table gives no files.

    ``folder`` is a URI that all executors reach, ``tokenizer`` the path of a
    byte-level vocabulary as merge ranks. A repeated task writes under a new
    name, so only the returned files count; the list is stored before this returns.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bits = max(1, (vocabulary_size(tokenizer) - 1).bit_length())
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer, path, first = WordTokenizer(tokenizer).encode, None, "", 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                if writer is None:
                    store, inside = open_store(folder)
                    store.create_dir(inside, recursive=True)
                    name, first = f"{uuid.uuid4().hex}.tokens", doc_id
                    path, writer = f"{folder}/{name}", _Writer(store.open_output_stream(f"{inside}/{name}"), bits)
                writer.add(doc_id, np.frombuffer(encode(text), "<u4"))
        if writer is not None:
            writer.close()
            yield pd.DataFrame([(path, first, *writer.size)], columns=["path", "first_doc", "documents", "tokens"])

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInPandas(write, "path string, first_doc long, documents long, tokens long").checkpoint()
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("token_start"))


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for uri, *numbers in zip(batch["path"], batch["token_start"], batch["begin"], batch["end"], strict=True):
            before, begin, end = map(int, numbers)
            store, path = open_store(uri)
            with store.open_input_file(path) as opened:
                file = TokenFile(opened)
                at, last = np.searchsorted(file.starts[:-1], [begin, end])
                while at < last:
                    upto = min(last, max(at + 1, int(np.searchsorted(file.starts, file.starts[at] + 16 * BLOCK_IDS, "right")) - 1))
                    starts = file.starts[at : upto + 1]
                    ids = file.ids(int(starts[0]), int(starts[-1])).tobytes()
                    cuts = (4 * (starts - starts[0])).tolist()
                    yield pd.DataFrame(
                        {
                            "doc_id": file.documents[at:upto],
                            "start": before + starts[:-1],
                            "n_tokens": np.diff(starts),
                            "ids": [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                        }
                    )
                    at = upto


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for every document of the files listed by :func:`write_token_files`.

    ``start`` counts the ids of all documents before; ``ids`` holds them as
    little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. Tasks
    take ranges of a file and own the documents that begin inside. An empty list
    gives an empty result.
    """
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(RANGE_IDS).cast("long")))
    ranges = files.select("path", "token_start", begins.alias("begin")).withColumn("end", F.col("begin") + RANGE_IDS)
    tasks = files.agg(F.sum(F.ceil(F.col("tokens") / RANGE_IDS))).first()[0] or 1
    found = ranges.repartition(int(tasks)).mapInPandas(_read_ranges, "doc_id long, start long, n_tokens long, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID)))
