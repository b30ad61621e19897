"""Read and write WARC archives of compressed web records, in parallel within each file.

A ``.warc.gz`` file is a series of gzip members, one per record, without an
index. :func:`read_archives` deals byte ranges of the files to tasks. A task
looks for gzip's magic bytes in its range, accepts a position only if the bytes
there decompress to a WARC header, and then reads member after member; it owns
the records that start inside its range, also if they end beyond it. Ranges can
be as small as needed, whatever the size of files, and a lost task is simply
read again. Damaged members are skipped up to the next valid one.

Archives are opened by URI through pyarrow, so local and shared folders, HDFS
and object stores work alike.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir
from loanpulse.llm.stores import open_store

#: Bytes of an archive that one task looks through.
RANGE_BYTES = 32 << 20
#: Size at which a writing task starts its next archive.
ARCHIVE_BYTES = 1 << 30

RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ---------------------------------------------------------------- reading

class _Members:
    """Gzip members of one open file."""

    def __init__(self, file) -> None:
        self._file = file

    def _inflate(self, at: int, most: int | None = None) -> tuple[bytes, int]:
        """What the member at ``at`` holds (its beginning, if ``most`` is given), and where the next begins."""
        unzip, parts, size = zlib.decompressobj(wbits=31), [], 0
        self._file.seek(at)
        while not unzip.eof:
            data = self._file.read(_READ if most is None else 4096)
            if not data:
                raise zlib.error("the file ends within a member")
            at += len(data)
            parts.append(unzip.decompress(data) if most is None else unzip.decompress(data, most))
            size += len(parts[-1])
            if most is not None and size >= 5:
                break
        return b"".join(parts), at - len(unzip.unused_data)

    def _begins_record(self, at: int) -> bool:
        try:
            return self._inflate(at, 64)[0].startswith(b"WARC/")
        except zlib.error:
            return False

    def _next(self, at: int, end: int) -> int | None:
        """The first record that starts in [at, end)."""
        while at < end:
            self._file.seek(at)
            data = self._file.read(min(_READ, end - at) + len(_MAGIC) - 1)
            found = data.find(_MAGIC)
            while found >= 0 and at + found < end:
                if self._begins_record(at + found):
                    return at + found
                found = data.find(_MAGIC, found + 1)
            at += _READ
        return None

    def owned(self, start: int, end: int) -> Iterator[bytes]:
        at = self._next(start, end)
        while at is not None:
            try:
                record, after = self._inflate(at)
                yield record
            except zlib.error:
                after = at + 1
            at = self._next(after, end)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if "http" in warc.get("content-type", "") else (b"", b"", block)
    size = int(_headers(http).get("content-length", len(payload)))
    return (
        warc.get("warc-record-id"),
        warc.get("warc-type"),
        warc.get("warc-refers-to"),
        warc.get("warc-target-uri"),
        warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        size,
        payload if warc.get("warc-type") != "revisit" else None,
    )


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        for uri, start, end in zip(batch["path"], batch["start"], batch["end"], strict=True):
            store, path = open_store(uri)
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for record in _Members(file).owned(int(start), int(end)):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size > 8 * _READ:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives listed as ``(path, length)``, one row per record.

    payload_digest is the bare base32 digest of the record's header;
    payload_bytes is the size of the full payload, also for a revisit, whose
    payload is null. An empty list gives an empty result.
    """
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = files.select("path", "length", begins.alias("start")).select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    tasks = files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1
    return ranges.repartition(int(tasks)).mapInPandas(_read_ranges, RECORDS)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length)`` of all files below a folder; their contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.warc.gz").load(folder)
    return found.select("path", "length")


# ---------------------------------------------------------------- writing

def _record(page_id: str, url: str | None, payload: bytes, response: str | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = response is not None
    block = _HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%[]!*()~-._')}"] if url else []),
        *([f"WARC-Refers-To: <urn:page:{response}>", f"WARC-Profile: {_REVISIT_PROFILE}"] if revisit else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    zipper = zlib.compressobj(4, wbits=31)
    return zipper.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + zipper.flush()


def page_of(record_id: str) -> F.Column:
    """The page id in a record id that :func:`write_archives` gave."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)`` and return the archives as ``(path, length)``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the largest id is written in full and the others refer to it. A null
    html is an empty payload. ``folder`` is a URI that all executors reach. A
    task that is repeated writes under a new name, so only archives in the
    returned list count; the list is stored before this returns.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload")).withColumn("digest", F.unhex(F.sha1("payload")))
    same = known.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    linked = known.join(same.where("n > 1").drop("n"), "digest", "left").select(
        # As text, because a null would turn the other ids of its batch into floating-point numbers.
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("page_id"), "url", "payload", F.nullif("response", "page_id").cast("string").alias("response")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, name, size, written = None, "", 0, []
        for batch in batches:
            for page_id, url, payload, response in zip(*(batch[c] for c in ("page_id", "url", "payload", "response")), strict=True):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(page_id, url, payload, response, stamp)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    written.append((f"{folder}/{name}", size))
                    out = None
        if out is not None:
            out.close()
            written.append((f"{folder}/{name}", size))
        yield pd.DataFrame(written, columns=["path", "length"])

    return linked.mapInPandas(write, "path string, length long").checkpoint()
