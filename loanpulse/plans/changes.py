"""Append-only storage for state that batches keep current.

Every batch adds a folder of its own, and a commit marker makes all of it count
at once::

    <path>/data/<version>/<part>/   Parquet rows that the batch brought, by part
    <path>/_commits/<version>       marker: the batch counts

What is written follows the size of the batch, never that of the state. A crash
before the marker leaves the state as it was, and stored files are never
overwritten, so readers that have already planned a query can finish it. A
version that stands for the whole state lists in its marker what it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse.sinks.publish import list_names, new_version_name, read_marker, write_marker

#: Ends the names of versions that stand for the whole state.
WHOLE = ".whole"
#: Keys that are sent to the stored rows as they are; of more keys, a bitmap of their hashes goes first.
FEW_KEYS = 500_000


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``; null matches null.

    Nearly all rows of other keys are dropped where they are read, before any shuffle.
    """
    wanted = keys.select(F.col(key).alias("_key"))
    found, n = rows, wanted.count()
    if n <= FEW_KEYS:
        wanted = F.broadcast(wanted)
    else:
        def place(column: str):
            return F.pmod(F.xxhash64(column), F.lit(8 * n)).alias("_place")

        bit = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
        bitmap = wanted.select(place("_key")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        placed = rows.select("*", place(key)).join(F.broadcast(bitmap), F.shiftright("_place", 6) == F.col("_word"))
        found = placed.where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)
    return found.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


class ChangeLog:
    """Committed batches below ``path``, oldest first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_commits")

    def versions(self) -> list[str]:
        """Versions that make up the state: all but the replaced ones."""
        names = self._committed()
        replaced = {old for n in names if n.endswith(WHOLE) for old in read_marker(self.spark, f"{self.path}/_commits/{n}").split()}
        return [n for n in names if n not in replaced]

    def commits(self) -> int:
        """How many versions have ever been committed."""
        return len(self._committed())

    def holds(self, batch_id: str) -> bool:
        return any(n.partition(".")[2] == batch_id for n in self._committed())

    def read(self, part: str, schema) -> DataFrame:
        """All rows of ``part``; an empty table with ``schema`` before the first batch."""
        folders = [f"{self.path}/data/{v}/{part}" for v in self.versions()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, version: str, part: str, rows: DataFrame) -> DataFrame:
        """Store one part of a version that is not committed yet, and read it back."""
        folder = f"{self.path}/data/{version}/{part}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def commit(self, version: str, replaces: list[str] | None = None) -> None:
        """Let all parts of a version count; it stands for the versions in ``replaces`` from now on."""
        write_marker(self.spark, f"{self.path}/_commits/{version}", "\n".join(replaces or []))

    def add(self, parts: dict[str, DataFrame], replaces: list[str] | None = None) -> None:
        """Store parts and commit them together; with ``replaces``, they stand for the whole state."""
        version = new_version_name() + (WHOLE if replaces is not None else "")
        for part, rows in parts.items():
            self.write(version, part, rows)
        self.commit(version, replaces)
