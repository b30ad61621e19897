"""Merge batches of newly extracted records into a stored current-state table.

The table holds one row per primary key: the version with the greatest
``extracted_at``. A merge appends the latest versions of its batch (see
:mod:`loanpulse.plans.changes`), and readers keep the latest version per key, so
a merge costs as much as its batch, applying a batch twice changes nothing, and
a crash loses nothing. :meth:`CurrentStateTable.compact` folds what has been
appended into one version whenever reading becomes slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanpulse.operators.staging import latest_version
from loanpulse.plans.changes import ChangeLog, rows_of_keys

ROWS = "rows"


class CurrentStateTable:
    """A stored current-state table with the columns of ``schema``, keyed by ``key`` and versioned by ``version_col``."""

    def __init__(self, spark: SparkSession, path: str, schema, key: str, version_col: str = "extracted_at"):
        self.log = ChangeLog(spark, path)
        self.schema = schema
        self.key = key
        self.version_col = version_col

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_version(rows, self.key, self.version_col)

    def read(self) -> DataFrame:
        return self._latest(self.log.read(ROWS, self.schema))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Stored rows for the keys in ``keys`` (a column named like the key).

        Rows of other keys are dropped before the shuffle.
        """
        return self._latest(rows_of_keys(self.log.read(ROWS, self.schema), keys.where(keys[self.key].isNotNull()), self.key))

    def merge(self, batch: DataFrame) -> None:
        """Insert new keys and replace rows of which ``batch`` holds a later or equal version."""
        self.log.add({ROWS: self._latest(batch)})

    def compact(self) -> None:
        """Store the current rows as one version; batches merged meanwhile stay in force."""
        replaced = self.log.versions()
        self.log.add({ROWS: self.read()}, replaces=replaced)
