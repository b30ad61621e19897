"""Load feed files into the stored raw tables.

Records are parsed once and kept, typed, in a folder of the run. The report on
every file and the rows of the accepted ones both come from there. New versions
of all tables are written before the first one is published, so a load that
fails leaves every table as it was.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import fresh_subdir
from loanpulse.schemas import FeedSpec
from loanpulse.sinks.publish import TableStore
from loanpulse.sources import feeds

#: Stored table that reports on every file of the last load: records, broken rules, and whether it was accepted.
FILE_REPORT = "feed_file_report"


def raw_table(spec: FeedSpec) -> str:
    """Name of the stored table that a feed is loaded into."""
    return f"raw_{spec.table}"


def load_records(store: TableStore, records: DataFrame, specs: Iterable[FeedSpec] = tuple(schemas.FEEDS.values())) -> None:
    """Replace the raw table of every given feed by the records of its accepted files.

    The tables hold the feed's fields, ``extracted_at`` (when the file was received),
    ``file_name`` and ``line_no``. ``FILE_REPORT`` is replaced too.
    """
    spark = store.spark
    folder, reports, tables = fresh_subdir(spark, "feed-load"), [], {}
    for spec in specs:
        feeds.parse_feed(records, spec).write.parquet(f"{folder}/{spec.feed}")
        parsed = spark.read.parquet(f"{folder}/{spec.feed}")
        reports.append(feeds.file_report(parsed))
        rows = feeds.rows_of_accepted_files(parsed, reports[-1], spec)
        tables[raw_table(spec)] = rows.select(*spec.fields.fieldNames(), F.col("received_at").alias("extracted_at"), "file_name", "line_no")
    tables[FILE_REPORT] = reduce(DataFrame.unionByName, reports)
    store.publish_all(tables)


def load_feed_files(spark: SparkSession, folder: str, store: TableStore) -> None:
    """Replace both raw tables from the feed files in ``<folder>/<feed>``."""
    read = [feeds.read_feed_files(spark, f"{folder}/{feed}", feed) for feed in schemas.FEEDS]
    load_records(store, reduce(DataFrame.unionByName, read))


def loaded_records(store: TableStore) -> DataFrame:
    """Both raw tables under common column names, one row per record."""
    names = {
        "loan_applications": ("application_id", "requested_amount", "loan_status", "applied_at"),
        "transactions": ("transaction_id", "amount", "status", "created_at"),
    }
    parts = []
    for feed, (key, amount, status, event_at) in names.items():
        renamed = {key: "record_key", "customer_id": "customer_id", amount: "amount", status: "status", event_at: "event_at"}
        rows = store.read(raw_table(schemas.FEEDS[feed]))
        parts.append(rows.select(F.lit(feed).alias("raw_table"), "file_name", *(F.col(old).alias(new) for old, new in renamed.items())))
    return reduce(DataFrame.unionByName, parts)
