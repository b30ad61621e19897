"""Session-level helpers: shared storage and defaults."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

#: Default reporting date used when a caller does not supply one.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

#: Settings recommended for every session that runs these jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set runtime SQL options that the jobs assume (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate tables or cut lineage write below it. The
    setting is read from the session; callers that run outside a cluster set
    it before calling.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def tables_dir(spark: SparkSession) -> str:
    """Where finished tables are kept: the folder that ``spark.loanpulse.tables.dir`` names, else the warehouse."""
    return spark.conf.get("spark.loanpulse.tables.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def fresh_subdir(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name below the shared folder (not created here)."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO string and return a date."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> _dt.datetime:
    """Accept a datetime, date or ISO string and return a naive datetime."""
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value).replace("T", " ")).replace(tzinfo=None)
