"""Gated daily refresh, single-layer rebuilds and resumable runs.

The daily refresh turns feed records and stored tables into published marts:

1. **Ingest** - validate feed files; accepted records join the stored raw
   tables (``extracted_at`` = the record's ``received_at``); rejected files are
   reported and left out. The raw tables are published as new versions.
2. **Staging**, 3. **intermediate**, 4. **marts** - each layer is built from
   the layer below, written once to the run folder (cutting lineage, so the
   checks and the next layer read stored data instead of recomputing), exposed
   as session views, and checked with that layer's declared suite. A layer is
   built only if every check of the previous layer passed.
5. **Publish** - the three marts are published (see
   :class:`loanpulse.sinks.publish.TableStore`) only when all three suites
   pass; otherwise the previously published marts stay current.

Every step records completion durably in ``<target>/_runs/<run>/`` before the
next step starts: its outputs are written first, then a ``.done`` marker. The folder
also holds an event for each start and end of the eight steps; see :func:`run_events`. A call
after an interruption resumes the date's last run if its inputs are unchanged:
it skips completed steps, reuses their stored outputs and publishes nothing
twice. After a run that came to its end, passed or not, or with changed inputs, a
call starts a new run, so mended data is checked again the same day.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import json
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import as_date
from loanpulse.operators import layers, quality
from loanpulse.plans.stored_layers import RAW_TABLES, define_views
from loanpulse.sinks.publish import TableStore, list_names, path_exists, read_marker, write_marker
from loanpulse.sources import feeds
from loanpulse.sources.tables import LendingTables, conform

LAYERS = ["staging", "intermediate", "mart"]
FEED_TABLES = ["loan_applications", "account_transactions"]
MART_TABLES = ["customer_risk_assessment", "loan_portfolio", "customer_360"]
#: Markers of a run: what it reads, and that it has come to its end.
INPUTS, FINISHED = "inputs", "finished"
#: Folder of a run's step events, and their columns.
EVENTS = "events"
EVENT_COLUMNS = "run_id long, run_date date, step string, attempt int, event string, recorded_at timestamp_ntz, message string"


class BrokenChecks(Exception):
    """A layer breaks declared checks, so nothing is built on it."""


class RunLog:
    """Durable progress of one refresh run: step outputs and completion markers."""

    def __init__(self, spark: SparkSession, target: str, run_id: str):
        self.spark = spark
        self.dir = f"{target.rstrip('/')}/_runs/{run_id}"

    def path(self, step: str) -> str:
        return f"{self.dir}/{step}"

    def done(self, step: str) -> bool:
        return path_exists(self.spark, f"{self.dir}/{step}.done")

    def mark(self, step: str, text: str = "") -> None:
        if not self.done(step):
            write_marker(self.spark, f"{self.dir}/{step}.done", text)

    def note(self, step: str) -> str:
        return read_marker(self.spark, f"{self.dir}/{step}.done")

    @contextlib.contextmanager
    def recorded(self, step: str) -> Iterator[None]:
        """Record when a step begins and how it ends, as events in the run's folder.

        A step cut off without an ending is recorded as started only; taking it up
        again is its next attempt. A step that has succeeded adds nothing.
        """
        seen = [name.split("-") for name in list_names(self.spark, f"{self.dir}/{EVENTS}")]
        own = [(int(attempt), event.removesuffix(".json")) for of, attempt, event in seen if of == step]
        if any(event == "succeeded" for _, event in own):
            yield
            return
        attempt = 1 + max((a for a, _ in own), default=0)
        self._event(step, attempt, "started")
        try:
            yield
        except Exception as error:
            self._event(step, attempt, "failed", f"{type(error).__name__}: {error}"[:1000])
            raise
        self._event(step, attempt, "succeeded")

    def _event(self, step: str, attempt: int, event: str, message: str | None = None) -> None:
        date, number = self.dir.rsplit("/refresh-", 1)[1].rsplit("-", 1)
        now = _dt.datetime.now(_dt.timezone.utc).isoformat(sep=" ", timespec="microseconds")[:26]
        row = {"run_id": int(date.replace("-", "") + number), "run_date": date, "step": step, "attempt": attempt, "event": event, "recorded_at": now, "message": message}
        write_marker(self.spark, f"{self.dir}/{EVENTS}/{step}-{attempt}-{event}.json", json.dumps(row))

    def save(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` under the step's folder (replacing a partial earlier attempt) and read it back."""
        df.write.mode("overwrite").parquet(self.path(step))
        return self.spark.read.parquet(self.path(step))

    def load(self, step: str) -> DataFrame:
        return self.spark.read.parquet(self.path(step))


def _fingerprint(inputs: dict[str, DataFrame]) -> str:
    """Row count and checksum of every input, in one pass without a shuffle of rows."""
    sums = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("sum")).select(F.lit(name).alias("name"), "n", "sum")
        for name, df in inputs.items()
    ]
    return ";".join(f"{r['name']}:{r['n']}:{r['sum']}" for r in sorted(reduce(DataFrame.unionByName, sums).collect()))


def _open_run(spark: SparkSession, target: str, as_of: _dt.date, inputs: str) -> RunLog:
    """The date's unfinished run over the same inputs, or a new one."""
    date = f"refresh-{as_of.isoformat()}"
    runs = [name for name in list_names(spark, f"{target.rstrip('/')}/_runs") if name.startswith(date)]
    if runs:
        last = RunLog(spark, target, runs[-1])
        if last.done(INPUTS) and last.note(INPUTS) == inputs and not last.done(FINISHED):
            return last
    log = RunLog(spark, target, f"{date}-{len(runs) + 1:06d}")
    log.mark(INPUTS, inputs)
    return log


def _stage(log: RunLog, step: str, build: Callable[[], DataFrame], on_step: Callable[[str], None]) -> DataFrame:
    """Run one step unless already done; returns its stored output."""
    if not log.done(step):
        log.save(build(), step)
        on_step(step)
        log.mark(step)
    return log.load(step)


def ingest_raw(records: DataFrame, t: LendingTables) -> dict[str, DataFrame]:
    """Raw tables after adding the accepted feed records (``extracted_at`` = received time)."""
    apps = feeds.accepted_rows(records, schemas.APPLICATION_FEED).withColumn(
        "extracted_at", F.col("received_at")
    )
    txns = feeds.accepted_rows(records, schemas.TRANSACTION_FEED).withColumn(
        "extracted_at", F.col("received_at")
    )
    return {
        "customers": t.customers,
        "loan_products": t.loan_products,
        "credit_score_bands": t.credit_score_bands,
        "loan_applications": t.loan_applications.unionByName(conform(apps, schemas.LOAN_APPLICATIONS)),
        "account_transactions": t.account_transactions.unionByName(conform(txns, schemas.ACCOUNT_TRANSACTIONS)),
    }


def run_events(spark: SparkSession, target: str) -> DataFrame:
    """The step events of all refresh runs below ``target``, ready for :func:`loanpulse.operators.exposure.refresh_run_log`."""
    runs = f"{target.rstrip('/')}/_runs"
    folders = [f"{runs}/{run}/{EVENTS}" for run in list_names(spark, runs)]
    found = [f for f in folders if path_exists(spark, f)]
    return spark.read.schema(EVENT_COLUMNS).json(found) if found else spark.createDataFrame([], EVENT_COLUMNS)


def _report(spark: SparkSession, models: dict[str, DataFrame], layer: str) -> DataFrame:
    return quality.run_suite(spark, models, quality.LAYER_CHECKS[layer])


def _all_passed(report: DataFrame) -> bool:
    return report.where(~F.col("passed")).limit(1).count() == 0


def gated_refresh(
    spark: SparkSession,
    records: DataFrame,
    inputs: LendingTables,
    target: str,
    as_of: _dt.date | str | None = None,
    on_step: Callable[[str], None] = lambda step: None,
) -> DataFrame:
    """Run (or resume) the gated refresh into ``target``; returns the check report of the layers that ran.

    ``on_step`` is called with each step's name when its output is stored and
    the step is about to be marked as done, for progress reports; if it raises,
    the run stops there and the next call resumes it.
    """
    as_of = as_date(as_of)
    tables = {name: getattr(inputs, name) for name in RAW_TABLES}
    log = _open_run(spark, target, as_of, _fingerprint({"api_records": records, **tables}))
    report = _run_layers(spark, log, records, inputs, TableStore(spark, target), as_of, on_step)
    log.mark(FINISHED)
    return report


def _publish(log: RunLog, store: TableStore, step: str, df: DataFrame, table: str, on_step: Callable[[str], None]) -> DataFrame:
    """Publish a table once per run; returns the published version."""
    if not log.done(step):
        version = store.publish(df, table)
        on_step(step)
        log.mark(step, version)
    return store.read(table, log.note(step))


def _run_layers(
    spark: SparkSession, log: RunLog, records: DataFrame, inputs: LendingTables, store: TableStore, as_of: _dt.date, on_step: Callable[[str], None]
) -> DataFrame:
    with log.recorded("load_api_data"):
        _stage(log, "ingest_report", lambda: feeds.ingest_file_report(records), on_step)
        raw = ingest_raw(records, inputs)
        published = {name: _publish(log, store, f"raw_published/{name}", raw[name], f"raw_{name}", on_step) for name in FEED_TABLES}
    with log.recorded("load_seeds"):
        published |= {name: _publish(log, store, f"raw_published/{name}", raw[name], f"raw_{name}", on_step) for name in RAW_TABLES if name not in FEED_TABLES}
    t, reports = LendingTables(**published), []

    def checked(layer: str, models: dict[str, DataFrame]) -> bool:
        """Whether the layer keeps all its checks; one that does not counts as a failed step."""
        with contextlib.suppress(BrokenChecks), log.recorded(f"check_{layer}"):
            reports.append(_stage(log, f"report/{layer}", lambda: _report(spark, models, layer), on_step))
            if not _all_passed(reports[-1]):
                raise BrokenChecks(f"the {layer} layer breaks declared checks")
            return True
        return False

    def stored(layer: str, build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        with log.recorded(f"build_{layer}"):
            models = {name: _stage(log, f"{layer}/{name}", lambda df=df: df, on_step) for name, df in build().items()}
            if layer != "mart":
                define_views(store, layer, as_of)
                for name, df in layers.public(models).items():
                    df.createOrReplaceTempView(name)
            return models

    staged = stored("staging", lambda: layers.build_staging(t, as_of))
    if checked("staging", staged):
        inter = stored("intermediate", lambda: layers.build_intermediate_from_staged(t, staged["stg_loan_applications"], staged["stg_transactions"], as_of))
        if checked("intermediate", layers.public(inter)):
            marts = stored("mart", lambda: layers.build_marts_from_intermediate(inter))
            if checked("mart", marts):
                for name in MART_TABLES:
                    _publish(log, store, f"published/{name}", marts[name], name, on_step)
    return reduce(DataFrame.unionByName, reports)


def layer_rebuild(spark: SparkSession, raw: LendingTables, target: str, layer: str, as_of=None) -> DataFrame:
    """Rebuild one layer from stored raw tables, store its relations and report its checks.

    Upstream layers are derived lazily and not checked. For the mart layer the
    three marts are stored whatever the report says (build, then test).
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {LAYERS}")
    as_of = as_date(as_of)
    store = TableStore(spark, target)
    if layer == "staging":
        models = layers.build_staging(raw, as_of)
    elif layer == "intermediate":
        models = layers.public(layers.build_intermediate(raw, as_of))
    else:
        models = layers.build_marts(raw, as_of)
    stored = {}
    for name, df in models.items():
        store.publish(df, name)
        stored[name] = store.read(name)
        if layer != "mart":
            stored[name].createOrReplaceTempView(name)
    return _report(spark, stored, layer)
