"""The history of checks equals the suites run on single dates; stored layers are checked as they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanpulse.config import fresh_subdir
from loanpulse.operators import layers, quality
from loanpulse.plans import check_history, stored_layers
from loanpulse.plans.history import tables_as_of
from loanpulse.sinks.publish import TableStore
from loanpulse.sources.tables import LendingTables
from table_sets import data_root

COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


def _report(rows) -> set:
    return {tuple(r[c] for c in COLUMNS) for r in rows}


def _suites(spark, t) -> set:
    models = layers.build_staging(t) | layers.public(layers.build_intermediate(t)) | layers.build_marts(t)
    checks = {name: c for suite in quality.LAYER_CHECKS.values() for name, c in suite.items()}
    return _report(quality.run_suite(spark, models, checks).collect())


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_history_equals_the_suites(spark, tables):
    t = LendingTables.load(spark, str(data_root() / tables))
    history = check_history.quality_check_history(t).collect()
    dates = sorted({r["run_date"] for r in history})
    assert len(history) == 48 * check_history.run_dates(t).count() == 48 * len(dates)
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        seen = tables_as_of(t, dt.datetime.combine(date, dt.time.max))
        assert _report(r for r in history if r["run_date"] == date) == _suites(spark, seen), date


def test_repeated_runs_replace_their_dates(spark):
    t = LendingTables.load(spark, str(data_root() / "sf0.001"))
    cut = F.lit("2025-03-01").cast("date")
    early, late = (check_history.run_dates(t).where(c) for c in (F.col("run_date") < cut, F.col("run_date") >= cut))
    store = TableStore(spark, fresh_subdir(spark, "history"))
    for dates in (late, early, early):
        history = check_history.record_runs(store, t, dates)
    again = check_history.quality_check_history(t)
    assert history.count() == again.count() and history.exceptAll(again).isEmpty()
    known = t.replace(loan_applications=t.loan_applications.where(F.to_date("extracted_at") < cut), account_transactions=t.account_transactions.where(F.to_date("extracted_at") < cut))
    assert check_history.quality_check_history(known).exceptAll(again).isEmpty()


def test_stored_layers_are_not_rebuilt(spark):
    t = LendingTables.load(spark, str(data_root() / "sf0.001"))
    earlier = F.col("extracted_at") < F.lit("2025-07-01").cast("timestamp_ntz")
    old = t.replace(loan_applications=t.loan_applications.where(earlier), account_transactions=t.account_transactions.where(earlier))
    store = TableStore(spark, fresh_subdir(spark, "stored"))
    with pytest.raises(LookupError, match="staging"):
        stored_layers.check_stored_layers(store)
    stored_layers.store_raw(store, old)
    stored_layers.define_views(store, "staging")
    with pytest.raises(LookupError, match="mart"):
        stored_layers.check_stored_layers(store, "mart")
    stored_layers.store_layers(store)
    stored_layers.store_raw(store, t)
    versions = {name: store.versions(name) for name in quality.MART_CHECKS}
    found = _report(stored_layers.check_stored_layers(store).collect())
    marts = set(quality.MART_CHECKS)
    assert len(found) == 48 and versions == {name: store.versions(name) for name in marts}
    assert {r for r in found if r[0] in marts} == {r for r in _suites(spark, old) if r[0] in marts}
    assert {r for r in found if r[0] not in marts} == {r for r in _suites(spark, t) if r[0] not in marts}
