"""The quarantining refresh publishes marts that keep all checks and explains every row it sets aside."""

from __future__ import annotations

from collections import Counter

from loanpulse.config import fresh_subdir
from loanpulse.operators import layers, quality
from loanpulse.plans.quarantine import quarantining_refresh
from loanpulse.plans.refresh import ingest_raw
from loanpulse.sinks.publish import TableStore
from loanpulse.sources.tables import LendingTables, read_table
from table_sets import data_root


def _staging_verdicts(t) -> set:
    """What the declared checks say about every staged row, one row at a time."""
    found = set()
    for model, rows in layers.build_staging(t).items():
        collected = [r.asDict() for r in rows.collect()]
        for check in quality.STAGING_CHECKS[model]:
            counts = Counter(r[check.column] for r in collected)
            for r in collected:
                value = r[check.column]
                broken = {"unique": value is not None and counts[value] > 1, "not_null": value is None, "accepted_values": value is not None and value not in check.values}
                if broken[check.check_name]:
                    found.add((model, next(iter(r.values())), check.column, check.check_name))
    return found


def test_published_marts_keep_all_checks(spark):
    folder = str(data_root() / "odd")
    records, t = read_table(spark, folder, "api_records"), LendingTables.load(spark, folder)
    targets = [fresh_subdir(spark, "quarantine-test") for _ in range(2)]
    aside, again = ([tuple(r) for r in quarantining_refresh(spark, records, t, target).collect()] for target in targets)
    assert len(aside) == len(set(aside)) and set(aside) == set(again)
    assert {r for r in aside if r[0].startswith("stg_")} == _staging_verdicts(LendingTables(**ingest_raw(records, t)))
    first, second = (TableStore(spark, target) for target in targets)
    marts = {name: first.read(name) for name in quality.MART_CHECKS}
    assert quality.run_suite(spark, marts, quality.MART_CHECKS).where("NOT passed").isEmpty()
    for name, rows in marts.items():
        assert not rows.isEmpty() and rows.exceptAll(second.read(name)).isEmpty()
