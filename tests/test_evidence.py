"""Application evidence against a search through all records of every customer."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanpulse.operators.evidence import application_evidence, known_versions
from loanpulse.sources.tables import read_table
from table_sets import data_root


def _known(rows, key, t):
    latest = {}
    for r in rows:
        if r["extracted_at"] <= t and (r[key] not in latest or latest[r[key]]["extracted_at"] < r["extracted_at"]):
            latest[r[key]] = r
    return latest.values()


def _expected(applications, transactions):
    by_key, apps_of, txns_of = {}, defaultdict(set), defaultdict(set)
    for rows, key, keys in ((applications, "application_id", apps_of), (transactions, "transaction_id", txns_of)):
        for r in rows:
            by_key.setdefault((key, r[key]), []).append(r)
            keys[r["customer_id"]].add(r[key])
    for app in {r["application_id"] for r in applications}:
        r = max(by_key["application_id", app], key=lambda r: r["extracted_at"])
        customer, t = r["customer_id"], r["applied_at"]
        if customer is None or t is None:
            yield (app, customer, t, *[None] * 5)
            continue
        apps = [a for k in apps_of[customer] if k != app for a in _known(by_key["application_id", k], "application_id", t) if a["customer_id"] == customer]
        txns = [x for k in txns_of[customer] for x in _known(by_key["transaction_id", k], "transaction_id", t) if x["customer_id"] == customer and t - dt.timedelta(90) < x["created_at"] <= t]
        deposits = sum((x["amount"] for x in txns if x["transaction_type"] == "deposit" and x["amount"] is not None), Decimal(0))
        yield (app, customer, t, len(apps), sum(a["loan_status"] == "defaulted" for a in apps), len(txns), sum(x["status"] == "failed" for x in txns), deposits)


@pytest.mark.parametrize("early", [False, True])
def test_evidence_matches_brute_force(spark, early):
    folder = str(data_root() / "odd")
    applications, transactions = read_table(spark, folder, "loan_applications"), read_table(spark, folder, "account_transactions")
    if early:  # known before they happen, so that an application's own record must be left out
        applications = applications.withColumn("extracted_at", F.col("extracted_at") - F.expr("INTERVAL 40 DAYS"))
    found = {tuple(r) for r in application_evidence(applications, transactions).collect()}
    assert found == set(_expected(applications.collect(), transactions.collect()))


def test_versions_take_one_shuffle(spark, capsys):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    given = [(1, first), (1, first), (1, second), (1, second), (2, None), (2, None), (2, first), (3, None), (3, None), (None, first)]
    rows = spark.createDataFrame(given, "id long, extracted_at timestamp_ntz")
    versions = known_versions(rows, "id")
    capsys.readouterr()
    versions.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    expected = [(1, first, second), (1, second, None), (2, None, first), (2, first, None), (3, None, None), (None, first, None)]
    assert sorted(map(tuple, versions.collect()), key=str) == sorted(expected, key=str)
