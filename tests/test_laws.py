"""Queries without a single fixed output: checked by their laws, bounds or a brute-force version."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanpulse import jobs, schemas
from loanpulse.operators import layers, learning, quality, staging
from loanpulse.sources.tables import LendingTables, read_table


@pytest.fixture(scope="module")
def staged_txns(spark, sf_dir):
    return staging.stg_transactions(read_table(spark, sf_dir, "account_transactions")).collect()


@pytest.fixture(scope="module")
def staged_apps(spark, sf_dir):
    return staging.stg_loan_applications(read_table(spark, sf_dir, "loan_applications")).collect()


def test_default_classifier_auc(spark, sf_dir):
    scores = jobs.default_risk_classifier(spark, sf_dir)
    staged = staging.stg_loan_applications(read_table(spark, sf_dir, "loan_applications"))
    assert scores.count() == staged.count()
    assert scores.where(F.col("default_score").isNull() | (F.col("default_score") < 0) | (F.col("default_score") > 1)).count() == 0
    assert learning.held_out_auc(scores, staged) >= 0.75


def test_kmeans_laws(spark, sf_dir):
    seg = jobs.customer_kmeans_segments(spark, sf_dir).collect()
    profile = {r["customer_id"]: r for r in jobs.customer_risk_profile(spark, sf_dir).collect()}
    base = [p for p in profile.values() if p["avg_credit_score"] is not None and p["avg_debt_to_income_ratio"] is not None and p["annual_income"] is not None]
    assert {r["customer_id"] for r in seg} == {p["customer_id"] for p in base}
    cols = ["avg_credit_score", "avg_debt_to_income_ratio", "annual_income"]
    vals = {c: [float(p[c]) for p in base] for c in cols}
    mean = {c: sum(v) / len(v) for c, v in vals.items()}
    sd = {c: math.sqrt(sum((x - mean[c]) ** 2 for x in v) / len(v)) for c, v in vals.items()}
    z = {p["customer_id"]: [(float(p[c]) - mean[c]) / sd[c] for c in cols] for p in base}
    members = defaultdict(list)
    for r in seg:
        members[r["segment"]].append(r["customer_id"])
    assert sorted(members) == [0, 1, 2, 3, 4]
    centres = {s: [sum(z[i][k] for i in ids) / len(ids) for k in range(3)] for s, ids in members.items()}
    for r in seg:
        d = {s: math.dist(z[r["customer_id"]], c) for s, c in centres.items()}
        assert d[r["segment"]] == pytest.approx(r["distance"], rel=1e-6, abs=1e-9)
        assert d[r["segment"]] <= min(d.values()) + 1e-9


def _norm_email(e):
    return None if e is None else e.strip().lower()


def _norm_phone(p):
    if p is None:
        return None
    digits = re.sub(r"[^0-9]", "", p)
    return digits[-10:] if len(digits) >= 10 else None


def test_identity_components_brute_force(spark, sf_dir):
    customers = read_table(spark, sf_dir, "customers").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for c in customers:
        cid = c["customer_id"]
        find(cid)
        for key in (("e", _norm_email(c["email"])), ("p", _norm_phone(c["phone"]))):
            if key[1] is None:
                continue
            if key in owner:
                union(owner[key], cid)
            else:
                owner[key] = cid
    groups = defaultdict(list)
    for c in customers:
        groups[find(c["customer_id"])].append(c["customer_id"])
    expected = {cid: (min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2 for cid in ids}
    actual = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in jobs.customer_identity_components(spark, sf_dir).collect()}
    assert expected and actual == expected


def test_approx_distinct_daily(spark, sf_dir, staged_txns):
    exact = defaultdict(set)
    for r in staged_txns:
        if r["customer_id"] is not None:
            exact[r["created_at"].date()].add(r["customer_id"])
        else:
            exact.setdefault(r["created_at"].date(), set())
    rows = {r["created_date"]: r["active_customers"] for r in jobs.approx_distinct_customers_daily(spark, sf_dir).collect()}
    assert set(rows) == set(exact)
    errors = [abs(rows[d] - len(ids)) / max(len(ids), 1) for d, ids in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, fraction, got):
    values = sorted(values)
    n = len(values)
    slack = 0.01 * n + 1
    return any(values[k - 1] == got for k in range(1, n + 1) if abs(k - fraction * n) <= slack)


def test_approx_amount_quantiles(spark, sf_dir, staged_txns):
    groups = defaultdict(list)
    for r in staged_txns:
        groups[r["transaction_type"]].append(r["amount"])
    rows = {r["transaction_type"]: r for r in jobs.approx_amount_quantiles_by_type(spark, sf_dir).collect()}
    assert set(rows) == set(groups)
    for kind, amounts in groups.items():
        values = [float(a) for a in amounts if a is not None]
        for col, fraction in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if not values:
                assert rows[kind][col] is None
            else:
                assert _rank_ok(values, fraction, rows[kind][col]), (kind, col)


def test_approx_top_customers(spark, sf_dir, staged_txns):
    counts = Counter(r["customer_id"] for r in staged_txns if r["customer_id"] is not None)
    n = sum(counts.values())
    rows = {r["customer_id"]: r["est_transactions"] for r in jobs.approx_top_customers_by_volume(spark, sf_dir).collect()}
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert cid in rows
        if c < 0.005 * n:
            assert cid not in rows
    for cid, est in rows.items():
        assert abs(est - counts[cid]) <= 0.001 * n


def test_point_in_time_equals_filtered_assessment(spark, sf_dir):
    from loanpulse.operators import models

    cutoff = "2025-07-01 00:00:00"
    t = LendingTables.load(spark, sf_dir)
    ts = F.lit(cutoff).cast("timestamp_ntz")
    expected = models.customer_risk_assessment(
        t.customers.where(F.col("created_at") <= ts),
        t.loan_applications.where(F.col("extracted_at") <= ts),
        t.credit_score_bands,
        t.account_transactions.where(F.col("extracted_at") <= ts),
        "2025-07-01",
    )
    actual = jobs.point_in_time_risk_assessment(spark, sf_dir)
    assert actual.exceptAll(expected).count() == 0 and expected.exceptAll(actual).count() == 0


def test_band_migration_sums_to_new_assessment(spark, sf_dir):
    total = sum(r["customers"] for r in jobs.band_migration_matrix(spark, sf_dir).collect())
    t = LendingTables.load(spark, sf_dir)
    from loanpulse.plans import history

    assert total == history.point_in_time_risk_assessment(t, jobs.HISTORY_TO).count()


def test_quality_suite_matches_standalone_checks(spark, sf_dir):
    t = LendingTables.load(spark, sf_dir)
    models_by_name = layers.build_staging(t, jobs.AS_OF)
    report = {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in quality.run_suite(spark, models_by_name, quality.STAGING_CHECKS).collect()}
    assert len(report) == 21
    for model, checks in quality.STAGING_CHECKS.items():
        df = models_by_name[model]
        for ch in checks:
            if ch.check_name == "unique":
                expected = quality.dq_unique(df, ch.column).count()
            elif ch.check_name == "not_null":
                expected = quality.dq_not_null(df, ch.column).count()
            else:
                expected = quality.dq_accepted_values(df, ch.column, ch.values).count()
            assert report[(model, ch.column, ch.check_name)] == expected, (model, ch)


def test_mock_generators_are_partition_independent(spark, sf_dir):
    from loanpulse.sources import synthetic

    customers = read_table(spark, sf_dir, "customers")
    products = read_table(spark, sf_dir, "loan_products")
    a = synthetic.mock_loan_applications(spark, customers, products, 500, 7, "2026-01-01")
    b = synthetic.mock_loan_applications(spark, customers.repartition(3), products.repartition(2), 500, 7, "2026-01-01")
    assert a.exceptAll(b).count() == 0 and a.count() == 500
    rows = a.collect()
    ids = {r["customer_id"] for r in customers.collect()}
    assert all(r["customer_id"] in ids for r in rows)
    assert all(300 <= r["credit_score"] <= 850 for r in rows)
    assert all(r["loan_status"] in schemas.LOAN_STATUS for r in rows)
    unreviewed = sum(r["reviewed_at"] is None for r in rows) / len(rows)
    assert 0.1 < unreviewed < 0.3
    assert all(r["reviewed_at"] is None or r["reviewed_at"] >= r["applied_at"] for r in rows)
    tx = synthetic.mock_transactions(spark, customers, 500, 7, "2026-01-01").collect()
    assert all((r["merchant"] is not None) == (r["transaction_type"] in ("payment", "refund")) for r in tx)
    assert all(10 <= r["amount"] <= 50_000 for r in tx)


def test_approx_review_hours_percentiles(spark, sf_dir, staged_apps):
    products = {r["product_id"]: r["product_type"] for r in read_table(spark, sf_dir, "loan_products").collect()}
    groups = defaultdict(list)
    for r in staged_apps:
        if r["applied_at"] is not None and r["reviewed_at"] is not None:
            hours = (r["reviewed_at"] - r["applied_at"]).total_seconds() / 3600.0
            if hours >= 0:
                groups[products.get(r["product_id"])].append(hours)
    rows = {r["product_type"]: r for r in jobs.approx_review_hours_percentiles(spark, sf_dir).collect()}
    assert set(rows) == set(groups)
    for kind, values in groups.items():
        for col, fraction in (("median_hours", 0.5), ("p95_hours", 0.95)):
            got = rows[kind][col]
            assert any(abs(v - got) < 1e-9 for v in values)
            ranked = sorted(values)
            n = len(ranked)
            positions = [k for k in range(1, n + 1) if abs(ranked[k - 1] - got) < 1e-9]
            assert any(abs(k - fraction * n) <= 0.01 * n + 1 for k in positions), (kind, col)
