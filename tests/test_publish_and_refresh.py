"""Failure paths: rejected loads and interrupted runs leave published data intact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanpulse import jobs, schemas
from loanpulse.config import fresh_subdir
from loanpulse.operators.exposure import REFRESH_STEPS, refresh_run_log
from loanpulse.plans import refresh
from loanpulse.plans.upsert import CurrentStateTable
from loanpulse.sinks.publish import TableStore, list_names
from loanpulse.sources.seeds import SeedLoadError, load_and_publish_seeds, load_seed_csv
from loanpulse.sources.tables import LendingTables, read_table


def test_publish_keeps_old_version_when_validation_fails(spark, small_dir):
    store = TableStore(spark, fresh_subdir(spark, "test-publish"))
    rows = read_table(spark, small_dir, "loan_products")
    store.publish(rows.limit(3), "loan_products")

    def reject(df):
        raise ValueError("made-up validation failure")

    with pytest.raises(ValueError):
        store.publish(rows, "loan_products", validate=reject)
    assert store.read("loan_products").count() == 3
    assert TableStore(spark, store.root).read("loan_products").count() == 3
    store.publish(rows, "loan_products")
    assert store.read("loan_products").count() == rows.count()
    assert spark.table("lending.loan_products").count() == rows.count()


def test_seed_load_rejects_bad_values_and_headers(spark, tmp_path):
    # Made-up seed files: one good, one with an unparsable rate, one with a wrong header.
    header = ",".join(f.name for f in schemas.LOAN_PRODUCTS.fields)
    good = tmp_path / "good"
    good.mkdir()
    (good / "p.csv").write_text(header + "\n1,Plain, spaced ,1000.00,2000.00,12,24,9.2500,low\n")
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "p.csv").write_text(header + "\n1,Plain,x,1000.005,2000.00,12,24,9.25,low\n")
    wrong = tmp_path / "wrong"
    wrong.mkdir()
    (wrong / "p.csv").write_text(header.replace("risk_category", "risk") + "\n1,Plain,x,1,2,12,24,9.25,low\n")
    row = load_seed_csv(spark, str(good), schemas.LOAN_PRODUCTS).collect()[0]
    assert row["product_type"] == " spaced " and str(row["base_interest_rate"]) == "9.2500"
    for folder in (bad, wrong):
        with pytest.raises(SeedLoadError):
            load_seed_csv(spark, str(folder), schemas.LOAN_PRODUCTS)
    store = TableStore(spark, fresh_subdir(spark, "test-seeds"))
    load_and_publish_seeds(spark, {"loan_products": str(good)}, store)
    with pytest.raises(SeedLoadError):
        load_and_publish_seeds(spark, {"loan_products": str(bad)}, store)
    assert store.read("loan_products").count() == 1


def test_refresh_gates_and_resumes(spark, small_dir):
    records = read_table(spark, small_dir, "api_records")
    tables = LendingTables.load(spark, small_dir)
    clean_target = fresh_subdir(spark, "test-refresh")
    expected = sorted(refresh.gated_refresh(spark, records, tables, clean_target, "2026-01-01").collect())
    assert len(expected) == 21
    assert not TableStore(spark, clean_target).exists("customer_risk_assessment")
    for point in ("ingest_report", "raw_published/loan_applications", "staging/stg_transactions"):
        target = fresh_subdir(spark, "test-resume")

        def stop(step):
            if step == point:
                raise InterruptedError(step)

        with pytest.raises(InterruptedError):
            refresh.gated_refresh(spark, records, tables, target, "2026-01-01", stop)
        resumed = sorted(refresh.gated_refresh(spark, records, tables, target, "2026-01-01").collect())
        assert resumed == expected
        assert len(list_names(spark, f"{target}/_runs")) == 1
        store = TableStore(spark, target)
        raw = store.read("raw_loan_applications")
        clean_raw = TableStore(spark, clean_target).read("raw_loan_applications")
        assert raw.exceptAll(clean_raw).count() == 0 and clean_raw.exceptAll(raw).count() == 0


def test_mended_input_is_checked_again_the_same_day(spark, small_dir):
    """The same target reports the old failure first, and none once the input is mended."""
    tables = LendingTables.load(spark, small_dir)
    records = read_table(spark, small_dir, "api_records").where(F.lit(False))
    target = fresh_subdir(spark, "test-mended")

    def failures(inputs):
        report = refresh.gated_refresh(spark, records, inputs, target, "2026-01-01").collect()
        return {(r["model"], r["column_name"], r["check_name"]): r["failures"] for r in report}

    # Made-up fault: every customer has the same address.
    broken = failures(tables.replace(customers=tables.customers.withColumn("email", F.lit("same@example.com"))))
    emails = [key for key in broken if key[1:] == ("email", "unique")]
    assert emails and broken[emails[0]] > 0
    mended = tables.customers.withColumn("email", F.concat(F.col("customer_id").cast("string"), F.lit("@example.com")))
    assert failures(tables.replace(customers=mended))[emails[0]] == 0


def test_refresh_publishes_marts_when_checks_pass(spark, small_dir):
    """Inputs cleaned so that every declared check passes: all 48 checks run and the marts publish."""
    t = LendingTables.load(spark, small_dir)
    products = t.loan_products.where(F.col("risk_category").isin(schemas.RISK_CATEGORY))
    apps = t.loan_applications.where(
        F.col("loan_status").isin(schemas.LOAN_STATUS)
        & F.col("customer_id").isNotNull()
        & F.col("credit_score").isNotNull()
    ).join(products.select("product_id"), "product_id", "left_semi")
    txns = t.account_transactions.where(
        F.col("transaction_type").isin(schemas.TRANSACTION_TYPE)
        & F.col("customer_id").isNotNull()
        & F.col("amount").isNotNull()
    )
    customers = (
        t.customers.where(
            F.col("employment_status").isin(schemas.EMPLOYMENT_STATUS)
            & F.col("last_name").isNotNull()
            & F.col("annual_income").isNotNull()
        )
        .withColumn("email", F.concat(F.col("customer_id").cast("string"), F.lit("@example.com")))
        .join(apps.select("customer_id"), "customer_id", "left_semi")
    )
    clean = t.replace(customers=customers, loan_products=products, loan_applications=apps, account_transactions=txns)
    records = read_table(spark, small_dir, "api_records").where(F.lit(False))
    target = fresh_subdir(spark, "test-refresh-pass")
    report = refresh.gated_refresh(spark, records, clean, target, "2026-01-01").collect()
    assert len(report) == 48 and all(r["passed"] for r in report), [r for r in report if not r["passed"]]
    store = TableStore(spark, target)
    for mart in refresh.MART_TABLES:
        assert store.exists(mart)
    assert store.read("customer_360").count() == customers.count()


def test_upsert_is_idempotent(spark, small_dir):
    rows = read_table(spark, small_dir, "loan_applications")
    cutoff = F.lit("2025-09-01").cast("timestamp_ntz")
    table = CurrentStateTable(spark, fresh_subdir(spark, "test-upsert"), rows.schema, key="application_id")
    table.merge(rows.where(F.col("extracted_at") < cutoff))
    batch = rows.where(F.col("extracted_at") >= cutoff)
    table.merge(batch)
    first = sorted(table.read().collect())
    table.merge(batch)
    assert sorted(table.read().collect()) == first
    table.compact()
    table.merge(batch)
    twice = table.read()
    assert len(table.log.versions()) == 2 and sorted(twice.collect()) == first
    expected = jobs.stg_loan_applications(spark, small_dir)
    assert twice.drop("extracted_at").exceptAll(expected).count() == 0
    assert twice.count() == expected.count()


@pytest.mark.parametrize("layer,checks,stored", [
    ("staging", 21, ["stg_customers", "stg_transactions"]),
    ("intermediate", 15, ["customer_risk_profile", "customer_transactions_summary"]),
])
def test_layer_rebuild_reports_and_stores(spark, small_dir, layer, checks, stored):
    target = fresh_subdir(spark, f"test-rebuild-{layer}")
    report = refresh.layer_rebuild(spark, LendingTables.load(spark, small_dir), target, layer, "2026-01-01").collect()
    assert len(report) == checks
    store = TableStore(spark, target)
    for name in stored:
        assert store.exists(name)
        assert spark.table(name).count() == store.read(name).count()


class Killed(BaseException):
    """Ends a run as the loss of its process would: no code of the run reacts to it."""


def test_run_log_shows_an_interrupted_run(spark, small_dir):
    t, target = LendingTables.load(spark, small_dir), fresh_subdir(spark, "test-events")
    records = read_table(spark, small_dir, "api_records")

    def stop(step):
        if step == "staging/stg_transactions":
            raise Killed

    def log():
        return {r["step"]: (r["attempts"], r["outcome"]) for r in refresh_run_log(refresh.run_events(spark, target)).collect()}

    assert log() == {}
    with pytest.raises(Killed):
        refresh.gated_refresh(spark, records, t, target, "2026-01-01", stop)
    assert log() == dict.fromkeys(REFRESH_STEPS, (0, "not_run")) | {"load_api_data": (1, "succeeded"), "load_seeds": (1, "succeeded"), "build_staging": (1, "interrupted")}
    refresh.gated_refresh(spark, records, t, target, "2026-01-01")
    assert log() == dict.fromkeys(REFRESH_STEPS, (0, "not_run")) | {"load_api_data": (1, "succeeded"), "load_seeds": (1, "succeeded"), "build_staging": (2, "succeeded"), "check_staging": (1, "failed")}
    assert refresh.run_events(spark, target).where("event = 'failed'").first()["message"].startswith("BrokenChecks")
