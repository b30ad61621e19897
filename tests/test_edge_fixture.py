"""Hand-made edge cases for the models, marts and quality suites.

All rows below are made up for the test. The reporting date is 2025-02-28.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from loanpulse import schemas
from loanpulse.operators import layers, models, quality, staging
from loanpulse.sources.tables import LendingTables

AS_OF = dt.date(2025, 2, 28)
EXTRACTED = dt.datetime(2025, 2, 27)


def _ts(day):
    return None if day is None else dt.datetime.fromisoformat(day)


@pytest.fixture(scope="module")
def tables(spark):
    customers = [
        (1, "Ada", "Stone", "Ada@Example.com", "+1 555 0100001", dt.date(1990, 2, 28)),
        (2, "Bo", "Reed", "bo@example.com", "+1 555 0100002", dt.date(2000, 2, 29)),
        (3, "Cy", None, "CY@example.com", "+1 555 0100003", dt.date(1980, 3, 1)),
        (4, "Di", "Marsh", "di@example.com", "+1 555 0100004", dt.date(1970, 12, 31)),
        (5, "Eli", "Frost", "eli@example.com", "+1 555 0100005", dt.date(1995, 1, 1)),
    ]
    customers = [
        (cid, fn, ln, em, ph, dob, "US", "Springfield", "employed", D("50000.00"), dt.datetime(2020, 1, 1))
        for cid, fn, ln, em, ph, dob in customers
    ]
    products = [
        (1, "P1", "personal", D("1000"), D("25000"), 12, 60, D("8.5"), "low"),
        (2, "P2", "personal", D("25001"), D("100000"), 12, 60, D("7.9"), "medium"),
        (7, "P7", "business", D("10000"), D("250000"), 12, 60, D("9.5"), "high"),
        (8, "P8", "business", D("250001"), D("5000000"), 12, 60, D("8.2"), "high"),
    ]
    bands = [
        (1, "Exceptional", 800, 850, "very_low", "d", D("0.001"), "approve"),
        (2, "Very Good", 740, 799, "low", "d", D("0.005"), "approve"),
        (3, "Good", 670, 739, "low", "d", D("0.015"), "approve"),
        (4, "Fair", 580, 669, "medium", "d", D("0.05"), "review"),
        (5, "Poor", 500, 579, "high", "d", D("0.15"), "restrict"),
        (6, "Very Poor", 300, 499, "very_high", "d", D("0.35"), "decline"),
    ]
    apps = [
        (1, 1, 1, D("1001.00"), 800, D("0.05"), "approved", "2025-01-01"),
        (2, 1, 1, D("25000.00"), 850, D("0.55"), "disbursed", "2025-01-02"),
        (3, 2, 2, D("25000.50"), 799, D("0.50"), "rejected", "2025-01-05"),
        (4, 2, 1, D("25000.01"), 800, D("0.50"), "defaulted", "2025-01-05"),
        (5, 3, 99, D("5000.00"), 300, D("0.51"), "pending", None),
        (6, 3, 7, D("10000.00"), 499, D("0.65"), "closed", "2025-01-09"),
        (7, 5, 8, D("300000.00"), 580, None, "approved", "2025-01-10"),
        (8, 77, 8, None, 700, D("0.20"), "pending", "2025-01-11"),
    ]
    apps = [
        (aid, cid, pid, amt, score, D("60000.00"), ratio, "employed", status, _ts(day), None, EXTRACTED)
        for aid, cid, pid, amt, score, ratio, status, day in apps
    ]
    # An older version of application 4, extracted earlier, must be ignored by staging.
    apps.append((4, 2, 1, D("25000.01"), 800, D("60000.00"), D("0.50"), "employed", "pending", _ts("2025-01-05"), None, dt.datetime(2025, 1, 6)))
    txns = [
        (1, 1, "deposit", D("100.00"), "completed", "2025-02-01"),
        (2, 1, "deposit", D("50.00"), "failed", "2025-02-02"),
        (3, 1, "withdrawal", D("30.00"), "pending", "2025-02-03"),
        (4, 1, "refund", D("20.00"), "completed", "2025-02-04"),
        (5, 2, "payment", None, "completed", "2025-02-05"),
        (6, 4, "transfer", D("10.00"), "completed", "2025-02-06"),
    ]
    txns = [
        (tid, cid, kind, amt, D("100.00"), "USD", status, None, "made-up", _ts(day), EXTRACTED)
        for tid, cid, kind, amt, status, day in txns
    ]
    return LendingTables(
        customers=spark.createDataFrame(customers, schemas.CUSTOMERS),
        loan_products=spark.createDataFrame(products, schemas.LOAN_PRODUCTS),
        credit_score_bands=spark.createDataFrame(bands, schemas.CREDIT_SCORE_BANDS),
        loan_applications=spark.createDataFrame(apps, schemas.LOAN_APPLICATIONS),
        account_transactions=spark.createDataFrame(txns, schemas.ACCOUNT_TRANSACTIONS),
    )


def test_staged_customers(tables):
    rows = {r["customer_id"]: r for r in staging.stg_customers(tables.customers, AS_OF).collect()}
    assert [rows[i]["full_name"] for i in range(1, 6)] == ["Ada Stone", "Bo Reed", None, "Di Marsh", "Eli Frost"]
    assert [rows[i]["age"] for i in range(1, 6)] == [35, 24, 44, 54, 30]
    assert rows[1]["email"] == "ada@example.com"


def test_eligibility_and_interest(tables):
    rows = {r["application_id"]: r for r in models.loan_application_summary(tables.loan_applications, tables.loan_products).collect()}
    assert len(rows) == 8
    assert [rows[i]["amount_eligibility"] for i in range(1, 9)] == [
        "within_range", "within_range", "below_minimum", "above_maximum",
        "within_range", "within_range", "within_range", "within_range",
    ]
    assert [rows[i]["estimated_annual_interest"] for i in range(1, 9)] == [
        D("85.09"), D("2125.00"), D("1975.04"), D("2125.00"), None, D("950.00"), D("24600.00"), None,
    ]
    assert rows[4]["loan_status"] == "defaulted"


def test_transaction_summary(tables):
    rows = {r["customer_id"]: r for r in models.customer_transactions_summary(tables.account_transactions).collect()}
    assert set(rows) == {1, 2, 4}
    one, two, four = rows[1], rows[2], rows[4]
    assert (one["total_transactions"], one["total_amount"], one["avg_transaction_amount"], one["max_transaction_amount"]) == (4, D("200.00"), 50.0, D("100.00"))
    assert (one["total_deposits"], one["total_withdrawals"], one["total_payments"], one["total_failed_transactions"]) == (D("150.00"), D("30.00"), D("0.00"), 1)
    assert (two["total_amount"], two["avg_transaction_amount"], two["total_deposits"], two["total_payments"]) == (None, None, D("0.00"), None)
    assert (four["total_amount"], four["total_deposits"]) == (D("10.00"), D("0.00"))


def test_customer_results(tables):
    t = tables
    assess = {
        r["customer_id"]: r
        for r in models.customer_risk_assessment(t.customers, t.loan_applications, t.credit_score_bands, t.account_transactions, AS_OF).collect()
    }
    c360 = {
        r["customer_id"]: r
        for r in models.customer_360(t.customers, t.loan_applications, t.credit_score_bands, t.account_transactions, t.loan_products, AS_OF).collect()
    }
    expected = {
        1: (825.0, 0.30, "Exceptional", 5, "low_debt", False, 1, "disbursed"),
        2: (799.5, 0.50, None, 0, "medium_debt", True, 0, "defaulted"),
        3: (399.5, 0.58, "Very Poor", 1, "high_debt", False, 0, "pending"),
        4: (None, None, None, 0, "low_debt", False, None, None),
        5: (580.0, None, "Fair", 3, "low_debt", False, 1, "approved"),
    }
    assert set(assess) == set(expected) == set(c360)
    for cid, (score, ratio, band, risk, debt, defaults, approved, latest_status) in expected.items():
        a = assess[cid]
        assert a["avg_credit_score"] == score
        assert (a["avg_debt_to_income_ratio"] is None) == (ratio is None)
        if ratio is not None:
            assert a["avg_debt_to_income_ratio"] == pytest.approx(ratio)
        assert (a["credit_band"], a["risk_score"], a["debt_category"], a["has_defaults"], a["total_approved"]) == (
            band, risk, debt, defaults, approved,
        )
        assert c360[cid]["latest_loan_status"] == latest_status
    assert c360[3]["latest_applied_at"] is None and c360[3]["latest_product"] is None
    assert c360[2]["latest_requested_amount"] == D("25000.01")


def test_portfolio(tables):
    rows = {(r["product_type"], r["risk_category"]): r for r in models.loan_portfolio(tables.loan_applications, tables.loan_products).collect()}
    assert set(rows) == {("personal", "low"), ("personal", "medium"), ("business", "high"), (None, None)}
    low = rows[("personal", "low")]
    assert (low["total_applications"], low["total_approved"], low["total_defaulted"], low["total_disbursed"]) == (3, 1, 1, 1)
    assert (low["avg_requested_amount"], low["total_requested_amount"], low["avg_credit_score"]) == (D("17000.34"), D("51001.01"), D("816.67"))
    assert (low["avg_debt_to_income_ratio"], low["avg_interest_rate"], low["total_estimated_interest"]) == (D("0.3667"), D("8.50"), D("4335.09"))
    biz = rows[("business", "high")]
    assert (biz["total_applications"], biz["avg_requested_amount"], biz["total_requested_amount"]) == (3, D("155000.00"), D("310000.00"))
    assert (biz["avg_credit_score"], biz["avg_debt_to_income_ratio"], biz["avg_interest_rate"], biz["total_estimated_interest"]) == (
        D("593.00"), D("0.4250"), D("8.63"), D("25550.00"),
    )
    unknown = rows[(None, None)]
    assert (unknown["total_applications"], unknown["avg_interest_rate"], unknown["total_estimated_interest"]) == (1, None, None)


def test_quality_failures(spark, tables):
    staged = quality.run_suite(spark, layers.build_staging(tables, AS_OF), quality.STAGING_CHECKS).collect()
    assert len(staged) == 21 and all(r["passed"] for r in staged)
    inter = quality.run_suite(spark, layers.public(layers.build_intermediate(tables, AS_OF)), quality.INTERMEDIATE_CHECKS).collect()
    assert len(inter) == 15
    failing = {(r["model"], r["column_name"]): r["failures"] for r in inter if not r["passed"]}
    assert failing == {
        ("customer_risk_profile", "avg_credit_score"): 1,
        ("customer_risk_profile", "total_applications"): 1,
        ("customer_transactions_summary", "total_amount"): 1,
    }
    mart = quality.run_suite(spark, layers.build_marts(tables, AS_OF), quality.MART_CHECKS).collect()
    assert len(mart) == 12
    failing = {(r["model"], r["column_name"]): r["failures"] for r in mart if not r["passed"]}
    assert failing == {("loan_portfolio", "product_type"): 1, ("customer_360", "full_name"): 1}
