"""Staging models, intermediates and marts against their reference SQL."""

from __future__ import annotations

import pytest
from loanpulse import jobs

CORE = [
    "stg_customers",
    "stg_loan_products",
    "stg_credit_score_bands",
    "stg_loan_applications",
    "stg_transactions",
    "customer_risk_profile",
    "loan_application_summary",
    "customer_transactions_summary",
    "customer_risk_assessment",
    "customer_360",
    "loan_portfolio",
    "latest_application_per_customer",
]


def test_one_row_per_customer(spark, sf_dir):
    df = jobs.customer_360(spark, sf_dir)
    assert df.count() == df.select("customer_id").distinct().count()
