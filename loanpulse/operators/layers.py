"""Build the staging, intermediate and mart layers from a set of raw tables.

Each builder returns ``{model_name: DataFrame}``. Downstream layers start from
the staged raw tables, so a caller that persists or stores the staged tables
(as the gated refresh does) gets reuse for free by passing them back in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from loanpulse.operators import models, staging
from loanpulse.sources.tables import LendingTables


def build_staging(t: LendingTables, as_of: _dt.date | str | None = None) -> dict[str, DataFrame]:
    return {
        "stg_customers": staging.stg_customers(t.customers, as_of),
        "stg_loan_products": staging.stg_loan_products(t.loan_products),
        "stg_credit_score_bands": staging.stg_credit_score_bands(t.credit_score_bands),
        "stg_loan_applications": staging.stg_loan_applications(t.loan_applications),
        "stg_transactions": staging.stg_transactions(t.account_transactions),
    }


def build_intermediate_from_staged(
    t: LendingTables,
    staged_applications: DataFrame,
    staged_transactions: DataFrame,
    as_of: _dt.date | str | None = None,
) -> dict[str, DataFrame]:
    """Intermediate models plus the private wide profile used by the marts.

    The application statistics and each customer's latest application come
    from one aggregation over the application summary.
    """
    app_summary = models.loan_application_summary_from_staged(staged_applications, t.loan_products)
    stats = models.customer_application_stats(app_summary, models.latest_application_agg())
    wide = models.risk_profile_wide(t.customers, None, t.credit_score_bands, as_of, stats=stats)
    return {
        "customer_risk_profile": wide.select(*models.RISK_PROFILE_COLUMNS),
        "loan_application_summary": app_summary,
        "customer_transactions_summary": models.transaction_summary(staged_transactions).select(
            *models.TRANSACTION_SUMMARY_COLUMNS
        ),
        "_risk_profile_wide": wide,
    }


def build_intermediate(t: LendingTables, as_of: _dt.date | str | None = None) -> dict[str, DataFrame]:
    return build_intermediate_from_staged(
        t,
        staging.current_applications(t.loan_applications),
        staging.current_transactions(t.account_transactions),
        as_of,
    )


def build_marts_from_intermediate(inter: dict[str, DataFrame]) -> dict[str, DataFrame]:
    wide = inter["_risk_profile_wide"]
    summary = inter["customer_transactions_summary"]
    apps = inter["loan_application_summary"]
    return {
        "customer_risk_assessment": models.risk_assessment_from_parts(wide, summary),
        "loan_portfolio": models.portfolio_from_summary(apps).select(*models.LOAN_PORTFOLIO_COLUMNS),
        "customer_360": models.customer_360_from_parts(wide, summary, apps),
    }


def build_marts(t: LendingTables, as_of: _dt.date | str | None = None) -> dict[str, DataFrame]:
    return build_marts_from_intermediate(build_intermediate(t, as_of))


def public(models_by_name: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop private helper entries (names starting with an underscore)."""
    return {k: v for k, v in models_by_name.items() if not k.startswith("_")}
