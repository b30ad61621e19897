"""Column expressions used across the models (names, ages, interest, categories)."""

from loanpulse.functions.columns import (
    age_years,
    amount_eligibility,
    annual_interest,
    days_between,
    debt_category,
    exact_mean_double,
    full_name,
    has_defaults,
    hours_between,
    label_fix,
    lower_email,
    month_start,
    normal_email,
    normal_phone,
    range_width,
    risk_score,
    rounded_mean,
)

__all__ = [
    "age_years",
    "amount_eligibility",
    "annual_interest",
    "days_between",
    "debt_category",
    "exact_mean_double",
    "full_name",
    "has_defaults",
    "hours_between",
    "label_fix",
    "lower_email",
    "month_start",
    "normal_email",
    "normal_phone",
    "range_width",
    "risk_score",
    "rounded_mean",
]
