"""Declared schemas, length limits, required keys and accepted label lists.

These are the typed contracts of the raw tables and feeds. Money is
``decimal(18,2)``, ratios ``decimal(9,4)``, rates and probabilities
``decimal(7,4)``, event times ``timestamp_ntz`` and ids ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(9, 4)
RATE = T.DecimalType(7, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("employment_status", T.StringType()),
    ("annual_income", MONEY),
    ("created_at", TS),
)

LOAN_PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("product_type", T.StringType()),
    ("min_amount", MONEY),
    ("max_amount", MONEY),
    ("min_term_months", T.IntegerType()),
    ("max_term_months", T.IntegerType()),
    ("base_interest_rate", RATE),
    ("risk_category", T.StringType()),
)

CREDIT_SCORE_BANDS = _schema(
    ("band_id", T.LongType()),
    ("band_name", T.StringType()),
    ("score_min", T.IntegerType()),
    ("score_max", T.IntegerType()),
    ("risk_level", T.StringType()),
    ("description", T.StringType()),
    ("default_probability", RATE),
    ("recommended_action", T.StringType()),
)

#: The eleven columns of one loan application, as delivered by the feed.
APPLICATION_FIELDS = _schema(
    ("application_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("requested_amount", MONEY),
    ("credit_score", T.IntegerType()),
    ("annual_income", MONEY),
    ("debt_to_income_ratio", RATIO),
    ("employment_status", T.StringType()),
    ("loan_status", T.StringType()),
    ("applied_at", TS),
    ("reviewed_at", TS),
)

#: The ten columns of one account transaction, as delivered by the feed.
TRANSACTION_FIELDS = _schema(
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("transaction_type", T.StringType()),
    ("amount", MONEY),
    ("balance_after", MONEY),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("merchant", T.StringType()),
    ("description", T.StringType()),
    ("created_at", TS),
)

LOAN_APPLICATIONS = T.StructType(APPLICATION_FIELDS.fields + [T.StructField("extracted_at", TS, True)])
ACCOUNT_TRANSACTIONS = T.StructType(TRANSACTION_FIELDS.fields + [T.StructField("extracted_at", TS, True)])

API_RECORDS = _schema(
    ("record_id", T.LongType()),
    ("feed", T.StringType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("received_at", TS),
    ("body", T.StringType()),
)

TABLE_SCHEMAS = {
    "customers": CUSTOMERS,
    "loan_products": LOAN_PRODUCTS,
    "credit_score_bands": CREDIT_SCORE_BANDS,
    "loan_applications": LOAN_APPLICATIONS,
    "account_transactions": ACCOUNT_TRANSACTIONS,
    "api_records": API_RECORDS,
}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "loan_products": "product_id",
    "credit_score_bands": "band_id",
    "loan_applications": "application_id",
    "account_transactions": "transaction_id",
}

# Accepted label values per column (the checked domains of the models).
EMPLOYMENT_STATUS = ["employed", "self_employed", "unemployed", "retired"]
RISK_CATEGORY = ["low", "medium", "high"]
RISK_LEVEL = ["very_low", "low", "medium", "high", "very_high"]
RECOMMENDED_ACTION = ["approve", "review", "restrict", "decline"]
LOAN_STATUS = ["pending", "approved", "rejected", "disbursed", "defaulted", "closed"]
TRANSACTION_TYPE = ["deposit", "withdrawal", "transfer", "payment", "refund"]
TRANSACTION_STATUS = ["completed", "pending", "failed"]
AMOUNT_ELIGIBILITY = ["below_minimum", "above_maximum", "within_range"]
DEBT_CATEGORY = ["low_debt", "medium_debt", "high_debt"]


class FeedSpec:
    """How one JSON feed maps onto its raw table."""

    def __init__(self, feed, table, fields, key, optional, limits):
        self.feed = feed
        self.table = table
        self.fields = fields
        self.key = key
        self.optional = tuple(optional)
        self.limits = dict(limits)

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields.fields if f.name not in self.optional]


# Feed contracts: required keys, optional keys and string length limits.
APPLICATION_FEED = FeedSpec(
    feed="loan_applications",
    table="loan_applications",
    fields=APPLICATION_FIELDS,
    key="application_id",
    optional=["reviewed_at"],
    limits={"employment_status": 50, "loan_status": 50},
)

TRANSACTION_FEED = FeedSpec(
    feed="transactions",
    table="account_transactions",
    fields=TRANSACTION_FIELDS,
    key="transaction_id",
    optional=["merchant"],
    limits={"currency": 10, "transaction_type": 50, "status": 50, "merchant": 255},
)

FEEDS = {spec.feed: spec for spec in (APPLICATION_FEED, TRANSACTION_FEED)}
