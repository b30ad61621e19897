"""Analytic reports over the staged lending tables.

Every report takes already-staged inputs (see :mod:`loanpulse.operators.staging`)
and returns a lazy DataFrame. Scale notes:

* Grouped reports use built-in aggregates, so Spark combines rows map-side
  before the shuffle; a customer holding a large share of rows is reduced
  early.
* Per-customer time windows first aggregate to one row per customer and day
  (or month), so a window partition is bounded by the calendar, not by how
  many rows one customer has.
* "Last row per group" reports use ``max`` over a struct led by the ordering
  keys instead of a window, which also aggregates partially.
* Lookup tables are broadcast only after a row-count check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpulse import schemas
from loanpulse.config import as_date
from loanpulse.functions import (
    age_years,
    exact_mean_double,
    hours_between,
    label_fix,
    month_start,
    normal_email,
)
from loanpulse.operators.asof import asof_latest
from loanpulse.operators.sequences import previous_in_group, trailing_30d_counts

_MICROS_PER_DAY = 86_400_000_000
#: Parts into which each customer's transactions are split for joins with per-customer statistics.
CUSTOMER_SHARES = 8


def _product_types(products: DataFrame) -> DataFrame:
    return products.select(F.col("product_id").alias("_pid"), "product_type")


def with_product_type(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    """Applications with the ``product_type`` of their product (null when unknown)."""
    p = _product_types(products)
    return staged_applications.join(p, F.col("product_id") == F.col("_pid"), "left").drop("_pid")


# ---------------------------------------------------------------- transaction reports

def daily_transaction_volume(staged_transactions: DataFrame) -> DataFrame:
    """Per (day, type, status): rows, gross amount and distinct active customers."""
    return staged_transactions.groupBy(
        F.to_date("created_at").alias("created_date"), "transaction_type", "status"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def rolling_30d_customer_flows(staged_transactions: DataFrame) -> DataFrame:
    """Per customer and active day: deposits, withdrawals and rows over the trailing 30 days.

    Rows are first reduced to one per (customer, day); the 30-day range
    window then runs over at most one row per calendar day and customer.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")
    daily = (
        staged_transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("created_at").alias("day"))
        .agg(
            F.sum(F.when(kind == "deposit", amount)).alias("_dep"),
            F.sum(F.when(kind == "withdrawal", amount)).alias("_wd"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    zero = F.lit(0).cast("decimal(28,2)")
    return daily.select(
        "customer_id",
        "day",
        F.coalesce(F.sum("_dep").over(w), zero).cast("decimal(28,2)").alias("deposits_30d"),
        F.coalesce(F.sum("_wd").over(w), zero).cast("decimal(28,2)").alias("withdrawals_30d"),
        F.sum("_n").over(w).cast("long").alias("transactions_30d"),
    )


def monthly_transaction_type_pivot(staged_transactions: DataFrame) -> DataFrame:
    """Per (customer, month): gross amount per transaction type, plus 'other'."""
    kind, amount = F.col("transaction_type"), F.col("amount")
    known = F.coalesce(kind.isin(schemas.TRANSACTION_TYPE), F.lit(False))
    sums = [F.sum(F.when(kind == t, amount)).alias(t) for t in schemas.TRANSACTION_TYPE]
    return staged_transactions.groupBy("customer_id", month_start("created_at").alias("month")).agg(
        *sums, F.sum(F.when(~known, amount)).alias("other")
    )


def monthly_balance_snapshot(staged_transactions: DataFrame) -> DataFrame:
    """Per (customer, month): the last reported balance, its time and the month's rows."""
    last = F.max(F.struct("created_at", "transaction_id", "balance_after")).alias("_last")
    return (
        staged_transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("created_at").alias("month"))
        .agg(last, F.count(F.lit(1)).alias("transactions"))
        .select(
            "customer_id",
            "month",
            F.col("_last.balance_after").alias("closing_balance"),
            F.col("_last.created_at").alias("closing_at"),
            "transactions",
        )
    )


def merchant_refund_ratio(staged_transactions: DataFrame) -> DataFrame:
    """Per merchant: completed payment and refund amounts and the refunded share."""
    kind, amount = F.col("transaction_type"), F.col("amount")
    zero = F.lit(0).cast("decimal(28,2)")
    base = staged_transactions.where(
        F.col("merchant").isNotNull()
        & (F.col("status") == "completed")
        & amount.isNotNull()
        & kind.isin("payment", "refund")
    )
    agg = base.groupBy("merchant").agg(
        F.coalesce(F.sum(F.when(kind == "payment", amount)), zero).alias("payments"),
        F.coalesce(F.sum(F.when(kind == "refund", amount)), zero).alias("refunds"),
    )
    return agg.select(
        "merchant",
        "payments",
        "refunds",
        F.when(F.col("payments") != 0, F.col("refunds").cast("double") / F.col("payments").cast("double")).alias(
            "refund_share"
        ),
    )


def top_merchants_by_payment_volume(staged_transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest completed payment totals (ties by name)."""
    totals = (
        staged_transactions.where(
            (F.col("transaction_type") == "payment")
            & (F.col("status") == "completed")
            & F.col("merchant").isNotNull()
            & F.col("amount").isNotNull()
        )
        .groupBy("merchant")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("payments"))
    )
    order = [F.col("total_amount").desc(), F.col("merchant").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant",
        "total_amount",
        "payments",
    )


def transaction_amount_outliers(staged_transactions: DataFrame, min_rows: int = 20, z_limit: float = 4.0) -> DataFrame:
    """Completed transactions far above the customer's usual amount for their type.

    Per (customer, type) with at least ``min_rows`` base rows: mean and
    population standard deviation; flags rows above ``mean + z_limit * sd``.
    """
    base = staged_transactions.where(
        F.col("customer_id").isNotNull()
        & (F.col("status") == "completed")
        & F.col("transaction_type").isin(schemas.TRANSACTION_TYPE)
        & (F.col("amount") > 0)
    ).select("transaction_id", "customer_id", "transaction_type", "amount")
    stats = (
        base.groupBy("customer_id", "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("amount").cast("double")).alias("_mean"),
            F.stddev_pop(F.col("amount").cast("double")).alias("_sd"),
        )
        .where(F.col("_n") >= min_rows)
    )
    # Statistics are repeated once per share, so that the rows of one busy customer go to several tasks.
    share = F.pmod(F.xxhash64("transaction_id"), F.lit(CUSTOMER_SHARES)).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_SHARES - 1)))
    joined = base.withColumn("_share", share).join(stats.withColumn("_share", shares), ["customer_id", "transaction_type", "_share"])
    amt = F.col("amount").cast("double")
    return joined.where(amt > F.col("_mean") + F.lit(z_limit) * F.col("_sd")).select(
        "transaction_id",
        "customer_id",
        "transaction_type",
        "amount",
        F.try_divide(amt - F.col("_mean"), F.col("_sd")).alias("z"),
    )


def late_arrival_report(raw_transactions: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per created day over all raw rows: late rows (delay over ``late_hours``) and the maximum delay."""
    delay = hours_between("created_at", "extracted_at")
    late_micros = int(late_hours * 3_600_000_000)
    is_late = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("extracted_at")) > late_micros
    return (
        raw_transactions.groupBy(F.to_date("created_at").alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max(delay).alias("max_delay_hours"),
        )
        .select(
            "created_date",
            "rows",
            "late_rows",
            (F.col("late_rows") / F.col("rows")).alias("late_share"),
            "max_delay_hours",
        )
    )


# ---------------------------------------------------------------- application reports

def monthly_application_funnel(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per (month of application, product type): counts by exact loan status plus 'other'."""
    status = F.col("loan_status")
    apps = with_product_type(staged_applications, products)
    counts = [F.count_if(status == s).alias(s) for s in schemas.LOAN_STATUS]
    known = F.coalesce(status.isin(schemas.LOAN_STATUS), F.lit(False))
    return apps.groupBy(month_start("applied_at").alias("month"), "product_type").agg(
        F.count(F.lit(1)).alias("applications"), *counts, F.count_if(~known).alias("other")
    )


def review_turnaround_by_product(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per product type: reviewed, unreviewed and negative-delay rows; mean and max review hours."""
    apps = with_product_type(staged_applications, products)
    hours = hours_between("applied_at", "reviewed_at")
    reviewed = F.col("applied_at").isNotNull() & F.col("reviewed_at").isNotNull()
    good = F.when(reviewed & (hours >= 0), hours)
    return apps.groupBy("product_type").agg(
        F.count_if(reviewed).alias("reviewed"),
        F.count_if(F.col("reviewed_at").isNull()).alias("unreviewed"),
        F.count_if(reviewed & (hours < 0)).alias("negative_rows"),
        F.avg(good).alias("mean_hours"),
        F.max(good).alias("max_hours"),
    )


def credit_score_change_between_applications(staged_applications: DataFrame) -> DataFrame:
    """Per application: the customer's previous application, score change and days since.

    Order within a customer is (applied_at, application_id); see
    :func:`loanpulse.operators.sequences.previous_in_group` for the skew-safe plan.
    """
    apps = staged_applications.select("application_id", "customer_id", "credit_score", "applied_at")
    prev = previous_in_group(apps, "customer_id", "applied_at", "application_id", ["credit_score"])
    return prev.select(
        "application_id",
        "customer_id",
        "prev_application_id",
        (F.col("credit_score") - F.col("prev_credit_score")).cast("int").alias("score_change"),
        (
            F.timestamp_diff("MICROSECOND", F.col("prev_applied_at"), F.col("applied_at")) / F.lit(float(_MICROS_PER_DAY))
        ).alias("days_since_previous"),
    )


def applications_last_30d(staged_applications: DataFrame) -> DataFrame:
    """Per application: the customer's applications in the 30 days up to it, and distinct products.

    See :func:`loanpulse.operators.sequences.trailing_30d_counts` for the skew-safe plan.
    """
    apps = staged_applications.select("application_id", "customer_id", "applied_at", "product_id")
    counted = trailing_30d_counts(apps, "customer_id", "applied_at", "product_id")
    return counted.select(
        "application_id",
        "customer_id",
        F.col("n_30d").alias("apps_30d"),
        F.col("distinct_30d").alias("distinct_products_30d"),
    )


def exposure_by_country(staged_applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Disbursed loans, borrowers and amount by the borrower's country and city.

    Loans are first summed per customer so the join with the customer table
    sees one row per borrower.
    """
    per_customer = (
        staged_applications.where((F.col("loan_status") == "disbursed") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_loans"), F.sum("requested_amount").alias("_amount"))
    )
    joined = per_customer.join(customers.select("customer_id", "country", "city"), "customer_id", "inner")
    return joined.groupBy("country", "city").agg(
        F.sum("_loans").alias("loans"),
        F.count(F.lit(1)).alias("borrowers"),
        F.sum("_amount").cast("decimal(28,2)").alias("disbursed_amount"),
    )


def balance_before_application(staged_applications: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Per application: the customer's last reported balance at or before the application time."""
    apps = staged_applications.where(
        F.col("customer_id").isNotNull() & F.col("applied_at").isNotNull()
    ).select("application_id", "customer_id", "applied_at")
    txns = staged_transactions.select("transaction_id", "customer_id", "created_at", "balance_after")
    out = asof_latest(
        apps,
        txns,
        key="customer_id",
        left_time="applied_at",
        right_time="created_at",
        tie_break="transaction_id",
        payload=["transaction_id", "balance_after", "created_at"],
    )
    return out.select(
        "application_id",
        "customer_id",
        "applied_at",
        F.col("transaction_id").alias("last_transaction_id"),
        F.col("balance_after").alias("last_balance"),
        F.col("created_at").alias("last_transaction_at"),
    )


def application_score_band(staged_applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Each application with the band holding its own credit score (inclusive bounds)."""
    b = bands.select("band_id", "band_name", "risk_level", "score_min", "score_max")
    cond = (F.col("credit_score") >= F.col("score_min")) & (F.col("credit_score") <= F.col("score_max"))
    return staged_applications.select("application_id", "credit_score", "loan_status").join(b, cond, "left").select(
        "application_id", "credit_score", "band_id", "band_name", "risk_level", "loan_status"
    )


def band_default_backtest(scored_applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Per band: outcome rows, defaults, observed default rate and the band's stated probability."""
    status = F.col("loan_status")
    outcome = status.isin("approved", "disbursed", "defaulted", "closed")
    per_band = (
        scored_applications.where(F.col("band_id").isNotNull())
        .groupBy("band_id")
        .agg(F.count_if(outcome).alias("outcomes"), F.count_if(status == "defaulted").alias("defaulted"))
    )
    prob = bands.select(F.col("band_id").alias("_bid"), "default_probability")
    return per_band.join(prob, F.col("band_id") == F.col("_bid"), "left").select(
        "band_id",
        "outcomes",
        "defaulted",
        F.when(F.col("outcomes") > 0, F.col("defaulted") / F.col("outcomes")).alias("observed_rate"),
        "default_probability",
    )


def income_discrepancy_report(staged_applications: DataFrame, customers: DataFrame, r: float | str = "1.5") -> DataFrame:
    """Applications whose stated income differs from the customer record by more than ``r`` times."""
    ratio_limit = F.lit(Decimal(str(r)))
    cust = customers.select("customer_id", F.col("annual_income").alias("recorded_income")).where(
        F.col("recorded_income").isNotNull() & (F.col("recorded_income") > 0)
    )
    apps = staged_applications.where(F.col("annual_income").isNotNull()).select(
        "application_id", "customer_id", F.col("annual_income").alias("stated_income")
    )
    joined = apps.join(cust, "customer_id", "inner")
    s, c = F.col("stated_income"), F.col("recorded_income")
    flagged = joined.where((s > c * ratio_limit) | (s * ratio_limit < c))
    return flagged.select(
        "application_id",
        "customer_id",
        "stated_income",
        "recorded_income",
        (s.cast("double") / c.cast("double")).alias("ratio"),
    )


def vintage_default_rates(staged_applications: DataFrame, products: DataFrame) -> DataFrame:
    """Per (application month, product type) of booked loans: defaults and default rate."""
    status = F.col("loan_status")
    booked = with_product_type(staged_applications, products).where(
        status.isin("disbursed", "defaulted", "closed") & F.col("applied_at").isNotNull()
    )
    agg = booked.groupBy(month_start("applied_at").alias("vintage"), "product_type").agg(
        F.count(F.lit(1)).alias("booked"),
        F.count_if(status == "defaulted").alias("defaulted"),
        F.sum("requested_amount").alias("booked_amount"),
    )
    return agg.select(
        "vintage",
        "product_type",
        "booked",
        "defaulted",
        (F.col("defaulted") / F.col("booked")).alias("default_rate"),
        "booked_amount",
    )


def portfolio_rollup(app_summary: DataFrame) -> DataFrame:
    """Portfolio volume per (type, category), per type and in total (one ROLLUP)."""
    agg = app_summary.rollup("product_type", "risk_category").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("requested_amount").alias("requested_amount"),
        F.sum("estimated_annual_interest").alias("estimated_interest"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "product_type").otherwise("total")
    return agg.select(
        level.alias("level"),
        "product_type",
        "risk_category",
        "applications",
        F.coalesce(F.col("requested_amount"), F.lit(None)).cast("decimal(28,2)").alias("requested_amount"),
        F.col("estimated_interest").cast("decimal(28,2)").alias("estimated_interest"),
    )


# ---------------------------------------------------------------- customer reports

def risk_debt_segment_matrix(assessment: DataFrame) -> DataFrame:
    """Per (risk level, debt category): customers, defaulters, mean income and applications."""
    return assessment.groupBy("risk_level", "debt_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("has_defaults")).alias("with_defaults"),
        exact_mean_double(F.sum("annual_income"), F.count("annual_income")).alias("mean_income"),
        F.sum("total_applications").cast("long").alias("applications"),
    )


def score_band_distribution(profile: DataFrame) -> DataFrame:
    """Customers per credit band; unbanded customers split into 'no_score' and 'between_bands'."""
    band = F.coalesce(
        F.col("credit_band"),
        F.when(F.col("avg_credit_score").isNull(), F.lit("no_score")).otherwise(F.lit("between_bands")),
    )
    counts = profile.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("customers"))
    total = counts.select(F.sum("customers")).scalar()
    return counts.select("band", "customers", (F.col("customers") / total).alias("share"))


AGE_BANDS = [(None, 18, "under_18"), (18, 25, "18_24"), (25, 35, "25_34"), (35, 45, "35_44"),
             (45, 55, "45_54"), (55, 65, "55_64"), (65, None, "65_plus")]


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    expr = F.when(a.isNull(), F.lit("unknown"))
    for low, high, label in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (a >= low)
        if high is not None:
            cond = cond & (a < high)
        expr = expr.when(cond, F.lit(label))
    return expr


def age_band_profile(customers: DataFrame, staged_applications: DataFrame, as_of=None) -> DataFrame:
    """Customers, mean income, borrowers and applications per age band at ``as_of``."""
    apps = staged_applications.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_apps")
    )
    cust = customers.select(
        "customer_id",
        "annual_income",
        age_band(age_years("date_of_birth", F.lit(as_date(as_of)))).alias("age_band"),
    )
    joined = cust.join(apps, "customer_id", "left")
    return joined.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_mean_double(F.sum("annual_income"), F.count("annual_income")).alias("mean_income"),
        F.count_if(F.col("_apps") > 0).alias("borrowers"),
        F.coalesce(F.sum("_apps"), F.lit(0)).cast("long").alias("applications"),
    )


def shared_email_report(customers: DataFrame) -> DataFrame:
    """Normalised emails shared by two or more customers, with their ids in ascending order."""
    return (
        customers.select(normal_email("email").alias("email"), "customer_id")
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("customers") >= 2)
    )


# ---------------------------------------------------------------- data hygiene reports

def orphan_reference_report(
    staged_applications: DataFrame,
    staged_transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Null and unmatched customer/product references of staged applications and transactions."""
    cust_ids = customers.select(F.col("customer_id").alias("_ref")).distinct().withColumn("_hit", F.lit(True))
    prod_ids = products.select(F.col("product_id").alias("_ref")).distinct().withColumn("_hit", F.lit(True))

    def reference(df, source, column, lookup):
        # Rows per id first (partial aggregation), so the join sees each id once.
        ids = df.groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
        joined = ids.join(lookup, F.col("_id") == F.col("_ref"), "left")
        missing = F.col("_id").isNotNull() & F.col("_hit").isNull()
        zero = F.lit(0).cast("long")
        stats = joined.agg(
            F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))), zero).alias("_null_rows"),
            F.coalesce(F.sum(F.when(missing, F.col("_rows"))), zero).alias("_missing_rows"),
            F.count_if(missing).alias("_missing_ids"),
        )
        return stats.select(
            F.explode(
                F.array(
                    F.struct(F.lit("null").alias("kind"), F.col("_null_rows").alias("rows"), F.lit(0).cast("long").alias("distinct_ids")),
                    F.struct(F.lit("missing").alias("kind"), F.col("_missing_rows").alias("rows"), F.col("_missing_ids").alias("distinct_ids")),
                )
            ).alias("r")
        ).select(
            F.lit(source).alias("source"),
            F.lit(column).alias("column_name"),
            "r.kind",
            "r.rows",
            "r.distinct_ids",
        )

    return (
        reference(staged_applications, "stg_loan_applications", "customer_id", cust_ids)
        .unionByName(reference(staged_applications, "stg_loan_applications", "product_id", prod_ids))
        .unionByName(reference(staged_transactions, "stg_transactions", "customer_id", cust_ids))
    )


def duplicate_record_report(raw: DataFrame, table_name: str, key: str, version_col: str = "extracted_at") -> DataFrame:
    """Rows, distinct rows, distinct ids and multi-version ids of one raw table."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(key).agg(F.count_distinct(version_col).alias("_versions"), F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_id.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_distinct").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_versions") > 1).alias("multi_version_ids"),
        F.max("_versions").cast("long").alias("max_versions"),
    ).select(F.lit(table_name).alias("table_name"), "*")


LABEL_COLUMNS = [
    ("customers", "employment_status", schemas.EMPLOYMENT_STATUS),
    ("loan_applications", "employment_status", schemas.EMPLOYMENT_STATUS),
    ("loan_applications", "loan_status", schemas.LOAN_STATUS),
    ("account_transactions", "transaction_type", schemas.TRANSACTION_TYPE),
    ("account_transactions", "status", schemas.TRANSACTION_STATUS),
]


def label_variant_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Label values outside their accepted list, with the list entry they fix to (if any).

    Each table is scanned once: its checked columns are unpivoted into
    ``(column_name, value)`` items, counted with one partial aggregation.
    """
    by_table: dict[str, list[tuple[str, list[str]]]] = {}
    for table, column, accepted in LABEL_COLUMNS:
        by_table.setdefault(table, []).append((column, accepted))
    parts = []
    for table, columns in by_table.items():
        items = F.array(
            *[
                F.when(
                    F.col(column).isNotNull() & ~F.col(column).isin(accepted),
                    F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")),
                )
                for column, accepted in columns
            ]
        )
        counted = (
            tables[table]
            .select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("item"))
            .groupBy("item.column_name", "item.value")
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        fix = None
        for column, accepted in columns:
            fixed = label_fix("value", accepted)
            fix = F.when(F.col("column_name") == column, fixed) if fix is None else fix.when(F.col("column_name") == column, fixed)
        parts.append(
            counted.select(F.lit(table).alias("table_name"), "column_name", "value", "rows", fix.alias("fixes_to"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- added reports

def eligibility_by_product(app_summary: DataFrame) -> DataFrame:
    """Per (product type, amount eligibility): applications and requested amount.

    Shows how often requested amounts fall below or above the product's range.
    """
    return app_summary.groupBy("product_type", "amount_eligibility").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("requested_amount").alias("requested_amount"),
    )


def recommended_action_summary(assessment: DataFrame) -> DataFrame:
    """Per recommended action of the assessment: customers, defaulters, applications and mean score.

    Customers without a band (no score or between bands) form the null action.
    """
    return assessment.groupBy("recommended_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("has_defaults")).alias("customers_with_defaults"),
        F.sum("total_applications").cast("long").alias("applications"),
        F.sum("total_defaults").cast("long").alias("defaults"),
        F.avg("avg_credit_score").alias("mean_credit_score"),
    )
