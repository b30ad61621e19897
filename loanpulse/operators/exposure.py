"""Credit exposure, merged customer records and the log of refresh runs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a customer's annual income that approved and disbursed loans may add up to.
EXPOSURE_SHARE = Decimal("0.5")
#: Steps of a refresh run, in order.
REFRESH_STEPS = [
    "load_api_data", "load_seeds", "build_staging", "check_staging",
    "build_intermediate", "check_intermediate", "build_mart", "check_mart",
]
#: Customer attributes that are merged one by one.
MERGED_ATTRIBUTES = [
    "first_name", "last_name", "email", "phone", "date_of_birth", "country", "city", "employment_status", "annual_income",
]


def _amount_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("requested_amount"))), F.lit(0)).cast("decimal(28,2)")


def customer_exposure_limits(customers: DataFrame, staged_applications: DataFrame) -> DataFrame:
    """Approved and disbursed amounts per customer against half of the recorded income; no verdict without an income."""
    amounts = staged_applications.groupBy(F.col("customer_id").alias("_id")).agg(
        *(_amount_where(F.col("loan_status") == status).alias(f"{status}_amount") for status in ("approved", "disbursed"))
    )
    approved, disbursed = (F.coalesce(f"{s}_amount", F.lit(0).cast("decimal(28,2)")) for s in ("approved", "disbursed"))
    limit = (F.col("annual_income") * F.lit(EXPOSURE_SHARE)).cast("decimal(20,3)")
    return customers.join(amounts, F.col("customer_id") == F.col("_id"), "left").select(
        "customer_id", "annual_income", approved.alias("approved_amount"), disbursed.alias("disbursed_amount"),
        limit.alias("exposure_limit"), (approved + disbursed > limit).alias("over_limit"),
    )


def expected_loss_by_product(staged_applications: DataFrame, products: DataFrame, bands: DataFrame) -> DataFrame:
    """Disbursed loans per product type: exposure, the part whose score is in no band, and the expected loss on the rest."""
    loans = staged_applications.where("loan_status = 'disbursed'").select("product_id", "credit_score", "requested_amount")
    # Amounts per product and score first: a few hundred thousand rows at most meet the lookups.
    grouped = loans.groupBy("product_id", "credit_score").agg(F.count(F.lit(1)).alias("loans"), F.sum("requested_amount").cast("decimal(28,2)").alias("amount"))
    rated = grouped.join(bands.select("score_min", "score_max", "default_probability"), F.col("credit_score").between(F.col("score_min"), F.col("score_max")), "left")
    typed = rated.join(products.select("product_id", "product_type"), "product_id", "left")
    amount, zero = F.col("amount"), F.lit(0)
    loss = (amount.cast("decimal(28,2)") * F.col("default_probability").cast("decimal(7,4)")).cast("decimal(34,6)")
    return typed.groupBy("product_type").agg(
        F.sum("loans").alias("loans"),
        F.coalesce(F.sum(amount), zero).cast("decimal(28,2)").alias("exposure"),
        F.coalesce(F.sum(F.when(F.col("default_probability").isNull(), amount)), zero).cast("decimal(28,2)").alias("unrated_exposure"),
        F.coalesce(F.sum(loss), zero).cast("decimal(34,6)").alias("expected_loss"),
    )


def customer_merges(customers: DataFrame, components: DataFrame) -> DataFrame:
    """``(customer_id, person_id)``: the least customer id of the person that each customer record belongs to."""
    groups = components.select(F.col("customer_id").alias("_id"), "group_id")
    joined = customers.select("customer_id").join(groups, F.col("customer_id") == F.col("_id"), "left")
    return joined.select("customer_id", F.coalesce("group_id", "customer_id").alias("person_id"))


def merged_customer_records(customers: DataFrame, merges: DataFrame, staged_applications: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """One record per person: each attribute from the newest record that has it, with all loans and transactions counted."""
    newest = F.struct("created_at", "customer_id")
    merged = customers.join(merges, "customer_id").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("records"),
        *(F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in MERGED_ATTRIBUTES),
    )
    # Counted per customer before the join, so that a busy customer is one row there.
    loans = staged_applications.groupBy("customer_id").agg(F.count(F.lit(1)).alias("applications"), _amount_where(F.col("loan_status") == "disbursed").alias("disbursed_amount"))
    activity = staged_transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    totals = merges.join(loans, "customer_id", "left").join(activity, "customer_id", "left").groupBy("person_id").agg(
        F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("disbursed_amount"), F.lit(0)).cast("decimal(28,2)").alias("disbursed_amount"),
    )
    return merged.join(totals, "person_id").select(
        F.col("person_id").alias("customer_id"), "records", *MERGED_ATTRIBUTES, "applications", "transactions", "disbursed_amount"
    )


def refresh_run_log(events: DataFrame) -> DataFrame:
    """Start, end, attempts and outcome of every step of every refresh run; the last attempt decides the outcome."""
    at = F.col("recorded_at")
    attempts = events.groupBy("run_id", "step", "attempt").agg(
        *(F.min(F.when(F.col("event") == event, at)).alias(event) for event in ("started", "succeeded", "failed"))
    )
    ends = F.struct("attempt", "succeeded", "failed")
    steps = attempts.groupBy("run_id", "step").agg(F.count("attempt").alias("attempts"), F.min("started").alias("started_at"), F.max_by(ends, "attempt").alias("last"))
    runs = events.groupBy("run_id").agg(F.min("run_date").alias("run_date"))
    wanted = runs.withColumn("step", F.explode(F.array(*map(F.lit, REFRESH_STEPS))))
    outcome = (
        F.when(F.col("attempts").isNull(), "not_run").when(F.col("last.succeeded").isNotNull(), "succeeded")
        .when(F.col("last.failed").isNotNull(), "failed").otherwise("interrupted")
    )
    return wanted.join(steps, ["run_id", "step"], "left").select(
        "run_id", "step", "run_date", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "started_at",
        F.coalesce("last.succeeded", "last.failed").alias("ended_at"), outcome.alias("outcome"),
    )
