"""Failure counts of every declared check for all daily runs, in one pass.

A daily run sees the records extracted by the end of its day. Instead of
rebuilding all models for every date, each row of a model gets the span of dates in
which runs see it: a record's version from its extraction until a newer version
replaces it, a customer's profile for as long as the applications behind it stay the
same. What a row adds to a check then starts and ends on known dates, and running
sums over these changes give the failures on every date. The work grows with the
number of changes, not with records times dates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanpulse.functions import amount_eligibility, debt_category, risk_score
from loanpulse.operators import models, quality, staging
from loanpulse.sinks.publish import TableStore
from loanpulse.sources.tables import LendingTables

#: Stored table with the reports of all runs.
HISTORY = "quality_check_history"
#: Before the first run.
_START = "0001-01-01"


def run_dates(t: LendingTables) -> DataFrame:
    """``run_date``: every date on which an application or a transaction was extracted."""
    return reduce(DataFrame.union, [x.select(F.to_date("extracted_at").alias("run_date")) for x in (t.loan_applications, t.account_transactions)]).distinct()


def _versions(rows: DataFrame, key: str) -> DataFrame:
    """Every version that was a record's latest at the end of some day, with that span of days."""
    since = F.to_date("extracted_at")
    newer = F.lead(since).over(Window.partitionBy(key).orderBy("extracted_at"))
    return rows.select("*", since.alias("since"), newer.alias("until")).where("until IS NULL OR since < until").drop("extracted_at")


def _always(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.lit(_START).cast("date").alias("since"), F.lit(None).cast("date").alias("until"))


def _totals_over_time(rows: DataFrame, keys: list[str], measures: dict) -> DataFrame:
    """Per key, the sums of all rows seen, for every span of days in which they stay the same."""
    change = F.explode(F.array(F.struct(F.lit(_START).cast("date").alias("at"), F.lit(0).alias("sign")), F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = rows.select(*keys, "since", "until", *(F.coalesce(c, F.lit(0)).alias(name) for name, c in measures.items())).select(*keys, *measures, change.alias("c"))
    daily = changes.where("c.at IS NOT NULL").groupBy(*keys, F.col("c.at").alias("since")).agg(*(F.sum(F.col(m) * F.col("c.sign")).alias(m) for m in measures))
    order = Window.partitionBy(*keys).orderBy("since")
    until_now = order.rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(*keys, "since", F.lead("since").over(order).alias("until"), *(F.sum(m).over(until_now).alias(m) for m in measures))


def _profiles(customers: DataFrame, applications: DataFrame, bands: DataFrame) -> DataFrame:
    """The checked columns of all models with a row per customer."""
    score, ratio = F.col("credit_score"), F.col("debt_to_income_ratio")
    measures = {"rows": F.lit(1), "score_sum": score.cast("long"), "score_n": score.isNotNull().cast("int"), "ratio_sum": ratio, "ratio_n": ratio.isNotNull().cast("int")}
    history = _totals_over_time(applications.where("customer_id IS NOT NULL"), ["customer_id"], measures)
    seen = customers.select("customer_id", "full_name", F.col("since").alias("created")).join(history, "customer_id", "left")
    some = F.col("rows") > 0
    totals = {"total_applications": "rows", "_score_sum": "score_sum", "_score_n": "score_n", "_ratio_n": "ratio_n"}
    profile = seen.select(
        "customer_id", "full_name", F.greatest("created", "since").alias("since"), "until",
        *(F.when(some, F.col(old)).alias(new) for new, old in totals.items()), F.when(F.col("ratio_n") > 0, F.col("ratio_sum")).alias("_ratio_sum"),
    ).where("until IS NULL OR since < until")
    return models.band_match(profile, bands).withColumns(
        {"avg_credit_score": F.when(F.col("_score_n") > 0, F.col("_score_sum")), "risk_score": risk_score("risk_level"), "debt_category": debt_category("_ratio_sum", "_ratio_n")}
    )


def _models_over_time(t: LendingTables) -> dict[str, DataFrame]:
    """The checked columns of every model, each row with the dates ``since`` and ``until`` between which runs see it."""
    customers = staging.stg_customers(t.customers).withColumns({"since": F.to_date("created_at"), "until": F.lit(None).cast("date")})
    applications, transactions = _versions(t.loan_applications, "application_id"), _versions(t.account_transactions, "transaction_id")
    terms = t.loan_products.select(F.col("product_id").alias("_product"), "product_type", "risk_category", "min_amount", "max_amount")
    summary = applications.join(terms, F.col("product_id") == F.col("_product"), "left").withColumn("amount_eligibility", amount_eligibility("requested_amount", "min_amount", "max_amount"))
    activity = _totals_over_time(transactions, ["customer_id"], {"total_transactions": F.lit(1), "amounts": F.col("amount").isNotNull().cast("int")})
    portfolio = _totals_over_time(summary, ["product_type", "risk_category"], {"total_applications": F.lit(1)})
    profiles = _profiles(customers, applications, t.credit_score_bands)
    return {
        "stg_customers": customers,
        "stg_loan_products": _always(t.loan_products),
        "stg_credit_score_bands": _always(t.credit_score_bands),
        "stg_loan_applications": applications,
        "stg_transactions": transactions,
        "customer_risk_profile": profiles,
        "loan_application_summary": summary,
        "customer_transactions_summary": activity.where("total_transactions > 0").withColumn("total_amount", F.when(F.col("amounts") > 0, F.col("amounts"))),
        "customer_risk_assessment": profiles,
        "loan_portfolio": portfolio.where("total_applications > 0"),
        "customer_360": profiles,
    }


def quality_check_history(t: LendingTables, dates: DataFrame | None = None) -> DataFrame:
    """``(run_date, model, column_name, check_name, failures, passed)`` for every date and declared check.

    ``dates`` holds the wanted ``run_date`` values; without it these are all dates on
    which records were extracted. The rows of a date equal the three suites over what a run on
    that date sees: records extracted and customers created by its end, and all
    products and bands.
    """
    over_time, items, declared = _models_over_time(t), [], []
    for suite in quality.LAYER_CHECKS.values():
        for model, checks in suite.items():
            items.append(quality.violation_items(over_time[model], checks, len(declared), "since", "until"))
            declared += [(len(declared) + i, model, c.column, c.check_name) for i, c in enumerate(checks)]
    of_kind = {kind: [i for i, *_, name in declared if name == kind] for kind in ("unique", "not_null")}

    side = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = reduce(DataFrame.unionByName, items).select("check", "value", side.alias("s")).where("s.at IS NOT NULL")
    rows = changes.groupBy("check", "value", F.col("s.at").alias("at")).agg(F.sum("s.sign").alias("change")).where("change <> 0")
    value = Window.partitionBy("check", "value").orderBy("at")
    counted = rows.withColumn("n", F.sum("change").over(value.rowsBetween(Window.unboundedPreceding, 0)))

    def failures(n):
        return F.when(F.col("check").isin(of_kind["unique"]), (n > 1).cast("long")).when(F.col("check").isin(of_kind["not_null"]), n).otherwise((n > 0).cast("long"))

    steps = counted.select("check", "at", (failures(F.col("n")) - failures(F.col("n") - F.col("change"))).alias("step")).groupBy("check", "at").agg(F.sum("step").alias("step"))
    names = ("check", "model", "column_name", "check_name")
    every = F.explode(F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(names, d, strict=True))) for d in declared)))
    wanted = (run_dates(t) if dates is None else dates.select("run_date").distinct()).select(F.col("run_date").alias("at"), every.alias("d")).select("at", "d.*", F.lit(0).cast("long").alias("step"))
    until_then = F.sum("step").over(Window.partitionBy("check").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    report = wanted.unionByName(steps, allowMissingColumns=True).withColumn("failures", until_then).where("model IS NOT NULL")
    return report.select(F.col("at").alias("run_date"), "model", "column_name", "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def record_runs(store: TableStore, t: LendingTables, dates: DataFrame | None = None) -> DataFrame:
    """Add the reports of the given dates to the stored history, in place of earlier ones, and return the whole history."""
    report = quality_check_history(t, dates)
    if store.exists(HISTORY):
        again = (run_dates(t) if dates is None else dates).select("run_date").distinct()
        report = store.read(HISTORY).join(again, "run_date", "left_anti").unionByName(report)
    return store.read(HISTORY, store.publish(report, HISTORY))
