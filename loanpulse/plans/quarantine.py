"""Daily refresh that sets rows aside instead of stopping.

Every model is judged by its declared checks as soon as it is built. Rows that break
one are stored with their reasons, and the next layer is built from the others, so
a few bad records do not keep the marts from being published.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse.config import fresh_subdir
from loanpulse.operators import layers, quality
from loanpulse.plans.refresh import ingest_raw
from loanpulse.sinks.publish import TableStore
from loanpulse.sources import feeds
from loanpulse.sources.feed_load import FILE_REPORT
from loanpulse.sources.tables import LendingTables

#: Stored table of the rows set aside by the last refresh.
SET_ASIDE = "set_aside_rows"


def with_broken_checks(rows: DataFrame, checks: list[quality.Check]) -> DataFrame:
    """Add ``_broken``: the checks ``(column_name, check_name)`` that each row breaks.

    All rows that share a value break its ``unique`` check. Only repeated values are
    joined to the rows, so a column without any costs one aggregation.
    """
    broken: list[Column] = []
    for i, check in enumerate(checks):
        column = F.col(check.column)
        if check.check_name == "unique":
            repeated = rows.where(column.isNotNull()).groupBy(column.alias(f"_value{i}")).count().where("count > 1").drop("count")
            rows = rows.join(repeated, column == F.col(f"_value{i}"), "left")
            fails = F.col(f"_value{i}").isNotNull()
        elif check.check_name == "not_null":
            fails = column.isNull()
        else:
            fails = column.isNotNull() & ~column.isin(list(check.values))
        broken.append(F.when(fails, F.struct(F.lit(check.column).alias("column_name"), F.lit(check.check_name).alias("check_name"))))
    return rows.withColumn("_broken", F.filter(F.array(*broken), lambda b: b.isNotNull())).drop(*(f"_value{i}" for i in range(len(checks))))


def quarantining_refresh(spark: SparkSession, records: DataFrame, inputs: LendingTables, target: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Publish the three marts below ``target`` from the rows that keep all checks; returns the rows set aside.

    One row per row set aside and check: ``(model, row_id, column_name, check_name)``,
    where row_id is the model's first column (null for the portfolio, which has no id).
    The report on feed files is published with the marts. Readers see the earlier
    tables until all new ones are written. The same inputs give the same tables.
    """
    folder, aside = fresh_subdir(spark, "quarantine"), []

    def kept(model: str, rows: DataFrame, checks: list[quality.Check]) -> DataFrame:
        with_broken_checks(rows, checks).write.parquet(f"{folder}/{model}")
        judged = spark.read.parquet(f"{folder}/{model}")
        row_id = F.lit(None) if model == "loan_portfolio" else F.col(judged.columns[0])
        bad = judged.select(F.lit(model).alias("model"), row_id.cast("long").alias("row_id"), F.explode("_broken").alias("b"))
        aside.append(bad.select("model", "row_id", "b.column_name", "b.check_name").distinct())
        return judged.where(F.size("_broken") == 0).drop("_broken")

    raw = LendingTables(**ingest_raw(records, inputs))
    staged = {name: kept(name, rows, quality.STAGING_CHECKS[name]) for name, rows in layers.build_staging(raw, as_of).items()}
    t = LendingTables(staged["stg_customers"], staged["stg_loan_products"], staged["stg_credit_score_bands"], staged["stg_loan_applications"], staged["stg_transactions"])
    inter = layers.build_intermediate_from_staged(t, t.loan_applications, t.account_transactions, as_of)
    # The wide profile has all columns of the public one. Its latest application may be set aside, so the marts look that up again.
    inter["customer_risk_profile"] = inter.pop("_risk_profile_wide").drop("_latest")
    inter = {name: kept(name, rows, quality.INTERMEDIATE_CHECKS[name]) for name, rows in inter.items()}
    marts = layers.build_marts_from_intermediate(inter | {"_risk_profile_wide": inter["customer_risk_profile"]})
    marts = {name: kept(name, rows, quality.MART_CHECKS[name]) for name, rows in marts.items()}
    store = TableStore(spark, target)
    store.publish_all(marts | {SET_ASIDE: reduce(DataFrame.unionByName, aside), FILE_REPORT: feeds.ingest_file_report(records)})
    return store.read(SET_ASIDE)
