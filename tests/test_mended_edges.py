"""Inputs that are easily read wrongly: several objects in one record, swapped columns, skewed id ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpulse import schemas
from loanpulse.functions.columns import label_fix
from loanpulse.config import fresh_subdir
from loanpulse.operators import exposure
from loanpulse.operators.components import connected_components
from loanpulse.operators.models import customer_transactions_summary
from loanpulse.plans import changes
from loanpulse.plans.incremental import IncrementalTransactionSummary
from loanpulse.plans.upsert import CurrentStateTable
from loanpulse.sources import feeds, seeds, synthetic
from loanpulse.sources.tables import conform


def test_two_objects_in_one_record_are_malformed(spark):
    rows = spark.range(2).select(
        F.col("id").alias("record_id"), F.lit("transactions").alias("feed"), F.lit("f").alias("file_name"), F.col("id").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), F.when(F.col("id") == 0, '{"a": 1}{"a": 2}').otherwise('{"a": 1}').alias("body"),
    )
    found = feeds.parse_feed(rows, schemas.TRANSACTION_FEED).select("record_id", "malformed").collect()
    assert {r["record_id"]: r["malformed"] for r in found} == {0: True, 1: False}


def test_second_file_with_swapped_columns_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    schema = T.StructType([T.StructField("x", T.LongType()), T.StructField("y", T.LongType())])
    with pytest.raises(Exception, match="header"):
        seeds.load_seed_csv(spark, str(tmp_path), schema).collect()


def test_mock_rows_are_complete(spark):
    customers = spark.range(400_000).select((F.col("id") * 7).alias("customer_id")).repartition(8)
    rows = synthetic.mock_transactions(spark, customers, 500_000).agg(F.count("*"), F.count("customer_id")).first()
    assert tuple(rows) == (500_000, 500_000)


def test_merged_record_takes_each_newest_value(spark):
    """Made-up customers: 1 and 3 are one person, 2 is another."""
    customers = spark.sql("""
        SELECT * FROM VALUES (1, 'Ann', 'x', TIMESTAMP_NTZ '2024-01-01'), (3, NULL, 'y', TIMESTAMP_NTZ '2024-02-01'), (2, 'Bo', NULL, TIMESTAMP_NTZ '2024-01-01')
        AS t(customer_id, first_name, city, created_at)""")
    for name in set(exposure.MERGED_ATTRIBUTES) - {"first_name", "city"}:
        customers = customers.withColumn(name, F.lit(None).cast("string"))
    groups = spark.sql("SELECT * FROM VALUES (1, 1), (3, 1) AS t(customer_id, group_id)")
    loans = spark.sql("SELECT * FROM VALUES (3, 'disbursed', 5.00BD), (1, 'closed', 7.00BD), (NULL, 'disbursed', 9.00BD) AS t(customer_id, loan_status, requested_amount)")
    merges = exposure.customer_merges(customers, groups)
    rows = exposure.merged_customer_records(customers, merges, loans, loans.where("customer_id = 1"))
    found = {r["customer_id"]: (r["records"], r["first_name"], r["city"], r["applications"], r["transactions"], int(r["disbursed_amount"])) for r in rows.collect()}
    assert found == {1: (2, "Ann", "y", 2, 1, 5), 2: (1, "Bo", None, 0, 0, 0)}


def test_replaced_extremes_are_worked_out_again(spark):
    """Made-up versions: the largest amount is corrected downwards, and a transaction moves to another customer."""
    def batch(values):
        rows = spark.sql(f"SELECT * FROM VALUES {values} AS t(transaction_id, customer_id, amount, created_at, extracted_at)")
        return conform(rows.withColumn("transaction_type", F.lit("deposit")), schemas.ACCOUNT_TRANSACTIONS)

    first = batch("(1, 7, 50, '2025-01-01', '2025-01-02'), (2, 7, 900, '2025-01-05', '2025-01-06'), (3, NULL, 4, '2025-01-03', '2025-01-04')")
    second = batch("(2, 7, 10, '2025-01-05', '2025-01-09'), (1, 8, 50, '2025-01-01', '2025-01-09'), (2, 7, 900, '2025-01-05', '2025-01-06')")
    summary = IncrementalTransactionSummary(spark, fresh_subdir(spark, "test-incremental"))
    assert [summary.apply(name, rows) for name, rows in (("a", first), ("b", second), ("b", second))] == [True, True, False]
    summary.apply("again", first)
    expected = customer_transactions_summary(first.unionByName(second))
    assert sorted(map(str, summary.summary().collect())) == sorted(map(str, expected.collect()))
    summary.compact()
    assert sorted(map(str, summary.summary().collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("few", [0, 500_000])
def test_stored_rows_of_other_keys_are_not_shuffled(spark, monkeypatch, capsys, few):
    monkeypatch.setattr(changes, "FEW_KEYS", few)
    table = CurrentStateTable(spark, fresh_subdir(spark, "test-keys"), "id long, extracted_at long", key="id")
    table.merge(spark.range(20_000).select("id", F.lit(1).cast("long").alias("extracted_at")))
    table.merge(spark.range(0, 20_000, 2).select("id", F.lit(2).cast("long").alias("extracted_at")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = table.read_keys(spark.range(-900, 900).unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS id")))
        found.explain()
        assert sorted(map(tuple, found.collect())) == [(k, 2 - k % 2) for k in range(900)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_rows_of_keys_match_null(spark, monkeypatch):
    monkeypatch.setattr(changes, "FEW_KEYS", 0)
    rows = spark.createDataFrame([(None,), (1,), (2,), (2,)], "k long")
    assert sorted(map(str, changes.rows_of_keys(rows, rows.where("k IS NULL OR k = 2"), "k").collect())) == ["Row(k=2)", "Row(k=2)", "Row(k=None)"]


def test_label_with_a_tab_is_fixed(spark):
    assert spark.range(1).select(label_fix(F.lit("Deposit\t"), ["deposit"])).first()[0] == "deposit"


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(spark.createDataFrame([(900, 900), (901, None)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900}
