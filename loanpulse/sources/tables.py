"""Read the stored lending tables with their declared types.

Each table lives as Parquet under a root folder (``<root>/<name>.parquet``).
Reading through :func:`read_table` keeps Parquet's column pruning and filter
pushdown: the declared schema is applied as a projection with casts that are
no-ops when the stored types already match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpulse import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lending table and conform it to its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = schemas.TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


@dataclass(frozen=True)
class LendingTables:
    """Lazy handles on the five lending tables (and the raw feed records)."""

    customers: DataFrame
    loan_products: DataFrame
    credit_score_bands: DataFrame
    loan_applications: DataFrame
    account_transactions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "LendingTables":
        return cls(
            customers=read_table(spark, root, "customers"),
            loan_products=read_table(spark, root, "loan_products"),
            credit_score_bands=read_table(spark, root, "credit_score_bands"),
            loan_applications=read_table(spark, root, "loan_applications"),
            account_transactions=read_table(spark, root, "account_transactions"),
        )

    def replace(self, **changes) -> "LendingTables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return LendingTables(**values)
