"""Load the lookup tables (customers, products, score bands) from CSV seed files.

Each file has a header line that must name exactly the declared columns, in
order. Values are read as text (white space kept) and converted with the
declared types; any value that does not convert without loss fails the whole
load, before anything is published. Empty fields are nulls. Timestamps may be
written as a date alone (midnight) or with a time separated by a space or
``T``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanpulse.functions.columns import converts_losslessly


class SeedLoadError(ValueError):
    """A seed file does not match its declared header or types."""


def read_seed_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a seed CSV with every declared column as text, checking the header."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    header = spark.read.option("header", "false").csv(path).limit(1).collect()
    if not header:
        raise SeedLoadError(f"{path}: empty seed file")
    names = [v for v in header[0]]
    if names != [f.name for f in schema.fields]:
        raise SeedLoadError(f"{path}: header {names} does not match {[f.name for f in schema.fields]}")
    return (
        spark.read.schema(text_schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed lookup table from a CSV seed; raises :class:`SeedLoadError` on any bad value."""
    text = read_seed_text(spark, path, schema)
    problems = [
        F.when(F.col(f.name).isNotNull() & ~converts_losslessly(F.col(f.name), f.dataType), F.lit(f.name))
        for f in schema.fields
    ]
    bad = text.select(F.filter(F.array(*problems), lambda x: x.isNotNull()).alias("bad")).where(F.size("bad") > 0)
    first_bad = bad.limit(1).collect()
    if first_bad:
        raise SeedLoadError(f"{path}: values that do not convert in columns {first_bad[0]['bad']}")
    return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def load_and_publish_seeds(spark: SparkSession, files: dict[str, str], store) -> dict[str, str]:
    """Load every lookup file with its declared types and publish each one after it loads.

    ``files`` maps table name (``customers``, ``loan_products``,
    ``credit_score_bands``) to the CSV path. A file that fails to load raises
    before its table is replaced; tables published earlier in the call keep
    their new version. Returns the published version per table.
    """
    from loanpulse import schemas

    versions = {}
    for name, path in files.items():
        df = load_seed_csv(spark, path, schemas.TABLE_SCHEMAS[name])
        versions[name] = store.publish(df, name)
    return versions
