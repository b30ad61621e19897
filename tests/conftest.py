"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from table_sets import data_root

LENDING_TABLES = [
    "customers",
    "loan_products",
    "credit_score_bands",
    "loan_applications",
    "account_transactions",
    "api_records",
    "refresh_run_events",
]


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="loanpulse-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("loanpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .config("spark.checkpoint.dir", scratch + "/shared")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_views(folder: str):
    """A DuckDB connection with one view per lending table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LENDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duck_views(sf_dir)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """A table set and DuckDB views over it: the regular one and the one with odd rows."""
    folder = str(data_root() / request.param)
    con = duck_views(folder)
    yield folder, con
    con.close()
