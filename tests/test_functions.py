"""Column functions against plain Python on many generated values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal


from loanpulse import functions as lf


def _age(birth: dt.date, as_of: dt.date) -> int:
    years = as_of.year - birth.year
    return years - (1 if (as_of.month, as_of.day) < (birth.month, birth.day) else 0)


def test_age_in_completed_years(spark):
    rng = random.Random(11)
    start = dt.date(1900, 1, 1).toordinal()
    pairs = [(dt.date.fromordinal(rng.randrange(start, start + 60000)), dt.date.fromordinal(rng.randrange(start, start + 60000))) for _ in range(3000)]
    pairs += [(dt.date(2000, 2, 29), dt.date(2025, 2, 28)), (dt.date(2000, 2, 29), dt.date(2025, 3, 1)), (dt.date(2000, 2, 29), dt.date(2024, 2, 29))]
    df = spark.createDataFrame(pairs, "b date, a date")
    got = df.select("b", "a", lf.age_years("b", "a").alias("age")).collect()
    assert all(r["age"] == _age(r["b"], r["a"]) for r in got)


def test_interest_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    rows = [(Decimal(rng.randrange(0, 10**9)) / 100, Decimal(rng.randrange(0, 3000)) / 100) for _ in range(2000)]
    rows += [(Decimal("18877.20"), Decimal("13.75")), (Decimal("1001.00"), Decimal("8.5"))]
    df = spark.createDataFrame(rows, "amount decimal(18,2), rate decimal(7,4)")
    got = df.select("amount", "rate", lf.annual_interest("amount", "rate").alias("i")).collect()
    for r in got:
        expected = (r["amount"] * r["rate"] / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["i"] == expected


def test_debt_category_thresholds_are_exact(spark):
    rows = [(Decimal("0.6000"), 2), (Decimal("1.0000"), 2), (Decimal("1.0002"), 2), (Decimal("0.6002"), 2), (None, 0)]
    df = spark.createDataFrame(rows, "s decimal(19,4), n long")
    got = [r[0] for r in df.select(lf.debt_category("s", "n")).collect()]
    assert got == ["low_debt", "medium_debt", "high_debt", "medium_debt", "low_debt"]


def test_normal_phone_and_email(spark):
    # Made-up contact values.
    rows = [(" Ann@Example.COM ", "+1 (555) 010-2030"), ("x@y.z", "12345"), (None, None)]
    got = spark.createDataFrame(rows, "e string, p string").select(lf.normal_email("e"), lf.normal_phone("p")).collect()
    assert [tuple(r) for r in got] == [("ann@example.com", "5550102030"), ("x@y.z", None), (None, None)]
