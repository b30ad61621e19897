"""Column expressions shared by the staging models, intermediates and marts.

All functions take and return :class:`pyspark.sql.Column` objects built from
Spark's own expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanpulse import schemas

_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def lower_email(email) -> Column:
    """Lower-cased email address (no trimming)."""
    return F.lower(col(email))


def normal_email(email) -> Column:
    """Email with surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(col(email), r"^\s+|\s+$", ""))


def normal_phone(phone) -> Column:
    """The last ten digits of a phone number; null when it has fewer than ten."""
    digits = F.regexp_replace(col(phone), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def age_years(birth_date, as_of) -> Column:
    """Completed years from ``birth_date`` to ``as_of``.

    Year difference, minus one when the (month, day) of ``as_of`` comes before
    that of the birth date. A 29 February birthday therefore advances on
    1 March in common years.
    """
    b, a = col(birth_date), col(as_of)

    def month_day(d):
        return F.month(d) * 100 + F.dayofmonth(d)

    return (F.year(a) - F.year(b) - F.when(month_day(a) < month_day(b), 1).otherwise(0)).cast("int")


def range_width(low, high) -> Column:
    """``high - low`` (no +1); null when either bound is null."""
    return col(high) - col(low)


def annual_interest(amount, rate_percent) -> Column:
    """Simple annual interest: ``amount * rate / 100`` rounded half away from zero to cents."""
    return F.round(col(amount) * col(rate_percent) * F.lit(Decimal("0.01")), 2).cast(schemas.MONEY)


def amount_eligibility(amount, low, high) -> Column:
    """'below_minimum', 'above_maximum' or 'within_range' (nulls fall through to within)."""
    a = col(amount)
    return (
        F.when(a < col(low), F.lit("below_minimum"))
        .when(a > col(high), F.lit("above_maximum"))
        .otherwise(F.lit("within_range"))
    )


#: Numeric risk score per risk level; higher is safer, anything else scores 0.
RISK_SCORES = {"very_high": 1, "high": 2, "medium": 3, "low": 4, "very_low": 5}


def risk_score(risk_level) -> Column:
    level = col(risk_level)
    expr = None
    for label, score in RISK_SCORES.items():
        expr = F.when(level == label, score) if expr is None else expr.when(level == label, score)
    return expr.otherwise(0).cast("int")


def has_defaults(total_defaults) -> Column:
    """True when the count is above zero; a null count gives false."""
    return F.coalesce(col(total_defaults) > 0, F.lit(False))


def debt_category(ratio_sum, ratio_count) -> Column:
    """Debt category from the exact mean ``ratio_sum / ratio_count``.

    Compared without dividing: above 0.5 is high, above 0.3 medium, anything
    else (including no ratio at all) low.
    """
    s, n = col(ratio_sum), col(ratio_count)
    return (
        F.when(s > n * F.lit(Decimal("0.5")), F.lit("high_debt"))
        .when(s > n * F.lit(Decimal("0.3")), F.lit("medium_debt"))
        .otherwise(F.lit("low_debt"))
    )


def exact_mean_double(total, count) -> Column:
    """Mean from an exact sum and a count, as double; null for an empty count."""
    return F.try_divide(col(total).cast("double"), col(count).cast("double"))


def rounded_mean(value, places: int, result_type: str) -> Column:
    """Aggregate: mean of non-null values rounded half away from zero.

    The values are widened to twelve decimal places before averaging, so the
    single rounding step sees the exact mean for any realistic count.
    """
    return F.round(F.avg(col(value).cast("decimal(28,12)")), places).cast(result_type)


def hours_between(start, end) -> Column:
    """``end - start`` in hours with fractions."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(_MICROS_PER_HOUR)


def days_between(start, end) -> Column:
    """``end - start`` in days with fractions."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(_MICROS_PER_DAY)


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(col(ts)), "month")


def label_fix(value, accepted: list[str]) -> Column:
    """The accepted label equal to ``value`` once trimmed and lower-cased, else null."""
    normal = F.lower(F.regexp_replace(col(value), r"^\s+|\s+$", ""))
    return F.when(normal.isin(accepted), normal)


_INTEGER_TEXT = r"^-?[0-9]+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def converts_losslessly(text, dtype) -> Column:
    """True when the text value converts to ``dtype`` without loss; null text gives null.

    Integers must be plain digits within range; decimals must fit the
    precision and carry no non-zero digit beyond the scale; dates are
    ``yyyy-MM-dd``; zone-less timestamps are a date, optionally followed by a
    space or ``T`` and a time with up to six fractional digits. Impossible
    dates and times fail. Any text converts to a string.
    """
    from pyspark.sql import types as T

    raw = col(text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return raw.rlike(_INTEGER_TEXT) & raw.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.DecimalType):
        wide = raw.try_cast(T.DecimalType(38, 18))
        narrow = wide.try_cast(dtype)
        return F.when(raw.isNotNull(), F.coalesce(wide.isNotNull() & narrow.isNotNull() & (wide == narrow), F.lit(False)))
    if isinstance(dtype, T.DateType):
        return raw.rlike(_DATE_TEXT) & raw.try_cast(dtype).isNotNull()
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return raw.rlike(_TIMESTAMP_TEXT) & raw.try_cast(T.TimestampNTZType()).isNotNull()
    return raw.isNotNull()
