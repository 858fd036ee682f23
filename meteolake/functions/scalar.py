"""Scalar column functions shared by refining jobs and reports.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the best and worst day in the best/worst days report.
MAX_LABEL = "MAX_POTENTIAL"
MIN_LABEL = "MIN_POTENTIAL"

_DATE_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
_LOCAL_MINUTES = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
_LOCAL_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_WITH_OFFSET = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str, utc_suffix: bool = False) -> Column:
    """Parse reading-time text into a UTC instant; NULL when unreadable.

    Accepted: ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd HH:mm:ss`` (read as UTC) and
    ISO text ``yyyy-MM-ddTHH:mm:ss[.f]`` with ``Z`` or a ``±hh:mm`` offset
    (converted to UTC).  With ``utc_suffix`` a trailing `` +0000 UTC`` is
    dropped first, as history files write it.  The local forms are given an
    explicit ``+00:00`` so the result never depends on the session time zone.
    """
    s = _col(text)
    if utc_suffix:
        s = F.regexp_replace(s, r" \+0000 UTC$", "")
    normalized = (
        F.when(s.rlike(_LOCAL_MINUTES), F.concat(s, F.lit(":00+00:00")))
        .when(s.rlike(_LOCAL_SECONDS), F.concat(s, F.lit("+00:00")))
        .when(s.rlike(_ISO_WITH_OFFSET), s)
    )
    return normalized.try_cast("timestamp")


def analysis_date(text: Column | str) -> Column:
    """The valid calendar date that starts the text (``yyyy-MM-dd``), else NULL.

    The date is read from the text as written, not from the parsed instant,
    so a local time keeps its local day.
    """
    return F.regexp_extract(_col(text), _DATE_PREFIX, 1).try_cast("date")


def round_temperature(value: Column | str) -> Column:
    """Cast to double and round half away from zero to two decimals."""
    return F.round(_col(value).try_cast("double"), 2)


def energy_potential(temp_c: Column | str = "temp_c", humidity_pct: Column | str = "humidity_pct") -> Column:
    """Energy potential of a reading: ``temp_c - 0.1 * humidity_pct``.

    Unrounded and possibly negative; NULL when either input is NULL.
    """
    return _col(temp_c).cast("double") - F.lit(0.1) * _col(humidity_pct).cast("double")


def normalize_condition(text: Column | str = "condition") -> Column:
    """Condition text without outer white space, lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))


def day_type(rank_best: Column | str = "rank_best") -> Column:
    """The max label for the first row from the top, the min label otherwise."""
    return F.when(_col(rank_best) == 1, F.lit(MAX_LABEL)).otherwise(F.lit(MIN_LABEL))


def stable_mean(value: Column | str) -> Column:
    """Mean of the non-NULL values, reproducible whatever the row order.

    Each value is fixed to 1e-6 units and summed as a 64-bit integer, so the
    result does not drift with partitioning and ties between equal means are
    exact.  A value that doesn't fit, such as NaN, an infinity or 1e13,
    raises an error rather than leave the mean.
    """
    units = fixed_point_units(value)
    return (F.sum(units).cast("double") / F.count(units)) / F.lit(1e6)


def fixed_point_units(value: Column | str) -> Column:
    """The value in whole millionths (64-bit), NULL for NULL; an error if it is NaN or 9e12 and more."""
    v = _col(value).cast("double")
    units = F.when(F.abs(v) < F.lit(9e12), F.floor(v * F.lit(1e6) + F.lit(0.5)).cast("bigint"))
    return units.when(v.isNotNull(), F.raise_error(F.concat(F.lit("value out of range for a mean: "), v.cast("string"))).cast("bigint"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0..23) of an instant in UTC, independent of the session zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def json_value_count(text: Column | str) -> Column:
    """How many JSON values the text holds: 1 for exactly one, NULL if unparseable.

    The text is wrapped in brackets and read as an array, so two objects on
    separate lines are rejected (missing comma) and blank text counts 0.
    Text that closes the bracket itself, such as ``{}] and more``, would end the
    array early; it must also be readable as the value of an object, whose
    brace it can't close as well.
    """
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), "array<string>")
    member = F.from_json(F.concat(F.lit('{"v":'), _col(text), F.lit("}")), "map<string,string>")
    whole = ~F.contains(_col(text), F.lit("]")) | (F.size(values) != 1) | member.isNotNull()
    return F.when(values.isNotNull() & whole, F.size(values))
