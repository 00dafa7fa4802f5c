"""Column expressions shared by the batch and streaming operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Current bounds of the charging state, in amperes: below CHARGE_BELOW is
# charging, above DISCHARGE_ABOVE is discharging, anything else idle.
CHARGE_BELOW = -0.5
DISCHARGE_ABOVE = 0.5

# Sum of (power + previous power) * dt_ms over this divisor is kWh
# (trapezoid / 2, ms -> h, W -> kW).
KWH_DIVISOR = 7_200_000_000.0


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN and NULL both mean a missing reading; Spark orders NaN above every
    number, so it must become NULL before any comparison."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def charge_state(current) -> Column:
    current = col_of(current)
    return (
        F.when(current < CHARGE_BELOW, F.lit("CHARGING"))
        .when(current > DISCHARGE_ABOVE, F.lit("DISCHARGING"))
        .otherwise(F.lit("IDLE"))
    )


def power_w(voltage, current) -> Column:
    return col_of(voltage) * F.abs(col_of(current))


def epoch_ms_to_timestamp(ms) -> Column:
    return F.timestamp_millis(col_of(ms))


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    ms = col_of(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def interval_kwh(power, prev_power, dt_ms) -> Column:
    """One trapezoid term in kWh before the final division; NULL powers count 0."""
    return F.coalesce((col_of(power) + col_of(prev_power)) * col_of(dt_ms), F.lit(0.0))


def ratio_or_inf(num, den) -> Column:
    """num / den; NULL when den is NULL; at den 0 +Infinity when num > 0,
    otherwise NULL (ANSI mode makes a plain division throw)."""
    num, den = col_of(num), col_of(den)
    return (
        F.when(den.isNull(), F.lit(None).cast("double"))
        .when(den == 0, F.when(num > 0, F.lit(float("inf"))))
        .otherwise(F.try_divide(num, den))
    )


def decimal_text(x) -> Column:
    """A double as the shortest decimal text that reads back as the same value,
    always with a digit after the point (5.0, -0.25, 0.0001, 10000000.0).

    Spark's cast gives the shortest digits but switches to exponent notation
    below 1e-3 and from 1e7; that form is expanded here with string functions.
    """
    s = col_of(x).cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = mant.startswith("-")
    digits = F.regexp_replace(mant, r"[-.]", "")
    point = exp + F.lit(1)  # digits before the decimal point
    n = F.length(digits)
    small = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -point), F.regexp_replace(digits, "0+$", "")
    )
    large = F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0"))
    middle = F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))
    expanded = F.when(point <= 0, small).when(point >= n, large).otherwise(middle)
    signed = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), expanded)
    return F.when(s.contains("E") & ~s.contains("Infinity"), signed).otherwise(s)
