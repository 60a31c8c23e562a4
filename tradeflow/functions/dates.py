"""Calendar expressions: date parts, formats, month boundaries and date series.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Russian month names, January to December: the nominative form a Russian locale prints for a
# month on its own ("MMMM"), and the genitive form it prints inside a long date ("d MMMM yyyy").
RU_MONTHS_NOMINATIVE = (
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
)
RU_MONTHS_GENITIVE = (
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
)
# Suffix of the Russian long date format: "1 января 2013 г." ("г." abbreviates "year").
RU_YEAR_SUFFIX = " г."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def third_of_year(d: str | Column) -> Column:
    """Four-month third of the year, 1-3: ``(month - 1) div 4 + 1`` with integer division."""
    return ((F.month(_col(d)) - 1) / 4).cast("int") + 1


def format_dmy(d: str | Column) -> Column:
    """The date as ``dd.MM.yyyy``."""
    return F.date_format(_col(d), "dd.MM.yyyy")


def month_name_ru(d: str | Column) -> Column:
    """Russian month name of a date, as a Russian locale writes a month alone."""
    names = F.array(*[F.lit(n) for n in RU_MONTHS_NOMINATIVE])
    return F.element_at(names, F.month(_col(d)))


def long_date_ru(d: str | Column) -> Column:
    """Russian long date, e.g. ``1 января 2013 г.``."""
    c = _col(d)
    names = F.array(*[F.lit(n) for n in RU_MONTHS_GENITIVE])
    return F.concat(
        F.dayofmonth(c).cast("string"), F.lit(" "), F.element_at(names, F.month(c)),
        F.lit(" "), F.year(c).cast("string"), F.lit(RU_YEAR_SUFFIX),
    )


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_end(d: str | Column, offset: int = 0) -> Column:
    """Last day of the month ``offset`` months from the date's month."""
    c = _col(d)
    return F.last_day(F.add_months(c, offset) if offset else c)


def month_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Expand one-row ``bounds`` into month starts from ``trunc(lo)`` while strictly before ``hi``.

    The first month is always emitted, even when it is not before ``hi``. Rows with a NULL ``lo``
    give nothing. The output size is the number of months between the bounds.
    """
    first = F.trunc(F.col(lo), "month")
    last = F.greatest(first, F.date_sub(F.col(hi), 1))
    return bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


_PARTS = ("day", "month", "year")


def _at_most(limit: int):
    return lambda x: x <= limit


def generate_dates(
    df: DataFrame,
    start: str,
    end: str,
    part: str,
    increment: int = 1,
    step_col: str = "step",
    value_col: str = "value",
) -> DataFrame:
    """Expand each row's half-open range ``[start, end)`` into a stepped series of timestamps.

    ``part`` is ``day``, ``month`` or ``year`` (blanks and case ignored); ``increment`` must be
    positive. Each value is the previous value plus one step, so a month end clamped in a short
    month stays clamped (Jan 31, Feb 28, Mar 28, ...). The time of day of ``start`` takes part in
    the comparison with ``end``; emitted values are cut to midnight. A range with
    ``start >= end`` gives no rows; a NULL bound raises. ``step`` counts from 0.
    """
    unit = part.strip().lower() if part is not None else None
    if unit not in _PARTS:
        raise ValueError(f"date part must be one of {', '.join(_PARTS)}, got {part!r}")
    if increment is None or increment <= 0:
        raise ValueError(f"increment must be positive, got {increment!r}")

    s = F.col(start).cast("timestamp_ntz")
    e = F.col(end).cast("timestamp_ntz")
    checked = df.withColumn(
        "_gd_start",
        F.when(s.isNull() | e.isNull(), F.raise_error(F.lit("generate_dates: NULL range bound")))
        .otherwise(s),
    ).withColumn("_gd_end", e)
    s, e = F.col("_gd_start"), F.col("_gd_end")
    day_start = F.date_trunc("DAY", s)
    tod_micros = F.timestamp_diff("MICROSECOND", day_start, s)

    if unit == "day":
        span_days = F.timestamp_diff("DAY", s, e)
        n_max = F.when(e > s, F.floor(span_days / increment) + 1).otherwise(0)
        k = F.col(step_col)
        value = F.timestamp_add("DAY", k * increment, s)
    else:
        months = increment * (12 if unit == "year" else 1)
        span_months = F.timestamp_diff("MONTH", s, e)
        n_max = F.when(e > s, F.floor(span_months / months) + 2).otherwise(0)
        k = F.col(step_col)
        first_month = F.trunc(s.cast("date"), "month")
        month_k = F.add_months(first_month, k * months)
        # Day of the k-th value: the start's day, lowered to the shortest month met in steps 0..k.
        # Month lengths are 28-31, so the running minimum is found from the first step whose month
        # is at most 28, 29 or 30 days long.
        dims = F.transform(
            F.sequence(F.lit(0), F.col("_gd_n") - 1),
            lambda j: F.dayofmonth(F.last_day(F.add_months(first_month, j * months))),
        )
        first_at_most = {t: F.array_position(F.transform(dims, _at_most(t)), True) for t in (28, 29, 30)}
        shortest = (
            F.when((first_at_most[28] > 0) & (k + 1 >= first_at_most[28]), 28)
            .when((first_at_most[29] > 0) & (k + 1 >= first_at_most[29]), 29)
            .when((first_at_most[30] > 0) & (k + 1 >= first_at_most[30]), 30)
            .otherwise(31)
        )
        day_k = F.least(F.dayofmonth(s), shortest)
        date_k = F.make_date(F.year(month_k), F.month(month_k), day_k)
        value = F.timestamp_add("MICROSECOND", tod_micros, date_k.cast("timestamp_ntz"))

    expanded = (
        checked.withColumn("_gd_n", n_max.cast("int"))
        .where(F.col("_gd_n") > 0)
        .withColumn(step_col, F.explode(F.sequence(F.lit(0), F.col("_gd_n") - 1)))
        .withColumn("_gd_value", value)
        .where(F.col("_gd_value") < e)
        .withColumn(value_col, F.date_trunc("DAY", F.col("_gd_value")).cast("timestamp_ntz"))
    )
    return expanded.drop("_gd_start", "_gd_end", "_gd_n", "_gd_value")
