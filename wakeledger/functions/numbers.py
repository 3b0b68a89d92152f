"""Column helpers for rounding, summing and formatting numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0.0))


def coalesce_one(value: Column | str) -> Column:
    return coalesce(value, lit(1.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce_zero(F.sum(value))


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and positive or negative infinity, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def round_significant(column: str, figures: int) -> Column:
    """Round to significant figures, ties to even. Zero, null and non-finite values pass through.

    Amounts span twenty orders of magnitude, so a fixed number of decimals would round trace
    substances to zero. Only non-negative powers of ten are used, because doubles represent those
    exactly.
    """
    decimals = f"({figures - 1}D - floor(log10(abs({column}))))"
    factor = f"pow(10, greatest({decimals}, 0))"
    divisor = f"pow(10, greatest(-{decimals}, 0))"
    return expr(
        f"nanvl(rint({column} * {factor} / {divisor}) / {factor} * {divisor}, {column})"
    )


def format_decimal(value: str) -> Column:
    """Format a double as the shortest round-trip string with a decimal point and no exponent.

    ``value`` is a column name or a SQL expression. Spark's string cast is used unless it produces
    scientific notation, in which case the digits are zero-padded and the decimal point is inserted.
    """
    candidates = ", ".join(
        f"format_string('%.{places}e', abs({value}))" for places in (14, 15, 16)
    )
    lossless = f"filter(array({candidates}), text -> double(text) = abs({value}))"
    digits = "regexp_replace(text, '[.]|0*e.*', '')"
    point_pos = "(int(substring_index(text, 'e', -1)) + 1)"
    padded = f"repeat('0', 1 - {point_pos}) || {digits} || repeat('0', {point_pos} + 1 - length({digits}))"
    with_point = (
        f"overlay({padded} PLACING '.' FROM greatest({point_pos}, 1) + 1 FOR 0)"
    )
    expanded = (
        f"if({value} < 0, '-', '') || transform({lossless}, text -> {with_point})[0]"
    )
    return expr(f"if(contains(string({value}), 'E'), {expanded}, string({value}))")
