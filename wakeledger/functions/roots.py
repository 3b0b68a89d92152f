"""Root finding inside a row."""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import expr

# One stride for each bit of a double.
_BISECTION_STEPS = ", ".join(
    f"{0.5**bit}D" for bit in range(1, sys.float_info.mant_dig + 1)
)


def _bisection_sql(test: str, start: str, end: str) -> str:
    """SQL that bisects for the end of the stretch from ``start`` where a test of ``{s}`` holds."""
    holds = f"s + stride <= {end} AND {test.format(s='(s + stride)')}"
    return f"aggregate(array({_BISECTION_STEPS}), {start}, (s, stride) -> if({holds}, s + stride, s))"


def greatest_root(c4: str, c3: str, c1: str, c0: str, lowest: float) -> Column:
    """The greatest ``s`` from ``lowest`` to 1 where ``c4 s^4 + c3 s^3 + c1 s + c0 <= 0``, or null.

    The coefficients are column names, and ``lowest`` is positive. The curve changes its bend once
    at most, so it has at most one dip, which is found from the slope. If it is at or below zero in
    the dip, or else at ``lowest``, it crosses zero only once from there on. Both searches are exact
    to the last bit.
    """
    falling = f"(4 * {c4} * {{s}} + 3 * {c3}) * {{s}} * {{s}} + {c1} <= 0"
    below = f"(({c4} * {{s}} + {c3}) * {{s}} * {{s}} + {c1}) * {{s}} + {c0} <= 0"
    turn = f"least(greatest(-{c3} / (2 * {c4}), {lowest}D), 1D)"
    dip = _bisection_sql(
        falling, f"if({c4} > 0, {turn}, {lowest}D)", f"if({c4} < 0, {turn}, 1D)"
    )
    start = f"get(filter(array(1D, {dip}, {lowest}D), s -> {below.format(s='s')}), 0)"
    return expr(_bisection_sql(below, start, "1D"))
