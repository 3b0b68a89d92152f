"""Helpers for the 24 cells of a voyage (2 zones x 4 legs x 3 engines), stored in wide format.

Every mass in the model is a weighted sum of the energy in these cells. Storing them as columns of
one row replaces an explode, a join to the factors and a re-aggregation with a single dot product
per output row, which needs no shuffle.
"""

from collections.abc import Iterable, Mapping
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeledger.vocabulary import ENGINES, LEGS, ZONES


class Cell(NamedTuple):
    zone: str
    leg: str
    engine: str


CELLS = tuple(Cell(*parts) for parts in product(ZONES, LEGS, ENGINES))


def filter_cells(**filters: str) -> list[Cell]:
    """Return the cells matching a zone, leg or engine, e.g. ``filter_cells(leg="Port")``."""
    return [cell for cell in CELLS if filters.items() <= cell._asdict().items()]


def column_name(measure: str, *parts: str) -> str:
    """Return a measure's column name for a zone, leg or engine, e.g. ``kwh_eca_port_main``."""
    return "_".join([measure, *parts]).lower()


def column_names(measure: str, cells: Iterable[Cell] = CELLS) -> list[str]:
    return [column_name(measure, *cell) for cell in cells]


KWH_COLUMNS = column_names("kwh")


def with_sql_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expression strings, such as the generated per-cell formulas."""
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))


def total_kwh(cells: Iterable[Cell] = CELLS) -> Column:
    """Return the row-wise sum of energy over the given cells."""
    return F.expr(" + ".join(column_names("kwh", cells)))


def weighted_kwh(rate_prefix: str = "rate", cells: Iterable[Cell] = CELLS) -> Column:
    """Return the row-wise sum of energy times rate over the given cells."""
    terms = (
        f"{column_name('kwh', *cell)} * {column_name(rate_prefix, *cell)}"
        for cell in cells
    )
    return F.expr(" + ".join(terms))


def kwh_sum_exprs() -> list[Column]:
    """Return aggregate expressions that sum each cell's energy, preserving the column names."""
    return [F.expr(f"sum({name}) AS {name}") for name in KWH_COLUMNS]


def pivot_sum_exprs(measure: str) -> list[Column]:
    """Return aggregate expressions that pivot a measure by zone, leg and engine into 24 columns.

    Nulls are ignored, and a cell with no rows defaults to 0.
    """
    return [
        F.expr(
            f"coalesce(sum({measure}) FILTER (WHERE zone = '{zone}' AND leg = '{leg}'"
            f" AND engine = '{engine}'), 0D) AS {column_name(measure, zone, leg, engine)}"
        )
        for zone, leg, engine in CELLS
    ]
