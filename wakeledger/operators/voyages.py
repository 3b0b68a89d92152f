"""Row-level calculations of voyage hours, energy and transport work.

Input rows must already include their lookup columns and sailing assumptions. Values are not
clamped: a missing input gives null hours and zero energy, and a very short route has negative
transit hours.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from wakeledger.functions.cells import (
    CELLS,
    KWH_COLUMNS,
    Cell,
    column_name,
    with_sql_columns,
)
from wakeledger.vocabulary import (
    ANCHORAGE,
    ECA,
    KM_PER_NAUTICAL_MILE,
    LEGS,
    MAIN,
    MANEUVERING,
    PORT,
    TRANSIT,
    ZONES,
)

ORIGIN, SEA, DESTINATION = ROLES = ("origin", "sea", "destination")

DURATIONS = [
    "total_h",
    "origin_maneuver_h",
    "dest_maneuver_h",
    "transit_h",
    "anchorage_h",
    "origin_port_h",
    "dest_port_h",
]
ZONE_HOURS = [column_name("hours", zone, leg) for zone, leg in product(ZONES, LEGS)]

# The duration columns that make up each leg, keyed by role (origin, sea or destination).
_DURATION_COLUMNS_BY_LEG = {
    TRANSIT: {SEA: "transit_h"},
    ANCHORAGE: {DESTINATION: "anchorage_h"},
    MANEUVERING: {ORIGIN: "origin_maneuver_h", DESTINATION: "dest_maneuver_h"},
    PORT: {ORIGIN: "origin_port_h", DESTINATION: "dest_port_h"},
}

# Share of each role's hours inside an emission control area (ECA). Every destination is in an ECA.
_ECA_SHARE = {ORIGIN: "if(in_eca, 1D, 0D)", SEA: "eca_share", DESTINATION: "1D"}

_ENERGY_SQL_TEMPLATE = "coalesce({} * {}, 0D)"


def _role_hours_sql(role: str, zone: str, leg: str) -> str:
    share = _ECA_SHARE[role] if zone == ECA else f"(1 - {_ECA_SHARE[role]})"
    return f"{_DURATION_COLUMNS_BY_LEG[leg][role]} * {share}"


def with_durations(df: DataFrame) -> DataFrame:
    """Add the ``DURATIONS``. ``total_h`` includes maneuvering but not anchorage or port time."""
    passage_df = with_sql_columns(
        df,
        {
            "total_h": "try_divide(distance_nm, max_speed_kn * speed_ratio)",
            "origin_maneuver_h": "try_divide(origin_maneuver_nm, origin_maneuver_speed)",
            "dest_maneuver_h": "try_divide(dest_maneuver_nm, dest_maneuver_speed)",
        },
    )
    return with_sql_columns(
        passage_df,
        {
            "transit_h": "total_h - origin_maneuver_h - dest_maneuver_h",
            "anchorage_h": "total_h * anchorage_share",
            "origin_port_h": "dwell_hours",
            "dest_port_h": "dest_dwell_hours",
        },
    )


def with_zone_hours(durations: DataFrame) -> DataFrame:
    """Split the durations by zone into ``hours_<zone>_<leg>`` columns."""
    return with_sql_columns(
        durations,
        {
            column_name("hours", zone, leg): " + ".join(
                _role_hours_sql(role, zone, leg)
                for role in _DURATION_COLUMNS_BY_LEG[leg]
            )
            for zone, leg in product(ZONES, LEGS)
        },
    )


def split_by_role(zone_hours: DataFrame) -> DataFrame:
    """Explode each voyage into three rows, with the zone hours for origin, sea and destination.

    If a leg's total hours are null, they are null for every ``role``.
    """

    def build_hours_expr(zone: str, leg: str) -> Column:
        when_clauses = (
            f"WHEN role = '{role}' THEN {_role_hours_sql(role, zone, leg)}"
            for role in _DURATION_COLUMNS_BY_LEG[leg]
        )
        total_col = column_name("hours", zone, leg)
        return expr(
            f"CASE WHEN {total_col} IS NULL THEN NULL {' '.join(when_clauses)} ELSE 0D END"
        )

    return zone_hours.withColumn("role", explode(lit(list(ROLES)))).withColumns(
        {
            column_name("hours", zone, leg): build_hours_expr(zone, leg)
            for zone, leg in product(ZONES, LEGS)
        }
    )


def _hours_and_power_columns(cell: Cell) -> tuple[str, str]:
    return column_name("hours", cell.zone, cell.leg), column_name(
        "kw", cell.leg, cell.engine
    )


def with_kwh(zone_hours: DataFrame) -> DataFrame:
    """Add the 24 ``kwh_<zone>_<leg>_<engine>`` columns and ``tkm``.

    ``tkm`` is the transport work in tonne-kilometres. Null utilization defaults to 100%.
    """
    kwh_exprs = {
        name: _ENERGY_SQL_TEMPLATE.format(*_hours_and_power_columns(cell))
        for name, cell in zip(KWH_COLUMNS, CELLS)
    }
    tkm_expr = f"distance_nm * {KM_PER_NAUTICAL_MILE}D * capacity_t * coalesce(utilization, 1D)"
    return with_sql_columns(zone_hours, {**kwh_exprs, "tkm": tkm_expr})


def with_energy(df: DataFrame) -> DataFrame:
    """Add durations, zone hours, energy and transport work."""
    return with_kwh(with_zone_hours(with_durations(df)))


def is_fully_modelled() -> Column:
    """Return a predicate requiring non-null power values and non-null, non-negative durations."""
    hours_sql = ", ".join(f"coalesce({name}, -1D)" for name in ZONE_HOURS)
    main_kw_sql = " + ".join(column_name("kw", leg, MAIN) for leg in LEGS)
    return expr(
        f"has_service_loads IS TRUE AND {main_kw_sql} IS NOT NULL AND least({hours_sql}) >= 0"
    )


def unpivot_zone_hours(zone_hours: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each voyage into eight rows of zone, leg and hours."""
    structs = ", ".join(
        f"struct('{zone}' AS zone, '{leg}' AS leg, {column_name('hours', zone, leg)} AS hours)"
        for zone, leg in product(ZONES, LEGS)
    )
    return zone_hours.selectExpr(*id_cols, f"inline(array({structs}))")


def _cell_labels_sql(cell: Cell) -> str:
    return ", ".join(f"'{value}' AS {name}" for name, value in cell._asdict().items())


def unpivot_energy(zone_hours: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each voyage into 24 rows of zone, leg, engine, hours, kW and kWh."""
    structs = ", ".join(
        "struct({}, {} AS hours, {} AS kw)".format(
            _cell_labels_sql(cell), *_hours_and_power_columns(cell)
        )
        for cell in CELLS
    )
    cells = zone_hours.selectExpr(*id_cols, f"inline(array({structs}))")
    return with_sql_columns(cells, {"kwh": _ENERGY_SQL_TEMPLATE.format("hours", "kw")})


def unpivot_kwh(energy: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot only the kWh columns. Also works on totals aggregated over voyages."""
    structs = ", ".join(
        f"struct({_cell_labels_sql(cell)}, {column_name('kwh', *cell)} AS kwh)"
        for cell in CELLS
    )
    return energy.selectExpr(*id_cols, f"inline(array({structs}))")
