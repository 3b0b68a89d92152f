"""Read inputs from analyst-maintained CSV worksheets, one per topic, with human-readable headers.

Worksheets are identified by their headers, so file names are arbitrary. The two service load sheets
share the same headers, so their file names must contain ``auxiliary`` and ``boiler`` respectively.
Extra columns are ignored, except in the emission factors, where each is an additional pollutant.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    unix_micros,
    xxhash64,
)

from wakeledger.session import parallel_map
from wakeledger.sources import files
from wakeledger.sources.csv import read_csv, read_csv_header
from wakeledger.sources.inputs import Inputs
from wakeledger.sources.schemas import FACTOR_COLUMNS, TABLES, factor_label
from wakeledger.vocabulary import SCENARIO_KEY, SERVICE_ENGINES

# World regions whose ports are inside an emission control area (ECA).
ECA_ORIGINS = (
    "Europe",
    "Eastern Canada",
    "Western Canada",
    "Gulf of Mexico",
    "Western Mexico",
)

_ORIGIN = {"origin": "Global Region"}
_TYPE = {"ship_type": "Ship Type"}
_ROUTE = {"destination": "US Region", **_ORIGIN}
_VESSEL = {**_TYPE, "subtype": "Subtype"}

# Source worksheets for each input table, as mappings from column name to CSV header.
SHEETS: dict[str, list[dict[str, str]]] = {
    "runs": [{**_ROUTE, "fuel": "Fuel", **_VESSEL}],
    "routes": [
        {
            **_ROUTE,
            "distance_nm": "AvgOfDistance (nm)",
            "eca_share": "AvgPctECA",
            "dest_maneuver_nm": "DestManeuv_Distance",
            "origin_maneuver_nm": "OrigManeuv_Distance",
        }
    ],
    "origins": [{**_ORIGIN, "dwell_hours": "Hotel Time"}],
    "vessels": [
        {
            **_VESSEL,
            "engine_category": "Engine Category",
            "engine_type": "Engine Type",
            "installed_kw": "Installed Propulsion Power (kW)",
            "max_speed_kn": "Max Speed (kn)",
            "max_draft_m": "Max Draft (m)",
            "capacity_t": "Capacity (metric tons)",
        }
    ],
    "ship_types": [
        {**_TYPE, "speed_ratio": "Transit Speed Ratio"},
        {**_TYPE, "utilization": "Utilization"},
        {**_TYPE, "dest_dwell_hours": "Hotel Time"},
    ],
    "service_loads": [
        {
            **_VESSEL,
            "transit_kw": "Transit (kW)",
            "maneuvering_kw": "Maneuvering (kW)",
            "port_kw": "Hotelling (kW)",
            "anchorage_kw": "Anchorage (kW)",
        }
    ],
    "emission_factors": [
        {"engine": "Engine", "fuel": "Fuel"}
        | {name: factor_label(name) for name in FACTOR_COLUMNS}
    ],
    "pollutants": [
        {
            "pollutant": "Pollutant",
            "pollutant_code": "Pollutant Code",
            "basis": "Basis",
            "fraction": "Fraction",
        },
        {
            "pollutant": "Pollutant",
            "elf": "Propulsion Engine Load Factor (less than 2%)",
        },
    ],
    "crosswalk": [
        {
            "source_name": "SourceFlowName",
            "source_unit": "SourceUnit",
            "source_context": "SourceFlowContext",
            "conversion_factor": "ConversionFactor",
            "target_name": "TargetFlowName",
            "target_unit": "TargetUnit",
            "target_context": "TargetFlowContext",
            "target_uuid": "TargetFlowUUID",
        }
    ],
    "fuel_map": [
        {
            "source_name": "SourceFlowName",
            "source_unit": "SourceUnit",
            "match_condition": "MatchCondition",
            "conversion_factor": "ConversionFactor",
            "target_repo": "TargetRepoName",
            "target_name": "TargetFlowName",
            "target_unit": "TargetUnit",
            "provider": "Provider",
            "bridge": "Bridge",
            "bridge_flow_name": "BridgeFlowName",
            "last_updated": "LastUpdated",
        }
    ],
}

# Optional headers for each table's first worksheet.
OPTIONAL_HEADINGS = {
    "runs": {"run_id": "Run ID", "submitted_at": "Submitted At"},
    "origins": {"in_eca": "In ECA"},
    "pollutants": {"elf": "Low Load Multiplier"},
}

_DUPLICATE_BATCH_SIZE = 10_000


class _WorksheetFolder:
    """Reader for a folder of worksheets. A large worksheet may itself be a folder of part files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        names = [
            name
            for name in files.list_names(spark, path)
            if name.lower().endswith(".csv")
        ]
        header_rows = parallel_map(
            spark, lambda name: read_csv_header(spark, f"{path}/{name}"), names
        )
        self._headings = {
            name: {header.strip().lower(): header.strip() for header in headers}
            for name, headers in zip(names, header_rows)
        }

    def read(
        self, table: str, header_map: dict[str, str], named: str = ""
    ) -> DataFrame:
        required_headers = {header.lower() for header in header_map.values()}
        matches = [
            name
            for name, headers in self._headings.items()
            if required_headers <= headers.keys() and named.lower() in name.lower()
        ]
        if len(matches) != 1:
            raise ValueError(
                f"{self._path} needs one {named or table} worksheet with the headings"
                f" {list(header_map.values())}, but has {matches or 'none'}"
            )
        headers = self._headings[matches[0]]
        optional_headers = OPTIONAL_HEADINGS.get(table, {})
        header_map = header_map | {
            key: header
            for key, header in optional_headers.items()
            if header.lower() in headers
        }
        schema = {column: TABLES[table][column] for column in header_map}
        if table == "emission_factors":
            schema |= {
                label: "double"
                for key, label in headers.items()
                if key not in required_headers
            }
        return read_csv(self._spark, f"{self._path}/{matches[0]}", schema, header_map)


def _fill_run_defaults(runs_df: DataFrame) -> DataFrame:
    """Add a null ``submitted_at`` and a generated ``run_id`` if those columns are missing.

    The ID is a hash of the row's values and its index among duplicate rows. It is therefore stable
    across loads, and a new row is not mistaken for a previously loaded one.
    """
    if "submitted_at" not in runs_df.columns:
        runs_df = runs_df.withColumn("submitted_at", lit(None).cast("timestamp"))
    if "run_id" in runs_df.columns:
        return runs_df
    numbered_df = (
        runs_df.groupBy(runs_df.columns)
        .count()
        .selectExpr(
            "*", f"explode(sequence(1L, count, {_DUPLICATE_BATCH_SIZE})) AS first"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_DUPLICATE_BATCH_SIZE - 1}, count)))",
        )
    )
    hash_input = to_json(
        struct(*SCENARIO_KEY, unix_micros("submitted_at").alias("time"), "col")
    )
    return numbered_df.select(
        *runs_df.columns, shiftrightunsigned(xxhash64(hash_input), 1).alias("run_id")
    )


def _flag_eca_origins(
    origins_df: DataFrame, runs_df: DataFrame, eca_origins: Sequence[str]
) -> DataFrame:
    """Add the ``in_eca`` flag. ECA origins missing from the table are added only if used by a run."""
    is_eca_origin = col("origin").isin(list(eca_origins))
    missing_df = (
        runs_df.filter(is_eca_origin)
        .select("origin")
        .subtract(origins_df.select("origin"))
    )
    return origins_df.unionByName(missing_df, allowMissingColumns=True).withColumn(
        "in_eca", is_eca_origin
    )


def read_worksheets(
    spark: SparkSession, folder: str, eca_origins: Sequence[str] = ECA_ORIGINS
) -> Inputs:
    """Build the input tables from a folder of worksheets.

    Run IDs, timestamps and ECA flags come from the ``OPTIONAL_HEADINGS`` columns. If absent, runs
    get a generated ID and a null timestamp, and ``eca_origins`` determines the ECA flag. Tables
    with no worksheet definition are read from the same folder by ``Inputs.from_folder``.
    """
    sheets = _WorksheetFolder(spark, folder)
    fallback_inputs = Inputs.from_folder(spark, folder)

    def build_table(table: str) -> DataFrame:
        if table == "service_loads":
            load_dfs = (
                sheets.read(table, *SHEETS[table], named=engine).withColumn(
                    "engine", lit(engine)
                )
                for engine in SERVICE_ENGINES
            )
            return reduce(DataFrame.unionByName, load_dfs)

        first_df, *other_dfs = (
            sheets.read(table, header_map) for header_map in SHEETS[table]
        )
        if table == "runs":
            return _fill_run_defaults(first_df)
        if table == "pollutants":
            return first_df.unionByName(*other_dfs, allowMissingColumns=True)
        if table == "origins" and "in_eca" not in first_df.columns:
            return _flag_eca_origins(first_df, inputs.runs, eca_origins)
        return reduce(
            lambda left, right: left.join(right, first_df.columns[0], "full"),
            other_dfs,
            first_df,
        )

    def open_table(name: str) -> DataFrame:
        if name not in SHEETS:
            return fallback_inputs[name]
        df = build_table(name)
        extra_columns = (
            f"`{column}`" for column in df.columns if column not in TABLES[name]
        )
        return df.select(*TABLES[name], *extra_columns)

    inputs = Inputs(open_table, fallback_inputs.catalogs)
    return inputs
