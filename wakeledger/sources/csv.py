"""Read and write typed CSV in the dialect used by spreadsheet exports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    from_csv,
    get,
    inline,
    lit,
    lower,
    nvl,
    raise_error,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from wakeledger.functions.numbers import is_finite
from wakeledger.session import run_concurrently
from wakeledger.sources.csv_records import (
    UnclosedQuoteError,
    has_line_breaks_in_cells,
    read_records,
)

# Embedded quotes are escaped by doubling, and surrounding whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

LIST_SEPARATOR = ";"

# Column pruning would hide rows with the wrong field count. Without charToEscapeQuoteEscaping,
# the parser defaults it to NUL and drops that character from quoted cells.
_STRICT_OPTIONS = {
    **DIALECT,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
    "charToEscapeQuoteEscaping": '"',
}
_NAIVE_TIMESTAMP_PATTERN = r"\A\s*\d{4}-\d\d?-\d\d?([ T][\d:.]*)?\s*\z"

# Spark's casts also accept "1d", "NaN" or a bare hour, which are typos in a hand-edited table.
_TYPE_PATTERNS = {
    "double": r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z",
    "timestamp": r"\A\s*\d{4}-\d\d?-\d\d?",
}

_ERROR_SCHEMA = (
    "file string, record bigint, fault string, column_name string, value string"
)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_STRICT_OPTIONS).csv(path, multiLine=True).columns


def _split_records(spark: SparkSession, path: str, headers: list[str]) -> DataFrame:
    """Parse each record into a ``cells`` array with ``is_ragged`` and ``is_heading`` flags."""
    names = [f"cell_{index}" for index in range(len(headers))]
    options = {
        **_STRICT_OPTIONS,
        "header": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "odd",
    }
    schema = ", ".join(f"{name} string" for name in [*names, "odd"])
    parsed = from_csv(
        "record", schema, {name: str(value) for name, value in options.items()}
    )

    def build_record_struct(row: Column) -> Column:
        normalized_cells = (
            lower(nvl(row[name], lit(header))) for name, header in zip(names, headers)
        )
        return struct(
            array(*(row[name] for name in names)).cast("array<string>").alias("cells"),
            row["odd"].isNotNull().alias("is_ragged"),
            (array(*normalized_cells) == lit(list(map(str.lower, headers)))).alias(
                "is_heading"
            ),
        )

    # A generator parses each record once and stops Spark from propagating constants from a
    # downstream filter into these checks.
    record_cols = inline(transform(array(parsed), build_record_struct))
    return read_records(spark, path).select("*", record_cols)


def _read_raw_cells(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the headers and a DataFrame with one string column per header."""
    headers, is_multiline = run_concurrently(
        spark,
        lambda: read_csv_header(spark, path),
        lambda: has_line_breaks_in_cells(spark, path),
    )
    names = [f"cell_{index}" for index in range(len(headers))]
    if not is_multiline:
        string_schema = StructType(
            [StructField(header, StringType()) for header in headers]
        )
        return headers, spark.read.options(**_STRICT_OPTIONS).schema(string_schema).csv(
            path
        ).toDF(*names)

    is_data_row = """CASE
        WHEN number = 1 AND (is_ragged OR NOT is_heading)
        THEN raise_error(file || ' has other headings than the first file')
        WHEN is_ragged THEN raise_error(printf('MALFORMED %s: record %d is ragged', file, number))
        ELSE number > 1
    END"""
    rows = _split_records(spark, path, headers).filter(is_data_row)
    return headers, rows.select(
        *(get("cells", index).alias(name) for index, name in enumerate(names))
    )


def _get_header_positions(headers: list[str]) -> dict[str, int]:
    return {header.strip().lower(): index for index, header in enumerate(headers)}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    header_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file with a header row, or a folder of them, into the declared columns and types.

    Columns are matched by header, case-insensitively and in any order; ``header_overrides`` maps
    column names to headers where they differ. Extra columns are ignored. Blank cells become null,
    strings are unchanged, lists are split on semicolons, and timestamps without a time zone are
    UTC. A quote that does not start a cell, as in ``Pier 40" berth``, is treated as a literal.

    A missing column or an unclosed quote raises ``ValueError`` immediately. A row with the wrong
    field count or an unparseable value fails the job that reads it. Large files are read in
    parallel, even if they contain multiline cells.
    """
    headers, raw_df = _read_raw_cells(spark, path)
    positions = _get_header_positions(headers)
    expected_headers = {
        name: (header_overrides or {}).get(name, name) for name in columns
    }
    missing = [
        header
        for header in expected_headers.values()
        if header.lower() not in positions
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")

    return raw_df.select(
        *(
            _cast_cell_or_raise(
                raw_df[positions[header.lower()]],
                columns[name],
                f"{path}, column {header}",
            ).alias(name)
            for name, header in expected_headers.items()
        )
    )


def find_csv_errors(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per error that would fail ``read_csv``, with its location and raw value.

    Parsing cannot continue past an unclosed quote, so in that case it is the only error reported.
    """
    headers = read_csv_header(spark, path)
    if not (positions := _get_header_positions(headers)):
        missing_column_errors = [
            (path, 1, "missing_column", name, None) for name in columns
        ]
        return spark.createDataFrame(missing_column_errors, _ERROR_SCHEMA)
    try:
        records = _split_records(spark, path, headers)
    except UnclosedQuoteError as error:
        error_row = (error.file, error.number, "unclosed_quote", None, None)
        return spark.createDataFrame([error_row], _ERROR_SCHEMA)

    def build_check(
        condition: Column, error_type: str, column: str | None, value: Column | None
    ) -> Column:
        fields = {"fault": error_type, "column_name": column, "value": value}
        field_cols = (
            lit(field).cast("string").alias(key) for key, field in fields.items()
        )
        return when(condition, struct(*field_cols))

    is_first = col("number") == 1
    is_ragged = col("is_ragged")
    record = col("record")
    checks = [
        build_check(
            is_first & (is_ragged | ~col("is_heading")), "other_headings", None, record
        ),
        build_check(~is_first & is_ragged, "ragged_row", None, record),
    ]
    for name, data_type in columns.items():
        if name.lower() in positions:
            cell = get("cells", positions[name.lower()])
            has_value = ~is_first & ~is_ragged & (trim(cell) != "")
            is_unparseable = has_value & _try_cast_cell(cell, data_type).isNull()
            checks.append(build_check(is_unparseable, "unreadable_value", name, cell))
        else:
            checks.append(build_check(is_first, "missing_column", name, None))
    error_cols = inline(array_compact(array(*checks)))
    return records.select("file", col("number").alias("record"), error_cols)


def _try_cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == "string":
        return cell
    if data_type == "array<string>":
        return split(cell, LIST_SEPARATOR)
    value = cell.try_cast(data_type)
    if data_type == "timestamp":
        utc_string = concat(cell.try_cast("timestamp_ntz").cast("string"), lit("Z"))
        value = (
            when(cell.rlike(_NAIVE_TIMESTAMP_PATTERN), utc_string)
            .otherwise(cell)
            .try_cast(data_type)
        )
    if data_type in _TYPE_PATTERNS:
        value = when(cell.rlike(_TYPE_PATTERNS[data_type]), value)
    if data_type == "double":
        value = when(is_finite(cell.try_cast(data_type)), value)
    return value


def _cast_cell_or_raise(cell: Column, data_type: str, location: str) -> Column:
    value = _try_cast_cell(cell, data_type)
    if "string" in data_type:
        return value
    error_message = concat(
        lit(f"{location}: cannot read '"), cell, lit(f"' as {data_type}")
    )
    return when(trim(cell) != "", coalesce(value, raise_error(error_message)))


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output round-trips through ``read_csv``."""
    array_columns = (
        name for name, data_type in df.dtypes if data_type == "array<string>"
    )
    df = df.withColumns(
        {name: array_join(name, LIST_SEPARATOR) for name in array_columns}
    )
    return df.write.format("csv").options(
        **DIALECT,
        emptyValue="",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
