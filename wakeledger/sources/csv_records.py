"""Split large CSV files into records in parallel, without reading a whole file in one task.

Whether a line starts a record depends on all preceding lines. Each file block is therefore scanned
for both possible initial quote states, and the actual state is resolved from one row per block.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, regexp_replace, when

from wakeledger.sources.scratch import materialize

# A field is quoted only if it starts with a quote, and ends at the next quote that is not doubled.
# Any other quote is a literal character, such as an inch mark.
_QUOTED = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}\z'
_QUOTED_RETURN = r'(?:\A|[,\r])"(?:[^"\r]++|"")*+\r(?!\z)'


class UnclosedQuoteError(ValueError):
    def __init__(self, file: str, number: int):
        super().__init__(
            f"MALFORMED {file}: a quote in record {number} is never closed"
        )
        self.file, self.number = file, number


def has_line_breaks_in_cells(spark: SparkSession, path: str) -> bool:
    line = col("value")
    has_quoted_line_break = line.contains('"') & (
        line.rlike(_ENDS_IN_QUOTES) | line.rlike(_QUOTED_RETURN)
    )
    return (
        not spark.read.text(path, lineSep="\n").filter(has_quoted_line_break).isEmpty()
    )


def _quote_state_transition(line: Column) -> Column:
    """Return the quote state after a line, indexed by the prior state (0 unquoted, 1 quoted)."""
    line_variants = (line, concat(lit('"'), line))
    end_states = array(
        *(text.rlike(_ENDS_IN_QUOTES).cast("int") for text in line_variants)
    )
    return when(line.contains('"'), end_states).otherwise(lit([0, 1]))


def _with_quote_states(transitions_df: DataFrame, window: str) -> DataFrame:
    """Compose the ``step`` transitions over a window, for both possible initial quote states.

    Adds the states ``before`` and ``after`` each row. A transition preserves, toggles or sets the
    state, so the current state is the last value set plus the number of toggles since, modulo 2.
    """
    base_expr = f"last(if(step[0] = step[1], step[0] + flips, NULL), true) {window}"
    return (
        transitions_df.withColumn(
            "flips", expr(f"count_if(step[0] > step[1]) {window}")
        )
        .withColumn("base", expr(base_expr))
        .withColumn(
            "after", array(*(expr(f"int((nvl(base, {s}) + flips) % 2)") for s in "01"))
        )
        .withColumn("before", expr(f"lag(after, 1, array(0, 1)) {window}"))
        .drop("step", "flips", "base")
    )


def _blocks(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote ``state`` and the count of records starting ``earlier``."""
    last_line = expr("max_by(struct(after AS step, starts), line) AS last")
    blocks_df = (
        lines_df.groupBy("file", "block")
        .agg(last_line)
        .select("file", "block", "last.*")
    )
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    blocks_df = _with_quote_states(blocks_df, file_window).selectExpr(
        "file",
        "block",
        "before[0] AS state",
        f"sum(starts[before[0]]) {file_window} - starts[before[0]] AS earlier",
        f"after[0] = 1 AND lead(block) {file_window} IS NULL AS unclosed",
        "starts[before[0]] AS n_records",
    )
    blocks_df = materialize(blocks_df, "blocks")
    if unclosed := blocks_df.filter("unclosed").first():
        raise UnclosedQuoteError(unclosed.file, unclosed.earlier + unclosed.n_records)
    return blocks_df.select("file", "block", "state", "earlier")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as text, with its ``file`` and its 1-based ``number`` in that file.

    Blank lines between records are skipped. Only multiline records go through the aggregation.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        r"value NOT IN ('', '\r') AS filled",
        "value",
    )
    block_window = "OVER (PARTITION BY file, block ORDER BY line)"
    lines_df = _with_quote_states(
        lines_df.withColumn("step", _quote_state_transition(col("value"))), block_window
    )
    start_counts = (
        expr(f"count_if(filled AND before[{state}] = 0) {block_window}")
        for state in (0, 1)
    )
    lines_df = materialize(lines_df.withColumn("starts", array(*start_counts)), "lines")

    numbered_df = lines_df.join(_blocks(lines_df), ["file", "block"]).selectExpr(
        "*",
        "earlier + starts[state] AS number",
        "before[state] + after[state] = 0 AS whole",
    )
    record_text = expr(
        r"array_join(sort_array(collect_list(struct(block, line, value))).value, '\n')"
    )
    single_line_df = numbered_df.filter("whole AND filled").select(
        "file", "number", "value"
    )
    records_df = single_line_df.union(
        numbered_df.filter("NOT whole").groupBy("file", "number").agg(record_text)
    )
    return records_df.select(
        "file", "number", regexp_replace("value", r"\r\z", "").alias("record")
    )
