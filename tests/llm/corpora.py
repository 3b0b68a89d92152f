"""Small synthetic corpora for tests."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wakeledger.llm.queries import get_reference_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "node",
    "count",
    "before",
    "serial",
    "verdict",
    "spans",
    "size",
    "a.b",
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n_words))


def apply_random_edits(
    text: str, seed: int, n_edits: int, vocabulary: int = 100_000
) -> str:
    rng = random.Random(seed)
    words = tokenize_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocabulary)}"
    return " ".join(words)


def documents(spark, rows, clashing: bool = False):
    """Create a documents DataFrame from strings or ``(doc_id, text[, lang[, source]])`` tuples."""
    partial_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    full_rows = [
        (*row, *("en", "src")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in partial_rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(2)
    extra_columns = (
        [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS] if clashing else []
    )
    return df.selectExpr("*", *extra_columns)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, duplicate rows and ids."""
    return [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r", "en", "a"),
        (None, generate_text(1, 60), "en", "b"),
        (None, generate_text(2, 60), None, "b"),
        (4, generate_text(3, 60), "de", "a"),
        (4, generate_text(3, 60), "de", "a"),
        (5, generate_text(4, 60), "en", None),
        (5, generate_text(5, 60), "en", "c"),
        (6, generate_text(6, 60_000), "en", "a"),
        (7, "長" * 30_000, "zh", "a"),
        (-8, "one word \U0001f600 \x00 nul", "en", "a"),
    ]


def write_corpus_tables(path, **tables) -> str:
    """Write each DataFrame to ``<path>/<name>.parquet``, the layout the reports expect."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def read_sample_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_reference_sql(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "labels"):
            connection.register(
                table_name, pq.read_table(f"{folder}/{table_name}.parquet")
            )
        return connection.sql(get_reference_sql(name)).to_arrow_table()
