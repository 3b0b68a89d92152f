"""Tests for chat path selection and formatting. All conversations are synthetic."""

import random
import time

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import configured
from wakeledger.llm.chat import (
    MAX_TREE_ROWS_PER_TASK,
    best_paths,
    format_paths,
    parse_turns,
    reply_links,
    extract_training_texts,
    turn_links,
)

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id int, turn int, role string, text string"


def round_trip_messages(messages, branches=1, links=reply_links, **options):
    formatted = col("formatted")
    parsed_df = format_paths(
        best_paths(links(messages), branches), messages, **options
    ).withColumns(
        {
            "turns": parse_turns(formatted),
            "loss": extract_training_texts(formatted, col("loss_mask")),
        }
    )
    return {(row.tree_id, row.branch): row for row in parsed_df.collect()}


def round_trip_turns(turns):
    return round_trip_messages(turns, links=turn_links, tree_col="conv_id")


def test_formats_highest_scoring_branch(spark):
    rows = [(1, 1, None, "user", "Hi", 0.0), (1, 2, 1, "assistant", "No", 1.0)]
    rows += [(1, 3, 1, "assistant", "Hé </turn>", 5.0)]
    (result,) = round_trip_messages(
        spark.createDataFrame(rows, MESSAGES_SCHEMA)
    ).values()
    assert (
        result.formatted
        == r"<turn>user<text>Hi</turn><turn>assistant<text>Hé <\/turn></turn>"
    )
    assert (result.leaf_id, result.path_score, result.loss_mask) == (3, 2.5, [(46, 57)])


@pytest.mark.parametrize("tree_rows", [MAX_TREE_ROWS_PER_TASK, 150])
def test_ranks_all_paths_of_random_trees_by_score(spark, tree_rows):
    rng, rows, paths = random.Random(0), [], {}
    for tree, max_lookback in enumerate([1, 2, 5, 70]):
        for node in range(70):
            parent = rng.randrange(max(0, node - max_lookback), node) if node else None
            rows.append(
                (tree, node, parent, "user", str(node), float(rng.randrange(4)))
            )
            paths[tree, node] = [*paths.get((tree, parent), []), rows[-1]]
    leaves = paths.keys() - {(row[0], row[2]) for row in rows}
    expected = {}
    for tree in range(4):
        tree_paths = [paths[leaf] for leaf in leaves if leaf[0] == tree]
        tree_paths.sort(
            key=lambda path: (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (tree, rank): [row[4] for row in path]
            for rank, path in enumerate(tree_paths, 1)
        }
    results = round_trip_messages(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), branches=None, tree_rows=tree_rows
    )
    assert {
        key: [turn.text for turn in row.turns] for key, row in results.items()
    } == expected


def test_round_trip_preserves_control_strings_in_roles_and_texts(spark):
    rng = random.Random(0)
    parts = [
        "<turn>",
        "<text>",
        "</turn>",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "$1",
        "\n",
        "\U0001f600",
    ]
    parts += ["\ufeff", "\ufffe", "\x00"]
    fuzz_texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(300)]
    rows = [
        (n // 3, n, "assistant" if n % 2 else fuzz_texts[-n], t)
        for n, t in enumerate(fuzz_texts)
    ]
    results = round_trip_turns(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert len(results) == 100
    for (conv_id, _), row in results.items():
        expected_turns = [turn[2:] for turn in rows if turn[0] == conv_id]
        assert row.turns == expected_turns
        assert row.loss == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_high_fanout_tree_is_formatted_across_multiple_tasks(spark):
    rows = [(1, 0, None, "user", "Why?", 0.0)]
    rows += [
        (1, node, 0, "assistant", str(node % 3), float(-node)) for node in range(1, 601)
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    path_steps = best_paths(reply_links(messages), branches=None)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paths = format_paths(path_steps, messages, tree_rows=100)
        results = paths.select(
            "branch", "formatted", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in results) == [
        (rank, f"<turn>user<text>Why?</turn><turn>assistant<text>{rank % 3}</turn>")
        for rank in range(1, 601)
    ]
    assert len({row.task for row in results}) > 4


def test_extracts_training_texts_from_long_conversation_in_one_pass(spark):
    """Rescanning the text from the start for each span would take a trillion steps."""
    n_spans, start_time = 200_000, time.monotonic()
    conversation = spark.range(1).selectExpr(
        f"repeat('é' || repeat('x', 49), {n_spans} + id) AS formatted",
        f"transform(sequence(id, {50 * n_spans - 1}, 50), n -> struct(n start, n + 2 end)) AS mask",
    )
    texts = conversation.select(
        extract_training_texts(col("formatted"), col("mask"))
    ).first()[0]
    assert texts == ["éx"] * n_spans and time.monotonic() - start_time < 120


def test_handles_edge_case_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 7, "assistant", "é" * 500_000),
        (1, 2, None, None),
    ]
    rows += [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (None, 0, "user", ""),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS parent_id"
    )
    (result,) = round_trip_turns(turns).values()
    assert [turn.text for turn in result.turns] == [
        "a",
        "a",
        "b",
        "",
        "é" * 500_000,
        "last",
    ]
    assert result.turns[3].role == "" and result.loss == ["é" * 500_000]
    assert round_trip_turns(turns.limit(0)) == {}


def test_handles_cycles_orphans_and_duplicate_messages(spark):
    invalid_edges = [
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, 1),
        (1, 4, 3),
        (2, 1, 1),
        (2, 2, 1),
        (3, None, None),
    ]
    rows = [(*ids, "user", "lost", 1.0) for ids in invalid_edges]
    rows += [
        (3, 1, 99, "user", "orphan", None),
        (3, 2, 1, "user", "worse", float("nan")),
    ]
    rows += [(3, 2, 1, "user", "better", 1.0)] * 2
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS turn"
    )
    (result,) = round_trip_messages(messages, branches=5).values()
    assert [turn.text for turn in result.turns] == [
        "orphan",
        "better",
    ] and result.path_score == 0.5
