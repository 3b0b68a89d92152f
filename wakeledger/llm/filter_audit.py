"""Measure what each filter in a cleaning pipeline removes under every possible filter order.

Filters overlap, so an earlier filter is credited with rows that a later one would also remove.
However, a document's outcome in any order is determined by its *mask*, the set of filters it fails.
The filters are therefore evaluated once and documents are counted by mask. Each resulting *cell* is
then folded over a constant array of all orders, and the results are summed element-wise per part.
Only built-in Spark functions are used, and no text is shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    length,
    lit,
    map_from_arrays,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from wakeledger.llm.tables import column, get_shuffle_partitions, split_words
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

# All orders are embedded in the query plan and each part's counts are held in a single row.
# Seven filters already give 5,040 orders of seven steps.
MAX_FILTERS = 7

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def too_short(text: Column, min_words: int = 50) -> Column:
    return size(split_words(text)) < min_words


def too_repetitive(text: Column, min_distinct_pct: int = 65) -> Column:
    words = split_words(text)
    n_distinct, n_words = (
        size(arr).cast("long") for arr in (array_distinct(words), words)
    )
    return 100 * n_distinct < min_distinct_pct * n_words


def too_many_capitals(text: Column, max_pct: int = 5) -> Column:
    n_capitals = octet_length(regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return 100 * n_capitals > max_pct * length(text).cast("long")


def has_symbols(text: Column) -> Column:
    return text.rlike("[#$%&*|]")


def evaluate_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    copy_filter: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``part``, with one boolean failure flag per filter.

    ``fail_conditions`` are row-level predicates, with null treated as false. An additional
    exact-duplicate filter, named by ``copy_filter``, fails a row if any row with a smaller id has
    the same text, compared by SHA-256.

    A null text is treated as an empty string. Rows that share an id are not duplicates of each
    other, and a null id is neither smaller nor larger than any other. Extra columns are ignored.
    """
    text = coalesce(column(text_col), lit(""))
    evaluated = docs.select(
        column(id_col).alias("doc_id"),
        column(part_col).alias("part"),
        unhex(sha2(text, 256)).alias("digest"),
        array(
            *(cond.eqNullSafe(True) for cond in fail_conditions.values()), lit(False)
        ).alias("met"),
    )
    evaluated = materialize(evaluated, "judged")
    id_ranges = evaluated.groupBy("digest").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    duplicates = materialize(id_ranges.filter("low < high").drop("high"), "copied")
    return join_lookup(evaluated, duplicates, ["digest"]).select(
        "doc_id",
        "part",
        *(get("met", i).alias(name) for i, name in enumerate(fail_conditions)),
        expr("(doc_id > low) IS TRUE").alias(copy_filter),
    )


def with_labels(
    filter_results: DataFrame, labels: DataFrame, **conditions: Column
) -> DataFrame:
    """Add a flag per condition, true if any ``labels`` row with the same ``doc_id`` meets it."""
    flags = labels.groupBy("doc_id").agg(
        *(bool_or(cond).alias(name) for name, cond in conditions.items())
    )
    labelled = join_lookup(
        filter_results.drop(*conditions), materialize(flags, "labels"), ["doc_id"]
    )
    return labelled.fillna(False, list(conditions))


def _compute_step_counts(
    cell: Column, orders: Column, step_type: str, n_labels: int
) -> Column:
    """Return a cell's contribution to the counts at each step of every order, as a flat array."""

    def apply_filter(state: Column, bit: Column) -> Column:
        fails = cell["mask"].bitwiseAND(bit) != 0
        kept = state["alive"] & ~fails
        removed = state["alive"] & fails
        conditions = (kept, removed, ~state["alive"] & fails, cell["mask"] == bit)
        counts = [cond.cast("long") * cell["n"] for cond in conditions]
        counts += [removed.cast("long") * cell["labelled"][i] for i in range(n_labels)]
        steps = array_append(state["steps"], struct(*counts).cast(step_type))
        return struct(kept.alias("alive"), steps.alias("steps"))

    initial = expr(
        f"struct(true AS alive, CAST(array() AS array<{step_type}>) AS steps)"
    )
    return flatten(
        transform(
            orders, lambda order: aggregate(order, initial, apply_filter)["steps"]
        )
    )


def audit_orders(
    filter_results: DataFrame,
    filters: Sequence[str],
    labels: Sequence[str] = (),
    part_col: str = "part",
    separator: str = "",
) -> DataFrame:
    """Count filter outcomes for each ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` names boolean columns that are true where a row fails, and ``labels`` names boolean
    columns that flag rows of interest. The output counts the following rows per part, including
    zero counts:

    - ``kept``: rows remaining after this step;
    - ``removed``: rows removed by this step, and ``<label>_lost``: the subset with that label;
    - ``redundant``: rows that fail this filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter.

    ``shapley`` is the sum of the filter's removals over all orders. Dividing it by the number of
    orders gives the filter's Shapley value, its fair share of all removals.

    A null part becomes the empty string, and a null filter result or label is false. Duplicate rows
    are counted separately. Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"audit from 1 to {MAX_FILTERS} filters, not {len(filters)}")
    bits = {name: 1 << i for i, name in enumerate(filters)}
    filter_orders = list(permutations(filters))
    order_exprs = (
        f"array({', '.join(str(bits[name]) for name in order)})"
        for order in filter_orders
    )
    orders = expr(f"array({', '.join(order_exprs)})")
    fields = [*_COUNT_COLUMNS, *(f"lost_{i}" for i in range(len(labels)))]
    step_type = f"struct<{', '.join(f'{name}: bigint' for name in fields)}>"

    mask = sum(when(column(name), bit).otherwise(0) for name, bit in bits.items())
    part = coalesce(column(part_col).cast("string"), lit(""))
    label_counts = array(*(count_if(column(name)) for name in labels)).cast(
        "array<bigint>"
    )
    cells_by_part = (
        filter_results.groupBy(part.alias("part"), mask.alias("mask"))
        .agg(count("*").alias("n"), label_counts.alias("labelled"))
        .repartition(get_shuffle_partitions(filter_results), "part")
        .groupBy("part")
        .agg(collect_list(struct("mask", "n", "labelled")).alias("cells"))
    )

    def add_counts(left: Column, right: Column) -> Column:
        return struct(*((left[name] + right[name]).alias(name) for name in fields))

    def merge_cell(acc: Column, cell: Column) -> Column:
        return zip_with(
            acc, _compute_step_counts(cell, orders, step_type, len(labels)), add_counts
        )

    def sum_removals(bit: Column) -> Column:
        removals = zip_with(
            flatten(orders),
            "sums",
            lambda step_bit, counts: when(step_bit == bit, counts.removed),
        )
        return aggregate(
            array_compact(removals), lit(0).cast("long"), lambda acc, x: acc + x
        )

    zero = struct(*(lit(0) for _ in fields)).cast(step_type)
    sums = aggregate(
        "cells", array_repeat(zero, len(filter_orders) * len(filters)), merge_cell
    )
    filter_bits = lit(list(bits.values()))
    order_names = lit([separator.join(order) for order in filter_orders])
    return (
        cells_by_part.select("part", sums.alias("sums"))
        .withColumn(
            "shares", map_from_arrays(filter_bits, transform(filter_bits, sum_removals))
        )
        .select("part", "shares", posexplode_outer("sums").alias("at", "n"))
        .select(
            "part",
            get(order_names, expr(f"int(at div {len(filters)})")).alias("filter_order"),
            (col("at") % len(filters) + 1).alias("step"),
            *(f"n.{name}" for name in _COUNT_COLUMNS),
            *(
                col(f"n.lost_{i}").alias(f"{name}_lost")
                for i, name in enumerate(labels)
            ),
            col("shares")[get(flatten(orders), "at")].alias("shapley"),
        )
    )
