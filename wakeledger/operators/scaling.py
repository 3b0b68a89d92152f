"""Join and partitioning helpers for large tables and skewed keys.

All broadcast hints in the library are applied here, each with a size check and a fallback for
larger inputs.
"""

import math
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wakeledger.sources.scratch import materialize

SMALL_LOOKUP_BYTES = 4 << 20
PINNED_ROWS, PINNED_ROW_BYTES = 20_000, 2_000

# Bloom filter size in 64-bit words, which also caps the number of rows broadcast.
BLOOM_FILTER_WORDS = 1 << 21

# Target and maximum stored input bytes per task in a fan-out stage.
FAN_OUT_TASK_BYTES = 1 << 20
MOST_FAN_OUT_TASK_BYTES = 16 << 20

# A key needs more than 1 / MAX_HOT_KEYS of the rows to qualify as hot. Hot keys are split into salt
# buckets, each a fraction of the average partition size.
MAX_HOT_KEYS = 2_000
SALT_BUCKETS_PER_PARTITION = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the ``explain("cost")`` size: exact for full file scans, overestimated for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_largest_scan_bytes(df: DataFrame) -> int:
    """Return the largest known source size in bytes. Unlike a join estimate, this is exact."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return max(
        (size for size in sizes if size < _get_numeric_conf(df, "defaultSizeInBytes")),
        default=0,
    )


def _get_numeric_conf(df: DataFrame, name: str) -> int:
    """Read a numeric ``spark.sql`` setting, converting sizes such as ``10MB`` to bytes."""
    value = df.sparkSession.conf.get(f"spark.sql.{name}").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** " kmgtp".index(prefix)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def spread(
    df: DataFrame, key: Column | str, sizing_df: DataFrame, min_tasks: int = 1
) -> DataFrame:
    """Repartition evenly before a fan-out stage that expands each row into dozens.

    Spark sizes partitions by a stage's input bytes, which here are a tiny fraction of its output.
    To compensate, always use every core, give a large table all shuffle partitions, and give a very
    large one as many more as it needs.
    """
    size_bytes = estimate_size_bytes(sizing_df)
    n_tasks = _get_numeric_conf(df, "shuffle.partitions")
    if size_bytes > n_tasks * MOST_FAN_OUT_TASK_BYTES:
        n_tasks = max(
            n_tasks, _get_largest_scan_bytes(sizing_df) // MOST_FAN_OUT_TASK_BYTES
        )
    n_tasks = max(min(size_bytes // FAN_OUT_TASK_BYTES + 1, n_tasks), min_tasks)
    tasks_per_core = math.ceil(n_tasks / _get_default_parallelism(df))
    return df.repartition(tasks_per_core * _get_default_parallelism(df), key)


def repartition_if_underutilized(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table by a unique key if its input splits would leave most cores idle.

    Tiny tables and tables with a full split for every core are not shuffled.
    """
    full_parallelism_bytes = _get_default_parallelism(df) * _get_numeric_conf(
        df, "files.openCostInBytes"
    )
    if FAN_OUT_TASK_BYTES // 2 < estimate_size_bytes(df) < full_parallelism_bytes:
        return df.repartition(_get_default_parallelism(df), key)
    return df


def is_small(lookup: DataFrame) -> bool:
    return estimate_size_bytes(lookup) <= SMALL_LOOKUP_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a manually maintained lookup, unless it exceeds the size limit."""
    return broadcast(lookup) if is_small(lookup) else lookup


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a derived lookup so that later size checks see its actual size.

    Spark estimates a join as the product of its inputs, and would shuffle the fact table even for a
    hundred-row lookup. A small result is inlined in the plan; anything else is written to the
    shared scratch folder. Row sizes are checked on the executors, so oversized rows are never
    collected. For a table that grows with the data, call ``materialize`` directly.
    """
    size_exprs = (
        f"nvl(octet_length(string(`{name}`)), 0)"
        for name, data_type in lookup.dtypes
        if data_type.startswith(("string", "binary", "array", "map", "struct"))
    )
    bounded_row_sql = f"if({' + '.join(size_exprs) or 0} <= {PINNED_ROW_BYTES}, array(struct(*)), NULL) AS row"
    head = lookup.limit(PINNED_ROWS + 1).selectExpr(bounded_row_sql).toArrow()["row"]
    if len(head) > PINNED_ROWS or head.null_count or head.nbytes > SMALL_LOOKUP_BYTES:
        return materialize(lookup, "lookup")
    arrow_table = pa.Table.from_struct_array(head.combine_chunks().flatten())
    return lookup.sparkSession.createDataFrame(arrow_table, lookup.schema)


def _find_hot_keys(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map the hash of each key that would overload a partition to its number of salt buckets.

    Hot keys are detected in one pass with a heavy-hitters sketch. Bucket counts are proportional to
    each key's share of the rows, so they total at most a few per shuffle partition.
    """
    n_buckets = SALT_BUCKETS_PER_PARTITION * _get_numeric_conf(df, "shuffle.partitions")
    top_keys = expr(f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})")
    hot_keys = (
        df.agg(count("*").alias("n_rows"), top_keys.alias("commonest"))
        .selectExpr("n_rows", "inline(commonest) AS (key, copies)")
        .filter(f"copies > greatest(n_rows / {min(n_buckets, MAX_HOT_KEYS)}, 1)")
        .selectExpr("key", f"ceil(copies / n_rows * {n_buckets})")
    )
    return dict(hot_keys.collect())


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup that grows with the data, handling skewed join keys.

    Spark broadcasts a lookup that is within ``spark.sql.autoBroadcastJoinThreshold``. If only the
    facts are, as in a streaming micro-batch, a semi join on their keys filters the lookup before
    any shuffle. Otherwise hot keys are salted, and only their lookup rows are replicated across the
    salt buckets.

    ``keys_from`` is an optional table that is cheaper to scan than the facts and contains all their
    keys at least as often. ``how`` must be a join type that drops unmatched lookup rows.
    """
    keys = list(keys)
    key_source = facts if keys_from is None else keys_from
    threshold = _get_numeric_conf(facts, "autoBroadcastJoinThreshold")
    if estimate_size_bytes(lookup) <= threshold:
        return facts.join(lookup, keys, how)
    if estimate_size_bytes(key_source) <= threshold:
        filtered_lookup = lookup.join(
            broadcast(key_source.select(keys).distinct()), keys, "left_semi"
        )
        return facts.join(filtered_lookup, keys, how)

    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = _find_hot_keys(key_source, key_hash)
    if not hot_keys:
        return facts.join(lookup, keys, how)

    map_entries = ", ".join(
        f"{key}, {n_buckets}" for key, n_buckets in hot_keys.items()
    )
    is_hot = f"{key_hash} IN ({', '.join(map(str, hot_keys))})"
    bucket_count = expr(f"if({is_hot}, map({map_entries})[{key_hash}], 1)")
    # Exclude doubles: a floating-point sum can differ on task retry and must not change the salt.
    stable_cols = (name for name, data_type in facts.dtypes if data_type != "double")
    # The salt is the first join key and hashes the others, so the sort rarely compares strings.
    salted_facts = facts.withColumn(
        "salt", xxhash64(*keys, pmod(F.hash(*stable_cols), bucket_count))
    )
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), bucket_count - 1))
    )
    salted_lookup = salted_lookup.withColumn("salt", xxhash64(*keys, "salt"))
    return salted_facts.join(salted_lookup, ["salt", *keys], how).drop("salt")


def join_small_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a manually maintained lookup, falling back to ``join_lookup`` if too large."""
    if is_small(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return join_lookup(facts, lookup, keys, how)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches, without shuffling them.

    The lookup's keys are hashed into a fixed-size Bloom filter, which is broadcast. From tens of
    millions of keys on, the filter saturates and false positives become increasingly common.
    """
    word_index = pmod(xxhash64(*keys), lit(BLOOM_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(*keys), lit(64))
    )
    bitmap = lookup.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    bitmap = broadcast(materialize(bitmap, "sieve"))
    might_contain = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(bitmap, might_contain, "left_anti"), df.join(
        bitmap, might_contain, "left_semi"
    )


def cross_join_options(df: DataFrame, options: DataFrame) -> DataFrame:
    """Cross join ``df`` with a table of options.

    A small options table is broadcast, so ``df`` is not shuffled. A large one is split into blocks
    that are joined in separate tasks.
    """
    options = materialize_lookup(options)
    n_blocks = estimate_size_bytes(options) // FAN_OUT_TASK_BYTES + 1
    option_blocks = options.withColumn(
        "block", pmod(F.hash(*options.columns), lit(n_blocks))
    )
    replicated_df = df.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    return join_small_lookup(replicated_df, option_blocks, ["block"]).drop("block")


def with_optimization_barrier(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Force columns to be evaluated once at this point in the plan, without a shuffle.

    Spark inlines whole expressions into downstream filters and re-evaluates them for each join
    match. A single-row generator prevents both. It also splits the generated code into methods
    small enough for the JVM to compile. Select the required columns first, and list partitioning
    columns in ``passthrough_cols`` to preserve the partitioning.
    """
    struct_fields = ", ".join(
        f"`{name}`" for name in df.columns if name not in passthrough_cols
    )
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({struct_fields})))")
