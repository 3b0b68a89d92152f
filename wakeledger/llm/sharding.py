"""Shard a table along a Hilbert curve over several of its columns.

Rows that are close on the curve are close in every dimension, so each shard and each of its files
covers a small bounding box. Readers that filter on any dimension can skip most files.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    struct,
    xxhash64,
)

from wakeledger.llm.ordering import bucket_index, with_running_totals
from wakeledger.llm.tables import column, pack_columns, unpack_columns
from wakeledger.session import parallel_map


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index (Skilling, "Programming the Hilbert Curve", 2004)."""
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_bits = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_bits)
            axis ^= swap_bits
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise_by_rank(rows: DataFrame, n_cells: int, name: str) -> Column:
    """Map each value of a column to one of ``n_cells`` quantile cells, based on its midrank.

    Exact ranks make the cells robust to skew and outliers, and work for any orderable type. Only
    the minimum value of each cell is collected to the driver.
    """
    value_counts = rows.groupBy(column(name).alias("value")).count()
    ranked, n_rows = with_running_totals(value_counts, ["value"], "count")
    cell = expr(
        f"int((2 * before + count) * {n_cells} div {2 * max(n_rows, 1)}) AS cell"
    )
    bounds = (
        ranked.filter("value IS NOT NULL")
        .groupBy(cell)
        .agg(F.min("value").alias("least"))
    )
    bounds = sorted(bounds.collect())
    if not bounds:
        return lit(0)
    min_values = array(
        *(
            lit(bound.least).cast(value_counts.schema["value"].dataType)
            for bound in bounds
        )
    )
    cells = lit([0, *(bound.cell for bound in bounds)])
    return get(cells, bucket_index(min_values, len(bounds), column(name)))


def assign_hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    size_col: str | None = None,
    id_col: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a contiguous 0-based position within the shard.

    Each dimension is quantised to ``bits`` bits. The curve is split into ranges whose row counts
    differ by at most one or, with ``size_col``, whose total sizes differ from the mean by at most
    the largest row size. A dense cell can span shards, so a hot value does not skew shards or tasks.

    Nulls map to the lowest cell, and null or negative sizes count as zero. Rows within a cell are
    ordered by id, then by row hash; duplicate rows each get their own slot. The three new columns
    overwrite existing columns of the same names. Empty input produces empty output.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) <= 63:
        raise ValueError("there must be a shard, and 1 to 63 bits over all dimensions")

    def compute_curve_index(*cells: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in cells], bits))

    cells = parallel_map(
        rows.sparkSession, partial(_quantise_by_rank, rows, 1 << bits), dimensions
    )
    size = greatest(column(size_col), lit(0)) if size_col else lit(1)
    indexed = pack_columns(
        rows,
        arrow_udf(compute_curve_index, "bigint")(*cells).alias("curve_index"),
        column(id_col).alias("id"),
        size.cast("long").alias("size"),
    ).withColumn("draw", xxhash64(col("row").cast("string")))
    sort_keys = ["curve_index", "id", "draw"]
    indexed, total = with_running_totals(indexed, sort_keys)
    indexed = indexed.withColumn("position", col("before"))
    if size_col:
        indexed, total = with_running_totals(indexed, ["position"], "size")

    doubled_midpoint_sql = "(2 * CAST(before AS decimal(20)) + size)"
    shard_sql = f"int(least({doubled_midpoint_sql} * {n_shards} div {2 * max(total, 1)}, {n_shards - 1}))"
    indexed = indexed.withColumn("shard", expr(shard_sql))
    shard_offsets = np.zeros(n_shards, np.int64)
    for shard_id, offset in indexed.groupBy("shard").agg(F.min("position")).collect():
        shard_offsets[shard_id] = offset
    slot = col("position") - get(lit(shard_offsets), "shard")
    return unpack_columns(
        indexed,
        {"curve_index": col("curve_index"), "shard": col("shard"), "slot": slot},
    )


def write_shards(
    sharded: DataFrame,
    dimensions: Sequence[str],
    path: str,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write the output of ``assign_hilbert_shards`` to a new path as Parquet, partitioned by shard.

    Returns statistics for file pruning: each ``file`` with its ``shard``, its ``n_rows``, and the
    minimum (``least``) and maximum (``greatest``) of each dimension.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    min_values, max_values = (
        struct(*(agg_func(column(name)).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    file_path = written.metadataColumn("_metadata").file_path.alias("file")
    return written.groupBy(file_path, "shard").agg(
        count("*").alias("n_rows"),
        min_values.alias("least"),
        max_values.alias("greatest"),
    )
