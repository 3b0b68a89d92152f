"""Ranking and exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from wakeledger.operators.scaling import join_lookup, materialize_lookup
from wakeledger.sources.scratch import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, which avoids sending an
    entire group to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count ``n`` and the exact ``median`` of a non-null column.

    The built-in median holds an entire group in one task. Instead, this range-partitions the
    distinct values into evenly sized slices, uses cumulative counts to locate the middle ranks, and
    ranks only the slices that contain them.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "slice", spark_partition_id()
        ),
        "slices",
    )
    group_window = Window.partitionBy(*keys)
    median_slices = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.sum("copies").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(group_window),
                "before": F.sum("size").over(group_window.orderBy("slice"))
                - col("size"),
            }
        )
        .withColumns({"low": expr("(n + 1) div 2"), "high": expr("n div 2 + 1")})
        .filter("before < high AND low <= before + size")
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(value_col)
    ranked = join_lookup(
        partitioned, materialize_lookup(median_slices), [*keys, "slice"], "inner"
    ).withColumn("last_rank", col("before") + F.sum("copies").over(slice_window))
    low, high = (
        expr(f"min({value_col}) FILTER (WHERE last_rank >= {r})")
        for r in ("low", "high")
    )
    return ranked.groupBy(*keys, "n").agg(((low + high) / 2).alias("median"))
