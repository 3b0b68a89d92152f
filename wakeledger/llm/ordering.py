"""Compute positions in a global sort order without moving all rows to one partition."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from wakeledger.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], weight_col: str | None = None
) -> tuple[DataFrame, int]:
    """Add ``before``, the count or ``weight_col`` sum of preceding rows; also return the total.

    Rows are materialized in sorted, evenly sized range partitions, and one total per partition is
    collected. Ties are ordered arbitrarily.
    """
    row_id = monotonically_increasing_id()
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(sorted_df.withColumn("place", row_id), "slices")
    partitioned = partitioned.withColumn(
        "slice", shiftright("place", _ROW_OFFSET_BITS).cast("int")
    )
    totals = dict(
        partitioned.groupBy("slice").agg(F.sum(weight_col or lit(1))).collect()
    )
    ordered_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0) + 1)
    )
    prefix_sums = list(accumulate(ordered_totals, initial=0))
    if weight_col is None:
        local_offset = col("place") % (1 << _ROW_OFFSET_BITS)
    else:
        local_offset = F.sum(weight_col).over(
            Window.partitionBy("slice").orderBy("place")
        ) - col(weight_col)
    running_total = get(lit(np.array(prefix_sums, np.int64)), "slice") + local_offset
    return (
        partitioned.withColumn("before", running_total).drop("place", "slice"),
        prefix_sums[-1],
    )


def bucket_index(boundaries: Column, max_boundaries: int, value: Column) -> Column:
    """Count the sorted ``boundaries`` at or below ``value`` by binary search. Null gives 0."""
    strides = array(
        *(lit(1 << bit) for bit in range(max_boundaries.bit_length(), -1, -1))
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
