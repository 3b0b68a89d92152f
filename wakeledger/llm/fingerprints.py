"""Bottom-k sketches of word shingles (Broder, 1997; Beyer et al., 2007), using Spark built-ins.

A sketch is the ``k`` smallest distinct hashes of a set, in ascending order. It is a uniform sample
that is consistent across sets, so sketches can be merged into the sketch of their union. A set of
fewer than ``k`` shingles is stored in full, and estimates from such sets are exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wakeledger.llm.tables import column, split_words
from wakeledger.operators.ranking import top_k_per_group

SKETCH_SIZE = 128


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would otherwise recompute it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _coalesce_empty(hashes: Column) -> Column:
    return coalesce(hashes, array().cast("array<bigint>"))


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Compute the bottom-k sketch of the lower-cased text.

    A text with fewer than ``shingle_words`` words yields one shingle; a blank text yields none.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(F.size(words) - shingle_words + 1, lit(1))
        return transform(
            F.slice(words, 1, n_shingles),
            lambda _, i: xxhash64(
                *(get(words, i + offset) for offset in range(shingle_words))
            ),
        )

    return _bottom_k(_evaluate_once(split_words(lower(text)), hash_shingles), k)


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Null sketches count as empty, here and in the estimators."""
    return _bottom_k(concat(_coalesce_empty(left), _coalesce_empty(right)), k)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate cardinality from the fraction of the hash range that the sketch spans."""
    size = F.size(_coalesce_empty(hashes))
    return when(size < k, size).otherwise(
        (k - 1) / (get(hashes, k - 1) / 2.0**64 + 0.5)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's sketch found in both inputs.

    Returns 1 if both sketches are empty.
    """
    intersection = array_intersect(_coalesce_empty(left), _coalesce_empty(right))
    return _evaluate_once(
        merge_sketches(left, right, k),
        lambda union: _overlap_fraction(union, intersection),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``, over their common hash range.

    Returns 1 for an empty query, and null if the reference set is so much larger that no query hash
    falls within the range of its sketch.
    """
    query, reference = _coalesce_empty(query), _coalesce_empty(reference)
    max_hash = coalesce(get(reference, k - 1), lit(2**63 - 1))
    in_range = _evaluate_once(
        max_hash, lambda limit: F.filter(query, lambda value: value <= limit)
    )
    return _evaluate_once(
        in_range,
        lambda sample: when(
            (F.size(sample) > 0) | (F.size(query) == 0),
            _overlap_fraction(sample, reference),
        ),
    )


def _overlap_fraction(sample: Column, reference: Column) -> Column:
    n_common = F.size(array_intersect(sample, reference))
    return coalesce(try_divide(n_common, F.size(sample)), lit(1.0))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def with_sketches(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add the sketch of each full text as ``sketch_col``, replacing any column of that name.

    Null and blank texts get an empty sketch, and identical texts get identical sketches. No shuffle
    is needed. Duplicate rows are preserved, and empty input yields an empty DataFrame.
    """
    return docs.withColumn(sketch_col, sketch(column(text_col), k, shingle_words))


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, sketch_col: str = "sketch"
) -> DataFrame:
    """Merge the sketches in each group, such as the pages of a site. Null keys form a group.

    Each task emits only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    """
    group_key = struct(*map(column, keys)).alias("group")
    hashes = df.select(
        group_key, explode_outer(column(sketch_col)).alias("hash")
    ).distinct()
    smallest = top_k_per_group(hashes, ["group"], [asc_nulls_last("hash")], k, "place")
    merged = smallest.groupBy("group").agg(
        sort_array(collect_list("hash")).alias("merged")
    )
    return merged.select("group.*", col("merged").alias(sketch_col))
