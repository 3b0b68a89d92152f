import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from wakeledger.llm.queries import document_shards
from wakeledger.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards


def collect_by_shard(sharded_df):
    """Return ordered rows by shard, asserting that slots are contiguous and in Hilbert order."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return shards


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_filter_on_either_dimension_skips_most_rows(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id div 64 AS y"
    )
    sharded_df = assign_hilbert_shards(grid_df, ["x", "y"], 16)
    files = write_shards(sharded_df, ["x", "y"], str(tmp_path / "shards")).collect()
    assert sum(file.n_rows for file in files) == 4096
    for column, value in (("x", np.exp(40.0)), ("y", 21)):
        scanned_files = [
            file
            for file in files
            if file.least[column] <= value <= file.greatest[column]
        ]
        assert 0 < sum(file.n_rows for file in scanned_files) <= 1024


def test_shard_sizes_are_balanced_with_skewed_keys(spark):
    skewed_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 700, 'hot', string(id)) AS source", "id % 50 AS bytes"
    )
    shards = collect_by_shard(
        assign_hilbert_shards(skewed_df, ["source"], 7, size_col="bytes")
    )
    sizes = [sum(row.bytes for row in shard_rows) for shard_rows in shards.values()]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) <= 49 for size in sizes)


def test_result_is_independent_of_input_partitioning(spark):
    df = spark.range(300).selectExpr("id AS doc_id", "id % 3 AS x", "id % 7 AS y")
    single_partition_rows, multi_partition_rows = (
        assign_hilbert_shards(df.repartition(n), ["x", "y"], 8).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition_rows) == sorted(multi_partition_rows)


def test_handles_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows(), clashing=True).selectExpr(
        "*", "'x' AS shard", "1 AS slot"
    )
    shards = collect_by_shard(
        assign_hilbert_shards(docs, ["lang", "source", "n_chars", "a.b"], 8)
    )
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert sorted(map(len, shards.values())) == [1] * 4 + [2] * 4
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    assert assign_hilbert_shards(documents(spark, []), ["lang"], 8).collect() == []


def test_sample_documents_fill_eight_equal_shards(spark, sample_folder):
    shards = collect_by_shard(document_shards(spark, sample_folder))
    sizes = {
        row["doc_id"]: len(row["text"].encode()) + 1
        for row in read_sample_rows(sample_folder)
    }
    assert {
        row.doc_id: row.size for shard_rows in shards.values() for row in shard_rows
    } == sizes
    assert (
        list(shards) == list(range(8))
        and np.ptp([len(shard_rows) for shard_rows in shards.values()]) <= 1
    )


def test_report_matches_reference_sharding(spark, sample_folder):
    rows = read_sample_rows(sample_folder)
    points = [
        (row["lang"], row["source"], len(row["text"].encode()) + 1) for row in rows
    ]
    cells = [
        [
            (2 * sum(v < value for v in axis) + axis.count(value)) * 128 // len(axis)
            for value in axis
        ]
        for axis in zip(*points)
    ]
    hilbert_ordered = sorted(
        zip(hilbert_index(cells, 8), rows),
        key=lambda pair: (pair[0], pair[1]["doc_id"]),
    )
    expected = [
        (
            row["doc_id"],
            zlib.crc32(row["text"].encode()),
            (2 * rank + 1) * 4 // len(rows),
        )
        for rank, (_, row) in enumerate(hilbert_ordered)
    ]
    result_df = document_shards(spark, sample_folder).orderBy("shard", "slot")
    assert result_df.select("doc_id", "text_crc32", "shard").collect() == expected
