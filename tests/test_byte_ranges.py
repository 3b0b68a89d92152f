"""Test byte-range reads of chunked files against slices of the original bytes."""

import random
from codecs import BOM_UTF8

import pytest

from tests.builders import configured
from wakeledger.sources import byte_ranges
from wakeledger.sources.byte_ranges import ByteRangeFile, ChunkedFiles


@pytest.mark.parametrize("block_bytes", [97, 1 << 20])
def test_fetched_ranges_match_file_contents(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(byte_ranges, "PIECE_BYTES", 40)
    rng = random.Random(0)
    contents = {
        "marks across blocks": bytes(rng.choices(b"PPKK\r\n\0\xff", k=1_500)),
        "only marks": b"PK" * 150,
        "no mark": rng.randbytes(400).replace(b"P", b"Q"),
        "byte-order mark": BOM_UTF8 + b"PK" + rng.randbytes(200) + b"PK" + BOM_UTF8,
        "é+%20": BOM_UTF8 + b"ends in PK",
        "one byte": b"P",
    }
    requested_ranges = []
    for name, data in contents.items():
        (tmp_path / f"{name}.bin").write_bytes(data)
        ranges = [sorted(rng.choices(range(len(data) + 90), k=2)) for _ in range(40)]
        requested_ranges += [
            (f"{name}.bin", *bounds) for bounds in [*ranges, ranges[0], (0, len(data))]
        ]
    (tmp_path / "other.txt").write_text("not matched")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        chunked_files = ChunkedFiles(spark, str(tmp_path), "*.bin", "PK")
    rows = chunked_files.fetch(
        spark.createDataFrame(requested_ranges, ["file", "start", "end"]), 4
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(requested_ranges)
    for file, start, end, file_size, chunks in rows:
        data = contents[file.removesuffix(".bin")]
        assert (
            ByteRangeFile(file_size, chunks).read_at(end - start, start)
            == data[start:end]
        )
        assert sum(len(chunk.data) for chunk in chunks) <= end - start + 4 * 40
