"""Test byte-range ZIP reads against Python's zipfile. Some archives are deliberately corrupt."""

import json
import random
import struct
import subprocess
import sys
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.builders import configured
from wakeledger.plans.ingest import scan_entities
from wakeledger.sources import archives, zip_ranges
from wakeledger.sources.archives import Archives, read_archives, write_archives

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]

# A member comment that parses as a complete central directory entry.
FAKE_DIRECTORY_ENTRY = (
    b"PK\1\2"
    + bytes(24)
    + struct.pack("<3H", 16, 0, 0)
    + bytes(12)
    + b"flows/decoy.json"
)


def make_flow_documents(n_flows: int) -> dict[str, str]:
    rng = random.Random(0)
    names = (rng.randbytes(rng.randrange(200)).hex() for _ in range(n_flows))
    return {
        f"f{n}": json.dumps({"@id": f"f{n}", "name": name})
        for n, name in enumerate(names)
    }


def append_to_zip(
    path, texts: dict[str, str], comment: bytes = b"", methods=COMPRESSION_METHODS[:2]
) -> None:
    with zipfile.ZipFile(path, "a") as archive:
        for i, (entity_id, text) in enumerate(texts.items()):
            member = zipfile.ZipInfo(f"flows/{entity_id}.json")
            member.comment = comment
            archive.writestr(member, text, methods[i % len(methods)])


def read_texts(spark, folder: Path | str, range_bytes: int = 4_000) -> dict[str, str]:
    rows = read_archives(spark, str(folder), "main", range_bytes).collect()
    assert len({row.entity_id for row in rows}) == len(rows)
    return {row.entity_id: row.doc_json for row in rows}


def test_single_archive_is_split_evenly_across_partitions(spark, tmp_path):
    append_to_zip(tmp_path / "all.zip", texts := make_flow_documents(4_000))
    docs_df = read_archives(spark, str(tmp_path), "main", range_bytes=10_000)
    rows = docs_df.selectExpr(
        "entity_id", "doc_json", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(texts.items())
    partition_sizes = Counter(row.task for row in rows)
    assert len(partition_sizes) >= 8 and max(partition_sizes.values()) < 1.3 * min(
        partition_sizes.values()
    )


def test_single_archive_is_partitioned_without_range_read_support(
    spark, tmp_path, mounted_folder
):
    append_to_zip(
        tmp_path / "all.zip",
        texts := make_flow_documents(4_000) | {"long": "ab" * 200_000},
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        docs_df = read_archives(spark, mounted_folder, "main", range_bytes=50_000)
        rows = docs_df.selectExpr(
            "entity_id", "doc_json", "spark_partition_id() AS task"
        ).collect()
    assert not archives._supports_range_reads(spark, mounted_folder)
    assert sorted(row[:2] for row in rows) == sorted(texts.items())
    assert max(Counter(row.task for row in rows).values()) < len(texts) / 2


@settings(max_examples=60, deadline=None, database=None)
@given(
    names=st.lists(
        st.text("aé日/ PK\x01\x02", min_size=1, max_size=80), max_size=12, unique=True
    ),
    prefix=st.binary(max_size=50),
    comment=st.sampled_from([b"", b"note", b"PK\5\6" + bytes(30)]),
    block=st.integers(1, 300),
)
def test_reads_zipfile_output_with_any_block_size(names, prefix, comment, block):
    stream = pa.BufferOutputStream()
    with zipfile.ZipFile(stream, "w") as archive:
        archive.comment = comment
        for i, name in enumerate(names):
            archive.writestr(name, name * i, COMPRESSION_METHODS[i % 4])
    file = pa.BufferReader(prefix + stream.getvalue().to_pybytes())
    directory = zip_ranges.find_central_directory(file)
    starts = range(directory.start, directory.end, block)
    members = [
        m
        for start in starts
        for m in zip_ranges.read_central_directory_block(file, directory, start, block)
    ]
    assert members == [
        m for batch in zip_ranges.walk_directory(file, block) for m in batch
    ]
    contents = map(zip_ranges.ZipMemberReader(file).content, members)
    assert [(m.path, content.decode()) for m, content in zip(members, contents)] == [
        (name, name * i) for i, name in enumerate(names)
    ]


def test_reads_archive_larger_than_4_gib(spark, tmp_path):
    """The file is sparse, so the gap between the two members uses no disk space."""
    with open(tmp_path / "huge.zip", "wb") as file, zipfile.ZipFile(
        file, "w"
    ) as archive:
        archive.writestr("flows/near.json", "{}")
        archive.start_dir = 5 << 30
        archive.writestr("flows/far.json", "[]")
    assert read_texts(spark, tmp_path) == {"near": "{}", "far": "[]"}


def test_reads_zip64_sizes_and_all_compression_methods(
    spark, tmp_path, any_folder, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    append_to_zip(
        tmp_path / "all.zip",
        texts := make_flow_documents(40),
        methods=COMPRESSION_METHODS,
    )
    assert read_texts(spark, any_folder, 500) == texts


def test_recovers_from_misdetected_first_entry_in_block(spark, tmp_path, any_folder):
    append_to_zip(tmp_path / "plain.zip", {"plain": "{}"})
    append_to_zip(
        tmp_path / "decoys.zip",
        texts := make_flow_documents(100),
        comment=FAKE_DIRECTORY_ENTRY,
    )
    with pa.OSFile(str(tmp_path / "decoys.zip")) as file:
        directory = zip_ranges.find_central_directory(file)
        detected_members = zip_ranges.read_central_directory_block(
            file, directory, directory.start + 500, 500
        )
    assert detected_members[0].path == "flows/decoy.json"
    assert read_texts(spark, any_folder, 500) == texts | {"plain": "{}"}


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_reads_documents_and_skips_other_members(spark, tmp_path, any_folder):
    append_to_zip(tmp_path / "empty.zip", {})
    append_to_zip(tmp_path / "a b%20.zip", texts := make_flow_documents(60))
    with zipfile.ZipFile(tmp_path / "a b%20.zip", "a") as archive:
        archive.mkdir("flows")
        for name in ("olca-schema.json", "flows/notes.txt", "bin/logo.json"):
            archive.writestr(name, "no document")
        archive.writestr("flows/f0.json", "added again")
        archive.writestr("export/actors/marked.json", "\ufeffé")
        archive.writestr("sources\\backslash.json", "")
    appended_texts = {"f0": "added again", "marked": "é", "backslash": ""}
    assert read_texts(spark, any_folder) == texts | appended_texts


def test_quarantines_corrupt_members_and_loads_valid_ones(spark, tmp_path, any_folder):
    folder = tmp_path / "in/entities/main"
    folder.mkdir(parents=True)
    append_to_zip(folder / "all.zip", make_flow_documents(5))
    data = bytearray((folder / "all.zip").read_bytes())
    with zipfile.ZipFile(folder / "all.zip") as archive:
        for member, offset in zip(archive.infolist(), (50, 50, 0)):
            data[member.header_offset + offset] ^= 0xFF
    (folder / "all.zip").write_bytes(data)

    corrupt_df = read_archives(spark, f"{any_folder}/in/entities/main", "main").filter(
        "doc_json IS NULL"
    )
    corrupt_parts = {"f0": "content", "f1": "content", "f2": "header"}
    reasons = {key: f"its {part} is damaged" for key, part in corrupt_parts.items()}
    assert dict(corrupt_df.select("entity_id", "damage").collect()) == reasons
    valid_df = scan_entities(spark, f"{any_folder}/in", f"{tmp_path}/out")
    assert sorted(row.entity_id for row in valid_df.collect()) == ["f3", "f4"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 3


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda data: data[:-30], "all.zip: no end record"),
        (
            lambda data: data.replace(b"PK\1\2", b"PK\0\0", 1),
            "all.zip: the directory is damaged",
        ),
    ],
)
def test_corrupt_central_directory_fails_job(
    spark, tmp_path, any_folder, spoil, complaint
):
    append_to_zip(tmp_path / "all.zip", make_flow_documents(50))
    (tmp_path / "all.zip").write_bytes(spoil((tmp_path / "all.zip").read_bytes()))
    with pytest.raises(Exception, match=complaint):
        read_texts(spark, any_folder, 500)


def test_reads_members_selected_from_listing(spark, tmp_path, any_folder):
    append_to_zip(tmp_path / "all.zip", texts := make_flow_documents(300))
    reader = Archives(spark, any_folder)
    members_df = reader.members()
    sizes = {key: len(text) for key, text in texts.items()}
    assert dict(members_df.select("entity_id", "size").collect()) == sizes
    (row,) = reader.read(members_df.filter("entity_id = 'f77'")).collect()
    assert (row.kind, row.doc_json) == ("flows", texts["f77"])


def test_written_archives_roll_over_by_size(spark, tmp_path):
    rows = [("flows", *entry) for entry in make_flow_documents(300).items()]
    docs_df = spark.createDataFrame(
        rows, "kind string, entity_id string, doc_json string"
    )
    write_archives(docs_df.coalesce(1), str(tmp_path), "all", archive_bytes=10_000)
    sizes = [path.stat().st_size for path in tmp_path.glob("*.zip")]
    assert len(sizes) > 4 and max(sizes) < 15_000
    assert read_texts(spark, tmp_path) == make_flow_documents(300)


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    executor_functions = (
        archives._read_member_texts,
        archives._to_record_batches,
        archives._iter_fetched_ranges,
        zip_ranges.walk_directory,
    )
    pickled = cloudpickle.dumps(executor_functions)
    script = f"import sys, pickle; sys.modules['wakeledger'] = None; pickle.loads({pickled!r})"
    subprocess.run(
        [sys.executable, "-"], input=script.encode(), cwd=tmp_path, check=True
    )
