"""Test importing a delivery of archives into an existing entity library."""

import json
import os
import zipfile

import pytest

from tests.builders import collect_by_key, make_entity, write_tables
from tests.test_archives import append_to_zip
from wakeledger import Inputs
from wakeledger.plans.deliveries import import_archives


def named(entity_id: str, name: str) -> str:
    return json.dumps({"@id": entity_id, "name": name})


@pytest.fixture
def delivery(tmp_path):
    existing_entities = [
        make_entity("flows", key, name="old")
        for key in ("same", "edited", "cut", "left", "undone")
    ]
    source = write_tables(tmp_path / "in", {"entities": existing_entities})
    first_batch = {
        key: named(key, "new") for key in ("edited", "added", "undone", "twice")
    }
    # Some of these documents are deliberately malformed.
    first_batch |= {"same": named("same", "old"), "cut": '{"@id": "cu'}
    append_to_zip(tmp_path / "b.zip", first_batch, methods=[zipfile.ZIP_STORED])
    append_to_zip(
        tmp_path / "a.zip",
        {"undone": named("undone", "old"), "twice": "", "never": "[]"},
    )
    os.utime(tmp_path / "b.zip", (1e9, 1e9))
    return source, str(tmp_path)


def test_import_upserts_latest_valid_document_per_entity(spark, delivery, tmp_path):
    report_df = import_archives(spark, *delivery, out=f"{tmp_path}/out").drop("kind")
    assert sorted(report_df.collect()) == [
        ("added", "inserted", "new"),
        ("cut", "broken", "old"),
        ("edited", "overwritten", "new"),
        ("never", "broken", None),
        ("same", "unchanged", "old"),
        ("twice", "inserted", "new"),
        ("undone", "unchanged", "old"),
    ]
    entities_by_id = collect_by_key(
        Inputs.from_folder(spark, f"{tmp_path}/out").entities, "entity_id"
    )
    assert {key: (row.repo, row.doc_json) for key, row in entities_by_id.items()} == {
        **{
            key: ("main", named(key, "old"))
            for key in ("same", "cut", "left", "undone")
        },
        **{
            key: ("delivery", named(key, "new")) for key in ("added", "edited", "twice")
        },
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "entity_id", "reason"
    )
    assert dict(quarantine_df.collect()) == {
        "cut": "malformed",
        "never": "malformed",
        "twice": "empty",
    }

    rerun_df = import_archives(spark, f"{tmp_path}/out", delivery[1])
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "broken"}


@pytest.mark.parametrize(
    ("unpack_all", "action"), [(False, "unchanged"), (True, "broken")]
)
def test_unchanged_member_is_skipped_unless_unpack_all(
    spark, delivery, tmp_path, unpack_all, action
):
    """The member is deliberately corrupted in a way that only extraction can detect."""
    data = (tmp_path / "b.zip").read_bytes()
    member_bytes = named("same", "old").encode()
    (tmp_path / "b.zip").write_bytes(
        data.replace(member_bytes, bytes(len(member_bytes)))
    )
    report_df = import_archives(spark, *delivery, unpack_all=unpack_all)
    assert collect_by_key(report_df, "entity_id")["same"].action == action


def test_import_from_mounted_folder_matches_local_import(
    spark, delivery, mounted_folder
):
    report_df = import_archives(spark, delivery[0], mounted_folder)
    assert sorted(report_df.collect()) == sorted(
        import_archives(spark, *delivery).collect()
    )
