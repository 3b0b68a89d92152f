"""Test the publishing jobs' output files, reading them back without Spark wherever possible."""

import csv
import gzip
import json
import zipfile
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pytest
from tests.builders import (
    make_entity,
    factors,
    build_voyage_tables,
    process_id,
    run,
    write_tables,
)
from wakeledger.plans import exports, inventory
from wakeledger.plans.background import extract_background_library


def read_documents(*folders) -> dict[tuple[str, str], dict]:
    documents = {}
    for path in (
        path for folder in folders for path in Path(folder).glob("*/[!._]*.json*")
    ):
        content = (
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        for document in map(json.loads, content.splitlines()):
            assert (path.parent.name, document["@id"]) not in documents
            documents[path.parent.name, document["@id"]] = document
    return documents


def walk_json(value):
    """Recursively yield a JSON value and all of its nested values."""
    yield value
    if isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from walk_json(child)


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def iter_archive_documents(folder: str) -> Iterator[list[dict]]:
    """Yield the documents of each archive, in import order."""
    for path in sorted(Path(folder).glob("*.zip")):
        with zipfile.ZipFile(path) as archive:
            documents = {
                name: json.loads(archive.read(name)) for name in archive.namelist()
            }
        assert documents.pop("olca-schema.json") == {"version": 2}
        yield list(documents.values())


@pytest.fixture
def bridged(tmp_path):
    mapping = (
        "Heavy oil",
        "kg",
        "~",
        1.0526,
        "main",
        "Oil, at depot",
        "Litre",
        "Refining",
        True,
    )
    volume_fields = {
        "category": "Fuels",
        "flowProperties": [{"flowProperty": {"@id": "volume"}}],
    }
    tables = build_voyage_tables() | {"fuel_map": [(*mapping, "Oil, bunkered")]}
    tables["entities"].append(
        make_entity("flows", "oil", on=1, name="Oil, at depot", **volume_fields)
    )
    return write_tables(tmp_path / "in", tables)


def test_csv_export_preserves_all_values(spark, awkward_folder, tmp_path):
    exports.export_exchange_csv(spark, awkward_folder, out=str(tmp_path))
    string_cols = ("destination", "origin", "ship_type", "subtype", "name", "context")
    exported_rows, types_by_folder = Counter(), {}
    for path in tmp_path.glob("exchanges/*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            for row in csv.DictReader(csv_file):
                exported_rows[
                    *(row[name] for name in string_cols), float(row["amount"])
                ] += 1
                assert (
                    types_by_folder.setdefault(path.parent, row["ship_type"])
                    == row["ship_type"]
                )
    expected_df = inventory.exchange_table(spark, awkward_folder).select(
        *string_cols, "amount"
    )
    assert exported_rows == Counter(map(tuple, expected_df.fillna("").collect()))
    assert len(types_by_folder) == len(set(types_by_folder.values()))
