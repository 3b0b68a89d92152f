"""Tests comparing stored catalog lookups with raw exports, and for background library extraction."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import build_voyage_tables, write_tables
from tests.comparison import assert_same_rows
from wakeledger import Inputs, cli
from wakeledger.jobs import JOBS
from wakeledger.operators import lookup
from wakeledger.plans.background import extract_background_library
from wakeledger.plans.ingest import scan_entities
from wakeledger.session import parallel_map


@pytest.fixture(scope="module")
def stored(spark, awkward_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    scan_entities(spark, awkward_folder, folder)
    return folder


@pytest.fixture
def without_exports(spark, awkward_folder, stored):
    tables = Inputs.from_folder(spark, awkward_folder)

    def open_table(name: str):
        assert name != "entities", "the exports were opened"
        return tables[name]

    return Inputs(open_table).with_library(spark, stored)


@pytest.mark.parametrize(
    "name",
    [
        "fuel_links",
        "resolve_references",
        "crosswalk_audit",
        "extract_background_library",
    ],
)
def test_catalog_results_match_export_results(
    spark, awkward_folder, without_exports, name
):
    sources = (without_exports, awkward_folder)
    assert_same_rows(
        *parallel_map(
            spark, lambda source: JOBS[name](spark, source).toArrow(), sources
        )
    )


@pytest.mark.parametrize("pushed_keys", [1_000, 1])
def test_catalog_lookup_avoids_json_parsing(
    spark, without_exports, monkeypatch, pushed_keys
):
    monkeypatch.setattr(lookup, "PUSHED_KEYS", pushed_keys)
    keys = [("flows", "Ester"), ("flows", "Tar"), ("flows", None)]
    keys_df = spark.createDataFrame(keys, "kind string, name string")
    matches = (
        lookup.get_library(without_exports)
        .named(keys_df, ["flows"], {})
        .select("entity_id")
    )
    assert sorted(matches.collect()) == [("a-renamed",), ("ester-1",), ("ester-2",)]
    plan = spark._jvm.PythonSQLUtils.explainString(
        matches._jdf.queryExecution(), "formatted"
    )
    assert (
        "doc_json" not in plan
        and "from_json" not in plan
        and "hashpartitioning" not in plan
    )
    assert ("In(name" in plan) == (pushed_keys > 1)


def test_catalog_files_are_sorted_by_id(stored):
    for path in Path(stored).glob("catalog/*/*.parquet"):
        ids = pq.read_table(path)["entity_id"].to_pylist()
        assert ids == sorted(ids)


def test_library_loads_from_source_or_explicit_path(
    spark, awkward_folder, stored, tmp_path, capsys
):
    inputs = Inputs.from_folder(spark, stored)
    assert (
        inputs.catalogs
        and not inputs.replace(entities=inputs.entities.limit(0)).catalogs
    )

    source = write_tables(
        tmp_path / "in", {"fuel_map": build_voyage_tables()["fuel_map"]}
    )
    cli.main(["fuel_links", source, f"--library={stored}"])
    assert "refining" in capsys.readouterr().out

    (tmp_path / "catalog/flows").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no complete catalogs"):
        inputs.with_library(spark, str(tmp_path))


def test_empty_inputs_produce_empty_background_library(spark, tmp_path):
    assert extract_background_library(spark, write_tables(tmp_path, {})).collect() == []
