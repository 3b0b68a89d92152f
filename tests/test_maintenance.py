"""Test that incremental updates match a full recompute and are safe to restart and rerun."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    collect_by_key,
    day_timestamp,
    build_voyage_tables,
    make_process,
    process_id,
    run,
    write_voyage_tables,
)
from tests.comparison import assert_same_rows
from wakeledger import Inputs
from wakeledger.plans import inventory, maintenance


def test_upsert_new_runs_is_idempotent(spark, awkward_folder, tmp_path):
    out = str(tmp_path)
    first_upsert_df = maintenance.upsert_new_runs(spark, awkward_folder, out=out)
    assert {row.action for row in first_upsert_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    store = maintenance.ExchangeStore(spark, out)
    assert_same_rows(store.exchanges(), inventory.exchange_table(spark, awkward_folder))

    second_upsert_df = maintenance.upsert_new_runs(spark, awkward_folder, out=out)
    assert {row.action for row in second_upsert_df.collect()} == {"unchanged"}
    assert maintenance.ExchangeStore(spark, out).version == store.version


def test_incremental_batch_adds_to_stored_runs(spark, tmp_path):
    out = f"{tmp_path}/out"
    maintenance.upsert_new_runs(spark, write_voyage_tables(tmp_path / "old"), out=out)
    new_batch = write_voyage_tables(
        tmp_path / "new", runs=[run(2, submitted_at=day_timestamp(360))]
    )
    assert (
        maintenance.upsert_new_runs(spark, new_batch, out=out).first().action
        == "updated"
    )
    stored_df = maintenance.ExchangeStore(spark, out).exchanges()
    # Summing the already rounded amounts would give 8.506.
    assert stored_df.filter("flow_uuid = 'co2'").first().amount == 8.507


def test_lookup_refresh_matches_full_recompute(spark, awkward_folder, tmp_path):
    original = Inputs.from_folder(spark, awkward_folder)
    new_routes_df = original.routes.filter("destination = 'Unused'").withColumn(
        "destination", lit("Lateport")
    )
    revised = {
        "routes": original.routes.filter("origin != 'Nextdoor'").union(
            new_routes_df.fillna(900.0)
        ),
        "ship_types": original.ship_types.fillna({"utilization": 0.8}),
        "emission_factors": original.emission_factors.filter("fuel != 'Gas'"),
    }
    maintenance.refresh_revised_lookups(spark, original, revised, out=str(tmp_path))
    stored_df = maintenance.ExchangeStore(spark, str(tmp_path)).exchanges()
    assert_same_rows(
        stored_df, inventory.exchange_table(spark, original.replace(**revised))
    )


def test_lookup_refresh_replaces_only_affected_processes(spark, tmp_path):
    routes = [
        *build_voyage_tables()["routes"],
        ("Northport", "Eastport", 500.0, None, 1.0, 1.0),
    ]
    source = write_voyage_tables(
        tmp_path / "in", routes=routes, runs=[run(1), run(2, origin="Eastport")]
    )
    origins_df = Inputs.from_folder(spark, source).origins.withColumn(
        "dwell_hours", lit(99.0)
    )
    origins_df.write.parquet(f"{tmp_path}/revised/origins.parquet")
    Inputs.from_folder(spark, source).routes.write.parquet(
        f"{tmp_path}/revised/routes.parquet"
    )

    refreshed_df = maintenance.refresh_revised_lookups(
        spark, source, f"{tmp_path}/revised"
    )
    (affected,) = refreshed_df.collect()
    assert affected.process_id == process_id()
    assert affected.new_g > affected.old_g


def test_merge_replaces_whole_documents_and_is_idempotent(spark, tmp_path):
    entities = [
        *build_voyage_tables()["entities"],
        make_process(process_id(), name="Earlier", version="99"),
    ]
    source = write_voyage_tables(tmp_path / "in", entities=entities)
    out = f"{tmp_path}/out"

    def merge_and_read() -> dict[str, str]:
        maintenance.merge_into_library(spark, source, out=out)
        stored_df = maintenance.open_library(spark, out).read("documents")
        return {
            key: row.doc_json
            for key, row in collect_by_key(stored_df, "entity_id").items()
        }

    documents = merge_and_read()
    assert documents["refining"] == entities[1][-1]
    assert "Earlier" not in documents[process_id()]
    assert merge_and_read() == documents
