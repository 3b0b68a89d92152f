"""Tests for file-based streams, including late-arriving data and crash recovery."""

from pathlib import Path

import pytest
from pytest import approx

from tests.awkward_tables import build_edge_case_tables
from tests.builders import (
    VOYAGE_CO2_KG,
    day_timestamp,
    make_entity,
    run,
    write_voyage_tables,
    write_rows,
)
from tests.comparison import assert_same_rows, run_sql
from wakeledger.definitions import load_definitions
from wakeledger.jobs import JOBS
from wakeledger.plans import inventory
from wakeledger.streaming import feeds, library, runs
from wakeledger.streaming.feeds import get_output_store


def uncommit_last_batch(out: Path) -> None:
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = out / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (
        *commits_dir.glob(f"{last_commit.name}*"),
        *commits_dir.glob(f".{last_commit.name}.*"),
    ):
        path.unlink()


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_batch_replay_is_idempotent(spark, awkward_folder, tmp_path, name):
    table = "entities" if name == "stream_library_sync" else "runs"
    rows = build_edge_case_tables()[table]
    out = tmp_path / "out"
    feed = tmp_path / "feed"

    write_rows(feed / "later.parquet", table, rows[20:])
    JOBS[name](spark, awkward_folder, out=str(out), feed=str(feed))
    uncommit_last_batch(out)
    write_rows(feed / "earlier.parquet", table, rows[:20])
    result = JOBS[name](spark, awkward_folder, out=str(out), feed=str(feed))

    assert_same_rows(result, run_sql(load_definitions()[name], awkward_folder))
    store = get_output_store(spark, str(out))
    assert store.version == 2
    if "exchanges" in store:
        assert_same_rows(
            store.read("exchanges"), inventory.exchange_table(spark, awkward_folder)
        )


def run_stream_batches(spark, tmp_path, job, *batches):
    """Run a streaming job on each batch of example voyage runs and return the final result."""
    source = write_voyage_tables(tmp_path / "in")
    for i, rows in enumerate(batches):
        write_rows(tmp_path / "feed" / f"{i}.parquet", "runs", rows)
        result = job(spark, source, out=f"{tmp_path}/out", feed=f"{tmp_path}/feed")
    return result


def test_resubmitted_scenario_doubles_stored_amounts(spark, tmp_path):
    totals = run_stream_batches(
        spark, tmp_path, runs.stream_exchange_updates, [run(1)], [run(2)]
    )
    (actual,) = totals.collect()
    expected_grams = [8.507, 0.2017, 4.656e-4, 0.03877, 4.058e-5, 1.244e-5]
    assert actual.n_exchanges == 2 + len(expected_grams)
    assert actual.fuel_amount == approx(2 * 0.001389, rel=5e-4)
    assert actual.elementary_g == approx(sum(expected_grams), rel=1e-5)


def test_late_run_is_aggregated_by_submission_date(spark, tmp_path):
    on_time = [
        run(1, submitted_at=day_timestamp(0)),
        run(2, submitted_at=day_timestamp(60)),
    ]
    late = [
        run(3, submitted_at=day_timestamp(0.99)),
        run(4, submitted_at=None),
        run(5, fuel=None),
    ]
    totals = run_stream_batches(
        spark, tmp_path, runs.stream_daily_emissions, on_time, late
    )
    assert sorted(map(tuple, totals.filter("pollutant = 'CO2'").collect())) == [
        (day_timestamp(0).date(), "Heavy oil", "CO2", 2, approx(2 * VOYAGE_CO2_KG)),
        (day_timestamp(60).date(), "Heavy oil", "CO2", 1, approx(VOYAGE_CO2_KG)),
    ]


def test_stale_and_malformed_exports_do_not_overwrite_catalog(spark, tmp_path):
    out, feed = f"{tmp_path}/out", tmp_path / "feed"
    batches = [
        [make_entity("flows", "oil", repo="b", on=5, name="Ties")],
        [make_entity("flows", "oil", repo="a", on=5, name="Current")],
        # The second export is intentionally truncated.
        [
            make_entity("flows", "oil", repo="a", on=1, name="Old"),
            ("oil", "flows", "a", day_timestamp(9), "{"),
        ],
    ]
    for i, rows in enumerate(batches):
        write_rows(feed / f"{i}.parquet", "entities", rows)
        catalog = library.stream_library_sync(spark, str(tmp_path), out, str(feed))
    assert [(row.repo, row.name) for row in catalog.collect()] == [("a", "Current")]
    quarantine = get_output_store(spark, out).read("quarantine")
    assert quarantine.select("doc_json", "reason").collect() == [("{", "malformed")]


def test_long_running_stream_compacts_layers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "FOLDED_LAYERS", 2)
    for i in range(5):
        rows = [run(i), run(10 + i, origin=f"Port {i}")]
        write_rows(tmp_path / "feed" / f"{i}.parquet", "runs", rows)
    stream = feeds.read_feed_stream(
        spark, f"{tmp_path}/feed", "runs", max_files_per_batch=1
    )
    feeds.run_available_now(runs.keep_scenario_register(stream, f"{tmp_path}/out"))

    store = get_output_store(spark, f"{tmp_path}/out")
    assert sorted(row.n_runs for row in store.read("scenarios").collect()) == [
        1,
        1,
        1,
        1,
        1,
        5,
    ]
    assert store.history("scenarios").select("layer").distinct().count() == 2


def test_backfill_is_idempotent_and_quarantines_full_run_records(spark, tmp_path):
    source = write_voyage_tables(tmp_path / "in", runs=[run(1), run(2, fuel=None)])
    for _ in range(2):
        runs.stream_run_screening(spark, source, out=f"{tmp_path}/out")
    store = get_output_store(spark, f"{tmp_path}/out")
    assert [row.run_id for row in store.read("accepted").collect()] == [1]
    (quarantined,) = store.read("quarantine").collect()
    assert quarantined[:4] == (2, "Northport", "Southport", None)
    assert quarantined.problems == "incomplete"


def test_scenario_register_tracks_earliest_run_despite_late_arrival(spark, tmp_path):
    batches = [run(5), run(6, fuel=None)], [run(2), run(1, submitted_at=None)]
    (scenario,) = run_stream_batches(
        spark, tmp_path, runs.stream_distinct_scenarios, *batches
    ).collect()
    assert scenario[:7] == (
        "Northport",
        "Southport",
        "Heavy oil",
        "Box Ship",
        "Large",
        3,
        2,
    )
    assert [ts.timestamp() for ts in scenario[7:]] == [
        day_timestamp(2).timestamp(),
        day_timestamp(5).timestamp(),
    ]
