"""Tests for code paths specific to large or skewed tables, and for the core query plans."""

import random
import re
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.builders import configured, build_voyage_tables, write_voyage_tables
from tests.comparison import assert_same_rows, run_sql
from wakeledger.definitions import load_definitions
from wakeledger.jobs import JOBS
from wakeledger.operators import scaling
from wakeledger.operators.ranking import compute_exact_medians

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Treat every table as too large to broadcast or to inline in a query plan."""
    monkeypatch.setattr(scaling, "SMALL_LOOKUP_BYTES", -1)
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_tables, how):
    facts = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 2000, 5)) AS key", "id"
    )
    lookup = spark.range(3000).selectExpr("id % 1500 AS key", "id AS value")
    joined = scaling.join_lookup(facts, lookup, ["key"], how)
    assert_same_rows(joined, facts.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_lookup_with_semi_join(spark, plan_of, how):
    facts = spark.range(9).selectExpr("nullif(id div 2 * 2000000, 0) AS key", "id")
    lookup = spark.range(5_000_000).selectExpr("id AS key", "-id AS value")
    joined = scaling.join_lookup(facts, lookup, ["key"], how)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan_of(joined))
    assert_same_rows(joined, facts.join(lookup, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, large_tables, hot_key):
    facts = spark.range(90_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup = spark.range(90_000).selectExpr("id AS key", "id AS value")
    with configured(spark, {"spark.sql.shuffle.partitions": "50"}):
        joined = scaling.join_lookup(facts, lookup, ["key"])
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("value"))
            .collect()
        )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 2 * 90_000 / 50


@pytest.mark.parametrize(
    "name",
    ["co2_intensity", "emission_rollup", "provider_closure"],
)
def test_jobs_match_sql_without_broadcast(
    spark, awkward_folder, large_tables, plan_of, name
):
    result = JOBS[name](spark, awkward_folder)
    assert "Broadcast" not in plan_of(result)
    assert_same_rows(result, run_sql(load_definitions()[name], awkward_folder))


def test_medians_are_exact_for_groups_spanning_partitions(spark, large_tables):
    rng = random.Random(3)
    groups = {
        "hot": [rng.random() for _ in range(5000)],
        "odd": [rng.random() for _ in range(1001)],
        "ties": [float(rng.randint(0, 3)) for _ in range(2000)],
        "halves": [1.0] * 700 + [2.0] * 700,
        "alone": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = compute_exact_medians(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    assert set(medians.collect()) == {
        (key, len(xs), median(xs)) for key, xs in groups.items()
    }


def test_cross_join_yields_all_pairs_when_options_cannot_be_broadcast(
    spark, large_tables
):
    pairs = scaling.cross_join_options(
        spark.range(3), spark.range(400_000).toDF("option")
    )
    assert (
        pairs.agg(count("*"), count_distinct("id", "option")).first()
        == (1_200_000,) * 2
    )


def test_ship_description_lookup_handles_many_templates(spark, tmp_path):
    unused_templates = [
        (f"type_{i}", "ship_description", "Unused.") for i in range(20_000)
    ]
    folder = write_voyage_tables(
        tmp_path, templates=build_voyage_tables()["templates"] + unused_templates
    )
    metadata = dict(
        JOBS["process_metadata"](spark, folder).drop("process_id").collect()
    )
    assert (
        metadata["technology_description"]
        == "A Box Ship carries boxes. Large, 65.0% full."
    )


def test_large_rows_are_materialized_to_shared_storage(spark):
    df = spark.range(3).selectExpr(
        "id", "array(repeat('x', int(id) * 100000)) AS texts"
    )
    assert (
        scaling.materialize_lookup(df).inputFiles()
        and not scaling.materialize_lookup(df.filter("id = 0")).inputFiles()
    )
    assert sorted(scaling.materialize_lookup(df).collect()) == df.collect()


def test_very_large_table_gets_more_partitions_than_session_default(spark, plan_of):
    df = spark.range(2**31)
    partition_match = re.search(
        r"hashpartitioning\(.*, (\d+)\)", plan_of(scaling.spread(df, "id", df))
    )
    assert 1024 <= int(partition_match[1]) < 2048


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("co2_intensity", 0),
        ("energy_inventory", 0),
        ("emission_inventory", 0),
        ("exchange_table", 2),
    ],
)
def test_no_shuffle_after_fan_out(spark, sample_folder, plan_of, name, n_shuffles):
    plan = plan_of(JOBS[name](spark, sample_folder))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)
    plan_above_scan = plan.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == n_shuffles
    assert "Aggregate" not in plan_above_scan.partition("Exchange")[0]
    assert "submitted_at" not in plan and "max_draft_m" not in plan


@pytest.mark.parametrize(
    "name",
    ["co2_intensity", "energy_inventory", "emission_inventory", "exchange_table"],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_folder, capsys, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS[name](spark, sample_folder).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets larger methods instead of JIT-compiling them, which is much slower.
    assert max(map(int, method_sizes)) < 8000
