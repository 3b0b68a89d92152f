"""Release planning statistics: uncertainty, coverage, frequent origins and a review sample."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    posexplode,
    trunc,
    xxhash64,
)

from wakeledger.functions.dates import utc_date
from wakeledger.functions.quality import parse_scores
from wakeledger.operators.library import get_flow_quality_scale
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import (
    join_lookup,
    join_small_lookup,
    materialize_lookup,
)
from wakeledger.operators.scenarios import is_complete, with_process_id
from wakeledger.plans.model import Model
from wakeledger.plans.release import Layout, Release
from wakeledger.session import run_concurrently
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.vocabulary import ROUTE_KEY, SCENARIO_KEY

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# HyperLogLog sketches have 2^16 registers, for a standard error of about 0.4%.
SKETCH_BITS = 16

# Exchanges that each task aggregates by process and flow. The aggregation state takes about 100 MB.
EXCHANGES_PER_TASK = 500_000


def intensity_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of CO2 intensity by ship type and fuel."""
    model = Model(spark, source, settings)
    quantiles = percentile_approx("g_per_tkm", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        model.sound(model.runs, "ship_type", "fuel", "g_per_tkm")
        .groupBy("ship_type", "fuel")
        .agg(count("*").alias("n_runs"), quantiles.alias("q"))
        .selectExpr(
            "ship_type", "fuel", "n_runs", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def _partition_by_process(model: Model) -> Layout:
    """Partition the activities so that each task can aggregate its exchanges in memory."""
    release = Release(model)
    n_tasks = model.count_exchanges(model.scenarios) // EXCHANGES_PER_TASK
    return release.lay_out(
        release.located, model.scenarios, release.identities, n_tasks + 1
    )


def exchange_uncertainty(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a 95% interval for the amount per process and flow from its data quality scores.

    The pedigree method models an exchange as lognormal. Each score has an uncertainty factor ``U``,
    and ``exp(sqrt(sum of ln(U)^2))`` is the *square* of the geometric standard deviation. Dividing
    and multiplying the amount by it gives the 95% bounds. Exchanges of the same flow derive from
    the same energy, so their errors are fully correlated and their bounds are summed.

    The interval is null if the referenced quality system has no uncertainties, if any of the flow's
    scores lacks a factor of at least 1, or if the amount is not positive.
    """
    model = Model(spark, source, settings)
    layout, quality_scale = run_concurrently(
        spark,
        lambda: _partition_by_process(model),
        lambda: get_flow_quality_scale(model.inputs.templates, model.library),
    )
    factor = "get(filter(scores, s -> s.position = score), 0).uncertainty"
    combined_factor = (
        "if(bool_and((factor >= 1) IS TRUE), exp(sqrt(sum(pow(ln(factor), 2)))), NULL)"
    )
    dqi_factors = materialize_lookup(
        model.exchange_rates.select("dqi")
        .distinct()
        .select("dqi", posexplode(parse_scores(col("dqi"))).alias("place", "score"))
        .join(
            quality_scale.filter("has_uncertainties"),
            expr("indicator = place + 1"),
            "left",
        )
        .withColumn("factor", expr(factor))
        .groupBy("dqi")
        .agg(expr(f"{combined_factor} AS spread"))
    )
    has_interval = "count(spread) = count(*) AND sum(amount) > 0"
    bounds = [
        expr(
            f"if({has_interval}, sum({sql_func}(amount / spread, amount * spread)), NULL) AS {bound}"
        )
        for bound, sql_func in (("low", "least"), ("high", "greatest"))
    ]
    totals = (
        join_small_lookup(
            model.fan_out(activities).filter("NOT is_reference"),
            dqi_factors,
            ["dqi"],
            "left",
        )
        .groupBy("process_id", "flow_uuid", "unit")
        .agg(F.sum("amount").alias("total"), *bounds)
        for activities in layout
        if activities is not None
    )
    return reduce(DataFrame.union, totals).selectExpr(
        "process_id",
        "flow_uuid",
        "unit",
        "total AS amount",
        "if(low > 0, pow(high / low, 0.25), NULL) AS geometric_sd",
        "low",
        "high",
    )


def coverage_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct routes and scenarios requested per UTC month, and scenarios to date.

    HyperLogLog sketches are built in one pass, so the cumulative union reads one row per month.
    """

    def build_sketch(columns: list[str]) -> Column:
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    runs = (
        open_inputs(spark, source)
        .runs.filter(is_complete())
        .dropna(subset="submitted_at")
    )
    monthly_sketches = runs.groupBy(
        trunc(utc_date("submitted_at"), "month").alias("month_start")
    ).agg(
        count("*").alias("n_runs"),
        build_sketch(ROUTE_KEY).alias("routes"),
        build_sketch(SCENARIO_KEY).alias("scenarios"),
    )
    cumulative_sketch = hll_union_agg("scenarios").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_runs",
        hll_sketch_estimate("routes").alias("approx_routes"),
        hll_sketch_estimate("scenarios").alias("approx_scenarios"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_scenarios_to_date"),
    )


def frequent_origins(
    spark: SparkSession, source: Source, min_percent: float = 1.0
) -> DataFrame:
    """Return the origins that account for at least ``min_percent`` of a ship type's runs.

    Counts are exact. With map-side partial aggregation, a hot key shuffles only one row per task.
    """
    runs = open_inputs(spark, source).runs.select("ship_type", "origin").dropna()
    type_counts = materialize_lookup(
        runs.groupBy("ship_type").agg(count("*").alias("n_type_runs"))
    )
    origin_counts = runs.groupBy("ship_type", "origin").agg(
        count("*").alias("approx_runs")
    )
    return (
        join_lookup(origin_counts, type_counts, ["ship_type"], "inner", keys_from=runs)
        .filter(col("approx_runs") * 100 >= col("n_type_runs") * min_percent)
        .select("ship_type", "origin", "n_type_runs", "approx_runs")
    )


def review_sample(
    spark: SparkSession, source: Source, per_stratum: int = 5
) -> DataFrame:
    """Sample processes for manual review, deterministically and stratified by ship type and fuel.

    Ids are hashes, so the smallest ids in a stratum form a uniform sample. ``weight`` is the number
    of processes that each sampled process represents.
    """
    strata = ["ship_type", "fuel"]
    processes = with_process_id(Model(spark, source).runs)
    processes = processes.select(
        *(lower(name).alias(name) for name in strata), "process_id"
    )
    processes = processes.distinct()
    stratum_sizes = processes.groupBy(strata).agg(count("*").alias("n_processes"))
    sampled = top_k_per_group(processes, strata, ["process_id"], per_stratum, "draw")
    return sampled.join(stratum_sizes, strata).selectExpr(
        *strata,
        "draw",
        "process_id",
        "n_processes",
        f"n_processes / least(n_processes, {per_stratum}) AS weight",
    )
