"""Streaming jobs for submitted runs.

No watermarks are set, so late-arriving runs are never dropped. Streaming aggregations therefore
keep one small state row per scenario; use the RocksDB state store on a cluster.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from wakeledger.functions.dates import utc_date
from wakeledger.operators.emissions import aggregate_energy
from wakeledger.operators.exchanges import sum_elementary_grams
from wakeledger.operators.scenarios import get_distinct_scenarios, is_complete
from wakeledger.operators.validation import lookup_problems
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source
from wakeledger.sources.scratch import materialize
from wakeledger.sources.store import Store
from wakeledger.streaming.feeds import process_feed_or_backfill, create_store_writer
from wakeledger.vocabulary import SCENARIO_KEY

_EXCHANGE_KEY = [*SCENARIO_KEY, "process_id"]
_DAILY_KEY = ["submitted_on", "fuel", "pollutant"]


def keep_exchanges(model: Model, runs: DataFrame, out: str) -> DataStreamWriter:
    """Incrementally maintain the ``exchanges`` table for all runs received so far.

    The stream counts runs per scenario and replaces a scenario's rows when its count changes.
    """
    model.prepare("exchange_rates")

    def build_changes(scenarios_df: DataFrame, _: Store) -> dict[str, DataFrame]:
        return {
            "exchanges": model.exchanges(materialize(scenarios_df, "changed-scenarios"))
        }

    return create_store_writer(
        get_distinct_scenarios(runs), out, {"exchanges": _EXCHANGE_KEY}, build_changes
    )


def keep_scenario_register(runs: DataFrame, out: str) -> DataStreamWriter:
    """Upsert each scenario's run count, first run and last submission time into ``scenarios``."""
    submission_order = expr(
        "struct(submitted_at IS NULL AS undated, submitted_at, run_id)"
    )
    scenarios_df = (
        runs.filter(is_complete())
        .groupBy(SCENARIO_KEY)
        .agg(
            count("*").alias("n_runs"),
            F.min(submission_order).alias("earliest"),
            F.max("submitted_at").alias("last_at"),
        )
        .selectExpr(
            *SCENARIO_KEY,
            "n_runs",
            "earliest.run_id AS first_run_id",
            "earliest.submitted_at AS first_at",
            "last_at",
        )
    )
    return create_store_writer(
        scenarios_df,
        out,
        {"scenarios": SCENARIO_KEY},
        lambda batch_df, _: {"scenarios": batch_df},
    )


def keep_daily_emissions(model: Model, runs: DataFrame, out: str) -> DataStreamWriter:
    """Maintain run counts and total mass by UTC day, fuel and pollutant in ``daily_emissions``."""
    model.prepare("pollutant_rates")

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        energy_df = aggregate_energy(model.with_energy(batch_df), "submitted_on")
        totals_df = model.with_masses(energy_df).select(
            *_DAILY_KEY, "n_runs", "mass_kg"
        )
        if "daily_emissions" in store:
            existing_df = store.read("daily_emissions").toDF(
                *_DAILY_KEY, "old_runs", "old_kg"
            )
            totals_df = totals_df.join(existing_df, _DAILY_KEY, "left").selectExpr(
                *_DAILY_KEY,
                "n_runs + coalesce(old_runs, 0) AS n_runs",
                "mass_kg + coalesce(old_kg, 0) AS mass_kg",
            )
        return {"daily_emissions": totals_df}

    dated_df = runs.filter(is_complete()).dropna(subset="submitted_at")
    dated_df = dated_df.select(
        "run_id", *SCENARIO_KEY, utc_date("submitted_at").alias("submitted_on")
    )
    return create_store_writer(
        dated_df, out, {"daily_emissions": _DAILY_KEY}, build_changes
    )


def keep_screened_runs(model: Model, runs: DataFrame, out: str) -> DataStreamWriter:
    """Append valid runs and their intensity to ``accepted``, and invalid runs to ``quarantine``."""

    def build_changes(batch_df: DataFrame, _: Store) -> dict[str, DataFrame]:
        problems = array_join(lookup_problems(), ";").alias("problems")
        intensity_df = model.with_intensity(batch_df).select(
            *batch_df.columns, problems, "g_per_tkm", "sound"
        )
        screened_df = materialize(intensity_df, "screened")
        return {
            "accepted": screened_df.filter("sound").drop("sound"),
            "quarantine": screened_df.filter("NOT sound").drop("sound", "g_per_tkm"),
        }

    return create_store_writer(runs, out, {}, build_changes)


def stream_exchange_updates(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update the stored exchange table from a stream of runs and return totals by scenario."""
    writer_factory = partial(keep_exchanges, Model(spark, source, settings))
    totals_df = process_feed_or_backfill(
        spark, source, "runs", writer_factory, out, feed
    ).summarize(
        "exchanges",
        count("*").alias("n_exchanges"),
        expr("max(amount) FILTER (WHERE is_input) AS fuel_amount"),
        sum_elementary_grams().alias("elementary_g"),
    )
    return totals_df.select(*_EXCHANGE_KEY, "now.*")


def stream_distinct_scenarios(
    spark: SparkSession, source: Source, out: str | None = None, feed: str | None = None
) -> DataFrame:
    """Aggregate a stream of runs into a table of distinct scenarios and return it."""
    return process_feed_or_backfill(
        spark, source, "runs", keep_scenario_register, out, feed
    ).read("scenarios")


def stream_daily_emissions(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Update daily emission totals by fuel and pollutant from a stream of runs and return them."""
    writer_factory = partial(keep_daily_emissions, Model(spark, source, settings))
    return process_feed_or_backfill(
        spark, source, "runs", writer_factory, out, feed
    ).read("daily_emissions")


def stream_run_screening(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Validate a stream of runs and return the result for each accepted or quarantined run."""
    writer_factory = partial(keep_screened_runs, Model(spark, source, settings))
    store = process_feed_or_backfill(spark, source, "runs", writer_factory, out, feed)
    accepted_df = store.read("accepted").withColumn("accepted", lit(True))
    quarantined_df = store.read("quarantine").withColumn("accepted", lit(False))
    results_df = accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
    return results_df.select("run_id", "accepted", "g_per_tkm", "problems")
