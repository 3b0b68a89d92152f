"""Quasi-Monte Carlo simulation of each scenario's CO2 intensity over all sailing assumptions."""

from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from wakeledger.functions.cells import column_name
from wakeledger.functions.draws import sample_hammersley, mean_and_quantiles
from wakeledger.operators.scaling import with_optimization_barrier, spread
from wakeledger.operators.scenarios import scenario_hash
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source
from wakeledger.vocabulary import (
    ANCHORAGE,
    MANEUVERING,
    PORT,
    SCENARIO_KEY,
    SERVICE_ENGINES,
    TRANSIT,
)


def _build_intensity_terms(
    samples: Mapping[str, np.ndarray],
) -> list[tuple[Column, np.ndarray]]:
    """Decompose intensity into terms: a voyage coefficient times a function of the assumptions.

    The terms sum to an exact expansion of the model, not an approximation. Each harbour's hours are
    its distance divided by the sampled speed, and are reallocated from transit to maneuvering.
    """

    def service_co2_rate(leg: str) -> Column:
        rates = (
            f"{column_name('kw', leg, engine)} * nvl({column_name('co2', engine)}, 0D)"
            for engine in SERVICE_ENGINES
        )
        return expr(" + ".join(rates))

    full_load_rate = expr("installed_kw * nvl(co2_main, 0D)")
    total_hours = col("total_h")
    transit_rate, anchorage_rate = (
        full_load_rate * col(column_name("load", leg)) for leg in (TRANSIT, ANCHORAGE)
    )
    rate_per_cubed_knot = try_divide(full_load_rate, F.pow("max_speed_kn", 3))
    port_co2 = expr("origin_port_h + dest_port_h") * service_co2_rate(PORT)
    open_sea_margin = samples["open_sea_margin"]
    coastal_margin = samples["coastal_margin"]
    mean_speed = (samples["dest_maneuver_speed"] + samples["origin_maneuver_speed"]) / 2
    mass_terms = [
        (
            total_hours * service_co2_rate(TRANSIT) + port_co2,
            np.ones_like(open_sea_margin),
        ),
        (total_hours * transit_rate, open_sea_margin),
        (total_hours * service_co2_rate(ANCHORAGE), samples["anchorage_share"]),
        (total_hours * anchorage_rate, samples["anchorage_share"] * coastal_margin),
    ]
    for harbour in ("origin", "dest"):
        distance_nm = col(f"{harbour}_maneuver_nm")
        hours_per_nm = 1 / samples[f"{harbour}_maneuver_speed"]
        mass_terms += [
            (
                distance_nm
                * (service_co2_rate(MANEUVERING) - service_co2_rate(TRANSIT)),
                hours_per_nm,
            ),
            (-distance_nm * transit_rate, hours_per_nm * open_sea_margin),
            (
                distance_nm * rate_per_cubed_knot,
                hours_per_nm * coastal_margin * mean_speed**3,
            ),
        ]
    return [
        (try_divide(coefficient, "tkm"), factor) for coefficient, factor in mass_terms
    ]


def intensity_simulation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    n_draws: int = 1024,
) -> DataFrame:
    """Return each valid scenario's baseline CO2 intensity with its simulated mean and percentiles.

    Both weather margins, the anchorage share and both maneuvering speeds vary independently and
    uniformly over ``settings.ranges``. Negative transit times are not clamped to zero. All
    scenarios use the same ``n_draws`` samples, so results are deterministic and comparable across
    scenarios. At the default, the rank error is less than two percentile points.
    """
    model = Model(spark, source, settings)
    terms = _build_intensity_terms(sample_hammersley(asdict(settings.ranges), n_draws))
    partitioned = spread(
        model.with_places(model.scenarios), scenario_hash(), model.scenarios
    )
    coefficients = (
        coefficient.alias(f"term_{i}") for i, (coefficient, _) in enumerate(terms)
    )
    baseline = with_optimization_barrier(
        model.sail(partitioned).select(
            *SCENARIO_KEY, "sound", "g_per_tkm", *coefficients
        )
    )
    aliased_terms = [(col(f"term_{i}"), factor) for i, (_, factor) in enumerate(terms)]
    simulated = baseline.filter("sound").withColumn(
        "s", mean_and_quantiles(aliased_terms, (0.05, 0.5, 0.95))
    )
    summary_columns = (
        f"s[{i}] AS {name}" for i, name in enumerate(["mean_g", "p05", "p50", "p95"])
    )
    return simulated.selectExpr(*SCENARIO_KEY, "g_per_tkm AS base_g", *summary_columns)
