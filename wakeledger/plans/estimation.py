"""Capacity and ECA share imputation, a surrogate intensity model, and route clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    lit,
    log,
    median,
    percentile,
    struct,
    when,
)

from wakeledger.functions.numbers import coalesce_zero
from wakeledger.operators.clustering import standardize_features, with_kmeans_clusters
from wakeledger.operators.learning import (
    is_holdout,
    predict_within_groups,
    with_linear_fit,
)
from wakeledger.operators.scaling import (
    broadcast_if_small,
    join_lookup,
    materialize_lookup,
)
from wakeledger.plans.model import Model
from wakeledger.settings import DEFAULTS, Settings
from wakeledger.sources.inputs import Source, open_inputs
from wakeledger.sources.scratch import materialize
from wakeledger.vocabulary import ROUTE_KEY, VESSEL_KEY

_SIZE_FEATURES = ("installed_kw", "max_speed_kn", "max_draft_m")
_MANEUVER_COLUMNS = ("dest_maneuver_nm", "origin_maneuver_nm")


def _leave_one_out_median(vessels: DataFrame) -> Column:
    """Return an expression for the median capacity of ``vessels``, excluding the current row."""
    n = vessels.count()
    if n < 2:
        return lit(None).cast("double")
    ranks = (n // 2, n // 2 + 1, (n + 1) // 2, (n + 1) // 2 + 1)
    probabilities = [(rank - 1) / (n - 1) for rank in ranks]
    quantiles = vessels.agg(percentile("capacity_t", probabilities)).first()[0]
    # Excluding a row at or below a rank shifts the next value down to that rank.
    low, high = (
        when(col("capacity_t") > (value + next_value) / 2, value).otherwise(next_value)
        for value, next_value in (quantiles[:2], quantiles[2:])
    )
    return (low + high) / 2


def impute_vessel_capacity(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing vessel capacities and compute the intensity of the affected runs.

    Capacity is modelled as a power law in engine power, top speed and draft, with a scale for each
    ship type. ``model_error`` is the median absolute log error of the leave-one-out predictions of
    known capacities; ``baseline_error`` is the same metric for the leave-one-out median.
    """
    inputs = open_inputs(spark, source)
    vessels = inputs.vessels
    labelled = vessels.filter("capacity_t > 0")
    features = [log(name) for name in _SIZE_FEATURES]
    fitted = materialize_lookup(
        predict_within_groups(
            vessels, VESSEL_KEY, "ship_type", log("capacity_t"), features
        )
    )
    residuals = (
        col("left_out"),
        log(_leave_one_out_median(labelled) / col("capacity_t")),
    )
    errors = (median(F.abs(residual)) for residual in residuals)
    model_error, baseline_error = labelled.join(fitted, VESSEL_KEY).agg(*errors).first()

    unlabelled = vessels.filter("capacity_t IS NULL").drop("capacity_t")
    predictions = fitted.select(*VESSEL_KEY, exp("fitted").alias("capacity_t"))
    imputed = materialize_lookup(unlabelled.join(predictions, VESSEL_KEY, "left"))
    model = Model(spark, inputs.replace(vessels=imputed), settings)
    runs = model.runs.join(broadcast_if_small(imputed), VESSEL_KEY, "left_semi")
    return model.with_intensity(runs).select(
        "run_id",
        *VESSEL_KEY,
        col("capacity_t").alias("predicted_t"),
        "g_per_tkm",
        lit(model_error).cast("double").alias("model_error"),
        lit(baseline_error).cast("double").alias("baseline_error"),
    )


def impute_eca_share(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing or out-of-range ECA shares, keeping a holdout set for evaluation.

    A route covers a roughly constant distance inside emission control areas (ECAs), longer if its
    origin is in one. The share is therefore modelled as a power law in length that saturates at 1.
    """
    inputs = open_inputs(spark, source)
    routes = join_lookup(
        inputs.routes.filter("distance_nm > 0"), inputs.origins, ["origin"]
    )
    is_labelled = expr("coalesce(eca_share BETWEEN 0 AND 1, false)")
    is_test = is_holdout(
        inputs.routes.filter("distance_nm > 0").filter(is_labelled), ROUTE_KEY
    )
    role = when(~is_labelled, "fill").when(is_test, "test").otherwise("train")
    routes = materialize(routes.withColumn("role", role), "routes")

    training = routes.filter("role = 'train'")
    means = training.agg(
        *(
            coalesce_zero(avg(name)).alias(name)
            for name in ("eca_share", *_MANEUVER_COLUMNS)
        )
    ).first()
    features = {
        "length": log("distance_nm"),
        "in_eca": expr("if(in_eca, 1D, 0D)"),
        **{name: asinh(coalesce(name, lit(means[name]))) for name in _MANEUVER_COLUMNS},
    }
    is_training = col("role") == "train"
    fitted = with_linear_fit(
        routes, col("eca_share"), features, is_training, is_share=True
    )
    prediction = coalesce("fitted", lit(means.eca_share))
    return fitted.select(
        *ROUTE_KEY,
        "role",
        prediction.alias("predicted"),
        when(is_labelled, col("eca_share")).otherwise(prediction).alias("filled_share"),
    )


def intensity_surrogate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid run's actual CO2 intensity and a prediction from distance, vessel and fuel.

    The model is linear in log space. The holdout is split by route, so that duplicate scenarios
    cannot leak between the training and test sets.
    """
    model = Model(spark, source, settings)
    numeric_cols = ("distance_nm", "installed_kw", "max_speed_kn", "capacity_t")
    categorical_cols = ("ship_type", "fuel")
    runs = model.sound(
        model.runs, "run_id", *ROUTE_KEY, *categorical_cols, *numeric_cols, "g_per_tkm"
    )
    runs = materialize(runs, "intensities")
    features = {
        **{name: asinh(name) for name in numeric_cols},
        # The quadratic term captures the larger effect of port time on short routes.
        "bend": asinh("distance_nm") ** 2,
        **{name: concat(lit("="), name) for name in categorical_cols},
    }
    split_runs = runs.withColumn("held_out", is_holdout(runs, ROUTE_KEY))
    fitted = with_linear_fit(split_runs, log("g_per_tkm"), features, ~col("held_out"))
    return fitted.select(
        "run_id", "g_per_tkm", "held_out", exp("fitted").alias("predicted")
    )


def representative_routes(
    spark: SparkSession, source: Source, n_groups: int = 8
) -> DataFrame:
    """Cluster routes by length, ECA share and maneuvering; flag the one nearest each centroid."""
    routes = open_inputs(spark, source).routes.dropna(subset=_MANEUVER_COLUMNS)
    routes = routes.filter("distance_nm > 0 AND eca_share BETWEEN 0 AND 1")
    features = [log("distance_nm"), *map(col, ("eca_share", *_MANEUVER_COLUMNS))]
    points = routes.select(
        *ROUTE_KEY, standardize_features(routes, features).alias("point")
    )
    clustered = with_kmeans_clusters(materialize(points, "points"), n_groups)
    representatives = clustered.groupBy("group_id").agg(
        F.min(struct("sq_distance", *ROUTE_KEY)).alias("best")
    )
    return clustered.join(
        broadcast_if_small(materialize_lookup(representatives)), "group_id"
    ).selectExpr(
        *ROUTE_KEY,
        "group_id",
        "sq_distance",
        "destination = best.destination AND origin = best.origin AS is_representative",
    )
