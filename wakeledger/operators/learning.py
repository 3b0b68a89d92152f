"""Regression models for imputing missing values in the lookup tables."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit, pmod, when, xxhash64

from wakeledger.operators.scaling import broadcast_if_small

_HOLDOUT_BUCKETS = 1000

# Iteration limit for IRLS, which normally needs a few dozen. Reaching it means non-convergence.
_ENDLESS = 1_000

# Minimal L2 regularization to keep the fit solvable with constant or collinear features. Applied to
# standardized features and to unscaled within-group sums of squares, respectively.
_RIDGE, _GROUP_RIDGE = 1e-6, 1e-2


def is_holdout(df: DataFrame, keys: Sequence[str], fraction: float = 0.2) -> Column:
    """Return a deterministic predicate that selects about ``fraction`` of the distinct keys.

    Keys are hashed into buckets, and the bucket threshold closest to the requested fraction is
    used. A fixed threshold could be far off on a small table.
    """
    bucket = pmod(xxhash64(*keys), lit(_HOLDOUT_BUCKETS))
    counts = dict(df.select(*keys).distinct().groupBy(bucket).count().collect())
    cumulative = list(
        accumulate((counts.get(i, 0) for i in range(_HOLDOUT_BUCKETS)), initial=0)
    )
    return bucket < min(
        range(len(cumulative)),
        key=lambda i: abs(cumulative[i] - fraction * cumulative[-1]),
    )


def with_linear_fit(
    df: DataFrame,
    target: Column,
    features: Mapping[str, Column],
    is_training: Column,
    is_share: bool = False,
) -> DataFrame:
    """Fit a least squares model on the training rows and add a ``fitted`` value to every row.

    Features must not be null. String features are categorical, and categories unseen in training
    contribute nothing. Without training rows ``fitted`` is null. If ``is_share`` is set, the target
    must be in [0, 1] and a complementary log-log link is used (a power law that saturates at 1).
    That fit is iterative and raises ``ArithmeticError`` if its coefficients do not converge.
    """
    terms = {f"term_{name}": feature for name, feature in features.items()}
    dataset = df.withColumns({**terms, "target": when(is_training, target)})
    if dataset.dropna(subset="target").isEmpty():
        return df.withColumn("fitted", lit(None).cast("double"))

    formula = RFormula(formula=f"target ~ {' + '.join(terms)}", handleInvalid="keep")
    encoder = formula.fit(dataset.dropna(subset="target"))
    if is_share:
        regression = GeneralizedLinearRegression(family="binomial", link="cloglog")
        regression.setMaxIter(_ENDLESS)
    else:
        regression = LinearRegression(solver="normal")
    regression.setPredictionCol("fitted").setRegParam(_RIDGE)
    model = regression.fit(encoder.transform(dataset.dropna(subset="target")))
    if is_share and model.summary.numIterations >= _ENDLESS:
        raise ArithmeticError(f"the fit of {target} does not settle")
    return model.transform(encoder.transform(dataset)).select(*df.columns, "fitted")


def predict_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    target: Column,
    features: Sequence[Column],
) -> DataFrame:
    """Fit common slopes with an intercept per group; return ``keys``, ``fitted`` and ``left_out``.

    Rows with a null target are predicted but excluded from training. Each row is predicted from its
    non-null features, by a model trained on all rows that have those features. ``left_out`` is a
    training row's leave-one-out residual, computed exactly from its leverage. Spark computes the
    moments; the driver only inverts one small matrix per feature subset.
    """
    indices = range(len(features))
    x_cols = [f"x{i}" for i in indices]
    feature_mask = " + ".join(f"if(x{i} IS NULL, 0, {1 << i})" for i in indices)
    subsets = f"filter(sequence(0, {(1 << len(x_cols)) - 1}), s -> (s & ({feature_mask})) = s)"
    exploded = (
        df.withColumns(
            {"grp": col(group_col), "y": target, **dict(zip(x_cols, features))}
        )
        .select(*keys, "grp", "y", *x_cols)
        .withColumn("subset", expr(f"explode({subsets})"))
        .withColumns(
            {f"x{i}": expr(f"if(getbit(subset, {i}) = 1, x{i}, 0D)") for i in indices}
        )
    )
    group_means = (
        exploded.dropna(subset="y")
        .groupBy("subset", "grp")
        .agg(
            count("*").alias("n_group"),
            *(avg(c).alias(f"mean_{c}") for c in ("y", *x_cols)),
        )
    )
    centred = exploded.join(
        broadcast_if_small(group_means), ["subset", "grp"], "left"
    ).selectExpr("*", *(f"{c} - mean_{c} AS d{c}" for c in ("y", *x_cols)))
    models = _solve_subsets(centred.dropna(subset="y"), x_cols)

    linear_term = " + ".join(f"slopes[{i}] * x{i}" for i in indices)
    centred_term = " + ".join(f"slopes[{i}] * dx{i}" for i in indices)
    leverage = " + ".join(
        f"dx{i} * inverse[{i}][{j}] * dx{j}" for i, j in product(indices, indices)
    )
    fitted = f"coalesce(mean_y + {centred_term}, offset + {linear_term})"
    # A single-row group does not affect the slopes; leaving it out falls back to the global intercept.
    loo_residual = (
        f"if(n_group = 1, try_divide((y - offset - ({linear_term})) * n, n - 1),"
        f" try_divide(y - {fitted}, 1 - 1 / n_group - ({leverage})))"
    )
    result_struct = f"struct({fitted} AS fitted, {loo_residual} AS left_out)"
    return (
        centred.join(broadcast_if_small(models), "subset")
        .groupBy(*keys)
        .agg(
            expr(
                f"max_by({result_struct}, struct(bit_count(subset), -subset)) AS richest"
            )
        )
        .select(*keys, "richest.*")
    )


def _solve_subsets(centred: DataFrame, x_cols: Sequence[str]) -> DataFrame:
    def to_sql_array(exprs) -> str:
        return f"array({', '.join(exprs)})"

    moments = centred.groupBy("subset").agg(
        count("*").alias("n"),
        avg("y").alias("mean_y"),
        expr(to_sql_array(f"avg({x})" for x in x_cols)).alias("mean_x"),
        expr(to_sql_array(f"sum(d{x} * dy)" for x in x_cols)).alias("xy"),
        expr(
            to_sql_array(
                to_sql_array(f"sum(d{a} * d{b})" for b in x_cols) for a in x_cols
            )
        ).alias("xx"),
    )
    models = {"subset": [], "n": [], "offset": [], "slopes": [], "inverse": []}
    for row in moments.collect():
        inverse = np.linalg.inv(np.array(row.xx) + _GROUP_RIDGE * np.eye(len(x_cols)))
        slopes = inverse @ row.xy
        intercept = row.mean_y - slopes @ row.mean_x
        model = (row.subset, row.n, intercept, slopes.tolist(), inverse.tolist())
        for column, value in zip(models.values(), model):
            column.append(value)
    return centred.sparkSession.createDataFrame(
        pa.table(models),
        "subset int, n bigint, offset double, slopes array<double>, inverse array<array<double>>",
    )
