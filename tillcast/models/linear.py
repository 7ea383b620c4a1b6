"""Per-tenant ridge regression, fitted from grouped moments.

One grouped aggregation computes, per tenant, the row count and the sums of
every feature, feature product and feature-label product over the training
rows. That pass is map-side combined, so it costs one scan of the training
rows and a shuffle of one small row per tenant and partition. Each tenant's
system (at most a few dozen unknowns) is then solved by array expressions on
that one row, so fitting never leaves the JVM.

A fitted model is a row of plain parameters: an intercept, one coefficient
per feature in raw units, and optionally one additive effect per weekday.
Scoring is therefore a JVM expression (a dot product), which also lets the
recursive forecast fold seven steps inside one ``aggregate`` call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "client_id"
WEEKDAYS = 7
# Ridge penalty on standardised features, per training row.
DEFAULT_ALPHA = 1e-2
# Passes of the absolute-error fit; each costs as much as a plain fit and changes less than the one before.
REWEIGHTINGS = 3
_FITTED = "_fitted"

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("weekday_coefficients", T.ArrayType(T.DoubleType())),
    ]
)


def _design(features: Sequence[str], weekday_column: str | None) -> list[Column]:
    cols = [F.col(c).cast("double") for c in features]
    if weekday_column:
        cols += [(F.col(weekday_column) == d).cast("double") for d in range(WEEKDAYS)]
    return cols


def moments(train: DataFrame, features: Sequence[str], label: str, weekday_column: str | None = None,
            weight: Column | None = None) -> DataFrame:
    """Per tenant: the row count, and the weighted count and sums of x, of x_i * x_j (upper triangle), of x * y and of y."""
    x = _design(features, weekday_column)
    y = F.col(label).cast("double")
    w = F.lit(1.0) if weight is None else weight
    d = len(x)
    cross = [x[i] * x[j] for i in range(d) for j in range(i, d)]
    return train.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.sum(w).alias("n"),
        F.array(*[F.sum(w * c) for c in x]).alias("sx"),
        F.array(*[F.sum(w * c) for c in cross]).alias("sxx"),
        F.array(*[F.sum(w * c * y) for c in x]).alias("sxy"),
        F.sum(w * y).alias("sy"),
    )


def _solve(m: DataFrame, d: int, n_base: int, alpha: float) -> DataFrame:
    """Standardised ridge solve per moments row, as array expressions on the JVM.

    The system (correlation matrix + alpha·I) is symmetric positive definite,
    so Gauss-Jordan elimination without pivoting is stable; it runs as a fold
    over the d pivots. Constant columns are replaced by identity rows with a
    zero right-hand side, which gives them weight 0. Each stage is a small
    SQL expression over arrays indexed by ``sequence(0, d - 1)``.
    """
    idx = f"sequence(0, {d - 1})"
    upper = "least(i, j) * {d} - least(i, j) * (least(i, j) - 1) div 2 + abs(i - j)".format(d=d)
    stage1 = m.selectExpr(
        KEY, "train_rows", "n", "sxy", "sxx",
        "transform(sx, v -> v / n) AS mu",
        "sy / n AS ybar",
    )
    stage2 = stage1.selectExpr(
        KEY, "train_rows", "n", "sxy", "mu", "ybar",
        f"transform({idx}, i -> transform({idx}, j -> sxx[{upper}] / n - mu[i] * mu[j])) AS cov",
    )
    stage3 = stage2.selectExpr(
        "*",
        f"transform({idx}, i -> sqrt(greatest(cov[i][i], 0D))) AS sd",
    ).selectExpr("*", f"transform({idx}, i -> sd[i] > 1e-9D * greatest(1D, abs(mu[i]))) AS keep")
    system = (
        f"transform({idx}, i -> concat("
        f"transform({idx}, j -> CASE WHEN keep[i] AND keep[j] "
        f"THEN cov[i][j] / (sd[i] * sd[j]) + IF(i = j, {float(alpha)!r}D, 0D) "
        f"ELSE IF(i = j, 1D, 0D) END), "
        f"array(IF(keep[i], (sxy[i] / n - mu[i] * ybar) / sd[i], 0D))))"
    )
    eliminate = (
        f"aggregate({idx}, {system}, (m, k) -> transform(m, (row, i) -> IF(i = k, "
        f"transform(row, x -> x / m[k][k]), "
        f"zip_with(row, m[k], (a, b) -> a - row[k] / m[k][k] * b))))"
    )
    stage4 = stage3.selectExpr(KEY, "train_rows", "mu", "ybar", "sd", "keep", f"{eliminate} AS solved")
    stage5 = stage4.selectExpr(
        KEY, "train_rows", "mu", "ybar",
        f"transform({idx}, i -> IF(keep[i], solved[i][{d}] / sd[i], 0D)) AS beta",
    )
    weekday = f"slice(beta, {n_base + 1}, {d - n_base})" if d > n_base else "CAST(array() AS array<double>)"
    return stage5.selectExpr(
        KEY,
        "train_rows",
        "ybar - aggregate(zip_with(beta, mu, (b, u) -> b * u), 0D, (acc, v) -> acc + v) AS intercept",
        f"slice(beta, 1, {n_base}) AS coefficients",
        f"{weekday} AS weekday_coefficients",
    )


def fit(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float = DEFAULT_ALPHA,
    weekday_column: str | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Ridge fit per tenant; the intercept is not penalised and constant columns get weight 0.

    ``weekday_column`` adds a one-hot weekday effect on top of the features,
    which lets a linear model follow a weekly profile.
    """
    n_base = len(features)
    d = n_base + (WEEKDAYS if weekday_column else 0)
    return _solve(moments(train, features, label, weekday_column, weight), d, n_base, alpha)


def fit_absolute(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    alpha: float = DEFAULT_ALPHA,
    weekday_column: str | None = None,
) -> DataFrame:
    """Like :func:`fit`, but for the least absolute error instead of the least squared one.

    A few days far above the rest then pull the predictions up less. Each pass
    refits with rows weighted by the inverse of their last error; errors under a
    hundredth of the prediction count alike.
    """
    params = fit(train, features, label, alpha, weekday_column)
    for _ in range(REWEIGHTINGS):
        scored = predict(train, params, features, weekday_column, _FITTED)
        error = F.abs(F.col(label) - F.col(_FITTED))
        weight = 1 / F.greatest(error, F.abs(F.col(_FITTED)) / 100, F.lit(0.01))
        params = fit(scored, features, label, alpha, weekday_column, weight)
    return params


def fixed(tenants: DataFrame, features: Sequence[str], weights: dict[str, float], intercept: float = 0.0) -> DataFrame:
    """A fixed linear model for every tenant, e.g. ``{"lag_7": 1.0}`` for a seasonal naive forecast."""
    coef = [F.lit(float(weights.get(c, 0.0))) for c in features]
    return tenants.select(
        KEY,
        F.lit(0).cast("bigint").alias("train_rows"),
        F.lit(float(intercept)).alias("intercept"),
        F.array(*coef).alias("coefficients"),
        F.array().cast("array<double>").alias("weekday_coefficients"),
    )


def prediction(features: Column, intercept="intercept", coefficients="coefficients", weekday=None,
               weekday_coefficients="weekday_coefficients") -> Column:
    """intercept + coefficients · features (+ the weekday effect when the model has one)."""
    dot = F.aggregate(
        F.zip_with(F.col(coefficients), features, lambda w, x: w * x), F.lit(0.0), lambda acc, v: acc + v
    )
    out = F.col(intercept) + dot
    if weekday is not None:
        wd = F.col(weekday_coefficients)
        effect = F.when(F.size(wd) == WEEKDAYS, F.element_at(wd, (weekday + 1).cast("int"))).otherwise(F.lit(0.0))
        out = out + effect
    return out


def predict(rows: DataFrame, params: DataFrame, features: Sequence[str], weekday_column: str | None = None,
            output: str = "prediction") -> DataFrame:
    """Scores rows with their tenant's parameters: one join on the tenant, then an expression."""
    x = F.array(*[F.col(c).cast("double") for c in features])
    wd = F.col(weekday_column) if weekday_column else None
    joined = rows.join(params.select(KEY, "intercept", "coefficients", "weekday_coefficients"), KEY)
    return joined.withColumn(output, prediction(x, weekday=wd)).drop("intercept", "coefficients", "weekday_coefficients")
