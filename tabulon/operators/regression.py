"""Ordinary least squares: fit, score and evaluate.

The fit needs only the means and the covariance matrix of the features and
the label, which one aggregation pass computes with map-side partial
aggregation (Spark's co-moment merging is numerically stable). The slopes
solve ``Cov(X, X) w = Cov(X, y)`` and the intercept is
``mean(y) - w . mean(X)``: the least-squares fit with an intercept and no
penalty, as MLlib's normal-equation solver computes it, without caching the
input or leaving whole-stage code generation. Only the small moment row
reaches the driver, where a k-by-k system is solved.

Scoring uses the fitted numbers as literals in a column expression, which
stays inside code generation and works on streams as well.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERMS_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: ``intercept + sum(coefficients[i] * features[i])``."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    rows: int

    def terms(self) -> list[tuple[str, float]]:
        """``[(term, coefficient)]``: the intercept first, then one per feature."""
        return [("intercept", self.intercept)] + list(zip(self.features, self.coefficients, strict=True))

    @staticmethod
    def from_terms(terms: Sequence[tuple[str, float]], rows: int = 0) -> LinearFit:
        """Rebuilds a fit from its ``(term, coefficient)`` rows."""
        table = dict(terms)
        features = tuple(t for t, _ in terms if t != "intercept")
        return LinearFit(features, float(table["intercept"]), tuple(float(table[f]) for f in features), rows)


def _moment_columns(cols: Sequence[str]) -> list[Column]:
    """Row count ``n``, means ``m<i>`` and population covariances ``c<i>_<j>``."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    return [
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ]


def _matrix(row: Row, k: int) -> np.ndarray:
    return np.array([[row[f"c{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)], float)


def _solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a system, of least norm where there are many."""
    try:
        return np.linalg.solve(matrix, right)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(matrix, right, rcond=None)[0]


def linreg_fit(train: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Least-squares fit of ``label`` on ``features`` with an intercept.

    Rows with a NULL in the label or any feature are left out. When the
    features are collinear the minimum-norm solution is returned. Without any
    complete row there is nothing to fit: all terms are NaN, and predictions NULL.
    """
    cols, k = [*features, label], len(features)
    row = train.select(*cols).dropna().agg(*_moment_columns(cols)).first()
    if not row["n"]:
        return LinearFit(tuple(features), math.nan, (math.nan,) * k, 0)
    covariances = _matrix(row, k + 1)
    w = _solved(covariances[:k, :k], covariances[:k, k])
    intercept = row[f"m{k}"] - float(w @ np.array([row[f"m{i}"] for i in range(k)]))
    return LinearFit(tuple(features), intercept, tuple(float(v) for v in w), int(row["n"]))


@dataclass(frozen=True)
class SubsetFit:
    """How well a linear model on some of the features fits: ``r2`` and the
    Bayesian information criterion, where lower is better. Both are None if
    the label is constant or there are no rows."""

    features: tuple[str, ...]
    r2: float | None
    bic: float | None


#: A column whose variance is explained by others up to this share adds nothing.
COLLINEAR = 1e-9


def subset_fits(train: DataFrame, features: Sequence[str], label: str) -> list[SubsetFit]:
    """Least-squares fits of ``label`` on every non-empty choice of ``features``.

    One pass over the rows gives all covariances, and every fit follows from
    them: sweeping a column out of the correlation matrix leaves, in the
    label's own place, the share of its variance that no linear model on the
    swept columns explains. Each choice sweeps one column more than a smaller
    one. A column that the swept ones determine is skipped, as it adds nothing.
    """
    cols, k = [*features, label], len(features)
    row = train.select(*cols).dropna().agg(*_moment_columns(cols)).first()
    n = row["n"]
    choices = sorted((c for size in range(1, k + 1) for c in combinations(range(k), size)))
    if not n or not row[f"c{k}_{k}"]:
        return [SubsetFit(tuple(features[i] for i in c), None, None) for c in choices]
    covariances = _matrix(row, k + 1)
    deviations = np.sqrt(np.diag(covariances))
    scale = np.divide(1, deviations, out=np.zeros(k + 1), where=deviations > 0)
    swept = {(): covariances * np.outer(scale, scale)}
    fits = []
    for choice in choices:  # a choice comes after the one without its last column
        left, new = swept[choice[:-1]], choice[-1]
        if left[new, new] > COLLINEAR:
            left = left - np.outer(left[:, new], left[new]) / left[new, new]
        swept[choice] = left
        unexplained = max(float(left[k, k]), 0.0)
        error = n * covariances[k, k] * unexplained
        bic = n * math.log(error / n) + (len(choice) + 1) * math.log(n) if error > 0 else -math.inf
        fits.append(SubsetFit(tuple(features[i] for i in choice), 1 - unexplained, bic))
    return fits


@dataclass(frozen=True)
class Score:
    """How a model fitted to all earlier periods does on the ``test_rows`` of one:
    root mean squared error, mean of prediction minus label, and R2. They are
    None without earlier rows, and R2 also if the period's label is constant."""

    period: object
    train_rows: int
    test_rows: int
    rmse: float | None
    bias: float | None
    r2: float | None


def backtest(df: DataFrame, features: Sequence[str], label: str, period: str) -> list[Score]:
    """For each ``period``, a least-squares fit to the rows of all earlier ones,
    scored on its own rows.

    One aggregation gives every period's means and covariances. Those of all
    earlier rows follow by adding periods up, and so do the errors of a linear
    model: they need no look at the rows. Rows with a NULL don't count.
    """
    cols, k = [*features, label], len(features)
    rows = df.select(period, *cols).dropna().groupBy(period).agg(*_moment_columns(cols)).collect()
    seen, mean, spread = 0, np.zeros(k + 1), np.zeros((k + 1, k + 1))
    scores = []
    for row in sorted(rows, key=lambda r: r[period]):
        n, here, covariances = row["n"], np.array([row[f"m{i}"] for i in range(k + 1)]), _matrix(row, k + 1)
        rmse = bias = r2 = None
        if seen:
            # The error is a sum of the columns with these weights, less the intercept.
            weights = np.append(-_solved(spread[:k, :k], spread[:k, k]), 1.0)
            bias = float(weights @ (mean - here))
            square = max(float(weights @ covariances @ weights), 0.0) + bias * bias
            rmse = math.sqrt(square)
            r2 = 1 - square / float(covariances[k, k]) if covariances[k, k] else None
        scores.append(Score(row[period], seen, n, rmse, bias, r2))
        step = here - mean
        spread = spread + n * covariances + np.outer(step, step) * seen * n / (seen + n)
        mean = mean + step * n / (seen + n)
        seen += n
    return scores


@dataclass(frozen=True)
class GroupedFit:
    """A linear model in which every group has a constant of its own.

    ``offsets`` has one row per group: the group columns and ``offset``.
    """

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    group: str
    offsets: DataFrame

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Adds the model's value; NULL for groups that it doesn't know."""
        known = self.offsets.select(F.col(self.group).alias("_group"), F.col("offset").alias("_offset"))
        value = F.col("_offset")
        for name, w in zip(self.features, self.coefficients, strict=True):
            value = value + F.lit(w) * F.col(name)
        joined = df.join(known, F.col(self.group).eqNullSafe(F.col("_group")), "left")
        return joined.withColumn(out, value).drop("_group", "_offset")


def grouped_linreg_fit(train: DataFrame, features: Sequence[str], label: str, group: str) -> GroupedFit:
    """Least squares of ``label`` on ``features`` with one constant per ``group``.

    The result is that of a column of zeros and ones for every group, without
    these columns: the slopes follow from how rows differ from the mean of
    their own group, whose covariances are aggregated per group and then added
    up. So a million groups cost one row each, and only the sums reach the
    driver. Rows with a NULL in the label or a feature are left out.
    """
    cols, k = [*features, label], len(features)
    groups = train.select(group, *cols).dropna(subset=cols).groupBy(group).agg(*_moment_columns(cols))
    sums = [F.sum(F.col("n") * F.col(f"c{i}_{j}")).alias(f"c{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
    row = groups.agg(F.sum("n").alias("n"), *sums).first()
    w = np.full(k, math.nan)
    if row["n"]:
        within = _matrix(row, k + 1)
        w = _solved(within[:k, :k], within[:k, k])
    offset = F.col(f"m{k}")
    for i in range(k):
        offset = offset - F.lit(float(w[i])) * F.col(f"m{i}")
    return GroupedFit(tuple(features), tuple(map(float, w)), group, groups.select(group, offset.alias("offset")))


def coefficient_rows(model: LinearFit, features: Sequence[str] | None = None) -> list[tuple[str, float]]:
    """``[(term, coefficient)]``: the intercept first, then one per feature."""
    return model.terms()


def coefficient_table(spark: SparkSession, model: LinearFit, features: Sequence[str] | None = None) -> DataFrame:
    """The fitted terms as a ``(term, coefficient)`` table."""
    return spark.createDataFrame(model.terms(), TERMS_SCHEMA)


def prediction_expr(model: LinearFit, features: Sequence[str] | None = None) -> Column:
    """``intercept + sum(w_i * x_i)`` with the fitted numbers as literals."""
    if math.isnan(model.intercept):
        return F.lit(None).cast("double")
    expr = F.lit(float(model.intercept))
    for name, w in zip(model.features, model.coefficients, strict=True):
        expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def linreg_predict(
    model: LinearFit, df: DataFrame, features: Sequence[str] | None = None, out: str = "prediction"
) -> DataFrame:
    """Adds the model's prediction for every row."""
    return df.withColumn(out, prediction_expr(model))


def r2_column(label: str, prediction: str) -> Column:
    """Aggregate ``1 - SSE/SST``; NULL when SST is zero or there are no rows.

    SST is ``var_pop * n`` (Spark's stable central-moment sum), so the whole
    metric needs one pass.
    """
    err = F.col(label) - F.col(prediction)
    sst = F.var_pop(label) * F.count(label)
    return F.lit(1.0) - F.try_divide(F.sum(err * err), sst)


def regression_r2(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row, ``r2``, over the scored rows."""
    return scored.agg(r2_column(label, prediction).alias("r2"))
