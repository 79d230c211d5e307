"""Least-squares regression of the last numeric column on all the others.

One distributed pass sums the cross products of the columns, so the data never leaves
the executors, and the small system that is left is solved through its eigenvalues:
columns that repeat each other get the same solution however the rows are partitioned.
Metrics take one more aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablescope.functions import col_of, mean_of

from tablescope.operators.group_regression import cross_products, distance_from_fit, matrix_of, solve
from tablescope.operators.prepare import assemble_features, drop_incomplete
from tablescope.operators.schema import NUMERIC, columns_by_role


@dataclass
class RegressionFit:
    """``training`` holds the complete rows as ``x``: features less their ``offsets``, then the label.

    ``level`` is the prediction for a row whose features equal the offsets.
    """

    label_column: str
    feature_columns: list[str]
    weights: list[float]
    level: float
    training: DataFrame
    offsets: list[float]

    def coefficients(self) -> list[float]:
        return self.weights

    def intercept(self) -> float:
        """The prediction where every feature is 0."""
        return self.level - sum(c * o for c, o in zip(self.weights, self.offsets))


def default_columns(df: DataFrame) -> tuple[list[str], str]:
    """The default choice: the label is the last numeric column, the features all the others."""
    numeric = columns_by_role(df)[NUMERIC]
    if len(numeric) < 2:
        raise ValueError("regression needs at least 2 numeric columns")
    return numeric[:-1], numeric[-1]


def fit_regression(df: DataFrame, feature_columns: Sequence[str] | None = None, label_column: str | None = None) -> RegressionFit:
    """Fit ordinary least squares with an intercept on all complete, finite rows."""
    if feature_columns is None or label_column is None:
        feature_columns, label_column = default_columns(df)
    assembled = assemble_features(df, feature_columns, label_column)
    # Features are shifted by their exact means before products are summed, or an
    # identifier-like column (large values, small spread) would lose all its digits.
    k = len(feature_columns)
    means = assembled.agg(*[mean_of(F.col("features")[i], DoubleType()).alias(f"m{i}") for i in range(k)]).first()
    offsets = [float(means[f"m{i}"] or 0.0) for i in range(k)]
    rows = assembled.select(F.array(*[F.col("features")[i] - F.lit(offsets[i]) for i in range(k)], F.col("label")).alias("x"))
    sums = cross_products(rows, []).first()
    if not sums["n_rows"]:
        raise ValueError("regression needs a complete row")
    weights = solve(matrix_of(sums["products"])).tolist()
    level = sums["means"][-1] - sum(w * m for w, m in zip(weights, sums["means"]))
    return RegressionFit(label_column, list(feature_columns), weights, level, rows, offsets)


def regression_fit(df: DataFrame, feature_columns: Sequence[str] | None = None, label_column: str | None = None,
                   fit: RegressionFit | None = None) -> DataFrame:
    """One row per term: each feature in order, then ``intercept``, with its coefficient."""
    fit = fit or fit_regression(df, feature_columns, label_column)
    rows = [(fit.label_column, name, c) for name, c in zip(fit.feature_columns, fit.coefficients())]
    rows.append((fit.label_column, "intercept", fit.intercept()))
    return df.sparkSession.createDataFrame(rows, "label_column string, term string, coefficient double")


def regression_metrics(df: DataFrame, feature_columns: Sequence[str] | None = None, label_column: str | None = None,
                       fit: RegressionFit | None = None) -> DataFrame:
    """One row: ``n_rows`` used, ``r2`` = 1 - SSE/SST (NaN for a constant label) and ``rmse`` = sqrt(SSE/n)."""
    fit = fit or fit_regression(df, feature_columns, label_column)
    zeros = [0.0] * len(fit.weights)
    known = fit.training.select("x", F.array(*map(F.lit, [*zeros, fit.level])).alias("means"), F.array(*map(F.lit, fit.weights)).alias("coefficients"))
    agg = known.agg(F.count(F.lit(1)).alias("n_rows"), F.sum(distance_from_fit() ** 2).alias("sse"), F.var_pop(F.element_at("x", -1)).alias("var"))
    sst = F.col("var") * F.col("n_rows")
    return agg.select(
        "n_rows",
        F.when(sst == 0, F.lit(float("nan"))).otherwise(F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
    )


def save_fit(fit: RegressionFit, path: str) -> str:
    """Write the fit as a small table: each feature's coefficient and training mean, and a last term without name.

    That term is the prediction where every feature is at its mean. Kept this way,
    identifier-like features lose no digits when predicting.
    """
    rows = [(fit.label_column, name, c, mean) for name, c, mean in zip(fit.feature_columns, fit.coefficients(), fit.offsets)]
    rows.append((fit.label_column, None, fit.level, None))
    table = fit.training.sparkSession.createDataFrame(rows, "label_column string, term string, coefficient double, mean double")
    table.coalesce(1).write.parquet(path)
    return path


def predict(df: DataFrame, path: str, prediction: str = "predicted") -> DataFrame:
    """Rows of ``df`` whose features are all present and finite, with the value that the fit saved at ``path`` gives."""
    terms = df.sparkSession.read.parquet(path).collect()
    value = F.lit(next(t["coefficient"] for t in terms if t["term"] is None))
    features = [t for t in terms if t["term"] is not None]
    for t in features:
        value = value + F.lit(t["coefficient"]) * (col_of(t["term"]).cast("double") - F.lit(t["mean"]))
    return drop_incomplete(df, [t["term"] for t in features], finite=True).withColumn(prediction, value)
