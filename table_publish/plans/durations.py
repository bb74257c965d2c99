"""Predict export durations from historical runs.

An export has a fixed startup cost plus a cost per cell (rows x columns), and the noise is
multiplicative rather than additive. The model is therefore a piecewise linear regression of log
duration on log cell count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_publish.operators.skew import lookup
from table_publish.plans.runs import source_mode
from table_publish.storage import checkpoint

# Fallback prediction when there are no runs to train on.
DEFAULT_SECONDS = 60.0

# The slope may change at every power of ten from 10^3 to 10^12 cells.
_SPLINE_KNOTS = [math.log(10**power) for power in range(3, 13)]
_LOG_CELLS = "log_rows + log_columns"
_FEATURES = [
    *(f"greatest({_LOG_CELLS} - {knot}D, 0)" for knot in _SPLINE_KNOTS),
    "zeroifnull(log_rows)",
    "zeroifnull(log_columns)",
    "if(log_columns IS NULL, zeroifnull(log_rows), 0)",
    "log_rows IS NULL",
    "log_columns IS NULL",
    "source_mode = 'sample'",
    "source_mode = 'latest_partition'",
]

# A small ridge penalty stabilizes the coefficients of knots with few runs above them.
_REG_PARAM = 0.001


@dataclass(frozen=True)
class DurationModel:
    """A fitted export duration model. Create one with `DurationModel.fit`.

    `usual_rows` holds the mean log row count per table and source mode, used to impute the size of
    runs launched without an estimate.
    """

    intercept: float
    weights: tuple[float, ...]
    usual_rows: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame, columns: DataFrame) -> DurationModel:
        """Fit the model on the successful `runs` that have a positive duration."""
        valid_runs = _with_launch_features(
            runs.filter("outcome = 'ok' AND ended_at > started_at")
        )
        avg_log_rows = valid_runs.groupBy("table_id", "source_mode").agg(
            F.avg("log_rows").alias("usual_log_rows")
        )
        feature_cols = [f"x{i}" for i in range(len(_FEATURES))]
        train_df = _with_sizes(valid_runs, avg_log_rows, columns).selectExpr(
            "ln(cast(ended_at - started_at AS decimal(20,6)))",
            *(f"cast({feature} AS double)" for feature in _FEATURES),
        )
        train_df = checkpoint(train_df.toDF("label", *feature_cols))
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            intercept = math.log(DEFAULT_SECONDS) if min_label is None else min_label
            return cls(intercept, (0.0,) * len(_FEATURES), avg_log_rows)
        features_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(features_df)

        # Round off floating-point noise, which depends on the order task results are summed in.
        weights = tuple(round(float(weight), 6) for weight in model.coefficients)
        return cls(round(model.intercept, 6), weights, avg_log_rows)

    def predict(self, runs: DataFrame, columns: DataFrame) -> DataFrame:
        """Return `predicted_seconds` for each run, using only features known at launch."""
        terms = (
            f"{weight}D * cast({x} AS double)"
            for weight, x in zip(self.weights, _FEATURES)
        )
        seconds_expr = f"exp({self.intercept}D + {' + '.join(terms)})"
        return _with_sizes(
            _with_launch_features(runs), self.usual_rows, columns
        ).selectExpr(
            "run_id",
            f"round(least(greatest({seconds_expr}, 1e-3), 1e9), 3) AS predicted_seconds",
        )


def _with_launch_features(runs: DataFrame) -> DataFrame:
    log_rows = F.expr("if(planned_rows >= 0, log1p(planned_rows), NULL) AS log_rows")
    return runs.select("*", source_mode(), log_rows)


def _with_sizes(
    runs: DataFrame, avg_log_rows: DataFrame, columns: DataFrame
) -> DataFrame:
    log_column_counts = columns.groupBy("table_id").agg(
        F.expr("ln(count(*)) AS log_columns")
    )
    imputed_df = lookup(runs, avg_log_rows, ["table_id", "source_mode"], "left")
    imputed_df = imputed_df.withColumn(
        "log_rows", F.coalesce("log_rows", "usual_log_rows")
    )
    return lookup(imputed_df, log_column_counts, ["table_id"], "left")
