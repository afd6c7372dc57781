"""Forecast a run's backlog a few samples ahead, as an early warning.

The forecast is the current level plus a linear function of recent trend features. The weights minimise absolute
error, which makes them robust to both the many flat samples and the occasional large spike.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.models.holdout import split_by_run
from zonepulse.parallel.running import apply_bounded_window
from zonepulse.workspace import materialize

HORIZON = 5

TRENDS = (
    "main_rise",
    "main_fall",
    "main_step",
    "rest_rise",
    "rest_fall",
    "rest_step",
    "small_main",
)

_TREND_SAMPLES = 3
# A backlog this large does not drain between two samples, so a zero right after it is treated as a failed poll.
_IMPLAUSIBLE_DROP = 30
# A main-topic backlog up to this size usually drains within the forecast horizon.
_SMALL_BACKLOG = 10
_REWEIGHTING_ITERATIONS = 5


def backlog_trends(samples: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute each sample's ``level`` and ``TRENDS`` features without look-ahead, plus the forecast target.

    The target, ``actual_lag``, is the total lag ``horizon`` samples later, or null near the end of a run.
    """

    def add_features_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        poll_failed = (F.col("lag_total") == 0) & (
            F.lag("lag_total").over(window) >= _IMPLAUSIBLE_DROP
        )
        lag_components = {
            "main": F.col("lag_main"),
            "rest": F.col("lag_total") - F.col("lag_main"),
        }
        imputed_lags = {
            name: F.when(poll_failed, F.lag(lag).over(window))
            .otherwise(lag)
            .cast("double")
            for name, lag in lag_components.items()
        }
        trends = {
            "level": F.col("main") + F.col("rest"),
            "small_main": F.least("main", F.lit(_SMALL_BACKLOG)),
        }
        for name in lag_components:
            delta = coalesce_zero(
                F.col(name) - F.lag(name, _TREND_SAMPLES).over(window)
            )
            trends[f"{name}_rise"] = F.greatest(delta, F.lit(0))
            trends[f"{name}_fall"] = F.least(delta, F.lit(0))
            trends[f"{name}_step"] = coalesce_zero(
                F.col(name) - F.lag(name).over(window)
            )
        target = {"actual_lag": F.lead("lag_total", horizon).over(window)}
        return (
            df.withColumns(imputed_lags | target)
            .withColumns(trends)
            .drop(*lag_components)
        )

    lags = samples.select("run_id", "t_rel", "lag_main", "lag_total")
    return apply_bounded_window(
        lags,
        BY_RUN,
        ["t_rel"],
        max(horizon, _TREND_SAMPLES + 1),
        add_features_and_target,
    )


@dataclass(frozen=True)
class BacklogForecast:
    """Linear model with one weight per trend feature. With all weights 0, it forecasts the current level."""

    weights: tuple[float, ...] = (0.0,) * len(TRENDS)

    @classmethod
    def fit(cls, train_df: DataFrame) -> "BacklogForecast":
        """Fit least absolute deviations by iteratively reweighted least squares, with one aggregation per iteration."""
        terms = [*TRENDS, "(actual_lag - level)"]
        index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
        moment_exprs = [
            f"sum({terms[i]} * {terms[j]} / greatest(abs(actual_lag - predicted_lag), 1))"
            for i, j in index_pairs
        ]
        model = cls()
        for _ in range(_REWEIGHTING_ITERATIONS):
            moments = np.zeros((len(terms), len(terms)))
            for (i, j), value in zip(
                index_pairs, model.predict(train_df).selectExpr(moment_exprs).first()
            ):
                moments[i, j] = moments[j, i] = value or 0.0
            model = cls(
                tuple(np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1])[0].tolist())
            )
        return model

    def predict(self, trends: DataFrame) -> DataFrame:
        """Add a non-negative ``predicted_lag`` column."""
        delta = sum(weight * F.col(name) for name, weight in zip(TRENDS, self.weights))
        return trends.withColumn(
            "predicted_lag", F.greatest(F.col("level") + delta, F.lit(0.0))
        )


def backtest_backlog_forecast(
    samples: DataFrame, runs: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return the actual and forecast backlog for each holdout sample with at least ``horizon`` later samples."""
    examples = materialize(
        backlog_trends(samples, horizon).dropna(subset="actual_lag"), "trends"
    )
    train_df, holdout_df = split_by_run(examples, runs, ["t_rel"])
    forecast = BacklogForecast.fit(train_df).predict(holdout_df)
    return forecast.select(
        "run_id", "t_rel", "lag_total", "actual_lag", "predicted_lag"
    )
