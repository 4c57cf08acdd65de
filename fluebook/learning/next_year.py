"""Predict each installation's next annual total with one model trained on all installations."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lead,
    least,
    lit,
    log,
    regr_slope,
    when,
)

from fluebook.learning.training import (
    to_feature_array,
    clip,
    warn_if_not_converged,
    with_features,
)
from fluebook.operators.series import TOTAL, series_window
from fluebook.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Changes in log tonnes beyond this threshold are outliers and get separate coefficients.
_TYPICAL_LOG_STEP = 0.5
_LAGS = 4


def predict_next_year(
    annual: DataFrame,
    last_year: int,
    max_iterations: int = 100,
    max_log_step: float = 10.0,
) -> DataFrame:
    """Return next year's ``predicted_tonnes`` for each positive total in ``last_year``.

    The model is a Huber regression on the year-over-year change in log tonnes. It learns how much
    of a deviation from the installation's own recent level and trend reverts. Years after
    ``last_year`` are read only to populate ``actual_tonnes``.

    If all training labels are equal, that change is predicted; with no labels, the change is zero.
    Predicted changes are clipped to ``max_log_step``. Clipping or reaching ``max_iterations`` logs
    a warning.
    """
    examples = materialize(
        _steps(annual.filter((col("year") <= last_year) & (col(TOTAL) > 0)))
    )
    train_df = with_features(examples.filter("label IS NOT NULL"))
    scoring_df = with_features(examples.filter(col("year") == last_year))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions = scoring_df.withColumn("prediction", lit(min_label or 0.0))
    else:
        huber = LinearRegression(
            loss="huber", epsilon=1.1, regParam=1e-4, maxIter=max_iterations
        )
        model = huber.fit(train_df)
        warn_if_not_converged(
            "next-year", model.summary.totalIterations, max_iterations
        )
        predictions = model.transform(scoring_df)
    if clipped_count := predictions.filter(F.abs("prediction") > max_log_step).count():
        logger.warning(
            "%d predictions were held to a log step of %g", clipped_count, max_log_step
        )

    next_year_df = annual.filter(col("year") == last_year + 1)
    actuals = next_year_df.select("installation_id", col(TOTAL).alias("actual_tonnes"))
    growth_factor = exp(clip(col("prediction"), max_log_step))
    return predictions.join(actuals, "installation_id", "left").select(
        "installation_id",
        col(TOTAL).alias("last_tonnes"),
        "actual_tonnes",
        (col(TOTAL) * growth_factor).alias("predicted_tonnes"),
    )


def _steps(history: DataFrame) -> DataFrame:
    """Build point-in-time features, with the log change to the next calendar year as ``label``."""
    window = series_window(["installation_id"])
    expanding_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = col("level")
    lag_diffs = {
        f"gap_{lag}": F.lag(level, lag).over(window) - level
        for lag in range(1, _LAGS + 1)
    }
    has_next_year = lead("year").over(window) == col("year") + 1
    features_df = history.withColumn("level", log(TOTAL)).withColumns(
        {
            **{name: coalesce(diff, lit(0.0)) for name, diff in lag_diffs.items()},
            "usual_gap": avg(level).over(expanding_window) - level,
            "drift": regr_slope(level, "year").over(expanding_window),
            "label": when(has_next_year, lead(level).over(window) - level),
        }
    )
    # Difference to the median of the last three values; large only after an outlier.
    median_diff = expr(
        "greatest(least(gap_1, gap_2), least(greatest(gap_1, gap_2), 0))"
    )
    features = [
        *(clip(col(name), _TYPICAL_LOG_STEP) for name in (*lag_diffs, "usual_gap")),
        clip(col("drift"), _TYPICAL_LOG_STEP / _LAGS),
        greatest(median_diff - _TYPICAL_LOG_STEP, lit(0.0)),
        least(median_diff + _TYPICAL_LOG_STEP, lit(0.0)),
    ]
    return features_df.select(
        "installation_id", "year", TOTAL, to_feature_array(features), "label"
    )
