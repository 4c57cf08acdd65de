"""Predict which installations are likely to surrender too few allowances for their emissions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, get, lag, lit

from fluebook.functions.ratios import safe_divide
from fluebook.learning.training import (
    INPUTS_COL,
    to_feature_array,
    clip,
    warn_if_not_converged,
    with_features,
)
from fluebook.operators.series import series_window
from fluebook.plans.marts import allowances_with_verified
from fluebook.sources.scratch import materialize
from fluebook.tables import TONNES_TOLERANCE


def predict_shortfall_risk(
    allowances: DataFrame, annual: DataFrame, year: int, max_iterations: int = 100
) -> DataFrame:
    """Return the predicted shortfall ``risk`` for ``year`` and the actual outcome, ``was_short``.

    Each example is an installation-year with both allowances and emissions. A logistic regression
    is trained on earlier years. Features use only the installation's history before each example.
    """
    compliance_df = allowances_with_verified(allowances, annual, "inner")
    examples = materialize(_build_examples(compliance_df.filter(col("year") <= year)))
    train_df = with_features(examples.filter(col("year") < year))
    train_df = train_df.withColumn("label", col("was_short").cast("double"))
    scoring_df = examples.filter(col("year") == year)

    train_count, shortfall_count = train_df.agg(
        count("*"), count_if("was_short")
    ).first()
    if 0 < shortfall_count < train_count:
        model = LogisticRegression(regParam=1e-3, maxIter=max_iterations).fit(train_df)
        warn_if_not_converged(
            "shortfall", model.summary.totalIterations, max_iterations
        )
        # A fitted model references its session, which Spark 4.1 cannot serialize to a task once it
        # has observed metrics. Score directly from the coefficients instead.
        weights = model.coefficients.toArray().tolist()
        terms = (get(INPUTS_COL, i) * weight for i, weight in enumerate(weights))
        risk = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = lit((shortfall_count + 1) / (train_count + 2))
    return scoring_df.select("installation_id", "was_short", risk.alias("risk"))


def _build_examples(compliance_df: DataFrame) -> DataFrame:
    window = series_window(["installation_id"])
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    verified = col("verified_tonnes")
    deficit = verified - col("surrendered_tonnes")
    ratios = {
        "usual_deficit": clip(safe_divide(deficit, F.abs(verified)), 1.0),
        "usual_allocation": clip(
            safe_divide(col("allocated_tonnes"), F.abs(verified)), 2.0
        ),
    }
    features_df = compliance_df.withColumn(
        "was_short", deficit > TONNES_TOLERANCE
    ).withColumns(
        {
            "cases": count("*").over(prior_window),
            "shortfalls": count_if("was_short").over(prior_window),
            "short_last_time": lag("was_short").over(window),
            **{name: avg(ratio).over(prior_window) for name, ratio in ratios.items()},
        }
    )
    features = [
        # Historical log odds of a shortfall, smoothed toward 1:10 odds when the history is short.
        "ln((shortfalls + 0.3D) / (cases - shortfalls + 3))",
        "try_divide(shortfalls, cases)",
        "shortfalls > 1",
        "short_last_time",
        "log1p(cases)",
        *ratios,
    ]
    return features_df.select(
        "installation_id", "year", "was_short", to_feature_array(map(expr, features))
    )
