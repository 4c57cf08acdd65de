"""Shared helpers for feature preparation and model training."""

import logging
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit

logger = logging.getLogger(__name__)

INPUTS_COL = "inputs"


def to_feature_array(features: Iterable[Column]) -> Column:
    """Assemble the features into the array column ``INPUTS_COL``, replacing nulls with zero."""
    imputed = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return array(*imputed).alias(INPUTS_COL)


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects, built from ``INPUTS_COL``."""
    return df.withColumn("features", array_to_vector(col(INPUTS_COL)))


def warn_if_not_converged(name: str, iterations: int, max_iterations: int) -> None:
    """Log a warning if training stopped at the iteration limit instead of converging."""
    if iterations >= max_iterations:
        logger.warning(
            "the %s model stopped at its limit of %d iterations", name, max_iterations
        )


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, treating null as zero."""
    return greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))
