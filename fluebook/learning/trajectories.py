"""Cluster installations by the shape of their emissions trajectory, regardless of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, expr, get, lit

from fluebook.learning.training import INPUTS_COL, warn_if_not_converged, with_features
from fluebook.sources.scratch import materialize


def cluster_trajectories(
    emissions: DataFrame,
    first_year: int,
    last_year: int,
    num_clusters: int = 5,
    seed: int = 0,
    max_iterations: int = 50,
) -> DataFrame:
    """Assign a ``cluster_id`` to each installation with a positive total in every year in range.

    An installation's profile is its annual totals divided by their mean, ``mean_tonnes``. Profiles
    are clustered with k-means, and ``distance`` is the Euclidean distance to the cluster centroid.
    """
    profiles = materialize(_build_profiles(emissions, range(first_year, last_year + 1)))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        # The block solver fails if there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=max_iterations, tol=1e-3, solver="row"
        )
        model = k_means.setPredictionCol("cluster_id").fit(with_features(profiles))
        warn_if_not_converged("trajectory", model.summary.numIter, max_iterations)
        clustered = model.transform(with_features(profiles))

    indices = range(last_year - first_year + 1)
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(get(INPUTS_COL, i)) for i in indices)).alias("centre")
    )
    squared_distance = " + ".join(
        f"pow({INPUTS_COL}[{i}] - centre[{i}], 2)" for i in indices
    )
    # At most ``num_clusters`` rows are broadcast.
    return clustered.join(broadcast(centroids), "cluster_id").selectExpr(
        "installation_id",
        "mean_tonnes",
        "cluster_id",
        f"sqrt({squared_distance}) AS distance",
    )


def _build_profiles(emissions: DataFrame, years: range) -> DataFrame:
    total_cols = [f"tonnes_{year}" for year in years]
    sum_exprs = (
        expr(f"sum(if(year = {y}, verified_tonnes, 0)) AS tonnes_{y}") for y in years
    )
    ratios_sql = ", ".join(f"{column} / mean_tonnes" for column in total_cols)
    return (
        emissions.filter(col("year").between(years[0], years[-1]))
        .groupBy("installation_id")
        .agg(*sum_exprs)
        .filter(" AND ".join(f"{column} > 0" for column in total_cols))
        .withColumn(
            "mean_tonnes", expr(f"({' + '.join(total_cols)}) / {len(total_cols)}")
        )
        .selectExpr(
            "installation_id", "mean_tonnes", f"array({ratios_sql}) AS {INPUTS_COL}"
        )
    )
