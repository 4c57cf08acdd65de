"""Test the ML models, evaluating predictions on a holdout year."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fluebook.learning.next_year import predict_next_year
from fluebook.learning.shortfall_risk import predict_shortfall_risk
from fluebook.learning.trajectories import cluster_trajectories
from fluebook.queries import analysis
from fluebook.queries.expected import load_expected_sql
from fluebook.queries.models import annual_totals
from fluebook.sources.dataset import Dataset
from fluebook.tables import ALLOWANCES, EMISSIONS
from tests.helpers import (
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_stored_df,
)

ANNUAL_EMISSIONS_SCHEMA = (
    "installation_id string, year int, total_emissions_tonnes double"
)


def perturb_future_values(df, column):
    return df.withColumn(column, expr(f"if(year > 2022, {column} * 3 + 1, {column})"))


def test_next_year_model_outperforms_naive_baseline(spark, data_root):
    predictions = analysis.next_year_emissions_model(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert np.isfinite(np.log(predictions.predicted_tonnes)).all()
    labeled = predictions[predictions.actual_tonnes > 0]
    model_error, baseline_error = (
        np.log(labeled[prediction_column] / labeled.actual_tonnes).abs().mean()
        for prediction_column in ("predicted_tonnes", "last_tonnes")
    )
    assert len(labeled) > 2000 and model_error < 0.95 * baseline_error


def test_shortfall_risk_meets_auc_and_brier_score_thresholds(spark, data_root):
    predictions = analysis.shortfall_risk_model(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    positive_scores = predictions.risk[predictions.was_short].to_numpy()
    negative_scores = predictions.risk[~predictions.was_short].to_numpy()
    roc_auc = (
        np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
    ) / 2
    assert len(positive_scores) >= 30 and roc_auc >= 0.8
    assert (
        (predictions.risk - predictions.was_short) ** 2
    ).mean() < predictions.was_short.var(ddof=0)


def test_future_data_does_not_leak_into_predictions(spark, folders):
    dataset = Dataset(spark, folders["sample"])
    annual_df = annual_totals(dataset)
    allowances_df = dataset["allowances"]
    perturbed_annual_df = perturb_future_values(annual_df, "total_emissions_tonnes")
    assert_tables_equal(
        *(
            predict_next_year(df, 2022).drop("actual_tonnes")
            for df in (annual_df, perturbed_annual_df)
        )
    )
    perturbed_allowances_df = perturb_future_values(allowances_df, "allocated_tonnes")
    assert_tables_equal(
        predict_shortfall_risk(allowances_df, annual_df, 2023).drop("was_short"),
        predict_shortfall_risk(perturbed_allowances_df, perturbed_annual_df, 2023).drop(
            "was_short"
        ),
    )


@pytest.mark.parametrize("examples", [20, 99, 100])
def test_model_fits_across_training_set_sizes(spark, examples):
    training_rows = [(f"p{n}", 2021, 100.0) for n in range(examples)]
    training_rows += [(f"p{n}", 2022, 49.0 + n % 3) for n in range(examples)]
    predictions_df = predict_next_year(
        create_df(spark, ANNUAL_EMISSIONS_SCHEMA, training_rows), 2022
    )
    assert all(
        20 < tonnes < 30
        for (tonnes,) in collect_sorted_rows(predictions_df, "predicted_tonnes")
    )


def test_model_logs_iteration_limit_and_clipped_predictions(spark, folders, caplog):
    annual_df = annual_totals(Dataset(spark, folders["sample"]))
    predict_next_year(annual_df, 2022, max_iterations=2, max_log_step=1e-6)
    assert (
        "limit of 2 iterations" in caplog.text
        and "predictions were held" in caplog.text
    )


def test_models_fall_back_to_baseline_without_training_data(spark):
    annual_df = create_df(
        spark,
        ANNUAL_EMISSIONS_SCHEMA,
        [("a", 2022, 5.0), ("b", 2022, 0.0), ("c", 2023, 9.0)],
    )
    assert collect_sorted_rows(predict_next_year(annual_df, 2022)) == [
        ("a", 5.0, None, 5.0)
    ]
    allowances_df = create_stored_df(spark, ALLOWANCES, [("c", 2023, 0.0, 1.0)])
    assert collect_sorted_rows(
        predict_shortfall_risk(allowances_df, annual_df, 2023)
    ) == [("c", True, 0.5)]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_models_handle_edge_case_and_empty_tables(spark, folders, tables):
    predictions_df = analysis.next_year_emissions_model(spark, folders[tables])
    assert all(
        0 < tonnes < np.inf
        for (tonnes,) in collect_sorted_rows(predictions_df, "predicted_tonnes")
    )
    risks_df = analysis.shortfall_risk_model(spark, folders[tables])
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks_df, "risk"))
    clusters_df = analysis.trajectory_clusters(spark, folders[tables])
    assert all(
        0 <= cluster < 5
        for (cluster,) in collect_sorted_rows(clusters_df, "cluster_id")
    )


def test_trajectory_clusters_are_compact_and_report_centroid_distances(
    spark, data_root
):
    folder = str(data_root / "sf0.01")
    totals = run_sql(folder, load_expected_sql("installation_totals")).to_pandas()
    trajectories = totals.pivot(
        index="installation_id", columns="year", values="tonnes"
    ).loc[:, 2014:2023]
    trajectories = trajectories[(trajectories > 0).all(axis=1)]
    assignments = analysis.trajectory_clusters(spark, folder).toPandas()
    assignments = assignments.set_index("installation_id").sort_index()
    assert list(assignments.index) == list(trajectories.index)
    assert np.allclose(assignments.mean_tonnes, trajectories.mean(axis=1))

    profiles = trajectories.div(trajectories.mean(axis=1), axis=0)
    clusters = profiles.groupby(assignments.cluster_id)
    assert np.allclose(
        assignments.distance,
        np.linalg.norm(profiles - clusters.transform("mean"), axis=1),
    )
    assert (assignments.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
    )
    assert (
        assignments.distance <= centroid_distances.min(axis=1) + 1e-9
    ).mean() >= 0.95


def test_trajectory_clustering_is_scale_invariant(spark):
    trajectories = {
        "rise": (1, 2),
        "big rise": (1000, 2000),
        "fall": (6, 3),
        "stops": (1, 0),
    }
    rows = [
        (name, year, "kiln", float(tonnes), None)
        for name, trajectory in trajectories.items()
        for year, tonnes in enumerate(trajectory, 2020)
    ]
    clusters_df = cluster_trajectories(
        create_stored_df(spark, EMISSIONS, rows), 2020, 2021
    )
    cluster_ids = dict(
        collect_sorted_rows(clusters_df, "installation_id", "cluster_id")
    )
    assert (
        cluster_ids["rise"] == cluster_ids["big rise"] != cluster_ids["fall"]
        and "stops" not in cluster_ids
    )
