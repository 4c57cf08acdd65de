import math

import numpy as np
import pytest
from pytest import approx

from fluebook.functions.kernels import fit_huber_lines
from fluebook.operators.robust_trend import fit_robust_trend
from fluebook.operators.series import add_yoy, rolling_zscore
from fluebook.operators.trend import fit_trend
from fluebook.plans.outlook import Outlook
from fluebook.queries import trends
from fluebook.queries.expected import load_expected_sql
from tests.helpers import create_df, collect_sorted_rows, run_sql

HISTORY_SCHEMA = "country_code string, year int, total_emissions_tonnes double"
KEY_COLUMNS = ["country_code"]


def create_history_df(spark, **series):
    rows = [
        (code, 2015 + n, v)
        for code, values in series.items()
        for n, v in enumerate(values)
    ]
    return create_df(spark, HISTORY_SCHEMA, rows)


def test_forecast_extrapolates_linear_trend_for_series_with_enough_history(spark):
    history_df = create_history_df(
        spark, DE=[100, 110, 120, 130, 140], FR=[200, 195, 190, 185], IT=[1, 2, 3]
    )
    forecast = collect_sorted_rows(Outlook(horizon=2).forecast(history_df))
    expected_points = [
        ("DE", 2020, 150),
        ("DE", 2021, 160),
        ("FR", 2019, 180),
        ("FR", 2020, 175),
    ]
    assert forecast == [
        (code, year, *[approx(t)] * 3, "ols_linear")
        for code, year, t in expected_points
    ]
    assert Outlook(horizon=1, min_history=3).forecast(history_df).count() == 3
    assert Outlook(horizon=0).forecast(history_df).isEmpty()


def test_prediction_interval_widens_and_values_are_clipped_at_zero_independently(spark):
    forecast_df = Outlook(horizon=2).forecast(
        create_history_df(spark, DE=[32, 8, 4, 20], FR=[30, 20, 10, 0])
    )
    margin = 1.96 * math.sqrt(400 / 2)
    assert [row[2:5] for row in collect_sorted_rows(forecast_df)] == [
        approx((6, 0, 6 + margin)),
        approx((2, 0, 2 + margin * math.sqrt(2))),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_perfect_linear_fit_of_large_values_has_zero_stderr(spark):
    fit = fit_trend(
        create_history_df(spark, DE=[1.7e8 + 1234567.25 * n for n in range(11)]),
        KEY_COLUMNS,
    ).first()
    assert (fit.slope, fit.stderr) == (approx(1234567.25), approx(0, abs=1e-6))


def test_single_year_series_has_zero_slope(spark):
    rows = [("DE", 2020, 1.0), ("DE", 2020, 3.0), ("FR", 2020, 5.0), ("FR", 2021, None)]
    fits_df = fit_trend(create_df(spark, HISTORY_SCHEMA, rows), KEY_COLUMNS)
    assert collect_sorted_rows(fits_df) == [
        ("DE", 2, 2020, 0, 2, 0),
        ("FR", 1, 2020, 0, 5, 0),
    ]


def test_spike_is_flagged_only_when_baseline_variance_is_nonzero(spark):
    history_df = create_history_df(
        spark,
        spike=[100, 102, 101, 103, 102, 500, 105],
        steady=[100, 101, 102, 103, 104, 105],
        flat=[100, 100, 100, 100, 500],
    )
    assert collect_sorted_rows(Outlook().anomalies(history_df)) == [
        ("spike", 2020, 500, approx(390.196078), approx(228.639629), "critical")
    ]
    low_threshold_anomalies = collect_sorted_rows(
        Outlook(threshold=2.0).anomalies(history_df), "country_code", "year", "severity"
    )
    assert low_threshold_anomalies == [
        ("spike", 2020, "critical"),
        ("steady", 2018, "warning"),
    ]


def test_increase_from_zero_is_scored_but_excluded_from_baseline(spark):
    history_df = create_history_df(spark, DE=[100, 200, 0, 50, 100])
    scores = [
        score
        for _, score in collect_sorted_rows(
            rolling_zscore(history_df, KEY_COLUMNS), "year", "z_score"
        )
    ]
    assert scores == [None, None, None, math.inf, approx(math.sqrt(0.5))]
    with pytest.raises(ValueError):
        rolling_zscore(history_df, KEY_COLUMNS, window=1)


@pytest.mark.parametrize(
    ("carry", "changes"), [(True, [None, 0, 50]), (False, [None] * 3)]
)
def test_yoy_handles_custom_columns_with_null_values_and_keys(spark, carry, changes):
    rows = [
        (None, 1, 1.0),
        (None, 2, 2.0),
        ("a", 1, 100.0),
        ("a", 2, None),
        ("a", 9, 150.0),
    ]
    series_df = create_df(spark, "site string, period int, cost double", rows)
    yoy_df = add_yoy(series_df, ["site"], "cost", "period", carry_forward=carry)
    sorted_rows = collect_sorted_rows(yoy_df, "site", "period", "cost_yoy_pct")
    assert [change for _, _, change in sorted_rows] == [None, None, *changes]


def huber_loss(residuals, delta):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= delta,
        abs_residuals**2 / 2,
        delta * (abs_residuals - delta / 2),
    ).sum(axis=-1)


def find_min_huber_loss(years, values, delta):
    """Find the minimum Huber loss by nested coarse-to-fine grid search over slope and intercept."""
    grid = np.linspace(-1, 1, 9)
    x = years - years.mean()
    slope = 0.0
    slope_radius = np.ptp(values) + 1
    for _ in range(24):
        slopes = slope + slope_radius * grid
        detrended = values - slopes[:, None] * x
        intercept = np.median(detrended, axis=1)
        intercept_radius = np.ptp(detrended) + 1
        for _ in range(24):
            intercepts = intercept[:, None] + intercept_radius * grid
            losses = huber_loss(detrended[:, None, :] - intercepts[:, :, None], delta)
            intercept = intercepts[np.arange(len(grid)), losses.argmin(axis=1)]
            intercept_radius = intercept_radius / 4
        slope = slopes[losses.min(axis=1).argmin()]
        slope_radius = slope_radius / 4
    return losses.min()


def assert_optimal_huber_fit(years, values, fit):
    delta, slope, intercept, loss = fit
    assert delta == approx(max(1, 2 * np.median(np.abs(values - np.median(values)))))
    assert loss == approx(
        huber_loss(values - intercept - slope * years, delta), rel=1e-6, abs=1e-4
    )
    assert loss <= find_min_huber_loss(years, values, delta) * 1.0001 + 1e-4


def test_huber_fit_is_optimal_for_constant_series_outliers_and_large_values():
    rng = np.random.default_rng(1)
    years = np.array([1999.0, 2005, 2006, 2007, 2010, 2011, 2099])
    spikes = rng.normal(size=(60, 7)) * 10.0 ** rng.integers(0, 9, (60, 7))
    values = 1000 + spikes * (rng.random((60, 7)) < np.linspace(0, 1, 60)[:, None])
    for num_years in (4, 7):
        fits = fit_huber_lines(
            np.tile(years[:num_years], (60, 1)), values[:, :num_years]
        )
        for series, fit in zip(values[:, :num_years], fits, strict=True):
            assert_optimal_huber_fit(years[:num_years], series, fit)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_robust_trend_is_optimal_for_every_series_with_enough_history(
    spark, folders, tables
):
    totals_pdf = run_sql(
        folders[tables], load_expected_sql("installation_totals")
    ).to_pandas()
    series = {
        key: group
        for key, group in totals_pdf.groupby("installation_id")
        if len(group) >= 4
    }
    fits = collect_sorted_rows(trends.robust_trend_fit(spark, folders[tables]))
    assert [fit[:2] for fit in fits] == [
        (key, len(group)) for key, group in series.items()
    ]
    for key, _, *fit in fits:
        assert_optimal_huber_fit(
            series[key].year.to_numpy(), series[key].tonnes.to_numpy(), fit
        )


def test_robust_trend_is_insensitive_to_single_outlier(spark):
    history_df = create_history_df(
        spark, DE=[100, 110, 120, 130, 140, 150_000, 160, 170, 180]
    )
    assert fit_trend(history_df, KEY_COLUMNS).first().slope > 2000
    assert fit_robust_trend(history_df, KEY_COLUMNS).first().slope == approx(
        10, abs=1.5
    )
