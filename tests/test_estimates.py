import pytest

from fluebook.queries import analysis
from fluebook.queries.expected import expand_subqueries, load_expected_sql
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql

EXACT_COUNTS_SQL = """
    WITH totals AS ${registered_totals}, years AS (SELECT DISTINCT country_code, year FROM totals)
    SELECT country_code, low.year AS year_min, high.year AS year_max,
           count(DISTINCT installation_id) AS installation_estimate,
           sum(tonnes) AS total_emissions_tonnes
    FROM years AS low JOIN years AS high USING (country_code) JOIN totals USING (country_code)
    WHERE totals.year BETWEEN low.year AND high.year
    GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, folders, data_root):
    return folders.get(request.param, str(data_root / "sf0.1"))


def test_approx_counts_within_tolerance_and_tonnes_exact_for_all_year_ranges(
    spark, folder
):
    actual = analysis.approx_installation_counts(spark, folder).toArrow()
    expected = run_sql(folder, expand_subqueries(EXACT_COUNTS_SQL))
    assert_tables_equal(
        *(table.drop_columns("installation_estimate") for table in (actual, expected))
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert abs(approx_row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(spark, folder):
    totals = run_sql(folder, load_expected_sql("registered_totals")).to_pandas()
    tonnes_by_group = {
        key: group.tonnes.to_numpy()
        for key, group in totals.groupby(["sector", "year"])
    }
    actual = collect_sorted_rows(analysis.approx_emission_quantiles(spark, folder))
    assert [row[:3] for row in actual] == [
        (*key, len(values)) for key, values in tonnes_by_group.items()
    ]
    for sector, year, count, *percentiles in actual:
        values = tonnes_by_group[sector, year]
        for quantile, value in zip([0.1, 0.5, 0.9, 0.99], percentiles, strict=True):
            assert value in values
            assert (values <= value).sum() >= (quantile - 0.005) * count
            assert (values < value).sum() <= (quantile + 0.005) * count
