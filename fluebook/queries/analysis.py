"""Cross-installation analyses: compliance, peer comparisons, sites and ML models."""

from pyspark.sql import DataFrame, SparkSession

from fluebook.learning import next_year, shortfall_risk, trajectories
from fluebook.operators import enrich
from fluebook.plans import attribution, compliance, estimates, marts, sites
from fluebook.queries.models import annual_totals
from fluebook.sources.dataset import Dataset


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum allowance accounts' allocated, surrendered and verified tonnes per sector and year."""
    dataset = Dataset(spark, data_dir)
    totals_df = marts.installation_totals(dataset["emissions"])
    accounts_df = marts.allowances_with_verified(dataset["allowances"], totals_df)
    enriched_df = marts.join_installations(accounts_df, dataset["installations"])
    return enrich.sector_rollup(enriched_df, *compliance.MEASURES)


def sector_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's tonnes per capita, based on the country's population."""
    dataset = Dataset(spark, data_dir)
    return marts.sector_per_capita(
        marts.sector_trends(annual_totals(dataset)), dataset["country_codes"]
    )


def installation_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compliance gap, shortfall and status per installation and year."""
    dataset = Dataset(spark, data_dir)
    return compliance.installation_compliance(
        dataset["allowances"], dataset["emissions"], dataset["installations"]
    )


def allowance_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running allowance balance and required purchases per installation and year."""
    return compliance.allowance_bank(Dataset(spark, data_dir)["allowances"])


def emissions_as_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sector totals using each installation's sector and country as of the emission year."""
    dataset = Dataset(spark, data_dir)
    return attribution.emissions_as_registered(
        dataset["emissions"], dataset["installation_extracts"]
    )


def approx_installation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting installations per country and year range."""
    return estimates.installation_counts_by_range(
        annual_totals(Dataset(spark, data_dir))
    )


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of installation emissions per sector and year."""
    return estimates.size_percentiles(annual_totals(Dataset(spark, data_dir)))


def industrial_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group installations into sites: connected components of neighbours within 200 metres."""
    dataset = Dataset(spark, data_dir)
    return sites.industrial_sites(dataset["installations"], dataset["emissions"])


def next_year_emissions_model(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Predict each installation's total for ``year`` from prior years, alongside the actual."""
    return next_year.predict_next_year(
        annual_totals(Dataset(spark, data_dir)), year - 1
    )


def shortfall_risk_model(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Predict each installation's shortfall risk for ``year``, training on prior years."""
    dataset = Dataset(spark, data_dir)
    return shortfall_risk.predict_shortfall_risk(
        dataset["allowances"], annual_totals(dataset), year
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installations into five groups by their emission trajectory from 2014 to 2023."""
    return trajectories.cluster_trajectories(
        Dataset(spark, data_dir)["emissions"], 2014, 2023
    )
