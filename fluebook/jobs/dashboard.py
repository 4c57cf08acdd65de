"""Query the dashboard pages from the marts of a stored warehouse. No raw table is read."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluebook import tables
from fluebook.plans import reports
from fluebook.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each page to its sort columns.
PAGES = {
    "overview_kpis": ["latest_year"],
    "latest_year_by_country": ["country_code"],
    "sector_deep_dive": ["sector", "year"],
    "compliance_slice": ["country_code", "year"],
    "top_emitters_for_year": ["rank_in_year"],
    "country_timeline": ["series", "year", "country_code"],
}


def query_pages(
    warehouse: Warehouse,
    filters: reports.Selection,
    top_year: int | None = None,
    timeline_country: str | None = None,
) -> dict[str, DataFrame]:
    """Return a sorted DataFrame for each page. Logs a warning if the warehouse is empty.

    The top emitters page uses ``top_year`` (default: latest) and the timeline uses
    ``timeline_country`` (default: all). The overview and the map apply only the year filter.
    """
    countries = warehouse.read(tables.COUNTRY_MART)
    read = warehouse.read
    stored_years = tuple(countries.agg(F.min("year"), F.max("year")).first())
    if None in stored_years:
        logger.warning("%s holds no data; run a refresh first", warehouse.folder.path)
        stored_years = reports.DEFAULT_YEARS
    years = filters.years or stored_years
    outlook_dfs = map(read, tables.FORECAST_AND_ANOMALY_MARTS)
    page_dfs = [
        reports.overview_kpis(countries, [years]),
        reports.latest_year_by_country(countries, years),
        reports.sector_deep_dive(read(tables.SECTOR_MART), filters),
        reports.compliance_slice(read(tables.COMPLIANCE_MART), filters),
        reports.top_emitters_for_year(read(tables.TOP_EMITTER_MART), top_year),
        reports.country_timeline(countries, *outlook_dfs, timeline_country),
    ]
    return {
        page: df.orderBy(*PAGES[page]) for page, df in zip(PAGES, page_dfs, strict=True)
    }
