"""Change analysis for emission totals: year-over-year breakdown, anomaly drivers, rank changes.

Each function takes ``annual_df``, the output of ``marts.registered_totals``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, lit

from fluebook.functions.ratios import percent_of
from fluebook.operators.ranking import compute_exact_ranks, top_per_group
from fluebook.operators.series import TOTAL, series_window
from fluebook.plans.marts import TOP_EMITTER_COUNT, rank_emitters, totals_by
from fluebook.plans.outlook import Outlook
from fluebook.sources.scratch import materialize
from fluebook.tables import INSTALLATION_YEAR_KEY

_COUNTRY_YEAR_KEY = ["country_code", "year"]


def yoy_decomposition(annual_df: DataFrame) -> DataFrame:
    """Break down each country's change by entering, exiting and continuing installations.

    The change is measured against the country's previous reported year. Installations are first
    aggregated into cohorts with the same current, previous and next reported year, so the
    country-level windows run on a small table.
    """
    installation_window = series_window(["installation_id"])
    cohorts_df = (
        annual_df.withColumns(
            {
                "own_previous": lag("year").over(installation_window),
                "own_next": lead("year").over(installation_window),
                "change": col(TOTAL) - lag(TOTAL).over(installation_window),
            }
        )
        .groupBy(*_COUNTRY_YEAR_KEY, "own_previous", "own_next")
        .agg(
            F.count("*").alias("size"),
            F.sum(TOTAL).alias("tonnes"),
            F.sum("change").alias("change"),
        )
    )
    asc_window = series_window(["country_code"])
    desc_window = Window.partitionBy("country_code").orderBy(desc("year"))
    cohorts_df = cohorts_df.withColumns(
        {
            "previous_year": F.max("year").over(
                asc_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
            "next_year": F.min("year").over(
                desc_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    # Emit two rows per cohort, as it affects both its own year and the country's next reported year.
    roles_df = cohorts_df.selectExpr(
        "country_code",
        "size",
        "tonnes",
        "change",
        """stack(2,
            year, previous_year, if(own_previous = previous_year, 'continuing', 'entered'),
            next_year, year, if(own_next = next_year, 'staying', 'left')
        ) AS (year, previous_year, role)""",
    ).dropna(subset=["year", "previous_year"])
    components_df = roles_df.groupBy(*_COUNTRY_YEAR_KEY, "previous_year").agg(
        expr("sum(if(role = 'entered', size, 0)) AS entered_count"),
        expr("sum(if(role = 'entered', tonnes, 0)) AS entered_tonnes"),
        expr("sum(if(role = 'left', size, 0)) AS left_count"),
        expr("sum(if(role = 'left', tonnes, 0)) AS left_tonnes"),
        expr("sum(if(role = 'continuing', change, 0)) AS continuing_change_tonnes"),
    )
    total_change = expr("entered_tonnes - left_tonnes + continuing_change_tonnes")
    return components_df.withColumn("change_tonnes", total_change)


def anomaly_drivers(
    annual_df: DataFrame, count: int = 5, outlook: Outlook = Outlook()
) -> DataFrame:
    """Return the top ``count`` installations by absolute change per anomalous country-year.

    ``share_pct`` is the installation's share of the country's total change. A missing year counts
    as 0 tonnes.
    """
    annual_df = materialize(
        annual_df.select(*INSTALLATION_YEAR_KEY, "country_code", TOTAL)
    )
    country_totals_df = totals_by(annual_df, "country_code")
    country_window = series_window(["country_code"])
    yoy_df = country_totals_df.select(
        *_COUNTRY_YEAR_KEY,
        lag("year").over(country_window).alias("previous_year"),
        (col(TOTAL) - lag(TOTAL).over(country_window)).alias("country_change"),
    )
    flagged_df = yoy_df.join(
        outlook.anomalies(country_totals_df), _COUNTRY_YEAR_KEY, "left_semi"
    )
    signed_years_df = materialize(
        flagged_df.selectExpr(
            "*", "stack(2, year, 1, previous_year, -1) AS (reported_year, sign)"
        )
    )
    changes_df = (
        annual_df.withColumnRenamed("year", "reported_year")
        .join(signed_years_df, ["country_code", "reported_year"])
        .groupBy(
            *_COUNTRY_YEAR_KEY, "previous_year", "country_change", "installation_id"
        )
        .agg(F.sum(col("sign") * col(TOTAL)).alias("change_tonnes"))
    )
    drivers_df = top_per_group(
        changes_df,
        _COUNTRY_YEAR_KEY,
        F.abs("change_tonnes"),
        "installation_id",
        count,
        "driver_rank",
    )
    share = percent_of(col("change_tonnes"), col("country_change")).alias("share_pct")
    return drivers_df.select(
        *_COUNTRY_YEAR_KEY,
        "driver_rank",
        "previous_year",
        "installation_id",
        "change_tonnes",
        share,
    )


def top_emitter_movement(
    annual_df: DataFrame, count: int = TOP_EMITTER_COUNT
) -> DataFrame:
    """Return each year's top emitters with their prior-year rank, even if it exceeds ``count``.

    ``cumulative_share_pct`` is the running share of the year's total, in rank order.
    """
    annual_df = materialize(annual_df.select(*INSTALLATION_YEAR_KEY, TOTAL))
    year_totals_df = annual_df.groupBy("year").agg(F.sum(TOTAL).alias("year_tonnes"))
    top_emitters_df = materialize(
        rank_emitters(annual_df, count).join(year_totals_df, "year")
    )

    prior_keys_df = top_emitters_df.selectExpr("installation_id", "year - 1 AS year")
    prior_df = annual_df.join(prior_keys_df, INSTALLATION_YEAR_KEY, "left_semi")
    prior_ranks_df = compute_exact_ranks(
        prior_df, annual_df, "year", TOTAL, "installation_id"
    ).selectExpr("installation_id", "year + 1 AS year", "rank AS previous_rank")
    running_total = F.sum(TOTAL).over(
        Window.partitionBy("year").orderBy("rank_in_year")
    )
    return top_emitters_df.join(prior_ranks_df, INSTALLATION_YEAR_KEY, "left").select(
        *INSTALLATION_YEAR_KEY,
        TOTAL,
        "rank_in_year",
        "previous_rank",
        coalesce(col("previous_rank") > count, lit(True)).alias("is_entrant"),
        percent_of(running_total, col("year_tonnes")).alias("cumulative_share_pct"),
    )
