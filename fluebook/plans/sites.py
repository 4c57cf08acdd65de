"""Identify industrial sites: large emitters registered as several small nearby installations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fluebook.operators.proximity import group_nearby
from fluebook.operators.skew import salted_join
from fluebook.sources.scratch import materialize


def industrial_sites(
    installations_df: DataFrame, emissions_df: DataFrame, radius_metres: float = 200.0
) -> DataFrame:
    """Assign each installation to a site, with the site's size and total tonnes across all years.

    ``site_id`` is the smallest installation id in the site. An installation without valid
    coordinates, or at the placeholder (0, 0), forms its own site.
    """
    geocoded_df = installations_df.filter("latitude != 0 OR longitude != 0")
    totals_df = emissions_df.groupBy("installation_id").agg(
        F.sum("verified_tonnes").alias("tonnes")
    )
    members_df = materialize(
        installations_df.select("installation_id")
        .join(
            group_nearby(geocoded_df, "installation_id", radius_metres),
            "installation_id",
            "left",
        )
        .join(totals_df, "installation_id", "left")
        .fillna({"tonnes": 0.0})
    )
    grouped_df = members_df.filter("group IS NOT NULL")
    sites_df = materialize(
        grouped_df.groupBy("group").agg(
            F.min("installation_id").alias("site_id"),
            count("*").alias("site_size"),
            F.sum("tonnes").alias("site_tonnes"),
        )
    )
    singletons_df = members_df.filter("group IS NULL").selectExpr(
        "installation_id",
        "installation_id AS site_id",
        "1L AS site_size",
        "tonnes AS site_tonnes",
    )
    sizes_df = sites_df.selectExpr("group", "site_size AS count")
    joined_df = salted_join(
        grouped_df, sites_df, ["group"], spread_by=["installation_id"], counts=sizes_df
    )
    return joined_df.select(*singletons_df.columns).unionByName(singletons_df)
