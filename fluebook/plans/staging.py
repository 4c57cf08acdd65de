"""Staging layer: raw tables with standardized names, surrogate keys and dimension attributes.

The five models are defined in SQL so that one definition serves both as a catalog view and, via
``build_staging_model``, as a DataFrame over arbitrary inputs.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fluebook.functions.text import surrogate_key_sql
from fluebook.operators.skew import salted_join
from fluebook.tables import REPORT_KEY

_EMISSION_ID = surrogate_key_sql("installation_id", "year", "activity_type")
_ALLOWANCE_ID = surrogate_key_sql("installation_id", "year")

# Placeholders refer to raw tables or to models defined earlier. The joined models compute surrogate
# keys after the join because hashes do not compress and would triple the shuffle size.
MODELS = {
    "stg_installations": """
        SELECT installation_id, name AS installation_name, country_code, sector,
               latitude, longitude, _loaded_at AS loaded_at
        FROM {installations}
    """,
    "stg_emissions": f"""
        SELECT {_EMISSION_ID} AS emission_id, installation_id, year, activity_type,
               verified_tonnes, reporting_date, _loaded_at AS loaded_at
        FROM {{emissions}}
    """,
    "stg_allowances": f"""
        SELECT {_ALLOWANCE_ID} AS allowance_id, installation_id, year,
               allocated_tonnes, surrendered_tonnes, _loaded_at AS loaded_at
        FROM {{allowances}}
    """,
    "int_emissions_joined": f"""
        SELECT {_EMISSION_ID} AS emission_id, installation_id, installation_name, sector,
               country_code, country_name, population, year, activity_type, verified_tonnes
        FROM {{stg_installations}}
        LEFT JOIN {{country_codes}} USING (country_code)
        JOIN {{stg_emissions}} USING (installation_id)
    """,
    "int_allowances_net": f"""
        SELECT {_ALLOWANCE_ID} AS allowance_id, installation_id, country_code, sector, year,
               allocated_tonnes, surrendered_tonnes,
               allocated_tonnes - surrendered_tonnes AS net_position
        FROM {{stg_installations}}
        JOIN {{stg_allowances}} USING (installation_id)
    """,
}


def get_model_dependencies(name: str) -> set[str]:
    """Return the raw tables and models that model ``name`` directly depends on."""
    return {field for _, field, _, _ in Formatter().parse(MODELS[name]) if field}


def build_staging_model(name: str, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build model ``name`` as a DataFrame, accessing only the raw tables it depends on."""
    if name not in MODELS:
        return raw_tables[name]
    inputs = {
        dep: build_staging_model(dep, raw_tables)
        for dep in get_model_dependencies(name)
    }
    spark = next(iter(inputs.values())).sparkSession
    return spark.sql(MODELS[name], **inputs)


def emissions_joined(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of ``int_emissions_joined``, with the largest carriers spread over many tasks.

    The view does without that, because finding them would cost every filtered query a full scan.
    """
    installations_df = build_staging_model("stg_installations", raw_tables).drop(
        "latitude", "longitude", "loaded_at"
    )
    joined_df = salted_join(
        raw_tables["emissions"],
        installations_df,
        ["installation_id"],
        spread_by=REPORT_KEY,
    )
    # Broadcast the lookup table, which has only one row per country.
    enriched_df = joined_df.join(
        broadcast(raw_tables["country_codes"]), "country_code", "left"
    )
    keyed_df = enriched_df.withColumn("emission_id", expr(_EMISSION_ID))
    return keyed_df.select(
        build_staging_model("int_emissions_joined", raw_tables).columns
    )
