"""One spelling for the states, countries and postal codes of donor profiles."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Postal abbreviations of the US states and the District of Columbia.
US_STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts",
    "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri", "MT": "Montana",
    "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico",
    "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina", "SD": "South Dakota",
    "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia", "WA": "Washington",
    "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}
# Postal abbreviations of the Canadian provinces and territories.
CANADIAN_PROVINCES = {
    "AB": "Alberta", "BC": "British Columbia", "MB": "Manitoba", "NB": "New Brunswick",
    "NL": "Newfoundland and Labrador", "NS": "Nova Scotia", "NT": "Northwest Territories", "NU": "Nunavut",
    "ON": "Ontario", "PE": "Prince Edward Island", "QC": "Quebec", "SK": "Saskatchewan", "YT": "Yukon",
}
COUNTRIES = {"US": "US", "USA": "US", "UNITED STATES": "US", "CA": "CA", "CAN": "CA", "CANADA": "CA"}


def _looked_up(table: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for x in chain(*table.items())]), key)


def _trimmed(name: str) -> Column:
    """Text without outer white space; null when nothing is left."""
    return F.nullif(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""), F.lit(""))


def standard_locations(profiles: DataFrame) -> DataFrame:
    """Each profile's name with its state and country as codes and its postal code filled up.

    States and provinces are known by abbreviation or English name in any case; others give
    null. A missing country follows from the state. US postal codes lose their four-digit
    suffix and regain their leading zeros.
    """
    codes = US_STATES | CANADIAN_PROVINCES
    by_text = {code: code for code in codes} | {name.upper(): code for code, name in codes.items()}
    of_state = {code: "US" for code in US_STATES} | {code: "CA" for code in CANADIAN_PROVINCES}
    coded = profiles.select(
        "family_name",
        _looked_up(by_text, F.upper(_trimmed("state"))).alias("state_code"),
        _trimmed("country").alias("country"),
        _trimmed("postal_code").alias("postal"),
    )
    country = F.coalesce(_looked_up(COUNTRIES, F.upper("country")), F.col("country"), _looked_up(of_state, F.col("state_code")))
    short = F.regexp_replace("postal", r"(?<=[0-9])-[0-9]{4}$", "")
    filled = F.when(short.rlike("^[0-9]{1,4}$"), F.lpad(short, 5, "0")).otherwise(short)
    return coded.withColumn("country_code", country).select(
        "family_name",
        "state_code",
        "country_code",
        F.when(F.col("country_code") == "US", filled).otherwise(F.col("postal")).alias("postal_code"),
    )
