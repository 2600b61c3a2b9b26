"""Households and location keywords on donor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.functions.numeric import MONEY
from givingscope.operators.containment import occurrences


def household_names(donors: DataFrame) -> DataFrame:
    """Per non-null name: the smallest name among the names sharing a street address
    with it (itself included; one step, not transitive).

    Two grouped minimums (per address, then per name): no pairs of names are formed,
    however many names share one address.
    """
    named = donors.where(F.col("family_name").isNotNull())
    pairs = named.where(F.col("address_line_1").isNotNull()).select("family_name", "address_line_1").distinct()
    addr_min = pairs.groupBy("address_line_1").agg(F.min("family_name").alias("_addr_min"))
    per_name = pairs.join(addr_min, "address_line_1").groupBy("family_name").agg(F.min("_addr_min").alias("_hh"))
    names = named.select("family_name").distinct()
    return names.join(per_name, "family_name", "left").select(
        "family_name", F.least(F.col("family_name"), F.coalesce("_hh", "family_name")).alias("household_name")
    )


def household_giving(households: DataFrame, gifts: DataFrame) -> DataFrame:
    """Gift lines and total amount per household, attached to every member name.

    Gifts are first reduced to one row per name (partial aggregates), then rolled up to
    households; lines of names outside any household are ignored.
    """
    per_name = gifts.groupBy("family_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.col("amount").cast(MONEY)).alias("_amount")
    )
    per_house = (
        households.join(per_name, "family_name")
        .groupBy("household_name")
        .agg(F.sum("_lines").alias("_h_lines"), F.sum("_amount").alias("_h_amount"))
    )
    out = households.join(per_house, "household_name", "left")
    return out.select(
        "family_name",
        "household_name",
        F.coalesce("_h_lines", F.lit(0)).cast("long").alias("household_gifts"),
        F.col("_h_amount").cast("double").alias("household_amount"),
    )


def _rules_by_substrings(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Each name with the rules whose keyword occurs in it; an empty keyword occurs in all."""
    r = rules.select(F.col("rule_no").alias("_rule"), F.col("keyword").alias("_kw"), "city", "state", "country")
    found = occurrences(profiles.select(F.col("family_name").alias("text")), r.select(F.col("_kw").alias("part")))
    return found.select(F.col("text").alias("_name"), F.col("part").alias("_kw")).join(r, "_kw")


def fill_location(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """City, state and country from the highest-numbered keyword rule whose keyword
    occurs in the donor name (case-sensitive substring); unchanged when none matches.

    ``profiles`` has one row per name. An empty keyword occurs in every non-null name.
    """
    matches = _rules_by_substrings(profiles, rules)
    best = matches.groupBy("_name").agg(
        F.max(F.struct(F.col("_rule"), F.col("city"), F.col("state"), F.col("country"))).alias("_w")
    )
    joined = profiles.join(best, profiles["family_name"] == best["_name"], "left")
    hit = F.col("_w").isNotNull()
    return joined.select(
        "family_name",
        F.when(hit, F.col("_w.city")).otherwise(profiles["city"]).alias("city"),
        F.when(hit, F.col("_w.state")).otherwise(profiles["state"]).alias("state"),
        F.when(hit, F.col("_w.country")).otherwise(profiles["country"]).alias("country"),
        F.col("_w._rule").cast("long").alias("rule_no"),
    )
