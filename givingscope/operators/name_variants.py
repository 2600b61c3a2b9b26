"""Renaming by conditional rules and by name variants found through an email.

These are the steps of the first cleaning pass of the donor data, kept beside the
rules-table normalisation (``identity``), which renames each line on its own:

* **Disambiguation** renames a line only when its name equals the rule's raw name *and*
  its email (profile lines) or payment method (gift lines) equals the rule's. It keeps
  apart two people who share one name.
* **Propagation** uses the email rules to find the person's name variants: every name
  on a (disambiguated) profile line carrying a rule's email is a variant, and every
  profile *and gift* line under a variant takes the rule's canonical name. Gift lines
  carry no email, so this is how gifts typed under a variant follow the person.

When several rules give one key different canonical names, the smallest canonical name
wins, so the result never depends on row order.

Scale: rules and variants are reduced to one row per match key before they meet the
lines, so no join multiplies lines; the variant table has at most one row per distinct
profile name and is joined like any dimension (broadcast by the planner only when its
measured size allows, shuffle join with adaptive skew splitting otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.operators.identity import email_rules, one_profile_per_name, payment_rules


def _email_and_name_rules(rules: DataFrame) -> DataFrame:
    """Rules with both a raw name and an email: (name, email) -> canonical."""
    return (
        rules.where(F.col("raw_name").isNotNull() & F.col("raw_email").isNotNull())
        .groupBy(F.col("raw_name").alias("_dn"), F.col("raw_email").alias("_de"))
        .agg(F.min("canonical_name").alias("_dc"))
    )


def disambiguate_donors(donors: DataFrame, rules: DataFrame) -> DataFrame:
    """Profile lines renamed where both name and email equal a rule's; others unchanged."""
    r = _email_and_name_rules(rules)
    joined = donors.join(r, (donors["family_name"] == r["_dn"]) & (donors["email"] == r["_de"]), "left")
    new_name = F.coalesce(F.col("_dc"), donors["family_name"])
    return joined.select(*[new_name.alias(c) if c == "family_name" else donors[c] for c in donors.columns])


def disambiguate_gifts(gifts: DataFrame, rules: DataFrame) -> DataFrame:
    """Gift lines renamed where both name and payment method equal a rule's."""
    r = payment_rules(rules)
    joined = gifts.join(
        r, (gifts["family_name"] == r["pay_name_key"]) & (gifts["currency_type"] == r["pay_type_key"]), "left"
    )
    new_name = F.coalesce(F.col("payment_canonical"), gifts["family_name"])
    return joined.select(*[new_name.alias(c) if c == "family_name" else gifts[c] for c in gifts.columns])


def email_name_variants(donors: DataFrame, rules: DataFrame) -> DataFrame:
    """(variant, canonical): every non-null name on a profile line whose email has an
    email rule, mapped to that rule's canonical name (smallest when several)."""
    by_email = email_rules(rules)
    hits = donors.where(F.col("family_name").isNotNull()).join(
        by_email, donors["email"] == by_email["email_key"]
    )
    return hits.groupBy(F.col("family_name").alias("_variant")).agg(F.min("email_canonical").alias("_canonical"))


def apply_variants(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Lines whose name is a variant take the canonical name; others are unchanged."""
    joined = lines.join(variants, lines["family_name"] == variants["_variant"], "left")
    new_name = F.coalesce(F.col("_canonical"), lines["family_name"])
    return joined.select(*[new_name.alias(c) if c == "family_name" else lines[c] for c in lines.columns])


def propagate_email_names(donors: DataFrame, gifts: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profile and gift lines after disambiguation and email-variant propagation."""
    donors_d = disambiguate_donors(donors, rules)
    variants = email_name_variants(donors_d, rules)
    return apply_variants(donors_d, variants), _rename_gifts(gifts, rules, variants)


def _rename_gifts(gifts: DataFrame, rules: DataFrame, variants: DataFrame) -> DataFrame:
    """The gift lines of :func:`disambiguate_gifts` after :func:`apply_variants`, joined only once.

    The variants are first applied to the few names that the payment rules give.
    """
    by_payment = payment_rules(rules).withColumnRenamed("payment_canonical", "family_name")
    entries = F.collect_list(F.struct("pay_type_key", "family_name"))
    told_apart = apply_variants(by_payment, variants).groupBy(F.col("pay_name_key").alias("_variant")).agg(F.map_from_entries(entries).alias("_by_payment"))
    new_names = variants.join(told_apart, "_variant", "full")
    joined = gifts.join(new_names, gifts["family_name"] == new_names["_variant"], "left")
    new_name = F.coalesce(F.try_element_at("_by_payment", gifts["currency_type"]), "_canonical", gifts["family_name"])
    return joined.select(*[new_name.alias(c) if c == "family_name" else gifts[c] for c in gifts.columns])


def dedup_canonical(donors: DataFrame) -> DataFrame:
    """One profile per (renamed) name, with the explicit tie-breakers of
    :func:`givingscope.operators.identity.one_profile_per_name`."""
    return one_profile_per_name(donors)
