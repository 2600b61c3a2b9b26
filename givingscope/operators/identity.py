"""Identity resolution: canonical donor names from a rules table, one profile per
donor, and lists of lines or profiles that look like the same person.

Rules table (``name_lookup``): ``raw_name -> canonical_name``, optionally restricted to an
email (``raw_email``) or, for gifts, to a payment method (``payment_type``). Matching is
exact text. When several rules of one kind match, the smallest canonical name (by code
point) wins, so the outcome never depends on row order.

Scale: each rule kind is first reduced to one row per match key (an aggregate), so the
joins against the large tables never multiply rows. The reduced rules are small and the
planner broadcasts them when their measured size is under the broadcast threshold
(adaptive execution re-checks it at runtime); above it the same joins run as shuffle
joins, where adaptive skew handling splits a very frequent donor name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions.text import first_row_by
from givingscope.schemas import PROFILE_COLUMNS

# Tie-breakers for keeping one profile per canonical name, in priority order
# (each ascending, nulls last).
PROFILE_ORDER = [
    "email",
    "address_line_1",
    "city",
    "state",
    "postal_code",
    "donor_type",
    "address_line_2",
    "country",
]


def name_rules(rules: DataFrame) -> DataFrame:
    """Rules keyed by name alone (no email condition): name_key -> name_canonical."""
    return (
        rules.where(F.col("raw_email").isNull() & F.col("raw_name").isNotNull())
        .groupBy(F.col("raw_name").alias("name_key"))
        .agg(F.min("canonical_name").alias("name_canonical"))
    )


def email_rules(rules: DataFrame) -> DataFrame:
    """Rules keyed by email, whatever the name: email_key -> email_canonical."""
    return (
        rules.where(F.col("raw_email").isNotNull())
        .groupBy(F.col("raw_email").alias("email_key"))
        .agg(F.min("canonical_name").alias("email_canonical"))
    )


def payment_rules(rules: DataFrame) -> DataFrame:
    """Rules keyed by (name, payment method): applied to gift lines."""
    return (
        rules.where(F.col("payment_type").isNotNull() & F.col("raw_name").isNotNull())
        .groupBy(F.col("raw_name").alias("pay_name_key"), F.col("payment_type").alias("pay_type_key"))
        .agg(F.min("canonical_name").alias("payment_canonical"))
    )


def gift_rules(rules: DataFrame) -> DataFrame:
    """Both kinds of rules for gift lines in one row for each raw name, so that the lines are joined once:
    ``gift_name_key``, ``by_name`` (canonical name) and ``by_payment`` (canonical names by payment method)."""
    by_name = name_rules(rules).select(F.col("name_key").alias("gift_name_key"), F.col("name_canonical").alias("by_name"))
    entries = F.collect_list(F.struct("pay_type_key", "payment_canonical"))
    by_payment = payment_rules(rules).groupBy(F.col("pay_name_key").alias("gift_name_key")).agg(F.map_from_entries(entries).alias("by_payment"))
    return by_name.join(by_payment, "gift_name_key", "full")


def canonical_donor_names(donors: DataFrame, rules: DataFrame) -> DataFrame:
    """Every donor line with ``family_name`` replaced by its canonical name.

    Email rules take precedence over name rules; names without a rule are kept.
    """
    by_name = name_rules(rules)
    by_email = email_rules(rules)
    joined = donors.join(by_name, donors["family_name"] == by_name["name_key"], "left").join(
        by_email, donors["email"] == by_email["email_key"], "left"
    )
    new_name = F.coalesce("email_canonical", "name_canonical", donors["family_name"])
    others = [c for c in donors.columns if c != "family_name"]
    return joined.select(*[new_name.alias("family_name") if c == "family_name" else donors[c] for c in ["family_name", *others]])


def one_profile_per_name(donors: DataFrame) -> DataFrame:
    """One row per ``family_name`` (nulls form one group): the row with the smallest
    email, nulls last, then the other profile columns as tie-breakers.

    Runs as a partial aggregate (smallest row struct per name), not a window.
    """
    picked = donors.groupBy("family_name").agg(first_row_by(PROFILE_ORDER, []).alias("r"))
    return picked.select(
        *[
            F.col("family_name") if c == "family_name" else F.col(f"r.k{PROFILE_ORDER.index(c)}.value").alias(c)
            for c in PROFILE_COLUMNS
        ]
    )


def normalize_donors(donors: DataFrame, rules: DataFrame) -> DataFrame:
    """Canonical names by the rules table, then one profile row per canonical name."""
    return one_profile_per_name(canonical_donor_names(donors.select(*PROFILE_COLUMNS), rules))


def profile_history(donors: DataFrame, rules: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of each canonical donor's profile, with the time in which it was valid.

    A line counts at the ``last_modified`` of its file; lines of unknown files and without a name are left out.
    Of a name's lines at one instant the one counts that :func:`one_profile_per_name` keeps. A version lasts
    until the first export with another profile. Exports of a name go through a window, not its lines.
    """
    dated = canonical_donor_names(donors, rules).where("family_name is not null").join(files.select("file_name", "last_modified"), "file_name")
    picked = dated.groupBy("family_name", F.col("last_modified").alias("valid_from")).agg(first_row_by(PROFILE_ORDER, []).alias("r"))
    others = [column for column in PROFILE_COLUMNS if column != "family_name"]
    profile = F.struct(*[F.col(f"r.k{PROFILE_ORDER.index(column)}.value").alias(column) for column in others])
    in_time = Window.partitionBy("family_name").orderBy("valid_from")
    exports = picked.select("family_name", "valid_from", profile.alias("profile"))
    seen = exports.select("*", F.lag("profile").over(in_time).alias("before"), F.row_number().over(in_time).alias("place"))
    versions = seen.where((F.col("place") == 1) | ~F.col("profile").eqNullSafe(F.col("before")))
    return versions.select("family_name", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *[f"profile.{column}" for column in others])


def normalize_transactions(gifts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every gift line with ``family_name`` replaced by its canonical name.

    Payment rules (name and payment method) take precedence over name rules. No line is
    dropped, merged or duplicated: each rule kind has one row per match key.
    """
    by_name = gift_rules(rules)
    joined = gifts.join(by_name, gifts["family_name"] == by_name["gift_name_key"], "left")
    new_name = F.coalesce(F.try_element_at("by_payment", gifts["currency_type"]), "by_name", gifts["family_name"])
    return joined.select(*[new_name.alias(c) if c == "family_name" else gifts[c] for c in gifts.columns])


def _repeated_keys(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Distinct non-null key values that occur on more than one row, with a true flag.

    A grouped count: partial counts are combined before the shuffle, so a very common
    key costs one small row per task.
    """
    return (
        df.select(key.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .count()
        .where(F.col("count") > 1)
        .select(name, F.lit(True).alias(f"{name}_shared"))
    )


def flag_shared(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose value in any of ``columns`` (each on its own, exact, nulls never
    match) also occurs on another row. Every flagged row is returned once, unchanged."""
    out = df
    flags = []
    for i, c in enumerate(columns):
        keys = _repeated_keys(df, F.col(c), f"_key{i}")
        out = out.join(keys, out[c] == keys[f"_key{i}"], "left").drop(f"_key{i}")
        flags.append(F.coalesce(F.col(f"_key{i}_shared"), F.lit(False)))
    cond = flags[0]
    for f in flags[1:]:
        cond = cond | f
    return out.where(cond).select(*df.columns)


def rows_sharing(df: DataFrame, key: Column, nulls_match: bool = False) -> DataFrame:
    """Rows whose ``key`` value occurs on at least one other row.

    With ``nulls_match`` a null key counts as equal to other null keys; otherwise rows
    with a null key never qualify.
    """
    keyed = df.withColumn("_row_key", key)
    counts = keyed.groupBy("_row_key").count().where(F.col("count") > 1).select(F.col("_row_key").alias("_dup_key"))
    if nulls_match:
        cond = keyed["_row_key"].eqNullSafe(counts["_dup_key"])
    else:
        counts = counts.where(F.col("_dup_key").isNotNull())
        cond = keyed["_row_key"] == counts["_dup_key"]
    return keyed.join(counts, cond, "left_semi").drop("_row_key")


def rule_conflicts(rules: DataFrame) -> DataFrame:
    """Match keys of the rules table that lead to more than one canonical name.

    Kinds: ``name`` (raw_name of rules without email), ``email`` (raw_email), ``payment``
    ((raw_name, payment_type)). Columns outside a kind's key are null.
    """
    distinct = rules.select("raw_name", "canonical_name", "raw_email", "payment_type").distinct()
    null = F.lit(None).cast("string")

    def conflicts(kind, cond, raw_name, raw_email, payment_type):
        keyed = distinct.where(cond).select(
            F.lit(kind).alias("kind"),
            raw_name.alias("raw_name"),
            raw_email.alias("raw_email"),
            payment_type.alias("payment_type"),
            "canonical_name",
        )
        return (
            keyed.groupBy("kind", "raw_name", "raw_email", "payment_type")
            .agg(F.countDistinct("canonical_name").alias("canonical_names"))
            .where(F.col("canonical_names") > 1)
        )

    return (
        conflicts("name", F.col("raw_email").isNull(), F.col("raw_name"), null, null)
        .unionByName(conflicts("email", F.col("raw_email").isNotNull(), null, F.col("raw_email"), null))
        .unionByName(
            conflicts("payment", F.col("payment_type").isNotNull(), F.col("raw_name"), null, F.col("payment_type"))
        )
    )
