"""Jobs of identity resolution and review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.functions.text import email_key, is_blank
from givingscope.operators import gifts, graph, households, identity, ids, locations, name_matching, name_patterns, name_variants
from givingscope.plans.chain import DonorChain
from givingscope.schemas import GIFT_COLUMNS, PROFILE_COLUMNS
from givingscope.sources.versions import Load
from givingscope.sources.warehouse import export_csv, export_location

SHARED_COLUMNS = ["family_name", "email", "address_line_1"]


def donors_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised profiles still sharing a name, email or street address with another
    profile, for human review; written as ``donors_duplicates``."""
    chain = DonorChain(spark, source_dir)
    flagged = identity.flag_shared(chain.donors_norm, SHARED_COLUMNS)
    return chain.write(flagged, "donors_duplicates")


def donors_duplicates_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw donor lines sharing a name, email or street address with another line."""
    lines = DonorChain(spark, source_dir).tables.donor_records.select(*PROFILE_COLUMNS, "file_name")
    return identity.flag_shared(lines, SHARED_COLUMNS)


def dq_rule_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule match keys that lead to more than one canonical name."""
    return identity.rule_conflicts(DonorChain(spark, source_dir).tables.name_lookup)


def chained_name_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final canonical name and hop count of every name rule, following chains."""
    rules = DonorChain(spark, source_dir).tables.name_lookup
    edges = rules.where(F.col("raw_email").isNull() & F.col("payment_type").isNull())
    return graph.resolve_chains(edges)


def donor_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names grouped into people or households through shared emails and addresses,
    transitively; each group named by its smallest name."""
    lines = DonorChain(spark, source_dir).tables.donor_records
    named = lines.where(F.col("family_name").isNotNull())
    by_email = graph.star_edges(named.select("family_name", email_key("email").alias("k")), "k", "family_name")
    by_addr = graph.star_edges(named.select("family_name", F.col("address_line_1").alias("k")), "k", "family_name")
    comps = graph.connected_components(named, by_email.unionByName(by_addr), node="family_name")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        "family_name", F.col("component").alias("component_name"), F.col("component_size").cast("long")
    )


def consolidate_household(spark: SparkSession, source_dir: str) -> DataFrame:
    """One household name per donor name sharing a street address, with the
    household's gift lines and total."""
    chain = DonorChain(spark, source_dir)
    houses = households.household_names(chain.tables.donor_records)
    return households.household_giving(houses, chain.tables.gift_records)


def fill_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, state and country of normalised profiles overwritten by location keywords."""
    chain = DonorChain(spark, source_dir)
    return households.fill_location(chain.donors_norm, chain.tables.location_hints)


def donors_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines without exact repeats across the nine profile columns."""
    return DonorChain(spark, source_dir).tables.donor_records.select(*PROFILE_COLUMNS).distinct()


def dup_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines whose lower-cased name occurs on more than one line (nulls equal)."""
    lines = DonorChain(spark, source_dir).tables.donor_records
    return identity.rows_sharing(lines, F.lower("family_name"), nulls_match=True).select(
        "family_name", "email", "address_line_1", "state", "file_name"
    )


def dup_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines whose lower-cased, non-null email occurs on more than one line."""
    lines = DonorChain(spark, source_dir).tables.donor_records
    return identity.rows_sharing(lines, F.lower("email")).select("family_name", "email", "address_line_1", "file_name")


def dup_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines whose exact, non-null street address occurs on more than one line."""
    lines = DonorChain(spark, source_dir).tables.donor_records
    return identity.rows_sharing(lines, F.col("address_line_1")).select(
        "family_name", "email", "address_line_1", "file_name"
    )


def donor_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense pseudonymous ids D0.. by code-point order of the base-metric donor names."""
    return ids.donor_ids(DonorChain(spark, source_dir).base_metrics)


def transactions_with_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed normalised gifts of known donors with their donor id."""
    chain = DonorChain(spark, source_dir)
    return _transactions_with_id(chain)


def _transactions_with_id(chain: DonorChain) -> DataFrame:
    id_map = ids.donor_ids(chain.base_metrics)
    return chain.typed_norm.join(id_map, "family_name").select(
        "donor_id", "family_name", "gift_ts", "amount", "currency_type", "recurring"
    )


def anonymized_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor metrics keyed by donor id, without names or contact details; exported as
    CSV with a header."""
    chain = DonorChain(spark, source_dir)
    base = chain.write(chain.base_metrics, "donor_base_metrics")
    id_map = ids.donor_ids(base)
    out = base.join(id_map, "family_name").select(
        "donor_id",
        "state",
        "country",
        "monetary",
        "frequency",
        "donation_start_date",
        "last_donation_date",
        "mean_amount",
        "med_amount",
        "max_amount",
        "min_amount",
        "is_recurring",
        "recency",
    )
    out = chain.write(out, "anonymized_donors")
    export_csv(out, export_location(spark, "anonymized_donors"))
    return out


def anonymized_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed gifts keyed by donor id, without names or notes; exported as CSV."""
    chain = DonorChain(spark, source_dir)
    out = chain.write(_transactions_with_id(chain).drop("family_name"), "anonymized_transactions")
    export_csv(out, export_location(spark, "anonymized_transactions"))
    return out


def quarantine_bad_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines that cannot identify a donor (missing or blank name), written to
    their own table."""
    lines = DonorChain(spark, source_dir).tables.donor_records
    reason = F.when(F.col("family_name").isNull(), F.lit("missing_name")).when(
        is_blank("family_name"), F.lit("blank_name")
    )
    bad = lines.select(reason.alias("reason"), "family_name", "email", "address_line_1", "file_name").where(
        F.col("reason").isNotNull()
    )
    chain = DonorChain(spark, source_dir)
    return chain.write(bad, "donors_quarantine")


def gifts_without_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical names with gift lines but no normalised profile, with lines and total."""
    from givingscope.functions.numeric import exact_sum

    chain = DonorChain(spark, source_dir)
    lines = chain.transactions_norm.where(F.col("family_name").isNotNull())
    per_name = lines.groupBy("family_name").agg(F.count(F.lit(1)).alias("gifts"), exact_sum("amount").alias("total_amount"))
    profiles = chain.donors_norm.where(F.col("family_name").isNotNull()).select("family_name")
    return per_name.join(profiles, "family_name", "left_anti")


def profiles_without_gifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised profiles whose name occurs on no normalised gift line."""
    chain = DonorChain(spark, source_dir)
    names = chain.transactions_norm.where(F.col("family_name").isNotNull()).select("family_name").distinct()
    return (
        chain.donors_norm.where(F.col("family_name").isNotNull())
        .join(names, "family_name", "left_anti")
        .select("family_name", "email", "city", "state")
    )


def duplicate_gift_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines exported more than once, with copies, files, first and last file."""
    return gifts.repeated_lines(DonorChain(spark, source_dir).tables.gift_records)


def late_gift_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines per export month and months of delay, for lines exported late."""
    return gifts.late_lines(DonorChain(spark, source_dir).tables.gift_records)


def quarantine_bad_gifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines that cannot be typed, with the first reason that applies."""
    lines = DonorChain(spark, source_dir).tables.gift_records
    return gifts.quarantined_gifts(lines).select("reason", "trans_date", "family_name", "amount", "file_name")


def refund_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per donor with refunds: refund lines, refunded total, gross, net, last refund."""
    return gifts.refunds_by_donor(DonorChain(spark, source_dir).typed_norm)


def disambiguate_by_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines renamed where name and email both equal a rule's (people sharing a
    name kept apart); every line kept."""
    t = DonorChain(spark, source_dir).tables
    return name_variants.disambiguate_donors(t.donor_records.select(*PROFILE_COLUMNS, "file_name"), t.name_lookup)


def disambiguate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines renamed where name and payment method both equal a rule's."""
    t = DonorChain(spark, source_dir).tables
    return name_variants.disambiguate_gifts(t.gift_records.select(*GIFT_COLUMNS, "file_name"), t.name_lookup)


def _propagated(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = DonorChain(spark, source_dir).tables
    return name_variants.propagate_email_names(
        t.donor_records.select(*PROFILE_COLUMNS, "file_name"), t.gift_records.select(*GIFT_COLUMNS, "file_name"), t.name_lookup
    )


def propagate_email_names_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor lines after disambiguation, with every name variant found through a rule's
    email replaced by the rule's canonical name."""
    return _propagated(spark, source_dir)[0]


def propagate_email_names_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines after payment disambiguation, with every name variant found through a
    rule's email replaced by the rule's canonical name."""
    return _propagated(spark, source_dir)[1]


def dedup_canonical(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per name after disambiguation and variant propagation."""
    donors = _propagated(spark, source_dir)[0].select(*PROFILE_COLUMNS)
    return name_variants.dedup_canonical(donors)


def pruned_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised profiles with keyword locations applied, reduced to the name and
    location columns used by location reports."""
    chain = DonorChain(spark, source_dir)
    located = households.fill_location(chain.donors_norm, chain.tables.location_hints)
    return located.select("family_name", "city", "state", "country")


def standard_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, country and postal code of normalised profiles in one spelling."""
    return locations.standard_locations(DonorChain(spark, source_dir).donors_norm)


def suggest_name_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """New name rules for review: names with gifts but no profile, and the profile names
    spelled almost alike."""
    unplaced = gifts_without_profile(spark, source_dir)
    return name_matching.suggest_rules(unplaced, DonorChain(spark, source_dir).donors_norm)


def unify_donor_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Old and new donor names of both tables after telling apart people who share a name and
    gathering each person's name variants by parts of their emails."""
    t = DonorChain(spark, source_dir).tables
    return name_matching.unify_names(t.donor_records, t.gift_records, t.name_lookup)


def apply_name_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Given and final names after the ordered pattern rules; the lines with their final names are
    written as ``donors_named`` and ``transactions_named``."""
    tables = DonorChain(spark, source_dir).tables
    donors, gifts = name_patterns.apply_patterns(tables.donor_records, tables.gift_records, tables.name_patterns)
    load = Load(spark)
    donors, gifts = load.write(donors, "donors_named"), load.write(gifts, "transactions_named")
    load.publish()
    return name_patterns.renamed_lines(donors, gifts)


def donor_profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which details of each donor were valid from when to when, over all exports."""
    tables = DonorChain(spark, source_dir).tables
    return identity.profile_history(tables.donor_records, tables.name_lookup, tables.stage_files)
