"""Donor names that may be one person's: names spelled almost alike, and name variants
found through parts of email addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingscope.operators.containment import maybe_among, occurrences


def comparable_name(name: str) -> Column:
    """The words of a name in lower case and sorted, without commas and full stops."""
    words = F.split(F.regexp_replace(F.lower(F.col(name)), r"(?U)[\s,.]+", " "), " ")
    return F.array_join(F.array_sort(F.array_remove(words, "")), " ")


def _with_keys(forms: DataFrame, form: str) -> DataFrame:
    """Each form with the hashes of itself and of what is left without one of its characters."""
    whole = F.col(form)
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(whole)),
        lambda at: F.xxhash64(F.concat(F.substring(whole, F.lit(1), at - 1), F.substring(whole, at + 1, F.length(whole)))),
    )
    return forms.select(form, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(whole)), shorter))).alias("key"))


def almost_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (``form``, ``other``, ``edits``) of texts at most one character apart.

    Two texts one insertion, deletion or replacement apart are equal after dropping at most
    one character of each, so they meet in an equi-join on hashes of what is left. The edit
    distance then decides. Texts of ``right`` are shuffled only with hashes that may be of ``left``.
    """
    a = _with_keys(left.select("form").where("form <> ''").distinct(), "form")
    b = _with_keys(right.select(F.col("form").alias("other")).where("other <> ''").distinct(), "other")
    b = b.where(maybe_among(a.select("key"))(F.col("key")))
    # A text has many keys: judged by the texts alone, one side would seem small enough to send to all tasks.
    pairs = a.join(b.hint("merge"), "key").select("form", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("form", "other")).where("edits <= 1")


def suggest_rules(unplaced: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile names spelled like a name that has gifts but no profile, for review.

    ``unplaced`` has ``family_name`` and ``gifts``. Case, word order, commas, full stops and
    extra white space don't count as differences; one character more may differ. All such
    pairs are listed. Names without a letter or digit to compare match nothing.
    """
    names = unplaced.select(F.col("family_name").alias("raw_name"), "gifts", comparable_name("family_name").alias("form"))
    known = profiles.where(F.col("family_name").isNotNull()).select(
        F.col("family_name").alias("canonical_name"), comparable_name("family_name").alias("other")
    )
    pairs = almost_equal(names, known.select(F.col("other").alias("form")))
    return names.join(pairs, "form").join(known, "other").select("raw_name", "canonical_name", "edits", "gifts")


def _mailbox(email: str) -> Column:
    """The part of an address before the first ``@``; null when nothing is there."""
    return F.nullif(F.substring_index(F.col(email), "@", 1), F.lit(""))


def unify_names(donors: DataFrame, gifts: DataFrame, rules: DataFrame) -> DataFrame:
    """Old and new name of all donor and gift lines, with the lines of each table.

    First, people who share a name are told apart: rules with an email rename donor lines of
    their name whose email holds the rule's mailbox name, and gift lines of their name paid by
    the rule's method. Then each person's variants are gathered: the emails known for a
    canonical name stand for that person, and every name on a donor line whose email holds one
    of their mailbox names becomes the canonical name in both tables. The smallest name wins
    where several apply. Null names stay null.
    """
    splits = rules.where(F.col("raw_email").isNotNull()).select(
        F.col("raw_name").alias("split_name"), _mailbox("raw_email").alias("mailbox"), "payment_type", "canonical_name"
    )
    # Lines count by their name and email or payment method, so that a frequent donor is a few rows.
    donor_names = donors.groupBy("family_name", "email").agg(F.count(F.lit(1)).alias("lines"))
    gift_names = gifts.groupBy("family_name", "currency_type").agg(F.count(F.lit(1)).alias("lines"))

    def split(names: DataFrame, by: str, fits: Column) -> DataFrame:
        found = names.join(splits, (F.col("family_name") == F.col("split_name")) & fits)
        chosen = found.groupBy(F.col("family_name").alias("old"), F.col(by).alias("by")).agg(F.min("canonical_name").alias("told_apart"))
        joined = names.join(chosen, (F.col("family_name") == F.col("old")) & (F.col(by) == F.col("by")), "left")
        return joined.select("family_name", by, "lines", F.coalesce("told_apart", "family_name").alias("name"))

    donor_names = split(donor_names, "email", F.contains(F.col("email"), F.col("mailbox")))
    gift_names = split(gift_names, "currency_type", F.col("currency_type") == F.col("payment_type"))

    people = rules.where(F.col("raw_email").isNull()).select("canonical_name").distinct()
    mailboxes = (
        donor_names.join(people, F.col("family_name") == F.col("canonical_name"))
        .groupBy(_mailbox("email").alias("part"))
        .agg(F.min("canonical_name").alias("person"))
        .where(F.col("part").isNotNull())
    )
    held = occurrences(donor_names.select(F.col("email").alias("text")), mailboxes)
    by_email = held.join(mailboxes, "part").groupBy("text").agg(F.min("person").alias("person"))
    variants = (
        donor_names.where(F.col("name").isNotNull())
        .join(by_email, F.col("email") == F.col("text"))
        .groupBy(F.col("name").alias("variant"))
        .agg(F.min("person").alias("person"))
    )
    none = F.lit(0).cast("long")
    lines = donor_names.select("family_name", "name", F.col("lines").alias("donor_lines"), none.alias("gift_lines")).unionByName(
        gift_names.select("family_name", "name", none.alias("donor_lines"), F.col("lines").alias("gift_lines"))
    )
    return (
        lines.join(variants, F.col("name") == F.col("variant"), "left")
        .groupBy("family_name", F.coalesce("person", "name").alias("canonical_name"))
        .agg(F.sum("donor_lines").alias("donor_lines"), F.sum("gift_lines").alias("gift_lines"))
    )
