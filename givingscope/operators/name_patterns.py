"""Donor names set by a maintained list of ordered pattern rules.

Rules that name an old name tell people apart who share it. The others gather everyone whose
email or address fits under one name. Each rule sees what the earlier ones did. Applying them one
after another would read the tables once for each rule; here the order is kept by pointers from
each rule to the next one that its result meets, and by working out each group of rules that touch
the same names on its own.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row
from givingscope.operators.graph import connected_components, star_edges
from givingscope.session import checkpoint_dir

#: Patterns are looked up by this many of their literal characters, or all if they have fewer.
KEY_LENGTH = 6


def _saved(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fitting(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pairs (``text``, ``pattern``) of the columns of these names where the pattern occurs in the text.

    A dot in a pattern stands for any one character, others for themselves. A pattern can only
    occur where its longest run of plain characters does. The first of these are an index key: texts meet
    patterns in an equi-join on it, and only such pairs are tested. Nulls and empty patterns fit nothing.
    """
    pieces = F.transform(F.split("pattern", "\\."), lambda piece: F.struct(F.length(piece).alias("size"), piece.alias("piece")))
    special = F.regexp_replace("pattern", r"([\\^$|?*+(){}\[\]])", r"\\$1")
    keyed = (
        patterns.where("pattern <> ''")
        .select("pattern")
        .distinct()
        .select("pattern", F.concat(F.lit("(?s)"), special).alias("expression"), F.left(F.array_max(pieces)["piece"], F.lit(KEY_LENGTH)).alias("key"))
    )
    lengths = one_row(keyed.agg(F.collect_set(F.length("key")).alias("lengths")))["lengths"]
    sized = texts.where("text is not null").select("text").distinct().select("text", F.explode(lengths).alias("size"))
    starts = F.sequence(F.lit(1), F.length("text") - F.col("size") + 1)
    parts = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col("text"), at, F.col("size"))))
    cut = sized.where(F.length("text") >= F.col("size")).select("text", F.explode(parts).alias("key"))
    return cut.join(keyed, "key").where(F.rlike(F.col("text"), F.col("expression"))).select("text", "pattern")


def tell_apart(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Names after the rules that fit them, in the order of the rules.

    ``names`` has ``name`` and ``by``, each pair once. ``rules`` has a row for each ``by`` that a rule fits, with
    ``rule_no``, ``old_name`` and ``new_name``. Returns the pairs that change, with their ``new_name``.

    A rule's result may be the old name of a later one. Each rule points to the next such rule for the
    same ``by``. Following the pointers of pointers doubles the way in each round.
    """
    later = rules.select(F.col("by"), F.col("old_name").alias("new_name"), F.col("rule_no").alias("later"))
    met = rules.join(later, ["by", "new_name"]).where(F.col("later") > F.col("rule_no"))
    next_ = met.groupBy("by", "rule_no").agg(F.min("later").alias("next"))
    steps = _saved(rules.select("by", "rule_no", "new_name").distinct().join(next_, ["by", "rule_no"], "left"))
    while not steps.where("next is not null").isEmpty():
        ahead = steps.select("by", F.col("rule_no").alias("next"), F.col("new_name").alias("ahead"), F.col("next").alias("beyond"))
        jumped = steps.join(ahead, ["by", "next"], "left")
        steps = _saved(jumped.select("by", "rule_no", F.coalesce("ahead", "new_name").alias("new_name"), F.col("beyond").alias("next")))
    first = (
        names.join(rules.select("by", F.col("old_name").alias("name"), "rule_no"), ["by", "name"])
        .groupBy("by", "name")
        .agg(F.min("rule_no").alias("rule_no"))
    )
    return first.join(steps.select("by", "rule_no", "new_name"), ["by", "rule_no"]).select("name", "by", "new_name")


def _gather(group: pd.DataFrame) -> pd.DataFrame:
    """Apply the rules of one group in their order; a row is a set of names that the same rules fit."""
    bears = {row.unit: row.own_name or f"\0{row.unit}" for row in group.itertuples()}
    bearers = {name: {unit} for unit, name in bears.items()}
    fits: dict[int, list[str]] = {}
    new_names = {}
    for row in group.itertuples():
        for rule in row.rules:
            new_names[rule["rule_no"]] = rule["new_name"]
            fits.setdefault(rule["rule_no"], []).append(row.unit)
    for rule_no in sorted(fits):
        taken = {bears[unit] for unit in fits[rule_no]} | {new_names[rule_no]}
        together = sorted((bearers.pop(name) for name in taken if name in bearers), key=len)
        # The largest set takes in the others, and keeps its names if it has the new one already.
        largest = together.pop()
        for units in together:
            largest |= units
        bearers[new_names[rule_no]] = largest
        for unit in largest:
            bears[unit] = new_names[rule_no]
    return pd.DataFrame({"unit": list(bears), "final": [None if name.startswith("\0") else name for name in bears.values()]})


def gather_names(fitted: DataFrame, rules: DataFrame) -> DataFrame:
    """Names after the rules that gather, in the order of the rules.

    ``fitted`` has ``name`` and ``rule_no``: the names on lines that each rule fits, before any of these rules.
    ``rules`` has ``rule_no`` and ``new_name``. Returns ``name`` and its ``final`` name for all names that may change.

    Names that the same rules fit share their way, unless a rule gives one of them to others. So these are
    one unit, and the units linked by common rules are worked out together, on a few rows for each rule.
    """
    given = rules.select(F.col("new_name").alias("name")).distinct().withColumn("given", F.lit(True))
    known = fitted.join(rules, "rule_no").groupBy("name").agg(
        F.array_sort(F.collect_set(F.struct("rule_no", "new_name"))).alias("rules")
    )
    names = known.join(given, "name", "full").select("name", F.coalesce("given", F.lit(False)).alias("given"), F.coalesce("rules", F.array()).alias("rules"))
    same = F.sha2(F.to_json(F.transform("rules", lambda rule: rule["rule_no"])), 256)
    names = _saved(names.withColumn("unit", F.when(F.col("given"), F.concat(F.lit("name "), "name")).otherwise(same)))
    units = names.groupBy("unit").agg(F.max(F.when(F.col("given"), F.col("name"))).alias("own_name"), F.first("rules").alias("rules"))

    # A rule links the units that it fits with each other and with the one whose name it gives.
    touched = units.select("unit", F.explode("rules.rule_no").alias("rule_no"))
    touched = touched.unionByName(rules.select(F.concat(F.lit("name "), "new_name").alias("unit"), "rule_no"))
    groups = connected_components(units, star_edges(touched, "rule_no", "unit"), "unit")
    final = units.join(groups, "unit").groupBy("component").applyInPandas(_gather, "unit string, final string")
    return names.join(final, "unit").where("final is not null").select("name", "final")


def apply_patterns(donors: DataFrame, gifts: DataFrame, patterns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with the column ``canonical_name``: ``family_name`` after all rules.

    ``patterns`` has ``rule_no``, ``match_on``, ``old_name``, ``pattern`` and ``new_name``. First come the rules with an old name,
    by rising number. They rename lines of exactly that name: donor lines whose email fits the pattern
    (``match_on`` is ``email``) and gift lines whose payment method equals it (``payment``). Then come the others.
    They take the names that stand now on donor lines whose email fits (``email``) or whose street line
    equals the pattern (``address``), and rename all lines of these names in both tables. Others do nothing.

    Patterns are as in :func:`fitting`. Case and spaces count. Null names stay null.
    """
    patterns = patterns.where("pattern <> ''")
    emails = donors.select(F.col("email").alias("text"))
    by_email = _saved(fitting(emails, patterns.where("match_on = 'email'")).withColumnRenamed("text", "by"))

    def changed(lines: DataFrame, by: str, rules: DataFrame) -> DataFrame:
        return tell_apart(lines.select(F.col("family_name").alias("name"), F.col(by).alias("by")).distinct(), rules)

    apart = patterns.where("old_name is not null").select("rule_no", "match_on", "old_name", "pattern", "new_name")
    by_line = changed(donors, "email", apart.where("match_on = 'email'").join(by_email, "pattern"))
    joined = donors.join(by_line, (F.col("family_name") == F.col("name")) & (F.col("email") == F.col("by")), "left")
    donors = joined.select(*donors.columns, F.coalesce("new_name", "family_name").alias("canonical_name"))

    gather = patterns.where("old_name is null and match_on in ('email', 'address')").select("rule_no", "match_on", "pattern", "new_name")
    named = donors.where("canonical_name is not null").select(F.col("canonical_name").alias("name"), "email", "address_line_1").distinct()
    fits_email = gather.where("match_on = 'email'").join(by_email, "pattern").select("rule_no", F.col("by").alias("email"))
    fits_address = gather.where("match_on = 'address'").select("rule_no", F.col("pattern").alias("address_line_1"))
    fitted = named.join(fits_email, "email").select("name", "rule_no").unionByName(named.join(fits_address, "address_line_1").select("name", "rule_no"))
    final = _saved(gather_names(fitted.distinct(), gather.select("rule_no", "new_name")))

    def last(names: DataFrame, column: str) -> DataFrame:
        joined = names.join(final, F.col(column) == F.col("final_of"), "left")
        return joined.withColumn(column, F.coalesce("final", column)).drop("final_of", "final")

    # Names that payment rules give get their final name first, so that gift lines are joined only once.
    final = final.withColumnRenamed("name", "final_of")
    by_payment = last(changed(gifts, "currency_type", apart.where("match_on = 'payment'").withColumn("by", F.col("pattern"))), "new_name")
    by_payment = by_payment.groupBy(F.col("name").alias("final_of")).agg(F.map_from_entries(F.collect_list(F.struct("by", "new_name"))).alias("by_payment"))
    joined = gifts.join(final.join(by_payment, "final_of", "full"), F.col("family_name") == F.col("final_of"), "left")
    new_name = F.coalesce(F.try_element_at("by_payment", "currency_type"), "final", "family_name")
    return last(donors, "canonical_name"), joined.select(*gifts.columns, new_name.alias("canonical_name"))


def renamed_lines(donors: DataFrame, gifts: DataFrame) -> DataFrame:
    """Each pair of given and final name, with its lines in both tables of :func:`apply_patterns`."""
    none = F.lit(0).cast("long")
    lines = donors.select("family_name", "canonical_name", F.lit(1).alias("donor_lines"), none.alias("gift_lines")).unionByName(
        gifts.select("family_name", "canonical_name", none.alias("donor_lines"), F.lit(1).alias("gift_lines"))
    )
    return lines.groupBy("family_name", "canonical_name").agg(F.sum("donor_lines").alias("donor_lines"), F.sum("gift_lines").alias("gift_lines"))
