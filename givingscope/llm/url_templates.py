"""Judging URLs by rules, and the rest by what is known of similar URLs.

Rules label the URLs that they fit, and the text of its page labels any other. The labelled
URLs of each host are put into a tree of path templates. A template keeps the path segments
that are common on their place and differ in purity from their neighbours; all others are
wildcards. A template whose labelled URLs are nearly all bad is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row
from givingscope.llm.quality_rules import CAPITALS, measures
from givingscope.llm.tables import pick, saved

#: Rules as (verdict, host and start of the path).
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: What a page does not show: comments, scripts, styles and its title. Left open, they go on to the end.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)\b.*?(?:</\1\s*>|\z)"
_LINE_TAGS = r"(?i)</?(?:address|article|blockquote|br|div|dd|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^<>]*>"
_OTHER_TAGS = r"</?[A-Za-z!][^<>]*>"
#: Character references to other than ``&``, ``<`` and ``>``.
_REFERENCES = r"&(?!(?:amp|lt|gt);)#?\w{1,31};"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between ``://`` and the path, A to Z as a to z, and the path without query."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), CAPITALS, CAPITALS.lower()), part(2)


def shown_text(html: Column) -> Column:
    """The text that a page shows, a line for each block; a character reference counts as a full stop."""
    for pattern, by in ((_HIDDEN, " "), (_LINE_TAGS, "\n"), (_OTHER_TAGS, ""), (_REFERENCES, ".")):
        html = F.regexp_replace(html, pattern, by)
    return html


def poor_text() -> Column:
    """Whether :func:`~givingscope.llm.quality_rules.measures` show too little, repeated or garbled text."""
    return (
        (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        | (100 * F.col("n_symbols") > 10 * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
    )


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule for a host or one above it whose path begins the URL's path."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def template_tree(paths: DataFrame, least_pages: int, least_share: float, z: float) -> tuple[DataFrame, int]:
    """Add the ``template`` of each path; returns the greatest depth too.

    ``paths`` has the columns ``host``, ``segments``, ``pages``, ``bad`` and ``good`` (labelled pages).
    Templates are split level by level as long as any has ``least_pages`` pages. Segments with fewer
    pages or less than ``least_share`` of those that share the template so far become ``*``. Of the
    others, those without a label merge into ``?``, and those whose purity is within ``z`` standard
    deviations of that of all labelled siblings into ``+``.
    """
    sums = [F.sum(c).alias(c) for c in ("pages", "bad", "good")]
    paths, depth = paths.withColumn("template", F.lit("")), 0
    while True:
        paths = saved(paths.withColumn("segment", F.get("segments", F.lit(depth))), "url-templates")
        branch = paths.where("segment is not null").groupBy("host", "template", "segment").agg(*sums)
        above = branch.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("pages", "bad", "good")])
        above = above.where(F.col("all_pages") >= least_pages)
        if above.isEmpty():
            return paths.drop("segment"), depth
        depth += 1
        labelled, purity = F.col("bad") + F.col("good"), F.col("all_bad") / F.greatest(F.lit(1), F.col("all_bad") + F.col("all_good"))
        apart = F.abs(F.col("bad") - labelled * purity) > z * F.sqrt(labelled * purity * (1 - purity))
        name = (
            F.when((F.col("pages") < least_pages) | (F.col("pages") < least_share * F.col("all_pages")), "*")
            .when(labelled == 0, "?")
            .when(apart, F.col("segment"))
            .otherwise("+")
        )
        names = branch.join(above, ["host", "template"]).select("host", "template", "segment", name.alias("name"))
        longer = F.concat("template", F.coalesce(F.concat(F.lit("/"), "name"), F.lit(""))).alias("template")
        paths = paths.join(names, ["host", "template", "segment"], "left").select("host", "segments", "pages", "bad", "good", longer)


def purity(templates: DataFrame, depth: int) -> Column:
    """Share of bad examples of each template, drawn towards that of the template above it.

    Each level adds two examples with the share of the one above, and a host two with that of all
    pages. So a template or host with few examples is judged like its surroundings.
    """
    examples = F.col("bad") + F.col("good")
    share = one_row(templates.agg((F.sum("bad") / F.greatest(F.lit(1), F.sum(examples))).alias("share")))["share"]
    for level in range(depth + 1):
        above = Window.partitionBy("host", F.substring_index("template", "/", level + 1))
        own = (F.sum("bad").over(above) + 2 * share) / (F.sum(examples).over(above) + 2)
        share = F.when(F.size(F.split("template", "/")) > level, own).otherwise(share)
    return share


def judge_urls(
    pages: DataFrame,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: tuple[tuple[str, str], ...] = RULES,
    least_pages: int = 10,
    least_share: float = 0.05,
    z: float = 3.0,
    most_bad: float = 0.8,
) -> DataFrame:
    """Block or allow each page by its URL.

    The longest fitting rule decides. A rule fits its host and all hosts below it, if the
    URL's path begins with the rule's. Pages that a rule decides are labelled examples of
    :func:`template_tree`; any other page is a bad one if it has :func:`poor_text`, else a good one,
    and none if its ``html`` is null. A page without a rule is blocked if the :func:`purity` of its
    template is ``most_bad`` or more.

    Returns a row for each input row. A null URL, or one without ``://``, has an empty host and
    path; such pages share a template.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pick(pages, id=id, url=url, html=html).select("id", host.alias("host"), path.alias("path"), "html")
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    text = F.when(F.col("rule").isNull(), shown_text(F.col("html")))
    page = F.struct("id", "host", "path", "rule", text.isNotNull().alias("has_text"))
    judged = measures(parsed.select(page.alias("id"), "host", text.alias("text")))
    parsed = judged.select("id.*", poor_text().alias("poor"))
    blocked = F.col("rule").isin([rule for verdict, rule in rules if verdict == "block"])
    bad = F.coalesce(blocked, F.col("has_text") & F.col("poor"))
    good = (F.col("rule").isNotNull() | F.col("has_text")) & ~bad
    segments = F.filter(F.split("path", "/"), lambda segment: segment != "")
    parsed = saved(parsed.withColumns({"segments": segments, "bad": bad, "good": good, "blocked": blocked}), "parsed-urls")

    paths = parsed.groupBy("host", "segments").agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"), F.count_if("good").alias("good"))
    known, depth = template_tree(paths, least_pages, least_share, z)
    templates = known.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    rejected = templates.select("host", "template", (purity(templates, depth) >= most_bad).alias("rejected"))
    verdicts = known.join(rejected, ["host", "template"]).select("host", "segments", "template", "rejected")
    return parsed.join(verdicts, ["host", "segments"], "left").select(
        F.col("id").alias(id),
        "host",
        "path",
        "rule",
        F.when(F.coalesce("blocked", "rejected"), "block").otherwise("allow").alias("verdict"),
        "template",
    )
