"""Rules that a document must pass, and rules for the host that it comes from.

Everything here is built from DataFrame functions; the measures of a document are
computed inside its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row
from givingscope.llm.tables import pick, saved

WHITE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs twice or more in ``words``.

    Runs are compared by a 64-bit hash.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )

    def places(runs: Column) -> Column:
        same = lambda run, k: F.coalesce(F.get(runs, k)["run"] == run["run"], F.lit(False))
        return F.array_sort(F.transform(F.filter(runs, lambda run, k: same(run, k - 1) | same(run, k + 1)), lambda run: run["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda place, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - place, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, words: total + words)

    return F.when(F.size(words) < 4, 0).otherwise(_let(_let(F.sort_array(runs), places), covered))


def measures(documents: DataFrame) -> DataFrame:
    """Counts of each document, from columns ``id``, ``host`` and ``text`` (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: _without(line, " \t\n\x0b\f\r") != "")
    of_words = _let(
        F.filter(F.split(text, WHITE), lambda word: word != ""),
        lambda words: F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words")),
    )
    of_lines = _let(
        filled, lambda lines: F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup"))
    )
    length = F.length(text)
    whole = documents.select(
        "id",
        "host",
        of_words.alias("words"),
        of_lines.alias("lines"),
        F.length(_without(text, " \t\n\x0b\f\r")).alias("word_chars"),
        (length - F.length(_without(text, SYMBOLS))).alias("n_symbols"),
        (length - F.length(_without(text, CAPITALS))).alias("n_capitals"),
    )
    return whole.select(
        "id",
        "host",
        F.col("words.n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.col("lines.n_dup").cast("long").alias("n_dup_lines"),
        F.col("words.n_repeat_words").cast("long").alias("n_repeat_words"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
        F.col("lines.n_lines").cast("long").alias("n_lines"),
    )


def host_rates(failures: DataFrame) -> DataFrame:
    """Share of failed documents per host, drawn towards what is usual among hosts.

    ``failures`` has a row per document with ``host`` and the boolean ``failed``. The prior is
    the beta distribution with the mean and the spread of the hosts' own rates, less the
    spread that their numbers of documents explain. So a host with few documents stays
    close to the mean, and one with many keeps its own rate.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    rate = F.col("failures") / F.col("documents")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("noise"))
    mean = F.least(F.greatest("mean", F.lit(1e-3)), F.lit(1 - 1e-3))
    chance = mean * (1 - mean)
    prior = one_row(
        spread.select(mean.alias("mean"), F.greatest(chance / F.greatest(F.col("variance") - chance * F.col("noise"), F.lit(1e-4)) - 1, F.lit(1.0)).alias("weight"))
    )
    shrunk = (F.col("failures") + prior["mean"] * prior["weight"]) / (F.col("documents") + prior["weight"])
    return hosts.select("host", "documents", "failures", shrunk.alias("rate"))


def judge_documents(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    least_words: int = 50,
    most_repeated: int = 50,
    most_symbols: int = 10,
    most_capitals: int = 50,
    most_dup_lines: int = 30,
    most_above: float = 0.25,
) -> DataFrame:
    """Judge each document by its text and by the host that it comes from.

    A document fails the base rules with fewer than ``least_words`` words, or if over
    ``most_repeated`` percent of them lie in repeated runs of three. It fails the style rules
    with over ``most_symbols`` symbols per hundred words, over ``most_capitals`` percent capitals
    among its characters or over ``most_dup_lines`` percent repeated lines. A host is rejected
    if its rate of failing documents, see :func:`host_rates`, is more than ``most_above`` over that
    of the median host, so a corpus that fails a rule everywhere doesn't lose all its hosts. What
    passes all rules and comes from a host that stands is ``kept``.

    Returns a row for each input row. A null text counts as empty; documents without a host
    share one. Other columns of the input play no part, and an empty input gives no rows.
    """
    counted = saved(measures(pick(documents, id=id, text=text, host=host)), "quality-measures")
    base = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    style = (
        (100 * F.col("n_symbols") > most_symbols * F.col("n_words"))
        | (100 * F.col("n_capitals") > most_capitals * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > most_dup_lines * F.col("n_lines"))
    )
    judged = counted.withColumns({"base_failed": base, "failed": base | style})
    hosts = host_rates(judged.select("host", "failed")).select(F.col("host").alias("of_host"), "rate")
    usual = one_row(hosts.agg(F.percentile_approx("rate", 0.5).alias("rate")))["rate"]
    kept = ~F.col("failed") & (F.col("rate") <= usual + most_above)
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left").select(
        F.col("id").alias(id),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        kept.alias("kept"),
        F.col("rate").alias("host_failure_rate"),
    )
