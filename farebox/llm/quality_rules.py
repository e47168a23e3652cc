"""Quality rules whose cutoffs come with a bound on false rejections.

Every document gets a few counts (words, symbols, repeated lines and words,
capitals). A rule rejects a document when a ratio of these exceeds a cutoff.
For each rule and stratum, the strictest cutoff is taken for which labelled
good documents prove, by an exact binomial test, that at most the allowed
share of good documents is rejected. The tests share one error probability
over all rules, cutoffs and strata (Bonferroni), so all the chosen cutoffs
hold together with that confidence. Without proof a rule stays off.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 8
_SHARES = [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Each rule: the ratio that it limits, and the cutoffs to choose from, strictest first.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols": ("n_symbols / word_chars", _SHARES),
    "capitals": ("n_capitals / word_chars", _SHARES),
    "repeated_lines": ("n_dup_lines / n_lines", _SHARES),
    "repeated_words": ("n_repeat_words / n_words", _SHARES),
    "word_length": ("word_chars / n_words", [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 14.0, 17.0, 20.0, 25.0, 30.0, 40.0]),
}


def text_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts of every whole text, with the columns named in ``keep``.

    A NULL text counts like an empty one: all counts are 0. Words are runs of
    characters other than ASCII white space; lengths are in code points.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [F.col(c) for c in keep]
    split = docs.select(
        *kept,
        F.filter(F.split(text, SPACES + "+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[\p{Lu}!]+", ""))).cast("long").alias("n_capitals"),
    )
    hashed = split.select(
        *kept, "n_symbols", "n_capitals",
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    last = F.size("_hashes") - WINDOW_WORDS
    windows = hashed.withColumn("_windows", F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.col("_hashes")[i + k] for k in range(WINDOW_WORDS))),
    )).otherwise(F.array().cast("array<long>"))).drop("_hashes")
    # Most texts repeat no window; only the others are sorted to find where the repeats are.
    order = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = windows.withColumn(
        "_order", F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), order)).drop("_windows")
    n = F.size("_order")
    repeated = F.filter("_order", lambda x, j: (
        ((j > 0) & (F.col("_order")[F.greatest(j - 1, F.lit(0))]["h"] == x["h"]))
        | ((j < n - 1) & (F.col("_order")[F.least(j + 1, n - 1)]["h"] == x["h"]))))
    starts = sorted_.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("_order")
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).cast("long").alias("n"), i.alias("last")),
        lambda s: s["n"])
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")


def _binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Logarithm of the probability of at most ``k`` hits in ``n`` trials of chance ``p``."""
    first = n * log(1 - p)
    return F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1).cast("long"))),
        F.struct(first.alias("term"), first.alias("total")),
        lambda s, i: F.when(i > k, s).otherwise(_next_term(s, i, n, p)),
        lambda s: s["total"])


def _next_term(s: Column, i: Column, n: Column, p: float) -> Column:
    term = s["term"] + F.log((n - i + 1) / i) + log(p / (1 - p))
    high, low = F.greatest(s["total"], term), F.least(s["total"], term)
    return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))


def _ratio(rule: str) -> Column:
    """The rule's ratio; 0 where its denominator is 0."""
    top, bottom = RULES[rule][0].split(" / ")
    return F.when(F.col(bottom) > 0, F.col(top) / F.col(bottom)).otherwise(F.lit(0.0))


def certified_cutoffs(good: DataFrame, stratum: str, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs proved on ``good``, the counts of labelled good documents.

    One row per stratum (stratum, cutoffs: map from rule to cutoff). All rules
    together reject at most the share ``allowed`` of the good documents of a
    stratum, with probability at least 1 - ``error`` for all strata at once.
    """
    each = allowed / len(RULES)
    strata = good.select(stratum).distinct().agg(F.count("*").alias("n_strata"))
    tests = sum(len(cuts) for _, cuts in RULES.values())
    grid = F.create_map(*(x for rule, (_, cuts) in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, cuts)))))
    values = good.select(stratum, F.explode(F.create_map(
        *(x for rule in RULES for x in (F.lit(rule), _ratio(rule))))).alias("rule", "value"))
    # How many cutoffs a value exceeds; there are at most as many of these as cutoffs.
    steps = values.withColumn("passed", F.size(F.filter(grid[F.col("rule")], lambda c: F.col("value") > c))).groupBy(
        stratum, "rule", "passed").agg(F.count("*").alias("n"))
    total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x["n"])
    tested = steps.groupBy(stratum, "rule").agg(F.collect_list(F.struct("passed", "n")).alias("counts")).withColumn(
        "n", total(F.col("counts"))).select(
        stratum, "rule", "n", "counts", F.posexplode(grid[F.col("rule")]).alias("place", "cutoff")).withColumn(
        "rejected", total(F.filter("counts", lambda x: x["passed"] > F.col("place")))).where(
        F.col("rejected") <= F.col("n") * each)
    proved = tested.crossJoin(F.broadcast(strata)).where(
        _binomial_tail(F.col("rejected"), F.col("n"), each) <= log(error / tests) - F.log("n_strata"))
    return proved.groupBy(stratum, "rule").agg(F.min("cutoff").alias("cutoff")).groupBy(stratum).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts and verdict of every document.

    Returns (id, stratum, the counts, passed: no certified rule rejects it,
    broken: the rules that do). A NULL stratum is a stratum of its own.
    ``labels`` has (id, quality); rows with quality 1 are the good documents.
    A document without an id has no label but is judged like any other.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
                         F.col(text_col).alias("text"))
    counts = cut_lineage(text_counts(source, keep=("doc_id", "stratum")))
    good = labels.where("quality = 1").select(F.col(id_col).alias("doc_id")).distinct()
    cutoffs = certified_cutoffs(counts.join(good, "doc_id", "left_semi"), "stratum", allowed, error)
    broken = F.filter(F.array(*(
        F.when(_ratio(rule) > F.element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule in RULES)), lambda x: x.isNotNull())
    return counts.join(cutoffs, "stratum", "left").withColumn("broken", broken).withColumn(
        "passed", F.size("broken") == 0).drop("cutoffs").withColumnRenamed("doc_id", id_col)
