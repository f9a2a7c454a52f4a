"""Quality rules whose thresholds carry a guarantee.

Each document is measured: words, symbols, repeated lines, repeated phrases, cries.
A ladder of cutoffs over these measures, from lenient to strict, gives the rules that
may be applied. For every stratum (a language, say) labelled documents decide how far
up the ladder to go: a step is taken only if an exact binomial test shows that it
rejects at most a given share of good documents. The steps are tested in order and
testing stops at the first that fails, so a stratum needs no correction for the number
of steps; the error level is divided by the number of strata.

Built-in functions only. Defined results: a null or empty text has zero for every
measure and fails the base rule; a null label counts for nothing; a stratum without
enough labelled documents (a null stratum is one of its own) applies the base rule alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calmzone.llm.sizes import broadcast_if_small

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

#: Largest allowed symbols per word, exclamation marks per word, and share of repeated
#: lines, from the most lenient step to the strictest.
LADDER = ((2.0, 2.0, 0.9), (1.0, 1.0, 0.8), (0.5, 0.5, 0.6), (0.2, 0.2, 0.5), (0.1, 0.1, 0.4))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_cries")


def _count_of(text: Column, signs: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, signs, ""))).cast("long")


def measure(documents: DataFrame, column: str = "text") -> DataFrame:
    """``documents`` with the columns ``MEASURES`` and ``base_failed``.

    ``n_repeat_words`` counts the words that lie in a three-word window found twice or
    more in the text. Windows are sorted by hash to find equal ones, so the work on a
    text grows with n log n whatever it repeats.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    line_has_word = lambda line: line.rlike(_WORD)
    cut = documents.drop(*MEASURES, "base_failed").withColumns(
        {
            "_words": F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)),
            "_lines": F.filter(F.split(text, "\n", -1), line_has_word),
            "n_symbols": _count_of(text, _SYMBOLS),
            "n_cries": _count_of(text, "!"),
        }
    )
    word = lambda i: F.get("_words", i)
    window = lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("h"), i.alias("i"))
    counted = cut.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(
                F.size("_words") >= 3,
                F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window)),
            ),
        }
    ).drop("_words", "_lines")
    hash_at = lambda i: F.get("_windows", i)["h"]
    twice = lambda w, i: (w["h"] == hash_at(i - 1)) | (w["h"] == hash_at(i + 1))
    places = counted.withColumn(
        "_places", F.sort_array(F.transform(F.filter("_windows", twice), lambda w: w["i"]))
    ).drop("_windows")
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "_places",
        start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    # a generated row keeps later filters from being evaluated on the expressions above,
    # each of which they would repeat many times
    others = [c for c in found.columns if c not in (*MEASURES, "_places")]
    return found.select(*others, F.inline(F.array(F.struct(*MEASURES, failed.alias("base_failed")))))


def steps_passed() -> Column:
    """Steps of the ladder, counted from the lenient end, that a document satisfies."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    passed = F.lit(len(LADDER))
    for step, (symbols, cries, repeated) in reversed(list(enumerate(LADDER))):
        over = (
            (F.col("n_symbols") > symbols * words)
            | (F.col("n_cries") > cries * words)
            | (F.col("n_dup_lines") > repeated * lines)
        )
        passed = F.when(over, F.lit(step)).otherwise(passed)
    return passed


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, share), where k < n * share; else 1.

    The largest term is taken from logarithms and the others follow from it by
    their ratios, so nothing underflows.
    """
    upto = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    choose = F.aggregate(upto, F.lit(0.0), lambda a, i: a + F.log((n - k + i) / i))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * i * (1 - share) / ((n - i + 1) * share)
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    terms = F.aggregate(F.reverse(upto), start, add, lambda a: a["sum"])
    largest = F.exp(choose + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share)))
    return F.when(k < n * share, largest * terms).otherwise(F.lit(1.0))


def certified_steps(
    labelled: DataFrame, stratum: str = "lang", good: str = "quality", risk: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Ladder steps that each stratum may apply: ``stratum, steps``.

    ``labelled`` holds measured documents with a 0/1 label. With probability
    1 - ``error`` over all strata together, the steps reject at most ``risk`` of the
    good documents of any stratum that pass the base rule.
    """
    right = labelled.filter((F.col(good) == 1) & ~F.col("base_failed"))
    per_step = (
        right.groupBy(F.col(stratum).alias("stratum"), steps_passed().alias("passed"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("stratum")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("passed", "n")).alias("at"))
    )
    rejected = F.aggregate(
        "at",
        F.lit(0).cast("long"),
        lambda a, x: a + F.when(x["passed"] < F.col("step"), x["n"]).otherwise(F.lit(0)),
    )
    tested = (
        per_step.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LADDER)))))
        .withColumn("rejected", rejected)
        .withColumn("sure", binomial_tail(F.col("rejected"), F.col("n"), risk) <= error / F.col("strata"))
    )
    first_unsure = F.min(F.when(~F.col("sure"), F.col("step")))
    return tested.groupBy("stratum").agg((F.coalesce(first_unsure, F.lit(len(LADDER) + 1)) - 1).alias("steps"))


def judge(measured: DataFrame, steps: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``kept``: false if the base rule or a certified step rejects."""
    allowed = broadcast_if_small(steps.select(F.col("stratum").alias("_stratum"), F.col("steps").alias("_steps")))
    passes = steps_passed() >= F.coalesce("_steps", F.lit(0))
    return (
        measured.drop("kept")
        .join(allowed, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~F.col("base_failed") & passes)
        .drop("_stratum", "_steps")
    )
