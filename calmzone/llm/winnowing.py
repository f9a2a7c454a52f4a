"""Passages that documents share with benchmark items, found by winnowed fingerprints.

A window is a run of ``window`` consecutive words of an item; an item with fewer words is
one window. Each window is marked by the smallest hash among its short word runs (grams).
A document that holds the window has the same smallest hash at that place, so joining the
marks finds every shared window. Neighbouring windows mostly have the same mark, so a
document has far fewer marks than words. Places whose marks meet are then compared word by
word, which removes chance hits, and windows that overlap are joined into longer passages.

Built-in functions only. Equal texts are searched once, and items with the same windows are
looked up together, so that neither many copies nor a passage of very many items multiply.

Defined results: words are compared in lower case (A to Z only); a null or wordless text
has no words, is not hit and hits nothing; item rows with one id count as one item; an item
without an id marks words as shared but isn't listed. Other columns of the documents are
kept, and columns with the names of the outputs are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calmzone.llm.sizes import broadcast_if_small
from calmzone.session import materialize

#: Everything that separates words: ASCII signs and white space.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, in order."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _runs(values: Column, length: int, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place, the values of ``length`` places from there on merged into one.

    A run is made of two overlapping ones of half its length. The last ``length - 1`` places run past the end
    and hold no meaningful value.
    """
    if length == 1:
        return values
    half = (length + 1) // 2
    later = lambda a: F.slice(a, length - half + 1, F.greatest(F.size(a), F.lit(1)))
    return _let(_runs(values, half, merge), lambda a: F.zip_with(a, later(a), merge))


def _marks(hashes: Column, length: int, gram: int) -> Column:
    """Marks of all windows of ``length`` words, as ``length, mark, first, last``: the
    neighbouring windows from ``first`` to ``last`` have the same mark."""
    gram = min(gram, length)
    grams = _runs(hashes, gram, lambda a, b: F.xxhash64(a, b))
    smallest = _runs(grams, length - gram + 1, lambda a, b: F.least(a, b))

    def grouped(marks: Column) -> Column:
        end = F.size(marks) - length
        new = lambda i: (i == 0) | (F.get(marks, i) != F.get(marks, i - 1))
        places = F.when(end >= 0, F.filter(F.sequence(F.lit(0), F.greatest(end, F.lit(0))), new))
        row = lambda firsts: F.transform(
            firsts,
            lambda i, n: F.struct(
                F.lit(length).alias("length"),
                F.get(marks, i).alias("mark"),
                i.alias("first"),
                (F.coalesce(F.get(firsts, n + 1), end + 1) - 1).alias("last"),
            ),
        )
        return _let(F.coalesce(places, F.array().cast("array<int>")), row)

    return _let(smallest, grouped)


def marks_of(words: Column, lengths: Sequence[int], gram: int) -> Column:
    """Marks of the windows of each of ``lengths`` words."""
    each = lambda hashes: F.concat(*(_marks(hashes, n, gram) for n in lengths))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), each)


def _windows(words: Column, runs: Column) -> Column:
    """Words of every window in ``runs``, as ``length, place, window``."""
    one = lambda w, r: F.transform(
        F.sequence(r["first"], r["last"]),
        lambda i: F.struct(
            r["length"].alias("length"), i.alias("place"), F.array_join(F.slice(w, i + 1, r["length"]), " ").alias("window")
        ),
    )
    return _let(words, lambda w: F.flatten(F.transform(runs, lambda r: one(w, r))))


def item_windows(items: DataFrame, key: str, column: str, window: int, gram: int) -> tuple[DataFrame, list[int]]:
    """``item, length, mark, window`` for all windows of the items, and the lengths there are."""
    worded = materialize(items.select(F.col(key).alias("item"), words_of(F.col(column)).alias("words")).filter("size(words) > 0"))
    length = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r["n"] for r in worded.select(length.alias("n")).distinct().collect())
    parts = [
        worded.filter(length == n)
        .select("item", "words", F.explode(marks_of(F.col("words"), [n], gram)).alias("run"))
        .select("item", "run.mark", F.explode(_windows(F.col("words"), F.array("run"))).alias("w"))
        .select("item", "w.length", "mark", "w.window")
        for n in lengths
    ]
    out = parts[0] if parts else worded.selectExpr("item", "0 as length", "0L as mark", "'' as window")
    for part in parts[1:]:
        out = out.unionByName(part)
    return materialize(out.distinct()), lengths


def shared_passages(
    documents: DataFrame,
    items: DataFrame,
    item_key: str = "item_id",
    column: str = "text",
    window: int = 10,
    gram: int = 4,
) -> DataFrame:
    """``documents`` with the passages that each shares with ``items``.

    Adds ``n_words``; ``passages``, the word ranges ``start, end`` (end exclusive) covered by
    shared windows, merged where they overlap or touch; and ``items``, the sorted ids of the
    items with a window in the document.
    """
    windows, lengths = item_windows(items, item_key, column, window, gram)
    kept = documents.drop("n_words", "passages", "items")
    text = F.coalesce(F.col(column), F.lit(""))
    counted = kept.withColumns({"n_words": F.size(words_of(text)).cast("long"), "_copy": F.md5(text)})
    if not lengths:
        nothing = {"passages": F.array().cast("array<struct<start:int,end:int>>"), "items": F.array().cast(f"array<{items.schema[item_key].dataType.simpleString()}>")}
        return counted.drop("_copy").withColumns(nothing)

    # windows held by the same items form one set, named by what its items' hashes add up to
    sets = windows.groupBy("window").agg(
        F.struct(*(F.bit_xor(F.xxhash64("item", F.lit(seed))).alias(f"h{seed}") for seed in (0, 1))).alias("set")
    )
    sets = broadcast_if_small(sets)
    members = materialize(windows.join(sets, "window").filter("item is not null").select("set", "item").distinct())

    texts = documents.select(F.md5(text).alias("copy"), text.alias("text"))
    marks = broadcast_if_small(windows.select("length", "mark").distinct())
    met = (
        texts.select("copy", F.explode(marks_of(words_of(F.col("text")), lengths, gram)).alias("run"))
        .select("copy", "run.*")
        .join(marks, ["length", "mark"], "left_semi")
        .select("copy", F.struct("length", "first", "last").alias("run"))
        .distinct()
    )
    places = broadcast_if_small(met.groupBy("copy").agg(F.collect_list("run").alias("runs")))
    found = materialize(
        texts.join(places, "copy")
        .select("copy", F.explode(_windows(words_of(F.col("text")), F.col("runs"))).alias("w"))
        .select("copy", "w.*")
        .join(sets, "window")
        .select("copy", "place", (F.col("place") + F.col("length")).alias("end"), "set")
        .distinct()
    )
    # overlapping windows become passages
    before = Window.partitionBy("copy").orderBy("place", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("place") <= reached, 0).otherwise(1)
    passages = (
        found.withColumn("apart", apart)
        .withColumn("passage", F.sum("apart").over(before))
        .groupBy("copy", "passage")
        .agg(F.min("place").alias("start"), F.max("end").alias("end"))
        .groupBy("copy")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    )
    # documents with the same sets of windows have the same items
    held = materialize(found.groupBy("copy").agg(F.array_sort(F.collect_set("set")).alias("sets")))
    listed = (
        held.select("sets")
        .distinct()
        .select("sets", F.explode("sets").alias("set"))
        .join(members, "set")
        .groupBy("sets")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    result = broadcast_if_small(passages.join(held.join(listed, "sets", "left"), "copy").drop("sets"))
    none = lambda name: F.coalesce(F.col(name), F.array().cast(result.schema[name].dataType)).alias(name)
    joined = counted.join(result.withColumnRenamed("copy", "_copy"), "_copy", "left")
    return joined.select(*kept.columns, "n_words", none("passages"), none("items"))
