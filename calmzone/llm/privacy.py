"""Sanitising personal data, with the words that would give it away.

Addresses, numbers of cards and phones and the like are found by their form; each
distinct value is a protected entity. Other words can reveal an entity too: those that
hardly ever occur without it. Counts over the whole corpus tell how much of an entity's
information a word discloses,

    share = log(P(entity | word) / P(entity)) / -log P(entity),

which is 1 for a word found only beside the entity and 0 for one that is independent of
it. Words that disclose ``remove_at`` or more are removed, those from ``generalise_at``
on are replaced by what they are: a number, a name, a word. Words count wherever they stand
in a document with the entity.

Most entities occur once, which says nothing about single words. All entities of a kind are
therefore also counted together, and P(kind | word) is drawn towards P(kind) the more, the
fewer the surroundings it was seen in. An entity counts by itself too with words that share
``support`` different surroundings of it. Copies of one passage thus prove nothing.

Defined results: a null or empty text has no spans; other columns are kept, and
columns with the names of the outputs are replaced. Positions count code points and ends
are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions
from calmzone.llm.sizes import broadcast_if_small
from calmzone.session import materialize

KINDS = ("email", "ip", "card", "phone")

SPANS = "array<struct<kind:string,start:int,end:int>>"

# The part of an address from @ on; what stands before it is read backwards, so that a
# long word without @ is passed once only. The digits of an address start where no digit
# stands before them, for the same reason.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?()\"'"


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, end


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four kinds, in the order of ``KINDS``, then by start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def surroundings(text: str, start: int, end: int, words: int, reach: int = 200) -> list[str]:
    """Up to ``words`` words on either side of a span, within ``reach`` characters."""
    before = _WORD.findall(text[max(0, start - reach) : start])[-words:]
    after = _WORD.findall(text[end : end + reach])[:words]
    return [w for w in (word.strip(_EDGES) for word in before + after) if w]


def find(text: Column) -> Column:
    """Spans of a text column by form alone."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [
                [{"kind": k, "start": s, "end": e} for k, s, e in base_spans(t or "")]
                for part in portions(batch)
                for t in part.to_pylist()
            ]
            yield pa.array(rows, kind)

    # not repeated for a filter on its result
    return spans.asNondeterministic()(F.coalesce(text, F.lit("")))


def _mentions(text: Column, spans: Column, words: int) -> Column:
    """Entities of a text with their kinds and a hash of the words around each mention."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("entity", pa.string()), ("around", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,entity:string,around:long>>")
    def mentions(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for texts, found in batches:
            rows = []
            for text, spans in zip(texts, found):
                text, own = text.as_py(), []
                for span in spans.as_py():
                    near = " ".join(surroundings(text, span["start"], span["end"], words))
                    entity = text[span["start"] : span["end"]]
                    own.append({"kind": span["kind"], "entity": entity, "around": xxh64_intdigest(near) >> 1})
                rows.append(own)
            yield pa.array(rows, kind)

    return mentions(text, spans)


def _words(text: Column) -> Column:
    """Distinct words of a text, as ``surroundings`` gives them."""
    cut = F.split(text, r"[\x20\x09-\x0D]+")
    return F.array_distinct(F.transform(cut, lambda w: F.btrim(w, F.lit(_EDGES))))


def disclosing_words(
    documents: DataFrame,
    column: str = "text",
    spans: str = "spans",
    words: int = 8,
    support: int = 3,
    generalise_at: float = 0.8,
    remove_at: float = 0.9,
) -> DataFrame:
    """Words that reveal an entity of the corpus: ``word, share, action``.

    ``documents`` has spans already. A word that reveals several entities has the
    largest share.
    """
    holding = documents.filter(F.size(spans) > 0).select(F.col(column).alias("text"), F.col(spans).alias("spans"))
    held = materialize(
        holding.select(
            F.monotonically_increasing_id().alias("document"),
            _words(F.col("text")).alias("words"),
            _mentions(F.col("text"), F.col("spans"), words).alias("mentions"),
        )
    )
    # each entity by itself (no kind) and all of its kind together (no entity)
    alone = F.struct(F.lit("").alias("kind"), F.col("mention.entity").alias("entity"))
    pooled = F.struct(F.col("mention.kind").alias("kind"), F.lit("").alias("entity"))
    mentions = materialize(
        held.select("document", F.explode("mentions").alias("mention"))
        .select("document", "mention.around", F.explode(F.array(alone, pooled)).alias("of"))
        .groupBy("document", "of.kind", "of.entity")
        .agg(F.min("around").alias("around"))
    )
    enough = (F.col("kind") != "") | (F.col("places") >= support)
    entities = (
        mentions.groupBy("kind", "entity")
        .agg(F.count(F.lit(1)).alias("with_entity"), F.count_distinct("around").alias("places"))
        .filter(enough)
        .drop("places")
    )
    total = documents.count()

    def share(with_word: Column) -> Column:
        prior = F.col("with_entity") / total
        given = F.least(F.lit(1.0), F.col("together") / with_word)
        drawn = (given * F.col("places") + support * prior) / (F.col("places") + support)
        information = -F.log(prior)
        revealed = F.log(F.when(F.col("kind") != "", drawn).otherwise(given)) + information
        return F.when(information > 0, revealed / information).otherwise(F.lit(0.0))

    together = materialize(
        mentions.join(broadcast_if_small(entities), ["kind", "entity"])
        .join(held.select("document", "words"), "document")
        .select("kind", "entity", "with_entity", "around", F.explode("words").alias("word"))
        .filter("word != ''")
        .groupBy("kind", "entity", "with_entity", "word")
        .agg(F.count(F.lit(1)).alias("together"), F.count_distinct("around").alias("places"))
        # a word has its largest share if it is in no other document
        .filter(enough & (share(F.col("together")) >= generalise_at))
    )
    asked = broadcast_if_small(together.select("word").distinct())
    seen = (
        documents.select(F.explode(_words(F.coalesce(F.col(column), F.lit("")))).alias("word"))
        .join(asked, "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("with_word"))
    )
    return (
        together.join(seen, "word")
        .groupBy("word")
        .agg(F.max(share(F.col("with_word"))).alias("share"))
        .filter(F.col("share") >= generalise_at)
        .withColumn("action", F.when(F.col("share") >= remove_at, "remove").otherwise("generalise"))
    )


def _general(word: str) -> str:
    if any(c.isdigit() for c in word):
        return "[NUMBER]"
    return "[NAME]" if word[0].isupper() else "[WORD]"


def _sanitised(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced; of overlapping spans, the first and longest."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        new = {"remove": "", "generalise": _general(text[start:end])}.get(kind, f"[{kind.upper()}]")
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:]


def _apply(text: Column, spans: Column, words: Column) -> Column:
    """All spans of a text, those of disclosing words last, and the sanitised text."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf(f"struct<spans:{SPANS},text:string>")
    def applied(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found, listed in batches:
            all_spans, clean = [], []
            for text, base, actions in zip(texts, found, listed):
                text, own = text.as_py(), [tuple(s.values()) for s in base.as_py() or []]
                if actions := dict(actions.as_py() or []):
                    taken = sorted((s, e) for _, s, e in own)
                    more = []
                    for m in _WORD.finditer(text):
                        word = m[0].strip(_EDGES)
                        if action := actions.get(word):
                            start = m.start() + m[0].index(word)
                            end = start + len(word)
                            if not any(s < end and start < e for s, e in taken):
                                more.append((action, start, end))
                    own += sorted(more)
                all_spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                clean.append(_sanitised(text, own) if own else text)
            yield pa.StructArray.from_arrays(
                [pa.array(all_spans, pa.list_(span)), pa.array(clean, pa.string())], names=["spans", "text"]
            )

    return applied(text, spans, words)


def sanitise(documents: DataFrame, column: str = "text", **limits: float) -> DataFrame:
    """``documents`` with ``base_spans``, ``spans`` and ``clean_text``.

    ``limits`` go to ``disclosing_words``. Spans of disclosing words have the action
    as their kind. A null text stays null.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    kept = documents.drop("base_spans", "spans", "clean_text")
    found = kept.withColumn("base_spans", find(F.col(column)))
    listed = materialize(disclosing_words(found, column, "base_spans", **limits))
    # which texts hold such words: few, and as many rows as there are such texts
    holding = (
        documents.select(F.xxhash64(text).alias("_text"), F.explode(_words(text)).alias("word"))
        .join(broadcast_if_small(listed), "word")
        .groupBy("_text")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "action"))).alias("_words"))
    )
    applied = (
        found.withColumn("_hash", F.xxhash64(text))
        .join(broadcast_if_small(holding), F.col("_hash") == F.col("_text"), "left")
        .withColumn("_applied", _apply(text, F.col("base_spans"), F.col("_words")))
    )
    return applied.select(
        *kept.columns,
        "base_spans",
        F.col("_applied.spans").alias("spans"),
        F.when(F.col(column).isNotNull(), F.col("_applied.text")).alias("clean_text"),
    )
