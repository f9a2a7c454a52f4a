"""Queries over corpus tables against direct versions in plain Python."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from calmzone.llm import bpe, extraction, jobs, spelling

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
rng = random.Random(4)

#: Words made up for the tests; some are one edit apart.
WORDS = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(60)]
ITEM = " ".join(WORDS[:30])


def _texts():
    """Invented texts: odd ones first, then ones that hold parts of benchmark items."""
    own = lambda n: [rng.choice(WORDS) for _ in range(n)]
    odd = [None, "", " \n.,;", "Straße ÉCOLE naïve \U0001f600 x" * 3, "a", "lettering " * 40, "letterinq " * 3, ITEM, ITEM]
    odd.append(" ".join([*own(5), *WORDS[3:12], *own(5)]))  # nine words of an item are too few
    odd.append("; ".join([*own(5), *WORDS[3:13], *own(2), *WORDS[8:18]]).upper())
    odd.append("\n".join([*own(3), "Short", "item"]))
    return odd + [" ".join(own(rng.choice([10, 25, 400]))) for _ in range(60)] + [" ".join(own(9000))]


TEXTS = _texts()
#: Item ids repeat, one is null, one item is shorter than a window and two have no words.
ITEMS = [(1, ITEM), (2, " ".join(WORDS[5:25])), (2, "short item"), (None, " ".join(WORDS[40:55])), (10, None), (11, "!"), (3, ITEM)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders with filled and with empty tables; extra columns have names that results use."""
    folders = [str(tmp_path_factory.mktemp(name)) for name in ("filled", "none")]
    documents = [(i, t, "en", "web", len(t or ""), "clash", 7, 7, 7, 7.0, "clash") for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, items string, rank long, n_words long"
    schema += ", quality int, toxicity double, clean_text string"
    for folder, rows, items in zip(folders, (documents, []), (ITEMS, [])):
        df = spark.createDataFrame(rows, schema)
        labels = [(i, 1, int(i % 9 == 0), "de") for i, *_ in rows[::2]]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, lang string").write.parquet(f"{folder}/labels.parquet")
        df.repartition(3).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folders


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_benchmark_passages_are_found_word_for_word(spark, tables):
    windows = defaultdict(set)
    for item, text in ITEMS:
        words = _words(text)
        n = min(len(words), 10)
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(item)
    found = {r.doc_id: r for r in jobs.contaminated_documents(spark, tables[0]).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words, hit, items = _words(text), set(), set()
        for n in set(map(len, windows)):
            for at in range(len(words) - n + 1):
                if held := windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= held
        listed = sorted(str(x) for x in items if x is not None)
        digest = sha256(",".join(listed).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(words), len(hit), len(listed), digest, bool(hit))
    assert found[9].n_hit == 0 and found[10].n_hit == 20 and found[11].n_hit == 2
    assert jobs.contaminated_documents(spark, tables[1]).count() == 0


def test_resampling_weighs_and_draws_as_defined(spark, tables):
    def features(text):
        words = _words(text)
        return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    held, target = (Counter(b for t in texts for b in features(t)) for texts in (TEXTS, [t for _, t in ITEMS]))
    s, t = held.total() + 10_000, target.total() + 10_000
    expected = {}
    for i, text in enumerate(TEXTS):
        buckets = features(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s / ((held[b] + 1) * t))) for b in buckets)
        drawn = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        expected[i] = [len(buckets), weight, weight + noise, None]
    able = [i for i in expected if len(_words(TEXTS[i])) >= 20]
    for rank, i in enumerate(sorted(able, key=lambda i: (-expected[i][2], i))[: 5 * len(able) // 100], 1):
        expected[i][3] = rank
    assert {r.doc_id: list(r)[1:] for r in jobs.resampled_documents(spark, tables[0]).collect()} == expected
    assert jobs.resampled_documents(spark, tables[1]).count() == 0


def _apart(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_comparing_all_words(spark, tables):
    counts = Counter()
    for text in TEXTS:
        counts.update(run.translate(LOWER) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in words if _apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in best.items()}
    runs = lambda folder: jobs.read(spark, folder, "documents").select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    found = {r.word: r for r in spelling.group_variants(spelling.vocabulary(runs(tables[0]))).collect()}
    assert found.keys() == words.keys() and any(form.values())
    for w, r in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near) == (form[w], root, words[w], len(near[w]))
        assert r.form_n == (words[form[w]] if form[w] else None)
    assert spelling.group_variants(spelling.vocabulary(runs(tables[1]))).count() == 0


def test_packed_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    content = bpe.rank_file(name="byte_bpe_50k.json")
    named, own = Tokenizer.from_str(content.decode()), bpe.tokenizer(content)
    for text in [*TEXTS[1:12], "one<|endoftext|> two <|endoftext|>", " x  y\n\n"]:
        assert own.encode(text, allowed_special="all") == named.encode(text, add_special_tokens=False).ids


def test_names_that_only_contain_a_marked_word_stay_in_the_article():
    # a page made up for the test
    page = """<article><h2 id="how-to-share-files">Sharing files</h2><p class="notice-period">The notice period is long, as said.</p>
    <section id="related-work"><p>Other authors wrote about this, too.</p></section>
    <div class="comment-list"><p>A reader says, nice.</p></div><div class="ad">Buy this, now.</div></article>"""
    assert extraction.main_text(page).split("\n") == [
        "Sharing files", "The notice period is long, as said.", "Other authors wrote about this, too.",
    ]


def _found(spark, job, tables):
    """Rows of a job by doc_id, one for each document, and none for empty tables."""
    assert job(spark, tables[1]).count() == 0
    rows = job(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    return {r.doc_id: r for r in rows}


def test_encoded_documents_have_the_ids_of_the_rank_file(spark, tables):
    own = bpe.tokenizer(bpe.rank_file())
    for i, r in _found(spark, jobs.encoded_documents, tables).items():
        text = TEXTS[i] or ""
        ids = own.encode_ordinary(text)
        digests = [sha256(b).hexdigest() for b in (",".join(map(str, ids)).encode(), text.encode())]
        assert tuple(r)[1:] == (len(ids), *digests)


def test_quality_measures_are_counted_as_defined(spark, tables):
    for i, r in _found(spark, jobs.quality_verdicts, tables).items():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_shards_hold_every_document_once_and_without_gaps(spark, tables):
    places = defaultdict(list)
    for i, r in _found(spark, jobs.sharded_documents, tables).items():
        content = (TEXTS[i] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(content) + 16, crc32(content), "bytes")
        places[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values()) and max(places) < 40


def test_fingerprints_and_groups_equal_comparing_all_documents(spark, tables):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        runs = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:  # enough passes for the longest chain
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    found = _found(spark, jobs.near_duplicate_groups, tables)
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(TEXTS))}


def test_packed_pieces_hold_each_token_once(spark, tables):
    from tokenizers import Tokenizer

    named = Tokenizer.from_str(bpe.rank_file(name="byte_bpe_50k.json").decode())
    ids = [[*named.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    ends, filled = Counter(), defaultdict(list)
    for r in sorted(jobs.packed_documents(spark, tables[0]).collect(), key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.doc_tokens) == (ends[r.doc_id], len(ids[r.doc_id]))
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        filled[r.sequence_id].append((r.offset, r.length))
    assert [ends[i] for i in range(len(TEXTS))] == list(map(len, ids))
    for pieces in filled.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(pieces[-1]) <= 1024
    assert jobs.packed_documents(spark, tables[1]).count() == 0


def test_toxicity_scores_hold_out_every_fifth_document(spark, tables):
    for i, r in _found(spark, jobs.toxicity_scores, tables).items():
        assert r.held_out == (crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_pipeline_stages_pass_on_other_columns(spark, tables):
    for folder in tables:
        documents = jobs.read(spark, folder, "documents")
        rows = {r.doc_id: r for r in documents.collect()}
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, documents.union(documents), folder)
            assert left.schema.simpleString() == documents.schema.simpleString()
            for r in left.collect():
                same = r.asDict() | {"text": None, "n_chars": None}
                assert same == rows[r.doc_id].asDict() | {"text": None, "n_chars": None}
    packed = corpus_pipeline.run(spark, tables[0])
    assert "sequence_id" in packed.columns and 0 < packed.select("doc_id").distinct().count() <= len(TEXTS)
    assert corpus_pipeline.run(spark, tables[1]).count() == 0
