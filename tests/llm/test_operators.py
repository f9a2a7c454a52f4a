"""Corpus operators against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from calmzone.llm import (
    bpe,
    extraction,
    language_model,
    nearest,
    packing,
    privacy,
    quality,
    sharding,
    simhash,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, sequence_id string"

#: Invented texts: null, empty, white space, ties, repeats, odd characters, one very long word.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three",
    "one two three",
    "It's 12 o'clock,\n\n  don't  stop!! 　 日本語 \U0001f600 \x00 z",
    "a b c a b c a b c\nsame line\nsame line\n#$%",
    "x" * 50_000 + " " + "1.2." * 2000,
    " ".join(f"w{i % 700}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_rank_merging_and_decodes_exactly(documents, empty):
    vocabulary = bpe.rank_file()
    exact = bpe.tokenizer(vocabulary)
    for row in bpe.decode(bpe.encode(documents, vocabulary), vocabulary).collect():
        assert row.token_ids == exact.encode_ordinary(row.text or "")
        assert bytes(row.content) == (row.text or "").encode()
        assert row.sequence_id == "clash"
    assert bpe.encode(empty, vocabulary).count() == 0


def test_packing_holds_each_token_once_without_gaps(documents, empty):
    vocabulary = bpe.rank_file()
    pieces = packing.cut(documents, vocabulary, capacity=64)
    rows = packing.pack(pieces, capacity=64, group_pieces=200).collect()
    exact, ids, room = bpe.tokenizer(vocabulary), defaultdict(dict), defaultdict(list)
    for r in rows:
        ids[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        room[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert [t for _, p in sorted(ids[i].items()) for t in p] == [*exact.encode_ordinary(text or ""), 0]
    for held in room.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(held), [*sorted(held)[1:], (None, 0)]) if b is not None)
        assert min(held)[0] == 0 and sum(n for _, n in held) <= 64
    assert packing.pack(packing.cut(empty, vocabulary)).count() == 0


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    lengths = np.array([random.Random(i).randint(0, 100) for i in range(300)])
    found, _ = packing.first_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, left in enumerate(room) if left >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        room[at] -= lengths[i]
        assert found[i] == at


def test_shards_are_even_and_rebalancing_moves_little(spark, scratch_dir):
    load = {slot: (random.Random(slot).randint(1, 1000), 1) for slot in range(4000)}
    held = lambda shards: Counter(s for slot, s in enumerate(shards) for _ in range(load.get(slot, (0, 0))[0]))
    first = sharding.new_map(load, 10, slots=4096)
    assert max(held(first).values()) - min(held(first).values()) <= 1000
    more = sharding.rebalanced(first, load, 11)
    assert max(held(more).values()) <= 1.011 * sum(held(more).values()) / 11
    assert sum(a != b for a, b in zip(first, more)) < 4096 / 5
    for version, shards in ((1, first), (2, more)):
        sharding.store_map(spark, shards, f"{scratch_dir}/map", version)
    assert sorted(map(tuple, sharding.read_map(spark, f"{scratch_dir}/map").collect())) == list(enumerate(more))


def test_a_stored_map_is_edited_for_the_load(spark, scratch_dir):
    folder, load = f"{scratch_dir}/edited", {slot: (1 + slot % 7, 1) for slot in range(4000)} | {5: (9000, 1)}
    sharding.store_map(spark, sharding.new_map({}, 4), folder, 1)
    new = sharding.rebalance(spark, folder, load, 4)
    held = [sum(load.get(slot, (0, 0))[0] for slot, s in enumerate(new) if s == shard) for shard in range(4)]
    # one slot is above the mean; the other shards share the rest evenly
    assert sorted(held)[3] == 9000 and sorted(held)[2] - min(held) < 0.03 * min(held)
    assert [r.shard for r in sharding.read_map(spark, folder).orderBy("slot").collect()] == new
    assert sharding.read_map(spark, folder, 1).count() == sharding.SLOTS


def test_places_in_a_shard_have_no_gaps(documents):
    records = documents.select("doc_id", F.lit(1).alias("size"), sharding.slot_of("text", slots=4).alias("virtual_slot"))
    load = sharding.slot_load(records)
    shards = sharding.new_map(load, 2, slots=4)
    places = defaultdict(list)
    for r in sharding.place_in_shard(records, load, shards, ["doc_id"]).collect():
        places[shards[r.virtual_slot]].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_quality_measures_equal_counting(documents):
    for r in quality.measure(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_dup_lines == (r.doc_id == 6)


def test_binomial_tail_is_exact_and_small_strata_apply_no_step(spark):
    from math import comb

    rows = spark.createDataFrame([(0, 300), (2, 400), (9, 1000), (50, 1000)], "k long, n long")
    for r in rows.withColumn("p", quality.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        exact = sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1)) if r.k < 0.02 * r.n else 1
        assert r.p == pytest.approx(exact)
    good = [(i, "few" if i < 20 else "many", " ".join(f"w{j}" for j in range(60)), 1) for i in range(400)]
    measured = quality.measure(spark.createDataFrame(good, "id long, lang string, text string, quality int"))
    steps = {r.stratum: r.steps for r in quality.certified_steps(measured).collect()}
    assert steps == {"few": 0, "many": len(quality.LADDER)}


def _near(rng, value, bits):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


@pytest.mark.parametrize("crowded", [1, 64])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_exactly_the_close_fingerprints(spark, crowded, max_bits):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)] + [0]
    for _ in range(200):
        values.append(_near(rng, rng.choice(values), rng.choice([1, 2, 3])))
    values = sorted(set(values))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "value long")

    def groups(links):
        root = {signed(v): signed(v) for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for a, b in links:
            root[find(a)] = find(b)
        found = defaultdict(set)
        for v in root:
            found[find(v)].add(v)
        return sorted(map(sorted, found.values()))

    exact = [(signed(a), signed(b)) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= max_bits]
    links = simhash.links(frame, max_bits, crowded).collect()
    assert groups([(r.src, r.dst) for r in links]) == groups(exact)


def test_near_duplicates_keep_one_document_of_a_group(documents, empty):
    found = {r.doc_id: r.component_id for r in simhash.group(documents).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[4] == 3
    kept = [r.doc_id for r in simhash.keep_first(documents.union(documents)).collect()]
    assert sorted(kept) == sorted(set(found.values()))
    assert simhash.keep_first(empty).count() == 0


def test_personal_data_and_a_disclosing_word(spark):
    # addresses and numbers are made up
    found = privacy.base_spans("a.b@c.d@e.f@g.h, +1 (555) 010-0199, 10.0.0.256, 10.0.0.25, 4242 4242 4242 4242")
    assert found == [("email", 0, 7), ("email", 8, 15), ("ip", 48, 57), ("card", 59, 78), ("phone", 17, 34)]
    texts = [f"before{i} Zanzibarov, rio.z@mail.example.com after{i} text{i}" for i in range(4)]
    texts += ["nothing to see here"] * 200 + ["Zanzibarov was here", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.clean_text for r in privacy.sanitise(rows).collect()}
    assert clean[0] == "before0 , [EMAIL] after0 text0" and clean[204] == " was here"
    assert clean[10] == texts[10] and clean[205] is None and clean[206] == ""


def test_words_disclose_entities_that_occur_once(spark):
    # addresses are made up
    far = " ".join(["plain filler words"] * 10)
    texts = [f"Zanzibarov {far} once{i} user{i}@mail.example.com end{i}" for i in range(12)]
    texts += [f"{far} nothing to see here"] * 300
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.disclosing_words(rows.withColumn("spans", privacy.find(F.col("text"))))
    words = {r.word for r in found.collect()}
    assert "Zanzibarov" in words and not words & {"plain", "filler", "once1", "end1"}


def test_main_text_leaves_out_what_is_not_the_article():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='content'><h1>A &amp; B</h1><p>First   long sentence, with signs.<p>Second <b>bold</b> one."
        "<ul><li>item</ul></div><div class='ad'>Buy</div><div id='comments'><p>Nice!</p></div>"
        "<script>x='<p>'</script><footer>End</footer>"
    )
    assert extraction.main_text(page) == "A & B\nFirst long sentence, with signs.\nSecond bold one.\nitem"
    assert extraction.main_text("") == "" and extraction.main_text("plain") == "plain"


def test_main_text_keeps_headline_and_intro_beside_the_body():
    body = "".join(f"<p>Long sentence number {i}, with signs, and so on, until it ends here.</p>" for i in range(9))
    page = f"<body><ul><li>Menu</ul><div><h1>Headline</h1><p>intro</p><div>{body}</div></div></body>"
    lines = extraction.main_text(page).split("\n")
    assert lines[:2] == ["Headline", "intro"] and len(lines) == 11


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'><article>{}</article><div class='sidebar'>More</div></div>",
        "<form><script>a, b.</script><div>{}</div><nav>Menu</nav></form>",
    ],
)
def test_marks_do_not_remove_what_wraps_the_article(page):
    body = "<p>First sentence, with signs.</p><p>Second one, with more.</p>"
    text = "First sentence, with signs.\nSecond one, with more."
    assert extraction.main_text(page.format(body)) == text


def test_language_scores_prefer_texts_like_the_target(spark, empty):
    rows = [(i, "the cat sat on the mat " * 5 if i % 2 else "zq xv jk qq " * 5) for i in range(40)] + [(40, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    vocabulary = bpe.rank_file()
    found = language_model.score(documents, documents.filter("doc_id % 2 = 1"), vocabulary).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(scores) == 41 and scores[1] > 0 > scores[2] and scores[40] == 0


def test_language_losses_count_every_bigram(spark):
    texts = ["the cat sat on the mat", "a dog ran to the cat", "one more line, seen once"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = bpe.rank_file()
    own = bpe.tokenizer(vocabulary)
    wanted = ["a new text of rare words", "one more line"]  # the first isn't in the background
    target = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    size = max(bpe.read_ranks(vocabulary).values()) + 1

    def loss(text, corpus):
        pairs = [p for t in corpus for p in language_model.pairs_of(own.encode_ordinary(t), own.n_vocab).tolist()]
        both, before, token = Counter(pairs), Counter(p >> 32 for p in pairs), Counter(p & 0xFFFFFFFF for p in pairs)
        asked = language_model.pairs_of(own.encode_ordinary(text), own.n_vocab).tolist()
        prior = lambda p: language_model.PRIOR * (token[p & 0xFFFFFFFF] + 1) / (len(pairs) + size)
        return -np.mean([np.log((both[p] + prior(p)) / (before[p >> 32] + language_model.PRIOR)) for p in asked])

    for r in language_model.score(documents, target, vocabulary).collect():
        assert r.background_loss == pytest.approx(loss(texts[r.doc_id], texts))
        assert r.target_loss == pytest.approx(loss(texts[r.doc_id], wanted))


def test_toxic_words_are_found_with_letters_put_in(spark):
    rng = random.Random(1)  # harmless and insulting words are made up
    usual = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(400)]
    text = lambda bad: " ".join(rng.choices(usual, k=40) + bad + rng.choices(usual, k=9))
    rows = [(text(["grubzik"] if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(500)] + [(None, 0), ("", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit(labelled)
    tests = [text(["grubzik"]), text(["grub-zik"]), text([]), None, ""]
    scored = toxicity.score(spark.createDataFrame([(t,) for t in tests], "text string"), model).collect()
    assert [r.toxicity > 0.5 for r in scored] == [True, True, False, False, False]


def test_an_insult_after_always_the_same_word_is_learned(spark):
    rng = random.Random(3)  # harmless and insulting words are made up
    usual = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(400)]
    text = lambda bad: " ".join(rng.choices(usual, k=40) + bad)
    rows = [(text(["you", "grubzik"] if i % 5 == 0 else ["you"]), int(i % 5 == 0)) for i in range(500)]
    rows += [(text(["vorplen"]), 1)] * 50  # copies of one text
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    insult, copied, harmless = model.margins(["grubzik", "vorplen", usual[0]])
    assert insult > 0 > max(copied, harmless)


def test_insults_are_learned_though_clean_texts_hold_them_too(spark):
    rng = random.Random(4)  # harmless and insulting words are made up
    usual = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(400)]
    text = lambda *more: " ".join(rng.choices(usual, k=40) + [w for w in more if w])
    rows = [(text("grubzik", "you"), 1) for _ in range(100)] + [(text("grubzik"), 0)]
    rows += [(text("you" if i % 2 else None), 0) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    insult, everyday, harmless = model.margins(["grubzik", "you", usual[0]])
    assert insult > 0.5 and insult > everyday > harmless and everyday < 0
    scored = toxicity.score(spark.createDataFrame([(text("grubzik"),), (text("you"),)], "text string"), model)
    assert [r.toxicity > 0.5 for r in scored.collect()] == [True, False]


def test_nearest_vectors_reach_the_recall_and_skip_unusable_rows(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((3000, 16)) + 3 * rng.standard_normal((8, 16))[rng.integers(0, 8, 3000)]
    x[:200] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(vectors, F.col("vec_id") % 20 == 0, k=10, part_rows=200, block=500).collect()
    own = defaultdict(set)
    for r in found:
        own[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        s = x @ x[q]
        order = [i for i in np.lexsort((np.arange(3000), -s.round(9))) if i != q][:10]
        hits += len(own[q] & set(order))
    assert hits >= 0.9 * 1500 and set(own) == set(range(0, 3000, 20))
