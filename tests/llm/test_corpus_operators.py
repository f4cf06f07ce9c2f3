"""Text corpus operators against brute force, exact round trips and held-out accuracy, with odd rows.

All texts are made up.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import contamination, licence_notices, line_quality, maxent_scores, near_duplicates
from quarry.llm import personal_data, quality_votes, repeated_passages, site_lines, word_bpe
from quarry.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, kept int, n_words int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY_FILE)


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("the of red river stone walked under bright morning sky while nobody spoke a word".split()) + rng.choice(["", "s", "ed", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: copies, near copies, null, empty, blank and long texts, and a shared passage."""
    passage = _prose(99, 70)
    rows = [(i, _prose(i, 120)) for i in range(12)]
    rows += [(20, _prose(3, 120)), (21, _prose(4, 119) + " changed"), (22, None), (23, ""), (24, " \n\t"), (25, "One")]
    rows += [(30, f"{_prose(30, 30)} {passage} {_prose(31, 20)}"), (31, f"{passage}\n{_prose(32, 60)}"), (32, "x" * 5000), (33, _prose(33, 9000))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "site", 7, 7) for i, t in texts], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts):
    prints = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r[0]: (r[1] % 2**64, r[2]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], least[i]) for i in prints}


def test_crowded_fingerprints_stay_linked(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(62)
    prints = sorted({centre ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(8)} | {rng.getrandbits(62) for _ in range(50)})
    classes = spark.createDataFrame(list(enumerate(prints)), "root long, fingerprint long")
    found = {r[0]: r[1] for r in connected_components(near_duplicates.fingerprint_links(classes)).collect()}
    least = list(range(len(prints)))
    for _ in range(6):
        least = [min(least[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 2) for x in prints]
    assert [found.get(i, i) for i in range(len(prints))] == least


def test_repeated_passages_match_all_windows(docs, texts):
    first: dict[tuple, int] = {}
    words = {i: (t or "").encode().split() for i, t in texts}
    for i in sorted(words):
        for s in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][s : s + 50]), i)
    want = {}
    for i, w in words.items():
        gone = {k for s in range(len(w) - 49) if first[tuple(w[s : s + 50])] < i for k in range(s, s + 50)}
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r[0]: tuple(r[1:]) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == want and want[31][1] == 70 and want[20][1] == 120


def test_tokens_equal_the_tokenizers_library(docs, texts):
    library = Tokenizer.from_file(VOCABULARY)
    got = {r.doc_id: (r.token_ids, r.decoded) for r in word_bpe.encode_and_decode(docs, VOCABULARY).collect()}
    for i, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))
    apart = docs.select("doc_id", word_bpe.encode(F.col("text"), VOCABULARY, docs.sparkSession).alias("ids"))
    apart = apart.select("doc_id", "ids", word_bpe.decode(F.when(F.col("doc_id") != 1, F.col("ids")), VOCABULARY, docs.sparkSession).alias("text"))
    assert {r.doc_id: (r.ids, r.text) for r in apart.collect()} == got | {1: (got[1][0], "")}
    encoder = word_bpe.WordEncoder(open(VOCABULARY, encoding="utf-8").read())
    for text in ["ΑΣ it's 42!! <|endoftext|>x", "é\x1ca\u0085b", "日本 🙂"]:
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)


def test_benchmark_hits(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, f"Zero, {item.upper()}! end"), (2, "a short\nITEM here"), (3, "shorts items"), (4, None), (5, "")]
    hits = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", "text", contamination.benchmark_hits(F.col("text"), benchmark).alias("h")).collect()
    assert [(r.h.n_words, r.h.n_hit, r.h["items"]) for r in hits] == [(16, 14, ["1"]), (4, 2, ["2"]), (2, 0, []), (0, 0, []), (0, 0, [])]
    assert rows[0][1][hits[0].h.spans[0].start : hits[0].h.spans[0].end] == item.upper()


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_benchmark_windows_match_brute_force(spark, window):
    rng = random.Random(window)
    words = lambda n: [rng.choice(["a", "b", "c", "é"][: rng.choice([2, 4])]) for _ in range(n)]
    items = {str(i): words(rng.randrange(40)) for i in range(12)}
    texts = [words(rng.randrange(60)) + rng.choice([*items.values()])[3:30] + words(5) + ["new"] * rng.randrange(3) for _ in range(80)]
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] + [(None, "new new")], "item_id string, text string")
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    for row in docs.select("i", contamination.benchmark_hits(F.col("text"), benchmark, window_words=window).alias("h")).collect():
        text, hit, found = texts[row.i], set(), set()
        for item, own in [*items.items(), (None, ["new", "new"])]:
            size = min(window, len(own))
            grams = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            at = [k for k in range(len(text) - size + 1) if tuple(text[k : k + size]) in grams]
            hit |= {k + j for k in at for j in range(size)}
            found |= {item} if at and item else set()
        assert (row.h.n_words, row.h.n_hit, row.h["items"]) == (len(text), len(hit), sorted(found))


def test_empty_benchmark(spark):
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert spark.range(2).select(contamination.benchmark_hits(F.lit("some words"), nothing).alias("h")).select("h.n_hit", "h.n_words").collect() == [(0, 2), (0, 2)]


def test_benchmark_of_many_parts(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, "red stone river " * 600_000), (2, item), (3, "river one")], "item_id long, text string")
    text = "red stone river " * 5 + item + " end"
    docs = spark.createDataFrame([(text,), (None,), ("nothing here",)], "text string").coalesce(1)
    hits = [r.h for r in docs.select(contamination.benchmark_hits(F.col("text"), benchmark).alias("h")).collect()]
    assert [(h.n_words, h.n_hit, h["items"]) for h in hits] == [(30, 29, ["1", "2", "3"]), (0, 0, []), (2, 0, [])]
    assert [(s.start, s.end) for s in hits[0].spans] == [(0, len(text) - 4)]


def test_site_lines(spark):
    rows = [(i, f"Shop menu\n{_prose(i, 9)}\n", "a") for i in range(8)] + [(9, "Shop menu", "b"), (10, None, "a"), (11, "", None)] + [(12, "copy", "c")] * 9
    got = site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_page_share=0.5).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got if r.lines_dropped} == set(range(8))
    assert {r.text for r in got if r.doc_id > 8} == {"Shop menu", None, "", "copy"}


def test_small_sites_lose_their_footer(spark):
    rows = [(f"Page {site} {i}\nShop footer", site) for site, n in {"a": 1, "b": 2, "c": 4, "d": 12}.items() for i in range(n)]
    got = site_lines.drop_site_lines(spark.createDataFrame(rows, "text string, source string")).collect()
    assert {(r.source, r.lines_dropped, r.text.count("\n")) for r in got} == {("a", 0, 1), ("b", 1, 0), ("c", 1, 0), ("d", 1, 0)}


def test_rare_headers_go_and_short_lines_stay(spark):
    rows = [(i, f"Page {i}" + "\nShop header" * (i % 12 == 0) + "\nYes." * (i % 25 == 1), "a") for i in range(300)]
    got = site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.lines_dropped} == set(range(0, 300, 12))
    assert not any("header" in r.text for r in got) and sum("Yes." in r.text for r in got) == 12


def test_line_rules(spark):
    good = "\n".join(_prose(i, 60) for i in range(3))
    menu = "\n".join(" | ".join(_prose(i, 12).split()) for i in range(9))
    rows = [(1, good), (2, menu), (3, "again " * 80), (4, None), (5, ""), (6, f"{good}\nAll rights reserved."), (7, " ".join(w + "$$$" for w in good.split()))]
    got = {r.doc_id: r for r in line_quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 6} and got[6].cleaned == good
    assert got[3].n_repeat_words == 80 and got[3].base_failed and got[4].n_words == 0
    windows = Counter(zip(good.split(), good.split()[1:], good.split()[2:]))
    places = [i for i, w in enumerate(zip(good.split(), good.split()[1:], good.split()[2:])) if windows[w] > 1]
    assert got[1].n_repeat_words == len({i + k for i in places for k in range(3)})


def test_votes_of_neighbours(spark):
    texts = {i: _prose(i, 40) if i % 2 else _prose(i, 40).replace(" ", "%% ") for i in range(80)} | {99: "?", 100: None, 101: ""}
    # Rows of an id that is repeated often have one vote, and of unlabelled, unknown and later ids none.
    labels = [(i, i % 2) for i in range(60)] + [(99, None), (500, 1)] + [(0, 0)] * 300
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts.items()] + [(0, texts[0], 0.5)] * 20, "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in quality_votes.neighbour_votes(docs, spark.createDataFrame(labels, "id long, label int")).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(60, 80)) and scores[100] == scores[101] == 0

    terms = {i: quality_votes._terms((t or "").encode()) for i, t in texts.items()}
    space = quality_votes.latent_space(np.stack([terms[i] for i in range(60)]))
    places = {i: t @ space for i, t in terms.items()}
    cosine = lambda a, b: float(a @ b) / max(1e-12, math.hypot(*a) * math.hypot(*b))
    for i in range(80):
        nearest = sorted(((cosine(places[i], places[j]), j % 2) for j in range(60)), reverse=True)[: quality_votes.NEIGHBOURS]
        assert scores[i] == pytest.approx(sum(c * label for c, label in nearest) / sum(c for c, _ in nearest), abs=1e-3)


def test_votes_without_labels(spark, docs):
    none = spark.createDataFrame([(1, None)], "id long, label int")
    assert {r.score for r in quality_votes.neighbour_votes(docs, none).collect()} == {0.0}


def test_personal_data(spark):
    text = "Mail ann.b@mail.example.com or call +1 (555) 010-2233; later 555 010 2233. From 10.0.0.7, card 4111 1111 1111 1111."
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)] == [
        ("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 010-2233"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"),
    ]
    assert personal_data.pattern_spans("0" * 5000 + ".1.2.255") == [(0, 1, 5008)] and not personal_data.pattern_spans("1.2.3.256")
    docs = spark.createDataFrame([(text,), (None,), ("",), ("id 1234567",)], "text string")
    found = docs.select(personal_data.personal_data(F.col("text"), personal_data.train(docs)).alias("f")).collect()
    assert sum(s.pattern for s in found[0].f) == 4 and found[1].f == found[2].f == []


def test_repeated_mentions_are_labelled_over_skip_links(spark, monkeypatch):
    """A number without its country code is a phone number only where the text has it in full elsewhere. All numbers are made up."""
    rng, word = random.Random(2), lambda: _prose(rng.randrange(999), 12)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [f"{word()} +1 {n} {word()} +1 {n} {word()} {rng.randrange(10**9, 10**10)}" for n in (number() for _ in range(400))]
    rows += [f"{word()} {n} {word()} {n}" for n in (rng.randrange(10**9, 10**10) for _ in range(200))]
    model = personal_data.train(spark.createDataFrame([(r,) for r in rows], "text string"))
    full, short = "Call +1 (555) 010-2233 today", "555 010 2233"
    tests = [f"{full} or, near the river, {short} later", f"Nothing but {short} here", f"{full} or 555 010 2244"]

    def added(text):
        return [text[a:b] for a, k, b in personal_data._added(text, personal_data.pattern_spans(text), model) if personal_data.KINDS[k] == "phone"]

    assert list(map(added, tests)) == [[short], [], []]
    links = personal_data._links
    monkeypatch.setattr(personal_data, "_links", lambda text, mentions: [link for link in links(text, mentions) if not link[2]])
    assert added(tests[0]) == []


@pytest.mark.parametrize("links, tolerance", [([(0, 1, 0), (1, 2, 1), (1, 3, 0)], 1e-3), ([(0, 1, 0), (1, 2, 0), (2, 3, 0), (0, 3, 1)], 0.05)])
def test_message_passing_matches_enumeration(links, tolerance):
    """Exact without loops, but for rounds that have not settled, and close with one."""
    rng = np.random.default_rng(4)
    nodes, weights = rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)) * 0.7
    want = np.zeros((4, 3))
    for labels in np.ndindex(3, 3, 3, 3):
        weight = math.exp(sum(nodes[i, k] for i, k in enumerate(labels)) + sum(weights[s, labels[i], labels[j]] for i, j, s in links))
        want[range(4), labels] += weight
    got = personal_data.label_probabilities(nodes, links, weights)
    assert np.abs(got - want / want.sum(axis=1, keepdims=True)).max() < tolerance


def test_personal_data_of_odd_texts(spark):
    nothing = spark.createDataFrame([], "text string")
    assert nothing.select(personal_data.personal_data(F.col("text"), personal_data.train(nothing))).count() == 0
    # Made-up card numbers. After a very long text, two stand side by side, which no pattern allows.
    text = "4845168114407329 or " + "x " * 200_000 + "7536784127813050 4845168114407329"
    docs = spark.createDataFrame([(text,)], "text string")
    found = docs.select(personal_data.personal_data(F.col("text"), personal_data.train(docs)).alias("f")).first().f
    assert [(s.kind, s.start, s.end) for s in found if s.pattern] == [("card", 0, 16)]
    assert all(s.end - s.start == 16 for s in found)


def test_licence_notices(spark):
    rows = [("Some text.\nReleased under the\nMIT License!",), ("Licensed under CC BY-NC 4.0.",), ("a license to speak",), (None,), ("",)]
    got = spark.createDataFrame(rows, "text string").select(licence_notices.licence_notices(F.col("text")).alias("n")).collect()
    assert [[n.licence for n in r.n] for r in got] == [["MIT"], ["CC-BY-NC-4.0"], [], [], []]


def test_whole_licences_and_headers(spark):
    templates = licence_notices.licence_templates()
    whole = {name: texts[-1] for name, texts in templates.items() if name != "All-Rights-Reserved"}
    header = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"
    rows = [(name, f"Some words first.\n{text}\nSome words after.") for name, text in whole.items()]
    rows += [("header", header), ("cut", whole["MIT"][:200]), ("named", whole["BSD-3-Clause"].replace("the copyright holder nor", "Shop nor"))]
    found = spark.createDataFrame(rows, "name string, text string").select("name", licence_notices.licence_notices(F.col("text")).alias("n")).collect()
    got = {r.name: r.n for r in found}
    for name, text in whole.items():
        assert [(n.licence, n.coverage) for n in got[name]] == [(name, 1.0)], name
        assert got[name][0].end - got[name][0].start > 0.98 * len(text.strip()) - 3, name
    assert [n.licence for n in got["header"]] == ["GPL-3.0"] and [n.licence for n in got["named"]] == ["BSD-3-Clause"]
    assert [n.licence for n in got["cut"]] == ["MIT"] and got["cut"][0].coverage < 0.3


def test_model_beats_single_words(spark):
    rng = random.Random(5)

    def line():
        tongue = rng.choice(["alba berna corva delta".split(), "ixen oxen uxen exen".split()])
        return " ".join(rng.choice(tongue) for _ in range(40))

    train = spark.createDataFrame([(line(),) for _ in range(3000)], "text string").coalesce(2)
    new = spark.createDataFrame([(i, line()) for i in range(20)] + [(98, None), (99, "unseen")], "doc_id long, text string")
    rows = {r.doc_id: r for r in maxent_scores.score_texts(new, *maxent_scores.train(train)).collect()}
    assert sum(rows[i].score for i in range(20)) > sum(rows[i].base_score for i in range(20))
    assert (rows[98].n_tokens, rows[98].n_known, rows[99].n_tokens, rows[99].n_known) == (1, 1, 2, 1)


def test_few_words_train_every_feature(spark):
    text = "red stone river morning"
    model, _ = maxent_scores.train(spark.createDataFrame([(text,)], "text string"))
    words, starts = maxent_scores._tokens(pa.array([text]))
    contexts = maxent_scores._contexts(maxent_scores._hashes(words), starts)
    for rows in maxent_scores._rows(contexts, np.zeros(len(words), dtype=np.int64), len(model.weights)):
        assert model.weights[rows].any(axis=1).all()


def test_gradient_step_sums_the_slopes_of_shared_rows():
    """Against a plain version that goes through the steps one by one."""
    rng = np.random.default_rng(7)
    count, slots = 300, maxent_scores.SLOTS
    weights, start = maxent_scores._aligned(rng.normal(size=(512, slots))), maxent_scores._aligned(rng.normal(size=(9, slots)))
    squares = np.full(len(weights), 1e-2, dtype=np.float32)
    rows, nodes, taken = rng.integers(0, 512, (3, count)), rng.integers(0, 9, count), rng.integers(0, slots, count)
    rows[0, :40] = 5
    slopes = np.exp(start[nodes] + weights[rows].sum(axis=0))
    slopes /= slopes.sum(axis=1, keepdims=True)
    slopes[np.arange(count), taken] -= 1
    sums = np.zeros((512, slots))
    for own in rows:
        for row, slope in zip(own, slopes):
            sums[row] += slope
    want_squares = squares + (sums**2).mean(axis=1)
    want = weights - maxent_scores.LEARNING_RATE * sums / np.sqrt(want_squares)[:, None]
    maxent_scores._improve(weights, squares, start, rows, nodes, taken)
    assert np.allclose(weights, want, atol=1e-4) and np.allclose(squares, want_squares, rtol=1e-4)


def test_words_of_one_class_follow_their_contexts(spark):
    """Two words of one class are told apart, and the probabilities of all words add up to one in every context."""
    rng, hash_of = random.Random(6), lambda w: xxhash.xxh64_intdigest(w, 42)
    first, second = [w for w in (f"v{i}" for i in range(99)) if hash_of(w) % 16 == 3][:2]
    filler = lambda: " ".join(f"w{int(1500 * rng.random() ** 3)}" for _ in range(12))
    texts = [f"{filler()} left {first} {filler()} right {second} {filler()}" for _ in range(600)]
    texts += [" ".join(f"w{i}" for i in range(1500)) + 20 * " the of and to in is it on at by we he she they you i left right"] * 60
    model, counts = maxent_scores.train(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(2))
    tree, known = model.tree, {bytes(r.word): r.n for r in counts.collect()}
    assert tree.levels == 2 and len(known) == model.distinct

    def probabilities(before, words):
        hashes = maxent_scores._hashes([x for w in words for x in (before, w, b"")])
        leaves = maxent_scores.leaf_scores(model, tree.start(), hashes, np.arange(0, len(hashes), 3), tree.find(hashes))[1::3]
        return dict(zip(words, 10 ** leaves * [known.get(w, 0) + 1 for w in words]))

    unseen = {hash_of(w) % 256: w for w in (f"new{i}".encode() for i in range(4000))}
    pair = [first.encode(), second.encode()]
    hashes = maxent_scores._hashes(pair)
    at, nodes, slots = tree.steps(hashes, tree.find(hashes))
    assert len(unseen) == 256 and slots[0] == slots[1] >= maxent_scores.CLASSES
    for before in (b"left", b"right", b"w7", b"new1"):
        assert sum(probabilities(before, [*known, *unseen.values()]).values()) == pytest.approx(1, abs=1e-3)
    left, right = probabilities(b"left", pair), probabilities(b"right", pair)
    assert left[pair[0]] > 3 * left[pair[1]] and right[pair[1]] > 3 * right[pair[0]]


def test_model_of_nothing_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], "text string")
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None)], "doc_id long, text string")
    rows = maxent_scores.score_texts(docs, *maxent_scores.train(nothing)).collect()
    assert sorted((r.n_tokens, r.n_known) for r in rows) == [(1, 0), (3, 0), (3, 0)]
    assert len({r.score for r in rows if r.doc_id}) == 1 and all(r.score < 0 and r.base_score == 0 for r in rows)


def test_pipeline_stages_keep_columns_and_take_odd_tables(spark, docs):
    import corpus_pipeline

    folder = corpus_pipeline.work_dir(spark, "test-corpus")
    spark.createDataFrame([(1, "an item of the benchmark")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for table in (docs.union(docs), docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, table, folder)
            assert got.columns[: len(docs.columns)] == docs.columns, name
            got.write.format("noop").mode("overwrite").save()
