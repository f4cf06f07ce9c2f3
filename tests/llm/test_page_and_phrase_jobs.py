"""Page verdicts, filter interactions and phrases against brute-force versions, with odd rows. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, filter_audit, url_filters

URLS = [
    "http://www.Example.ORG/es/1", "http://example.org/en/12?x", "http://example.org/en/2", "https://a.com/fr/x#y", "http://a.com/de", "http://com/de/",
    "http://notorg/x", "http://free-bets.example.com/en/1", "http://casino-win.org/x", "http://adsworth.com/en", "ftp://x.net", "http://spam-farm.net?a://b.org/", "no address", "", None, "a://b://c/", "http://org",
]


def _verdict(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in url_filters.PAGE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(url_filters.UNWANTED_HOST_WORDS) else "allow"


def test_page_verdicts_match_brute_force(spark):
    rows = [(i, u, "old") for i, u in enumerate([*URLS, *URLS[:3], "http://x.net/" + "long/" * 20000])]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    hosts = url_filters.unwanted_hosts(pages.select(url_filters.url_host(F.col("url")).alias("host")))
    judged = url_filters.judge_urls(pages, hosts)
    results = judged.select("page_id", "host", "path", "rule", "verdict").collect()
    assert {r.page_id: tuple(r)[1:] for r in results} == {i: _verdict(u) for i, u, _ in rows}
    assert url_filters.judge_urls(pages.limit(0), hosts).count() == 0


@pytest.mark.parametrize("keys_per_cascade, max_bytes", [(10**6, 10**6), (900, 600)])
def test_membership_is_exact_whatever_the_split(spark, keys_per_cascade, max_bytes):
    rows = spark.range(6000).select(F.when(F.col("id") % 100 != 7, F.concat(F.lit("k"), F.col("id") % 5000)).alias("key"), "id", F.lit(3).alias("listed"))
    listed = spark.range(0, 9000, 13).select(F.concat(F.lit("k"), "id"))
    got = url_filters.mark_listed(rows, "key", listed, keys_per_cascade=keys_per_cascade, max_broadcast_bytes=max_bytes).collect()
    assert len(got) == 6000
    assert all(r.listed == (r.id % 100 != 7 and r.id % 5000 % 13 == 0) for r in got)


def test_nothing_or_everything_listed(spark):
    keys = spark.range(50).select(F.col("id").cast("string").alias("key"))
    assert not any(r.listed for r in url_filters.mark_listed(keys, "key", keys.limit(0)).collect())
    assert all(r.listed for r in url_filters.mark_listed(keys, "key", keys).collect())


def _audit(docs, labels):
    """All rows of the audit, by applying the filters in each order."""
    parts = {}
    for doc, text, source in docs:
        text, words = text or "", re.findall("[^ \t-\r]+", text or "")
        copy = any(d is not None and doc is not None and d < doc and (t or "") == text for d, t, _ in docs)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": copy,
        }
        marks = [any(d == doc and row[i] == 1 for d, *row in labels) for i in (0, 1)]
        parts.setdefault(source or "", []).append(({f for f in fails if fails[f]}, *marks))
    rows = {}
    for part, all_docs in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = all_docs
            for step, f in enumerate(order, 1):
                gone, stay = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                fails = sum(f in d[0] for d in all_docs)
                rows[part, "".join(order), step] = [len(stay), len(gone), fails - len(gone), sum(d[0] == {f} for d in all_docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                left = stay
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_filter_interactions_match_every_order(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Word", "a", "b#", "ü", "x", f"w{rng.random()}", f"v{rng.random()}"][rng.randrange(2) * 5 :]) for _ in range(rng.choice([0, 3, 60, 80]))) for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["one", "two", "", None])) for i in range(150)]
    docs += [(None, texts[0], "one"), (3, texts[0], "one"), (3, texts[0], "one"), (200, None, "two"), (201, "", "three"), (202, "Long words " * 30000, "two")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 160, 2)] + [(4, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, good int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels = [row for row in labels if row[0] is not None]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.filter_interactions(table, marks).collect()}
    assert got == _audit(docs, labels)
    assert filter_audit.filter_interactions(table.limit(0), marks).count() == 0


def _phrases(docs, min_count, top):
    uses, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            uses.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = {lang: [] for lang in total}
    found = {p: a for p, a in uses.items() if len(p) > 2 and a >= min_count}
    for (lang, *words), a in found.items():
        cuts = [(2000000 * a // (uses[lang, *words[:k]] + uses[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        longer = (b for (other, *ws), b in found.items() if other == lang and len(ws) > len(words) and any(ws[i : i + len(words)] == words for i in range(len(ws))))
        if not any(100 * b >= 80 * a for b in longer):
            rows[lang].append((-score, -a, " ".join(words).encode(), uses[lang, *words[:k]], uses[lang, *words[k:]]))
    return {(lang, i): (p.decode(), -a, x, y, total[lang], -s) for lang, r in rows.items() for i, (s, a, p, x, y) in enumerate(sorted(r)[:top], 1)}


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_brute_force(spark, top):
    rng = random.Random(3)
    words = ["Red", "river", "stone", "über", "under", "bright", "\u00a0x", "sky.", "while,", "a\tb", "no\r\nbody", "😀", "o'er"]
    text = lambda n: rng.choice([" ", "  "]).join(rng.choice(words[: rng.choice([3, 13])]) for _ in range(n))
    passage = text(200)
    docs = [(rng.choice(["en", "de", None]), text(rng.randrange(150))) for _ in range(60)] + [("en", passage + text(9))] * 30
    docs += [("en", None), ("de", ""), ("fr", " .\n"), ("und", "one"), ("en", "again " * 5000), ("en", "\n\n,one. ")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in collocations.collocations(table, min_count=12, top=top).collect()}
    assert got == _phrases(docs, 12, top)


def test_chunks_hold_every_phrase_start_once():
    rng = random.Random(8)
    for size in (0, 1, 2, 3, 4, 5, 3000):
        words = [rng.choice("abcdefgh") for _ in range(size)]
        chunks, starts = collocations.parse(" ".join(words).encode())
        assert [w for c, n in zip(chunks, starts) for w in c.decode().split(" ")[:n]] == words
    assert len(chunks) > 20


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
