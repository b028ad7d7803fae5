"""Collocations against counting every phrase by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskbeam.llm import collocations as co

DOCS = "doc_id long, text string, lang string, n int, words string, phrase int"


def by_hand(docs, least, longest, top, absorbed):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {}
    for p, a in frequent.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                part = (p[0], *p[i:i + k])
                inside[part] = max(inside.get(part, 0), a)
    rows = []
    for p, a in frequent.items():
        if 100 * inside.get(p, -1) >= absorbed * a:
            continue
        lang, words = p[0], p[1:]
        score, _, l, r = min((1000 * a * total[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k,
                              counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words)))
        rows.append((lang, -score, -a, " ".join(words).encode(), l, r, total[lang]))
    rows.sort()
    ranks, out = Counter(), []
    for lang, score, a, phrase, l, r, n in rows:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.fixture(scope="module")
def texts():
    draw, words = random.Random(3), "a b c D é the of, x. zz\t".split(" ")
    docs = [(" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "fr", None])) for _ in range(80)]
    return docs + [(None, "en"), ("", None), ("New York City is big! " * 300, "en"), ("new york", "en"), ("\n \x0b", "fr"), *docs[:5]]


@pytest.mark.parametrize("shards,absorbed,block", [(3, 100, 4_000_000), (1, 60, 200)])
def test_matches_counting_all_phrases(spark, texts, monkeypatch, shards, absorbed, block):
    monkeypatch.setattr(co, "BLOCK_BYTES", block)
    rows = [(i if i % 9 else 0, text, lang, 1, "w", 2) for i, (text, lang) in enumerate(texts)]
    got = co.collocations(spark.createDataFrame(rows, DOCS), 12, 5, 40, absorbed, shards).collect()
    assert sorted(map(tuple, got)) == sorted(by_hand(texts, 12, 5, 40, absorbed)) and len(got) > 60


def test_products_beyond_64_bits(spark):
    a = 3_000_000_000
    got = spark.sql(f"select (1000 * cast({a} as decimal(19, 0)) * {a * 7}L) div (cast({a + 1} as decimal(19, 0)) * {a}L) as s").first()
    assert got["s"] == 1000 * a * a * 7 // ((a + 1) * a)


def test_chance_passes_of_the_filter_change_nothing(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, text, lang, 1, "w", 2) for i, (text, lang) in enumerate(texts)], DOCS)
    want = sorted(map(tuple, co.phrase_counts(docs, 30, 4, 2).collect()))
    monkeypatch.setattr(co, "FILTER_BITS", 6)
    assert sorted(map(tuple, co.phrase_counts(docs, 30, 4, 2).collect())) == want and want


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], DOCS), shards=2).count() == 0
