"""Ranked search against scoring every document.  All small texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tally.llm.lexical_search import build_segment, rank_documents, search_segment
from tally.llm.queries import documents_of_benchmark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(documents, items, k=10):
    docs = [(i, Counter(TERM.findall(t.translate(LOWER)))) for i, t in documents if i is not None and t]
    docs = [(i, c, c.total()) for i, c in docs if c]
    count, total = len(docs), sum(n for _, _, n in docs)
    holders = Counter(t for _, c, _ in docs for t in c)
    texts = {}
    for item, text in items:
        if item is not None:
            texts[item] = max(text or "", texts.get(item, ""))
    out = []
    for item, text in texts.items():
        terms = Counter(TERM.findall(text.translate(LOWER)))
        scores = []
        for i, c, n in docs:
            m = 25 + 75 * n * count // total
            score = sum(q * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_odd_texts_and_ties(spark):
    draw = random.Random(3)
    words = ["alpha", "Beta", "é", "漢字", "x1", "the", "of", "z"]
    docs = [(i, draw.choice([" ", ", ", "-"]).join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(150)]
    docs += [(200 + i, "alpha beta") for i in range(40)] + [(5, "alpha beta"), (None, "alpha"), (300, None), (301, ""), (302, "!?"), (303, "the " * 30_000)]
    draw.shuffle(docs)
    items = [(1, "ALPHA beta, beta"), (2, None), (3, "unknown"), (4, "É é x1"), (4, "a"), (None, "the"), (5, "the of z x1 alpha beta é 漢字"), (6, "the")]
    tables = [spark.createDataFrame(r, f"{n} long, text string, score string") for r, n in (([(*d, "x") for d in docs], "doc_id"), ([(*i, "x") for i in items], "item_id"))]
    got = sorted(tuple(r) for r in rank_documents(*tables).collect())
    assert got == plain_ranks(docs, items)
    assert rank_documents(tables[0].limit(0), tables[1]).count() == 0 == rank_documents(tables[0], tables[1].limit(0)).count()


@pytest.mark.parametrize("seed", range(5))
def test_segment_search_equals_full_scan(seed):
    draw = np.random.default_rng(seed)
    n, terms = 500, 12
    times = (draw.random((n, terms)) < draw.random(terms)) * draw.integers(1, 4, (n, terms))
    owner, term = np.nonzero(times)
    docs, length = draw.permutation(n) * 3, times.sum(axis=1) + draw.integers(0, 3, n)
    seg = build_segment(docs, length, owner, term, times[owner, term], n, int(length.sum()))
    weight = draw.integers(0, 3, terms)
    norm = 25 + 75 * length * n // length.sum()
    scores = (10**9 * times // (1000 * times + 8 * norm[:, None]) * weight).sum(axis=1)
    want = [(i, s) for s, i in sorted(zip(-scores, docs)) if s < 0][:10]
    ids, found = search_segment(seg, np.arange(terms), weight, 10)
    assert list(zip(ids, -found)) == want


def test_odd_table(spark, odd_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(tuple(r) for r in documents_of_benchmark(spark, odd_dir).collect()) == plain_ranks(docs, items)
