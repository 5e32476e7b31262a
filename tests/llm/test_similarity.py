"""Near-duplicate texts, similar vectors and inner products against brute force."""

import random
import re

import numpy as np
import pytest

from tally.llm.components import connected_components
from tally.llm import inner_products
from tally.llm.inner_products import top_inner_products
from tally.llm.shingle_join import near_duplicates
from tally.llm.vector_groups import similar_vectors


def components(nodes, linked):
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in linked[a]:
                if top[b] < top[a]:
                    top[a], changed = top[b], True
    return top


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, n) for n in range(2, 30)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {n: 100 for n in range(100, 141)} | {n: 1 for n in range(1, 30)} | {50: 50, 51: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def varied_texts():
    """Made-up texts: copies with a few changed words, a shared passage, odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(draw.randint(40, 90))]
        for _ in range(5):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base[:20] + passage))
    return texts + [None, "", " \t\n", "one two", "ONE\ttwo", "one", "é ü ñ", "word " * 3000, texts[0], texts[0].upper()]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rows = [(i, t, "x", 1) for i, t in enumerate(varied_texts())]
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    linked = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    top = components(list(sets), linked)
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string, n long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, width=width, percent=percent).collect()}
    assert got == {i: (len(s), top[i]) for i, s in sets.items()}


def test_near_duplicates_of_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(table).collect())) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert near_duplicates(table.limit(0)).collect() == []


def vectors():
    draw = np.random.default_rng(3)
    rows = []
    for i in range(60):
        center = draw.standard_normal(16)
        for j in range(4):
            rows.append((len(rows), (center + draw.standard_normal(16) * 0.05).tolist(), i % 3))
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(len(rows) + k, v, 1) for k, v in enumerate(odd)]
    return rows + [(900, rows[0][1], None), (901, rows[0][1], 0), (902, rows[0][1], 0)]


def test_similar_vectors_equal_all_pairs(spark):
    rows = vectors()
    fine = {i: np.array(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    linked = {i: [j for j in fine if i in fine and i != j and labels[i] == labels[j] and cosine(fine[i], fine[j]) >= 0.98] for i in labels}
    top = components(list(labels), linked)
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, id int")
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table).collect()}
    assert got == {i: (len(linked[i]), top[i], top[i] == i) for i in labels}
    assert similar_vectors(table.limit(0)).collect() == []


def test_many_copies_of_one_vector(spark):
    table = spark.range(50_000).selectExpr("id as vec_id", "if(id = 7, array(1D, 2.01D), array(1D, 2D)) as embedding", "'a' as label")
    found = similar_vectors(table).groupBy("n_links", "component_id", "kept").count().collect()
    assert sorted(map(tuple, found)) == [(49_999, 0, False, 49_999), (49_999, 0, True, 1)]


def test_inner_products_equal_full_search(spark):
    rows = [(i, v) for i, v, _ in vectors()]
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:20]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, norm int")
    assert sorted(map(tuple, top_inner_products(table).collect())) == sorted(want)
    assert top_inner_products(table.limit(0)).collect() == []
    assert len(top_inner_products(table.filter("vec_id < 3")).collect()) == 2


def test_inner_products_over_blocks_of_length(spark, monkeypatch):
    # Small blocks and few seeds, so that queries skip blocks of short vectors.
    for name, value in {"CANDIDATES": 40, "QUERIES": 8, "SEEDS": 30}.items():
        monkeypatch.setattr(inner_products, name, value)
    draw = np.random.default_rng(5)
    x = draw.standard_normal((600, 8)) * draw.choice([0.1, 1, 1, 10, 40], (600, 1))
    whole = np.floor(64 * x).astype(int)
    want = [(q, k + 1, i, -s) for q in range(0, 600, 20)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(600) if i != q)[:20])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_inner_products(table).collect())) == sorted(want)
