"""Vector and lexical search against plain versions. All vectors and texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from panelstar.llm import lexical_search, vector_search
from tests.llm.test_documents import ODD, words

VECTORS = "vec_id bigint, embedding array<float>"


def search(spark, rows, **options):
    vectors = vector_search.comparable(spark.createDataFrame(rows, VECTORS))
    found = vector_search.nearest(vector_search.trees(vectors, 150, 8), vectors.where("vec_id % 20 = 0"), **options)
    return sorted(map(tuple, found.collect()))


def plain_search(rows, wanted=10):
    able = {i: np.array(v, np.float32).astype(float) for i, v in sorted(rows, key=str)}
    found = []
    for i in (x for x in able if x % 20 == 0):
        near = sorted((math.sqrt(((able[i] - v) ** 2).sum()), j) for j, v in able.items() if j != i)
        found += [(i, rank, j, score) for rank, (score, j) in enumerate(near[:wanted], 1)]
    return sorted(found)


def test_nearest_vectors_equal_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    spread = [(i, rng.normal(size=6).tolist()) for i in range(400)]
    # A third of all vectors are equal, so many distances are.
    equal = [(i, [0.5, -1.0, 0.0, 0.0, 0.0, 2.0]) for i in range(400, 600)]
    got, want = search(spark, spread + equal), plain_search(spread + equal)
    assert [x[:3] for x in got] == [x[:3] for x in want]
    assert np.allclose([x[3] for x in got], [x[3] for x in want], rtol=1e-12, atol=0)


def test_relaxed_pruning_misses_few_neighbours_of_grouped_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 8)) * 5
    rows = [(i, (centres[i % 20] + rng.normal(size=8) * 0.3).tolist()) for i in range(800)]
    got, want = ({x[:3:2] for x in found} for found in (search(spark, rows, factor=1.5), plain_search(rows)))
    assert len(got & want) >= 0.9 * len(want)


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    bad = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [(20 * i, v) for i, v in enumerate(bad)] + [(None, [1.0, 1.0])]
    good = [(200, [1.0, 2.0]), (201, [1.0, 3.0]), (201, [1.0, 3.0]), (220, [1.0, 2.0, 3.0])]
    assert search(spark, rows + good) == [(200, 1, 201, 1.0)]
    assert search(spark, []) == []


def plain_ranking(docs, items, wanted):
    def terms(text):
        folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    counted = [(i, Counter(terms(x))) for i, x in docs]
    counted = [(i, x) for i, x in counted if x]
    total = sum(x.total() for _, x in counted)
    holding = Counter(t for _, x in counted for t in x)
    found = []
    for item, text in items:
        scored = []
        for i, counts in counted:
            length = 100 - 25 + 25 * counts.total() * len(counted) // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 12 * length))
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize("terms_at_once", [500_000, 30])
def test_ranking_equals_a_plain_one(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    pool = words(1, 60).split()
    rng = np.random.default_rng(2)
    texts = [*ODD, *(" ".join(rng.choice(pool, rng.integers(1, 80))) for _ in range(150))]
    texts += [texts[20]] * 40 + ["Été,ÉTÉ-été a1 B2"]
    items = [" ".join(rng.choice(pool, 12)) for _ in range(6)] + ["été A1 a1", "", None, "unheardof", " ".join(pool[:3])]
    docs, asked = list(enumerate(texts)), list(enumerate(items))
    got = lexical_search.ranked_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5),
        spark.createDataFrame(asked, "item_id bigint, text string"),
        wanted=7,
    )
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, asked, 7)


def test_search_of_empty_tables_and_of_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "b"), (3, "b"), (None, None), (4, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b")], "item_id bigint, text string")
    ranked = lexical_search.ranked_documents(docs, items).collect()
    assert [(r["rank"], r["doc_id"]) for r in ranked] == [(1, 3), (2, None)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
