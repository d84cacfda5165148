"""Searches and fill-in-the-middle against plain computations over small rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fxledger.llm import fill_middle, lexical_search, vector_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def rearranged(number: int, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{number}".encode()).hexdigest()
    one, two, _, four = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if four % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("slice_bytes, moved", [(4 << 20, 1 << 20), (300, 17)])
def test_fill_in_middle(spark, monkeypatch, slice_bytes, moved):
    rng = random.Random(1)
    signs = ["a", "é", "漢", "\n", "<", "P>", "S>", "<M", "\n\n", "word "]
    texts = [None, "", "\n", "a", "a\n", "long line\n" * 5000, *("".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, form string, n int").coalesce(1)

    def small(batches, run):
        monkeypatch.setattr(fill_middle, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(fill_middle, "MOVED_AT_ONCE", moved)
        return run(batches)

    filled = fill_middle.fill_in_middle(docs)
    rows = {r["doc_id"]: tuple(r)[1:] for r in filled.collect()}
    assert rows == {i: rearranged(i, t) for i, t in enumerate(texts)}
    back = {r["doc_id"]: r["restored"] for r in fill_middle.restore_texts(filled).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    # The same steps with slices of a few texts and bytes.
    for batch in docs.select("doc_id", "text").toArrow().to_batches():
        out = list(small(iter([batch]), fill_middle._fill_batches(fill_middle.Choice())))
        assert [t for b in out for t in b.column("output").to_pylist()] == [rows[i][-1] for i in batch.column(0).to_pylist()]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 24))
    x = np.concatenate([centres[rng.integers(0, 8, 1500)] + rng.normal(size=(1500, 24)) * .4, np.repeat(centres[:1], 60, axis=0)])
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24]
    rows = [(i, v.tolist(), 1.5) for i, v in enumerate(x)] + [(5000 + 20 * i, v, 0.0) for i, v in enumerate(odd)] + [(0, x[0].tolist(), 2.5)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double"),
                                          "vec_id % 20 = 0").toPandas().sort_values(["query_id", "rank"])
    assert sorted(set(found["query_id"])) == list(range(0, len(x), 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = (x[query] * x).sum(axis=1)
        others = np.delete(np.arange(len(x)), query)
        want = others[np.lexsort((others, -scores[others]))[:20]]
        assert own["rank"].tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12)
        hits += len(set(want) & set(own["vec_id"]))
        if query >= 1500:  # copies: ties go to the smaller ids
            assert own["vec_id"].tolist() == want.tolist()
    assert hits >= 0.95 * len(found)


def test_nearest_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (3, [2.0]), (4, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(few, "vec_id = 0").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 2.0), (0, 2, 4, 2.0)]
    assert vector_search.nearest_vectors(few.limit(0), "vec_id = 0").count() == 0


def test_stopping_limit():
    # Known 95 % points of the chi-square distribution.
    assert round(vector_search.chi_square_limit(0.95, 8), 3) == 15.507
    assert round(vector_search.chi_square_limit(0.95, 2), 3) == 5.991


def best_by_hand(texts: list, item: str | None) -> list[tuple[int, int]]:
    terms = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    lengths = [sum(t.values()) for t in terms]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    scores = Counter()
    for term in TERM.findall((item or "").translate(LOWER)):
        held = [i for i, t in enumerate(terms) if term in t]
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(held) + 1)))
        for i in held:
            damping = 75 + 25 * lengths[i] * n // total
            scores[i] += weight * (1000000000 * terms[i][term] // (1000 * terms[i][term] + 12 * damping))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:20]


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_rank_documents(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    rng = random.Random(8)
    words = ["".join(rng.choices("abÀé漢Z9", k=rng.randint(1, 3))) for _ in range(80)]
    signs = [" ", ", ", "\n", "-", "_", "\x00"]

    def text(n):
        return "".join(w + rng.choice(signs) for w in rng.choices(words, k=n))

    texts = [None, "", "...", *(text(rng.choice([1, 5, 30, 200])) for _ in range(400)), *["the same words"] * 30, text(20000)]
    items = [None, "", "no such words here", "the same", "The THE same", text(3), text(12), text(40), " ".join(words)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, rank int, item_id int")
    asked = spark.createDataFrame([*enumerate(items), (5, items[5]), (None, "same")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, asked).orderBy("rank").collect()
    for i, item in [*enumerate(items), (None, "same")]:
        own = [r for r in found if r["item_id"] == i]
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(r["doc_id"], r["score"]) for r in own] == best_by_hand(texts, item)


def test_rank_documents_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a c")], "item_id int, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        assert lexical_search.rank_documents(d, i).collect() == []
