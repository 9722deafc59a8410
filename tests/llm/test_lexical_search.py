"""Ranked search against scores of every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakeforge.llm import lexical_search
from lakeforge.llm.lexical_search import search_documents
from tests.llm.corpus import SCHEMA, documents, words


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def every_score(rows, items, count):
    """The best documents of each item after scoring all of them."""
    held = [(r[0], Counter(terms(r[1]))) for r in rows]
    held = [(i, c) for i, c in held if c]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    found = []
    for item_id, text in items:
        wanted, scores = Counter(terms(text)), []
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in wanted}
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // length
            score = sum(r * weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t, r in wanted.items())
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:count])]
    return found


@pytest.mark.parametrize(("most_positions", "together"), [(1 << 20, 2000), (200, 7)])
def test_results_equal_scoring_everything(spark, monkeypatch, most_positions, together):
    """Also with filters so small that nearly every bit is set, which must only cost time."""
    monkeypatch.setattr(lexical_search, "MOST_POSITIONS", most_positions)
    monkeypatch.setattr(lexical_search, "ITEMS_TOGETHER", together)
    rows, draw = documents(count=250), np.random.default_rng(4)
    rows += [(900 + k, " ".join(words(draw, 5) * (k % 70 + 1)), "", "", 0) for k in range(90)]
    items = [(k, " ".join(rows[11 * k + 3][1].split()[2:30])) for k in range(12)]
    items += [(50, "KA ka lo-LO 12"), (51, None), (52, "..."), (53, "nowhere-else"), (54, "one")]
    found = search_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == sorted(every_score(rows, items, 20))


def test_bounds_exclude_most_documents(spark, tmp_path):
    rows = documents(count=400)
    docs = spark.createDataFrame(rows, SCHEMA)
    items = lexical_search.Items([" ".join(rows[5][1].split()[:12])])
    items.weigh(lexical_search.corpus_counts(docs, items))
    best = every_score(rows, [(0, " ".join(rows[5][1].split()[:12]))], 3)
    signatures = lexical_search.write_signatures(docs, str(tmp_path / "signatures"))
    kept = {r.doc_id for r in lexical_search.possible_results(signatures, items, np.array([best[-1][3]])).collect()}
    assert {b[2] for b in best} <= kept and len(kept) < 40


def test_odd_rows(spark):
    """No documents, no items, NULL and repeated ids, and columns named like the results."""
    docs = spark.createDataFrame([(None, "red fox", 1), (3, "red fox", 2), (3, "red fox", 3), (5, None, 4)], "doc_id long, text string, score int")
    items = spark.createDataFrame([(1, "Fox", "x"), (1, "red red", "y"), (None, "fox", "z")], "item_id long, text string, doc_id string")
    found = search_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 9
    assert [r.doc_id for r in found.filter("item_id is null").orderBy("rank").collect()] == [None, 3, 3]
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0
