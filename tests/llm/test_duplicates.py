"""Near duplicates, repeated phrases and repeated bytes against brute force."""

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from lakeforge.llm import repeated_bytes
from lakeforge.llm.near_duplicates import choose_bands, keep_one_per_class, similarity_classes
from lakeforge.llm.repeated_bytes import remove_repeated_bytes
from lakeforge.llm.repeated_phrases import remove_repeats
from lakeforge.llm.runs import whole_runs
from tests.llm.corpus import SCHEMA, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def grams(text):
    found = WORD.findall(text or "")
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_similarity_classes_equal_all_pairs(docs, rows):
    sets = [grams(r[1]) for r in rows]
    lead, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] == sets[j] or sets[i] | sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                lead[b] = a
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_classes(docs).collect()}
    assert found == {i: (root(i), links[i]) for i in range(len(rows))}
    kept = sorted(r.doc_id for r in keep_one_per_class(docs).collect())
    assert kept == sorted({root(i) for i in range(len(rows))})


def test_phrases_of_fifty_words_go_from_later_documents(docs, rows):
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i, found in texts.items():
        for k in range(len(found) - 49):
            first.setdefault(tuple(found[k : k + 50]), i)
    result = {r.doc_id: r for r in remove_repeats(docs).collect()}
    removed = 0
    for i, found in texts.items():
        gone = [False] * len(found)
        for k in range(len(found) - 49):
            if first[tuple(found[k : k + 50])] < i:
                gone[k : k + 50] = [True] * 50
        left = " ".join(w for w, g in zip(found, gone) if not g)
        removed += sum(gone)
        assert (result[i].n_words, result[i].n_removed, result[i].kept_text) == (len(found), sum(gone), left)
        assert result[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert removed > 500


def test_strings_of_200_bytes_go_everywhere(docs, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    counts = collections.Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    result = {r.doc_id: r for r in remove_repeated_bytes(docs).collect()}
    removed = 0
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if counts[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        left = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        removed += sum(gone)
        assert (result[i].n_bytes, result[i].n_removed, result[i].n_spans, bytes(result[i].kept)) == (len(text), sum(gone), spans, left)
    assert removed > 2000


def test_a_string_that_overlaps_itself_repeats(spark):
    docs = spark.createDataFrame([(1, "ab" * 150), (2, "c" * 201), (3, "d" * 200)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs).collect()} == {1: 300, 2: 201, 3: 0}


def test_a_common_line_does_not_gather_its_surroundings(spark, monkeypatch):
    """Made-up pages share a line of 150 or 230 bytes, each with other text around it."""
    draw = np.random.default_rng(6)
    short, long = (" ".join(words(draw, 80))[:n].encode().decode("utf-8", "ignore") for n in (150, 230))
    texts = [f"{' '.join(words(draw, 60))}{long if k % 3 else short}{' '.join(words(draw, 60))}" for k in range(90)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    wanted = {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    assert all((wanted[k][0] >= len(long.encode())) == (k % 3 > 0) for k in range(90))

    sizes = spark.sparkContext.accumulator(0)
    compare = repeated_bytes.repeated_reach

    def bounded(contexts, *rest):
        sizes.add(len(contexts) > 20)
        return compare(contexts, *rest)

    monkeypatch.setattr(repeated_bytes, "TOGETHER", 20)
    monkeypatch.setattr(repeated_bytes, "repeated_reach", bounded)
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()} == wanted
    assert sizes.value == 0


def test_contexts_of_many_spans_are_compared_at_once():
    spans = np.repeat(np.arange(50), np.arange(50) % 7 + 1)
    batches = [pa.record_batch({"span": spans[k : k + 9]}) for k in range(0, len(spans), 9)]
    found = [t.column("span").to_pylist() for t in whole_runs(iter(batches), "span", 20)]
    assert sum(found, []) == spans.tolist() and all(len(f) <= 20 for f in found)
    assert len(found) < 15 and all(a[-1] < b[0] for a, b in zip(found, found[1:]))
    assert [t.num_rows for t in whole_runs(iter(batches), "span", 2)].count(7) == 7


@pytest.mark.parametrize("operator", [similarity_classes, remove_repeats, remove_repeated_bytes, keep_one_per_class])
def test_no_documents_and_odd_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    odd = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (5, "other", 4)], "doc_id long, text string, start int")
    assert operator(odd).count() == (3 if operator is keep_one_per_class else 4)
