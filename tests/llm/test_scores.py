"""Classifiers, likelihoods, fingerprints and decontamination."""

import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lakeforge.llm import contamination, edit_fingerprints
from lakeforge.llm.contamination import benchmark_leaks, common_in_order, fit_space
from lakeforge.llm.edit_fingerprints import EditWalk, compare_with_next, halfway_edit, likeness, similar_groups
from lakeforge.llm.lattice import likelihoods
from lakeforge.llm.hashing import SpanHasher
from lakeforge.llm.quality import fit_network, keep_good, quality_scores, score_quality
from lakeforge.llm.text_classes import fit_classes, likeliest_class, word_hashes
from lakeforge.llm.toxicity import toxicity_scores
from lakeforge.llm.word_pieces import Lattice, fit_scores
from tests.llm.corpus import SCHEMA, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def labelled(spark, count=400):
    """Made-up documents: a quarter shouts, another quarter holds one of two invented insults."""
    draw = np.random.default_rng(4)
    docs, labels = [], []
    for k in range(count):
        found = words(draw, int(draw.integers(20, 80)))
        shouts, insults = k % 4 == 0, k % 4 == 1
        if insults:
            found[int(draw.integers(len(found)))] = ["Zwirbler,", "GRONKEL!"][k % 8 == 1]
        text = " ".join(w.upper() + "!!" for w in found) if shouts else " ".join(found)
        docs.append((k, text, None, None, 0))
        labels.append((k, int(not shouts), int(insults)))
    odd = [(None, "no id", None, None, 0), (count, None, None, None, 0), (count + 1, "", None, None, 0)]
    return spark.createDataFrame(docs + odd, SCHEMA), spark.createDataFrame(labels + [(None, 1, None)], "doc_id long, quality int, toxic int")


def held_out_accuracy(found, truth):
    rows = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(rows) > 50 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    return np.mean([r.predicted == truth(r.doc_id) for r in rows])


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    found = quality_scores(docs, labels).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
    assert held_out_accuracy(found, lambda i: int(i % 4 != 0)) > 0.95


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark)
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
    assert held_out_accuracy(found, lambda i: int(i % 4 == 1)) > 0.95


def test_network_gradient_matches_differences():
    network = fit_network([], np.zeros(0))
    network.weights["out"] += np.linspace(-1, 1, len(network.weights["out"]), dtype=np.float32)
    data = np.random.default_rng(8).integers(97, 123, 660, np.uint8)
    offsets, labels = np.array([0, 400, 660]), np.array([1.0, 0.0])

    def loss():
        p = network.score(data, offsets)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    grads = network.gradients(data, offsets, labels)
    for name, at in (("filters", (3, 5)), ("shift", (4,)), ("out", (2,)), ("bias", (0,)), ("bytes", (115, 1))):
        step, before = 1e-3, network.weights[name][at]
        network.weights[name][at] = before + step
        up = loss()
        network.weights[name][at] = before - step
        slope = (up - loss()) / (2 * step)
        network.weights[name][at] = before
        assert grads[name][at] == pytest.approx(slope, rel=0.1, abs=2e-3)


def test_every_part_of_a_long_text_is_read(spark):
    network = fit_network([], np.zeros(0))
    network.weights["out"] += 1
    text = "a" * 5000
    docs = spark.createDataFrame([(1, text), (2, text[:-8] + "ZZZZZZZZ"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_quality(docs, network).collect()}
    assert scores[1] != scores[2]
    assert keep_good(docs, network, least=0.0).count() == 3


def test_likelihoods(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    training = docs.filter("doc_id % 3 > 0")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r for r in likelihoods(docs, training, model).collect()}
    texts = {r[0]: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows}
    counts = Counter(w for i, t in texts.items() if i % 3 for w in [*t, None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*text, None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert found[i].base_score == pytest.approx(base)
        assert -math.inf < found[i].score < 0
    assert likelihoods(docs.limit(0), training, model).count() == 0


def packed(words):
    data = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in data])
    return np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], ends[:-1]]), ends


def test_lattice_equals_the_sum_over_all_segmentations():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=file)
    found = {model.id_to_piece(k).strip("▁").lower().encode() for k in range(3, model.get_piece_size()) if not model.is_byte(k)}
    pieces = sorted((found | {bytes([b]) for b in range(256)}) - {b""})
    draw = np.random.default_rng(6).random(len(pieces) + 1)
    chance = dict(zip([*pieces, None], draw / draw.sum()))
    lattice = Lattice(file, np.log10(draw / draw.sum()))

    def segmentations(word):
        if not word:
            yield []
        for k in range(1, len(word) + 1):
            if word[:k] in chance:
                yield from ([word[:k], *rest] for rest in segmentations(word[k:]))

    spelled = ["a", "there", "international", "größe", "的中", "a", "\x00!"]
    sums, uses = [], Counter()
    for word in spelled:
        paths = [(math.prod(chance[p] for p in path), path) for path in segmentations(word.encode())]
        whole = sum(p for p, _ in paths)
        sums.append(math.log10(whole * chance[None]))
        for p, path in paths:
            uses.update({piece: path.count(piece) * p / whole for piece in set(path)})
    for times in (1, 100):  # a plain loop for few words, arrays for many
        assert lattice.log10_words(*packed(spelled * times)) == pytest.approx(np.array(sums * times))
        expected = lattice.expected_uses(*packed(spelled * times))
        assert expected == pytest.approx(times * np.array([*(uses[p] for p in pieces), len(spelled)]))
    none = np.zeros(0, np.int64)
    assert len(lattice.log10_words(none.astype(np.uint8), none, none)) == 0


def test_fitted_scores_spell_words_better(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = words(np.random.default_rng(2), 300)
    scores = fit_scores(spark.createDataFrame([(w.encode(),) for w in found], "spelled binary"), file)
    assert (10**scores).sum() == pytest.approx(1)
    assert Lattice(file, scores).log10_words(*packed(found)).sum() > Lattice(file).log10_words(*packed(found)).sum() + len(found)


def test_texts_with_other_words_fall_into_other_classes(spark):
    """Made-up texts of two invented languages."""
    draw = np.random.default_rng(9)
    texts = [" ".join(f"{'ab'[k % 2]}{n}" for n in draw.integers(0, 50, 200)) for k in range(60)]
    model = fit_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    [(_, _, _, _, _, firsts, hashes)] = word_hashes(pa.array(texts), SpanHasher())
    found = likeliest_class(model, hashes, firsts)
    assert not set(found[::2]) & set(found[1::2])


def test_every_document_shapes_the_classes(spark):
    """Made-up short texts, too many for a sample to hold them all: the classes follow from the texts, whatever their ids are."""
    drawn = np.random.default_rng(8).integers(0, 60, (24_000, 15)) + 60 * (np.arange(24_000) % 5)[:, None]
    texts = [" ".join(map(str, row)) for row in drawn.tolist()]
    schema = "doc_id long, text string"
    one, other = (fit_classes(spark.createDataFrame(pd.DataFrame({"doc_id": range(n, n + len(texts)), "text": texts}), schema)) for n in (0, 1_000_000))
    assert np.allclose(one, other, atol=1e-3)


def test_likelihood_beats_word_counts_on_unseen_documents(spark):
    """Made-up documents: each keeps to one of two invented languages."""
    draw = np.random.default_rng(5)
    rows = [(k, " ".join(f"{'ab'[k % 2]}{n}" for n in draw.integers(0, 300, 300))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = likelihoods(docs.filter("doc_id >= 300"), docs.filter("doc_id < 300"), file).collect()
    assert len(found) == 100 and all(r.score > r.base_score + 0.2 * r.n_tokens for r in found)


def test_fingerprints_of_edited_and_following_texts(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.doc_id: r for r in compare_with_next(docs).collect()}
    assert len(found) == len(rows)
    texts = [r[1] or "" for r in rows]
    for i, text in enumerate(texts):
        edited = halfway_edit(text, texts[(i + 1) % len(texts)])
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[63].fingerprint == found[64].fingerprint and found[63].near_next == 1
    groups = {r.doc_id: r.group_id for r in similar_groups(spark.createDataFrame(list(found.values()))).collect()}
    assert groups[64] == 63
    assert compare_with_next(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 3])
def test_groups_do_not_depend_on_what_else_is_in_a_bucket(spark, monkeypatch, block):
    """Made-up fingerprints: two are alike, and an unlike, smaller one is in every bucket that they share."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK_PRINTS", block)
    draw = np.random.default_rng(3)
    one = draw.integers(1, 200, 128, np.uint8)
    other, smaller = one.copy(), one.copy()
    other[0:100:4] += 1
    smaller[:100] = 0
    crowd = draw.integers(200, 256, (12, 128), np.uint8)
    crowd[:, 100:] = one[100:]
    prints = [(k, p.tobytes().hex()) for k, p in enumerate([smaller, *crowd, one, other, one])]
    found = similar_groups(spark.createDataFrame([*prints, (None, prints[0][1])], "doc_id long, fingerprint string")).collect()
    assert sorted((r.doc_id, r.group_id) for r in found if r.doc_id is not None) == [*((k, k) for k in range(13)), (13, 13), (14, 13), (15, 13)]
    assert [r.group_id for r in found if r.doc_id is None] == [0]


def test_every_document_gets_its_group(spark, sf0001):
    found = edit_fingerprints.run_edit_fingerprints(spark, sf0001).collect()
    prints = np.array([list(bytes.fromhex(r.fingerprint)) for r in found])
    group = {r.doc_id: r.group_id for r in found}
    assert len(found) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for k, row in enumerate(found):
        assert all(group[found[j].doc_id] == row.group_id for j in np.flatnonzero((prints == prints[k]).mean(1) >= 0.9))


def test_fewer_edits_leave_more_of_a_fingerprint():
    draw = np.random.default_rng(9)
    text = list(" ".join(words(draw, 300)))
    walk, near = EditWalk(), []
    for edits in (0, 2, 20, 200):
        changed = list(text)
        for at in draw.choice(len(text), edits, replace=False):
            changed[at] = "" if at % 2 else "xy"
        a, b = walk.fingerprints(["".join(text), "".join(changed)])
        near.append(likeness(a[None], b[None])[0])
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.8 and near[3] < 0.5


def test_common_in_order():
    a, b = np.array([1, 2, 3, 4, 2], np.uint64), np.array([2, 9, 3, 2, 2, 4], np.uint64)
    assert common_in_order(a, b) == 3 and common_in_order(a, a) == 5 and common_in_order(a, b[:0]) == 0


def test_benchmark_items_are_found_also_when_reworded(spark):
    draw = np.random.default_rng(2)
    items = [" ".join(words(draw, 40)) for _ in range(5)]
    texts = [" ".join(words(draw, 200)) for _ in range(80)]
    reworded = items[1].split()
    reworded[5], reworded[20] = "another", "wording"
    texts[3] = f"{texts[3]}\n{items[0]} {texts[4]}"
    texts[9] = f"{' '.join(reworded)} {texts[9]}"
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == {(3, 0), (9, 1)}
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), benchmark).count() == 0


def test_every_document_shapes_the_latent_space(spark):
    """Made-up short texts, too many for a sample to hold them all: the space follows from the texts, whatever their ids are."""
    drawn = np.random.default_rng(6).zipf(1.3, (70_000, 12)) % 400
    texts = [" ".join(map(str, row)) for row in drawn.tolist()]
    schema = "doc_id long, text string"
    one, other = (fit_space(spark.createDataFrame(pd.DataFrame({"doc_id": range(n, n + len(texts)), "text": texts}), schema)) for n in (0, 1_000_000))
    assert np.array_equal(one.rarity, other.rarity)
    # Directions may be turned around; how close words lie to each other stays.
    near = [s.coordinates[one.rarity < one.rarity.max()] for s in (one, other)]
    assert np.allclose(near[0] @ near[0].T, near[1] @ near[1].T, atol=0.01)


def test_places_near_items_are_found_a_few_texts_at_a_time(monkeypatch):
    draw = np.random.default_rng(8)
    coordinates, wanted = (draw.normal(size=(n, 40)).astype(np.float32) for n in (contamination.TERMS, 30))
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
    hashes, firsts = draw.integers(0, 1 << 60, 200_000, np.uint64), np.arange(0, 200_001, 500)

    def places() -> tuple[set, int]:
        tracemalloc.start()
        found = [*contamination.close_places(hashes, firsts, coordinates, wanted)]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return {row for part in found for row in zip(*(column.tolist() for column in part))}, peak

    some, peak = places()
    assert some and peak < 25e6
    monkeypatch.setattr(contamination, "WORDS_AT_ONCE", len(hashes))
    every, most = places()
    # Sums over other stretches are rounded otherwise, which decides a place just at the limit.
    assert len(some ^ every) <= len(every) / 1000 and most > 2 * peak


def test_short_benchmark_items_are_found_word_for_word(spark):
    """Made-up items of few words, at the end of a text, and in a script without blanks."""
    draw = np.random.default_rng(12)
    texts = [" ".join(words(draw, 200)) for _ in range(60)]
    items = [" ".join(words(draw, n)) for n in (3, 7, 8, 10, 13)] + ["水往低处流，人往高处走。", "山高月小水落石出"]
    for k, item in enumerate(items[:5]):
        texts[k] += f" {item}"
    texts[5], texts[6] = f"古人说{items[5]}大家都知道", f"他写道{items[6]}然后离开"
    texts[7] += f" {' '.join(reversed(items[1].split()))}"
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(k, k) for k in range(7)}
