"""Source mixing, token files and the corpus pipeline's steps."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeforge.llm.mixing import mix_sources, repeat_documents
from lakeforge.llm.token_files import TokenFile, WordEncoder, default_tokenizer, read_tokens, write_tokens
from tests.llm.corpus import SCHEMA, documents


def filled(sizes, weights, budget, most):
    """Clamp and share the excess again and again."""
    target, fixed = {}, set()
    while True:
        left = budget - sum(target[s] for s in fixed)
        weight = sum(weights[s] for s in sizes if s not in fixed)
        target |= {s: left * weights[s] / weight for s in sizes if s not in fixed}
        over = {s for s in sizes if s not in fixed and target[s] > most * sizes[s]}
        if not over:
            return target
        target |= {s: most * sizes[s] for s in over}
        fixed |= over


def test_mixture_meets_its_targets(spark):
    draw = np.random.default_rng(3)
    rows = [(k, "w " * int(draw.integers(0, 60)), ["a", "b", "c", "d", None][min(4, k % 13)]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, (5, 2, 1), 1.5, 2)
    found = mixed.collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    weights = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2)))
    expected = filled(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(expected[source]) and own[0].source_size == sizes[source]
        assert sum(r.taken for r in own) == pytest.approx(expected[source], abs=60)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found)
    again = mix_sources(docs.repartition(7), (5, 2, 1), 1.5, 2).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}
    assert repeat_documents(docs, mixed).count() == sum(r.repetitions for r in found)
    assert mix_sources(docs.limit(0), (5, 2, 1), 1.5, 2).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    rows = documents()
    manifest = write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), default_tokenizer(), str(tmp_path / "tokens"), end_id=0)
    found = sorted(read_tokens(manifest).collect(), key=lambda r: r.doc_id)
    plain, start = Tokenizer.from_file(default_tokenizer()), 0
    for row, (doc_id, text, *_) in zip(found, rows, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.tokens) == (doc_id, start, ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_texts_of_odd_characters_are_encoded_as_usual():
    """Random strings of letters, marks and white space, which are cut into words before they are encoded."""
    plain, draw = Tokenizer.from_file(default_tokenizer()), np.random.default_rng(5)
    pieces = [*"ab1.,'!\n\t  é×ñ😀\u0301\u00a0\u3000\0<|", "'s", "'ll", " a", "<|endoftext|>", "\r\n", "中文"]
    texts = ["".join(draw.choice(pieces, draw.integers(0, 15))) for _ in range(20_000)]
    found = WordEncoder(default_tokenizer()).encode(pa.array([None, *texts]))
    assert all(ids.tolist() == plain.encode(t, add_special_tokens=False).ids for ids, t in zip(found, ["", *texts], strict=True))


def test_one_document_is_read_alone_and_damage_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "first text"), (2, "second text"), (None, "no id")], "doc_id long, text string").coalesce(1)
    manifest = write_tokens(docs, default_tokenizer(), str(tmp_path / "tokens"), end_id=0)
    path = next(r.file for r in manifest.collect() if r.documents)
    file = TokenFile(path)
    place = len(file.doc_ids) - 1
    assert file.read(place)[0][-4:] == bytes(4)
    damaged = bytearray(open(path, "rb").read())
    damaged[int(file.begins[place + 1]) - 1] ^= 255
    other = os.path.join(tmp_path, "damaged.zst")
    open(other, "wb").write(damaged)
    with pytest.raises(Exception):
        TokenFile(other).read(place)
    assert read_tokens(write_tokens(docs.limit(0), default_tokenizer(), str(tmp_path / "none"), end_id=0)).count() == 0
