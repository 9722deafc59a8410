"""Fill-in-middle examples against a plain version that cuts whole texts, and exact round trips."""

import hashlib
import re

import pytest

from lakeforge.llm import fill_in_middle as fim
from tests.llm.corpus import SCHEMA, documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text, share=50, seed=42):
    """Units, form, characters and output of one text, cut as a whole."""
    text = text or ""
    units = UNIT.findall(text)
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in fim.MARKERS) or h3 % 100 >= share:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [16_384, 40])
def test_examples_equal_whole_texts_cut(spark, tmp_path, monkeypatch, frame_bytes):
    monkeypatch.setattr(fim, "FRAME_BYTES", frame_bytes)
    rows = documents(count=150) + [(1000 + k, t, "", "", 0) for k, t in enumerate(["<P> a b", "a <M", "x" * 900, "  é  ü ", " lead", "trail \n"] * 4)]
    store = fim.store_texts(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "store"))
    examples = fim.fill_in_middle(store)
    found = {r.doc_id: r for r in examples.collect()}
    digests = {r.doc_id: r for r in fim.example_digests(examples).collect()}
    forms = set()
    for doc_id, text, *_ in rows:
        r, digest = found[doc_id], digests[doc_id]
        output = fim.unpack(r.output)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, output) == plain_version(doc_id, text)
        assert fim.restore(output, r.form) == (text or "")
        assert digest.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digest.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_frames_without_a_cut_are_not_opened():
    import zstandard

    packer = zstandard.ZstdCompressor()
    frames = [packer.compress(b"a b c"), b"never opened", packer.compress(b" d e")]
    text = fim.StoredText(fim.np.array([3, 5, 7]), fim.np.array([5, 9, 13]), frames, packer, zstandard.ZstdDecompressor())
    low, high = text.seek(2), text.seek(6)
    assert (low, high) == ((0, 3, 3), (2, 2, 11))
    assert text.between(low, high)[1] == b"never opened"


def test_odd_rows(spark, tmp_path):
    """No rows, NULL and repeated ids, and columns named like the results."""
    schema = "doc_id long, text string, n string, frames int, output int"
    assert fim.fill_in_middle(fim.store_texts(spark.createDataFrame([], schema), str(tmp_path / "none"))).count() == 0
    rows = [(None, "a b c", "x", 1, 2), (None, None, "x", 1, 2), (4, "same", "x", 1, 2), (4, "same", "y", 1, 2)]
    examples = fim.fill_in_middle(fim.store_texts(spark.createDataFrame(rows, schema), str(tmp_path / "odd")), share=100)
    found = sorted(((r.doc_id is None, r.n, r.form, fim.unpack(r.output)) for r in examples.collect()), key=str)
    wanted = [(i is None, *(plain_version(i, t, 100)[k] for k in (0, 1, 4))) for i, t, *_ in rows]
    assert found == sorted(wanted, key=str)


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c"), ("abc", "b", "x")])
def test_markers_that_could_overlap_are_refused(markers):
    with pytest.raises(ValueError):
        fim.check_markers(markers)
