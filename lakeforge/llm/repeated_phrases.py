"""Removal of passages that repeat earlier documents, with phrase automata.

A word goes if a window of 50 words around it also starts in a document with a
smaller id. Three steps find these windows without comparing documents:

1. Every window names one phrase of 25 words inside it, the one with the smallest
   hash, so equal windows name the same phrase. Phrases named by two different
   texts are confirmed as recurring.
2. Each shard of documents gets an Aho-Corasick automaton of the recurring phrases
   its documents are known for, and all its documents are streamed through it.
   Only windows around an occurrence can recur.
3. For those, a 96-bit hash of the whole window decides: the smallest document
   per hash is found by aggregation, and windows of later documents are removed.

Exact copies of a text are settled by its digest before, so a large group of them
costs one text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BASES, BYTE_VALUES, NOT_BLANK, U64, SpanHasher, text_slices, word_spans
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

WINDOW, PHRASE = 50, 25


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every window of ``width`` values, from running minima of blocks."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, ~U64(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def named_spans(symbols: np.ndarray, firsts: np.ndarray, window: int, span: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the spans that windows name, each once.

    ``firsts`` are the texts' first symbols; windows never cross texts. Of spans
    that share the high half of the hash, the first one in the window is named.
    """
    hashes = hasher.windows(symbols, span)
    ranked = hashes & U64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=U64)
    chosen = (sliding_least(ranked, window - span + 1) & U64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    inside = text[: len(chosen)] == text[window - 1 :] if len(chosen) else np.zeros(0, bool)
    starts = np.unique(chosen[inside])
    return starts, hashes[starts]


def name_phrases(docs: DataFrame) -> DataFrame:
    """``phrase, digest, start``: the phrases that each text's windows name."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
                words = hasher.spans(BYTE_VALUES[data], starts, ends)
                at, hashes = named_spans(words, firsts, WINDOW, PHRASE, hasher)
                text = np.searchsorted(firsts, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        batch.column(0).take(pa.array(first + text)),
                        pa.array((at - firsts[text]).astype(np.int32)),
                    ],
                    ["phrase", "digest", "start"],
                )

    return docs.select("digest", "text").mapInArrow(name, "phrase long, digest binary, start int")


def locate(texts: list[list[str]], phrases: list[set[str]]) -> list[np.ndarray]:
    """Word places at which any of the shard's phrases begins, for each text (a list of words)."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrase in set().union(*phrases):
        automaton.add_word(phrase, len(phrase))
    if not len(automaton):
        return [np.zeros(0, np.int64)] * len(texts)
    automaton.make_automaton()
    out = []
    for words in texts:
        line = f" {' '.join(words)} "
        hits = np.array([end - size + 1 for end, size in automaton.iter(line)], np.int64)
        blanks = np.cumsum([0, *(len(w) + 1 for w in words)]) if len(hits) else hits
        out.append(np.searchsorted(blanks, hits))
    return out


def windows_near_phrases(texts: DataFrame) -> DataFrame:
    """``high, low, doc_id, digest, start``: hashes of all windows around an occurrence of a recurring phrase."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [SpanHasher(b) for b in BASES]
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2)):
                starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
                raw = data.tobytes()
                spelled = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
                words = [spelled[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
                named = batch.column(3).slice(first, end - first).to_pylist()
                phrases = [{f" {' '.join(w[s : s + PHRASE])} " for s in at or ()} for w, at in zip(words, named)]
                # A window is near a phrase if it holds all of it.
                change = np.zeros(len(spelled) + 1, np.int64)
                for begin, stop, at in zip(firsts[:-1], firsts[1:], locate(words, phrases)):
                    np.add.at(change, np.maximum(begin, begin + at + PHRASE - WINDOW), 1)
                    np.add.at(change, np.minimum(begin + at, stop - WINDOW) + 1, -1 * (stop - begin >= WINDOW))
                    if stop - begin < WINDOW:
                        change[begin:stop] = 0
                near = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                symbols = hashers[0].spans(BYTE_VALUES[data], starts, ends)
                high, low = (h.spans(symbols, near, near + WINDOW) for h in hashers)
                text = np.searchsorted(firsts, near, "right") - 1
                for lo in range(0, len(near), 50_000):
                    part = slice(lo, lo + 50_000)
                    rows = pa.array(first + text[part])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(high[part].view(np.int64)),
                            pa.array((low[part] >> U64(32)).astype(np.uint32).view(np.int32)),
                            batch.column(0).take(rows),
                            pa.array((near - firsts[text])[part].astype(np.int32)),
                        ],
                        ["high", "low", "doc_id", "start"],
                    )

    columns = texts.select("doc_id", "digest", "text", "starts")
    return columns.mapInArrow(search, "high long, low int, doc_id long, start int")


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def cut_words(docs: DataFrame, with_text: bool) -> DataFrame:
    """Remove the windows at ``starts`` (or, for ``is_copy``, all words) and digest the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank = bytes(b for b in range(256) if not NOT_BLANK[b])
        for batch in batches:
            ids, texts, starts, copies = (batch.column(k) for k in range(4))
            total, removed, digests, kept = [], [], [], []
            for text, at, is_copy in zip(texts, starts.to_pylist(), copies.to_pylist()):
                words = (text.as_py() or "").encode().translate(bytes(32 if b in blank else b for b in range(256))).split()
                gone = np.zeros(len(words) + 1, np.int64)
                if is_copy and len(words) >= WINDOW:
                    gone[:] = 1
                elif at:
                    at = np.unique(at)
                    gone[at] += 1
                    np.add.at(gone, at + WINDOW, -1)
                    gone = np.cumsum(gone)
                left = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                total.append(len(words))
                removed.append(int((gone[:-1] > 0).sum()))
                digests.append(hashlib.sha256(left).hexdigest())
                kept.append(left.decode() if with_text else None)
            columns = [ids, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return docs.select("doc_id", "text", "starts", "is_copy").mapInArrow(cut, RESULT)


def digest(text: Column) -> Column:
    """A 16-byte key of a whole text."""
    return F.unhex(F.md5(text.cast("binary")))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Documents without the passages that repeat an earlier document.

    Needs ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` of the words left, joined by one blank, and
    ``kept_text`` itself if asked for; a row per input row. NULL texts are empty.
    A document without an id is neither cut nor a source; rows with the same id
    are no sources for each other.
    """
    place = Workspace(docs.sparkSession, "repeated-phrases")
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    firsts = keyed.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = write_parquet(firsts, place.path("firsts"))

    named = write_parquet(name_phrases(keyed.filter("doc_id is not null")), place.path("phrases"))
    recurring = named.groupBy("phrase").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a <> b").select("phrase")
    starts = named.join(recurring, "phrase").groupBy("digest").agg(F.collect_set("start").alias("starts"))
    sources = firsts.join(starts, "digest", "left").withColumnRenamed("first_id", "doc_id")
    near = write_parquet(windows_near_phrases(keyed.join(sources, ["doc_id", "digest"])), place.path("windows"))

    earliest = near.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    repeated = near.join(earliest.drop("last_id"), ["high", "low"]).filter("first_id < doc_id")
    # Rows with one id have a text each; a repeated window of either is cut from its own text only.
    cuts = repeated.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    copies = firsts.withColumnRenamed("first_id", "source_id")
    placed = keyed.select("doc_id", "digest").filter("doc_id is not null").distinct().join(copies, "digest")
    side = placed.join(cuts, "doc_id", "left").select("doc_id", "digest", "starts", (F.col("source_id") < F.col("doc_id")).alias("is_copy"))
    return cut_words(keyed.join(side, ["doc_id", "digest"], "left"), with_text)


def run_repeated_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from each document because a window of 50 words repeats an earlier document."""
    return remove_repeats(read_documents(spark, source_dir), with_text=False).drop("kept_text")
