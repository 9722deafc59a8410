"""Likelihood of texts under a subword lattice and the words of similar texts.

Every way to cut a word into pieces of an existing subword vocabulary counts
(see ``word_pieces``), so any string has a probability. The pieces' scores are
fitted to the distinct words of the training documents. On this base stand the
words' counts: over all training documents, within each class of similar texts
(see ``text_classes``), and earlier in the same text. Each level moves mass from
the one below. Every step is a proper probability given what came before; their
product, summed over the classes, is the probability of the text.

Counts of frequent words, a bounded number, go to all tasks. Rarer words meet
their counts in a join, so nothing that grows with the corpus is collected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BYTE_VALUES, U64, SpanHasher, mix
from lakeforge.llm.tables import id_remainder, read_documents
from lakeforge.llm.text_classes import CLASSES, END, fit_classes, likeliest_class, word_hashes
from lakeforge.llm.word_pieces import Lattice, fit_scores, word_blocks
from lakeforge.storage import Workspace, write_parquet

#: Words of evidence that all documents' counts are worth against a class's own.
CORPUS_WORDS = 20_000.0

#: Words of evidence that a class's counts are worth against the text's own words.
CLASS_WORDS = 3_000.0

#: Words whose counts are sent to all tasks, at most.
FREQUENT_WORDS = 300_000

#: Columns with a word's count in each class.
PER_CLASS = [f"class_{k}" for k in range(CLASSES)]


def count_words(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Rows of two kinds: a word's hash with its counts by class, and the spelling of a distinct word.

    Both may come once per task. The end of each text counts as a word without
    spelling.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, texts = SpanHasher(), np.zeros(CLASSES, np.int64)
        kept, totals = np.zeros(0, U64), np.zeros((0, CLASSES), np.int64)
        for batch in batches:
            for first, end, data, starts, ends, firsts, hashes in word_hashes(batch.column(0), hasher):
                kind = likeliest_class(model, hashes, firsts)
                texts += np.bincount(kind, minlength=CLASSES)
                words, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                cells = back * CLASSES + np.repeat(kind, np.diff(firsts))
                times = np.bincount(cells, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
                fresh = at[~np.isin(words, kept, assume_unique=True)]
                for _, packed, offsets in word_blocks(data, starts[fresh], ends[fresh]):
                    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed)]
                    spelled = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
                    blank = pa.nulls(len(spelled), pa.int64())
                    yield pa.RecordBatch.from_arrays([spelled, blank, *[blank] * CLASSES], ["spelled", "word", *PER_CLASS])
                every = np.union1d(kept, words)
                sums = np.zeros((len(every), CLASSES), np.int64)
                sums[np.searchsorted(every, kept)] = totals
                sums[np.searchsorted(every, words)] += times
                kept, totals = every, sums
        if texts.any():
            kept, totals = np.append(kept, U64(END)), np.vstack([totals, texts])
        for lo in range(0, len(kept), 50_000):
            part = slice(lo, lo + 50_000)
            columns = [pa.nulls(len(kept[part]), pa.binary()), pa.array(kept[part].view(np.int64)), *map(pa.array, totals[part].T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["spelled", "word", *PER_CLASS])

    return docs.select("text").mapInArrow(count, ", ".join(["spelled binary", "word long", *(f"{c} long" for c in PER_CLASS)]))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (sorted) and counts by class of the most frequent words, at most ``most``, and the least count among them."""
    steps = counts.groupBy(F.floor(4 * F.log2("count")).alias("step")).agg(F.count("*").alias("words"), F.min("count").alias("least"))
    least, room = 1 << 62, most
    for row in sorted(steps.collect(), key=lambda r: -r.step):
        if row.words > room:
            break
        least, room = row.least, room - row.words
    top = counts.filter(F.col("count") >= least).toPandas()
    words = top["word"].to_numpy(np.int64).view(U64)
    order = np.argsort(words)
    return words[order], top[PER_CLASS].to_numpy(np.int64)[order], least


def spelling_chances(spelled: DataFrame, words: np.ndarray, model_file: str, scores: np.ndarray) -> np.ndarray:
    """The lattice's log10 chance of each of ``words`` (sorted hashes), whose spellings are among ``spelled``."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model_file, scores)
        for batch in batches:
            column = batch.column(0).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(data, np.uint8) if len(column) else np.zeros(0, np.uint8)
            hashes = lattice.hasher.spans(BYTE_VALUES[data], offsets[:-1], offsets[1:])
            number = np.searchsorted(words, hashes)
            at = np.flatnonzero(words[np.minimum(number, len(words) - 1)] == hashes) if len(words) else number[:0]
            chances = lattice.log10_words(data, offsets[at], offsets[at + 1])
            yield pa.RecordBatch.from_arrays([pa.array(number[at].astype(np.int32)), pa.array(chances)], ["number", "chance"])

    found = spelled.mapInArrow(look_up, "number int, chance double").toPandas()
    out = np.full(len(words), np.nan)
    out[found["number"].to_numpy(np.int64)] = found["chance"].to_numpy(float)
    return out


def earlier_uses(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each word occurred before in its own text."""
    keys = mix(hashes + texts.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
    out = np.empty(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    return out


SCORED = ", ".join(
    ["row long, doc_id long, n_tokens long, n_known long, base_score double"]
    + [f"{c} double" for c in PER_CLASS]
    + ["word long, earlier int, place int, lattice double"]
)


def likelihoods(docs: DataFrame, training: DataFrame, model_file: str) -> DataFrame:
    """Score every document of ``docs`` with counts from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, a row
    per input row. A NULL text counts as empty and has one token, its end.
    ``base_score`` is the add-one unigram model. Without training documents only
    the lattice speaks.
    """
    place = Workspace(docs.sparkSession, "likelihoods")
    model = fit_classes(training)
    counted = write_parquet(count_words(training, model), place.path("counted"))
    spellings = write_parquet(counted.filter("spelled is not null").select("spelled").distinct(), place.path("words"))
    scores = fit_scores(spellings, model_file)
    summed = counted.filter("word is not null").groupBy("word").agg(*(F.sum(c).alias(c) for c in PER_CLASS))
    counts = write_parquet(summed.withColumn("count", sum(map(F.col, PER_CLASS), F.lit(0))), place.path("counts"))
    distinct, total, *sizes = counts.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ["count", *PER_CLASS])).first()
    ending = counts.filter(F.col("word") == END).first()
    texts = [ending[c] if ending else 0 for c in PER_CLASS]
    words, times, least = frequent_words(counts.filter(F.col("word") != END), FREQUENT_WORDS)
    chances = spelling_chances(spellings, words, model_file, scores)
    # The lattice weighs as much as there are distinct words, the usual estimate for new ones.
    fresh = max(1, distinct)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, hasher = Lattice(model_file, scores), SpanHasher()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, data, starts, ends, firsts, hashes in word_hashes(batch.column(1), hasher):
                count = end - first
                text = np.repeat(np.arange(count), np.diff(firsts))
                unique, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                near = np.minimum(np.searchsorted(words, unique), max(0, len(words) - 1))
                known = words[near] == unique if len(words) else np.zeros(len(unique), bool)
                seen = np.zeros((len(unique), CLASSES), np.int64)
                seen[known] = times[near[known]]
                spelled = np.full(len(unique), np.nan)
                spelled[known] = chances[near[known]]
                new = np.flatnonzero(np.isnan(spelled))
                spelled[new] = lattice.log10_words(data, starts[at[new]], ends[at[new]])

                places, earlier = np.arange(len(hashes)) - np.repeat(firsts[:-1], np.diff(firsts)), earlier_uses(hashes, text)
                use = np.flatnonzero(known[back])
                corpus = (seen.sum(1) + fresh * 10**spelled) / (total + fresh + 1)
                base = np.log10((seen.sum(1) + 1) / (total + distinct + 1))[back[use]]
                sums = {}
                for k, name in enumerate(PER_CLASS):
                    chance = (seen[:, k] + CORPUS_WORDS * corpus) / (sizes[k] + CORPUS_WORDS)
                    gained = np.log10((earlier[use] + CLASS_WORDS * chance[back[use]]) / (places[use] + CLASS_WORDS))
                    sums[name] = np.bincount(text[use], gained, count)
                rows = np.arange(row, row + count)
                row += count
                whole = {
                    "row": rows,
                    "doc_id": batch.column(0).slice(first, count),
                    "n_tokens": np.diff(firsts) + 1,
                    "n_known": np.bincount(text[use], minlength=count),
                    "base_score": np.bincount(text[use], base, count),
                } | sums
                yield fill_columns(whole, count)
                rare = np.flatnonzero(~known[back])
                for lo in range(0, len(rare), 100_000):
                    part = rare[lo : lo + 100_000]
                    one = {"row": rows[text[part]], "word": hashes[part].view(np.int64), "earlier": earlier[part], "place": places[part]}
                    yield fill_columns(one | {"lattice": spelled[back[part]]}, len(part))

    # Written once: the row numbers must be the same for both kinds of rows.
    scored = write_parquet(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORED), place.path("scored"))

    def gained(seen: Column, corpus: Column, size: int, earlier: Column, before: Column) -> Column:
        chance = (seen + CORPUS_WORDS * corpus) / F.lit(size + CORPUS_WORDS)
        return F.log10((earlier + CLASS_WORDS * chance) / (before + CLASS_WORDS))

    zero = F.lit(0)
    seen = F.coalesce("count", zero)
    corpus = (seen + fresh * F.pow(F.lit(10.0), "lattice")) / F.lit(float(total + fresh + 1))
    rare = (
        scored.filter("word is not null")
        .select("row", "word", "earlier", "place", "lattice")
        .join(counts.filter(F.col("count") < least), "word", "left")
        .groupBy("row")
        .agg(
            F.sum((seen > 0).cast("long")).alias("rare_known"),
            F.sum(F.log10((seen + 1) / F.lit(float(total + distinct + 1)))).alias("rare_base"),
            *(
                F.sum(gained(F.coalesce(c, zero), corpus, size, F.col("earlier"), F.col("place"))).alias(f"rare_{c}")
                for c, size in zip(PER_CLASS, sizes)
            ),
        )
    )
    # The end never occurred earlier in its text; one text more than seen keeps it possible.
    last = F.lit((sum(texts) + 1) / (total + fresh + 1))
    by_class = [
        F.col(c) + F.coalesce(f"rare_{c}", zero) + gained(F.lit(n), last, size, zero, F.col("n_tokens") - 1) + float(np.log10((n + 1) / (sum(texts) + CLASSES)))
        for c, n, size in zip(PER_CLASS, texts, sizes)
    ]
    base_end = float(np.log10((sum(texts) + 1) / (total + distinct + 1)))
    joined = scored.filter("word is null").drop("word", "earlier", "place", "lattice").join(rare, "row", "left")
    best = joined.select("*", F.array(*by_class).alias("by_class")).withColumn("best", F.array_max("by_class"))
    return best.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", zero) + int(sum(texts) > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", zero) + base_end).alias("base_score"),
        (F.col("best") + F.log10(sum((F.pow(F.lit(10.0), F.col("by_class")[k] - F.col("best")) for k in range(CLASSES)), F.lit(0.0)))).alias("score"),
    )


def fill_columns(columns: dict, count: int) -> pa.RecordBatch:
    """A batch of the columns in ``SCORED``; those not given are NULL."""
    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    fields = [field.split() for field in SCORED.split(", ")]
    arrays = [pa.array(columns[n]).cast(types[t]) if n in columns else pa.nulls(count, types[t]) for n, t in fields]
    return pa.RecordBatch.from_arrays(arrays, [n for n, _ in fields])


def run_likelihoods(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Score all documents, learning from all but one in seven (``held_out``)."""
    docs = read_documents(spark, source_dir)
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = likelihoods(docs, docs.filter(~held_out), model_file)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
