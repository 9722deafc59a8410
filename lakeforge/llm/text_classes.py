"""Classes of texts that use similar words, such as those of one language.

A mixture of word distributions, fitted by expectation maximisation. Words are counted in hash buckets, so the model has a fixed size
and needs no word list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BYTE_VALUES, LOWER, NOT_BLANK, U64, SpanHasher, text_slices, word_spans
from lakeforge.storage import Workspace, write_parquet

CLASSES, BUCKETS, ROUNDS = 8, 4096, 12

#: Texts whose classes are estimated in one numpy pass.
TEXTS_AT_ONCE = 2_000

#: The key of the end of a text among the word hashes.
END = 1


def word_hashes(column: pa.Array, hasher: SpanHasher) -> Iterator[tuple]:
    """For each slice of texts: lower-cased bytes, word starts and ends, each text's first word, hashes."""
    for first, end, data, offsets in text_slices(column, 4_000_000):
        lowered = LOWER[data]
        starts, ends, firsts = word_spans(lowered, offsets, NOT_BLANK)
        hashes = hasher.spans(BYTE_VALUES[lowered], starts, ends)
        yield first, end, lowered, starts, ends, firsts, np.where(hashes == U64(END), U64(END + 1), hashes)


def bucket_counts(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of the words of each text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    keys, times = np.unique(text * BUCKETS + (hashes % U64(BUCKETS)).astype(np.int64), return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, times


def class_chances(model: np.ndarray, text: np.ndarray, bucket: np.ndarray, times: np.ndarray, count: int) -> np.ndarray:
    """Chance of each class (row) for each of ``count`` texts; ``model`` holds log chances, the class's own last."""
    score = np.stack([np.bincount(text, row[bucket] * times, count) + row[-1] for row in model])
    score = np.exp(score - score.max(0, initial=-np.inf))
    return score / score.sum(0)


def likeliest_class(model: np.ndarray, hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The class of each text; a text without words belongs to the largest one."""
    return class_chances(model, *bucket_counts(hashes, firsts), len(firsts) - 1).argmax(0)


def stored_counts(docs: DataFrame) -> DataFrame:
    """One row per document: the buckets of its words and their counts, as 16 and 32-bit numbers end to end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for first, end, _, _, _, firsts, hashes in word_hashes(batch.column(0), hasher):
                text, bucket, times = bucket_counts(hashes, firsts)
                begins = np.searchsorted(text, np.arange(end - first + 1))
                columns = []
                for values in (bucket.astype(np.uint16), times.astype(np.uint32)):
                    offsets = pa.py_buffer((begins * values.itemsize).astype(np.int32))
                    columns.append(pa.Array.from_buffers(pa.binary(), end - first, [None, offsets, pa.py_buffer(values)]))
                yield pa.RecordBatch.from_arrays(columns, ["buckets", "times"])

    return docs.select("text").mapInArrow(count, "buckets binary, times binary")


def packed_numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and how many each row has."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // np.dtype(kind).itemsize
    numbers = np.frombuffer(data, kind, ends[-1])[ends[0] :] if ends[-1] else np.zeros(0, kind)
    return numbers.astype(np.int64), np.diff(ends)


def fit_classes(docs: DataFrame) -> np.ndarray:
    """Log chances of the buckets, and last of the class itself, for each class (row).

    Every round reads the word counts of all documents, which are written once.
    The start is random with a fixed seed.
    """
    counted = write_parquet(stored_counts(docs), Workspace(docs.sparkSession, "text-classes").path("counts"))
    cells = CLASSES * (BUCKETS + 1)
    model = np.random.default_rng(42).normal(0, 0.1, (CLASSES, BUCKETS + 1))
    model[:, -1] = 0
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], model: np.ndarray = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES, BUCKETS + 1))
            for batch in batches:
                for lo in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.slice(lo, TEXTS_AT_ONCE)
                    (bucket, sizes), (times, _) = packed_numbers(part.column(0), np.uint16), packed_numbers(part.column(1), np.uint32)
                    chances = class_chances(model, np.repeat(np.arange(len(part)), sizes), bucket, times, len(part))
                    for sums, chance in zip(total, chances):
                        sums[:-1] += np.bincount(bucket, np.repeat(chance, sizes) * times, BUCKETS)
                        sums[-1] += chance.sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(cells), pa.int32()), pa.array(total.ravel())], ["cell", "uses"])

        found = counted.mapInArrow(expect, "cell int, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(cells, 0.5)
        uses[found["cell"].to_numpy(np.int64)] += found["uses"].to_numpy(float)
        words, texts = np.split(uses.reshape(CLASSES, -1), [BUCKETS], axis=1)
        model = np.log(np.column_stack([words / words.sum(1, keepdims=True), texts / texts.sum()]))
    return model
