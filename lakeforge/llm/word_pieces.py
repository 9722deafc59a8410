"""The lattice of a subword vocabulary: all ways to cut words into its pieces.

Every segmentation of a word is a path through the lattice, as likely as the
product of its pieces' scores. A forward recursion in log space sums over all
paths, so any string has a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BYTE_VALUES, U64, SpanHasher, mix
from lakeforge.llm.workers import worker_cache

#: Rounds of expectation maximisation for the pieces' scores.
ROUNDS = 3

#: Bytes of words whose lattices are built together; a longer word is on its own.
BLOCK_BYTES = 200_000

#: Pieces that end at the same place of their words, on average, from which arrays pay.
FEW_EDGES = 32


class Lattice:
    """All ways to cut words into pieces of a subword vocabulary.

    ``scores`` are log10 chances of the pieces and, last, of the end of a word.
    Single bytes always exist, so every word has a path.
    """

    def __init__(self, model_file: str, scores: np.ndarray | None = None):
        cache = worker_cache("lattices")
        if model_file not in cache:
            cache[model_file] = self.read_pieces(model_file)
        self.keys, self.numbers, self.likely, self.sizes, self.count = cache[model_file]
        self.scores = np.full(self.count + 1, -np.log10(self.count + 1)) if scores is None else scores
        self.hasher = SpanHasher()

    @staticmethod
    def read_pieces(model_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int], int]:
        """Sorted hashes of all pieces, their numbers, a filter of hashes, the pieces' lengths and their count."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = {bytes([b]) for b in range(256)}
        for k in range(model.get_piece_size()):
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
                pieces.add(model.id_to_piece(k).strip("▁").lower().encode())
        ordered = sorted(pieces - {b""})
        ends = np.cumsum([len(p) for p in ordered])
        data = np.frombuffer(b"".join(ordered), np.uint8)
        keys = SpanHasher().spans(BYTE_VALUES[data], np.concatenate([[0], ends[:-1]]), ends)
        order, likely = np.argsort(keys), np.zeros(1 << 20, bool)
        likely[keys & U64(0xFFFFF)] = True
        return keys[order], order, likely, sorted({len(p) for p in ordered}), len(ordered)

    def edges(self, data: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Begins, ends and numbers of the pieces in words that lie end to end, by their end's place in the word.

        Positions count one more per word than it has bytes. The last array
        holds the first edge of every place.
        """
        lengths = np.diff(firsts)
        left = np.repeat(firsts[1:], lengths) - np.arange(len(data))
        up, down = self.hasher.powers.upto(len(data) + 1)
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(BYTE_VALUES[data] * up[: len(data)])])
        begins, spans, numbers = [], [], []
        for size in self.sizes:
            at = np.flatnonzero(left >= size)
            keys = mix((sums[at + size] - sums[at]) * down[at])
            hit = np.flatnonzero(self.likely[keys & U64(0xFFFFF)])
            near = np.minimum(np.searchsorted(self.keys, keys[hit]), len(self.keys) - 1)
            same = self.keys[near] == keys[hit]
            begins.append(at[hit[same]])
            spans.append(np.full(len(begins[-1]), size))
            numbers.append(self.numbers[near[same]])
        begin, number = np.concatenate(begins), np.concatenate(numbers)
        word = np.repeat(np.arange(len(lengths)), lengths)[begin]
        end = begin + np.concatenate(spans)
        place = end - firsts[word]
        order = np.argsort(place * (len(data) + 1) + end)
        steps = np.searchsorted(place[order], np.arange(1, (lengths.max() if len(lengths) else 0) + 2))
        return (begin + word)[order], (end + word)[order], number[order], steps

    def forward(self, size: int, begin: np.ndarray, end: np.ndarray, score: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """log10 chance of each position's prefix of its word, summed over all segmentations.

        All words advance together, one byte at a time. Where few words are left
        for a step, as in a long text without blanks, a plain loop is faster.
        """
        new = np.concatenate([[True], end[1:] != end[:-1]])[: len(end)]
        if len(end) < FEW_EDGES * len(steps):
            sums = [0.0] * size
            for a, b, gain, first in zip(begin.tolist(), end.tolist(), score.tolist(), new.tolist()):
                path = sums[a] + gain
                if first:
                    sums[b] = path
                else:
                    low, high = sorted((path, sums[b]))
                    sums[b] = high + math.log10(1 + 10 ** (low - high))
            return np.array(sums)
        total = np.zeros(size)
        for lo, hi in zip(steps[:-1].tolist(), steps[1:].tolist()):
            paths = total[begin[lo:hi]] + score[lo:hi]
            groups = np.flatnonzero(new[lo:hi])
            high = np.maximum.reduceat(paths, groups)
            above = np.repeat(high, np.diff(np.append(groups, hi - lo)))
            total[end[lo:hi][groups]] = high + np.log10(np.add.reduceat(10 ** (paths - above), groups))
        return total

    def log10_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 probability of each word, summed over all its segmentations."""
        out = np.zeros(len(starts))
        for part, packed, firsts in word_blocks(data, starts, ends):
            begin, end, number, steps = self.edges(packed, firsts)
            total = self.forward(len(packed) + len(firsts), begin, end, self.scores[number], steps)
            out[part] = total[firsts[1:] + np.arange(len(firsts) - 1)] + self.scores[-1]
        return out

    def expected_uses(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each piece, and last the end of a word, is expected in the words, over all segmentations."""
        uses = np.zeros(self.count + 1)
        for _, packed, firsts in word_blocks(data, starts, ends):
            begin, end, number, steps = self.edges(packed, firsts)
            score = self.scores[number]
            total = self.forward(len(packed) + len(firsts), begin, end, score, steps)
            # Chance that a segmentation passes each position, from the words' ends backwards.
            passes = np.zeros(len(total))
            passes[firsts[1:] + np.arange(len(firsts) - 1)] = 1
            chance = 10 ** (total[begin] + score - total[end])
            for lo, hi in zip(steps[-2::-1].tolist(), steps[:0:-1].tolist()):
                chance[lo:hi] *= passes[end[lo:hi]]
                passes[begin[lo:hi]] += chance[lo:hi]
            uses += np.bincount(number, chance, len(uses))
            uses[-1] += len(firsts) - 1
        return uses


def word_blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of similar length packed end to end: their numbers, bytes and first bytes (with the end)."""
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    sums = np.cumsum(lengths[order])
    first = 0
    while first < len(order):
        before = sums[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sums, before + BLOCK_BYTES, "right")))
        part = order[first:last]
        firsts = np.concatenate([[0], np.cumsum(lengths[part])])
        at = np.arange(firsts[-1]) + np.repeat(starts[part] - firsts[:-1], lengths[part])
        yield part, data[at], firsts
        first = last


def fit_scores(words: DataFrame, model_file: str) -> np.ndarray:
    """Scores under which the vocabulary spells ``words`` (one binary column) best, by expectation maximisation.

    Each row counts once. Every piece keeps a small chance.
    """
    scores = None
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray | None = scores) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(model_file, scores)
            uses = np.zeros(lattice.count + 1)
            for batch in batches:
                column = batch.column(0).cast(pa.large_binary())
                _, offsets, data = column.buffers()
                offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
                if len(column):
                    uses += lattice.expected_uses(np.frombuffer(data, np.uint8), offsets[:-1], offsets[1:])
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], ["piece", "uses"])

        found = words.mapInArrow(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(Lattice(model_file).count + 1, 0.01)
        uses[found["piece"].to_numpy(np.int64)] += found["uses"].to_numpy(float)
        scores = np.log10(uses / uses.sum())
    return scores
