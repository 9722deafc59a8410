"""Exact ranked search over all documents with bit-sliced signatures.

A document's signature is a Bloom filter of its terms and of how often they
occur. Signatures of documents of like size are stored side by side: a slice
holds one position of all filters, a bit per document. The slices of a term,
combined bit by bit, mark every document that holds it and a few that do not,
so weighted sums over an item's terms bound each document's score from above.
Documents whose bound falls short of scores already found are excluded; the
texts of all others are read and scored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.hashing import ALPHANUMERIC, BYTE_VALUES, LOWER, SpanHasher, mix, text_slices, word_spans
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

#: A term: letters, digits and all characters beyond ASCII, with A-Z in lower case.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RESULTS = 20

#: Items that are searched together.
ITEMS_TOGETHER = 2000

#: A term is entered once for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 3, 5, 9, 17, 33, 65])
#: Filter positions per entry, and how many of them an entry sets.
ROOM, HASHES = 12, 5
#: Most positions of a filter; in longer documents more bits are set and bounds are looser.
MOST_POSITIONS = 1 << 20
#: Bits of a block of filters, and documents in it.
BLOCK_BITS, BLOCK_DOCUMENTS = 1 << 25, 1024

SIGNATURES = "positions int, doc_ids array<long>, sizes array<long>, slices binary"


class TermReader:
    """Hashed terms of texts that lie end to end in a byte array."""

    def __init__(self):
        self.hasher = SpanHasher()

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash per term, and each text's first one."""
        starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
        return self.hasher.spans(BYTE_VALUES[LOWER[data]], starts, ends), firsts

    def vocabulary(self, terms: list[bytes]) -> np.ndarray:
        """The hashes of separate terms."""
        ends = np.cumsum([len(t) for t in terms], dtype=np.int64)
        data = np.frombuffer(b"".join(terms), np.uint8)
        return self.hasher.spans(BYTE_VALUES[data], np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def terms_of(text: str | None) -> list[bytes]:
    return [t.lower() for t in TERM.findall((text or "").encode())]


def entry_places(terms: np.ndarray, level: int | np.ndarray, positions: int) -> np.ndarray:
    """Filter positions of terms at a level: a row for each hash."""
    one = mix(terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    other = mix(one) | np.uint64(1)
    return (one + np.arange(HASHES, dtype=np.uint64)[:, None] * other) % np.uint64(positions)


def filter_positions(entries: np.ndarray) -> np.ndarray:
    """Size of each document's filter: room for its entries, rounded up so that like documents agree."""
    step = np.ceil(np.log(np.maximum(entries * ROOM, 64) / 64) / np.log(1.25) - 1e-9)
    return np.minimum(np.ceil(64 * 1.25**step), MOST_POSITIONS).astype(np.int64)


def write_signatures(docs: DataFrame, path: str) -> DataFrame:
    """Write the signatures of all documents to the table at ``path``.

    Needs ``doc_id`` and ``text``. A row is a block of documents with filters of one
    size: their ids, their numbers of terms, and the slices. Documents without a
    term have no signature.
    """

    def block(positions: int, waiting: list[tuple]) -> pa.RecordBatch:
        width = -(-len(waiting) // 8) * 8
        bits = np.zeros((positions, width), bool)
        for k, (_, _, terms, levels) in enumerate(waiting):
            bits[entry_places(terms, levels, positions).ravel(), k] = True
        return pa.RecordBatch.from_arrays(
            [
                pa.array([positions], pa.int32()),
                pa.array([[w[0] for w in waiting]], pa.list_(pa.int64())),
                pa.array([[w[1] for w in waiting]], pa.list_(pa.int64())),
                pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
            ],
            ["positions", "doc_ids", "sizes", "slices"],
        )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, waiting = TermReader(), defaultdict(list)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in text_slices(batch.column(1)):
                terms, firsts = reader.read(data, offsets)
                for k in np.flatnonzero(np.diff(firsts)):
                    found, times = np.unique(terms[firsts[k] : firsts[k + 1]], return_counts=True)
                    levels = np.searchsorted(LEVELS, times, "right")
                    entered = np.repeat(found, levels)
                    level = np.arange(len(entered)) - np.repeat(np.cumsum(levels) - levels, levels)
                    positions = int(filter_positions(np.array(len(entered))))
                    group = waiting[positions]
                    group.append((ids[first + k], int(firsts[k + 1] - firsts[k]), entered, level))
                    if len(group) >= max(8, min(BLOCK_DOCUMENTS, BLOCK_BITS // positions)):
                        yield block(positions, waiting.pop(positions))
        for positions, group in waiting.items():
            yield block(positions, group)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return write_parquet(rows.mapInArrow(sign, SIGNATURES), path)


class Items:
    """Items to search for, with the weights of their terms."""

    def __init__(self, texts: list[str | None]):
        found = [Counter(terms_of(t)) for t in texts]
        self.terms = sorted({t for f in found for t in f})
        place = {t: k for k, t in enumerate(self.terms)}
        self.places = [np.array([place[t] for t in f], np.int64) for f in found]
        self.repeats = [np.array([*f.values()], np.int64) for f in found]
        self.hashes = TermReader().vocabulary(self.terms)
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.length = 0

    def weigh(self, counts: dict[int, int]) -> None:
        """Take over corpus counts: documents per term; -1 stands for all documents, -2 for all terms."""
        self.documents, self.length = counts.get(-1, 0), counts.get(-2, 0)
        rarity = ((2 * self.documents + 2) / (2 * counts.get(k, 0) + 1) for k in range(len(self.terms)))
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in rarity], np.int64)

    def length_terms(self, sizes: np.ndarray) -> np.ndarray:
        """The part of a score's denominator that grows with a document's number of terms."""
        return 12 * (75 + 25 * sizes * self.documents // self.length)


def occurrence_value(times: np.ndarray | int, length_terms: np.ndarray) -> np.ndarray:
    """What a term that occurs so many times adds to a score, per unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + length_terms)


def corpus_counts(docs: DataFrame, items: Items) -> dict[int, int]:
    """Over all documents: how many hold each term of the items, how many hold any term, and all their terms."""
    order = np.argsort(items.hashes)
    wanted = items.hashes[order]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, holding, documents, length = TermReader(), np.zeros(len(wanted), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                terms, firsts = reader.read(data, offsets)
                sizes = np.diff(firsts)
                documents, length = documents + int((sizes > 0).sum()), length + len(terms)
                if len(wanted):
                    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                    hit = wanted[at] == terms
                    owner = np.repeat(np.arange(len(sizes)), sizes)[hit]
                    holding += np.bincount(np.unique(owner * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([order[seen], [-1, -2]]), pa.int32()),
                pa.array(np.concatenate([holding[seen], [documents, length]]), pa.int64()),
            ],
            ["term", "documents"],
        )

    counts = docs.select("text").mapInArrow(count, "term int, documents long").groupBy("term").agg(F.sum("documents"))
    return {term: documents for term, documents in counts.collect()}


def score_bounds(row: dict, items: Items) -> Iterator[np.ndarray]:
    """For each item, upper bounds of the scores of a block's documents."""
    positions, documents = row["positions"], len(row["doc_ids"])
    slices = np.frombuffer(row["slices"], np.uint8).reshape(positions, -1)
    reached = np.zeros((len(items.terms), documents), np.uint8)
    left, marks = np.arange(len(items.terms)), None
    for level in range(len(LEVELS)):
        # A document that lacks a term, or has it less often, cannot reach the next level either.
        met = np.bitwise_and.reduce(slices[entry_places(items.hashes[left], level, positions)], axis=0)
        marks = met if marks is None else marks & met
        some = marks.any(1)
        left, marks = left[some], marks[some]
        if not len(left):
            break
        reached[left] += np.unpackbits(marks, axis=1, count=documents)
    length_terms = items.length_terms(np.array(row["sizes"], np.int64))
    most = [occurrence_value(int(times) - 1, length_terms) for times in LEVELS[1:]]
    values = np.array([np.zeros(documents), *most, np.full(documents, 1_000_000)])
    column = np.arange(documents)
    for places, repeats in zip(items.places, items.repeats):
        yield (items.weights[places] * repeats) @ values[reached[places], column]


def highest_bounds(signatures: DataFrame, items: Items, count: int) -> DataFrame:
    """The ``count`` documents with the highest bounds for each item: ``item, doc_id``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in items.places]
        for batch in batches:
            for row in batch.to_pylist():
                known = np.array([i is not None for i in row["doc_ids"]])
                ids = np.array([i or 0 for i in row["doc_ids"]], np.int64)
                for k, bounds in enumerate(score_bounds(row, items)):
                    joined = [np.concatenate(pair) for pair in zip(best[k], (bounds, ids, known))]
                    order = np.lexsort((joined[1], joined[2], -joined[0]))[:count]
                    best[k] = tuple(column[order] for column in joined)
        for k, (bounds, ids, known) in enumerate(best):
            some = bounds > 0
            if some.any():
                columns = [np.full(some.sum(), k, np.int32), pa.array(ids[some], mask=~known[some]), bounds[some].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "bound"])

    found = signatures.mapInArrow(search, "item int, doc_id long, bound long")
    return best_rows(found, "bound", count).select("item", "doc_id").distinct()


def possible_results(signatures: DataFrame, items: Items, least: np.ndarray) -> DataFrame:
    """Every document whose bound reaches the item's value in ``least``: ``item, doc_id``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = pa.array(row["doc_ids"], pa.int64())
                for k, bounds in enumerate(score_bounds(row, items)):
                    found = np.flatnonzero(bounds >= least[k])
                    if len(found):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), k, np.int32)), ids.take(pa.array(found))], ["item", "doc_id"])

    return signatures.mapInArrow(search, "item int, doc_id long").distinct()


def exact_scores(docs: DataFrame, candidates: DataFrame, items: Items) -> DataFrame:
    """Scores above 0 of candidate documents, from their whole texts: ``item, doc_id, score``."""
    place = {t: k for k, t in enumerate(items.terms)}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                terms = terms_of(text)
                length_terms = items.length_terms(np.array([len(terms)]))
                times = np.zeros(len(items.terms), np.int64)
                for term, count in Counter(terms).items():
                    if term in place:
                        times[place[term]] = count
                for k in wanted:
                    at = items.places[k]
                    total = int((items.weights[at] * items.repeats[k] * occurrence_value(times[at], length_terms)).sum())
                    if total > 0:
                        rows.append((k, doc_id, total))
            if rows:
                columns = zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["item", "doc_id", "score"])

    named = candidates.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_list("item").alias("items"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(named, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    return texts.select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id long, score long")


def best_rows(rows: DataFrame, value: str, count: int) -> DataFrame:
    """The ``count`` highest rows of each item with their rank; Spark keeps no more of any partition before it shuffles."""
    order = Window.partitionBy("item").orderBy(F.desc(value), F.asc_nulls_first("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def search_documents(docs: DataFrame, items: DataFrame, count: int = RESULTS, signatures: DataFrame | None = None) -> DataFrame:
    """The ``count`` best documents for each item, by an exact relevance score.

    Needs ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the items.
    ``signatures`` may hold those written earlier for the same documents. Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` (above 0); equal scores come in
    ascending ``doc_id``, a NULL one first. NULL texts, and texts without letters or
    digits, match nothing. Items that share an id are searched apart, each with ranks from 1;
    equal rows of documents are ranked one by one.

    Items are a query set: they are taken to the driver some thousand at a time.
    """
    spark = docs.sparkSession
    place = Workspace(spark, "lexical-search")
    if signatures is None:
        signatures = write_signatures(docs, place.path("signatures"))
    queries = items.select(F.col("item_id").cast("long"), "text")
    parts = -(-queries.count() // ITEMS_TOGETHER)
    results = []
    for part in range(parts):
        rows = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        wanted = Items([r.text for r in rows])
        wanted.weigh(corpus_counts(docs, wanted))
        if not wanted.documents:
            continue
        # Real scores of the most promising documents tell what others must reach.
        first = write_parquet(highest_bounds(signatures, wanted, count), place.path(f"first-{part}"))
        found = best_rows(exact_scores(docs, first, wanted), "score", count).groupBy("item")
        least = np.ones(len(rows), np.int64)
        for item, held, lowest in found.agg(F.count("*"), F.min("score")).collect():
            least[item] = lowest if held == count else 1
        candidates = write_parquet(possible_results(signatures, wanted, least), place.path(f"candidates-{part}"))
        best = best_rows(exact_scores(docs, candidates, wanted), "score", count)
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(rows)], "item int, item_id long")
        best = best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int"), "doc_id", "score")
        results.append(write_parquet(best, place.path(f"results-{part}")))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found


def run_lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(read_documents(spark, source_dir), read_documents(spark, source_dir, "benchmark"))
