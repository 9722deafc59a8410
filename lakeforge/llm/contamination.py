"""Benchmark decontamination by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over hashed words. A randomised
singular value decomposition, whose large steps are distributed passes that
multiply the passages with a thin matrix and back, gives a small latent space.
Sliding windows over the documents that lie close to a benchmark item in that
space are candidates, also when words were replaced, and so are places with eight
words of an item in a row. A candidate counts if the item's words occur there in
order (longest common subsequence) and its answer is there too. Shorter items are
found where all their words stand in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import ALPHANUMERIC, BYTE_VALUES, U64, SpanHasher, lower_letters, text_slices, word_spans
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

#: Hashed words, latent dimensions, extra random columns, and words per passage.
TERMS, RANK, EXTRA, PASSAGE = 1 << 15, 48, 16, 64

#: Passages that are multiplied at once.
PASSAGES_AT_ONCE = 1_000

#: Bytes of text that are read at once, and of these, words that are placed in the latent space and windows compared at once.
SLICE, WORDS_AT_ONCE, WINDOWS_AT_ONCE = 1_000_000, 30_000, 4_000

#: Of the latent dimensions, the strongest say which language and style a passage has; they are left out.
GENERAL = 8

#: Words per sliding window; each moves on by a quarter of its width.
WINDOWS = (24, 40, 64)

#: Closeness of candidates, share of an item's words found in order, share of its answer.
CLOSE, IN_ORDER, ANSWER = 0.5, 0.65, 0.5

#: An item needs so many words to be recognisable when reworded; so many in a row make a place a candidate.
LEAST_WORDS = 8

#: Characters of scripts without blanks (Thai, Lao, Burmese, Khmer, Chinese, Japanese, full-width forms).
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xFF00, 0xFFEF))

#: Punctuation among them.
MARKS = ((0x3000, 0x3004), (0x3008, 0x3020), (0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))


def among(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(codes >= a) & (codes <= b) for a, b in ranges], axis=0)


def single_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of characters that are words of their own, and of those that are punctuation; all have three bytes."""
    at = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
    codes = (data[at] & 15).astype(np.int64) << 12 | (data[at + 1] & 63).astype(np.int64) << 6 | data[at + 2] & 63
    return at[among(codes, UNSPACED)], at[among(codes, MARKS)]

#: Benchmark items that are searched in one pass over the documents.
ITEMS_PER_PASS = 5000


class WordReader:
    """Word hashes of texts; punctuation separates words, letters are lower-cased.

    In scripts that put no blanks between words, each character is one.
    """

    def __init__(self):
        self.hasher = SpanHasher()

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        single, marks = single_characters(data)
        if len(single):
            starts, ends, _ = word_spans(data, np.concatenate([offsets, single, single + 3]), ALPHANUMERIC)
            is_word = ~np.isin(starts, marks)
            starts, ends = starts[is_word], ends[is_word]
            firsts = np.searchsorted(starts, offsets)
        else:
            starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC)
        return self.hasher.spans(BYTE_VALUES[lower_letters(data)], starts, ends), firsts

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
            hashes, firsts = self.read(data, offsets)
            out += [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
        return out


def passages(firsts: np.ndarray) -> np.ndarray:
    """The passage number of every word; passages never cross documents."""
    counts = np.diff(firsts)
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    return np.cumsum(place % PASSAGE == 0) - 1


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values from 0 on, each once."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def passage_sums(table: np.ndarray, terms: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Sums of the table's rows over the terms of each passage; the table ends with a row of zeros."""
    begins = np.flatnonzero(np.diff(passage, prepend=-1))
    rows = np.full((len(begins), PASSAGE), len(table) - 1)
    rows[passage, np.arange(len(terms)) - begins[passage]] = terms
    return np.einsum("ijk->ik", np.take(table, rows, axis=0))


def passage_terms(docs: DataFrame) -> DataFrame:
    """One row per passage of all documents: its terms as 16-bit numbers end to end.

    A term counts once per passage, so passages that repeat one word do not
    outweigh all others.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE):
                hashes, firsts = reader.read(data, offsets)
                pairs = distinct(passages(firsts) * TERMS + (hashes % U64(TERMS)).astype(np.int64))
                sizes = np.bincount(pairs // TERMS)
                ends = np.concatenate([[0], np.cumsum(sizes)]) * 2
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer((pairs % TERMS).astype(np.uint16))]
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(sizes), buffers)], ["terms"])

    return docs.select("text").mapInArrow(read, "terms binary")


def summed(terms: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Sum of a matrix over all passages.

    ``add`` gets the matrix, and the terms of some passages with the passages'
    numbers, in order. Each task sends its own sum in blocks of rows, which are
    added up apart from each other, so the driver receives one matrix whatever
    the number of documents.
    """
    blocks = 32
    rows = shape[0] // blocks

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float64)
        for batch in batches:
            for lo in range(0, len(batch), PASSAGES_AT_ONCE):
                column = batch.column(0).slice(lo, PASSAGES_AT_ONCE).cast(pa.large_binary())
                _, offsets, data = column.buffers()
                ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 2
                numbers = np.frombuffer(data, np.uint16, ends[-1])[ends[0] :].astype(np.int64)
                add(total, numbers, np.repeat(np.arange(len(column)), np.diff(ends)))
        parts = [total[k * rows : (k + 1) * rows].astype(np.float32).tobytes() for k in range(blocks)]
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(blocks), pa.int32()), "part": pa.array(parts, pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[block] = total.get(block, 0.0) + np.frombuffer(part, np.float32).astype(np.float64)
        data = {"block": pa.array(total, pa.int32()), "part": pa.array([t.tobytes() for t in total.values()], pa.binary())}
        yield pa.RecordBatch.from_pydict(data)

    schema = "block int, part binary"
    found = terms.mapInArrow(partial, schema).repartition("block").mapInArrow(add_up, schema).collect()
    out = np.zeros((blocks, rows, shape[1]))
    for row in found:
        out[row.block] = np.frombuffer(row.part, np.float64).reshape(rows, shape[1])
    return out.reshape(shape)


@dataclass
class LatentSpace:
    """Coordinates of every hashed word, and its rarity."""

    coordinates: np.ndarray
    rarity: np.ndarray


def fit_space(docs: DataFrame, seed: int = 3) -> LatentSpace:
    """Latent space of passages, scaled so that every dimension varies alike.

    Without the scaling, language and other common traits would make all
    passages of a kind look the same. The words' rarity and the dimensions come
    from the passages of all documents, whose terms are written once and read by
    each pass.
    """
    read = write_parquet(passage_terms(docs), Workspace(docs.sparkSession, "latent-space").path("passages"))

    def frequencies(total: np.ndarray, terms: np.ndarray, passage: np.ndarray) -> None:
        total[:, 0] += np.bincount(terms, minlength=TERMS)
        total[0, 1] += passage[-1] + 1

    counted = summed(read, (TERMS, 2), frequencies)
    found_in, count = counted[:, 0], max(1.0, counted[0, 1])
    rarity = np.log((1 + count) / (1 + found_in))
    test = np.random.default_rng(seed).normal(size=(TERMS, RANK + EXTRA)).astype(np.float32)
    weight = rarity.astype(np.float32)
    weighted = np.vstack([np.column_stack([test * weight[:, None], weight**2]), np.zeros(RANK + EXTRA + 1, np.float32)])

    def there_and_back(total: np.ndarray, terms: np.ndarray, passage: np.ndarray) -> None:
        sums = passage_sums(weighted, terms, passage)
        sketch = sums[:, :-1] / (sums[:, -1:] + np.float32(1e-9))
        sizes = np.bincount(passage)
        for direction, values in zip(total, sketch.T.astype(np.float64)):
            direction += np.bincount(terms, np.repeat(values, sizes), TERMS)

    back = summed(read, (RANK + EXTRA, TERMS), there_and_back).T * weight[:, None]
    basis, _, _ = np.linalg.svd(back, full_matrices=False)
    coordinates = rarity[:, None] * basis[:, :RANK]
    coordinates -= found_in @ coordinates / max(1.0, found_in.sum())
    centred = np.vstack([coordinates, np.zeros(RANK)]).astype(np.float32)

    def spread(total: np.ndarray, terms: np.ndarray, passage: np.ndarray) -> None:
        vectors = passage_sums(centred, terms, passage)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
        total[:RANK] += vectors.T @ vectors

    covariance = summed(read, (64, RANK), spread)[:RANK]
    values, axes = np.linalg.eigh(covariance / max(1.0, np.trace(covariance)))
    values = np.maximum(values, max(values[-1], 1e-9) * 1e-6)
    return LatentSpace((coordinates @ (axes / np.sqrt(values))[:, :-GENERAL]).astype(np.float32), rarity)


def common_in_order(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table as the bits of one integer."""
    masks: dict[int, int] = {}
    for k, word in enumerate(left.tolist()):
        masks[word] = masks.get(word, 0) | 1 << k
    every = (1 << len(left)) - 1
    row = every
    for word in right.tolist():
        hit = row & masks.get(word, 0)
        row = (row + hit | row - hit) & every
    return len(left) - row.bit_count()


@dataclass
class Item:
    """A benchmark item: its words and those that stand for its answer."""

    item_id: int
    words: np.ndarray
    answer: np.ndarray


def read_items(benchmark: DataFrame, space: LatentSpace) -> list[Item]:
    """Items with words. Without an ``answer`` column, an item's rarest quarter of words is its answer."""
    rows = benchmark.collect()
    reader = WordReader()
    texts = reader.texts([r["text"] or "" for r in rows])
    given = reader.texts([r["answer"] or "" for r in rows]) if "answer" in benchmark.columns else [()] * len(rows)
    out = []
    for row, words, answer in zip(rows, texts, given):
        if len(words):
            rare = np.argsort(-space.rarity[(words % U64(TERMS)).astype(np.int64)], kind="stable")
            out.append(Item(row["item_id"], words, np.unique(answer if len(answer) else words[rare[: -(-len(words) // 4)]])))
    return out


def close_windows(latent: np.ndarray, firsts: np.ndarray, wanted: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows that lie close to an item, and the item; ``latent`` are running sums over words.

    A text that is shorter than the window is one window; the last window of a
    text ends with it.
    """
    counts, step = np.diff(firsts), width // 4
    windows = np.where(counts > 0, np.maximum(0, -(-(counts - width) // step)) + 1, 0)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    begin, end = np.repeat(firsts[:-1], windows), np.repeat(firsts[1:], windows)
    starts = np.maximum(begin, np.minimum(begin + place * step, end - width))
    found = []
    for lo in range(0, len(starts), WINDOWS_AT_ONCE):
        at = starts[lo : lo + WINDOWS_AT_ONCE]
        vectors = np.take(latent, np.minimum(at + width, end[lo : lo + WINDOWS_AT_ONCE]), axis=1) - np.take(latent, at, axis=1)
        vectors /= np.linalg.norm(vectors, axis=0) + 1e-9
        window, item = np.divmod(np.flatnonzero(vectors.T @ wanted.T >= CLOSE), len(wanted))
        found.append((at[window], item))
    return tuple(np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def close_places(
    hashes: np.ndarray, firsts: np.ndarray, coordinates: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts of close windows of all widths, the item and the width, for a few whole texts at a time.

    The coordinates of every word take far more memory than the words themselves.
    """
    text = 0
    while text < len(firsts) - 1:
        begin = firsts[text]
        end = min(len(firsts) - 1, max(text + 1, int(np.searchsorted(firsts, begin + WORDS_AT_ONCE, "right")) - 1))
        terms = (hashes[begin : firsts[end]] % U64(TERMS)).astype(np.int64)
        latent = np.zeros((wanted.shape[1], len(terms) + 1), np.float32)
        np.cumsum(np.take(coordinates, terms, axis=0).T, axis=1, out=latent[:, 1:])
        for width in WINDOWS:
            starts, item = close_windows(latent, firsts[text : end + 1] - begin, wanted, width)
            yield starts + begin, item, np.full(len(starts), width)
        text = end


class KnownHashes:
    """Sorted hashes that many others are looked up in; a table of their last bits rules most of those out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.likely = hashes, np.zeros(1 << 18, bool)
        self.likely[hashes & U64(0x3FFFF)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are known, and the number of the first equal one."""
        at = np.flatnonzero(self.likely[wanted & U64(0x3FFFF)])
        number = np.minimum(np.searchsorted(self.hashes, wanted[at]), len(self.hashes) - 1)
        same = self.hashes[number] == wanted[at]
        return at[same], number[same]


class WordPlaces:
    """Where the words of a vocabulary stand in a slice of texts."""

    def __init__(self, vocabulary: KnownHashes, hashes: np.ndarray):
        at, number = vocabulary.find(hashes)
        self.size = len(hashes) + 1
        self.places = np.append(np.sort(number * self.size + at), np.iinfo(np.int64).max)

    def holds(self, words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which words (by number) stand between ``begin`` and ``end``; a row per range."""
        following = self.places[np.searchsorted(self.places, words * self.size + begin[:, None])]
        return following < words * self.size + end[:, None]


LEAKS = "doc_id long, item_id long, in_order double, answer_found double"


def leak_rows(doc_ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
    """Rows of ``LEAKS`` from the row of a document, the item and the two shares."""
    rows, ids, in_order, answer = zip(*found) if found else ((),) * 4
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": doc_ids.take(pa.array(rows, pa.int64())),
            "item_id": pa.array(ids, pa.int64()),
            "in_order": pa.array(in_order, pa.float64()),
            "answer_found": pa.array(answer, pa.float64()),
        }
    )


class WordRuns:
    """Finds runs of ``width`` words that stand in an item, in a row."""

    def __init__(self, items: list[Item], width: int):
        self.width, self.hasher = width, SpanHasher()
        runs = [np.unique(self.hasher.windows(i.words, width)) for i in items]
        keys, owners = np.concatenate(runs), np.repeat(np.arange(len(items)), [len(r) for r in runs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.known = KnownHashes(self.keys)

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the runs and the number of the item, each pair once; runs never cross texts."""
        keys = self.hasher.windows(hashes, self.width)
        at, _ = self.known.find(keys)
        at = at[at + self.width <= firsts[np.searchsorted(firsts, at, "right")]]
        low, high = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        count = high - low
        return np.repeat(at, count), self.owners[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]


def find_short_items(docs: DataFrame, items: list[Item]) -> DataFrame:
    """``LEAKS`` of items that are too short to be recognised when reworded: documents with all their words in a row."""
    widths = sorted({len(i.words) for i in items})
    groups = [[i for i in items if len(i.words) == w] for w in widths]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, runs = WordReader(), [WordRuns(g, w) for g, w in zip(groups, widths)]
        for batch in batches:
            found = []
            for first, _, data, offsets in text_slices(batch.column(1)):
                hashes, firsts = reader.read(data, offsets)
                for group, run in zip(groups, runs):
                    at, which = run.find(hashes, firsts)
                    pairs = distinct((np.searchsorted(firsts, at, "right") - 1) * len(group) + which)
                    found += [(first + k // len(group), group[k % len(group)].item_id, 1.0, 1.0) for k in pairs.tolist()]
            yield leak_rows(batch.column(0), found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAKS)


def find_leaks(docs: DataFrame, items: list[Item], space: LatentSpace) -> DataFrame:
    """``LEAKS``: documents that hold a benchmark item of eight words or more, perhaps reworded."""
    coordinates = space.coordinates
    wanted = np.stack([coordinates[(i.words % U64(TERMS)).astype(np.int64)].sum(0) for i in items])
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True) + 1e-9

    vocabulary = np.unique(np.concatenate([w for i in items for w in (i.words, i.answer)]))
    answers = [np.searchsorted(vocabulary, i.answer) for i in items]
    contents = [np.unique(np.searchsorted(vocabulary, i.words), return_counts=True) for i in items]

    def compare(item: int, at: np.ndarray, width: np.ndarray, hashes: np.ndarray, firsts: np.ndarray, places: WordPlaces, best: dict[int, tuple]) -> None:
        """Note an item's best match in each text that holds it, in and around the windows that start at ``at``.

        A text is compared in stretches, one for each item's length of words that
        a copy may start in, so overlapping windows bring no stretch twice.
        """
        words, (kinds, times) = items[item].words, contents[item]
        size, margin = len(words), len(words) // 2
        text = np.searchsorted(firsts, at, "right") - 1
        low = np.maximum(0, (at - firsts[text]) // size - 1)
        count = (np.minimum(at + width, firsts[text + 1]) - 1 - firsts[text]) // size - low + 1
        stretch = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        at = distinct(np.repeat(firsts[text], count) + stretch * size)
        text = np.searchsorted(firsts, at, "right") - 1
        begin, end = np.maximum(firsts[text], at - margin), np.minimum(firsts[text + 1], at + 2 * size + margin)
        answer = places.holds(answers[item], begin, end).mean(1)
        # No more words can be in order than are there at all.
        hopeful = np.flatnonzero(answer >= ANSWER)
        hopeful = hopeful[places.holds(kinds, begin[hopeful], end[hopeful]) @ times / len(words) >= IN_ORDER]
        seen = set()
        for k in hopeful.tolist():
            part = hashes[begin[k] : end[k]]
            # Texts that repeat themselves bring the same words to the same item again and again.
            if best.get(text[k], (0.0,))[0] == 1 or (key := (text[k], part.tobytes())) in seen:
                continue
            seen.add(key)
            in_order = common_in_order(words, part) / len(words)
            if in_order >= IN_ORDER:
                best[text[k]] = max(best.get(text[k], (0.0, 0.0)), (in_order, float(answer[k])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, runs, known = WordReader(), WordRuns(items, LEAST_WORDS), KnownHashes(vocabulary)
        for batch in batches:
            found = []
            for first, _, data, offsets in text_slices(batch.column(1), SLICE):
                hashes, firsts = reader.read(data, offsets)
                at, item = runs.find(hashes, firsts)
                near = [*close_places(hashes, firsts, coordinates, wanted), (at, item, np.full(len(at), LEAST_WORDS))]
                starts, which, widths = (np.concatenate(c) for c in zip(*near))
                places = WordPlaces(known, hashes)
                order = np.argsort(which * places.size + starts, kind="stable")
                which, starts, widths = which[order], starts[order], widths[order]
                borders = np.searchsorted(which, np.arange(len(items) + 1))
                for item in np.flatnonzero(np.diff(borders)).tolist():
                    best: dict[int, tuple[float, float]] = {}
                    # The many windows of a very long text are looked up in portions.
                    for lo in range(borders[item], borders[item + 1], 50_000):
                        part = slice(lo, min(lo + 50_000, borders[item + 1]))
                        compare(item, starts[part], widths[part], hashes, firsts, places, best)
                    found += [(first + text, items[item].item_id, *shares) for text, shares in best.items()]
            yield leak_rows(batch.column(0), found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAKS)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``
    and may have ``answer``. Items under eight words are found word for word only,
    NULL and empty texts hold nothing. A large benchmark is searched in several passes.
    """
    space = fit_space(docs)
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    out = docs.sparkSession.createDataFrame([], LEAKS)
    for k in range(passes):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else benchmark
        items = read_items(part, space)
        long, short = ([i for i in items if (len(i.words) < LEAST_WORDS) == is_short] for is_short in (False, True))
        if long:
            out = out.unionByName(find_leaks(docs, long, space))
        if short:
            out = out.unionByName(find_short_items(docs, short))
    return out


def run_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of the corpus that hold an item of the ``benchmark`` table."""
    return benchmark_leaks(read_documents(spark, source_dir), read_documents(spark, source_dir, "benchmark"))
