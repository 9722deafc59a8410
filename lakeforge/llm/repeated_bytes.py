"""Removal of all byte strings of 200 bytes that occur more than once.

Sorting every suffix of the corpus, sampled or not, moves each byte many times
over. This operator sorts contexts of a few sampled places instead:

1. Every string of 200 bytes names one short span inside it, the one with the
   smallest hash, so equal strings name equal spans. About one byte in ninety
   starts such a span; only spans named at two places matter.
2. What surrounds a span up to 200 bytes on either side holds every string that
   names it. Places with equal surroundings repeat as a whole, and one of them
   stands for all.
3. The different surroundings of one span come together, and their strings at
   each distance from the span are sorted and compared with their neighbours. All
   repeated strings there contain the span, so they cover one stretch of bytes.
4. A common line can stand in very many different surroundings. Those do not come
   together: the strings themselves are counted, which deals them over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.hashing import BASES, BYTE_VALUES, U64, SpanHasher, mix, text_slices
from lakeforge.llm.repeated_phrases import digest, named_spans
from lakeforge.llm.runs import whole_runs
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

LENGTH, SPAN = 200, 24

#: Surroundings that are compared at once, those of a span always together; strings of a span with more are counted.
TOGETHER = 1000

#: Before strings are compared or counted, the parts that so many neighbouring strings share are.
NEIGHBOURS = 16


def surroundings(at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of what surrounds the spans at ``at``, inside their texts."""
    text = np.searchsorted(offsets, at, "right") - 1
    return np.maximum(offsets[text], at - LENGTH), np.minimum(offsets[text + 1], at + LENGTH)


def name_spans(texts: DataFrame) -> DataFrame:
    """``span, around, around_more, text_key, start``: named spans, with a hash of their surroundings."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [SpanHasher(b) for b in BASES]
        for batch in batches:
            keys = batch.column(0)
            for first, _, data, offsets in text_slices(batch.column(1)):
                values = BYTE_VALUES[data]
                at, hashes = named_spans(values, offsets, LENGTH, SPAN, hashers[0])
                begin, end = surroundings(at, offsets)
                # Where the text ends is part of the surroundings.
                place = (at - begin).astype(U64)
                around = [mix(h.spans(values, begin, end) + place) for h in hashers]
                text = np.searchsorted(offsets, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes.view(np.int64)),
                        pa.array(around[0].view(np.int64)),
                        pa.array((around[1] >> U64(32)).astype(np.uint32).view(np.int32)),
                        keys.take(pa.array(first + text)),
                        pa.array((at - offsets[text]).astype(np.int32)),
                    ],
                    ["span", "around", "around_more", "text_key", "start"],
                )

    schema = "span long, around long, around_more int, text_key binary, start int"
    return texts.select("text_key", "text").mapInArrow(name, schema)


def read_contexts(texts: DataFrame) -> DataFrame:
    """The bytes around the wanted places (``places``: span, start and whether its surroundings are many) of each text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for key, text, places in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = text.as_py().encode()
                for place in places.as_py():
                    at = place["start"]
                    begin = max(0, at - LENGTH)
                    rows.append((place["span"], place["many"], key.as_py(), at, at - begin, data[begin : at + LENGTH]))
            columns = zip(*rows) if rows else ((),) * 6
            kinds = [pa.int64(), pa.bool_(), pa.binary(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["span", "many", "text_key", "start", "before", "context"]
            )

    schema = "span long, many boolean, text_key binary, start int, before int, context binary"
    return texts.select("text_key", "text", "places").mapInArrow(read, schema)


class ContextStrings:
    """Hashes the strings of many contexts, which lie end to end."""

    def __init__(self, contexts: pa.Array, before: np.ndarray, hasher: SpanHasher):
        column = contexts.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.sums = hasher.sums(BYTE_VALUES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]])
        self.span = offsets[:-1] - offsets[0] + before
        self.before, self.after, self.hasher = before, np.diff(offsets) - before, hasher

    def __len__(self) -> int:
        return len(self.span)

    def read(self, rows: np.ndarray, distances: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings of ``length`` that start at some distances before the span: context, distance and hash of each that fits."""
        row, column = np.nonzero((distances <= self.before[rows, None]) & (length - distances <= self.after[rows, None]))
        row, distance = rows[row], distances[column]
        begin = self.span[row] - distance
        return row, distance, mix(self.hasher.between(self.sums, begin, begin + length) + distance.astype(U64))


def recurring(keys: np.ndarray) -> np.ndarray:
    """Places of the keys that occur more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    return order[np.append(same, False) | np.append(False, same)] if len(order) else order


def repeated_reach(strings: ContextStrings) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach before and after the span, in each context (0, 0: none repeats).

    Strings are compared at equal distance from the span only, so one that two
    surroundings of the same text share is not taken for two. Equal strings hold
    equal spans, so contexts of many spans can be compared at once. Neighbouring
    strings share all but a few bytes; they are read only where that part recurs.
    """
    ahead, behind = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
    for lo in range(0, LENGTH - SPAN + 1, NEIGHBOURS):
        row, _, parts = strings.read(np.arange(len(strings)), np.array([lo]), LENGTH - NEIGHBOURS + 1)
        distances = np.arange(lo, min(lo + NEIGHBOURS, LENGTH - SPAN + 1))
        row, distance, keys = strings.read(np.sort(row[recurring(parts)]), distances, LENGTH)
        repeated = recurring(keys)
        np.maximum.at(ahead, row[repeated], distance[repeated])
        np.maximum.at(behind, row[repeated], LENGTH - distance[repeated])
    return ahead, behind


def compare_contexts(contexts: DataFrame) -> DataFrame:
    """``text_key, first, last``: stretches covered by repeated strings, for surroundings that differ."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(BASES[1])
        for whole in whole_runs(batches, "span", TOGETHER):
            before, start = (whole.column(c).to_numpy().astype(np.int64) for c in ("before", "start"))
            ahead, behind = repeated_reach(ContextStrings(whole.column("context").combine_chunks(), before, hasher))
            hit = np.flatnonzero(behind)
            if len(hit):
                yield pa.RecordBatch.from_arrays(
                    [
                        whole.column("text_key").take(pa.array(hit)).combine_chunks(),
                        pa.array(start[hit] - ahead[hit]),
                        pa.array(start[hit] + behind[hit]),
                    ],
                    ["text_key", "first", "last"],
                )

    dealt = contexts.repartition("span").sortWithinPartitions("span")
    return dealt.mapInArrow(compare, "text_key binary, first long, last long")


def recurring_strings(contexts: DataFrame, step: int, length: int, seen: str) -> DataFrame:
    """``place, distance``: strings at every ``step``-th distance from a span that another context of the span has too.

    Needs ``place`` (a number per context), ``span``, ``before`` and ``context``.
    ``seen`` is a new path for the hashes that occur more than once.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, distances = SpanHasher(BASES[1]), np.arange(0, LENGTH - SPAN + 1, step)
        for whole in batches:
            for lo in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(lo, TOGETHER)
                strings = ContextStrings(batch.column(3), batch.column(2).to_numpy().astype(np.int64), hasher)
                row, distance, keys = strings.read(np.arange(len(strings)), distances, length)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(distance.astype(np.int32)), pa.array(keys.view(np.int64))],
                    ["place", "span", "distance", "string"],
                )

    strings = contexts.select("place", "span", "before", "context").mapInArrow(name, "place long, span long, distance int, string long")
    twice = write_parquet(strings.groupBy("span", "string").count().filter("count > 1").select("span", "string"), seen)
    return strings.join(twice, ["span", "string"]).select("place", "distance")


def count_strings(contexts: DataFrame, place: Workspace) -> DataFrame:
    """``text_key, first, last`` as from :func:`compare_contexts`, for spans with any number of different surroundings.

    Neighbouring strings share all but a few bytes, and where that part does not
    recur, none of them does. Contexts without such a part are left out first.
    """
    contexts = write_parquet(contexts.withColumn("place", F.monotonically_increasing_id()), place.path("common-contexts"))
    hopeful = recurring_strings(contexts, NEIGHBOURS, LENGTH - NEIGHBOURS + 1, place.path("common-parts")).select("place").distinct()
    found = recurring_strings(contexts.join(hopeful, "place"), 1, LENGTH, place.path("common-strings"))
    reach = found.groupBy("place").agg(F.max("distance").alias("ahead"), F.min("distance").alias("least"))
    return contexts.join(reach, "place").select(
        "text_key",
        (F.col("start") - F.col("ahead")).cast("long").alias("first"),
        (F.col("start") - F.col("least") + LENGTH).cast("long").alias("last"),
    )


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def cut_bytes(docs: DataFrame, with_bytes: bool) -> DataFrame:
    """Remove the stretches of each text (for copies of a text, all of it) and digest the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, stretches, has_copies in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                data = (text.as_py() or "").encode()
                if has_copies and len(data) >= LENGTH:
                    stretches = [{"first": 0, "last": len(data)}]
                kept, removed, spans, reached = [], 0, 0, 0
                for first, last in sorted((max(0, s["first"]), min(len(data), s["last"])) for s in stretches or ()):
                    if first > reached or not spans:
                        spans += 1
                        kept.append(data[reached:first])
                    removed += max(0, last - max(first, reached))
                    reached = max(reached, last)
                kept.append(data[reached:])
                left = b"".join(kept)
                rows.append((len(data), removed, spans, hashlib.sha256(left).hexdigest(), left if with_bytes else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else ((),) * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return docs.select("doc_id", "text", "stretches", "has_copies").mapInArrow(cut, RESULT)


def remove_repeated_bytes(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """Documents without the strings of 200 bytes that occur elsewhere, in any document or the same one.

    Needs ``doc_id`` and ``text``. Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept_sha256`` and, if asked for, the ``kept`` bytes, which may end
    inside a character; a row per input row. NULL texts are empty. Every copy of a
    text of 200 bytes or more is removed whole, also when rows share an id.
    """
    place = Workspace(docs.sparkSession, "repeated-bytes")
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", digest(F.col("text")))
    copies = write_parquet(keyed.groupBy("text_key").agg(F.count("*").alias("copies")), place.path("copies"))

    # The named spans are read twice rather than kept: they are many, and most name a single place.
    spans = name_spans(keyed)
    spot = F.xxhash64("text_key", "start")
    recurring = spans.groupBy("span").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).filter("a <> b").select("span")
    # Written first, here and below, so that Spark can split the join at a common span or text.
    recurring = write_parquet(recurring, place.path("recurring"))
    met = write_parquet(spans.join(recurring, "span"), place.path("met"))

    here = F.struct("text_key", "start")
    variants = met.groupBy("span", "around", "around_more").agg(F.min(here).alias("one"), F.max(here).alias("other"))
    variants = write_parquet(variants.withColumn("repeats", F.col("one") != F.col("other")), place.path("variants"))
    # Equal surroundings: everything up to 200 bytes on either side repeats, if it is long enough.
    whole = met.join(variants.filter("repeats").select("span", "around", "around_more"), ["span", "around", "around_more"])
    whole = whole.select("text_key", "start").distinct()

    several = variants.groupBy("span").count().filter("count > 1").select("span", (F.col("count") > TOGETHER).alias("many"))
    several = write_parquet(several, place.path("several"))
    wanted = variants.join(several, "span").select("one.text_key", F.struct("span", "one.start", "many").alias("place"))
    wanted = wanted.groupBy("text_key").agg(F.collect_list("place").alias("places"))
    texts = keyed.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["text_key"])
    contexts = write_parquet(read_contexts(texts), place.path("contexts"))
    partly = compare_contexts(contexts.filter("not many")).unionByName(count_strings(contexts.filter("many"), place))

    # Equal surroundings are clipped to the text when it is cut.
    reach = whole.select("text_key", (F.col("start") - LENGTH).cast("long").alias("first"), (F.col("start") + LENGTH).cast("long").alias("last"))
    stretches = reach.unionByName(partly).groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    side = copies.join(stretches, "text_key", "left").select("text_key", "stretches", (F.col("copies") > 1).alias("has_copies"))
    side = write_parquet(side, place.path("stretches"))
    return cut_bytes(keyed.join(side, "text_key"), with_bytes)


def run_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed from each document because a string of 200 bytes around them occurs elsewhere."""
    return remove_repeated_bytes(read_documents(spark, source_dir), with_bytes=False).drop("kept")
