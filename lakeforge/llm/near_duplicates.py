"""Similarity join of documents on their word n-grams, with MinHash banding.

Two documents are linked if the Jaccard similarity of their sets of five-word
runs reaches a threshold. Documents with the same words are one text with
several copies. Each text gets a MinHash signature in bands; texts that agree in
all rows of a band meet in that band's bucket, where each pair is verified on the
full n-gram sets, in the first bucket that the two share.

Buckets hold anything from two texts to a large part of the corpus. A large one
is split into blocks, and pairs of blocks are compared by separate tasks. Pairs
stay inside a task: what leaves it is one row per text, with the number of its
links and the smallest text it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.hashing import BASES, BYTE_VALUES, NOT_BLANK, SpanHasher, mix, text_slices, word_spans
from lakeforge.llm.runs import key_runs
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999

#: A bucket is split so that a block holds at most so many texts and n-grams.
BLOCK_TEXTS, BLOCK_GRAMS = 2048, 2_000_000


def choose_bands(similarity: float, recall: float, most_bands: int = 20) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``similarity`` with the wanted recall.

    More rows bring fewer unrelated pairs together but need more bands, so the
    highest number of rows is taken that ``most_bands`` can serve.
    """
    best = (1, 1)
    for rows in range(1, 17):
        agree = similarity**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands <= most_bands:
            best = (bands, rows)
    return best


class GramReader:
    """Word n-grams of texts that lie end to end in a byte array."""

    def __init__(self, width: int):
        self.width, self.hashers = width, [SpanHasher(b) for b in BASES]

    def read(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """N-gram hashes, each text's first one, and a 16-byte key of each text's words.

        A text with fewer words than an n-gram has one n-gram of all its words;
        a text without words has none.
        """
        starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
        words = self.hashers[0].spans(BYTE_VALUES[data], starts, ends)
        keys = np.stack([h.spans(words, firsts[:-1], firsts[1:]) for h in self.hashers], 1)
        counts = np.diff(firsts)
        grams = np.where(counts >= self.width, counts - self.width + 1, np.minimum(counts, 1))
        bounds = np.concatenate([[0], np.cumsum(grams)])
        begins = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], grams)
        finals = np.minimum(begins + self.width, np.repeat(firsts[1:], grams))
        return self.hashers[0].spans(words, begins, finals), bounds, [k.tobytes() for k in keys]


def signatures(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``node`` (a key of the words) and ``bands`` (a hash per band; none without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, draw = GramReader(width), np.random.default_rng(11)
        factors = (draw.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1), draw.integers(0, 1 << 32, bands * rows, np.uint32))
        row_values = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                grams, bounds, nodes = reader.read(data, offsets)
                full = np.flatnonzero(np.diff(bounds))
                short, least = (grams >> np.uint64(32)).astype(np.uint32), np.zeros((len(full), bands * rows), np.uint64)
                for k, (a, b) in enumerate(zip(*factors)):
                    if len(full):
                        least[:, k] = np.minimum.reduceat(short * a + b, bounds[full])
                hashed = mix((mix(least.reshape(len(full), bands, rows) + np.uint64(1)) * row_values).sum(2)).view(np.int64)
                has = np.diff(bounds) > 0
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(has * bands)]).astype(np.int32), hashed.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(nodes, pa.binary()), lists], ["doc_id", "node", "bands"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, node binary, bands array<long>")


def gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """``node`` and ``grams``: the sorted distinct n-gram hashes of each text, as packed 64-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = GramReader(width)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                grams, bounds, nodes = reader.read(data, offsets)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sets, pa.binary())], ["node", "grams"])

    return docs.select("text").mapInArrow(read, "node binary, grams binary")


def common_grams(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of every set in ``rows`` with every set in ``columns``.

    N-grams of a single set are dropped, the rest is multiplied out as 0/1
    matrices, some thousand n-grams at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    owner, gram = owner[shared], np.cumsum(times > 1)[gram[shared]] - 1
    order = np.argsort(gram, kind="stable")
    owner, gram, step = owner[order], gram[order], 4096
    total = np.zeros((len(rows), len(columns)), np.float32)
    for lo in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):
        a, b = np.searchsorted(gram, [lo, lo + step])
        block = np.zeros((len(sets), step), np.float32)
        block[owner[a:b], gram[a:b] - lo] = 1
        total += block[rows] @ block[columns].T
    return total


def local_links(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each member's connected group, for a symmetric matrix of links."""
    count = len(linked)
    lead = np.arange(count)
    while True:
        found = np.minimum(lead, np.where(linked, lead[None, :], count).min(1))
        found = found[found]
        if (found == lead).all():
            return lead
        lead = found


def verify_bucket(band: int, bands: np.ndarray, sides: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links inside one bucket, or between two of its blocks.

    ``sides`` holds 0 and 1 for two different blocks, which are compared with
    each other only, and 2 for a single block. Returns for each text the number
    of texts and of documents linked to it, and the lead of its group.
    """
    sizes = np.array([len(s) for s in sets])
    one = sides[0] == 2 and (sides == 2).all()
    left, right = (np.arange(len(sets)),) * 2 if one else (np.flatnonzero(sides == 0), np.flatnonzero(sides == 1))
    linked = np.zeros((len(sets), len(sets)), bool)
    if len(left) and len(right):
        earlier = np.zeros((len(left), len(right)), bool)
        for k in range(band):
            earlier |= bands[left, k][:, None] == bands[right, k][None, :]
        small, large = np.minimum(sizes[left][:, None], sizes[right]), np.maximum(sizes[left][:, None], sizes[right])
        open_pairs = ~earlier & (small >= similarity * large)
        if one:
            np.fill_diagonal(open_pairs, False)
        if open_pairs.any():
            common = common_grams(sets, left, right)
            # In whole numbers, so that a similarity of exactly the threshold counts.
            close = open_pairs & (common >= similarity * (sizes[left][:, None] + sizes[right] - common) - 1e-6)
            linked[np.ix_(left, right)] |= close
            linked[np.ix_(right, left)] |= close.T
    return linked.sum(1), linked @ copies, local_links(linked)


def bucket_links(members: DataFrame, similarity: float) -> DataFrame:
    """Verify the pairs of every bucket block; one row for each text that has a link there."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in key_runs(batches, ["band", "bucket", "low", "high"]):
            if run.num_rows < 2:
                continue
            nodes = run.column("node").to_pylist()
            texts, documents, lead = verify_bucket(
                run.column("band")[0].as_py(),
                np.array(run.column("bands").to_pylist()),
                run.column("side").to_numpy(),
                run.column("copies").to_numpy(),
                [np.frombuffer(g, np.uint64) for g in run.column("grams").to_pylist()],
                similarity,
            )
            hit = np.flatnonzero(texts)
            if len(hit):
                yield pa.RecordBatch.from_pydict(
                    {
                        "node": pa.array([nodes[i] for i in hit], pa.binary()),
                        "lead": pa.array([nodes[lead[i]] for i in hit], pa.binary()),
                        "texts": pa.array(texts[hit], pa.int64()),
                        "documents": pa.array(documents[hit], pa.int64()),
                    }
                )

    columns = ["band", "bucket", "low", "high", "side", "node", "copies", "bands", "grams"]
    dealt = members.select(*columns).repartition("band", "bucket", "low", "high").sortWithinPartitions("band", "bucket", "low", "high")
    return dealt.mapInArrow(verify, "node binary, lead binary, texts long, documents long")


def similarity_classes(docs: DataFrame, similarity: float = SIMILARITY, width: int = WORDS, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every document.

    Needs ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``;
    ``class_id``, the smallest ``doc_id`` of all documents connected to it by
    links; ``n_links``, the number of other documents at or above the
    similarity, copies included; and ``n_linked_texts``, the number of different
    texts among them. NULL and blank texts have no words and are copies of each
    other. An unconnected document is its own class.
    """
    spark, (bands, rows) = docs.sparkSession, choose_bands(similarity, recall)
    place = Workspace(spark, "near-duplicates")
    signed = write_parquet(signatures(docs, width, bands, rows), place.path("signatures"))
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = write_parquet(texts, place.path("texts"))

    spots = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
    crowded = spots.groupBy("band", "bucket").agg(F.count("*").alias("members")).filter("members > 1")
    met = write_parquet(spots.join(crowded, ["band", "bucket"]), place.path("met"))

    # The n-gram sets of texts that meet another one, read from one copy of each.
    wanted = met.select("node").distinct().join(texts, "node").select(F.col("first_id").alias("doc_id")).distinct()
    sets = gram_sets(docs.withColumn("doc_id", F.col("doc_id").cast("long")).join(wanted, "doc_id", "left_semi"), width)
    sets = sets.withColumn("size", (F.length("grams") / 8).cast("long")).dropDuplicates(["node"])
    sets = write_parquet(sets.join(texts.select("node", "copies", "bands"), "node"), place.path("sets"))

    sized = met.join(sets.select("node", "size"), "node")
    blocks = sized.groupBy("band", "bucket").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_GRAMS)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (
        met.join(blocks, ["band", "bucket"])
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1))
        .join(sets.select("node", "copies", "bands", "grams"), "node")
    )
    links = write_parquet(bucket_links(members, similarity), place.path("links"))

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("lead").alias("b")), place)
    counted = links.groupBy("node").agg(F.sum("texts").alias("texts"), F.sum("documents").alias("documents"))
    grouped = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    result = (
        grouped.join(classes, "component")
        .join(counted, "node", "left")
        .select(
            "node",
            "class_id",
            (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("texts", F.lit(0)).alias("n_linked_texts"),
        )
    )
    return signed.select("doc_id", "node").join(result, "node").select("doc_id", "class_id", "n_links", "n_linked_texts")


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest ``doc_id``.

    Equal rows become one. Documents without an id are kept.
    """
    classes = similarity_classes(docs, similarity)
    first = classes.filter("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.filter("doc_id is null"))


def run_similarity_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document at a similarity of 0.8."""
    return similarity_classes(read_documents(spark, source_dir))
