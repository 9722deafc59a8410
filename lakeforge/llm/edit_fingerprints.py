"""Document fingerprints from a randomised embedding of edit distance.

All texts are read by the same random walk: at every step it notes the character
under the pointer and, depending on the step's number and that character only,
moves on or stays. Two texts with few edits fall back into step soon after each
edit, so their notes agree almost everywhere: edit distance has become Hamming
distance.

A fingerprint keeps a byte from each of 128 steps. Each of its places draws its
steps beforehand as the records of a random sequence, and holds the last one
before the text ended; that is a uniform sample of the walk for every length, and
texts of different lengths still sample mostly the same steps. Documents that
agree in a band of these places meet there and are compared with each other on all
of them. Most meet by chance, so a bit of each place is compared first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.hashing import U64, mix
from lakeforge.llm.tables import read_documents
from lakeforge.storage import Workspace, write_parquet

PLACES = 128

#: Rows of the table that decides whether the walk moves on; the walk repeats them.
STEPS = 4096

#: Characters that are walked at the same time.
WALK_CHARACTERS = 8_000_000

#: Places per band, and the share of places that must agree.
BAND_PLACES, LIKENESS = 4, 0.8

#: A bucket is split so that a block holds about so many fingerprints.
BLOCK_PRINTS = 2048


class EditWalk:
    """The shared walk and the steps that each place of a fingerprint samples."""

    def __init__(self, seed: int = 23):
        draw = np.random.default_rng(seed)
        self.moves = draw.integers(0, 2, (STEPS, 256), np.int64)
        self.moves[:, 0] = 0  # the mark behind a text is never left
        self.salts = draw.integers(0, 256, (PLACES, 64), np.uint8)
        self.draws = draw.random((PLACES, 64))
        # A random sequence sets a new record at step r, and the next one beyond x with chance r / x.
        records = np.ones((PLACES, 64))
        for k in range(1, 64):
            records[:, k] = np.floor(records[:, k - 1] / self.draws[:, k]) + 1
        order = np.argsort(records.ravel(), kind="stable")
        self.when = records.ravel()[order]
        self.place, self.turn = np.unravel_index(order, records.shape)

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """One row of bytes per text; a text without characters has zeros."""
        out = np.zeros((len(texts), PLACES), np.uint8)
        first = 0
        while first < len(texts):
            size, end = 0, first
            while end < len(texts) and (end == first or size + len(texts[end]) <= WALK_CHARACTERS):
                size, end = size + len(texts[end]) + 1, end + 1
            self.walk(texts[first:end], out[first:end])
            first = end
        return out

    def walk(self, texts: list[str], out: np.ndarray) -> None:
        codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = ((codes * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(255) + np.uint32(1)).astype(np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        ends = np.cumsum(lengths) - 1
        kinds[ends] = 0
        who, at = np.arange(len(texts)), ends - lengths + 1
        step, event = 0, 0
        while len(who):
            for _ in range(128):
                seen = kinds[at]
                step += 1
                while event < len(self.when) and self.when[event] <= step:
                    place, turn = self.place[event], self.turn[event]
                    noted = seen * np.uint8(167) + self.salts[place, turn]
                    inside = seen > 0
                    out[who[inside], place] = noted[inside]
                    event += 1
                at += self.moves[step % STEPS][seen]
            inside = kinds[at] > 0
            who, at = who[inside], at[inside]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of places in which two rows of fingerprints agree."""
    return (left == right).mean(1)


def halfway_edit(text: str, other: str) -> str:
    """The text with the last half of its characters replaced by the start of another one."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_all(walk: EditWalk, ids: list, texts: list[str], following: list[str]) -> dict[str, pa.Array]:
    """The result columns for documents and the documents that follow them."""
    edited = [halfway_edit(a, b) for a, b in zip(texts, following)]
    # In a run of documents, the next one's fingerprint is mostly known already.
    chain = len(texts) > 1 and all(a is b for a, b in zip(texts[1:], following))
    prints = walk.fingerprints(texts + (following[-1:] if chain else following))
    own, after = prints[: len(texts)], prints[1:] if chain else prints[len(texts) :]
    changed = walk.fingerprints(edited)
    return {
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array([len(t) for t in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([p.tobytes().hex() for p in own], pa.string()),
        "edited_fingerprint": pa.array([p.tobytes().hex() for p in changed], pa.string()),
        "near_edited": pa.array(likeness(own, changed), pa.float64()),
        "near_next": pa.array(likeness(own, after), pa.float64()),
    }


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of documents, of their edited texts, and their likeness to the next document.

    The order is by ``doc_id`` (NULL first), then by text; after the last
    document comes the first. NULL texts count as empty. Documents are sorted in
    ranges, and each range leaves its first and last document open: the last ones
    are finished in a second, small step, which joins each to the next range's
    first.
    """
    spark = docs.sparkSession
    place = Workspace(spark, "edit-fingerprints")
    open_columns = "part int, text string, is_first boolean, is_last boolean"

    def walk_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, part, ids, texts, size, is_first = EditWalk(), TaskContext.get().partitionId(), [], [], 0, True

        def opened(doc_id: int | None, text: str, first: bool) -> pa.RecordBatch:
            row = {n: pa.nulls(1, t) for n, t in zip(names, kinds)}
            row |= {"doc_id": pa.array([doc_id], pa.int64()), "part": pa.array([part], pa.int32()), "text": pa.array([text])}
            return pa.RecordBatch.from_pydict(row | {"is_first": pa.array([first]), "is_last": pa.array([not first])})

        def closed(done: dict[str, pa.Array]) -> pa.RecordBatch:
            count = len(done["doc_id"])
            return pa.RecordBatch.from_pydict(done | {n: pa.nulls(count, t) for n, t in zip(names[7:], kinds[7:])})

        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        names += ["part", "text", "is_first", "is_last"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        kinds += [pa.int32(), pa.string(), pa.bool_(), pa.bool_()]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                if is_first:
                    yield opened(doc_id, text, True)
                    is_first = False
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size > WALK_CHARACTERS and len(texts) > 1:
                    yield closed(compare_all(walk, ids[:-1], texts[:-1], texts[1:]))
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(texts) > 1:
            yield closed(compare_all(walk, ids[:-1], texts[:-1], texts[1:]))
        if texts:
            yield opened(ids[-1], texts[-1], False)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = EditWalk()
        for batch in batches:
            rows = [batch.column(k).to_pylist() for k in range(3)]
            yield pa.RecordBatch.from_pydict(compare_all(walk, *rows))

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select(F.col("doc_id").cast("long"), "text")
    )
    walked = write_parquet(ordered.mapInArrow(walk_range, f"{RESULT}, {open_columns}"), place.path("ranges"))
    # One number per range: which range follows which, the first after the last.
    parts = sorted(r.part for r in walked.filter("is_first").select("part").collect())
    done = walked.filter("part is null").drop("part", "text", "is_first", "is_last")
    if not parts:
        return done
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    firsts = walked.filter("is_first").select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    ends = walked.filter("is_last").select("part", "doc_id", "text").join(following, "part").join(firsts, "next_part")
    return done.unionByName(ends.select("doc_id", "text", "next_text").mapInArrow(finish, RESULT))


def band_rows(nodes: DataFrame, band_places: int) -> DataFrame:
    """``bucket, node, low, high``: a row for each band of each fingerprint, with one bit of each of its places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.random.default_rng(5).integers(0, 2, 256, np.uint8)
        place, bands = np.arange(PLACES, dtype=U64) * U64(256), PLACES // band_places
        for batch in batches:
            prints = print_rows(batch.column(1))
            sketch = np.packbits(bits[prints], axis=1).view(np.int64)
            marks = mix(prints + place + U64(1))[:, : bands * band_places]
            buckets = mix(marks.reshape(len(prints), bands, band_places).sum(2)).view(np.int64)
            rows = np.repeat(np.arange(len(prints)), bands)
            columns = [pa.array(buckets.ravel()), batch.column(0).take(pa.array(rows)), pa.array(sketch[rows, 0]), pa.array(sketch[rows, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "node", "low", "high"])

    return nodes.select("node", "print").mapInArrow(cut, "bucket long, node long, low long, high long")


def print_rows(column: pa.Array) -> np.ndarray:
    """Binary fingerprints as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, PLACES)


def deal_buckets(members: DataFrame, path: str) -> DataFrame:
    """Members sorted by ``block``, in which all that share a ``bucket`` meet.

    A large bucket is split, and each pair of its parts is a block of its own.
    ``path`` is new and takes the list of large buckets.
    """
    large = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_PRINTS).cast("int").alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("own"))
    pair = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    placed = (
        members.join(write_parquet(large, path), "bucket", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)))
        .withColumn("block", F.when(F.col("parts").isNull(), F.col("bucket")).otherwise(pair))
    )
    return placed.select("block", *members.columns).repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Tables of many whole blocks each, with the block of every row (the first column)."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column(0).to_numpy()
        begin = int(np.searchsorted(blocks, blocks[-1]))
        if kept and (begin or kept[-1].column(0)[0].as_py() != blocks[0]):
            table = pa.Table.from_batches([*kept, batch.slice(0, begin)]).combine_chunks()
            yield table.column(0).to_numpy(), table
            kept = []
        elif begin:
            yield blocks[:begin], pa.Table.from_batches([batch.slice(0, begin)])
        kept.append(batch.slice(begin))
    if kept:
        table = pa.Table.from_batches(kept).combine_chunks()
        yield table.column(0).to_numpy(), table


def may_be_alike(blocks: np.ndarray, sketches: np.ndarray, least: float) -> np.ndarray:
    """Which rows have another one in their block that may reach the likeness.

    Equal places have equal bits, so no pair that reaches it differs in more bits
    than it may in places.
    """
    found, at, step = np.zeros(len(blocks), bool), np.arange(len(blocks)), 0
    while len(at):
        step += 1
        at = at[at + step < len(blocks)]
        at = at[blocks[at] == blocks[at + step]]
        differ = np.bitwise_count(sketches[at] ^ sketches[at + step]).sum(1)
        near = at[differ <= PLACES * (1 - least) + 1e-9]
        found[near] = found[near + step] = True
    return found


def alike_rows(prints: np.ndarray, least: float) -> np.ndarray:
    """First member of each row's group, where links are the pairs that reach the likeness."""
    lead, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = likeness(prints[left], prints[reached.pop()]) >= least
            lead[left[near]] = first
            reached += left[near].tolist()
            left = left[~near]
    return lead


def similar_groups(prints: DataFrame, least: float = LIKENESS, band_places: int = BAND_PLACES) -> DataFrame:
    """The same rows with ``group_id``, the smallest ``doc_id`` of all documents with a fingerprint like theirs.

    Needs ``doc_id`` and ``fingerprint``. Equal fingerprints are one node. All
    different fingerprints of a band's bucket are compared with each other; groups
    are what the pairs that reach the likeness connect over all bands.
    """
    place = Workspace(prints.sparkSession, "edit-groups")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    nodes = nodes.select(F.monotonically_increasing_id().alias("node"), F.unhex("fingerprint").alias("print"), "first_id")
    nodes = write_parquet(nodes, place.path("nodes"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, table in whole_blocks(batches):
            sketches = np.stack([table.column(k).to_numpy() for k in ("low", "high")], 1).view(U64)
            chosen = table.select(["bucket", "node"]).filter(pa.array(may_be_alike(blocks, sketches, least)))
            yield from chosen.to_batches()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, table in whole_blocks(batches):
            matrix, node = print_rows(table.column("print")), table.column("node").to_numpy()
            borders = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            lead = np.concatenate([a + alike_rows(matrix[a:b], least) for a, b in zip(borders, borders[1:])])
            linked = np.flatnonzero(lead != np.arange(len(lead)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[lead[linked]])], ["a", "b"])

    met = deal_buckets(band_rows(nodes, band_places), place.path("large-buckets")).mapInArrow(choose, "bucket long, node long")
    met = write_parquet(met.distinct(), place.path("met")).join(nodes.select("node", "print"), "node")
    links = deal_buckets(met, place.path("large-groups")).mapInArrow(link, "a long, b long").distinct()
    groups = connected_components(links, place)
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("group_id"))
    placed = placed.join(smallest, "component").select(F.lower(F.hex("print")).alias("fingerprint"), "group_id")
    return prints.join(write_parquet(placed, place.path("groups")), "fingerprint").select(*prints.columns, "group_id")


def run_edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document, compare it with a half rewritten text and the next document, and group similar ones."""
    return similar_groups(compare_with_next(read_documents(spark, source_dir)))
