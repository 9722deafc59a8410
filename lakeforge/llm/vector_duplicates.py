"""Near-duplicate embeddings, found with randomly rotated binary codes.

Every vector is scaled to length one and rotated at random. Its code is the sign
of each rotated coordinate, kept with a correction factor: the inner product of
the code and the vector. From one vector's code and another's coarsely rounded
coordinates follows an estimate of their cosine that is right on average, and
a bound on its error. Only vectors whose estimate leaves a pair undecided are
fetched in full and compared exactly.

Codes meet in buckets named by their largest rotated coordinates, which close
vectors share. A large bucket is split into blocks that separate tasks compare.
What leaves a task is one row per vector, never one per pair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.components import connected_components
from lakeforge.llm.near_duplicates import local_links
from lakeforge.llm.runs import key_runs
from lakeforge.llm.tables import read_documents
from lakeforge.llm.workers import worker_cache
from lakeforge.storage import Workspace, write_parquet

#: Cosine of linked vectors, and the share of pairs exactly at it that must meet in a bucket.
SIMILARITY, RECALL = 0.93, 0.9995
#: Half width of an estimate's confidence interval, in standard deviations.
CONFIDENCE = 6.0
#: Vectors of a bucket that are compared at once.
BLOCK_VECTORS = 2048
#: Vectors that are rotated in one numpy pass.
PASS_VECTORS = 1000

BLOCK = ["label", "dims", "bucket", "low", "high"]


def choose_buckets(dims: int, largest: int, similarity: float, recall: float, block: int) -> tuple[int, int]:
    """How many coordinates name a bucket, and from how many of the largest ones they are taken.

    More coordinates keep buckets below ``block`` vectors when ``largest`` ones share a label. The
    recall is measured on random pairs exactly at ``similarity``, with a fixed
    seed. ``(0, 0)`` stands for a single bucket, where few dimensions leave no choice.
    """
    pairs = max(1000, min(20_000, 4_000_000 // dims))
    draw = np.random.default_rng(5)
    one, other = draw.standard_normal((2, pairs, dims))
    other = similarity * one + math.sqrt(1 - similarity**2) * other
    chosen = (0, 0)
    for depth in (1, 2, 3):
        for tops in range(depth, min(dims, 12) + 1):
            sides = [marked_coordinates(largest_coordinates(side, tops), dims) for side in (one, other)]
            if np.mean((sides[0] * sides[1]).sum(1) >= depth) >= recall:
                chosen = (depth, tops)
                break
        else:
            return chosen
        if largest * math.comb(tops, depth) <= block * math.comb(2 * dims, depth):
            break
    return chosen


def largest_coordinates(rotated: np.ndarray, count: int) -> np.ndarray:
    """Numbers of each vector's largest coordinates, ascending: twice the place, plus one if positive."""
    at = np.argpartition(-np.abs(rotated), count - 1, 1)[:, :count] if count else np.zeros((len(rotated), 0), np.int64)
    return np.sort(2 * at + (np.take_along_axis(rotated, at, 1) > 0), 1)


def marked_coordinates(numbers: np.ndarray, dims: int) -> np.ndarray:
    """A row of ``2 * dims`` zeros and ones per vector, with ones at the given numbers."""
    marks = np.zeros((len(numbers), 2 * dims), np.float32)
    np.put_along_axis(marks, numbers, 1, 1)
    return marks


def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every worker."""
    kept = worker_cache("rotations")
    if dims not in kept:
        matrix, triangle = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))
        kept[dims] = matrix * np.sign(np.diag(triangle))
    return kept[dims]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, however large or small their components are."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and one that is not zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def encode(vectors: DataFrame, largest: int, similarity: float, recall: float) -> DataFrame:
    """Codes of comparable vectors, with ``node``, a key of label and vector that copies share."""
    fields = {
        "node": pa.binary(),
        "dims": pa.int32(),
        "code": pa.binary(),
        "factor": pa.float32(),
        "coarse": pa.binary(),
        "step": pa.float32(),
        "slack": pa.float32(),
        "tops": pa.list_(pa.int32()),
        "buckets": pa.list_(pa.int64()),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = worker_cache("bucket plans")
        for whole in batches:
            lengths = pc.list_value_length(whole.column("embedding")).to_numpy(zero_copy_only=False)
            for dims in map(int, np.unique(lengths)):
                same = whole.take(pa.array(np.flatnonzero(lengths == dims)))
                plan = (dims, largest, similarity, recall, BLOCK_VECTORS)
                if plan not in plans:
                    plans[plan] = choose_buckets(*plan)
                depth, count = plans[plan]
                names = np.array([*combinations(range(count), depth)], np.int64).reshape(math.comb(count, depth), depth)
                digits = (2 * dims) ** np.arange(depth, dtype=np.int64)
                for lo in range(0, same.num_rows, PASS_VECTORS):
                    batch = same.slice(lo, PASS_VECTORS)
                    flat = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
                    exact = flat.reshape(-1, dims) + 0.0
                    keys = [
                        hashlib.blake2b(f"{label}:".encode() + v.tobytes(), digest_size=16).digest()
                        for label, v in zip(batch.column("label").to_pylist(), exact)
                    ]
                    rotated = unit_vectors(exact) @ rotation(dims)
                    step = np.abs(rotated).max(1) / 127.5
                    # Rounded to the middle of a step, a coordinate keeps its sign.
                    coarse = np.clip(np.floor(rotated / step[:, None]), -128, 127)
                    slack = np.sqrt(((rotated - (coarse + 0.5) * step[:, None]) ** 2).sum(1))
                    tops = largest_coordinates(rotated, count)
                    buckets = (tops[:, names] * digits).sum(2)
                    columns = [
                        keys,
                        np.full(len(keys), dims),
                        [c.tobytes() for c in np.packbits(rotated > 0, axis=1)],
                        np.abs(rotated).sum(1) / math.sqrt(dims),
                        [c.tobytes() for c in coarse.astype(np.int8)],
                        step,
                        slack,
                        [*tops.astype(np.int32)],
                        [*buckets],
                    ]
                    made = [pa.array(c).cast(t) if isinstance(c, np.ndarray) else pa.array(c, t) for c, t in zip(columns, fields.values())]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *fields])

    given = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(
        run,
        f"{given}, node binary, dims int, code binary, factor float, coarse binary, step float, slack float, "
        "tops array<int>, buckets array<long>",
    )


def undecided(code: np.ndarray, factor: np.ndarray, values: np.ndarray, slack: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of a code (row) and coarse vector (column) may reach ``similarity``.

    ``code`` holds -1 and 1. The estimate of the cosine is the inner product of the
    code and the coarse vector over the code's factor. Its error comes from the part of
    the code that is at right angles to its own vector; its mean is zero.
    """
    dims = code.shape[1]
    estimate = code @ values.T / math.sqrt(dims) / factor[:, None]
    width = min(1.0, CONFIDENCE / math.sqrt(max(1, dims - 1)))
    across = np.sqrt(np.maximum(0, 1 - factor**2)) * math.sqrt(1 - similarity**2) * width
    return estimate + (across[:, None] + slack) / factor[:, None] >= similarity - 1e-5


def first_meeting(tops: np.ndarray, dims: int, bucket: int) -> np.ndarray:
    """Whether ``bucket`` is the first that two vectors share, for all pairs of its vectors.

    A bucket is named by its coordinates; it is the first shared one if the
    vectors share no smaller coordinate than those.
    """
    below, depth = bucket, 1
    while below >= 2 * dims:
        below, depth = below // (2 * dims), depth + 1
    shared = marked_coordinates(tops, dims)[:, :below]
    return shared @ shared.T == depth - 1


def block_pairs(run: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns that a block compares, and which of their pairs are counted here."""
    side, dims = run.column("side").to_numpy(), run.column("dims")[0].as_py()
    tops = np.array(run.column("tops").to_pylist(), np.int64)
    here = first_meeting(tops, dims, run.column("bucket")[0].as_py()) if tops.shape[1] else np.ones((len(side),) * 2, bool)
    np.fill_diagonal(here, False)
    one = run.column("low")[0].as_py() == run.column("high")[0].as_py()
    rows, columns = (np.arange(len(side)),) * 2 if one else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    return rows, columns, here[np.ix_(rows, columns)]


def open_members(members: DataFrame, similarity: float) -> DataFrame:
    """The members of each block that its codes cannot tell apart from all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, BLOCK):
            rows, columns, here = block_pairs(block, similarity)
            if not here.any():
                continue
            dims = block.column("dims")[0].as_py()
            packed = np.array([np.frombuffer(c, np.uint8) for c in block.column("code").to_pylist()])
            code = np.unpackbits(packed, axis=1, count=dims).astype(np.float32) * 2 - 1
            coarse = np.array([np.frombuffer(c, np.int8) for c in block.column("coarse").to_pylist()], np.float32)
            factor, step, slack = (block.column(c).to_numpy() for c in ("factor", "step", "slack"))
            values = (coarse + 0.5) * step[:, None]
            here &= undecided(code[rows], factor[rows], values[columns], slack[columns], similarity)
            here &= undecided(code[columns], factor[columns], values[rows], slack[rows], similarity).T
            found = np.union1d(rows[here.any(1)], columns[here.any(0)])
            if len(found):
                yield from block.select([*BLOCK, "side", "node", "tops"]).take(pa.array(found)).to_batches()

    given = ", ".join(f"{c} {members.schema[c].dataType.simpleString()}" for c in [*BLOCK, "side", "node", "tops"])
    return dealt_blocks(members).mapInArrow(run, given)


def dealt_blocks(members: DataFrame) -> DataFrame:
    return members.repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def exact_links(members: DataFrame, similarity: float) -> DataFrame:
    """Compare whole vectors of each block; one row for each vector with a link there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, BLOCK):
            rows, columns, here = block_pairs(block, similarity)
            flat = block.column("embedding").combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            units = unit_vectors(flat.reshape(block.num_rows, -1))
            linked = np.zeros((len(units),) * 2, bool)
            linked[np.ix_(rows, columns)] = here & (units[rows] @ units[columns].T >= similarity)
            linked |= linked.T
            found = np.flatnonzero(linked.any(1))
            if len(found):
                nodes, lead = block.column("node").to_pylist(), local_links(linked)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([nodes[i] for i in found], pa.binary()),
                        pa.array([nodes[lead[i]] for i in found], pa.binary()),
                        pa.array((linked @ block.column("copies").to_numpy())[found], pa.int64()),
                    ],
                    ["node", "lead", "links"],
                )

    return dealt_blocks(members).mapInArrow(run, "node binary, lead binary, links long")


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links between near-duplicate vectors of one label, and the groups that they form.

    Needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are
    ignored. Two vectors of equal label and length are linked if their cosine, in
    double precision, reaches ``similarity`` (above 0); copies always are. A vector that is
    NULL, empty or zero, or has a NULL or non-finite component or a NULL label, has no links.

    Returns a row per input row: ``vec_id``; ``n_links``, the number of other rows linked
    to it; ``component_id``, the smallest ``vec_id`` that links lead to, its own included;
    and ``kept``, whether the two are equal. Rows that share an id are separate
    vectors. A NULL id never names a group that has another id.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    place = Workspace(vectors.sparkSession, "vector-duplicates")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = F.col("label").isNotNull() & comparable(F.col("embedding"))
    alone = rows.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    sizes = rows.filter(usable).groupBy("label", F.size("embedding")).count()
    largest = sizes.agg(F.max("count")).first()[0] or 1
    # Rounded up to a power of two, so that a few more vectors do not change all buckets.
    coded = encode(rows.filter(usable), 1 << (largest - 1).bit_length(), similarity, recall)
    coded = write_parquet(coded, place.path("codes"))
    codes = [F.first(c).alias(c) for c in ("label", "dims", "code", "factor", "coarse", "step", "slack", "tops", "buckets")]
    nodes = coded.groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *codes)
    nodes = write_parquet(nodes, place.path("nodes"))

    spots = nodes.drop("first_id", "copies").withColumn("bucket", F.explode("buckets")).drop("buckets")
    met = nodes.select("label", "dims", F.explode("buckets").alias("bucket")).groupBy("label", "dims", "bucket").count()
    met = met.filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")).drop("count")
    members = (
        spots.join(met, ["label", "dims", "bucket"])
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
    )
    near = write_parquet(open_members(members, similarity), place.path("open"))

    wanted = near.select("node").distinct()
    exact = coded.select("node", "embedding").join(wanted, "node", "left_semi").dropDuplicates(["node"])
    links = exact_links(near.join(exact.join(nodes.select("node", "copies"), "node"), "node"), similarity)
    links = write_parquet(links, place.path("links"))

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("lead").alias("b")), place)
    grouped = nodes.select("node", "first_id", "copies").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    result = grouped.join(first, "component").join(counted, "node", "left")
    result = result.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = coded.select("vec_id", "node").join(result, "node").select("vec_id", "n_links", "component_id").unionByName(alone)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine reaches 0.93 within a label."""
    return link_vectors(read_documents(spark, source_dir, "embeddings"))
