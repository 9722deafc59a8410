"""Mixing sources to target weights by capped water-filling.

Each source gets a share of a word budget in proportion to its weight, but no
source is repeated more than ``max_epochs`` times: what a clamped source cannot
take is shared among the others, again by weight, until every target fits.
Documents are then taken whole: every document as many times as the whole part
of its source's epochs says, and a seeded part of them once more.

Everything is DataFrame code. The budget is filled per source from one row per
source; the fractional epoch is filled along a seeded order of the documents,
whose running sums are taken inside small buckets, so that a source holding
most of the rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.tables import WORD, read_documents
from lakeforge.storage import Workspace, write_parquet

#: Documents whose running sum is taken in one window partition.
BUCKET_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give sources, ordered by code point with NULL last, the weights in turn, repeating."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    choice = F.array(*[F.lit(float(w)) for w in weights])
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(choice, (place + 1).cast("int")))


def capped_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    Sources fill in the order of the level at which they reach their cap. For
    each prefix of that order taken as clamped, the rest of the budget over the
    rest of the weight gives the common level; the level of the first source
    that stays below its cap holds for all that are not clamped. This is the
    fixed point of clamping and sharing the excess again and again. A source
    without words or with weight 0 gets 0; a budget above all caps fills all.
    """
    everything = Window.partitionBy()
    reach = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))
    before = Window.orderBy(F.col("reach").asc_nulls_last(), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    filled = (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("reach", reach)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("capped_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.col("weight_before"))
        .withColumn("own_level", (F.col("budget") - F.col("capped_before")) / F.nullif(F.col("weight_left"), F.lit(0.0)))
        .withColumn("level", F.min(F.when(F.col("own_level") <= F.col("reach"), F.struct("reach", "own_level"))).over(everything))
    )
    target = F.when(F.col("reach").isNull(), 0.0).otherwise(
        F.least(F.col("cap"), F.coalesce(F.col("level.own_level") * F.col("weight"), F.col("cap")))
    )
    return filled.select(*sources.columns, target.alias("target"))


def take_repetitions(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``doc_id, source, size`` rows.

    ``taken`` is a multiple of the document's size. The documents that get the
    fractional repetition are the first of a seeded order, as far as the
    source's fraction reaches, so each source ends within one document of its
    target. Equal rows are interchangeable; reruns agree.
    """
    placed = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "t.source_size", "t.target", "t.documents")
        .withColumn("draw", F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "size"))
        .withColumn("bucket", F.pmod(F.col("draw"), F.ceil(F.col("documents") / BUCKET_ROWS)))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    )
    along = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.col("target") / F.nullif(F.col("source_size"), F.lit(0))
    whole = F.floor(epochs)
    start = F.col("offset") + F.coalesce(F.sum("d.size").over(along), F.lit(0))
    once_more = (start + F.col("size") / 2 <= (epochs - whole) * F.col("source_size")) & (epochs > whole)
    same = F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket"))
    return (
        placed.alias("d")
        .join(offsets.alias("o"), same)
        .select("d.*", "o.offset")
        .alias("d")
        .withColumn("repetitions", F.coalesce(whole + once_more.cast("long"), F.lit(0)).cast("int"))
        .withColumn("taken", F.col("repetitions") * F.col("size"))
        .drop("draw", "bucket", "offset", "documents")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: float, seed: int = 17
) -> DataFrame:
    """Decide how often each document of a mixture is taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns ``doc_id, source, size, source_size, target, repetitions,
    taken``, one row per input row. A NULL or empty text has size 0 and takes
    nothing; a NULL source is a source of its own. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    # Three later steps need the sizes; written once, the texts are read once.
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = write_parquet(sized, Workspace(spark, "mixture").path("sizes"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = capped_targets(cycled_weights(sources, weights), budget_share, max_epochs)
    return take_repetitions(sized, targets, seed)


def repeat_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as ``mixed`` takes it, with all its columns.

    Rows that share an id are taken as often as the one that is taken most.
    """
    often = mixed.groupBy("doc_id").agg(F.max("repetitions").alias("__often")).filter("__often > 0")
    often = often.withColumnRenamed("doc_id", "__id")
    found = docs.join(often, docs["doc_id"].eqNullSafe(often["__id"]))
    return found.withColumn("__turn", F.explode(F.sequence(F.lit(1), "__often"))).select(*[docs[c] for c in docs.columns])


def run_source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 5, 2 and 1 in turn.

    The mixture holds 150% of the corpus and repeats no source more than twice.
    """
    mixed = mix_sources(read_documents(spark, source_dir), weights=(5, 2, 1), budget_share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "repetitions")
