"""Keyword search over document chunks: an inverted index and BM25 top-k retrieval.

The index is stored by term: postings lie in folders that a term's hash names, and
the counts that BM25 needs are stored beside them. A search reads the folders of
its own terms only.

BM25 follows Robertson and Zaragoza (2009) with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import terms
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.plans.documents import chunk_markdown, doc_chunks
from lakeforge.plans.text import batch_complete
from lakeforge.session import prepare
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace, write_parquet

K1 = 1.2
B = 0.75
TOP_K = 10
INDEX_COLUMNS = ["term", "relative_path", "chunk_index", "tf", "chunk_terms", "language"]
INDEX_SCHEMA = "term string, relative_path string, chunk_index int, tf int, chunk_terms int, language string"

#: Folders of an index by term: at least so many, and one for so many chunks. A folder has at most so many files.
LEAST_PARTS, CHUNKS_PER_PART, FILES_PER_PART = 8, 20_000, 16

#: Chunks and distinct queries, about, that a task compares.
BLOCK_CHUNKS, GROUP_QUERIES = 16_384, 4_096


def build_index(chunks: DataFrame) -> DataFrame:
    """Postings: one row per (term, chunk) with its count, the chunk's term total and language.

    Terms come from the whole chunk text, heading prefix included. Counting
    is a partial aggregation, so frequent terms are combined before the shuffle.
    """
    tokens = chunks.select("relative_path", "chunk_index", "language", terms("chunk").alias("__terms"))
    tokens = tokens.withColumn("chunk_terms", F.size("__terms").cast("int")).filter(F.col("chunk_terms") > 0)
    exploded = tokens.select(
        "relative_path", "chunk_index", "language", "chunk_terms", F.explode("__terms").alias("term")
    )
    postings = exploded.groupBy("term", "relative_path", "chunk_index", "language", "chunk_terms").agg(
        F.count("*").cast("int").alias("tf")
    )
    return postings.select(*INDEX_COLUMNS)


def index_statistics(index: DataFrame) -> DataFrame:
    """One row: number of chunks and their mean term count (two numbers reach the driver)."""
    chunks = index.select("relative_path", "chunk_index", "chunk_terms").distinct()
    return chunks.agg(F.count("*").alias("n_chunks"), F.avg("chunk_terms").alias("avg_terms"))


@dataclass
class TermIndex:
    """An index stored by term: ``postings`` and ``terms`` (how many chunks hold each) share their folders."""

    postings: DataFrame
    terms: DataFrame
    totals: DataFrame
    parts: int

    def part_of(self, term) -> Column:
        return F.pmod(F.xxhash64(term), F.lit(self.parts)).cast("int")

    def reading(self, parts: list[int]) -> tuple[DataFrame, DataFrame]:
        """Postings and term counts of the given folders only."""
        return tuple(table.filter(F.col("term_part").isin(parts)).drop("term_part") for table in (self.postings, self.terms))


def write_term_index(chunks: DataFrame, place: Workspace, parts: int | None = None) -> TermIndex:
    """Index a chunk table and write it by term, in ``parts`` folders (by default as many as its size needs).

    A frequent term's postings are split over several files by their document.
    """
    spark = chunks.sparkSession
    parts = parts or max(LEAST_PARTS, chunks.count() // CHUNKS_PER_PART)
    index = TermIndex(None, None, None, parts)
    rows = build_index(chunks).withColumn("term_part", index.part_of("term"))
    spread = rows.repartition("term_part", F.pmod(F.xxhash64("relative_path"), F.lit(FILES_PER_PART)))
    spread.sortWithinPartitions("term_part", "term").write.partitionBy("term_part").parquet(place.path("postings"))
    index.postings = spark.read.schema(f"{INDEX_SCHEMA}, term_part int").parquet(place.path("postings"))
    counts = index.postings.groupBy("term_part", "term").agg(F.count("*").alias("n_t"))
    counts.repartition("term_part").write.partitionBy("term_part").parquet(place.path("terms"))
    index.terms = spark.read.schema("term string, n_t long, term_part int").parquet(place.path("terms"))
    index.totals = write_parquet(index_statistics(index.postings), place.path("totals"))
    return index


def rank_block(chunks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` chunks of one block for each of the given queries.

    A chunk has the numbers of its terms with their saturated counts, a query the
    numbers of its terms with their weights. Ties go to the smaller path, then chunk index.
    """
    chunks = chunks.sort_by([("relative_path", "ascending"), ("chunk_index", "ascending")]).combine_chunks()
    held, wanted = (t.column("terms").combine_chunks() for t in (chunks, queries))
    number, count = (held.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
    order = np.argsort(number, kind="stable")
    place = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))[order]
    number, count = number[order], count[order]
    term, weight = (wanted.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(2))
    begin, end = np.searchsorted(number, term), np.searchsorted(number, term, "right")
    last = np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))
    rows, places, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for row, (low, high) in enumerate(zip([0, *last[:-1]], last)):
        parts = [(slice(begin[i], end[i]), weight[i]) for i in range(low, high)]
        score = np.bincount(np.concatenate([place[p] for p, _ in parts]), np.concatenate([count[p] * w for p, w in parts]))
        at = np.flatnonzero(score > 0)
        if len(at) > k:
            at = at[score[at] >= np.partition(score[at], -k)[-k]]
        at = at[np.argsort(-score[at], kind="stable")[:k]]
        rows.append(np.full(len(at), row))
        places.append(at)
        scores.append(score[at])
    found = chunks.select(["relative_path", "chunk_index"]).take(np.concatenate(places))
    found = found.append_column("score", pa.array(np.concatenate(scores)))
    return found.add_column(0, "qkey", queries.column("qkey").take(np.concatenate(rows)))


def search_topk(queries: DataFrame, index: TermIndex, k: int = TOP_K) -> DataFrame:
    """Best ``k`` chunks per query by BM25, among chunks of the query's language.

    Queries with the same terms and language are scored once and share the
    result, so equal texts always rank equally. Ties go to the smaller path,
    then chunk index. Queries without a match give no rows.

    Chunks are dealt into blocks and queries into groups, both of bounded size. Each
    block is compared with each group in a task, which passes on only the best chunks.
    """
    q = queries.select(
        "query_id", "language", F.array_sort(F.array_distinct(terms("query_text"))).alias("qterms")
    ).filter(F.col("language").isNotNull() & (F.size("qterms") > 0))
    q = q.withColumn("qkey", F.sha2(F.concat_ws("\u0001", F.col("language"), F.array_join("qterms", "\u0002")), 256))
    distinct_q = q.select("qkey", "language", "qterms").dropDuplicates(["qkey"])
    qterms = distinct_q.select("qkey", "language", F.explode("qterms").alias("term"))

    n_chunks, avg_terms = index.totals.first()
    # At most as many numbers as the index has folders.
    postings, counts = index.reading([r[0] for r in qterms.select(index.part_of("term")).distinct().collect()])
    blocks, groups = 1 + n_chunks // BLOCK_CHUNKS, 1 + distinct_q.count() // GROUP_QUERIES
    # Numbers of the terms that are searched for: counted within a folder, so that no task sees all terms.
    in_folder = Window.partitionBy(index.part_of("term")).orderBy("term")
    known = counts.join(qterms.select("term").distinct(), "term", "left_semi").select(
        "term",
        (F.row_number().over(in_folder).cast("long") * index.parts + index.part_of("term")).alias("number"),
        F.log(1 + (F.lit(n_chunks) - F.col("n_t") + 0.5) / (F.col("n_t") + 0.5)).alias("idf"),
    )
    weighted = qterms.join(known, "term").groupBy("language", "qkey").agg(
        F.sort_array(F.collect_list(F.struct("number", "idf"))).alias("terms")
    )
    tf = F.col("tf")
    saturated = tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("chunk_terms") / F.lit(avg_terms).cast("double")))
    matched = postings.join(broadcast_if_small(known.select("term", "number")), "term")
    chunks = matched.groupBy("language", "relative_path", "chunk_index").agg(
        F.collect_list(F.struct("number", saturated.alias("count"))).alias("terms")
    )
    own_block = F.pmod(F.xxhash64("relative_path", "chunk_index"), F.lit(blocks)).cast("int")
    own_group = F.pmod(F.xxhash64("qkey"), F.lit(groups)).cast("int")
    every_block, every_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, groups))
    keys = ["language", "block", "group"]
    left = chunks.withColumn("block", own_block).withColumn("group", every_group).groupBy(*keys)
    right = weighted.withColumn("group", own_group).withColumn("block", every_block).groupBy(*keys)
    scored = left.cogroup(right).applyInArrow(
        lambda block, group: rank_block(block, group, k), "qkey string, relative_path string, chunk_index int, score double"
    )
    order = Window.partitionBy("qkey").orderBy(F.col("score").desc(), "relative_path", "chunk_index")
    top = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return q.select("query_id", "qkey").join(top, "qkey").select(
        "query_id", F.col("rank").cast("int"), "relative_path", "chunk_index", "score"
    )


def with_text(results: DataFrame, chunks: DataFrame) -> DataFrame:
    """Search results with the text, URL and language of their chunks."""
    return results.join(chunks, ["relative_path", "chunk_index"]).select(
        "query_id", "rank", "relative_path", "chunk_index", "score", "chunk", "file_url", "language"
    )


def answer_prompts(queries: DataFrame, results: DataFrame) -> DataFrame:
    """``query_id, sources, prompt``: each query with its passages in rank order; no prompt without results."""
    passages = results.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "file_url", "chunk"))).alias("p"))
    found = queries.select("query_id", "query_text").join(passages, "query_id", "left")
    text = F.concat(
        F.lit("Answer the question from the passages below.\nQuestion: "),
        F.col("query_text"),
        F.lit("\nPassages:\n"),
        F.array_join(F.col("p.chunk"), "\n\n"),
    )
    return found.select("query_id", F.coalesce(F.col("p.file_url"), F.array().cast("array<string>")).alias("sources"), text.alias("prompt"))


def first_passage_model():
    """A small deterministic stand-in model: answers with the best passage."""
    return lambda prompt: prompt.partition("\nPassages:\n")[2].partition("\n\n")[0]


def search_answers(queries: DataFrame, results: DataFrame, model_factory=first_passage_model) -> DataFrame:
    """Answers of a caller's text model: ``query_id, sources, prompt, answer, error``.

    The model is called once per query that has results; a failed call keeps its
    error and leaves the other rows alone.
    """
    answers = batch_complete(answer_prompts(queries, results), model_factory, key_col="query_id", kept={"sources": "array<string>"})
    error = F.when(F.col("prompt").isNotNull(), F.col("error"))
    return answers.select("query_id", "sources", "prompt", F.col("completion").alias("answer"), error.alias("error"))


def build_tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, TermIndex]:
    """Write and return the chunk table and its index."""
    ws = Workspace(spark, "search_index")
    chunks = ws.table("doc_chunks")
    chunks.commit(doc_chunks(chunk_markdown(read_table(spark, source_dir, "doc_files"))))
    return chunks.read(), write_term_index(chunks.read(), ws)


def run_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index the chunk table; the index is written as a table."""
    prepare(spark)
    return build_tables(spark, source_dir)[1].postings.select(*INDEX_COLUMNS)


def run_search_topk(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return search_topk(read_table(spark, source_dir, "search_queries"), build_tables(spark, source_dir)[1])


def run_search_topk_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best chunks of every query with their text and URL."""
    prepare(spark)
    chunks, index = build_tables(spark, source_dir)
    return with_text(search_topk(read_table(spark, source_dir, "search_queries"), index), chunks)


def run_search_answers(spark: SparkSession, source_dir: str, model_factory=first_passage_model) -> DataFrame:
    """Answer every query from its best chunks with a text model."""
    return search_answers(read_table(spark, source_dir, "search_queries"), run_search_topk_text(spark, source_dir), model_factory)
