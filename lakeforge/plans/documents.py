"""Documents: decode files to text, split Markdown into heading-aware chunks, extract fields."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeforge.functions.html_text import html_to_text
from lakeforge.functions.text import file_url, strip_whitespace
from lakeforge.session import prepare
from lakeforge.sources.files import current_versions, listing_by_suffix
from lakeforge.sources.tables import read_table
from lakeforge.storage import Workspace

CHUNK_SIZE = 2000
CHUNK_OVERLAP = 300
CHUNK_STRIDE = CHUNK_SIZE - CHUNK_OVERLAP
HEADING_DEPTH = 3
DEFAULT_STAGE_ROOT = "stage://documents"
DEFAULT_LANGUAGE = "English"


@F.pandas_udf(StringType())
def _html_text(pages: pd.Series) -> pd.Series:
    return pages.map(html_to_text)


def documents_to_text(files: DataFrame) -> DataFrame:
    """One row per current file: ``relative_path, format, text, error``.

    Markdown and text are decoded as UTF-8 with CRLF as LF; HTML keeps its
    headings as '#' lines; PDF has no decoder here; bytes that are not valid
    UTF-8 give NULL text and an error.
    """
    current = current_versions(files.select("relative_path", "modified_at", "content"))
    fmt = F.lower(F.regexp_extract("relative_path", r"\.([^./]+)$", 1))
    raw = F.col("content").cast("string")
    decoded = current.select(
        "relative_path",
        fmt.alias("format"),
        F.when(F.is_valid_utf8(raw), F.replace(raw, F.lit("\r\n"), F.lit("\n"))).alias("__text"),
    )
    error = (
        F.when(F.col("format") == "pdf", F.lit("no decoder"))
        .when(~F.col("format").isin("md", "txt", "html"), F.lit("unsupported format"))
        .when(F.col("__text").isNull(), F.lit("invalid utf-8"))
    )
    # Only HTML rows carry their text into the Python parser; the others pass NULL, which costs nothing.
    is_html = error.isNull() & (F.col("format") == "html")
    parsed = _html_text(F.when(is_html, F.col("__text")))
    text = F.when(error.isNotNull(), F.lit(None).cast("string")).when(is_html, parsed).otherwise(F.col("__text"))
    return decoded.select("relative_path", "format", text.alias("text"), error.alias("error"))


def markdown_sections(docs: DataFrame, depth: int = HEADING_DEPTH) -> DataFrame:
    """Sections of Markdown text: ``relative_path, section_no, header_1..3, body``.

    A heading is a line of one to ``depth`` '#' and a space outside fenced
    code; it sets its level's header and clears deeper ones. The body is the
    text up to the next heading, trimmed; empty bodies are dropped.
    """
    lines = docs.select("relative_path", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("line_no", "line"))
    doc = Window.partitionBy("relative_path").orderBy("line_no")
    upto = doc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = doc.rowsBetween(Window.unboundedPreceding, -1)
    is_fence = F.col("line").startswith("```")
    fences_before = F.coalesce(F.sum(is_fence.cast("int")).over(before), F.lit(0))
    heading_re = r"^(#{1,%d}) (.*)$" % depth
    is_heading = ~is_fence & (fences_before % 2 == 0) & F.col("line").rlike(heading_re)
    marked = lines.withColumn("level", F.when(is_heading, F.length(F.regexp_extract("line", heading_re, 1)))).withColumn(
        "title", F.when(F.col("level").isNotNull(), strip_whitespace(F.regexp_extract("line", heading_re, 2)))
    )
    marked = marked.withColumn("section_no", F.sum(F.col("level").isNotNull().cast("int")).over(upto))
    for k in range(1, depth + 1):
        marked = marked.withColumn(f"__t{k}", F.last(F.when(F.col("level") == k, F.col("title")), True).over(upto))
        marked = marked.withColumn(f"__p{k}", F.last(F.when(F.col("level") == k, F.col("line_no")), True).over(upto))
    headers = []
    for k in range(1, depth + 1):
        shallower = [F.coalesce(F.col(f"__p{j}"), F.lit(-1)) for j in range(1, k)]
        newest_above = F.greatest(*shallower, F.lit(-1)) if shallower else F.lit(-1)
        headers.append(F.when(F.col(f"__p{k}") > newest_above, F.col(f"__t{k}")).alias(f"header_{k}"))
    marked = marked.select("relative_path", "line_no", "line", "level", "section_no", *headers)
    grouped = marked.groupBy("relative_path", "section_no").agg(
        *[F.first(f"header_{k}", True).alias(f"header_{k}") for k in range(1, depth + 1)],
        F.sort_array(F.collect_list(F.when(F.col("level").isNull(), F.struct("line_no", "line")))).alias("__lines"),
    )
    body = strip_whitespace(F.array_join(F.transform("__lines", lambda x: x["line"]), "\n"))
    sections = grouped.select(
        "relative_path", "section_no", *[f"header_{k}" for k in range(1, depth + 1)], body.alias("body")
    )
    return sections.filter(F.length("body") > 0)


def chunk_sections(sections: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Pieces of at most ``size`` characters starting every ``size - overlap``, numbered per document."""
    n = F.char_length("body")
    starts = F.sequence(F.lit(0), F.greatest(n - (overlap + 1), F.lit(0)), F.lit(size - overlap))
    pieces = sections.select(
        "relative_path",
        "section_no",
        "header_1",
        "header_2",
        "header_3",
        "body",
        F.posexplode(starts).alias("piece_no", "start"),
    ).select(
        "relative_path",
        "section_no",
        "piece_no",
        "header_1",
        "header_2",
        "header_3",
        F.expr(f"substring(body, start + 1, {size})").alias("piece"),
    )
    order = Window.partitionBy("relative_path").orderBy("section_no", "piece_no")
    return pieces.select(
        "relative_path",
        (F.row_number().over(order) - 1).cast("int").alias("chunk_index"),
        "header_1",
        "header_2",
        "header_3",
        "piece",
    )


def markdown_sources(files: DataFrame) -> DataFrame:
    """Current .md and .txt files decoded as text (undecodable ones dropped)."""
    docs = documents_to_text(files)
    return docs.filter(F.col("format").isin("md", "txt") & F.col("text").isNotNull()).select("relative_path", "text")


def chunk_markdown(files: DataFrame) -> DataFrame:
    return chunk_sections(markdown_sections(markdown_sources(files)))


def doc_chunks(pieces: DataFrame, stage_root: str = DEFAULT_STAGE_ROOT, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Searchable chunks: path, URL, 'path:' + newline + headers joined by ' -> ' + piece, and language."""
    prefix = F.concat(
        F.coalesce(F.col("header_1"), F.lit("")),
        F.coalesce(F.concat(F.lit(" -> "), F.col("header_2")), F.lit("")),
        F.coalesce(F.concat(F.lit(" -> "), F.col("header_3")), F.lit("")),
    )
    return pieces.select(
        "relative_path",
        "chunk_index",
        file_url(stage_root, F.col("relative_path")).alias("file_url"),
        F.concat(F.col("relative_path"), F.lit(":\n"), prefix, F.col("piece")).alias("chunk"),
        F.lit(language).alias("language"),
    )


def extract_file_fields(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Typed fields per current file: ``relative_path, format, fields struct<title, author>``.

    Title: the HTML title, else the first level-1 heading, else the first
    heading, else the file name without its suffix. Author: an 'Author:', 'By:' or
    'Written by' line when present, else NULL.
    """
    current = current_versions(files.select("relative_path", "modified_at", "content")).select(
        "relative_path", F.col("content").cast("string").alias("__raw")
    )
    joined = docs.join(current, "relative_path")
    html_title = F.when(
        F.col("format") == "html", F.regexp_extract("__raw", r"(?is)<title[^>]*>(.*?)</title>", 1)
    )
    first_h1 = F.regexp_extract("text", r"(?m)^# +(.+?)\s*$", 1)
    first_heading = F.regexp_extract("text", r"(?m)^#{1,6} +(.+?)\s*$", 1)
    stem = F.regexp_extract("relative_path", r"([^/]+?)(\.[^./]*)?$", 1)
    title = F.coalesce(
        F.nullif(strip_whitespace(html_title), F.lit("")),
        F.nullif(first_h1, F.lit("")),
        F.nullif(first_heading, F.lit("")),
        stem,
    )
    author = F.nullif(F.regexp_extract("text", r"(?im)^\s*(?:author\s*:\s*|written by\s*:?\s+|by\s*:\s*)(\S.*?)\s*$", 1), F.lit(""))
    return joined.select(
        "relative_path", "format", F.struct(title.alias("title"), author.alias("author")).alias("fields")
    )


# ---------------------------------------------------------------- jobs


def run_documents_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    table = Workspace(spark, "documents_to_text").table("parsed_documents")
    table.commit(documents_to_text(read_table(spark, source_dir, "doc_files")))
    return table.read()


def run_chunk_markdown(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return chunk_markdown(read_table(spark, source_dir, "doc_files"))


def run_doc_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    table = Workspace(spark, "doc_chunks").table("doc_chunks")
    table.commit(doc_chunks(chunk_markdown(read_table(spark, source_dir, "doc_files"))))
    return table.read()


def run_doc_file_listing(spark: SparkSession, source_dir: str, suffix: str = ".md") -> DataFrame:
    prepare(spark)
    return listing_by_suffix(read_table(spark, source_dir, "doc_files"), suffix)


def run_file_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    files = read_table(spark, source_dir, "doc_files")
    return extract_file_fields(documents_to_text(files), files)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

DOC_FILE_LISTING_SQL = """
SELECT relative_path, size_bytes, modified_at FROM (
  SELECT relative_path, size_bytes, modified_at,
         row_number() OVER (PARTITION BY relative_path ORDER BY modified_at DESC) AS rn
  FROM doc_files)
WHERE rn = 1 AND ends_with(relative_path, '.md')
"""
