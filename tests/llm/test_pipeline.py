"""The corpus pipeline's stages on small made-up tables: what each removes and keeps, odd rows included."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import SCHEMA, words

EXTRA = SCHEMA + ", score double, leaked string"
BENCHMARK = "item_id long, text string, doc_id int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of varied words, junk of one repeated word, a near copy, leaks, NULL and repeated ids."""
    folder, draw = tmp_path_factory.mktemp("tables"), np.random.default_rng(12)
    good = [" ".join(words(draw, 120)) for _ in range(90)]
    junk = ["%%% zz " * int(draw.integers(20, 60)) for _ in range(40)]
    item = " ".join(words(draw, 30))
    leak = " ".join(words(draw, 40)) + " " + item + " " + " ".join(words(draw, 40))
    texts = [(k, t) for k, t in enumerate(good + junk)]
    texts += [(500, good[0] + " more"), (501, leak), (None, leak + " again"), (None, good[1] + " " + good[2]), (502, "same id " + good[3]), (502, leak + " twice")]
    texts += [(503, None), (504, "")]
    docs = [(i, t, "xx", f"s{k % 3}" if k % 7 else None, len(t or ""), 0.5, "x") for k, (i, t) in enumerate(texts)]
    spark.createDataFrame(docs, EXTRA).write.parquet(str(folder / "documents.parquet"))
    labels = [(k, int(k < 90), 0) for k in range(130)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, item, 7), (2, None, 7)], BENCHMARK).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def ids(df):
    return sorted((r.doc_id is None, r.doc_id or 0, len(r.text or "")) for r in df.collect())


def test_stages_keep_clean_rows_and_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.good_documents(spark, docs, tables)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and len(kept & set(range(90))) > 85 and len(kept & set(range(90, 130))) < 5

    distinct = corpus_pipeline.distinct_documents(spark, docs, tables)
    left = {r.doc_id for r in distinct.collect()}
    assert distinct.columns == docs.columns and 0 in left and 500 not in left and set(range(1, 90)) <= left

    clean = corpus_pipeline.clean_of_benchmarks(spark, docs, tables)
    leaked = docs.filter("doc_id = 501 or text like '% again' or text like '% twice'")
    assert clean.columns == docs.columns and ids(clean) == ids(docs.exceptAll(leaked))

    mixed = corpus_pipeline.mixed_sources(spark, docs, tables)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert corpus_pipeline.tokenised(spark, docs, tables).count() == docs.count()


def test_the_whole_pipeline_runs(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert result.count() > 60 and {"doc_id", "n_tokens", "ids_crc32"} <= set(result.columns)


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[1:], ids=lambda s: s[0])
def test_stages_accept_an_empty_table(spark, tables, stage):
    assert stage[1](spark, spark.createDataFrame([], SCHEMA), tables).count() == 0
