"""Version history of members, and search results with their texts and answers."""

import os

from pyspark.sql import functions as F

from lakeforge.operators.changes import apply_changes, version_history
from lakeforge.plans import members, search
from lakeforge.plans.members import MEMBER_KEY, MEMBER_VALUES


def _rows(df):
    return sorted(map(tuple, df.select(MEMBER_KEY, *MEMBER_VALUES).collect()), key=repr)


def test_history_agrees_with_the_current_table_and_any_earlier_one(spark, sf0001):
    initial, changes = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("members", "member_changes"))
    history = version_history(initial, changes, MEMBER_KEY, MEMBER_VALUES).cache()
    assert _rows(history.filter("valid_to is null")) == _rows(apply_changes(initial, changes, MEMBER_KEY, MEMBER_VALUES))
    moment = F.lit("2025-06-20 12:00:00").cast("timestamp_ntz")
    then = history.filter((F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    earlier = changes.filter(F.col("changed_at") <= moment)
    assert _rows(then) == _rows(apply_changes(initial, earlier, MEMBER_KEY, MEMBER_VALUES))
    counts = history.groupBy(MEMBER_KEY).agg(F.count("*").alias("n"), F.max("version").alias("last"), F.countDistinct("version").alias("d"))
    assert counts.filter("n <> last or n <> d").count() == 0
    assert members.run_member_history(spark, sf0001).count() == history.count()


def test_answers_keep_their_sources(spark, sf0001):
    results = search.run_search_topk_text(spark, sf0001).cache()
    assert results.count() > 0 and results.dropna().count() == results.count()
    queries = spark.read.parquet(os.path.join(sf0001, "search_queries.parquet"))

    def failing_model():
        def answer(prompt):
            if "Passages" in prompt and len(prompt) % 2:
                raise ValueError("no answer")
            return "fine"

        return answer

    found = search.search_answers(queries, results, failing_model).collect()
    ranked = {}
    for r in sorted(results.collect(), key=lambda r: r.rank):
        ranked.setdefault(r.query_id, []).append(r)
    assert len(found) == queries.count()
    for row in found:
        own = ranked.get(row.query_id, [])
        assert row.sources == [r.file_url for r in own]
        if not own:
            assert (row.prompt, row.answer, row.error) == (None, None, None)
        else:
            assert all(r.chunk in row.prompt for r in own)
            assert (row.answer is None) == (len(row.prompt) % 2 == 1) == (row.error is not None)


def test_answers_build_each_prompt_once(spark):
    """Passages are long, so the plan joins and groups them a single time."""
    queries = spark.createDataFrame([(1, "a"), (2, "b")], "query_id long, query_text string")
    results = spark.createDataFrame([(1, 1, "u", "passage")], "query_id long, rank int, file_url string, chunk string")
    answers = search.search_answers(queries, results)
    assert sorted(map(tuple, answers.select("query_id", "sources", "answer", "error").collect())) == [(1, ["u"], "passage", None), (2, [], None, None)]
    assert answers._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
