"""All data tests of a table's foreign keys in one read of the table."""

from lakeforge.operators.quality import foreign_key_failures


def test_failures_are_counted_in_a_single_pass(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    rows = [(1, "a"), (1, None), (None, "b"), (7, "z"), (8, "z"), (2, "a")]
    child = spark.createDataFrame(rows, "num int, name string").mapInPandas(counted, "num int, name string")
    numbers, names = spark.createDataFrame([(1,), (2,), (2,)], "k long"), spark.createDataFrame([("a",), ("b",), (None,)], "n string")
    found = foreign_key_failures(child, [("num", numbers, "k"), ("name", names, "n")]).collect()
    assert {(r.column_name, r.test): r.failures for r in found} == {
        ("num", "not_null"): 1,
        ("num", "relationships"): 2,
        ("name", "not_null"): 1,
        ("name", "relationships"): 2,
    }
    assert reads.value == len(rows)
    empty = foreign_key_failures(child.limit(0), [("num", numbers, "k")]).collect()
    assert [(r.test, r.failures) for r in empty] == [("not_null", 0), ("relationships", 0)]
