"""Removing copies of lines: which rows go, and which of them are compared whole."""

from starlayer.operators.selection import without_copies


def test_only_exact_copies_go_and_only_repeated_ids_are_compared(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "C"), (3, "c"), (4, None), (4, None), (None, "d"), (None, "d"), (None, "e")]
    lines = spark.createDataFrame(rows, "line_id long, text string")
    found = without_copies(lines)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The branch of single ids has no aggregation; the one of repeated ids has the only one.
    assert plan.count("Aggregate") == 1 and plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")
