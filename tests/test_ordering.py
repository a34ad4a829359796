import random

import pytest

from ordscale.operators import ordering


def test_rows_are_numbered_in_order(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = ordering.numbered(df, ["a", "b"], "place").collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["place"])] == [(*r, k) for k, r in enumerate(sorted(rows))]


@pytest.mark.parametrize("n", [1, 30, 399, 400, 1000])
def test_top_rows_equal_a_full_sort(spark, n):
    rng = random.Random(n)
    rows = [(f"t{i}", rng.choice([1, 2, 3, 900, 1000, 1001, 10**12])) for i in range(400)]
    got = ordering.top_rows(spark.createDataFrame(rows, "term string, total long"), n, "total", "term").collect()
    assert sorted(map(tuple, got)) == sorted(sorted(rows, key=lambda r: (-r[1], r[0]))[:n])


def test_no_rows_stay_no_rows(spark):
    df = spark.createDataFrame([], "term string, total long")
    assert ordering.top_rows(df, 5, "total", "term").count() == ordering.numbered(df, ["term"], "place").count() == 0
