import math
import random

from cardlens.functions import issue_year
from cardlens.operators.stats import (
    approx_quantiles,
    card_number_extremes,
    describe_numeric,
    histogram,
    median_mode,
    median_mode_from_histogram,
)
from tests.conftest import rows
from tests.test_functions import edge


def test_median_and_mode_of_edge_rows(spark):
    assert rows(median_mode(edge(spark), "credit_limit")) == [(25.0, 10)]


def test_median_and_mode_of_empty_input_are_null(spark):
    empty = edge(spark).where("false")
    assert rows(median_mode(empty, "credit_limit")) == [(None, None)]
    assert rows(median_mode_from_histogram(histogram(empty, "credit_limit"), "credit_limit")) == [(None, None)]


def test_mode_tie_takes_the_lowest_value(spark):
    df = spark.createDataFrame([(7,), (3,), (7,), (3,), (9,)], "credit_limit int")
    assert rows(median_mode(df, "credit_limit")) == [(7.0, 3)]


def test_histogram_form_matches_direct_form_per_group(spark):
    rnd = random.Random(11)
    data = [(rnd.choice(["A", "B", None, "C"]), rnd.choice([None, 500, 1000, 1000, 2500, 50000])) for _ in range(2000)]
    data.append(("D", None))  # a group without any value
    df = spark.createDataFrame(data, "issuer string, credit_limit int")
    direct = sorted(rows(median_mode(df, "credit_limit", ["issuer"])), key=str)
    hist = histogram(df, "credit_limit", ["issuer"])
    from_hist = rows(median_mode_from_histogram(hist, "credit_limit", ["issuer"]))
    expected = [r for r in direct if r[1] is not None]
    assert sorted(from_hist, key=str) == expected
    assert ("D", None, None) in direct


def test_median_by_brute_force(spark):
    rnd = random.Random(5)
    values = [rnd.randint(0, 30) for _ in range(501)] + [None] * 9
    df = spark.createDataFrame([(v,) for v in values], "credit_limit int")
    clean = sorted(v for v in values if v is not None)
    n = len(clean)
    median = (clean[(n - 1) // 2] + clean[n // 2]) / 2
    counts = {v: clean.count(v) for v in clean}
    mode = min(v for v in counts if counts[v] == max(counts.values()))
    assert rows(median_mode(df, "credit_limit")) == [(median, mode)]


def test_approx_quantiles_stay_within_rank_error(spark):
    rnd = random.Random(2)
    values = [rnd.randint(-500, 4000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    (p25, p50, p75), = rows(approx_quantiles(df, "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]))
    clean = sorted(values)
    n = len(clean)
    for p, got in ((0.25, p25), (0.5, p50), (0.75, p75)):
        target = math.ceil(p * n)
        positions = [i + 1 for i, v in enumerate(clean) if v == got]
        assert min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)
    assert p25 <= p50 <= p75


def test_extremes_include_null_year_and_count_rows(spark):
    got = sorted(rows(card_number_extremes(edge(spark), issue_year().alias("y"), with_count=True)), key=str)
    assert got == sorted(
        [(None, 0, 0, 1), (2020, 800, 900, 2), (2023, 100, 100, 2), (2024, 9999999999999999, 9999999999999999, 2)],
        key=str,
    )


def test_describe_numeric(spark):
    df = spark.createDataFrame([(1, None), (2, None), (4, 5)], "a int, b int")
    got = {r[0]: r[1:] for r in rows(describe_numeric(df, ["a", "b"]))}
    assert got["count"] == (3.0, 1.0)
    assert got["mean"] == (7 / 3, 5.0)
    assert math.isclose(got["stddev"][0], math.sqrt(((1 - 7 / 3) ** 2 + (2 - 7 / 3) ** 2 + (4 - 7 / 3) ** 2) / 2))
    assert got["stddev"][1] is None
    assert got["min"] == (1.0, 5.0) and got["max"] == (4.0, 5.0)


def test_describe_numeric_on_empty_input(spark):
    df = spark.createDataFrame([], "a int, b bigint")
    got = {r[0]: r[1:] for r in rows(describe_numeric(df, ["a", "b"]))}
    assert list(got) == ["count", "mean", "stddev", "min", "max"]
    assert got["count"] == (0.0, 0.0)
    assert all(got[k] == (None, None) for k in ("mean", "stddev", "min", "max"))


def test_validity_summary_groups_without_validity(spark):
    import datetime as dt

    from cardlens.functions import validity_days
    from cardlens.operators.stats import validity_summary
    from pyspark.sql import functions as F

    d = dt.date
    data = [("x", d(2020, 1, 1), None), ("x", None, d(2021, 1, 1)), ("y", d(2020, 3, 1), d(2020, 2, 1))]
    df = spark.createDataFrame(data, "g string, issue_date date, expiry_date date")
    got = sorted(rows(validity_summary(df, F.col("g"), validity_days())))
    assert got == [("x", 2, None, None, None, 0), ("y", 1, -29, -29, -29.0, 1)]


def test_median_of_large_integers_and_of_groups_without_values(spark):
    rows = [("a", 2_000_000_000), ("a", 2_000_000_000), ("b", None), ("c", 1), ("c", 4), ("c", None)]
    found = median_mode(spark.createDataFrame(rows, "g string, credit_limit int"), by=["g"], count_name="n").orderBy("g")
    assert [tuple(r) for r in found.collect()] == [("a", 2, 2e9, 2_000_000_000), ("b", 1, None, None), ("c", 3, 2.5, 1)]
