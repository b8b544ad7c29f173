import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardlens.functions import issue_year
from cardlens.operators.ranking import first_record_per_group, rank_in_group_window, rank_within_groups
from tests.conftest import rows
from tests.test_functions import edge

D = dt.date


def golden(spark):
    # Made-up card numbers, as in the original program's own test.
    data = [
        (D(2020, 1, 31), 4984498449844984),
        (D(2021, 2, 28), 5067506750675067),
        (D(2021, 3, 30), 6550655065506550),
    ]
    return spark.createDataFrame(data, "issue_date date not null, card_number bigint not null")


def test_golden_case_keeps_the_lowest_number_of_each_year_in_order(spark):
    got = rows(first_record_per_group(golden(spark), issue_year()))
    assert got == [
        (D(2021, 2, 28), 5067506750675067, 1),
        (D(2020, 1, 31), 4984498449844984, 1),
    ]


def test_golden_case_without_rank(spark):
    got = rows(first_record_per_group(golden(spark), issue_year(), keep_rank=False))
    assert got == [(D(2021, 2, 28), 5067506750675067), (D(2020, 1, 31), 4984498449844984)]


def test_edge_rows_ascending_nulls_win_and_ties_break_by_id(spark):
    df = first_record_per_group(edge(spark), issue_year(), tie_breakers=[F.col("id")])
    assert [r["id"] for r in df.collect()] == [2, 3, 7, 6]


def test_edge_rows_descending(spark):
    df = first_record_per_group(edge(spark), issue_year(), descending=True, tie_breakers=[F.col("id")])
    assert [r["id"] for r in df.collect()] == [5, 1, 3, 7]


def test_first_record_plan_limits_groups_before_the_shuffle(spark):
    plan = first_record_per_group(edge(spark), issue_year())._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def _random_rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = rnd.choice([None, 2019, 2020, 2020, 2020, 2021])  # 2020 is the hot group
        number = rnd.choice([None, rnd.randint(1, 40)])
        out.append((i, group, number))
    return out


def test_rank_within_groups_matches_row_number(spark):
    df = spark.createDataFrame(_random_rows(3000, 7), "id int, g int, card_number bigint")
    ranked = rank_within_groups(df, ["g"], [F.col("card_number").asc_nulls_first()], num_partitions=13)
    got = sorted(rows(ranked.select("g", "card_number", "rank")), key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    w = Window.partitionBy("g").orderBy(F.col("card_number").asc_nulls_first())
    want = sorted(
        rows(df.select("g", "card_number", F.row_number().over(w).alias("rank"))),
        key=lambda r: (r[0] is None, r[0] or 0, r[2]),
    )
    assert got == want
    assert ranked.count() == df.count()


def test_rank_within_groups_laws_when_one_value_dominates(spark):
    # One card number repeated for a third of the rows must still spread and number 1..n.
    data = [(i, 2020, 5 if i % 3 == 0 else i) for i in range(900)]
    df = spark.createDataFrame(data, "id int, g int, card_number bigint")
    ranked = rank_within_groups(df, ["g"], [F.col("card_number").asc_nulls_first()], num_partitions=8)
    got = sorted(rows(ranked.select("rank", "card_number")))
    assert [r[0] for r in got] == list(range(1, 901))
    numbers = [r[1] for r in got]
    assert numbers == sorted(numbers)


def test_plain_window_rank_agrees_on_small_groups(spark):
    df = spark.createDataFrame(_random_rows(200, 3), "id int, g int, card_number bigint")
    a = rank_in_group_window(df, "g").select("g", "card_number", "rank")
    b = rank_within_groups(df, ["g"], [F.col("card_number").asc_nulls_first()]).select("g", "card_number", "rank")
    assert sorted(rows(a), key=str) == sorted(rows(b), key=str)


def test_first_record_per_group_against_brute_force(spark):
    from collections import Counter, defaultdict

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.sampled_from([None, "A", "B", "C"]),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
        st.integers(min_value=0, max_value=2),
    )

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=40), st.booleans())
    def check(data, descending):
        df = spark.createDataFrame(data, "g string, card_number bigint, other int")
        got = [tuple(r) for r in first_record_per_group(df, "g", descending=descending).collect()]
        groups = defaultdict(list)
        for r in data:
            groups[r[0]].append(r[1])
        assert len(got) == len(groups)
        available = Counter(data)
        for g, n, other, rank in got:
            values = groups[g]
            present = [v for v in values if v is not None]
            if descending:
                want = max(present) if present else None
            else:
                want = None if None in values else min(values)
            assert n == want and rank == 1 and available[(g, n, other)] > 0

    check()
