import datetime as dt

from cardlens.functions import (
    card_body,
    card_label,
    card_tenth,
    format_month,
    issue_year,
    parse_month,
    query_clock_expr,
    query_clock_func,
    validity_days,
)
from tests.conftest import rows

D = dt.date

# Made-up edge rows: leap month, reversed dates, NULLs, a number above 2^53 and zero.
EDGE = [
    (1, 900, D(2020, 2, 1), D(2020, 3, 1), 10),
    (2, 800, D(2020, 6, 1), D(2020, 5, 1), 10),
    (3, 100, D(2023, 12, 31), None, 30),
    (4, 100, D(2023, 1, 1), D(2023, 1, 1), 30),
    (5, 9999999999999999, D(2024, 1, 1), D(2025, 1, 1), 20),
    (6, None, D(2024, 5, 1), D(2025, 5, 1), 45),
    (7, 0, None, D(2025, 1, 1), None),
]
EDGE_SCHEMA = "id int, card_number bigint, issue_date date, expiry_date date, credit_limit int"


def edge(spark):
    return spark.createDataFrame(EDGE, EDGE_SCHEMA)


def test_validity_days_counts_calendar_days(spark):
    got = rows(edge(spark).orderBy("id").select(validity_days()))
    assert [r[0] for r in got] == [29, -31, None, 0, 366, 365, None]


def test_issue_year(spark):
    got = rows(edge(spark).orderBy("id").select(issue_year()))
    assert [r[0] for r in got] == [2020, 2020, 2023, 2023, 2024, 2024, None]


def test_card_body_is_exact_and_tenth_is_not(spark):
    df = edge(spark).where("id = 5").select(card_body().alias("b"), card_tenth().alias("t"))
    (b, t), = rows(df)
    assert b == 999999999999999
    assert t == 1.0e15


def test_card_body_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-19,), (19,), (None,)], "card_number bigint")
    assert [r[0] for r in rows(df.select(card_body()))] == [-1, 1, None]


def test_card_label_uses_shortest_scientific_text(spark):
    # Made-up card numbers.
    df = spark.createDataFrame([(9000000000000011,), (123,), (None,)], "card_number bigint")
    got = [r[0] for r in rows(df.select(card_label()))]
    assert got == ["9.000000000000011E14Plastico", "12.3Plastico", None]


def test_format_and_parse_month_round_trip(spark):
    df = edge(spark).select("issue_date", parse_month(format_month("issue_date")).alias("p"))
    for issued, parsed in rows(df):
        assert parsed == (None if issued is None else issued.replace(day=1))


def test_parse_month_rejects_malformed_text(spark):
    texts = ["01/2020", "12/1999", "13/2020", "1/2020", "2020-01", "", " 01/2020", "01/2020\r", "00/2020", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows(df.select(parse_month("t")))]
    assert got == [D(2020, 1, 1), D(1999, 12, 1)] + [None] * 8


def test_query_clock_spellings_agree(spark):
    df = edge(spark).select(query_clock_expr(), query_clock_func())
    got = rows(df)
    assert len({r for r in got}) == 1
    assert got[0][0] == got[0][1]
    assert dt.datetime.fromisoformat(got[0][0])


def test_scalar_columns_stay_in_the_jvm(spark):
    df = edge(spark).select(card_label(), parse_month(format_month("issue_date")), validity_days())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
