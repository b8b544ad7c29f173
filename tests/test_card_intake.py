"""Delivered fields and file audits on small deliveries; all cards here are made up for the test."""

import datetime as dt

from cardlens.plans.card_history import card_versions, in_force_by_month
from cardlens.plans.card_intake import audited_files, delivered_fields
from cardlens.schema import CARD_SCHEMA, CSV_HEADERS
from tests.conftest import rows

DAY = dt.datetime(2024, 1, 1)


def delivery(spark, name, *texts):
    lines = [(i, name, i + 1, text, DAY) for i, text in enumerate(texts)]
    return spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string, arrived_at timestamp")


def test_fields_keep_unexpected_repeated_and_unpaired_columns(spark):
    lines = delivery(spark, "a.csv", "Card Number,Level,Level", '1,"a,b",', "2", "", "3,x,y,z")
    assert sorted(rows(delivered_fields(lines)), key=lambda r: r[1:3]) == [
        ("a.csv", 2, 1, "Card Number", "1"), ("a.csv", 2, 2, "Level", "a,b"), ("a.csv", 2, 3, "Level", None),
        ("a.csv", 3, 1, "Card Number", "2"), ("a.csv", 3, 2, "Level", None), ("a.csv", 3, 3, "Level", None),
        ("a.csv", 5, 1, "Card Number", "3"), ("a.csv", 5, 2, "Level", "x"), ("a.csv", 5, 3, "Level", "y"),
        ("a.csv", 5, 4, None, "z"),
    ]


def test_audit_counts_each_fault(spark):
    card = "{},Bank,Visa,Ann,1,{},{},3,4,5"
    good = card.format("4111111111111111", "01/2020", "01/2024")
    faults = [good, good, card.format("4111111111111112", "01/2020", "01/2019"), card.format("", "01/2020", ""), "x"]
    lines = delivery(spark, "a.csv", ",".join(CSV_HEADERS), *faults).unionByName(delivery(spark, "b.csv", "Level"))
    assert sorted(rows(audited_files(lines))) == [("a.csv", 4, 1, 1, 1, 1, 1), ("b.csv", 0, 0, 0, 0, 0, 0)]


def test_a_value_that_returns_is_a_new_version(spark):
    card = lambda day, limit: (7, "Bank", None, None, None, None, None, None, None, limit, DAY + dt.timedelta(day))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CARD_SCHEMA) + ", received_at timestamp"
    found = card_versions(spark.createDataFrame([card(0, 5), card(1, 5), card(3, 9), card(3, 8), card(6, 5)], schema))
    periods = [(r.credit_limit, (r.valid_from - DAY).days, r.valid_to and (r.valid_to - DAY).days) for r in found.collect()]
    assert sorted(periods, key=lambda p: p[1]) == [(5, 0, 3), (9, 3, 6), (5, 6, None)]


def test_months_in_force_exclude_the_expiry_day_and_gaps(spark):
    date = dt.date
    cards = [(date(2020, 1, 15), date(2020, 4, 1), 10), (date(2020, 6, 1), date(2020, 6, 2), None), (date(2021, 1, 2), date(2021, 1, 9), 5), (None, date(2022, 1, 1), 5)]
    found = in_force_by_month(spark.createDataFrame(cards, "issue_date date, expiry_date date, credit_limit int"))
    assert sorted(rows(found)) == [(date(2020, 2, 1), 1, 10), (date(2020, 3, 1), 1, 10), (date(2020, 6, 1), 1, 0)]
