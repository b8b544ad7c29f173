"""The reporting job on one small delivery; its cards are made up for the test."""

import datetime as dt

from cardlens.plans.report_job import REPORTS, card_report_job_outputs, run_card_report_job
from cardlens.schema import CARD_COLUMNS, CSV_HEADERS
from tests.conftest import rows

CARDS = [
    "41,Bank,Visa,Ann,1,01/2020,01/2021,3,4,100",
    "42,Bank,Visa,Ann,1,05/2020,04/2020,3,4,300",
    "43,Bank,Visa,Ann,1,01/2022,,3,4,300",
    "44,Bank,Visa,Ann,1,,01/2022,3,4,",
    "45,Bank,Visa,Ann,1,01/2024,01/2025,3,4,500",
    "not a card",
]


def test_report_job_writes_every_report(spark, scratch):
    texts = [",".join(CSV_HEADERS), *CARDS]
    lines = [(i, "a.csv", i + 1, text, dt.datetime(2024, 1, 1)) for i, text in enumerate(texts)]
    schema = "line_id long, file_name string, line_no int, line string, arrived_at timestamp"
    paths = run_card_report_job(spark, spark.createDataFrame(lines, schema), f"{scratch}/job")
    assert set(paths) == {"card_load", *REPORTS}
    read = {name: rows(spark.read.parquet(paths[name])) for name in REPORTS}
    types = ["bigint", "string", "string", "string", "int", "date", "date", "int", "int", "int"]
    assert sorted(read["card_schema"]) == sorted(zip(CARD_COLUMNS, types))
    assert sorted(read["card_validity"]) == [
        ("a.csv", 2, 41, 366), ("a.csv", 3, 42, -30), ("a.csv", 4, 43, None), ("a.csv", 5, 44, None), ("a.csv", 6, 45, 366)
    ]
    assert read["limit_summary"] == [(300.0, 300)]
    assert read["max_card_before_year"] == [(2022, 43), (2020, 42)]
    assert sorted(read["min_card_by_year"], key=str) == [(2020, 41), (2022, 43), (2024, 45), (None, 44)]


def test_outputs_hold_every_table(spark, data_root):
    found = card_report_job_outputs(spark, f"{data_root}/odd").groupBy("table_name").count()
    counts = dict(rows(found))
    assert set(counts) == set(REPORTS)
    assert (counts["card_schema"], counts["limit_summary"]) == (10, 1)
