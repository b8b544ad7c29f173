import pytest
from pyspark.sql import functions as F

from cardlens.functions import (
    csv_fields,
    parse_int_cell,
    parse_long_cell,
    parse_month_cell,
    parse_text_cell,
    strip_line_end,
)
from tests.conftest import rows


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,,c", ["a", "", "c"]),
        ("", [""]),
        (",", ["", ""]),
        ('1,"Bank 2, Ltd",x', ["1", "Bank 2, Ltd", "x"]),
        ('"He said ""hi""",2', ['He said "hi"', "2"]),
        ('"",x', ["", "x"]),
        ('a,"open, to the end', ["a", "open, to the end"]),
        ('a b,c"d', ["a b", 'c"d']),
        ("a,b\r", ["a", "b"]),
    ],
)
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    (got,), = rows(df.select(csv_fields(strip_line_end(F.col("line")))))
    assert got == fields


def test_only_one_carriage_return_is_stripped(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a\rb",)], "line string")
    assert [r[0] for r in rows(df.select(strip_line_end(F.col("line"))))] == ["a", "a\r", "a\rb"]


def test_cell_parsers(spark):
    cells = ["0042", "007", "9999999999999999999", "2147483648", "2500.00", " 5", "-5", "", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = rows(df.select(parse_long_cell(F.col("c")), parse_int_cell(F.col("c"))))
    assert got == [
        (42, 42),
        (7, 7),
        (None, None),
        (2147483648, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_text_and_month_cells(spark):
    df = spark.createDataFrame([(" Bank ",), ("",), ("02/2024",), ("2/2024",)], "c string")
    got = rows(df.select(parse_text_cell(F.col("c")), parse_month_cell(F.col("c"))))
    assert [g[0] for g in got] == [" Bank ", None, "02/2024", "2/2024"]
    assert [str(g[1]) for g in got] == ["None", "None", "2024-02-01", "None"]


def test_fields_round_trip_through_csv_encoding(spark):
    import csv
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list('ab ,"\'é1/') + ["Ñ", "-"])
    field = st.text(alphabet=alphabet, max_size=8)
    records = st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=40)

    @settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
    @given(records)
    def check(batch):
        encoded = []
        for fields in batch:
            out = io.StringIO()
            csv.writer(out, lineterminator="").writerow(fields)
            encoded.append(out.getvalue())
        df = spark.createDataFrame([(i, line) for i, line in enumerate(encoded)], "i int, line string")
        got = {r[0]: r[1] for r in df.select("i", csv_fields(strip_line_end(F.col("line")))).collect()}
        for i, fields in enumerate(batch):
            # A lone empty field is written as "" by the csv module and reads back as one empty field.
            assert got[i] == fields, (encoded[i], got[i], fields)

    check()


def test_fields_of_any_length_and_quotes_that_do_not_wrap(spark):
    long = "a,b" * 50_000
    lines = {f'x,"{long}",y': ["x", long, "y"], f'x,"{long}': ["x", long], '"abc"def,1': ['"abc"def', "1"], '"a""b",""': ['a"b', ""]}
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in frame.select("line", csv_fields(F.col("line"))).collect():
        assert fields == lines[line]
