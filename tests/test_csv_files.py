"""Reading real CSV files with inferred and declared types."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError

from cardlens.sources.card_records import rename_headers
from cardlens.sources.csv_files import read_csv_declared, read_csv_inferred
from tests.conftest import rows

D = dt.date
HEADER = "Card Number,Issuing Bank,Card Type Full Name,Card Holder's Name,CVV/CVV2,Issue Date,Expiry Date,Billing Date,Card PIN,Credit Limit"
# Made-up card rows for the test.
GOOD = [
    "9000000000000011,Bank 1,Network 0,Holder 1,007,01/2020,01/2023,5,0042,1000",
    '9000000000000029,"Bank 2, Ltd",Network 1,Holder 2,123,02/2021,02/2024,28,1234,2500',
]


def write(folder, name, lines):
    path = f"{folder}/{name}"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_inferred_types_and_month_dates(spark, scratch):
    path = write(scratch, "cards.csv", [HEADER] + GOOD)
    df = read_csv_inferred(spark, path)
    assert [t for _, t in df.dtypes] == ["bigint", "string", "string", "string", "int", "date", "date", "int", "int", "int"]
    cards = rename_headers(df)
    got = rows(cards.orderBy("card_number"))
    assert got[0] == (9000000000000011, "Bank 1", "Network 0", "Holder 1", 7, D(2020, 1, 1), D(2023, 1, 1), 5, 42, 1000)
    assert got[1][1] == "Bank 2, Ltd"


def test_one_bad_month_turns_an_inferred_column_into_text(spark, scratch):
    bad = GOOD[0].replace("01/2020", "13/2020")
    path = write(scratch, "cards.csv", [HEADER, bad, GOOD[1]])
    assert dict(read_csv_inferred(spark, path).dtypes)["Issue Date"] == "string"


def test_declared_schema_nulls_misfit_cells(spark, scratch):
    bad = GOOD[0].replace("01/2020", "13/2020").replace("9000000000000011", "9999999999999999999")
    path = write(scratch, "cards.csv", [HEADER, bad, GOOD[1]])
    got = rows(rename_headers(read_csv_declared(spark, path)).orderBy("issuer"))
    assert got[0][0] is None and got[0][5] is None and got[0][4] == 7
    assert got[1][0] == 9000000000000029


def test_declared_schema_refuses_another_header_order(spark, scratch):
    swapped = HEADER.replace("Card Number,Issuing Bank", "Issuing Bank,Card Number")
    path = write(scratch, "cards.csv", [swapped, GOOD[0]])
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_csv_declared(spark, path).collect()


def test_line_type_inference_ladder(spark):
    from cardlens.schema import CARD_COLUMNS
    from cardlens.sources.csv_files import infer_cell_types, typed_cells

    samples = {
        "card_number": ["12345678901234567890", "42", ""],  # too long for bigint
        "issuer": ["Bank 1", "", None],
        "network": ["", "", None],  # no values at all
        "holder": ["2020-01", "x", ""],
        "security_code": ["007", "-5", ""],
        "issue_date": ["01/2020", "12/1999", ""],
        "expiry_date": ["01/2020", "13/2020", ""],
        "billing_day": ["5", "3000000000", ""],
        "pin": ["0042", "1", None],
        "credit_limit": ["2500.00", "1000", ""],
    }
    data = [("f", i + 2, [samples[c][i] for c in CARD_COLUMNS]) for i in range(3)]
    cells = spark.createDataFrame(data, "file_name string, line_no int, _cells array<string>")
    types = infer_cell_types(cells, CARD_COLUMNS)
    assert types == {
        "card_number": "decimal(20,0)",
        "issuer": "string",
        "network": "string",
        "holder": "string",
        "security_code": "int",
        "issue_date": "date",
        "expiry_date": "string",
        "billing_day": "bigint",
        "pin": "int",
        "credit_limit": "double",
    }
    first = typed_cells(cells, types).orderBy("line_no").first()
    assert str(first["card_number"]) == "12345678901234567890"
    assert first["issue_date"] == D(2020, 1, 1) and first["credit_limit"] == 2500.0


def test_every_delivered_column_is_read_under_its_own_header(spark):
    """Two invented files: only one has a Card Level, and they order their columns differently."""
    from cardlens.plans.card_files import read_lines_inferred

    lines = [
        ("a", 1, HEADER + ",Card Level"), ("a", 2, GOOD[0] + ",Gold"),
        ("b", 1, "Country Code,Card Number"), ("b", 2, "7,42"), ("b", 3, ",43"),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string").selectExpr("*", "timestamp'2024-01-01' arrived_at")
    read = read_lines_inferred(table)
    types = dict(read.dtypes)
    assert (types["Card Level"], types["Country Code"], types["Card Number"], types["Issue Date"]) == ("string", "int", "bigint", "date")
    got = [tuple(r) for r in read.select("Card Level", "Country Code", "Card PIN").orderBy("file_name", "line_no").collect()]
    assert got[0][:2] == ("Gold", None) and got[0][2] is not None and got[1:] == [(None, 7, None), (None, None, None)]


def test_repeated_and_nameless_columns_keep_their_values_under_numbered_names(spark):
    """Two invented files that repeat a header, differ in case, leave headers empty and use a name the read needs itself."""
    from cardlens.plans.card_files import read_lines_inferred

    lines = [
        ("a", 1, "Level,Card Number,level,,Level2,"), ("a", 2, "1,42,x,7,2,8"),
        ("b", 1, ",LEVEL,line_no,Card Number,Card Number"), ("b", 2, "9,3,q,43,44"), ("b", 3, "5"),
        ("c", 2, "no header"),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string").selectExpr("*", "timestamp'2024-01-01' arrived_at")
    read = read_lines_inferred(table)
    names = ["file_name", "line_no", "Card Number", "Card Number2", "LEVEL", "level3", "Level2", "_c1", "_c2", "line_no2"]
    assert {c for c in read.columns if c in names} == set(names)
    assert len(read.columns) == len({c.lower() for c in read.columns}) == 2 + 10 + 7
    assert sorted(rows(read.select(*names))) == [
        ("a", 2, 42, None, 1, "x", 2, 7, 8, None),
        ("b", 2, 43, 44, 3, None, None, 9, None, "q"),
        ("b", 3, None, None, None, None, None, 5, None, None),
        ("c", 2, None, None, None, None, None, None, None, None),
    ]
