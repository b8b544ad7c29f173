import datetime as dt

from cardlens.sources.card_files import (
    declared_rows,
    header_layouts,
    header_report,
    loaded_rows,
    parse_card_files,
    rejected_lines,
)
from tests.conftest import rows

D = dt.date
T1 = dt.datetime(2024, 3, 1, 10, 0)
T2 = dt.datetime(2024, 3, 9, 10, 0)
T3 = dt.datetime(2024, 4, 1, 10, 0)

HEADER = "Card Number,Issuing Bank,Card Type Full Name,Card Holder's Name,CVV/CVV2,Issue Date,Expiry Date,Billing Date,Card PIN,Credit Limit"
REORDERED = "Credit Limit,Card PIN,Billing Date,Expiry Date,Issue Date,CVV/CVV2,Card Holder's Name,Card Type Full Name,Issuing Bank,Card Number,Card Level"
NO_BILLING = "Card Number,Issuing Bank,Card Type Full Name,Card Holder's Name,CVV/CVV2,Issue Date,Expiry Date,Card PIN,Credit Limit"

# Made-up card files for the test: names, banks and numbers are invented.
FILES = {
    ("a.csv", T1): [
        HEADER + "\r",
        '9000000000000011,Bank 1,Network 0,Holder 1,007,01/2020,01/2023,5,0042,1000\r',
        '9000000000000029,"Bank 2, Ltd",Network 1,"Holder ""Jr""",123,02/2021,02/2024,28,1234,2500\r',
        "\r",
        "9000000000000037,Bank 3,Network 1,Holder 3,001,13/2020,01/2023,5,0042,1000\r",
        "9000000000000045,Bank 4,Network 2,Holder 4\r",
        "9999999999999999999,Bank 5,Network 2,Holder 5,001,01/2020,01/2023,5,0042,1000\r",
        "9000000000000052, Bank 6,,Holder 6,,01/2020,01/2023,,,2500.00\r",
        "9000000000000052, Bank 6,,Holder 6,,01/2020,01/2023,,,2500.00\r",
    ],
    ("a.csv", T2): [HEADER, "1,Again,N,H,1,01/2020,01/2021,1,1,1"],
    ("b.csv", T3): [
        REORDERED,
        "500,0001,3,06/2030,06/2025,999,Holder 7,Network 3,Bank 7,4000000000000001,gold",
        "",
        ",,,,,,,,,,",
    ],
    ("c.csv", T1): [NO_BILLING, "4000000000000002,Bank 8,N,H,1,01/2020,01/2021,1,1"],
}


def lines(spark):
    data = []
    line_id = 0
    for (name, arrived), texts in FILES.items():
        for i, text in enumerate(texts, start=1):
            data.append((line_id, name, i, text, arrived))
            line_id += 1
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, line string, arrived_at timestamp")


def test_loaded_rows(spark):
    got = sorted(rows(loaded_rows(parse_card_files(lines(spark)))), key=lambda r: (r[0], r[1]))
    assert got == [
        ("a.csv", 2, 9000000000000011, "Bank 1", "Network 0", "Holder 1", 7, D(2020, 1, 1), D(2023, 1, 1), 5, 42, 1000),
        ("a.csv", 3, 9000000000000029, "Bank 2, Ltd", "Network 1", 'Holder "Jr"', 123, D(2021, 2, 1), D(2024, 2, 1), 28, 1234, 2500),
        ("b.csv", 2, 4000000000000001, "Bank 7", "Network 3", "Holder 7", 999, D(2025, 6, 1), D(2030, 6, 1), 3, 1, 500),
        ("b.csv", 4, None, None, None, None, None, None, None, None, None, None),
    ]


def test_rejected_lines_and_reasons(spark):
    got = sorted(rows(rejected_lines(parse_card_files(lines(spark)))), key=lambda r: (r[0], r[1]))
    assert [(r[0], r[1], r[3]) for r in got] == [
        ("a.csv", 5, "value"),
        ("a.csv", 6, "field_count"),
        ("a.csv", 7, "value"),
        ("a.csv", 8, "value"),
        ("a.csv", 9, "value"),
        ("c.csv", 2, "header"),
    ]
    assert got[0][2].endswith("\r")


def test_loaded_and_rejected_cover_every_data_line_once(spark):
    parsed = parse_card_files(lines(spark))
    keys = [r[:2] for r in rows(loaded_rows(parsed))] + [r[:2] for r in rows(rejected_lines(parsed))]
    assert len(keys) == len(set(keys)) == 10


def test_declared_rows_null_bad_cells(spark):
    got = {(r[0], r[1]): r for r in rows(declared_rows(parse_card_files(lines(spark))))}
    assert got[("a.csv", 5)][7] is None and got[("a.csv", 5)][3] == "Bank 3"
    assert got[("a.csv", 6)][5] == "Holder 4" and got[("a.csv", 6)][6] is None
    assert got[("a.csv", 7)][2] is None
    assert got[("a.csv", 8)][3] == " Bank 6" and got[("a.csv", 8)][11] is None
    assert got[("c.csv", 2)][9] is None and got[("c.csv", 2)][10] == 1


def test_header_report(spark):
    got = {r[0]: r[1:] for r in rows(header_report(header_layouts(lines(spark))))}
    assert got["a.csv"] == (10, [], [], True, 2, 7)
    assert got["b.csv"] == (11, [], ["Card Level"], False, 1, 2)
    assert got["c.csv"] == (9, ["Billing Date"], [], False, 1, 1)
