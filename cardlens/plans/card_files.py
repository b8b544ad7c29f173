"""Queries over delivered card CSV files (the card_file_lines table).

`load_card_files` is the load job: it parses every earliest delivery once and
writes loaded rows and quarantined lines in a single pass, partitioned by
outcome, under a fresh folder of the shared work area; the other queries read
the same parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.outputs import ensure_checkpoint_dir, run_dir
from cardlens.plans.reports import max_card_before_year_of
from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA, CSV_HEADERS
from cardlens.sources.card_files import (
    EXPECTED_HEADERS,
    LOADED_COLUMNS,
    OUTCOME_SCHEMA,
    QUARANTINE_COLUMNS,
    outcome_side,
    declared_rows,
    delivered_columns,
    header_layouts,
    header_report,
    loaded_rows,
    named_cells,
    outcome_table,
    parse_card_files,
    rejected_lines,
)
from cardlens.sources.card_records import lowercase_columns as lowercase_names
from cardlens.sources.card_records import read_card_file_lines
from cardlens.sources.csv_files import infer_cell_types, typed_cells

def write_card_load(lines: DataFrame, out_dir: str) -> str:
    """Parse `lines` and write the load table to `out_dir`; returns its path.

    One job: `outcome=loaded` holds the canonical card rows and
    `outcome=rejected` the quarantine.
    """
    path = f"{out_dir.rstrip('/')}/card_load"
    outcome_table(parse_card_files(lines)).write.partitionBy("outcome").parquet(path)
    return path


def read_card_load(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """One side of a written load table; the outcome filter prunes partitions."""
    return outcome_side(spark.read.schema(OUTCOME_SCHEMA).parquet(path), outcome)


def load_card_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered card file into typed canonical rows (written, then read back)."""
    path = write_card_load(read_card_file_lines(spark, folder), run_dir(spark, "card_load"))
    return read_card_load(spark, path, "loaded")


def quarantine_card_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line the load rejects, with its reason."""
    return rejected_lines(parse_card_files(read_card_file_lines(spark, folder)))


def card_file_header_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file's header checked against the ten expected names."""
    return header_report(header_layouts(read_card_file_lines(spark, folder)))


def csv_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank data line read with the declared card schema; misfits are NULL."""
    return declared_rows(parse_card_files(read_card_file_lines(spark, folder)))


def csv_month_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Issue and expiry month texts of every data line turned into first-of-month dates."""
    return csv_declared(spark, folder).select("file_name", "line_no", "card_number", "issue_date", "expiry_date")


def csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line with every delivered column under its header name, types inferred from the data."""
    return read_lines_inferred(read_card_file_lines(spark, folder))


def read_lines_inferred(lines: DataFrame) -> DataFrame:
    """The same of a table of delivered lines.

    The headers, one row per file, are written once and serve both passes over
    the lines: the one that finds the types and the one that casts.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    layouts = header_layouts(lines).select("file_name", "first_arrival", "header").checkpoint()
    columns = delivered_columns(layouts)
    cells = named_cells(lines, layouts, columns)
    return typed_cells(cells, infer_cell_types(cells, list(columns.values())))


# Headers the in-place rename turns into canonical names; every other column is kept.
RENAMED_HEADERS = {"Card Number": "card_number", "Issuing Bank": "issuer"}


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The header-named read of the card files with card number and bank renamed in place."""
    return csv_inferred(spark, folder).withColumnsRenamed(RENAMED_HEADERS)


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The header-named read of the card files with every column name lower-cased."""
    return lowercase_names(csv_inferred(spark, folder))


def max_card_before_year_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw card files, the highest card number of each issue year before 2024."""
    return max_card_before_year_of(loaded_rows(parse_card_files(read_card_file_lines(spark, folder))))


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _cell_sql(header: str) -> str:
    h = _quoted(header)
    return f"CASE WHEN list_position(header, {h}) > 0 THEN fields[list_position(header, {h})] END"


def _typed_sql(column: str, cell: str) -> str:
    kind = CARD_SCHEMA[column].dataType.simpleString()
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({cell}, '[0-9]+') THEN TRY_CAST({cell} AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({cell}, '[0-9]+') THEN TRY_CAST({cell} AS INTEGER) END"
    if kind == "date":
        return (
            f"CASE WHEN regexp_full_match({cell}, '(0[1-9]|1[0-2])/[0-9]{{4}}') "
            f"THEN make_date(CAST({cell}[4:7] AS INTEGER), CAST({cell}[1:2] AS INTEGER), 1) END"
        )
    return f"nullif({cell}, '')"


def _repaired_sql(column: str, cell: str) -> str:
    if column in ("issue_date", "expiry_date"):
        padded = f"regexp_replace({cell}, '^([1-9]/[0-9]{{4}})$', '0\\1')"
        return f"regexp_replace({padded}, '^([0-9]{{4}})-([0-9]{{2}})$', '\\2/\\1')"
    return f"regexp_replace({cell}, '^([0-9]+)[.]0+$', '\\1')" if column == "credit_limit" else cell


def _parsed_sql(repair: bool = False) -> str:
    cell = lambda h, c: _repaired_sql(c, _cell_sql(h)) if repair else _cell_sql(h)
    cells = ",\n       ".join(f"{cell(h, c)} AS c_{c}" for h, c in CSV_HEADERS.items())
    typed = ",\n       ".join(f"{_typed_sql(c, 'c_' + c)} AS {c}" for c in CARD_COLUMNS)
    bad = " OR ".join(
        f"(c_{c} <> '' AND {_typed_sql(c, 'c_' + c)} IS NULL)"
        for c in CARD_COLUMNS
        if CARD_SCHEMA[c].dataType.simpleString() != "string"
    )
    header_ok = " AND ".join(f"list_position(header, {_quoted(h)}) > 0" for h in (["Card Number"] if repair else EXPECTED_HEADERS))
    return f"""
WITH first AS (SELECT file_name, min(arrived_at) AS first_arrival FROM card_file_lines GROUP BY 1),
lines AS (
  SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\\r$', '') AS t
  FROM card_file_lines l JOIN first f ON l.file_name = f.file_name AND l.arrived_at = f.first_arrival),
split AS (
  SELECT *, list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM lines),
headed AS (
  SELECT s.file_name, s.line_no, s.line, s.fields, h.fields AS header
  FROM split s LEFT JOIN (SELECT file_name, fields FROM split WHERE line_no = 1) h USING (file_name)
  WHERE s.line_no > 1 AND s.t <> ''),
cells AS (
  SELECT file_name, line_no, line, len(fields) AS n, coalesce(len(header), 0) AS header_fields,
       coalesce({header_ok}, false) AS header_ok,
       {cells}
  FROM headed)
SELECT file_name, line_no, line,
       {typed},
       CASE WHEN NOT header_ok THEN 'header' WHEN n <> header_fields THEN 'field_count'
            WHEN {bad} THEN 'value' END AS reason
FROM cells
"""


PARSED_CARD_LINES_SQL = _parsed_sql()

LOAD_CARD_FILES_SQL = (
    f"SELECT {', '.join(LOADED_COLUMNS)} FROM ({PARSED_CARD_LINES_SQL}) WHERE reason IS NULL"
)
REPAIRED_CARD_LINES_SQL = _parsed_sql(repair=True)
QUARANTINE_CARD_LINES_SQL = (
    f"SELECT {', '.join(QUARANTINE_COLUMNS)} FROM ({PARSED_CARD_LINES_SQL}) WHERE reason IS NOT NULL"
)
CSV_DECLARED_SQL = f"SELECT {', '.join(LOADED_COLUMNS)} FROM ({PARSED_CARD_LINES_SQL})"
CSV_MONTH_DATES_SQL = (
    f"SELECT file_name, line_no, card_number, issue_date, expiry_date FROM ({PARSED_CARD_LINES_SQL})"
)
MAX_CARD_BEFORE_YEAR_FROM_FILES_SQL = (
    "SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, max(card_number) AS max_card_number "
    f"FROM ({LOAD_CARD_FILES_SQL}) WHERE year(issue_date) < 2024 GROUP BY 1 ORDER BY 1 DESC"
)

CARD_FILE_HEADER_REPORT_SQL = """
WITH d AS (
  SELECT file_name, arrived_at,
         count(*) FILTER (WHERE line_no > 1 AND line <> '' AND line <> chr(13)) AS data_lines
  FROM card_file_lines GROUP BY ALL),
f AS (
  SELECT file_name, min(arrived_at) AS first_arrival, CAST(count(*) AS INTEGER) AS deliveries,
         arg_min(data_lines, arrived_at) AS data_lines
  FROM d GROUP BY 1),
h AS (
  SELECT l.file_name, list_transform(
           regexp_extract_all(',' || regexp_replace(l.line, '\\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS header
  FROM card_file_lines l JOIN f ON l.file_name = f.file_name AND l.arrived_at = f.first_arrival
  WHERE l.line_no = 1),
e AS (SELECT """ + "[" + ", ".join(_quoted(h) for h in EXPECTED_HEADERS) + "]" + """ AS expected)
SELECT f.file_name, CAST(coalesce(len(h.header), 0) AS INTEGER) AS header_fields,
       list_filter(e.expected, lambda x: NOT list_contains(coalesce(h.header, []), x)) AS missing,
       list_filter(coalesce(h.header, []), lambda x: NOT list_contains(e.expected, x)) AS extra,
       len(list_filter(e.expected, lambda x: NOT list_contains(coalesce(h.header, []), x))) = 0
         AND list_transform(e.expected, lambda x: list_position(h.header, x))
             = list_sort(list_transform(e.expected, lambda x: list_position(h.header, x))) AS in_order,
       f.deliveries, f.data_lines
FROM f LEFT JOIN h USING (file_name) CROSS JOIN e
"""
