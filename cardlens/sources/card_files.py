"""Loading delivered card CSV files held as a table of text lines.

Input: one row per line (`line_id, file_name, line_no, line, arrived_at`).
Each distinct file name is one CSV file; when a file is delivered more than
once only its earliest delivery counts.  Line 1 is the header, matched to the
ten card columns by name in any order; other columns are ignored.

The plan is two small aggregations over the lines (per delivery, then per
file) and one join of the data lines with their file's header layout.  Both
aggregations are combined inside each task, so a very large file costs one
partial row per task; the join is an equi-join on (file_name, arrival) whose
small side Spark broadcasts when its measured size allows, and whose large
side adaptive execution splits if one file dominates.  Cells are parsed with
JVM-side expressions (see `cardlens.functions.csv_text`).

Every non-blank data line of an earliest delivery ends in exactly one place:
loaded, or quarantined with a reason ('header', 'field_count' or 'value').
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.csv_text import (
    csv_fields,
    is_blank_line,
    parse_int_cell,
    parse_long_cell,
    parse_month_cell,
    parse_text_cell,
    repaired_month,
    repaired_whole_number,
    strip_line_end,
)
from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA, CSV_HEADERS

# Parser of each canonical column's cells.
CELL_PARSERS = {
    "card_number": parse_long_cell,
    "issuer": parse_text_cell,
    "network": parse_text_cell,
    "holder": parse_text_cell,
    "security_code": parse_int_cell,
    "issue_date": parse_month_cell,
    "expiry_date": parse_month_cell,
    "billing_day": parse_int_cell,
    "pin": parse_int_cell,
    "credit_limit": parse_int_cell,
}

EXPECTED_HEADERS = list(CSV_HEADERS)

REASON_HEADER = "header"
REASON_FIELD_COUNT = "field_count"
REASON_VALUE = "value"


def _pos(column: str) -> str:
    return f"pos_{column}"


def deliveries(lines: DataFrame) -> DataFrame:
    """Per file: `first_arrival`, number of `deliveries` and non-blank `data_lines`
    of the earliest delivery."""
    per_delivery = lines.groupBy("file_name", "arrived_at").agg(
        F.count_if((F.col("line_no") > 1) & ~is_blank_line(F.col("line"))).alias("data_lines")
    )
    # Fixed-width buffers only, so this stays a hash aggregate.
    return per_delivery.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.min_by("data_lines", "arrived_at").alias("data_lines"),
    )


def _with_layout(layout: DataFrame) -> DataFrame:
    positions = [
        F.coalesce(F.array_position("header", h).cast("int"), F.lit(0)).alias(_pos(c))
        for h, c in CSV_HEADERS.items()
    ]
    return layout.select(
        "*",
        F.when(F.col("header").isNull(), 0).otherwise(F.size("header")).cast("int").alias("header_fields"),
        *positions,
    )


def header_layouts(lines: DataFrame, per_file: DataFrame | None = None) -> DataFrame:
    """Per file: its header fields and the 1-based position of each card column.

    Columns: file_name, first_arrival, deliveries, data_lines, header (array,
    NULL if the earliest delivery has no line 1), header_fields, and
    `pos_<column>` (0 when the header lacks the column).
    """
    per_file = deliveries(lines) if per_file is None else per_file
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("arrived_at").alias("first_arrival"),
        csv_fields(strip_line_end(F.col("line"))).alias("header"),
    )
    return _with_layout(per_file.join(headers, ["file_name", "first_arrival"], "left"))


def layouts_from_headers(heads: DataFrame) -> DataFrame:
    """Layouts from one row per file: file_name, first_arrival and its header line (or NULL)."""
    return _with_layout(
        heads.select(
            "file_name",
            "first_arrival",
            csv_fields(strip_line_end(F.col("line"))).alias("header"),
        )
    )


def header_report(layouts: DataFrame) -> DataFrame:
    """One row per file: header_fields, missing, extra, in_order, deliveries, data_lines."""
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADERS])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(expected, lambda h: ~F.array_contains(header, h))
    extra = F.filter(header, lambda h: ~F.array_contains(expected, h))
    pos = F.array(*[F.col(_pos(c)) for c in CARD_COLUMNS])
    return layouts.select(
        "file_name",
        "header_fields",
        missing.alias("missing"),
        extra.alias("extra"),
        ((F.size(missing) == 0) & (F.array_sort(pos) == pos)).alias("in_order"),
        "deliveries",
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def split_lines(lines: DataFrame, layouts: DataFrame, columns: list[str]) -> DataFrame:
    """Non-blank data lines of each earliest delivery with `_fields` and `columns` of their file's layout.

    The fields come out of a generator, which no filter crosses, so Spark
    splits each line once whatever is asked of the result.
    """
    return (
        lines.where(F.col("line_no") > 1)
        .select("file_name", "line_no", "line", F.col("arrived_at").alias("first_arrival"))
        .where(~is_blank_line(F.col("line")))
        .join(layouts.select("file_name", "first_arrival", *columns), ["file_name", "first_arrival"])
        .select("*", F.explode(F.array(csv_fields(strip_line_end(F.col("line"))))).alias("_fields"))
    )


def line_cells(lines: DataFrame, layouts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Non-blank data lines of each earliest delivery with their raw cells.

    Columns: file_name, line_no, line (as stored), header_ok, field_count,
    header_fields, `cell_<column>` (the text of the column's field, NULL
    when the header lacks the column or the line is too short) and the columns
    of the layout that `keep` names.
    """
    data = split_lines(lines, layouts, ["header_fields"] + [_pos(c) for c in CARD_COLUMNS])
    n = F.size("_fields")
    header_ok = F.lit(True)
    for c in CARD_COLUMNS:
        header_ok = header_ok & (F.col(_pos(c)) > 0)
    cells = [
        F.when(
            (F.col(_pos(c)) > 0) & (F.col(_pos(c)) <= n), F.get("_fields", F.col(_pos(c)) - 1)
        ).alias(f"cell_{c}")
        for c in CARD_COLUMNS
    ]
    return data.select(
        "file_name",
        "line_no",
        "line",
        header_ok.alias("header_ok"),
        n.cast("int").alias("field_count"),
        "header_fields",
        *cells,
        *keep,
    )


def _column_keys(header: Column) -> Column:
    """For each header field its lower-case name and how many fields up to it bear that name."""
    names = F.transform(header, F.lower)
    nth = lambda name, i: F.size(F.filter(F.slice(names, 1, i + 1), lambda other: other == name))
    return F.transform(names, lambda name, i: F.struct(name.alias("name"), nth(name, i).alias("nth")))


def delivered_columns(layouts: DataFrame) -> dict[tuple[str, int], str]:
    """A column name for every header field of the earliest deliveries: the expected ones, then the others by name.

    Keyed by lower-case header and its count within the file, so that fields
    of different files meet whatever their order.  The second field of a name
    has a 2 after it, and so on; fields without a name are `_c1`, `_c2`.
    Names that differ in case only are one column, under the first spelling.
    """
    fields = layouts.select(F.explode(F.arrays_zip("header", _column_keys(F.col("header")).alias("key"))).alias("f"))
    found = fields.groupBy("f.key.name", "f.key.nth").agg(F.min("f.header").alias("header")).collect()
    columns = {(h.lower(), 1): h for h in EXPECTED_HEADERS}
    taken = {"file_name", "line_no", *(name for name, _ in columns)}
    # First fields come first, so that a number never takes the name of another header.
    for r in sorted(found, key=lambda r: (r.nth > 1 or not r.name, r.header, r.nth)):
        if (r.name, r.nth) in columns:
            continue
        number = r.nth
        name = r.header if r.name and number == 1 else f"{r.header or '_c'}{number}"
        while name.lower() in taken:
            number += 1
            name = f"{r.header or '_c'}{number}"
        taken.add(name.lower())
        columns[r.name, r.nth] = name
    return columns


def named_cells(lines: DataFrame, layouts: DataFrame, columns: Iterable[tuple[str, int]]) -> DataFrame:
    """file_name, line_no and `_cells`: the text under each of `columns`, NULL where a file or line lacks it.

    `columns` are keys of `delivered_columns`.  Their places are looked up once per file.
    """
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(nth).alias("nth")) for name, nth in columns])
    keys = F.coalesce(_column_keys(F.col("header")), F.array().cast("array<struct<name:string,nth:int>>"))
    places = F.explode(F.array(keys)).alias("keys")
    placed = layouts.select("file_name", "first_arrival", places).select(
        "file_name", "first_arrival", F.transform(wanted, lambda key: F.array_position("keys", key).cast("int")).alias("places")
    )
    data = split_lines(lines, placed, ["places"])
    cells = F.transform("places", lambda place: F.get("_fields", place - 1))
    return data.select("file_name", "line_no", F.explode(F.array(cells)).alias("_cells"))


def _typed(parsers: Mapping[str, Callable[[Column], Column]]) -> dict[str, Column]:
    return {c: parsers[c](F.col(f"cell_{c}")) for c in CARD_COLUMNS}


def _reason(header_ok: Column, typed: dict[str, Column]) -> Column:
    """Why a line of `line_cells` doesn't load; NULL for one that does."""
    misfit = lambda c: F.coalesce((F.col(f"cell_{c}") != "") & typed[c].isNull(), F.lit(False))
    any_misfit = reduce(or_, [misfit(c) for c in CARD_COLUMNS if CELL_PARSERS[c] is not parse_text_cell])
    return (
        F.when(~header_ok, F.lit(REASON_HEADER))
        .when(F.col("field_count") != F.col("header_fields"), F.lit(REASON_FIELD_COUNT))
        .when(any_misfit, F.lit(REASON_VALUE))
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every non-blank data line of each earliest delivery, parsed.

    Columns: file_name, line_no, line (as stored), the ten typed card columns
    (NULL where a cell is empty, missing or does not parse) and `reason`
    (NULL for a line that loads).
    """
    typed = _typed(CELL_PARSERS)
    return line_cells(lines, layouts).select(
        "file_name",
        "line_no",
        "line",
        *[typed[c].alias(c) for c in CARD_COLUMNS],
        _reason(F.col("header_ok"), typed).alias("reason"),
    )


# Parsers that also accept cells whose meaning is certain though their form is not the agreed one.
REPAIRING_PARSERS = CELL_PARSERS | {
    "issue_date": lambda cell: parse_month_cell(repaired_month(cell)),
    "expiry_date": lambda cell: parse_month_cell(repaired_month(cell)),
    "credit_limit": lambda cell: parse_int_cell(repaired_whole_number(cell)),
}


def reparse_rejected(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The lines that `parse_lines` rejects, parsed again with repairs.

    Columns: file_name, line_no, line, the ten card columns and `problem`.  A
    line whose problem is NULL loads now; for the others the card columns are
    NULL.  Columns other than the card number may be missing from the header,
    and cells may have the forms that REPAIRING_PARSERS accepts.
    """
    strict = _reason(F.col("header_ok"), _typed(CELL_PARSERS))
    rejected = line_cells(lines, layouts, [_pos("card_number")]).where(strict.isNotNull())
    typed = _typed(REPAIRING_PARSERS)
    problem = _reason(F.col(_pos("card_number")) > 0, typed)
    card = F.when(problem.isNull(), F.struct(*[typed[c].alias(c) for c in CARD_COLUMNS]))
    parsed = rejected.select("file_name", "line_no", "line", card.alias("card"), problem.alias("problem"))
    return parsed.select("file_name", "line_no", "line", *[F.col(f"card.{c}").alias(c) for c in CARD_COLUMNS], "problem")


def parse_card_files(lines: DataFrame) -> DataFrame:
    """`parse_lines` over the earliest delivery of every file in `lines`."""
    return parse_lines(lines, header_layouts(lines))


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Lines that load: file_name, line_no and the ten card columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *CARD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines the load rejects: file_name, line_no, line and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def declared_rows(parsed: DataFrame) -> DataFrame:
    """Every parsed line with the declared card types; bad cells are NULL."""
    return parsed.select("file_name", "line_no", *CARD_COLUMNS)


def outcome_table(parsed: DataFrame) -> DataFrame:
    """Loaded and rejected lines in one table, split by `outcome`.

    Written once with `partitionBy("outcome")`, one pass over the input yields
    both the canonical card rows (outcome=loaded) and the quarantine
    (outcome=rejected); loaded rows carry no line text.
    """
    ok = F.col("reason").isNull()
    return parsed.select(
        "file_name",
        "line_no",
        *[F.when(ok, F.col(c)).alias(c) for c in CARD_COLUMNS],
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
    )


# Schema of the written outcome table (partition column `outcome` included).
OUTCOME_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(CARD_SCHEMA.fields)
    + [
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

LOADED_COLUMNS = ["file_name", "line_no", *CARD_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

def outcome_side(outcomes: DataFrame, outcome: str) -> DataFrame:
    """Loaded rows (`outcome="loaded"`) or the quarantine (`"rejected"`) of an outcome table."""
    cols = LOADED_COLUMNS if outcome == "loaded" else QUARANTINE_COLUMNS
    return outcomes.where(F.col("outcome") == outcome).select(*cols)
