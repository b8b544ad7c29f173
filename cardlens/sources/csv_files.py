"""Reading card CSV text with inferred or declared column types.

`read_csv_inferred` / `read_csv_declared` read real CSV files with Spark's CSV
reader.  `infer_cell_types` / `typed_cells` do the same inference over the
delivered-lines table, where files differ in column order: one aggregation
pass decides each column's type from all of its non-empty cells (the pass
Spark's own `inferSchema` costs), and a projection then casts the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.csv_text import MONTH_PATTERN, parse_month_cell
from cardlens.schema import CARD_SCHEMA, CSV_HEADERS

MONTH_FORMAT = "MM/yyyy"

# The declared schema under the CSV header names, in canonical order.
CSV_DECLARED_SCHEMA = T.StructType(
    [T.StructField(h, CARD_SCHEMA[c].dataType) for h, c in CSV_HEADERS.items()]
)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header; column types inferred, `MM/yyyy` text read as dates."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("dateFormat", MONTH_FORMAT)
        .csv(path)
    )


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType = CSV_DECLARED_SCHEMA) -> DataFrame:
    """CSV read with a declared schema: no inference pass, cells that do not fit
    become NULL, and a header that does not match the schema's names raises."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", MONTH_FORMAT)
        .csv(path)
    )


_INT = r"^[+-]?[0-9]+\z"

#: How text that Spark can cast to a double begins.  A failed cast costs far more than this test.
_NUMERIC = r"^\s*[+-]?(?:[.0-9]|(?i:nan|inf))"

#: What a cell's text fits, one bit each.
INT, BIGINT, WHOLE, DOUBLE, DATE = 1, 2, 4, 8, 16


def _fits(cell: Column) -> Column:
    """The types that a non-empty cell fits, as bits."""
    number = cell.try_cast("bigint")
    whole = (
        F.when(number.between(-(2**31), 2**31 - 1), INT | BIGINT | WHOLE | DOUBLE)
        .when(number.isNotNull(), BIGINT | WHOLE | DOUBLE)
        .otherwise(WHOLE | DOUBLE)
    )
    double = cell.rlike(_NUMERIC) & cell.try_cast("double").isNotNull()
    other = F.when(cell.rlike(MONTH_PATTERN), DATE).when(double, DOUBLE).otherwise(0)
    return F.when(cell.rlike(_INT), whole).otherwise(other)


def infer_cell_types(cells: DataFrame, names: list[str]) -> dict[str, str]:
    """Type of each column of `_cells`: int, bigint, decimal(p,0), double, date or string.

    A column is the narrowest type every non-empty cell fits, in that order;
    whole numbers too long for bigint become a decimal wide enough for the
    longest.  A column with no values is string.  Each cell is looked at once;
    one aggregation, combined inside each task, returns a row per column.
    """
    cell = F.col("cell")
    digits = F.when((F.length(cell) > 18) & cell.rlike(_INT), F.length(F.ltrim(cell, F.lit("+-"))))
    by_column = cells.select(F.posexplode("_cells").alias("column", "cell")).where(cell != "").groupBy("column")
    found = {r.column: r for r in by_column.agg(F.bit_and(_fits(cell)).alias("fits"), F.max(digits).alias("digits")).collect()}
    return {name: _type_of(found[i].fits, found[i].digits) if i in found else "string" for i, name in enumerate(names)}


def _type_of(fits: int, digits: int | None) -> str:
    if fits & WHOLE and not fits & BIGINT and digits and digits <= 38:
        return f"decimal({digits},0)"
    return next((t for t, bit in (("int", INT), ("bigint", BIGINT), ("double", DOUBLE), ("date", DATE)) if fits & bit), "string")


def typed_cells(cells: DataFrame, types: dict[str, str]) -> DataFrame:
    """file_name, line_no and every column under its header name, cast to `types`."""

    def cast(i: int, kind: str) -> Column:
        cell = F.col("_cells")[i]
        if kind == "date":
            return parse_month_cell(cell)
        return F.when(cell != "", cell if kind == "string" else cell.try_cast(kind))

    return cells.select("file_name", "line_no", *[cast(i, t).alias(n) for i, (n, t) in enumerate(types.items())])
