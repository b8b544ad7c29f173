"""Second reading of rejected card lines: repair what is certain, keep the rest in quarantine with its problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.outputs import BatchLog, run_dir
from cardlens.plans.card_files import QUARANTINE_CARD_LINES_SQL, REPAIRED_CARD_LINES_SQL
from cardlens.schema import CARD_COLUMNS, CARD_SCHEMA
from cardlens.sources.card_files import LOADED_COLUMNS, header_layouts, reparse_rejected
from cardlens.sources.card_records import read_card_file_lines

_KEY = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
RECOVERED_SCHEMA = T.StructType(_KEY + CARD_SCHEMA.fields)
BLOCKED_SCHEMA = T.StructType(_KEY + [T.StructField("line", T.StringType()), T.StructField("problem", T.StringType())])


def recover_lines(spark: SparkSession, lines: DataFrame, root: str) -> BatchLog:
    """Read the rejected ones of `lines` again, and write what came of them under `root`.

    The output `recovered` gains the cards of lines that load now and that no
    earlier run has added.  `blocked` holds the lines that still don't, with
    their problem; its newest batch is the present quarantine.  So the job can
    run after each delivery over all lines received so far.
    """
    log = BatchLog(spark, root)
    last = log.last_committed()
    parsed = f"{run_dir(spark, 'reparsed_lines')}/lines"
    reparse_rejected(lines, header_layouts(lines)).write.parquet(parsed)
    again = spark.read.parquet(parsed)
    cards = again.where(F.col("problem").isNull()).select(*LOADED_COLUMNS)
    if last is not None:
        cards = cards.join(log.read("recovered", RECOVERED_SCHEMA), ["file_name", "line_no"], "left_anti")
    blocked = again.where(F.col("problem").isNotNull()).select(*BLOCKED_SCHEMA.names)
    log.write(0 if last is None else last + 1, {"recovered": cards, "blocked": blocked})
    return log


def recover_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with its card, if repairs make it load, or else with the problem that remains."""
    log = recover_lines(spark, read_card_file_lines(spark, folder), run_dir(spark, "recovered_cards"))
    cards = log.read("recovered", RECOVERED_SCHEMA)
    blocked = log.read("blocked", BLOCKED_SCHEMA, latest_only=True).drop("line")
    return cards.unionByName(blocked, allowMissingColumns=True)


RECOVER_REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, {", ".join(f"CASE WHEN r.reason IS NULL THEN r.{c} END AS {c}" for c in CARD_COLUMNS)}, r.reason AS problem
FROM ({REPAIRED_CARD_LINES_SQL}) r SEMI JOIN ({QUARANTINE_CARD_LINES_SQL}) q USING (file_name, line_no)
"""
