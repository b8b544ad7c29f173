"""Streaming jobs over staged deliveries: several micro-batches, stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardlens.operators.stats import median_mode
from cardlens.outputs import BatchLog
from cardlens.sources.card_files import LOADED_COLUMNS, loaded_rows, parse_card_files
from cardlens.streaming.aggregates import (
    EXTREMES_SCHEMA,
    LIMIT_STATS_SCHEMA,
    read_snapshot,
    start_limit_median_mode,
    start_year_extremes,
)
from cardlens.streaming.card_files import headers_by_file, load_batch, read_streamed_outcomes, start_card_file_load
from cardlens.functions import issue_year
from tests.conftest import rows
from tests.test_card_files import lines as made_up_lines


def stage_in_order(df, folder, order_col, group_col):
    """Write one Parquet folder per group, oldest first, with increasing file times."""
    first = df.groupBy(group_col).agg(F.min(order_col).alias("_first"))
    groups = [r[0] for r in first.orderBy("_first", group_col).collect()]
    stamp = 1_700_000_000
    for i, g in enumerate(groups):
        part = f"{folder}/part{i:04d}"
        df.where(F.col(group_col) == g).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            os.utime(os.path.join(part, name), (stamp + i, stamp + i))
    return len(groups)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def test_card_file_stream_over_several_batches_with_restart(spark, scratch):
    lines = made_up_lines(spark).withColumn("delivery", F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    landing = f"{scratch}/landing"
    staged = lines.drop("delivery")
    n = stage_in_order(lines, landing, "arrived_at", "delivery")
    assert n == 4
    expected = sorted(rows(loaded_rows(parse_card_files(staged))), key=_key)

    out, ck = f"{scratch}/out", f"{scratch}/ck"
    # One delivery per micro-batch; the re-delivery of a.csv comes third.
    q = start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = sorted(rows(read_streamed_outcomes(spark, out, "loaded").select(*LOADED_COLUMNS)), key=_key)
    assert got == expected

    # A replayed micro-batch that was already committed changes nothing.
    log = BatchLog(spark, out)
    last = log.last_committed()
    assert load_batch(log, staged, last) is False
    again = sorted(rows(read_streamed_outcomes(spark, out, "loaded")), key=_key)
    assert again == expected

    # A restart with the same checkpoint and no new input repeats nothing.
    q = start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert sorted(rows(read_streamed_outcomes(spark, out, "loaded")), key=_key) == expected


def test_card_file_stream_resumes_after_stop(spark, scratch):
    lines = made_up_lines(spark).withColumn("delivery", F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    staged = lines.drop("delivery")
    expected = sorted(rows(loaded_rows(parse_card_files(staged))), key=_key)
    expected_rejects = parse_card_files(staged).where("reason is not null").count()
    landing = f"{scratch}/landing"
    stage_in_order(lines, landing, "arrived_at", "delivery")
    later = f"{scratch}/later"
    os.makedirs(later)
    # Deliveries 3 and 4 arrive only after the first run has stopped.
    for name in ("part0002", "part0003"):
        os.rename(f"{landing}/{name}", f"{later}/{name}")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    first = rows(read_streamed_outcomes(spark, out, "loaded"))
    assert 0 < len(first) < len(expected)
    for name in ("part0002", "part0003"):
        os.rename(f"{later}/{name}", f"{landing}/{name}")
    start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(read_streamed_outcomes(spark, out, "loaded")), key=_key) == expected
    assert read_streamed_outcomes(spark, out, "rejected").count() == expected_rejects


def _records(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/card_records.parquet")


def test_stream_aggregates_equal_batch_results_across_restarts(spark, data_root, scratch):
    records = _records(spark, data_root)
    chunked = records.withColumn("chunk", (F.spark_partition_id() * 10 + F.pmod(F.xxhash64(*records.columns), 3)).cast("int"))
    landing = f"{scratch}/records"
    stage_in_order(chunked.withColumn("o", F.col("chunk")), landing, "o", "chunk")
    # Each staged folder carries the extra columns; the stream schema reads only the card columns.
    out_e, ck_e = f"{scratch}/ext", f"{scratch}/ck_e"
    out_m, ck_m = f"{scratch}/med", f"{scratch}/ck_m"
    for _ in range(2):
        start_year_extremes(spark, landing, out_e, ck_e, max_files_per_trigger=1).awaitTermination()
        start_limit_median_mode(spark, landing, out_m, ck_m, max_files_per_trigger=1).awaitTermination()
    assert BatchLog(spark, out_e).last_committed() >= 2

    want_e = rows(
        records.groupBy(issue_year().alias("issue_year")).agg(
            F.min("card_number"), F.max("card_number"), F.count(F.lit(1))
        )
    )
    got_e = rows(read_snapshot(spark, out_e, EXTREMES_SCHEMA))
    assert sorted(got_e, key=_key) == sorted(want_e, key=_key)
    assert rows(read_snapshot(spark, out_m, LIMIT_STATS_SCHEMA)) == rows(median_mode(records, "credit_limit"))


def test_delivery_split_over_two_micro_batches_uses_the_header_from_state(spark, scratch):
    lines = made_up_lines(spark)
    expected = sorted(rows(loaded_rows(parse_card_files(lines))), key=_key)
    # The first delivery of a.csv lands in two pieces: lines 1-4, then the rest.
    piece = (
        F.when((F.col("file_name") == "a.csv") & (F.col("line_no") > 4), F.lit("a2"))
        .otherwise(F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    )
    staged = lines.withColumn("piece", piece).withColumn(
        "o", F.when(F.col("piece") == "a2", F.col("arrived_at") + F.expr("INTERVAL 1 SECOND")).otherwise(F.col("arrived_at"))
    )
    landing = f"{scratch}/landing"
    assert stage_in_order(staged, landing, "o", "piece") == 5
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    q = start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 5
    assert sorted(rows(read_streamed_outcomes(spark, out, "loaded")), key=_key) == expected


def test_lines_landing_before_their_header_wait_for_it(spark, scratch):
    lines = made_up_lines(spark)
    parsed = parse_card_files(lines)
    expected = sorted(rows(loaded_rows(parsed)), key=_key)
    # b.csv's data lines land first, its header one micro-batch later.
    piece = (
        F.when((F.col("file_name") == "b.csv") & (F.col("line_no") > 1), F.lit("b-data"))
        .otherwise(F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    )
    order = F.when(F.col("piece") == "b-data", F.col("arrived_at") - F.expr("INTERVAL 1 SECOND")).otherwise(
        F.col("arrived_at")
    )
    staged = lines.withColumn("piece", piece).withColumn("o", order)
    landing = f"{scratch}/landing"
    assert stage_in_order(staged, landing, "o", "piece") == 5
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(read_streamed_outcomes(spark, out, "loaded")), key=_key) == expected
    want_rejected = sorted(rows(parsed.where("reason is not null").select("file_name", "line_no", "line", "reason")), key=_key)
    assert sorted(rows(read_streamed_outcomes(spark, out, "rejected")), key=_key) == want_rejected


def test_whole_deliveries_read_no_earlier_commits(spark, scratch, monkeypatch):
    lines = made_up_lines(spark)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    staged = lines.withColumn("piece", F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    stage_in_order(staged, landing, "arrived_at", "piece")
    read = []
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "read", lambda self, name, *_: read.append(name))
        start_card_file_load(spark, landing, out, f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    assert read == []
    assert read_streamed_outcomes(spark, out, "loaded").count() == loaded_rows(parse_card_files(lines)).count()


def test_lines_whose_header_never_lands_are_quarantined(spark, scratch):
    lines = made_up_lines(spark).where(~((F.col("file_name") == "b.csv") & (F.col("line_no") == 1)))
    parsed = parse_card_files(lines)
    landing = f"{scratch}/landing"
    staged = lines.withColumn("piece", F.concat_ws("@", "file_name", F.col("arrived_at").cast("string")))
    stage_in_order(staged, landing, "arrived_at", "piece")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    start_card_file_load(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    want = sorted(rows(parsed.where("reason is not null").select("file_name", "line_no", "line", "reason")), key=_key)
    got = sorted(rows(read_streamed_outcomes(spark, out, "rejected")), key=_key)
    assert got == want
    assert any(r[0] == "b.csv" and r[3] == "header" for r in got)


def test_one_pass_over_a_micro_batch_tells_which_headers_it_brings_or_lacks(spark, scratch):
    # File and line rows made up for the test.
    first, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    batch = [
        ("file", "whole.csv", first, 1, "A", 2), ("line", "whole.csv", first, 1, "A", 1), ("line", "whole.csv", first, 2, "1", 1),
        ("file", "again.csv", first, 1, "A", 4), ("line", "again.csv", later, 1, "A", 1), ("line", "again.csv", later, 2, "1", 1),
        ("file", "header.csv", first, 1, "A", 2), ("line", "header.csv", first, 1, "A", 1),
        ("file", "data.csv", first, 1, None, 2), ("line", "data.csv", first, 2, "1", 1),
        ("file", "blank.csv", first, 1, None, 1), ("line", "blank.csv", first, 2, "", 1),
        ("file", None, first, 1, None, 1), ("line", None, first, 2, "1", 1),
    ]
    spark.createDataFrame(batch, "kind string, file_name string, arrived_at timestamp, line_no int, line string, seen long").write.parquet(f"{scratch}/batch")
    found = headers_by_file(spark.read.parquet(f"{scratch}/batch"))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert {r.file_name: (bool(r.brings_header), bool(r.lacks_header)) for r in found.collect()} == {
        "whole.csv": (False, False), "again.csv": (False, False), "header.csv": (True, False),
        "data.csv": (False, True), "blank.csv": (False, False),
    }
