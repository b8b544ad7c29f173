import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators.dedupe import dedupe_records, latest_per_key
from cardlens.plans.reports import MASTER_COLUMNS, merge_card_master, upsert_card_master
from tests.conftest import rows


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def records(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/card_records.parquet")


def test_upsert_in_batches_equals_one_merge(spark, data_root, scratch):
    recs = records(spark, data_root)
    once = sorted(rows(merge_card_master(None, recs)), key=_key)
    cuts = [dt.datetime(2024, 9, 1), dt.datetime(2025, 3, 1)]
    root = f"{scratch}/master"
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = recs
        if lo is not None:
            part = part.where(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_at") < F.lit(hi))
        upsert_card_master(spark, root, part)
    batched = upsert_card_master(spark, root, recs.where("false"))
    assert sorted(rows(batched), key=_key) == once


def test_upsert_applied_twice_is_unchanged(spark, data_root, scratch):
    recs = records(spark, data_root)
    root = f"{scratch}/master"
    first = sorted(rows(upsert_card_master(spark, root, recs)), key=_key)
    second = sorted(rows(upsert_card_master(spark, root, recs)), key=_key)
    assert first == second


def test_replayed_version_is_written_once(spark, data_root, scratch):
    recs = records(spark, data_root).limit(50)
    root = f"{scratch}/master"
    a = upsert_card_master(spark, root, recs, version=0).count()
    b = upsert_card_master(spark, root, recs, version=0).count()
    assert a == b == recs.where("card_number is not null").select("card_number").distinct().count()


def test_latest_record_wins_and_null_numbers_are_left_out(spark):
    t = dt.datetime
    data = [
        (1, "old", t(2024, 1, 1)),
        (1, "new", t(2024, 6, 1)),
        (1, "older", t(2023, 1, 1)),
        (None, "x", t(2025, 1, 1)),
        (2, "only", t(2024, 2, 2)),
    ]
    df = spark.createDataFrame(data, "card_number bigint, issuer string, received_at timestamp")
    got = sorted(rows(latest_per_key(df)), key=_key)
    assert got == [(1, "new", t(2024, 6, 1)), (2, "only", t(2024, 2, 2))]


def test_dedupe_keeps_one_copy_and_treats_nulls_as_equal(spark):
    data = [(1, None), (1, None), (1, "a"), (1, "A"), (None, None), (None, None)]
    df = spark.createDataFrame(data, "a bigint, b string")
    assert sorted(rows(dedupe_records(df)), key=_key) == sorted([(1, None), (1, "a"), (1, "A"), (None, None)], key=_key)
    assert MASTER_COLUMNS[-1] == "received_at"
