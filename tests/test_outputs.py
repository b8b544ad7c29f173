import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from cardlens.outputs import BatchLog, run_dir, work_dir
from tests.conftest import rows

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_empty_log_reads_as_empty(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log")
    assert log.last_committed() is None
    assert rows(log.read("out", SCHEMA)) == []


def test_committed_batch_is_not_written_again(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log")
    assert log.write(0, {"out": frame(spark, [(1, "a")])}) is True
    assert log.write(0, {"out": frame(spark, [(2, "b")])}) is False
    assert rows(log.read("out", SCHEMA)) == [(1, "a")]


def test_uncommitted_attempt_is_never_read(spark, scratch):
    root = f"{scratch}/log"
    log = BatchLog(spark, root)
    log.write(0, {"out": frame(spark, [(1, "a")])})
    # An attempt of batch 1 whose writer died before committing: data present, no commit row.
    frame(spark, [(9, "lost")]).write.parquet(f"{root}/out/batch_id=1/attempt=adead")
    assert sorted(rows(log.read("out", SCHEMA))) == [(1, "a")]
    assert log.write(1, {"out": frame(spark, [(2, "b")])}) is True
    assert sorted(rows(log.read("out", SCHEMA))) == [(1, "a"), (2, "b")]
    assert rows(log.read("out", SCHEMA, latest_only=True)) == [(2, "b")]
    assert log.last_committed() == 1


def test_work_folders_come_from_the_session(spark):
    base = work_dir(spark)
    assert base.endswith("checkpoints")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{base}/cardlens/job/")


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = _Conf(conf)

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_work_dir_needs_a_shared_folder_on_a_cluster():
    import pytest

    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn", {}))
    assert work_dir(_Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/ck/"})) == "hdfs://nn/ck"


def test_a_committed_batch_without_its_data_is_an_error(spark, scratch):
    log = BatchLog(spark, scratch + "/log")
    schema = T.StructType([T.StructField("x", T.LongType())])
    assert log.read("master", schema, latest_only=True).count() == 0  # nothing committed yet
    log.write(1, {"other": spark.range(1)})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        log.read("master", schema, latest_only=True).count()
