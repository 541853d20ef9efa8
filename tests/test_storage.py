from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marginbook.session import run_concurrently
from marginbook.storage import scratch
from marginbook.storage.editions import Edition
from marginbook.storage.folder import Folder
from marginbook.storage.keyed_table import KeyedTable, Load
from marginbook.storage.task_files import TaskFolder
from tests.support import format_rows


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value long").coalesce(1)


def make_keyed_table(spark, path):
    return KeyedTable(spark, path, ["key"], locality=F.length("key"))


def test_merge_upserts_and_deletes_by_key(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    is_deleted = F.col("value") < 0
    keyed_table.merge(
        Load("first"),
        make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1), ("x", -1)),
        is_deleted,
    )
    keyed_table.merge(
        Load("second"),
        make_key_value_df(spark, ("a", -1), (None, 2), ("c", None)),
        is_deleted,
    )
    assert format_rows(keyed_table.read()) == [",2", "b,1", "c,"]
    keyed_table.merge(Load("third"), make_key_value_df(spark, ("a", 3)))
    assert format_rows(keyed_table.read()) == [",2", "a,3", "b,1", "c,"]
    assert format_rows(keyed_table.read(after=Load("first"))) == [",1", "a,1", "b,1"]


def test_loads_are_idempotent_and_atomic(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    with pytest.raises(PySparkException, match="lost"):
        keyed_table.append(
            Load("feed"),
            make_key_value_df(spark, ("a", 0)).where(F.raise_error("lost").isNull()),
        )
    assert not keyed_table.exists()
    for batch_id, key in ((0, "a"), (1, "b"), (1, "b"), (0, "a")):
        make_keyed_table(spark, tmp_path).append(
            Load("feed", batch_id), make_key_value_df(spark, (key, 1))
        )
    assert format_rows(keyed_table.read()) == ["a,1", "b,1"]


def test_pending_changes_are_compacted(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    for batch_id in range(11):
        batch_df = make_key_value_df(
            spark, ("all", batch_id), (f"k{batch_id % 3}", batch_id)
        )
        keyed_table.merge(
            Load("feed", batch_id),
            batch_df,
            (F.col("key") == "k2") & (F.col("value") == 8),
        )
    assert format_rows(keyed_table.read()) == ["all,10", "k0,9", "k1,10"]
    assert len(keyed_table.read().inputFiles()) == 2 * 3


def test_small_loads_are_compacted_without_rewriting_base_files(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    base_df = spark.range(10_000, 20_000).selectExpr(
        "string(id) AS key", "hash(id) AS value"
    )
    keyed_table.append(
        Load("bulk"), base_df.union(make_key_value_df(spark, ("far", 0)))
    )
    base_files = set(keyed_table.read().inputFiles())
    keyed_table.merge(
        Load("deletion"), make_key_value_df(spark, ("10000", 0)), F.lit(True)
    )
    for batch_id in range(7):
        keyed_table.append(
            Load("feed", batch_id),
            make_key_value_df(spark, (f"new-{batch_id}", batch_id)),
        )
    assert len(set(keyed_table.read().inputFiles()) - base_files) == 1
    assert keyed_table.read().count() == 10_000 + 1 - 1 + 7
    assert format_rows(keyed_table.read_near(make_key_value_df(spark, ("any", 0)))) == [
        "far,0"
    ]


def test_publish_never_overwrites_existing_record(spark, tmp_path):
    folder = Folder.at(spark, tmp_path)
    folder.publish("record", {"by": "first"})
    with pytest.raises(FileExistsError):
        folder.publish("record", {"by": "second"})
    assert (folder.names(), folder.record("record")) == (["record"], {"by": "first"})


def test_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="in a name"):
        Edition.begin(spark, tmp_path).write_table("../away", spark.range(1))


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_DIR, str(tmp_path))
    files = scratch.materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "numbers"
        )


def test_scratch_scope_releases_only_its_own_resources(spark):
    def get_scratch_folder(df):
        return Folder.at(spark, df.inputFiles()[0]).parent

    outer_df = scratch.materialize(spark.range(1), "outer")
    with scratch.scratch_scope():
        (inner_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1), "inner")]
        )
        persisted_df = scratch.persist_eagerly(spark.range(1))
        assert (
            get_scratch_folder(inner_df).exists() and persisted_df.storageLevel.useDisk
        )
    assert (
        not get_scratch_folder(inner_df).exists()
        and not persisted_df.storageLevel.useDisk
    )
    assert get_scratch_folder(outer_df).exists()


def test_tasks_inherit_cluster_object_store_config():
    # The credentials and endpoint are fake; no connection is made.
    hadoop_conf = {
        "fs.s3a.access.key": "general-key",
        "fs.s3a.bucket.books.access.key": "own-key",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.endpoint": "https://store.invalid",
        "fs.s3a.endpoint.region": "nowhere-1",
    }
    folder = TaskFolder.at("s3a://books/tax 2023", hadoop_conf)
    assert (folder.root, folder.files.region) == ("books/tax 2023", "nowhere-1")
    assert folder.options["access_key"] == "own-key" and "made-up" not in repr(folder)
    assert folder.options["endpoint_override"] == "https://store.invalid"
    assert (
        TaskFolder.at("abfss://box@me.dfs.invalid/out", {}).options["account_name"]
        == "me"
    )
    with pytest.raises(ValueError, match="cannot open files under ftp"):
        TaskFolder.at("ftp://host/out", {})


def test_object_store_writes_are_atomic(tmp_path, monkeypatch):
    def failing_chunks():
        yield b"half"
        raise RuntimeError("lost")

    (tmp_path / "books").mkdir()
    fake_s3 = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(fs, "S3FileSystem", lambda: fake_s3)
    folder = TaskFolder.at("s3a://books", {})
    folder.write("a.csv", [b"first ", b"attempt"])
    with pytest.raises(RuntimeError, match="lost"):
        folder.write("a.csv", failing_chunks())
    assert folder.open("a.csv").read() == b"first attempt"
