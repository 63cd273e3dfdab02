"""Test result storage and scratch space."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage.sources import store as store_module
from patronage.sources.files import HadoopPath, SequentialJsonLog
from patronage.sources.layout import partition_by_month, partition_by_range
from patronage.sources.literals import create_literal_df
from patronage.sources.scratch import materialize, new_scratch_folder
from patronage.sources.store import DATABASE_SETTING, GRACE_SETTING, Store
from tests.support import session_settings


def ids(store, table_name):
    return sorted(row.id for row in store.read(table_name).collect())


def test_commit_is_atomic(spark, output_dir):
    store = Store(spark, output_dir)
    store.publish("first", spark.range(2))
    with pytest.raises(Exception, match="made-up fault"), store.commit():
        store.append("first", spark.range(5, 7))
        store.marks["progress"] = 1
        assert ids(store, "first") == [0, 1, 5, 6]
        assert ids(Store(spark, output_dir), "first") == [0, 1]
        store.replace(
            "second",
            spark.range(1).select(
                F.raise_error("made-up fault").cast("long").alias("id")
            ),
        )
    for reader in store, Store(spark, output_dir):
        assert (list(reader), ids(reader, "first"), reader.marks.get("progress")) == (
            ["first"],
            [0, 1],
            None,
        )


def test_concurrent_writer_is_rejected(spark, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.publish("table", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish("table", spark.range(2))
    assert ids(Store(spark, output_dir), "table") == [0]


@pytest.mark.parametrize("layout", [None, partition_by_range("id", 8)])
def test_upserts_and_deletes_match_dict_semantics(
    spark, output_dir, monkeypatch, layout
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    rng, expected = random.Random(1), {}
    for batch in range(9):
        changes = {
            key: rng.choice([None, batch, batch])
            for key in rng.sample(range(12), rng.randrange(7))
        }
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        store = Store(spark, output_dir)
        with store.commit():
            changes_df = create_literal_df(
                spark,
                [(value, key) for key, value in changes.items()],
                "value int, id int",
            )
            store.declare("table", changes_df.schema, layout)
            store.upsert("table", changes_df, ["id"], delete=F.col("value").isNull())
        result_df = Store(spark, output_dir).read("table")
        assert sorted((key, value) for value, key in result_df.collect()) == sorted(
            expected.items()
        )
        assert len({Path(path).parent for path in result_df.inputFiles()}) <= (
            12 if layout else 3
        )


def test_small_upserts_do_not_rewrite_base_files_or_other_partitions(spark, output_dir):
    def make_df(start, stop, day_sql, value):
        return spark.range(start, stop, numPartitions=1).select(
            "id", F.expr(day_sql).alias("day"), value.alias("value")
        )

    def read_file_names():
        return store.read(
            "table", lambda df: df.withColumn("file", F.input_file_name())
        ).select("day", "file")

    store = Store(spark, output_dir)
    with store.commit():
        base_df = make_df(
            0, 60_000, "add_months(DATE'2025-01-01', int(id % 3))", F.xxhash64("id")
        )
        store.replace("table", base_df, partition_by_month("day"))
    base_files = set(read_file_names().distinct().collect())
    for batch in range(20):
        with store.commit():
            batch_df = make_df(
                3 * batch, 3 * batch + 1, "DATE'2025-01-01'", F.lit(batch).cast("long")
            )
            store.upsert("table", batch_df, ["id", "day"], delete=F.col("value") == 0)
    changed_files = set(read_file_names().distinct().collect()) ^ base_files
    assert (
        len(changed_files) == 5
        and {row.day.month for row in changed_files} == {1}
        and not changed_files & base_files
    )
    updated_df = (
        store.read("table").filter("id < 60 AND id % 3 = 0").select("id", "value")
    )
    assert sorted(updated_df.collect()) == [
        (3 * batch, batch) for batch in range(1, 20)
    ]


def test_latest_log_record_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(HadoopPath, "names")
    for count in range(19):
        log = SequentialJsonLog(HadoopPath(spark, tmp_path))
        assert (log.count, log.latest()) == (
            count,
            {"number": count} if count else None,
        )
        log.add({"number": count + 1})


def test_superseded_folders_are_retained_during_grace_period_and_reported(
    spark, output_dir
):
    store = Store(spark, output_dir)
    store.publish("table", spark.range(1))
    old_version_df = store.read("table")
    store.publish("table", spark.range(2))
    for _ in range(30):
        with store.commit():
            pass
    assert old_version_df.count() == 1
    assert store.unused_folders() == [
        str(folder) for folder in Path(output_dir, "table").glob("v1-*")
    ]


def test_published_table_is_queryable_by_name_from_another_session(
    spark, output_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE reports LOCATION '{tmp_path}/reports'")
    with session_settings(spark, {DATABASE_SETTING: "reports"}):
        for size in 3, 2:
            Store(spark, output_dir).publish("sizes", spark.range(size))
    assert spark.newSession().table("reports.sizes").count() == 2


def test_writer_removes_only_its_own_superseded_folders(spark, output_dir):
    spark = spark.newSession()
    spark.conf.set(GRACE_SETTING, "0")
    Store(spark, output_dir).publish("table", spark.range(1))
    store = Store(spark, output_dir)
    for size in range(2, 7):
        store.publish("table", spark.range(size))
        if size == 2:
            store.snapshot("table", "kept")
    versions = sorted(
        folder.name.split("-")[0] for folder in Path(output_dir, "table").iterdir()
    )
    assert versions == ["v1", "v2", "v5", "v6"]
    assert ids(store, "kept") == [0, 1]


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    materialized_df = materialize(session.range(3))
    Store(session).publish("table", materialized_df)
    [app_dir] = tmp_path.iterdir()
    assert sorted(entry.name.split("-")[0] for entry in app_dir.iterdir()) == [
        "output",
        "rdd",
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "output"
        )
