"""Tests for input tables, published tables and scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from metricworks.sources.inputs import InputTable, SchemaError, read_table
from metricworks.sources.scratch import (
    materialize,
    materialize_sized,
    scratch_scope,
    shared_folder,
    temporary_table,
)
from metricworks.sources.storage import Folder
from tests.comparison import assert_same_rows
from tests.frames import make_df

PETS = InputTable("pets", "id bigint, name string")
MAY, JUNE = date(2021, 5, 1), date(2021, 6, 1)


def make_monthly_df(spark, *rows):
    return make_df(spark, "month date, amount int", rows)


def test_reads_table_from_directory_catalog_or_mapping(spark, tmp_path, out):
    source_df = make_df(spark, "extra int, name string, id int", [(0, "Rex", 1)])
    source_df.write.parquet(f"{tmp_path}/file/pets.parquet")
    source_df.write.partitionBy("name").parquet(f"{tmp_path}/partitioned/pets")
    source_df.createOrReplaceGlobalTempView("pets")
    out.publish("pets", source_df)
    source_dirs = [f"{tmp_path}/file", f"{tmp_path}/partitioned", out.location]
    for source in [*source_dirs, "catalog:global_temp", {"pets": source_df}]:
        assert PETS.is_in(spark, source)
        pets_df = PETS.read(spark, source)
        assert pets_df.dtypes == [("id", "bigint"), ("name", "string")]
        assert pets_df.collect() == [(1, "Rex")]


def test_missing_table_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pets"):
        PETS.read(spark, str(tmp_path))
    spark.range(1).write.parquet(f"{tmp_path}/pets")
    with pytest.raises(SchemaError, match="pets lacks .* name"):
        PETS.read(spark, str(tmp_path))
    with pytest.raises(SchemaError, match="pets lacks .* name"):
        PETS.read_stream(spark, str(tmp_path), 1)


def test_publish_overwrites_parquet_and_archives_previous_version(spark, out):
    previous_df = out.publish("sales", make_monthly_df(spark, (MAY, 1)))
    out.publish("sales", previous_df.withColumn("amount", col("amount") + 1))
    assert spark.read.parquet(f"{out.location}/sales").collect() == [(MAY, 2)]
    assert spark.read.parquet(f"{out.location}/_superseded/sales/*").collect() == [
        (MAY, 1)
    ]


def test_failed_write_preserves_previous_version(spark, out):
    sales = out.publish("sales", make_monthly_df(spark, (MAY, 1)))
    with pytest.raises(PySparkException, match="disk full"):
        out.publish(
            "sales", sales.withColumn("amount", raise_error("disk full").cast("int"))
        )
    assert out.table("sales").read().collect() == [(MAY, 1)]


def test_partitions_are_read_and_overwritten_independently(spark, out):
    table = out.table("sales 2021")
    table.replace(
        make_monthly_df(spark, (MAY, 1), (JUNE, 2), (None, 3)), "month", note="kept"
    )
    may_files = table.read_partitions("month", [MAY]).inputFiles()
    table.replace_partitions(
        make_monthly_df(spark, (JUNE, 20)), "month", receipt="load 2/3"
    )

    reopened = out.table("sales 2021")
    assert_same_rows(reopened.read().collect(), [(MAY, 1), (JUNE, 20), (None, 3)])
    assert reopened.read_partitions("month", [MAY]).inputFiles() == may_files
    assert reopened.read_partitions("month", [date(1999, 1, 1)]).isEmpty()
    assert reopened.properties == {"note": "kept"}
    assert reopened.has_receipt("load 2/3")


def test_empty_partitioned_table_preserves_parquet_schema(spark, out):
    assert out.publish("sales", make_monthly_df(spark), "month").isEmpty()
    assert spark.read.parquet(f"{out.location}/sales").columns == ["month", "amount"]


@pytest.mark.parametrize("whole, moves", [(True, 1), (True, 2), (False, 2), (False, 5)])
def test_next_run_completes_interrupted_commit(spark, out, whole, moves):
    table = out.table("sales")
    original_move = Folder.move_to
    allowed_moves = iter(range(moves))
    table.replace(make_monthly_df(spark, (MAY, 1), (JUNE, 2)), "month")

    def move_or_fail(folder, target):
        if next(allowed_moves, None) is None:
            raise OSError("simulated stop")
        original_move(folder, target)

    rows = [(MAY, 10), (JUNE, 20)]
    write = table.replace if whole else table.replace_partitions
    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
        OSError, match="stop"
    ):
        write(make_monthly_df(spark, *rows), "month", receipt="load")
    assert_same_rows(
        table.create_if_absent("month date, amount int").read().collect(), rows
    )


@pytest.mark.parametrize("whole, moves", [(True, 1), (True, 2), (False, 3), (False, 6)])
def test_partial_move_is_not_treated_as_committed(spark, out, whole, moves):
    table = out.table("sales")
    original_move = Folder.move_to
    allowed_moves = iter(range(moves))
    table.replace(
        make_monthly_df(spark, *[(MAY, 1), (JUNE, 2)] * 3).repartition(3), "month"
    )

    def move_or_fail_midway(folder, target):
        if next(allowed_moves, None) is not None:
            return original_move(folder, target)
        source_file = next(Path(folder.location).rglob("*.parquet"))
        target_file = Path(target.location) / source_file.relative_to(folder.location)
        target_file.parent.mkdir(parents=True)
        shutil.copy(source_file, target_file)
        raise OSError("simulated stop")

    rows = [(month, amount) for month in (MAY, JUNE) for amount in range(10, 16)]
    write = table.replace if whole else table.replace_partitions
    with patch.object(Folder, "move_to", move_or_fail_midway), pytest.raises(
        OSError, match="stop"
    ):
        write(make_monthly_df(spark, *rows).repartition(3), "month", receipt="load")
    assert not table.has_receipt("load")
    with pytest.raises(FileNotFoundError, match="no complete table"):
        read_table(spark, out.location, "sales")
    table.finish_moves()
    assert_same_rows(read_table(spark, out.location, "sales").collect(), rows)


def test_new_table_is_written_in_place_and_unreadable_until_complete(spark, out):
    sales = make_monthly_df(spark, (MAY, 1)).repartition(1)
    with patch.object(Folder, "move_to", side_effect=AssertionError("moved")):
        assert out.publish("first", sales).collect() == [(MAY, 1)]
    with pytest.raises(PySparkException, match="disk full"):
        out.publish(
            "sales", sales.withColumn("amount", raise_error("disk full").cast("int"))
        )
    with pytest.raises(FileNotFoundError, match="no complete table"):
        read_table(spark, out.location, "sales")
    assert out.publish("sales", sales).collect() == [(MAY, 1)]


def test_publish_does_not_overwrite_unmanaged_directory(spark, out):
    make_monthly_df(spark, (MAY, 1)).write.parquet(f"{out.location}/sales")
    with pytest.raises(FileExistsError, match="other than a published table"):
        out.publish("sales", make_monthly_df(spark, (MAY, 2)))
    assert spark.read.parquet(f"{out.location}/sales").collect() == [(MAY, 1)]


def test_create_if_absent_rejects_mismatched_properties(out):
    out.table("status").create_if_absent("user string", days=7)
    assert out.table("status").create_if_absent("user string", days=7).read().isEmpty()
    with pytest.raises(ValueError, match="was started with"):
        out.table("status").create_if_absent("user string", days=14)


def test_last_report_returns_latest_run(out):
    for run in range(1, 12):
        out.report("job", run=run, day=MAY, city="Зорёвец")
        assert out.last_report("job") == {
            "run": run,
            "day": "2021-05-01",
            "city": "Зорёвец",
        }


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, fits_one_task = materialize_sized(spark.range(7))
    assert fits_one_task
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark, spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    dfs = [materialize(spark.range(3))]
    with scratch_scope(spark):
        dfs.append(materialize(dfs[0]))
    dfs.append(materialize(dfs[0]))
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in dfs]
    assert [file.exists() for file in files] == [True, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
