"""Tests for published tables and scratch directories."""

import random
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deedbook.operators.constraints import ConstraintError, Constraints
from deedbook.sources import scratch
from deedbook.sources.filesystem import Location
from deedbook.sources.formats import CSV
from deedbook.sources.table import Table
from deedbook.threads import run_concurrently
from tests.support import create_df, collect_sorted_tuples


@pytest.fixture
def numbers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "my numbers"))
    table.replace(spark.range(3))
    return table


def test_replace_accepts_query_on_same_table(numbers):
    original_df = numbers.read()
    assert (
        numbers.replace(original_df.selectExpr("id + 10 AS id").where("id > 10")).rows
        == 2
    )
    assert collect_sorted_tuples(numbers.read()) == [(11,), (12,)]
    assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,)]
    assert len(numbers.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, numbers):
    with pytest.raises(Exception, match="disk full"):
        numbers.replace(
            spark.range(9).select(
                F.expr("if(id < 8, id, raise_error('disk full')) AS id")
            )
        )
    assert collect_sorted_tuples(numbers.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("write", ["replace", "append", "adopt"])
def test_persisted_constraints_are_enforced_on_every_write(spark, tmp_path, write):
    Table(
        spark, str(tmp_path / "table"), constraints=Constraints(("id",), unique="id")
    ).replace(spark.range(3))
    table = Table(spark, str(tmp_path / "table"))
    invalid_data = scratch.write_scratch(
        create_df(spark, [(7,), (7,), (7,), (None,)], "id bigint")
    )
    with pytest.raises(
        ConstraintError, match=r"not_null\(id\) in 1 row.*unique\(id\) in 2 row"
    ) as exc_info:
        getattr(table, write)(
            invalid_data.folder if write == "adopt" else invalid_data.read()
        )
    assert (exc_info.value.null_rows, exc_info.value.repeated_keys) == (1, 1)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_append_enforces_unique_constraint_after_truncate(spark, tmp_path):
    Table(spark, str(tmp_path / "table"), constraints=Constraints(unique="id")).replace(
        spark.range(3)
    )
    table = Table(spark, str(tmp_path / "table"))
    table.truncate()
    table.append(spark.range(3))
    with pytest.raises(ConstraintError, match="unique"):
        table.append(spark.range(2, 5))
    assert (
        table.append(create_df(spark, [(None,), (None,), (3,)], "id bigint")).rows == 3
    )


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_append_validates_against_only_potentially_conflicting_rows(
    spark, tmp_path, key
):
    def create_range_df(*bounds):
        return spark.range(*bounds, numPartitions=1).selectExpr(
            f"{key} AS `the.key`", "xxhash64(id) AS noise"
        )

    table = Table(
        spark,
        str(tmp_path / "table"),
        constraints=Constraints(("noise",), unique="the.key"),
    )
    table.replace(create_range_df(0, 100_000))
    with mock.patch.object(
        Constraints, "enforce", autospec=True, side_effect=Constraints.enforce
    ) as enforce_spy:
        with pytest.raises(
            ConstraintError, match=r"unique\(the.key\) in 2 row"
        ) as exc_info:
            table.append(create_range_df(99_998, 100_003))
        for _ in range(2):
            table.append(create_range_df(100_000, 100_003), "monday")
        table.append(create_range_df(0, 0))
    assert [call.args[1].count() for call in enforce_spy.call_args_list] == [
        5 + 2,
        3,
        3,
        0,
    ]
    assert (exc_info.value.repeated_keys, table.read().count()) == (2, 100_003)


def test_append_overwrites_part_with_same_name(spark, numbers):
    numbers.append(spark.range(5, 7), "monday")
    numbers.append(spark.range(5, 6).selectExpr("'new' AS label", "id"), "monday")
    assert collect_sorted_tuples(numbers.read()) == [
        (0, None),
        (1, None),
        (2, None),
        (5, "new"),
    ]


def test_publish_rejects_stale_pointer(spark, numbers):
    stale_pointer = numbers.pointer()
    numbers.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        numbers.publish(stale_pointer, stale_pointer)
    assert collect_sorted_tuples(numbers.read()) == [(0,)]


def test_truncate_preserves_schema_and_external_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    table = Table(spark, str(tmp_path / "table"))
    table.adopt(str(tmp_path / "source"))
    table.truncate()
    assert (table.read().columns, table.read().count()) == (["id"], 0)
    assert spark.read.parquet(str(tmp_path / "source")).count() == 3


def test_copied_table_reads_its_own_files(spark, numbers, tmp_path):
    copied_df = Table(
        spark, str(shutil.copytree(numbers.path, tmp_path / "copy"))
    ).read()
    assert copied_df.count() == 3
    assert all("/copy/" in file for file in copied_df.inputFiles())


def test_reading_missing_table_without_schema_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "missing")).read()


def test_csv_round_trip_is_exact(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        *'a,"\\\n\r \t#\x00\x1f\x85\ufeff',
        "\r\n",
        '""',
        "مصر",
        "None",
        "N/A",
        "null",
    ]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randrange(4))) or None

    rows = [(generate_text(), generate_text()) for _ in range(3000)] + [
        ("a", "b"),
        ("x" * 100_000, None),
    ]
    table = Table(spark, str(tmp_path / "export"), file_format=CSV)
    table.replace(create_df(spark, [("gone", "gone")], "a string, b string"))
    table.replace(create_df(spark, rows, "a string, b string"))
    table.append(create_df(spark, [("", "last")], "a string, b string"))
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        create_df(spark, [*rows, (None, "last")], "a string, b string")
    )
    assert all(
        file.read_bytes().startswith(b'"a","b"\n')
        for file in Path(table.path).rglob("*.csv")
    )


def test_csv_preserves_declared_types(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (2**62, 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 123_456), True),
    ]
    table = Table(spark, str(tmp_path / "typed"), file_format=CSV)
    assert (
        collect_sorted_tuples(
            table.replace(
                create_df(spark, rows, "a bigint, b double, c timestamp_ntz, d boolean")
            ).read()
        )
        == rows
    )


def test_table_has_single_pointer_to_plain_parquet_directory(spark, numbers):
    for row_count in (4, 5):
        numbers.replace(spark.range(row_count))
    assert sorted(path.name for path in Path(numbers.path).iterdir()) == [
        "data",
        "pointer.json",
    ]
    (data_dir,) = numbers.pointer().folders.values()
    assert pq.read_table(data_dir).num_rows == 5


def test_pointer_updates_are_atomic_for_concurrent_readers(spark, numbers):
    def publish_updates():
        for step in range(100):
            numbers.publish(
                base_pointer := numbers.pointer(), base_pointer.advanced({"step": step})
            )

    _, observed_states = run_concurrently(
        spark, publish_updates, lambda: [numbers.pointer().state for _ in range(300)]
    )
    assert set(observed_states) == {numbers.pointer().state}


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert checkpoint_dir in scratch.create_scratch_dir(spark, "test")


def test_cleanup_removes_only_owned_temporary_directories(spark, tmp_path):
    with scratch.temporary_dir(spark, "test") as temp_dir:
        spark.range(1).write.parquet(f"{temp_dir}/rows")
    assert not Location(spark, temp_dir).exists()
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).created_for_now():
        pass
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_own()
    assert tmp_path.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
