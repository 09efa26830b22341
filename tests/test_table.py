"""Tests for the Table sink."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sellerbooks.filesystem import Folder
from sellerbooks.sinks.table import Table
from tests.compare import assert_rows_equal


def rows(spark, values_sql):
    return spark.sql(
        f"SELECT string(key) AS key, value FROM VALUES {values_sql} AS t(key, value)"
    )


def test_round_trip_preserves_partition_values_and_column_order(spark, tmp_path):
    Table(spark, str(tmp_path), partition_by=["key"]).publish(
        rows(spark, "('007', 1), ('', 2), ('a/b=c %41', 3)")
    )
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(), [("007", 1), ("", 2), ("a/b=c %41", 3)]
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    stored_df = Table(spark, str(tmp_path), partition_by=["key"]).replace(
        rows(spark, "('a', 1)").filter("value > 1")
    )
    assert (stored_df.dtypes, stored_df.count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )


def test_uncommitted_write_is_not_visible_and_no_files_are_deleted(
    spark, tmp_path, stop_before_commit
):
    table = Table(spark, f"{tmp_path}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot_df = table.replace(rows(spark, "('a', 1)"))
    with stop_before_commit("table"):
        table.publish(rows(spark, "('b', 2)"))
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.superseded() == []

    assert_rows_equal(table.replace(rows(spark, "('c', 3)")), [("c", 3)])
    assert_rows_equal(first_snapshot_df, [("a", 1)])
    assert [Path(path).exists() for path in table.superseded()] == [True, True]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["key"], compact_after=2)
    table.upsert(
        rows(spark, "('a', 1), ('a', 2), ('b', 3), ('c', 4), (NULL, 5)"), batch_id=0
    )
    table.upsert(
        rows(spark, "('a', 6), (NULL, 7)"),
        cleared=rows(spark, "('a', 0), ('b', 0), ('c', 0)"),
        batch_id=1,
    )
    table.upsert(rows(spark, "('c', 8)"), batch_id=2)
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(), [("a", 6), ("c", 8), (None, 7)]
    )

    table.upsert(rows(spark, "('d', 9)"))
    assert len(table.superseded()) == 3
    assert_rows_equal(table.read(where=F.col("key") > "a"), [("c", 8), ("d", 9)])
    assert table.has_batch(2) and not table.has_batch(3)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "第一")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "第一"


def get_active_parts(table, partition_value):
    return {
        path.split("/")[-3]
        for path in table.read().inputFiles()
        if f"/key={partition_value}/" in path
    }


def test_compaction_bounds_part_count_without_rewriting_other_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by=["key"], compact_after=2)
    table.append(rows(spark, "('old', -1), ('new', -1)"))
    original_parts = get_active_parts(table, "old")
    for batch_id in range(19):
        table.append(rows(spark, f"('new', {batch_id})"), batch_id=batch_id)
        assert len(get_active_parts(table, "new")) <= 3
    assert_rows_equal(table.read(), [("old", -1), *[("new", i) for i in range(-1, 19)]])
    assert len(get_active_parts(table, "new")) == 2
    assert get_active_parts(table, "old") == original_parts
    assert table.has_batch(18)
    assert [path for path in table.superseded() if min(original_parts) in path] == [
        f"{tmp_path}/{min(original_parts)}/key=new"
    ]


def test_deleted_key_stays_deleted_after_compaction(spark, tmp_path):
    table = Table(spark, str(tmp_path), keys=["key"], compact_after=2)
    for i in range(7):
        table.upsert(
            rows(spark, f"('k{i}', 0)"),
            cleared=rows(spark, "('k0', 0)") if i == 4 else None,
        )
    assert_rows_equal(table.read(), [(f"k{i}", 0) for i in range(1, 7)])


def test_compaction_drops_partition_when_all_keys_are_deleted(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), keys=["key"], partition_by=["key"], compact_after=1
    )
    table.upsert(rows(spark, "('gone', 1)"))
    table.upsert(
        rows(spark, "('gone', 1)").limit(0), cleared=rows(spark, "('gone', 0)")
    )
    table.upsert(rows(spark, "('new', 2)"))
    assert_rows_equal(table.read(), [("new", 2)])
    assert get_active_parts(table, "gone") == set()


def test_partition_overwrite_clears_target_partitions_without_new_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["key"])
    table.publish(rows(spark, "('kept', 1), ('a/b=c %41', 2), ('', 3), ('again', 4)"))
    table.publish_sections(rows(spark, "('again', 5)"), ["again", "a/b=c %41", ""])
    assert_rows_equal(table.read(), [("kept", 1), ("again", 5)])
