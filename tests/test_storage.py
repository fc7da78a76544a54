"""Warehouse tables, CSV folders and scratch storage."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_dataframe,
    collect_records,
    settings,
    values,
)
from tillroll.functions.dates import month_start
from tillroll.storage import files, scratch
from tillroll.storage.csv_folder import CsvFolder
from tillroll.storage.journal import Journal


@pytest.fixture
def rows(spark):
    return lambda values_by_id: make_dataframe(
        spark, "id string, value int", values_by_id.items()
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("core.things", key=["id"])


def collect_values_by_id(df):
    return collect_by_key(df, "id", "value")


def test_reading_unwritten_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_overwrite(table, rows):
    snapshot = table.replace(rows({"a": 1}))
    table.replace(rows({"b": 2}))
    assert collect_values_by_id(snapshot) == {"a": 1}
    assert collect_values_by_id(table.read()) == {"b": 2}


def test_failed_write_preserves_previous_version(spark, table, rows):
    table.replace(rows({"a": 1}))
    value_expr = when(col("id") < 99, 1).otherwise(raise_error("lost"))
    failing_df = spark.range(100).select(
        col("id").cast("string"), value_expr.alias("value")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert collect_values_by_id(table.read()) == {"a": 1}


def test_draft_is_hidden_until_published_and_stale_draft_is_rejected(table, rows):
    table.replace(rows({"a": 1}))
    first_draft = table.draft_upsert(rows({"b": 2}))
    second_draft = table.draft_replace(rows({"c": 3}))
    assert collect_values_by_id(table.read()) == {"a": 1}
    assert collect_values_by_id(first_draft.read()) == {"a": 1, "b": 2}
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert collect_values_by_id(table.read()) == {"a": 1, "b": 2}


def test_upsert_inserts_updates_and_deletes_rows(spark, warehouse, table, rows):
    table.upsert(rows({"kept": 0, "changed": 0, "removed": 0, "restored": 0, None: 0}))
    table.upsert(
        rows({"changed": 1, None: 1}),
        removing=rows({"removed": 0, "restored": 0, "changed": 0}),
    )
    table.upsert(rows({"added": 2, "restored": 2}))
    table.upsert(rows({"changed": None}))
    table.upsert(rows({}))

    expected = {"kept": 0, "changed": None, "restored": 2, "added": 2, None: 1}
    assert collect_values_by_id(table.read()) == expected
    warehouse.expose("core.things")
    assert collect_values_by_id(spark.table("core.things")) == expected


def test_upsert_moves_row_between_partitions(spark, warehouse):
    table = warehouse.table("core.dated", key=["id"], partition_by="month")
    table.replace(
        make_dataframe(
            spark, "month date, id string", [("2018-01-01", "a"), (None, "b")]
        )
    )
    table.upsert(make_dataframe(spark, "month date, id string", [("2018-02-01", "a")]))
    warehouse.expose("core.dated")
    for df in (table.read(), spark.table("core.dated")):
        assert df.columns == ["month", "id"]
        assert collect_by_key(df, "id", "month") == {"a": date(2018, 2, 1), "b": None}


def test_upsert_rejects_schema_mismatch(table, rows):
    table.replace(rows({"a": 1}))
    with pytest.raises(ValueError, match="value"):
        table.upsert(rows({"a": 1}).withColumn("value", lit("text")))


def test_append_keeps_duplicates_and_merges_metadata(warehouse, rows):
    log = warehouse.table("raw.log")
    log.append(rows({"a": 1}), {"first": 1})
    log.append(rows({"a": 1}), {"second": 2})
    assert values(log.read(), "id") == ["a", "a"]
    assert log.notes == {"first": 1, "second": 2}


def test_upsert_rewrites_and_supersedes_only_affected_partitions(spark, warehouse):
    def make_df(**dates_by_id):
        return make_dataframe(spark, "id string, day date", dates_by_id.items())

    table = warehouse.table("core.dated", ["id"], month_start("day"))
    table.replace(
        make_df(
            calm="2018-01-09",
            moved="2018-02-09",
            beside="2018-02-10",
            gone="2018-04-09",
            undated=None,
        )
    )
    table.upsert(make_df(moved="2018-03-09"), removing=make_df(gone=None))
    table.draft_replace(make_df(draft="2018-01-09"))
    assert values(table.read(), "id") == ["beside", "calm", "moved", "undated"]
    assert values(table.read_newest_partition(), "id") == ["moved"]
    assert values(spark.read.parquet(*table.superseded_folders()), "id") == [
        "beside",
        "gone",
        "moved",
    ]

    table.upsert(make_df(), removing=table.read())
    warehouse.expose("core.dated")
    assert (spark.table("core.dated").dtypes, table.read().count()) == (
        make_df().dtypes,
        0,
    )


def test_journal_returns_latest_record_for_any_record_count(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() is None
    for number in range(1, 19):
        journal.append({})
        assert journal.latest() == {"number": number}


def test_fingerprint_detects_part_file_rewritten_with_same_size(spark, tmp_path):
    part_file = tmp_path / "month=1" / "part"
    part_file.parent.mkdir()
    part_file.write_text("old")
    os.utime(part_file, (1, 1))
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    assert files.compute_fingerprint(spark, str(tmp_path)) == original_fingerprint
    part_file.write_text("new")
    assert files.compute_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_expose_all_registers_only_warehouse_tables(spark, warehouse, rows):
    warehouse.table("live.totals").replace(rows({"a": 1}))
    CsvFolder(spark, warehouse.path("exports", "totals")).replace(rows({"a": 1}))
    assert warehouse.table_names() == ["live.totals"]
    warehouse.expose_all()
    assert collect_values_by_id(spark.table("live.totals")) == {"a": 1}


def test_csv_round_trip_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    texts = [None, "", " ", '"', '""', 'a "b", c', "00123", "#x", "ã" * 3000]
    texts += ["tab\t", "two\nlines", "cr\r\nlf", "back\\slash\\"]
    source_df = make_dataframe(
        spark,
        "text string, moment timestamp_ntz, amount decimal(18,2), mean double, flag boolean",
        [(text, "2017-10-15 00:30:00.000001", "-0.10", 1 / 3, None) for text in texts],
    )
    folder = CsvFolder(spark, str(tmp_path / "export"))
    folder.replace(source_df.limit(1))
    folder.replace(source_df.repartition(3))
    assert_same_rows(collect_records(folder.read()), collect_records(source_df))
    part_files = list(Path(folder.folder).glob("*.csv"))
    assert len(part_files) == 3
    assert all(
        path.read_text(encoding="utf-8").startswith("text,moment,amount,mean,flag\n")
        for path in part_files
    )


def test_temporary_copies_use_shared_folder_and_cleanup_preserves_other_files(
    spark, rows, tmp_path
):
    unrelated_dir = tmp_path / "kept-by-someone-else"
    unrelated_dir.mkdir()
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_overrides), settings(
        spark, {scratch.SCRATCH_FOLDER_CONFIG_KEY: str(tmp_path)}
    ):
        with scratch.temporary_copies():
            materialized_df = scratch.materialize(rows({"a": 1}), "test")
            assert collect_values_by_id(materialized_df) == {"a": 1}
            assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert list(tmp_path.iterdir()) == [unrelated_dir]


def test_retained_result_is_readable_after_scratch_cleanup(rows):
    with scratch.temporary_copies() as retain:
        result = retain(scratch.materialize(rows({"a": 1}), "step"), "result")
    assert collect_values_by_id(result) == {"a": 1}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_shared_folder_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
