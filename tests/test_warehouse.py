"""Test each table write mode, including its behaviour on partial failure."""

from __future__ import annotations

import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import (
    list_data_files,
    day,
    make_df_from_tuples,
    values,
    write_tables,
)
from tremorline.schemas import DATE, DOUBLE, LONG, TableSpec
from tremorline.storage.warehouse import Table, TableError, conform_to_schema
from tremorline.storage.workspace import (
    materialize,
    recorded_steps,
    release,
    shared_folder,
)

SPEC = TableSpec("figures", {"day": DATE, "number": LONG}, ("day",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df_from_tuples(
        spark,
        "day date, number long",
        [(day(offset), number) for offset, number in pairs],
    )


@pytest.fixture
def table(warehouse, rows) -> Table:
    table = warehouse.open(SPEC)
    table.append(rows((0, 1), (1, 2), (2, 3)))
    return table


def with_runtime_failure(rows):
    """Return a DataFrame that can be planned and counted, but raises when ``number`` is evaluated."""
    return rows.repartition(2).withColumn(
        "number", when(col("number") < 0, 0).otherwise(raise_error("broken"))
    )


def test_conform_to_schema_reorders_and_casts_columns(spark):
    spec = TableSpec("figures", {"number": LONG, "value": DOUBLE})
    conformed_df = conform_to_schema(
        make_df_from_tuples(
            spark, "value double, number int", [(math.nan, 1), (0.5, 2)]
        ),
        spec,
    )
    assert conformed_df.dtypes == [("number", "bigint"), ("value", "double")]
    assert values(conformed_df) == [(1, None), (2, 0.5)]


def test_row_counts_use_parquet_footers_and_omit_empty_partitions(table, rows, capsys):
    table.replace(rows((2, None), (2, None), (3, 4)), [day(1)])
    with table.row_counts([day(n) for n in (0, 1, 2, 9)]) as counts_df:
        assert values(counts_df) == [(day(0), 1), (day(2), 2)]
        counts_df.explain("formatted")
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
    with table.row_counts([day(1)]) as empty_partition_df, table.row_counts(
        []
    ) as no_partitions_df:
        assert values(empty_partition_df) == values(no_partitions_df) == []


def test_append_rejects_schema_violations(spark, table):
    with pytest.raises(
        TableError, match=r"missing columns \['number'\], unknown columns \['amount'\]"
    ):
        table.append(make_df_from_tuples(spark, "day date, amount long", []))
    with pytest.raises(Exception, match="INVALID_COLUMN_OR_FIELD_DATA_TYPE"):
        table.append(make_df_from_tuples(spark, "day date, number string", []))
    with pytest.raises(Exception, match="day must not be null"):
        table.append(make_df_from_tuples(spark, "day date, number long", [(None, 1)]))
    assert values(table.read(), "number") == [1, 2, 3]


def test_errors_identify_missing_tables_and_columns(warehouse):
    with pytest.raises(TableError, match="table figures is missing"):
        warehouse.read(SPEC)
    write_tables(
        warehouse.root.path, {TableSpec("figures", {"day": DATE}): [{"day": day()}]}
    )
    with pytest.raises(TableError, match=r"lacks the columns \['number'\]"):
        warehouse.verify(SPEC)


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    warehouse, table, rows
):
    files_before = list_data_files(warehouse, SPEC, day(0))
    assert table.replace(rows((1, 20), (1, 20)), [day(1), day(2), day(3)]) == 2
    assert values(table.read(), "number") == [1, 20, 20]
    assert list_data_files(warehouse, SPEC, day(0)) == files_before


@pytest.mark.parametrize("write", [Table.replace, Table.rewrite])
def test_failed_write_preserves_existing_rows(table, rows, write):
    with pytest.raises(Exception, match="broken"):
        write(table, with_runtime_failure(rows((1, 20))), [day(1), day(2)])
    assert values(table.read(), "number") == [1, 2, 3]


def test_files_are_sorted_as_declared(warehouse, rows):
    spec = TableSpec("sorted", SPEC.columns, partition_by=("day",), sort_by=("number",))
    warehouse.open(spec).overwrite_partitions(rows((0, 3), (1, 9), (0, 1), (0, 2)))
    (file,) = list_data_files(warehouse, spec, day(0))
    assert pq.ParquetFile(file).read()["number"].to_pylist() == [1, 2, 3]


def test_append_missing_is_idempotent(table, rows):
    for _ in range(2):
        table.append_missing(rows((0, 1), (0, 4)), ["number"], [day(0)])
    assert values(table.read(), "number") == [1, 2, 3, 4]


def test_rewrite_interrupted_during_publish_is_completed_on_next_open(
    warehouse, table, rows, monkeypatch
):
    original_replace = Table.replace

    def clear_partition_and_fail(self, staged_df, partitions):
        original_replace(self, staged_df.limit(0), [day(1)])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", clear_partition_and_fail)
        table.rewrite(
            table.read([day(1)]).withColumn("number", col("number") * 10),
            [day(1), day(2)],
        )

    assert values(warehouse.open(SPEC).read(), "number") == [1, 20]
    table.append(rows((1, 5)))
    assert values(warehouse.open(SPEC).read(), "number") == [1, 5, 20]


def test_unpartitioned_rewrite_replaces_table_and_removes_staged_files(warehouse, rows):
    table = warehouse.open(TableSpec("whole", SPEC.columns))
    table.append(rows((0, 1), (1, 2)))
    table.rewrite(table.read().filter("number = 2"))
    assert values(table.read(), "number") == [2]
    assert not list(Path(warehouse.root.path).glob("_staged/whole/*"))


def test_materialize_writes_to_shared_folder(spark, rows):
    files = materialize(rows((0, 1))).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_recorded_steps_tracks_only_unreleased_steps_in_scope(rows):
    input_df = materialize(rows((0, 1)))
    with recorded_steps() as outer_steps:
        first_df = materialize(input_df)
        with recorded_steps() as inner_steps:
            release(materialize(first_df))
            second_df = materialize(first_df)
    result_df = materialize(second_df)
    assert (outer_steps, inner_steps) == ([first_df, second_df], [second_df])
    release(*outer_steps)
    assert result_df.collect() == input_df.collect()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_verify_skips_scan_when_all_columns_are_present(table, monkeypatch):
    monkeypatch.setattr(Table, "read", lambda *args: pytest.fail("the rows were read"))
    table.verify()


def test_verify_accepts_empty_table_with_any_schema(spark, warehouse):
    table = warehouse.open(SPEC)
    table.create()
    table.verify()
    spark.range(0).write.mode("append").parquet(table.location.path)
    table.verify()
