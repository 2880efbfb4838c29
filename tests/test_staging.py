"""Test staging view registration. The query tests compare each view's output with its reference SQL."""

from __future__ import annotations

import pytest

from tests.builders import day, energy, make_df, values, write_tables
from tests.expectations import assert_same_table
from tremorline.plans.staging import (
    VIEWS,
    build_staging,
    register_staging,
    stage_energy,
)
from tremorline.schemas import RAW_ENERGY, RAW_TABLES, STRING, TableSpec
from tremorline.storage.warehouse import TableError, Warehouse


@pytest.fixture(autouse=True)
def empty_raw_layer(warehouse):
    write_tables(warehouse.root.path, dict.fromkeys(RAW_TABLES, ()))


def test_views_read_raw_files_and_are_replaced_on_rebuild(spark, warehouse):
    build_staging(warehouse)
    assert all(spark.table(view.name).isEmpty() for view in VIEWS)

    write_tables(
        warehouse.root.path,
        {RAW_ENERGY: [energy("", 1.0), energy("", None, pipeline_date=day(1))]},
    )
    stats_by_view = {
        name: tuple(stats) for name, *stats in values(build_staging(warehouse))
    }
    assert stats_by_view == {view.name: (0, 0, None) for view in VIEWS} | {
        "stg_energy_data": (2, 1, day())
    }
    assert values(spark.sql("SELECT metric_value FROM stg_energy_data")) == [(1.0,)]
    assert (
        spark.table("stg_energy_data").inputFiles()
        == warehouse.read(RAW_ENERGY).inputFiles()
    )


def test_build_fails_when_source_lacks_required_column(warehouse):
    write_tables(
        warehouse.root.path,
        {TableSpec(RAW_ENERGY.name, {"series_id": STRING}): [{"series_id": "STOCKS"}]},
    )
    with pytest.raises(TableError, match="raw_energy_data lacks the columns .*'value'"):
        build_staging(warehouse)


def test_catalog_view_reflects_new_loads_without_rebuild(
    spark, tmp_path, clean_catalog
):
    lake = Warehouse(spark, tmp_path / "lake")
    lake.open(RAW_ENERGY).create()
    view_name = stage_energy.register(lake)
    assert spark.table(view_name).isEmpty()
    lake.open(RAW_ENERGY).append(
        make_df(
            spark, RAW_ENERGY, [energy("", 1.0), energy("", 2.0, pipeline_date=day(1))]
        )
    )
    assert values(spark.table(view_name), "metric_value") == [1.0, 2.0]

    other_session = spark.newSession()
    Warehouse(other_session, tmp_path / "lake").open(RAW_ENERGY).replace(
        make_df(other_session, RAW_ENERGY, [energy("", 3.0)])
    )
    for _ in range(2):
        assert values(
            spark.newSession().table(view_name), "metric_value", "pipeline_date"
        ) == [(2.0, day(1)), (3.0, day())]
        stage_energy.register(lake)
    with pytest.raises(TableError, match="raw.raw_energy_data is already in use"):
        stage_energy.register(lake.sandbox(RAW_ENERGY))


def test_catalog_views_match_dataframe_transforms(spark, data_root, clean_catalog):
    sample_warehouse = Warehouse(spark, f"{data_root}/sf0.001")
    for view, name in zip(VIEWS, register_staging(sample_warehouse)):
        assert_same_table(
            spark.newSession().table(name).toArrow(),
            view(sample_warehouse.read(view.source)).toArrow(),
        )
