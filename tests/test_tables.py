"""Catalog registration over table folders and literal-row relations."""

from fleetlake.schemas import TRUCK_DIMENSION
from fleetlake.session import new_work_dir
from fleetlake.sources.tables import register_table, rows_source, scan_if_exists


def test_register_table_is_idempotent(spark):
    path = new_work_dir(spark, "registered")
    # made-up truck row
    rows_source(spark, [("T1", "M", "X", 1, "D", "R", "P")], TRUCK_DIMENSION).write.parquet(path)
    name = register_table(spark, "fleet_test", "truck_details", path)
    assert register_table(spark, "fleet_test", "truck_details", path) == name
    assert spark.table(name).count() == 1


def test_rows_source_view_and_missing_table(spark):
    rows_source(spark, [(1, "a")], "n bigint, s string", view="literal_rows")
    assert spark.sql("SELECT count(*) FROM literal_rows").first()[0] == 1
    empty = scan_if_exists(spark, new_work_dir(spark, "never-written"), TRUCK_DIMENSION)
    assert empty.count() == 0 and empty.columns[0] == "truck_id"
