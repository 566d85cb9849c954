"""Reading CSV folders whose files differ in layout or whose text holds line breaks (values made up for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from incidentscope.sources import csv_files, csv_lines


def test_files_with_different_column_orders_bind_by_name(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("id,name,state\n1,Ann,CA\n")
    (tmp_path / "c.csv").write_text("state,id,name,note\nWA,2,Bob,x\n")
    rows = {r["id"]: (r["name"], r["state"], r["note"]) for r in csv_files.read_raw_csv(spark, str(tmp_path)).collect()}
    assert rows == {1: ("Ann", "CA", None), 2: ("Bob", "WA", "x")}


def test_text_with_line_breaks_reads_back_whole(spark, tmp_path):
    written = spark.createDataFrame([(1, "a\nb"), (2, 'q"\n,c'), (3, "plain")], "id long, name string")
    path = str(tmp_path / "out")
    csv_files.write_csv(written, path)
    back = csv_files.read_clean_csv(spark, path).select("id", "name")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, written.collect()))


def test_line_of_many_commas_is_tested_without_overflow(spark):
    line = spark.range(1).select(F.repeat(F.lit(","), 50_000).alias("line"))
    assert line.where(F.col("line").rlike(csv_lines._RECORD)).count() == 1
