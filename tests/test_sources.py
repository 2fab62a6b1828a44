"""File and SQL sources, and labelled console output."""

import pytest

from tidepool.sinks.console import labelled
from tidepool.sources.database import query_view
from tidepool.sources.files import read_csv_readings, read_text_lines, register_csv_table


def test_csv_table_registered_for_sql(spark, tmp_path):
    # Readings made up for the test, in the headerless CSV layout.
    path = tmp_path / "readings.csv"
    path.write_text("sensor_1,1547718199,35.80018327300259\nsensor_6,1547718201,15.4\n"
                    "sensor_1,1547718205,1.0\n")
    register_csv_table(spark, "csv_readings", str(path))
    got = spark.sql("SELECT id, temperature FROM csv_readings WHERE id = 'sensor_1'").collect()
    assert sorted(tuple(r) for r in got) == [("sensor_1", 1.0), ("sensor_1", 35.80018327300259)]


def test_csv_readings_fail_fast_on_bad_lines(spark, tmp_path):
    # A malformed line made up for the test: the timestamp is not a number.
    path = tmp_path / "bad.csv"
    path.write_text("sensor_1,not-a-time,1.0\n")
    with pytest.raises(Exception):
        read_csv_readings(spark, str(path)).collect()


def test_text_lines_keep_every_line(spark, tmp_path):
    path = tmp_path / "t.txt"
    path.write_text("a b\n\n  c\n")
    assert [r.value for r in read_text_lines(spark, str(path)).collect()] == ["a b", "", "  c"]


def test_query_view_binds_parameters(spark):
    spark.createDataFrame([("a", 1.0), ("b", None)], "sensor STRING, temp DOUBLE") \
        .createOrReplaceTempView("temps_for_test")
    assert query_view(spark, "temps_for_test").count() == 2
    rows = query_view(spark, "temps_for_test", {"sensor": "b"}).collect()
    assert [tuple(r) for r in rows] == [("b", None)]


def test_labelled_output(spark):
    df = spark.createDataFrame([(1,)], "x INT")
    assert labelled(df, "high").columns == ["label", "x"]
    assert labelled(df, None).columns == ["x"]


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from tidepool import cli
    assert cli.main(["--list"]) == 0
    assert "hot_items_job" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert cli.main(["word_count_top_n", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
