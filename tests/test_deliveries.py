"""CSV deliveries load as given, and broken lines are set aside."""

from pyspark.sql import types as T

from riskloom.sources.deliveries import LINE, load_delivery

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("note", T.StringType())])


def test_lines_that_do_not_fit_are_set_aside(spark, tmp_path):
    file = tmp_path / "delivery.csv"
    file.write_text('id,x,note\n1,1.5," a ""quoted"", text "\n2,,"two\nlines"\nbroken,,\n3,2,""\n4,many,é\n1,1.5," a ""quoted"", text "\n', encoding="utf-8")
    row = load_delivery(spark, [str(file)], SCHEMA, str(tmp_path / "out")).first()
    loaded = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/table")).collect()))
    assert loaded == [(1, 1.5, ' a "quoted", text ')] * 2 + [(2, None, "two\nlines"), (3, 2.0, None)]
    assert tuple(row) == (4, 2, 2, 2 * 18 + 9)
    assert sorted(r[LINE] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()) == ["4,many,é", "broken,,"]
