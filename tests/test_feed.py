import pytest
from pyspark.sql import functions as F

from cardwatch.functions.numeric import parse_decimal
from cardwatch.plans import feed as P
from cardwatch.plans import feed_sql as Q
from cardwatch.sources import feed
from tests.sql_check import assert_same

CASES = [
    (P.feed_rows, Q.STREAM_CSV_SOURCE_SQL),
    (P.feed_validation, Q.FEED_VALIDATION_SQL),
    (P.coerce_numeric, Q.COERCE_NUMERIC_SQL),
    (P.csv_scan, Q.CSV_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_filters_on_typed_rows_do_not_parse_cells_again(spark, capsys):
    lines = spark.createDataFrame([("a", 1, ",".join(["1.0"] * 31))], "file_name string, line_no int, line string")
    rows = feed.complete_features(feed.parsed_lines(lines).select("file_name", *feed.typed_columns(F.col("values"))))
    assert rows.count() == 1
    rows.explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_numbers_may_have_white_space_around_them(spark):
    cells = {" +1.5e1\t": 15.0, "\r\n.5 ": 0.5, "-0": 0.0, "": None, " ": None, "1 2": None, "1d": None, "NaN": None, "\uff11": None, "\u00a01": None}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", parse_decimal("cell").alias("value"))
    assert {r.cell: r.value for r in rows.collect()} == cells
