"""Long numbers, and tables that are merged into or written again.

All lines are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from fencepost.functions.scalar import parse_float
from fencepost.plans import feeds
from fencepost.sources.tables import READING_LINES_SCHEMA


def test_long_numbers_are_parsed(spark):
    texts = ["9" * 100_000, "1_" * 50_000 + "1", "0." + "1" * 100_000, "1__0", "_1", "1_", "1e_5", "1_.5", "1_000.5", "5.", ".5e3", "."]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r for r in rows.select("i", parse_float(F.col("t")).alias("v")).orderBy("i").collect()]
    for row, text in zip(found, texts):
        try:
            want = float(text)
        except ValueError:
            want = None
        assert row["v"] == want, text[:20]


def lines(spark, folder, stamps):
    at = datetime.datetime(2026, 3, 10)
    rows = [(i, "microwave", at + datetime.timedelta(days=7 * late), f"{ms},mw-001,zone-01,1.5") for i, ms, late in stamps]
    spark.createDataFrame(rows, READING_LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/reading_lines.parquet")
    return str(folder)


def test_merge_keeps_rows_without_a_usable_date(spark, tmp_path):
    """Stamps in milliseconds, microseconds and nanoseconds; the last two lie beyond any usable date."""
    stamps = [(1, 1773100800000, 0), (2, 1773100800000000, 0), (3, 1773100800000000000, 0),
              (4, 1773705600000000, 1), (5, 1773705600000000000, 1), (6, 1773705600000, 1)]
    folder = lines(spark, tmp_path, stamps)
    assert {r["line_no"] for r in feeds.readings_upsert(spark, folder).select("line_no").collect()} == {1, 2, 3, 4, 5, 6}


def test_ingest_again_on_less_input_leaves_nothing_behind(spark, tmp_path):
    out = f"{tmp_path}/out"
    folder = lines(spark, tmp_path / "a", [(i, 1773100800000 + i * 86_400_000, 0) for i in range(5)])
    assert feeds.reading_lines_ingest(spark, folder, out).count() == 5
    folder = lines(spark, tmp_path / "b", [(2, 1773100800000, 0)])
    assert [r["line_no"] for r in feeds.reading_lines_ingest(spark, folder, out).collect()] == [2]
