"""Sources: image files, CSV exports and feed time stamps."""

import datetime
import os
import struct
import tempfile
import zlib

from pyspark.sql import functions as F

from fencepost.functions.scalar import epoch_millis, millis_to_timestamp
from fencepost.operators import images as im
from fencepost.sources.tables import SENSOR_HISTORY_SCHEMA, csv_scan, read_table


def _png(path, width, height, rgb_rows):
    """Write a tiny RGB PNG (made up for the test) with the standard library."""
    def chunk(kind, data):
        body = kind + data
        return struct.pack(">I", len(data)) + body + struct.pack(">I", zlib.crc32(body))
    raw = b"".join(b"\x00" + bytes(row) for row in rgb_rows)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header)
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_image_scan_is_bgr_and_rgb_reverses(spark):
    folder = tempfile.mkdtemp(prefix="img-")
    _png(os.path.join(folder, "cam-a-1.png"), 1, 1, [[10, 20, 30]])
    _png(os.path.join(folder, "cam-a-2.png"), 2, 1, [[1, 2, 3, 4, 5, 6]])
    with open(os.path.join(folder, "broken.png"), "wb") as f:
        f.write(b"not an image")
    frames = im.image_scan(spark, folder)
    got = {r["image_id"]: r for r in frames.select(
        "image_id", F.col("image.data").alias("data"), im.to_rgb().alias("rgb")).collect()}
    assert set(got) == {"cam-a-1", "cam-a-2"}
    assert bytes(got["cam-a-1"]["data"]) == bytes([30, 20, 10])
    assert bytes(got["cam-a-1"]["rgb"]) == bytes([10, 20, 30])
    assert bytes(got["cam-a-2"]["rgb"]) == bytes([1, 2, 3, 4, 5, 6])


def test_csv_export_round_trip(spark, odd):
    table = read_table(spark, odd, "sensor_history")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "history")
    (table.write.option("header", True).option("nullValue", "NULL")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    back = csv_scan(spark, folder, SENSOR_HISTORY_SCHEMA, nullValue="NULL")
    assert back.schema == SENSOR_HISTORY_SCHEMA
    assert dict(back.dtypes)["time"] == "string"
    assert table.exceptAll(back).count() == 0 and back.exceptAll(table).count() == 0


def test_epoch_millis_round_trip(spark):
    df = spark.createDataFrame([(datetime.datetime(2026, 3, 2, 12, 0, 5, 700000),)], "ts timestamp")
    row = df.select(epoch_millis(F.col("ts")).alias("ms")).select(
        "ms", millis_to_timestamp(F.col("ms")).alias("back")).first()
    assert row["ms"] == 1772452805000
    assert row["back"] == datetime.datetime(2026, 3, 2, 12, 0, 5)
