"""Camera frames in Spark's image layout, and distributed face inference.

Frames arrive as the image struct (origin, height, width, nChannels, mode,
data) with row-major pixels in BGR order.  Channels are reordered by array
slices, in Arrow batches that Spark keeps below a size in bytes.  Face detection and encoding need a model: the caller supplies one, and
``detect_faces`` runs it with ``mapInPandas``, loading it once per task, in
the same pass that reads the pixels, so pixels are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fencepost.operators.sequence import number_within


def image_scan(spark, path: str, drop_invalid: bool = True) -> DataFrame:
    """Load a folder of image files as ``image_id`` (the file name) and the
    image struct, decoded by Spark's image source (BGR bytes)."""
    df = spark.read.format("image").option("dropInvalid", drop_invalid).load(path)
    name = F.regexp_extract(F.col("image.origin"), r"([^/]+?)(\.[^./]*)?$", 1)
    return df.select(name.alias("image_id"), "image")


def decodable(image: str = "image") -> Column:
    """Positive height, width and channels, and data of exactly that many bytes."""
    h, w, c = (F.col(f"{image}.height"), F.col(f"{image}.width"),
               F.col(f"{image}.nChannels"))
    size = h.cast("long") * w.cast("long") * c.cast("long")
    return ((h > 0) & (w > 0) & (c > 0) & F.col(f"{image}.data").isNotNull()
            & (F.octet_length(F.col(f"{image}.data")) == size))


@F.pandas_udf(T.BinaryType())
def _rgb_bytes(data: pd.Series, channels: pd.Series) -> pd.Series:
    def rewritten(pixels: bytes | None, c: float) -> bytes | None:
        if pixels is None or c not in (1, 3, 4) or len(pixels) % c:
            return None
        rows = np.frombuffer(pixels, np.uint8).reshape(-1, int(c))
        return (rows.repeat(3, axis=1) if c == 1 else rows[:, 2::-1]).tobytes()

    return pd.Series([rewritten(*image) for image in zip(data, channels)], dtype=object)


def to_rgb(image: str = "image") -> Column:
    """Pixels as RGB bytes: BGR reversed per pixel, grey repeated three times,
    BGRA with alpha dropped and reversed.  NULL for other channel counts."""
    return _rgb_bytes(F.col(f"{image}.data"), F.col(f"{image}.nChannels"))


def number_frames(frames: DataFrame, camera: str = "camera_id", time: str = "captured_at",
                  out: str = "frame_number") -> DataFrame:
    """Number each camera's frames from 1 by capture time, then image_id;
    frames with no capture time come last.  Balanced for a busy camera: the
    numbering is done per capture hour with running offsets."""
    order = [F.col(time).asc_nulls_last(), F.col("image_id")]
    numbered = number_within(frames, [camera], order, F.date_trunc("hour", F.col(time)), out)
    return numbered.withColumn(out, F.col(out).cast("int"))


FACE_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("face_idx", T.IntegerType()),
    T.StructField("top", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("bottom", T.IntegerType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

# A detector takes an RGB image (height x width x 3 uint8) and returns boxes
# (top, right, bottom, left); an encoder takes the image and the boxes and
# returns one embedding per box.  A factory builds both once per task.
Detector = Callable[[np.ndarray], list[tuple[int, int, int, int]]]
Encoder = Callable[[np.ndarray, list[tuple[int, int, int, int]]], list[list[float]]]


def detect_faces(frames: DataFrame, model_factory: Callable[[], tuple[Detector, Encoder]]
                 ) -> DataFrame:
    """One row per face found by the caller's model in each decodable frame.

    Input needs ``image_id``, ``height``, ``width`` and ``rgb`` (as made by
    ``to_rgb``).  Boxes and embeddings come out in the detector's order.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector, encoder = model_factory()
        for pdf in batches:
            out = []
            for image_id, h, w, rgb in zip(pdf["image_id"], pdf["height"], pdf["width"],
                                           pdf["rgb"]):
                pixels = np.frombuffer(rgb, dtype=np.uint8).reshape(int(h), int(w), 3)
                boxes = detector(pixels)
                embeddings = encoder(pixels, boxes) if boxes else []
                for i, (box, emb) in enumerate(zip(boxes, embeddings)):
                    top, right, bottom, left = (int(v) for v in box)
                    out.append((image_id, i, top, right, bottom, left,
                                [float(x) for x in emb]))
            yield pd.DataFrame(out, columns=FACE_SCHEMA.fieldNames())

    return frames.select("image_id", "height", "width", "rgb").mapInPandas(run, FACE_SCHEMA)
