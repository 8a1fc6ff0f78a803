"""What the corpus operators share: whole texts, and splits of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line ends, vertical tab, form feed.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a missing text as the empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def remainder(doc_id: Column | str, parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by the CRC-32 of its id (a missing id: of ``''``)."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"),
                      F.lit(""))
    return F.crc32(text.cast("binary")) % parts
