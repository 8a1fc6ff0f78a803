"""Prepare a document corpus for training a language model.

The stages run in order, each on what the one before kept: documents of poor
quality go, one document of each group of near duplicates stays, documents that
hold benchmark items go, personal data is replaced by its kind, and the texts
that are left become token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.bpe_codec import encode_and_decode
from fencepost.llm.decontamination import drop_contaminated
from fencepost.llm.near_duplicates import drop_near_duplicates
from fencepost.llm.personal_data import redact_documents
from fencepost.llm.quality import clean_documents
from fencepost.session import run_folder


def counted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with ``n_chars`` as long as its texts are now."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return counted(clean_documents(docs), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return counted(redact_documents(docs), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids by the rank file in ``TOKENIZER_DIR``, with digests of ids and decoded texts."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("personal data", redact_personal_data),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's rows for the ``documents`` table in ``sf_dir``; every stage's output is kept as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        written = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
