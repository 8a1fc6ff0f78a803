"""Byte-level BPE for a whole corpus: encoding texts to token ids, and decoding ids.

Texts are cut into pieces; every distinct piece of the corpus is encoded once,
wherever it occurs, and its ids are put back by position.  Decoding looks up
each id in the table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import read_documents, whole_texts
from fencepost.llm.token_counts import PIECES
from fencepost.llm.word_exchange import Ragged, looked_up, numbered_pieces, numbered_texts, rebuild_texts

#: Token ids in one output batch, give or take a document.
BATCH = 2_000_000


@cache
def token_ranks(listed: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, listed.splitlines()) if token}


@cache
def token_table(listed: bytes) -> Ragged:
    """The bytes of each token id."""
    ranks = token_ranks(listed)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return Ragged.of(table)


def encode_piece(piece: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Token ids of one piece: the neighbours that make the lowest-ranked token merge first."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    size = len(piece)
    after = list(range(1, size + 2))
    before = list(range(-1, size))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if middle < 0 or middle >= size or after[middle] != end:
            continue  # one of the two has merged since
        after[start], after[middle] = end, -1
        if end < size:
            before[end] = start
            if (then := after[end]) - start <= longest and (rank := ranks.get(piece[start:then])) is not None:
                heapq.heappush(heap, (rank, start, then))
        if (first := before[start]) >= 0 and end - first <= longest and (rank := ranks.get(piece[first:end])) is not None:
            heapq.heappush(heap, (rank, first, end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def token_batches(doc_ids: pa.ChunkedArray, lengths: np.ndarray, sequence: np.ndarray, found: Ragged, _: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids`` of one block's documents, some at a time."""
    ids, ends = doc_ids.combine_chunks(), np.cumsum(lengths)
    first = at = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(ends, at + BATCH, side="right")))
        tokens = found.take(sequence[at:ends[last - 1]])
        starts = tokens.starts[np.concatenate([[0], ends[first:last] - at])].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [ids[first:last], pa.ListArray.from_arrays(starts, tokens.values)], ["doc_id", "ids"])
        first, at = last, int(ends[last - 1])


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``: the token ids of its text, without special tokens.

    ``ranks_path`` names a file of ``base64 rank`` lines, which the driver reads.
    Strings that look like special tokens are ordinary text.  A missing or empty
    text has no ids; repeated rows each get their row; other columns of ``docs``
    are not read.  ``doc_id`` is a whole number; other ids become null or fail, as
    the session casts them.  ``docs`` is read twice and must keep its order, as a
    written table does.
    """
    with open(ranks_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    cut = regex.compile(PIECES).findall

    def look_up(pieces: list[str]) -> list[list[int]]:
        ranks = token_ranks(sent.value)
        longest = max(map(len, ranks))
        return [encode_piece(piece.encode(), ranks, longest) for piece in pieces]

    rows = whole_texts(docs).select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("counted"))
    pieces = numbered_pieces(rows, cut).select("block", "number", "piece")
    # Sorted, so that equal pieces are neighbours.
    answers = pieces.repartition("piece").sortWithinPartitions("piece").select(
        "block", "number", looked_up("piece", look_up).alias("ids"), F.lit(0).cast("long").alias("total"))
    return rebuild_texts(numbered_texts(rows, cut), answers, token_batches, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for (null where ``ids`` is).

    The table of token bytes has one row per token of the vocabulary, so every
    worker gets a copy and joins by position.
    """
    with open(ranks_path, "rb") as file:
        sent = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(sent.value)
        for batch in batches:
            yield pa.array([
                table.take(ids.values.to_numpy()).values.astype(np.uint8).tobytes() if ids.is_valid else None for ids in batch], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of each document and digests of the ids and of the text they decode to."""
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and decoded text, by the ranks in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(read_documents(spark, data_dir), path).drop("ids")
