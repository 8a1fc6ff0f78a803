"""Exact token counts of byte-level BPE without producing token ids.

Each piece of the pre-tokenizer is merged on its own: its symbols form a linked
list, the mergeable neighbours a heap ordered by merge rank.  The lowest-ranked
pair is popped and merged until none is left, so a piece has as many tokens as
it had symbols, less the merges done.  Texts never leave their partition; each
worker remembers the counts of the pieces it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import read_documents, whole_texts

#: How byte-level BPE cuts a text before merging.  White space is named by its
#: Unicode property, which is what the tokenizer libraries mean by it.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Pieces whose counts one worker remembers before it starts over.
REMEMBERED = 400_000
#: Pieces longer than this are counted but not remembered.
LONGEST_KEPT = 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    rest = (b for b in range(256) if b not in letters)
    letters |= {b: chr(256 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class PieceCounter(dict):
    """Token counts by piece; a piece not seen before is merged."""

    def __init__(self, merges: list, vocabulary: dict[str, int]):
        super().__init__()
        self.first = [vocabulary[c] for c in byte_letters()]
        self.ranks: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = (rank, vocabulary[left + right])

    def __missing__(self, piece: str) -> int:
        count = self.merged_length(piece.encode())
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merged_length(self, piece: bytes) -> int:
        first, ranks = self.first, self.ranks
        symbol = [first[b] for b in piece]
        size = count = len(symbol)
        if size < 2:
            return size
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            if found := ranks.get(symbol[i] << 32 | symbol[i + 1]):
                heap.append((found[0], i, symbol[i], symbol[i + 1], found[1]))
        heapq.heapify(heap)
        while heap:
            _, i, left, right, joined = heapq.heappop(heap)
            j = after[i]
            # A stale entry: one of its symbols has been merged since.
            if symbol[i] != left or j >= size or symbol[j] != right:
                continue
            symbol[i], symbol[j] = joined, -1
            count -= 1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if found := ranks.get(joined << 32 | symbol[k]):
                    heapq.heappush(heap, (found[0], i, joined, symbol[k], found[1]))
            h = before[i]
            if h >= 0 and (found := ranks.get(symbol[h] << 32 | joined)):
                heapq.heappush(heap, (found[0], h, symbol[h], joined, found[1]))
        return count


class TextCounter:
    """Counts the tokens of a text under a tokenizer's JSON description.

    Strings that the description marks as special stand for one token each, as
    in the tokenizer library.
    """

    def __init__(self, description: str):
        parsed = json.loads(description)
        self.pieces = PieceCounter(parsed["model"]["merges"], parsed["model"]["vocab"])
        special = [t["content"] for t in parsed.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.cut = regex.compile(PIECES).findall

    def __call__(self, text: str) -> int:
        known, cut = self.pieces.__getitem__, self.cut
        if self.special is None or not self.special.search(text):
            return sum(map(known, cut(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(known, cut(part))) for part in parts)


@cache
def text_counter(description: str) -> TextCounter:
    return TextCounter(description)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer_path`` names a byte-level BPE description in the JSON format of
    the tokenizers library; the driver reads it and sends it to the workers.
    A missing text counts as the empty one (0 tokens); repeated rows each get
    their row; other columns of ``docs`` are not read.  ``over_limit`` tells
    whether a text has more than ``limit`` tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = text_counter(sent.value)
        for batch in batches:
            yield pa.array((counter(text.as_py()) for text in batch), pa.int64())

    return (whole_texts(docs)
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, by the byte-level BPE in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_documents(spark, data_dir), path)
