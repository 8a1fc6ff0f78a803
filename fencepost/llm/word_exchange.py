"""Looking up every distinct piece of a corpus once, and putting the answers back in place.

Texts are cut into pieces in blocks of documents.  A block numbers its distinct
pieces: :func:`numbered_pieces` gives them, one row each, and :func:`numbered_texts`
gives the texts as sequences of these numbers.  The pieces are shuffled by what
they are and looked up; :func:`rebuild_texts` joins the answers to the texts of
their block, whose sequences put them in order.

A piece that occurs everywhere has one row per block, so no piece makes a task
hot.  Texts are cut twice, which is cheaper than keeping them on disk between
the two joins, and shuffled once.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in one block, give or take a document.
BLOCK = 20_000_000


class Ragged(NamedTuple):
    """Lists of numbers end to end; the i-th is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: list) -> Ragged:
        starts = np.zeros(len(lists) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=starts[1:])
        return cls(np.fromiter(itertools.chain.from_iterable(lists), np.int32, int(starts[-1])), starts)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> Ragged:
        sizes = [np.diff(chunk.offsets.to_numpy()) for chunk in column.chunks]
        values = [chunk.flatten().to_numpy() for chunk in column.chunks]
        return cls(np.concatenate([np.zeros(0, np.int32), *values]), np.cumsum(np.concatenate([[0], *sizes]), dtype=np.int64))

    def take(self, chosen: np.ndarray) -> Ragged:
        sizes = np.diff(self.starts)[chosen]
        starts = np.zeros(len(chosen) + 1, np.int64)
        np.cumsum(sizes, out=starts[1:])
        at = np.repeat(self.starts[chosen] - starts[:-1], sizes)
        at += np.arange(len(at))
        return Ragged(self.values[at], starts)


class Block(NamedTuple):
    """Some documents: their ids, whether they count, their pieces by number, and the distinct pieces."""

    name: int
    ids: tuple
    counted: tuple
    texts: Ragged
    pieces: list[str]


def blocks(batches: Iterator[pa.RecordBatch], cut: Callable[[str], list[str]]) -> Iterator[Block]:
    rows = ((doc_id.as_py(), counted.as_py(), text.as_py()) for batch in batches for doc_id, text, counted in zip(*batch.columns))
    for order in itertools.count():
        numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        ids, flags, sequences, size = [], [], [], 0
        for doc_id, counted, text in rows:
            pieces = cut(text)
            ids.append(doc_id)
            flags.append(counted)
            sequences.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
            size += len(text)
            if size >= BLOCK:
                break
        if not ids:
            return
        starts = np.cumsum([0, *map(len, sequences)], dtype=np.int64)
        texts = Ragged(np.concatenate(sequences), starts)
        # Named by its contents, too, so that pieces and texts of different runs can't be mixed.
        digest = blake2b(repr((TaskContext.get().partitionId(), order, ids)).encode(), digest_size=8)
        digest.update(texts.values)
        yield Block(int.from_bytes(digest.digest(), "little", signed=True), tuple(ids), tuple(flags), texts, list(numbers))


def numbered_pieces(docs: DataFrame, cut: Callable[[str], list[str]]) -> DataFrame:
    """``block, number, piece, uses``: the distinct pieces of each block of ``doc_id, text, counted``.

    ``uses`` is how often the block's counted documents hold the piece.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, cut):
            counted = np.repeat(np.array(block.counted, bool), np.diff(block.texts.starts))
            count = len(block.pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, block.name)), pa.array(np.arange(count, dtype=np.int32)), pa.array(block.pieces, pa.string()),
                 pa.array(np.bincount(block.texts.values[counted], minlength=count))], ["block", "number", "piece", "uses"])

    return docs.select("doc_id", "text", "counted").mapInArrow(rows, "block bigint, number int, piece string, uses bigint")


def numbered_texts(docs: DataFrame, cut: Callable[[str], list[str]]) -> DataFrame:
    """``block, doc_id, numbers``: each text as the numbers that its block gives to its pieces."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, cut):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(block.ids), block.name)), pa.array(block.ids, pa.int64()),
                 pa.ListArray.from_arrays(block.texts.starts.astype(np.int32), block.texts.values)], ["block", "doc_id", "numbers"])

    return docs.select("doc_id", "text", "counted").mapInArrow(rows, "block bigint, doc_id bigint, numbers array<int>")


def looked_up(piece: Column | str, look_up: Callable[[list[str]], list[list[int]]]) -> Column:
    """The list of numbers that ``look_up`` gives for each piece; equal neighbours are looked up once."""
    @F.arrow_udf("array<int>")
    def answers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            distinct = batch.dictionary_encode()
            yield pa.array(look_up(distinct.dictionary.to_pylist()), pa.list_(pa.int32())).take(distinct.indices)

    return answers(piece)


def rebuild_texts(texts: DataFrame, answers: DataFrame, build: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``build`` makes of each block of ``texts`` and its ``answers`` (``block, number, ids, total``).

    ``build(doc_ids, lengths, sequence, found, totals)`` gets the documents' ids
    and numbers of pieces, the pieces' numbers in text order, and for each number
    its answer and its total.

    Both sides must come from the same documents in the same order, as a written
    table gives them; if they don't, the job fails.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def rebuilt(texts: pa.Table, answers: pa.Table) -> pa.Table:
        own = Ragged.from_arrow(texts["numbers"]) if texts.num_rows else None
        if own is None or answers.num_rows != own.values.max(initial=-1) + 1:
            raise ValueError("a block's texts and answers don't match: write the documents to a table first, so that their order is fixed")
        found, totals = Ragged.of([]), np.zeros(0, np.int64)
        if answers.num_rows:
            order = np.argsort(answers["number"].to_numpy())
            found, totals = Ragged.from_arrow(answers["ids"]).take(order), answers["total"].to_numpy()[order]
        return pa.Table.from_batches(build(texts["doc_id"], np.diff(own.starts), own.values, found, totals)).select(names)

    return texts.groupBy("block").cogroup(answers.select("block", "number", "ids", "total").groupBy("block")).applyInArrow(rebuilt, schema)
