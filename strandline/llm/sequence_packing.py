"""Documents packed into fixed-length training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths).  Pieces are placed from the largest down, each into the open
sequence that satisfies all three and is chosen either by the largest weighted dot
product of the piece's demand and the sequence's free capacity or by the smallest
weighted norm of what stays free; a new sequence opens only if none fits.

Texts are encoded once.  From then on a piece is a short row: lengths and checksums,
never ids, are shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.llm.tokens import default_tokenizer, encoder
from strandline.session import stage_table

PIECES_PER_GROUP = 16_384


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence and the rule that picks among those with room.

    ``rule`` is ``norm`` (least left free) or ``dot`` (demand points where most is free).
    The default limits on documents and attention cost are those that the token limit
    implies; with them the two only help to choose among sequences with room.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; a piece must fit an empty sequence on its own."""
    limits, weights = capacity.limits(), np.array(capacity.weights)
    demand = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2])
    if (demand > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    free = np.empty((len(lengths), 3))
    opened = first = 0
    chosen = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    smallest = demand.min(axis=0) if len(lengths) else limits
    scale = weights / limits ** 2
    names = np.arange(len(lengths))
    opened_names = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = demand[i]
        room = free[first:opened]
        fits = np.flatnonzero((room >= need).all(axis=1))
        if len(fits):
            left = room[fits]
            score = -(left * need * scale).sum(axis=1) if capacity.rule == "dot" else (
                (left - need) ** 2 * scale).sum(axis=1)
            at = first + fits[np.argmin(score)]
        else:
            at = opened
            free[at] = limits
            names[at] = opened_names
            opened += 1
            opened_names += 1
        chosen[i] = names[at]
        offset[i] = limits[0] - free[at, 0]
        free[at] -= need
        if (free[at] < smallest).any():  # nothing fits there any more: out of the open ones
            free[at], names[at] = free[first], names[first]
            first += 1
    return chosen, offset


def encode_pieces(docs: DataFrame, tokenizer: str, tokens: int) -> DataFrame:
    """Token pieces of every text, each followed by the end id 0, with a checksum of their ids.

    Only documents longer than ``tokens`` are cut; all their pieces but the first are full.
    Null and empty texts are the end id alone.  One row per piece: doc_id, piece, start,
    length, ids_crc32.  Repeated rows are separate documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(0))
                ends = range(len(ids) % tokens or tokens, len(ids) + 1, tokens) if len(ids) > tokens else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Pieces are dealt at random into groups of about ``PIECES_PER_GROUP``, which are packed
    independently: with so many pieces of every length at hand, a group wastes next to
    nothing, and no task holds more than a group.  Pieces that fill a sequence need no
    search.  Sequence numbers are unique but not dense.  Equal rows are separate pieces, dealt by
    their place in the table like all others; so ``pieces`` must be a stored table.
    """
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def place(pdf):
        pdf = pdf.sort_values(["length", *(c for c in pdf.columns if c != "length")], ascending=False)
        chosen, offset = best_fit(pdf["length"].to_numpy(), capacity)
        return pdf.assign(sequence_id=chosen + (int(pdf["_group"].iloc[0]) << 32), offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns, F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(
        place, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, _group long, "
               "sequence_id long, offset long").drop("_group")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of at most 2,048 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    pieces = stage_table(encode_pieces(docs, tokenizer or default_tokenizer(), 2048), "token-pieces")
    return pack(pieces, Capacity(tokens=2048))
