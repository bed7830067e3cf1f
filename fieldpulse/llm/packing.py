"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one shorter
first piece; no other document is cut.  Pieces are then packed by best-fit
decreasing (as in Ding et al., 2024): from the longest to the shortest, each
goes into the open sequence with the least room that still holds it, which a
segment tree over the remaining capacities finds in logarithmic time.  Groups
of a few hundred thousand pieces are packed apart from each other, each in one
task; a group leaves about one sequence partly empty.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.llm.tokens import encoder, slices
from fieldpulse.llm.words import offsets_of
from fieldpulse.session import checkpointed, ship_library

SEQUENCE_TOKENS = 1024
PIECES_PER_TASK = 250_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Room:
    """Open sequences by the room left in them, under a segment tree that
    knows which amounts of room are there."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.there = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.there[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room of ``length`` or more, and its room."""
        node = self.leaves + length
        while not self.there[node]:
            while node & 1:  # a right child: what is larger lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.there[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._count(room, -1)
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset in it of each piece."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, opened = Room(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = room.take(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequences[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            room.put(found[0], found[1] - length)
    return sequences, offsets


def _cut(tokenizer: str, end_id: int, capacity: int):
    """Encode documents and describe their pieces."""
    def pieces(batches):
        for batch in (part for b in batches for part in slices(b, "text")):
            ids, counts = encoder(tokenizer).encode(batch.column("text"))
            starts = offsets_of(counts)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                first = len(own) % capacity or capacity
                cuts = [0, *range(first, len(own) + 1, capacity)]
                rows += [(doc, k, s, e - s, zlib.crc32(own[s:e].tobytes())) for k, (s, e) in enumerate(zip(cuts, cuts[1:]))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    return pieces


def _pack(capacity: int):
    def pack(key, group):
        sequences, offsets = best_fit_decreasing(group.column("length").to_numpy(), capacity)
        ids = sequences + (key[0].as_py() << 32)
        return group.drop_columns("group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every document's ids in sequences of ``capacity`` tokens.

    Reads ``doc_id`` and ``text`` and ignores other columns; ``tokenizer`` is
    a file of the tokenizers library, and ``end_id`` closes every document, so
    a null or empty text has that one id.  Returns a row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id`` and ``offset``.  Rows that repeat a document are packed as
    often as they come.
    """
    ship_library(docs.sparkSession)
    pieces = checkpointed(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, end_id, capacity), PIECES))
    groups = 1 + pieces.count() // PIECES_PER_TASK
    dealt = pieces.withColumn("group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(_pack(capacity), PIECES + ", sequence_id long, offset long")
