"""Token ids in binary shard files with a minimal perfect hash index.

Documents are sorted by id and every partition writes one file:

    ids      all token ids, one document behind the other, as unsigned
             little-endian integers of 16 bits (32 if the vocabulary needs it)
    keys     the documents' ids in file order (64 bits), null ids first
    counts   their numbers of token ids (64 bits)
    levels   the hash function: the bits of all levels
    slots    for each hash value a fingerprint of the key (32 bits) and the
             position of its document (64 bits)
    footer   JSON with the sizes of the parts, then the footer's length

The hash function (as in Limasset et al., 2017) sends n distinct keys to the
numbers 0 to n - 1.  In each level a key takes a bit by its hash; keys that
meet go on to the next level; a key's number is the count of bits before its
own.  So a lookup reads a few bits and one slot, however large the file is, and
the fingerprint tells keys that the file does not hold (but for one in 2**32).

A file appears under its name only when it is complete, and a repeated task
writes the same bytes, so lost executors and repeated attempts do no harm.
"""

from __future__ import annotations

import json
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fieldpulse.llm.tokens import encoder, slices
from fieldpulse.llm.words import offsets_of
from fieldpulse.session import scratch_folder, ship_library

MANIFEST = "shard int, path string, n_docs long, n_tokens long"
SLOT = np.dtype([("fingerprint", "<u4"), ("position", "<i8")])
BITS_PER_KEY = 2
_READ_TOKENS = 1 << 21


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Keys scattered over 64 bits, differently for each seed (SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, -2) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Sends distinct 64-bit keys to 0 .. n - 1."""

    levels: list[np.ndarray]  # packed bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = -(-BITS_PER_KEY * len(keys) // 8) * 8
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[at]]
        return cls(levels)

    def __post_init__(self) -> None:
        ones = np.bitwise_count(np.concatenate([*self.levels, np.empty(0, np.uint8)]))
        self.before = offsets_of(ones)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1 for some of the keys that were not built in."""
        found, first = np.full(len(keys), -1, np.int64), 0
        left = np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            at = (_mixed(keys[left], k) % np.uint64(8 * len(bits))).astype(np.int64)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            here = (byte >> bit & 1).astype(bool)
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            found[left[here]] = (self.before[first + (at >> 3)] + below)[here]
            left, first = left[~here], first + len(bits)
        return found


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _write_shards(folder: str, tokenizer: str, end_id: int):
    def write(batches):
        shard = TaskContext.get().partitionId()
        encode = encoder(tokenizer)
        width = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        fs, root = _filesystem(folder)
        part = f"{root}/.{shard:06d}-{uuid.uuid4().hex}"
        keys, counts = [], []
        with fs.open_output_stream(part) as out:
            for batch in (s for b in batches for s in slices(b, "text")):
                ids, n = encode.encode(batch.column("text"))
                out.write(np.insert(ids, np.cumsum(n), end_id).astype(width).tobytes())
                keys.append(batch.column("doc_id"))
                counts.append(n + 1)
            keys = pa.chunked_array(keys, pa.int64())
            counts = np.concatenate([*counts, np.empty(0, np.int64)]).astype("<i8")
            nulls, ids = keys.null_count, keys.drop_null().to_numpy().astype("<i8")
            distinct, first = np.unique(ids, return_index=True)
            index = PerfectHash.build(distinct.view(np.uint64))
            slots = np.zeros(len(distinct), SLOT)
            slots["fingerprint"][at := index(distinct.view(np.uint64))] = _fingerprint(distinct.view(np.uint64))
            slots["position"][at] = offsets_of(counts)[nulls + first]
            for array in (ids, counts, *index.levels, slots):
                out.write(array.tobytes())
            footer = json.dumps({"width": int(width[-1]), "tokens": int(counts.sum()), "nulls": nulls, "docs": len(counts),
                                 "levels": [len(x) for x in index.levels], "slots": len(slots)}).encode()
            out.write(footer + len(footer).to_bytes(4, "little"))
        fs.move(part, f"{root}/{shard:06d}.ids")
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{shard:06d}.ids"],
                               "n_docs": pa.array([len(counts)], pa.int64()), "n_tokens": pa.array([int(counts.sum())], pa.int64())})
    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode documents and write them in ascending order of ``doc_id`` to
    files in ``folder``, which all executors must reach.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``end_id``
    closes every document; a null or empty text has that id alone.  Null ids
    come first and rows that repeat an id follow each other; a lookup finds the
    first of them.  Returns the manifest, a row per file (one empty file for an
    empty table): ``shard``, ``path``, ``n_docs``, ``n_tokens``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    fs, root = _filesystem(folder)
    fs.create_dir(root, recursive=True)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(_write_shards(folder, tokenizer, end_id), MANIFEST).collect()  # a row per file
    return spark.createDataFrame(sorted(written), MANIFEST)


class TokenFile:
    """Reads one file."""

    def __init__(self, path: str):
        fs, name = _filesystem(path)
        self.file = fs.open_input_file(name)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(4, size - 4), "little")
        about = json.loads(self.file.read_at(length, size - 4 - length))
        self.width, self.nulls = about["width"], about["nulls"]
        at = self.width * about["tokens"]

        def part(kind, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(self.file.read_at(n * np.dtype(kind).itemsize, at), kind)
            at += found.nbytes
            return found

        self.keys = part("<i8", about["docs"] - self.nulls)
        self.counts = part("<i8", about["docs"])
        self.hash = PerfectHash([part(np.uint8, n) for n in about["levels"]])
        self.slots = part(SLOT, about["slots"])

    def positions(self, keys: np.ndarray) -> np.ndarray:
        """Where the documents with these ids start, in ids; -1 if not here."""
        at = self.hash(keys.astype("<i8").view(np.uint64))
        if not len(self.slots):
            return at
        slots = self.slots[np.maximum(at, 0)]
        known = (at >= 0) & (slots["fingerprint"] == _fingerprint(keys.astype("<i8").view(np.uint64)))
        return np.where(known, slots["position"], -1)

    def read(self, position: int, count: int) -> np.ndarray:
        """``count`` ids from ``position`` on."""
        return np.frombuffer(self.file.read_at(count * self.width, position * self.width), f"<u{self.width}")


def _describe(batches):
    """A row per document of each file, its ids found through the index."""
    for path, before in ((p, s) for b in batches for p, s in zip(b.column("path").to_pylist(), b.column("start").to_pylist())):
        file = TokenFile(path)
        offsets = offsets_of(file.counts)
        # Rows behind the first of an id follow it directly.
        firsts = np.concatenate([[True], file.keys[1:] != file.keys[:-1]])[: len(file.keys)]
        found = offsets[:-1].copy()
        found[file.nulls:][firsts] = file.positions(file.keys[firsts])
        cuts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // _READ_TOKENS)) + 1).tolist(), len(file.counts)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            ids = file.read(int(offsets[a]), int(offsets[b] - offsets[a])).astype("<u4")
            crc = [zlib.crc32(ids[s - offsets[a]:s - offsets[a] + n].tobytes()) for s, n in zip(found[a:b].tolist(), file.counts[a:b].tolist())]
            keys = [None] * max(0, min(b, file.nulls) - a) + file.keys[max(0, a - file.nulls):max(0, b - file.nulls)].tolist()
            yield pa.record_batch({"doc_id": pa.array(keys, pa.int64()), "start": pa.array(found[a:b] + before),
                                   "n_tokens": pa.array(file.counts[a:b].astype(np.int64)), "ids_crc32": pa.array(crc, pa.int64())})


def read_token_files(manifest: DataFrame) -> DataFrame:
    """What the files of a manifest hold, a row per document: ``doc_id``,
    ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    spark, files, before = manifest.sparkSession, [], 0
    for row in sorted(manifest.collect()):  # a row per file
        files.append((row.path, before))
        before += row.n_tokens
    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(_describe, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write documents to token files in a scratch folder and read them back."""
    return read_token_files(write_token_files(docs, scratch_folder(docs.sparkSession, "tokens"), tokenizer))
