"""Removal of passages that occur earlier in the corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered
by a window that also starts earlier is removed, in three passes that each read
the texts once:

1. Each window is represented by the phrase of ``PHRASE`` words in it with the
   smallest hash.  Equal windows have equal phrases, and neighbouring windows
   mostly share theirs, so few phrases stand for all windows.  Phrases that
   stand for windows at two places or more confirm recurring passages.  Each is
   told by one place where it can be read.
2. Documents are dealt into blocks.  For each block the confirmed phrases that
   it holds are read at their places and compiled into an Aho-Corasick automaton
   over words, and the block's documents are streamed through it, which locates
   every occurrence.  Only windows around one of them can recur; their hashes
   are gathered, with the first document of each block that holds them.
3. Each block learns which of those windows it holds more than once or start
   earlier in another block, and removes the words that the later ones cover.

No list of phrases or windows meets in one place: a hash has at most one row
for each block.  Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.words import offsets_of, split_words
from fieldpulse.session import ship_library

WINDOW = 20
PHRASE = 8
BLOCK_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_HALF = (1 << 31) - 1
_LAST = np.uint64((1 << 64) - 1)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on (runs off the end are
    padded): a polynomial of the words' hashes, put together from runs of
    powers of two."""
    total, done = np.zeros(len(words), np.uint64), 0
    run, size = words, 1
    while size <= length:
        if length & size:
            total[:len(words) - done] += run[done:] * np.uint64(pow(_BASE, done, 1 << 64))
            done += size
        shifted = np.zeros_like(run)
        shifted[:-size or None] = run[size:]
        run, size = run + shifted * np.uint64(pow(_BASE, size, 1 << 64)), 2 * size
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(32)


def _least(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each one on."""
    size = 1
    while size < length:
        step = min(size, length - size)
        values = np.minimum(values, np.concatenate([values[step:], np.full(min(step, len(values)), _LAST)]))
        size += step
    return values


class Passages:
    """The words, phrases and windows of some documents, one behind the other.

    ``codes`` are equal for equal words, ``starts`` are those of the documents
    and the end, ``phrases`` and ``windows`` hold the hash of the phrase and
    window from each word on, ``whole`` tells where a window lies within one
    document, and ``standing`` is the phrase that stands for each window.
    """

    def __init__(self, documents: list[list[bytes]]):
        from xxhash import xxh64_intdigest

        counts = np.fromiter(map(len, documents), np.int64, len(documents))
        self.starts = offsets_of(counts)
        coded = pa.array(list(chain.from_iterable(documents)), pa.binary()).dictionary_encode()
        self.codes = coded.indices.to_numpy()
        hashes = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        self.words = hashes[self.codes]
        self.whole = np.arange(len(self.codes)) + WINDOW <= np.repeat(self.starts[1:], counts)

    @cached_property
    def phrases(self) -> np.ndarray:
        return _run_hashes(self.words, PHRASE)

    @cached_property
    def windows(self) -> np.ndarray:
        return _run_hashes(self.words, WINDOW)

    @cached_property
    def standing(self) -> np.ndarray:
        return _least(self.phrases, WINDOW - PHRASE + 1)

    def chosen(self) -> np.ndarray:
        """Where a phrase lies that stands for a window around it."""
        largest = ~_least(~np.where(self.whole, self.standing, np.uint64(0))[::-1], WINDOW - PHRASE + 1)[::-1]
        return largest == self.phrases

    def located(self, known: np.ndarray) -> np.ndarray:
        """Where the phrases that can be read from these words on occur, by an
        automaton of them.

        A word is spelled with a few letters of a small alphabet: the automaton
        looks through a state's successors one by one.
        """
        import ahocorasick

        letters = 1
        while self.codes.max(initial=0) >= 1 << 7 * letters:
            letters += 1
        digits = self.codes[:, None] >> np.arange(0, 7 * letters, 7) & 127
        spelled = digits.astype(np.uint8).tobytes().decode("ascii")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in np.unique(known).tolist():
            automaton.add_word(spelled[letters * at:letters * (at + PHRASE)])
        found = np.zeros(len(self.codes), bool)
        if len(automaton):
            automaton.make_automaton()
            starts = np.fromiter((end + 1 - length for end, length in automaton.iter(spelled)), np.int64)
            found[starts[starts % letters == 0] // letters] = True
        return found


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _standing_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each phrase that stands for a window, once for each block, and whether
    it does so at several places there.  ``readable`` tells where to read it: half
    of the text's hash, then the number of the word."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            text = Passages(split_words(part.column("text")))
            chosen = text.chosen()
            block = np.repeat(part.column("block").to_numpy(), np.diff(text.starts))[chosen]
            phrase = text.phrases[chosen]
            order = np.lexsort((phrase, block))
            phrase, block = phrase[order], block[order]
            counts = np.diff(text.starts)
            source = np.repeat(part.column("hash").to_numpy() & _HALF, counts)[chosen][order]
            word = (np.flatnonzero(chosen) - np.repeat(text.starts[:-1], counts)[chosen])[order]
            first = np.ones(len(order), bool)
            first[1:] = (phrase[1:] != phrase[:-1]) | (block[1:] != block[:-1])
            again = np.diff(np.append(np.flatnonzero(first), len(order))) > 1
            yield pa.record_batch({"phrase": _signed(phrase[first]), "block": pa.array(block[first]), "again": pa.array(again),
                                   "readable": pa.array((source << 32 | word)[first])})


def _ordered(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("place", "ascending"), ("text", "ascending")])


def _readable(documents: pa.Table, starts: np.ndarray, phrases: pa.Table) -> np.ndarray:
    """The words of a block from which on its confirmed phrases can be read.
    Different texts that share half a hash are all read."""
    _, texts = np.unique(documents.column("hash").to_numpy(), return_index=True)
    halves = documents.column("hash").to_numpy()[texts] & _HALF
    order = np.argsort(halves, kind="stable")
    source, word = phrases.column("readable").to_numpy() >> 32, phrases.column("readable").to_numpy() & _HALF
    low, high = (np.searchsorted(halves[order], source, side) for side in ("left", "right"))
    which = np.repeat(np.arange(len(source)), high - low)
    text = texts[order[np.arange(len(which)) - np.repeat(offsets_of(high - low)[:-1], high - low) + low[which]]]
    at = starts[text] + word[which]
    return at[at + PHRASE <= starts[text + 1]]


def _recurring_windows(documents, confirmed):
    """The windows of a block that may recur, with the first document of each
    and whether the block holds it more than once."""
    documents = _ordered(documents)
    text = Passages(split_words(documents.column("text").combine_chunks()))
    found = text.located(_readable(documents, text.starts, confirmed))
    standing = _least(np.where(found, text.phrases, _LAST), WINDOW - PHRASE + 1)
    at = np.flatnonzero(text.whole & (standing == text.standing))
    windows, first, counts = np.unique(text.windows[at], return_index=True, return_counts=True)
    place = np.repeat(documents.column("place").to_numpy(), np.diff(text.starts))[at[first]]
    block = documents.column("block")[0].as_py() if len(documents) else 0
    return pa.table({"window": _signed(windows), "place": pa.array(place), "again": pa.array(counts > 1),
                     "block": pa.array(np.full(len(windows), block, np.int32))})


def _without_repeats(documents, recurring):
    """A block's documents without the words of recurring windows, but for the
    first of each window that no other block holds ``before``."""
    documents = _ordered(documents)
    words = split_words(documents.column("text").combine_chunks())
    text = Passages(words)
    windows = recurring.column("window").to_numpy().view(np.uint64)
    at = np.flatnonzero(text.whole & np.isin(text.windows, windows))
    _, first = np.unique(text.windows[at], return_index=True)
    again = np.ones(len(at), bool)
    again[first] = np.isin(text.windows[at[first]], windows[recurring.column("before").to_numpy()])
    change = np.zeros(len(text.codes) + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + WINDOW] -= 1
    kept = np.cumsum(change)[:-1] == 0
    removed = offsets_of(~kept)[text.starts]
    texts = [b" ".join(compress(own, kept[a:a + len(own)].tolist()) if n else own)
             for own, a, n in zip(words, text.starts.tolist(), np.diff(removed).tolist())]
    return pa.table({"doc_id": documents.column("doc_id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                     "n_words": pa.array(np.diff(text.starts)), "n_removed": pa.array(np.diff(removed))})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the passages that occur earlier.

    Earlier is: in a document of smaller id, or before in the same one; windows
    are judged on the texts as given.  Reads ``doc_id`` and ``text`` and ignores
    other columns.  Returns ``doc_id``, ``text`` (the words kept, joined by one
    space), ``n_words`` (before) and ``n_removed``.  Null and empty texts have no
    words.  Null ids come before all others, and rows that repeat an id are
    ordered by text; of equal rows one keeps its words.
    """
    ship_library(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    by_phrase = Window.partitionBy("phrase")
    confirmed = (dealt.select("text", "hash", "block").mapInArrow(_standing_phrases, "phrase long, block int, again boolean, readable long")
                 .groupBy("phrase", "block").agg((F.max("again") | (F.count(F.lit(1)) > 1)).alias("again"),
                                                 F.min("readable").alias("readable"))
                 .withColumn("recurs", F.max("again").over(by_phrase) | (F.count(F.lit(1)).over(by_phrase) > 1))
                 .where("recurs").select("readable", "block"))
    windows = dealt.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(
        _recurring_windows, "window long, place long, again boolean, block int")
    recurring = (windows.withColumn("first", F.min("place").over(Window.partitionBy("window")))
                 .withColumn("before", F.col("place") > F.col("first")).where("before OR again").select("window", "before", "block"))
    return dealt.groupBy("block").cogroup(recurring.groupBy("block")).applyInArrow(
        _without_repeats, "doc_id long, text string, n_words long, n_removed long")


def repeats_report(docs: DataFrame) -> DataFrame:
    """Counts of :func:`remove_repeats` with the SHA-256 of the words kept."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
