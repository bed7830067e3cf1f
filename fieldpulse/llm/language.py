"""Language identification with bit-sliced Bloom filters.

For each language the n-grams that it uses often enough go into a Bloom filter.
The filters lie side by side, one bit of a byte for each language, so that one
lookup answers for eight languages at once whether they contain an n-gram.  A
text's n-grams are counted for each language, less the false positives to be
expected at that filter's fill, and the largest count decides.

N-grams are runs of four bytes of the text in UTF-8, where ASCII letters are
lower case and other ASCII characters are spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.session import ship_library

GRAM = 4
# A language contains an n-gram that makes up this share of its text; so a
# filter takes at most 1 / MIN_SHARE of them.
MIN_SHARE = 2e-5
# Texts of each language that are read to learn it (about so many, by a hash of
# the id).  Languages have far fewer frequent n-grams than these texts hold.
TRAINING_DOCUMENTS = 4000
SLOTS = 1 << 21
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_SLICE_BYTES = 4 << 20


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of texts, one behind the other, and where each text starts."""
    joined = b"".join(t.translate(_LETTERS) + b" " * GRAM for t in texts)
    starts = np.cumsum([0] + [len(t) + GRAM for t in texts])[:-1]
    return np.ndarray(max(0, len(joined) - GRAM + 1), "<u4", joined, strides=(1,)).astype(np.uint32), starts


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(11), (grams * np.uint32(0x85EBCA6B)) >> np.uint32(11)


@dataclass
class Languages:
    """Names, most frequent first, and filters: a row of slots for eight names."""

    names: list[str]
    filters: np.ndarray

    @classmethod
    def build(cls, names: list[str], grams: list[np.ndarray]) -> Languages:
        filters = np.zeros((-(-len(names) // 8), SLOTS), np.uint8)
        for k, own in enumerate(grams):
            for places in _places(own):
                filters[k // 8, places] |= np.uint8(1 << k % 8)
        return cls(names, filters)

    def false_positives(self) -> np.ndarray:
        """Share of unknown n-grams that each language seems to contain."""
        return np.array([np.mean(self.filters[k // 8] >> np.uint8(k % 8) & 1) ** 2 for k in range(len(self.names))])

    def counts(self, texts: list[bytes], false: np.ndarray) -> np.ndarray:
        """Corrected number of n-grams of each text that each language contains."""
        grams, starts = _grams(texts)
        first, second = _places(grams)
        found = np.empty((len(texts), len(self.names)))
        for plane, filters in enumerate(self.filters):
            masks = filters[first] & filters[second]
            for k in range(8 * plane, min(8 * plane + 8, len(self.names))):
                found[:, k] = np.add.reduceat(masks >> np.uint8(k % 8) & np.uint8(1), starts, dtype=np.int64)
        total = np.diff(np.append(starts, len(grams)))[:, None]
        return np.maximum(0, found - total * false) / (1 - false)


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        first, size = 0, 0
        for k, text in enumerate(texts, 1):
            size += len(text)
            if size > _SLICE_BYTES or k == len(texts):
                yield batch.slice(first, k - first), texts[first:k]
                first, size = k, 0


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _text_slices(batches):
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs.tolist()):
            grams, n = np.unique(_grams([t for t, own in zip(texts, langs == lang) if own])[0], return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams.astype(np.int64)), "n": pa.array(n)})


def learn_languages(docs: DataFrame) -> Languages:
    """Languages of the labelled rows (``doc_id``, ``text``, ``lang``); rows
    without text or language teach nothing."""
    ship_library(docs.sparkSession)
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    read = labelled.join(F.broadcast(sizes), "lang").where(share * F.col("size") <= TRAINING_DOCUMENTS)  # a row per language
    grams = read.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).select("lang", "gram").toPandas()
    names = [row.lang for row in sizes.orderBy(F.desc("size"), "lang").collect()]
    return Languages.build(names, [common.gram[common.lang == name].to_numpy(np.uint32) for name in names])


def _predict(languages: Languages):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        false = languages.false_positives()
        for batch, texts in _text_slices(batches):
            counts = languages.counts(texts, false)
            best = counts.argmax(axis=1)
            score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
            lettered = batch.column("lettered").to_pylist()
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "lang_pred": pa.array([languages.names[k] if ok else "und" for k, ok in zip(best, lettered)], pa.string()),
                                   "score": pa.array(np.where(lettered, score, 0.0))})
    return predict


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the language among
    the counts of all, for every row.

    Only the text counts.  ``und`` and 0 stand for a null text, one without a
    letter, and every text if no language was learned.  A text in none of the
    languages gets the most frequent one, with a score of 0.
    """
    ship_library(docs.sparkSession)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not languages.names:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        _predict(languages), "doc_id long, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """Predictions for all documents, learned from three quarters of them;
    ``held_out`` marks the others (crc32 of the id as text, modulo 4, is 2)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    languages = learn_languages(docs.where(~held_out))
    return identify(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
