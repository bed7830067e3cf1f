"""Removal of personal data and of terms that reveal it.

Mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  Other words can give them away: as in C-sanitisation (Sanchez and Batet,
2016), the pointwise mutual information of a term and a protected value tells
how much of the value's information the term discloses.  It is estimated from
the corpus: how many documents hold the value, the term, and the term near the
value.  Terms that disclose more than the threshold are removed near the value.
Copies of a text are no evidence: a term must stand near a value in several
different surroundings, or, as in a signature that never changes, in several
documents that differ in the rest of their text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.llm.words import WORD, restored, set_aside
from fieldpulse.session import checkpointed, ship_library

KINDS = ("email", "ip", "card", "phone", "term")
NEAR = 8                # words on each side of a value that may reveal it
MIN_SURROUNDINGS = 3    # or documents with different texts
# Odd factors, one for each hash function of a document's sketch.
SKETCH = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
MAX_DISCLOSURE = 0.8    # of the value's information
FILTER_BITS = 1 << 20

_CLUE = re.compile("[0-9@]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The first digit of a run: later ones can only fail where it has failed.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(WORD)
_EDGES = ".,;:!?()[]{}<>\"'|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address has one @, so they are found from there, in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the personal data in a text, in code points; kinds
    are numbers of ``KINDS``.  Each kind is searched on its own."""
    if not _CLUE.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def normal_term(word: str) -> str:
    return word.strip(_EDGES).lower()


def _hash(text: str) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(text.encode())
    return value - (1 << 64) if value >> 63 else value


def _stretches(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that spans cover together, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for a, b in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _covered(word: re.Match, stretches: tuple[list[int], list[int]]) -> bool:
    """Whether a word lies in one of the stretches, in part or whole."""
    starts, ends = stretches
    k = bisect_right(ends, word.start())
    return k < len(ends) and starts[k] < word.end()


def _nearby(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The terms near each value.  ``around`` tells surroundings apart,
    ``first`` counts a document once, and a row without a term stands for the
    value itself."""
    rows, seen, taken = [], set(), _stretches([(a, b) for a, _, b in spans])
    for start, kind, end in spans:
        value = _hash(f"{kind}:{text[start:end].lower() if kind < 2 else _digits(text[start:end])}")
        # Words are taken from a stretch that holds enough of them; it grows for long ones.
        reach = 32 * NEAR
        while True:
            a, b = max(0, start - reach), min(len(text), end + reach)
            before, after = list(_WORD.finditer(text, a, start)), list(_WORD.finditer(text, end, b))
            if (len(before) > NEAR or a == 0) and (len(after) > NEAR or b == len(text)):
                break
            reach *= 4
        words = before[-NEAR:] + after[:NEAR]
        around = _hash(" ".join(w[0] for w in before[-2:] + after[:2]))
        if value not in seen:
            seen.add(value)
            rows.append({"value": value, "term": None, "around": around, "first": 1, "start": start, "end": end})
        for word in words:
            term = normal_term(word[0])
            if not term or _covered(word, taken):
                continue
            key = value, term
            rows.append({"value": value, "term": _hash(term), "around": around, "first": int(key not in seen), "start": word.start(), "end": word.end()})
            seen.add(key)
    return rows


def _rest(text: str, nearby: list[dict]) -> list[int] | None:
    """Sketch of the words that are not near a value: the least hash of their
    pairs by each hash function (Broder, 1997), so that near copies agree in most
    places and other texts in hardly any.  None if there are no such words."""
    from xxhash import xxh64_intdigest

    near = {row["start"] for row in nearby}
    values = _stretches([(row["start"], row["end"]) for row in nearby if row["term"] is None])
    words = [m[0] for m in _WORD.finditer(text) if m.start() not in near and not _covered(m, values)]
    if not words:
        return None
    pairs = np.array([xxh64_intdigest(f"{a} {b}".encode()) for a, b in zip(words, words[1:] or [""])], np.uint64)
    return [int((pairs * np.uint64(k)).min().astype(np.int64)) for k in SKETCH]


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
NEARBY = pa.struct([("value", pa.int64()), ("term", pa.int64()), ("around", pa.int64()), ("first", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
ADDED = "array<struct<start: long, kind: int, end: long>>"
FOUND = ("doc_id long, text_hash long, spans array<struct<start: long, kind: int, end: long>>, nearby array<struct<"
         "value: long, term: long, around: long, first: long, start: long, end: long>>, rest array<long>")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            texts = [t or "" for t in part.column("text").to_pylist()]
            spans = [personal_data(t) for t in texts]
            nearby = [_nearby(t, s) if s else [] for t, s in zip(texts, spans)]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                                   "spans": pa.array([[dict(zip(("start", "kind", "end"), x)) for x in s] for s in spans], pa.list_(SPAN)),
                                   "nearby": pa.array(nearby, pa.list_(NEARBY)),
                                   "rest": pa.array([_rest(t, n) if n else None for t, n in zip(texts, nearby)], pa.list_(pa.int64()))})


def _count_terms(bits: np.ndarray):
    """Documents that hold each term, for terms that may be in question."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                known: dict[str, int | None] = {}
                counts: dict[int, int] = {}
                for text in batch.column("text").slice(at, 2000).to_pylist():
                    own = set()
                    for word in set(_WORD.findall(text or "")):
                        if word not in known:
                            term = _hash(normal_term(word))
                            known[word] = term if bits[term % FILTER_BITS] else None
                        if known[word] is not None:
                            own.add(known[word])
                    for term in own:
                        counts[term] = counts.get(term, 0) + 1
                yield pa.record_batch({"term": pa.array(counts, pa.int64()), "n": pa.array(counts.values(), pa.int64())})
    return count


def _in_different_texts(found: DataFrame) -> DataFrame:
    """Pairs (``value``, ``term``) that stand near each other in several
    documents of which no two are near copies.  Documents with a value that
    agree in any place of their sketches count as one."""
    nearby = found.where("rest IS NOT NULL").select("rest", F.explode("nearby").alias("n")).select("rest", "n.value", "n.term")
    different = nearby.where("term IS NULL").select("value", "rest")
    for k in range(len(SKETCH)):
        different = different.groupBy("value", F.col("rest")[k]).agg(F.min("rest").alias("rest")).select("value", "rest")
    different = checkpointed(different)
    often = different.groupBy("value").count().where(F.col("count") >= MIN_SURROUNDINGS)
    different = different.join(often, "value", "left_semi")
    return (nearby.where("term IS NOT NULL").join(different, ["value", "rest"], "left_semi").groupBy("value", "term")
            .agg(F.count_distinct("rest").alias("texts")).where(F.col("texts") >= MIN_SURROUNDINGS))


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (``value``, ``term``) of hashes where the term near the value
    discloses more than ``MAX_DISCLOSURE`` of its information."""
    nearby = found.select(F.explode("nearby").alias("n")).select("n.*")
    values = nearby.where("term IS NULL").groupBy("value").agg(F.sum("first").alias("n_value"))
    pairs = checkpointed(nearby.where("term IS NOT NULL").groupBy("value", "term")
                         .agg(F.sum("first").alias("n_both"), F.count_distinct("around").alias("surroundings"))
                         .join(_in_different_texts(found), ["value", "term"], "left")
                         .where((F.col("surroundings") >= MIN_SURROUNDINGS) | F.col("texts").isNotNull()))
    # A filter of fixed size keeps most other terms out of the count.
    place = F.pmod("term", F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS, bool)
    for word, mask in (pairs.groupBy(F.floor(place / 32).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(term, 32)))"))).collect()):
        bits[32 * word:32 * word + 32] = [mask >> k & 1 for k in range(32)]
    terms = docs.select("text").mapInArrow(_count_terms(bits), "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    total = float(docs.count())
    information = F.log(total / F.col("n_value"))
    mutual = F.log(F.col("n_both") * total / (F.col("n_value") * F.greatest("n_term", "n_both")))
    return (pairs.join(values, "value").join(terms, "term")
            .where((information > 0) & (mutual > MAX_DISCLOSURE * information)).select("value", "term"))


def _found(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Personal data of every document, and the terms to remove besides, of
    the documents that have some (known by id and text)."""
    ship_library(docs.sparkSession)
    read = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = checkpointed(read.mapInArrow(_find, FOUND))
    near = found.select("doc_id", "text_hash", F.explode("nearby").alias("n")).select("doc_id", "text_hash", "n.value", "n.term", "n.start", "n.end")
    added = near.join(revealing_terms(docs, found), ["value", "term"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end")).alias("added"))
    return found, added.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})


def _of_document(rows: DataFrame, added: DataFrame) -> DataFrame:
    """``rows`` with the terms that were added to their documents."""
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    return rows.join(added, same, "left").drop("_id", "_hash")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def privacy_report(docs: DataFrame) -> DataFrame:
    """What is to be removed from every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of these
    spans' list) and ``spans``, the list with the terms that reveal them.  Null
    and empty texts hold nothing; repeated rows are given each.
    """
    found, added = _found(docs)
    base, every = F.col("spans"), F.concat("spans", F.coalesce("added", F.array().cast(ADDED)))
    return _of_document(found, added).select(
        "doc_id", *(_count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(every).alias("spans"))


def _redacted(text: str, added: list[dict] | None) -> str:
    """A text with each stretch of overlapping spans replaced by its kind."""
    parts, done = [], 0
    for start, kind, end in sorted(personal_data(text) + [(s["start"], s["kind"], s["end"]) for s in added or []]):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def sanitise(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, without personal data:
    ``[email]``, ``[ip]``, ``[card]``, ``[phone]`` or ``[term]`` stand in its place."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array, added: pa.Array) -> pa.Array:
        return pa.array([t and _redacted(t, a) for t, a in zip(texts.to_pylist(), added.to_pylist())], pa.string())

    _, added = _found(docs)
    rows = _of_document(set_aside(docs, "doc_id", "text").withColumn("text_hash", F.xxhash64("text")), added)
    return restored(rows.withColumn("text", redact("text", "added")), docs)
