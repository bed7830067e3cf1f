"""Near-duplicate documents by SimHash, found through a generalised pigeonhole
search (Qin et al., 2018).

Fingerprints of 64 bits are cut into parts.  If the parts' thresholds add up
to the allowed distance less the number of parts plus one, two fingerprints
within that distance agree within the threshold of at least one part (-1: the
part is not probed).  Correlated bits go into the same part, so that the other
parts tell fingerprints apart, and a dynamic programme gives the thresholds
that promise the fewest candidates, for two parts and more.  Every candidate is
verified on all bits.

Only different fingerprints are compared, so exact copies cost nothing.  A part
value that very many fingerprints share is not expanded into pairs: two codes
are within d bits of each other exactly if some code lies within d/2 of both,
so its fingerprints meet at the codes around them instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.words import restored, set_aside
from fieldpulse.operators.components import connected_components
from fieldpulse.session import checkpointed, ship_library

BITS = 64
SEED = 42
MAX_SHARED = 64  # fingerprints that share a part's value and are still paired


def fingerprint(words: list[bytes], shingle: int) -> int:
    """SimHash of the words' shingles, repeats included: a bit is set if it is
    set in over half of the shingles' hashes.  Fewer words are one shingle; no
    words give 0."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashes = np.fromiter((xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, starts[width:])), ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                # bytes.lower changes A to Z only
                texts = [t.lower() if t else b"" for t in part.column("text").cast(pa.binary()).to_pylist()]
                codes = [fingerprint(t.split(), shingle) for t in texts]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "code": pa.array(codes, pa.int64())})
    return of_batches


def _bit(position: int) -> int:
    """A signed 64-bit integer with one bit set."""
    return 1 << position if position < 63 else -(1 << 63)


def _mask(bits: list[int]) -> int:
    return sum(_bit(b) for b in bits)


def _bit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, added up in each task."""
    together = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        codes = batch.column("code").to_numpy().astype(">i8")
        for part in np.array_split(codes, 1 + len(codes) // 100_000):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            together += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch({"cell": pa.array(np.arange(BITS * BITS)), "n": pa.array(together.ravel())})


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Bits in parts of near equal size; each part grows by the bit that is
    most correlated with those it has."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, found = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, found))) // (parts - k)
        part: list[int] = []
        while len(part) < size:
            pull = related[:, part].sum(axis=1) if part else related[:, sorted(left)].sum(axis=1)
            part.append(max(sorted(left), key=lambda b: pull[b]))
            left.remove(part[-1])
        found.append(sorted(part))
    return found


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of the least cost that add up to ``total``; ``costs[i][t]``
    is the cost of threshold t in part i, and -1 costs nothing."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(own)):
                new = cost + (own[t] if t >= 0 else 0.0)
                if spent + t not in reached or new < reached[spent + t][0]:
                    reached[spent + t] = new, [*chosen, t]
        best = reached
    return best[total]


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the bits."""
    return [_mask(list(c)) for k in range(most + 1) for c in combinations(bits, k)]


def plan_search(codes: DataFrame, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds to probe for distinct ``code`` values.

    Candidates at threshold 0 are counted over all fingerprints; how many more
    a higher threshold brings is estimated from how often two fingerprints
    differ in each bit.  A probed value costs as much as a candidate.  Fingerprints
    of a crowded value are never paired: each costs the codes around it instead.
    """
    n = codes.count()
    if n < 2:
        return [(list(range(BITS)), max_bits)]
    sums = codes.select("code").mapInArrow(_bit_counts, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    together = np.zeros(BITS * BITS)
    for cell, count in sums:
        together[cell] = count
    together = together.reshape(BITS, BITS)
    schemes = [correlated_parts(together, n, parts) for parts in range(2, max_bits + 3)]
    masks = [_mask(part) for scheme in schemes for part in scheme]
    values = F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col("code").bitwiseAND(F.lit(m)).alias("value")) for k, m in enumerate(masks))))
    around = len(_flips(list(range(BITS)), max_bits - max_bits // 2))
    candidates = F.when(F.col("count") <= MAX_SHARED, F.col("count") * (F.col("count") - 1) / 2).otherwise(F.col("count") * around)
    shared = dict(codes.select(values.alias("v")).groupBy("v").count().where("count > 1")
                  .groupBy("v.k").agg(F.sum(candidates)).collect())
    share = np.diag(together) / n
    equal = share ** 2 + (1 - share) ** 2
    plans, k = [], 0
    for scheme in schemes:
        costs = []
        for part in scheme:
            differ, more = (1 - equal[part]) / equal[part], [1.0] + [0.0] * max_bits
            for d in differ:  # elementary symmetric polynomials: ways to differ in t bits
                for t in range(max_bits, 0, -1):
                    more[t] += more[t - 1] * d
            costs.append([max(shared.get(k, 0), 1) * sum(more[:t + 1]) + n * len(_flips(part, t)) for t in range(max_bits + 1)])
            k += 1
        plans.append((*allocate(costs, max_bits - len(scheme) + 1), scheme))
    _, thresholds, scheme = min(plans, key=lambda p: p[0])
    return [(part, t) for part, t in zip(scheme, thresholds) if t >= 0]


def _probes(plan: list[tuple[list[int], int]]) -> Column:
    """The part values at which a fingerprint is looked up; ``own`` marks those
    under which it is found."""
    def keys(k: int, part: list[int], threshold: int) -> Column:
        value = F.col("code").bitwiseAND(F.lit(_mask(part)))
        return F.transform(F.array(*map(F.lit, _flips(part, threshold))), lambda flip: F.struct(
            F.lit(k).alias("part"), value.bitwiseXOR(flip).alias("value"), (flip == 0).alias("own")))

    return F.explode(F.concat(*(keys(k, part, t) for k, (part, t) in enumerate(plan))))


def _meet_around(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all ``codes`` within ``max_bits`` of each other, without
    pairs: codes meet at those that lie half way, where no more meet than fit
    around one code.  All links are between codes within ``max_bits``."""
    near = max_bits // 2
    flips = F.array(*map(F.lit, _flips(list(range(BITS)), max_bits - near)))
    at = codes.select(F.struct("first", "code").alias("own"), F.explode(flips).alias("flip"))
    met = (at.groupBy((F.col("own.code").bitwiseXOR(F.col("flip"))).alias("centre"))
           .agg(F.collect_list("own.first").alias("all"),
                F.collect_list(F.when(F.bit_count("flip") <= near, F.col("own.first"))).alias("near"))
           .where((F.size("all") > 1) & (F.size("near") > 0)))
    return (met.select(F.explode("all").alias("a"), F.array_min("near").alias("b"))
            .unionByName(met.select(F.explode("near").alias("a"), F.array_min("all").alias("b"))).where("a != b"))


def near_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``first`` values of distinct ``code``
    values.  Codes within ``max_bits`` are joined directly or through others
    that are; none further apart are linked."""
    keys = codes.select("first", "code", _probes(plan_search(codes, max_bits)).alias("key"))
    counts = keys.groupBy("key.part", "key.value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = keys.select("first", "code", "key.*")
    met = checkpointed(keys.join(counts, ["part", "value"]))
    paired = met.where(F.col("n") <= MAX_SHARED)
    a, b = paired.where("own").alias("a"), paired.alias("b")
    verified = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= max_bits
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.code") < F.col("b.code")) & verified)
    crowded = met.where(F.col("n") > MAX_SHARED).select("first", "code").distinct()
    return pairs.select(F.col("a.first").alias("a"), F.col("b.first").alias("b")).unionByName(_meet_around(crowded, max_bits))


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``code`` and ``component`` of every row."""
    ship_library(docs.sparkSession)
    coded = checkpointed(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
                         .mapInArrow(_fingerprints(shingle), "doc_id long, text_hash long, code long"))
    codes = checkpointed(coded.where("doc_id IS NOT NULL").groupBy("code").agg(F.min("doc_id").alias("first")))
    labels = connected_components(near_links(codes, max_bits))
    groups = codes.join(labels, F.col("first") == F.col("node"), "left").select(
        F.col("code").alias("c"), F.coalesce("label", "first").alias("component"))
    return coded.join(groups, F.col("code") == F.col("c"), "left").drop("c")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id that links of at most ``max_bits`` differing bits reach, its own
    included.  Null and empty texts have fingerprint 0 and are linked like any
    other; a row with a null id belongs to no group, and its ``component_id`` is
    null.  Rows that repeat an id are given each.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id of
    their group, and all with a null id.  Of rows that repeat an id, one stays for
    each fingerprint."""
    own = _grouped(docs, shingle, max_bits).where("doc_id = component")
    kept = checkpointed(own.groupBy("doc_id", "code").agg(F.min("text_hash").alias("text_hash")).drop("code"))
    rows = set_aside(docs, "doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    equal = Window.partitionBy("doc_id", "text_hash").orderBy("text")
    first = rows.join(kept, ["doc_id", "text_hash"], "left_semi").withColumn("_row", F.row_number().over(equal)).where("_row = 1").drop("_row")
    return restored(first.unionByName(rows.where(F.col("doc_id").isNull())), docs)
