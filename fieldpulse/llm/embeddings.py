"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by its nearest reference points in order (as in
Chavez et al., 2008).  Each reference point has an inverted list of the vectors
that name it (Tellez et al., 2013).  Two vectors that meet in a list are
candidates if they share the nearest points of both, and their cosine decides.

Reference points lie at least twice the linking angle apart, so that a dense
group has few of them and its members name the same.  A vector names no point
that none of its possible links has as its nearest.

Equal vectors are one entry with a count, so copies are never paired.  A long
list is cut into chunks, and each two chunks meet in a task of their own.  Tasks
give sums per vector and one link to the smallest vector they join it with, not
pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fieldpulse.operators.components import connected_components
from fieldpulse.session import checkpointed, ship_library

NAMED = 12        # most reference points that describe a vector
MAX_PIVOTS = 4096
CHUNK = 1500


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones padded with zeros."""
    counts = np.diff(vectors.offsets.to_numpy())
    found = np.zeros((len(vectors), width))
    found[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _apart(sample: np.ndarray, min_cosine: float, most: int) -> np.ndarray:
    """Vectors of a sample, in its order, of which no two lie within twice the
    angle of ``min_cosine``."""
    limit = math.cos(min(math.pi, 2 * math.acos(min_cosine)))
    free, chosen = np.ones(len(sample), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < limit
        free[chosen[-1]] = False
    return sample[chosen]


def _describe(pivots: np.ndarray, min_cosine: float):
    # If a vector is nearest to q, and one that it links with to p, then it lies
    # at most this far on the side of q of the plane between the two.
    reach = math.sqrt(1 - min_cosine ** 2) + 1e-9 if min_cosine > 0 else math.inf

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                near = _matrix(part.column("embedding"), pivots.shape[1]) @ pivots.T
                order = np.argsort(-near, axis=1, kind="stable")[:, :NAMED].astype(np.int32)
                near = np.take_along_axis(near, order, axis=1)
                named = np.empty(order.shape, bool)
                for k in range(order.shape[1]):
                    between = np.linalg.norm(pivots[order[:, 0]] - pivots[order[:, k]], axis=1)
                    named[:, k] = near[:, 0] - near[:, k] <= reach * between
                offsets = np.concatenate([[0], named.sum(axis=1).cumsum()]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, order[named])
                yield pa.record_batch([*part.columns, lists], names=[*part.schema.names, "pivots"])
    return describe


def _joined(hit: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest member that links join each of n members with; ``hit`` has the
    links between the members ``left`` and ``right``, both in order."""
    # Each member follows its smallest link, which leaves few links of a dense group.
    tree = np.arange(n)
    tree[left] = np.where(hit.any(axis=1), np.minimum(left, right[hit.argmax(axis=1)]), left)
    tree[right] = np.minimum(tree[right], np.where(hit.any(axis=0), left[hit.argmax(axis=0)], right))
    while (tree[tree] != tree).any():
        tree = tree[tree]
    a, b = np.nonzero(hit & (tree[left][:, None] != tree[right]))
    a, b = tree[left[a]], tree[right[b]]
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label[tree]


def _verified(pivot: int, left: np.ndarray, right: np.ndarray, unit: np.ndarray, pivots: pa.ListArray, min_cosine: float) -> np.ndarray:
    """Links between the members ``left`` and ``right`` of a list.

    Of a pair, one has the list's point as its nearest, and the other an equal or
    later one that the first names too; so each pair is compared in one list.
    """
    named, starts = pivots.flatten().to_numpy(), pivots.offsets.to_numpy()
    nearest = named[starts[:-1]]
    owner = np.repeat(np.arange(len(nearest)), np.diff(starts))
    hit = np.zeros((len(left), len(right)), bool)
    sides = [(left, right, hit)] if np.array_equal(left, right) else [(left, right, hit), (right, left, hit.T)]
    for turn, (own, others, found) in enumerate(sides):
        place = np.full(len(nearest), -1)
        place[own[nearest[own] == pivot]] = np.flatnonzero(nearest[own] == pivot)
        for point in np.unique(nearest[others]):
            if point == pivot and turn:
                continue
            a, b = place[owner[named == point]], np.flatnonzero(nearest[others] == point)
            a = a[a >= 0]
            close = unit[own[a]] @ unit[others[b]].T >= min_cosine
            found[np.ix_(a, b)] = np.triu(close, 1) if point == pivot and len(sides) == 1 else close
    return hit


def _compare(min_cosine: float):
    """Compare the vectors of one list, or of two of its chunks."""
    def compare(key, group):
        pivot, one, two = key[1].as_py(), key[2].as_py(), key[3].as_py()
        group = group.sort_by("first")
        table = {c: group.column(c).combine_chunks() for c in ("first", "copies", "chunk", "embedding", "pivots")}
        first, copies, chunk = (table[c].to_numpy() for c in ("first", "copies", "chunk"))
        unit = _matrix(table["embedding"], int(np.diff(table["embedding"].offsets.to_numpy()).max()))
        left, right = np.flatnonzero(chunk == one), np.flatnonzero(chunk == two)
        hit = _verified(pivot, left, right, unit, table["pivots"], min_cosine)
        links = np.zeros(len(first))
        links[left] += hit @ copies[right].astype(float)
        links[right] += copies[left].astype(float) @ hit
        seen = np.zeros(len(first), bool)
        seen[left] |= hit.any(axis=1)
        seen[right] |= hit.any(axis=0)
        root = _joined(hit, left, right, len(first))
        return pa.table({"first": first[seen], "links": links[seen].astype(np.int64), "root": first[root][seen]})
    return compare


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Links between vectors of the same label, by cosine.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns.
    Returns for every row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, its own included) and
    ``kept``, whether that is its own.  Rows whose id, label or vector is null,
    and vectors that are empty, zero or hold null or non-finite components, link
    with nothing; so do vectors of different lengths.  No link is below
    ``min_cosine``; the index finds nearly all above.

    Reference points are taken from a sample of the vectors, by a hash of their
    ids: at most twice the square root of their number, from 64 to ``MAX_PIVOTS``.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    rows = checkpointed(vectors.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("entry")))
    entries = checkpointed(rows.where("entry IS NOT NULL").groupBy("entry", "label").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")))
    n = entries.count()
    most = min(MAX_PIVOTS, max(64, 2 * math.isqrt(n)))
    chosen = entries.select("embedding", F.xxhash64("first").alias("h")).orderBy("h").limit(2 * most).toArrow()
    if n:
        width = entries.agg(F.max(F.size("embedding"))).first()[0]
        pivots = _apart(_matrix(chosen.column("embedding").combine_chunks(), width), min_cosine, most)
        found = checkpointed(_lists(entries, pivots, min_cosine).applyInArrow(_compare(min_cosine), "first long, links long, root long"))
        labels = connected_components(found.where("first != root").select(F.col("first").alias("a"), F.col("root").alias("b")))
        links = found.groupBy("first").agg(F.sum("links").alias("links"))
        entries = entries.join(links, "first", "left").join(labels, F.col("first") == F.col("node"), "left")
    else:
        entries = entries.withColumn("links", F.lit(0)).withColumn("label", F.lit(None).cast("long"))
    known = entries.select(F.col("entry").alias("e"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce(labels["label"] if n else F.lit(None), "first").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, F.col("entry") == F.col("e"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _lists(entries: DataFrame, pivots: np.ndarray, min_cosine: float):
    """The inverted lists, long ones as pairs of chunks."""
    fields = "first long, copies long, label string, embedding array<double>"
    plain = entries.select("first", "copies", F.concat_ws(":", "label", F.size("embedding")).alias("label"), F.col("embedding").cast("array<double>"))
    described = checkpointed(plain.mapInArrow(_describe(pivots, min_cosine), fields + ", pivots array<int>"))
    # Vectors meet in the list of the smaller of their nearest points.
    lists = F.explode(F.filter("pivots", lambda p: p <= F.col("pivots")[0])).alias("pivot")
    named = described.select("*", lists)
    lengths = described.select("label", lists).groupBy("label", "pivot").agg(
        F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (named.join(lengths, ["label", "pivot"]).withColumn("chunk", chunk).withColumn("other", met)
            .withColumns({"one": F.least("chunk", "other"), "two": F.greatest("chunk", "other")})
            .groupBy("label", "pivot", "one", "two"))
