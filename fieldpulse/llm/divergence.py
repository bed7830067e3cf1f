"""How far the sources of a language differ in their words.

Each source of a language has a count for every term of that language.  The
counts lie in a segment tree over term ids, and trees are hash-consed: subtrees
with equal counts are one node, within a source and between sources.  Two sources
are compared by walking their trees together.  A pair of nodes that comes up again
is not walked again: its price is worked out once and counted as often as it occurs.
Terms are put in order of their frequency, so that the many rare ones, which most
sources lack, make up equal subtrees.

A tree is cut into blocks of terms that are compared by different tasks, and the
prices of the blocks are added up.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.tokens import slices
from fieldpulse.session import checkpointed, ship_library

MIN_DOCUMENTS = 3
UNIT = 1_000_000_000    # shares are whole numbers of this part
TOP = 200               # terms that are listed for each source
BLOCK_CELLS = 1 << 21   # counts in a block, of all sources together
# ASCII letters in lower case; other ASCII characters part terms.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term in each language and source, and its documents."""
    for batch in batches:
        for part in slices(batch, "text"):
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            names = sorted({(g["lang"], g["source"]) for g in groups.to_pylist()})
            code = {name: k for k, name in enumerate(names)}
            group = np.array([code[g["lang"], g["source"]] for g in groups.to_pylist()], np.int64)
            found = [t.translate(_TERMS).split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            terms = pa.array(list(chain.from_iterable(found)), pa.binary()).dictionary_encode()
            if not len(terms):
                continue
            of = np.repeat(np.arange(len(found)), np.fromiter(map(len, found), np.int64, len(found)))
            size = len(terms.dictionary)
            in_document, n = np.unique(of * size + terms.indices.to_numpy(), return_counts=True)
            cells, at = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
            yield pa.record_batch({
                "lang": pa.array([x for x, _ in names], pa.string()).take(pa.array(cells // size)),
                "source": pa.array([x for _, x in names], pa.string()).take(pa.array(cells // size)),
                "term": terms.dictionary.take(pa.array(cells % size)).cast(pa.string()),
                "n": pa.array(np.bincount(at, n).astype(np.int64)), "docs": pa.array(np.bincount(at).astype(np.int64))})


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * (counts + 1) / total)``, digit by digit, so that counts
    of any size fit into 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Forest:
    """Hash-consed segment trees, one for each row of ``counts``.

    ``levels`` run from the leaves up; each holds the two children of every node,
    and ``roots`` the node at the top of each row.  ``leaves`` are counts.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        self.leaves, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1), return_inverse=True)
        nodes = nodes.reshape(len(counts), width)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = nodes.max(initial=0) + 1
            pairs, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = nodes.reshape(len(counts), -1)
            self.levels.append((pairs // size, pairs % size))
        self.roots = nodes[:, 0]

    def compare(self, first: np.ndarray, second: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prices of rows ``first`` against ``second``, and the other way round."""
        pair, a, b = np.arange(len(first)), self.roots[first], self.roots[second]
        known = []
        for left, right in reversed(self.levels):
            size = max(left.max(), right.max()) + 1
            below = np.concatenate([(pair * size + left[a]) * size + left[b], (pair * size + right[a]) * size + right[b]])
            nodes, place = np.unique(below, return_inverse=True)  # each pair of nodes once
            known.append(place)
            pair, a, b = nodes // size // size, nodes // size % size, nodes % size
        filled = self.leaves[a] >= 0  # the others pad the tree
        p = shares(np.maximum(self.leaves[a], 0), totals[first][pair])
        q = shares(np.maximum(self.leaves[b], 0), totals[second][pair])
        there, back = np.where(filled, gap(p, q), 0), np.where(filled, gap(q, p), 0)
        for place in reversed(known):
            half = len(place) // 2
            there, back = (price[place[:half]] + price[place[half:]] for price in (there, back))
        return there, back


def _compare_block(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Prices of one block of terms for all pairs of sources of a language, and the
    terms by which each source exceeds its language most."""
    terms = terms.sort_by([("lang_n", "descending"), ("term", "ascending")])
    groups = groups.sort_by("source")
    names, lang = groups.column("source").combine_chunks(), groups.column("lang")[0]
    totals = groups.column("total").to_numpy()
    source = pc.index_in(terms.column("source").combine_chunks(), value_set=names).to_numpy()
    coded = terms.column("term").combine_chunks().dictionary_encode()
    place = np.argsort(pc.sort_indices(coded.dictionary).to_numpy())  # of each term, in order of its bytes
    column, n, lang_n = coded.indices.to_numpy(), terms.column("n").to_numpy(), terms.column("lang_n").to_numpy()
    counts = np.zeros((len(names), len(coded.dictionary)), np.int64)
    counts[source, column] = n

    forest = Forest(counts)
    first, second = np.triu_indices(len(names), 1)
    there, back = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    at_once = max(1, BLOCK_CELLS // counts.shape[1])
    for k in range(0, len(first), at_once):
        there[k:k + at_once], back[k:k + at_once] = forest.compare(first[k:k + at_once], second[k:k + at_once], totals)

    p, q = shares(n, totals[source]), shares(lang_n, groups.column("lang_total").to_numpy()[source])
    above = np.flatnonzero(p > q)
    value = gap(p, q)[above]
    order = np.lexsort((place[column[above]], -value, source[above]))
    above, value = above[order], value[order]
    own = source[above]
    top = np.arange(len(own)) - np.searchsorted(own, own) < TOP
    above, value = above[top], value[top]

    of = np.concatenate([first, second, source[above]])
    items = pa.concat_arrays([names.take(pa.array(second)), names.take(pa.array(first)), terms.column("term").combine_chunks().take(pa.array(above))])
    parts = ["pair"] * (2 * len(first)) + ["term"] * len(above)
    return pa.table({"lang": pa.array([lang.as_py()] * len(of), pa.string()), "source": names.take(pa.array(of)), "part": pa.array(parts, pa.string()),
                     "item": items, "value": pa.array(np.concatenate([there, back, value]))})


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``lang_n`` (in all of its sources)
    of the terms in at least ``min_documents`` documents of their language."""
    ship_library(docs.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    return (docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
            .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .withColumn("lang_n", F.sum("n").over(of_term)).withColumn("docs", F.sum("docs").over(of_term))
            .where(F.col("docs") >= min_documents).select("lang", "source", "term", "n", "lang_n"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How much each source differs from the others, and its most typical terms.

    Reads ``text``, ``lang`` and ``source``, null being '', and ignores other columns.
    Terms are runs of letters and other characters beyond ASCII, in lower case.
    With shares p and q of a term (one added to each count), its value is
    (p - q)² / q.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``: for ``pair`` the value against each other source of the language over
    all terms, for ``term`` the first 200 terms that are more frequent in the source
    than in its language.  Ties are in order of the item.  Repeated rows count each.
    A source without terms is compared like any other; an empty table gives no rows.
    """
    counts = checkpointed(term_counts(docs))
    every = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    terms = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_sum"))
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("sum"))
    groups = checkpointed(every.join(sums, ["lang", "source"], "left").join(of_lang, "lang", "left").select(
        "lang", "source", (F.coalesce("sum", F.lit(0)) + F.col("v")).alias("total"), (F.col("lang_sum") + F.col("v")).alias("lang_total")))

    # Terms of like frequency are dealt to blocks together.
    band = F.floor(F.log2("lang_n")).cast("int").alias("band")
    width = F.greatest(F.lit(64), F.least(F.lit(4096), F.lit(BLOCK_CELLS) / F.col("n_sources")))
    n_sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    bands = checkpointed(terms.groupBy("lang", band).agg(F.count(F.lit(1)).alias("size")).join(n_sources, "lang")
                         .select("lang", "band", F.ceil(F.col("size") / width).cast("int").alias("blocks")))
    dealt = (counts.withColumn("band", band).join(F.broadcast(bands), ["lang", "band"])
             .withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")))
    blocks = bands.select("lang", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).join(groups, "lang")
    keys = ["lang", "band", "block"]
    priced = dealt.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        _priced, "lang string, source string, part string, item string, value long")

    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (priced.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(by_value)).where((F.col("part") == "pair") | (F.col("rank") <= TOP)))


def _priced(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """:func:`_compare_block`, or nothing for a block without terms."""
    if terms.num_rows:
        return _compare_block(terms, groups)
    return pa.table({c: pa.array([], pa.int64() if c == "value" else pa.string()) for c in ("lang", "source", "part", "item", "value")})
