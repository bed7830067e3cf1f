"""Mixing sources to target weights by Pareto order sampling (Rosen, 1997).

Every source gets a target number of words.  A document is expected to enter
the mix ``rate`` times, more often the more it is preferred within its source.
Its whole copies are certain.  The fraction left is its inclusion probability
p in a draw without replacement: documents are ranked by their random odds
u / (1 - u) divided by their inclusion odds p / (1 - p), and the first ones are
taken until the source's words are reached.  The random numbers are hashes of
the document ids, so reruns agree, and one number per source, the rank at which
its draw ends, is all that has to be known to mix a document.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.words import n_words, restored, set_aside
from fieldpulse.session import checkpointed

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """Target words of each source of ``sizes`` (source, source_size).

    The sources, by code point with null last, take ``weights`` in turn and
    share ``share`` times all words.  None gets more than ``max_copies`` times
    its own words; the excess is shared by weight among the others.  So all
    stand at one level of words per weight, or are full below it.  Sources are
    ordered by where they are full; at each, ``level`` is what it and those
    behind it would get if all before it were full.  That is highest, and
    right, at the first source that it doesn't fill.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(ordered) - 1) % len(weights)].cast("double")
    cap = F.col("source_size") * F.lit(float(max_copies))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    behind = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (sizes.withColumns({"weight": weight, "cap": cap})
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", left / F.sum("weight").over(behind))
            .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("weight", "cap", "full_at", "level"))


def _preference(size: Column) -> Column:
    """Documents of running text are preferred to fragments: 1/2 at 200 words."""
    return size / (size + 200.0)


def _expected(size: Column, plan: Column, max_copies: int) -> Column:
    """Expected copies of a document: its source's rate, shifted by how far
    its preference (0 to 1) lies from the source's mean by words.  Stays within
    0 and ``max_copies``, and the source's expected words stay its target."""
    rate = plan["rate"]
    shift = F.least(rate, max_copies - rate) * (_preference(size) - plan["mean_preference"])
    return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_copies)), rate + shift))).otherwise(0.0)


def _rank(doc_id: Column, expected: Column, seed: int) -> Column:
    """Pareto rank mapped to 0..1 (small ranks enter first); null without a fraction."""
    p = expected - F.floor(expected)
    u = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = u * (1 - p)
    return F.when(p > 0, odds / (odds + (1 - u) * p))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                max_copies: int = 2, seed: int = 42, rows_per_cell: int = 10_000) -> DataFrame:
    """What each source contributes: ``source``, ``source_size``, ``target``,
    ``rate``, ``mean_preference`` and ``last_rank``.

    The rank at which a source's draw ends is found in two steps: word counts
    of cells of ranks tell the cell in which the target is reached, and only
    that cell's documents are sorted.
    """
    sized = checkpointed(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")))
    size = F.col("size")
    per_source = checkpointed(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.coalesce(F.try_divide(F.sum(size * _preference(size)), F.sum("size")), F.lit(0.0)).alias("mean_preference")))
    plan = checkpointed(source_targets(per_source, weights, share, max_copies).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))))

    cells = 1024 + sized.count() // rows_per_cell
    drawn = (with_plan(sized, plan).withColumn("expected", _expected(size, F.col("_plan"), max_copies))
             .select("source", "size", F.col("_plan.target").alias("target"),
                     (F.floor("expected") * size).alias("certain"),
                     _rank(F.col("doc_id"), F.col("expected"), seed).alias("rank"))
             .withColumn("cell", F.floor(F.col("rank") * cells)))
    in_source, so_far = Window.partitionBy("source"), Window.partitionBy("source").orderBy("cell")
    reached = (drawn.groupBy("source", "cell", "target")
               .agg(F.sum("certain").alias("certain"), F.sum(F.when(F.col("rank").isNotNull(), size).otherwise(0)).alias("words"))
               .withColumn("open", F.col("target") - F.sum("certain").over(in_source))
               .withColumn("open", F.col("open") - F.sum("words").over(so_far) + F.col("words"))
               .where(F.col("cell").isNotNull() & (F.col("open") >= 0) & (F.col("open") < F.col("words")))
               .select(F.col("source").alias("s"), F.col("cell").alias("c"), "open"))
    ranked = Window.partitionBy("s").orderBy("rank")
    last = (drawn.join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
            .withColumn("middle", F.sum("size").over(ranked) - size / 2)
            .groupBy("s").agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("open"), F.col("rank"))),
                                         F.min("c") / float(cells)).alias("last_rank")))
    # Where no cell reaches the target, all fractions together are the target.
    return (plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("last_rank", F.coalesce("last_rank", F.lit(1.0))).drop("s"))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with their source's row of the plan as a struct ``_plan``."""
    packed = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    return docs.join(packed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def n_copies(doc_id: Column, size: Column, plan: Column, max_copies: int = 2, seed: int = 42) -> Column:
    """How often a document enters the mix."""
    expected = _expected(size, plan, max_copies)
    drawn = F.coalesce(_rank(doc_id, expected, seed) <= plan["last_rank"], F.lit(False))
    return (F.floor(expected) + drawn.cast("long")).cast("long")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its words, its source's words and target, and ``taken``:
    the words that the mix takes from it, repeats counted.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Null and empty texts have no words and are never taken.  A null source is a
    source of its own.  Rows that repeat an id and size are taken alike.
    """
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    copies = n_copies(F.col("doc_id"), F.col("size"), F.col("_plan"))
    return with_plan(sized, checkpointed(mixing_plan(docs))).select(
        "doc_id", "size", F.col("_plan.source_size").alias("source_size"),
        F.col("_plan.target").alias("target"), (copies * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as
    often as it is taken.  No text is shuffled: a document needs only its
    source's row of the plan."""
    copies = n_copies(F.col("doc_id"), F.col("_size"), F.col("_plan"))
    # Words are counted before the join, once for each document.
    sized = set_aside(docs, "doc_id", "text", "source").withColumn("_size", n_words(F.col("text")))
    rows = with_plan(sized, checkpointed(mixing_plan(docs)))
    return restored(rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))), docs)
