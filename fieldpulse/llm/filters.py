"""How quality filters interact when they are applied one after the other.

Every filter has a table of the ids that it rejects.  For each prefix of filters,
a left-anti join with their tables gives the survivors, and left-semi joins with
the next filter's table give what it removes and what was gone before.

Documents of one part that bear the same labels and stand in the same tables
fare alike in every order.  So one id stands for all of them, with their number,
and the prefixes are worked out on a few such ids, however many documents there are.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.words import WORD
from fieldpulse.session import checkpointed, scratch_folder

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
SAME = ("doc_id", "text_md5")  # what tells documents apart, also where an id is repeated


def failing_ids(docs: DataFrame) -> DataFrame:
    """The documents that each filter rejects, a table for each value of ``filter``.

    ``A``: under 200 words.  ``B``: under half of the words are distinct.  ``C``:
    over 3% of the characters are capitals A to Z.  ``D``: holds one of
    ``#$%&*|``.  ``E``: the text of a document with a smaller id.

    Reads ``doc_id`` and ``text``; a null text is an empty one.  Documents are
    known by ``doc_id`` and ``text_md5``.  A null id is never smaller or larger.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(f"({WORD})")).alias("words"))
    found = read.select(
        "doc_id", F.md5("text").alias("text_md5"), F.array_compact(F.array(
            F.when(F.size("words") < MIN_WORDS, F.lit("A")),
            F.when(100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * F.size("words"), F.lit("B")),
            F.when(100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length("text"), F.lit("C")),
            F.when(F.col("text").rlike(SYMBOLS), F.lit("D")))).alias("filters"))
    found = checkpointed(found)
    # The first document of each text has an id of its own, so copies meet no hot key.
    first = found.groupBy("text_md5").agg(F.min("doc_id").alias("doc_id"))
    copies = found.where("doc_id IS NOT NULL").join(first, list(SAME), "left_anti").select(*SAME, F.lit("E").alias("filter"))
    path = scratch_folder(docs.sparkSession, "failing")
    rejected = found.select(*SAME, F.explode("filters").alias("filter")).unionByName(copies).distinct()
    rejected.write.partitionBy("filter").parquet(path)
    return docs.sparkSession.read.schema("doc_id long, text_md5 string, filter string").parquet(path)


def _alike(docs: DataFrame, labels: DataFrame, failing: DataFrame) -> DataFrame:
    """Documents that fare alike: ``id``, their ``part`` and labels, number and filters."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"), F.coalesce("lang", F.lit("")).alias("part"))
    rejected = failing.groupBy(*SAME).agg(F.sort_array(F.collect_set("filter")).alias("filters"))
    joined = rows.join(known, "doc_id", "left").alias("r").join(rejected.alias("f"), F.expr("r.doc_id <=> f.doc_id AND r.text_md5 = f.text_md5"), "left")
    kinds = joined.groupBy("part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"),
                           F.coalesce("filters", F.array().cast("array<string>")).alias("filters")).agg(F.count(F.lit(1)).alias("n"))
    return checkpointed(kinds.withColumn("id", F.struct("part", "good", "toxic", "filters")))


def filter_interactions(docs: DataFrame, labels: DataFrame, failing: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """What each filter does at each place of every order of the filters.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``, and ``failing`` is like :func:`failing_ids`, with
    a filter for each of ``letters``.  Other columns are ignored.

    Returns a row for each ``part`` (language, '' for null), ``filter_order`` and
    ``step``, with numbers of documents: ``kept`` after this step, ``removed`` by it,
    ``redundant`` (rejected by this filter, removed before), ``unique_fails``
    (rejected by no other filter), ``good_lost`` and ``toxic_lost`` (removed here,
    with the label), and ``shapley``, what the filter removes over all orders.
    Repeated rows count each; documents without a label, or with a null one, are
    neither good nor toxic; an empty table gives no rows.
    """
    letters = "".join(sorted(letters))
    kinds = _alike(docs, labels, failing)
    rejected = kinds.select(F.col("id").alias("of"), F.explode("filters").alias("by"))
    steps = [("".join(before), f) for k in range(len(letters)) for before in combinations(letters, k) for f in letters if f not in before]
    stage = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in steps)))
    reached = kinds.select("id", "part", "good", "toxic", "n", stage.alias("s")).select("id", "part", "good", "toxic", "n", "s.*")

    earlier = (F.col("id") == F.col("of")) & F.col("before").contains(F.col("by"))
    now = (F.col("id") == F.col("of")) & (F.col("filter") == F.col("by"))
    survivors = reached.join(rejected, earlier, "left_anti")
    removed = survivors.join(rejected, now, "left_semi")
    counted = {
        "kept": survivors.join(rejected, now, "left_anti"),
        "removed": removed,
        "redundant": reached.join(rejected, now, "left_semi").join(rejected, earlier, "left_semi"),
        "unique_fails": removed.where(F.length("before") == len(letters) - 1),
        "good_lost": removed.where("good = 1"),
        "toxic_lost": removed.where("toxic = 1"),
    }
    rows = reached.select("part", "before", "filter", F.lit(None).cast("string").alias("what"), F.lit(0).cast("long").alias("n"))
    for what, those in counted.items():
        rows = rows.unionByName(those.select("part", "before", "filter", F.lit(what).alias("what"), "n"))
    sums = rows.groupBy("part", "before", "filter").agg(
        *(F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).alias(what) for what in counted))

    orders = [("".join(order), k + 1, "".join(sorted(order[:k])), order[k]) for order in permutations(letters) for k in range(len(letters))]
    of_filter = Window.partitionBy("part", "filter")
    return (sums.join(F.broadcast(docs.sparkSession.createDataFrame(orders, "filter_order string, step int, before string, filter string")), ["before", "filter"])
            .withColumn("unique_fails", F.max("unique_fails").over(of_filter)).withColumn("shapley", F.sum("removed").over(of_filter))
            .select("part", "filter_order", "step", *counted, "shapley"))
