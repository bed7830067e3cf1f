"""Quality rules: fixed limits, then robust multivariate outliers.

Every document is described by a few statistics of its words and lines.  Those
within the fixed limits are judged against documents of their language and
source: the minimum covariance determinant (Rousseeuw and Van Driessen, 1999)
estimates centre and scatter from the most concentrated part of a group, so
that the outliers themselves have no say, and a document too far from the
centre by Mahalanobis distance is rejected.
Everything here is built from DataFrame functions; texts are read once and
never shuffled, and estimates are sums over rows of a few numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from fieldpulse.llm.words import WORD, restored, set_aside
from fieldpulse.session import checkpointed

SYMBOLS = "#*$%&|<>"
SHINGLE = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The least spread that counts for word length, symbols, repeated lines and
# repeated words: most clean documents have no symbol and no repeated line, and
# one of them must not make an outlier.  One repeat of a line is left out of both
# shares, since in a short text it is a large part.
SPREADS = (0.05, 0.05, 0.15, 0.12)
CORE_SHARE = 0.75
STEPS = 4
MIN_GROUP = 200
# Squared distance from which a document is rejected, the 99.9% point of a
# chi-square of four degrees, where the median distance is at least that of a
# normal distribution.  With the least spreads, each statistic can reach it alone.
MAX_DISTANCE = 18.47
MEDIAN_DISTANCE = 3.357


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are sorted by a 64-bit hash, so that equal ones are neighbours.
    """
    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))).alias("h"), i.alias("i"))

    def equal_neighbours(windows: Column) -> Column:
        pairs = F.zip_with(windows, F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))),
                           lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-SHINGLE).alias("last")),
                           lambda s, i: F.struct((s["n"] + F.least(F.lit(SHINGLE), i - s["last"])).alias("n"), i.alias("last")),
                           lambda s: s["n"])

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), window))
    return F.when(F.size(words) > SHINGLE, _let(_let(windows, equal_neighbours), covered)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a
    word), ``n_dup_lines``, ``longest_dup_line`` (its words) and
    ``n_repeat_words``; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        equal = F.zip_with(lines, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))),
                           lambda a, b: F.when(a == b, F.regexp_count(a, F.lit(WORD))))
        return _let(F.filter(equal, lambda n: n.isNotNull()), lambda repeats: F.struct(
            F.size(lines).cast("long").alias("n_lines"), F.size(repeats).cast("long").alias("n_dup_lines"),
            F.coalesce(F.array_max(repeats), F.lit(0)).cast("long").alias("longest_dup_line")))

    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(f"({WORD})")), of_words).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(F.sort_array(lines), of_lines).alias("lines"))


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Documents with ``_s``, their statistics, and ``_x``, those that are
    compared: logarithms and roots of shares, which are near to normal in clean
    text, or null where a fixed limit has decided."""
    s = F.col("_s")
    n, chars = s["words"]["n_words"], F.greatest(s["word_chars"], F.lit(1))
    dup_lines = F.greatest(s["lines"]["n_dup_lines"] - 1, F.lit(0))
    repeat_words = F.greatest(s["words"]["n_repeat_words"] - 2 * s["lines"]["longest_dup_line"], F.lit(0))
    vector = F.array(F.log(chars / n), F.sqrt(s["n_symbols"] / chars), F.sqrt(dup_lines / s["lines"]["n_lines"]), F.sqrt(repeat_words / n))
    failed = (n < MIN_WORDS) | (100 * s["words"]["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    return docs.withColumn("_s", text_statistics(F.col("text"))).withColumn("_x", F.when(~failed, vector))


def _groups(described: DataFrame) -> DataFrame:
    """The group against which each language and source is judged: itself, or
    if it has few documents, the small ones of its language, or all small ones."""
    sizes = described.groupBy("lang", "source").agg(F.count("_x").alias("n"))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n")).otherwise(0)
    pooled = F.sum(small).over(Window.partitionBy("lang"))
    name = F.when(F.col("n") >= MIN_GROUP, F.struct(F.lit(0).alias("pool"), "lang", "source"))
    for_language = F.struct(F.lit(1).alias("pool"), "lang", F.lit(None).cast("string").alias("source"))
    for_all = F.struct(F.lit(2).alias("pool"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))
    return sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                        F.to_json(F.coalesce(name, F.when(pooled >= MIN_GROUP, for_language), for_all)).alias("group"))


def _of_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` with what ``groups`` says of their language and source."""
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(groups, same).drop("_lang", "_source")


def _estimate(core: DataFrame, by: list[str]) -> DataFrame:
    """Centre ``m0``.. and Cholesky factor ``l00``.. of the scatter of the
    vectors of each group, with the least spreads added, and ``volume``, the
    product of the factor's diagonal (the root of the determinant)."""
    x, pairs = F.col("_x"), list(combinations_with_replacement(range(len(SPREADS)), 2))
    found = core.groupBy(*by).agg(*(F.avg(x[i]).alias(f"m{i}") for i in range(len(SPREADS))),
                                  *(F.covar_pop(x[i], x[j]).alias(f"c{j}{i}") for i, j in pairs))
    for i, j in pairs:  # column by column
        rest = F.col(f"c{j}{i}") - sum((F.col(f"l{j}{k}") * F.col(f"l{i}{k}") for k in range(i)), F.lit(0.0))
        found = found.withColumn(f"l{j}{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + SPREADS[i] ** 2) if i == j else rest / F.col(f"l{i}{i}"))
    volume = F.lit(1.0)
    for i in range(len(SPREADS)):
        volume = volume * F.col(f"l{i}{i}")
    return found.select(*by, *(f"m{i}" for i in range(len(SPREADS))), *(f"l{j}{i}" for i, j in pairs), volume.alias("volume"))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``_x``, by forward substitution."""
    solved: list[Column] = []
    for i in range(len(SPREADS)):
        rest = F.col("_x")[i] - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * y for k, y in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def robust_limits(described: DataFrame) -> DataFrame:
    """Per language and source the centre and scatter of its group's most
    concentrated documents, and ``scale``, by which distances are divided.

    Two first cores are tried, the documents nearest to the medians and those
    nearest to the mean.  Each step takes the ``CORE_SHARE`` of the documents
    that are nearest by the last estimate and estimates anew, which never
    widens the scatter; the estimate of the smaller determinant counts.
    """
    groups = checkpointed(_groups(described))
    vectors = checkpointed(_of_group(described.where(F.col("_x").isNotNull()).select("lang", "source", "_x"), groups)
                           .select("group", "_x"))
    medians = vectors.groupBy("group").agg(F.array(*(F.percentile_approx(F.col("_x")[i], 0.5, 1000) for i in range(len(SPREADS)))).alias("mid"))
    off = sum(((F.col("_x")[i] - F.col("mid")[i]) ** 2 / SPREADS[i] ** 2 for i in range(len(SPREADS))), F.lit(0.0))
    near_median = vectors.join(medians, "group").select("group", "_x", F.lit(0).alias("start"), off.alias("d"))
    near_mean = vectors.join(_estimate(vectors, ["group"]), "group").select("group", "_x", F.lit(1).alias("start"), _distance().alias("d"))
    measured, by = near_median.unionByName(near_mean), ["group", "start"]
    for _ in range(STEPS):
        nearest = checkpointed(measured.groupBy(*by).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("most")))
        estimates = checkpointed(_estimate(measured.join(nearest, by).where("d <= most"), by))
        measured = vectors.join(estimates, "group").withColumn("d", _distance())
    scales = measured.groupBy(*by).agg(F.greatest(F.lit(1.0), F.percentile_approx("d", 0.5, 1000) / MEDIAN_DISTANCE).alias("scale"))
    first = Window.partitionBy("group").orderBy("volume", "start")
    best = estimates.join(scales, by).withColumn("_k", F.row_number().over(first)).where("_k = 1").drop("_k", "start", "volume")
    return checkpointed(groups.join(best, "group", "left").drop("group"))


def _kept() -> Column:
    return F.col("_x").isNotNull() & F.coalesce(_distance() / F.col("scale") <= MAX_DISTANCE, F.lit(True))


def quality_report(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored.  ``base_failed``: under 50 words, or over half of them in repeated
    three-word windows; so a null or empty text fails.  ``kept`` is false for
    those and for outliers.  A null language or source is a value like any
    other; repeated rows are judged alike.
    """
    described = checkpointed(_with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text"))
    return _of_group(described, robust_limits(described)).select(
        "doc_id", "_s.words.n_words", "_s.word_chars", "_s.n_symbols", "_s.lines.n_dup_lines", "_s.words.n_repeat_words",
        F.col("_x").isNull().alias("base_failed"), _kept().alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.  They are written
    once with their statistics: describing texts costs more than copying them."""
    rows = checkpointed(_with_statistics(set_aside(docs, "text", "lang", "source")))
    return restored(_of_group(rows, robust_limits(rows.select("lang", "source", "_x"))).where(_kept()), docs)
