"""Language model of word classes (Brown et al., 1992).

A word's probability is that of its class after the class of the word before,
times that of the word in its class.  Exchange clustering (Martin et al., 1998)
finds the classes: the most frequent words start one each, and words then move
to whichever class makes the corpus most likely.

* Texts are encoded once into blocks, each a list of its distinct words and the
  places of its tokens in that list.
* Frequent words, those that make up a share of at least 1 / ``FREQUENT`` of all
  tokens, exchange places in rounds.  There are at most ``FREQUENT`` of them
  however large the corpus is, so their classes fit into every task.
* All other words seen twice or more join the class that suits their neighbours
  best.  Words seen once form a class with those never seen: where one stood, a
  new word may.

Counts of words stay in tables.  A block learns those of its own words by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from fieldpulse.llm.tokens import slices
from fieldpulse.session import checkpointed, ship_library

CLASSES = 64
FREQUENT = 1 << 17
ROUNDS = 10
END, RARE = 0, CLASSES + 1  # classes of the end of a text, and of words that are not frequent
_STATES = CLASSES + 2
_BUCKET_TOKENS = 1 << 21
_TASK_WORDS = 1000


def _hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _end() -> int:
    """The end of a text counts as an empty word."""
    return int(_hashes([b""])[0])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts; ``counts`` are those of the texts to learn from."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            # bytes.lower changes A to Z only
            texts = [pa.array([*(t.as_py() or b"").lower().split(), b""], pa.binary()) for t in part.column("text").cast(pa.binary())]
            lengths = np.fromiter(map(len, texts), np.int32, len(texts))
            coded = pa.chunked_array(texts).combine_chunks().dictionary_encode()
            codes, learn = coded.indices.to_numpy(), part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            # The most frequent words come first, so that most codes need only their lower half.
            order = np.argsort(-np.bincount(codes), kind="stable")
            codes = np.argsort(order).astype(np.uint32)[codes]
            counts = np.bincount(codes[np.repeat(learn, lengths)], minlength=len(order))
            yield pa.record_batch({
                "block": pa.array([block]), "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "learn": pa.array([learn]), "lengths": pa.array([lengths]), "words": pa.array([_hashes(coded.dictionary.to_pylist())[order]]),
                "counts": pa.array([counts]), "low": pa.array([codes.astype("<u2").tobytes()], pa.binary()),
                "high": pa.array([(codes >> 16).astype("<u2").tobytes()], pa.binary())})
            block += 1


def _blocks(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct words, tokens, lengths of texts and whether to learn, of each block."""
    for k in range(table.num_rows):
        words, lengths, learn = (table.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("words", "lengths", "learn"))
        low, high = (np.frombuffer(table.column(c)[k].as_buffer(), "<u2") for c in ("low", "high"))
        yield words, low | high.astype(np.int32) << 16, lengths, learn.astype(bool)


class Lexicon:
    """Numbers for some words, given by their hashes, and one for all others."""

    def __init__(self, words: np.ndarray, numbers: np.ndarray, other: int):
        order = np.argsort(words)
        self.words, self.numbers, self.other = words[order], numbers[order], other

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), self.other)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], self.other)


def _count_pairs(lexicon: Lexicon):
    """How often each two frequent words follow each other."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, codes, lengths, learn in _blocks(batch):
                number = lexicon(words)[codes[np.repeat(learn, lengths)]].astype(np.int64)
                before = np.concatenate([[0], number[:-1]])  # a text follows the end of another
                pairs, n = np.unique(before[:len(number)] << 20 | number, return_counts=True)
                yield pa.record_batch({"a": pa.array(pairs >> 20), "b": pa.array(pairs & (1 << 20) - 1), "n": pa.array(n)})
    return count


def _neighbours(batch: pa.RecordBatch, side: str, classes: np.ndarray) -> np.ndarray:
    """Classes beside each word on one side: a row of counts for each word."""
    lists = batch.column(side)
    of = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
    other, n = (lists.flatten().field(f).to_numpy() for f in ("word", "n"))
    own = batch.column("word").to_numpy()[of] == other  # a word beside itself moves with itself
    cells = np.bincount(of * _STATES + classes[other], np.where(own, 0, n), batch.num_rows * _STATES)
    return cells.reshape(-1, _STATES)


def _transitions(classes: np.ndarray):
    """Counts of each class after each other one, added up in each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_STATES, _STATES))
        for batch in batches:
            own = classes[batch.column("word").to_numpy()]
            np.add.at(total, own, _neighbours(batch, "after", classes))
            np.add.at(total, (own, own), batch.column("twice").to_numpy())
        yield pa.record_batch({"cell": pa.array(np.arange(total.size)), "n": pa.array(total.ravel().astype(np.int64))})
    return count


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(matrix: np.ndarray, own: int, before: np.ndarray, after: np.ndarray, twice: float) -> int:
    """The class to which a word of class ``own`` should move.

    ``matrix`` counts classes that follow each other, ``before`` and ``after``
    the classes beside the word, ``twice`` the word beside itself.  The word is
    taken out of its class, and its gain in likelihood in each class compared.
    """
    rest = matrix.copy()
    rest[own] -= after
    rest[:, own] -= before
    rest[own, own] -= twice
    nexts, lasts = np.flatnonzero(after), np.flatnonzero(before)  # only these cells change
    ahead = _xlogx(rest[:, nexts] + after[nexts]) - _xlogx(rest[:, nexts])
    behind = _xlogx(rest[lasts] + before[lasts, None]) - _xlogx(rest[lasts])
    gain = ahead.sum(axis=1) + behind.sum(axis=0)
    # A class beside itself gains from both sides at once.
    corner = np.diag(rest)
    gain += _xlogx(corner + before + after + twice) - _xlogx(corner + after) - _xlogx(corner + before) + _xlogx(corner)
    for total, more in ((rest.sum(axis=1), after.sum() + twice), (rest.sum(axis=0), before.sum() + twice)):
        gain -= _xlogx(total + more) - _xlogx(total)
    return int(np.argmax(gain[1:CLASSES + 1])) + 1


def _exchange(classes: np.ndarray, matrix: np.ndarray, turn: int):
    """New classes of the words whose turn it is, and of those that have none."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy()
            before, after = _neighbours(batch, "before", classes), _neighbours(batch, "after", classes)
            due = ((word % 2 == turn % 2) | (classes[word] == RARE)) & (word > 0) & (word < len(classes) - 1)
            found = [best_class(matrix, classes[word[k]], before[k], after[k], batch.column("twice")[k].as_py()) for k in np.flatnonzero(due)]
            yield pa.record_batch({"word": pa.array(word[due]), "class": pa.array(found, pa.int64())})
    return move


def _matrix(found: DataFrame) -> np.ndarray:
    """Counts of classes that follow each other, from the parts of all tasks."""
    matrix = np.zeros(_STATES * _STATES)
    for cell, n in found.groupBy("cell").agg(F.sum("n")).where("cell IS NOT NULL").collect():
        matrix[cell] = n
    return matrix.reshape(_STATES, _STATES)


def exchange_classes(encoded: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the ``frequent`` words (hashes, most frequent first, the end of
    a text before them), and counts of classes that follow each other.

    Half of the words move at once, each by its gain with the others in place.
    The classes of the likeliest round count.
    """
    n = len(frequent)
    lexicon = Lexicon(frequent, np.arange(n), n)
    pairs = checkpointed(encoded.mapInArrow(_count_pairs(lexicon), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")))
    after = pairs.select(F.col("a").alias("word"), F.struct(F.col("b").alias("word"), "n").alias("after"), F.lit(None).alias("before"))
    before = pairs.select(F.col("b").alias("word"), F.lit(None).alias("after"), F.struct(F.col("a").alias("word"), "n").alias("before"))
    lists = checkpointed(after.unionByName(before).repartition(1 + n // _TASK_WORDS, "word").groupBy("word").agg(
        F.collect_list("after").alias("after"), F.collect_list("before").alias("before"),
        F.coalesce(F.max(F.when(F.col("after.word") == F.col("word"), F.col("after.n"))), F.lit(0)).alias("twice")))
    classes = np.full(n + 1, RARE)
    classes[:CLASSES + 1] = np.arange(len(classes[:CLASSES + 1]))
    classes[n] = RARE
    best = None
    for turn in range(ROUNDS + 1):
        matrix = _matrix(lists.mapInArrow(_transitions(classes), "cell long, n long"))
        likelihood = _xlogx(matrix).sum() - _xlogx(matrix.sum(axis=0)).sum() - _xlogx(matrix.sum(axis=1)).sum()
        # The first matrix has words without a class.
        if turn < 2 or likelihood > best[0]:
            best = likelihood, classes, matrix
        if turn == ROUNDS:
            break
        moved = lists.mapInArrow(_exchange(classes, matrix, turn), "word long, class long").toPandas()
        classes = classes.copy()
        classes[moved["word"]] = moved["class"]
    return best[1], best[2]


def _contexts(lexicon: Lexicon, buckets: int):
    """The classes beside words that are not frequent: in each bucket its words,
    how often each occurs, and the classes before and after, one word behind the other."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, codes, lengths, learn in _blocks(batch):
                codes = codes[np.repeat(learn, lengths)]
                own = lexicon(words).astype(np.uint16)[codes]
                at = np.flatnonzero(own == RARE)  # never the last: that is an end
                order = np.lexsort((codes[at], (words % buckets)[codes[at]]))
                at = at[order]
                beside = np.concatenate([np.uint16([END]), own])[at] << 8 | own[at + 1]
                first = np.flatnonzero(np.diff(codes[at], prepend=-1))
                word, times = words[codes[at[first]]], np.diff(first, append=len(at)).astype("<u4")
                bucket, start = np.unique(word % buckets, return_index=True)
                cuts = list(zip(start, np.append(start[1:], len(word))))
                ends = np.append(first, len(at))
                yield pa.record_batch({
                    "bucket": pa.array(bucket), "words": pa.array([word[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "times": pa.array([times[a:b].tobytes() for a, b in cuts], pa.binary()),
                    "beside": pa.array([beside[ends[a]:ends[b]].astype("<u2").tobytes() for a, b in cuts], pa.binary())})
    return find


def _join_classes(matrix: np.ndarray):
    """The class of each word whose neighbours it suits best."""
    weights = np.log(matrix + 0.5)
    total = np.log(matrix.sum(axis=0) + 0.5)[1:CLASSES + 1]

    def join(contexts: pa.Table) -> pa.Table:
        found, times, beside = (np.frombuffer(b"".join(contexts.column(c).to_pylist()), kind) for c, kind in (("words", "<i8"), ("times", "<u4"), ("beside", "<u2")))
        words, of = np.unique(found, return_inverse=True)
        of = np.repeat(of, times) * _STATES
        before, after = (np.bincount(of + side, minlength=len(words) * _STATES).reshape(-1, _STATES) for side in (beside >> 8, beside & 255))
        fit = before @ weights[:, 1:CLASSES + 1] + after @ weights[1:CLASSES + 1].T - 2 * np.outer(before.sum(axis=1), total)
        return pa.table({"word": pa.array(words), "class": pa.array(fit.argmax(axis=1) + 1)})
    return join


def _describe(lexicon: Lexicon, counts: Lexicon, sizes: np.ndarray, once: int):
    """Texts as classes, with what their words contribute to the scores."""
    def describe(blocks: pa.Table, known: pa.Table) -> pa.Table:
        rare = known.column("word").to_numpy()
        of_rare, n_rare = Lexicon(rare, known.column("class").to_numpy(), RARE), Lexicon(rare, known.column("n").to_numpy(), 0)
        parts = []
        for k, (words, codes, lengths, _) in enumerate(_blocks(blocks)):
            own, n = lexicon(words), counts(words)
            own, n = np.where(n > 0, own, of_rare(words)), np.where(n > 0, n, n_rare(words))
            new = np.where(n > 0, 0.5 / max(once, 1), 0.5 if once else 1.0)
            emission = np.log10(np.where(own == RARE, new, n / np.maximum(sizes[own], 1)))
            starts = np.cumsum(lengths) - lengths
            ids = blocks.column("doc_ids")[k].values
            classes, ends = own.astype(np.uint8)[codes].tobytes(), np.append(starts, len(codes)).tolist()
            parts.append(pa.table({
                "doc_id": ids, "learn": blocks.column("learn")[k].values, "n_tokens": pa.array(lengths.astype(np.int64)),
                "n_known": pa.array(np.add.reduceat((n > 0)[codes], starts, dtype=np.int64)),
                "base": pa.array(np.add.reduceat(np.log10(n + 0.5)[codes], starts)), "emission": pa.array(np.add.reduceat(emission[codes], starts)),
                "classes": pa.array([classes[a:b] for a, b in zip(ends, ends[1:])], pa.binary())}))
        return pa.concat_tables(parts) if parts else _NO_TEXTS
    return describe


_NO_TEXTS = pa.table({"doc_id": pa.array([], pa.int64()), "learn": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()),
                      "base": pa.array([], pa.float64()), "emission": pa.array([], pa.float64()), "classes": pa.array([], pa.binary())})


def _steps(classes: bytes) -> np.ndarray:
    """The classes of a text, each with the one before, as cells of a matrix."""
    own = np.frombuffer(classes, np.uint8).astype(np.int64)
    return np.concatenate([[END], own[:-1]]) * _STATES + own


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_STATES * _STATES, np.int64)
    for batch in batches:
        for classes in batch.column("classes"):
            total += np.bincount(_steps(classes.as_py()), minlength=len(total))
    yield pa.record_batch({"cell": pa.array(np.arange(len(total))), "n": pa.array(total)})


def smoothed(matrix: np.ndarray) -> np.ndarray:
    """Probability of each class after each other one.  Where few have followed
    a class, those of all places count more (Witten and Bell, 1991)."""
    everywhere = matrix.sum(axis=0)
    everywhere = np.where((everywhere > 0) | (np.arange(_STATES) == RARE), everywhere + 0.5, 0)
    everywhere /= everywhere.sum()
    kinds = np.maximum((matrix > 0).sum(axis=1, keepdims=True), 1)
    return (matrix + kinds * everywhere) / (matrix.sum(axis=1, keepdims=True) + kinds)


def class_model_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text, by a model of those where ``learn`` is true.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Tokens are words, A to
    Z in lower case, and one end of the text.  Returns ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens`` (all that
    were learned from), ``base_score`` (words by their own frequency, with half a
    count added to each and to the unknown) and ``score``.  A null or empty text is
    an end alone.  Repeated rows count each.  Where nothing is learned, all is
    unknown, and certain: the scores are 0.
    """
    ship_library(docs.sparkSession)
    encoded = checkpointed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        _encode, "block long, doc_ids array<long>, learn array<boolean>, lengths array<int>, words array<long>, counts array<long>, low binary, high binary"))
    own = encoded.select("block", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("block", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    vocabulary = checkpointed(own.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")))
    tokens, words, once = vocabulary.where(F.col("word") != _end()).agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1)).first()
    ends = (vocabulary.where(F.col("word") == _end()).first() or (0, 0))[1]
    tokens, words = (tokens or 0) + ends, words + (ends > 0)

    common = (vocabulary.where((F.col("word") != _end()) & (F.col("n") >= 2) & (F.col("n") * FREQUENT >= tokens))
              .orderBy(F.desc("n"), "word").toPandas())
    frequent = np.concatenate([[_end()], common["word"].to_numpy(np.int64)])
    classes, matrix = exchange_classes(encoded, frequent)
    lexicon = Lexicon(frequent, classes[:-1], RARE)

    contexts = encoded.mapInArrow(_contexts(lexicon, 1 + tokens // _BUCKET_TOKENS), "bucket long, words binary, times binary, beside binary")
    joined = contexts.groupBy("bucket").applyInArrow(
        _join_classes(matrix), "word long, class long")
    known = docs.sparkSession.createDataFrame([(int(w),) for w in frequent], "word long")
    rare = vocabulary.join(F.broadcast(known), "word", "left_anti")  # at most FREQUENT words
    rare = checkpointed(rare.join(joined, "word", "left").select(
        "word", "n", F.when(F.col("n") > 1, F.col("class")).otherwise(RARE).alias("class")))
    sizes = np.bincount(classes[:-1], np.concatenate([[ends], common["n"]]), _STATES)
    for k, n in rare.groupBy("class").agg(F.sum("n")).collect():
        sizes[k] += n

    counts = Lexicon(frequent, np.concatenate([[ends], common["n"].to_numpy(np.int64)]), 0)
    texts = checkpointed(encoded.drop("counts").groupBy("block").cogroup(own.select(F.col("block").alias("of"), "word").join(rare, "word").groupBy("of")).applyInArrow(
        _describe(lexicon, counts, sizes, once), "doc_id long, learn boolean, n_tokens long, n_known long, base double, emission double, classes binary"))
    follow = np.log10(np.maximum(smoothed(_matrix(texts.where("learn").select("classes").mapInArrow(_count_steps, "cell long, n long"))), 1e-300)).ravel()

    @F.arrow_udf("double")
    def of_classes(texts: pa.Array) -> pa.Array:
        return pa.array([follow[_steps(t)].sum() for t in texts.to_pylist()], pa.float64())

    return texts.select(
        "doc_id", F.col("learn").alias("learned"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(tokens + 0.5 * (words + 1)))).alias("base_score"),
        (F.col("emission") + of_classes("classes")).alias("score"))
