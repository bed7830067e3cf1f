"""Filter interactions, source divergence and the class language model against
plain versions.  All texts are made up for these tests."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import brown, divergence, filters

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    pick = random.Random(8)
    words = {n: [a + b for a in sounds for b in sounds] for n, sounds in (("aa", ["ka", "lo", "Mi", "tu", "ré"]), ("bb", ["sch", "ung", "EIT", "zu"]))}
    texts = [(" ".join(pick.choices(words[n], k=pick.choice((3, 60, 250)))), n) for n in ["aa", "bb"] * 30]
    texts += [texts[0], texts[2], (texts[4][0] + " $", "aa"), ("x " * 300, "aa"), ("A B C", None), (None, "aa"), ("", "bb"), (" \n\t", "cc"), ("12 & 3", "cc"), ("k" * 70_000, "aa")]
    rows = [(i if i != 9 else None, t, n, f"s{i % 3}" if i % 7 else None, 1, "x", "y") for i, (t, n) in enumerate(texts)]
    return rows + [rows[3], (5, "another text of the same id", "aa", "s1", 1, "x", "y")]


@pytest.fixture(scope="module")
def docs(spark):  # with columns that are named like those the operators add
    return spark.createDataFrame(_rows(), "doc_id long, text string, lang string, source string, n long, part string, word string").repartition(3)


def test_filter_interactions_equal_plain_sets(spark, docs):
    labels = [(i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, 60, 2)]
    first, failed = {}, []
    rows = [(i, t or "", n or "") for i, t, n, *_ in _rows()]
    for i, text, _ in rows:
        if i is not None:
            first[text] = min(i, first.get(text, i))
    for i, text, _ in rows:
        words = WORDS.findall(text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 re.search("[#$%&*|]", text), i is not None and first[text] < i)
        failed.append({f for f, fails in zip("ABCDE", tests) if fails})
    good, toxic = {i for i, g, _ in labels if g}, {i for i, _, t in labels if t}
    wanted, shapley = {}, Counter()
    for part in {n for *_, n in rows}:
        own = {k for k, row in enumerate(rows) if row[2] == part}
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in failed[k]}
                left = left - gone
                shapley[part, f] += len(gone)
                wanted[part, "".join(order), step] = (len(left), len(gone), sum(f in failed[k] for k in own) - len(gone), sum(failed[k] == {f} for k in own),
                                                      sum(rows[k][0] in good for k in gone), sum(rows[k][0] in toxic for k in gone))
    found = filters.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), filters.failing_ids(docs)).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == wanted and len(found) == len(wanted)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in found)


@pytest.mark.parametrize("top, cells", [(200, 1 << 21), (3, 200)])
def test_source_divergence_equals_plain_sums(docs, monkeypatch, top, cells):
    monkeypatch.setattr(divergence, "TOP", top)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in _rows():
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    wanted = set()
    for lang, of_lang in documents.items():
        kept = [t for t, n in of_lang.items() if n >= 3]
        sources = {s: Counter({t: c[t] for t in kept}) for (n, s), c in counts.items() if n == lang}

        def share(c, t):
            return 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))

        def value(c, other, t):
            return (share(c, t) - share(other, t)) ** 2 // share(other, t)

        everything = sum(sources.values(), Counter())
        for s, c in sources.items():
            pairs = [(o, sum(value(c, d, t) for t in kept)) for o, d in sources.items() if o != s]
            terms = [(t, value(c, everything, t)) for t in kept if c[t] and share(c, t) > share(everything, t)]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                wanted |= {(lang, s, part, item, v, k) for k, (item, v) in enumerate(ranked, 1) if part == "pair" or k <= top}
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert set(found) == wanted and len(found) == len(wanted)


def test_shares_of_large_counts_are_exact():
    counts, total = [0, 1, 10**13, 3 * 10**15 - 1], 3 * 10**15 + 7
    assert divergence.shares(np.array(counts), np.array([total] * 4)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_equal_subtrees_are_one_node():
    forest = divergence.Forest(np.array([[1, 2, 1, 2, 0, 0, 0, 0], [0, 0, 0, 0, 1, 2, 1, 2]]))
    assert [len(left) for left, _ in forest.levels] == [2, 2, 2]


def _tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def test_word_scores_equal_plain_counts(docs):
    learned = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    seen = Counter(w for i, t, *_ in _rows() if i is None or i % 4 != 1 for w in _tokens(t))
    total, kinds = sum(seen.values()), len(seen)
    wanted = [(str(i), i is None or i % 4 != 1, len(_tokens(t)), sum(seen[w] > 0 for w in _tokens(t)), total,
               round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in _tokens(t)), 6)) for i, t, *_ in _rows()]
    found = brown.class_model_scores(docs, learned).collect()
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6)) for r in found) == sorted(wanted)
    assert all(r.score <= 0 for r in found)


def test_classes_predict_unseen_texts(spark):
    """Nouns follow articles and verbs follow nouns, so classes tell more than words alone."""
    pick = random.Random(3)
    kinds = [["the", "a", "one"], [f"noun{i}" for i in range(30)], [f"verb{i}" for i in range(30)]]
    texts = [" ".join(pick.choice(kinds[k % 3]) for k in range(60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = brown.class_model_scores(docs, F.col("doc_id") % 5 != 1).where("NOT learned").agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    best = 60 * 40 * (math.log10(3) + 2 * math.log10(30)) / 3
    assert -held_out[1] < 1.1 * best < -held_out[0]


def test_best_class_has_the_largest_likelihood():
    rng = np.random.default_rng(1)
    n = 12
    pairs = rng.integers(0, 9, (n, n)) * (rng.random((n, n)) < 0.5)
    classes = np.array([0, *rng.integers(1, 5, n - 1)])

    def matrix(classes):
        found = np.zeros((brown.CLASSES + 2,) * 2)
        np.add.at(found, (classes[:, None], classes[None, :]), pairs)
        return found

    def likelihood(classes):
        m = matrix(classes)
        return brown._xlogx(m).sum() - brown._xlogx(m.sum(axis=0)).sum() - brown._xlogx(m.sum(axis=1)).sum()

    for word in range(1, n):
        others = np.arange(n) != word
        after, before = (np.bincount(classes[others], x[others], brown.CLASSES + 2) for x in (pairs[word], pairs[:, word]))
        choice = brown.best_class(matrix(classes), classes[word], before, after, pairs[word, word])
        tried = [likelihood(np.where(others, classes, k)) for k in range(1, brown.CLASSES + 1)]
        assert tried[choice - 1] == pytest.approx(max(tried))


def test_a_class_model_is_a_distribution():
    counts = np.zeros((brown.CLASSES + 2,) * 2)
    counts[:5, :5] = np.arange(25).reshape(5, 5)
    assert brown.smoothed(counts).sum(axis=1) == pytest.approx(1)
    assert brown.smoothed(0 * counts).sum(axis=1) == pytest.approx(1)


def test_empty_tables_and_nothing_to_learn(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filters.filter_interactions(none, labels, filters.failing_ids(none)).count() == 0
    assert divergence.source_divergence(none).count() == 0
    assert brown.class_model_scores(none, F.lit(True)).count() == 0
    unknown = brown.class_model_scores(docs, F.lit(False)).collect()
    assert all((r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0) for r in unknown)
