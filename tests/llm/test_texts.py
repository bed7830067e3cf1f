"""Operators on documents against plain versions of what they compute.

All texts are made up for these tests; addresses and numbers belong to nobody.
"""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import language, mixing, packing, privacy, quality, repeats, sharding, simhash, token_files, tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, size int, added string, n long"


def _rows():
    pick = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "sta", "vi", "qu", "")]
    texts = [" ".join(pick.choices(words, k=pick.choice((3, 30, 90, 300)))) for _ in range(60)]
    shared = " ".join(pick.choices(words, k=45))
    texts += [texts[0], texts[3] + " end", shared + " one", "two " + shared, shared + "\n" + shared]
    texts += [None, "", " \n\t ", "word", "A  b   c\n d", "x " * 3000, "é ü\x0bz # $\n\nline\nline"]
    return [(i * 3 if i != 7 else None, t, "aa" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "x", 2) for i, t in enumerate(texts)] + [(3, texts[1], "aa", "s1", 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_jump_hash_is_the_published_one(spark):
    def jump(key, shards):
        key, at, ahead = key & (1 << 64) - 1, -1, 0
        while ahead < shards:
            at, key = ahead, (key * 2862933555777941757 + 1) & (1 << 64) - 1
            ahead = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
        return at

    for row in spark.range(-50, 50).select("id", sharding.jump_hash(F.col("id"), 16).alias("a"), sharding.jump_hash(F.xxhash64("id"), 999).alias("b"), F.xxhash64("id").alias("h")).collect():
        assert (row.a, row.b) == (jump(row.id, 16), jump(row.h, 999))


def test_shards(docs):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    for shard in range(5):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t.encode()) + 1, zlib.crc32(t.encode())) for _, t in _texts(docs))


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix_report(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_report(docs).collect()))
    longest = max(r.size for r in rows)
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert target <= 2 * own[0].source_size
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    by_source = Counter()
    for r in rows:
        by_source[r.target, r.source_size] += r.taken
    assert all(abs(taken - target) <= longest for (target, _), taken in by_source.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0] == sum(r.taken for r in rows)


def test_targets_are_filled_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2).collect()}
    assert found == pytest.approx({"a": 200, "b": 2950 * 2 / 3, None: 2950 / 3})


def test_text_statistics(docs):
    for row in docs.select("text", quality.text_statistics(F.col("text")).alias("s")).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\f\r")]
        assert (row.s.words.n_words, row.s.words.n_repeat_words) == (len(words), len(covered))
        assert (row.s.word_chars, row.s.n_symbols) == (len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert row.s.lines.n_dup_lines == len(lines) - len(set(lines))


def test_outliers_are_rejected_and_clean_texts_kept(spark):
    pick = random.Random(2)
    clean = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(200)) for _ in range(400)]
    odd = [t.replace(" ", "%%% ") for t in clean[:20]]
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in enumerate(clean + odd)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.quality_report(docs).where("kept").collect()} == set(range(400))
    assert quality.good_documents(docs).columns == docs.columns


def test_each_kind_of_repetition_rejects_alone(spark):
    pick = random.Random(3)

    def words(n):
        return ["".join(pick.choices("abcdefgh", k=pick.randint(5, 9))) for _ in range(n)]

    def lines(n):
        return [" ".join(words(10)) for _ in range(n)]

    clean = ["\n".join(lines(20)) for _ in range(380)]
    clean += ["\n".join(own + own[:1]) for own in (lines(20) for _ in range(20))]
    menus = ["\n".join(f"{line}\nNext\nBack" for line in lines(20)) for _ in range(10)]
    phrases = ["\n".join(f"{line} {phrase}" for line in lines(20)) for phrase in (" ".join(words(5)) for _ in range(10))]
    texts = clean + menus + phrases
    docs = spark.createDataFrame([(i, t, "aa", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert all(rows[i].n_repeat_words == 0 and rows[i].n_dup_lines == 38 for i in range(400, 410))
    assert all(rows[i].n_dup_lines == 0 and rows[i].n_repeat_words < 0.35 * rows[i].n_words for i in range(410, 420))
    assert {i for i, r in rows.items() if r.kept} == set(range(400))


def test_one_repeated_line_rejects_no_short_text(spark):
    pick = random.Random(8)

    def text(n_lines, n_words):
        return [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(5, 9))) for _ in range(n_words)) for _ in range(n_lines)]

    texts = [text(12, 10) for _ in range(300)]
    short = [own + own[-1:] for own in (text(*size) for size in ((5, 10), (4, 16), (9, 12), (5, 25), (14, 10)) for _ in range(4))]
    docs = spark.createDataFrame([(i, "\n".join(t), "aa", "s") for i, t in enumerate(texts + short)], "doc_id long, text string, lang string, source string")
    rows = quality.quality_report(docs).collect()
    assert sum(r.n_dup_lines for r in rows) == len(short)
    assert all(r.kept for r in rows)


def test_simhash_groups_equal_all_pairs(docs):
    from xxhash import xxh64_intdigest

    def code(text):
        words = text.encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    known = {(i, code(t)) for i, t in _texts(docs)}
    label = {c: min(i for i, k in known if k == c and i is not None) for i, c in known if i is not None}
    for _ in label:
        label = {c: min(v for k, v in label.items() if (k ^ c).bit_count() <= 2) for c in label}
    found = simhash.simhash_groups(docs).collect()
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in found} == known
    assert all(r.component_id == (None if r.doc_id is None else label[int(r.fingerprint, 16)]) for r in found)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    wanted = {(i, c) for i, c in known if i is not None and label[c] == i}
    rows = [(r.doc_id, code(r.text or "")) for r in kept.collect() if r.doc_id is not None]
    assert sorted(rows) == sorted(wanted)


def test_different_texts_of_one_id_all_stay(spark):
    texts = [(4, "one two three four"), (4, "quite another text here"), (4, "one two three four"), (9, "quite another text here"), (None, "a")]
    kept = simhash.one_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(4, "one two three four"), (4, "quite another text here"), (None, "a")]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("shared", [0, 64])
def test_near_codes_are_linked(spark, monkeypatch, max_bits, shared):
    from fieldpulse.operators.components import connected_components

    monkeypatch.setattr(simhash, "MAX_SHARED", shared)
    pick = random.Random(max_bits)
    codes = {pick.getrandbits(64) for _ in range(12)}
    for code in list(codes):
        for _ in range(8):
            code ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            codes.add(code)
    codes = sorted(codes)
    label = list(range(len(codes)))
    for _ in codes:
        label = [min(label[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= max_bits) for c in codes]
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    links = simhash.near_links(spark.createDataFrame(rows, "first long, code long"), max_bits)
    found = {r.node: r.label for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == label


def test_repeats_equal_a_plain_pass(docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    seen, wanted = set(), []
    for i, text in sorted(_texts(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        words, removed = text.encode().split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                removed |= set(range(k, k + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in removed)
        wanted.append((str(i), len(words), len(removed), hashlib.sha256(kept).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in repeats.repeats_report(docs).collect()) == sorted(wanted)


def test_passages_are_found_by_the_automaton_alone(monkeypatch):
    passage = " ".join(f"word{i}" for i in range(30))
    documents = pa.table({"doc_id": [1, 2], "place": [1, 2], "text": [passage, "and " + passage], "hash": [5, 6], "block": pa.array([0, 0], pa.int32())})
    known = pa.table({"readable": pa.array([5 << 32 | i for i in range(23)], pa.int64())})

    def removed():
        windows = repeats._recurring_windows(documents, known)
        recurring = windows.filter(windows["again"]).append_column("before", pa.array([False] * sum(windows["again"].to_pylist()), pa.bool_()))
        return repeats._without_repeats(documents, recurring).column("n_removed").to_pylist()

    assert removed() == [0, 30]
    monkeypatch.setattr(repeats.Passages, "located", lambda self, known: np.zeros(len(self.codes), bool))
    assert removed() == [0, 0]


def test_languages_are_told_apart(spark):
    pick = random.Random(1)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["schr", "ung", "eit"], "cc": ["ção", "inh", "oes"]}
    rows = [(i, " ".join("".join(pick.choices(sounds[n], k=3)) for _ in range(40)), n) for i, n in enumerate(sorted(sounds) * 60)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.language_report(docs).collect()}
    assert all(found[i].lang_pred == n for i, _, n in rows)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_personal_data_equals_the_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    pick = random.Random(4)
    for _ in range(5000):
        text = "".join(pick.choices("ab@@..12 50+-()é%", k=pick.randint(1, 40)))
        wanted = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                fits = [True, kind == 1 and all(int(p) < 256 for p in m[0].split(".")),
                        12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 9 <= len(digits) <= 15][kind]
                wanted += [(m.start(), kind, m.end())] * fits
        assert privacy.personal_data(text) == sorted(wanted), text
    assert privacy.personal_data("0" * 5000 + ".1.1.1 " + "9" * 5000 + ".1.1.1") == [(0, 1, 5006)]


def test_words_in_values_are_told_apart():
    pick = random.Random(9)
    text = "ab cde f ghij k lm " * 4
    for _ in range(300):
        spans = [(a, a + pick.randint(1, 9)) for a in pick.sample(range(70), 5)]
        stretches = privacy._stretches(spans)
        for m in re.finditer("[a-z]+", text):
            assert privacy._covered(m, stretches) == any(a < m.end() and m.start() < b for a, b in spans)


def test_many_addresses_in_one_text_take_linear_time():
    text = " ".join(f"to{i} a{i}@made-up.example" for i in range(20_000))
    spans = privacy.personal_data(text)
    began = time.process_time()
    nearby = privacy._nearby(text, spans)
    assert len({row["value"] for row in nearby}) == 20_000 and privacy._rest(text, nearby) is None
    assert time.process_time() - began < 60


def test_terms_that_reveal_a_value_are_removed(spark):
    texts = [f"from{i} to{i} write Zorro, at z@made-up.example soon{i} ok{i}" for i in range(5)] + [f"write soon at {i}" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(99, None, "x")], "doc_id long, text string, added string")
    rows = {r.doc_id: r for r in privacy.privacy_report(docs).collect()}
    assert rows[0].spans == "term:16:22,email:26:43" and rows[99].spans == ""
    assert rows[0].base_sha256 == hashlib.sha256(b"email:26:43").hexdigest()
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[0] == "from0 to0 write [term] at [email] soon0 ok0" and clean[10] == texts[10] and clean[99] is None


def test_names_in_a_fixed_signature_are_removed(spark):
    pick = random.Random(6)

    def words(n):
        return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]

    # Made-up people: one signs different letters, the other one letter with a word changed.
    letters = [" ".join(words(40)) + "\nZorro Made, Editor z@made-up.example" for _ in range(5)]
    letter = words(60)
    copies = [" ".join([*letter[:k], "changed", *letter[k + 1:]]) + "\nQuux Made, Clerk q@made-up.example" for k in range(5)]
    texts = letters + copies + [" ".join(words(20)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert all(clean[i] == texts[i].replace("Zorro", "[term]").replace("Editor", "[term]").replace("z@made-up.example", "[email]") for i in range(5))
    assert all(clean[i] == texts[i].replace("q@made-up.example", "[email]") for i in range(5, 10))


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    texts = ["a  b", "a   b", " a b ", "a\n b", "a\n  b", "a \n b", "", "it's 12 345,67 <|endoftext|>", "a<|endoftext|>b <unk> </s>", "<|endoftext|>", "a\x01b c", "Σας é", "a  b", "a  b"]
    for _ in range(2):
        ids, counts = tokens.encoder(f"{TOKENIZERS}/{name}").encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@needs_tokenizers
def test_token_files_round_trip(docs, out_dir):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    manifest = token_files.write_token_files(docs, f"{out_dir}/tokens", path)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    wanted = []
    for i, text in _texts(docs):
        ids = np.append(tokens.encoder(path).encode(pa.array([text]))[0], 1).astype("<u4")
        wanted.append((str(i), len(ids), zlib.crc32(ids.tobytes())))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in rows) == sorted(wanted)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    files = [token_files.TokenFile(r.path) for r in manifest.collect()]
    assert sum((f.positions(np.array([12])) >= 0).sum() for f in files) == 1
    assert all((f.positions(np.array([13, -1, 10**12])) < 0).all() for f in files)


@pytest.mark.parametrize("n", [0, 1, 2, 50, 20_000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).permutation(10 * n + 1)[:n].astype(np.uint64)
    assert sorted(token_files.PerfectHash.build(keys)(keys)) == list(range(n))


def test_best_fit_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 65, 500)
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - length)
    sequences, offsets = packing.best_fit_decreasing(lengths, 64)
    assert sequences.max() + 1 == len(room)
    for k in range(len(room)):
        own = np.flatnonzero(sequences == k)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]] and lengths[own].sum() <= 64


@needs_tokenizers
def test_pieces_cover_their_documents(docs):
    rows = packing.pack_documents(docs, f"{TOKENIZERS}/byte_bpe_50k.json", capacity=128).collect()
    ids, counts = tokens.encoder(f"{TOKENIZERS}/byte_bpe_50k.json").encode(pa.array([t for _, t in _texts(docs)]))
    assert sum(r.length for r in rows) == counts.sum() + len(counts)
    assert all(r.length == 128 for r in rows if r.piece) and all(r.length <= 128 for r in rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


@needs_tokenizers
def test_no_documents_make_no_tokens(docs, out_dir):
    manifest = token_files.write_token_files(docs.limit(0), f"{out_dir}/tokens", f"{TOKENIZERS}/word_bpe_49k.json")
    assert token_files.read_token_files(manifest).count() == 0
    assert packing.pack_documents(docs.limit(0), f"{TOKENIZERS}/byte_bpe_50k.json").count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (sharding.shard_documents, mixing.mix_report, mixing.mix_documents, quality.quality_report, quality.good_documents,
                     simhash.simhash_groups, simhash.one_of_each, repeats.repeats_report, language.language_report, privacy.privacy_report, privacy.sanitise):
        assert operator(none).count() == 0
