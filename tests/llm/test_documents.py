"""Document operations on small invented texts, against plain Python versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from staylens.llm import packing, quality_classifier, quality_rules, shingle_join, source_mixing, token_shards
from staylens.llm.word_encoding import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
STORY = " ".join(f"word{n} of the tale, told" for n in range(40))
# Made up for the tests: empty, repeated, badly spaced, very long and non-Latin texts.
TEXTS = [
    None, "", " ", "one", "It's  a dog's\n life ", STORY, STORY.upper(), STORY + " and more", STORY.replace("word7 ", "other "),
    "same line\nsame line\n\nlast #1", "naïve café\xa0 Œuvre 東京 \U0001f600<|endoftext|>", "long text, " * 3000, STORY,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "en" if n % 5 else None, f"s{n % 3}" if n % 4 else None, "x") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


@pytest.fixture(scope="module")
def encoder():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_remembered_words_give_the_ids_of_whole_texts(encoder):
    words = WordEncoder(TOKENIZER, max_words=20)
    for text in [*TEXTS, "a \n  b \n", " x", "don't 's !'s", "\ta\t b", "a\0 b"]:
        assert np.frombuffer(words.encode(text), words.dtype).tolist() == encoder(text)


def test_names_of_special_tokens_can_be_plain_text():
    ids = [np.frombuffer(words.encode("a<|endoftext|>b"), words.dtype).size for words in (
        WordEncoder(TOKENIZER), WordEncoder(TOKENIZER, plain_specials=True))]
    assert ids == [3, 9]


def test_token_store_round_trip(spark, documents, encoder, scratch_dir):
    rows = documents.select("doc_id", "text").unionByName(documents.where("doc_id IN (4, 5)").select("doc_id", "text"))
    rows = rows.unionByName(spark.createDataFrame([(None, "no key")], "doc_id long, text string"))
    path = os.path.join(scratch_dir, "token-store")
    token_shards.write_token_shards(rows, path, TOKENIZER, end_id=2, ids_per_shard=500)
    expected, start = [], 0
    for doc_id, text in sorted(map(tuple, rows.collect()), key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*encoder(text), 2]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    found = token_shards.read_token_digests(spark, path).orderBy("start").collect()
    assert [tuple(row) for row in found] == expected


@pytest.mark.parametrize("n", [0, 1, 2, 3, 1000])
def test_index_finds_every_key_and_no_other(n):
    keys = np.random.default_rng(n).choice(10**6, n, replace=False)
    ids = [np.arange(key % 4, dtype="<u2").tobytes() for key in keys.tolist()]
    shard = token_shards.TokenShard(token_shards.shard_bytes(keys.tolist(), ids, np.dtype("<u2")))
    assert shard.find(keys).tolist() == list(range(n))
    assert (shard.find(np.arange(10**6, 10**6 + 500)) == -1).all()
    assert [len(shard.ids(row)) for row in range(n)] == [key % 4 for key in keys.tolist()]


def test_packing_cuts_documents_into_powers_of_two(documents, encoder):
    pieces = packing.pack_documents(documents, TOKENIZER, max_length=64).toPandas()
    assert pieces["sequence_id"].is_unique
    for doc_id, text in enumerate(TEXTS):
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(piece, "<u4") for piece in own["ids"]])
        assert ids.tolist() == [*encoder(text), 1] and set(own["doc_tokens"]) == {len(ids)}
        assert [len(piece) // 4 for piece in own["ids"]] == [1 << bucket for bucket in own["bucket"]]
        assert own["bucket"].max() <= 6 and own["bucket"].is_monotonic_decreasing


def test_mix_meets_targets_and_reruns_agree(documents):
    mix = source_mixing.mix_sources(documents, (3.0, 1.0, 2.0))
    rows = {row["doc_id"]: row for row in mix.collect()}
    assert rows == {row["doc_id"]: row for row in source_mixing.mix_sources(documents, (3.0, 1.0, 2.0)).collect()}
    source = {row["doc_id"]: row["source"] for row in documents.collect()}
    taken, targets = Counter(), {}
    for doc_id, row in rows.items():
        assert row["size"] == len(WORD.findall(TEXTS[doc_id] or "")) and 0 <= row["taken"] <= 2 * row["size"]
        taken[source[doc_id]] += row["taken"]
        targets[source[doc_id]] = row["target"]
    assert all(abs(taken[name] - target) < 1.001 for name, target in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows.values()))
    repeated = source_mixing.repeat_documents(documents, mix)
    words = Counter()
    for row in repeated.collect():
        words[row["doc_id"]] += len(WORD.findall(row["text"]))
    assert repeated.columns == documents.columns
    assert words == Counter({doc_id: row["taken"] for doc_id, row in rows.items() if row["taken"]})


def test_rule_counts_match_plain_python(documents):
    found = {row["doc_id"]: row for row in quality_rules.judge_documents(documents).collect()}
    for doc_id, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_rules_drop_text_unlike_its_language(spark):
    plain = [(n, f"the house {n} of the town is in a street and it was " * 1 + " ".join(f"w{chr(97 + n)}{k}" for k in range(60)), "en") for n in range(25)]
    odd = [(99, " ".join(f"W{k}!!###" for k in range(80)), "en")]
    verdicts = quality_rules.judge_documents(spark.createDataFrame(plain + odd, "doc_id long, text string, lang string"))
    assert {row["doc_id"] for row in verdicts.collect() if not row["kept"]} == {99}


def test_rules_judge_languages_of_few_documents(spark):
    # Made up for the test: five documents of a language, one of which is noise, beside a larger language.
    texts = [("xx", " ".join(f"kala{chr(97 + n)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400))) for n in range(4)]
    texts += [("xx", "#$%& " * 3 + " ".join(f"#{k}$%" for k in range(900)))]
    texts += [("en", " ".join(f"the {chr(97 + n)}{chr(97 + k % 26)}" for k in range(99))) for n in range(9)]
    documents = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "doc_id long, lang string, text string")
    rows = {row["doc_id"]: row for row in quality_rules.judge_documents(documents).collect()}
    assert [n for n in range(5) if not rows[n]["kept"]] == [4]
    # The distances again, in plain Python.
    common = quality_rules._common_word_table()
    found = [quality_rules.text_statistics(text, common)[-2:] for lang, text in texts if lang == "xx"]
    for at, name in enumerate(("character_distance", "word_distance")):
        shares = np.array([histograms[at] for histograms in found])
        for n, own in enumerate(shares):
            middle, total = (own + shares.mean(axis=0)) / 2, 0.0
            for side in (own, shares.mean(axis=0)):
                total += sum(p * np.log2(p / m) for p, m in zip(side, middle) if p > 0) / 2
            assert rows[n][name] == pytest.approx(total**0.5, abs=1e-6)


def test_classifier_learns_from_rows_that_are_not_held_out(spark):
    rng = np.random.default_rng(1)
    words = np.array(["river", "stone", "and", "the", "walks", "over", "bridge", "with", "quiet", "song"])
    texts = [(n, " ".join(rng.choice(words, 80)) + "." if n % 2 else " ".join(w.upper() + "!!" for w in rng.choice(words, 80))) for n in range(300)]
    documents = spark.createDataFrame([*texts, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)] + [(300, None)], "doc_id long, quality int")
    scores = quality_classifier.score_documents(documents, labels).collect()
    assert len(scores) == 302 and all(0 <= row["score"] <= 1 for row in scores)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in scores)
    assert all(row["predicted"] == row["doc_id"] % 2 for row in scores if row["doc_id"] < 300)
    unlearned = quality_classifier.score_documents(documents, labels.where("quality = 1"))
    assert {row["score"] for row in unlearned.collect()} == {0.5}


def brute_force_groups(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(lower))
        sets.append({tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    links = [
        (a, b) for a, one in enumerate(sets) for b, other in enumerate(sets[:a])
        if one and other and 100 * len(one & other) >= 80 * len(one | other)]
    for _ in sets:  # as many sweeps as a chain of links could need
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return [(len(one), group) for one, group in zip(sets, root, strict=True)]


def test_similar_documents_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"t{n}" for n in range(60)]
    # Near copies of one text, some only linked through others, beside texts that share a passage.
    near = [" ".join(base[:at] + ["changed"] + base[at + 1:]) for at in rng.integers(0, 60, 25)]
    shared = [" ".join(base[:20] + [f"u{n}x{k}" for k in range(40)]) for n in range(10)]
    texts = [*TEXTS, *near, *shared, "A b C", "a B c"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shingle_join.similar_documents(rows).orderBy("doc_id").collect()
    assert [(row["n_shingles"], row["component_id"]) for row in found] == brute_force_groups(texts)


def test_near_copy_without_id_stays_alone(spark):
    rows = [(1, STORY), (None, STORY + " and more"), (None, STORY + " or so"), (2, STORY + " as well"), (3, "another text")]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = [(row["doc_id"], row["component_id"]) for row in found]
    assert sorted(groups, key=str) == [(1, 1), (2, 1), (3, 3), (None, None), (None, None)]


def test_empty_tables_give_empty_results(spark, documents, scratch_dir):
    none = documents.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(scratch_dir, "empty-store")
    token_shards.write_token_shards(none, path, TOKENIZER, end_id=2)
    results = [
        token_shards.read_token_digests(spark, path), packing.pack_documents(none, TOKENIZER),
        source_mixing.mix_sources(none, (1.0,)), quality_rules.judge_documents(none),
        quality_classifier.score_documents(none, labels), shingle_join.similar_documents(none),
    ]
    assert [result.count() for result in results] == [0] * 6


def test_parity_bits_differ_at_most_where_sets_do():
    rng = np.random.default_rng(8)
    for _ in range(200):
        both, one, other = (rng.integers(0, 1 << 63, rng.integers(0, 300), np.uint64) for _ in range(3))
        a, b = (np.array(shingle_join.parity_bits(np.unique(np.concatenate([both, own])))) for own in (one, other))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(one) + len(other)


def test_documents_ask_several_members_of_a_group(spark):
    # Document 9 shares a shingle with each of five members of one group.
    rows = [(shingle, doc, (100, 100, 100, 4)) for shingle in range(5) for doc in (shingle, 9)]
    entries = spark.createDataFrame(rows, "shingle long, class long, reach struct<low: int, high: int, left: int, matches: int>")
    roots = spark.createDataFrame([(doc, 0) for doc in range(1, 5)], "node long, root long")
    apart = shingle_join._entries_apart(entries, roots, 1)
    asked = shingle_join._pairs_with_leaders(apart, 80, 4).where("a = 9").collect()
    assert len({row["b"] for row in asked}) == 4 and {row["b"] for row in asked} <= set(range(5))


def test_edge_of_a_large_group_is_not_compared_with_all_its_members(spark, monkeypatch):
    # Made up for the test: variants of one text, most of which are similar only to the few with fewest changes.
    rng = np.random.default_rng(10)
    texts = []
    for n in range(300):
        words = [f"w{at}" for at in range(250)]
        for at in rng.choice(np.arange(5, 245, 5), rng.choice([1, 2, 3, 4], p=[0.05, 0.15, 0.4, 0.4]), replace=False):
            words[at] = f"own{n}x{at}"
        texts.append(" ".join(words))
    compare, compared = shingle_join.similar_pairs, []

    def counting(texts, classes, pairs, *rest):
        compared.append(pairs.count())
        return compare(texts, classes, pairs, *rest)

    monkeypatch.setattr(shingle_join, "similar_pairs", counting)
    found = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(row["n_shingles"], row["component_id"]) for row in found.orderBy("doc_id").collect()] == brute_force_groups(texts)
    assert sum(compared) <= 10 * len(texts), compared


def test_groups_of_near_misses_match_brute_force(spark):
    # Made up for the test: variants of one text, most of which share just under four fifths of their shingles.
    rng = np.random.default_rng(9)
    texts = []
    for n in range(150):
        words = [f"w{at}" for at in range(300)]
        for at in rng.choice(300, rng.integers(4, 10), replace=False):
            words[at] = f"own{n}x{at}"
        texts.append(" ".join(words))
    found = shingle_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(row["n_shingles"], row["component_id"]) for row in found.orderBy("doc_id").collect()] == brute_force_groups(texts)
