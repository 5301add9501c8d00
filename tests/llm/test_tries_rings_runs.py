"""Conversation tries, sharding and periodic runs against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from staylens.llm import conversation_trie, hash_ring, periodic_runs
from staylens.llm.word_arrays import text_bytes, word_hashes, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(turns, ids):
    """Every node of the trie, by listing the members of every beginning."""
    said = defaultdict(list)
    for conv_id, turn, role, text in turns:
        said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    ways = {conv_id: tuple(turn[2:] for turn in sorted(said.get(conv_id, []))) for conv_id in {*ids, *said} - {None}}
    members = defaultdict(list)
    for conv_id, way in ways.items():
        for depth in range(len(way) + 1):
            members[way[:depth]].append(conv_id)
    rows = []
    for way, convs in members.items():
        below = [other for other in members if other[:len(way)] == way]
        leaves = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        saved = sum((len(members[other]) - 1) * len(WORD.findall(other[-1][1])) for other in below if other)
        ends = ",".join(map(str, sorted(conv_id for conv_id in convs if ways[conv_id] == way)))
        rows.append((
            min(convs), len(way), min(members[way[:-1]]) if way else None, len(convs),
            sum(len(other) == len(way) + 1 for other in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


@pytest.mark.parametrize("container_size", [0, 1, 5, 1000])
def test_trie_equals_listing_all_beginnings(spark, container_size):
    # Conversations made up for the test: copies, shared beginnings, a long chain of logged snapshots,
    # null turns, roles and texts, repeated turns, and conversations without turns.
    rng = random.Random(container_size)
    turns = [(5000 + n, turn, "user", f"step {turn}") for n in range(30) for turn in range(n)]
    for conv_id in range(-40, 160):
        talk = [] if conv_id % 50 == 0 else [rng.choice("ab") * rng.randint(1, 2) + " c" for _ in range(rng.randint(1, 5))]
        turns += [(conv_id, turn, rng.choice(["user", None]), text) for turn, text in enumerate(talk)]
    turns += [(2000 + n, turn, "user", text) for n in range(700) for turn, text in enumerate(["hello there", "hot copy", "bye"])]
    turns += [(7, None, "user", None), (8, None, None, "x"), (300, 0, "user", "again"), (300, 0, "user", "again"), (None, 0, "user", "lost")]
    ids = [(n,) for n in range(-40, 160)]
    frame = spark.createDataFrame([(*turn, 1) for turn in turns], "conv_id long, turn int, role string, text string, depth int")
    nodes = conversation_trie.build_trie(frame, spark.createDataFrame(ids, "conv_id long"), container_size)
    assert Counter(map(tuple, nodes.collect())) == plain_trie(turns, {n for n, in ids})


def test_trie_of_nothing_has_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.build_trie(empty).count() == 0


def plain_runs(words, min_words, min_repeats):
    """Runs by trying every start, end and period."""
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                part = words[start:start + length]
                if not any(part[:-p] == part[p:] for p in range(1, period)):
                    found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (4, 3), (6, 4)])
def test_runs_equal_trying_all(min_words, min_repeats):
    rng = random.Random(1)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(1, 200):
            loop = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
            words += (loop * rng.randint(1, 9))[:rng.randint(1, 150)]
        data = text_bytes(" ".join(words))
        runs = periodic_runs.find_runs(word_hashes(data, *word_spans(data)), min_words, min_repeats)
        assert list(map(tuple, runs.tolist())) == plain_runs(words, min_words, min_repeats), words


def test_collapsed_texts_and_digests(spark):
    # Texts made up for the test.
    loop = " ".join(["so it  goes\n"] * 40)
    texts = [None, "", " \n", "plain text", f"well {loop}, no", loop + loop, "la " * 30 + "do re " * 20, "long " * 200_000, "é 東京\xa0x " * 9]
    rows = [(None if n == 3 else 2**60 + n, text, "clash") for n, text in enumerate([*texts, texts[4]])]
    collapsed = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    digests = {(row["doc_id"], row["collapsed_sha256"]): row for row in periodic_runs.run_digests(collapsed).collect()}
    assert len(digests) == 10
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = [(0, 200_000, 1)] if len(words) == 200_000 else plain_runs(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(word for i, word in enumerate(words) if i not in dropped)
        row = digests[doc_id, hashlib.sha256(left.encode()).hexdigest()]
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert (row["n_runs"], row["runs_sha256"]) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (best[1] and 1000 * best[1] // best[2])


def test_shards_are_balanced_and_slots_gapless(spark):
    # Null and repeated ids, a third of all rows being one row, and texts of very different length.
    rng = random.Random(3)
    rows = [(n if n % 7 else None, "word " * rng.randint(0, 60) if n % 11 else None, n) for n in range(4000)]
    rows += [(5, "the same row again", 0)] * 2000 + [(9999, "x" * 30_000, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(6)
    placed = hash_ring.shard_documents(documents, 10).collect()
    assert Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in placed) == Counter(
        (doc_id, len(text or "") + 16, zlib.crc32((text or "").encode())) for doc_id, text, _ in rows)
    sizes, slots = Counter(), defaultdict(list)
    for row in placed:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    mean = sum(sizes.values()) / 10
    assert len(sizes) == 10 and max(sizes.values()) <= 1.001 * mean and min(sizes.values()) > 0.97 * mean
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert hash_ring.shard_documents(documents.limit(0), 10).count() == 0


def test_a_further_shard_moves_few_documents():
    rng = random.Random(4)
    loads = {(cell, 0): rng.randint(100, 5000) for cell in range(0, hash_ring.CELLS, 3)}
    before, after = (hash_ring.place_on_ring(loads, shards, 0.0001) for shards in (40, 41))
    moved = sum(load for cell, load in loads.items() if before[cell] != after[cell]) / sum(loads.values())
    assert moved < 0.05, moved
