"""Exact Jaccard join of documents on word n-grams, and the groups it links.

Prefix filtering: with shingles in one order for all documents, rare ones first,
two similar documents share some of their first shingles. A document whose first
shingles look frequent gets a longer prefix and asks for correspondingly more
shared shingles before it is compared (adaptive multi-match prefixes).

A group of near copies shares all its prefixes, so pairs aren't listed inside it:
members are first compared with a few leaders and then with the documents that seem
closest to them, and only pairs between documents that this leaves apart are listed
and compared. Parity bits of their sets tell which documents are close. They differ in
at most as many places as the sets, so no link between groups is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.llm.word_arrays import LOWER, mix, text_bytes, window_hashes, word_hashes, word_spans
from staylens.sources.workspace import fresh_folder

#: Counters of the frequency estimate, and slices in which tasks' counters are added.
COUNTERS, SLICES = 1 << 20, 16
#: Bits of the filter that spots shingles which two documents share.
FILTER_BITS = 1 << 26
#: Words of 64 parity bits for each set.
PARITY_WORDS = 32
#: Documents that share a prefix shingle from which on their pairs are told apart by parity bits.
CROWD = 8
#: The most shared prefix shingles that a document asks for.
MOST_MATCHES = 4
#: Others that each document is compared with in a round: leaders in the first, close ones in later rounds.
PARTNERS = 4
#: Documents sharing a shingle among which one task looks for the closest.
NEIGHBOURHOOD = 1_000
#: Close documents are compared again until fewer than one in so many of their pairs link.
WORTHWHILE = 10
#: Documents compared with the same leader in one task, and ids that are broadcast at most (24 bytes each).
MEMBERS_PER_TASK, BROADCAST_IDS = 500, 1_000_000


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, A-Z lower-cased.
    Fewer words count as one run, no words as none."""
    data = LOWER[text_bytes(text)]
    words = word_hashes(data, *word_spans(data))
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, size))


def set_class(found: np.ndarray) -> int:
    """A 64-bit hash of a whole set, which equal sets share."""
    total = mix(found + np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(mix(np.array([total]))[0].astype(np.int64))


def parity_bits(found: np.ndarray) -> list[int]:
    """For each of about two thousand hash values, whether a set has it an odd number of times."""
    places = (mix(found + np.uint64(1)) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    odd = np.bincount(places, minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares with any set at least ``percent`` similar to it."""
    return -(-percent * n // 100)


def prefix(found: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """The shingles by which a document looks for partners, and how many of them a
    partner must share. ``counts`` estimates how often each shingle occurs, with
    ``usual`` as their mean, which shingles of one document reach by collisions."""
    seen = counts[found % np.uint64(len(counts))]
    order = np.argsort(seen, kind="stable")  # the set is sorted, so ties are in hash order everywhere
    overlap = least_overlap(len(found), percent)
    first = len(found) - overlap + 1
    cost = np.maximum(seen[order[:first]] - usual - 3 * np.sqrt(usual + 1), 0).mean()
    matches = min(1 + int(np.log2(1 + cost)), MOST_MATCHES, overlap)
    return found[order[:first + matches - 1]], matches


def _merged(partial: DataFrame, dtype: str, merge: np.ufunc) -> np.ndarray:
    """The tasks' compressed arrays (``slice``, ``cells``) merged element by element,
    in two steps, so that no task reads more than a few hundred slices."""

    def together(group: pd.DataFrame) -> pd.DataFrame:
        total = reduce(merge, (np.frombuffer(zlib.decompress(cells), dtype) for cells in group["cells"]))
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "cells": [zlib.compress(total.tobytes(), 1)]})

    some = partial.withColumn("part", F.spark_partition_id() % 256).groupBy("slice", "part").applyInPandas(
        together, "slice int, cells binary")
    slices = some.groupBy("slice").applyInPandas(together, "slice int, cells binary").orderBy("slice").collect()
    return np.concatenate([np.frombuffer(zlib.decompress(row["cells"]), dtype) for row in slices])


def _slices(cells: np.ndarray) -> pd.DataFrame:
    parts = np.split(cells, SLICES)
    return pd.DataFrame({"slice": range(SLICES), "cells": [zlib.compress(part.tobytes(), 1) for part in parts]})


def shingle_sets(texts: DataFrame, size: int) -> tuple[DataFrame, np.ndarray | None]:
    """``doc_id``, ``n_shingles``, ``class`` and parity ``bits`` of every document, and estimated
    shingle frequencies in ``COUNTERS`` hashed counters (``None`` without rows)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters, cells = np.zeros(COUNTERS, np.uint32), []
        for batch in batches:
            rows = []
            for doc_id, text in batch.itertuples(index=False):
                found = shingles(text, size)
                cells.append((found % np.uint64(COUNTERS)).astype(np.uint32))
                rows.append((doc_id, len(found), set_class(found), parity_bits(found), None, None))
                if len(cells) == 1_000 or len(found) > COUNTERS:
                    counters += np.bincount(np.concatenate(cells), minlength=COUNTERS).astype(np.uint32)
                    cells.clear()
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "class", "bits", "slice", "cells"])
        counters += np.bincount(np.concatenate([np.zeros(0, np.uint32), *cells]), minlength=COUNTERS).astype(np.uint32)
        yield _slices(counters).assign(doc_id=None, n_shingles=None, bits=None, **{"class": None})

    folder = fresh_folder(texts.sparkSession, "shingle-sets")
    schema = "doc_id long, n_shingles long, class long, bits array<long>, slice int, cells binary"
    texts.mapInPandas(count, schema).write.parquet(folder)
    written = texts.sparkSession.read.parquet(folder)
    partial = written.where("slice IS NOT NULL").select("slice", "cells")
    counters = _merged(partial, "<u4", np.add) if not partial.isEmpty() else None
    return written.where("slice IS NULL").select("doc_id", "n_shingles", "class", "bits"), counters


def prefix_entries(texts: DataFrame, counters, size: int, percent: int, shared=None) -> DataFrame:
    """Every document's prefix shingles: ``shingle``, ``class`` and its ``reach``; with
    ``shared``, only those that its bits let through.

    ``reach`` bounds what the document can share with a partner that has this shingle:
    its number of shingles (``low`` and ``high``), how many of them are ``left`` from
    this one on in the common order, and the ``matches`` it asks for.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        usual = counters.value.mean()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, size)
                if len(found):
                    first, matches = prefix(found, counters.value, usual, percent)
                    left = np.arange(len(found), len(found) - len(first), -1, np.int32)
                    if shared is not None:
                        place = first % np.uint64(FILTER_BITS)
                        bits = shared.value[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)
                        some = (bits & 1).astype(bool)
                        first, left = first[some], left[some]
                    rows.append((first.astype(np.int64), left, set_class(found), len(found), matches))
            yield pd.DataFrame(rows, columns=["shingle", "left", "class", "n", "matches"])

    found = texts.select("text").mapInPandas(entries, "shingle array<long>, left array<int>, class long, n int, matches int")
    return found.select(F.explode(F.arrays_zip("shingle", "left")).alias("at"), "class", "n", "matches").select(
        "at.shingle", "class", F.struct(F.col("n").alias("low"), F.col("n").alias("high"), "at.left", "matches").alias("reach"))


def _shared_filter(shared: DataFrame) -> np.ndarray:
    """One bit per hashed shingle of ``shared``; too many shingles only make it let more through."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[(batch["shingle"].to_numpy().astype(np.uint64) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        yield _slices(np.packbits(bits, bitorder="little"))

    partial = shared.select("shingle").mapInPandas(mark, "slice int, cells binary")
    return _merged(partial, "u1", np.bitwise_or)


def similar_pairs(texts: DataFrame, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (classes ``a`` and ``b``) that are similar enough, compared whole.

    Each text's set is sent to the tasks that need it. A class met by many others
    is sent once for every ``MEMBERS_PER_TASK`` of them.
    """
    met = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("parts"))
    members = pairs.join(met, "b").select(
        F.col("a").alias("class"), F.col("b").alias("leader"), F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part"))
    leaders = met.select(F.col("b").alias("class"), F.col("b").alias("leader"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    spark = texts.sparkSession
    folder = fresh_folder(spark, "comparisons")
    members.unionByName(leaders).join(classes.select("class", "doc_id"), "class").groupBy("doc_id", "class").agg(
        F.collect_list(F.struct("leader", "part")).alias("tasks")).write.parquet(folder)
    asked = spark.read.parquet(folder)
    if asked.count() <= BROADCAST_IDS:
        asked = F.broadcast(asked)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"class": batch["class"], "tasks": batch["tasks"],
                                "shingles": [shingles(text, size).tobytes() for text in batch["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, own = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                found = np.frombuffer(row.shingles, np.uint64)
                if row.member == row.leader:
                    leader, own = row.leader, found
                    continue
                assert leader == row.leader
                both = len(np.intersect1d(own, found, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(found) - both):
                    rows.append((row.member, row.leader))
            yield pd.DataFrame(rows, columns=["a", "b"], dtype="int64")

    sets = texts.join(asked, "doc_id").select("class", "tasks", "text").mapInPandas(
        hashed, "class long, tasks array<struct<leader: long, part: int>>, shingles binary")
    return (
        sets.select(F.explode("tasks").alias("task"), F.col("class").alias("member"), "shingles")
        .select("task.leader", "task.part", "member", "shingles").repartition("leader", "part")
        .sortWithinPartitions("leader", "part", F.col("member") != F.col("leader"))
        .select("leader", "member", "shingles").mapInPandas(compare, "a long, b long")
    )


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``documents`` needs ``doc_id`` and ``text``. Two documents link if the Jaccard
    similarity of their sets of ``size``-word shingles is at least ``percent``
    per cent; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without words have no set and stay alone, as do rows without a ``doc_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured, counted = shingle_sets(texts, size)
    sets = measured.drop("bits")
    if counted is None:
        return sets.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    counters = spark.sparkContext.broadcast(counted)
    texts = texts.where("doc_id IS NOT NULL")  # only these are compared
    # Equal sets form a class, and its first document stands for it from here on.
    classes = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def staged(rows: DataFrame, name: str) -> DataFrame:
        folder = fresh_folder(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    shared = staged(
        prefix_entries(texts, counters, size, percent).groupBy("shingle")
        .agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("shingle"), "shared-shingles")
    bits = spark.sparkContext.broadcast(_shared_filter(shared))
    entries = staged(
        prefix_entries(texts, counters, size, percent, bits).distinct().join(shared, "shingle", "left_semi"), "shared-prefixes")

    parities = measured.groupBy("class").agg(F.first("bits").alias("bits"))
    roots, round_, list_all = None, 0, False
    while True:
        open_entries = staged(_entries_apart(entries, roots, round_), "open-prefixes")
        crowded = open_entries.where(F.col("crowd") >= CROWD).join(parities, "class")
        if list_all:
            few = open_entries.where(F.col("crowd") < CROWD)
            pairs = staged(_pairs_apart(crowded.unionByName(few, allowMissingColumns=True), percent), "pairs")
        elif round_:
            pairs = staged(_closest_pairs(crowded, percent, PARTNERS, round_), "pairs")
        else:
            pairs = staged(_pairs_with_leaders(open_entries, percent, PARTNERS), "pairs")
        asked = pairs.count()
        found = staged(similar_pairs(texts, classes, pairs, size, percent), "similar-pairs")
        similar = found.count()
        if similar:
            known = found if roots is None else found.unionByName(roots.toDF("a", "b"))
            roots = connected_components(known)
        if list_all:
            break
        # Close documents are worth another round while a fair part of their pairs link.
        round_, list_all = round_ + 1, round_ > 0 and WORTHWHILE * similar <= asked

    named = classes if roots is None else classes.join(roots, F.col("class") == F.col("node"), "left").drop("node")
    root = F.col("class") if roots is None else F.coalesce("root", "class")
    named = named.select("class", "doc_id", root.alias("root"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component"))
    of_class = named.join(lowest, "root").select("class", "component")
    alone = F.col("n_shingles") == 0
    return sets.join(of_class, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether documents within these reaches can be similar enough, judged by one shared shingle.

    Sizes must be alike. Of the shingles that similar sets share, each of the first few,
    in the common order, leaves enough behind it in both sets to make up the overlap.
    """
    return F.expr(f"""
        100 * {a}.high >= {percent} * {b}.low AND 100 * {b}.high >= {percent} * {a}.low
        AND ({percent} * ({a}.low + {b}.low) + {99 + percent}) div {100 + percent}
            < least({a}.matches, {b}.matches) + least({a}.left, {b}.left)""")


def _bits_alike(a: str, b: str, percent: int) -> Column:
    """Whether the parity bits of two sets leave it open that the sets are similar enough.

    Each bit that differs stands for a shingle that only one of the sets has. Groups without bits pass.
    """
    # One expression over whole arrays: Spark's optimizer takes very long over many separate columns.
    differing = f"aggregate(zip_with({a}.bits, {b}.bits, (x, y) -> bit_count(x ^ y)), 0, (total, x) -> total + x)"
    return F.expr(f"coalesce({100 + percent} * ({differing}) <= {100 - percent} * ({a}.high + {b}.high), true)")


def _entries_apart(entries: DataFrame, roots: DataFrame | None, round_: int) -> DataFrame:
    """Prefix entries of the shingles that still lie in several groups, with each
    one's group as ``root``, and for each shingle one ``leader`` a round and the size of its ``crowd``."""
    if roots is None:
        rooted = entries.withColumn("root", F.col("class"))
    else:
        joined = entries.join(roots, F.col("class") == F.col("node"), "left").drop("node")
        rooted = joined.withColumn("root", F.coalesce("root", "class"))
    # Members of the lowest group lead in turn, so that a large group soon takes in all its near copies.
    turn = F.struct("root", F.xxhash64("class", "shingle", F.lit(round_)))
    leader = F.min_by(F.struct("class", "root", "reach"), turn)
    apart = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), leader.alias("leader"), F.count("*").alias("crowd"))
    return rooted.join(apart.where("low < high").select("shingle", "leader", "crowd"), "shingle")


def _pairs_with_leaders(entries: DataFrame, percent: int, most: int) -> DataFrame:
    """Each document with the ``most`` leaders of other groups that it shares most shingles with.

    A document may be like half of a large group and yet unlike one leader. Left apart, it would
    be listed with every member of that half, so several leaders are asked.
    """
    met = entries.where("root <> leader.root").where(_may_link("reach", "leader.reach", percent))
    counted = met.groupBy(F.col("class").alias("a"), F.col("leader.class").alias("b")).agg(F.count("*").alias("n"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False), 1, most)
    return counted.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))


def _closest(root: np.ndarray, n: np.ndarray, bits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the sets that may be similar enough to one of another ``root``, the place of
    the closest such set, and the share of both sets' shingles in which the two seem to differ."""
    nearest, apart = np.zeros(len(n), np.int64), np.full(len(n), np.inf)
    for at in range(len(n)):
        share = np.bitwise_count(bits ^ bits[at]).sum(axis=1) / (n + n[at])
        share[root == root[at]] = np.inf
        nearest[at] = share.argmin()
        apart[at] = share[nearest[at]]
    near = np.flatnonzero(apart <= (100 - percent) / (100 + percent) + 1e-9)
    return near, nearest[near], apart[near]


def _closest_pairs(entries: DataFrame, percent: int, most: int, round_: int) -> DataFrame:
    """Each document with up to ``most`` of other groups that seem closest to it by their ``bits``.

    A document at the edge of a large group is like few of its members, which leaders seldom are.
    For each shingle it is compared with ``NEIGHBOURHOOD`` documents or so, other ones each round.
    """

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for classes, root, n, bits in batch.itertuples(index=False):
                near, other, apart = _closest(root, n, bits.reshape(len(n), -1), percent)
                yield pd.DataFrame({"a": classes[near], "b": classes[other], "apart": apart})

    part = F.pmod(F.xxhash64("class", F.lit(round_)), F.ceil(F.col("crowd") / NEIGHBOURHOOD))
    near = entries.groupBy("shingle", part.alias("part")).agg(
        F.collect_list(F.struct("class", "root", F.col("reach.low").alias("n"), "bits")).alias("of"))
    found = near.select("of.class", "of.root", "of.n", F.flatten("of.bits").alias("bits")).mapInPandas(
        closest, "a long, b long, apart double")
    best = F.slice(F.sort_array(F.collect_set(F.struct("apart", "b"))), 1, most)
    asked = found.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b"))
    return asked.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _pairs_apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share enough prefix shingles.

    Groups meet first, by shingle, so that members of one group never meet. The widest
    reach of a group's members tells which groups, and then which members, can link.
    The smaller of two groups is spelled out first, so that a large one brings only members that
    can link. Single documents and members are also told apart by their parity ``bits``, where given.
    """
    entries = entries.withColumn("reach", F.struct("reach.*", "bits"))
    widest = F.struct(*(how(f"reach.{name}").alias(name) for name, how in (
        ("low", F.min), ("high", F.max), ("left", F.max), ("matches", F.max))),
        F.when(F.count("*") == 1, F.first("bits")).alias("bits"), F.count("*").alias("members"))
    groups = entries.groupBy("shingle", "root").agg(widest.alias("ours"))
    others = groups.select("shingle", F.col("root").alias("other"), F.col("ours").alias("theirs"))

    def can_link(a: str, b: str) -> Column:
        return _may_link(a, b, percent) & _bits_alike(a, b, percent)

    meetings = groups.join(others, "shingle").where(
        "(ours.members, root) < (theirs.members, other)").where(can_link("ours", "theirs"))
    a = entries.select("shingle", "root", F.col("class").alias("a"), F.col("reach").alias("of_a"))
    b = entries.select("shingle", F.col("root").alias("other"), F.col("class").alias("b"), F.col("reach").alias("of_b"))
    met = (
        meetings.join(a, ["shingle", "root"]).where(can_link("of_a", "theirs"))
        .join(b, ["shingle", "other"]).where(can_link("of_a", "of_b"))
    )
    return met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.least("of_a.matches", "of_b.matches")).alias("matches")
    ).where("shared >= matches").select("a", "b")
