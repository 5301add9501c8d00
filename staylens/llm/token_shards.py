"""Token files with keyed access.

A store is a folder of shard files, each a run of documents in key order:

    magic         8 bytes
    header        4 x int64: bytes per id, documents, indexed keys, ids
    keys          int64 per document, in payload order (0 for a missing key)
    offsets       int64 per document and one more: first id of each document
    displacements int32 per index bucket
    rows          int32 per index slot: the document that the key names
    fingerprints  uint32 per index slot
    payload       raw little-endian ids of the documents, one after the other

The index is a minimal perfect hash: it places the shard's distinct keys in as
many slots without collisions, so a lookup hashes the key, reads one slot,
compares its fingerprint and has the document's offset, however large the shard.
The writer ends a file with one line feed, which lies outside the payload.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.word_encoding import word_encoder

MAGIC = b"IDSHARD1"
HEADER = struct.Struct("<8s4q")
KEYS_PER_BUCKET = 2
MISSING = np.iinfo(np.int64).min


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket displacements, and the slot of each of the distinct ``keys``.

    Buckets are placed from the fullest on, all of one size at once: those that the
    next displacement sends to free slots of their own keep it, the rest try on.
    One-key buckets come last and name a free slot outright, as a negative number.
    """
    n = len(keys)
    hashes = mixed(keys)
    displacements = np.zeros(max(1, -(-n // KEYS_PER_BUCKET)), np.int32)
    buckets = (hashes % np.uint64(len(displacements))).astype(np.int64)
    slots = np.zeros(n, np.int64)
    free, claimed = np.ones(n, bool), np.full(n, -1)
    order = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets, minlength=len(displacements))
    firsts = np.cumsum(counts) - counts
    for size in range(counts.max(initial=0), 1, -1):
        waiting = np.flatnonzero(counts == size)
        displacement = 0
        while len(waiting):
            displacement += 1
            members = order[firsts[waiting, None] + np.arange(size)]
            tried = (mixed(hashes[members] ^ np.uint64(displacement)) % np.uint64(n)).astype(np.int64)
            row = np.broadcast_to(np.arange(len(waiting))[:, None] * size + np.arange(size), tried.shape)
            fits = free[tried].all(axis=1)
            claimed[tried[fits]] = row[fits]  # the last claim of a slot holds
            fits &= (claimed[tried] == row).all(axis=1)
            displacements[waiting[fits]] = displacement
            slots[members[fits]] = tried[fits]
            free[tried[fits]] = False
            waiting = waiting[~fits]
    single = np.flatnonzero(counts == 1)
    left = np.flatnonzero(free)
    displacements[single] = -left - 1
    slots[order[firsts[single]]] = left
    return displacements, slots


def shard_bytes(keys: list[int | None], ids: list[bytes], dtype: np.dtype) -> bytes:
    """A shard file of documents in the given order; a repeated key names its
    first document, and a missing key is listed but not indexed."""
    known = np.array([MISSING if key is None else key for key in keys], np.int64)
    offsets = np.concatenate([[0], np.cumsum([len(part) // dtype.itemsize for part in ids])]).astype("<i8")
    distinct, rows = np.unique(known, return_index=True)
    distinct, rows = distinct[distinct != MISSING], rows[distinct != MISSING]
    displacements, slots = build_index(distinct)
    slot_rows, fingerprints = np.zeros(len(distinct), "<i4"), np.zeros(len(distinct), "<u4")
    slot_rows[slots], fingerprints[slots] = rows, mixed(distinct) >> np.uint64(32)
    header = HEADER.pack(MAGIC, dtype.itemsize, len(known), len(distinct), offsets[-1])
    parts = [header, known.astype("<i8"), offsets, displacements.astype("<i4"), slot_rows, fingerprints]
    return b"".join([part if isinstance(part, bytes) else part.tobytes() for part in parts] + ids)


class TokenShard:
    """Reads one shard file from its bytes (or a memory map of it)."""

    def __init__(self, data: bytes | memoryview) -> None:
        magic, width, n_docs, n_keys, n_ids = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        at = HEADER.size

        def take(dtype: str, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, dtype, count, at)
            at += found.nbytes
            return found

        self.keys, self.offsets = take("<i8", n_docs), take("<i8", n_docs + 1)
        self._displacements = take("<i4", max(1, -(-n_keys // KEYS_PER_BUCKET)))
        self._rows, self._fingerprints = take("<i4", n_keys), take("<u4", n_keys)
        self.payload = take(f"<u{width}", n_ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The document each key names, or -1; constant time for each key.

        An unknown key passes for a known one with a chance of 2**-32.
        """
        n = len(self._rows)
        if not n:
            return np.full(len(keys), -1, np.int64)
        hashes = mixed(np.asarray(keys, np.int64))
        displacement = self._displacements[hashes % np.uint64(len(self._displacements))].astype(np.int64)
        placed = mixed(hashes ^ np.maximum(displacement, 0).astype(np.uint64)) % np.uint64(n)
        slots = np.where(displacement < 0, -displacement - 1, placed.astype(np.int64))
        return np.where(self._fingerprints[slots] == hashes >> np.uint64(32), self._rows[slots].astype(np.int64), -1)

    def ids(self, row: int) -> np.ndarray:
        return self.payload[self.offsets[row]:self.offsets[row + 1]]


def write_token_shards(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int, ids_per_shard: int = 4_000_000,
) -> None:
    """Encode every document of ``documents`` (``doc_id``, ``text``) into a new store.

    Each document is the ids of its whole text and ``end_id``; a null text is
    empty. Documents lie in ascending key order, missing keys first; repeated keys
    and rows are all kept. Texts are shuffled by key range, so each task writes a
    run of shards and holds about one shard at a time. A shard's folder names its
    place in the order and its number of ids, which readers use without opening it.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, ids, size, number = [], [], 0, 0

        def shard() -> pd.DataFrame:
            # Keys from the lowest on, the missing one before them, as sortable digits.
            place = 0 if keys[0] is None else keys[0] + (1 << 63) + 1
            content = shard_bytes(keys, ids, encoder.dtype)
            return pd.DataFrame({"shard": [f"s{place:020d}-{number:06d}"], "n_ids": [size], "content": [content]})

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                keys.append(None if key is None else int(key))
                ids.append(encoder.encode(text) + end)
                size += len(ids[-1]) // encoder.dtype.itemsize
                if size >= ids_per_shard:
                    yield shard()
                    keys, ids, size, number = [], [], 0, number + 1
        if keys:
            yield shard()

    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # As text, the key survives pandas, which has no missing integers.
    (
        ordered.select(F.col("doc_id").cast("string").alias("key"), "text")
        .mapInPandas(shards, "shard string, n_ids long, content binary")
        .select("shard", "n_ids", F.col("content").cast("string"))
        .write.partitionBy("shard", "n_ids").text(path)
    )


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Where every document of a store lies, with a checksum of its ids.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian unsigned 32-bit
    integers. Documents are found through the index of their shard. An empty
    store gives no rows.
    """
    import zlib

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["shard"], batch["content"], strict=True):
                shard = TokenShard(content)
                own = np.arange(len(shard.keys))
                found = shard.find(shard.keys)
                # Rows without a key or with an earlier row's key are read in place.
                repeated = (shard.keys == MISSING) | (np.concatenate([[False], shard.keys[1:] == shard.keys[:-1]]))
                found = np.where(repeated, own, found)
                yield pd.DataFrame({
                    "shard": name,
                    "doc_id": pd.array(shard.keys, "Int64").copy() if not repeated.any() else
                    pd.array([None if key == MISSING else key for key in shard.keys.tolist()], "Int64"),
                    "place": shard.offsets[found],
                    "n_tokens": shard.offsets[found + 1] - shard.offsets[found],
                    "ids_crc32": [zlib.crc32(shard.ids(row).astype("<u4").tobytes()) for row in found],
                })

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select(
        F.regexp_extract("path", "/shard=([^/]+)", 1).alias("shard"),
        F.regexp_extract("path", "/n_ids=([0-9]+)", 1).cast("long").alias("n_ids"), "content")
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("shard", "n_ids").select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return (
        files.select("shard", "content")
        .mapInPandas(digests, "shard string, doc_id long, place long, n_tokens long, ids_crc32 long")
        .join(starts, "shard")
        .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
    )
