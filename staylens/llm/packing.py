"""Packing documents into training sequences by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two: as many
full-length pieces as fit, then one piece per set bit of the rest. A piece is a
sequence of its own, so no sequence crosses documents and none needs padding;
sequences of equal length form a bucket, from which a trainer draws batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_encoding import word_encoder

PIECES = "doc_id long, start long, ids binary, doc_tokens long, bucket int, sequence_id long"
ROWS_PER_BATCH = 256


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 1, max_length: int = 2048,
                   plain_specials: bool = False) -> DataFrame:
    """One row per piece of every document, each piece a whole sequence.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's ids are those of its text and then ``end_id``, so a null or empty
    text packs as that one id. Repeated rows are packed once each. With ``plain_specials``,
    names of special tokens inside texts are ordinary text.

    ``start`` is the number of the document's ids before the piece, ``ids`` holds
    little-endian unsigned 32-bit ids, ``doc_tokens`` counts the document's ids and
    ``bucket`` is the base-2 logarithm of the piece's length. ``sequence_id`` is
    unique, and ids of one bucket lie in one range. Work is one pass over the rows
    without a shuffle; a task holds a few hundred texts at a time.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_path, plain_specials)
        numbers = np.zeros(max_length.bit_length(), np.int64)
        # The bucket, then the task, then a count: unique without a global order.
        first = (np.arange(len(numbers), dtype=np.int64) << 58) + (TaskContext.get().partitionId() << 36)
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BATCH):
                rows = []
                for doc_id, text in batch.iloc[at:at + ROWS_PER_BATCH].itertuples(index=False):
                    ids = np.append(np.frombuffer(encoder.encode(text), encoder.dtype), end_id).astype("<u4")
                    start = 0
                    for bucket in piece_buckets(len(ids), max_length):
                        piece = ids[start:start + (1 << bucket)].tobytes()
                        rows.append((doc_id, start, piece, len(ids), bucket, first[bucket] + numbers[bucket]))
                        numbers[bucket] += 1
                        start += 1 << bucket
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "bucket", "sequence_id"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, PIECES)


def piece_buckets(n_ids: int, max_length: int) -> list[int]:
    """Base-2 logarithms of the piece lengths of a document, longest first."""
    top = max_length.bit_length() - 1
    full, rest = divmod(n_ids, max_length)
    return [top] * full + [bit for bit in range(top - 1, -1, -1) if rest >> bit & 1]


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Where each piece lies, with a checksum in place of its ids."""
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
