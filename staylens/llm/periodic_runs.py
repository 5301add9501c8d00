"""Periodic runs in texts: stretches that repeat the same few words again and again.

A run of ``period`` words matches itself ``period`` words further on, so it is a
stretch of matches on one diagonal. Runs are found by seed and extend. A run that is
long enough must contain a stretch of words of a known least length twice, a period
apart; those stretches are the seeds. Seeds on one diagonal extend each other, and
one that begins within what its diagonal has covered starts nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_arrays import mix, text_bytes, window_hashes, word_hashes, word_spans

RUNS = "array<struct<start: long, length: long, period: long>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def find_runs(words: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Start, length and smallest period of every run in hashed ``words``, by start and period.

    A run has at least ``min_words`` words and ``min_repeats`` periods, and can't be
    extended. Periods are searched by size. In each class, seeds are as long as the largest
    period, which every run of the class still holds twice. A seed as long as the
    period meets its next occurrence exactly one period later, so looking from each seed
    to the next equal one finds every run, in as many pairs as there are words.
    """
    found = [np.zeros((0, 3), np.int64)]
    # The shortest match of a run with itself: min_words - p and (min_repeats - 1) * p, whichever is more.
    size = max(1, min(max(min_words - p, (min_repeats - 1) * p) for p in range(1, min_words + 1)))
    seeds, shortest = window_hashes(words, size), 0
    while len(seeds):
        order = np.argsort(seeds, kind="stable")
        again = np.flatnonzero(seeds[order[1:]] == seeds[order[:-1]])
        if not len(again):
            break  # longer seeds can't repeat either
        starts, lags = order[again], order[again + 1] - order[again]
        of_class = (lags > shortest) & (lags <= size)
        starts, lags = starts[of_class], lags[of_class]
        along = np.lexsort((starts, lags))
        starts, lags = starts[along], lags[along]
        # On a diagonal, a seed within reach of the one before it extends that one's stretch.
        new = np.ones(len(starts) + 1, bool)
        new[1:-1] = (lags[1:] != lags[:-1]) | (starts[1:] > starts[:-1] + size)
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        period = lags[first]
        length = starts[last] + size + period - starts[first]
        runs = np.stack([starts[first], length, period], axis=1)
        found.append(runs[length >= np.maximum(min_words, min_repeats * period)])
        # Seeds of twice the length, each from two of this length.
        seeds, shortest = mix(seeds[:-size] * _ODD + seeds[size:]), size
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_text(text: str | None, min_words: int, min_repeats: int) -> tuple[list[dict[str, int]], str]:
    """The runs of a text, and its words joined by spaces with each run cut to one period."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    runs = find_runs(word_hashes(data, starts, ends), min_words, min_repeats)
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    raw = data.tobytes()
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    words = [raw[start:end] for start, end in zip(starts[kept].tolist(), ends[kept].tolist())]
    return [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], b" ".join(words).decode()


def collapse_runs(documents: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """The periodic runs of every document, and its text without their repeats.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    numbered from 0. ``runs`` lists, by start and then period, every stretch of at
    least ``min_words`` words and ``min_repeats`` periods that no neighbouring word
    extends, with its smallest ``period``. ``collapsed`` joins by single spaces the words
    that stand in no run after that run's first period. A null or empty text has
    no words, no runs and an empty ``collapsed``. Repeated rows each give a row.

    One pass over the texts without a shuffle. Time and memory grow with a text's
    words times the logarithm of their number, also where one word fills the text.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            results = [collapse_text(text.as_py(), min_words, min_repeats) for text in batch["text"]]
            runs, texts = [runs for runs, _ in results], [text for _, text in results]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(runs, run), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document, the run with most periods, and checksums of all runs and of the text left.

    Of runs with equally many periods, the first in the list counts.
    """
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.select("doc_id", "runs", "collapsed", most.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
