"""Quality rules: basic counts, and distance from what a language looks like.

A document's character classes and common words form two histograms. Their
Jensen-Shannon distance from the averages of the document's language shows text
that is shouting, markup, tables or word lists, whatever words it uses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_arrays import repeated_positions, text_bytes, word_hashes, word_spans
from staylens.sources.workspace import fresh_folder

SYMBOLS = b"#*$%&|<>"
#: Lower case, upper case, digits, white space, sentence marks, symbols, other ASCII,
#: and first bytes of characters beyond ASCII. Their later bytes don't count.
CHARACTER_CLASSES = 8
#: Function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that it was for on with as be at by this are from or an not "
    "der die das und ist nicht ein eine zu den von mit auf für im dem "
    "le la les et des est un une que qui dans pour du sur pas au "
    "el los las y del por con una para es su se lo no"
).split()

_CLASS = np.full(256, 6)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[list(b".,;:'\"?!()-")] = 4
_CLASS[list(SYMBOLS)] = 5
_CLASS[0xC0:] = 7
_CLASS[0x80:0xC0] = 8

STATISTICS = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "characters array<double>, words array<double>"
)


def _common_word_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words in their usual cases, and each one's bin."""
    listed = list(dict.fromkeys(COMMON_WORDS))
    bins = {form: place for place, word in enumerate(listed) for form in (word, word.capitalize(), word.upper())}
    data = text_bytes(" ".join(bins))
    hashes = word_hashes(data, *word_spans(data))
    order = np.argsort(hashes)
    return hashes[order], np.array(list(bins.values()))[order]


def text_statistics(text: str | None, common: tuple[np.ndarray, np.ndarray]) -> tuple:
    """The counts and the two histograms (as shares) of one whole text."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    hashes = word_hashes(data, starts, ends)
    classes = np.bincount(_CLASS[data], minlength=9)[:CHARACTER_CLASSES]
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    known, bins = common
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    usual = known[place] == hashes
    words = np.bincount(np.where(usual, bins[place], bins.max() + 1), minlength=bins.max() + 2)
    return (
        len(starts), int(classes.sum() - classes[3]), int(classes[5]), len(lines) - len(set(lines)),
        int(repeated_positions(hashes, 3).sum()),
        classes / max(1, classes.sum()), words / max(1, len(starts)),
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """:func:`text_statistics` of every document, in one pass over the texts."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = _common_word_table()
        for batch in batches:
            rows = [text_statistics(text, common) for text in batch["text"]]
            measured = pd.DataFrame(rows, columns=[
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words"])
            yield pd.concat([batch[["doc_id", "lang"]].reset_index(drop=True), measured], axis=1)

    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")]
    return documents.select(*columns).mapInPandas(measure, STATISTICS)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) of two histograms of shares."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    summed = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest(F.lit(0.0), summed / 2))


def language_references(statistics: DataFrame, min_words: int) -> DataFrame:
    """The mean histograms of each language over all its documents of ``min_words``."""
    long_enough = statistics.where(F.col("n_words") >= min_words)
    sizes = {"characters": CHARACTER_CLASSES, "words": len(set(COMMON_WORDS)) + 1}
    means = [F.array(*[F.avg(F.col(name)[at]) for at in range(size)]).alias(f"usual_{name}") for name, size in sizes.items()]
    return long_enough.groupBy(F.col("lang").alias("of_lang")).agg(F.count("*").alias("reference_documents"), *means)


def judge_documents(
    documents: DataFrame, max_character_distance: float = 0.18, max_word_distance: float = 0.25,
    min_words: int = 50,
) -> DataFrame:
    """The counts and the verdict for every document.

    ``documents`` needs ``doc_id``, ``lang`` and ``text``. ``base_failed`` marks
    texts of fewer than 50 words, or with over half of their words in repeated
    three-word runs. ``kept`` is false for these and for documents too far from
    their language's usual histograms: further than a limit to which one over the
    root of the number of words is added, as short texts stray by chance, and one over the number of
    the language's documents, as the histogram of a few is itself uncertain. Only texts of
    ``min_words`` are judged and make up the histograms; documents without a language form
    one of their own. A null text has no words and fails. Repeated rows are judged each.
    """
    folder = fresh_folder(documents.sparkSession, "text-statistics")
    document_statistics(documents).write.parquet(folder)
    statistics = documents.sparkSession.read.parquet(folder)
    references = language_references(statistics, min_words)
    judged = (
        statistics.join(references, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
        .withColumn("character_distance", js_distance(F.col("characters"), F.col("usual_characters")))
        .withColumn("word_distance", js_distance(F.col("words"), F.col("usual_words")))
        .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    )
    chance = 1 / F.sqrt(F.greatest(F.col("n_words"), F.lit(1))) + 1 / F.col("reference_documents")
    far = (F.col("character_distance") > max_character_distance + chance) | (
        F.col("word_distance") > max_word_distance + chance)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "character_distance", "word_distance",
    )
