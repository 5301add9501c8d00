"""A quality classifier: regularised quadratic discriminant analysis.

Transformed statistics of a text form a vector. Each class has a mean and a
covariance of these, shrunk towards a multiple of the identity. A score compares
the class densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.word_arrays import LOWER, repeated_positions, text_bytes, word_hashes, word_spans
from staylens.sources.workspace import fresh_folder

_UPPER, _DIGIT, _BREAK, _MARK, _LATE = (np.isin(np.arange(256), list(members)) for members in (
    range(65, 91), range(48, 58), b"\n", b".,;:'\"?!()-", range(0x80, 0xC0)))
_SYMBOL = (np.arange(256) > 32) & (np.arange(256) < 127) & ~_MARK & ~_DIGIT & ~np.char.isalpha(
    np.array([chr(byte) for byte in range(256)]))
FEATURES = 13


def text_features(text: str | None) -> np.ndarray:
    """Statistics of a whole text, with shares on a log scale so that rare marks count."""
    data = text_bytes(text)
    starts, ends = word_spans(data)
    n = max(1, len(starts))
    words = word_hashes(LOWER[data], starts, ends)
    lengths = ends - starts
    size = max(1, len(data) - int(_LATE[data].sum()))
    marks = [int(kind[data].sum()) / size for kind in (_UPPER, _DIGIT, _BREAK, _MARK, _SYMBOL)]
    shares = [
        *marks,
        len(np.unique(words)) / n,
        int((words[1:] == words[:-1]).sum()) / n,
        int(repeated_positions(words, 3).sum()) / n,
        int((lengths <= 1).sum()) / n,
        int((lengths <= 4).sum()) / n,
    ]
    spread = [np.log1p(len(starts)), np.log1p(lengths.mean() if len(lengths) else 0), np.log1p(lengths.std() if len(lengths) else 0)]
    return np.concatenate([spread, np.log(np.array(shares) + 0.003)])


def document_features(documents: DataFrame, row_key: str | None = None) -> DataFrame:
    """``doc_id`` and ``features`` of every document, from its text alone, and its ``row_key`` if named."""
    keys = ["doc_id", row_key] if row_key else ["doc_id"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[keys].assign(features=[text_features(text) for text in batch["text"]])

    texts = documents.select(*[F.col(key).cast("long") for key in keys], F.col("text").cast("string"))
    return texts.mapInPandas(measure, ", ".join(f"{key} long" for key in keys) + ", features array<double>")


@dataclass
class QuadraticDiscriminant:
    """Class parameters: log priors, means, and inverse Cholesky factors with the
    log determinants of the covariances; ``centre`` is the mean of all rows."""

    centre: np.ndarray
    log_priors: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    log_determinants: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float):
        """Fit from each class's row count, feature sums and sums of products."""
        means = sums / counts[:, None]
        covariances = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        size = sums.shape[1]
        # Shrink to the diagonal of the pooled covariance, which has each feature's scale.
        pooled = (covariances * counts[:, None, None]).sum(axis=0) / counts.sum()
        target = np.diag(np.diag(pooled) + 1e-6)
        factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * target)
        determinants = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        whiteners = np.stack([np.linalg.solve(factor, np.eye(size)) for factor in factors])
        return cls(sums.sum(axis=0) / counts.sum(), np.log(counts / counts.sum()), means, whiteners, determinants)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row. The statistics of a few words say
        little, so those of short texts are drawn towards the centre."""
        words = np.expm1(features[:, :1])
        features = self.centre + (features - self.centre) * (words / (words + 10))
        densities = [
            prior - 0.5 * (determinant + (((features - mean) @ whitener.T) ** 2).sum(axis=1))
            for prior, mean, whitener, determinant in zip(
                self.log_priors, self.means, self.whiteners, self.log_determinants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``labelled`` (``features``, ``label`` 0 or 1; others are
    ignored). ``None`` unless both classes have more rows than one.

    Tasks sum up their rows, so only the classes' moments reach the driver.
    """

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + FEATURES + FEATURES**2))
        for batch in batches:
            for label in (0, 1):
                rows = batch["features"][batch["label"] == label]
                if len(rows):
                    x = np.stack(rows.to_numpy())
                    total[label] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pd.DataFrame({"label": [0, 1], "moments": list(total)})

    parts = labelled.select("features", F.col("label").cast("int")).where("label IN (0, 1)").mapInPandas(
        moments, "label int, moments array<double>")
    summed = parts.select("label", F.posexplode("moments").alias("at", "value")).groupBy("label", "at").agg(F.sum("value"))
    table = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for label, at, value in summed.collect():
        table[label, at] = value
    counts, sums, products = table[:, 0], table[:, 1:1 + FEATURES], table[:, 1 + FEATURES:]
    if counts.min() < 2:
        return None
    return QuadraticDiscriminant.from_moments(counts, sums, products.reshape(2, FEATURES, FEATURES), shrinkage)


def score_documents(documents: DataFrame, labels: DataFrame, shrinkage: float = 0.1, row_key: str | None = None) -> DataFrame:
    """A quality score for every document.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0, 1 or null). Documents whose id, as text, has a CRC-32 with
    remainder 1 by 3 are held out: their labels are never learned. Scores depend on
    the text alone. Returns ``doc_id``, ``held_out``, ``score`` from 0 to 1 and
    ``predicted`` (1 from 0.5 on). A null text scores as an empty one; without rows
    of both classes to learn from, every score is 0.5. ``row_key`` names a whole-number
    column to return too, which tells rows apart whose ``doc_id`` is null or repeated.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "text-features")
    document_features(documents, row_key).write.parquet(folder)
    features = spark.read.parquet(folder).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    learned = features.where("NOT held_out").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    model = fit_discriminant(learned, shrinkage)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy())) if model and len(rows) else np.full(len(rows), 0.5))

    scored = features.select("doc_id", *([row_key] if row_key else []), "held_out", score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
