"""Scores documents for quality with a kernel model over simple statistics of their text.

Random Fourier features turn a document's statistics into a few hundred cosines whose inner
products approximate a Gaussian kernel, so a linear fit on them draws curved borders. Each
partition sums its share of the normal equations; only those sums, whose size does not depend
on the corpus, reach the driver. One labelled document in five is kept out of the fit, and an
isotonic curve through them turns the linear scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = [
    "words", "word_length", "long_words", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_lines",
    "line_words", "capitals", "digits", "symbols", "exclaims", "stops", "other_marks", "beyond_ascii", "distinct_letters",
]
#: Cosines per document, width of the kernel in standard deviations, and strength of the ridge per document.
FEATURES, WIDTH, RIDGE = 256, 4.0, 1e-4
#: Raw scores are told apart to this many steps between 0 and 1 when the curve is fitted.
STEPS = 1000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ASCII = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>",
    "exclaims": b"!",
    "stops": b".,;:?",
    "other_marks": b"\"'()+-/=@[\\]^_`{}~",
}


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS`` for a whole text; all 0 for one without words."""
    data = (text or "").encode()
    words = _WORD.findall(data)
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), sum(map(len, words))
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    found = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = {name: found[list(marks)].sum() / size for name, marks in _ASCII.items()}
    return [
        np.log1p(n),
        size / n,
        sum(len(w) > 20 for w in words) / n,
        len(seen) / n,
        max(seen.values()) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)),
        *np.sqrt(list(shares.values())),
        found[128:].sum() / size,
        np.count_nonzero(found) / 100,
    ]


def statistics(text: Column) -> Column:
    """Array of all ``STATISTICS`` of a text."""

    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts], dtype=object)

    # Otherwise the optimizer may work the statistics out once for each use of them.
    return of.asNondeterministic()(text)


@dataclass
class QualityModel:
    """Everything a score needs: scaling, weights of the cosines, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return cosines(stats, self.mean, self.spread) @ self.weights

    def score(self, stats: Column) -> Column:
        """Probability from 0 to 1 that a document with these statistics has label 1."""

        @F.pandas_udf("double")
        def chance(values: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.raw(np.stack(values)), self.steps, self.chances))

        return chance(stats)


def cosines(stats: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """A constant and ``FEATURES`` random Fourier features of each row of statistics."""
    rng = np.random.default_rng(7)
    directions = rng.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
    shifts = rng.uniform(0, 2 * np.pi, FEATURES)
    # Statistics far outside of what the labels show count as just outside.
    scaled = np.clip((stats - mean) / spread, -8, 8)
    return np.hstack([np.ones((len(stats), 1)), np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + shifts)])


def _normal_equations(labelled: DataFrame, mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of z z' and z y over all rows, for the cosines z and label y of each."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for rows in batches:
            if len(rows):
                z = cosines(np.stack(rows["stats"]), mean, spread)
                total += z.T @ np.column_stack([z, rows["quality"]])
        yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    sums = labelled.select("stats", "quality").mapInPandas(partial, "i int, sums array<double>")
    both = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in sums.groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect():
        both[row["i"]] = row["sums"].toArray()
    return both[:, :-1], both[:, -1]


def fit_quality(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents with ``stats``.

    Labels that are null or belong to no document are left out, and a repeated one counts again.
    Where the labels show one value only, every score is that value; without labels it is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality"))
    labelled = stats.select("doc_id", "stats").join(known, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5)))
    labelled = labelled.persist()
    least, most = labelled.agg(F.min("quality"), F.max("quality")).first()
    if least == most:
        width, same = len(STATISTICS), 0.5 if least is None else least
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.array([0.0]), np.array([same]))
    vector = array_to_vector("stats")
    mean, spread = (v.toArray() for v in labelled.agg(Summarizer.mean(vector), Summarizer.std(vector)).first())
    spread[spread == 0] = 1.0
    gram, target = _normal_equations(labelled.where("fold > 0"), mean, spread)
    ridge = np.eye(len(gram)) * (RIDGE * gram[0, 0] + 1e-9)
    model = QualityModel(mean, spread, np.linalg.solve(gram + ridge, target), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    # One row per step of the raw score, however many labels there are.
    scored = labelled.where("fold = 0").select("quality", F.round(model.score(F.col("stats")) * STEPS).alias("step"))
    steps = scored.groupBy("step").agg(F.avg("quality").alias("label"), F.count("quality").cast("double").alias("weight"))
    if steps.count():
        curve = IsotonicRegression(featuresCol="step", weightCol="weight").fit(steps)
        model.steps, model.chances = curve.boundaries.toArray() / STEPS, curve.predictions.toArray()
    labelled.unpersist()
    return model
