"""Toxicity as an ordered severity: a cumulative-link model over the words of a text.

The model has one weight for each word and shares it between all thresholds:
``P(severity > k) = sigmoid(words . weights - threshold[k])``. Summed over the
thresholds, this gives the expected severity.

It is fitted on at most ``SAMPLE_ROWS`` labelled documents, equal texts counted
once, in a single task; all documents are then scored where they are. Only
words that clearly mark toxic documents become features, so long clean texts do
not gather weight. If the labels only say toxic or not, toxic documents are
graded 1 or 2 by whether they hold fewer or more such words than the median.

A NULL or blank text has no features and gets the severity of an unmarked one.
Without labels of both kinds nothing is known and every severity is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import ALNUM_WORDS, batches_by_size, word_codes

SAMPLE_ROWS = 20_000
#: A feature occurs in this share of the toxic documents at least, and MARKS times as often as in the others.
LEAST_SHARE = 0.005
MARKS = 5.0
FEATURES = 5_000
#: A document is toxic from this probability of a severity above 0 on. Most documents are clean, so a single marked word stays below one half.
LEAST_PROBABILITY = 0.25
PENALTY = 3e-5
STEPS = 400
BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SeverityModel:
    """``words`` are sorted word codes; ``thresholds`` rise."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """For each score, the probability of a severity above 0, above 1, and so on."""
        return 1 / (1 + np.exp(self.thresholds - score[:, None]))


def _features(codes: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature number and log count of the feature words in each text."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    number = np.minimum(np.searchsorted(words, codes), len(words) - 1)
    at = np.flatnonzero(words[number] == codes)
    row = np.searchsorted(first, at, side="right") - 1
    pairs, counts = np.unique(row * len(words) + number[at], return_counts=True)
    return pairs // len(words), pairs % len(words), np.log1p(counts)


def fit_severity(texts: pa.Array, grades: np.ndarray) -> SeverityModel:
    """Fit the model on labelled texts; ``grades`` are 0 for clean and 1 or more for toxic."""
    codes, first = word_codes(texts, ALNUM_WORDS)
    toxic = grades > 0
    none = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.empty(0))
    if toxic.all() or not toxic.any():
        return none
    row = np.repeat(np.arange(len(grades)), np.diff(first))
    order = np.lexsort((row, codes))
    codes_sorted, rows_sorted = codes[order], row[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (codes_sorted[1:] != codes_sorted[:-1]) | (rows_sorted[1:] != rows_sorted[:-1])
    words, of = np.unique(codes_sorted[fresh], return_inverse=True)
    in_toxic = np.bincount(of, weights=toxic[rows_sorted[fresh]], minlength=len(words))
    in_clean = np.bincount(of, minlength=len(words)) - in_toxic
    ratio = (in_toxic / toxic.sum()) / ((in_clean + 1) / (~toxic).sum())
    chosen = np.flatnonzero((in_toxic >= max(3, LEAST_SHARE * toxic.sum())) & (ratio >= MARKS))
    words = words[np.sort(chosen[np.argsort(-in_toxic[chosen], kind="stable")][:FEATURES])]
    row, feature, value = _features(codes, first, words)
    if grades.max() == 1:
        marks = np.bincount(row, weights=value, minlength=len(grades))
        grades = np.where(toxic, 1 + (marks > np.median(marks[toxic])), 0)
    levels = int(grades.max())
    # Adam on the log-likelihood; the steps between thresholds stay positive as exponentials.
    parameters = np.concatenate([np.zeros(len(words)), [1.0], np.zeros(levels - 1)])
    moment, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        weights, gaps = parameters[: len(words)], parameters[len(words) :]
        thresholds = gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(row, weights=value * weights[feature], minlength=len(grades))
        above = 1 / (1 + np.exp(thresholds - score[:, None]))
        bounds = np.hstack([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))])
        rows = np.arange(len(grades))
        low, high = bounds[rows, grades], bounds[rows, grades + 1]
        likelihood = np.maximum(low - high, 1e-12)
        slope_low, slope_high = low * (1 - low) / likelihood, high * (1 - high) / likelihood
        by_score = slope_low - slope_high
        by_threshold = np.array([(slope_high[grades == k].sum() - slope_low[grades == k + 1].sum()) for k in range(levels)])
        by_gap = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1], np.exp(gaps[1:])])
        by_weight = np.bincount(feature, weights=value * by_score[row], minlength=len(words))
        gradient = -np.concatenate([by_weight, by_gap]) / len(grades)
        gradient[: len(words)] += PENALTY * weights
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    gaps = parameters[len(words) :]
    return SeverityModel(words, parameters[: len(words)], gaps[0] + np.concatenate([[0], np.cumsum(np.exp(gaps[1:]))]))


def _fit(table: pa.Table) -> pa.Table:
    texts = pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks)
    model = fit_severity(texts, table.column("grade").to_numpy())
    parts = {"words": model.words, "weights": model.weights, "thresholds": model.thresholds}
    return pa.table({name: pa.array([part.tobytes()], pa.binary()) for name, part in parts.items()})


def learn_severity(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> SeverityModel:
    """The model for a sample of the labelled documents, the same one in every run."""
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("grade"))
    total = known.count()
    # The keys are sampled first, so that only the texts of the sample are moved.
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    chosen = known.where(F.expr(f"pmod(xxhash64(`{key}`, 'sample'), 1000000) < {round(share * 1_000_000)}"))
    sample = (
        documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .join(F.broadcast(chosen), key)
        .groupBy(F.xxhash64("text").alias("digest"))
        .agg(F.first("text").alias("text"), F.max("grade").alias("grade"))
    )
    fitted = sample.select(F.lit(0).alias("all"), "text", "grade").groupBy("all").applyInArrow(_fit, "words binary, weights binary, thresholds binary")
    row = fitted.first()
    if row is None:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.empty(0))
    return SeverityModel(np.frombuffer(row.words, np.uint64), np.frombuffer(row.weights), np.frombuffer(row.thresholds))


def _scored(model: SeverityModel) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in batches_by_size(batch.column(1), BATCH_BYTES):
                codes, first = word_codes(batch.column(1).slice(start, stop - start), ALNUM_WORDS)
                row, feature, value = _features(codes, first, model.words)
                above = model.above(np.bincount(row, weights=value * model.weights[feature], minlength=stop - start))
                toxic = above[:, 0] >= LEAST_PROBABILITY if above.shape[1] else np.zeros(stop - start, dtype=bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(above.sum(axis=1)), pa.array(toxic)], ["id", "severity", "toxic"]
                )

    return score


def score_severity(documents: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the expected ``severity`` and ``toxic`` (see LEAST_PROBABILITY) for every row."""
    rows = documents.select(F.col(key), F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_scored(model), f"id {kind}, severity double, toxic boolean").withColumnRenamed("id", key)
