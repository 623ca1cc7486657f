"""Document quality by co-training: two views of a document teach each other.

One naive Bayes classifier sees only the text's content (its shape: words,
letters, symbols, repetition), the other only the page's metadata (language,
source, length). Both start from the labelled documents. In every round each
one labels the unlabelled documents it is sure of, and those join the training
counts of the other. Held-out labelled documents then calibrate both views, and
the calibrated log-odds add up to one probability.

The features of a document are a few bin numbers, measured once. Training only
adds up counts by bin, so every round reads all documents in place, and what
reaches the driver is a table of fixed size.

NULL metadata is a value of its own, and a NULL text has no words. Rows are
scored one by one, so repeated ids are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import FOLDED_WORDS, batches_by_size, mix, text_buffers, word_spans
from shoplake.sources.scratch import materialize

CONTENT = ("words", "letters_per_word", "capitals", "symbols", "shouts", "distinct_words", "repeated_pairs", "lines")
BINS = 12
#: Values of a metadata column are hashed to so many bins.
METADATA_BINS = 1024
ROUNDS = 3
#: A view labels documents whose probability is at least this far from certain.
SURE = 0.05
#: Weight of a document that a view has labelled, next to 1 for a given label.
PSEUDO_WEIGHT = 0.3
SCORE_BINS = 64
BATCH_BYTES = 4 << 20


def _distinct_share(row: np.ndarray, codes: np.ndarray, rows: int) -> np.ndarray:
    """Distinct values among those of each row, as a share."""
    found = np.unique(mix(row.astype(np.uint64) + np.uint64(1)) ^ codes, return_index=True)[1]
    return np.bincount(row[found], minlength=rows) / np.maximum(np.bincount(row, minlength=rows), 1)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the first column, the text, by the content features."""
    for batch in batches:
        for start, stop in batches_by_size(batch.column(0), BATCH_BYTES):
            part = batch.slice(start, stop - start)
            data, starts = text_buffers(part.column(0))
            codes, first, end = word_spans(data, starts, FOLDED_WORDS)
            n = part.num_rows
            row = np.searchsorted(starts, first, side="right") - 1
            words = np.bincount(row, minlength=n)
            chars = np.maximum(np.bincount(row, weights=end - first, minlength=n), 1)
            kinds = {
                "capitals": (data >= 65) & (data <= 90),
                "symbols": np.isin(data, np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@", dtype=np.uint8)),
                "shouts": data == ord("!"),
                "lines": data == ord("\n"),
            }
            counts = {k: np.diff(np.concatenate([[0], np.cumsum(v)])[starts]) / chars for k, v in kinds.items()}
            same = row[1:] == row[:-1]
            pairs = mix(codes[:-1]) + codes[1:]
            features = counts | {
                "words": words.astype(np.float64),
                "letters_per_word": chars / np.maximum(words, 1),
                "distinct_words": _distinct_share(row, codes, n),
                "repeated_pairs": 1 - _distinct_share(row[1:][same], pairs[same], n),
            }
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *[pa.array(features[c]) for c in CONTENT]], [*part.schema.names[1:], *CONTENT])


def _odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of good by feature and bin, after the prior's in the last place of the last axis."""
    good, bad = counts[..., 0] + 0.5, counts[..., 1] + 0.5
    return np.log(good / good.sum(axis=-1, keepdims=True)) - np.log(bad / bad.sum(axis=-1, keepdims=True))


class View:
    """A naive Bayes classifier over the bin numbers of some features."""

    def __init__(self, counts: np.ndarray) -> None:
        self.odds = _odds(counts)
        good, bad = counts[0].sum(axis=0) + 0.5
        self.prior = float(np.log(good / bad))

    def score(self, bins: np.ndarray) -> np.ndarray:
        return self.prior + self.odds[np.arange(bins.shape[1]), bins].sum(axis=1)


def _bins(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
    wide = [np.stack([columns[c].to_numpy(zero_copy_only=False) for c in columns if c.startswith(p)], axis=1) for p in ("_c", "_m")]
    return columns["_label"].fill_null(-1).to_numpy(zero_copy_only=False), *wide


def _training_counts(views: tuple[View, View] | None, shapes: tuple[int, int]) -> Callable:
    """Counts by view, feature, bin and class; with ``views``, each also takes what the other is sure of."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((n, size, 2)) for n, size in zip(shapes, (BINS + 1, METADATA_BINS), strict=True)]
        for batch in batches:
            label, *bins = _bins(batch)
            for view in (0, 1):
                weights = np.stack([label == 1, label == 0], axis=1).astype(np.float64)
                if views:
                    sure = 1 / (1 + np.exp(-np.clip(views[1 - view].score(bins[1 - view]), -50, 50)))
                    unknown = label == -1
                    weights[unknown & (sure >= 1 - SURE), 0] = PSEUDO_WEIGHT
                    weights[unknown & (sure <= SURE), 1] = PSEUDO_WEIGHT
                for feature in range(shapes[view]):
                    for kind in (0, 1):
                        sums[view][feature, :, kind] += np.bincount(bins[view][:, feature], weights=weights[:, kind], minlength=sums[view].shape[1])
        flat = np.concatenate([s.ravel() for s in sums])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(flat[used])], ["at", "n"])

    return count


def _gathered(rows: DataFrame, views: tuple[View, View] | None, shapes: tuple[int, int]) -> tuple[View, View]:
    counted = rows.mapInArrow(_training_counts(views, shapes), "at bigint, n double").groupBy("at").agg(F.sum("n")).collect()
    split = shapes[0] * (BINS + 1) * 2
    flat = np.zeros(split + shapes[1] * METADATA_BINS * 2)
    for at, n in counted:
        flat[at] = n
    return View(flat[:split].reshape(shapes[0], -1, 2)), View(flat[split:].reshape(shapes[1], -1, 2))


def _score_counts(views: tuple[View, View]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Held-out documents by view, score bin and class."""
        sums = np.zeros((2, SCORE_BINS, 2), dtype=np.int64)
        for batch in batches:
            label, *bins = _bins(batch)
            for v in (0, 1):
                place = np.clip((views[v].score(bins[v]) + 16) * SCORE_BINS / 32, 0, SCORE_BINS - 1).astype(np.int64)
                for kind in (0, 1):
                    sums[v, :, kind] += np.bincount(place[label == 1 - kind], minlength=SCORE_BINS)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(sums.ravel()[used])], ["at", "n"])

    return count


def _platt(counts: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into log-odds, from held-out counts by score bin."""
    score = (np.arange(SCORE_BINS) + 0.5) * 32 / SCORE_BINS - 16
    good, total = counts[:, 0], counts.sum(axis=1)
    design = np.stack([score, np.ones(SCORE_BINS)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        # A weak prior around slope 1 and intercept 0 keeps separable counts finite.
        gradient = design.T @ (good - total * p) - (fit - [1, 0])
        step = np.linalg.solve(design.T @ (design * (total * p * (1 - p))[:, None]) + np.eye(2), gradient)
        fit = fit + step / max(1.0, float(np.abs(step).max() / 0.5))
    return max(float(fit[0]), 0.0), float(fit[1])


def _combined(views: tuple[View, View], fits: list[tuple[float, float]], prior: float) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, *bins = _bins(batch)
            odds = [a * v.score(b) + c for v, b, (a, c) in zip(views, bins, fits, strict=True)]
            quality = 1 / (1 + np.exp(-np.clip(odds[0] + odds[1] - prior, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(quality), pa.array(quality >= 0.5)], ["id", "quality", "kept"])

    return score


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """``key``, the probability ``quality`` of a good document, and ``kept`` (0.5 or more) for every row.

    ``labels`` has 1 (good) or 0 (bad) for some keys. Numbers among the
    ``metadata`` columns are compared by magnitude, other values as they are.
    """
    numeric = {f.name for f in documents.schema if f.dataType.typeName() in ("long", "integer", "double", "float", "short")}
    described = [
        F.expr(f"pmod(xxhash64({f'int(log2(greatest(`{c}`, 1)) * 2)' if c in numeric else f'`{c}`'}, '{c}'), {METADATA_BINS})").cast("int").alias(f"_m{i}")
        for i, c in enumerate(metadata)
    ]
    rows = documents.select(F.col(text).cast("string").alias("_text"), F.col(key).alias("id"), *described)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[1:])
    measured = materialize(rows.mapInArrow(_measured, f"{kept}, {', '.join(f'{c} double' for c in CONTENT)}"))
    steps = ", ".join(str(round(i / BINS, 4)) for i in range(1, BINS))
    cuts = measured.agg(*[F.expr(f"percentile_approx({c}, array({steps}), 1000)").alias(c) for c in CONTENT]).first()
    binned = [f"{' + '.join(['0', *[f'int({c} > {x!r}D)' for x in sorted(set(cuts[c] or ()))]])} AS _c{i}" for i, c in enumerate(CONTENT)]
    known = labels.groupBy(F.col(key).alias("id")).agg(F.min(label).cast("int").alias("_label"))
    features = materialize(
        measured.selectExpr("id", *[f"_m{i}" for i in range(len(metadata))], *binned).join(known, "id", "left")
    )
    held = F.col("_label").isNotNull() & (F.expr("pmod(xxhash64(id, 'held'), 4)") == 0)
    shapes = (len(CONTENT), len(metadata))
    training = features.where(~held)
    views = _gathered(training, None, shapes)
    for _ in range(ROUNDS):
        views = _gathered(training, views, shapes)
    counts = np.zeros(4 * SCORE_BINS)
    for at, n in features.where(held).mapInArrow(_score_counts(views), "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    counts = counts.reshape(2, SCORE_BINS, 2)
    good, bad = counts[0].sum(axis=0) + 0.5
    kind = features.schema["id"].dataType.simpleString()
    scored = features.mapInArrow(_combined(views, [_platt(c) for c in counts], float(np.log(good / bad))), f"id {kind}, quality double, kept boolean")
    return scored.withColumnRenamed("id", key)
