"""Quality rules: an ordered list of threshold rules, learned from labelled documents.

``text_statistics`` measures every text with built-in functions only. Labelled
documents are then counted by binned statistics, which gives a table whose size
depends on the bins alone. Sequential covering reads that table: it grows the
conjunction of thresholds that best separates bad documents, drops conditions
that do not help on held-out counts, keeps the rule if it is precise there,
removes what it covers and starts again. The rules become one Spark CASE
expression, tried in order.

A NULL or blank text has no words and all its statistics are 0. Documents are
never joined by id to apply the rules, so repeated ids and NULL ids are judged
row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.row_ids import free_name, with_row_ids, without_rows
from shoplake.sources.scratch import materialize

BLANK = r"[\\x20\\x09-\\x0D]"

#: Base statistics, as returned for every document.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the learned rules may compare with a threshold, from the statistics.
RATIOS = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "dup_lines_per_line": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the statistics of every text.

    ``n_words`` words (runs of anything but ASCII white space), ``word_chars``
    their characters, ``n_symbols`` characters of ``#*$%&|<>``, ``n_shouts``
    exclamation marks, ``n_lines`` lines with a word, ``n_dup_lines`` of them
    equal to an earlier one, ``n_repeat_words`` words inside three-word windows
    that occur at least twice in the text.
    """
    kept = [f"`{c}`" for c in keep]
    words = documents.selectExpr(
        *kept,
        f"coalesce(`{text}`, '') AS _text",
        f"filter(split(`{text}`, '{BLANK}+'), w -> w != '') AS _words",
        f"transform(filter(split(`{text}`, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]'), x -> xxhash64(x)) AS _lines",
    )
    hashed = words.selectExpr(
        *kept,
        "bigint(length(array_join(_words, ''))) AS word_chars",
        "bigint(regexp_count(_text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(regexp_count(_text, '!')) AS n_shouts",
        "bigint(size(_lines)) AS n_lines",
        "bigint(size(_lines) - size(array_distinct(_lines))) AS n_dup_lines",
        "transform(_words, w -> xxhash64(w)) AS _words",
    )
    measured = ["word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines"]
    windows = hashed.selectExpr(
        *kept,
        *measured,
        "bigint(size(_words)) AS n_words",
        "transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))) AS _windows",
    )
    ordered = windows.selectExpr(
        *kept,
        *measured,
        "n_words",
        "CASE WHEN size(array_distinct(_windows)) < size(_windows)"
        " THEN sort_array(transform(_windows, (w, i) -> struct(w AS w, i AS i))) END AS _sorted",
    )
    repeated = ordered.selectExpr(
        *kept,
        *measured,
        "n_words",
        "sort_array(transform(filter(_sorted, (x, i) -> x.w <=> get(_sorted, i - 1).w OR x.w <=> get(_sorted, i + 1).w), x -> x.i)) AS _repeated",
    )
    covered = (
        "aggregate(_repeated, struct(0 AS upto, 0 AS n),"
        " (s, at) -> struct(at + 3 AS upto, s.n + at + 3 - greatest(at, s.upto) AS n), s -> s.n)"
    )
    return repeated.selectExpr(
        *kept, "coalesce(greatest(n_words, 0), 0) AS n_words", *[f"coalesce({c}, 0) AS {c}" for c in measured], f"bigint(coalesce({covered}, 0)) AS n_repeat_words"
    )


@dataclass(frozen=True)
class Condition:
    """``ratio`` on one side of ``threshold``."""

    ratio: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{RATIOS[self.ratio]} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """All conditions hold: the document is bad. The counts are those of the held-out documents it decides."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def sql(self) -> str:
        return " AND ".join(c.sql() for c in self.conditions)


def case_expression(rules: list[Rule]) -> str:
    """The rules as one SQL expression: the number of the first rule that fits, from 1, or NULL."""
    branches = " ".join(f"WHEN {rule.sql()} THEN {i}" for i, rule in enumerate(rules, 1))
    return f"CASE {branches} END" if rules else "CAST(NULL AS INT)"


def labelled_counts(labelled: DataFrame, label: str, key: str, cuts: int) -> tuple[dict[str, list[float]], np.ndarray]:
    """Thresholds of each ratio, and the labelled documents counted by bin.

    A row of counts holds a bin number for each ratio, then good and bad
    documents for learning, then good and bad ones held out (about a third, by
    key). There are at most ``(cuts + 1) ** len(RATIOS)`` rows, whatever the
    size of the input.
    """
    steps = ", ".join(str(round((i + 1) / (cuts + 1), 4)) for i in range(cuts))
    ratios = labelled.where(f"`{label}` IS NOT NULL").selectExpr(
        f"`{label}` AS _good", f"pmod(xxhash64(`{key}`), 3) = 0 AS _held", *[f"{sql} AS {name}" for name, sql in RATIOS.items()]
    )
    # Each class has its own quantiles: a rare kind of bad document would get no threshold from those of all.
    found = ratios.groupBy("_good").agg(*[F.expr(f"percentile_approx({r}, array({steps}), 1000)").alias(r) for r in RATIOS]).collect()
    thresholds = {r: sorted({float(x) for row in found for x in row[r] or ()}) for r in RATIOS}
    thresholds = {r: t if len(t) <= cuts else [t[round(i * (len(t) - 1) / (cuts - 1))] for i in range(cuts)] for r, t in thresholds.items()}
    bins = {r: " + ".join(["0", *[f"int({r} > {t!r}D)" for t in thresholds[r]]]) for r in RATIOS}
    counts = (
        ratios.selectExpr("_good", "_held", *[f"{sql} AS {r}" for r, sql in bins.items()])
        .groupBy(*RATIOS)
        .agg(*[F.expr(f"count_if({held} _held AND _good = {good})") for held in ("NOT", "") for good in (1, 0)])
        .collect()
    )
    return thresholds, np.array([tuple(row) for row in counts], dtype=np.int64).reshape(-1, len(RATIOS) + 4)


def learn_rules(
    thresholds: dict[str, list[float]],
    counts: np.ndarray,
    precision: float = 0.9,
    least_bad: int = 5,
    conditions: int = 3,
    rules: int = 12,
) -> list[Rule]:
    """Sequential covering over binned counts.

    A rule is kept if, of the held-out documents that no earlier rule decides,
    at least ``least_bad`` bad ones fit it and make up the share ``precision``.
    """
    names = list(RATIOS)
    tests = [
        (Condition(r, above, t), (counts[:, i] > k) == above)
        for i, r in enumerate(names)
        for k, t in enumerate(thresholds[r])
        for above in (True, False)
    ]
    good, bad, held_good, held_bad = counts[:, len(names) :].T
    left = np.ones(len(counts), dtype=bool)
    found: list[Rule] = []

    def share(fits: np.ndarray, ups: np.ndarray, downs: np.ndarray) -> float:
        return (ups[fits].sum() + 0.5) / (ups[fits].sum() + downs[fits].sum() + 1)

    while len(found) < rules:
        fits, chosen = left.copy(), []
        while len(chosen) < conditions:
            now = share(fits, bad, good)
            gains = [bad[fits & t].sum() * np.log(share(fits & t, bad, good) / now) for _, t in tests]
            if not gains or max(gains) <= 1e-9:
                break
            best = int(np.argmax(gains))
            chosen.append(tests[best])
            fits &= tests[best][1]
        for dropped in list(chosen) if len(chosen) > 1 else []:
            rest = [x for x in chosen if x is not dropped]
            wider = np.logical_and.reduce([left, *[t for _, t in rest]])
            if rest and share(wider, held_bad, held_good) >= share(fits, held_bad, held_good):
                chosen, fits = rest, wider
        n_bad, n_good = int(held_bad[fits].sum()), int(held_good[fits].sum())
        if not chosen or n_bad < least_bad or n_bad < precision * (n_bad + n_good):
            break
        found.append(Rule(tuple(c for c, _ in chosen), n_bad, n_good))
        left &= ~fits
    return found


def judge(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    cuts: int = 6,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has 1 (good) or 0 (bad) in ``label`` for some keys. ``rule`` is
    the number of the learned rule that rejects the document, if any.
    ``base_failed`` marks texts of fewer than 50 words, and those with more
    than half of their words in repeated three-word windows. ``kept`` is false
    for either. Without labels, only the base test decides. The columns
    ``keep`` of ``documents`` stay beside the key.
    """
    # The statistics are written once: a filter on the result would otherwise repeat their expressions.
    measured = materialize(text_statistics(documents, text, keep=(key, *keep)))
    known = labels.groupBy(key).agg(F.min(label).alias("_label"))
    thresholds, counts = labelled_counts(measured.join(known, key), "_label", key, cuts)
    return apply_rules(measured, learn_rules(thresholds, counts), key, keep)


def apply_rules(measured: DataFrame, rules: list[Rule], key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Verdicts for measured documents: see ``judge``."""
    kept = [f"`{c}`" for c in (key, *keep)]
    decided = measured.selectExpr(
        *kept,
        *STATISTICS,
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed",
        f"{case_expression(rules)} AS rule",
    )
    return decided.selectExpr(*kept, *STATISTICS, "base_failed", "NOT base_failed AND rule IS NULL AS kept", "rule")


def keep_good(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns; rows that share an id are judged apart."""
    row = free_name(documents, "row")
    rows = with_row_ids(documents, key, row)
    return without_rows(rows, judge(rows, labels, key=key, text=text, keep=(row,)).where("NOT kept"), row)
