"""Classify candidate PII spans with boosted trees and calibrated thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.evaluation import let
from tarn.llm.pii import boosting
from tarn.llm.pii.candidates import KINDS, candidates, extract_features
from tarn.llm.pii.expressions import exclusive_scan, replace_spans

MAX_EXAMPLES = 20_000
MIN_PRECISION = 0.97

_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Detector:
    """A PII model: boosted trees, Platt scaling coefficients and a probability threshold per kind.

    ``find`` and ``redact`` work row by row without a shuffle, and preserve all input rows and
    columns regardless of their names and values. A null text has no spans and stays null.
    """

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row as the struct ``doc``, with the ``spans`` in ``text`` ordered by start.

        A span has a ``kind``, ``start`` and ``end`` offsets in code points, ``is_base``, a
        ``probability``, and ``reached``, the maximum end of the preceding spans. Base spans are
        always kept. Others must meet their kind's threshold and must not be nested in another span.
        """
        spans_df = docs.select(
            F.struct("*").alias("doc"), candidates(F.col("text")).alias("spans")
        )
        for step in (self._score, self._select, _drop_nested_spans):
            spans_df = spans_df.withColumn("spans", step(F.col("spans")))
        return spans_df

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``."""
        redacted = replace_spans(
            F.col("doc.text"),
            F.col("spans"),
            lambda span: F.format_string("<%S>", span.kind),
        )
        return self.find(docs).select(
            F.inline(F.array(F.col("doc").withField("text", redacted)))
        )

    def _score(self, candidate_spans: Column) -> Column:
        def predict_proba(features: Column) -> Column:
            margin = boosting.margin_column(self.trees, features)
            return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

        def score_candidate(candidate: Column) -> Column:
            fields = [
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "is_base")
            ]
            return F.struct(
                *fields,
                let(extract_features(candidate), predict_proba).alias("probability"),
            )

        return F.transform(candidate_spans, score_candidate)

    def _select(self, spans: Column) -> Column:
        thresholds = F.create_map(*map(F.lit, chain(*self.thresholds.items())))
        selected = F.filter(
            spans, lambda s: s.is_base | (s.probability >= thresholds[s.kind])
        )
        with_sort_keys = F.transform(
            selected,
            lambda s: F.struct(
                s.start, -s.end, ~s.is_base, -s.probability, s.alias("span")
            ),
        )
        return F.sort_array(with_sort_keys)["span"]


def fit_detector(
    annotated: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = MIN_PRECISION,
) -> Detector:
    """Fit a detector on rows of ``text`` and ground-truth ``spans``.

    A candidate is labelled positive if its ``kind``, ``start`` and ``end`` match an annotated span.
    At most ``max_examples`` candidates are sampled by hash and collected to the driver. Two thirds
    train the trees. The rest are held out for calibration and for choosing each kind's threshold:
    the lowest value of at least 0.5 that achieves ``min_precision``.
    """
    sample = (
        _labelled_candidates(annotated)
        .orderBy("order")
        .drop("order")
        .take(max_examples)
    )
    if len({example.is_held_out for example in sample}) < 2:
        raise ValueError(
            "the annotated texts hold too few candidates to fit and calibrate on"
        )
    is_held_out, kinds, features, labels = map(np.array, zip(*sample))
    trees = boosting.fit_trees(features[~is_held_out], labels[~is_held_out])

    kinds, features, labels = (
        kinds[is_held_out],
        features[is_held_out],
        labels[is_held_out],
    )
    margins = boosting.predict_margins(trees, features)
    slope, intercept = boosting.fit_platt_scaling(margins, labels)
    probs = boosting.sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _threshold(probs[kinds == kind], labels[kinds == kind], min_precision)
        for kind in KINDS
    }
    return Detector(trees, slope, intercept, thresholds)


def _labelled_candidates(annotated: DataFrame) -> DataFrame:
    candidate = F.col("candidate")
    exploded_candidates = F.explode(candidates(F.col("text")))

    def matches_candidate(span: Column) -> Column:
        offsets_match = (span.start == candidate.start) & (span.end == candidate.end)
        return offsets_match & (span.kind == candidate.kind)

    return annotated.select(
        "text", "spans", exploded_candidates.alias("candidate")
    ).select(
        F.xxhash64("text", "candidate").alias("order"),
        (F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
            "is_held_out"
        ),
        candidate.kind,
        extract_features(candidate).alias("features"),
        F.exists("spans", matches_candidate).eqNullSafe(True).alias("label"),
    )


def _threshold(probs: np.ndarray, labels: np.ndarray, min_precision: float) -> float:
    for threshold in np.unique([0.5, *probs[probs > 0.5]]):
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return float("inf")


def _drop_nested_spans(spans: Column) -> Column:
    prev_max_ends = exclusive_scan(spans.end, F.greatest)
    with_max_end = F.zip_with(
        spans, prev_max_ends, lambda span, end: span.withField("reached", end)
    )
    return F.filter(with_max_end, lambda span: span.is_base | (span.end > span.reached))
