"""PII detection and redaction using gradient-boosted trees over candidate spans.

Spark ML fits the trees on the candidates' format and context features, and isotonic regression on held-out
examples calibrates the margin to a probability. The trees are then evaluated as a single SQL expression
over each document's candidate array, so a scan needs no shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import DataContractError
from tillcast.llm.frames import (
    add_temp_column,
    apply_text_udf,
    sample_by_hash,
    stage,
    text_or_empty,
)
from tillcast.llm.pii_candidates import CANDIDATES_SCHEMA, propose_spans
from tillcast.llm.spans import drop_nested_spans, replace_spans

# Minimum probability for redacting a candidate. Lower where a false negative does more harm.
MIN_PROBABILITY = {
    "email": 0.5,
    "ip": 0.6,
    "card": 0.4,
    "phone": 0.5,
    "ssn": 0.4,
    "iban": 0.4,
}

_CALIBRATION_DIVISOR = 4


@dataclass(frozen=True)
class SpanModel:
    """The GBT margin as SQL over ``candidate.features``, with ascending margins and their calibrated probabilities."""

    margin_sql: str
    margins: tuple[float, ...]
    probabilities: tuple[float, ...]

    def threshold(self, probability: float) -> float:
        """Return the smallest margin whose calibrated probability is at least ``probability``."""
        index = int(np.searchsorted(self.probabilities, probability))
        if index in (0, len(self.margins)):
            return np.inf if index else -np.inf
        segment = slice(index - 1, index + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.margins[segment])
        )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Parse one subtree of a Spark ML debug string into a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"IF(candidate.features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def margin_sql(model: GBTClassificationModel) -> str:
    """Return the weighted sum of the trees as a SQL expression over ``candidate.features``."""
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs, strict=True)
    )


def _sample_labelled_candidates(examples: DataFrame, max_candidates: int) -> DataFrame:
    def matches_candidate(span: Column) -> Column:
        candidate_span = F.col("candidate")
        overlap = F.least(span["end"], candidate_span["end"]) - F.greatest(
            span["start"], candidate_span["start"]
        )
        extent = F.greatest(span["end"], candidate_span["end"]) - F.least(
            span["start"], candidate_span["start"]
        )
        return (span["kind"] == candidate_span["kind"]) & (2 * overlap > extent)

    candidate = F.explode(apply_text_udf(propose_spans, CANDIDATES_SCHEMA)).alias(
        "candidate"
    )
    candidates = examples.select(
        F.xxhash64(text_or_empty()).alias("draw"), "spans", candidate
    )
    labelled = candidates.where("candidate.features IS NOT NULL").select(
        "draw",
        "candidate",
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        .cast("double")
        .alias("label"),
    )
    return sample_by_hash(*stage(labelled), F.col("draw"), max_candidates)


def fit_span_model(
    examples: DataFrame,
    n_trees: int = 12,
    max_depth: int = 5,
    max_candidates: int = 100_000,
    seed: int = 42,
) -> SpanModel:
    """Fit and calibrate a model on texts with fully annotated PII ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_candidates`` candidates, sampled by the hash of their source text. A quarter of the
    texts are held out from training for calibration.
    """
    is_calibration = F.pmod("draw", F.lit(_CALIBRATION_DIVISOR)) == 0
    labelled, n_labelled, n_calibration = stage(
        _sample_labelled_candidates(examples, max_candidates),
        F.count_if(is_calibration),
    )
    if not 0 < n_calibration < n_labelled:
        raise DataContractError(
            "The examples hold too few candidate spans to fit and calibrate a model."
        )

    training = labelled.where(~is_calibration).select(
        "label", array_to_vector("candidate.features").alias("features")
    )
    sql = margin_sql(
        GBTClassifier(maxIter=n_trees, maxDepth=max_depth, stepSize=0.5, seed=seed).fit(
            training
        )
    )
    margins = labelled.where(is_calibration).select(
        "label", F.expr(sql).alias("features")
    )
    calibrator = IsotonicRegression().fit(margins)
    return SpanModel(
        sql,
        tuple(map(float, calibrator.boundaries)),
        tuple(map(float, calibrator.predictions)),
    )


def _select_pii_spans(
    docs: DataFrame, model: SpanModel, min_probability: Mapping[str, float]
) -> tuple[DataFrame, str]:
    with_candidates, candidates_col = add_temp_column(
        docs, apply_text_udf(propose_spans, CANDIDATES_SCHEMA)
    )
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN double('{model.threshold(probability)}')"
        for kind, probability in min_probability.items()
    )
    meets_threshold = (
        f"{model.margin_sql} >= CASE candidate.kind {when_clauses} END"
        if when_clauses
        else "false"
    )
    accepted_spans = F.expr(
        f"transform(filter({candidates_col}, candidate -> candidate.features IS NULL OR {meets_threshold}),"
        " own -> struct(own.kind AS kind, own.start AS start, own.end AS `end`, own.features IS NULL AS by_rule))"
    )
    with_spans, spans_col = add_temp_column(
        with_candidates,
        drop_nested_spans(accepted_spans, always=lambda span: span["by_rule"]),
    )
    return with_spans.drop(candidates_col), spans_col


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    min_probability: Mapping[str, float] = MIN_PROBABILITY,
) -> DataFrame:
    """Add ``personal_spans`` (``kind``, ``start``, ``end``, ``by_rule``), sorted by start offset.

    Strict rule matches are always included. The model adds candidates that meet the ``min_probability`` for
    their kind and are not nested in another span. It adds none for kinds missing from ``min_probability``.

    Each row is scanned independently, regardless of its length or id. Null or empty text has no spans,
    and empty input produces an empty result.
    """
    with_spans, spans_col = _select_pii_spans(docs, model, min_probability)
    return with_spans.withColumn("personal_spans", F.col(spans_col)).drop(spans_col)


def redact_personal_data(
    docs: DataFrame,
    model: SpanModel,
    min_probability: Mapping[str, float] = MIN_PROBABILITY,
    replacement: str = "[PERSONAL]",
) -> DataFrame:
    """Replace PII spans in ``text`` with ``replacement``, preserving all rows and columns. Null text stays null."""
    with_spans, spans_col = _select_pii_spans(docs, model, min_probability)
    return with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col), replacement)
    ).drop(spans_col)
