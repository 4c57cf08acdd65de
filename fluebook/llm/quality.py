"""Score document quality with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and those of the adjacent lines, and
favours equal labels for neighbours. A document's quality is the length-weighted mean of its lines'
forward-backward marginals. Labels exist only at the document level, so the CRF is trained to make
that mean predict the document label, treating the line labels as latent.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, size, xxhash64

from fluebook.llm.arrays import list_array, row_numbers
from fluebook.llm.chains import Chains
from fluebook.llm.line_features import (
    FEATURES,
    NUM_RATIO_FEATURES,
    extract_line_features,
)
from fluebook.llm.rows import bounded_sample, text_or_empty
from fluebook.llm.tasks import annotate, map_slices
from fluebook.operators.skew import make_temp_column_name

_PENALTY = 1.0
_LEARNING_RATE = 0.1
# Limits how much a mislabelled document can influence the weights.
_LABEL_SMOOTHING = 0.01
_FINITE_DIFF_STEP = 1e-4

_EXAMPLES_SCHEMA = pa.schema(
    {
        "turn": pa.int64(),
        "label": pa.float64(),
        "features": pa.list_(pa.float32()),
        "lengths": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class LineCRF:
    """A fitted CRF: weights for the ``_build_design_matrix`` columns, bias and label coupling."""

    weights: np.ndarray
    bias: float
    coupling: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's quality score and the probability that each of its lines is good."""
        features, lengths, counts = extract_line_features(texts)
        chains = Chains(counts)
        emissions = (_build_design_matrix(features, chains) * self.weights).sum(
            axis=1
        ) + self.bias
        line_probs, _ = chains.marginals(emissions, self.coupling)
        doc_idx = row_numbers(counts)
        quality = np.bincount(doc_idx, line_probs * lengths) / np.bincount(
            doc_idx, lengths
        )
        return quality, list_array(line_probs, counts)


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    *,
    max_documents: int = 6000,
    max_lines: int = 100_000,
    steps: int = 120,
) -> LineCRF:
    """Fit the CRF on a sample of the documents labelled 0 (bad) or 1 (good).

    The sample is selected by a hash of the ids and holds at most ``max_documents`` whole documents
    and ``max_lines`` lines in total. Rows with a null id or label are ignored, and multiple labels
    for one id are averaged. With no training examples, the model scores every text 0.5.
    """
    texts_df = docs.select(
        col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    labelled_df = (
        labels.select(
            col(id_col).alias("doc_id"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id")
    )
    sample_df = texts_df.join(
        broadcast(bounded_sample(labelled_df, max_documents, "doc_id")), "doc_id"
    )
    sample_df = sample_df.select(
        xxhash64("doc_id", "text").alias("turn"), "label", "text"
    ).distinct()
    # This unpartitioned window runs over the sample only.
    running_window = Window.orderBy("turn")
    within_doc_limit = count("*").over(running_window) <= max_documents
    within_line_limit = F.sum(size("lengths")).over(running_window) <= max_lines
    examples_df = (
        map_slices(sample_df, _featurize_examples, _EXAMPLES_SCHEMA)
        .filter(size("lengths") <= max_lines)
        .withColumn("fits", within_doc_limit & within_line_limit)
        .filter("fits")
    )
    return _train(examples_df.toArrow().sort_by("turn"), steps)


def score_quality(model: LineCRF, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``line_scores`` (one per non-blank line).

    Long texts are not truncated. A null or empty text is scored as one blank line. Each input row
    yields one output row, including duplicates, and identical texts get identical scores. Existing
    columns with the output names are replaced, and empty input gives an empty result.
    """
    schema = pa.schema(
        {"quality_score": pa.float64(), "line_scores": pa.list_(pa.float64())}
    )

    def score_batch(texts: pa.Array) -> dict:
        return dict(zip(schema.names, model.judge(texts), strict=True))

    return annotate(docs, text_col, score_batch, schema)


def drop_low_quality(
    model: LineCRF, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with columns unchanged."""
    score_col = make_temp_column_name("quality", docs)
    schema = pa.schema({score_col: pa.float64()})
    scored_df = annotate(
        docs, text_col, lambda texts: {score_col: model.judge(texts)[0]}, schema
    )
    return scored_df.filter(col(score_col) >= threshold).drop(score_col)


def _featurize_examples(batch: pa.RecordBatch) -> Iterator[dict]:
    features, lengths, counts = extract_line_features(batch["text"])
    yield {
        "turn": batch["turn"],
        "label": batch["label"],
        "features": list_array(features.ravel(), counts * len(FEATURES)),
        "lengths": list_array(lengths, counts),
    }


def _build_design_matrix(features: np.ndarray, chains: Chains) -> np.ndarray:
    """Stack each line's features with its own and both neighbours' length-weighted ratios."""
    weighted = (
        features[:, :NUM_RATIO_FEATURES] * features[:, [FEATURES.index("length")]] ** 2
    )
    prev_weighted = np.zeros_like(weighted)
    next_weighted = np.zeros_like(weighted)
    left = np.flatnonzero(chains.has_next)
    prev_weighted[left + 1], next_weighted[left] = weighted[left], weighted[left + 1]
    return np.hstack(
        [features, weighted, prev_weighted, next_weighted], dtype=np.float64
    )


def _train(examples: pa.Table, steps: int) -> LineCRF:
    """Minimise the cross-entropy between the documents' labels and their mean marginals."""
    counts = pc.list_value_length(examples["lengths"]).to_numpy()
    chains = Chains(counts)
    doc_idx = row_numbers(counts)
    labels = examples["label"].to_numpy()
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    design = _build_design_matrix(features, chains)
    if not len(examples):
        return LineCRF(np.zeros(design.shape[1]), 0.0, 0.0)
    lengths = pc.list_flatten(examples["lengths"]).to_numpy()
    line_weights = lengths / np.bincount(doc_idx, lengths)[doc_idx]
    mean = design.mean(axis=0)
    scale = design.std(axis=0) + 0.05
    design -= mean
    design /= scale

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, (bias, coupling) = params[:-2], params[-2:]
        emissions = design @ weights + bias
        line_probs, agreement = chains.marginals(emissions, coupling)
        predicted = _LABEL_SMOOTHING + (1 - 2 * _LABEL_SMOOTHING) * np.bincount(
            doc_idx, line_weights * line_probs
        )
        prob_grad = ((predicted - labels) / (predicted * (1 - predicted)))[
            doc_idx
        ] * line_weights
        # Marginals are derivatives of the log-partition function, so their Jacobian is symmetric:
        # perturbing the emissions along the loss gradient gives emission and coupling gradients.
        perturbed_probs, perturbed_agreement = chains.marginals(
            emissions + _FINITE_DIFF_STEP * prob_grad, coupling
        )
        emission_grad = (perturbed_probs - line_probs) / _FINITE_DIFF_STEP
        bias_coupling_grad = [
            emission_grad.sum(),
            (perturbed_agreement - agreement) / _FINITE_DIFF_STEP,
        ]
        return (
            np.concatenate([emission_grad @ design, bias_coupling_grad])
            + _PENALTY * params
        )

    fitted = _adam(compute_gradient, np.zeros(design.shape[1] + 2), steps)
    weights = fitted[:-2] / scale
    return LineCRF(weights, float(fitted[-2] - mean @ weights), float(fitted[-1]))


def _adam(
    grad_func: Callable[[np.ndarray], np.ndarray], params: np.ndarray, steps: int
) -> np.ndarray:
    moment1 = moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        grad = grad_func(params)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-9)
        )
        params = params - _LEARNING_RATE * (1 - step / (steps + 1)) * direction
    return params
