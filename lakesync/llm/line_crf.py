"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A label sequence scores ``weights . features`` for each good line, plus a transition score for each pair of adjacent
labels (Lafferty, McCallum and Pereira, 2001). Forward-backward gives each line's probability of being good,
and a document's quality is the mean of these, weighted by line length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, regexp_count, xxhash64

from lakesync.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    arrow_to_numpy,
)
from lakesync.llm.documents import doc_id_column, text_column, with_text_metrics
from lakesync.llm.line_features import (
    NUM_FEATURES,
    NUM_BASE_FEATURES,
    extract_line_features,
    iter_context_features,
)
from lakesync.sources.scratch import ScratchDirectory


@dataclass(frozen=True)
class LineCrf:
    """A trained CRF. ``transitions[a, b]`` scores the label ``b`` after ``a``, where 1 is good."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines of its text."""
        blocks = zip(
            iter_context_features(features, offsets),
            np.split(self.weights, NUM_BASE_FEATURES * np.arange(1, 4)),
        )
        emissions = (
            sum(np.einsum("lf,f->l", block, weights) for block, weights in blocks)
            + self.bias
        )
        return forward_backward(emissions, self.transitions, offsets)[0]


def train_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 80_000,
    shuffle_fraction: float = 0.2,
    l2_penalty: float = 3.0,
    max_document_lines: int = 4_000,
) -> LineCrf:
    """Train the CRF on document-level ``labels`` (``doc_id``, ``quality`` 0 or 1), applied to every line.

    Whole documents are sampled by a hash of their id, up to ``max_documents`` documents and ``max_lines`` lines
    in total. Documents longer than ``max_document_lines`` are excluded, since they would dominate the sample. Null
    and conflicting labels are ignored. Labels and documents are deduplicated by id, keeping the minimum text.
    With no labelled documents, the model gives every line a probability of 0.5. ``l2_penalty`` is the L2
    regularization strength.

    Labels are constant within a document. So that the model learns to classify lines and not only whole texts,
    ``shuffle_fraction`` of the lines are shuffled across the sample, together with their labels.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        doc_id_column(labels).alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    texts = docs.select(
        doc_id_column(docs).alias("doc_id"), text_column(docs).alias("text")
    ).join(broadcast(sampled_labels), "doc_id")
    sample = _collect_training_sample(texts, max_lines, max_document_lines)
    if not len(sample):
        return LineCrf(np.zeros(NUM_FEATURES), 0.0, np.zeros((2, 2)))
    features = sample["features"].combine_chunks()
    offsets = lengths_to_offsets(
        arrow_to_numpy(features.value_lengths()) // NUM_BASE_FEATURES
    )
    is_good = sample["label"].to_numpy().astype(int)[owners(offsets)]
    order = _partial_shuffle_indices(len(is_good), shuffle_fraction)
    return fit_linear_chain_crf(
        arrow_to_numpy(features.flatten()).reshape(-1, NUM_BASE_FEATURES)[order],
        is_good[order],
        offsets,
        l2_penalty,
    )


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add ``line_scores``, each line's probability of being good, and their weighted mean ``score``.

    A line's weight is its length in code points plus one, so a null or empty text is scored as one empty line.
    Only the text is read, without truncation, so identical texts get the same score and nulls in other columns
    have no effect. Empty input gives empty output, and existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, lengths, offsets = extract_line_features(texts)
        marginals = model.marginals(features, offsets)
        weights = lengths + 1.0
        mean = np.add.reduceat(marginals * weights, offsets[:-1]) / np.add.reduceat(
            weights, offsets[:-1]
        )
        return {"score": mean, "line_scores": to_list_array(marginals, offsets)}

    return with_text_metrics(
        docs, score_batch, "score double, line_scores array<double>"
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Given each line's emission score for the good label, return each line's probability of being good, the
    expected count of each transition, and the sum of the chains' log partition functions.

    Messages are log odds, and each step processes one position, vectorized across all chains.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths)
    active_counts = np.searchsorted(-lengths[by_length], -np.arange(1, lengths.max()))
    lines_by_position = [
        offsets[by_length[:count]] + position
        for position, count in enumerate(active_counts, start=1)
    ]

    def compute_message(log_odds: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return np.logaddexp(matrix[0, 1], log_odds + matrix[1, 1]) - np.logaddexp(
            matrix[0, 0], log_odds + matrix[1, 0]
        )

    forward = emissions.copy()
    backward = emissions.copy()
    for lines in lines_by_position:
        forward[lines] += compute_message(forward[lines - 1], transitions)
    for lines in reversed(lines_by_position):
        backward[lines - 1] += compute_message(backward[lines], transitions.T)

    non_first_lines = np.delete(np.arange(len(emissions)), offsets[:-1])
    left = np.outer([0, 1], forward[non_first_lines - 1])
    right = np.outer([0, 1], backward[non_first_lines])
    incoming = left[:, None] + transitions[:, :, None]
    pair_weights = np.exp(incoming + right - (incoming + right).max(axis=(0, 1)))
    log_partition = (
        np.logaddexp(*incoming[:, 0]).sum()
        + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
    )
    marginals = 0.5 + 0.5 * np.tanh((forward + backward - emissions) / 2)
    return (
        marginals,
        (pair_weights / pair_weights.sum(axis=(0, 1))).sum(axis=2),
        log_partition,
    )


def fit_linear_chain_crf(
    features: np.ndarray, is_good: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LineCrf:
    """Fit a CRF to the line labels ``is_good`` (0 or 1) by L2-regularized maximum likelihood."""
    features = np.column_stack(list(iter_context_features(features, offsets)))
    mean = features.mean(axis=0, dtype=float)
    std = np.maximum(features.std(axis=0, dtype=float), 0.05)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(features))])
    non_first_lines = np.delete(np.arange(len(features)), offsets[:-1])
    observed = np.r_[
        is_good @ design_matrix,
        np.bincount(
            2 * is_good[non_first_lines - 1] + is_good[non_first_lines], minlength=4
        ),
    ]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transition_counts, log_partition = forward_backward(
            design_matrix @ params[:-4], params[-4:].reshape(2, 2), offsets
        )
        loss = log_partition - observed @ params + l2_penalty * (params @ params) / 2
        return (
            loss,
            np.r_[marginals @ design_matrix, transition_counts.ravel()]
            - observed
            + l2_penalty * params,
        )

    fitted = _minimize_lbfgs(loss_and_gradient, np.zeros(len(observed)))
    weights = fitted[:-5] / std
    return LineCrf(
        weights, float(fitted[-5] - weights @ mean), fitted[-4:].reshape(2, 2)
    )


def _collect_training_sample(
    texts: DataFrame, max_lines: int, max_document_lines: int
) -> pa.Table:
    """Collect ``label`` and ``features`` for the sampled ``texts`` that fit the limits, based on line counts alone."""
    line_count = regexp_count("text", lit("\n")) + 1
    with ScratchDirectory(texts.sparkSession) as scratch:
        deduplicated = (
            texts.groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("lines", line_count)
        )
        eligible = scratch.save(
            deduplicated.filter(col("lines") <= min(max_lines, max_document_lines))
        ).rows
        cumulative_lines = F.sum("lines").over(
            Window.orderBy(xxhash64("doc_id"), "doc_id")
        )
        selected = eligible.select("doc_id", cumulative_lines.alias("so_far")).filter(
            col("so_far") <= max_lines
        )
        featurized = with_text_metrics(
            eligible.join(broadcast(selected), "doc_id"),
            _flat_features,
            "features array<float>",
        )
        return (
            featurized.select("so_far", "label", "features").toArrow().sort_by("so_far")
        )


def _flat_features(texts: pa.Array) -> dict:
    features, _, offsets = extract_line_features(texts)
    return {"features": to_list_array(features.ravel(), offsets * NUM_BASE_FEATURES)}


def _partial_shuffle_indices(num_lines: int, fraction: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    order = np.arange(num_lines)
    selected = np.flatnonzero(rng.random(num_lines) < fraction)
    order[selected] = rng.permutation(selected)
    return order


def _minimize_lbfgs(
    loss_fn: Callable, params: np.ndarray, max_steps: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize a strictly convex ``loss_fn``, which returns (loss, gradient), using L-BFGS with backtracking line search."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-12:
            step /= 2
        if loss - trial[0] <= tolerance * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps and gradient differences (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
