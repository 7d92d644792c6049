"""Viterbi decoding of sequences with a constant penalty for every label change."""

from __future__ import annotations

import numpy as np

from cashward.llm.arrays import run_start_mask


def decode_labels(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the item labels that maximize each sequence's total score minus its penalties.

    ``scores`` has one row per label and one column per item, and sequence ``i`` covers the items in
    ``[offsets[i], offsets[i + 1])``. Ties prefer keeping the same label, then the lowest row index.
    """
    if len(scores) == 1 or not scores.shape[1]:
        return np.zeros(scores.shape[1], np.int64)
    step_starts = _find_step_starts(scores, offsets, penalty)
    step_scores = np.ascontiguousarray(
        np.add.reduceat(scores, step_starts, axis=1).T, np.float64
    )
    labels = _run_viterbi(step_scores, np.searchsorted(step_starts, offsets), penalty)
    return labels.repeat(np.diff(step_starts, append=scores.shape[1]))


def _find_step_starts(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start index of each step: either a whole high-margin run or a single item.

    A run of items with the same top label, whose total margin exceeds twice the penalty, gets that
    label regardless of its neighbors. Most text consists of such runs, so collapsing them leaves
    few steps while preserving optimality.
    """
    top_labels = np.zeros(scores.shape[1], np.int32)
    best = scores[0]
    second_best = np.full_like(scores[0], -np.inf)
    for label, label_scores in enumerate(scores[1:], start=1):
        top_labels[label_scores > best] = label
        best, second_best = np.maximum(best, label_scores), np.maximum(
            second_best, np.minimum(best, label_scores)
        )

    is_run_start = run_start_mask(top_labels)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    run_starts = np.flatnonzero(is_run_start)
    is_high_margin = np.add.reduceat(best - second_best, run_starts) > 2 * penalty
    return np.flatnonzero(
        is_run_start
        | ~is_high_margin.repeat(np.diff(run_starts, append=len(is_run_start)))
    )


def _run_viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode all sequences in lockstep, overwriting ``scores`` with the best path scores."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        prev_scores = scores[positions - 1]
        scores[positions] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    labels = scores.argmax(axis=1)
    should_keep_label = scores >= scores.max(axis=1, keepdims=True) - penalty
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        positions = positions[should_keep_label[positions - 1, labels[positions]]]
        labels[positions - 1] = labels[positions]
    return labels
