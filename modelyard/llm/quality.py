"""Document quality scoring from pairwise preferences (Bradley and Terry, 1952).

A document's *strength* is a linear function of its text features, and one document is preferred to
another with probability ``sigmoid`` of the difference in strength. Preferences determine strengths
only up to an additive constant, so the acceptance threshold is set at a quantile of the strengths
over the whole corpus.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.arrays import matrix_to_list_array, list_array_to_matrix
from modelyard.llm.frames import (
    with_text_annotations,
    bounded_sample,
    deduplicate_by_id,
    temp_column_name,
)
from modelyard.llm.segments import is_run_start, segment_ids, mix64
from modelyard.llm.texts import TextBuffer
from modelyard.operators.ranking import top_k

# Score of a document whose strength equals the acceptance threshold.
ACCEPT_SCORE = 0.7

# Each group's fraction of a text is a feature. Remaining ASCII characters form one extra group.
_CHARACTER_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|",
    b"#$%&*@^~",
    b"<>[]{}=_/\\+`",
)
# Inclusive upper bounds of the word length bins, in bytes. Longer words go in one extra bin.
_WORD_LENGTHS = (1, 3, 5, 8, 12, 24)
N_FEATURES = 2 * (len(_CHARACTER_GROUPS) + len(_WORD_LENGTHS) + 6) + 2

# Quantiles are exact on a grid of this many steps from the lowest to the highest possible strength.
_GRID_STEPS = 1 << 16


def _group_fractions(
    rows: np.ndarray, groups: np.ndarray, n_groups: int, totals: np.ndarray
) -> np.ndarray:
    counts = np.bincount(rows * n_groups + groups, minlength=len(totals) * n_groups)
    return counts.reshape(-1, n_groups) / np.maximum(totals, 1)[:, None]


def _count_repeats(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate 32-bit values per text, in total and for the most frequent value."""
    keys = np.sort(rows << 32 | values)
    run_starts = np.flatnonzero(is_run_start(keys))
    run_rows = keys[run_starts] >> 32
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(n_rows, np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return np.bincount(run_rows, repeats, n_rows), max_repeats


def compute_text_features(column: pa.Array) -> np.ndarray:
    """Compute character, word length and repetition features in [0, 1] over each full text."""
    texts = TextBuffer(column)
    group_lookup = np.full(256, len(_CHARACTER_GROUPS), np.uint8)
    for group_id, chars in enumerate(_CHARACTER_GROUPS):
        group_lookup[list(chars)] = group_id
    groups = np.frombuffer(texts.data.translate(group_lookup.tobytes()), np.uint8)
    char_fractions = _group_fractions(
        segment_ids(texts.lengths), groups, len(_CHARACTER_GROUPS) + 1, texts.lengths
    )

    words = texts.words()
    rows = segment_ids(words.counts)
    codes = words.codes.astype(np.int64)
    length_bins = np.searchsorted(_WORD_LENGTHS, words.ends - words.starts)
    length_fractions = _group_fractions(
        rows, length_bins, len(_WORD_LENGTHS) + 1, words.counts
    )

    bigram_ends = np.flatnonzero(~is_run_start(rows))
    bigram_hashes = mix64(
        (codes[bigram_ends - 1] << 32 | codes[bigram_ends]).view(np.uint64)
    ) >> np.uint64(32)
    bigram_repeats, _ = _count_repeats(
        rows[bigram_ends], bigram_hashes.view(np.int64), len(texts)
    )
    adjacent_repeats = np.bincount(
        rows[bigram_ends], codes[bigram_ends - 1] == codes[bigram_ends], len(texts)
    )
    repetition = np.column_stack(
        [*_count_repeats(rows, codes, len(texts)), bigram_repeats, adjacent_repeats]
    )

    fractions = np.hstack(
        [
            char_fractions,
            length_fractions,
            repetition / np.maximum(words.counts, 1)[:, None],
        ]
    )
    size_features = [np.log1p(words.counts) / math.log(2**31), 1 / (1 + words.counts)]
    return np.column_stack([fractions, np.sqrt(fractions), *size_features])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _linear_scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute strengths with a row-wise sum, so identical texts score the same in any batch."""
    return (features * weights).sum(axis=1)


class QualityModel(NamedTuple):
    """Feature weights, the minimum accepted strength, and the fraction of the corpus below it."""

    weights: np.ndarray
    threshold: float
    quantile: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """Return each text's probability of being preferred to a reference just below the threshold."""
        margin = (
            _linear_scores(compute_text_features(column), self.weights) - self.threshold
        )
        return _sigmoid(margin + math.log(ACCEPT_SCORE / (1 - ACCEPT_SCORE)))


def fit_bradley_terry(differences: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Minimise the logistic loss on winner-minus-loser features using damped Newton steps."""
    weights = np.zeros(differences.shape[1])
    if not len(differences):
        return weights
    # Floor the scale so a feature with low training variance cannot dominate outlier documents.
    scale = np.maximum(np.sqrt(np.mean(differences**2, axis=0)), 0.05)
    x = differences / scale

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -x @ w).mean() + ridge / 2 * w @ w

    for _ in range(50):
        error_prob = _sigmoid(-x @ weights)
        gradient = ridge * weights - error_prob @ x / len(x)
        hessian = (x.T * (error_prob * (1 - error_prob))) @ x / len(x) + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights / scale


def _collect_features_by_id(
    docs: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and features of the documents that match a bounded set of ids."""
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(ids)}))
    matched_docs = docs.select("doc_id", "text").join(
        F.broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = with_text_annotations(
        deduplicate_by_id(matched_docs, "doc_id", "text"),
        "text",
        lambda column: {
            "features": matrix_to_list_array(compute_text_features(column))
        },
        "features array<double>",
    )
    table = features_df.select("doc_id", "features").toArrow().sort_by("doc_id")
    return table["doc_id"].to_numpy(), list_array_to_matrix(table["features"]).reshape(
        -1, N_FEATURES
    )


def _candidate_thresholds(
    docs: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one threshold per distinct corpus split, and the fraction of all rows below each."""
    bin_width = (np.abs(weights).sum() or 1.0) / _GRID_STEPS

    def assign_bins(column: pa.Array) -> dict:
        return {
            "cell": np.floor(
                _linear_scores(compute_text_features(column), weights) / bin_width
            )
        }

    binned_df = with_text_annotations(
        docs.select("text"), "text", assign_bins, "cell double"
    )
    histogram = binned_df.groupBy("cell").count().toArrow().sort_by("cell")
    bins = histogram["cell"].to_numpy()
    counts = histogram["count"].to_numpy()
    midpoints = (bins[:-1] + 1 + bins[1:]) / 2
    quantiles = np.cumsum(counts)[:-1] / max(1, counts.sum())
    return bin_width * np.append(bins.min(initial=0) - 1, midpoints), np.append(
        0.0, quantiles
    )


def _calibrate_threshold(
    docs: DataFrame, weights: np.ndarray, reject_share: float
) -> QualityModel:
    if not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1")
    thresholds, quantiles = _candidate_thresholds(docs, weights)
    cutoff_index = np.searchsorted(quantiles, reject_share, "right") - 1
    return QualityModel(weights, thresholds[cutoff_index], quantiles[cutoff_index])


def fit_from_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    *,
    max_pairs: int = 20_000,
) -> QualityModel:
    """Fit on ``(winner_id, loser_id)`` pairs to reject the bottom ``reject_share`` of ``docs``.

    Training uses at most ``max_pairs`` distinct pairs, sampled by hash; pairs with a null or
    unknown id are skipped. The quantile is computed over all documents, and ties at the threshold
    are all accepted.
    """
    pairs = preferences.select("winner_id", "loser_id").dropna()
    winners, losers = (
        ids.to_numpy() for ids in bounded_sample(pairs, max_pairs).toArrow().columns
    )
    ids, features = _collect_features_by_id(docs, np.append(winners, losers))
    is_known = np.isin(winners, ids) & np.isin(losers, ids)
    winner_features, loser_features = (
        features[np.searchsorted(ids, side[is_known])] for side in (winners, losers)
    )
    return _calibrate_threshold(
        docs, fit_bradley_terry(winner_features - loser_features), reject_share
    )


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    *,
    max_labels: int = 20_000,
    n_pairs: int = 50_000,
) -> QualityModel:
    """Fit on ``(doc_id, quality)`` labels, preferring any document labelled 1 to any labelled 0.

    Training uses at most ``max_labels`` labels, sampled by hash, and draws ``n_pairs`` pairs from
    them. If ``reject_share`` is omitted, the threshold is the quantile of ``docs`` that
    misclassifies the fewest sampled labels. Labels that are null, are neither 0 nor 1, or match no
    document are skipped, and conflicting labels resolve to the higher one. Unless both classes are
    present, the model accepts every document.
    """
    valid_labels = labels.select(
        "doc_id", F.col("quality").try_cast("int").alias("quality")
    )
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    deduplicated_labels = top_k(valid_labels, ["doc_id"], [F.desc("quality")], 1).drop(
        "place"
    )
    sample = bounded_sample(deduplicated_labels, max_labels).toArrow()
    ids, features = _collect_features_by_id(docs, sample["doc_id"].to_numpy())
    is_positive = np.isin(
        ids, sample["doc_id"].to_numpy()[sample["quality"].to_numpy() == 1]
    )
    if is_positive.all() or not is_positive.any():
        return _calibrate_threshold(docs, np.zeros(N_FEATURES), 0.0)

    rng = np.random.default_rng(0)
    winner_features, loser_features = (
        rng.choice(features[mask], n_pairs) for mask in (is_positive, ~is_positive)
    )
    weights = fit_bradley_terry(winner_features - loser_features)
    if reject_share is not None:
        return _calibrate_threshold(docs, weights, reject_share)

    thresholds, quantiles = _candidate_thresholds(docs, weights)
    false_negatives, true_negatives = (
        np.searchsorted(np.sort(_linear_scores(features[mask], weights)), thresholds)
        for mask in (is_positive, ~is_positive)
    )
    gain = true_negatives - false_negatives
    best_indices = np.flatnonzero(gain == gain.max())
    midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
    cutoff_index = best_indices[np.argmin(np.abs(thresholds[best_indices] - midpoint))]
    return QualityModel(weights, thresholds[cutoff_index], quantiles[cutoff_index])


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add a score in [0, 1] that is at least ``ACCEPT_SCORE`` at or above the model's threshold.

    The score depends only on the full ``text``, so identical texts get the same score, including
    in duplicate rows. Null text is scored as an empty string, and empty input gives empty output.
    Other columns are preserved, nulls included, but an existing ``column`` is overwritten.
    """
    return with_text_annotations(
        docs, "text", lambda texts: {column: model.scores(texts)}, f"{column} double"
    )


def filter_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` accepts, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .where(F.col(score_col) >= ACCEPT_SCORE)
        .drop(score_col)
    )
