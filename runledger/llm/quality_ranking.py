"""Quality classifier trained on pairwise preferences with the Bradley-Terry model (1952).

A document's strength is a linear function of its features, and the probability that one document
is preferred to another is the sigmoid of their strength difference. The weights minimise logistic
loss on the feature differences of preference pairs. Differences determine a ranking but no
intercept, so the decision threshold is set at a quantile of the strengths across the whole corpus.

Two features measure how frequent a text's character trigrams are in the corpus. Labels rarely
provide enough signal for these, so training is augmented with pairs that rank each preferred
document above a copy of itself with shuffled letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    xxhash64,
)

from runledger.llm.batches import Batches, flatten_strings, slice_text_batches
from runledger.llm.frames import bounded_sample, select_texts
from runledger.llm.logistic import fit_logistic_weights
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LABELLED = 20_000
PAIRS_PER_DOC = 5
MAX_PAIRS = MAX_LABELLED * PAIRS_PER_DOC
# The fraction of a text that falls in each of these character groups is a feature.
CHARACTER_GROUPS = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'",
    "-_=~^+",
    "()[]{}",
    "/\\@",
    "#*$%&|<>",
)
_GROUP_OF_BYTE = np.array(
    [[chr(byte) in group for byte in range(256)] for group in CHARACTER_GROUPS]
)
# Map bytes to 6-bit symbols: 1-26 for a-z (case-insensitive), 27-63 for non-ASCII, 0 otherwise.
_SYMBOL_OF_BYTE = np.zeros(256, np.int32)
_SYMBOL_OF_BYTE[list(ascii_lowercase.encode())] = _SYMBOL_OF_BYTE[
    list(ascii_uppercase.encode())
] = range(1, 27)
_SYMBOL_OF_BYTE[128:] = 27 + np.arange(128) % 37
_NUM_TRIGRAMS = 1 << 18
# Quantiles are computed from a histogram whose bins have this width near zero and widen further out.
_BIN_WIDTH = 1e-4


@dataclass(frozen=True)
class Ranker:
    """Linear model over standardised features; ``usage`` comes from ``compute_trigram_weights``."""

    usage: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def strength(self, features: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength for each row of the feature matrix."""
        return ((features - self.centre) / self.spread * self.weights).sum(axis=1)


def classify(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and classify each row; see ``threshold_at_quantile``.

    The weights are fitted on at most ``max_labelled`` documents; the quantile uses all rows. Null
    text is scored as empty. Identical texts get the same score regardless of id, including null
    ids. If all labels are the same, every row gets that label; with no labels every row is kept.
    """
    ranker = fit_ranker(docs, build_preference_pairs(labels, max_labelled))
    strengths_df = materialize(predict_strengths(docs, ranker), "strengths")
    return threshold_at_quantile(strengths_df, find_best_quantile(strengths_df, labels))


def build_preference_pairs(
    labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Sample a few pairs of ``winner_id`` (label 1) and ``loser_id`` (label 0) per document."""
    sample = bounded_sample(labels, max_labelled).select("doc_id", "label").toArrow()
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    ids_by_class = [ids[is_positive], ids[~is_positive]]
    num_pairs = (
        PAIRS_PER_DOC * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(0)
    columns = [
        rng.permutation(np.resize(class_ids, num_pairs)) for class_ids in ids_by_class
    ]
    return labels.sparkSession.createDataFrame(
        pa.table(columns, ["winner_id", "loser_id"])
    )


def fit_ranker(docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` (``winner_id``, ``loser_id``) pairs, skipping unknown ids."""
    keyed_pairs = pairs.dropna().withColumn("pair", xxhash64("winner_id", "loser_id"))
    sample = materialize(bounded_sample(keyed_pairs, max_pairs, "pair"), "preferences")
    training_ids = sample.select(
        explode(array("winner_id", "loser_id")).alias("doc_id")
    )
    training_docs = select_texts(docs).join(
        broadcast(training_ids.distinct()), "doc_id", "left_semi"
    )
    trigram_weights = compute_trigram_weights(docs)
    doc_features = training_docs.mapInArrow(
        partial(_extract_features, trigram_weights),
        "doc_id long, features array<double>",
    )
    doc_features = doc_features.groupBy("doc_id").agg(
        F.min("features").alias("features")
    )
    doc_features = doc_features.toArrow().sort_by("doc_id")

    num_features = len(features(b"", trigram_weights))
    combined = (
        pc.list_flatten(doc_features["features"])
        .to_numpy()
        .reshape(-1, 2 * num_features)
    )
    original, shuffled = np.split(combined, 2, axis=1)
    pair_table = sample.toArrow().sort_by("pair")
    row_indices = [
        pc.index_in(pair_table[name], doc_features["doc_id"])
        for name in ("winner_id", "loser_id")
    ]
    winners, losers = (
        column.to_numpy()
        for column in pa.table(row_indices, ["w", "l"]).drop_null().columns
    )
    if not len(winners):
        return Ranker(
            trigram_weights,
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(num_features),
        )
    scale = np.maximum(original.std(axis=0), 0.01)
    feature_diffs = [
        original[winners] - original[losers],
        (original - shuffled)[np.unique(winners)],
    ]
    weights = fit_logistic_weights(
        np.concatenate(feature_diffs) / scale, np.zeros(num_features)
    )
    return Ranker(trigram_weights, original.mean(axis=0), scale, weights)


def compute_trigram_weights(docs: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus frequency of each symbol trigram centred on a letter.

    The weight is 0 for an unseen trigram and log 2 for one that occurs at the uniform rate.
    """

    def count_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_TRIGRAMS, np.int64)
        for batch in slice_text_batches(batches):
            padded = pc.binary_join_element_wise(
                batch["text"].cast(pa.string()), "", " "
            )
            counts += np.bincount(
                _extract_trigrams(flatten_strings(padded)[0]), minlength=_NUM_TRIGRAMS
            )
        yield pa.record_batch(
            {"trigram": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    grouped = (
        select_texts(docs)
        .mapInArrow(count_trigrams, "trigram long, uses long")
        .groupBy("trigram")
    )
    trigrams, counts = (
        column.to_numpy() for column in grouped.sum("uses").toArrow().columns
    )
    return np.log1p(
        np.bincount(trigrams, counts, _NUM_TRIGRAMS)
        * _NUM_TRIGRAMS
        / max(counts.sum(), 1)
    )


def predict_strengths(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return ``doc_id`` and the ``strength`` of the full text for each input row."""

    def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            strength = ranker.strength(
                np.array([features(t, ranker.usage) for t in _text_bytes(batch)])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strength})

    return select_texts(docs).mapInArrow(
        predict_batches, "doc_id long, strength double"
    )


def find_best_quantile(strengths_df: DataFrame, labels: DataFrame) -> float:
    """Return the strength quantile whose threshold misclassifies the fewest labelled rows."""
    labelled_df = strengths_df.join(labels.select("doc_id", "label"), "doc_id", "left")
    label_counts = count_if(col("label") == 1), count_if(col("label") == 0)
    bin_mins, bin_maxs, counts, positives, negatives = _histogram(
        labelled_df, *label_counts
    )
    if not negatives.any() or not positives.any():
        return float(negatives.any())
    errors = np.cumsum(np.concatenate([[negatives.sum()], positives - negatives]))
    # Break ties by choosing the threshold in the widest gap between strengths.
    gaps = np.concatenate([[0], bin_mins[1:] - bin_maxs[:-1], [0]])
    return counts[: np.lexsort([-gaps, errors])[0]].sum() / counts.sum()


def threshold_at_quantile(strengths_df: DataFrame, quantile: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 0 for the bottom ``quantile`` of rows by strength.

    The score is the probability of being preferred to a document at the threshold, so it is at
    least 0.5 exactly when ``predicted`` is 1. Rows tied across the quantile boundary, to four
    digits of their strength, are all predicted as 1.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be 0 to 1")
    bin_mins, bin_maxs, counts = _histogram(strengths_df)
    num_bins_below = np.searchsorted(
        np.cumsum(counts), round(quantile * counts.sum()), "right"
    )
    thresholds = np.concatenate(
        [bin_mins[:1] - 0.5, (bin_maxs[:-1] + bin_mins[1:]) / 2, bin_maxs[-1:] + 0.5]
    )
    threshold = float(thresholds[num_bins_below]) if len(thresholds) else 0.0
    score = 1 / (1 + exp(threshold - col("strength")))
    return strengths_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def features(text: bytes, usage: np.ndarray) -> np.ndarray:
    """Compute a text's character group, repetition, length and trigram frequency features."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_words = max(len(words), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = np.concatenate(
        [
            _GROUP_OF_BYTE @ byte_counts / max(len(text), 1),
            [
                (len(words) - len(set(words))) / num_words,
                (len(words[2:]) - len(set(zip(words, words[1:], words[2:]))))
                / num_words,
                sum(map(bytes.__eq__, words, words[1:])) / num_words,
                (len(lines) - len(set(lines))) / max(len(lines), 1),
            ],
        ]
    )
    length_stats = [len(words), len(text) / num_words, len(words) / max(len(lines), 1)]
    trigram_weights = usage[_extract_trigrams(np.frombuffer(text, np.uint8))]
    trigram_stats = np.array(
        [trigram_weights.sum(), (trigram_weights < np.log(2)).sum()]
    ) / max(len(trigram_weights), 1)
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log1p(length_stats), trigram_stats]
    )


def _extract_trigrams(text: np.ndarray) -> np.ndarray:
    symbols = np.zeros(len(text) + 2, np.int32)
    symbols[1:-1] = _SYMBOL_OF_BYTE[text]
    return (symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:])[symbols[1:-1] > 0]


def _shuffle_letters(text: bytes) -> bytes:
    shuffled = np.frombuffer(text, np.uint8).copy()
    is_letter = _SYMBOL_OF_BYTE[shuffled] > 0
    shuffled[is_letter] = np.random.default_rng(len(text)).permutation(
        shuffled[is_letter]
    )
    return shuffled.tobytes()


def _text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.large_binary()).to_pylist()


def _extract_features(usage: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each text's features concatenated with those of its letter-shuffled copy."""
    for batch in slice_text_batches(batches):
        combined = [
            np.concatenate(
                [features(text, usage), features(_shuffle_letters(text), usage)]
            )
            for text in _text_bytes(batch)
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": combined})


def _histogram(strengths_df: DataFrame, *extra_aggs: Column) -> list[np.ndarray]:
    """Return the min strength, max strength, row count and ``extra_aggs`` per bin, in bin order."""
    bins = strengths_df.groupBy(floor(asinh("strength") / _BIN_WIDTH).alias("cell"))
    bin_stats = bins.agg(F.min("strength"), F.max("strength"), count("*"), *extra_aggs)
    return [
        column.to_numpy() for column in bin_stats.toArrow().sort_by("cell").columns[1:]
    ]
