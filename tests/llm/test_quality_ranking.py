"""Tests for learning quality strengths from pairwise preferences and thresholding at a quantile."""

import random
import re
import zlib
from functools import partial
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import expr

from runledger.llm import quality_ranking, queries
from runledger.llm.frames import clean_binary_labels
from runledger.llm.logistic import fit_logistic_weights, sigmoid
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def test_recovers_known_weights_from_pairwise_comparisons():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    outcomes = np.where(
        rng.random(len(differences)) < sigmoid(differences @ true_weights), 1, -1
    )
    assert fit_logistic_weights(
        outcomes[:, None] * differences, np.zeros(3)
    ) == pytest.approx(true_weights, abs=0.08)


def test_ranker_trained_on_adjacent_pairs_orders_unseen_documents(spark):
    def make_noisy_text(seed, level):
        return " ".join(word + "#" * level for word in generate_text(seed, 200).split())

    docs = make_documents_df(
        spark, [(doc_id, make_noisy_text(doc_id, doc_id % 5)) for doc_id in range(50)]
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(49) if doc_id % 5 < 4] + [
        (0, 777),
        (None, 3),
    ]
    ranker = quality_ranking.fit_ranker(
        docs, spark.createDataFrame(pairs, ["winner_id", "loser_id"])
    )
    unseen_df = make_documents_df(
        spark, [(level, make_noisy_text(100, level)) for level in range(5)]
    )
    strengths = [
        strength
        for _, strength in collect_tuples(
            quality_ranking.predict_strengths(unseen_df, ranker)
        )
    ]
    assert strengths == sorted(set(strengths), reverse=True)


@pytest.mark.parametrize(
    "quantile, poor", [(0, 0), (0.2, 2), (0.4, 3), (0.6, 6), (1, 10)]
)
def test_threshold_rejects_lowest_quantile_without_splitting_ties(
    spark, quantile, poor
):
    strengths = [-3.0, -1.0, 0.0, 1.0, 1.0, 1.0, 1.001, 4.0, 5.0, 6.0]
    ranked_df = spark.createDataFrame(
        list(enumerate(strengths)), "doc_id long, strength double"
    )
    predictions = collect_tuples(
        quality_ranking.threshold_at_quantile(ranked_df, quantile),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in predictions] == [0] * poor + [1] * (
        10 - poor
    )
    assert all(predicted == (score >= 0.5) for _, predicted, score in predictions)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50).replace(" ", " | " if doc_id % 2 else " "))
        for doc_id in range(20)
    ]
    edge_case_rows = [
        rows[0],
        (None, rows[0][1]),
        (20, generate_text(0, 200_000)),
        *enumerate(EDGE_CASE_TEXTS, 21),
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(20)] + [
        (0, 1),
        (2, 0),
        (None, 1),
        (21, None),
    ]
    labels = clean_binary_labels(
        spark.createDataFrame(label_rows, "doc_id long, quality int"), "quality"
    )
    assert labels.count() == 19
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows + edge_case_rows)
    )
    scored = collect_tuples(
        quality_ranking.classify(docs, labels), "doc_id", "predicted", "score"
    )
    assert len(scored) == len(rows + edge_case_rows) and all(
        0 <= score <= 1 for *_, score in scored
    )
    assert scored[0][1:] == scored[1][1:] == scored[2][1:]
    assert [predicted for _, predicted, _ in scored[2:22]] == [1, 0] * 10


@pytest.mark.parametrize(
    "marks, verdict", [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_prediction_is_constant_when_a_class_is_missing(spark, marks, verdict):
    labels = spark.createDataFrame(marks, "doc_id long, label int")
    scored_df = quality_ranking.classify(
        make_documents_df(spark, [(1, "a"), (2, None), (3, "c")]), labels
    )
    assert collect_tuples(scored_df, "predicted") == [(verdict,)] * 3


def test_empty_table(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, label int")
    assert quality_ranking.classify(make_documents_df(spark, []), labels).isEmpty()


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    result = queries.quality_scores(spark, data_dir)
    labels = queries.read_corpus(spark, data_dir, "labels")
    held_out_rows = collect_tuples(
        result.join(labels, "doc_id").filter("held_out").dropna(),
        "quality",
        "predicted",
    )
    assert np.mean([label == predicted for label, predicted in held_out_rows]) >= 0.98
    for doc_id, held_out in collect_tuples(result, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)

    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), result)


def test_documents_with_randomised_letters_are_classified_as_low_quality(
    spark, data_dir
):
    rng = random.Random(0)
    texts = dict(corpus.read_sample_texts(data_dir))
    labels = clean_binary_labels(
        queries.read_corpus(spark, data_dir, "labels"), "quality"
    )
    positive_ids = [
        doc_id
        for (doc_id,) in collect_tuples(labels.filter("label = 1"), "doc_id")
        if texts.get(doc_id)
    ][:100]
    # Synthetic test data: deliberately corrupted copies of high-quality documents.
    corrupted_texts = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), texts[doc_id])
        for doc_id in positive_ids
    ]
    docs = make_documents_df(
        spark, [*texts.items(), *((None, text) for text in corrupted_texts)]
    )
    scored_df = quality_ranking.classify(docs, labels).filter("doc_id IS NULL")
    assert collect_tuples(scored_df, "predicted") == [(0,)] * len(corrupted_texts)


def test_scores_match_local_fit_with_exhaustive_threshold_search(spark, small_dir):
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in corpus.read_sample_texts(small_dir)
    }
    docs = queries.read_corpus(spark, small_dir)
    labels = clean_binary_labels(
        queries.read_corpus(spark, small_dir, "labels"), "quality"
    )
    trigrams = [
        quality_ranking._extract_trigrams(np.frombuffer(text, np.uint8))
        for text in texts.values()
    ]
    trigram_counts = np.bincount(np.concatenate(trigrams), minlength=1 << 18)
    extract_features = partial(
        quality_ranking.features, usage=np.log1p(trigram_counts / trigram_counts.mean())
    )
    features = {doc_id: extract_features(text) for doc_id, text in texts.items()}

    pairs = collect_tuples(quality_ranking.build_preference_pairs(labels))
    margins = [features[winner] - features[loser] for winner, loser in pairs]
    for doc_id in dict(pairs):
        margins.append(
            features[doc_id]
            - extract_features(quality_ranking._shuffle_letters(texts[doc_id]))
        )
    feature_std = np.std(
        [features[doc_id] for doc_id in np.unique(pairs)], axis=0
    ).clip(0.01)
    weights = fit_logistic_weights(margins / feature_std, np.zeros(len(feature_std)))
    strengths = {
        doc_id: vector / feature_std @ weights for doc_id, vector in features.items()
    }
    label_rows = collect_tuples(labels)

    def threshold_cost(gap):
        return (
            sum((strengths[doc_id] > gap[0]) != label for doc_id, label in label_rows),
            gap[0] - gap[1],
        )

    threshold = np.mean(min(pairwise(sorted(strengths.values())), key=threshold_cost))
    scores = dict(
        collect_tuples(quality_ranking.classify(docs, labels), "doc_id", "score")
    )
    assert scores == pytest.approx(
        {
            doc_id: sigmoid(strength - threshold)
            for doc_id, strength in strengths.items()
        },
        abs=1e-6,
    )


def test_scores_preserve_order_of_extreme_and_nearly_equal_strengths(spark):
    ranker = quality_ranking.Ranker(np.zeros(0), np.zeros(1), np.ones(1), np.ones(1))
    strengths = ranker.strength(
        np.array([[-90], [-60], [0.00001], [0.00002], [3]])
    ).tolist()
    ranked_df = spark.createDataFrame(
        list(enumerate(strengths)), "doc_id long, strength double"
    )
    scored_df = quality_ranking.threshold_at_quantile(ranked_df, 0.8)
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    assert scores == sorted(set(scores))
