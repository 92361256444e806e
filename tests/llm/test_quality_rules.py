"""Tests for the quality rule cascade: text metrics, verdicts and rule ordering."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, length, lit, repeat, sha2

from runledger.llm import quality_rules, queries
from runledger.llm.frames import words
from runledger.llm.quality_rules import DEFAULT_RULES, Rule
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Synthetic low-quality texts, each keyed by the one rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_windows": f"{generate_text(2, 6)} {generate_text(3, 30)} {generate_text(2, 6)}",
    "repeated_lines": "\n".join(["Share this"] * 5 + [generate_text(4, 80)]).replace(
        "\n", "\n \n", 1
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(5, 20).split()),
    "symbols": " | ".join(generate_text(6, 20).split()),
    "word_length": " ".join(word * 6 for word in generate_text(7, 20).split()),
    "capitals": generate_text(8, 20).upper(),
    "digits": " ".join(str(number**3) for number in range(20, 40)),
    "bullet_lines": "\n".join(f"- {generate_text(line, 4)}" for line in range(10, 20)),
    "ellipsis_lines": "\n".join(
        f"{generate_text(line, 4)}..." for line in range(20, 30)
    ),
    "placeholder": f"Lorem ipsum {generate_text(9, 20)}",
}


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab# \n\r", k=rng.randint(0, 120))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e " * 3,
        "w " * 6,
        f"{generate_text(0, 100_000)} {generate_text(0, 9)}",
    ]
    rows = list(enumerate(texts))
    metrics_df = quality_rules.evaluate_rules(
        make_documents_df(spark, rows), sample_rows=20
    ).drop("kept", "rejected_by")
    assert_same_rows(
        metrics_df,
        [
            {"doc_id": doc_id} | corpus.compute_text_metrics(text)
            for doc_id, text in rows
        ],
    )


def test_window_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    def colliding_hashes(word_list):
        return array_repeat(lit(-1).cast("long"), F.size(word_list))

    monkeypatch.setattr(quality_rules, "_window_hashes", colliding_hashes)
    rows = list(
        enumerate(
            [
                generate_text(1, 60),
                LOW_QUALITY_TEXTS["repeated_windows"],
                "w " * 5,
                "w " * 6,
                "",
            ]
        )
    )
    metrics = quality_rules.TextMetrics(col("text"), words(col("text")))
    assert collect_tuples(
        make_documents_df(spark, rows).select(
            "doc_id", metrics.n_repeat_words.alias("found")
        )
    ) == [
        (doc_id, corpus.compute_text_metrics(text)["n_repeat_words"])
        for doc_id, text in rows
    ]


def test_each_rule_rejects_its_violation_and_clean_text_passes(spark):
    rows = list(
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), generate_text(99, 10), generate_text(98, 500)]
        )
    )
    verdicts = collect_tuples(
        quality_rules.evaluate_rules(make_documents_df(spark, rows)),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert verdicts == [
        (doc_id, name, name is None)
        for doc_id, name in enumerate([*LOW_QUALITY_TEXTS, None, None])
    ]
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in DEFAULT_RULES]


def test_cascade_orders_rules_by_rejections_per_cost_on_remaining_rows(spark):
    def slow_predicate(doc):
        return length(sha2(repeat(doc.text, 3000), 512)) > 0

    rules = [
        Rule("slow_and_idle", lambda doc: ~slow_predicate(doc)),
        Rule(
            "slow_and_redundant", lambda doc: slow_predicate(doc) & (doc.n_words < 30)
        ),
        Rule("slow_and_useful", lambda doc: slow_predicate(doc) & (doc.n_words >= 45)),
        Rule("quick", lambda doc: doc.n_words < 30),
    ]
    docs = make_documents_df(
        spark, [(size, generate_text(size, size)) for size in range(60)]
    )
    cascade = quality_rules.plan_cascade(docs, rules)
    assert [(step.rule.name, step.rejection) for step in cascade[:2]] == [
        ("quick", 0.5),
        ("slow_and_useful", 0.5),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda doc: doc.n_words == 0),
        Rule("fails_on_empty", lambda doc: doc.word_chars / doc.n_words > 9),
    ]
    docs = make_documents_df(spark, [(1, ""), (2, "fine")])
    assert collect_tuples(
        quality_rules.filter_by_rules(docs, rules, sample_rows=0), "doc_id"
    ) == [(2,)]


def test_filter_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    clean_text = generate_text(1, 40)
    docs = corpus.with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (1, clean_text),
                (1, clean_text),
                (None, clean_text),
                *enumerate(EDGE_CASE_TEXTS, 2),
            ],
        )
    )
    assert_same_rows(
        quality_rules.filter_by_rules(docs), docs.filter(col("text") == clean_text)
    )
    assert quality_rules.evaluate_rules(docs).filter("kept").count() == 3


def test_empty_table(spark):
    assert quality_rules.evaluate_rules(make_documents_df(spark, [])).isEmpty()


def test_query_computes_sample_metrics_without_udfs_or_shuffles(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir)
    expected = [
        {"doc_id": doc_id} | corpus.compute_text_metrics(text)
        for doc_id, text in corpus.read_sample_texts(data_dir)
    ]
    assert_same_rows(result.drop("kept"), expected)
    assert not any(
        operator in corpus.get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )

    labelled_df = result.join(queries.read_corpus(spark, data_dir, "labels"), "doc_id")
    assert labelled_df.filter("kept != (quality = 1 AND NOT base_failed)").count() <= 2
