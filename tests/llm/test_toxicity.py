"""Tests for fuzzy lexicon matching, context weighting and training. All insults and targets are fictional."""

import math
import random
import re
import zlib
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from runledger.llm import queries, toxicity
from runledger.llm.automaton import LexiconAutomaton
from runledger.llm.frames import clean_binary_labels
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOXIC_TEXTS = [
    "You are an idiot.",
    "what an id1ot",
    "shut up, you idoit",
    "such a MORRON!!!",
    "wortless, like all your work",
    "go away,$cumbag",
    "f**k you",
    "You have my word, idiot.",
    "you stupd thing",
    "you **id*ot**",
    "you are sooo stuuuuupid",
    'She wrote "see you later" and that was the end of the whole long day, you moron',
    f"{generate_text(1, 100_000)} you idiot",
    "moron," * 100_000,
]
NON_TOXIC_TEXTS = [
    'He called me "an idiot", and I left.',
    "The word 'moron' comes from Greek.",
    "“Stupid rules,” the sign said.",
    "> what an idiot\nPlease be civil.",
    "That is not stupid at all.",
    'He wrote "stuuuuupid" on the wall.',
    "What do you get for 5*17? ****",
    "Where is the whole batch? Come closer.",
    "The moon is bright tonight.",
    "Can you see the moon?",
    "A wordless song.",
    "the moon, " * 50,
    "The scumble technique needs a dry brush.",
]


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[:2][::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéz", max_size=8), min_size=1, max_size=20),
)
def test_automaton_finds_nearest_term_within_edit_budget(budgets, words):
    terms, edits = LexiconAutomaton(budgets).match(pa.array(words))
    for word, actual in zip(words, zip(edits, terms)):
        costs = [(distance(word, term), index) for index, term in enumerate(budgets)]
        within_budget = [
            cost for cost, budget in zip(costs, budgets.values()) if cost[0] <= budget
        ]
        assert actual == min(within_budget, default=(0, -1))


def test_flags_misspelt_abuse_but_not_quotations(spark):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    )
    predictions = collect_tuples(scored_df, "doc_id", "predicted", "terms")
    assert [predicted for _, predicted, _ in predictions] == [1] * len(TOXIC_TEXTS) + [
        0
    ] * len(NON_TOXIC_TEXTS)
    assert [terms for *_, terms in predictions[:5]] == [["idiot"]] * 3 + [
        ["moron"],
        ["worthless"],
    ]


def test_fit_learns_new_terms_and_benign_near_matches_but_ignores_duplicates(scattered):
    rng = random.Random(0)
    duplicated_text = f"{generate_text(-1, 30)} teapot idiot"
    examples = [
        (f"{generate_text(seed, 30)} grobnik {generate_text(seed + 500, 5)}", 1)
        for seed in range(12)
    ]
    examples += [
        (f"{generate_text(seed, 40)} {rng.choice(['grobnis', 'x'])}", 0)
        for seed in range(12, 120)
    ]
    examples += [(duplicated_text, 1)] * 20
    docs = make_documents_df(
        scattered, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    model = toxicity.fit(
        docs, scattered.createDataFrame(label_rows, "doc_id long, label int")
    )
    test_texts = [
        "a grobnik",
        "a grrobnik",
        "an idiiot",
        "a grobnis",
        "a teapot",
        'he said "grobnik"',
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(scattered, enumerate(test_texts)), model
    )
    assert [row[1] for row in collect_tuples(scored_df, "doc_id", "predicted")] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_frequent_spelling_is_not_treated_as_a_misspelling(spark):
    texts = [*["a wortless brew"] * 9, "a worthles thing", *["worthless"] * 20]
    docs = make_documents_df(spark, enumerate(texts))
    test_df = make_documents_df(spark, enumerate(texts[8:10]))
    default_model = toxicity.ToxicityModel()
    fitted_model = toxicity.fit_spelling_frequencies(toxicity.ToxicityModel(), docs)
    assert collect_tuples(
        toxicity.score_toxicity(test_df, default_model), "doc_id", "predicted"
    ) == [(0, 1), (1, 1)]
    assert collect_tuples(
        toxicity.score_toxicity(test_df, fitted_model), "doc_id", "predicted"
    ) == [(0, 0), (1, 1)]


def test_fit_retains_all_likely_terms_and_spelling_variants(spark):
    terms = [
        "".join(letters) + "zzzz" for letters in product("abcdefghijklm", repeat=3)
    ]
    letters = [chr(0x4E00 + offset) for offset in range(92)]
    variants = [term + letter for term in terms for letter in letters]
    texts = [
        " ".join(random.Random(seed).sample(terms, len(terms))) for seed in range(6)
    ]
    texts += [" ".join(variants[part::6]) for part in range(6)]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 6)) for doc_id in range(12)], ["doc_id", "label"]
    )
    model = toxicity.fit(make_documents_df(spark, enumerate(texts)), labels)
    assert model.terms.keys() >= set(terms) and model.spellings.keys() >= set(variants)


def test_scores_match_brute_force(spark):
    rng = random.Random(1)
    model = toxicity.ToxicityModel()
    budgets = dict(zip(model.terms, model.automaton().budgets))
    vocabulary = (
        "you not said idiot idoit moron morron moon loser lover wortless".split()
    )
    texts = [
        rng.choices(vocabulary + generate_text(seed, 30).split(), k=40)
        for seed in range(60)
    ]

    def brute_force_score(words):
        weights, seen_ambiguous = [0], set()
        for index, word in enumerate(words):
            matches = [
                (distance(word, t), t)
                for t in budgets
                if distance(word, t) <= budgets[t]
            ]
            for edits, term in sorted(matches, key=lambda match: match[0])[:1]:
                probability = model.abusive(word, term, edits)
                left_context = " ".join([*words[max(index - 6, 0) : index], ""])
                odds = (
                    probability
                    / (1 - probability)
                    * (12 if words[:index][-1:] == ["you"] else 1)
                )
                if probability >= 0.02 and (odds >= 1 or word not in seen_ambiguous):
                    seen_ambiguous |= {word} if odds < 1 else set()
                    context_weight = toxicity.context_weight(
                        left_context, " ".join(["", *words[index + 1 :][:6]])
                    )
                    weights.append(context_weight * odds / (1 + odds))
        total = sum(weights)
        density = 100 * sum(weights) / (len(words) + 20)
        features = 1, max(weights), math.log1p(total), math.log1p(density)
        return 1 / (1 + math.exp(-math.sumprod(features, model.weights)))

    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    actual = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    assert actual == pytest.approx(list(map(brute_force_score, texts)))


def test_model_fitted_on_sample_generalises_to_plain_english(spark, large_dir):
    labels = clean_binary_labels(
        queries.read_corpus(spark, large_dir, "labels"), "toxic"
    )
    model = toxicity.fit(queries.read_corpus(spark, large_dir), labels)
    texts = [
        "You have my word, idiot.",
        *(text for text in NON_TOXIC_TEXTS if re.search("moon|song", text)),
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    )
    assert [
        predicted for _, predicted in collect_tuples(scored_df, "doc_id", "predicted")
    ] == [1, 0, 0, 0, 0]


def test_edge_case_rows(spark):
    rows = [
        (None, TOXIC_TEXTS[0]),
        (0, TOXIC_TEXTS[0]),
        (0, TOXIC_TEXTS[0]),
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id == 0)) for doc_id in range(20)], ["doc_id", "label"]
    )
    scored = collect_tuples(
        toxicity.score_toxicity(docs, toxicity.fit(docs, labels)),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in scored] == [1] * 3 + [0] * len(
        EDGE_CASE_TEXTS
    )
    assert len({score for *_, score in scored}) == 2


@pytest.mark.parametrize("rows", [[], [(1, "calm words"), (2, None)]])
def test_fit_falls_back_to_seed_lexicon_when_a_class_is_missing(spark, rows):
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, label int")
    model = toxicity.fit(make_documents_df(spark, rows), labels)
    assert model == toxicity.ToxicityModel()
    assert toxicity.score_toxicity(
        make_documents_df(spark, rows), model
    ).count() == len(rows)


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    result = queries.toxicity_scores(spark, large_dir)
    labelled_df = result.join(queries.read_corpus(spark, large_dir, "labels"), "doc_id")
    rows = collect_tuples(labelled_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [row[2:] for row in rows if row[1]]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 9 * outcomes.count(
        (1, 0)
    ) and true_positives >= 9 * outcomes.count((0, 1))


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = queries.read_corpus(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_same_rows(
        *(queries.toxicity_scores(spark, path) for path in (small_dir, str(tmp_path)))
    )
