"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Every word is matched against the lexicon's Levenshtein automaton. A hit's weight is the probability
that its spelling is abusive times a context weight, which is lower if the hit is quoted, reported
or negated and higher if it addresses the reader. A small logistic model turns hits into a score.

Labelled data adds lexicon terms, in any language, and identifies near matches that are benign.
Corpus frequencies do the latter too: a spelling too frequent to be a typo is a distinct word.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    exp,
    lit,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from runledger.llm.automaton import MASK, LexiconAutomaton
from runledger.llm.batches import (
    Batches,
    EncodedWords,
    cache_per_worker,
    run_bounds,
    slice_text_batches,
)
from runledger.llm.frames import bounded_sample, let, select_texts, words
from runledger.llm.logistic import fit_logistic_weights, sigmoid
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Common English insults and obscenities, used as the default lexicon before training.
SEED_TERMS = """
    asshole bastard bitch bullshit cretin cunt dickhead dimwit dipshit douchebag dumbass fuck fucker
    fucking halfwit idiot imbecile jackass loser moron motherfucker nitwit pathetic scum scumbag
    shit shithead slut stupid twat wanker whore worthless
""".split()
# Common English words within one edit of a seed term.
BENIGN_NEAR_MATCHES = """
    banker batch birch boron botch bustard butch canker chore closer cretan ditch hitch idiom laser
    loner looser lose loses lover lower maroon mormon pitch poser shore tanker walker wander where
    whole whose witch wore apathetic
""".split()
MAX_LABELLED = 30_000
# Maximum size of the context window on each side of a hit, in words and in characters.
CONTEXT_WORDS, CONTEXT_CHARS = 6, 200
# Prior log-odds that a word is abusive, for an arbitrary word and for a seed term.
_ANY_WORD, _SEED_TERM = -7.0, 4.0
# Pseudo-count, in labelled spellings, for the prior that a spelling is a variant of its term.
_MIN_INTENTIONAL_OCCURRENCES = 3
# Maximum expected frequency of any single misspelling, relative to that of its term.
_TYPO_RATE = 0.01
# Odds multiplier for an ambiguous spelling used in name-calling ("you are a ...").
_NAME_CALLING_ODDS = 12
# Probability that a document is toxic given that it contains an abusive word.
_TOXIC_GIVEN_TERM = 0.9
_MIN_HIT_WEIGHT = 0.02
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in ascii_lowercase)

_OPENING_QUOTE_RE = re.compile(r"(?:^|[\s(])(?:[\"'“‘„«]|> )[^\"”’»]*$")
_CLOSING_QUOTE_RE = re.compile(r"[^\"“„«]*?[\"'”’“»](?!\w)")
_REPORTED_SPEECH_RE = re.compile(
    r"\b(?:said|says|wrote|called|calls|calling|quot\w+|word|term|slur|insult)s?\b"
)
_NEGATION_RE = re.compile(r"(?:\bnot|\bno|\bnever|n['’]t)(?: \S+)? $")
_CLAUSE_END_RE = re.compile(r"[,.;!?—]")
_NAME_CALLING_RE = re.compile(
    r"\b(?:you|u)(?: are|['’]re| r)?(?: such| so)?(?: an?)? $"
)
_SECOND_PERSON_RE = re.compile(r"\b(?:you|your|yourself|u|ur)\b")


@dataclass(frozen=True)
class ToxicityModel:
    """Learned parameters of the toxicity scorer. The defaults give the untrained model.

    ``terms`` and ``spellings`` hold the log-odds that a lexicon term or a near match is abusive.
    ``votes`` maps (term, edit distance) to the summed excess toxicity and the count of near matches.
    ``slips`` holds the fraction of a frequent spelling's occurrences attributable to typos.
    ``per_label`` is the log-odds contribution of one clean and one toxic document. ``weights`` are
    the logistic regression coefficients for the document features.
    """

    terms: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, _SEED_TERM)
    )
    spellings: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(BENIGN_NEAR_MATCHES, _ANY_WORD)
    )
    votes: dict[tuple[str, int], tuple[float, int]] = field(default_factory=dict)
    slips: dict[str, float] = field(default_factory=dict)
    per_label: tuple[float, float] = (0.0, 0.0)
    weights: tuple[float, ...] = (-4.0, 3.0, 2.0, 1.0)

    def abusive(
        self, spelling: str, term: str, edits: int, own_label: int | None = None
    ) -> float:
        """Return the probability that a hit is abusive, leaving out a training document's own label."""
        log_odds = self.terms.get(spelling, self.spellings.get(spelling))
        if log_odds is None:
            return self.meant(spelling, term, edits) * sigmoid(self.terms[term])
        return sigmoid(
            log_odds - (0 if own_label is None else self.per_label[own_label])
        )

    def meant(self, spelling: str, term: str, edits: int) -> float:
        """Return the probability that a spelling is a variant of its term, before its own labels.

        Transposed and doubled letters rarely produce a different word. Other edits often do,
        especially in short words.
        """
        if not edits:
            prior = 0.95
        elif set(spelling) == set(term):
            prior = 0.85
        else:
            prior = sigmoid(len(spelling) - 3.5 - 3 * edits)
        prior_votes = _MIN_INTENTIONAL_OCCURRENCES * prior * self.slips.get(spelling, 1)
        vote_sum, vote_count = self.votes.get((term, edits), (0, 0))
        return max(vote_sum + prior_votes, _MIN_HIT_WEIGHT) / (
            vote_count + _MIN_INTENTIONAL_OCCURRENCES
        )

    def automaton(self) -> LexiconAutomaton:
        """Build the Levenshtein automaton for the lexicon.

        The maximum edit distance is 0 for terms under five letters, 2 for seed terms of nine or
        more letters, and 1 otherwise.
        """
        return LexiconAutomaton(
            {
                term: (len(term) >= 5) + (len(term) >= 9 and term in SEED_TERMS)
                for term in self.terms
            }
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and the matched ``terms`` per row.

    Texts are not truncated. Null or empty text has no hits and gets the lowest score. Rows are
    scored independently, so ids may be null or duplicated.
    """
    model = model or ToxicityModel()
    features_df = _extract_features(
        select_texts(docs).withColumn("label", lit(None).cast("int")), model
    )
    log_odds = sum(
        weight * col("features")[i] for i, weight in enumerate(model.weights)
    )
    probability = 1 / (1 + exp(-log_odds))
    predicted = (probability >= 0.5).cast("int")
    return features_df.select(
        "doc_id", probability.alias("score"), predicted.alias("predicted"), "terms"
    )


def fit(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    The model stores every likely abusive term in the labelled documents, along with its near
    matches there. Spelling frequencies are counted over all documents. Returns the untrained model
    unless both classes occur among documents with text.
    """
    sample_df = materialize(
        _deduplicate_examples(docs, labels, max_labelled), "examples"
    )
    counts_df = sample_df.mapInArrow(
        _count_words, "word string, toxic long, clean long"
    ).groupBy("word")
    counts_df = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts_df = materialize(counts_df, "word-counts")
    toxic_total, clean_total = counts_df.select(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return ToxicityModel()

    base_rate = toxic_total / (toxic_total + clean_total)
    model = _fit_spelling_weights(
        fit_spelling_frequencies(_fit_term_weights(counts_df, base_rate), docs),
        counts_df,
        base_rate,
    )
    examples = (
        _extract_features(sample_df, model)
        .select("doc_id", "label", "features")
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
    )
    signs = 2 * examples["label"].to_numpy()[:, None] - 1
    weights = fit_logistic_weights(signs * features, np.array(model.weights))
    return replace(model, weights=tuple(weights.tolist()))


def fit_spelling_frequencies(model: ToxicityModel, docs: DataFrame) -> ToxicityModel:
    """Learn from all documents, without labels, which spellings are too frequent to be typos.

    Only those are collected to the driver, so model size scales with the lexicon, not the corpus.
    """
    get_automaton = cache_per_worker(docs.sparkSession, model.automaton)

    def count_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            encoded = EncodedWords(batch["text"])
            word_codes, spellings = _extract_spellings(encoded.vocabulary)
            term_ids, edits = _match_nearest_terms(get_automaton(), spellings)
            columns = [
                spellings,
                term_ids,
                edits,
                np.bincount(encoded.codes)[word_codes],
            ]
            yield pa.record_batch(columns, ["word", "term", "edits", "uses"]).filter(
                term_ids >= 0
            )

    counts_df = select_texts(docs).mapInArrow(
        count_occurrences, "word string, term int, edits int, uses long"
    )
    counts_df = materialize(
        counts_df.groupBy("word", "term", "edits").agg(F.sum("uses").alias("uses"))
    )
    exact_counts_df = (
        counts_df.where("edits = 0").groupBy("term").agg(F.sum("uses").alias("proper"))
    )
    typo_fraction = (1 + _TYPO_RATE * zeroifnull("proper")) / col("uses")
    frequent_df = (
        counts_df.where("edits > 0")
        .join(exact_counts_df, "term", "left")
        .where(typo_fraction < 1)
    )
    return replace(
        model, slips=dict(frequent_df.select("word", typo_fraction).collect())
    )


def context_weight(before: str, after: str) -> float:
    """Return a hit's weight given the lower-case text before and after it; 1 is neutral."""
    opening_quote = _OPENING_QUOTE_RE.search(before)
    is_quoted = opening_quote and (
        "> " in opening_quote[0] or _CLOSING_QUOTE_RE.match(after)
    )
    is_reported = _REPORTED_SPEECH_RE.search(
        f"{before} {after}" if is_quoted else _CLAUSE_END_RE.split(before)[-1]
    )
    if is_quoted or is_reported:
        return 0.05 if is_quoted and is_reported else 0.25
    if _NEGATION_RE.search(before):
        return 0.25
    return 1.5 if _SECOND_PERSON_RE.search(f"{before} {after}") else 1.0


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Sample labelled texts and keep one per MinHash and label.

    Otherwise every word of a heavily duplicated toxic document would look abusive.
    """
    sampled_labels_df = broadcast(
        bounded_sample(labels.select("doc_id", "label").dropna(), max_labelled)
    )

    def min_hash(tokens: Column) -> Column:
        return array_min(
            transform(tokens, lambda _, i: xxhash64(F.slice(tokens, i + 1, 5)))
        )

    labelled_df = select_texts(docs).join(sampled_labels_df, "doc_id")
    groups = labelled_df.groupBy(let(words(col("text")), min_hash), "label")
    deduplicated_df = groups.agg(F.min(struct("doc_id", "text")).alias("first"))
    return deduplicated_df.select("first.*", col("label").cast("int"))


def _fit_term_weights(counts_df: DataFrame, base_rate: float) -> ToxicityModel:
    """Fit each term's log-odds of being abusive, with one Bayesian update per document it is in."""
    p_toxic_if_abusive = max(_TOXIC_GIVEN_TERM, (1 + base_rate) / 2)
    clean_log_ratio = math.log((1 - p_toxic_if_abusive) / (1 - base_rate))
    toxic_log_ratio = math.log(p_toxic_if_abusive / base_rate)
    is_seed = col("word").isin(SEED_TERMS)
    prior = when(is_seed, _SEED_TERM).otherwise(_ANY_WORD)
    log_odds = (
        prior + toxic_log_ratio * col("toxic") + clean_log_ratio * col("clean")
    ).alias("odds")
    terms_df = counts_df.select("word", log_odds).where(is_seed | (col("odds") > -1))
    learned_terms = sorted(terms_df.collect(), key=lambda row: (-row.odds, row.word))
    return ToxicityModel(
        ToxicityModel().terms | dict(learned_terms),
        per_label=(clean_log_ratio, toxic_log_ratio),
    )


def _fit_spelling_weights(
    model: ToxicityModel, counts_df: DataFrame, base_rate: float
) -> ToxicityModel:
    """Fit the log-odds of near matches from their label counts.

    If a term's near matches are no more toxic than the base rate, unseen ones get a low weight.
    """
    get_automaton = cache_per_worker(counts_df.sparkSession, model.automaton)

    def add_nearest_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, edits = map(
                pa.array, _match_nearest_terms(get_automaton(), batch["word"])
            )
            yield batch.append_column("term", term_ids).append_column("edits", edits)

    matches = counts_df.mapInArrow(
        add_nearest_terms, "word string, toxic long, clean long, term int, edits int"
    )
    matches = matches.where("term >= 0").toArrow().sort_by("word").to_pandas()
    matches = matches[~matches.word.isin(model.terms)]
    matches = matches.assign(term=np.array(list(model.terms))[matches.term])

    # Each spelling contributes one vote: the excess of its toxic document rate over the base rate.
    excess_toxicity = (matches.toxic / (matches.toxic + matches.clean) - base_rate) / (
        1 - base_rate
    )
    votes = excess_toxicity.groupby([matches.term, matches.edits]).agg(["sum", "size"])
    model = replace(
        model, votes=dict(zip(votes.index, votes.itertuples(index=False, name=None)))
    )
    spellings = dict(model.spellings)
    for word, toxic_count, clean_count, term, edits in matches.itertuples(index=False):
        prior = model.abusive(word, term, edits)
        evidence = model.per_label[0] * clean_count + model.per_label[1] * toxic_count
        spellings[word] = (
            math.log(prior + 1e-12) - math.log(1 - prior + 1e-12) + evidence
        )
    return replace(model, spellings=spellings)


def _extract_spellings(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split words into lower-case runs of letters and letter substitutes such as ``@`` and ``$``.

    Returns the vocabulary index of each run's word, and the runs.
    """
    runs = pc.split_pattern_regex(pc.utf8_lower(vocabulary), rf"[^\pL\pM\pN@${MASK}]+")
    spellings = pc.utf8_ltrim(pc.utf8_rtrim(runs.flatten(), f"@${MASK}"), MASK)
    has_letter = pc.match_substring_regex(spellings, r"\pL")
    return pc.list_parent_indices(runs).filter(has_letter).to_numpy(), spellings.filter(
        has_letter
    )


def _match_nearest_terms(
    automaton: LexiconAutomaton, spellings: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return term ids and edit distances, retrying unmatched elongated words such as "stuuupid"."""
    term_ids, edits = automaton.match(spellings)
    retry_idx = np.flatnonzero(
        pc.and_(pc.match_substring_regex(spellings, _ELONGATION_PATTERN), term_ids < 0)
    )
    collapsed = [
        re.sub(r"(.)\1{2,}+", r"\1", word)
        for word in spellings.take(retry_idx).to_pylist()
    ]
    term_ids[retry_idx], edits[retry_idx] = automaton.match(
        pa.array(collapsed, pa.string())
    )
    return term_ids, edits


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each spelling, per batch."""
    for batch in slice_text_batches(batches):
        encoded = EncodedWords(batch["text"])
        word_codes, spellings = _extract_spellings(encoded.vocabulary)
        distinct = spellings.dictionary_encode()
        offsets = np.searchsorted(word_codes, np.arange(len(encoded.vocabulary) + 1))
        spellings_per_word = pa.LargeListArray.from_arrays(
            offsets, distinct.indices
        ).take(encoded.codes)
        rows = encoded.rows()[pc.list_parent_indices(spellings_per_word)]
        pair_keys = np.sort(
            spellings_per_word.flatten().to_numpy().astype(np.int64) * len(batch) + rows
        )
        spelling_ids, rows = np.divmod(
            pair_keys[run_bounds(pair_keys)[:-1]], len(batch)
        )
        is_toxic = batch["label"].to_numpy()[rows] == 1
        doc_counts = [
            np.bincount(spelling_ids[mask], minlength=len(distinct.dictionary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [distinct.dictionary, *doc_counts], ["word", "toxic", "clean"]
        )


def _extract_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(model))
    get_automaton = cache_per_worker(
        df.sparkSession, lambda: ToxicityModel(**broadcast_fields.value).automaton()
    )

    def extract_partition_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _extract_batch_features(
                batch, ToxicityModel(**broadcast_fields.value), get_automaton()
            )

    schema = "doc_id long, label int, features array<double>, terms array<string>"
    return df.mapInArrow(extract_partition_features, schema)


def _extract_batch_features(
    batch: pa.RecordBatch, model: ToxicityModel, automaton: LexiconAutomaton
) -> pa.RecordBatch:
    """Compute per-document features: intercept, max and total hit weight, and hits per 100 words."""
    encoded = EncodedWords(batch["text"])
    max_weight, total_weight = np.zeros((2, len(batch)))
    terms = [set() for _ in range(len(batch))]
    for row, term, weight in _find_hits(
        encoded, batch["label"].to_pylist(), model, automaton
    ):
        max_weight[row] = max(max_weight[row], weight)
        total_weight[row] += weight
        if weight >= 0.5:
            terms[row].add(term)
    density = 100 * total_weight / (encoded.counts + 20)
    features = np.column_stack(
        [np.ones(len(batch)), max_weight, np.log1p(total_weight), np.log1p(density)]
    )
    result = batch.select(["doc_id", "label"])
    result = result.append_column("features", pa.array(list(features)))
    return result.append_column(
        "terms", pa.array(map(sorted, terms), pa.list_(pa.string()))
    )


def _find_hits(
    encoded: EncodedWords,
    labels: list[int | None],
    model: ToxicityModel,
    automaton: LexiconAutomaton,
) -> Iterator[tuple[int, str, float]]:
    """Yield the row index, term and weight of every hit. Each distinct word is matched once.

    An ambiguous spelling counts once per document, as repetition is no further evidence of abuse.
    """
    word_codes, spellings = _extract_spellings(encoded.vocabulary)
    term_ids, edits = _match_nearest_terms(automaton, spellings)
    hits_by_word: dict[int, Counter] = defaultdict(Counter)
    for i in np.flatnonzero(term_ids >= 0).tolist():
        hit = spellings[i].as_py(), automaton.terms[term_ids[i]], int(edits[i])
        if model.abusive(*hit, own_label=0) >= _MIN_HIT_WEIGHT:
            hits_by_word[word_codes[i]][hit] += 1

    lower_vocabulary = pc.utf8_lower(encoded.vocabulary).to_numpy(zero_copy_only=False)
    positions = np.flatnonzero(np.isin(encoded.codes, list(hits_by_word)))
    seen_ambiguous = set()
    for i, row in zip(positions.tolist(), encoded.rows()[positions].tolist()):
        start = max(i - CONTEXT_WORDS, encoded.offsets[row])
        stop = min(i + CONTEXT_WORDS + 1, encoded.offsets[row + 1])
        window = lower_vocabulary[encoded.codes[start:stop]].tolist()
        for hit, count in hits_by_word[encoded.codes[i]].items():
            prefix, _, suffix = window[i - start].partition(hit[0])
            before = " ".join([*window[: i - start], prefix])[-CONTEXT_CHARS:]
            after = " ".join([suffix, *window[i - start + 1 :]])[:CONTEXT_CHARS]
            probability = model.abusive(*hit, labels[row])
            if _NAME_CALLING_RE.search(before):
                probability /= probability + (1 - probability) / _NAME_CALLING_ODDS
            if probability < 0.5:
                count = (row, hit) not in seen_ambiguous
                seen_ambiguous.add((row, hit))
            yield from [
                (row, hit[1], context_weight(before, after) * probability)
            ] * count
