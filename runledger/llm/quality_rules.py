"""Heuristic quality filters, run as a cascade that short-circuits on the first rejection.

Each rule's cost and rejection rate are estimated on a sample, and the rules are ordered by
rejections per nanosecond. The order affects only performance, never which documents are kept.
All rules are built-in Spark expressions, so they need one scan, no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from runledger.llm.frames import (
    WHITESPACE_CHARS,
    bounded_sample,
    let,
    select_texts,
    text_or_empty,
    words,
)
from runledger.session import materialize

REPEAT_WINDOW = 5
SAMPLE_ROWS = 1000
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_UPPER_32_MASK = -1 << 32


class TextMetrics:
    """Column expressions for per-document metrics, evaluated only when a rule needs them."""

    def __init__(self, text: Column, word_list: Column, **precomputed: Column) -> None:
        self.text = text
        self.words = word_list
        vars(self).update(precomputed)

    def count(self, pattern: str) -> Column:
        """Count the matches of a regular expression in the text."""
        return regexp_count(self.text, lit(pattern)).cast("long")

    @cached_property
    def n_words(self) -> Column:
        """The number of words."""
        return size(self.words).cast("long")

    @cached_property
    def word_chars(self) -> Column:
        """The total number of code points in all words."""
        return length(array_join(self.words, "")).cast("long")

    @cached_property
    def n_symbols(self) -> Column:
        """The number of symbol characters typical of tables, markup and spam."""
        return self.count("[#*$%&|<>]")

    @cached_property
    def lines(self) -> Column:
        """The non-blank lines."""
        return F.filter(
            split(self.text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        )

    @cached_property
    def n_dup_lines(self) -> Column:
        """The number of lines that duplicate an earlier line."""
        return let(self.lines, _count_duplicates).cast("long")

    @cached_property
    def n_repeat_words(self) -> Column:
        """The number of words covered by repeated five-word windows, including first occurrences."""

        def build_window(pos: Column) -> Column:
            window = array_join(F.slice(self.words, pos + 1, REPEAT_WINDOW), " ")
            return struct(window.alias("words"), pos.alias("at"))

        # Equal windows have equal hashes, so only windows that share a hash are compared as text.
        def count_repeated_words(hashes: Column) -> Column:
            candidates = sort_array(
                transform(_duplicate_hash_positions(hashes), build_window)
            )
            exact_count = let(
                let(candidates, _repeated_window_starts), _count_covered_words
            )
            return when(_count_duplicates(hashes) > 0, exact_count).otherwise(0)

        return let(_window_hashes(self.words), count_repeated_words).cast("long")

    def share_of_lines(self, pattern: str) -> Column:
        """Return the fraction of non-blank lines matching a regex, or null if there are none."""

        def matching_fraction(lines: Column) -> Column:
            matching = F.filter(lines, lambda line: line.rlike(pattern))
            return try_divide(size(matching), size(lines))

        return let(self.lines, matching_fraction)


def _window_hashes(word_list: Column) -> Column:
    """Return the hash of the window starting at each word. Trailing windows are truncated.

    Each word is hashed once. Each later pass combines two hashes, at most doubling their span.
    """

    def extend_hashes(hashes: Column, step: int) -> Column:
        shifted = F.slice(hashes, step + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    hashes, span = transform(word_list, lambda word: xxhash64(word)), 1
    while span < REPEAT_WINDOW:
        step = min(span, REPEAT_WINDOW - span)
        hashes, span = let(hashes, partial(extend_hashes, step=step)), span + step
    return hashes


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the positions of hashes whose upper 32 bits occur more than once.

    The position is packed into the lower 32 bits because longs sort much faster than structs.
    """

    def filter_duplicates(packed: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_xor, next_xor = (
                value.bitwiseXOR(get(packed, index + offset)) for offset in (-1, 1)
            )
            return (prev_xor.bitwiseAND(_UPPER_32_MASK) == 0) | (
                next_xor.bitwiseAND(_UPPER_32_MASK) == 0
            )

        return F.filter(packed, is_duplicate)

    packed = sort_array(
        transform(hashes, lambda value, pos: value.bitwiseAND(_UPPER_32_MASK) + pos)
    )
    duplicates = let(packed, filter_duplicates)
    return transform(
        duplicates, lambda value: value.bitwiseAND(~_UPPER_32_MASK).cast("int")
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return sort_array(F.filter(windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _has_excess_word_repeats(doc: TextMetrics) -> Column:
    consecutive_repeats = F.filter(
        doc.words, lambda word, index: word == get(doc.words, index - 1)
    )
    return size(consecutive_repeats) > 0.3 * doc.n_words


def _has_excess_duplicate_lines(doc: TextMetrics) -> Column:
    return let(
        doc.n_dup_lines, lambda count: (count > 2) & (count > 0.3 * size(doc.lines))
    )


@dataclass(frozen=True)
class Rule:
    """A named predicate. A document is rejected if it is true, and passes if it is false or null."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean time per document and its rejection rate among the documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejection: float


BASE_RULES = (
    Rule("too_few_words", lambda doc: doc.n_words < 10),
    Rule("repeated_windows", lambda doc: 100 * doc.n_repeat_words > 20 * doc.n_words),
)
# Mostly based on Rae et al. (2021) and Raffel et al. (2020), excluding English-specific rules.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("repeated_lines", _has_excess_duplicate_lines),
    Rule("stuttering", _has_excess_word_repeats),
    Rule("symbols", lambda doc: doc.n_symbols > 0.1 * doc.n_words),
    Rule(
        "word_length",
        lambda doc: ~try_divide(doc.word_chars, doc.n_words).between(2, 15),
    ),
    Rule("capitals", lambda doc: doc.count(r"\p{Lu}") > 0.5 * doc.word_chars),
    Rule("digits", lambda doc: doc.count("[0-9]") > 0.6 * doc.word_chars),
    Rule("bullet_lines", lambda doc: doc.share_of_lines(r"^\s*[-*•‣◦]\s") > 0.9),
    Rule("ellipsis_lines", lambda doc: doc.share_of_lines(r"^.*+(?<=\.\.\.|…)") > 0.3),
    Rule("placeholder", lambda doc: doc.text.rlike("orem [Ii]psum")),
)


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, keeping all columns.

    Rows are evaluated independently, so duplicates get the same result and ids may be null. Null
    text is treated as empty.
    """
    cascade = plan_cascade(docs, rules, sample_rows)

    def rejection_reason(text: Column) -> Column:
        return let(
            words(text),
            lambda word_list: _first_rejection(TextMetrics(text, word_list), cascade),
        )

    return docs.filter(let(text_or_empty(), rejection_reason).isNull())


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by`` per row.

    Null or empty text has all-zero metrics and fails the minimum word count. If several rules
    reject a document, ``rejected_by`` names the first one in this run's cascade. Rules that use the
    reported metrics are almost free here, since those metrics are computed anyway.
    """
    doc = TextMetrics(
        col("text"), col("words"), **{name: col(name) for name in METRIC_COLUMNS}
    )
    cascade = _estimate_rules(
        _with_metrics(bounded_sample(select_texts(docs), sample_rows)), doc, rules
    )
    evaluated_df = _with_metrics(select_texts(docs)).withColumn(
        "rejected_by", _first_rejection(doc, cascade)
    )
    base_failed = array_contains(
        array(*(rule.rejects(doc) for rule in BASE_RULES)), True
    )
    return evaluated_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        isnull("rejected_by").alias("kept"),
        "rejected_by",
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Return rule estimates in evaluation order, based on at most ``sample_rows`` documents.

    Rules are chosen greedily by rejections per nanosecond among the documents that pass all
    earlier rules. If there are no documents, the input order is preserved.
    """
    sample = bounded_sample(select_texts(docs), sample_rows).withColumn(
        "words", words(col("text"))
    )
    return _estimate_rules(sample, TextMetrics(col("text"), col("words")), rules)


def _with_metrics(rows: DataFrame) -> DataFrame:
    doc = TextMetrics(col("text"), col("words"))
    tokenized_df = rows.withColumn("words", words(doc.text))
    return tokenized_df.withColumns(
        {name: getattr(doc, name) for name in METRIC_COLUMNS}
    )


def _first_rejection(doc: TextMetrics, cascade: Sequence[RuleEstimate]) -> Column:
    rejected_by = when(lit(False), lit(None).cast("string"))
    for estimate in cascade:
        rejected_by = rejected_by.when(estimate.rule.rejects(doc), estimate.rule.name)
    return rejected_by


def _estimate_rules(
    sample: DataFrame, doc: TextMetrics, rules: Sequence[Rule]
) -> list[RuleEstimate]:
    # Read the executor clock between rules on each row so timings exclude scheduling overhead.
    nano_time = F.expr("CAST(java_method('java.lang.System', 'nanoTime') AS BIGINT)")
    trace_exprs = [
        expr for rule in rules for expr in (rule.rejects(doc).cast("long"), nano_time)
    ]
    traces_df = materialize(sample, "sample").select(
        array(nano_time, *trace_exprs).alias("trace")
    )
    traces = [row.trace for row in traces_df.collect()]

    costs, rejected_rows = {}, {}
    for index, rule in enumerate(rules):
        elapsed_ns = sum(trace[2 * index + 2] - trace[2 * index] for trace in traces)
        costs[rule] = max(elapsed_ns / max(len(traces), 1), 1.0)
        rejected_rows[rule] = {
            row for row, trace in enumerate(traces) if trace[2 * index + 1]
        }

    cascade, remaining_rows = [], set(range(len(traces)))
    while costs:
        # Smooth the count by 0.5 so rules with no rejections in the sample are ordered cheapest first.
        best_rule = max(
            costs,
            key=lambda rule: (len(rejected_rows[rule] & remaining_rows) + 0.5)
            / costs[rule],
        )
        rejection_rate = len(rejected_rows[best_rule] & remaining_rows) / max(
            len(remaining_rows), 1
        )
        cascade.append(RuleEstimate(best_rule, costs.pop(best_rule), rejection_rate))
        remaining_rows -= rejected_rows[best_rule]
    return cascade
