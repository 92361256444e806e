"""Licence detection by matching digests of canonicalised text.

Canonicalisation loosely follows the SPDX matching guidelines: lowercase the text, strip copyright
notices, list numbers, punctuation and whitespace, and normalise equivalent spellings. The SHA-256
of the full text is hash-joined to a catalogue of known licences. The header comment, paragraphs and
lines are hashed and joined too, to detect a licence header or notice inside a longer document.
Only built-in Spark expressions are used, and only full-text digests and matches are shuffled.
"""

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from runledger.llm import license_texts as known
from runledger.llm.frames import let, select_texts

MAX_BROADCAST_DIGESTS = 100_000
# Maps variants that are equivalent in licence text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Words after "Copyright" that are not a holder name, e.g. when a line of licence text starts with it.
NON_HOLDER_WORDS = """
    and or in is of on to for disclaimer doctrines? holders? interests? laws? licen[cs]es? notices?
    owners? permission protection statements? treaty
""".split()
# Words that can follow a full stop within a copyright holder's name.
HOLDER_NAME_SUFFIXES = "and or et al co corp gmbh inc kg llc ltd".split()
# Phrases that start a licence or notice. They terminate a holder name even without a full stop.
LICENSE_OPENING_PHRASES = (
    "all rights reserved",
    "(?:licen[cs]ed|released|distributed|available) under",
    "permission (?:is|to)",
    "redistribution and",
    "spdx-",
    "this (?:file|program|project|software|source|work)",
)
_YEARS = r"\d{4}(?:[\h,–-]++\d{4})*+"
_COPYRIGHT_MARKER = (
    rf"copyright[\h:]*+(?:(?:\(c\)|©)\h*+(?:{_YEARS})?|(?=[<\[{{])|{_YEARS})"
    rf"|©\h*+(?:{_YEARS})?|\(c\)\h*+{_YEARS}"
    rf"|(?-i:C)opyright\h++(?!(?:{'|'.join(NON_HOLDER_WORDS)})\b)(?=\p{{L}})"
)
_HOLDER_END = (
    rf"(?=\n|\z|\b(?:{'|'.join(LICENSE_OPENING_PHRASES)}))"
    rf"|(?<!\b\p{{L}})[.;](?=\h++(?!(?:{'|'.join(HOLDER_NAME_SUFFIXES)})\b)\p{{L}})"
)
# If no holder name ends within 200 characters of the marker, match only the marker and its years.
_COPYRIGHT_NOTICE = (
    r"(?i)\n[^\p{L}\p{N}\n(©]*+((?:[\w.-]++\h){1,4}licen[cs]e(?:\h\(\w++\))?\h++)?"
    rf"(?:\h*+(?:{_COPYRIGHT_MARKER})(?:[^\n]{{0,200}}?(?:{_HOLDER_END}))?)++\h*+(all rights reserved)?"
)
_SPDX_EXPRESSION = (
    r"(?i)spdx-licen[cs]e-identifier:"
    r"((?:[\h(]*+[\w.+-]++[\h)]*+(?:or|and|with)\b)*+[\h(]*+[\w.+-]++)"
)
_LIST_NUMBER = r"[.:;][\s#*/;-]{0,80}\s\(?(?:\d{1,2}|[a-z])[.)](?=\s)"
_HEADER_COMMENT = (
    r"\A(?:#!.*+)?\s*+((?s:/\*.*?\*/|<!--.*?-->)|(?:\h*+(?:#|//|--|;).*+\R?)++)"
)


def detect_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, canonical ``digest`` and matching catalogue licences.

    ``whole_text_license`` is set if the entire text is a licence. ``licenses`` is the sorted list
    of licences that match the full text, header comment, a paragraph or a line, or that appear in
    an SPDX expression. ``category`` is the most restrictive of their categories. "All rights
    reserved" is reported only if no other licence matches. Matching is exact after
    canonicalisation, so a single changed word prevents a match.

    Only a leading copyright notice is stripped from a line, however long the line is. Null or empty
    text gets the digest of the empty string and no licence. Rows with the same id (including null)
    and the same canonical text are deduplicated.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    can_broadcast = catalogue.count() <= MAX_BROADCAST_DIGESTS
    catalogue = catalogue.select(col("digest").alias("part"), "license", "category")
    catalogue = catalogue.hint("broadcast" if can_broadcast else "shuffle_hash")

    text = col("text")
    all_digests = let(
        _canonicalise_lines(text),
        lambda lines: concat(
            _candidate_digests(lines),
            _comment_digests(text),
            _spdx_digests(text, lines),
        ),
    )
    digests = select_texts(docs).select("doc_id", all_digests.alias("all"))
    candidates = digests.select("doc_id", col("all")[0].alias("digest"), "all")
    candidates = candidates.select(
        "doc_id", "digest", explode_outer("all").alias("part")
    )
    is_whole_text = col("part") == col("digest")
    matches = candidates.join(catalogue, "part", "left").filter(
        is_whole_text | isnotnull("license")
    )
    category_rank = array_position(lit(list(known.CATEGORIES)), col("category"))
    matched_licenses = sort_array(collect_set("license"))
    grants_rights = col("license") != known.ALL_RIGHTS_RESERVED[0]
    reported_licenses = when(
        bool_or(grants_rights),
        array_remove(matched_licenses, known.ALL_RIGHTS_RESERVED[0]),
    ).otherwise(matched_licenses)
    return matches.groupBy("doc_id", "digest").agg(
        F.min(when(is_whole_text, col("license"))).alias("whole_text_license"),
        reported_licenses.alias("licenses"),
        max_by("category", struct(grants_rights, category_rank)).alias("category"),
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the canonicalised text."""
    return _digest(_canonicalise_lines(text))


def build_catalogue(licenses: DataFrame) -> DataFrame:
    """Hash each row's ``text`` to build a catalogue of ``digest``, ``license`` and ``category``."""
    return licenses.select(
        canonical_digest(col("text")).alias("digest"), "license", "category"
    )


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Build a catalogue of common licences (titled and untitled), headers and one-line notices."""
    precomputed_rows = [
        (digest, spdx_id, known.LICENSES[spdx_id][0])
        for spdx_id, digest in [
            *known.DIGESTS.items(),
            *known.DIGESTS_WITHOUT_APPENDIX.items(),
        ]
    ]
    variants = build_catalogue(
        _create_literal_df(
            spark, list(_iter_license_variants()), "license", "category", "text"
        )
    )
    return variants.union(
        _create_literal_df(spark, precomputed_rows, *variants.columns)
    ).distinct()


def _iter_license_variants() -> Iterator[tuple[str, str, str]]:
    yield known.ALL_RIGHTS_RESERVED
    for spdx_id, (category, aliases) in known.LICENSES.items():
        names = [spdx_id, f"{spdx_id} License", *aliases]
        articles = ("", "the", "a") if spdx_id.startswith("CC") else ("", "the")
        names = [f"{article} {name}" for article, name in product(articles, names)]
        templates = [(known.NOTICE_SUBJECTS, known.NOTICE_VERBS, names)]
        templates.append((("SPDX-License-Identifier:", "License:"), names))
        if spdx_id in known.LICENSE_TEXTS:
            templates.append((["", *names], [known.LICENSE_TEXTS[spdx_id]]))
        for template in templates:
            yield from (
                (spdx_id, category, " ".join(parts)) for parts in product(*template)
            )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple[str, ...]], *names: str
) -> DataFrame:
    rows_array = from_json(lit(json.dumps(rows)), "array<array<string>>")
    exploded = spark.range(0, 1, numPartitions=1).select(
        explode(rows_array).alias("row")
    )
    return exploded.select(*(col("row")[i].alias(name) for i, name in enumerate(names)))


def _canonicalise_lines(text: Column) -> Column:
    """Canonicalise the text, preserving line breaks."""
    text = regexp_replace(concat(lit("\n"), text), _COPYRIGHT_NOTICE, "\n$1\n$2\n\n")
    text = regexp_replace(lower(text), _LIST_NUMBER, "\n")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    # Strip "all rights reserved" when more text follows, as it is then part of the copyright line.
    # On its own it is a notice, so it is kept.
    text = regexp_replace(lines, r"allrightsreserved(?=\n++.)", "")
    return sha2(replace(text, lit("\n")), 256)


def _candidate_digests(lines: Column) -> Column:
    """Return the full-text digest, followed by the paragraph and line digests."""
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    return concat(
        transform(array_prepend(paragraphs, lines), _digest),
        transform(array_remove(split(lines, "\n"), ""), lambda line: sha2(line, 256)),
    )


def _comment_digests(text: Column) -> Column:
    """Return the digest of a source file's header comment, to match multi-paragraph headers."""
    return transform(
        regexp_extract_all(text, lit(_HEADER_COMMENT), 1), canonical_digest
    )


def _spdx_digests(text: Column, lines: Column) -> Column:
    """Return a notice digest for each licence in an SPDX expression like ``(MIT OR GPL-2.0+)``."""
    expressions = array_join(regexp_extract_all(text, lit(_SPDX_EXPRESSION), 1), " ")
    names = split(regexp_replace(expressions, "(?i)-only|-or-later", ""), r"[\h()]+")
    digests = transform(
        names, lambda name: canonical_digest(concat(lit("License: "), name))
    )
    return when(lines.contains("spdxlicenseidentifier"), digests).otherwise(array())
