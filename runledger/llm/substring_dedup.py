"""Remove substrings that occur earlier in the corpus, using relative Lempel-Ziv parsing.

The reference is the corpus itself, split into blocks of words. An index maps each document to the
earlier blocks that can supply a factor at least one window long. The document is factored greedily
at word level against those blocks and its own earlier text, and long factors become duplicate
spans.

The index has two levels. Minimizers, about one per seven words, filter out unique text. Only the
remaining windows are indexed individually, under 128-bit keys. At both levels a section resolves
its duplicates locally and emits each key once, which avoids hot keys; see ``sections``. The text
is shuffled once, by section, and every step reuses that shuffle.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, pmod, xxhash64

from runledger.llm.batches import (
    Batches,
    EncodedWords,
    to_binary_array,
    sizes_to_offsets,
    run_bounds,
    hash_strings,
    slice_text_batches,
    find_true_runs,
)
from runledger.llm.frames import doc_id, valid_text, words
from runledger.llm.sections import (
    HASH_MULTIPLIER,
    group_one_key_per_task,
    plan_sections,
    pack_by_bucket,
    short_keys,
    unpacked,
)
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 20
WINDOWS_PER_BLOCK = 128
_ANCHOR_WORDS = 8
_OWN_TEXT = -1
_ANCHORS_SCHEMA = "section int, bucket int, keys binary"
_MATCHES_SCHEMA = (
    "section int, bucket int, blocks binary, owners binary, sources binary"
)
# A row holds either window keys or sources that were resolved locally within its section.
_WINDOWS_SCHEMA = f"{_MATCHES_SCHEMA}, keys binary"
_SOURCE_BLOCKS_SCHEMA = "doc_id long, source_id long, block int"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_windows: int = WINDOWS_PER_BLOCK,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that also starts earlier.

    Earlier means in a document with a smaller id or at a smaller offset in the same document,
    always in the original input. For each input row this returns ``doc_id``, the remaining
    ``text``, the ``carry`` columns, ``n_words``, ``n_removed`` and the removed ``spans`` as word
    positions. Whitespace is preserved.

    A null text stays null and has no words. A row with a null id is neither modified nor used as a
    source. Rows that share an id are not earlier than one another. ``block_windows`` sets the
    reference block size and does not affect the result. Hash matches are verified word by word
    before anything is removed.
    """
    if window < 1 or block_windows < 1:
        raise ValueError("window and block_windows must be positive")
    rows = docs.select(doc_id(), valid_text().alias("text"), *carry)
    null_id_rows = rows.filter("doc_id IS NULL").withColumns(
        {
            "n_words": F.size(words(coalesce("text", lit("")))).cast("long"),
            "n_removed": lit(0).cast("long"),
            "spans": array().cast("array<struct<start: long, stop: long>>"),
        }
    )
    _, num_sections = plan_sections(rows)

    def group_by_section(df: DataFrame, id_column: str = "doc_id") -> GroupedData:
        section = pmod(xxhash64(id_column), lit(num_sections)).cast("int")
        return group_one_key_per_task(
            df.withColumn("section", section), "section", num_sections
        )

    def group_corpus() -> GroupedData:
        return group_by_section(rows.filter("doc_id IS NOT NULL"))

    def extract_blocks(texts: pa.Table, requests: pa.Table) -> pa.Table:
        return _extract_blocks(texts, requests, window, block_windows)

    def deduplicate_section(texts: pa.Table, references: pa.Table) -> pa.Table:
        reference = _group_values_by_doc(
            texts, references["doc_id"], references["words"]
        )
        batches = (
            texts.drop("section").append_column("reference", reference).to_batches()
        )
        return pa.Table.from_batches(_deduplicate_batches(batches, window))

    sources = _find_source_blocks(group_corpus, num_sections, window, block_windows)
    requests = group_by_section(
        sources.select("source_id", "block").distinct(), "source_id"
    )
    blocks = (
        group_corpus()
        .cogroup(requests)
        .applyInArrow(extract_blocks, "source_id long, block int, words string")
    )
    references = group_by_section(
        sources.join(blocks, ["source_id", "block"]).select("doc_id", "words")
    )
    return (
        group_corpus()
        .cogroup(references)
        .applyInArrow(deduplicate_section, null_id_rows.schema)
        .union(null_id_rows)
    )


def _find_source_blocks(
    group_corpus: Callable[[], GroupedData],
    buckets: int,
    window: int,
    block_windows: int,
) -> DataFrame:
    """Find, per ``doc_id``, blocks that together hold an earlier copy of each duplicate window."""

    def count_minimizers(texts: pa.Table) -> pa.Table:
        return _count_minimizers(texts, buckets, window)

    def index_windows(texts: pa.Table, shared: pa.Table) -> pa.Table:
        return _index_windows(texts, shared, buckets, window, block_windows)

    minimizers = group_corpus().applyInArrow(
        count_minimizers, f"{_ANCHORS_SCHEMA}, uses binary"
    )
    shared = group_one_key_per_task(minimizers, "bucket", buckets).applyInArrow(
        _filter_shared_minimizers, _ANCHORS_SCHEMA
    )
    windows = (
        group_corpus()
        .cogroup(group_one_key_per_task(shared, "section", buckets))
        .applyInArrow(index_windows, _WINDOWS_SCHEMA)
    )
    matches = group_one_key_per_task(windows, "bucket", buckets).applyInArrow(
        _resolve_earliest_sources, _MATCHES_SCHEMA
    )
    sources = group_one_key_per_task(matches, "section", buckets).applyInArrow(
        _deduplicate_sources, _SOURCE_BLOCKS_SCHEMA
    )
    # Apply the null filters that later joins would infer, so both consumers reuse the same shuffle.
    non_null_sources = sources.filter("source_id IS NOT NULL AND block IS NOT NULL")
    return non_null_sources.repartition("doc_id").distinct()


def _hash_words(text: EncodedWords) -> np.ndarray:
    return hash_strings(text.vocabulary)[text.codes]


def _rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` words starting at each position; invalid where fewer words remain."""
    keys = hashes.copy()
    for step in range(1, size):
        keys *= HASH_MULTIPLIER
        keys[:-step] += hashes[step:]
    return keys.view(np.int64)


def _window_start_mask(text: EncodedWords, window: int) -> np.ndarray:
    return np.arange(len(text.codes)) + window <= np.repeat(
        text.offsets[1:], text.counts
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _find_minimizer_runs(
    text: EncodedWords, buckets: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, stops and keys of the runs of windows that share a minimizer.

    Identical windows always have the same minimizer.
    """
    ngram_size = min(_ANCHOR_WORDS, window)
    ngram_hashes = _rolling_hashes(_hash_words(text), ngram_size)
    minimizers = ngram_hashes.copy()
    for step in range(1, window - ngram_size + 1):
        np.minimum(minimizers[:-step], ngram_hashes[step:], out=minimizers[:-step])
    is_window_start = _window_start_mask(text, window)
    # A run also ends where its minimizer leaves the window, even if an equal one follows.
    bounds = run_bounds(
        is_window_start,
        text.rows(),
        minimizers,
        sizes_to_offsets(ngram_hashes == minimizers)[:-1],
    )
    valid_runs = np.flatnonzero(is_window_start[bounds[:-1]])
    return (
        bounds[valid_runs],
        bounds[valid_runs + 1],
        short_keys(minimizers[bounds[valid_runs]], buckets),
    )


def _count_minimizers(texts: pa.Table, buckets: int, window: int) -> pa.Table:
    encoded_batches = (
        EncodedWords(batch["text"]) for batch in slice_text_batches(texts.to_batches())
    )
    minimizers = np.concatenate(
        [_find_minimizer_runs(text, buckets, window)[2] for text in encoded_batches]
    )
    keys, counts = np.unique(minimizers, return_counts=True)
    return pack_by_bucket(
        np.full(len(keys), texts["section"][0].as_py()),
        keys >> 32,
        keys=keys,
        uses=counts,
    )


def _filter_shared_minimizers(reports: pa.Table) -> pa.Table:
    """Keep the entries of a bucket whose minimizer occurs more than once in the corpus."""
    sections, buckets, keys, counts = unpacked(reports)
    key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_shared = (np.bincount(key_codes, counts) > 1)[key_codes]
    return pack_by_bucket(sections[is_shared], buckets[is_shared], keys=keys[is_shared])


def _index_windows(
    texts: pa.Table, shared: pa.Table, buckets: int, window: int, block_windows: int
) -> pa.Table:
    """Emit the first occurrence in a section of each window with a shared minimizer.

    That occurrence becomes the source of the window's other occurrences in the section.
    """
    _, bucket_ids, minimizers = unpacked(shared)
    minimizers = pa.array(bucket_ids.astype(np.int64) << 32 | minimizers)
    batch_results = []
    # Sort earlier documents first, which also makes the result deterministic across task retries.
    sorted_texts = texts.select(["doc_id", "text"])
    sorted_texts = sorted_texts.sort_by(
        [(name, "ascending") for name in sorted_texts.column_names]
    )
    for batch in slice_text_batches(sorted_texts.to_batches()):
        text = EncodedWords(batch["text"])
        starts, stops, keys = _find_minimizer_runs(text, buckets, window)
        shared_runs = np.flatnonzero(pc.is_in(keys, minimizers))
        positions = np.flatnonzero(
            _coverage_mask(starts[shared_runs], stops[shared_runs], len(text.codes))
        )
        rows = text.rows()[positions]
        blocks = ((positions - text.offsets[rows]) // block_windows).astype(np.int32)
        batch_results.append(
            (
                _window_keys(text, positions, window),
                batch["doc_id"].to_numpy()[rows],
                blocks,
            )
        )
    keys, doc_ids, blocks = map(np.concatenate, zip(*batch_results))

    first_indices = _first_occurrence_indices(keys)
    section = texts["section"][0].as_py()
    is_first = first_indices == np.arange(len(first_indices))
    duplicate_ids = doc_ids[~is_first]
    source_ids = doc_ids[first_indices[~is_first]]
    source_blocks = np.where(
        duplicate_ids == source_ids, _OWN_TEXT, blocks[first_indices[~is_first]]
    )
    section_ids = np.full(len(duplicate_ids), section)

    bucket_ids = short_keys(keys[is_first, 0], buckets) >> 32
    order = np.argsort(bucket_ids, kind="stable")
    emitted = np.flatnonzero(is_first)[order]
    wide_columns = {
        "owners": doc_ids[emitted, None].view("<u4"),
        "keys": keys[emitted].view("<u4"),
    }
    index_entries = pack_by_bucket(
        np.full(len(emitted), section),
        bucket_ids[order],
        blocks=blocks[emitted],
        **wide_columns,
    )
    local_matches = _pack_sources(
        section_ids, section_ids, source_blocks, duplicate_ids, source_ids
    )
    return pa.concat_tables([local_matches, index_entries], promote_options="default")


def _window_keys(text: EncodedWords, places: np.ndarray, window: int) -> np.ndarray:
    """Return two independent 64-bit hashes of the window at each position in ``places``."""
    word_bytes = text.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64)
    covered = np.flatnonzero(_coverage_mask(places, places + window, len(text.codes)))
    halves = [
        _rolling_hashes(half[text.codes[covered]], window)
        for half in hashes.reshape(-1, 2).T
    ]
    return np.column_stack(halves)[np.searchsorted(covered, places)]


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row of ``keys``."""
    binary_keys = to_binary_array(keys, 16 * np.arange(len(keys) + 1))
    key_codes = binary_keys.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(key_codes), prepend=-1))[
        key_codes
    ]


def _pack_sources(*columns: np.ndarray) -> pa.Table:
    """Pack source matches, collapsing consecutive windows that have the same source."""
    run_starts = run_bounds(*columns)[:-1]
    sections, buckets, blocks, *id_columns = (column[run_starts] for column in columns)
    doc_ids, source_ids = (ids[:, None].view("<u4") for ids in id_columns)
    return pack_by_bucket(
        sections, buckets, blocks=blocks, owners=doc_ids, sources=source_ids
    )


def _resolve_earliest_sources(rows: pa.Table) -> pa.Table:
    """Match each duplicate window in a bucket to the block of its earliest occurrence."""
    sections, buckets, blocks, doc_ids, keys = unpacked(
        rows.drop("sources").drop_null()
    )
    doc_ids = doc_ids.view(np.int64)
    order = np.argsort(doc_ids, kind="stable")
    first_indices = np.empty(len(doc_ids), np.int64)
    first_indices[order] = order[
        _first_occurrence_indices(keys.view(np.int64).reshape(-1, 2)[order])
    ]
    duplicates = np.flatnonzero(doc_ids[first_indices] < doc_ids)
    matches = (
        sections[duplicates],
        buckets[duplicates],
        blocks[first_indices[duplicates]],
        doc_ids[duplicates],
    )
    return pa.concat_tables(
        [
            _pack_sources(*matches, doc_ids[first_indices[duplicates]]),
            rows.drop("keys").drop_null(),
        ]
    )


def _deduplicate_sources(answers: pa.Table) -> pa.Table:
    *_, blocks, doc_ids, source_ids = unpacked(answers)
    columns = [doc_ids.view(np.int64), source_ids.view(np.int64), blocks.view(np.int32)]
    matches = pa.table(columns, ["doc_id", "source_id", "block"])
    return matches.group_by(matches.column_names, use_threads=False).aggregate([])


def _group_values_by_doc(
    texts: pa.Table, ids: pa.ChunkedArray, values: pa.ChunkedArray
) -> pa.ListArray:
    """Collect the values for each text's ``doc_id`` into a list, or null if there are none."""
    order = np.argsort(ids.to_numpy())
    ids = ids.to_numpy()[order]
    values = values.combine_chunks().take(order)
    bounds = run_bounds(ids)
    group_indices = pc.index_in(
        texts["doc_id"].combine_chunks(), pa.array(ids[bounds[:-1]])
    )
    return pa.ListArray.from_arrays(bounds, values).take(group_indices)


def _extract_blocks(
    texts: pa.Table, requests: pa.Table, window: int, block_windows: int
) -> pa.Table:
    """Return the words of the requested blocks. Blocks overlap so that each window fits in one."""
    blocks = _group_values_by_doc(texts, requests["source_id"], requests["block"])
    records = []
    sources = (
        texts.select(["doc_id", "text"]).append_column("blocks", blocks).drop_null()
    )
    for doc in sources.to_pylist():
        doc_words = doc["text"].encode().split()
        for block in doc["blocks"]:
            start = block * block_windows
            stop = start if block == _OWN_TEXT else start + block_windows + window - 1
            records.append((doc["doc_id"], block, b" ".join(doc_words[start:stop])))
    record_type = pa.struct(
        {"source_id": pa.int64(), "block": pa.int32(), "words": pa.string()}
    )
    return pa.Table.from_struct_array(pa.array(records, record_type))


def _deduplicate_batches(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        references = batch["reference"]
        texts = batch["text"]
        candidate_rows = np.flatnonzero(references.is_valid())
        spans = [[] for _ in range(len(batch))]
        replacements = []
        duplicate_spans = _find_duplicate_spans(
            texts.take(candidate_rows), references.take(candidate_rows), window
        )
        for row, (starts, stops) in zip(candidate_rows, duplicate_spans):
            spans[row] = list(zip(starts.tolist(), stops.tolist()))
            replacements.append(
                _remove_spans(texts[row].as_buffer().to_pybytes(), spans[row])
            )

        cleaned_texts = pc.replace_with_mask(
            texts, references.is_valid(), pa.array(replacements, texts.type)
        )
        columns = dict(zip(batch.column_names[:-1], batch.columns)) | {
            "text": cleaned_texts,
            "n_words": _count_words(texts),
            "n_removed": pa.array(
                [sum(stop - start for start, stop in row_spans) for row_spans in spans]
            ),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
        yield pa.record_batch(columns)


def _count_words(texts: pa.Array) -> np.ndarray:
    trimmed = pc.ascii_trim_whitespace(texts.fill_null(""))
    counts = (
        pc.ascii_split_whitespace(trimmed).value_lengths().to_numpy().astype(np.int64)
    )
    return counts * (pc.binary_length(trimmed).to_numpy() > 0)


def _find_duplicate_spans(
    texts: pa.Array, references: pa.ListArray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, yield the starts and stops of the spans covered by its long factors."""
    text = EncodedWords(pa.concat_arrays([texts, references.flatten()]))
    keys = _rolling_hashes(_hash_words(text), window)
    is_window_start = _window_start_mask(text, window)
    reference_offsets = text.offsets[
        len(texts) + sizes_to_offsets(references.value_lengths().to_numpy())
    ]
    for row, num_words in enumerate(text.counts[: len(texts)]):
        positions = np.concatenate(
            [
                np.arange(*offsets[row : row + 2])
                for offsets in (reference_offsets, text.offsets)
            ]
        )
        parser = _LempelZivParser(
            text.codes[positions], keys[positions], is_window_start[positions], window
        )
        doc_start = len(positions) - num_words
        starts, stops = (
            np.array(list(parser.long_factors(doc_start)), np.int64).reshape(-1, 2).T
        )
        yield find_true_runs(
            _coverage_mask(starts - doc_start, stops - doc_start, num_words)
        )


class _LempelZivParser:
    """Greedy Lempel-Ziv parser for a document that follows its reference blocks in ``codes``.

    ``is_window_start`` marks the positions where a full window fits in one block or the document.
    """

    def __init__(
        self,
        codes: np.ndarray,
        keys: np.ndarray,
        is_window_start: np.ndarray,
        window: int,
    ) -> None:
        self.codes = codes
        self.keys = keys
        self.window = window
        self.block_ends = find_true_runs(is_window_start)[1] + window - 1
        starts = np.flatnonzero(is_window_start)
        self.by_key = starts[np.argsort(keys[starts], kind="stable")]
        self.sorted_keys = keys[self.by_key]
        self.seeds = np.sort(
            self.by_key[1:][self.sorted_keys[1:] == self.sorted_keys[:-1]]
        )

    def long_factors(self, pos: int) -> Iterator[tuple[int, int]]:
        """Yield factors of at least a window from ``pos`` on, and matches crossing their ends."""
        while (seed_index := np.searchsorted(self.seeds, pos)) < len(self.seeds):
            start = self.seeds[seed_index]
            stop = start + self._match(start)
            pos = max(stop, start + 1)
            yield start, stop
            # Greedy parsing skips windows that start inside a factor and end beyond it. The last
            # such window with a match covers the remaining words of all the others.
            crossing_bounds = np.searchsorted(
                self.seeds, [max(start, stop - self.window) + 1, stop]
            )
            for candidate in self.seeds[slice(*crossing_bounds)][::-1]:
                if length := self._match(candidate):
                    yield candidate, candidate + length
                    break

    def _match(self, pos: int) -> int:
        """Return the match length at the first earlier copy of the window at ``pos``, or 0."""
        rank = np.searchsorted(self.sorted_keys, self.keys[pos])
        while (source := self.by_key[rank]) != pos:
            block_end = self.block_ends[
                np.searchsorted(self.block_ends, source, "right")
            ]
            length = self._common_words(
                source, pos, min(block_end - source, len(self.codes) - pos)
            )
            if length >= self.window:
                return length
            rank += 1
        return 0

    def _common_words(self, source: int, pos: int, limit: int) -> int:
        source_codes = self.codes[source:]
        target_codes = self.codes[pos:]
        matched = 0
        while matched < limit:
            stop = min(2 * matched + 256, limit)
            mismatches = source_codes[matched:stop] != target_codes[matched:stop]
            if mismatches.any():
                return matched + int(mismatches.argmax())
            matched = stop
        return matched


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word spans, keeping the whitespace from the side of each span with more newlines."""
    byte_values = np.frombuffer(text, np.uint8)
    starts, stops = find_true_runs(
        (byte_values != 32) & ((byte_values < 9) | (byte_values > 13))
    )
    parts, pos = [], 0
    for span_start, span_stop in spans:
        next_pos = starts[span_stop] if span_stop < len(starts) else len(text)
        if span_start > 0:
            parts.append(text[pos : stops[span_start - 1]])
            if span_stop < len(starts):
                gaps = (
                    text[stops[span_start - 1] : starts[span_start]],
                    text[stops[span_stop - 1] : next_pos],
                )
                parts.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        pos = next_pos
    return b"".join([*parts, text[pos:]])
