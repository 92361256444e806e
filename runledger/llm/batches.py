"""Utilities for processing Arrow batches inside tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterable[pa.RecordBatch]
SLICE_BYTES = 5 << 20
MEMO_BYTES, MEMO_SLOTS = 40 << 20, 1 << 22
_WORD_BYTES = 1 << 17


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the final end index."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integers of every ``[start, stop)`` range into one array."""
    offsets = sizes_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets (see ``sizes_to_offsets``)."""
    strings = strings.cast(pa.large_binary())
    strings = (
        strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else strings
    )
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_by_bytes(strings: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of about ``size`` bytes each. Individual strings are never split."""
    byte_lengths = pc.binary_length(strings).fill_null(0).to_numpy()
    return pairwise(run_bounds(sizes_to_offsets(byte_lengths)[:-1] // size).tolist())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that each hold a few megabytes of ``text``."""
    for batch in batches:
        for start, stop in split_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[start:stop]
            # Arrow would otherwise retain its peak allocation for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` without splitting groups; yield each batch and group bounds.

    Unlike a grouped map, this yields many small groups at once. The caller must limit group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        bounds = run_bounds(
            *(combined[key].to_numpy(zero_copy_only=False) for key in keys)
        )
        if len(bounds) > 2:
            yield combined[: bounds[-2]], bounds[:-1]
        pending = [combined[bounds[-2] :]]
    for combined in pending:
        yield combined, np.array([0, len(combined)])


class EncodedWords:
    """The words of several texts, dictionary-encoded as ``codes`` into a shared ``vocabulary``.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_words = word_lists.flatten()
        non_empty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.filter(non_empty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = sizes_to_offsets(non_empty)[
            sizes_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def gather_token_ids(
    vocab_token_ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build each text's token ids from those of its vocabulary, using the ``EncodedWords`` layout."""
    word_token_ids = vocab_token_ids.take(codes)
    return pa.ListArray.from_arrays(
        word_token_ids.offsets.take(offsets), word_token_ids.values
    )


class WordTokenCache:
    """Memoises a word-to-token-ids function so that most words are tokenised only once.

    Words are looked up by hash and compared with the stored word, so a collision is a cache miss.
    A full cache accepts no new entries; frequent words are already cached by then.
    """

    def __init__(self, tokenise: Callable[[pa.Array], pa.ListArray]) -> None:
        self.tokenise = tokenise
        self.words = pa.array([""])
        self.ids = pa.array([[]], pa.list_(pa.int32()))
        self.rows = np.zeros(MEMO_SLOTS, np.int32)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        slots = hash_strings(words) % len(self.rows)
        cache_rows = self.rows[slots]
        misses = np.flatnonzero(pc.not_equal(self.words.take(cache_rows), words))
        new_words = words.take(misses).cast(self.words.type)
        new_ids = [
            self.tokenise(new_words[a:b])
            for a, b in split_by_bytes(new_words, _WORD_BYTES)
        ]
        token_ids = pa.concat_arrays([self.ids.take(cache_rows), *new_ids])
        if self.words.nbytes + self.ids.nbytes < MEMO_BYTES:
            self.rows[slots[misses]] = len(self.words) + np.arange(len(misses))
            self.words = pa.concat_arrays([self.words, new_words])
            self.ids = pa.concat_arrays([self.ids, *new_ids])
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return token_ids.take(indices)


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that builds a value once per Python worker and then reuses it.

    Workers keep their copy of a broadcast across tasks, so an empty one acts as a local cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_build() -> T:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_build
