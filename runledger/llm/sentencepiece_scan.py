"""SentencePiece encoding with a max-plus parallel scan, and decoding.

A long document is split into chunks at fixed offsets, mid-word if necessary, and the chunks are
distributed across the cluster. Each chunk yields a small transfer matrix with the best path score
for every pair of entry and exit states. A tree reduction of these matrices under the max-plus
product gives the state of the best path at every chunk boundary. Each chunk is then backtraced
independently. A single-chunk document has one state at each end, so it is backtraced without a
shuffle.
"""

import json
from collections.abc import Callable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    flatten,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from runledger.llm.batches import (
    Batches,
    WordTokenCache,
    sizes_to_offsets,
    cache_per_worker,
    gather_token_ids,
    slice_text_batches,
)
from runledger.llm.frames import let, select_texts
from runledger.llm.lattice import BARRIER, SPACE_MARKER, Lattice
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_CHARS = 16_384
_DOCUMENT_SCHEMA = "doc_id long, text_sha256 string, ids array<int>"
_CHUNK = "text_sha256 string, chunk int"
_SPAN = "low int, high int"
_TRANSFER_SCHEMA = "matrix array<double>, entries array<int>, exits array<int>"


def encode(
    docs: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize each input row, returning its ``doc_id``, ``text_sha256`` and token ``ids``.

    For a BPE model the ids match SentencePiece's, regardless of ``chunk_chars``. For a unigram
    model they form a best-scoring path, but ties may be broken differently. Without byte fallback
    each unknown character produces one unknown id. User-defined symbols get no precedence.

    A null or empty text has no tokens. Document ids may be null or duplicated; duplicates of a long
    text are encoded only once.
    """
    model_proto = Path(model_file).read_bytes()
    if chunk_chars <= _max_piece_length(
        SentencePieceProcessor(model_proto=model_proto)
    ):
        raise ValueError("a chunk must be longer than the longest piece")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_proto)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _ChunkEncoder(broadcast_model.value, chunk_chars)
    )

    def run_step(
        df: DataFrame, method: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                method(get_encoder(), batch) for batch in slice_text_batches(batches)
            )

        return df.mapInArrow(map_batches, schema)

    texts = select_texts(docs).withColumn("text_sha256", sha2("text", 256))
    # Check the byte length first: it rules out most texts without having to count characters.
    is_long = (octet_length("text") > chunk_chars) & (length("text") > chunk_chars)
    encoded_short = run_step(
        texts.filter(~is_long), _ChunkEncoder.whole, _DOCUMENT_SCHEMA
    )

    chunks = run_step(
        texts.filter(is_long), _ChunkEncoder.cut, f"{_CHUNK}, text string, {_SPAN}"
    ).distinct()
    chunks = run_step(
        chunks, _ChunkEncoder.weigh, f"{_CHUNK}, text string, {_TRANSFER_SCHEMA}"
    )
    chunks = materialize(chunks, "chunks")
    spans = (
        chunks.drop("text")
        .groupBy("text_sha256")
        .applyInArrow(_resolve_chunk_boundaries, f"{_CHUNK}, {_SPAN}")
    )

    segments = chunks.join(spans, ["text_sha256", "chunk"])
    segments = segments.selectExpr(
        "text_sha256", "chunk", "substr(text, low + 1, high - low) AS text"
    )
    chunks_by_text = run_step(
        segments, _ChunkEncoder.backtrace, f"{_CHUNK}, ids array<int>"
    ).groupBy("text_sha256")
    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    encoded_long = materialize(
        chunks_by_text.agg(flatten(sorted_chunks["ids"]).alias("ids")), "long-documents"
    )
    return encoded_short.unionByName(
        texts.filter(is_long).drop("text").join(encoded_long, "text_sha256")
    )


def decode(ids: Column, model_file: str) -> Column:
    """Decode an array of token ids to text using built-in expressions. Null input returns null.

    Control and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become U+FFFD. A text
    round-trips unless the model normalised it or it contained the space marker U+2581 itself.
    """
    model = SentencePieceProcessor(model_file=model_file)

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        is_special = model.is_control(piece_id) or model.is_unknown(piece_id)
        return (
            model.decode([piece_id]) if is_special else piece.replace(SPACE_MARKER, " ")
        ).encode()

    # A byte piece may not be valid UTF-8 on its own, so concatenate as Latin-1, then read as UTF-8.
    pieces_json = json.dumps(
        [piece_to_bytes(piece_id).decode("latin-1") for piece_id in range(len(model))]
    )
    piece_lookup = from_json(lit(pieces_json), "array<string>")
    latin1_text = array_join(
        transform(ids, lambda piece_id: get(piece_lookup, piece_id)), ""
    )
    text = make_valid_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string"))

    def strip_dummy_prefix(text: Column) -> Column:
        has_prefix = text.startswith(" ") & ~text.startswith(
            model.decode([model.unk_id()])
        )
        return when(has_prefix, substr(text, lit(2))).otherwise(text)

    return let(text, strip_dummy_prefix) if model.normalize("a") != "a" else text


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the associative max-plus matrix product: max replaces sum, sum replaces product."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the states of the best path before, between and after a chain of transfer matrices.

    The up-sweep multiplies adjacent matrices level by level. The down-sweep splits each product at
    the intermediate state that maximises its score.
    """
    levels = [matrices]
    while len(level := levels[-1]) > 1:
        levels.append(
            [reduce(max_plus, level[i : i + 2]) for i in range(0, len(level), 2)]
        )
    states = [0, 0]
    for level in reversed(levels[:-1]):
        level_states = states[:1]
        for i, entry_state, exit_state in zip(
            range(0, len(level), 2), states, states[1:]
        ):
            if i + 1 < len(level):
                level_states.append(
                    int(np.argmax(level[i][entry_state] + level[i + 1][:, exit_state]))
                )
            level_states.append(exit_state)
        states = level_states
    return states


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return the text span that the best path assigns to each chunk of one document."""
    chunks = chunks.sort_by("chunk")
    entries, exits, flat_matrices = (
        chunks[name].to_pylist() for name in ("entries", "exits", "matrix")
    )
    states = boundary_states(
        [
            np.reshape(flat, (len(positions), -1))
            for flat, positions in zip(flat_matrices, entries)
        ]
    )
    low = pa.array(
        [positions[state] for positions, state in zip(entries, states)], pa.int32()
    )
    high = pa.array(
        [positions[state] for positions, state in zip(exits, states[1:])], pa.int32()
    )
    chunk_keys = chunks.select(["text_sha256", "chunk"])
    return chunk_keys.append_column("low", low).append_column("high", high)


def _max_piece_length(model: SentencePieceProcessor) -> int:
    return max(map(len, model.id_to_piece(list(range(len(model))))))


class _ChunkEncoder:
    """Executor-side encoding steps, each mapping one record batch to another."""

    def __init__(self, model_proto: bytes, chunk_chars: int) -> None:
        self.normalise = SentencePieceProcessor(model_proto=model_proto).normalize
        self.lattice = Lattice(model_proto)
        self.memo = WordTokenCache(self.lattice.best_paths)
        self.chunk_chars = chunk_chars
        self.marks_start_words = not any(
            second == SPACE_MARKER != first for first, second in self.lattice.joints
        )

    def whole(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Encode documents that fit in a single chunk."""
        ids = self._ids([self.normalise(text) for text in docs["text"].to_pylist()])
        return docs.drop_columns("text").append_column("ids", ids)

    def cut(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split texts into chunks ``text[low:high]``, with context for pieces crossing the ends."""
        context_chars = int(self.lattice.lengths.max())
        chunks = []
        for doc in docs.to_pylist():
            text = BARRIER + self.normalise(doc["text"]) + BARRIER
            for chunk_index, low in enumerate(range(1, len(text), self.chunk_chars)):
                offset = max(low - context_chars, 0)
                high = min(low + self.chunk_chars, len(text))
                chunk_text = text[offset : high + context_chars]
                chunks.append(
                    (
                        doc["text_sha256"],
                        chunk_index,
                        chunk_text,
                        low - offset,
                        high - offset,
                    )
                )
        text, int_type = docs["text"].type, pa.int32()
        schema = {
            "text_sha256": text,
            "chunk": int_type,
            "text": text,
            "low": int_type,
            "high": int_type,
        }
        return pa.record_batch(list(zip(*chunks)), schema=pa.schema(schema))

    def weigh(self, chunks: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each chunk's transfer matrix and the split position of each of its states."""
        transfers = []
        for chunk in chunks.to_pylist():
            matrix, entries, exits = self.lattice.transfer(
                chunk["text"], chunk["low"], chunk["high"]
            )
            has_closing_barrier = chunk["high"] == len(chunk["text"])
            transfers.append((matrix.ravel(), entries, exits - has_closing_barrier))
        positions_type = pa.list_(pa.int32())
        types = {
            "matrix": pa.list_(pa.float64()),
            "entries": positions_type,
            "exits": positions_type,
        }
        chunks = chunks.drop_columns(["low", "high"])
        for (name, dtype), values in zip(types.items(), zip(*transfers)):
            chunks = chunks.append_column(
                name, pa.array([row.tolist() for row in values], dtype)
            )
        return chunks

    def backtrace(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Encode the text between the entry and exit positions of each chunk."""
        return segments.drop_columns("text").append_column(
            "ids", self._ids(segments["text"].to_pylist())
        )

    def _ids(self, normalised_texts: list[str]) -> pa.ListArray:
        """Return the token ids of the best path through each text.

        If no piece crosses into a space marker, texts are split into words and each distinct word
        is encoded once.
        """
        utf8_texts = [text.encode() for text in normalised_texts]
        data = b"".join(utf8_texts)
        row_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[row_offsets] = True
        if self.marks_start_words:
            byte_values = np.frombuffer(data, np.uint8)
            marker = SPACE_MARKER.encode()
            positions = np.flatnonzero(byte_values == marker[0])
            positions = positions[
                (byte_values[positions + 1] == marker[1])
                & (byte_values[positions + 2] == marker[2])
            ]
            is_word_start[positions[np.diff(positions, prepend=-1) != len(marker)]] = (
                True
            )
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        words = words.dictionary_encode()
        return gather_token_ids(
            self.memo(words.dictionary),
            words.indices,
            np.searchsorted(word_offsets, row_offsets),
        )
