"""SentencePiece tokenisation as Viterbi (max-plus) decoding over a lattice of vocabulary pieces.

Each edge is a piece at a position in the text. For a unigram model, the edge weight is the piece's
score. A BPE encoding is the unique path in which every adjacent pair stays unmerged when encoded
on its own (Berglund and van der Merwe, 2023), so the weight is 0 if an edge forms such a pair with
its predecessor and minus infinity otherwise. In both cases the best path matches SentencePiece.
"""

from collections.abc import Iterator
from itertools import pairwise
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from runledger.llm.batches import sizes_to_offsets, run_bounds
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPACE_MARKER = "▁"
# Sentinel character that appears in no piece, so no edge can span it.
BARRIER = "￿"
# Field numbers and enum values from sentencepiece_model.proto.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2
# Appended to a serialised model to disable the character map, dummy prefix and whitespace removal.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"
_PAIR_SLOTS = 2_097_143


class Lattice:
    """A trie of a SentencePiece model's vocabulary, plus the data needed to score lattice edges."""

    def __init__(self, model_proto: bytes) -> None:
        model_type = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(model_proto))[_TRAINER_SPEC]
            )
        ).get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models have a lattice")
        self.is_bpe = model_type == _BPE
        self.plain = processor = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISATION
        )
        self.unknown = processor.unk_id()
        ids = list(range(len(processor)))
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        is_normal = ~np.any([is_special(ids) for is_special in special_checks], axis=0)
        self.pieces = [
            piece * keep
            for piece, keep in zip(processor.id_to_piece(ids), is_normal.tolist())
        ]
        self.lengths = np.array([max(len(piece), 1) for piece in self.pieces])
        self.scores = np.array(processor.get_score(ids))
        self.scores[self.unknown] = self.scores[is_normal].min() - 10
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        self.joints = {
            "".join(pair) for piece in self.pieces for pair in pairwise(piece)
        }

        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.arcs = pd.Index(
            [-1] + [node_ids[p[:-1]] << 21 | ord(p[-1]) for p in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = ids
        self.known_pairs = np.full(_PAIR_SLOTS, -1)

    def best_paths(self, strings: pa.Array) -> pa.ListArray:
        """Encode normalised strings as token ids with one batched forward pass and backtrace.

        Every path passes through any position that no edge spans. The segments between these
        positions are therefore independent, and each step advances all of them by one character.
        """
        offsets = sizes_to_offsets(pc.utf8_length(strings).to_numpy())
        code_points = _to_code_points("".join(strings.to_pylist()))
        start, end, piece_ids = self._edges(
            code_points, np.repeat(offsets[1:], np.diff(offsets))
        )
        max_end = np.zeros(len(code_points) + 1, np.int64)
        np.maximum.at(max_end, start + 1, end)
        segment_bounds = np.flatnonzero(
            np.maximum.accumulate(max_end) == np.arange(len(max_end))
        )
        steps = start - np.repeat(segment_bounds[:-1], np.diff(segment_bounds))[start]
        step_order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )

        best_score = np.full(len(max_end), -np.inf)
        last_piece = np.full(len(max_end), self.unknown)
        for first, stop in pairwise(run_bounds(steps[step_order])):
            edges = step_order[first:stop]
            if first == 0:
                scores = self._weights(
                    np.full(len(edges), self.unknown), piece_ids[edges]
                )
            else:
                starts = start[edges]
                scores = best_score[starts] + self._weights(
                    last_piece[starts], piece_ids[edges]
                )
            improved = scores > best_score[end[edges]]
            edges = edges[improved]
            best_score[end[edges]], last_piece[end[edges]] = (
                scores[improved],
                piece_ids[edges],
            )

        is_piece_end = np.zeros(len(max_end), bool)
        starts = segment_bounds[:-1]
        positions = segment_bounds[1:]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - self.lengths[last_piece[positions]]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        return self._spell(last_piece[1:], is_piece_end[1:], code_points, offsets)

    def transfer(
        self, text: str, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the transfer matrix of ``text[low:high]`` and its entry and exit states' ends.

        The states at a boundary are the edges covering the preceding character, so ``text`` must
        extend one piece length past both boundaries. Cell ``[i, j]`` is the score of the best path
        from entry ``i`` through exit ``j``. Text between two guaranteed token boundaries adds the
        same constant to every cell, so it is skipped.
        """

        def iter_split_points(positions: range) -> Iterator[int]:
            return (
                pos for pos in positions if text[pos - 1 : pos + 1] not in self.joints
            )

        first_split = next(iter_split_points(range(low, high)), low)
        last_split = next(iter_split_points(range(first_split, high)[::-1]), low)
        num_skipped = max(last_split - first_split - 1, 0)
        if num_skipped:
            text, high = (
                text[:first_split] + BARRIER + text[last_split:],
                high - num_skipped,
            )

        start, end, piece_ids = self._edges(
            _to_code_points(text), np.full(len(text), len(text))
        )
        start, end, piece_ids = np.stack([start, end, piece_ids])[
            :, np.lexsort([end, start])
        ]
        entries, exits = (
            np.flatnonzero((start < pos) & (pos <= end)) for pos in (low, high)
        )
        best_score = np.full((len(text) + 1, len(entries)), -np.inf)
        last_piece = np.full(best_score.shape, self.unknown, np.int32)
        best_score[end[entries], range(len(entries))] = 0
        last_piece[end[entries], range(len(entries))] = piece_ids[entries]

        def score_paths(edges: np.ndarray) -> np.ndarray:
            pairs = np.broadcast_arrays(
                last_piece[start[edges]], piece_ids[edges, None]
            )
            return best_score[start[edges]] + self._weights(*pairs)

        for first, stop in pairwise(np.searchsorted(start, range(low, high + 1))):
            scores = score_paths(np.arange(first, stop))
            ends = end[first:stop]
            last_piece[ends] = np.where(
                scores > best_score[ends], piece_ids[first:stop, None], last_piece[ends]
            )
            best_score[ends] = np.maximum(scores, best_score[ends])
        return score_paths(exits).T, end[entries], end[exits] + num_skipped

    def _edges(
        self, code_points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece that ends within its limit.

        A character with no single-character piece gets an edge with the unknown id.
        """
        starts = np.arange(len(code_points))
        nodes = self.arcs.get_indexer(code_points)
        char_ids = np.where(nodes < 0, -1, self.piece_at[nodes])
        edges = [(starts, starts + 1, np.where(char_ids < 0, self.unknown, char_ids))]
        while len(starts):
            length = len(edges)
            active = (nodes > 0) & (starts + length < limits[starts])
            starts = starts[active]
            nodes = self.arcs.get_indexer(
                nodes[active] << 21 | code_points[starts + length]
            )
            is_piece = (nodes > 0) & (self.piece_at[nodes] >= 0)
            edges.append(
                (
                    starts[is_piece],
                    starts[is_piece] + length + 1,
                    self.piece_at[nodes[is_piece]],
                )
            )
        return tuple(map(np.concatenate, zip(*edges)))

    def _weights(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if not self.is_bpe:
            return self.scores[piece_ids]
        # Direct-mapped cache: each slot holds one pair key, with the low bit set if it stays unmerged.
        pair_keys = previous_ids.astype(np.int64) * len(self.pieces) + piece_ids
        cache_entries = self.known_pairs[pair_keys % _PAIR_SLOTS]
        is_miss = cache_entries >> 1 != pair_keys
        if is_miss.any():
            missing_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = missing_keys << 1 | self._stay_apart(
                *np.divmod(missing_keys, len(self.pieces))
            )
            self.known_pairs[missing_keys % _PAIR_SLOTS] = new_entries
            cache_entries[is_miss] = new_entries[inverse]
        return np.where(cache_entries & 1, 0, -np.inf)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = list(zip(left_ids.tolist(), right_ids.tolist()))
        pair_texts = [self.pieces[a] + self.pieces[b] for a, b in pairs]
        unmerged_ids = (
            [piece_id for piece_id in pair if piece_id != self.unknown]
            for pair in pairs
        )
        return np.fromiter(
            map(eq, self.plain.encode(pair_texts, num_threads=1), unmerged_ids), bool
        )

    def _spell(
        self,
        piece_ids: np.ndarray,
        is_piece_end: np.ndarray,
        code_points: np.ndarray,
        char_offsets: np.ndarray,
    ) -> pa.ListArray:
        """Return each string's token ids, with byte fallback for unknown characters if supported."""
        is_fallback = (
            is_piece_end
            & (piece_ids == self.unknown)
            & (self.byte_ids[0] != self.unknown)
        )
        token_counts = is_piece_end.astype(np.int64)
        token_counts[is_fallback] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[is_fallback]
        )
        ids = np.repeat(piece_ids, token_counts)
        utf8_bytes = "".join(map(chr, code_points[is_fallback])).encode()
        ids[np.repeat(is_fallback, token_counts)] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        token_offsets = sizes_to_offsets(token_counts)[char_offsets]
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids.astype(np.int32)
        )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        pos += 1
        byte = message[pos - 1]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
