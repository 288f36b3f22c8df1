"""Load a SentencePiece vocabulary and match its pieces in text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from panelsmith.llm import arrays


class Vocabulary(NamedTuple):
    """Piece bytes and log probabilities by id, plus the text piece ids and byte fallback ids."""

    surfaces: pa.Array
    log_probs: np.ndarray
    text_ids: list[int]
    byte_ids: np.ndarray

    @staticmethod
    def read(model_file: str) -> "Vocabulary":
        """Load a model with byte fallback. BPE models only store ranks, so Zipf's law is used."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = list(range(len(model)))
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                "Without byte fallback, a model cannot encode every text losslessly"
            )
        non_text_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = [i for i in ids if not any(check(i) for check in non_text_checks)]
        surfaces = {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in text_ids
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        log_probs = np.array(model.get_score(ids))
        if (log_probs == log_probs.round()).all():
            zipf_weights = 1 / np.arange(1, len(text_ids) + 1)
            log_probs[text_ids] = np.log(zipf_weights / zipf_weights.sum())
        surface_array = pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary())
        return Vocabulary(
            surface_array, log_probs, text_ids, np.array(byte_ids, np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))
        )
        data, bounds = arrays.byte_view(
            self.surfaces.take(pc.if_else(in_vocabulary, ids, None))
        )
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = arrays.to_binary_array(
            data, bounds[arrays.sizes_to_offsets(sizes)]
        ).to_pylist()
        stripped = pa.array([text.removeprefix(b" ") for text in texts], pa.binary())
        return pc.if_else(id_lists.is_valid(), stripped, None)


class PieceTrie:
    """A byte-level trie of a vocabulary's pieces."""

    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces.to_pylist()
        self.byte_ids = vocabulary.byte_ids
        self.sizes = np.array([len(surface) for surface in surfaces], np.int32)
        self.is_character = np.array(
            [len(s.decode(errors="ignore")) == 1 for s in surfaces]
        )
        piece_to_id = {surfaces[i]: i for i in vocabulary.text_ids}
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.child = np.zeros(256 * len(node_ids), np.min_scalar_type(len(node_ids)))
        self.child[[256 * node_ids[p[:-1]] + p[-1] for p in prefixes[1:]]] = range(
            1, len(node_ids)
        )
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = True

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the split offsets: text boundaries and byte boundaries that no piece can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def edges(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece match, with byte fallback for unknown characters."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        matches, depth = [(starts[:0], nodes[:0])], 0
        while len(starts):
            nodes = self.child[256 * nodes + data[starts + depth]].astype(np.int32)
            depth = depth + 1
            piece_ids = self.piece_at[nodes]
            matches.append((starts[piece_ids >= 0], piece_ids[piece_ids >= 0]))
            is_active = (nodes > 0) & (max_lengths[starts] > depth)
            starts = starts[is_active]
            nodes = nodes[is_active]
        starts, piece_ids = map(np.concatenate, zip(*reversed(matches)))
        is_char = self.is_character[piece_ids]
        is_unknown = np.ones(len(data), bool)
        is_unknown[
            arrays.concat_ranges(starts[is_char], self.sizes[piece_ids[is_char]])
        ] = False
        unknown_positions = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown_positions), np.append(
            piece_ids, self.byte_ids[data[unknown_positions]]
        )
