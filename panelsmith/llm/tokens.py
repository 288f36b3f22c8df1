"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from panelsmith.llm import arrays
from panelsmith.llm.tables import sanitize_utf8

# Pipeline steps and regexes of lowercasing tokenizers with an end-of-word suffix. These tokenizers
# encode each word independently of its context.
_WORD_LEVEL_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_WORD_PATTERNS = [r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]

_PLAIN_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_BYTES_PER_VOCABULARY = 32 << 20
_BATCH_BYTES = 1 << 20
_BYTES_PER_CALL = 2048


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize documents, returning ``doc_id, piece, start, length`` and ``ids`` for each piece.

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``max_length`` are split. ``ids`` holds packed little-endian uint32 values. Duplicate
    rows and rows with null ids are encoded normally. Other columns are ignored, and empty input
    gives an empty result.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            row_offset = 0
            for ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_offset:], ids, offsets, max_length, end_id
                )
                row_offset += len(offsets) - 1

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return texts.mapInArrow(
        encode_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """A tokenizer wrapper that encodes each distinct word only once, if the config allows it."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = _supports_word_level_encoding(json.loads(tokenizer_json))
        if self.by_word:
            # Fast path: lowercase alphabetic words need no normalization or splitting.
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(False, use_regex=False)
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[
                [i for token, i in vocabulary.items() if token.endswith("</w>")]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each batch of texts."""
        for chunk in arrays.text_batch_slices(texts, _BYTES_PER_VOCABULARY):
            if self.by_word:
                yield from self._encode_by_word(texts[chunk])
            else:
                for batch_slice in arrays.text_batch_slices(texts[chunk], _BATCH_BYTES):
                    data, offsets = arrays.byte_view(
                        self._encode_whole(texts[chunk][batch_slice])
                    )
                    yield data.view("<u4"), offsets // 4

    def _encode_by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        word_offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        encoded = self._encode_words(words.dictionary)
        for batch_slice in arrays.text_batch_slices(texts, _BATCH_BYTES):
            batch_offsets = word_offsets[batch_slice.start : batch_slice.stop + 1]
            data, offsets = arrays.byte_view(
                encoded.take(words.indices[batch_offsets[0] : batch_offsets[-1]])
            )
            yield data.view("<u4"), offsets[batch_offsets - batch_offsets[0]] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as its alphabetic stem, if it has one, followed by the remainder."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, ".,")), None)
        last_chars = pc.utf8_slice_codeunits(words, -1)
        remainders = pc.if_else(
            is_plain, pc.if_else(pc.utf8_is_alpha(last_chars), "", last_chars), words
        )
        stems = stems.dictionary_encode()
        remainders = remainders.dictionary_encode()
        return pc.binary_join_element_wise(
            self._encode_plain(stems.dictionary).take(stems.indices).fill_null(b""),
            self._encode_rests(remainders.dictionary).take(remainders.indices),
            pa.scalar(b"", pa.large_binary()),
        )

    def _encode_plain(self, stems: pa.Array) -> pa.Array:
        encode = partial(self.merger.encode_batch_fast, is_pretokenized=True)
        batch_ids = (encode([batch])[0].ids for batch in _batch_words(stems))
        ids = np.fromiter(chain.from_iterable(batch_ids), "<u4")
        offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)
        return arrays.to_binary_array(ids.view(np.uint8), 4 * offsets)

    def _encode_rests(self, remainders: pa.Array) -> pa.Array:
        ids, sizes = [], []
        for batch in _batch_words(remainders):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        offsets = arrays.sizes_to_offsets(np.concatenate(sizes))
        return arrays.to_binary_array(np.concatenate(ids).view(np.uint8), 4 * offsets)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(enc.ids, "<u4").tobytes() for enc in encodings], pa.large_binary()
        )


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    """Yield words in batches of a few kilobytes, the size at which the tokenizer is fastest."""
    for batch_slice in arrays.text_batch_slices(words, _BYTES_PER_CALL):
        yield words[batch_slice].to_numpy(zero_copy_only=False).tolist()


def _supports_word_level_encoding(config: dict) -> bool:
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    return (
        [step["type"] for step in steps] == _WORD_LEVEL_STEPS
        and [step["pattern"].get("Regex") for step in steps if "pattern" in step]
        == _WORD_PATTERNS
        and config["model"].get("end_of_word_suffix") == "</w>"
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // max_length)
    rows = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(max_length, sizes[rows] - piece_indices * max_length)
    packed_ids = arrays.to_binary_array(
        ids.view(np.uint8), 4 * arrays.sizes_to_offsets(lengths)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": packed_ids.cast(pa.binary()),
        }
    )
