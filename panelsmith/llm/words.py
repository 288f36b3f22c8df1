"""Tokenization and character-level hashing on Arrow and NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelsmith.llm import arrays

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZE_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_PUNCTUATION = r"\pP"
# Matches scripts written without spaces, in chunks of roughly their typical word length.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}ー]{1,2}|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]{1,4}"


class Words(NamedTuple):
    """Tokenized texts, stored as concatenated ``vocabulary`` indexes with per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word ids of one text."""
        return self.ids[self.bounds[text_index] : self.bounds[text_index + 1]]

    def where(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask over the vocabulary."""
        token_mask = vocabulary_mask[self.ids]
        return Words(
            self.vocabulary,
            self.ids[token_mask],
            arrays.sizes_to_offsets(token_mask)[self.bounds],
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalization."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = token_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    )
    return words.where(pc.binary_length(words.vocabulary).to_numpy() > 0)


def split_words(texts: pa.Array) -> Words:
    """Lowercase and tokenize on whitespace and punctuation. Unspaced scripts yield short chunks."""
    data, offsets = arrays.byte_view(texts)
    normalized_bytes = np.frombuffer(
        data.tobytes().translate(_NORMALIZE_TABLE), np.uint8
    )
    normalized = arrays.to_binary_array(normalized_bytes, offsets).cast(pa.string())
    # Skip the regex if all non-ASCII characters are in U+00C0 to U+033F, the most common letters.
    if ((normalized_bytes == 0xC2) | (normalized_bytes > 0xCC)).any():
        normalized = pc.replace_substring_regex(
            normalized, f"{_PUNCTUATION}|({_UNSPACED_SCRIPT_PATTERN})", r" \1 "
        )
    token_lists = pc.utf8_split_whitespace(normalized)
    encoded = token_lists.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(encoded.dictionary)
    words = Words(
        vocabulary, encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    )
    return words.where(pc.binary_length(vocabulary).to_numpy() > 0)


class CharSequence:
    """The concatenated code points of words, each padded with a leading and a trailing space."""

    def __init__(self, words: pa.Array):
        padded = pc.binary_join_element_wise(" ", words, " ", "")
        text = arrays.byte_view(padded)[0].tobytes().decode()
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.sizes = pc.utf8_length(padded).to_numpy()
        self.starts = arrays.sizes_to_offsets(self.sizes)[:-1]
        self.offsets = arrays.concat_ranges(
            np.zeros_like(self.starts), self.sizes
        ).astype(np.uint32)

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Hash the 1- to ``max_n``-grams ending at each character, truncated at the word start."""
        hashes = [_mix_hash(self.codes)]
        for lag in range(1, max_n):
            hashes.append(
                _mix_hash(hashes[-1] + np.roll(self.codes, lag) * (self.offsets >= lag))
            )
        return hashes

    def prefixes(self) -> np.ndarray:
        """Hash the prefix ending at each character. The trailing space gets the whole-word hash."""
        char_hashes = _mix_hash(_mix_hash(self.offsets) + self.codes)
        prefix_sums = np.cumsum(char_hashes, dtype=np.uint32)
        return _mix_hash(prefix_sums - np.repeat(prefix_sums[self.starts], self.sizes))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values + 1) * 0x9E3779B1
    return values ^ values >> 15
