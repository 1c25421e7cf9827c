"""Word tokenization for text batches. Words are dictionary-encoded, so each is processed only once per batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.llm.arrays import (
    GOLDEN,
    sizes_to_offsets,
    flat_bytes,
    hash_strings,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
)

TERM_SEPARATOR = r"[^\pL\pM\pN]+"
# Scripts written without spaces, where each character is treated as a term.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: text `i` consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, one integer per vocabulary entry, over the words of each text."""
        return list_sums(vocab_values[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flat-map each text's words, given one list per vocabulary entry. Return the values and per-text offsets."""
        sizes = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.bounds],
        )

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Return the texts with each vocabulary entry mapped to its replacement of zero or more words."""
        replacement_words = split_words(replacements)
        return Words(
            replacement_words.vocabulary,
            *self.expand(replacement_words.codes, replacement_words.bounds)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_non_empty].astype(np.int64),
        sizes_to_offsets(is_non_empty)[offsets],
    )


def as_terms(words: pa.Array, separator: str = TERM_SEPARATOR) -> pa.Array:
    """Normalize each word to space-separated terms. Terms are lowercase sequences of letters and digits."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), separator, " ")
    needs_three_bytes = flat_bytes(normalized)[0].max(initial=0) >= 0xE0
    return (
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPTS, r" \0 ")
        if needs_three_bytes
        else normalized
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into normalized terms, ignoring differences in case, punctuation and whitespace."""
    words = split_words(texts)
    return words.rewritten(as_terms(words.vocabulary))


def word_starts(texts: pa.Array) -> np.ndarray:
    """Return the character offset of each word from `split_words` within its text."""
    data, byte_offsets = flat_bytes(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[byte_offsets] = True
    byte_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    text_char_offsets = (
        byte_offsets - np.searchsorted(continuation_idx, byte_offsets)
    )[parent_indices(np.diff(np.searchsorted(byte_starts, byte_offsets)))]
    return (
        byte_starts - np.searchsorted(continuation_idx, byte_starts) - text_char_offsets
    )


def shingle_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of `shingle_size` words within each span of `hashes`. Return the hashes and per-span offsets.

    A shorter span produces one shingle, and an empty span produces none.
    """
    counts = np.where(sizes > 0, np.maximum(sizes - shingle_size + 1, 1), 0)
    shingle_starts = concat_ranges(starts, counts)
    span_lengths = np.repeat(sizes, counts)
    shingles = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN + hashes.take(
            shingle_starts + offset, mode="clip"
        ) * (offset < span_lengths)
    return mix64(shingles), sizes_to_offsets(counts)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened Unicode code points of `strings` and the per-string offsets."""
    joined = flat_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def character_ngrams(
    terms: pa.Array, orders: range, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pad terms with a space on each side and yield term indices and `hash_bits`-bit n-gram hashes for each order."""
    chars, offsets = code_points(
        pc.binary_join_element_wise(" ", terms.cast(pa.string()), " ", "")
    )
    term_idx = parent_indices(np.diff(offsets))
    hashes = np.zeros(len(chars) + 1, np.uint64)
    for order in range(1, orders.stop):
        hashes = (hashes[:-1] + chars[order - 1 :]) * GOLDEN
        if order in orders:
            within_term = term_idx[: len(hashes)] == term_idx[order - 1 :]
            yield term_idx[order - 1 :][within_term], (
                hashes[within_term] >> (64 - hash_bits)
            ).view(np.int64)
