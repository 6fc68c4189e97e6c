"""Tokenize a batch of texts into words and compute 64-bit word and n-gram fingerprints."""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelmill.llm import ragged

WHITESPACE = " \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Words up to this many bytes are hashed in vectorized 8-byte steps; longer ones are hashed individually.
SHORT_WORD_BYTES = 64
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each pair of values into an order-sensitive fingerprint."""
    return mix64(left * GOLDEN_GAMMA + right)


class WordSpans(NamedTuple):
    """Word spans for a batch of texts. Word `i` is `content[starts[i]:ends[i]]`; `bounds` holds per-text word offsets."""

    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def window_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `length`-word sliding window within a text, and the per-text bounds."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return ragged.concat_ranges(
            self.bounds[:-1], window_counts
        ), ragged.lengths_to_bounds(window_counts)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            blocks = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine(hashes[pending], blocks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.content[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: str = WHITESPACE
) -> WordSpans:
    """Split texts into non-empty words on the given ASCII separators. A null text has no words."""
    content, text_bounds = ragged.from_bytes(texts)
    is_word_byte = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(content.tobytes().translate(is_word_byte), bool)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(
        content, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def ngram_fingerprints(
    word_hashes: np.ndarray, offsets: range | list[int]
) -> np.ndarray:
    """Return, for each position, the fingerprint of the words at the given ascending offsets from it.

    Values are undefined where the n-gram extends past the end of a text.
    """
    padded = np.concatenate([word_hashes, np.zeros(offsets[-1], np.uint64)])
    ngram_hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += padded[offset : offset + len(word_hashes)]
    return mix64(ngram_hashes)
