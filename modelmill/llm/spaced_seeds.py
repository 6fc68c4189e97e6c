"""Spaced seeds for approximate text matching, and verification of seed hits by comparing their context words.

A spaced seed is the hash of the words selected by the ones in a mask, such as 1110100111. The masks are
chosen so that at least one can skip all substituted words in a window, wherever they occur.
"""

import itertools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.errors import SettingsError
from modelmill.llm import ragged
from modelmill.llm.words import WHITESPACE, split_words

PADDING_FINGERPRINT = 0
HIT_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MatchTolerance:
    """Defines an overlap: `window` consecutive item words found in a document with at most `substitutions` replaced.

    The masks are validated on construction to ensure they detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise SettingsError("substitutions must be from 0 to below the window")
        if any(
            set(mask) - set("01") or not mask.startswith("1") or not mask.endswith("1")
            for mask in self.masks
        ):
            raise SettingsError(
                "a mask consists of 0 and 1, and begins and ends with 1"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise SettingsError(
                    f"the masks would miss a window whose words {substituted} were replaced"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [offset for offset, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]


class PaddedFingerprints:
    """A flat array of word fingerprints for several texts, with one window of padding around each text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, window: int):
        words = split_words(pc.utf8_lower(texts), WHITESPACE + string.punctuation)
        self.window, self.counts = window, words.counts
        self.firsts = ragged.lengths_to_bounds(self.counts + window) + window
        self.words = np.full(self.firsts[-1], PADDING_FINGERPRINT, np.uint64)
        self.words[ragged.concat_ranges(self.firsts[:-1], self.counts)] = (
            words.fingerprints()
        )

    def seed_starts(self, offsets: list[int]) -> np.ndarray:
        """Return the start positions at which a mask fits within a single text."""
        return ragged.concat_ranges(
            self.firsts[:-1], np.maximum(self.counts - offsets[-1], 0)
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.firsts, positions, "right") - 1

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert each position to a word index within its text."""
        return positions - self.firsts[self.text_at(positions)]

    def needed_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the required overlap length for each position: the window size, or its text's word count if smaller."""
        return np.minimum(self.counts[self.text_at(positions)], self.window)

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return one row of context words per position, covering every window that contains it."""
        return self.words[positions[:, None] + np.arange(1 - self.window, self.window)]


def verify_hits(
    hits: pa.Table,
    doc_words: np.ndarray,
    item_words: np.ndarray,
    tolerance: MatchTolerance,
) -> pa.Table:
    """Keep the hits that fall within an overlap, and add its `start`, `end` and `substitutions`.

    `doc_words` and `item_words` hold the context of each hit, from `PaddedFingerprints.around`. The columns
    `word` (from the document) and `needed` (from the item) are dropped; all others are passed through.
    """
    window = tolerance.window
    word_indices = hits["word"].to_numpy()
    required_lengths = hits["needed"].to_numpy()
    # Padding costs more than any tolerance allows, so a matching window cannot cross a text boundary.
    costs = np.where(
        (doc_words == PADDING_FINGERPRINT) | (item_words == PADDING_FINGERPRINT),
        window,
        doc_words != item_words,
    )
    prefix_sums = np.pad(costs.cumsum(axis=1), [(0, 0), (1, 0)])
    mismatches = (
        np.take_along_axis(
            prefix_sums, np.arange(window) + required_lengths[:, None], axis=1
        )
        - prefix_sums[:, :window]
    )
    is_match = (
        mismatches
        <= np.where(required_lengths == window, tolerance.substitutions, 0)[:, None]
    )
    return (
        hits.drop_columns(["word", "needed"])
        .append_column(
            "start", pa.array(word_indices + 1 - window + is_match.argmax(axis=1))
        )
        .append_column(
            "end",
            pa.array(
                word_indices - is_match[:, ::-1].argmax(axis=1) + required_lengths
            ),
        )
        .append_column("substitutions", pa.array(mismatches.min(axis=1)))
        .filter(is_match.any(axis=1))
    )
