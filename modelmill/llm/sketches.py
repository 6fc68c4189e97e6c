"""Word shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelmill.llm import ragged
from modelmill.llm.words import combine, ngram_fingerprints, split_words

EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct fingerprints of each text's `length`-word shingles, and the bounds of each set.

    ASCII letters are lowercased. A text shorter than `length` words yields one shingle; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Pad the end of each text so that a short text still forms one complete shingle.
    padded_bounds = ragged.lengths_to_bounds(words.counts + length - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[ragged.concat_ranges(padded_bounds[:-1], words.counts)] = (
        words.fingerprints()
    )
    shingle_counts = np.maximum(words.counts - length + 1, words.counts > 0)
    shingles = ngram_fingerprints(padded, range(length))[
        ragged.concat_ranges(padded_bounds[:-1], shingle_counts)
    ]
    bounds = ragged.lengths_to_bounds(shingle_counts)
    for start, end in itertools.pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        ragged.mark_run_starts(shingles, ragged.get_parent_indices(bounds))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_similarity_sketches(
    elements: np.ndarray, bounds: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a sketch of `num_bins` coordinates per set, each matching with probability equal to the Jaccard similarity.

    Each round hashes every element into one bin. A bin keeps the minimum hash from the earliest round
    that reached it, and a sketch is complete once all its bins are filled, which takes one round for a
    large set. After `num_bins` rounds, round `num_bins + i` assigns all elements to bin `i`, so even a
    singleton set fills every coordinate. Unlike densification from neighbouring bins, this gives the
    fraction of matching coordinates the same Chernoff bounds as independent hash functions.
    """
    sketches = np.full((len(bounds) - 1, num_bins), EMPTY_BIN)
    round_bits = (2 * num_bins).bit_length()
    active_sets = np.flatnonzero(np.diff(bounds))
    sizes = np.diff(bounds)[active_sets]
    for round_index in range(2 * num_bins):
        if not len(active_sets):
            break
        hashes = combine(elements, round_index)
        bin_indices = (
            (hashes.astype(np.uint32) % num_bins)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = (hashes >> round_bits) | np.uint64(round_index << (64 - round_bits))
        np.minimum.at(
            sketches.ravel(),
            np.repeat(active_sets * num_bins, sizes) + bin_indices,
            values,
        )
        has_empty_bins = sketches[active_sets].max(axis=1) == EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, sizes)]
        active_sets = active_sets[has_empty_bins]
        sizes = sizes[has_empty_bins]
    return sketches


def compute_lsh_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band for each sketch. Keys match if the band index and all its coordinates match."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = combine(keys, coordinates)
    return keys
