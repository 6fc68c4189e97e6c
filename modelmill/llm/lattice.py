"""Array-backed SentencePiece vocabulary and the lattice of all possible segmentations of a text."""

import itertools
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from modelmill.errors import SettingsError
from modelmill.llm import ragged

SPACE_MARK = "▁"
# Text that any of SentencePiece's standard normalisation rules would change.
NORMALISATION_PROBE = "A  ﬁ\t"
# The multiplier and increment of Knuth's 64-bit linear congruential generator.
LCG_MULTIPLIER = np.uint64(6364136223846793005)
LCG_INCREMENT = np.uint64(1442695040888963407)
# Lookup table from UTF-8 lead byte to character length in bytes.
UTF8_LENGTH_BY_LEAD_BYTE = (
    1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right")
).astype(np.uint8)


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log-probability of each piece. `spelled` holds the regular (non-byte, non-special) ids."""

    content: np.ndarray
    bounds: np.ndarray
    log_probs: np.ndarray
    spelled: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        pieces = (
            ragged.to_binary_array(self.content, self.bounds)
            .cast(pa.large_binary())
            .take(ids)
        )
        content, piece_bounds = ragged.from_bytes(pieces)
        texts = ragged.to_binary_array(content, piece_bounds[bounds])
        if not self.leading_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


def parse_vocabulary(model: bytes) -> Vocabulary:
    """Parse a SentencePiece model. It must have byte fallback and no normalisation, so that encoding is lossless.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so probabilities
    are derived from the order in the file using Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.get_piece_size()))
    byte_ids = np.flatnonzero(processor.is_byte(ids))
    probe = processor.normalize(NORMALISATION_PROBE).replace(SPACE_MARK, " ")
    if len(byte_ids) != 256 or probe.removeprefix(" ") != NORMALISATION_PROBE:
        raise SettingsError(
            "the SentencePiece model must have byte fallback and leave text unnormalised"
        )
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    regular_ids = np.flatnonzero(
        ~np.any([check(ids) for check in special_checks], axis=0)
    )
    surfaces = dict.fromkeys(ids, b"")
    surfaces |= {
        piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
        for piece in regular_ids.tolist()
    }
    surfaces |= {piece: bytes([value]) for value, piece in enumerate(byte_ids.tolist())}
    log_probs = np.array(processor.get_score(ids))
    if np.array_equal(log_probs, log_probs.round()):
        zipf = 1 / np.arange(1, len(regular_ids) + 1)
        log_probs[regular_ids] = np.log(zipf / zipf.sum())
    log_probs[byte_ids] = log_probs[regular_ids].min()
    content, bounds = ragged.from_bytes(pa.array(surfaces.values()))
    return Vocabulary(
        content, bounds, log_probs, regular_ids, byte_ids, probe.startswith(" ")
    )


class PieceMatcher:
    """Byte-level trie of the pieces. It is much larger than the vocabulary, so each task builds its own."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        pieces = vocabulary.spelled
        offsets = vocabulary.bounds[vocabulary.spelled]
        nodes = np.zeros(len(pieces), np.int64)
        transitions = []
        last_node = np.zeros(len(vocabulary.log_probs), np.int64)
        self.joins_bytes = np.zeros(1 << 16, bool)
        while len(pieces):
            level_transitions, inverse = np.unique(
                nodes << 8 | vocabulary.content[offsets], return_inverse=True
            )
            last_node[pieces] = nodes = 1 + sum(map(len, transitions)) + inverse
            transitions.append(level_transitions)
            has_next = offsets + 1 < vocabulary.bounds[pieces + 1]
            pieces = pieces[has_next]
            nodes = nodes[has_next]
            offsets = offsets[has_next] + 1
            self.joins_bytes[
                vocabulary.content[offsets - 1].astype(int) << 8
                | vocabulary.content[offsets]
            ] = True
        transitions = np.concatenate(transitions)
        self.child = np.zeros(
            (len(transitions) + 1) << 8, np.min_scalar_type(len(transitions))
        )
        self.child[transitions] = np.arange(1, len(transitions) + 1)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[last_node[vocabulary.spelled]] = vocabulary.spelled

    def cuts(self, content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the split offsets that no piece can span, such as those before words and punctuation."""
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self.joins_bytes[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, content: np.ndarray, positions: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Find the pieces that start at the given positions.

        Returns one (indices into `positions`, piece ids) pair per piece length, longest first. A final
        pair holds the byte-fallback pieces for characters that have no piece of their own.
        """
        matches_by_length = []
        first_bytes = content[positions]
        unmatched_lengths = UTF8_LENGTH_BY_LEAD_BYTE[first_bytes]
        active = np.arange(len(positions))
        nodes = self.child[first_bytes].astype(np.intp)
        while len(nodes):
            pieces = self.piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matched = active[terminal]
            matches_by_length.insert(0, (matched, pieces[terminal]))
            unmatched_lengths[
                matched[unmatched_lengths[matched] == len(matches_by_length)]
            ] = 0
            nodes = self.child[
                nodes << 8 | content[positions[active] + len(matches_by_length)]
            ]
            unfinished = np.flatnonzero(nodes > 0)
            active = active[unfinished]
            nodes = nodes[unfinished].astype(np.intp)
        fallback_indices = np.flatnonzero(unmatched_lengths)
        return [
            *matches_by_length,
            (fallback_indices, self.vocabulary.byte_ids[first_bytes[fallback_indices]]),
        ]


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a set of text chunks. Chunk `i` starts at node `entries[i]`; all end at node 0.

    The outgoing edges of node `n` are `firsts[n]:firsts[n + 1]`. An edge's cost is its negative
    log-probability given the node, marginalised over all continuations. The cost of a partial path
    therefore gives the total probability of its completions, which is an exact heuristic for A*.
    """

    entries: np.ndarray
    firsts: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    targets: np.ndarray
    costs: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Array, matcher: PieceMatcher, alpha: float) -> Self:
        """Build a lattice that weights each path by the product of its piece probabilities raised to `alpha`."""
        # Separate chunks with 0xFF, which no regular piece contains, so matches cannot cross chunk boundaries.
        content, bounds = ragged.from_bytes(
            pc.binary_join_element_wise(chunks, b"", b"\xff")
        )
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        # Number nodes in layers by distance from the chunk end, so edges only point to earlier layers.
        layer_sizes = np.bincount(np.diff(bounds) - 1)[:0:-1].cumsum()[::-1]
        layer_bounds = ragged.lengths_to_bounds(layer_sizes)
        positions = (
            bounds[1:][longest_first][
                ragged.concat_ranges(0 * layer_sizes, layer_sizes)
            ]
            - 2
            - ragged.get_parent_indices(layer_bounds)
        )
        node_by_offset = np.zeros(len(content), np.int32)
        node_by_offset[positions] = np.arange(1, len(positions) + 1, dtype=np.int32)

        matches = matcher.matches(content, positions)
        degrees = np.zeros(len(positions) + 1, np.int32)
        for matched, _ in matches:
            degrees[1:][matched] += 1
        edge_bounds = ragged.lengths_to_bounds(degrees)
        pieces = np.empty(edge_bounds[-1], np.int32)
        next_slots = edge_bounds[1:-1].copy()
        for matched, ids in matches:
            slots = next_slots[matched]
            pieces[slots], next_slots[matched] = ids, slots + 1
        lengths = np.diff(matcher.vocabulary.bounds).astype(np.int16)[pieces]
        targets = node_by_offset[np.repeat(positions, degrees[1:]) + lengths]
        log_weights = (alpha * matcher.vocabulary.log_probs)[pieces]
        costs, thresholds = _run_backward_pass(
            log_weights, targets, edge_bounds, layer_bounds + 1
        )
        return cls(
            node_by_offset[bounds[:-1]],
            edge_bounds,
            pieces,
            lengths,
            targets,
            costs,
            thresholds,
        )

    def walk(
        self, chunk_ids: np.ndarray, chunk_bounds: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through a sequence of chunks, returning its edges and their starting byte offsets.

        The path through each chunk depends only on that chunk's seed.
        """
        edge_by_offset = np.full(chunk_bounds[-1], -1, np.int32)
        nodes = self.entries[chunk_ids]
        offsets = chunk_bounds[:-1]
        rng_states = seeds
        while len(nodes):
            rng_states = rng_states * LCG_MULTIPLIER + LCG_INCREMENT
            edges = self.firsts[nodes]
            draws = (rng_states >> 32).astype(np.uint32)
            above_threshold = np.flatnonzero(draws > self.limits[edges])
            while len(above_threshold):
                edges[above_threshold] += 1
                above_threshold = above_threshold[
                    draws[above_threshold] > self.limits[edges[above_threshold]]
                ]
            edge_by_offset[offsets], nodes = edges, self.targets[edges]
            unfinished = np.flatnonzero(nodes > 0)
            nodes = nodes[unfinished]
            rng_states = rng_states[unfinished]
            offsets = offsets[unfinished] + self.lengths[edges[unfinished]]
        starts = np.flatnonzero(edge_by_offset >= 0)
        return edge_by_offset[starts], starts


def _run_backward_pass(
    log_weights: np.ndarray,
    targets: np.ndarray,
    edge_bounds: np.ndarray,
    layer_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each edge's cost and inclusive sampling threshold (per-node cumulative probability scaled to uint32)."""
    backward_scores = np.zeros(len(edge_bounds) - 1)
    costs = np.empty(len(log_weights))
    thresholds = np.empty(len(log_weights), np.uint32)
    for low, high in itertools.pairwise(layer_bounds.tolist()):
        edges = slice(edge_bounds[low], edge_bounds[high])
        starts = edge_bounds[low:high] - edge_bounds[low]
        degrees = np.diff(edge_bounds[low : high + 1])
        scores = log_weights[edges] + backward_scores[targets[edges]]
        max_scores = np.maximum.reduceat(scores, starts)
        cumulative = np.exp(scores - np.repeat(max_scores, degrees))
        for rank in range(1, degrees.max()):
            edge_indices = starts[np.flatnonzero(degrees > rank)] + rank
            cumulative[edge_indices] += cumulative[edge_indices - 1]
        totals = cumulative[starts + degrees - 1]
        backward_scores[low:high] = max_scores + np.log(totals)
        costs[edges] = np.repeat(backward_scores[low:high], degrees) - scores
        thresholds[edges] = (
            cumulative / np.repeat(totals, degrees) * np.iinfo(np.uint32).max
        )
    return costs, thresholds
