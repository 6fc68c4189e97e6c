"""Sample distinct paths through a lattice using A* search with Gumbel noise (Maddison et al., 2014).

Adding Gumbel noise to every path's log-probability and taking the top k is sampling without
replacement. Paths are never enumerated: the maximum perturbed score within any set of paths is itself
Gumbel distributed around the set's log-probability. The priority queue therefore holds disjoint subsets
of paths, each with its exact maximum score. Popping the top subset yields the next sample and partitions
its remaining paths into smaller subsets whose scores are drawn below the sample's score.
"""

import heapq
import itertools
import math
import random
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from modelmill.llm.lattice import Lattice

# To floating-point precision, log(1 - exp(-exp(x))) equals x below this cutoff and 0 above its negation.
LOG_GAP_CUTOFF = -40.0


class Path(NamedTuple):
    """A path's edges and cumulative costs; `spent[i]` is the negative log-probability of the first `i` edges."""

    edges: np.ndarray
    spent: np.ndarray


class PathSample(NamedTuple):
    """A sampled path with its log-probability, Gumbel-perturbed score and log inclusion probability."""

    edges: np.ndarray
    log_prob: float
    perturbed: float
    log_inclusion: float


class _PathSubset(NamedTuple):
    """The paths that share a prefix with `path` and diverge from it at a step in [`low`, `high`).

    If `edges` is given, the range is a single step, and the paths diverge through one of those edges.
    """

    path: Path
    low: int
    high: int
    edges: dict[int, float] | None = None

    def share(self) -> float:
        """Return the subset's probability, conditional on the steps before `low`."""
        if self.edges is not None:
            return sum(self.edges.values())
        return -math.expm1(
            self.path.spent.item(self.low) - self.path.spent.item(self.high)
        )


class _GumbelSearch:
    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.random = random.Random(seed)
        self.queue: list[tuple[float, int, _PathSubset]] = []
        self.arrivals = itertools.count()

    def gumbel(self) -> float:
        return -math.log(self.random.expovariate() or math.ulp(0))

    def priced(self, edges: np.ndarray) -> Path:
        cumulative_costs = np.zeros(len(edges) + 1)
        self.lattice.costs.take(edges).cumsum(out=cumulative_costs[1:])
        return Path(edges, cumulative_costs)

    def offer(self, subset: _PathSubset, upper_bound: float) -> None:
        """Enqueue the subset if non-empty, drawing its maximum score from a Gumbel truncated at `upper_bound`."""
        if (probability := subset.share()) > 0:
            untruncated = (
                math.log(probability)
                - subset.path.spent.item(subset.low)
                + self.gumbel()
            )
            score = min(untruncated, upper_bound) - math.log1p(
                math.exp(-abs(untruncated - upper_bound))
            )
            heapq.heappush(self.queue, (-score, next(self.arrivals), subset))

    def _fork(self, subset: _PathSubset) -> tuple[int, dict[int, float]]:
        """Sample the step at which to diverge from the path, and return it with its candidate edges' probabilities."""
        (edges, cumulative_costs), low, high, candidate_edges = subset
        if candidate_edges is not None:
            return low, candidate_edges
        sampled_cost = cumulative_costs.item(low) - math.log1p(
            -self.random.random() * subset.share()
        )
        step = (
            int(
                cumulative_costs.searchsorted(
                    min(sampled_cost, math.nextafter(cumulative_costs.item(high), 0)),
                    "right",
                )
            )
            - 1
        )
        path_edge = edges.item(step)
        node = self.lattice.firsts.searchsorted(path_edge, "right") - 1
        other_edges = (
            edge
            for edge in range(*self.lattice.firsts[node : node + 2])
            if edge != path_edge
        )
        return step, {
            edge: math.exp(-self.lattice.costs.item(edge)) for edge in other_edges
        }

    def take_best(self, walk: np.ndarray) -> tuple[Path, float]:
        """Pop the top subset and return its best path and score.

        After the segment in which it diverges, the path follows `walk`, which must be an unused random walk.
        """
        neg_score, _, subset = heapq.heappop(self.queue)
        (step, candidate_edges), targets, parent = (
            self._fork(subset),
            self.lattice.targets,
            subset.path,
        )
        branch_edges = self.random.choices(
            list(candidate_edges), candidate_edges.values()
        )
        del candidate_edges[branch_edges[0]]
        while node := targets.item(branch_edges[-1]):
            edge = self.lattice.firsts.item(node)
            random_bits = self.random.getrandbits(32)
            while random_bits > self.lattice.limits.item(edge):
                edge += 1
            branch_edges.append(edge)
        segments_to_skip = (
            step + 1 - np.count_nonzero(targets.take(parent.edges[:step]))
        )
        suffix_start = 0
        while segments_to_skip:
            segments_to_skip -= targets.item(walk.item(suffix_start)) == 0
            suffix_start += 1
        path = self.priced(
            np.concatenate([parent.edges[:step], branch_edges, walk[suffix_start:]])
        )
        for child_subset in (
            _PathSubset(parent, subset.low, step),
            _PathSubset(parent, step, step + 1, candidate_edges),
            _PathSubset(parent, step + 1, subset.high),
            _PathSubset(path, step + 1, len(path.edges)),
        ):
            self.offer(child_subset, -neg_score)
        return path, -neg_score


def _log_inclusion_probability(gap: float) -> float:
    return (
        gap
        if gap < LOG_GAP_CUTOFF
        else math.log(-math.expm1(-math.exp(min(gap, -LOG_GAP_CUTOFF))))
    )


def sample_top_k_paths(
    lattice: Lattice, walks: Sequence[np.ndarray], seed: int
) -> list[PathSample]:
    """Sample one distinct path through a text per independent random walk, or all paths if there are fewer.

    A path's inclusion probability is the probability that its perturbed score exceeds the highest score left in the queue.
    """
    search = _GumbelSearch(lattice, seed)
    first_path = search.priced(walks[0])
    max_score = search.gumbel()
    search.offer(_PathSubset(first_path, 0, len(first_path.edges)), max_score)
    samples = [
        (first_path, max_score),
        *(search.take_best(walk) for walk in walks[1:] if search.queue),
    ]
    threshold = -search.queue[0][0] if search.queue else -math.inf
    return [
        PathSample(
            edges,
            -costs[-1],
            score,
            _log_inclusion_probability(-costs.item(-1) - threshold),
        )
        for (edges, costs), score in samples
    ]
