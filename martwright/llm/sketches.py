"""Shingle sets and bottom-k sketches, compared in bounded batches within a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash

from martwright.llm.hashing import splitmix64

_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 2**22


class Similarity:
    """Near-duplicate matching by Jaccard similarity, with a sketch-based prefilter.

    The prefilter's false negative rate is at most ``miss_rate`` for pairs at ``threshold``, and
    lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sketch_size: int = 64,
        miss_rate: float = 1e-9,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.sketch_size = sketch_size
        self.least_shared = _binomial_quantile(sketch_size, threshold, miss_rate)
        if not self.least_shared:
            raise ValueError(
                f"sketches of {sketch_size} values are too small for this threshold"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles, ignoring ASCII case.

        Text shorter than the shingle size yields one shingle; text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingle_hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            shingle_hashes = (
                shingle_hashes[:-1] * _SHINGLE_HASH_MULTIPLIER + word_hashes[offset:]
            )
        values = np.sort(splitmix64(shingle_hashes).view(np.int64))
        return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])

    def plausible_clusters(
        self, sketches: Sequence[np.ndarray], component_ids: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate clusters connected by pairs passing the overlap and union sketch checks.

        Pairs already in the same component according to ``component_ids`` are skipped.
        """
        padded = np.full((len(sketches), self.sketch_size), np.iinfo(np.int64).max)
        for row, sketch in zip(padded, sketches):
            row[: sketch.size] = sketch
        sizes = np.array([sketch.size for sketch in sketches])
        overlaps = overlap_counts(sketches)
        candidate_pairs = self._suffices(overlaps, np.maximum.outer(sizes, sizes))
        candidate_pairs &= component_ids[:, None] != component_ids

        def passes_union_check(node: int, neighbours: np.ndarray) -> np.ndarray:
            return self._suffices(
                *union_sketch_counts(padded[node], padded[neighbours])
            )

        return _connected_components(candidate_pairs, passes_union_check)

    def linked_groups(self, sets: Sequence[np.ndarray]) -> Iterator[list[int]]:
        """Yield clusters connected by pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([values.size for values in sets])
        overlaps = overlap_counts(sets)
        return _connected_components(
            self._reaches(overlaps, np.add.outer(sizes, sizes) - overlaps)
        )

    def _reaches(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def _suffices(self, overlaps: np.ndarray, sample_sizes: np.ndarray) -> np.ndarray:
        """Check whether each sampled overlap is large enough for a possible match.

        Full samples allow for sampling error. Smaller ones cover the whole union, so are exact.
        """
        return (overlaps >= self.least_shared) | self._reaches(overlaps, sample_sizes)


def overlap_counts(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using an inverted index."""
    set_ids = np.repeat(np.arange(len(sets)), [values.size for values in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    values, set_ids = values[order], set_ids[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    value_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int64)
    n_values = value_ids[-1] + 1 if value_ids.size else 0
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, n_values, chunk_size):
        chunk = slice(*np.searchsorted(value_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(sets), min(chunk_size, n_values - start)), np.float32
        )
        membership[set_ids[chunk], value_ids[chunk] - start] = 1
        counts += (membership @ membership.T).astype(np.int64)
    return counts


def union_sketch_counts(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count shared and total values in the bottom-k union of ``sketch`` with each of ``others``.

    Their ratio estimates the Jaccard similarity. Short sketches are padded with the int64 maximum.
    """
    merged = np.sort(np.hstack([np.broadcast_to(sketch, others.shape), others]), axis=1)
    is_duplicate = np.zeros(merged.shape, bool)
    is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = (np.cumsum(~is_duplicate, axis=1) <= sketch.size) & (
        merged != np.iinfo(np.int64).max
    )
    return (in_bottom_k & is_duplicate).sum(axis=1), (in_bottom_k & ~is_duplicate).sum(
        axis=1
    )


def _connected_components(
    adjacency: np.ndarray, edge_filter: Callable | None = None
) -> Iterator[list[int]]:
    """Yield connected components with at least two nodes.

    ``edge_filter`` is only evaluated on edges to unvisited nodes.
    """
    unvisited = np.ones(len(adjacency), bool)
    for start in range(len(adjacency)):
        if not unvisited[start]:
            continue
        unvisited[start] = False
        component = [start]
        for node in component:
            neighbours = np.flatnonzero(adjacency[node] & unvisited)
            if edge_filter and neighbours.size:
                neighbours = neighbours[edge_filter(node, neighbours)]
            unvisited[neighbours] = False
            component.extend(neighbours.tolist())
        if len(component) > 1:
            yield component


def _binomial_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest k with ``P(X < k) <= tail_prob``, where ``X ~ Binomial(trials, p)``."""
    cdf = 0.0
    for successes in range(trials):
        failures = trials - successes
        cdf += math.comb(trials, successes) * p**successes * (1 - p) ** failures
        if cdf > tail_prob:
            return successes
    return trials
