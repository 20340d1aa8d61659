"""Weighted MinHash for TF-IDF shingle vectors, using improved consistent weighted sampling (Ioffe, ICDM 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.words import Words, sizes_to_offsets, mix_hashes, ranges, hash_windows

# Similarities are sums of doubles. This tolerance stops rounding error from dropping pairs exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

_SHINGLES_PER_TILE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle that occurs ``tf`` times in a text and in ``df`` of ``n`` texts has weight ``(1 + ln tf) * idf``, where
    ``idf`` is linear in ``ln(n / df)`` and ranges from ``idf_floor`` to 1. Without the floor, text shared by thousands
    of variants would have negligible weight compared with their edits. With the default bands, a pair at the threshold
    becomes a candidate with probability 0.99993.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_floor: float = 0.5
    bands: int = 24
    samples_per_band: int = 5

    def weights(self, tf: np.ndarray, df: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the TF-IDF weights of shingles in a corpus of ``num_texts`` texts."""
        return (1 + np.log(tf)) * (
            1 - (1 - self.idf_floor) * np.log(df) / np.log(max(num_texts, 2))
        )


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct lowercase shingles as sorted hashes, their term frequencies, and per-text offsets.

    A text with fewer than ``width`` words, including an empty text, yields a single shingle of all its words.
    """
    words = Words.of(pc.utf8_lower(texts))
    sizes = np.maximum(words.counts, width)
    starts = sizes_to_offsets(sizes)[:-1]
    padded = np.zeros(sizes.sum(), np.uint64)
    padded[ranges(starts, words.counts)] = words.hashes()
    shingles = hash_windows(padded, width)[ranges(starts, sizes - width + 1)]
    offsets = sizes_to_offsets(sizes - width + 1)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def compute_minhash_signature(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``num_samples`` samples.

    Two vectors agree on each sample with probability equal to their weighted Jaccard similarity.

    Per sample, every shingle draws ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, all seeded by its hash. With
    ``t = floor(ln(weight) / r + beta)``, the sample is the shingle that minimizes ``ln c - r * (t - beta + 1)``,
    combined with its ``t``. Shingles are processed in tiles that fit in the CPU cache.
    """
    multipliers = (
        mix_hashes(np.arange(1, 5 * num_samples + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    ).reshape(5, num_samples, 1)
    seeds = shingles.astype(np.uint32) | 1
    log_weights = np.log(weights).astype(np.float32)
    min_cost = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    rows = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLES_PER_TILE):
        tile = slice(start, start + _SHINGLES_PER_TILE)
        bits = multipliers * seeds[tile]
        bits >>= 8
        bits |= 1
        uniform = bits.view(np.int32).astype(np.float32)
        uniform *= np.float32(2.0**-24)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights[tile] / r + beta)
        cost = np.log(c) - r * (t - beta + 1)
        best = cost.argmin(axis=1)
        tile_samples = shingles[tile][best] + t[rows, best].astype(np.int64).view(
            np.uint64
        )
        samples = np.where(cost[rows, best] < min_cost, tile_samples, samples)
        min_cost = np.minimum(cost[rows, best], min_cost)
    return samples


def compute_band_keys(
    shingles: np.ndarray, weights: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Return one signed 64-bit key per LSH band of a vector's signature."""
    signature = compute_minhash_signature(
        shingles, weights, config.bands * config.samples_per_band
    )
    positional_hashes = mix_hashes(
        mix_hashes(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(config.bands, -1).sum(axis=1).view(np.int64)


def find_spanning_edges(vectors: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges ``(a, b)`` to connect every pair of vectors that shares a band and meets the threshold.

    Pairs already in the same ``component``, initially or after a merge, are skipped, as are pairs whose shared weight
    cannot reach the threshold. The remaining candidates are verified by exact weighted Jaccard similarity. Merged
    components are returned as a star graph around the smallest component ID.
    """
    keys, total_weight, shared_weight = (
        vectors[name].to_numpy() for name in ("key", "total_weight", "shared_weight")
    )
    initial_components = vectors["component"].to_numpy()
    bands = pc.list_flatten(vectors["bands"]).to_numpy().reshape(len(keys), -1)
    sizes = pc.list_value_length(vectors["weights"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy()
    vocabulary, shingle_ids = np.unique(
        pc.list_flatten(vectors["shingles"]).to_numpy(), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    dense = np.zeros(len(vocabulary))
    components = initial_components.copy()

    def is_similar(overlap: np.ndarray, row: int, candidates: np.ndarray) -> np.ndarray:
        return overlap >= (threshold - ROUNDING_TOLERANCE) * (
            total_weight[row] + total_weight[candidates] - overlap
        )

    for row in range(1, len(keys)):
        candidates = np.flatnonzero(components[:row] != components[row])
        candidates = candidates[
            is_similar(
                np.minimum(shared_weight[row], shared_weight[candidates]),
                row,
                candidates,
            )
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_entries = ranges(offsets[candidates], sizes[candidates])
        dense[shingle_ids[row_slice]] = weights[row_slice]
        overlaps = np.add.reduceat(
            np.minimum(
                dense[shingle_ids[candidate_entries]], weights[candidate_entries]
            ),
            sizes_to_offsets(sizes[candidates])[:-1],
        )
        dense[shingle_ids[row_slice]] = 0
        to_merge = components[
            np.append(candidates[is_similar(overlaps, row, candidates)], row)
        ]
        components[np.isin(components, to_merge)] = to_merge.min()
    changed = components != initial_components
    merged_components, first_indices = np.unique(
        initial_components[changed], return_index=True
    )
    return pa.table({"a": components[changed][first_indices], "b": merged_components})
