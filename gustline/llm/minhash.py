"""Shingle sets and their LSH band keys, computed with one-permutation MinHash.

Empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from gustline.functions.columns import ColumnOrName
from gustline.llm.batches import (
    to_list_array,
    get_lengths,
    map_texts,
    lengths_to_offsets,
)


@dataclass(frozen=True)
class MinHasher:
    """Sketches a text's shingles (n-grams of `shingle_words` words) as `bands` LSH keys of `band_bins` bins each.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than `shingle_words`
    words has one shingle, and a text without words has none. Shingles are represented by 64-bit hashes. Two sets
    with Jaccard similarity s share no key with probability (1 - s^band_bins)^bands. With the defaults, that is
    3 in a million at s = 0.8 and far less at higher similarities.
    """

    shingle_words: int = 5
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_bins) < 1:
            raise ValueError("shingle_words, bands and band_bins must be positive")

    def shingles(self, text: ColumnOrName) -> Column:
        """Return the full set of shingle hashes for each text."""

        def shingle_batch(texts: pa.Array) -> pa.Array:
            hashes, offsets = compute_shingle_sets(texts, self.shingle_words)
            return to_list_array(hashes.view(np.int64), offsets)

        return map_texts(shingle_batch, text, "array<bigint>")

    def sketch(self, text: ColumnOrName) -> Column:
        """Return a struct of the shingle set's `size`, a `digest` of the whole set, and its `buckets`, one per band."""
        return map_texts(
            self._sketch_batch,
            text,
            "struct<size: bigint, digest: binary, buckets: array<bigint>>",
        )

    def _sketch_batch(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = compute_shingle_sets(texts, self.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]
        bins = compute_signatures(hashes, offsets, self.bands * self.band_bins).reshape(
            -1, self.band_bins
        )
        band_keys = np.tile(np.arange(self.bands, dtype=np.uint64), len(texts))
        for column in bins.T:
            band_keys = _splitmix64(band_keys ^ column)
        buckets = to_list_array(
            band_keys.view(np.int64), np.arange(len(texts) + 1) * self.bands
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, buckets], ["size", "digest", "buckets"]
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets."""
    word_hashes, offsets = _hash_words(texts)
    word_counts = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], word_counts) - np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for shift in range(shingle_words):
        hashes = np.where(
            shift < remaining_words,
            _splitmix64(hashes ^ np.roll(word_hashes, -shift)),
            hashes,
        )
    is_complete = remaining_words >= np.repeat(
        np.minimum(word_counts, shingle_words), word_counts
    )
    hashes = hashes[is_complete]
    offsets = lengths_to_offsets(is_complete)[offsets]
    for start, stop in pairwise(offsets):
        hashes[start:stop].sort()
    is_distinct = _is_run_start(hashes, offsets)
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Split the hash range into `num_bins` bins and return each sorted set's minimum hash per bin.

    Each empty bin probes other bins in its own pseudorandom order, which is the same for all sets, and copies
    the first non-empty one. An empty set gets an all-zero signature.
    """
    sizes = np.diff(offsets)
    bin_idx = ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).view(
        np.int64
    )
    is_bin_min = _is_run_start(bin_idx, offsets)
    positions = np.repeat(np.arange(len(sizes)), sizes)[is_bin_min], bin_idx[is_bin_min]
    signatures = np.zeros((len(sizes), num_bins), np.uint64)
    filled = np.zeros((len(sizes), num_bins), bool)
    signatures[positions], filled[positions] = hashes[is_bin_min], True

    rows, empty_bins = np.nonzero(~filled & (sizes > 0)[:, None])
    probe_seeds = np.arange(num_bins, dtype=np.uint64)
    while len(rows):
        probe_seeds += np.uint64(num_bins)
        probed_bins = (_splitmix64(probe_seeds) % np.uint64(num_bins)).view(np.int64)[
            empty_bins
        ]
        found = filled[rows, probed_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probed_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = pc.list_flatten(parts).view(pa.binary())
    is_word = get_lengths(words) > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[lengths_to_offsets(get_lengths(parts))],
    )


def _is_run_start(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a list or differ from the previous value."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return is_start[:-1]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
