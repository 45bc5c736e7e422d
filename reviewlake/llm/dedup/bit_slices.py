"""Bit-sliced Hamming distance search over the fingerprints within a single task.

A block stores 64 fingerprints as bit planes: one machine word per bit position and one lane per fingerprint.
A single XOR therefore compares one query bit against the whole block. The 64 distance counters use the same
layout, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from reviewlake.llm.batches import positions_within_runs, slice_by_size

BITS = 64
LANES = 64

_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)
_COMPARISON_BATCH_SIZE = 2**15
_BITS_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints: lane j of `planes[bit, block]` is that bit of fingerprint `64 * block + j`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in bounded batches, all index pairs i < j < ends[i] whose Hamming distance is at most `radius`."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(np.arange(1, len(fingerprints) + 1) < ends)
    block_counts = (ends[queries] - 1) // LANES - (queries + 1) // LANES + 1
    for batch in slice_by_size(block_counts, _COMPARISON_BATCH_SIZE):
        query_idx = np.repeat(queries[batch], block_counts[batch])
        block_idx = (query_idx + 1) // LANES + positions_within_runs(
            block_counts[batch]
        )
        before_end_mask, up_to_query_mask = _LOW_LANE_MASKS[
            np.clip([ends[query_idx], query_idx + 1] - block_idx * LANES, 0, LANES)
        ]
        candidates, lane_masks = _filter_lanes_within_radius(
            planes,
            block_idx,
            fingerprints[query_idx],
            before_end_mask & ~up_to_query_mask,
            radius,
        )
        match_idx, lane_idx = np.nonzero(unpack_bits(lane_masks))
        yield query_idx[candidates[match_idx]], block_idx[
            candidates[match_idx]
        ] * LANES + lane_idx


def _filter_lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's selected lanes. Return the indices and lane masks of matching comparisons."""
    # Initialize the counters so they overflow exactly when a distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counters = np.repeat(
        _LOW_LANE_MASKS[LANES * (initial_count >> np.arange(counter_width) & 1), None],
        len(lane_masks),
        axis=1,
    )
    candidates = np.arange(len(lane_masks))

    for bit in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[pos, blocks] ^ -(queries >> np.uint64(pos) & np.uint64(1))
            for pos in (bit, bit + 1)
        )
        # A carry-save adder adds two planes at once; only its carry ripples through the higher counter bits.
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for counter_bit in counters[1:]:
            counter_bit ^= carry
            carry &= ~counter_bit
        lane_masks &= ~carry

        if (bit + 2) % _BITS_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, blocks, queries, lane_masks = (
                candidates[active],
                blocks[active],
                queries[active],
                lane_masks[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return candidates, lane_masks
