"""BPE merging: turn a word's bytes into tokens by repeatedly merging the leftmost lowest-rank adjacent pair."""

import heapq
from array import array
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    flatten,
    get,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from reviewlake.llm.frames import let, nested_literal

# The fold is quadratic in word length. Longer words, such as sequence data, use `merge_by_heap` instead.
MAX_FOLD_BYTES = 256

# The fold packs each word piece into a long. From high to low bits: a sign bit set if it can merge with the next piece,
# that merge's rank, its position in the word, and its id. The minimum therefore gives the next merge and its position.
_FIELD_MASK = 2**20 - 1
_POSITION_SHIFT = 20
_RANK_SHIFT = 40
_CAN_MERGE_FLAG = -(2**63)
# A pair's shard index is the low bits of (left id << _LEFT_SHIFT) XOR right id.
_LEFT_SHIFT = 7


def to_byte_tokens(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.Array:
    """Convert each binary word to an array with one token id per byte."""
    byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy())).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, byte_to_id[np.frombuffer(b"".join(np.asarray(words)), np.uint8)]
    )


def fold_merges(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Apply BPE merges to an array of words using higher-order functions, returning each word's token ids.

    Each word must consist of 1 to `MAX_FOLD_BYTES` ids from `to_byte_tokens`.
    Spark map lookups are linear scans, so the literal rank map is sharded into maps of a few pairs each.
    The shard and the left id determine the right id, so the left id alone is the key.
    """
    if max(ranks.values()) >= _FIELD_MASK:
        raise ValueError(f"Ranks must stay below {_FIELD_MASK}.")
    mask = 2 ** max(ranks.values()).bit_length() - 1
    shards: dict[int, dict[int, int]] = {}
    for token, rank in ranks.items():
        # Wherever a token forms, its bytes merge as they would in isolation, so only one pair can produce it.
        match _apply_inner_merges(token, ranks):
            case [left, right]:
                shards.setdefault((left << _LEFT_SHIFT ^ right) & mask, {})[left] = rank
    rank_map = nested_literal(
        [shards.get(shard) for shard in range(mask + 1)], "array<map<string,long>>"
    )

    def fold_words(bound_map: Column) -> Column:
        def get_merge_bits(left: Column, right: Column) -> Column:
            """Return a piece's sign and rank bits. Only the low bits of `right` are used, so it may be packed."""
            rank = bound_map[
                shiftleft(left, _LEFT_SHIFT).bitwiseXOR(right).bitwiseAND(mask)
            ][left]
            return coalesce(
                shiftleft(rank, _RANK_SHIFT).bitwiseOR(_CAN_MERGE_FLAG), lit(0)
            )

        return transform(words, lambda word: _fold_word(word, get_merge_bits))

    return let(rank_map.cast("array<map<long,long>>"), fold_words)


def merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the token ids of a single word in O(n log n) time."""
    return [ranks[word]] if word in ranks else _apply_inner_merges(word, ranks)


def _apply_inner_merges(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all merges except one that would reduce the word to a single token.

    A word may be megabytes long, so its pieces form a doubly linked list in two flat arrays, and each pair is one
    integer key that sorts by rank, then start offset. A removed piece points to the word's end, so it has no pair.
    """
    size = len(word)
    next_start = array("i", range(1, size + 1))
    prev_start = array("i", range(-1, size))

    def get_pair_key(start: int) -> int | None:
        if start < 0 or next_start[start] == size:
            return None
        token = word[start : next_start[next_start[start]]]
        return (
            ranks[token] * size + start
            if len(token) < size and token in ranks
            else None
        )

    heap = sorted(key for key in map(get_pair_key, range(size)) if key is not None)
    while heap:
        key = heapq.heappop(heap)
        start = key % size
        if get_pair_key(start) == key:
            middle = next_start[start]
            end = next_start[next_start[start]]
            next_start[start], next_start[middle], prev_start[end] = end, size, start
            for new_key in {get_pair_key(prev_start[start]), get_pair_key(start)} - {
                None
            }:
                heapq.heappush(heap, new_key)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


def _fold_word(
    word: Column, get_merge_bits: Callable[[Column, Column], Column]
) -> Column:
    """Apply BPE merges to a single word with `aggregate`.

    The state is an unmergeable sentinel followed by the word's pieces, so a piece's position indexes its predecessor.
    """

    def pack_piece(token: Column, position: Column) -> Column:
        return get_merge_bits(token, get(word, position + 1)).bitwiseOR(
            shiftleft(position, _POSITION_SHIFT).bitwiseOR(token)
        )

    def merge(state: Column, min_piece: Column, position: Column) -> Column:
        token = _extract_bit_field(min_piece, _RANK_SHIFT)
        prev_piece = get(state, position)
        next_piece = get(state, position + 3)
        updated_prev = get_merge_bits(_extract_bit_field(prev_piece), token).bitwiseOR(
            prev_piece.bitwiseAND(2**_RANK_SHIFT - 1)
        )
        merged = (
            get_merge_bits(token, next_piece)
            .bitwiseOR(min_piece.bitwiseAND(_FIELD_MASK << _POSITION_SHIFT))
            .bitwiseOR(token)
        )
        shifted_tail = transform(
            F.slice(state, position + 4, MAX_FOLD_BYTES),
            lambda piece: piece - 2**_POSITION_SHIFT,
        )
        return _concat_arrays(
            F.slice(state, 1, position), F.array(updated_prev, merged), shifted_tail
        )

    def apply_next_merge(state: Column, _: Column) -> Column:
        def try_merge(min_piece: Column) -> Column:
            position = _extract_bit_field(min_piece, _POSITION_SHIFT).cast("int")
            return when(
                min_piece < 0,
                let(position, lambda bound: merge(state, min_piece, bound)),
            ).otherwise(state)

        return let(array_min(state), try_merge)

    def extract_ids(state: Column) -> Column:
        return transform(
            F.slice(state, 2, MAX_FOLD_BYTES),
            lambda piece: _extract_bit_field(piece).cast("int"),
        )

    return aggregate(
        word,
        _concat_arrays(lit([_FIELD_MASK]), transform(word, pack_piece)),
        apply_next_merge,
        extract_ids,
    )


def _extract_bit_field(piece: Column, shift: int = 0) -> Column:
    return (shiftright(piece, shift) if shift else piece).bitwiseAND(_FIELD_MASK)


def _concat_arrays(*arrays: Column) -> Column:
    # Spark interprets expressions inside higher-order functions, where `concat` is slower than `flatten`.
    return flatten(F.array(*arrays))
