"""Vocabulary and merge rules for a byte-level BPE tokenizer (Sennrich, Haddow and Birch, 2016)."""

import heapq
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillworks.llm.words import BYTE_CHARACTERS
from tillworks.llm.workers import value_bytes, value_offsets, offsets_from_sizes

ID_BITS = 32
SHORT_WORD_BYTES = 64

# Parallel arrays of word indices and token IDs. Each word's tokens are in order.
WordTokenIds = tuple[np.ndarray, np.ndarray]


class Vocabulary:
    """A BPE vocabulary. ``token_bytes`` maps IDs to bytes; ``added_tokens`` maps never-split strings to IDs."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        self.added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = np.array([vocab[character] for character in BYTE_CHARACTERS])

        byte_decoder = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token for token, token_id in self.added_tokens.items()}
        self.token_bytes = [
            tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)
        ]

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._ranks = {
            vocab[left] << ID_BITS | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._no_merge = len(pairs)
        sorted_pair_ranks = [
            *sorted(self._ranks.items()),
            (np.iinfo(np.int64).max, self._no_merge),
        ]
        self._sorted_pairs, self._sorted_ranks = np.array(sorted_pair_ranks).T.copy()

    def merge(self, words: pa.Array, word_indices: np.ndarray) -> list[WordTokenIds]:
        """Encode the words at ``word_indices`` as token IDs. Pairs merge lowest rank first, leftmost on ties."""
        is_long = np.diff(value_offsets(words))[word_indices] > SHORT_WORD_BYTES
        merged = self._merge_in_step(
            words.take(word_indices[~is_long]), word_indices[~is_long]
        )
        for word_index in word_indices[is_long]:
            ids = self._merge_by_heap(words[word_index].as_py())
            merged.append((np.full(len(ids), word_index), np.array(ids)))
        return merged

    def _pair_ranks(
        self, ids: np.ndarray, token_to_word: np.ndarray, left_pos: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position in ``left_pos``."""
        right_pos = np.minimum(left_pos + 1, len(ids) - 1)
        pairs = ids[left_pos] << ID_BITS | ids[right_pos]
        lookup_pos = np.searchsorted(self._sorted_pairs, pairs)
        can_merge = (
            (self._sorted_pairs[lookup_pos] == pairs)
            & (token_to_word[left_pos] == token_to_word[right_pos])
            & (left_pos < right_pos)
        )
        return np.where(can_merge, self._sorted_ranks[lookup_pos], self._no_merge)

    def _merge_in_step(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> list[WordTokenIds]:
        """Encode short words in vectorized passes, applying one merge per pass to each word that has any left."""
        sizes = np.diff(value_offsets(words))
        finished = []
        ids = self.byte_ids[value_bytes(words)]
        token_to_word = np.repeat(word_indices, sizes)
        ranks = self._pair_ranks(ids, token_to_word, np.arange(len(ids)))
        while len(ids):
            best_merges = np.minimum.reduceat(
                ranks << ID_BITS | np.arange(len(ids)), offsets_from_sizes(sizes)[:-1]
            )
            has_merge = best_merges >> ID_BITS != self._no_merge
            is_active = np.repeat(has_merge, sizes)
            finished.append((token_to_word[~is_active], ids[~is_active]))

            left_pos = best_merges[has_merge] % 2**ID_BITS
            ids[left_pos], is_active[left_pos + 1] = (
                self._merged_ids[ranks[left_pos]],
                False,
            )
            active_pos = np.flatnonzero(is_active)
            ids = ids[active_pos]
            token_to_word = token_to_word[active_pos]
            ranks = ranks[active_pos]
            sizes = sizes[has_merge] - 1
            left_pos = np.searchsorted(active_pos, left_pos)
            changed_pos = np.concatenate([left_pos, np.maximum(left_pos - 1, 0)])
            ranks[changed_pos] = self._pair_ranks(ids, token_to_word, changed_pos)
        return finished

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Encode one word of any length in O(n log n). Tokens form a linked list; stale heap entries are skipped."""
        ids = [*self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def rank_at(left: int) -> int | None:
            is_pair = ids[left] is not None and ids[next_pos[left]] is not None
            return (
                self._ranks.get(ids[left] << ID_BITS | ids[next_pos[left]])
                if is_pair
                else None
            )

        merge_heap = sorted(
            (rank, left)
            for left in range(len(word))
            if (rank := rank_at(left)) is not None
        )
        while merge_heap:
            rank, left = heapq.heappop(merge_heap)
            if rank_at(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = self._merged_ids.item(rank), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed_pos in (prev_pos[left], left):
                    if (rank := rank_at(changed_pos)) is not None:
                        heapq.heappush(merge_heap, (rank, changed_pos))
        return [token_id for token_id in ids if token_id is not None]


@lru_cache(maxsize=2)
def vocabulary_of(definition: str) -> Vocabulary:
    """Parse the vocabulary from a tokenizer's JSON definition, caching the result per process."""
    return Vocabulary(definition)


def group_ids_by_word(n_words: int, chunks: list[WordTokenIds]) -> pa.ListArray:
    """Group token IDs into one list per word, preserving their order in ``chunks``."""
    token_to_word, ids = (
        np.concatenate([np.empty(0, np.int64), *(chunk[i] for chunk in chunks)])
        for i in (0, 1)
    )
    offsets = offsets_from_sizes(np.bincount(token_to_word, minlength=n_words))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        ids[np.argsort(token_to_word, kind="stable")].astype(np.int32),
    )
