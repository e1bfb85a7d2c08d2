"""Vectorized checking and application of BPE merge rules over batches of words."""

import numpy as np

from landreel.llm.vocabulary import Vocabulary


class MergeTable:
    """Lookup tables mapping token pairs to merge ranks, and tokens to the merges that produce them."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, self._merged = (
            np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        )
        self._byte_tokens = np.array(vocabulary.byte_tokens)
        self._never = len(left)
        self._word_end = len(vocabulary.pieces)
        self._rank_of, self._left_of, self._right_of = merge_by_token = np.full(
            (3, len(vocabulary.pieces)), -1
        )
        merge_by_token[:, self._merged] = np.arange(len(left)), left, right
        self._pair_keys, self._pair_ranks = np.unique(
            np.r_[left << 32 | right, 1 << 62], return_index=True
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], self._never
        )

    def reachable(self) -> set[int]:
        """Return the tokens whose bytes encode to the token itself. No other token can appear in an encoding."""
        left = self._left_of[self._merged]
        right = self._right_of[self._merged]
        is_applicable = self._stay_apart(left, right, np.arange(self._never))
        reachable_tokens = set(self._byte_tokens.tolist())
        for left_token, right_token, merged_token in np.c_[left, right, self._merged][
            is_applicable
        ].tolist():
            if left_token in reachable_tokens and right_token in reachable_tokens:
                reachable_tokens.add(merged_token)
        return reachable_tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the concatenated bytes of each pair of reachable tokens encode to that same pair."""
        return self._stay_apart(left, right, np.full(len(left), self._never))

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary within each token pair.

        The merges that produced the tokens are undone in reverse order, checking the two subtokens at
        the boundary at each step: if they have a lower-ranked merge, it would have been applied first.
        """
        is_separate = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_separate[pair_indices[crosses_boundary]] = False
            left_rank = self._rank_of[left]
            right_rank = self._rank_of[right]
            # Equal-rank merges apply left to right, so a boundary merge wins a tie with the right token's merge.
            rank_limit = np.maximum(left_rank, right_rank + 1)
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._right_of[left], left)
            right = np.where(undo_left, right, self._left_of[right])
            active = ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_separate

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with exact BPE, returning the tokens (ordered within each word) and their word indices.

        Each iteration applies every unfinished word's lowest-ranked merge at all non-overlapping positions.
        """
        word_lengths = np.fromiter(map(len, words), np.int64)
        byte_tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        tokens = np.insert(byte_tokens, word_lengths.cumsum(), self._word_end)
        word_indices = np.repeat(np.arange(len(words)), word_lengths + 1)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        finished = [np.zeros((2, 0), np.int64)]
        while len(tokens):
            in_word = tokens != self._word_end
            word_offsets = np.r_[0, np.flatnonzero(~in_word) + 1]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            active = min_ranks != self._never
            finished.append(
                np.stack([tokens[in_word & ~active], word_indices[in_word & ~active]])
            )

            merge_positions = _drop_overlapping_positions(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            (
                tokens[merge_positions],
                ranks[merge_positions],
                active[merge_positions + 1],
            ) = (self._merged[ranks[merge_positions]], -1, False)
            tokens = tokens[active]
            word_indices = word_indices[active]
            ranks = ranks[active]
            new_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.r_[new_positions - 1, new_positions]
            ranks[stale_positions] = self._ranks(
                tokens[stale_positions], tokens[stale_positions + 1]
            )
        return tuple(np.hstack(finished))


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so in ``aaa`` only the first two letters merge."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]
