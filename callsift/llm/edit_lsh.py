"""Locality-sensitive hashing (LSH) for edit distance, over windows of word-level token ids.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step emits the
current token, and a random bit derived from the step and token decides whether to advance. Walks that diverge at an
edit tend to realign, so a small edit distance maps to a small Hamming distance. Each LSH key samples a few steps.
"""

from dataclasses import dataclass

import numpy as np

# A walk stops advancing at the PADDING after its window. All words absent from the benchmark map to UNKNOWN.
PADDING, UNKNOWN, FIRST_WORD = 0, 1, 2

_KEYS_PER_WALK = 8
_STEPS_PER_KEY = 3
_RECALL_TRIALS = 400
_MAX_WALKS = 512


def _random_odd_integers(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1


@dataclass(frozen=True)
class WalkHashes:
    """LSH functions for windows of ``size`` words, defined by random walks and the steps sampled for each key."""

    size: int
    coins: np.ndarray
    sampled_steps: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, size: int, num_walks: int, rng: np.random.Generator) -> "WalkHashes":
        # Each key samples one step from each third of the walk, since adjacent steps often emit the same token.
        segment_length = (size + 1) // 2
        shape = num_walks, _KEYS_PER_WALK, _STEPS_PER_KEY
        sampled_steps = rng.integers(
            segment_length, size=shape
        ) + segment_length * np.arange(_STEPS_PER_KEY)
        step_multipliers = _random_odd_integers(
            rng, segment_length * _STEPS_PER_KEY, num_walks, 1
        )
        return cls(
            size, step_multipliers, sampled_steps, _random_odd_integers(rng, *shape, 1)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted tokens as an array of shape ``(steps, walks, windows)``."""
        tokens = np.pad(
            windows[:, : self.size], ((0, 0), (0, 1)), constant_values=PADDING
        ).ravel()
        num_steps, num_walks, _ = self.coins.shape
        positions = np.tile(np.arange(0, len(tokens), self.size + 1), (num_walks, 1))
        embedding = np.empty((num_steps, num_walks, len(windows)), np.uint32)
        for step_tokens, multiplier in zip(embedding, self.coins):
            tokens.take(positions, out=step_tokens, mode="clip")
            positions += (step_tokens * multiplier) >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, with one column per window. Identical windows have identical keys."""
        walk_indices = np.arange(len(self.mixers))[:, None, None]
        sampled = self.embed(windows)[self.sampled_steps, walk_indices]
        return (
            (sampled * self.mixers)
            .sum(axis=2, dtype=np.uint32)
            .reshape(-1, len(windows))
        )


def _apply_random_edits(
    tokens: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random insertions, substitutions and deletions, then append ``UNKNOWN`` tokens as trailing text."""
    tokens = list(tokens)
    for edit_type, relative_pos in zip(
        rng.integers(3, size=num_edits), rng.random(num_edits)
    ):
        pos = int(relative_pos * len(tokens))
        tokens[pos : pos + int(edit_type > 0)] = [UNKNOWN] * int(edit_type < 2)
    return tokens + [UNKNOWN] * num_edits


def tune_hashes_for_recall(
    passages: list[list[int]], size: int, edit_share: float, recall: float
) -> WalkHashes:
    """Increase the number of walks until the target recall is met on sampled passages with the maximum edits."""
    rng = np.random.default_rng(size)
    samples = [passages[i] for i in rng.integers(len(passages), size=_RECALL_TRIALS)]
    originals = np.array([tokens[:size] for tokens in samples], np.uint32)
    edited = np.array(
        [
            _apply_random_edits(tokens, int(edit_share * len(tokens)), rng)[:size]
            for tokens in samples
        ],
        np.uint32,
    )
    num_walks = 1
    while num_walks <= _MAX_WALKS:
        hashes = WalkHashes.draw(size, num_walks, rng)
        if (hashes.keys(originals) == hashes.keys(edited)).any(axis=0).mean() >= recall:
            return hashes
        num_walks += 1 + num_walks // 2
    raise ValueError(
        f"a recall of {recall} is out of reach when {edit_share:.0%} of the words may differ"
    )


def find_best_match_end(passage: list[int], tokens: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``passage`` to any span of ``tokens``, and the first such span's end.

    Uses Myers' bit-vector algorithm (1999), where bits encode the +1 and -1 deltas in a column of the distance matrix.
    """
    token_masks: dict[int, int] = {}
    for i, token in enumerate(passage):
        token_masks[token] = token_masks.get(token, 0) | 1 << i
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    edits = len(passage)
    best = edits, 0
    for end, token in enumerate(tokens, 1):
        match_mask = token_masks.get(token, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        edits += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if edits < best[0]:
            best = edits, end
    return best
