"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary stores the last piece of its best path as a backpointer. A future piece
must start within the maximum piece length of the current position, so only those paths survive.
Once they converge on one boundary, everything before it is final and is flushed from the window.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities,
so summing them would produce different token ids from those the model was trained with. For BPE,
a transition is valid only if merging would leave the two adjacent pieces unchanged. Exactly one
path consists of valid transitions, and it matches the standard BPE output (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

_UNKNOWN_PENALTY = 10.0
_CACHE_ENTRIES = 1 << 17


class Segmenter:
    """Split text into pieces. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, scores: dict[str, float], is_bpe: bool) -> None:
        self._scores, self._by_merges = scores, is_bpe
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores))
        prefixes = (
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        )
        self._stems = {prefix: prefix for prefix in prefixes}
        self._advance = lru_cache(_CACHE_ENTRIES)(self._pieces_ending)
        self._may_follow = lru_cache(_CACHE_ENTRIES)(self._survive_merging)

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Segment a character stream, yielding pieces as they are flushed from the window."""
        advance = self._advance
        is_valid_pair = self._may_follow
        is_bpe = self._by_merges
        backpointers = [""]
        path_scores = [0.0]
        suffix = ""
        flush_threshold = self._longest
        for character in characters:
            suffix, candidates = advance(suffix + character)
            if is_bpe:
                for piece in candidates:
                    if len(piece) == 1 or is_valid_pair(
                        backpointers[-len(piece)], piece
                    ):
                        break
            else:
                piece = self._best_scored(candidates, path_scores)
            backpointers.append(piece)
            if len(backpointers) > flush_threshold:
                convergence_point = self._convergence(backpointers)
                yield from _backtrack(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[: -self._longest]
                # Paths may not converge on periodic text, so back off before checking again.
                flush_threshold = max(
                    self._longest, 2 * (len(backpointers) - self._longest)
                )
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _pieces_ending(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that can start a piece, and the candidate final pieces.

        Candidates are ordered longest first.
        """
        suffixes = [
            self._stems[text[i:]]
            for i in range(len(text) + 1)
            if text[i:] in self._stems
        ]
        return suffixes[0], (
            *(s for s in suffixes if len(s) > 1 and s in self._scores),
            text[-1],
        )

    def _best_scored(
        self, candidates: tuple[str, ...], path_scores: list[float]
    ) -> str:
        scores = [
            path_scores[-len(p)] + self._scores.get(p, self._unknown_score)
            for p in candidates
        ]
        path_scores.append(max(scores))
        return candidates[scores.index(path_scores[-1])]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) reproduces both pieces."""
        symbols = [*left, *right]
        get_score = self._scores.get
        merge_scores = [
            get_score(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        boundary = len(left) - 1
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            if i == boundary:
                return False
            boundary -= i < boundary
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols[-1] == right

    def _convergence(self, backpointers: list[str]) -> int:
        """Return the latest boundary shared by all surviving paths."""
        heads = set(range(len(backpointers) - self._longest, len(backpointers)))
        while len(heads) > 1:
            head = max(heads)
            heads.remove(head)
            heads.add(head - len(backpointers[head]))
        return heads.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    """Return the pieces from the start of the window up to ``boundary``."""
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(pieces[-1])
    return pieces[::-1]
