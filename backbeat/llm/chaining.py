"""Collinear chaining and alignment for one pair of documents. Positions are word offsets."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from operator import ne
from typing import NamedTuple


class Match(NamedTuple):
    """Merged seeds on one diagonal, whose start positions span ``length`` words from ``at`` and ``source_at``."""

    at: int
    source_at: int
    length: int


class Alignment(NamedTuple):
    """Two aligned half-open spans and their edit count (substitutions, insertions and deletions)."""

    start: int
    source_start: int
    end: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree with point updates and prefix-maximum queries, both in logarithmic time."""

    def __init__(self, size: int, min_value: tuple):
        self._tree = [min_value] * (size + 1)

    def offer(self, rank: int, value: tuple) -> None:
        """Update the maximum at the 1-based ``rank`` with ``value``."""
        while rank < len(self._tree):
            self._tree[rank] = max(self._tree[rank], value)
            rank += rank & -rank

    def up_to(self, rank: int) -> tuple:
        prefix_max = self._tree[0]
        while rank:
            prefix_max = max(prefix_max, self._tree[rank])
            rank -= rank & -rank
        return prefix_max


def merge_seeds(seeds: Iterable[tuple[int, int]], max_gap: int) -> list[Match]:
    """Merge consecutive sorted ``(pos, source_pos)`` seeds at most ``max_gap`` apart on the same diagonal."""
    runs, diagonal, prev_pos = [], None, 0
    for pos, source_pos in seeds:
        if source_pos - pos == diagonal and pos - prev_pos <= max_gap:
            runs[-1][2] += pos - prev_pos
        else:
            runs.append([pos, source_pos, 1])
        diagonal, prev_pos = source_pos - pos, pos
    return list(map(Match._make, runs))


def chain_scores(
    matches: Sequence[Match], bonus: float, gap_cost: float
) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, with its predecessor's index or -1.

    A match scores its length plus ``bonus``, and each word between two matches, in either document, costs
    ``gap_cost``. Matches must be sorted and non-overlapping on ``at``. The gap cost decomposes into
    one term per endpoint, so the best predecessor is a prefix maximum over the source positions
    (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted(match.source_at + match.length for match in matches)
    tree = MaxFenwickTree(len(matches), (float("-inf"), -1))
    scores = []
    for index, (pos, source_pos, length) in enumerate(matches):
        prefix_max, predecessor = tree.up_to(bisect_right(source_ends, source_pos))
        predecessor_score = prefix_max - gap_cost * (pos + source_pos)
        score = length + bonus + max(predecessor_score, 0)
        scores.append((score, predecessor if predecessor_score > 0 else -1))
        rank = bisect_right(source_ends, source_pos + length)
        tree.offer(rank, (score + gap_cost * (pos + source_pos + 2 * length), index))
    return scores


def chains(
    matches: Sequence[Match], bonus: float, gap_cost: float
) -> Iterator[list[Match]]:
    """Partition the matches into collinear chains, yielding the highest-scoring chain first."""
    if len(matches) == 1:
        yield list(matches)
        return
    scores = chain_scores(matches, bonus, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def extend_alignment(
    words: Sequence, source: Sequence, penalty: float, patience: float
) -> tuple[tuple, int | None]:
    """Align two sequences from their starts using greedy X-drop extension (Zhang et al., 2000).

    An aligned word scores 1 and an edit costs ``penalty``. Paths more than ``patience`` below the best
    score are pruned. Returns the best endpoint as ``(words consumed, source consumed, edits)``, and the
    edit count of the full alignment, or ``None`` if no path reached the end of both sequences.
    """
    n_words, n_source = len(words), len(source)
    best_score = 0.0
    best_endpoint = (0, 0, 0)
    edits = 0
    frontier = {0: 0}
    while frontier:
        next_frontier = {}
        for diagonal, pos in frontier.items():
            limit = min(n_words, n_source - diagonal)
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score = pos + diagonal / 2 - penalty * edits
            if score > best_score:
                best_score = score
                best_endpoint = (pos, pos + diagonal, edits)
            if pos == n_words and pos + diagonal == n_source:
                return best_endpoint, edits
            if score >= best_score - patience:
                for next_diagonal, next_pos in (
                    (diagonal - 1, pos + 1),
                    (diagonal, pos + 1),
                    (diagonal + 1, pos),
                ):
                    in_bounds = (
                        next_pos <= n_words and next_pos + next_diagonal <= n_source
                    )
                    if in_bounds and next_pos > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_pos
        frontier, edits = next_frontier, edits + 1
    return best_endpoint, None


def align_chain(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    penalty: float,
    patience: float,
) -> Iterator[Alignment]:
    """Align a chain by filling the gaps between its matches and extending both ends.

    A gap that is too divergent to align splits the chain into separate alignments.
    """
    starts, edits, end, source_end = None, 0, 0, 0
    for match in [*chain, None]:
        pos, source_pos, length = match or (len(words), len(source), 0)
        gap = words[end:pos], source[source_end:source_pos]
        if starts:
            (right_ext, source_right_ext, ext_edits), gap_edits = extend_alignment(
                *gap, penalty, patience
            )
            if match and gap_edits is not None:
                edits += gap_edits
            else:
                yield Alignment(
                    *starts,
                    end + right_ext,
                    source_end + source_right_ext,
                    edits + ext_edits
                )
                starts = None
        if match and not starts:
            (left_ext, source_left_ext, edits), _ = extend_alignment(
                gap[0][::-1], gap[1][::-1], penalty, patience
            )
            starts = pos - left_ext, source_pos - source_left_ext
        end = pos + length
        source_end = source_pos + length
        edits += sum(map(ne, words[pos:end], source[source_pos:source_end]))
