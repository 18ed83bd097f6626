"""A run-length grammar built by recompression, and longest common extensions through it.

Recompression alternates two steps until one symbol is left.  *Block*
compression replaces each maximal run of one symbol by a new symbol.  *Pair*
compression splits the symbols into a left and a right half and replaces each
left symbol followed by a right one.  Both depend only on the symbols nearby, so
equal stretches of the text get equal symbols, save for a few at their ends.
Two places are therefore compared in few steps: up while their symbols agree,
then down to the first word that differs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .common import mix


@dataclass
class Level:
    """Symbols of one level, and how they group into those of the next."""

    symbols: np.ndarray
    parent: np.ndarray  # of each symbol, its symbol in the next level
    first: np.ndarray  # of each symbol in the next level, its first symbol here, and the end
    blocks: bool  # whether the next level joins runs of one symbol, or else pairs


class Grammar:
    """Grammar of a sequence of numbers below 2**31 whose last number occurs nowhere else."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        self.top = np.asarray(sequence, np.int64)
        self._names = int(self.top.max()) + 1
        seed = 0
        while len(self.top) > 1:
            self._join(self.top[1:] != self.top[:-1], True)
            if len(self.top) > 1:
                seed += 1
                left = (mix(self.top + (seed << 40)) & np.uint64(1)).astype(bool)
                self._join(~(left[:-1] & ~left[1:]), False)

    def _join(self, apart: np.ndarray, blocks: bool) -> None:
        """Join neighbours that aren't apart into new symbols, equal ones for equal contents."""
        if apart.all():
            return
        here = self.top
        first = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(here)]])
        size = np.diff(first)
        joined = np.flatnonzero(size > 1)
        at = first[joined]
        other = size[joined] if blocks else here[at + 1]
        names, same = np.unique((here[at] << 32) | other, return_inverse=True)
        above = here[first[:-1]]
        above[joined] = self._names + same
        self._names += len(names)
        self.levels.append(Level(here, np.repeat(np.arange(len(size)), size), first, blocks))
        self.top = above

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many numbers from place ``a`` on equal those from place ``b`` on, for pairs of different places."""
        begin, a, b = a, a.copy(), b.copy()
        stopped = np.zeros(len(a), np.int64)  # the level where the symbols at both places differ
        going = np.arange(len(a))
        for k, level in enumerate(self.levels):
            x, y = a[going], b[going]
            same = level.symbols[x] == level.symbols[y]
            stopped[going[~same]] = k
            going, x, y = going[same], x[same], y[same]
            if not len(going):
                break
            up_x, up_y = level.parent[x], level.parent[y]
            inside = (level.first[up_x] != x) | (level.first[up_y] != y)
            if level.blocks:  # leave the shorter rest of the two runs behind
                rest_x, rest_y = level.first[up_x + 1] - x, level.first[up_y + 1] - y
                step, ended = np.where(inside, np.minimum(rest_x, rest_y), 0), inside & (rest_x != rest_y)
            else:  # one of the places is the right half of a pair, so the next symbol begins a group at both
                step, ended = inside.astype(np.int64), np.zeros(len(going), bool)
            x, y = x + step, y + step
            a[going], b[going] = np.where(ended, x, level.parent[x]), np.where(ended, y, level.parent[y])
            stopped[going[ended]] = k
            going = going[~ended]
        for k in range(int(stopped.max(initial=0)), 0, -1):
            level = self.levels[k - 1]
            down = np.flatnonzero(stopped >= k)
            x, y = a[down], b[down]
            size_x, size_y = level.first[x + 1] - level.first[x], level.first[y + 1] - level.first[y]
            x, y = level.first[x], level.first[y]
            # Groups that differ share at most one symbol, or the shorter of two runs of it.
            step = np.where(level.symbols[x] == level.symbols[y], np.minimum(size_x, size_y) if level.blocks else 1, 0)
            a[down], b[down] = x + step, y + step
        return a - begin
