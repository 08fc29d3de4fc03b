"""A compressed FM-index over a list of numbers, for searches of many patterns at once."""

import numpy as np

ONE, SIX, LOW = np.uint64(1), np.uint64(6), np.uint64(63)


class FmIndex:
    """Counts and tells apart the places of patterns of up to `longest` symbols.

    `text` holds symbols from 0.  The rotated text is kept in a wavelet tree in
    matrix form: one packed bit per symbol and level, with a running count per
    64 bits.  Suffixes are ordered by their first `longest` symbols only.
    """

    def __init__(self, text: np.ndarray, longest: int):
        # An end mark below all symbols keeps the suffixes' order right when they turn round.
        text = np.append(text + 1, 0)
        n, size = len(text), int(text.max()) + 1
        rank, width = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while width < longest:
            later = np.zeros(n, np.int64)
            later[:n - width] = rank[width:] + 1
            key = rank * (n + size + 1) + later
            order = np.argsort(key, kind="stable")
            sorted_key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])[:n]
            width *= 2
        column = text[order - 1].astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.levels = []
        for bit in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            bits = (column >> np.uint64(bit)) & ONE
            packed = np.packbits(np.concatenate([bits.astype(np.uint8), np.zeros(64 + -n % 64, np.uint8)]),
                                 bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            zeros = n - int(counts[-1])
            self.levels.append((np.uint64(bit), packed, counts, zeros))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        # Where each symbol's run begins after the last level, against its run among the suffixes.
        first = np.zeros(size, np.int64)
        change = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        first[column[change].astype(np.int64)] = change
        self.shift = self.starts[:-1] - first

    def step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The suffix place that `at` leads to when each pattern gets one more symbol in front.

        Symbols count from 1 here, after the end mark.
        """
        wanted = symbols.astype(np.uint64)
        for bit, packed, counts, zeros in self.levels:
            block = at >> 6
            ones = counts[block] + np.bitwise_count(packed[block] & ((ONE << (at.astype(np.uint64) & LOW)) - ONE))
            at = np.where((wanted >> bit) & ONE, zeros + ones, at - ones)
        return at + self.shift[symbols]

    def repeated(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the patterns text[a:a + length], those found more than once, and their first suffix.

        Searches backward from each pattern's last symbol, and leaves a pattern
        when a single match is left.  Returns indices into `at`, and for each a
        number that equal patterns share.
        """
        left = np.arange(len(at))
        last = text[at + length - 1] + 1
        low, high = self.starts[last], self.starts[last + 1]
        for j in range(length - 2, -1, -1):
            more = high - low > 1
            left, low, high = left[more], low[more], high[more]
            symbols = text[at[left] + j] + 1
            low, high = self.step(symbols, low), self.step(symbols, high)
        more = high - low > 1
        return left[more], low[more]
