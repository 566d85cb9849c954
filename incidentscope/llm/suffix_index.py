"""Words within one edit of each other, found by suffix ranks of a delimited word list.

The words are joined with delimiters and all suffixes of that text are ranked. The suffixes that
begin with some string have neighbouring ranks, so a search keeps one interval of ranks and
narrows it by one character at a time. A word list is indexed twice, once as it is and once
reversed, so that a search can begin at either end of a word.

An edit leaves at least one half of a word whole. Each search therefore matches one half exactly,
which costs one interval, and only branches to other characters in the other half.
"""

from __future__ import annotations

import numpy as np

END, DELIMITER, FIRST_CHARACTER = 0, 1, 2
TABLE_CELLS = 24_000_000
QUERY_BATCH = 4096


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the length that is compared."""
    n, rank, step = len(codes), codes.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (n + codes.max() + 2) + following
        order = np.argsort(key, kind="stable")
        found = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, found[1:] != found[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


def text_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each closed by a -1, and where each word begins."""
    text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.int32).copy()
    ends = np.cumsum([len(w) + 1 for w in words])
    text[ends - 1] = -1
    return text, np.append(0, ends)


class SuffixIndex:
    """Rank intervals over distinct, sorted ``words``, which are searched from their last character on."""

    def __init__(self, words: list[str]):
        text, _ = text_codes(words)
        self.characters = np.unique(text[text >= 0])
        codes = np.concatenate([[DELIMITER], self.encode(text), [END]])
        order = suffix_order(codes)
        width = len(self.characters) + FIRST_CHARACTER + 1  # the last column is for characters not listed
        before = codes[order - 1]
        table = np.zeros((len(codes) + 1, width), np.int32)
        table[np.arange(1, len(codes) + 1), before] = 1
        np.cumsum(table, axis=0, out=table)
        table += (np.cumsum(table[-1]) - table[-1]).astype(np.int32)
        self.table = table
        self.delimited = (int(table[0, DELIMITER]), int(table[-1, DELIMITER]))

    def encode(self, text: np.ndarray) -> np.ndarray:
        """Characters as columns of the table; a word's end is the delimiter."""
        at = np.searchsorted(self.characters, text)
        known = np.append(self.characters, -2)[at] == text
        codes = np.where(known, at, len(self.characters)) + FIRST_CHARACTER
        return np.where(text < 0, DELIMITER, codes)

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one edit after the first ``exact`` characters of the query.

        Queries are read from their first character on, so they are the reverse of what they look for.
        Each pair is found once: where a character repeats, only its last place is edited.
        """
        text, starts = text_codes(queries)
        text, length = self.encode(text), np.diff(starts) - 1
        query = np.arange(len(queries))
        low, high = (np.full(len(queries), x) for x in self.delimited)
        edited = [np.empty(0, np.int64)] * 4
        found = []
        place = 0
        while len(query) or len(edited[0]):
            here = text[starts[query] + place]
            branch = np.flatnonzero(exact[query] <= place)
            if len(branch):
                edited = self._branch(edited, query[branch], place, low[branch], high[branch], here[branch], length, text, starts)
            edited = self._step(edited, text, starts, length, found)
            low, high = self.table[low, here], self.table[high, here]
            open_ = (low < high) & (place < length[query])
            query, low, high = query[open_], low[open_], high[open_]
            place += 1
        pairs = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        # The first two suffixes are the text's end and its last delimiter.
        return pairs[0], pairs[1] - 2

    def _branch(self, edited, query, place, low, high, here, length, text, starts):
        """Adds the states reached by one edit at ``place`` to (query, place, low, high) of ``edited``."""
        inside = place < length[query]
        following = text[starts[query] + np.minimum(place + 1, length[query])]
        dropped = inside & (here != following)
        lows, highs = self.table[low], self.table[high]
        state, character = np.nonzero(lows[:, FIRST_CHARACTER:] < highs[:, FIRST_CHARACTER:])
        character += FIRST_CHARACTER
        other = character != here[state]
        state, character = state[other], character[other]
        new_low, new_high = lows[state, character], highs[state, character]
        swapped = inside[state]
        parts = [
            (query[dropped], np.full(dropped.sum(), place + 1), low[dropped], high[dropped]),
            (query[state], np.full(len(state), place), new_low, new_high),
            (query[state][swapped], np.full(swapped.sum(), place + 1), new_low[swapped], new_high[swapped]),
        ]
        return [np.concatenate(x) for x in zip(edited, *parts, strict=True)]

    def _step(self, edited, text, starts, length, found):
        """Follows each edited state by its query's next character; whole words go to ``found``."""
        query, place, low, high = edited
        here = text[starts[query] + place]
        low, high = self.table[low, here], self.table[high, here]
        open_ = low < high
        query, place, low, high = query[open_], place[open_], low[open_], high[open_]
        done = place == length[query]
        found.append(np.stack([query[done], low[done]]).astype(np.int64))
        return [query[~done], place[~done] + 1, low[~done], high[~done]]


def near_words(words: list[str], queries: list[str], exact: np.ndarray):
    """Yields arrays (query, word) of places in the lists: pairs one edit apart behind the first ``exact`` characters.

    The word list is indexed in parts whose tables have a bounded number of cells.
    """
    turned = [w[::-1] for w in words]
    order = sorted(range(len(words)), key=turned.__getitem__)
    limit = TABLE_CELLS // (len(set().union(*words)) + FIRST_CHARACTER + 1) if words else 1
    part = np.cumsum([len(turned[i]) + 1 for i in order]) // limit
    for number in np.unique(part):
        chosen = np.array(order)[part == number]
        index = SuffixIndex([turned[i] for i in chosen])
        for first in range(0, len(queries), QUERY_BATCH):
            last = first + QUERY_BATCH
            query, word = index.near(queries[first:last], exact[first:last])
            yield query + first, chosen[word]
