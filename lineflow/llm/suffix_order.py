"""Deep-shallow ordering of byte strings: which ones repeat an earlier one.

Strings are first ordered by their leading words, one word after the other
within groups that are still equal, as multikey quicksort does.  Groups that
stay equal to the shallow depth share a long prefix; a blind trie, which
looks at one byte per branching and compares in full only once, orders each.
"""

from __future__ import annotations

import numpy as np

WORD, SHALLOW_WORDS = 8, 3


class BlindTrie:
    """Strings of one length, kept by the bytes at which they branch."""

    def __init__(self, text: bytes, length: int):
        self.text, self.length, self.root = text, length, None

    def add(self, at: int) -> bool:
        """Insert the string that starts at ``at``; False if an equal one is there already."""
        text, length = self.text, self.length
        if self.root is None:
            self.root = at
            return True
        node = self.root
        while not isinstance(node, int):  # blindly: only branching bytes are looked at
            node = node[1].get(text[at + node[0]], node[2])
        string, other = text[at:at + length], text[node:node + length]
        if string == other:
            return False
        low, high = 0, length - 1  # the first difference, by halving
        while low < high:
            middle = (low + high + 1) // 2
            if string[:middle] == other[:middle]:
                low = middle
            else:
                high = middle - 1
        above, node = None, self.root
        while not isinstance(node, int) and node[0] < low:
            above, node = node, node[1][text[at + node[0]]]
        if not isinstance(node, int) and node[0] == low:
            node[1][string[low]] = at
            return True
        branch = (low, {other[low]: node, string[low]: at}, at)
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch
        return True


def words_at(data: np.ndarray) -> np.ndarray:
    """The 8-byte word that starts at each position, as one integer."""
    word = data.astype(np.uint64)
    for half in (1, 2, 4):
        word = (word[:-half] << np.uint64(8 * half)) | word[half:]
    return word


def repeats(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each string ``text[start:start + length]`` equals one listed before it."""
    found = np.zeros(len(starts), bool)
    words = words_at(np.frombuffer(text, np.uint8))
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(min(SHALLOW_WORDS, length // WORD)):
        key = words[starts[order] + depth * WORD]
        by_key = np.lexsort((order, key, group))
        order, key, group = order[by_key], key[by_key], group[by_key]
        new = np.r_[True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])]
        group = np.cumsum(new)
        many = np.bincount(group)[group] > 1
        order, group = order[many], group[many]
        if not len(order):
            return found
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    places, positions = order.tolist(), starts[order].tolist()
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        trie = BlindTrie(text, length)
        for i in range(first, last):
            if not trie.add(positions[i]):
                found[places[i]] = True
    return found
