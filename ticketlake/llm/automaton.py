"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the automaton accepts exactly the token sequences that the
merges can produce. Each word therefore matches a unique path, whose labels are its encoding.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Tables are stored in pages of 2**n entries, and identical pages are deduplicated.
_ARC_PAGE_BITS = 9
_TRIE_PAGE_BITS = 5
_NONE = -1


@dataclass(frozen=True)
class Automaton:
    """BPE transition tables. Labels index the tokens; ``token_id`` maps them to vocabulary ids.

    All arcs with the same label lead to the same state, ``target[label]``, so one bit per state
    and label is sufficient. State 0 is the initial state. The trie finds the label of the longest
    prefix match, and ``shorter`` gives the next longest. Tables indexed by label end with a
    sentinel entry for ``_NONE``.
    """

    arc_pages: np.ndarray
    arc_bits: np.ndarray
    target: np.ndarray
    token_id: np.ndarray
    length: np.ndarray
    shorter: np.ndarray
    trie_pages: np.ndarray
    trie_children: np.ndarray
    trie_label: np.ndarray

    def has_arc(self, state: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return whether ``state`` has an outgoing arc with ``label``."""
        page = self.arc_pages.take(
            state * self.arc_pages.shape[1] + (label >> _ARC_PAGE_BITS)
        )
        bit_offset = label & (1 << _ARC_PAGE_BITS) - 1
        return (
            self.arc_bits.take(page + (bit_offset >> 3)) >> (bit_offset & 7) & 1
        ).astype(bool)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words delimited by ``offsets`` into token ids and token offsets.

        Vectorised across words: each takes the longest matching arc and backtracks at dead ends.
        Only one path leads to any position, so the run time is linear in the word length.
        """
        longest = self._longest_labels(symbols, offsets)
        path_labels = np.full(len(symbols), _NONE, np.int32)
        start, end = offsets[:-1], offsets[1:]
        pos, label = start.copy(), longest[start]
        while pos.size:
            prev_label = np.where(pos > start, path_labels[pos - 1], _NONE)
            backtracking = np.flatnonzero(label == _NONE)
            advancing = np.flatnonzero(
                self.has_arc(self.target[prev_label], label) & (label != _NONE)
            )
            path_labels[pos[backtracking] - 1] = _NONE
            pos[backtracking] -= self.length[prev_label[backtracking]]
            label[backtracking] = prev_label[backtracking]
            pos[advancing] += self.length[label[advancing]]
            path_labels[pos[advancing] - 1] = label[advancing]
            label = self.shorter[label]
            label[advancing] = longest.take(pos[advancing], mode="clip")
            unfinished = np.flatnonzero(pos < end)
            pos, label, start, end = (
                column[unfinished] for column in (pos, label, start, end)
            )
        token_ends = np.flatnonzero(path_labels != _NONE)
        return self.token_id[path_labels[token_ends]], np.searchsorted(
            token_ends, offsets
        )

    def _longest_labels(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # A sentinel from the last page, which no token uses, ends the traversal after each word.
        num_pages = self.trie_pages.shape[1]
        sentinel = num_pages - 1 << _TRIE_PAGE_BITS
        delimited = np.insert(symbols, offsets[1:], sentinel)
        page = delimited >> _TRIE_PAGE_BITS
        slot = delimited & (1 << _TRIE_PAGE_BITS) - 1
        deepest_node = np.zeros(len(delimited), np.int32)
        starts = active = np.flatnonzero(delimited != sentinel)
        node, depth = deepest_node[active], 0
        while active.size:
            children = self.trie_pages.take(node * num_pages + page[depth:][active])
            node = self.trie_children.take(children + slot[depth:][active])
            matched = np.flatnonzero(node)
            active = active[matched]
            node = node[matched]
            depth = depth + 1
            deepest_node[active] = node
        return self.trie_label[deepest_node[starts]]


def compile_automaton(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> Automaton:
    """Build the automaton from each symbol's token id and the merges ``(left, right, merged)``.

    Construction starts from a single state that accepts everything and applies the merges in
    order: ``merged`` gets the target state of ``right``, and ``left`` is redirected to a copy of
    its old state that forbids ``right`` and every token that later merges extend it into. Each
    state is represented as a bitset of its forbidden labels.
    """
    label, extension_start, extension_end = _assign_labels(alphabet, merges)
    forbidden = dict.fromkeys(alphabet, 0)
    token_symbols = {token: (symbol,) for symbol, token in enumerate(alphabet)}
    for left, right, merged in merges:
        if (
            left in forbidden
            and right in forbidden
            and not forbidden[left] >> label[right] & 1
        ):
            token_symbols[merged], forbidden[merged] = (
                token_symbols[left] + token_symbols[right],
                forbidden[right],
            )
            forbidden[left] |= 1 << label[right] | (1 << extension_end[right]) - (
                1 << extension_start[right]
            )
        extension_start[left] = extension_end[merged]

    states = {0: 0}
    target, token_id, length = np.zeros((3, len(label) + 1), np.int32)
    for token, symbols in token_symbols.items():
        target[label[token]] = states.setdefault(forbidden[token], len(states))
        token_id[label[token]], length[label[token]] = token, len(symbols)
    label_by_symbols = {
        symbols: label[token] for token, symbols in token_symbols.items()
    }
    trie = _build_trie(label_by_symbols, len(alphabet), len(label))
    return Automaton(
        *_build_arc_table(list(states), len(label)), target, token_id, length, *trie
    )


def _assign_labels(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int], dict[int, int]]:
    """Label tokens in pre-order, so that each token's extensions follow it in merge order.

    Return each token's label, and the start and end of the label range of its extensions.
    """
    subtree_size = dict.fromkeys(alphabet, 1)
    for left, right, merged in merges:
        if (
            merged in subtree_size
            or left not in subtree_size
            or right not in subtree_size
        ):
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        subtree_size[merged] = 1
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    label, next_label = {}, defaultdict(int)
    for parent, token in [(None, symbol) for symbol in alphabet] + [
        m[::2] for m in merges
    ]:
        label[token], next_label[token] = next_label[parent], next_label[parent] + 1
        next_label[parent] += subtree_size[token]
    return (
        label,
        {token: token_label + 1 for token, token_label in label.items()},
        next_label,
    )


def _build_arc_table(
    states: Sequence[int], num_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    page_bytes = 1 << _ARC_PAGE_BITS - 3
    index = np.zeros((len(states), (num_labels >> _ARC_PAGE_BITS) + 1), np.int32)
    pages = {}
    for state, forbidden in enumerate(states):
        row = forbidden.to_bytes(index.shape[1] * page_bytes, "little")
        index[state] = [
            pages.setdefault(row[start : start + page_bytes], len(pages))
            for start in range(0, len(row), page_bytes)
        ]
    return index * page_bytes, ~np.frombuffer(b"".join(pages), np.uint8)


def _build_trie(
    label_by_symbols: dict[tuple, int], num_symbols: int, num_labels: int
) -> tuple[np.ndarray, ...]:
    edges, longest = {}, [_NONE]
    shorter = np.full(num_labels + 1, _NONE, np.int32)
    for symbols in sorted(label_by_symbols):
        node = 0
        for symbol in symbols:
            if (node, symbol) not in edges:
                edges[node, symbol] = len(longest)
                longest.append(longest[node])
            node = edges[node, symbol]
        shorter[label_by_symbols[symbols]], longest[node] = (
            longest[node],
            label_by_symbols[symbols],
        )

    parent, symbol = np.array(list(edges)).T
    index = np.zeros((len(longest), (num_symbols - 1 >> _TRIE_PAGE_BITS) + 2), np.int32)
    cells = parent * index.shape[1] + (symbol >> _TRIE_PAGE_BITS)
    used_cells = np.unique(cells)
    index.ravel()[used_cells] = np.arange(1, len(used_cells) + 1) << _TRIE_PAGE_BITS
    children = np.zeros(len(used_cells) + 1 << _TRIE_PAGE_BITS, np.int32)
    children[index.take(cells) + (symbol & (1 << _TRIE_PAGE_BITS) - 1)] = list(
        edges.values()
    )
    return shorter, index, children, np.array(longest, np.int32)
