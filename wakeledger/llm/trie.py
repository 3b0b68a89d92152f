"""A double-array trie (Aoe, 1989) with vectorized search from every position in a buffer."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_FREE_SLOT = -1


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    State ``s`` transitions on byte ``b`` to ``t = base[s] + b``, provided ``check[t] == s``.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        capacity = 2 * sum(map(len, entries)) + 1024
        occupied = bytearray(capacity)
        base = {}
        check = {}
        value = {}
        occupied[0] = 1
        stack, search_from = [(0, 0, sorted(entries))], 0
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.index(0, max(search_from, min_byte))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            if slot + 1024 > len(occupied):
                occupied.extend(bytes(capacity))
            # Skip free slots far behind the latest allocation, since they are rarely usable.
            base[state], search_from = slot - min_byte, max(search_from, slot - 256)
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))

        def to_dense_array(sparse: dict[int, int], default: int) -> np.ndarray:
            dense = np.full(occupied.rindex(1) + 257, default, np.int32)
            dense[list(sparse)] = list(sparse.values())
            return dense

        self.base = to_dense_array(base, 0)
        self.check = to_dense_array(check, _FREE_SLOT)
        self.value = to_dense_array(value, _FREE_SLOT)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and value of every match in ``data`` with ``end <= limits[start]``."""
        start = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        results = [(start[:0], start[:0], state[:0])]
        length = 0
        while len(start):
            child = self.base[state] + data[start + length]
            has_transition = self.check[child] == state
            start = start[has_transition]
            state = child[has_transition]
            length = length + 1
            value = self.value[state]
            match_idx = np.flatnonzero(value != _FREE_SLOT)
            results.append(
                (start[match_idx], start[match_idx] + length, value[match_idx])
            )
            has_more = start + length < limits[start]
            start, state = start[has_more], state[has_more]
        return tuple(np.concatenate(parts) for parts in zip(*results))
