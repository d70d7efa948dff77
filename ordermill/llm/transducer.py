"""Byte-pair encoding (BPE) compiled into a deterministic transducer that counts tokens.

Input symbols are bytes, with `WORD_END` added to the last byte of a word. The construction relies
on one invariant: until a merge crosses a position, the prefix before it is merged exactly as it
would be in isolation. The token ending at a new byte therefore grows leftwards, each time by
merging with the prefix's final token at that stage of merging.

A state is the suffix of the word that a later merge can still affect. For each position in it where
a token can still start, the state stores the number of preceding tokens, and the tokens that ended
there with the rank of the merge that consumed each. A transition emits the number of tokens that
become final. The pending text is always a prefix of a vocabulary token, so the number of states is
finite. As in a regular expression engine, states are compiled lazily on first use.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from ordermill.llm.pretokens import decode_byte_level

WORD_END = 256
START = 0

_SYMBOL_BITS = 9
_SLOT_BITS = 22
# Knuth's multiplier for hashing 32-bit keys.
_HASH_MULTIPLIER = np.uint32(2654435761)
_TRANSITION_DTYPE = np.dtype(
    [("key", "u4"), ("target", "u4"), ("emitted", "i4"), ("padding", "u4")]
)
_EMPTY_KEY = 0xFFFFFFFF
_MAX_TRANSITIONS = 600_000
# Below this many active lanes, a scalar loop is faster than vectorized steps.
_MIN_LANES = 32


class _Boundary(NamedTuple):
    position: int
    tokens_before: int
    # Tokens ending here that can still merge rightwards, each with an exclusive merge rank limit.
    endings: tuple[tuple[str, float], ...]


# The pending symbols as characters, and their boundaries in reverse order.
_State = tuple[str, tuple[_Boundary, ...]]
_START_STATE: _State = ("", (_Boundary(0, 0, ()),))


class CountingTransducer:
    """A token-counting transducer built from a byte-level vocabulary's `merges`, in rank order.

    `suffix` is the vocabulary's end-of-word suffix, if it has one.
    """

    def __init__(self, merges: Iterable[tuple[str, str]], suffix: str | None):
        self._suffix = suffix
        self._formed_by: dict[str, tuple[int, str]] = {}
        # Lowest merge rank, keyed by left token and then by proper prefix of the right token.
        self._earliest: dict[str, dict[str, int]] = {}
        for rank, (left, right) in enumerate(merges):
            left, right = decode_byte_level(left), self._spelled(right)
            parts_known = all(
                len(part) == 1 or part in self._formed_by for part in (left, right)
            )
            if not parts_known or left + right in self._formed_by:
                raise ValueError(
                    f"merge {rank} does not make a new token from two earlier ones"
                )
            self._formed_by[left + right] = rank, right
            rank_by_prefix = self._earliest.setdefault(left, {})
            for length in range(len(right)):
                rank_by_prefix.setdefault(right[:length], rank)
        self._table = np.empty(1 << _SLOT_BITS, _TRANSITION_DTYPE)
        self._forget()

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its limit, invalidating existing state ids."""
        if len(self._transitions) > _MAX_TRANSITIONS:
            self._forget()

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process spans of `symbols` in lockstep and return the final states and emitted counts."""
        order = np.argsort(starts - stops, kind="stable")
        state = states[order].astype(np.uint32)
        cursor = starts[order]
        stop = stops[order]
        emitted = np.zeros(len(order), np.int64)
        negated_lengths, steps = cursor - stop, 0
        while (lanes := np.searchsorted(negated_lengths, -steps)) >= _MIN_LANES:
            transitions = self._look_up(
                state[:lanes] << _SYMBOL_BITS | symbols.take(cursor[:lanes])
            )
            state[:lanes] = transitions["target"]
            emitted[:lanes] += transitions["emitted"]
            cursor[:lanes] += 1
            steps += 1
        for lane in range(lanes):
            state_id, total = int(state[lane]), 0
            for symbol in symbols[cursor[lane] : stop[lane]].tolist():
                state_id, count = self._transition(state_id << _SYMBOL_BITS | symbol)
                total += count
            state[lane], emitted[lane] = state_id, emitted[lane] + total
        inverse_order = np.argsort(order)
        return state[inverse_order], emitted[inverse_order]

    def _forget(self) -> None:
        self._states = [_START_STATE]
        self._numbers = {_START_STATE: START}
        self._transitions: dict[int, tuple[int, int]] = {}
        self._table["key"] = _EMPTY_KEY

    def _spelled(self, token: str) -> str:
        if not (self._suffix and token.endswith(self._suffix)):
            return decode_byte_level(token)
        decoded = decode_byte_level(token.removesuffix(self._suffix))
        return decoded[:-1] + chr(ord(decoded[-1]) + WORD_END)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in the direct-mapped cache, populating it on a miss."""
        slots = keys * _HASH_MULTIPLIER >> 32 - _SLOT_BITS
        transitions = self._table.take(slots)
        misses = np.flatnonzero(transitions["key"] != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            rows = [(key, *self._transition(key), 0) for key in missing_keys.tolist()]
            self._table[slots[misses]] = transitions[misses] = np.array(
                rows, _TRANSITION_DTYPE
            )[inverse]
        return transitions

    def _transition(self, key: int) -> tuple[int, int]:
        if (transition := self._transitions.get(key)) is None:
            source, symbol = divmod(key, 1 << _SYMBOL_BITS)
            state, emitted = self._compile(self._states[source], symbol)
            target = self._numbers.setdefault(state, len(self._states))
            if target == len(self._states):
                self._states.append(state)
            transition = self._transitions[key] = target, emitted
        return transition

    def _compile(self, state: _State, symbol: int) -> tuple[_State, int]:
        """Return the state after consuming `symbol` and the number of tokens it finalizes."""
        text = state[0] + chr(symbol if self._suffix else symbol % WORD_END)
        boundaries = {boundary.position: boundary for boundary in state[1]}
        token, endings = text[-1], []
        while merge := self._next_merge(boundaries[len(text) - len(token)], token):
            endings.append((token, merge[0]))
            token = merge[1]
        total = boundaries[len(text) - len(token)].tokens_before + 1
        if symbol >= WORD_END:
            return _START_STATE, total

        new_boundary = _Boundary(len(text), total, (*endings, (token, math.inf)))
        reachable, live_boundaries = {len(text)}, []
        for position, tokens_before, candidates in (new_boundary, *state[1]):
            if position in reachable:
                mergeable = tuple(
                    end for end in candidates if self._may_merge(*end, text[position:])
                )
                reachable.update(position - len(left) for left, _ in mergeable)
                live_boundaries.append((position, tokens_before, mergeable))
        start, emitted, _ = live_boundaries[-1]
        shifted = tuple(
            _Boundary(pos - start, count - emitted, ends)
            for pos, count, ends in live_boundaries
        )
        return (text[start:], shifted), emitted

    def _next_merge(self, boundary: _Boundary, token: str) -> tuple[int, str] | None:
        """Return the rank and result of the first leftward merge of `token`, or `None`."""
        for left, rank_limit in boundary.endings:
            rank, right = self._formed_by.get(left + token, (math.inf, None))
            if rank < rank_limit and right == token:
                return rank, left + token
        return None

    def _may_merge(self, left: str, rank_limit: float, right_prefix: str) -> bool:
        return (
            left in self._earliest
            and self._earliest[left].get(right_prefix, math.inf) < rank_limit
        )
