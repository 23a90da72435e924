"""Compile byte-level regular expressions into minimal deterministic finite automata (DFAs).

Patterns are parsed by Python's ``re`` parser. Literals, character classes, groups, alternation,
greedy quantifiers and inline flags are supported; anchors, lookarounds, lazy quantifiers and
backreferences are rejected.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# Never occurs in UTF-8 and is not matched by any pattern, so it can safely delimit texts.
SEPARATOR = b"\xff"

_MAX_STATES = 20_000
_MAX_PATTERNS = 63
_LANE_BYTES = 509


@dataclass(frozen=True)
class Automaton:
    """A DFA with a transition table indexed by state and byte.

    ``accepts`` holds each state's bitmask of matching patterns. Accepting states are numbered last.
    """

    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan ``data`` and return the accepting positions, ascending, with their pattern bitmasks.

        The bytes are split into lanes that run in lockstep, each from the start state. Each lane is
        then rerun from the previous lane's final state until the two runs converge, which
        normally takes a few bytes.
        """
        padded = np.pad(
            data, (0, -len(data) % _LANE_BYTES), constant_values=SEPARATOR[0]
        )
        columns = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel() << 8
        states = np.empty(columns.shape, np.int32)
        state = np.int32(self.start << 8)
        for column, step_states in zip(columns, states):
            state = table.take(state + column, out=step_states, mode="clip")

        lanes = np.arange(1, columns.shape[1])
        while len(lanes):
            state = states[-1, lanes - 1]
            for column, step_states in zip(columns, states):
                state = table[state + column[lanes]]
                differs = state != step_states[lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                step_states[lanes] = state
            lanes = lanes[lanes + 1 < columns.shape[1]] + 1

        first_accepting = np.count_nonzero(self.accepts == 0) << 8
        steps, lanes = np.divmod(
            np.flatnonzero(states >= first_accepting), columns.shape[1]
        )
        order = np.lexsort((steps, lanes))
        return (lanes * _LANE_BYTES + steps)[order], self.accepts[
            states[steps, lanes] >> 8
        ][order]

    def match_ends(self, data: bytes, position: int) -> Iterator[int]:
        """Yield the end offset of each match that starts at ``position``, shortest first."""
        state = self.start
        while True:
            next_states, is_accepting, is_live = self._states[state]
            if is_accepting:
                yield position
            if not is_live or position == len(data):
                return
            state = next_states[data[position]]
            position = position + 1

    @cached_property
    def _states(self) -> list[tuple[list[int], bool, bool]]:
        is_accepting = self.accepts != 0
        has_exit = (self.transitions != np.arange(len(is_accepting))[:, None]).any(
            axis=1
        )
        is_live = is_accepting | has_exit
        return list(
            zip(self.transitions.tolist(), is_accepting.tolist(), is_live.tolist())
        )


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the matches of ``pattern``."""
    return _minimize(*_determinize(_GlushkovAutomaton([pattern], backwards=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile all patterns into one DFA that scans backwards and accepts at each match start."""
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {_MAX_PATTERNS} patterns")
    nfa = _GlushkovAutomaton(patterns, backwards=True)
    # Give the initial position a self-loop on every byte, so that the search is unanchored.
    nfa.reads[0], nfa.follow[0] = bytes(range(256)), nfa.follow[0] | 1
    return _minimize(*_determinize(nfa))


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last positions."""

    optional: bool
    first: int
    last: int


class _GlushkovAutomaton:
    """A Glushkov NFA, with one state for each pattern position that consumes a byte.

    Sets of positions are stored as integer bitmasks. Position 0 is the initial state.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._direction = -1 if backwards else 1
        self.reads = [b""]
        self.follow = [0]
        self.finals = []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            body = self._sequence(parsed, parsed.state.flags)
            self.finals.append(self._chain([_Fragment(False, 1, 1), body]).last)

    def _sequence(self, items: Iterable, flags: int) -> _Fragment:
        return self._chain(
            self._item(*item, flags) for item in list(items)[:: self._direction]
        )

    def _item(self, opcode, argument, flags: int) -> _Fragment:
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                atom = _parser.SubPattern(_parser.State(), [(opcode, argument)])
                matched = _compiler.compile(atom, flags).findall(
                    bytes(range(SEPARATOR[0]))
                )
                self.reads.append(b"".join(matched))
                self.follow.append(0)
                return _Fragment(False, *[1 << len(self.reads) - 1] * 2)
            case "SUBPATTERN":
                _, added_flags, removed_flags, items = argument
                return self._sequence(items, (flags | added_flags) & ~removed_flags)
            case "BRANCH":
                branches = [self._sequence(items, flags) for items in argument[1]]
                return _Fragment(*(reduce(or_, values) for values in zip(*branches)))
            case "MAX_REPEAT":
                return self._repeat(*argument, flags)
        raise re.error(f"{opcode.name} cannot be part of an automaton")

    def _repeat(
        self, min_count: int, max_count: int, items: Iterable, flags: int
    ) -> _Fragment:
        unbounded = max_count == _parser.MAXREPEAT
        copies = [
            self._sequence(items, flags)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._link(copies[-1].last, copies[-1].first)
        optional_copies = (copy._replace(optional=True) for copy in copies[min_count:])
        return self._chain([*copies[:min_count], *optional_copies])

    def _chain(self, fragments: Iterable[_Fragment]) -> _Fragment:
        combined = _Fragment(True, 0, 0)
        for fragment in fragments:
            self._link(combined.last, fragment.first)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | fragment.first * combined.optional,
                fragment.last | combined.last * fragment.optional,
            )
        return combined

    def _link(self, sources: int, targets: int) -> None:
        for position in _bits(sources):
            self.follow[position] |= targets


def _determinize(nfa: _GlushkovAutomaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.reads)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(or_, (nfa.follow[position] for position in _bits(subset)), 0)
        targets = [reachable & mask for mask in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                "the patterns need too many states; replace counted repeats by +"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << pattern for pattern, final in enumerate(nfa.finals) if subset & final)
        for subset in subsets
    ]
    return (
        np.array(transitions),
        np.array(accepts),
        np.array(list(map(classes.index, byte_masks))),
    )


def _minimize(
    transitions: np.ndarray, accepts: np.ndarray, classes: np.ndarray
) -> Automaton:
    """Minimize the DFA with Moore's algorithm, splitting blocks of states until they are stable."""
    _, representatives, blocks = np.unique(
        accepts, return_index=True, return_inverse=True
    )
    n_blocks = 0
    while n_blocks < len(representatives):
        n_blocks = len(representatives)
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    byte_transitions = np.ascontiguousarray(
        blocks[transitions[representatives]][:, classes], np.int32
    )
    return Automaton(byte_transitions, accepts[representatives], int(blocks[0]))


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
