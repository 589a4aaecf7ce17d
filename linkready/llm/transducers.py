"""Two deterministic finite-state transducers that implement a byte-level BPE tokenizer.

`SplitTransducer` reads character classes and emits the boundaries of the GPT-2 split pattern.
`MergeTransducer` reads the bytes of a pre-token, and each of its transitions is annotated with the
number of tokens that it emits.
"""

from collections.abc import Callable, Iterable
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from linkready.llm.batches import flatten_bytes

# SDMT, RV, E and L are the letters of the contractions 's 'd 'm 't 're 've 'll. EDGE marks the end
# of a text, SPECIAL a special token, and CHUNK the start of a chunk whose context is unknown.
Class = IntEnum(
    "Class",
    "LETTER SDMT RV E L NUMBER OTHER APOSTROPHE SPACE BLANK EDGE SPECIAL CHUNK",
    start=0,
)
# SPACE and BLANK follow one whitespace character; SPACES and BLANKS follow a longer whitespace run
# that ends in that character class.
State = IntEnum(
    "State",
    "START WORD NUMBER OTHER SPACE BLANK SPACES BLANKS QUOTE QUOTE_RV QUOTE_L",
    start=0,
)
# Bit flags: emit a boundary before the current character, or retroactively before the previous one.
CUT_HERE, CUT_BEFORE = 1, 2

MAX_TRANSITIONS = 600_000
_END, _SYMBOLS = 256, 257
_COUNT_BITS = 16
_MIN_VECTORIZED_LANES = 64


def prefix_scan(items: np.ndarray, compose: Callable) -> np.ndarray:
    """Compute the inclusive prefix scan of `items` under `compose` in O(log n) vectorized steps."""
    if len(items) < 2:
        return items
    result = items.copy()
    result[1::2] = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
    result[2::2] = compose(result[1:-1:2], items[2::2])
    return result


def _split_step(state: State, char_class: Class) -> tuple[State, int]:
    """Return the next state and boundary flags for one transition of the split pattern."""
    if char_class == Class.CHUNK:
        return state, 0
    if char_class in (Class.EDGE, Class.SPECIAL):
        return State.START, CUT_HERE
    if char_class in (Class.SPACE, Class.BLANK):
        if state in (State.SPACE, State.BLANK, State.SPACES, State.BLANKS):
            return State.SPACES if char_class == Class.SPACE else State.BLANKS, 0
        return State.SPACE if char_class == Class.SPACE else State.BLANK, CUT_HERE

    contractions = {
        (State.QUOTE, Class.SDMT): State.START,
        (State.QUOTE, Class.RV): State.QUOTE_RV,
        (State.QUOTE, Class.L): State.QUOTE_L,
        (State.QUOTE_RV, Class.E): State.START,
        (State.QUOTE_L, Class.L): State.START,
    }
    if (state, char_class) in contractions:
        return contractions[state, char_class], 0
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, flags = _split_step(State.WORD, char_class)
        return next_state, flags | CUT_BEFORE

    run_state = (
        State.WORD
        if char_class <= Class.L
        else State.NUMBER if char_class == Class.NUMBER else State.OTHER
    )
    deferred_flag = CUT_BEFORE if state in (State.SPACES, State.BLANKS) else 0
    if state in (run_state, State.SPACE, State.SPACES) or (state, run_state) == (
        State.QUOTE,
        State.OTHER,
    ):
        return run_state, deferred_flag
    return (
        State.QUOTE if char_class == Class.APOSTROPHE else run_state
    ), deferred_flag | CUT_HERE


class SplitTransducer:
    """Runs the split pattern from all start states at once.

    Each string defines a state-to-state map. There are only a few dozen distinct maps, so each gets
    an id, starting with the character classes, and they are composed through a lookup table. A map
    that includes a CHUNK ignores all preceding input.
    """

    def __init__(self):
        transitions = [
            [_split_step(state, symbol) for state in State] for symbol in Class
        ]
        maps = [
            (symbol == Class.CHUNK, tuple(target for target, _ in transitions[symbol]))
            for symbol in Class
        ]

        def compose(first: tuple, second: tuple) -> tuple:
            return (
                second
                if second[0]
                else (first[0], tuple(second[1][target] for target in first[1]))
            )

        for state_map in maps:
            composed = dict.fromkeys(
                compose(state_map, maps[symbol]) for symbol in Class
            )
            maps.extend([candidate for candidate in composed if candidate not in maps])
        map_ids = {mapping: map_id for map_id, mapping in enumerate(maps)}
        self._products = np.array(
            [[map_ids[compose(a, b)] for b in maps] for a in maps], np.uint8
        )
        # Emit boundaries only after a map under which all start states have converged.
        self._cuts = np.array(
            [
                [
                    transitions[symbol][targets[0]][1] * (len(set(targets)) == 1)
                    for symbol in Class
                ]
                for _, targets in maps
            ],
            np.uint8,
        )

    def cuts(self, classes: np.ndarray) -> np.ndarray:
        """Return the pre-token start offsets that hold regardless of each chunk's initial state."""
        prefix_maps = prefix_scan(
            classes, lambda first, second: self._products[first, second]
        )
        flags = self._cuts[prefix_maps[:-1], classes[1:]]
        return np.flatnonzero(np.r_[0, flags & CUT_HERE] | np.r_[flags & CUT_BEFORE, 0])


class MergeTransducer(dict):
    """Maps a state and a symbol to the next state and the number of tokens emitted.

    A state holds the pending bytes whose tokenization may still change. The token that covers the
    next byte must start at an offset where the remaining bytes are a prefix of some token, and the
    bytes before that offset tokenize independently. A boundary shared by all such candidates is
    final, and the tokens up to it are emitted. The full machine is too large to enumerate, so
    transitions are compiled lazily and cached. The cache is reset once it exceeds `MAX_TRANSITIONS`.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._unfinished = {
            (a + b)[:n] for a, b in self._ranks for n in range(len(a + b))
        } | {b""}
        self._restart()

    def count(self, pretokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token, vectorizing across them until few remain active."""
        if len(self) > MAX_TRANSITIONS:
            self._restart()
        data, offsets = flatten_bytes(pretokens)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        lanes = np.arange(len(pretokens))
        positions = offsets[:-1] + lanes
        ends = offsets[1:] + lanes + 1
        counts, states = np.zeros((2, len(pretokens)), np.int64)
        while len(lanes) > _MIN_VECTORIZED_LANES:
            codes, keys = pd.factorize(states * _SYMBOLS + symbols[positions])
            transitions = np.fromiter(map(self.__getitem__, keys.tolist()), np.int64)[
                codes
            ]
            counts[lanes] += transitions % 2**_COUNT_BITS
            active = symbols[positions] != _END
            lanes = lanes[active]
            positions = positions[active] + 1
            states = transitions[active] >> _COUNT_BITS
        for lane, start, state in zip(lanes, positions, states.tolist()):
            total = 0
            for symbol in memoryview(symbols[start : ends[lane]]):
                state, n_emitted = divmod(
                    self[state * _SYMBOLS + symbol], 2**_COUNT_BITS
                )
                total += n_emitted
            counts[lane] += total
        return counts

    def __missing__(self, key: int) -> int:
        state, symbol = divmod(key, _SYMBOLS)
        pending, last_token_lengths = self._states[state]
        if symbol == _END:
            starts = {len(pending)}
        else:
            pending += bytes([symbol])
            last_token_lengths += (len(self._merge(pending)[-1]),)
            starts = {
                pos
                for pos in range(len(pending) + 1)
                if pending[pos:] in self._unfinished
            }
        while len(starts) > 1:
            starts.remove(max_start := max(starts))
            starts.add(max_start - last_token_lengths[max_start - 1])
        boundary = pos = starts.pop()
        n_emitted = 0
        while pos:
            pos, n_emitted = pos - last_token_lengths[pos - 1], n_emitted + 1

        next_state = self._numbers.setdefault(
            suffix := pending[boundary:], len(self._states)
        )
        if next_state == len(self._states):
            self._states.append((suffix, last_token_lengths[boundary:]))
        self[key] = next_state << _COUNT_BITS | n_emitted
        return self[key]

    def _restart(self) -> None:
        """Clear the transition cache and reset the state table.

        Each state stores its pending bytes and the length of the last token of each prefix.
        """
        self.clear()
        self._states, self._numbers = [(b"", ())], {b"": 0}

    def _merge(self, data: bytes) -> list[bytes]:
        tokens = [data[i : i + 1] for i in range(len(data))]
        no_merge_rank = len(self._ranks)
        ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = self._ranks.get(
                    (tokens[i - 1], tokens[i]), no_merge_rank
                )
            if i < len(ranks):
                ranks[i] = self._ranks.get((tokens[i], tokens[i + 1]), no_merge_rank)
        return tokens
