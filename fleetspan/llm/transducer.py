"""Byte-pair encoding (BPE) as a finite-state transducer, and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair of tokens is
the encoding of its own bytes (Berglund and van der Merwe, 2023). This defines a nondeterministic
automaton that guesses where the current token starts and validates it against the previous token.
A deterministic state is the set of active hypotheses, each with the tokens it would have emitted.
Tokens shared by all hypotheses are emitted immediately, so the lookahead is bounded by the
vocabulary rather than by the input. There are far too many states to enumerate, so each is built
lazily when the input first reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_ID_BYTES = 4
_MAX_TOKEN_BYTES = 255
# Python's memory overhead per transition, excluding the bytes of its next state and its output.
_TRANSITION_OVERHEAD_BYTES = 200

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END_OF_INPUT = 256
_START_STATE = b"\0"
_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

Transition = tuple[bytes, bytes]


def iter_merge_steps(
    data: bytes, ranks: Mapping[bytes, int]
) -> Iterator[tuple[float, list[bytes]]]:
    """Repeatedly merge the leftmost lowest-rank pair, yielding its rank and the pre-merge parts.

    The last step yields an infinite rank and the final tokens.
    """
    parts = [_SINGLE_BYTES[byte] for byte in data]
    while True:
        pair_ranks = [
            ranks.get(left + right, math.inf) for left, right in zip(parts, parts[1:])
        ]
        yield (min_rank := min(pair_ranks, default=math.inf)), parts
        if min_rank == math.inf:
            return
        idx = pair_ranks.index(min_rank)
        parts = [*parts[:idx], parts[idx] + parts[idx + 1], *parts[idx + 2 :]]


class _MergeHistory(NamedTuple):
    """A token's merge sequence: the rank and the first and last part's lengths at each step."""

    ranks: tuple[float, ...]
    firsts: bytes
    lasts: bytes


class Transducer:
    """Encodes pre-tokenized pieces of text into token ids, as little-endian 32-bit integers.

    A state is a byte string: the n bytes read but not yet emitted, followed by n + 1 backpointers,
    one per position. Each is the length of the token that ends at that position, assuming the next
    token starts there. Backtracking from a position gives the tokens of its hypothesis.

    Transitions are stored in a two-generation cache with a total size of ``cache_bytes``. A
    transition is promoted to the younger generation on use, and the older generation is evicted
    whenever the younger is full. This bounds memory even within a huge piece, while frequently used
    transitions are built only once.
    """

    def __init__(self, ranks: Mapping[bytes, int], cache_bytes: int) -> None:
        if any(byte not in ranks for byte in _SINGLE_BYTES):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(map(len, ranks)) > _MAX_TOKEN_BYTES:
            raise ValueError(f"no token may be longer than {_MAX_TOKEN_BYTES} bytes")
        self._ranks = ranks
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._histories: dict[bytes, _MergeHistory] = {}
        self._generation_bytes = self._room = cache_bytes // 2
        # Transition tables, indexed by symbol and then by state: (next state, emitted ids).
        self._younger: list[dict[bytes, Transition]] = [
            {} for _ in range(_END_OF_INPUT + 1)
        ]
        self._older: list[dict[bytes, Transition]] = [
            {} for _ in range(_END_OF_INPUT + 1)
        ]

    @property
    def n_transitions(self) -> int:
        """The number of cached transitions."""
        return sum(map(len, self._younger + self._older))

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes read but not yet emitted in any cached state."""
        states = (
            state
            for table in self._younger + self._older
            for state, _ in table.values()
        )
        return max(map(len, states), default=0) // 2

    def encode(self, piece: bytes, ids: bytearray) -> None:
        """Append the token ids of ``piece`` to ``ids``. An in-vocabulary piece is a single token."""
        if piece in self._ranks:
            ids += self._ranks[piece].to_bytes(_ID_BYTES, "little")
            return
        state, transitions = _START_STATE, self._younger
        for byte in piece:
            state, emitted = transitions[byte].get(state) or self._new_move(state, byte)
            ids += emitted
        ids += (
            transitions[_END_OF_INPUT].get(state)
            or self._new_move(state, _END_OF_INPUT)
        )[1]

    def _new_move(self, state: bytes, symbol: int) -> Transition:
        transition = self._older[symbol].pop(state, None) or self._determinise(
            state, symbol
        )
        if self._room < 0:
            self._older, self._room = self._younger.copy(), self._generation_bytes
            self._younger[:] = ({} for _ in self._older)
        self._room -= (
            _TRANSITION_OVERHEAD_BYTES + len(transition[0]) + len(transition[1])
        )
        self._younger[symbol][state] = transition
        return transition

    def _determinise(self, state: bytes, symbol: int) -> Transition:
        n_pending = len(state) // 2
        data = state[:n_pending]
        token_lengths = state[n_pending:]
        if symbol == _END_OF_INPUT:
            return _START_STATE, self._ids_before(n_pending, data, token_lengths)

        data += _SINGLE_BYTES[symbol]
        ranks = self._ranks
        prefixes = self._beginnings
        last_length = 0
        common_pos = None
        for pos in range(n_pending + 1):
            suffix = data[pos:]
            # Exactly one token can end the input, so the shortest candidate needs no validation.
            if (
                not last_length
                and suffix in ranks
                and (pos == n_pending or self._may_begin(data, pos, token_lengths[pos]))
            ):
                last_length = len(suffix)
            elif suffix not in prefixes:
                continue
            # Backtrack to the latest token boundary this hypothesis shares with the previous ones.
            common_pos = pos if common_pos is None else common_pos
            while pos != common_pos:
                if pos > common_pos:
                    pos -= token_lengths[pos]
                else:
                    common_pos -= token_lengths[common_pos]
        next_state = b"".join(
            (
                data[common_pos:],
                _START_STATE,
                token_lengths[common_pos + 1 :],
                _SINGLE_BYTES[last_length],
            )
        )
        return next_state, (
            self._ids_before(common_pos, data, token_lengths) if common_pos else b""
        )

    def _ids_before(self, pos: int, data: bytes, token_lengths: bytes) -> bytes:
        ids = b""
        while pos:
            end, pos = pos, pos - token_lengths[pos]
            ids = self._ranks[data[pos:end]].to_bytes(_ID_BYTES, "little") + ids
        return ids

    def _history(self, token: bytes) -> _MergeHistory:
        steps = iter_merge_steps(token, self._ranks)
        ranks, first_lengths, last_lengths = zip(
            *((rank, len(p[0]), len(p[-1])) for rank, p in steps)
        )
        history = self._histories[token] = _MergeHistory(
            ranks, bytes(first_lengths), bytes(last_lengths)
        )
        return history

    def _may_begin(self, data: bytes, pos: int, prev_length: int) -> bool:
        """Return whether BPE keeps ``data[pos:]`` and the preceding token as two separate tokens.

        Replays both tokens' merges in rank order, and fails if a merge across their boundary would
        be applied first.
        """
        left = data[pos - prev_length : pos]
        right = data[pos:]
        right_ranks, first_lengths, _ = self._histories.get(right) or self._history(
            right
        )
        if first_lengths[-1] != len(right) or not left:
            return first_lengths[-1] == len(right)
        left_ranks, _, last_lengths = self._histories.get(left) or self._history(left)
        i = j = 0
        while True:
            left_rank = left_ranks[i]
            right_rank = right_ranks[j]
            boundary_rank = self._ranks.get(
                data[pos - last_lengths[i] : pos + first_lengths[j]]
            )
            if (
                boundary_rank is not None
                and boundary_rank < left_rank
                and boundary_rank <= right_rank
            ):
                return False
            if right_rank < left_rank:
                j += 1
            elif (i := i + 1) == len(last_lengths):
                return True


def _count_pending_bytes(n_pending: int, byte: int) -> int:
    """Advance the UTF-8 state machine, returning the continuation bytes expected after ``byte``."""
    if 0x80 <= byte < 0xC0:
        return max(n_pending - 1, 0)
    return (
        0
        if byte < 0xC2 or byte > 0xF4
        else 1 if byte < 0xE0 else 2 if byte < 0xF0 else 3
    )


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers the partial character a token may end with.

    Invalid byte sequences become U+FFFD, regardless of how the stream is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return the characters it completes."""
        data = self._held + data
        # Any non-continuation byte resets the state machine, so only the last three bytes matter.
        n_pending, complete_end = 0, len(data)
        for pos in range(max(len(data) - 3, 0), len(data)):
            n_pending = _count_pending_bytes(n_pending, data[pos])
            complete_end = (
                len(data)
                if not n_pending
                else pos if data[pos] >= 0xC0 else complete_end
            )
        self._held = data[complete_end:]
        return data[:complete_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer. Return U+FFFD if the stream ended mid-character, else an empty string."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
