"""Finite-state transducers for byte-level BPE: an encoder (bytes to tokens) and a decoder (tokens to text)."""

from collections.abc import Iterable, Mapping

Tokens = tuple[int, ...]

# A candidate encoding of the bytes read so far: complete tokens, followed by a prefix of the next token.
Hypothesis = tuple[Tokens, bytes]

_CONTINUATION = (0x80, 0xBF)

# Well-formed multi-byte UTF-8 sequences, given as the valid range of each byte (Unicode, table 3-7).
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), _CONTINUATION),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION),
    ((0xE1, 0xEC), _CONTINUATION, _CONTINUATION),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION),
    ((0xEE, 0xEF), _CONTINUATION, _CONTINUATION),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION, _CONTINUATION),
    ((0xF1, 0xF3), _CONTINUATION, _CONTINUATION, _CONTINUATION),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION, _CONTINUATION),
)
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


class MergeTransducer:
    """Single-pass, left-to-right BPE encoder that produces the same tokens as merging by rank.

    A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding
    of that pair's bytes. This defines a nondeterministic transducer that walks the vocabulary trie
    and branches at possible token boundaries. It is determinized by subset construction with
    delayed output: a state is the set of active hypotheses, and a token is emitted once all of
    them start with it. The output delay depends on the merges, not on the input length.

    States and arcs are built lazily and cached. The cache is cleared when it reaches ``max_arcs``,
    which bounds memory usage without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 200_000) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for every single byte"
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._stems = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._states: dict[tuple[Hypothesis, ...], int] = {}
        self._guesses: list[tuple[Hypothesis, ...]] = []
        self._neighbours: dict[Tokens, bool] = {}
        self._forget()

    def encode(self, data: bytes) -> list[int]:
        """Encode bytes as token ids."""
        tokens: list[int] = []
        state = self.feed(0, data, tokens)
        tokens += self.pending(state)
        return tokens

    def feed(self, state: int, data: bytes, tokens: list[int]) -> int:
        """Consume ``data`` from ``state`` (initially 0), append finalized ids to ``tokens``, and return the new state."""
        get_arc = self._arcs.get
        for byte in data:
            state, emitted = get_arc(state << 8 | byte) or self._new_arc(state, byte)
            tokens += emitted
        return state

    def pending(self, state: int) -> Tokens:
        """Return the tokens left to emit if the input ends in this state."""
        return self._guesses[state][-1][0]

    def _new_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        hypotheses = self._guesses[state]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(hypotheses)
        active = self._advance(hypotheses, bytes((byte,)))
        first, last = min(active)[0], max(active)[0]
        common_len = 0
        while common_len < len(first) and first[common_len] == last[common_len]:
            common_len += 1
        if common_len:
            active = [(tokens[common_len:], prefix) for tokens, prefix in active]
        arc = self._arcs[state << 8 | byte] = (
            self._state(tuple(active)),
            first[:common_len],
        )
        return arc

    def _advance(
        self, hypotheses: Iterable[Hypothesis], byte: bytes
    ) -> list[Hypothesis]:
        """Return the hypotheses still valid after ``byte``. Exactly one, listed last, ends on a token boundary."""
        active, completed = [], None
        for tokens, prefix in hypotheses:
            prefix += byte
            if prefix in self._stems:
                active.append((tokens, prefix))
            if (
                completed is None
                and (token := self._ranks.get(prefix)) is not None
                and self._fit((*tokens[-1:], token))
            ):
                completed = (*tokens, token)
        return [*active, (completed, b"")]

    def _fit(self, tokens: Tokens) -> bool:
        """Check whether merging the bytes of one or two tokens by rank reproduces the same tokens."""
        is_valid = self._neighbours.get(tokens)
        if is_valid is None:
            expected = [self._spelling[token] for token in tokens]
            is_valid = self._neighbours[tokens] = (
                merge_by_rank(b"".join(expected), self._ranks) == expected
            )
        return is_valid

    def _state(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        state = self._states.setdefault(hypotheses, len(self._guesses))
        if state == len(self._guesses):
            self._guesses.append(hypotheses)
        return state

    def _forget(self) -> None:
        for cache in (self._arcs, self._states, self._guesses, self._neighbours):
            cache.clear()
        self._state((((), b""),))


def merge_by_rank(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Apply reference BPE: merge the lowest-ranked adjacent pair (leftmost on ties) until no pair forms a token."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while merges := [
        (ranks[pair], i)
        for i in range(len(parts) - 1)
        if (pair := parts[i] + parts[i + 1]) in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class StreamDecoder:
    """Incremental token decoder that handles UTF-8 characters split across tokens.

    The state holds the bytes of the incomplete character. Each maximal byte sequence that cannot be
    completed is replaced with one U+FFFD, as is each out-of-vocabulary id. The transitions over a
    token's bytes are computed once and cached as a single arc, up to ``max_arcs`` entries.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 200_000) -> None:
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._max_arcs = max_arcs
        self._arcs: dict[tuple[bytes, int] | int, tuple[bytes, str]] = {}
        self._unfinished = b""

    def feed(self, tokens: Iterable[int]) -> str:
        """Consume tokens and return the characters they complete."""
        state = self._unfinished
        get_arc = self._arcs.get
        chunks = []
        for token in tokens:
            state, text = get_arc((state, token) if state else token) or self._new_arc(
                state, token
            )
            chunks.append(text)
        self._unfinished = state
        return "".join(chunks)

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        pending, self._unfinished = self._unfinished, b""
        return _REPLACEMENT if pending else ""

    def _new_arc(self, start_state: bytes, token: int) -> tuple[bytes, str]:
        state, text = start_state, ""
        for byte in self._spelling.get(token) or _REPLACEMENT.encode():
            state, decoded = _utf8_step(state, byte)
            text += decoded
        if len(self._arcs) >= self._max_arcs:
            self._arcs.clear()
        self._arcs[(start_state, token) if start_state else token] = state, text
        return state, text


def _utf8_step(pending: bytes, byte: int) -> tuple[bytes, str]:
    """Consume one byte and return the next state and any decoded characters."""
    if not pending and byte < 0x80:
        return b"", chr(byte)
    sequence = pending + bytes((byte,))
    for byte_ranges in _UTF8_SEQUENCES:
        if all(
            low <= value <= high for value, (low, high) in zip(sequence, byte_ranges)
        ):
            return (
                (b"", sequence.decode())
                if len(sequence) == len(byte_ranges)
                else (sequence, "")
            )
    state, decoded = _utf8_step(b"", byte) if pending else (b"", "")
    return state, _REPLACEMENT + decoded
