"""Incremental UTF-8 decoding for byte streams in which a character may be split across chunks."""

from __future__ import annotations

BETWEEN, ONE_MORE, TWO_MORE, THREE_MORE, AFTER_E0, AFTER_ED, AFTER_F0, AFTER_F4 = range(
    8
)

# Well-formed byte sequences from the Unicode Standard, as (state, min byte, max byte, next state).
_VALID_BYTE_RANGES = [
    (BETWEEN, 0x00, 0x7F, BETWEEN),
    (BETWEEN, 0xC2, 0xDF, ONE_MORE),
    (BETWEEN, 0xE0, 0xE0, AFTER_E0),
    (BETWEEN, 0xE1, 0xEC, TWO_MORE),
    (BETWEEN, 0xED, 0xED, AFTER_ED),
    (BETWEEN, 0xEE, 0xEF, TWO_MORE),
    (BETWEEN, 0xF0, 0xF0, AFTER_F0),
    (BETWEEN, 0xF1, 0xF3, THREE_MORE),
    (BETWEEN, 0xF4, 0xF4, AFTER_F4),
    (ONE_MORE, 0x80, 0xBF, BETWEEN),
    (TWO_MORE, 0x80, 0xBF, ONE_MORE),
    (THREE_MORE, 0x80, 0xBF, TWO_MORE),
    (AFTER_E0, 0xA0, 0xBF, ONE_MORE),
    (AFTER_ED, 0x80, 0x9F, ONE_MORE),
    (AFTER_F0, 0x90, 0xBF, TWO_MORE),
    (AFTER_F4, 0x80, 0x8F, TWO_MORE),
]
_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _VALID_BYTE_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class IncrementalUtf8Decoder:
    """Buffers an incomplete character until its last byte arrives. Invalid bytes are replaced with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Decode the next chunk and return the characters it completes."""
        data = self._held + data
        state, num_pending = BETWEEN, 0
        # Every lead byte resets the state machine, so the final state depends only on the last few bytes.
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _TRANSITIONS:
                state, num_pending = BETWEEN, 0
            state = _TRANSITIONS.get((state, byte), BETWEEN)
            num_pending = 0 if state == BETWEEN else num_pending + 1
        num_complete = len(data) - num_pending
        self._held = data[num_complete:]
        return data[:num_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
