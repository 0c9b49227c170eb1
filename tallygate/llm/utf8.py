"""An incremental UTF-8 decoder implemented as a state machine."""

# Well-formed byte sequences, from table 3-7 of the Unicode Standard: each lead byte range is paired
# with the valid ranges of its continuation bytes. The state is the tuple of ranges still expected.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_MULTIBYTE_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: expected
    for lead_bytes, expected in _MULTIBYTE_SEQUENCES
    for byte in lead_bytes
}
_MAX_INCOMPLETE_BYTES = 3


class IncrementalUtf8Decoder:
    """Decodes a byte stream in chunks. The output does not depend on the chunk boundaries."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters this chunk completes, replacing invalid sequences with U+FFFD."""
        buffer = self._held + chunk
        complete_length = len(buffer) - _incomplete_suffix_length(buffer)
        self._held = buffer[complete_length:]
        return buffer[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer: return U+FFFD if the input ended mid-character, else an empty string."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")


def _incomplete_suffix_length(buffer: bytes) -> int:
    """Count trailing incomplete bytes. UTF-8 is self-synchronizing, so only the last few matter."""
    expected, length = (), 0
    for byte in buffer[-_MAX_INCOMPLETE_BYTES:]:
        if expected and byte in expected[0]:
            expected, length = expected[1:], length + 1
        else:
            expected = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
            length = 1
    return length if expected else 0
