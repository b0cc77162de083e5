"""Words of raw text bytes."""

from __future__ import annotations

# Lower-cases A-Z; every other ASCII character but digits and a-z ends a word.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
PIECE = 1 << 20


def pieces(data: bytes, size: int = PIECE) -> list[bytes]:
    """``data`` cut at spaces into parts of about ``size`` bytes, so that long texts never become one list of words."""
    cuts = [0]
    while len(data) - cuts[-1] > size and (end := data.find(b" ", cuts[-1] + size)) >= 0:
        cuts.append(end)
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
