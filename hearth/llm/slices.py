"""Words of a text as byte strings, a bounded number at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes split at once, so that memory doesn't follow the text.
SLICE = 1 << 20


def word_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: separators become spaces, A-Z lower case."""
    table = bytearray(range(256))
    table[ord("A"):ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
    for c in separators:
        table[c] = 0x20
    return bytes(table)


def word_slices(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in order; NULL has none."""
    data = (text or "").encode().translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
