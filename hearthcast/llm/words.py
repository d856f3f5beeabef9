"""Words of UTF-8 texts, as bytes."""

from __future__ import annotations

_LOWER = bytes(range(256)).lower()
# Digits, letters in lower case and all bytes of non-ASCII characters stay; the rest parts words.
_PLAIN = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in _LOWER)


def lower_ascii(text: bytes) -> bytes:
    """The text with A-Z in lower case and all else unchanged."""
    return text.translate(_LOWER)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_PLAIN).split()
