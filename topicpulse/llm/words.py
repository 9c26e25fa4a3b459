"""Splitting UTF-8 texts into words without decoding them."""

from __future__ import annotations

# Digits, letters and all bytes beyond ASCII belong to words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of ``text``; none for ``None``."""
    return text.translate(_WORD_BYTES).split() if text else []
