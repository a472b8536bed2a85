"""Words of a text: ASCII separators, A-Z lower-cased, everything else kept."""

from __future__ import annotations

#: Bytes of a word are a-z, 0-9 and all bytes of non-ASCII characters.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def to_words(text: str | bytes | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for a missing text."""
    if not text:
        return []
    data = text if isinstance(text, bytes) else text.encode("utf-8", "surrogatepass")
    return data.translate(_TO_WORDS).split()
