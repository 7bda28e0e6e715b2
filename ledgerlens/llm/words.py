"""Words of a text: runs of ASCII letters and digits and of all characters beyond ASCII.

A-Z count as a-z. The same words come from the UTF-8 bytes, which are much faster to cut.
"""

from __future__ import annotations

import re

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_SEPARATORS)
)
_word = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def words(text: str | None) -> list[bytes]:
    """The words in order, as UTF-8; null has none."""
    return text.encode().translate(_TABLE).split() if text else []


def word_places(text: str) -> list[tuple[int, int]]:
    """Where each word starts and ends in the text, in characters."""
    return [m.span() for m in _word.finditer(text)]
