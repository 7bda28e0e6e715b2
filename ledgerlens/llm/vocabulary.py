"""Byte-level vocabularies in the rank-file format: one base64 token and its rank a line."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable
from typing import Any

import regex

#: Splits a text into the pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct units whose results a Python worker remembers before it starts afresh: about 80 MB.
REMEMBERED_UNITS = 130_000

split_pieces = regex.compile(SPLIT_PATTERN).findall
_space_run = re.compile(r" \s|\s ").search
_split_at_single = re.compile(r"(?<=\S) (?=\S)").split


def split_units(text: str) -> list[str]:
    """The text cut before each space that stands alone between other characters.

    No piece of the split pattern reaches across such a cut, so units can be encoded one by one
    and remembered; there are far fewer different units than places. Joined with spaces they
    give the text.
    """
    return _split_at_single(text) if _space_run(text) else text.split(" ")


def unit_keys(texts: Iterable[str | None]) -> tuple[list[str], list[int]]:
    """Units of all texts, each with its leading space, and where each text's units end."""
    keys: list[str] = []
    ends = []
    for text in texts:
        if text:
            units = split_units(text)
            units[0] += FIRST
            keys += units
        ends.append(len(keys))
    return keys, ends


#: Marks a unit that has no leading space: half of a surrogate pair, which no text can hold.
FIRST = "\ud800"


def unit_text(key: str) -> str:
    """The text that a key of ``unit_keys`` stands for."""
    return key[: -len(FIRST)] if key.endswith(FIRST) else " " + key


def default_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks; the file is read where this is called."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Kept:
    """The one model that a Python worker keeps from task to task, whichever job asks for it."""

    def __init__(self) -> None:
        self.key: object = None
        self.model: Any = None

    def get(self, key: object, make: Callable[[], Any]) -> Any:
        """The model for ``key``; a different key's model is released before the new one is made."""
        if key != self.key:
            self.key = self.model = None
            self.model, self.key = make(), key
        return self.model


def version(path: str) -> tuple[str, int, int]:
    """Names the present state of a vocabulary file."""
    state = os.stat(path)
    return path, state.st_mtime_ns, state.st_size
