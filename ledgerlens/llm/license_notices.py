"""Finds licence notices by how well each known notice helps to compress a block of text.

A block that repeats a notice shrinks when the notice serves as the compressor's raw dictionary.
Templates are ranked by the bytes they save; those that save enough are then compared with the
block word by word, so that the named licence and its version are exact.

Licence texts of one family open alike. An opening names the family's usual licence unless the text
also holds what only another member has. Each identifier of an SPDX expression counts on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.columns import with_columns
from ledgerlens.llm.words import words

_GNU = "under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License"
_GNU_FIXED = "under the terms of the GNU {} License, version {}, as published by the Free Software Foundation"


def _gnu(kind: str, short: str, version: str, dated: str) -> tuple[str, ...]:
    number = version.removesuffix(".0")
    return (
        f"This work is licensed under the GNU {kind} License, version {number}",
        f"licensed under the GNU {kind} License v{version}",
        f"licensed under the GNU {kind} License v{number}",
        f"licensed under the {short}v{number}",
        f"licensed under the {short}-{version}",
        _GNU.format(kind, number),
        _GNU_FIXED.format(kind, number),
        f"GNU {kind} License Version {number}, {dated}",
        f"SPDX-License-Identifier: {short}-{version}",
    )


def _creative_commons(kind: str, name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {kind} {version}",
        f"licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License",
        f"SPDX-License-Identifier: CC-{kind}-{version}",
    )


_KINDS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

#: Usual wordings of notices, headers and licence texts, by licence identifier.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public", "AGPL", "3.0", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License v2.0",
        "Licensed under Apache-2.0 license",
        "Released under the Apache 2 license",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-2-Clause": (
        "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
        "Licensed under the BSD 2-Clause License",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "Licensed under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    **{f"CC-{k}-{v}": _creative_commons(k, name, v) for k, name in _KINDS.items() for v in ("3.0", "4.0")},
    **{
        f"EPL-{v}": (
            f"made available under the terms of the Eclipse Public License v{v}",
            f"Licensed under the Eclipse Public License {v}",
            f"SPDX-License-Identifier: EPL-{v}",
        )
        for v in ("1.0", "2.0")
    },
    "GPL-2.0": _gnu("General Public", "GPL", "2.0", "June 1991"),
    "GPL-3.0": _gnu("General Public", "GPL", "3.0", "29 June 2007"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL-2.1": _gnu("Lesser General Public", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public", "LGPL", "3.0", "29 June 2007"),
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies",
        "Released under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "MIT-0": (
        "to permit persons to whom the Software is furnished to do so. THE SOFTWARE IS PROVIDED",
        "Released under the MIT-0 License",
        "SPDX-License-Identifier: MIT-0",
    ),
    "MPL-2.0": (
        "This work is subject to the terms of the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Released under the Unlicense",
        "SPDX-License-Identifier: Unlicense",
    ),
}


class Opening(NamedTuple):
    """How the texts of several licences begin: the usual one, and those that other wordings tell apart."""

    text: str
    usual: str
    others: frozenset[str]


OPENINGS = (
    Opening(
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "BSD-3-Clause",
        frozenset({"BSD-2-Clause"}),
    ),
    Opening(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "MIT",
        frozenset({"MIT-0"}),
    ),
)
#: Words that every notice has one of.
_cue = re.compile(
    r"licen[cs]e|permission\s+(?:is\s+hereby|to\s+use|notice)|redistribution\s+and\s+use|endorse\s+or\s+promote"
    r"|software\s+is\s+provided|unencumbered|\b[al]?gpl",
    re.IGNORECASE,
).finditer
#: Every cue has one of these; looking for them is much faster than the pattern.
_PARTS_OF_CUES = ("licen", "permission", "redistribution", "endorse", "software", "unencumbered", "gpl")
#: An SPDX line that joins several licences.
_expression = re.compile(
    r"(SPDX-License-Identifier:)([ \t(]*[\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)+)", re.IGNORECASE
)
_identifiers = re.compile(r"(?!(?:AND|OR|WITH)\b)(?<![\w.+-])[\w.+-]+", re.IGNORECASE).findall
#: Bytes that a template must save at least, and share of its words that may differ; one always may.
LEAST_SAVED = 6
MOST_DIFFERENT = 0.1
#: Words that carry a licence's name or version: these may not differ.
_exact = re.compile(
    rb"v?[0-9].*|apache|mit|gnu|lesser|library|affero|general|mozilla|mpl|[al]?gpl.*|bsd|eclipse|epl|isc|unlicense"
    rb"|cc|by|nc|sa|nd|noncommercial|sharealike|noderivatives|noderivs"
)


def wording_differences(template: list[bytes], block: list[bytes]) -> tuple[int, int, int]:
    """Least number of inserted, missing and changed words between the template and a run of the
    block, and where that run starts and ends. Words of a name or version cost as much as a
    whole template."""
    cost = [len(template) if _exact.fullmatch(w) else 1 for w in template]
    previous = [(0, j) for j in range(len(block) + 1)]
    for word, price in zip(template, cost, strict=True):
        row = [(previous[0][0] + price, 0)]
        for j, other in enumerate(block):
            insert = len(template) if _exact.fullmatch(other) else 1
            row.append(
                min(
                    (previous[j][0] + (0 if word == other else max(price, insert)), previous[j][1]),
                    (previous[j + 1][0] + price, previous[j + 1][1]),
                    (row[j][0] + insert, row[j][1]),
                )
            )
        previous = row
    (differences, start), end = min((x, j) for j, x in enumerate(previous))
    return differences, start, end


def one_identifier_each(text: str) -> str:
    """The text with an SPDX line for each licence of an SPDX expression."""
    return _expression.sub(lambda m: "\n".join(f"{m[1]} {name}" for name in _identifiers(m[2])), text)


class NoticeFinder:
    """Compares blocks of text with all templates."""

    def __init__(self, notices: Mapping[str, Sequence[str]], openings: Sequence[Opening] = OPENINGS):
        self.openings = [o for o in openings if o.usual in notices]
        notices = {**notices, **{o.text: (o.text,) for o in self.openings}}
        # This strategy with a target length stores unmatched bytes as they are, so a template saves what
        # it has in common with the block, whatever other letters the block has.
        how = zstandard.ZstdCompressionParameters.from_level(
            1, strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, write_content_size=False, write_dict_id=False
        )
        self.plain = zstandard.ZstdCompressor(compression_params=how)
        #: For each template its licence, its words, those that the block must have, and a compressor.
        self.templates = []
        for name, texts in notices.items():
            for template in map(words, texts):
                given = zstandard.ZstdCompressionDict(b" ".join(template), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                primed = zstandard.ZstdCompressor(dict_data=given, compression_params=how)
                self.templates.append((name, template, set(filter(_exact.fullmatch, template)), primed))
        self.longest = max((len(t) for texts in notices.values() for t in texts), default=0)

    def compare(self, text: str) -> list[tuple[str, int]]:
        """Licences whose notice stands in the block, each with its wording differences."""
        sequence = words(text)
        # Without case, line ends and comment marks, a notice looks the same wherever it stands.
        raw, present = b" ".join(sequence), set(sequence)
        alone = len(self.plain.compress(raw))
        saved = [
            (alone - len(primed.compress(raw)), name, template)
            for name, template, needed, primed in self.templates
            if needed <= present
        ]
        taken: set[int] = set()
        out = []
        for gain, name, template in sorted(saved, reverse=True):
            if gain < LEAST_SAVED:
                break
            differences, start, end = wording_differences(template, sequence)
            if differences <= max(1, MOST_DIFFERENT * len(template)) and taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                out.append((name, differences))
        return out

    def blocks(self, text: str) -> Iterator[str]:
        """Parts of the text that hold every place a notice can take up around its cue word."""
        start = end = 0
        for found in _cue(text):
            a, b = max(0, found.start() - self.longest), found.end() + self.longest
            if end and (a > end or b - start > 8 * self.longest):
                yield text[start:end]
                end = 0
            start, end = start if end else a, b
        if end:
            yield text[start:end]

    def find(self, text: str | None) -> list[tuple[str, int]]:
        """Licences with a notice in the whole text, each with its fewest wording differences."""
        best: dict[str, int] = {}
        lowered = (text or "").lower()
        if not any(part in lowered for part in _PARTS_OF_CUES):
            return []
        for block in self.blocks(one_identifier_each(text)):
            for name, differences in self.compare(block):
                best[name] = min(differences, best.get(name, differences))
        for opening in self.openings:
            differences = best.pop(opening.text, None)
            if differences is not None and opening.others.isdisjoint(best):
                best[opening.usual] = min(differences, best.get(opening.usual, differences))
        return sorted(best.items())


@lru_cache(maxsize=1)
def _finder(notices: tuple[tuple[str, tuple[str, ...]], ...], openings: tuple[Opening, ...]) -> NoticeFinder:
    return NoticeFinder(dict(notices), openings)


def find_notices(
    df: DataFrame,
    text: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    openings: Sequence[Opening] = OPENINGS,
) -> DataFrame:
    """``df`` with ``notices``: the licences with a notice in the whole text, sorted, each with the
    wording differences of its closest notice.

    ``openings`` count where ``notices`` has their usual licence. Null and empty texts, and texts
    without a notice, get an empty array. Repeated rows stay, and an empty table gives an empty one. An
    existing column named ``notices`` is replaced.
    """
    given = tuple((name, tuple(texts)) for name, texts in notices.items()), tuple(openings)
    kind = pa.list_(pa.struct([("license", pa.string()), ("differences", pa.int32())]))
    fields = T.ArrayType(T.StructType().add("license", "string").add("differences", "integer"))

    def compute(texts: pa.Array) -> list[pa.Array]:
        find = _finder(*given).find
        return [pa.array([[{"license": n, "differences": d} for n, d in find(t)] for t in texts.to_pylist()], kind)]

    return with_columns(df, text, [T.StructField("notices", fields)], compute)
