"""Licence statements recognised by their sentences.

Texts are split into sentences and each is normalised: lower case, every run of other
characters than letters and digits one space. Known licence sentences and statements of
a licence's name get identifiers, and the identifiers found, in order, are matched
against ordered rules. The first rule that fits at a place names the licence and uses up
its sentences, so that a full licence text counts as one licence and a longer rule goes
before the shorter one that it contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A version such as "2", "v3" or "version 2 1"; texts differ in whether they say "license" before it.
_VERSION = r"(?:(?: license)?(?: version)? ?v? ?(\d)(?: (\d))?(?![a-z0-9]))?"
_BY = r"(?:cc|creative commons) (?:by|attribution)"

# Names of licences as patterns over normalised text. Versions are added to the identifiers.
NAMES = {
    "MIT": r"(?:mit|expat)",
    "ISC": r"isc",
    "Apache": r"apache(?: software)?" + _VERSION,
    "BSD-3-Clause": r"(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": r"(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)",
    "BSD": r"bsd",
    "AGPL": r"(?:gnu )?(?:affero general public|agpl)" + _VERSION,
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public|lgpl)" + _VERSION,
    "GPL": r"(?:gnu )?(?:general public|gpl)" + _VERSION,
    "MPL": r"(?:mozilla public|mpl)" + _VERSION,
    "EPL": r"(?:eclipse public|epl)" + _VERSION,
    "BSL": r"(?:boost software|bsl)" + _VERSION,
    "Unlicense": r"unlicense",
    "CC0": r"(?:creative commons )?(?:cc0|zero)" + _VERSION,
    "CC-BY-NC-ND": _BY + r" (?:nc|non ?commercial) (?:nd|no ?deriv\w*)" + _VERSION,
    "CC-BY-NC-SA": _BY + r" (?:nc|non ?commercial) (?:sa|share ?alike)" + _VERSION,
    "CC-BY-NC": _BY + r" (?:nc|non ?commercial)" + _VERSION,
    "CC-BY-SA": _BY + r" (?:sa|share ?alike)" + _VERSION,
    "CC-BY-ND": _BY + r" (?:nd|no ?deriv\w*)" + _VERSION,
    "CC-BY": _BY + _VERSION,
}

# Known sentences, each as the fixed parts that follow one another in it. A digit in the last
# part is the licence's version.
SENTENCES = {
    "mit-grant": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",),
    "mit-notice": ("the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",),
    "isc-grant": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    "as-is": ("the software is provided as is (?:without warranty of any kind|and the author disclaims all warranties)",),
    "no-liability": ("in no event shall the (?:authors?|copyright (?:holders?|owner))", "liable"),
    "apache2-comply": ("you may not use this file except in compliance with the license",),
    "apache2-copy": ("you may obtain a copy of the license at",),
    "apache2-basis": ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",),
    "bsd-grant": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "bsd-source": ("redistributions of source code must retain the above copyright notice",),
    "bsd-binary": ("redistributions in binary form must reproduce the above copyright notice",),
    "bsd-endorse": ("neither the name of", "may be used to endorse or promote products derived from this software"),
    "bsd-as-is": ("this software is provided by the copyright holders and contributors as is",),
    "gpl-grant": ("is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", r"version (\d)(?: (\d))?"),
    "lgpl-grant": ("is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation", r"version (\d)(?: (\d))?"),
    "agpl-grant": ("is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", r"version (\d)(?: (\d))?"),
    "gpl-hope": ("is distributed in the hope that it will be useful but without any warranty",),
    "gpl-received": (r"you should have received a copy of the gnu (?:lesser |library |affero )?general public license along with",),
    "mpl-name": ("this source code form is subject to the terms of the mozilla public license", r"(\d)(?: (\d))?"),
    "mpl-copy": ("if a copy of the mpl was not distributed with this file you can obtain one at",),
    "unlicense-grant": ("this is free and unencumbered software released into the public domain",),
    "boost-grant": ("permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",),
    "public-domain": ("(?:released|dedicated|placed|put) (?:in|into|to|under) (?:the )?public domain",),
    "reserved": ("all rights reserved",),
}

# Licences and the identifiers that state them, longest rules first. "name" stands for the licence's
# own name. Where a sentence told a version, the licence gets it.
_GRANTS = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "bsd-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "as-is", "no-liability")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "as-is", "no-liability")),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("AGPL", ("agpl-grant", "gpl-hope", "gpl-received")),
    ("AGPL", ("agpl-grant",)),
    ("LGPL", ("lgpl-grant", "gpl-hope", "gpl-received")),
    ("LGPL", ("lgpl-grant",)),
    ("GPL", ("gpl-grant", "gpl-hope", "gpl-received")),
    ("GPL", ("gpl-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
)
RULES = (
    ("Apache-2.0", ("name", "apache2-comply", "apache2-copy", "apache2-basis")),
    ("Apache-2.0", ("name", "apache2-comply", "apache2-copy")),
    *((license_id, (first, *rule)) for first in ("name", "reserved") for license_id, rule in _GRANTS),
    *_GRANTS,
    ("MPL", ("mpl-name", "mpl-copy")),
    ("MPL", ("mpl-name",)),
    ("CC0-1.0", ("public-domain",)),
    ("All-Rights-Reserved", ("reserved",)),
)

# A sentence ends after a full stop, exclamation or question mark unless a small letter or a
# version follows, and at lines without letters and digits (blank, or with comment marks only).
_END = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+(?![a-z\s])|\n[\W_]*\n")
_OTHER = re.compile(r"[^a-z0-9]+")
# What stands before a licence's name where it is stated, and between two names.
_STATED = re.compile(
    r"(?<![a-z0-9])(?:(?<!not )(?<!n t )(?<!not be )(?<!never )(?<!no longer )(?<!nor )"
    r"(?:licen[sc]ed|released|distributed|available|published|provided|offered|covered) (?:under|by)"
    r"(?: either(?: of)?)?(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)?|licen[sc]es?(?: is)?) ")
_ALSO = re.compile(r" (?:and|or)(?: the)? ")
_NAMES = {name: re.compile(rf"(?:the )?{p}(?![a-z0-9])(?: licen[sc]e)?") for name, p in NAMES.items()}
_PARTS = {name: [re.compile(rf"(?<![a-z0-9]){part}(?![a-z0-9])") for part in parts] for name, parts in SENTENCES.items()}
_TAG = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.IGNORECASE)
# Words of which every known sentence has one.
_HINTS = ("licen", "under", "permi", "domain", "reserved", "redistribut", "liable", "software", "mpl", "useful", "endorse")
RESULT = "array<struct<license: string, sentences: array<string>, first: bigint>>"


def _version(match: re.Match) -> str:
    major, minor = (*match.groups(), None, None)[:2]
    return f"{major}.{minor or 0}" if major else ""


def _tagged(sentence: str) -> list[str]:
    """The licences in machine-readable tags, as written there; an exception after "WITH" is none."""
    found = []
    for tag in _TAG.finditer(sentence):
        words = re.findall(r"[A-Za-z0-9][A-Za-z0-9.+-]*", tag[1])
        found += [w for before, w in zip(["", *words], words)
                  if w.upper() not in ("AND", "OR", "WITH") and before.upper() in ("", "AND", "OR")]
    return found


def _name_at(text: str, at: int) -> tuple[int, str] | None:
    """Where a licence's name that starts at a place ends, and the licence."""
    for name, pattern in _NAMES.items():
        if match := pattern.match(text, at):
            return match.end(), "-".join(filter(None, (name, _version(match))))
    return None


def _named(text: str, lines: list[int]) -> Iterator[tuple[int, int, str]]:
    """Stated names of licences: after words such as "released under", or as a line of their own."""
    for stated in _STATED.finditer(text):
        start, at = stated.span()
        while found := _name_at(text, at):
            yield start, found[0], "name " + found[1]
            also = _ALSO.match(text, found[0])
            start = at = also.end() if also else len(text)
    for start, end in zip(lines, [*(line - 1 for line in lines[1:]), len(text)]):
        found = _name_at(text, start) if re.search(r"licen[sc]e|\d", text[start:min(end, start + 200)]) else None
        if found and found[0] >= end:
            yield start, found[0], "name " + found[1]


def _known(text: str) -> Iterator[tuple[int, int, str]]:
    """Known sentences in a normalised text. Their parts are searched in turn, so long texts take linear time."""
    for name, parts in _PARTS.items():
        at = 0
        while first := parts[0].search(text, at):
            last = first
            for part in parts[1:]:
                last = last and part.search(text, last.end())
            if not last:
                break
            yield first.start(), last.end(), f"{name} {_version(last)}".strip()
            at = last.end()


def _identifiers(sentence: str) -> list[str]:
    """What a sentence holds, in order; of overlapping finds the first and longest counts.

    A heading or a copyright line may stand right before a sentence without ending on its own.
    """
    if tags := _tagged(sentence):
        return ["name " + tag for tag in tags]
    lines, parts, size = [], [], 0
    for line in filter(None, (_OTHER.sub(" ", line).strip() for line in sentence.lower().split("\n"))):
        lines.append(size)
        parts.append(line)
        size += len(line) + 1
    text = " ".join(parts)
    found, end = [], 0
    for start, stop, name in sorted([*_known(text), *_named(text, lines)], key=lambda f: (f[0], -f[1])):
        if start >= end:
            found.append(name)
            end = stop
    return found


def sentence_ids(text: str) -> list[tuple[int, str]]:
    """The number and identifier of every known sentence in a text, in order.

    An identifier is a name from ``SENTENCES``, followed by a version if the sentence
    tells one, or "name" and the licence whose name is stated.
    """
    found = []
    if any(hint in text.lower() for hint in _HINTS):
        for number, sentence in enumerate(_END.split(text)):
            if any(hint in sentence.lower() for hint in _HINTS):
                found += [(number, name) for name in _identifiers(sentence)]
    return found


def _first_statement(parts: list[tuple[str, str]]) -> tuple[str | None, int]:
    """The licence that the first identifiers state, if any, and how many of them do."""
    for license_id, rule in RULES:
        used = parts[:len(rule)]
        name = used[0][1] if rule[0] == "name" else ""
        if tuple(kind for kind, _ in used) == rule and name.startswith(license_id.split("-")[0] if name else ""):
            version = next((told for kind, told in used if kind != "name" and told), "")
            return f"{license_id}-{version}" if version else name if name.startswith(license_id) else license_id, len(rule)
    return (parts[0][1] if parts[0][0] == "name" else None), 1


def licenses(found: list[tuple[int, str]]) -> list[dict]:
    """The licences that a sequence of sentence identifiers states, by the first rule that fits at each place.

    Sentences that no rule starts with, such as a warranty on its own, state nothing.
    """
    parts, stated, at = [name.partition(" ")[::2] for _, name in found], [], 0
    while at < len(parts):
        license_id, size = _first_statement(parts[at:])
        if license_id:
            stated.append({"license": license_id, "sentences": [name for _, name in found[at:at + size]], "first": found[at][0]})
        at += size
    return stated


def license_statements(text: Column) -> Column:
    """Every licence statement of a string column: licence, sentence identifiers and the first sentence's number.

    An empty array for null and empty texts and for texts without a statement.
    """
    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("sentences", pa.list_(pa.string())), ("first", pa.int64())]))
        for batch in batches:
            yield pa.array([licenses(sentence_ids(t.as_py() or "")) for t in batch], kind)

    return scan(text)
