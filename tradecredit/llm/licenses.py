"""Scanning texts for licence notices and identifier tags.

One Aho-Corasick automaton finds all notice phrases and the identifier tag in
a single pass over the words of a text. The expression after a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC``, is parsed with
a shunting yard and evaluated to its licences and to how freely it lets the
text be reused: the licensee picks the best side of an ``or`` and is bound by
both sides of an ``and``.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = "spdx license identifier"
# Phrases of notices, and the licence that each names.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
# How freely texts under a licence may be reused, by the start of its name; the first that fits counts.
FREEDOM = {
    "proprietary": 0.0,
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "agpl": 0.3,
    "gpl": 0.3,
    "lgpl": 0.6,
    "mpl": 0.6,
    "epl": 0.6,
    "cc-by-sa": 0.6,
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "zlib": 1.0,
    "unlicense": 1.0,
    "cc0": 1.0,
    "cc-by": 1.0,
}
UNKNOWN_FREEDOM, EXCEPTION_GAIN = 0.5, 0.3
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# For texts in lower case: everything but ASCII letters and digits and non-ASCII characters becomes a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_EXPRESSION = re.compile(rb"spdx-license-identifier\s*:?([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")


def freedom(licence: str) -> float:
    return next((free for start, free in FREEDOM.items() if licence.startswith(start)), UNKNOWN_FREEDOM)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences of an expression and its freedom; null if it has none.

    Reads as far as the text forms an expression, so a comment's end or a
    sentence may follow. Unclosed brackets end there too.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, (right, free_right), (left, free) = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, free + EXCEPTION_GAIN)))
        else:
            values.append((left | right, (max if operator == "or" else min)(free, free_right)))

    wants_value = True
    for token in _TOKEN.findall(expression):
        lower = token.lower()
        if wants_value and token == "(":
            operators.append(token)
        elif wants_value and token != ")" and lower not in PRECEDENCE:
            name = re.sub(r"\.0(?=$|-|\+)", "", lower).rstrip(".:")
            values.append(({name} if name else set(), freedom(name)))
            wants_value = False
        elif not wants_value and lower in PRECEDENCE:
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[lower]:
                apply()
            operators.append(lower)
            wants_value = True
        elif not wants_value and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if wants_value and operators and operators[-1] in PRECEDENCE:
        operators.pop()
    while operators:
        if operators[-1] == "(" or len(values) < 2:
            operators.pop()
        else:
            apply()
    return values[-1] if values else None


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    own = {f" {phrase} ": (None, label) for phrase, label in NOTICES.items()} | {f" {TAG} ": (None, None)}
    for words, (base, label) in (own | {f" {phrase} ": (label, label) for phrase, label in phrases}).items():
        found.add_word(words, (len(words), base, label))
    found.make_automaton()
    return found


def scan_text(text: bytes | None, phrases: tuple[tuple[str, str], ...]) -> dict:
    """Places of ``phrases``, all licences and the score of one text; see :func:`license_notices`."""
    words = (text or b"").lower().translate(_WORD_BYTES).split()
    # One character for each byte, so that positions hold.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, free, tagged = [], set(), set(), [], False
    for end, (length, phrase, label) in _automaton(phrases).iter(line):
        if phrase:
            places.append(end - length + 1)
            base.add(phrase)
        if label:
            labels.add(label)
            free.append(freedom(label))
        tagged |= label is None
    if places:  # from characters to words
        places = np.searchsorted(np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32), places).tolist()
    for expression in _EXPRESSION.findall(text) if tagged else ():
        if value := evaluate(expression.decode("latin-1")):
            labels |= value[0]
            free.append(value[1])
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": min(free, default=0.0),
    }


def license_notices(text: Column, phrases: dict[str, str]) -> Column:
    """Scan whole texts for ``phrases`` (words to licence), further notices and identifier tags.

    Words are runs of ASCII letters and digits (A-Z in lower case) and of all
    other non-ASCII characters. Gives a struct of ``n_words``; ``n_base``, the
    places of ``phrases``, and ``first_word`` and ``last_word``, the lowest
    and highest word at which one starts (null without any); ``base_labels``
    and ``labels``, the licences by ``phrases`` and by all notices, sorted and
    joined by commas; and ``score``, how freely the text may be reused by the
    strictest of its notices, from 0 (also without a notice) to 1. A null text
    counts as empty.
    """
    kind = pa.struct(
        [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    )
    pairs = tuple(phrases.items())

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_py(), pairs) for t in texts], kind)

    return scanned(text.cast("binary"))
