"""Licence scanning: find notice phrases and SPDX identifier tags in one Aho-Corasick pass over a text's words.

The expression after a tag is evaluated with the shunting-yard algorithm. ``AND`` takes the more restrictive licence,
``OR`` takes the more permissive one, and ``WITH`` adds an exception that weakens a copyleft licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.texts import ALPHANUMERIC, TextBatch, WordSpans, annotate

# The most common notice phrases, in lowercase, mapped to their licence family.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional phrases from the licence texts and their standard notices.
PHRASES = BASE_PHRASES | {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
# How much each licence restricts reuse, from 0 (unrestricted) to 1 (no reuse permitted).
RESTRICTION_SCORES = {
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.2,
    "isc": 0.2,
    "bsd": 0.2,
    "apache": 0.2,
    "cc-by": 0.3,
    "mpl": 0.5,
    "epl": 0.5,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.9,
    "cc-by-nc": 0.9,
    "unknown": 0.9,
    "proprietary": 1.0,
}

_SPDX_TAG = "spdx license identifier"
_EXPRESSION_PATTERN = re.compile(rb"[: \t]*([a-z0-9.+:() \t-]*)")
_TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_NON_ALNUM_TO_SPACE = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
)
_OUTPUT_SCHEMA = """
    n_words long, notices array<struct<word: long, phrase: string, license: string>>,
    licenses array<string>, restriction double
"""


@dataclass(frozen=True)
class LicenseTerms:
    """The licences named in an expression, and the restriction score of its most permissive option."""

    licenses: frozenset[str]
    restriction: float

    @classmethod
    def of(cls, identifier: str) -> LicenseTerms:
        """Parse one SPDX identifier, ignoring its version. Unrecognised families map to ``unknown``."""
        families = [
            name
            for name in RESTRICTION_SCORES
            if re.match(rf"{name}(?![a-z])", identifier)
        ]
        family = max(families, key=len, default="unknown")
        return cls(frozenset([family]), RESTRICTION_SCORES[family])

    def combine(self, operator: str, other: LicenseTerms) -> LicenseTerms:
        """Apply ``and``, ``or`` or ``with``. A licence exception downgrades strong copyleft to weak copyleft."""
        if operator == "with":
            restriction = (
                RESTRICTION_SCORES["lgpl"]
                if self.licenses <= {"gpl", "agpl"}
                else self.restriction
            )
            return LicenseTerms(self.licenses, restriction)
        agg_func = max if operator == "and" else min
        return LicenseTerms(
            self.licenses | other.licenses,
            agg_func(self.restriction, other.restriction),
        )


def evaluate_expression(expression: str) -> LicenseTerms | None:
    """Evaluate the case-insensitive licence expression at the start of a string. Return ``None`` if malformed."""
    operands: list[LicenseTerms] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE[operators[-1]] >= min_precedence:
            right = operands.pop()
            operands.append(operands.pop().combine(operators.pop(), right))

    expects_operand = True
    for token in _TOKEN_PATTERN.findall(expression.lower()):
        if expects_operand and token == "(":
            operators.append(token)
        elif expects_operand and (token == ")" or token in _PRECEDENCE):
            return None
        elif expects_operand:
            operands.append(LicenseTerms.of(token))
            expects_operand = False
        elif _PRECEDENCE.get(token):
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        else:
            apply_operators(1)
            if token != ")" or not operators:
                break
            operators.pop()
    if expects_operand:
        return None
    apply_operators(1)
    return None if operators else operands[0]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, the sorted ``licenses`` and the highest ``restriction`` score.

    Words are runs of ASCII letters, digits and characters of other scripts, with A to Z lowercased. A notice is a
    match of one of ``PHRASES`` on consecutive words, reported with the index of its first word; notices may overlap.
    An SPDX tag is scored by its expression, or as ``unknown`` if the expression is malformed.

    Each row is scanned independently. A text that is null or names no licence has restriction 0.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, _SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan_batch(column: pa.Array) -> list[list]:
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return list(
            map(list, zip(*(_scan_text(automaton, text.lower()) for text in texts)))
        )

    return annotate(docs, scan_batch, _OUTPUT_SCHEMA)


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = text.translate(_NON_ALNUM_TO_SPACE).split()
    matches = sorted(_matches(automaton, words))
    notices = [
        (word_idx, phrase, PHRASES[phrase])
        for word_idx, phrase in matches
        if phrase != _SPDX_TAG
    ]
    terms, spdx_indices = _parse_spdx_tags(
        text, [word_idx for word_idx, phrase in matches if phrase == _SPDX_TAG]
    )
    terms += [
        LicenseTerms.of(name)
        for name in {
            name for word_idx, _, name in notices if word_idx not in spdx_indices
        }
    ]
    licenses = {name for *_, name in notices}.union(*(term.licenses for term in terms))
    return (
        len(words),
        notices,
        sorted(licenses),
        max((term.restriction for term in terms), default=0.0),
    )


def _matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[tuple[int, str]]:
    """Yield the starting word index and the phrase for each match in ``words``."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    prev_end, n_spaces = 0, 0
    for end, phrase in automaton.iter(padded_text):
        prev_end, n_spaces = end, n_spaces + padded_text.count(" ", prev_end, end)
        yield n_spaces - phrase.count(" ") - 1, phrase


def _parse_spdx_tags(
    text: bytes, tag_starts: list[int]
) -> tuple[list[LicenseTerms], set[int]]:
    """Parse the tags at the given word indices. Return their terms and the word indices of hyphenated identifiers."""
    terms, spdx_indices = [], set()
    if tag_starts:
        words = WordSpans(TextBatch(pa.array([text])), ALPHANUMERIC)
        for tag_start, limit in zip(
            tag_starts, [*words.starts[tag_starts[1:]], len(text)], strict=True
        ):
            expression = _EXPRESSION_PATTERN.match(
                text, words.ends[tag_start + _SPDX_TAG.count(" ")], limit
            )
            tag_terms = evaluate_expression(expression[1].decode())
            terms.append(tag_terms or LicenseTerms.of("unknown"))
            for identifier in (
                re.finditer(rb"\S+-\S+", expression[0]) if tag_terms else ()
            ):
                span = [expression.start() + offset for offset in identifier.span()]
                spdx_indices.update(range(*words.starts.searchsorted(span)))
    return terms, spdx_indices
