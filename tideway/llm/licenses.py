"""Detect the license terms declared in documents.

A single Aho-Corasick pass over the words of a text finds all notice phrases and SPDX tags, and the
expression following each tag is evaluated. No shuffle is needed. The result is meant for classifying
a corpus; it is not legal advice.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tideway.llm.batches import with_computed_columns
from tideway.llm.columns import to_utf8_bytes
from tideway.llm.license_expressions import (
    FAMILIES,
    OTHER,
    Restriction,
    evaluate,
    extract_families,
)

RESERVED = "all-rights-reserved"

# The most common license names, mapped to their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# A Creative Commons license name is one of these prefixes followed by its conditions, strictest first.
_CC_NAMES = (
    "cc by",
    "cc attribution",
    "creative commons attribution",
    "creativecommons org licenses by",
)
_CC_CONDITIONS = {
    "cc-by": ("",),
    "cc-by-nc": ("nc", "noncommercial", "non commercial"),
    "cc-by-nd": (
        "nd",
        "noderivatives",
        "noderivs",
        "no derivatives",
        "no derivative works",
        "no derivs",
    ),
    "cc-by-sa": ("sa", "sharealike", "share alike"),
}
_CC_NOTICES = {
    f"{name} {condition}".strip(): label
    for name in _CC_NAMES
    for label, conditions in _CC_CONDITIONS.items()
    for condition in conditions
}
# Additional license names, tokenized license URLs, and the opening words of license texts.
NOTICES = (
    BASE_NOTICES
    | _CC_NOTICES
    | {
        "gnu general public licence": "gpl",
        "gnu affero general public license": "agpl",
        "gnu lesser general public license": "lgpl",
        "gnu library general public license": "lgpl",
        "gnu free documentation license": "gfdl",
        "apache licence": "apache",
        "mit licence": "mit",
        "mozilla public license": "mpl",
        "eclipse public license": "epl",
        "boost software license": "bsl",
        "business source license": "busl",
        "bsd license": "bsd",
        "isc license": "isc",
        "cc0": "cc0",
        "creativecommons org publicdomain zero": "cc0",
        "apache org licenses": "apache",
        "gnu org licenses agpl": "agpl",
        "gnu org licenses gpl": "gpl",
        "gnu org licenses lgpl": "lgpl",
        "mozilla org mpl": "mpl",
        "opensource org licenses mit": "mit",
        "permission is hereby granted free of charge to any person obtaining a copy": "mit",
        "redistribution and use in source and binary forms": "bsd",
        "free and unencumbered software released into the public domain": "unlicense",
        "all rights reserved": RESERVED,
    }
)
SPDX_TAG = "spdx license identifier"
# Matches the separator between a tag and its expression in comments, JSON and config files.
_TAG_SEPARATOR_PATTERN = re.compile(r"""["']?[ \t]*+[:=]?[ \t]*+["']?""")

# Probability that a well-formed tag, or any other finding, actually declares the document's license.
_TAG_CONFIDENCE, _NOTICE_CONFIDENCE = 1.0, 0.8

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NON_WORD_TO_SPACE = bytes(byte if byte in _WORD_BYTES else 0x20 for byte in range(256))
_SCHEMA = """n_words long, labels array<string>, restriction string, score double,
    findings array<struct<phrase string, word long, start long, end long, labels array<string>, restriction string>>"""


def scan_licenses(
    documents: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan the full ``text`` of each row and add columns describing the licenses it declares.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased;
    ``n_words`` counts them. ``findings`` lists every match of a phrase in ``notices`` or an SPDX tag,
    including overlapping matches, with its phrase, zero-based first word index, span in code points,
    labels and restriction. An expression never extends past the next tag. A malformed expression is
    labelled ``other``, in addition to any licenses it does name.

    ``labels`` holds the sorted distinct labels of all findings. ``restriction`` is the strictest level found,
    though "all rights reserved" applies only if nothing else is found. ``score`` is the confidence that the
    text declares its terms. A text without findings, such as a null or empty one, has no labels, a null
    restriction and a score of 0. Existing columns with these names are replaced; other columns and duplicate
    rows are preserved. Runtime is linear in text length, and empty input produces empty output.
    """
    return with_computed_columns(
        documents, to_utf8_bytes("text"), _SCHEMA, partial(_scan_batch, dict(notices))
    )


def _scan_batch(notices: dict[str, str], texts: pa.Array) -> list[tuple]:
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, SPDX_TAG):
        words = phrase.encode().lower().translate(_NON_WORD_TO_SPACE).split()
        automaton.add_word(_join_padded_words(words), (phrase, len(words)))
    automaton.make_automaton()
    return list(
        zip(
            *(
                _scan_text(automaton, notices, text.lower())
                for text in texts.to_pylist()
            )
        )
    )


def _scan_text(
    automaton: ahocorasick.Automaton, notices: dict[str, str], text: bytes
) -> tuple:
    normalized = text.translate(_NON_WORD_TO_SPACE)
    words = normalized.split()
    matches = sorted(_find_matches(automaton, _join_padded_words(words)))
    if not matches:
        return len(words), [], None, 0.0, []

    word_bounds = np.flatnonzero(
        np.diff(
            np.frombuffer(normalized, np.uint8) != 0x20, prepend=False, append=False
        )
    )
    word_bounds = np.searchsorted(
        np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80), word_bounds
    )
    decoded = text.decode()
    findings = []
    restrictions = set()
    confidence_by_phrase = {}
    tag_positions = [
        first_word for first_word, _, phrase in matches if phrase == SPDX_TAG
    ]
    next_tag_offsets = dict(
        zip(
            tag_positions,
            (int(word_bounds[2 * first_word]) for first_word in tag_positions[1:]),
        )
    )
    for first_word, last_word, phrase in matches:
        start = int(word_bounds[2 * first_word])
        end = int(word_bounds[2 * last_word + 1])
        label = notices.get(phrase, OTHER)
        labels, confidence = {label}, _NOTICE_CONFIDENCE
        restriction = (
            Restriction.RESERVED
            if label == RESERVED
            else FAMILIES.get(label, Restriction.UNKNOWN)
        )
        if phrase == SPDX_TAG:
            segment = decoded[end : next_tag_offsets.get(first_word)]
            expr_start = _TAG_SEPARATOR_PATTERN.match(segment).end()
            if parsed := evaluate(segment, expr_start):
                restriction, labels, end, confidence = (
                    *parsed[:2],
                    end + parsed[2],
                    _TAG_CONFIDENCE,
                )
            else:
                labels |= extract_families(segment, expr_start)
        findings.append(
            (phrase, first_word, start, end, sorted(labels), restriction.name.lower())
        )
        restrictions.add(restriction)
        confidence_by_phrase[phrase] = max(
            confidence, confidence_by_phrase.get(phrase, 0)
        )

    strictest = max(restrictions - {Restriction.RESERVED}, default=Restriction.RESERVED)
    all_labels = sorted({label for finding in findings for label in finding[4]})
    score = 1 - math.prod(
        1 - confidence for confidence in confidence_by_phrase.values()
    )
    return len(words), all_labels, strictest.name.lower(), score, findings


def _find_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, int, str]]:
    """Yield the first word index, last word index and phrase of every match."""
    word_idx = position = 0
    for end, (phrase, n_words) in automaton.iter(padded_text):
        word_idx += padded_text.count(" ", position, end)
        position = end
        yield word_idx - n_words, word_idx - 1, phrase


def _join_padded_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "
