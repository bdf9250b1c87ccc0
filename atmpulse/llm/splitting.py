"""Splitting texts into the pieces that byte-pair merging works on.

A text is first cut at its special strings, then into units (a run of
non-space characters with the one space before it, or a run of white space).
Units repeat far more often than texts, so callers cache what they compute
per unit. ``pieces`` cuts a unit further, into words, numbers and signs; a
piece is itself a unit of one piece, so one cache serves both.
"""

from __future__ import annotations

import re

import regex

from atmpulse.llm.vocabulary import WHITE_SPACE

_UNITS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# English contractions, then letters, digits and other signs with the space before them, then white space.
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    f"| ?[^{WHITE_SPACE}\\p{{L}}\\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

units = _UNITS.findall
pieces = _PIECES.findall


def byte_string(piece: str) -> str:
    """The piece with one character per UTF-8 byte."""
    return piece if piece.isascii() else piece.encode("utf-8").decode("latin-1")


def special_pattern(special: dict[str, int]) -> re.Pattern:
    """Matches any special string; ``split`` then returns texts and special strings in turn."""
    longest_first = sorted(special, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if longest_first else "(?!)()")
