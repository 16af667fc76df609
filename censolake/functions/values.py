"""Typing of raw cell text, as small helpers used inside the file readers' tasks.

Each returns ``(kind, text)`` with kind ``null``, ``int``, ``float``, ``bool``
or ``string``.  Integer text has no sign ``+`` or leading zeros; float text is
the shortest round-trip decimal, as Python prints floats (``1500.5``,
``1000.0``, ``1e+16``).
"""

from __future__ import annotations

import math
import re

INT_RE = re.compile(r"[+-]?[0-9]+")
FLOAT_RE = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
DOTTED_RE = re.compile(r"[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")

# Logical field spellings.
TRUE_WORDS = ("t", "y", "1", "true", "yes")
FALSE_WORDS = ("f", "n", "0", "false", "no")


def plain_int(text: str) -> str:
    """An integer literal of any length without ``+`` or leading zeros."""
    digits = text.lstrip("+-").lstrip("0")
    return ("-" if text.startswith("-") else "") + digits if digits else "0"


def plain_float(text: str) -> str | None:
    """A number literal as the shortest round-trip decimal; null beyond the range of floats."""
    value = float(text)
    return repr(value) if math.isfinite(value) else None


def declared(value: str | None, ftype: str) -> tuple[str, str | None]:
    """A dBase cell typed by its declared field type; values that do not fit stay text."""
    if value is None:
        return "null", None
    v = value.strip()
    if not v:
        return "null", None
    if ftype == "N":
        if "." in v:
            if DOTTED_RE.fullmatch(v) and plain_float(v):
                return "float", plain_float(v)
            return "string", v
        if INT_RE.fullmatch(v):
            return "int", plain_int(v)
        return "string", v
    if ftype == "L":
        low = v.lower()
        if low in TRUE_WORDS:
            return "bool", "true"
        if low in FALSE_WORDS:
            return "bool", "false"
    return "string", v


def inferred(raw: str | None) -> tuple[str, str | None]:
    """A CSV cell typed as null, integer, float or text, in that order."""
    if raw is None:
        return "null", None
    v = raw.strip()
    if not v:
        return "null", None
    if INT_RE.fullmatch(v):
        return "int", plain_int(v)
    if FLOAT_RE.fullmatch(v) and plain_float(v):
        return "float", plain_float(v)
    return "string", v


def code_text(raw: str | None) -> tuple[str, str | None]:
    """A cell of a code column: its trimmed text, so that leading zeros stay, or null when blank."""
    text = (raw or "").strip()
    return ("string", text) if text else ("null", None)
