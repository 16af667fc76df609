"""Text matching, case and accent folding, and tokenising as Column expressions."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censolake.functions.partitions import pieces

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A token is a maximal run of Unicode letters and digits.
WORD = re.compile(r"\w+")  # letters, digits and ``_``
NOT_ASCII = re.compile(r"[^\x00-\x7f]")


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def ascii_lower_py(text: str) -> str:
    return text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def like_contains(col: Column, needle: str) -> Column:
    """``col LIKE '%needle%'`` with SQL-database semantics.

    ASCII letters match regardless of case, every other character (accents
    included) must match exactly, ``%`` and ``_`` inside the needle stay
    wildcards and there is no escape character.  A null column never matches.
    """
    pattern = "%" + ascii_lower_py(needle).replace("\\", "\\\\") + "%"
    return ascii_lower(col).like(pattern)


def _single_diacritic_table() -> tuple[str, str]:
    """Latin letters carrying exactly one combining mark, and their base letters.

    Built from the Unicode decomposition data so that ``Niño`` folds to
    ``nino`` while letters without a decomposition (``ß``, ``æ``, ``ø``) stay.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        low = chr(cp).lower()
        if len(low) != 1:
            continue
        parts = unicodedata.normalize("NFD", low)
        if len(parts) == 2 and parts[0].isascii() and parts[0].isalpha() \
                and unicodedata.combining(parts[1]):
            src.append(low)
            dst.append(parts[0])
    pairs = dict(zip(src, dst))
    return "".join(pairs.keys()), "".join(pairs.values())


FOLD_FROM, FOLD_TO = _single_diacritic_table()
FOLD = dict(zip(FOLD_FROM, FOLD_TO))


def fold(col: Column) -> Column:
    """Lower-case, then strip single Latin diacritics."""
    return F.translate(F.lower(col), FOLD_FROM, FOLD_TO)


def fold_py(text: str) -> str:
    """As :func:`fold`, for texts in Python."""
    lower = text.lower()
    return lower if lower.isascii() else NOT_ASCII.sub(lambda m: FOLD.get(m[0], m[0]), lower)


def tokens_py(text: str | None) -> list[str]:
    """Folded tokens of a text, in order (none for null)."""
    return WORD.findall(fold_py(text or "").replace("_", " "))


def _folded_letter(code: int) -> int:
    """The folded form of a lower-case letter or digit, a space for anything else.  Character 0 stays."""
    letter = chr(code)
    return ord(FOLD.get(letter, letter)) if letter.isalnum() or not code else 32


def tokens_together(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in order, as :func:`tokens_py` finds them, and how many each text has."""
    whole = "\0".join([(text or "").replace("\0", " ") for text in texts.to_pylist()]).lower()
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    used = np.flatnonzero(np.bincount(codes))
    folded = np.zeros(used.max(initial=0) + 1, np.uint32)
    folded[used] = [_folded_letter(code) for code in used]
    letters = np.frombuffer(folded[codes].tobytes().decode("utf-32-le").encode(), np.uint8)
    inside = letters > 32
    starts, ends = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    tokens = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters[inside]))
    text_of = np.searchsorted(np.flatnonzero(letters == 0), starts)
    return tokens, np.bincount(text_of, minlength=len(texts))


@F.arrow_udf(T.ArrayType(T.StringType()))
def tokens(texts: pa.Array) -> pa.Array:
    """Array of folded tokens of a text column, in order (empty for null)."""
    return pa.array([tokens_py(text) for text in texts.to_pylist()], pa.list_(pa.string()))


@F.arrow_udf(T.LongType())
def token_count(texts: pa.Array) -> pa.Array:
    """Number of tokens of each text."""
    parts = [tokens_together(part.column(0))[1] for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return pa.array(np.concatenate([np.empty(0, np.int64), *parts]), pa.int64())


def strip(col: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn line breaks and white-space runs into one space and trim."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))
