"""Word tokenizers for UTF-8 text, shared by the operators."""

import sys
import unicodedata
from functools import cache

import numpy as np

_SPACE = ord(" ")
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def split_on_ascii_delimiters(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace, punctuation and control characters."""
    return text.translate(_ASCII_NORMALIZATION_TABLE).split()


def split_unicode_words(text: bytes, categories: str) -> list[str]:
    """Return lowercased runs of characters in the given Unicode categories, such as "LM" for letters and marks."""
    normalized = _build_normalization_table(categories).take(
        to_code_points(text.decode(errors="replace"))
    )
    return normalized.tobytes().decode("utf-32-le").split()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return to_code_points(
        "".join(
            c.lower()[0] if unicodedata.category(c)[0] in categories else " "
            for c in characters
        )
    )
