"""Helpers for decoding raw line bytes into text."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, translate

LATIN_1 = bytes(range(256)).decode("latin-1")


def get_code_page(encoding: str) -> str | None:
    """Return the byte-to-character table, or None for UTF-8. Raise ValueError for unsupported encodings."""
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return None
    code_page = bytes(range(256)).decode(encoding, "replace")
    if len(code_page) != 256 or code_page[:128] != LATIN_1[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a one-byte extension of ASCII"
        )
    return code_page


def decode_bytes(data: Column, encoding: str) -> Column:
    """Decode a binary column. Spark supports few code pages, so they are all decoded as Latin-1 and then remapped."""
    code_page = get_code_page(encoding)
    if code_page is None:
        return data.cast("string")
    text = decode(data, "ISO-8859-1")
    replacements = {
        latin1_char: target_char
        for latin1_char, target_char in zip(LATIN_1, code_page)
        if latin1_char != target_char
    }
    return (
        translate(text, "".join(replacements), "".join(replacements.values()))
        if replacements
        else text
    )
