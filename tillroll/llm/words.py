"""Words of plain text as bytes, and small tables of texts taken in parts."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters in lower case, digits and every byte of a non-ASCII character stay; all else separates words.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))


def word_text(text: str | None) -> bytes:
    """The words of a text in UTF-8 with only A-Z in lower case, separated by spaces."""
    return (text or "").encode().translate(WORD_BYTES)


def text_parts(items: DataFrame, id_col: str, text_col: str, part_bytes: int) -> Iterator[list[tuple]]:
    """The rows of ``items`` as lists of (id, text), each of about ``part_bytes`` of text.

    A table within that size is one part; a larger one is cut by a hash of the
    id, so the driver and a broadcast hold one part at a time, however many
    items there are. Equal rows count once; null texts are left out.
    """
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null").distinct()
    parts = max(1, ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / part_bytes))
    for part in range(parts):
        yield [tuple(r) for r in rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id", "text").collect()]
