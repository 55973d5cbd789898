"""Text and number Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Patterns use Java regex syntax with ``(?U)`` where Unicode
whitespace or letters matter (``trim`` and plain ``\\s`` miss the
non-breaking space that shop pages are full of).
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "word character" as Python's ``re`` sees it: letters, numbers, underscore.
WORD = r"[\p{L}\p{N}_]"
# Python's ``\b`` re-stated for Java, so boundaries agree on every script.
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

_MONEY_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database by rule: each such character maps to its
    base character, which is what decomposing and dropping non-spacing marks
    does. Hangul and other multi-letter decompositions are left alone.
    """
    src, dst = [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base, rest = decomposed[0], decomposed[1:]
        if unicodedata.category(base) == "Mn":
            continue
        if all(unicodedata.category(c) == "Mn" for c in rest):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold(col: Column | str) -> Column:
    """Decompose, drop non-spacing marks, lower-case: ``Paños`` -> ``panos``."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _fold_table()
    return F.lower(F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", ""))


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, non-breaking space included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Collapse Unicode whitespace runs to one space and trim the ends."""
    c = F.col(col) if isinstance(col, str) else col
    return trim_unicode(F.regexp_replace(c, r"(?U)\s+", " "))


def money(col: Column | str) -> Column:
    """Shop money text to a double: ``$ 1.949,90`` -> 1949.9, ``consultar`` -> null.

    Drops every ``$`` and ``.``, reads ``,`` as the decimal mark, trims, and
    accepts only a plain decimal number (no ``nan``, no exponent).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = trim_unicode(F.translate(F.translate(c, "$.", ""), ",", "."))
    return F.when(text.rlike(_MONEY_NUMBER), text.try_cast("double"))


def plain_decimal(col: Column | str) -> Column:
    """Text that is a plain decimal number with ``.`` as the mark; else null.

    ``970.38`` and ``1078`` parse; ``970,4``, ``''``, ``consultar`` and
    ``null`` do not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_MONEY_NUMBER), c.try_cast("double"))


def quantity(int_part: Column, sep: Column, ws: Column, frac: Column) -> Column:
    """A pack-size number from its captured parts, Argentine style.

    A comma is always the decimal mark (``1,35`` -> 1.35, ``2, 255`` ->
    2.255). A dot followed by exactly three digits groups thousands
    (``1.125`` -> 1125); any other dot is decimal (``2.5``). Whitespace after
    a dot (``2. 5``) is not a number.
    """
    comma = F.concat(int_part, F.lit("."), frac).try_cast("double")
    dot = F.when(F.length(frac) == 3, F.concat(int_part, frac)).otherwise(
        F.concat(int_part, F.lit("."), frac)
    ).try_cast("double")
    return (
        F.when(sep == "", int_part.try_cast("double"))
        .when((sep == ",") & ((ws == "") | (ws == " ")), comma)
        .when((sep == ".") & (ws == ""), dot)
    )


def money_text(col: Column | str) -> Column:
    """``$`` and the amount rounded half away from zero, ``1.949,90`` style."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), dotted_amount(F.round(c, 2)))


def dotted_amount(col: Column) -> Column:
    """A number as text with ``.`` between thousands and ``,`` as decimal mark."""
    return F.translate(F.format_number(col, 2), ",.", ".,")


def percent_encode(col: Column | str) -> Column:
    """UTF-8 percent-encoding keeping unreserved characters; space as ``%20``."""
    c = F.col(col) if isinstance(col, str) else col
    encoded = F.url_encode(c)
    # url_encode is form encoding: '+' for a space, '*' kept, '~' escaped
    for plain, escaped in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(plain), F.lit(escaped))
    return encoded


def last_path_segment(col: Column | str) -> Column:
    """``https://shop/almacen.html`` -> ``almacen.html``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)
