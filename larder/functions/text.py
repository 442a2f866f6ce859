"""String expressions: packed-address splitting and canonical forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.strip() removes as white space, which
# is what the export's producer strips: ASCII tab to carriage return, the
# four ASCII information separators, space, next line, no-break space,
# ogham space, the en quad to hair space block, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Java regular-expression class matching one of the characters above.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space (the full Unicode set above)."""
    return F.btrim(col, F.lit(WHITESPACE))


def split_packed(col: Column, parts: int) -> list[Column]:
    """Split at the first ``parts - 1`` commas; the last part keeps later commas.

    Every part is stripped of white space; a missing part, or a NULL input,
    gives ''.  ``split`` with a limit keeps the remainder whole and ``get``
    returns NULL past the end instead of raising.
    """
    pieces = F.split(F.coalesce(col, F.lit("")), ",", parts)
    return [F.coalesce(strip_whitespace(F.get(pieces, i)), F.lit("")) for i in range(parts)]


def split_store_address(col: Column) -> tuple[Column, Column, Column]:
    """'name, city, street…' into (store_name, store_city, street)."""
    name, city, street = split_packed(col, 3)
    return name, city, street


def split_delivery_address(col: Column) -> tuple[Column, Column]:
    """'city, street…' into (delivery_city, delivery_address)."""
    city, rest = split_packed(col, 2)
    return city, rest


def canonical_spelling(col: Column) -> Column:
    """Lower case, outer white space removed and inner runs of it as one space."""
    inner = F.regexp_replace(col, _WS_CLASS + "+", " ")
    return F.lower(strip_whitespace(inner))


def canonical_city(col: Column) -> Column:
    """A city's name without differences in case and white space."""
    return canonical_spelling(col)


def phone_digits(col: Column) -> Column:
    """Keep the ASCII digits; an 11-digit number starting with 8 starts with 7."""
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(
        (F.length(digits) == 11) & digits.startswith("8"),
        F.concat(F.lit("7"), F.substring(digits, 2, 10)),
    ).otherwise(digits)
