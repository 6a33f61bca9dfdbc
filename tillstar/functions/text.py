"""Text column expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..rules import COUNTRY_ALIASES, EUROPE_COUNTRIES, HOME_COUNTRY, UNKNOWN_COUNTRY

# Unicode white space, as Python's str.isspace() sees it: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, NBSP, OGHAM SPACE
# MARK, EN QUAD .. HAIR SPACE, LINE/PARAGRAPH SEPARATOR, NARROW NBSP,
# MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Trimming a set of characters is slow, and most texts begin and end with a
    printable ASCII character, so these are returned as they are.
    """
    text = F.col(col) if isinstance(col, str) else col
    printable = [end.between("!", "~") for end in (F.substring(text, 1, 1), F.substring(text, -1, 1))]
    return F.when(printable[0] & printable[1], text).otherwise(F.btrim(text, F.lit(WHITESPACE)))


def country_name(trimmed_country: Column, aliases: dict[str, str] | None = None) -> Column:
    """Normalised country name of an already trimmed country text.

    Aliases match exactly and case-sensitively; NULL is treated as ''.
    """
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    c = F.coalesce(trimmed_country, F.lit(""))
    expr = None
    for raw, name in aliases.items():
        cond = c == F.lit(raw)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return c if expr is None else expr.otherwise(c)


def region_of(country: Column, europe: tuple[str, ...] = EUROPE_COUNTRIES) -> Column:
    """Sales region of a normalised country name."""
    return (
        F.when(country == F.lit(HOME_COUNTRY), F.lit("UK"))
        .when(country.isin(*europe), F.lit("Europe"))
        .when(country == F.lit(UNKNOWN_COUNTRY), F.lit("Other"))
        .otherwise(F.lit("World"))
    )


def starts_with_ci(col: Column, prefix: str) -> Column:
    """True when ``col`` starts with ``prefix`` in either case; NULL gives False."""
    return F.coalesce(F.upper(col).startswith(prefix.upper()), F.lit(False))
