"""Text cleaning expressions (JVM regular expressions, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for the Unicode White_Space property (tab, no-break space, ...).
_WS = r"\p{IsWhite_Space}"

# Spellings that all mean a single unit once cleaned.
UNIT_SYNONYMS = ["UN", "UNIDADE 0", "UNIDADE 1"]
UNIT_CANONICAL = "UNIDADE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def normalize_unit(c: Column | str) -> Column:
    """Normalised unit of measure.

    Trim Unicode whitespace, upper-case, drop a ``,0...`` decimal part when the
    zeros are not followed by a word character (ASCII letter, digit or
    underscore), collapse whitespace runs to one blank, and fold the unit
    synonyms to ``UNIDADE``.  ``'Caixa 12,00 UN'`` becomes ``'CAIXA 12 UN'``.
    """
    u = F.upper(trim_unicode(c))
    u = F.regexp_replace(u, r",0+(?![0-9A-Za-z_])", "")
    u = trim_unicode(F.regexp_replace(u, r"\s+", " "))
    return F.when(u.isin(*UNIT_SYNONYMS), F.lit(UNIT_CANONICAL)).otherwise(u)
