"""Specifications in free text: a size that stands by itself, such as '500 ml', '1,5 M' or '75 g/m²'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base unit and size of each unit that a specification can have.
SPEC_UNITS = {
    "gb": ("GB", 1), "tb": ("GB", 1000), "mm": ("mm", 1), "cm": ("mm", 10), "m": ("mm", 1000), "ml": ("ml", 1), "l": ("ml", 1000),
    "g/m2": ("g/m²", 1), "g/m²": ("g/m²", 1), "pol": ("pol", 1),
}
SEGMENT = r"\s*[;\n]\s*|,\s+"
SPEC = rf"^(?i)([0-9]+(?:,[0-9]+)?)\s*({'|'.join(SPEC_UNITS)})$"


def specification(text: Column) -> Column:
    """The specifications of a product text in base units, such as ``'1500 mm'``; empty if it has none.

    Only a whole part of the text counts, so that 'altura 150 mm' or 'garantia de 12 meses'
    doesn't.  Several different ones are joined in order.
    """
    units = F.create_map(*[F.lit(x) for unit, (base, _) in SPEC_UNITS.items() for x in (unit, base)])
    sizes = F.create_map(*[F.lit(x) for unit, (_, size) in SPEC_UNITS.items() for x in (unit, size)])

    def told(part: Column) -> Column:
        unit = F.lower(F.regexp_extract(part, SPEC, 2))
        number = F.regexp_replace(F.regexp_extract(part, SPEC, 1), ",", ".").cast("decimal(18,4)") * sizes[unit]
        return F.concat(F.regexp_replace(number.cast("string"), r"\.?0+$", ""), F.lit(" "), units[unit])

    parts = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), SEGMENT), lambda part: F.trim(part)), lambda part: part.rlike(SPEC))
    return F.array_join(F.array_sort(F.array_distinct(F.transform(parts, told))), " + ")
