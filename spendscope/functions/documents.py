"""Tax document expressions: type, public form and company check digits.

All three are plain column expressions, so they run inside whole-stage
code generation with no explode, join or shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Company ids are 14 ASCII digits, person ids 11; \z also rejects a final newline.
CNPJ_PATTERN = r"^[0-9]{14}\z"
CPF_PATTERN = r"^[0-9]{11}\z"

# Modulo-11 weights of the first and second company check digit.
CNPJ_WEIGHTS_1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
CNPJ_WEIGHTS_2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]

PERSON_PREFIX = "PF-"
PERSON_HASH_CHARS = 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_type(c: Column | str) -> Column:
    """'CNPJ' for 14 digits, 'CPF' for 11 digits, else 'OUTRO' (NULL stays NULL)."""
    x = _col(c)
    return (F.when(x.rlike(CNPJ_PATTERN), "CNPJ")
            .when(x.rlike(CPF_PATTERN), "CPF")
            .when(x.isNotNull(), "OUTRO"))


def public_document(c: Column | str) -> Column:
    """Person ids become 'PF-' + first 12 hex chars of their SHA-256; others unchanged."""
    x = _col(c)
    masked = F.concat(F.lit(PERSON_PREFIX), F.substring(F.sha2(x, 256), 1, PERSON_HASH_CHARS))
    return F.when(x.rlike(CPF_PATTERN), masked).otherwise(x)


def check_digit(x: Column, weights: list[int]) -> Column:
    total = reduce(lambda acc, term: acc + term,
                   [F.substring(x, i + 1, 1).try_cast("int") * w for i, w in enumerate(weights)])
    rest = total % 11
    return F.when(rest < 2, F.lit(0)).otherwise(11 - rest)


def cnpj_valid(c: Column | str) -> Column:
    """True when both modulo-11 check digits of a 14-digit id are right; NULL if not 14 digits."""
    x = _col(c)
    d13 = F.substring(x, 13, 1).try_cast("int")
    d14 = F.substring(x, 14, 1).try_cast("int")
    ok = (d13 == check_digit(x, CNPJ_WEIGHTS_1)) & (d14 == check_digit(x, CNPJ_WEIGHTS_2))
    return F.when(x.rlike(CNPJ_PATTERN), ok)
