"""Column expressions: text cleaning, tax documents and price ratios."""

from spendscope.functions.documents import cnpj_valid, document_type, public_document
from spendscope.functions.ratios import abc_class, homogeneous, safe_ratio
from spendscope.functions.text import normalize_unit, trim_unicode

__all__ = [
    "abc_class", "cnpj_valid", "document_type", "homogeneous", "normalize_unit",
    "public_document", "safe_ratio", "trim_unicode",
]
