"""Column expressions shared by the operators; all built from pyspark.sql.functions."""

from feedlab.functions.text import (
    composite_key,
    field_at,
    field_count,
    normalize_upper,
    scrub_letters,
    split_fields,
    strip_trailing_cr,
    tokenize_spaces,
    trim_control,
    url_protocol,
)
from feedlab.functions.grades import grade_band

__all__ = [
    "composite_key",
    "field_at",
    "field_count",
    "grade_band",
    "normalize_upper",
    "scrub_letters",
    "split_fields",
    "strip_trailing_cr",
    "tokenize_spaces",
    "trim_control",
    "url_protocol",
]
