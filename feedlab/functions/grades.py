"""Grade bands for exam marks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the grade ladder, lowest to highest, with the absent-or-zero label first.
ABSENT_OR_ZERO = "ABSENT_OR_ZERO"
NO_GRADE = "NO_GRADE"
# (lowest mark, label) of each band from the top down; marks 1-40 get no grade.
BANDS = [(90, "A+"), (80, "A"), (70, "B"), (41, "C")]


def grade_band(marks: Column | str, attendance: Column | str, present: str = "p") -> Column:
    """Label a mark: absent (attendance not exactly ``present``), null or zero marks first,
    then the bands from the top down, and no grade below the lowest band."""
    m = F.col(marks) if isinstance(marks, str) else marks
    a = F.col(attendance) if isinstance(attendance, str) else attendance
    absent = a.isNull() | (a != F.lit(present)) | m.isNull() | (m == 0)
    expr = F.when(absent, F.lit(ABSENT_OR_ZERO))
    for low, label in BANDS:
        expr = expr.when(m >= low, F.lit(label))
    return expr.otherwise(F.lit(NO_GRADE))
