"""Exam marks labelled with grade bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlab.functions.grades import grade_band
from feedlab.sources.lines import read_table


def exam_grade_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exam row with its grade band."""
    marks = read_table(spark, tables_dir, "exam_marks", spread_rows=False)
    return marks.select("roll_no", grade_band("marks", "attendance").alias("grade"))
