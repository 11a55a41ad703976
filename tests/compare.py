"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import decimal
import math


def normalize(value):
    if value is None:
        return ("<null>",)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def as_bag(rows):
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)
