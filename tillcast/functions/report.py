"""Text rendering of metric values for the printed report.

Values are rendered from the exact stored double, rounded to the nearest
2-decimal number (Python's fixed-point formatting). Spark's own ``round`` and
``format_string`` work from the shortest decimal string of a double and so
round 1.005 up, although the stored value is below it. The report has one
row per tenant, so an Arrow-batched Pandas UDF here costs nothing.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fixed(values: pd.Series, scale: float, suffix: str) -> pd.Series:
    return values.map(lambda v: None if v is None or pd.isna(v) else f"{v * scale:.2f}{suffix}" if scale != 1 else f"{v:.2f}{suffix}")


@F.pandas_udf("string")
def _two_decimals(values: pd.Series) -> pd.Series:
    return _fixed(values, 1, "")


@F.pandas_udf("string")
def _percent(values: pd.Series) -> pd.Series:
    return _fixed(values, 100, "%")


def format_two_decimals(c: Column) -> Column:
    """'1234.57' style text with exactly 2 decimals; null stays null."""
    return _two_decimals(c.cast("double"))


def format_percent(c: Column) -> Column:
    """A fraction as a percentage with 2 decimals, 0.1292 → '12.92%'."""
    return _percent(c.cast("double"))
