"""Vectorised pandas UDFs (Arrow batches), kept out of the hot paths.

This module deliberately has no postponed annotations: PySpark reads the
``pd.Series`` type hints at definition time to choose the UDF kind.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F


@F.pandas_udf("string")
def normalized_text(values: pd.Series) -> pd.Series:
    """NFKC-normalised, case-folded text; nulls stay null."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v).casefold())
