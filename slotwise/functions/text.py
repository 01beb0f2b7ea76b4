"""Text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.batch_helpers import location_forms


@F.pandas_udf(T.StringType())
def location_form(values: pd.Series) -> pd.Series:
    """Comparison form of a location: Unicode NFC, outer white space removed, lower case.

    Spark has no Unicode normalization built in; this runs in Arrow batches
    and only over distinct location values.
    """
    return location_forms(values)
