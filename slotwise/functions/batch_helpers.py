"""Small per-batch pandas helpers run inside Spark tasks.

This module is pickled by value, so the helpers travel with the task and run
on executors that do not have the package installed.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def location_forms(values: pd.Series) -> pd.Series:
    """Comparison form of each location: Unicode NFC, outer white space removed, lower case."""
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def _run_breaks(files, rows, last_file, last_row):
    """True where a new run starts: another file, or a row index that does not follow the previous one."""
    import numpy as np

    breaks = np.ones(len(files), dtype=bool)
    if len(files) > 1:
        breaks[1:] = (files[1:] != files[:-1]) | (rows[1:] != rows[:-1] + 1)
    if len(files) and last_file is not None:
        breaks[0] = not (files[0] == last_file and rows[0] == last_row + 1)
    return breaks
