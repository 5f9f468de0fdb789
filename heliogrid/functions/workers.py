"""Code that runs inside Python workers (pandas UDFs).

This module imports nothing from the package, and it is registered with
cloudpickle to be shipped by value, so executors run it without having the
package installed.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_names(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower-cased by Unicode rules."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
