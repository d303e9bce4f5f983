"""Load, store, check and analyse market price bars (open, high, low, close, volume) with PySpark."""

import sys

from pyspark import cloudpickle

from barwright.session import build_session
from barwright.store import BarStore

__all__ = ["BarStore", "build_session"]
__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
