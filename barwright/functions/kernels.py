"""Pandas UDF wrapper for computations that built-in Spark functions cannot express, such as state machines."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def make_block_udf(
    kernel: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a pandas UDF that applies ``kernel`` to each time block's arrays. ``return_type`` must be an array type.

    Each Arrow batch transfers thousands of blocks to Python, which is much cheaper than one UDF call per group.
    """

    def apply_kernel(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [kernel(*block) for block in zip(*columns, strict=True)], dtype=object
        )

    return pandas_udf(apply_kernel, return_type)
