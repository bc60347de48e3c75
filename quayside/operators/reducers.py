"""A caller's reducer applied to each group's values.

The reducer sees a group as its distinct values with their counts, not as
one row per input row: values are counted per ``(key, value)`` with partial
aggregation first, so a key holding a large share of the rows costs memory
for its distinct values only.  Named reducers with a native equivalent
(``median``) never leave the JVM.
"""

from __future__ import annotations

import sys

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import present
from quayside.operators.median import grouped_exact_median

Reducer = Callable[[np.ndarray, np.ndarray], float]


def weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    """Median of a multiset given as sorted distinct values and their counts."""
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    total = counts.sum()
    cum = np.cumsum(counts)
    lo = values[np.searchsorted(cum, (total + 1) // 2)]
    hi = values[np.searchsorted(cum, total // 2 + 1)]
    return float(lo + hi) / 2.0


def apply_reducer(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    reducer: str | Reducer,
    name: str | None = None,
) -> DataFrame:
    """One row per key with ``reducer`` applied to the key's present values.

    ``reducer`` is ``"median"`` (native, exact) or a function of
    ``(values, counts)`` numpy arrays returning a float; it runs in
    ``applyInPandas`` once per key.  Keys whose values are all missing get
    NULL without calling the function.
    """
    name = name or f"{column}_{reducer if isinstance(reducer, str) else 'reduced'}"
    if reducer == "median":
        return grouped_exact_median(df, keys, column, name)
    if isinstance(reducer, str):
        raise ValueError(f"unknown reducer {reducer!r}")
    val = F.when(present(df, column), F.col(column))
    hist = df.select(*keys, val.alias("_v")).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    key_types = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)

    def reduce_group(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = pdf.dropna(subset=["_v"])
        result = reducer(vals["_v"].to_numpy(), vals["_n"].to_numpy()) if len(vals) else None
        return pd.DataFrame([[*pdf.iloc[0][list(keys)], result]], columns=[*keys, name])

    return hist.groupBy(*keys).applyInPandas(reduce_group, f"{key_types}, `{name}` double")


# Functions of this module run in Python workers; pickling them by value lets
# executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
