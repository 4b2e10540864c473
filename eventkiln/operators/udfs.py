"""Entry points for custom logic that has no built-in form.

Prefer column expressions; these wrappers exist for user logic that needs
Python.  All of them move data in Arrow batches (never row by row), and all of
them keep Spark in charge of partitioning:

* ``scalar_udf``: a pandas Series-to-Series function, optionally with a one-time
  setup per task (iterator form);
* ``map_partitions``: one call per partition stream (``mapInPandas``);
* ``window_apply``: a function that sees the key, the window bounds and all
  rows of one (key, window) group (``applyInPandas``);
* ``mergeable_aggregate``: an aggregate with create/add/merge/result steps,
  combined per partition first and merged per key afterwards, so a hot key
  sends one partial per partition instead of all of its rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventkiln.functions.time import from_micros
from eventkiln.operators.windows import tumbling_start


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: str,
               setup: Callable[[], object] | None = None) -> Callable[..., Column]:
    """A vectorized UDF; with ``setup``, ``fn(series, resource)`` gets a resource built once per task."""
    if setup is None:
        return pandas_udf(fn, return_type)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        resource = setup()
        for b in batches:
            yield fn(b, resource)

    return pandas_udf(run, return_type)


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``fn`` once per partition over its pandas batches."""
    return df.mapInPandas(fn, schema)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_us: int,
                 fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(key, rows)`` per (keys, tumbling window); ``rows`` carries ``window_start``/``window_end``."""
    s = tumbling_start(ts, size_us)
    framed = df.withColumns({"window_start": from_micros(s), "window_end": from_micros(s + F.lit(size_us))})
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def mergeable_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    create: Callable[[], object],
    add: Callable[[object, object], object],
    merge: Callable[[object, object], object],
    result: Callable[[object], object],
    result_type: str,
) -> DataFrame:
    """Aggregate ``value`` per ``keys`` with a user accumulator, combining partials before the shuffle."""
    keys = list(keys)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for b in batches:
            for row in b.itertuples(index=False):
                k = tuple(getattr(row, c) for c in keys)
                accs[k] = add(accs[k] if k in accs else create(), getattr(row, value))
        if accs:
            yield pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*keys, "_acc"])

    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    part = df.select(*keys, value).mapInPandas(partials, f"{key_schema}, _acc BINARY")

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for blob in pdf["_acc"]:
            a = pickle.loads(blob)
            acc = a if acc is None else merge(acc, a)
        return pd.DataFrame([[*pdf.iloc[0][keys].tolist(), result(acc)]], columns=[*keys, "result"])

    return part.groupBy(*keys).applyInPandas(final, f"{key_schema}, result {result_type}")
