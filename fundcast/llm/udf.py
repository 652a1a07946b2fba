"""Python work on one column, in Arrow batches; all other columns stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import functions as F


def struct_udf(start: Callable[[], Callable[[Any], tuple]], made: str):
    """A column function giving a struct of the fields in ``made`` for each value.

    ``start`` runs once per task and returns the function for single values, so
    vocabularies and caches are built once.
    """
    names = [field.split()[0] for field in made.split(", ")]

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        make = start()
        for values in batches:
            yield pd.DataFrame([*map(make, values)], columns=names)

    return F.pandas_udf(apply, made)


def list_udf(start: Callable[[], Callable[[Any], list]], kind: str):
    """As :func:`struct_udf`, for functions that return one value of type ``kind``, such as a list."""

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        make = start()
        for values in batches:
            yield pd.Series([*map(make, values)], dtype=object)

    return F.pandas_udf(apply, kind)
