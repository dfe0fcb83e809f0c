"""User functions: registering vectorised scalar functions for SQL, a
weighted mean as a plain expression, and a word-splitting table function.

Built-in expressions come first; a Python function is registered only where
no built-in can say it, and then as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


def register_scalar(spark: SparkSession, name: str, fn, return_type: str):
    """Register ``fn(pd.Series, ...) -> pd.Series`` as a vectorised SQL function."""
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def weighted_avg(value: str, weight: str) -> Column:
    """sum(v * w) / sum(w) over the group, null when the weights sum to 0."""
    return F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(F.col(weight)))


@udtf(returnType="word: string, pos: int")
class SplitWords:
    """Table function: the words of a text with their positions."""

    def eval(self, text: str):
        if text is None:
            return
        for i, w in enumerate(t for t in text.split() if t):
            yield w, i


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    spark.udtf.register(name, SplitWords)


def upper_udf(s: pd.Series) -> pd.Series:
    """Example vectorised function: upper-cased text."""
    return s.str.upper()
