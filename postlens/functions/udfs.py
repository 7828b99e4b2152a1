"""Python extension points: user functions in the shapes Spark runs them.

The built-in jobs use the native expressions of ``postlens.functions.text``; these are
the same steps as user code would write them, for pipelines that need a custom step
in Python.  Each has a native twin it must agree with, which the tests check:

- ``strip_punctuation_udf``: a typed scalar function in a projection,
- ``WordFilter``: a function object holding a read-only resource (a word set), used
  as a filter predicate,
- ``SplitWords``: a table function turning one text into zero or more word rows,
- ``negate``: an element-wise function over a pandas Series.

All of them are Arrow-batched, so rows cross to Python in columnar batches.
"""

from __future__ import annotations

import string
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PUNCTUATION = str.maketrans("", "", string.punctuation)


def strip_punctuation_py(word: str | None) -> str | None:
    """Delete ASCII punctuation from one word."""
    return None if word is None else word.translate(_PUNCTUATION)


strip_punctuation_udf = F.udf(strip_punctuation_py, StringType(), useArrow=True)


class WordFilter:
    """Predicate object: true for a non-NULL word outside a fixed word set.

    The set is built once on the driver and shipped with the function to each Python
    worker; keep it to a size that fits every worker comfortably (a stop list).
    """

    def __init__(self, words):
        self.words = frozenset(words)

    def __call__(self, word: str | None) -> bool:
        return word is not None and word not in self.words


def word_filter_udf(words) -> object:
    """``WordFilter(words)`` as a boolean column function."""
    return F.udf(WordFilter(words), BooleanType(), useArrow=True)


@udtf(returnType=StructType([StructField("word", StringType())]), useArrow=True)
class SplitWords:
    """One output row per non-empty space-separated word of a text; none for NULL."""

    def eval(self, text: str | None):
        if text:
            for w in text.split(" "):
                if w:
                    yield (w,)


def split_words_lateral(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` joined laterally with the words of ``text_col`` (rows without words drop)."""
    return df.lateralJoin(SplitWords(F.col(text_col).outer()))


@pandas_udf(DoubleType())
def negate(values: pd.Series) -> pd.Series:
    """Element-wise negation; missing values stay missing."""
    return -values


def negate_column(c: Column) -> Column:
    """``negate`` over a column as doubles; NaN counts as missing and gives NULL."""
    return negate(F.nanvl(c.cast("double"), F.lit(None).cast("double")))
