"""Row selection that keeps an expensive column computed once per row.

``df.where(cond).select(cols)`` is the natural way to write it, but Catalyst pushes the
filter below the projections that feed it and substitutes their expressions into the
condition.  When ``cond`` and ``cols`` both read a costly column (a parsed JSON value,
say), the parse then runs once inside the filter for every reference and once more in
the projection.  ``select_where`` filters and projects in a single generator step placed
after the costly column exists, so the optimizer cannot split them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[Column | str]) -> DataFrame:
    """The rows of ``df`` where ``condition`` is true, projected to ``columns``.

    Rows where the condition is false or NULL produce no output row.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))
