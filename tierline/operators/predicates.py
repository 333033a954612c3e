"""Row predicates given as Python callables.

Prefer a Column condition: it is pushed into scans and stays in generated
code.  When a rule can only be written in Python, ``filter_rows`` runs it as
a vectorised pandas UDF over a struct of just the columns it needs, in
Arrow batches.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks run functions and classes of this module; ship them by value so the
# executors' Python need not have the package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool] | Column,
                columns: list[str] | None = None) -> DataFrame:
    """Keep the rows for which ``predicate`` is true.

    ``predicate`` is a Column (used as is) or a callable taking a dict of the
    named ``columns`` and returning a truth value. An error it raises fails the
    job, so a mistake in a rule cannot pass for an empty result.
    """
    if isinstance(predicate, Column):
        return df.where(predicate)
    names = columns or df.columns

    @F.pandas_udf(T.BooleanType())
    def keep(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([bool(predicate(record)) for record in rows.to_dict("records")], dtype=bool)

    return df.where(keep(F.struct(*[F.col(f"`{c}`") for c in names])))
