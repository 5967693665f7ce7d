"""Column expressions: missing values, rounding, reciprocals and seeded uniform draws.

Everything here is a built-in Spark expression and stays inside whole-stage codegen,
except ``normalize_name``, a vectorised pandas UDF for Unicode normalisation, which
Spark SQL lacks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchguard.config import DOUBLE_FEATURES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values (null included) pass through."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_present(name: str) -> Column:
    """True when a feature value is neither null nor NaN."""
    c = F.col(name)
    if name in DOUBLE_FEATURES:
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(names: Iterable[str]) -> Column:
    """True when every named feature is present (neither null nor NaN)."""
    cond = F.lit(True)
    for n in names:
        cond = cond & is_present(n)
    return cond


def nan_features_to_null(df, names: Iterable[str] = DOUBLE_FEATURES):
    """Replace NaN by null in the named double columns that the frame has."""
    present = set(df.columns)
    return df.withColumns({n: nan_to_null(n) for n in names if n in present})


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, unscale."""
    scale = float(10 ** places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, with the sum taken in decimal so it is order-free."""
    return F.try_divide(F.sum(col(c).cast("decimal(30,12)")).cast("double"),
                        F.count(col(c)).cast("double"))


def reciprocal(c: str | Column) -> Column:
    """1 / x as a double; zero or null gives null, never infinity or an error."""
    return F.try_divide(F.lit(1.0), col(c).cast("double"))


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) that is a fixed function of seed, purpose and key.

    It does not depend on partitioning or row order, unlike ``rand``; distinct purposes
    give independent draws for the same key.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip()


@F.pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """Unicode NFC form with surrounding white space (tabs included) removed."""
    return names.map(_normalize, na_action="ignore")
