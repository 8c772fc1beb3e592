"""Run-time rules and access lists.

Rules are Spark SQL expressions given as text at run time and evaluated by
Catalyst with three-valued logic, so they are compiled with the rest of the
query instead of row by row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def apply_rules(df: DataFrame, rules: Mapping[str, str], bindings: Mapping[str, str] | None = None,
                keep: str | None = None) -> DataFrame:
    """Evaluate named rule expressions as new columns.

    ``bindings`` maps a rule variable to a column of ``df``.  With ``keep``
    (a rule name) only rows where that rule is true remain; a null result
    (unknown) does not pass.  Boolean rules are checked from the analyzed
    schema.
    """
    bindings = dict(bindings or {})
    bound = df.select("*", *[F.col(src).alias(var) for var, src in bindings.items()])
    out = bound.select(*df.columns, *[F.expr(rule).alias(name) for name, rule in rules.items()])
    if keep is not None:
        if not isinstance(out.schema[keep].dataType, BooleanType):
            raise TypeError(f"rule {keep!r} is not boolean")
        out = out.where(F.col(keep))
    return out


def filter_by_acl(df: DataFrame, acl: str, principal: str, sep: str = ";") -> DataFrame:
    """Keep rows whose ``sep``-delimited access list holds the principal as a
    whole, case-sensitive token (tokens are not trimmed)."""
    import re

    tokens = F.split(F.col(acl), re.escape(sep), -1)
    return df.where(F.coalesce(F.array_contains(tokens, F.col(principal)), F.lit(False)))
