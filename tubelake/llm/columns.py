"""Keep the columns of a table apart from those that an operator adds while it works."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def set_apart(docs: DataFrame, used: list[str | None], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies `work` while all columns but the `used` ones have neutral names, which no helper column shares."""
    neutral = {c: f"other column {i}" for i, c in enumerate(docs.columns) if c not in used}
    return work(docs.withColumnsRenamed(neutral)).withColumnsRenamed({new: old for old, new in neutral.items()})
