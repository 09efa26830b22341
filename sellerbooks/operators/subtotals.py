"""Multi-level subtotals using grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by named grouping sets. ``level`` identifies the set, and grouping columns outside it are null.

    Grouping sets replicate every input row once per level, so ``df`` should be pre-aggregated.
    """
    group_cols = list(
        dict.fromkeys(column for keys in levels.values() for column in keys)
    )
    level = F.lit(None).cast("string")
    for name, keys in levels.items():
        grouping_id = int(
            "".join("0" if column in keys else "1" for column in group_cols), 2
        )
        level = F.when(F.grouping_id() == grouping_id, name).otherwise(level)
    grouped = df.groupingSets([list(keys) for keys in levels.values()], *group_cols)
    totals = grouped.agg(*aggregates, level.alias("level"))
    return totals.select("level", *totals.columns[:-1])
