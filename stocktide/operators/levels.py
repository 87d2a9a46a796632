"""Expand a DataFrame for aggregation at multiple grouping levels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when


def expand_grouping_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row once per named ``level``, setting key columns outside that level to null.

    Unlike ``rollup``, this can be applied after an initial aggregation, so only that small result is replicated.
    """
    keys = dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    key_levels = {
        key: [name for name, level_keys in levels.items() if key in level_keys]
        for key in keys
    }
    expanded = df.withColumn("level", explode(lit(list(levels))))
    return expanded.withColumns(
        {
            key: when(col("level").isin(names), col(key))
            for key, names in key_levels.items()
        }
    )
