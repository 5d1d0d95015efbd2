"""Key-based joins of parsed main and lookup lines.

* :func:`cogroup` -- one row per key with each side's values in its own list.
* :func:`lookup_join_nested` -- one row per lookup line carrying the list of all
  main values with its key (empty when there are none); main keys without a
  lookup line produce nothing.
* :func:`lookup_join_pairs` -- the flat form: one row per matching main and
  lookup line.

Lists are sorted by code point so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cogroup(main: DataFrame, lookup: DataFrame, key: str = "key", value: str = "val") -> DataFrame:
    """One row per key of either side: ``key, main_vals, lookup_vals``.

    Each list keeps repeats, is sorted, and is empty (not null) when that side
    has no line for the key. Both sides travel through a single shuffle.
    """
    tagged = (main.select(key, F.lit(0).alias("_side"), value)
              .unionByName(lookup.select(key, F.lit(1).alias("_side"), value)))
    return tagged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col(value)))).alias("main_vals"),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col(value)))).alias("lookup_vals"),
    )


def main_lists(main: DataFrame, lookup_keys: DataFrame | None = None, key: str = "key",
               value: str = "val") -> DataFrame:
    """``key, main_vals``: the sorted list of main values per key.

    With ``lookup_keys`` given, main lines whose key has no lookup line are
    discarded before they are grouped, since no output row can use them; when
    the lookup keys are small enough for Spark to broadcast, that happens before
    any shuffle, otherwise the semi-join and the grouping share one.
    """
    if lookup_keys is not None:
        main = main.join(lookup_keys.select(key), key, "left_semi")
    return main.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias("main_vals"))


def lookup_join_nested(main: DataFrame, lookup: DataFrame, key: str = "key",
                       value: str = "val") -> DataFrame:
    """Each lookup row plus ``main_vals``, all main values with its key.

    The lookup side keeps all its columns and every row, repeats included; a key
    without main lines gets an empty list.
    """
    lists = main_lists(main, lookup, key, value)
    return (lookup.join(lists, key, "left")
            .withColumn("main_vals", F.coalesce(F.col("main_vals"), F.array().cast("array<string>"))))


def render_enriched(key: Column, main_vals: Column, lookup_val: Column) -> Column:
    """Render ``key, [m1, m2, ...],lookup`` -- the enrichment's text form."""
    return F.concat(key, F.lit(", ["), F.array_join(main_vals, ", "), F.lit("],"), lookup_val)


def lookup_join_pairs(main: DataFrame, lookup: DataFrame, key: str = "key") -> DataFrame:
    """One row per matching main and lookup line (an inner join on ``key``).

    Adaptive execution splits the tasks of keys with very many lines.
    """
    return main.join(lookup, key)
