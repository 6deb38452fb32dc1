"""Joins with keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most facts that every task gets.
HOT_KEYS = 1000
_LEAST_HOT = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """An inner join with ``facts``, one row per key, whose column ``uses`` tells how many of ``rows`` have the key.

    The few keys that hold large shares of the rows would each fill one task;
    their facts, at most ``HOT_KEYS``, go to all tasks instead.
    """
    most = max(_LEAST_HOT, (facts.agg(F.sum("uses")).first()[0] or 0) // HOT_KEYS)
    hot = facts.filter(F.col("uses") > most).drop("uses")
    if hot.isEmpty():
        return rows.join(facts.drop("uses"), key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(facts.drop("uses"), key)
    return rows.join(F.broadcast(hot), key).unionByName(others)
