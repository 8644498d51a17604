"""Groups of things that are connected by chains of links, however long.

Each step points every thing at its smallest linked one, if that is smaller than
itself, follows the pointers to their ends, and replaces all things in the links by
the ends found.  Links inside a group vanish, repeated ones become one, and at least
half of the things that still have links go with every step, so even a chain of a
billion links takes about thirty.  What a step leaves is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.plans.output import write_table


def _pointer_ends(pointers: DataFrame, out: str) -> DataFrame:
    """``member, root``: where the pointers, which only lead to smaller things, end."""
    number = 0
    while True:
        following = pointers.select(F.col("member").alias("root"), F.col("root").alias("next"))
        ahead = pointers.join(following, "root", "left")
        ahead = ahead.select("member", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        pointers = write_table(ahead, f"{out}/jump={number}")
        if pointers.where("moved").isEmpty():
            return pointers.drop("moved")
        pointers, number = pointers.drop("moved"), number + 1


def smallest_connected(links: DataFrame, out: str) -> DataFrame:
    """``member, root`` of every thing that is connected with a smaller one, with the
    smallest.  ``links`` has columns ``low`` and ``high`` of any type with an order,
    structs too, with ``low < high``."""
    links = write_table(links.select("low", "high"), f"{out}/links=0")
    roots, number = links.select(F.col("high").alias("member"), F.col("low").alias("root")).limit(0), 0
    while not links.isEmpty():
        nearest = links.groupBy(F.col("high").alias("member")).agg(F.min("low").alias("root"))
        ends = _pointer_ends(nearest, f"{out}/step={number}")
        number += 1
        moved = ends.select(F.col("member").alias("root"), F.col("root").alias("end"))
        known = roots.join(moved, "root", "left").select("member", F.coalesce("end", "root").alias("root"))
        roots = write_table(known.unionByName(ends), f"{out}/roots={number}")
        left = links.join(ends.select(F.col("member").alias("high"), F.col("root").alias("a")), "high")
        left = left.join(ends.select(F.col("member").alias("low"), F.col("root").alias("b")), "low", "left")
        left = left.select("a", F.coalesce("b", "low").alias("b")).where("a <> b")
        links = write_table(left.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), f"{out}/links={number}")
    return roots
