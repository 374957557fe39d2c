"""Sets of items that many baskets hold together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A set counts as frequent if one basket in this many holds it.
ONE_IN = 100


def frequent_sets(pairs: DataFrame, basket: str, item: str, largest: int, one_in: int = ONE_IN) -> DataFrame:
    """``items, n, baskets, lift`` of the sets of 2 to ``largest`` items that are frequent.

    ``items`` is sorted; ``n`` baskets of all ``baskets`` hold them; ``lift`` compares
    that with what chance would give if the items were independent.  Rows without
    a basket or an item are left out and repeated rows count once.

    Sets grow item by item, and only frequent ones grow on, since no basket can
    hold a set without all its parts.  Baskets with the same frequent items are
    first merged into one row with a weight.
    """
    held = pairs.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct().checkpoint()
    total = held.agg(F.count_distinct("basket")).first()[0]
    held = held.where("basket is not null and item is not null")
    frequent = F.col("n") * one_in >= total
    single = held.groupBy("item").agg(F.count("*").alias("n")).where(frequent).checkpoint()
    # Each frequent item is in a hundredth of all baskets, so there are few of them.
    baskets = held.join(single, "item").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("all")) \
        .groupBy("all").agg(F.count("*").alias("weight")).checkpoint()
    grown = baskets.select("all", "weight", F.explode("all").alias("last")).withColumn("items", F.array("last"))
    levels = []
    for _ in range(2, largest + 1):
        further = F.explode(F.filter("all", lambda x: x > F.col("last")))
        grown = grown.select("all", "weight", "items", further.alias("last")) \
            .withColumn("items", F.concat("items", F.array("last")))
        levels.append(grown.groupBy("items").agg(F.sum("weight").alias("n")).where(frequent).checkpoint())
        grown = grown.join(levels[-1].select("items"), "items")
    shares = single.agg(F.map_from_entries(F.collect_list(F.struct("item", F.col("n") / total))).alias("share"))
    chance = F.aggregate("items", F.lit(1.0), lambda product, x: product * F.col("share")[x])
    return reduce(DataFrame.unionByName, levels).crossJoin(F.broadcast(shares)).select(
        "items", "n", F.lit(total).cast("long").alias("baskets"), (F.col("n") / total / chance).alias("lift"))


def condition_sets(conditions: DataFrame, largest: int = 4) -> DataFrame:
    """Frequent sets of conditions with their patients, support and lift."""
    found = frequent_sets(conditions, "PATIENT", "DESCRIPTION", largest)
    return found.select(*[F.get("items", F.lit(i)).alias(f"condition_{i + 1}") for i in range(largest)],
                        F.col("n").alias("patients"), (F.col("n") / F.col("baskets")).alias("support"), "lift")
