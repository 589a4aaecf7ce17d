"""Pairwise co-occurrence counts for items within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join, disable_broadcast
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize

ITEMS_PER_TILE = 256


def count_cooccurrences(
    df: DataFrame,
    group_keys: Sequence[str],
    item_column: str,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return one row per pair of items that share a group, with `item_a` < `item_b`.

    `n_both` counts the groups containing both items; `n_a` and `n_b` count those containing each.

    Memberships are deduplicated first, so cost depends on a group's distinct item count rather
    than its row count. Items are hashed into tiles of bounded size to distribute large groups
    across tasks. Identical tile pairs are aggregated across groups before being exploded into
    item pairs.
    """
    members = materialize(
        df.selectExpr(*group_keys, f"{item_column} AS item").distinct(), "members"
    )
    pairs = (
        build_tile_pairs(members, group_keys, items_per_tile)
        .groupBy("items", "other_items")
        .count()
        .repartition(get_task_count(df.sparkSession))
        .selectExpr(
            "explode(items) AS a",
            "other_items",
            "items = other_items AS is_one",
            "count",
        )
        .selectExpr("a", "explode(other_items) AS b", "is_one", "count")
        .filter("IF(is_one, a < b, a <> b)")
        .groupBy(F.expr("least(a, b) AS item_a"), F.expr("greatest(a, b) AS item_b"))
        .agg(F.expr("sum(count) AS n_both"))
    )
    item_counts = members.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"n_{side}"), [f"item_{side}"]
        )
    return pairs


def build_tile_pairs(
    members: DataFrame, group_keys: Sequence[str], items_per_tile: int
) -> DataFrame:
    """Return each group's unordered tile pairs, including self-pairs, as `items` and `other_items`.

    The join key includes both tile indices, which distributes a group's pairs across tasks.
    """
    group_sizes = members.groupBy(*group_keys).count().filter("count > 1")
    tiles = (
        lookup_join(members, group_sizes, group_keys, "inner")
        .withColumn("n_tiles", F.expr(f"ceil(count / {items_per_tile})"))
        .groupBy(
            *group_keys, "n_tiles", F.expr("pmod(xxhash64(item), n_tiles) AS tile")
        )
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    join_keys = [*group_keys, "low", "high"]
    n_tasks = get_task_count(members.sparkSession)
    lower, upper = (
        tiles.selectExpr(*group_keys, *columns).repartition(n_tasks, *join_keys)
        for columns in (
            ("tile AS low", "explode(sequence(tile, n_tiles - 1)) AS high", "items"),
            (
                "explode(sequence(0, tile)) AS low",
                "tile AS high",
                "items AS other_items",
            ),
        )
    )
    return lower.join(disable_broadcast(upper), join_keys)
