"""Territory routing, balanced assignment inside shared pools, and delivery order.

Rows are routed by a broadcast lookup of their area key. Balancing and delivery order
both need a row's rank inside its file and pool, and one pool of one file may hold a large
share of all rows, so ranks are computed in two passes over bounded blocks of row ids:

1. rows are hash-partitioned on (file, pool group, row-id block) and ranked locally;
2. per-block counts (a small table) are prefix-summed into block offsets and joined back.

No task ever holds more than one block of one pool, whatever the skew, and the one shuffle
of the full rows also removes landing replays.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadwright.functions.text import match_key, pool_members, strip
from leadwright.operators.joins import checked_broadcast

# A ranking block holds the rows of one pool group whose row ids share the high bits.
BLOCK_BITS = 16

_GROUP = ["source_file", "_shared", "_grp"]
_BLOCK = _GROUP + ["_blk"]


def first_rule_wins(territories: DataFrame) -> DataFrame:
    """One rule per non-empty area key: the pool of the smallest rule_order with that key."""
    keyed = territories.select(
        match_key("area").alias("area_key"),
        F.col("rule_order").cast("bigint").alias("rule_order"),
        F.col("pool"),
    ).where(F.col("area_key") != "")
    return keyed.groupBy("area_key").agg(
        F.min(F.struct("rule_order", "pool")).alias("_w"), F.count("*").alias("n_rules")
    ).select("area_key", F.col("_w.pool").alias("pool"), F.col("_w.rule_order").alias("rule_order"), "n_rules")


def routing_rules(territories: DataFrame) -> DataFrame:
    """The winning rule per key with its pool parsed into members and a normalised key."""
    p = pool_members("pool")
    return first_rule_wins(territories).select(
        F.col("area_key").alias("match_key"),
        p["pool_key"].alias("pool"),
        p["is_shared"].alias("is_shared"),
        p["members"].alias("members"),
        p["n_members"].alias("n_members"),
    )


def route_territory(rows: DataFrame, territories: DataFrame, area: str = "area_name") -> DataFrame:
    """Attach match_key and the winning pool (null when no rule key equals the area key).

    Any owner already in the row is ignored; a row never multiplies because rule keys
    are unique after first_rule_wins.
    """
    rules = checked_broadcast(routing_rules(territories), bound=territories)
    return rows.withColumn("match_key", match_key(area)).join(rules, "match_key", "left")


def _member_index(rank: F.Column, n: F.Column, k: F.Column) -> F.Column:
    """Contiguous blocks, earlier members taking the remainder (q = n div k, m = n mod k)."""
    q = F.floor(n / k).cast("bigint")
    m = n - q * k
    head = m * (q + 1)
    return F.when(rank < head, F.floor(rank / (q + 1))).otherwise(
        m + F.floor((rank - head) / F.greatest(q, F.lit(1)))
    ).cast("int")


def assign_owners(routed: DataFrame, block_bits: int = BLOCK_BITS, persisted: list | None = None) -> DataFrame:
    """Balance routed rows among pool members and number matched rows in delivery order.

    Input: qualified rows after route_territory, landing replays allowed. Output: one
    row per (source_file, row_id) with
      owner      the assigned member (null when unmatched),
      part       'unmatched', 'single' or 'shared',
      pool_rank  zero-based rank by row_id inside its file and pool (matched rows),
      seq        zero-based delivery position inside the file (matched rows): rows of
                 one-member pools first by row_id, then each shared pool in order of its
                 first row, by row_id inside a pool.
    Files never mix.

    The rows go through one hash shuffle on (file, pool group, row-id block), which also
    drops replays; the result is persisted because ranks, block counts and unmatched
    rows all read it. A caller that goes on working afterwards passes a list as persisted
    and calls unpersist() on what is added to it.
    """
    keyed = routed.withColumns(
        {
            "_shared": F.coalesce(F.col("is_shared"), F.lit(False)),
            "_grp": F.when(F.col("is_shared"), F.col("pool")).when(F.col("pool").isNotNull(), F.lit("")),
            "_blk": F.shiftright(F.col("row_id"), block_bits),
        }
    )
    # Replays of a row share its rank and follow each other, so one sort serves for ranks and replays.
    in_block = Window.partitionBy(*_BLOCK).orderBy("row_id")
    replay = (F.row_number().over(in_block) > 1) & F.lag("row_id").over(in_block).eqNullSafe(F.col("row_id"))
    blocks = (
        keyed.repartition(*_BLOCK)
        .withColumns({"_local": F.dense_rank().over(in_block) - 1, "_replay": replay})
        .where(~F.col("_replay"))
        .drop("_replay")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if persisted is not None:
        persisted.append(blocks)
    matched = blocks.where(F.col("pool").isNotNull())
    stats = matched.groupBy(*_BLOCK).agg(F.count("*").alias("_c"), F.min("row_id").alias("_bfirst"))
    in_group = Window.partitionBy(*_GROUP)
    offsets = stats.select(
        *_BLOCK,
        F.coalesce(
            F.sum("_c").over(in_group.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_c").over(in_group).alias("_n"),
        F.min("_bfirst").over(in_group).alias("_first"),
    )
    in_file = Window.partitionBy("source_file").orderBy("_shared", "_first")
    groups = (
        offsets.select(*_GROUP, "_n", "_first")
        .dropDuplicates(_GROUP)
        .select(
            *_GROUP,
            F.coalesce(F.sum("_n").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                "_goff"
            ),
        )
    )
    offsets = offsets.join(groups, _GROUP)
    ranked = matched.join(offsets, _BLOCK).withColumn("_rank", F.col("_off") + F.col("_local"))
    idx = _member_index(F.col("_rank"), F.col("_n"), F.col("n_members"))
    matched_out = ranked.withColumns(
        {
            "owner": F.when(F.col("is_shared"), F.element_at("members", idx + 1)).otherwise(
                F.element_at("members", 1)
            ),
            "part": F.when(F.col("is_shared"), F.lit("shared")).otherwise(F.lit("single")),
            "pool_rank": F.col("_rank"),
            "pool_rows": F.col("_n"),
            "seq": F.col("_goff") + F.col("_rank"),
        }
    ).drop("_off", "_n", "_first", "_goff", "_rank")
    unmatched_out = blocks.where(F.col("pool").isNull()).withColumns(
        {
            "owner": F.lit(None).cast("string"),
            "part": F.lit("unmatched"),
            "pool_rank": F.lit(None).cast("bigint"),
            "pool_rows": F.lit(None).cast("bigint"),
            "seq": F.lit(None).cast("bigint"),
        }
    )
    return matched_out.unionByName(unmatched_out).drop("_shared", "_grp", "_blk", "_local")


def resolve_owner(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Attach owner_id for the trimmed owner name, exact and case-sensitive; null if unknown."""
    directory = checked_broadcast(
        owners.select(F.col("owner").alias("_owner_name"), F.col("owner_id").alias("owner_id")), bound=owners
    )
    keyed = rows.withColumn("_owner_key", strip("owner"))
    return keyed.join(directory, keyed["_owner_key"] == directory["_owner_name"], "left").drop(
        "_owner_key", "_owner_name"
    )


def number_batches(rows: DataFrame, size: int) -> DataFrame:
    """batch_no = seq div size: consecutive batches of at most size rows in delivery order."""
    return rows.withColumn("batch_no", F.floor(F.col("seq") / F.lit(size)).cast("bigint"))
