"""Data-quality audits: rule tables, repeated permits and workbooks, late files, area aliases.

Near-duplicate keys are found with deletion neighbourhoods (two strings within edit
distance d share a string reachable by at most d deletions from each), so candidates
come from equi-joins on generated variants instead of comparing every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadwright.functions.dates import utc_day
from leadwright.functions.text import compact_key, match_key, pool_members
from leadwright.operators.components import connected_components
from leadwright.operators.joins import checked_broadcast
from leadwright.schema import BUSINESS_COLUMNS, KEY_COLUMNS
from leadwright.sources.tables import distinct_rows


def territory_rule_audit(territories: DataFrame, owners: DataFrame) -> DataFrame:
    """Per rule: its key, whether it wins its key, whether its key has conflicting pools,
    and the pool members that are not CRM users (in pool order, without repeats)."""
    p = pool_members("pool")
    rules = territories.select(
        F.col("rule_order").cast("bigint").alias("rule_order"),
        match_key("area").alias("area_key"),
        p["pool_key"].alias("pool_key"),
        p["members"].alias("members"),
    )
    by_key = Window.partitionBy("area_key")
    keyed = rules.withColumns(
        {
            "wins": F.col("rule_order") == F.min("rule_order").over(by_key),
            "conflict": F.size(F.collect_set("pool_key").over(by_key)) > 1,
        }
    )
    directory = checked_broadcast(owners.select(F.col("owner").alias("member"), F.lit(True).alias("_known")))
    slots = keyed.select("rule_order", F.posexplode("members").alias("pos", "member"))
    unknown = (
        slots.join(directory, "member", "left")
        .where(F.col("_known").isNull())
        .groupBy("rule_order")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "member"))).alias("_u"))
        .select("rule_order", F.array_distinct(F.transform("_u", lambda x: x["member"])).alias("unknown_members"))
    )
    return keyed.join(unknown, "rule_order", "left").select(
        "rule_order",
        "area_key",
        "wins",
        "conflict",
        F.coalesce("unknown_members", F.array().cast("array<string>")).alias("unknown_members"),
    )


def repeat_permits(rows: DataFrame) -> DataFrame:
    """Permit numbers (trimmed) that occur in at least two distinct rows, with file counts."""
    keyed = rows.select("source_file", F.col("permit_no").alias("k")).where(F.col("k") != "")
    return (
        keyed.groupBy("k")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("source_file").alias("n_files"))
        .where(F.col("n_rows") >= 2)
        .withColumnRenamed("k", "permit_no")
    )


def _row_hashes(rows: DataFrame) -> DataFrame:
    cells = [F.col("row_id")] + [F.col(c) for c in BUSINESS_COLUMNS]
    return rows.select(
        *KEY_COLUMNS,
        F.xxhash64(*cells).alias("_h1"),
        F.hash(*[F.coalesce(c.cast("string"), F.lit("\u0000null")) for c in cells]).alias("_h2"),
    )


def repeat_workbooks(rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Files that repeat an earlier file cell for cell, with the original they repeat.

    Each file gets an order-independent fingerprint (row count, XOR and sums of two row
    hashes); files sharing a fingerprint are then compared row by row, so a hash
    collision can never report a false repeat. Only the hashes of all rows are shuffled, and
    the cells of these few files. Landing replays are allowed in rows.
    """
    hashed = distinct_rows(_row_hashes(rows))
    fp = hashed.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.bit_xor("_h1").alias("_x1"),
        F.sum(F.col("_h1").bitwiseAND(F.lit(0xFFFFFFFF))).alias("_s1"),
        F.sum(F.col("_h2").cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("_s2"),
    )
    arrivals = workbooks.select("source_file", "arrived_at")
    fp = fp.join(arrivals, "source_file", "left")
    group = Window.partitionBy("n_rows", "_x1", "_s1", "_s2")
    first = F.min(F.struct(F.col("arrived_at").isNull(), "arrived_at", "source_file")).over(group)
    cand = fp.withColumn("original", first["source_file"]).where(F.col("original") != F.col("source_file"))
    cand = cand.select("source_file", "original", "n_rows")
    alike = cand.select(F.explode(F.array("source_file", "original")).alias("source_file")).distinct()
    compared = distinct_rows(rows.join(checked_broadcast(alike, bound=workbooks), "source_file", "left_semi"))
    left = compared.join(cand.select("source_file", "original"), "source_file")
    right = compared.select(
        F.col("source_file").alias("original"),
        F.col("row_id").alias("_rid"),
        *[F.col(c).alias(f"_o_{c}") for c in BUSINESS_COLUMNS],
    )
    cond = [left["original"] == right["original"], left["row_id"] == right["_rid"]]
    cond += [left[c].eqNullSafe(right[f"_o_{c}"]) for c in BUSINESS_COLUMNS]
    same = left.join(right, cond).groupBy(left["source_file"]).agg(F.count("*").alias("_same"))
    return cand.join(same, "source_file").where(F.col("_same") == F.col("n_rows")).select(
        "source_file", "original", "n_rows"
    )


def late_workbooks(permit_dates: DataFrame, workbooks: DataFrame, max_days: int) -> DataFrame:
    """Workbooks that arrived more than max_days after the latest permit date they list.

    permit_dates: (source_file, permit_day DATE) with null for unreadable dates.
    """
    latest = permit_dates.groupBy("source_file").agg(F.max("permit_day").alias("latest_permit"))
    j = workbooks.select("source_file", "arrived_at").join(latest, "source_file", "left")
    lag = F.datediff(utc_day("arrived_at"), F.col("latest_permit"))
    return j.where(lag > max_days).select("source_file", "arrived_at", "latest_permit", lag.cast("int").alias("lag_days"))


def _one_deletion(words: Column) -> Column:
    """Every string obtained by deleting one character from each string of the array."""
    return F.flatten(
        F.transform(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
                lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))),
            ),
        )
    )


def deletion_variants(c: Column, depth: int) -> Column:
    """The string itself and all strings reachable by deleting up to `depth` characters."""
    level = F.array(c)
    out = level
    for _ in range(depth):
        level = F.array_distinct(_one_deletion(level))
        out = F.array_union(out, level)
    return out


def suggest_territory(gaps: DataFrame, rules: DataFrame, max_distance: int) -> DataFrame:
    """For each unmatched area key, the nearest rule key within max_distance edits.

    gaps: (area_key, n_rows); rules: first_rule_wins (area_key, pool, rule_order).
    Ties on distance go to the smallest rule_order.
    """
    g = gaps.select("area_key", "n_rows", F.explode(deletion_variants(F.col("area_key"), max_distance)).alias("_v"))
    r = rules.select(
        F.col("area_key").alias("rule_key"),
        "pool",
        "rule_order",
        F.explode(deletion_variants(F.col("area_key"), max_distance)).alias("_v"),
    )
    pairs = g.join(checked_broadcast(r), "_v").select("area_key", "rule_key", "pool", "rule_order").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("area_key", "rule_key", max_distance)).where(
        F.col("distance") >= 0
    )
    best = scored.groupBy("area_key").agg(F.min(F.struct("distance", "rule_order", "rule_key", "pool")).alias("_b"))
    return gaps.join(best, "area_key", "left").select(
        "area_key",
        "n_rows",
        F.col("_b.distance").cast("int").alias("distance"),
        F.col("_b.rule_key").alias("suggested_key"),
        F.col("_b.pool").alias("pool"),
    )


def alias_clusters(areas: DataFrame, min_length: int = 6) -> DataFrame:
    """Connected components of area spellings linked by equal compact keys or one edit.

    areas: distinct raw area values in column 'area'. Nodes are compact keys (match key
    without whitespace); raw areas with equal compacts share a node. Two compacts of at
    least min_length characters at edit distance one are linked: a substitution at
    position i links every compact with the same string-without-position-i through one
    hub node (they form a clique), and a deletion links a compact to an existing
    compact one shorter. A cluster is named by its smallest compact, however long the
    chain of links that leads there.
    """
    nodes = (
        areas.select("area", compact_key(match_key("area")).alias("compact"))
        .where(match_key("area") != "")
        .distinct()
    )
    compacts = nodes.select("compact").distinct()
    long = compacts.where(F.length("compact") >= min_length)
    dels = long.select(
        "compact",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(1), F.length("compact")),
                lambda i: F.concat(F.substring("compact", F.lit(1), i - 1), F.substring("compact", i + 1, F.length("compact"))),
            )
        ).alias("pos", "variant"),
    )
    hubs = dels.select(
        F.col("compact").alias("src"),
        F.concat(F.lit("\u0001"), F.col("pos").cast("string"), F.lit(":"), F.col("variant")).alias("dst"),
    )
    shorter = dels.join(long.select(F.col("compact").alias("variant")), "variant").select(
        F.col("compact").alias("src"), F.col("variant").alias("dst")
    )
    alone = compacts.select(F.col("compact").alias("src"), F.col("compact").alias("dst"))
    parts = connected_components(hubs.unionByName(shorter).unionByName(alone)).withColumnRenamed("id", "compact")
    members = parts.join(compacts, "compact")
    names = members.groupBy("component").agg(F.min("compact").alias("cluster"))
    clusters = nodes.join(members.join(names, "component").select("compact", "cluster"), "compact")
    size = clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return clusters.join(size, "cluster").select("area", "compact", "cluster", "cluster_size")
