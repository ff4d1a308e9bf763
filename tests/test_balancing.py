"""Balancing and delivery order against a brute-force version, on rows built here.

The brute force walks each file's rows in row order the way a single-machine loop
would; the Spark operator ranks in blocks, so tiny blocks are used to cross many block
boundaries. Hypothesis draws the files, areas and replays.
"""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leadwright.operators.routing import assign_owners, number_batches, route_territory

RULES = [
    (1, "Alpha", "Ann"),
    (2, "Beta", "Ann / Bo"),
    (3, "Gamma", "Cy/ Di /Ed"),
    (4, "alpha.", "Zed"),
    (5, "Delta", "Solo"),
]
AREAS = ["Alpha", "Beta", "Gamma", "Delta", "Nowhere", None, "  ", "BETA "]


def brute_force(rows):
    """(file, row_id) -> (owner, seq) by direct counting; unmatched rows get (None, None)."""
    key_of = {"alpha": "Ann", "beta": "Ann / Bo", "gamma": "Cy / Di / Ed", "delta": "Solo"}
    members = {"Ann": ["Ann"], "Ann / Bo": ["Ann", "Bo"], "Cy / Di / Ed": ["Cy", "Di", "Ed"], "Solo": ["Solo"]}
    by_file = defaultdict(dict)
    for f, rid, area in rows:
        by_file[f][rid] = area
    out = {}
    for f, items in by_file.items():
        pools = defaultdict(list)
        for rid in sorted(items):
            area = items[rid]
            key = (area or "").strip().lower()
            pool = key_of.get(key)
            if pool is None:
                out[(f, rid)] = (None, None)
            else:
                pools[pool].append(rid)
        order = []
        for pool, rids in pools.items():
            if len(members[pool]) == 1:
                order += [(rid, members[pool][0]) for rid in rids]
        order.sort()
        shared = sorted((rids[0], pool) for pool, rids in pools.items() if len(members[pool]) > 1)
        for _, pool in shared:
            rids = pools[pool]
            k, n = len(members[pool]), len(rids)
            q, m = divmod(n, k)
            sizes = [q + 1 if i < m else q for i in range(k)]
            names = [name for i, name in enumerate(members[pool]) for _ in range(sizes[i])]
            order += list(zip(rids, names))
        for seq, (rid, owner) in enumerate(order):
            out[(f, rid)] = (owner, seq)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(1, 40), st.sampled_from(AREAS)),
    min_size=1,
    max_size=60,
).map(lambda rows: list({(f, r): (f, r, a) for f, r, a in rows}.values()))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, replays=st.integers(0, 3), block_bits=st.sampled_from([1, 2, 16]))
def test_balance_matches_brute_force(spark, rows, replays, block_bits):
    territories = spark.createDataFrame(RULES, "rule_order long, area string, pool string")
    landed = rows + rows[:replays]
    df = spark.createDataFrame(
        [(f, r, a, "3 units", None) for f, r, a in landed],
        "source_file string, row_id long, area_name string, dwelling_info string, nature string",
    ).repartition(3)
    out = assign_owners(route_territory(df, territories), block_bits=block_bits)
    got = {(r["source_file"], r["row_id"]): (r["owner"], r["seq"]) for r in out.collect()}
    assert len(out.collect()) == len(rows)
    assert got == brute_force(rows)


def test_shares_differ_by_at_most_one_and_never_grow(spark):
    territories = spark.createDataFrame(RULES, "rule_order long, area string, pool string")
    df = spark.createDataFrame(
        [("f", i, "Gamma", "1", None) for i in range(1, 1001)],
        "source_file string, row_id long, area_name string, dwelling_info string, nature string",
    )
    out = assign_owners(route_territory(df, territories), block_bits=4)
    counts = {r["owner"]: r["count"] for r in out.groupBy("owner").count().collect()}
    assert counts == {"Cy": 334, "Di": 333, "Ed": 333}
    batches = number_batches(out, 100).groupBy("batch_no").count().collect()
    sizes = sorted(r["count"] for r in batches)
    assert len(sizes) == math.ceil(1000 / 100) and max(sizes) == 100


def test_worked_examples(spark):
    territories = spark.createDataFrame(
        [(1, "X", "A / B"), (2, "Y", "A / B / C")], "rule_order long, area string, pool string"
    )
    rows = [("one", 1, "X")] + [("five", i, "X") for i in range(1, 6)] + [("two", i, "Y") for i in (4, 9)]
    df = spark.createDataFrame(
        [(f, r, a, "1", None) for f, r, a in rows],
        "source_file string, row_id long, area_name string, dwelling_info string, nature string",
    )
    out = assign_owners(route_territory(df, territories), block_bits=1)
    got = {(r["source_file"], r["row_id"]): r["owner"] for r in out.collect()}
    assert got[("one", 1)] == "A"
    assert [got[("five", i)] for i in range(1, 6)] == ["A", "A", "A", "B", "B"]
    assert [got[("two", i)] for i in (4, 9)] == ["A", "B"]


def test_ranks_and_replays_share_one_sort(spark):
    rules = spark.createDataFrame([(1, "Adyar", "A / B")], "rule_order int, area string, pool string")
    rows = spark.createDataFrame([("f", i, "Adyar", f"p{i}") for i in (3, 1, 1, 2, 3)], "source_file string, row_id long, area_name string, permit_no string")
    kept: list = []
    out = assign_owners(route_territory(rows, rules), persisted=kept).select("row_id", "permit_no", "owner", "pool_rank", "seq")
    assert sorted(map(tuple, out.collect())) == [(1, "p1", "A", 0, 0), (2, "p2", "A", 1, 1), (3, "p3", "B", 2, 2)]
    # The rules are grouped by area, but the rows are not grouped to remove their replays.
    assert "Aggregate(key=[source_file" not in kept[0]._jdf.queryExecution().withCachedData().toString()
    kept[0].unpersist()
