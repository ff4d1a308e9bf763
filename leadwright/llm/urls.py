"""URL filters: allow and block rules on hosts and paths, joined by one sorted sweep.

Hosts are written backwards ("www.example.com" is "com.example.www."), so that a host and
all its subdomains form one interval of the sort order. Intervals are nested or apart. A
sweep over rules and URLs in that order therefore needs only the rules that are active at
the latest interval start: each start carries its stack of enclosing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Host, path and verdict of the standing rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# A busy site's URLs are swept in so many separate runs.
SALTS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: F.Column) -> F.Column:
    """Host between the first '://' and the next '/', '?' or '#'; empty without '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: F.Column) -> F.Column:
    """Path between the host and the next '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def sort_key(host: F.Column) -> F.Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _site(key: F.Column) -> F.Column:
    return F.substring_index(key, ".", 2)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """One row per ruled host: its sort key and all rules on it or on a host above it."""
    rules = rules.select("host", "path", "verdict").where("host is not null and path is not null").distinct()
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n")).select(
        F.col("host").alias("at"), F.expr("substring_index(host, '.', -n)").alias("host")
    )
    return above.join(rules, "host").groupBy("at").agg(
        F.collect_list(F.struct(F.length(F.concat("host", "path")).alias("n"), "host", "path", "verdict")).alias("stack")
    ).select(sort_key(F.col("at")).alias("key"), "stack")


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict for each row of urls (page_id, url).

    rules has host, path and verdict. A rule fits its host and all subdomains where the
    path starts with the rule's; the longest wins, and block wins between equals. Without
    one, rule is null and the verdict is `default`. A null url, or one without '://', has
    an empty host and path. Repeated rows are kept; other columns are ignored.
    """
    keyed = urls.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keyed = keyed.withColumn("key", sort_key(F.col("host"))).withColumns(
        {"site": _site(F.col("key")), "salt": F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS))}
    )
    # A rule on a top-level domain opens before the first URL of each of its sites.
    stacks = rule_stacks(rules)
    top = F.size(F.split("key", r"\.")) <= 2
    runs = keyed.select("site", "salt").distinct()
    wide = runs.join(
        stacks.where(top).withColumnRenamed("key", "top"), F.concat(F.substring_index("site", ".", 1), F.lit(".")) == F.col("top")
    ).select("site", "salt", F.col("top").alias("key"), "stack")
    narrow = runs.join(stacks.where(~top).withColumn("site", _site(F.col("key"))), "site").select("site", "salt", "key", "stack")

    sweep = Window.partitionBy("site", "salt").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = wide.unionByName(narrow).unionByName(keyed, allowMissingColumns=True).withColumn(
        "active", F.last("stack", ignorenulls=True).over(sweep)
    ).where("stack is null")
    fits = F.filter(
        "active",
        lambda r: F.startswith(F.col("path"), r["path"])
        & ((F.col("host") == r["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), r["host"]))),
    )
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["n"], r["verdict"], r["host"], r["path"])))
    return swept.withColumn("best", best).select(
        "page_id", "host", "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def filter_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the standing rules on the url of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
