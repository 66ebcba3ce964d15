"""Allow and block rules for URLs, matched by a sorted sweep.

A host is written with its labels reversed (``org/example/www/``), so a rule's host and all its
subdomains form one interval of the sorted hosts, and intervals are nested or disjoint. Sweeping
URLs and rules in this order, the rule host met last and those around it are the only ones that
can fit: each rule host carries this stack of active rules, and the longest that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.sources.tables import read_table

#: Rules as (verdict, host, path).
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Verdict for URLs that no rule fits.
DEFAULT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def sort_key(host: Column) -> Column:
    """Labels from the last to the first, each followed by a slash, which no host contains."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), "/"), F.lit("/"))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule host its sort key and ``stack``: the rules of this host and of all hosts around it."""
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), sort_key(F.col("host")).alias("key"), "host", "path", "verdict")
    by_host = rules.select(F.col("host").alias("around"), rule.alias("rule")).distinct()
    labels = F.split("host", "\\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rules.select("host").distinct().select(sort_key(F.col("host")).alias("key"), F.explode(suffixes).alias("around"))
    return hosts.join(by_host, "around").groupBy("key").agg(F.collect_list("rule").alias("stack"))


def apply_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has verdict, host and path; a rule fits its host and all subdomains if the URL's path
    starts with the rule's. The longest rule wins, then the one with the longer host, and of
    equal rules ``block``. Columns of ``urls`` with these names are replaced.

    URLs are dealt out evenly to as many sweeps as the session has shuffle partitions, so a host
    with most of the URLs is no burden; every sweep gets all rule hosts.
    """
    sweeps = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col(url))
    events = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    deal = F.pmod(F.xxhash64(F.col("row")), F.lit(sweeps)).cast("int")
    events = events.select("row", "host", "path", sort_key(F.col("host")).alias("key"), deal.alias("sweep"), F.lit(None).alias("stack"))
    starts = rule_stacks(rules).select("key", "stack", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("sweep"))
    order = Window.partitionBy("sweep").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.drop("stack").unionByName(starts, allowMissingColumns=True)
    active = events.withColumn("stack", F.last("stack", ignorenulls=True).over(order)).where("row is not null")

    fits = F.filter("stack", lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"]))
    best = active.withColumn("best", F.array_max(fits))
    verdict = F.coalesce(F.col("best.verdict"), F.lit(default))
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return best.select(*kept, "host", "path", F.concat("best.host", "best.path").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by ``RULES``."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return apply_rules(pages, spark.createDataFrame(RULES, "verdict string, host string, path string")).drop("url")
