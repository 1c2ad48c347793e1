"""Verdicts on URLs from path templates learned per host.

The segments of all paths of a host form a tree. Segments that are rare
under their parent, such as numbers and titles, become wildcards. Going down the
tree, a branch whose labelled share of unwanted pages does not differ clearly
from its parent's is merged with its siblings and takes the parent's estimate;
any other keeps its own, smoothed towards the parent's. A template is blocked
when its estimate reaches one half. Fixed rules for hosts and paths go first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.groups import join_group_values
from stratum.sources.storage import saved

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LITERAL_SHARE = 0.05  # of its parent's pages that a segment needs to stay as it is
LITERAL_PAGES = 10
PRIOR_PAGES = 20.0  # weight of the parent's estimate
CLEAR_DIFFERENCE = 2.0  # standard deviations
BLOCKED_FROM = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host/path) whose host is ``host`` or a parent of it
    and whose path begins ``path``; null if none fits."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def _changed(labelled: Column, unwanted: Column, expected: Column) -> Column:
    """The estimate of a branch: ``expected``, its parent's, unless its own labels differ clearly."""
    clear = F.abs(unwanted - labelled * expected) > CLEAR_DIFFERENCE * F.sqrt(labelled * expected * (1 - expected))
    return F.when(clear, (unwanted + PRIOR_PAGES * expected) / (labelled + PRIOR_PAGES)).otherwise(expected)


def _split(branches: DataFrame) -> DataFrame:
    """One step down the tree. ``branches`` has paths (host, segments and counts) with
    the template they share so far, the rest of their segments, and the template's
    estimate and labels (``known``). What all paths of a branch have in common is
    skipped, so each step splits it."""
    keys = ["host", "template"]
    same = F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b))
    shared = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size("low")).cast("int")
    whole = branches.groupBy(*keys).agg(F.sum("pages").alias("all_pages"), F.min("rest").alias("low"), F.max("rest").alias("high"))
    whole = whole.select(*keys, "all_pages", shared.alias("shared"), F.slice("low", 1, shared).alias("common"))
    now = join_group_values(branches, whole, keys, F.hash("segments")).withColumns({
        "segment": F.coalesce(F.get("rest", F.col("shared")), F.lit("")), "rest": F.slice("rest", F.col("shared") + 2, F.size("rest"))})
    own = now.groupBy(*keys, "segment").agg(F.sum("pages").alias("own_pages"), F.max("all_pages").alias("all_pages"))
    stays = (F.col("own_pages") >= LITERAL_PAGES) & (F.col("own_pages") >= LITERAL_SHARE * F.col("all_pages"))
    literal = own.filter(stays & (F.col("segment") != "")).select(*keys, "segment", F.lit(True).alias("literal"))
    name = F.when(F.col("segment") == "", F.lit("")).when(F.col("literal"), F.col("segment")).otherwise(F.lit("*"))
    now = join_group_values(now, literal, [*keys, "segment"], F.hash("segments")).withColumn(
        "template", F.concat_ws("/", "template", F.array_join("common", "/"), name)).drop("segment", "shared", "common", "all_pages", "literal")
    children = now.groupBy(*keys).agg(
        *[F.sum(c).alias(f"child_{c}") for c in ("pages", "labelled", "unwanted")], F.max(F.size("rest")).alias("further"))
    now = join_group_values(now, children, keys, F.hash("segments"))
    labelled = F.col("child_labelled")
    return now.select(
        "host", "segments", "pages", "labelled", "unwanted", "template", "rest", F.when(labelled < F.col("known"), _changed(
            labelled, F.col("child_unwanted"), F.col("estimate"))).otherwise(F.col("estimate")).alias("estimate"), labelled.alias("known"),
        ((F.col("child_pages") >= LITERAL_PAGES) & (labelled > 0) & (F.col("further") > 0)).alias("open"))


def path_estimates(paths: DataFrame) -> DataFrame:
    """host, segments and the estimated share of unwanted pages for each of ``paths``
    (host, segments, pages, labelled, unwanted), by its template.

    A branch is split further while it has further segments, a label, and pages enough
    for a segment to stay as it is, however deep it lies."""
    everywhere = paths.agg(((F.coalesce(F.sum("unwanted"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2)).alias("estimate"))
    hosts = paths.groupBy("host").agg(F.sum("labelled").alias("known"), F.sum("unwanted").alias("bad")).crossJoin(everywhere)  # of one row
    hosts = hosts.select("host", "known", _changed(F.col("known"), F.col("bad"), F.col("estimate")).alias("estimate"))
    now = saved(join_group_values(paths, hosts, ["host"], F.hash("segments")).withColumns(
        {"template": F.lit(""), "rest": F.col("segments"), "open": F.col("known") > 0}), "url-branches")
    done = now.filter("NOT open").select("host", "segments", "estimate")
    while not now.filter("open").isEmpty():
        now = saved(_split(now.filter("open").drop("open")), "url-branches")
        done = done.union(now.filter("NOT open").select("host", "segments", "estimate"))
    return done


def url_verdicts(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (block or allow) for each row of
    ``pages`` (page_id, url; further columns are ignored).

    ``labels`` (url, unwanted boolean) holds labelled URLs. A null URL or one
    without ``://`` has an empty host and path. Without labels nothing but the
    rules blocks. Repeated rows get the same verdict."""
    url = F.col("url")
    parts = [host_of(url).alias("host"), path_of(url).alias("path")]
    segments = F.array_remove(F.split("path", "/"), "").alias("segments")
    seen = pages.select(*parts).select("host", segments, F.lit(1).alias("pages"), F.lit(0).alias("labelled"),
                                       F.lit(0).alias("unwanted"))
    told = labels.filter("unwanted IS NOT NULL").select(*parts, "unwanted").select(
        "host", segments, F.lit(0).alias("pages"), F.lit(1).alias("labelled"), F.col("unwanted").cast("int").alias("unwanted"))
    paths = saved(seen.union(told).groupBy("host", "segments").agg(
        *[F.sum(c).alias(c) for c in ("pages", "labelled", "unwanted")]), "url-paths")
    bad_paths = path_estimates(paths).filter(F.col("estimate") >= BLOCKED_FROM)
    rows = pages.select("page_id", *parts).select("*", segments, fixed_rule(F.col("host"), F.col("path"), list(rules)).alias("rule"))
    judged = join_group_values(rows, bad_paths, ["host", "segments"], F.col("page_id"))
    by_rule = reduce(lambda a, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(a), rules, F.lit(None).cast("string"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("estimate").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all ``pages``. A page's path ends in the number of the document
    taken from it; pages of documents labelled toxic or of low quality are unwanted."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    labelled = (pages.withColumn("doc_id", number.try_cast("long"))
                .join(labels, "doc_id").select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")))
    return url_verdicts(pages, labelled, RULES)
