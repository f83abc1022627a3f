"""URL filtering by link-graph propagation: trust flows along links, distrust flows against them.

Rules judge some URLs outright.  Hosts with allowed pages are seeds of trust and
hosts with blocked pages are seeds of distrust.  A personalised PageRank spreads
trust from a host to the hosts that it links to, and distrust from a host to
the hosts that link to it.  A host is blocked if distrust prevails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import checkpoint_root

# (host and path prefix, verdict)
RULES: tuple[tuple[str, str], ...] = (
    ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
DAMPING = 0.85
SETTLED = 1e-4  # largest change of a score, over eight rounds, at which the spreading ends
MARGIN = 0.0
ROWS_PER_TASK = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path begins ``path``; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted host edges (src, dst, weight) of a table of host, html.

    An edge stands for the links of one host's pages to another host; links within
    a host do not count.  Addresses may leave out the scheme (``//host/path``).  Every host also links to its parent domain and back,
    as pages of one site link to each other by relative addresses.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    links = (pages.select(F.col("host").alias("src"), target.alias("url"))
             .select("src", url_host(F.regexp_replace("url", "^//", "https://")).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight")))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select(F.col("host").alias("src"), parent.alias("dst")).where(F.col("dst") != "")
    back = family.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (links.unionByName(family.unionByName(back).withColumn("weight", F.lit(1)))
            .where((F.col("src") != F.col("dst")) & (F.col("src") != "") & (F.col("dst") != ""))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def flows(edges: DataFrame) -> DataFrame:
    """Both directions in one table: share of a host's score that goes to each neighbour, per kind of score."""
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    total = both.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    return both.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of trust and reversed distrust.

    ``edges`` holds src, dst, weight; ``seeds`` holds kind (trust or distrust),
    host and score.  Each round sends ``damping`` of every score to the
    neighbours and adds the rest of the seeds again.  The rounds end once they reach no further
    host and change no score by more than ``settled``.  Returns kind, host, score.
    """
    checkpoint_root(edges.sparkSession)
    shares = flows(edges).checkpoint()
    # Hosts are few beside pages: tasks by their number keep dozens of rounds from writing thousands of tiny files each.
    tasks = 1 + shares.count() // ROWS_PER_TASK
    shares = shares.coalesce(tasks)
    start = seeds.select("kind", "host", F.col("score").cast("double").alias("score")).checkpoint().coalesce(tasks)
    scores = start
    while True:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(8):
            moved = (scores.withColumnRenamed("host", "src").join(shares, ["kind", "src"])
                     .select("kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")))
            again = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
            scores = moved.unionByName(again).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
        scores = scores.checkpoint()
        change = F.when(F.col("before").isNull(), F.lit(1.0)).otherwise(F.abs(F.coalesce("score", F.lit(0.0)) - F.col("before")))
        if (scores.join(before, ["kind", "host"], "full").agg(F.max(change)).first()[0] or 0) <= settled:
            return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, margin: float = MARGIN) -> DataFrame:
    """Add host, path, rule, verdict, trust and distrust to every row of ``pages`` (url, html).

    A rule's verdict holds where one fits.  Any other URL is blocked if its
    host's distrust exceeds its trust by more than ``margin``.  A host's seed
    is the share of its pages that rules allow or block.  Hosts that no score
    reaches, and rows without a host, are allowed.  Columns of these names are replaced.
    """
    names = ["host", "path", "rule", "verdict", "trust", "distrust"]
    verdict = F.lit(None).cast("string")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    ruled = (pages.drop(*names).withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
             .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", verdict))
    counts = ruled.groupBy("host").agg(F.avg(F.col("verdict").eqNullSafe("allow").cast("int")).alias("trust"),
                                       F.avg(F.col("verdict").eqNullSafe("block").cast("int")).alias("distrust"))
    seeds = (counts.where("host != ''").unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0"))
    scores = propagate(host_edges(ruled.select("host", "html")), seeds)
    table = scores.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in names[4:]])
    judged = ruled.join(table, "host", "left").fillna(0.0, names[4:])
    bad = F.col("distrust") > F.col("trust") + margin
    return (judged.withColumn("verdict", F.coalesce("verdict", F.when(bad, "block").otherwise("allow")))
            .select(*pages.drop(*names).columns, *names))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL: page_id, host, path, rule, verdict and the host's two scores."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
