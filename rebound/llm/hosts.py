"""Allow or block web pages by rules, and judge the rest by how their hosts are linked.

Rules name hosts and paths. Trust spreads from hosts with allowed pages along links, as in
personalised PageRank: who is linked from good hosts is likely good. Distrust spreads from hosts
with blocked pages against the links: who links to bad hosts is likely bad. A page that no rule fits
is blocked if its host has more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.session import cut_lineage

DAMPING, ROUNDS = 0.85, 12
#: Characters in the longest possible host name.
LONGEST_NAME = 253
#: Common domains under which anyone can have a host.
SHARED_DOMAINS = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr", "co.in", "co.za",
    "com.ar", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "blogspot.com", "github.io", "gitlab.io", "netlify.app", "pages.dev",
    "tumblr.com", "vercel.app", "weebly.com", "wixsite.com", "wordpress.com",
)
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domains(host: Column, most: int) -> Column:
    """A host and all domains above it that have at most ``most`` labels, the longest first."""
    labels = F.split(host, r"\.")
    first = F.greatest(F.lit(1), F.size(labels) - (most - 1))
    return F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: those that fit it or a domain above it, the longest first."""
    parts = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"),
        F.struct(
            F.char_length("rule").alias("size"), "rule", F.expr("substring(rule, instr(rule, '/'))").alias("path"), "verdict"
        ).alias("fits"),
    )
    most = parts.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    above = hosts.select("host", F.explode(_domains(F.col("host"), most)).alias("domain"))
    return above.join(parts, "domain").groupBy("host").agg(F.sort_array(F.collect_list("fits"), asc=False).alias("rules"))


def host_links(pages: DataFrame, shared: tuple[str, ...] = SHARED_DOMAINS) -> DataFrame:
    """``source``, ``target`` and ``share`` of the source's links, without links inside a host.

    A host also counts as linked with the domain above it, both ways, as one owner runs both.
    Domains of a single label and those in ``shared`` have no one owner. Nor do hosts that are longer
    than names on the internet can be.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    away = links.where(F.col("link").rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:)?//"))
    target = host_of(F.concat(F.lit("x:"), F.regexp_extract("link", r"(//.*)$", 1)))
    away = away.select(F.col("host").alias("source"), target.alias("target"))
    owned = lambda d: d.contains(".") & ~d.isin(*shared)
    named = pages.select("host").where(F.char_length("host") <= LONGEST_NAME).distinct()
    family = named.select(F.filter(_domains(F.col("host"), LONGEST_NAME), owned).alias("d"))
    steps = family.where(F.size("d") > 1).select(F.explode(F.arrays_zip(F.slice("d", 1, F.size("d") - 1).alias("a"), F.slice("d", 2, F.size("d")).alias("b"))).alias("s"))
    steps = steps.select(F.col("s.a").alias("source"), F.col("s.b").alias("target")).distinct()
    both = steps.unionByName(steps.select(F.col("target").alias("source"), F.col("source").alias("target")))
    edges = away.unionByName(both).where("source != '' and target != '' and source != target")
    return edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from ``seeds`` (host, good, bad: shares that add up to 1 each).

    Both run in the same rounds: a row of ranks is a host and a kind. Each round joins the ranks
    with the links and adds up what arrives; sums are partly taken before the shuffle.
    """
    kinds = links.select(F.lit("trust").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b"), "links")
    kinds = kinds.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("a"), F.col("source").alias("b"), "links"))
    totals = kinds.groupBy("kind", "a").agg(F.sum("links").alias("all"))
    ways = cut_lineage(kinds.join(totals, ["kind", "a"]).select("kind", "a", "b", (F.col("links") / F.col("all")).alias("share")))
    start = seeds.select("host", F.expr("stack(2, 'trust', good, 'distrust', bad) as (kind, rank)")).where("rank > 0")
    start = cut_lineage(start)
    ranks = start
    for _ in range(rounds):
        moved = ranks.withColumnRenamed("host", "a").join(ways, ["kind", "a"])
        arrived = moved.select(F.col("b").alias("host"), "kind", (damping * F.col("rank") * F.col("share")).alias("rank"))
        again = start.withColumn("rank", (1 - damping) * F.col("rank"))
        ranks = cut_lineage(arrived.unionByName(again).groupBy("host", "kind").agg(F.sum("rank").alias("rank")))
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(rank("trust").alias("trust"), rank("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, max_distrust: float = 0.5) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has ``rule`` (a host, then a path that starts with ``/``) and ``verdict`` (allow or
    block). A rule fits its host and all subdomains where the page's path starts with the rule's;
    the longest rule wins. Without a rule, a page is blocked if distrust is more than
    ``max_distrust`` of what its host has of both; a host with neither is allowed.

    A null URL or one without ``://`` has an empty host and path. Null pages have no links.
    """
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    linked = pages.select(host_of(F.col("url")).alias("host"), "html")
    per_host = cut_lineage(rules_by_host(named.select("host").distinct(), rules))

    def ruled(rows: DataFrame) -> DataFrame:
        fits = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
        return rows.join(per_host, "host", "left").withColumn("fit", F.try_element_at(fits, F.lit(1))).drop("rules")

    counts = ruled(named.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))).groupBy("host")
    number = lambda verdict: F.coalesce(F.sum(F.when(F.col("fit.verdict") == verdict, F.col("n"))), F.lit(0))
    seeds = cut_lineage(counts.agg(number("allow").alias("good"), number("block").alias("bad")))
    totals = F.broadcast(seeds.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")))  # one row
    share = lambda part: F.coalesce(F.try_divide(part, f"all_{part}"), F.lit(0.0))
    seeds = seeds.join(totals).select("host", share("good").alias("good"), share("bad").alias("bad"))

    judged = ruled(named).join(spread(host_links(linked), seeds), "host", "left")
    trust, distrust = (F.coalesce(k, F.lit(0.0)) for k in ("trust", "distrust"))
    by_links = F.when(distrust > max_distrust * (trust + distrust), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_links).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
