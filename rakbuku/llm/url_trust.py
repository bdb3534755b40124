"""Which urls to crawl or keep: hand-written rules, and trust spread over links where they are silent.

Rules allow or block a host with all its subdomains, from a path on; the
longest one that fits decides.  For other urls the host's neighbours decide.
Hosts that the rules mostly allow are trusted seeds, and trust flows along
links as personalised PageRank.  Hosts that they mostly block are distrusted
seeds, and distrust flows against the links, to those that link there.  A host
is blocked where more distrust than trust reaches it; one that neither
reaches is allowed.

A url without "://", or null, has an empty host and path; no rule fits it and
nothing is known against it.  Links within a host are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rakbuku.llm.common import ascii_lower
from rakbuku.sources.workspace import ensure_checkpoint_dir

#: Share of a host's score that it passes on, what may be missing of all scores at the end, and how often lineage is cut.
DAMPING, TOLERANCE, ROUNDS_PER_CHECKPOINT = 0.8, 0.01, 4
#: Links that name a host: an href with a scheme, or one that starts with // and takes over the page's scheme.
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path, like ``example.org/en/``) that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst, n): links between different hosts."""
    links = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1)))
    full = F.regexp_replace("link", "^//", "http://")  # whichever scheme, the host is the same
    return (pages.select(host_of(F.col(url_col)).alias("src"), links.alias("link"))
            .select("src", host_of(full).alias("dst")).where("src != '' and dst != '' and src != dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    links(kind, src, dst, n), seeds(kind, host, weight above 0) -> (kind, host, score); the scores of a
    kind add up to 1.  What a host without links would pass on goes back to the seeds; as that only
    scales the seeds, it's left to the final division by the sum.
    """
    ensure_checkpoint_dir(links.sparkSession)
    out = links.groupBy("kind", "src").agg(F.sum("n").alias("all"))
    arcs = (links.join(out, ["kind", "src"])
            .select("kind", F.col("src").alias("host"), "dst", (damping * F.col("n") / F.col("all")).alias("part"))
            .checkpoint())
    start = seeds.select("kind", "host", F.col("weight").alias("score")).checkpoint()
    score, turn = start, 0
    while damping ** turn > tolerance:
        passed = score.join(arcs, ["kind", "host"]).select("kind", F.col("dst").alias("host"),
                                                           (F.col("score") * F.col("part")).alias("score"))
        score, turn = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), turn + 1
        if turn % ROUNDS_PER_CHECKPOINT == 0:
            score = score.checkpoint()
    score = score.checkpoint()
    sums = score.groupBy("kind").agg(F.sum("score").alias("sum"))  # one row for each kind
    return score.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("score") / F.col("sum")).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, trust, distrust.

    ``rules`` maps rules to "allow" or "block"; it is written by hand and becomes one expression.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    named = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    named = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocks = [r for r, verdict in rules.items() if verdict == "block"]
    ruled = F.when(F.col("rule").isin(blocks), "block").when(F.col("rule").isNotNull(), "allow")
    leaning = (named.where("rule is not null and host != ''").groupBy("host")
               .agg(F.sum(F.when(ruled == "allow", 1).otherwise(-1)).alias("lean")).where("lean != 0"))
    seeds = leaning.select(F.when(F.col("lean") > 0, "trust").otherwise("distrust").alias("kind"), "host",
                           F.abs("lean").cast("double").alias("weight"))
    links = host_links(pages, url_col, html_col).checkpoint()
    both = links.select(F.lit("trust").alias("kind"), "src", "dst", "n").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src"), "n"))
    scores = (spread(both, seeds).groupBy("host")
              .agg(F.sum(F.when(F.col("kind") == "trust", F.col("score")).otherwise(0)).alias("trust"),
                   F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(0)).alias("distrust")))
    return (named.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
            .select(id_col, "host", "path", "rule",
                    F.coalesce(ruled, F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow"))
                    .alias("verdict"), "trust", "distrust"))
