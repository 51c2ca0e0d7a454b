"""URL filter that judges hosts by the outcomes of their labelled pages.

Few pages of a host are labelled, so its share of bad pages is shrunk towards
that of its registered domain, which is shrunk towards its suffix, which is
shrunk towards all pages.  Each step is a beta-binomial model whose strength
is estimated from the data: the more the hosts of a domain differ, the less
they borrow from each other.  A host is blocked when even a low bound of its
posterior share of bad pages is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Curated rules: host and path prefix, and what they decide.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Second-level labels under which domains are registered, as in example.co.uk.
SHARED_SUFFIXES = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path begins the url's; else NULL."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_levels(pages: DataFrame) -> DataFrame:
    """Add ``suffix`` and ``domain`` of each ``host``; an address or a single label is its own domain."""
    labels = F.split("host", r"\.")
    shared = (F.size(labels) > 2) & F.element_at(labels, -2).isin(*SHARED_SUFFIXES) & (F.length(F.element_at(labels, -1)) == 2)
    depth = F.when(shared, 2).otherwise(1)
    address = F.col("host").rlike(r"^[0-9.:]*$|^\[")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return pages.withColumns({
        "suffix": F.when(address, "").otherwise(last(depth)),
        "domain": F.when(address, F.col("host")).otherwise(last(depth + 1)),
    })


def host_reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], dict[str, float], float]:
    """Posterior of the share of bad pages at each level, from labelled pages (host, bad).

    Returns a table a level (its keys, ``mean`` and ``weight``, the pages its
    evidence is worth), the prior weight of each level, and the overall mean.
    """
    counted = with_levels(outcomes.where(F.col("bad").isNotNull())).groupBy(*LEVELS).agg(
        F.count("*").alias("n"), F.sum("bad").alias("k")
    )
    n, k = counted.agg(F.sum("n"), F.sum("k")).first()
    overall = ((k or 0) + 1) / ((n or 0) + 2)
    tables: dict[str, DataFrame] = {}
    strengths: dict[str, float] = {}
    for depth, level in enumerate(LEVELS):
        keys = LEVELS[: depth + 1]
        own = counted.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if depth:
            parent = tables[LEVELS[depth - 1]].select(*keys[:-1], F.col("mean").alias("prior"))
            own = own.join(parent, list(keys[:-1]))
        else:
            own = own.withColumn("prior", F.lit(overall))
        # Moment estimate of how alike two pages of one group are beyond their common prior.
        spread = F.col("prior") * (1 - F.col("prior"))
        expected = F.col("n") * spread
        alike, pairs = own.agg(
            F.sum(F.pow(F.col("k") - F.col("n") * F.col("prior"), 2) - expected), F.sum(expected * (F.col("n") - 1))
        ).first()
        correlation = min(max((alike or 0) / pairs if pairs else 0.0, 0.001), 0.99)
        strength = strengths[level] = (1 - correlation) / correlation
        tables[level] = own.select(
            *keys,
            ((F.lit(strength) * F.col("prior") + F.col("k")) / (F.lit(strength) + F.col("n"))).alias("mean"),
            (F.lit(strength) + F.col("n")).alias("weight"),
        )
    return tables, strengths, overall


def rate_hosts(hosts: DataFrame, outcomes: DataFrame, deviations: float) -> DataFrame:
    """Posterior mean and low bound of the share of bad pages of each host, from the closest level with labels."""
    tables, strengths, overall = host_reputation(outcomes)
    rated = with_levels(hosts)
    mean, weight = F.lit(overall), F.lit(strengths["suffix"])
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[: depth + 1])
        known = tables[level].select(*keys, F.col("mean").alias(f"mean_{level}"), F.col("weight").alias(f"weight_{level}"))
        rated = rated.join(known, keys, "left")
        # A host without labels is a new draw from its parent's prior, however much is known of the parent.
        own = F.col(f"weight_{level}") if level == "host" else F.lit(strengths[LEVELS[depth + 1]])
        weight = F.when(F.col(f"mean_{level}").isNull(), weight).otherwise(own)
        mean = F.coalesce(f"mean_{level}", mean)
    bound = mean - deviations * F.sqrt(mean * (1 - mean) / (weight + 1))
    return rated.select("host", mean.alias("bad_share"), F.greatest(bound, F.lit(0.0)).alias("bad_share_low"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_bad: float = 0.5, deviations: float = 1.64
) -> DataFrame:
    """Add host, path, rule, verdict and the posterior share of bad pages to every row with a ``url``.

    A rule's verdict stands.  Otherwise the url is blocked when the share of
    bad pages on its host exceeds ``most_bad`` by ``deviations`` standard
    deviations.  A url without a host is judged by the overall share.
    """
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    hosts = rate_hosts(judged.select("host").distinct(), outcomes, deviations)
    added = ["host", "path", "rule", "verdict", "bad_share", "bad_share_low"]
    kept = [c for c in pages.columns if c not in added]
    decided = F.lit(None).cast("string")
    for rule, verdict in rules:
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    by_share = F.when(F.col("bad_share_low") > most_bad, "block").otherwise("allow")
    return (
        judged.select(*kept, "host", "path")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .join(hosts, "host")
        .withColumn("verdict", F.coalesce(decided, by_share))
        .select(*kept, *added)
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page.

    A page is labelled when the number that ends its path (``/en/825``) is a
    labelled document; it is bad when that document is of low quality or toxic.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int")
    number = F.regexp_extract(url_path(F.col("url")), r"^/[^/]*/([0-9]{1,18})(?:[./]|$)", 1)
    numbered = pages.select(url_host(F.col("url")).alias("host"), F.nullif(number, F.lit("")).try_cast("long").alias("doc_id"))
    outcomes = numbered.join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return judge_urls(pages, outcomes.select("host", "bad"))
