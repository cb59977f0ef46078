"""URL filtering by explicit rules and the reputation of hosts.

Reputation comes from labelled pages.  A host with few of them borrows from its
registered domain, the domain from its public suffix, and the suffix from all
pages: at each level the counts of good and bad pages update a beta prior
centred on the level above, whose weight is estimated from how much the groups
of that level differ.  A host is blocked if even the upper bound of its share
of good pages stays below the least share asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.tables import read, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Second-level labels that belong to the suffix under a country's domain.
SHARED = ["ac", "co", "com", "edu", "gov", "net", "org"]

#: (host and path prefix, verdict)
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it, with its verdict."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, prefix = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + prefix))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add the public suffix and the registered domain of each host."""
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), "[.]")
    country = F.length(F.element_at(labels, -1)) == 2
    size = F.when(country & (F.size(labels) > 2) & F.element_at(labels, -2).isin(SHARED), 2).otherwise(1)

    def last(count: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(count, F.size(labels)), count), ".")

    return hosts.withColumn("suffix", last(size)).withColumn("domain", last(size + 1))


def _prior_weight(groups: DataFrame) -> float:
    """Pages that a beta prior over (good, pages) counts for, by moments."""
    share, rate = F.col("good") / F.col("pages"), F.col("rate")
    row = groups.agg(
        F.count("*").alias("k"),
        F.sum("pages").alias("n"),
        F.sum(F.col("pages").cast("double") ** 2).alias("squares"),
        F.sum(F.col("pages") * (share - rate) ** 2).alias("spread"),
        F.avg(rate * (1 - rate)).alias("noise"),
    ).first()
    if not row.k or row.n * row.n <= row.squares:
        return 10.0
    between = (row.spread - (row.k - 1) * row.noise) / (row.n - row.squares / row.n)
    return min(1000.0, max(1.0, row.noise / between - 1)) if between > 0 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior of the share of good pages for each of the ``hosts``.

    ``outcomes`` has (host, good), one row per labelled page; rows with a null
    are left out.  Returns (host, rate, pages, deviation).  Without any labelled
    page every host has the rate of one good page in two.
    """
    counted = outcomes.dropna(subset=["host", "good"]).groupBy("host").agg(
        F.count("*").alias("pages"), F.sum(F.col("good").cast("long")).alias("good")
    )
    counted = saved(with_domains(counted), "labelled-hosts")
    total = counted.agg(F.sum("good").alias("good"), F.sum("pages").alias("pages")).first()
    overall = ((total.good or 0) + 1) / ((total.pages or 0) + 2)
    found = with_domains(hosts.select("host").distinct()).withColumn("rate", F.lit(overall))
    prior = counted.withColumn("rate", F.lit(overall))
    for level in ("suffix", "domain", "host"):
        groups = prior.groupBy(level).agg(
            F.sum("good").alias("good"), F.sum("pages").alias("pages"), F.first("rate").alias("rate")
        )
        weight = _prior_weight(groups)
        posterior = groups.select(
            level,
            ((F.col("rate") * weight + F.col("good")) / (weight + F.col("pages"))).alias("posterior"),
            F.col("pages").alias("seen"),
        )

        def shrink(frame: DataFrame, level: str = level, posterior: DataFrame = posterior) -> DataFrame:
            joined = frame.drop("seen").join(posterior, level, "left")
            return joined.withColumn("rate", F.coalesce("posterior", "rate")).drop("posterior")

        found, prior = shrink(found), shrink(prior).drop("seen")
    pages = F.coalesce("seen", F.lit(0)) + F.lit(weight)
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (pages + 1))
    return found.select("host", "rate", F.coalesce("seen", F.lit(0)).alias("pages"), deviation.alias("deviation"))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    least_good: float = 0.5,
    deviations: float = 2.0,
) -> DataFrame:
    """Verdict on the url of every page: (page_id, host, path, rule, verdict).

    The longest rule that fits decides; ``rule`` is null where none does, and the
    host's reputation decides: block if its rate of good pages, plus so many
    ``deviations``, is under ``least_good``.  ``outcomes`` has (url, good).  A null
    url, or one without ``://``, has an empty host and path and is judged as an
    unknown host.  Repeated rows stay; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.select(url_parts(F.col("url"))[0].alias("host"), F.col("good").cast("boolean").alias("good"))
    reputation = host_reputation(parts, known.where("host <> ''"))
    bad = F.col("rate") + deviations * F.col("deviation") < least_good
    hosts = reputation.select("host", F.when(bad, "block").otherwise("allow").alias("by_host"))
    # From a written table the join can split the pages of a very common host.
    judged = parts.join(saved(hosts, "host-verdicts"), "host").withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "by_host").alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages, with reputations from labelled documents.

    A page's path names the document taken from it by number; the page is good
    if that document is labelled as of good quality and not toxic.
    """
    pages = read(spark, folder, "pages")
    number = F.regexp_extract(url_parts(F.col("url"))[1], "/([0-9]{1,18})(?:[/.]|$)", 1).try_cast("long")
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    labels = read(spark, folder, "labels").select("doc_id", good)
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    return filter_urls(pages, outcomes)
