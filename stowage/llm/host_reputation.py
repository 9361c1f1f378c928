"""URL filtering by rules and by what is known of a host.

Hosts differ in how many of their pages were ever labelled.  A host's share of bad
pages is therefore shrunk towards that of its registered domain, which is shrunk
towards its suffix, and that towards all pages.  Each step is a beta-binomial
model whose weight is estimated from how much the groups of one level really
differ.  A host without labelled pages is judged by the same model, from its domain
or else its suffix.  A host is blocked only when its share is too high with
confidence.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.materialize import materialize

LEVELS = ("suffix", "domain", "host")
#: Second labels under which country domains register names, as in "co.uk".
SHARED_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ne", "net", "or", "org")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def domain_parts(host: Column) -> tuple[Column, Column]:
    """``suffix`` and registered ``domain`` of a host; an IP address is its own domain and suffix, and ports don't count."""
    name = F.regexp_replace(host, r":\d*$", "")
    is_address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    suffix = rf"(?:(?:{'|'.join(SHARED_LABELS)})\.[a-z]{{2}}|[^.]*)$"
    domain = F.regexp_extract(name, rf"[^.]+\.{suffix}", 0)
    return (
        F.when(is_address, name).otherwise(F.regexp_extract(name, rf"(?:^|(?<=\.)){suffix}", 0)).alias("suffix"),
        F.when(is_address | (domain == ""), name).otherwise(domain).alias("domain"),
    )


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, with a path that starts like the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _spread(groups: DataFrame, parent: str) -> float:
    """The weight of the parent's share, in labelled pages, by the method of moments over all groups of a level."""
    groups = groups.where("pages > 0")
    whole = groups.groupBy(parent).agg(F.sum("pages").alias("all"), F.sum("bad").alias("all_bad"))
    share = F.col("all_bad") / F.col("all")
    each = groups.join(whole, parent).select(
        (F.col("pages") * F.pow(F.col("bad") / F.col("pages") - share, 2)).alias("seen"),
        (share * (1 - share) * (1 - F.col("pages") / F.col("all"))).alias("chance"),
        (share * (1 - share) * F.col("pages") * (1 - F.col("pages") / F.col("all"))).alias("most"),
    )
    seen, chance, most = each.agg(F.sum("seen"), F.sum("chance"), F.sum("most")).first()
    if not most or most <= chance:
        return 100.0
    likeness = min(0.99, max(0.001, (seen - chance) / (most - chance)))
    return 1 / likeness - 1


def host_shares(outcomes: DataFrame) -> DataFrame:
    """``(host, labelled, bad_share, lowest_share)`` from ``(host, bad)`` outcomes of single pages.

    ``lowest_share`` is the lower end of the posterior, 1.645 standard deviations
    below its mean.  A null ``bad`` stands for a page without a label: a host with no
    others has the share of its domain, or of its suffix if that has no labels
    either, and is left out if even the suffix has none.
    """
    hosts = outcomes.where("host is not null").groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = materialize(hosts, "hosts").select(
        F.lit("all").alias("top"),
        *domain_parts(F.col("host")),
        "host",
        "pages",
        "bad",
    )
    shares = hosts.groupBy("top").agg((F.sum("bad") / F.sum("pages")).alias("share"))
    parent = "top"
    for level in LEVELS:
        groups = hosts.groupBy(parent, level).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        weight = _spread(groups, parent)
        if level == "suffix":
            groups = groups.where("pages > 0")
        alpha, beta = F.col("bad") + weight * F.col("share"), F.col("pages") - F.col("bad") + weight * (1 - F.col("share"))
        shares = groups.join(shares.select(parent, "share"), parent).select(level, "pages", alpha.alias("alpha"), beta.alias("beta"), (alpha / (alpha + beta)).alias("share"))
        parent = level
    total = F.col("alpha") + F.col("beta")
    deviation = F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    return shares.select("host", F.col("pages").alias("labelled"), F.col("share").alias("bad_share"), (F.col("share") - 1.645 * deviation).alias("lowest_share"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    allow: list[str],
    block: list[str],
    page_id: str = "page_id",
    url: str = "url",
    limit: float = 0.5,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, labelled, bad_share)`` for every page.

    The longest fitting rule decides.  Without one, a page is blocked if its host's
    share of bad pages is above ``limit`` with 95 percent confidence.  ``outcomes``
    holds ``(page_id, bad)`` of labelled pages; a page labelled twice counts twice.
    A URL that is null or lacks ``://`` has an empty host and path.  Hosts without
    labels are judged by their domain or suffix, and allowed if these have none.  Rules are few and become part of the plan.
    """
    host, path = url_parts(F.coalesce(F.col(url), F.lit("")))
    parts = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    seen = parts.join(outcomes.select(F.col("page_id").alias("id"), "bad"), "id", "left").select("host", "bad")
    judged = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block])).join(host_shares(seen), "host", "left")
    verdict = (
        F.when(F.col("rule").isin(allow), "allow")
        .when(F.col("rule").isin(block), "block")
        .when(F.col("lowest_share") > limit, "block")
        .otherwise("allow")
    )
    return judged.select(F.col("id").alias(page_id), "host", "path", "rule", verdict.alias("verdict"), F.coalesce("labelled", F.lit(0)).alias("labelled"), "bad_share")
