"""URL filter by empirical-Bayes host reputation, with explicit rules first.

Labelled page outcomes (good or bad) are counted per host. A host's rate of
good pages is shrunk towards that of its registered domain, the domain's
towards that of its suffix, and the suffix's towards the overall rate. How
strongly is estimated from the data: at each step the spread of the
children's rates around their parents' gives the strength of a beta prior
(method of moments). A host is allowed if the lower bound of its posterior
rate reaches a threshold, so hosts without pages of their own are judged by
their domain, and a host needs evidence to differ from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.batches import quoted
from mailgraph.llm.tables import stored

# Posterior standard deviations below the mean, and the least good rate there.
BOUND = 1.0
LEAST_RATE = 0.5
# Common public suffixes of more than one label. Others can be passed.
SUFFIXES = tuple("""
    co.uk org.uk me.uk ltd.uk plc.uk net.uk ac.uk gov.uk nhs.uk
    com.au net.au org.au edu.au gov.au id.au co.nz net.nz org.nz ac.nz govt.nz
    co.jp ne.jp or.jp ac.jp ad.jp ed.jp go.jp co.kr or.kr ne.kr re.kr ac.kr go.kr
    com.cn net.cn org.cn edu.cn gov.cn com.tw org.tw edu.tw gov.tw com.hk org.hk edu.hk
    co.in net.in org.in ac.in gov.in com.sg edu.sg com.my co.id ac.id go.id co.th ac.th go.th
    com.vn com.ph com.pk com.bd com.br net.br org.br gov.br com.ar com.mx org.mx gob.mx
    com.co com.pe com.uy com.ve com.ec co.za org.za ac.za gov.za co.ke com.ng com.gh com.eg
    com.tr org.tr edu.tr gov.tr co.il org.il ac.il com.sa com.ua com.pl net.pl org.pl
    com.pt com.es com.gr co.at or.at ac.at
""".split())

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z
    in lower case; '' for null or without `://`."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """The host, its registered domain (one label more than the suffix) and
    its suffix: the longest of `suffixes` that fits, else the last label."""
    def last(labels: int) -> Column:
        return F.substring_index(host, ".", -labels)

    domain, suffix = last(2), last(1)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        fits = last(labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        domain = F.when(fits, last(labels + 1)).otherwise(domain)
        suffix = F.when(fits, last(labels)).otherwise(suffix)
    return {"host": host, "domain": domain, "suffix": suffix}


def _shrunk(children: DataFrame, parents: DataFrame | None, level: str, parent: str | None,
            overall: float) -> DataFrame:
    """Add `rate` and `weight` (the beta posterior's mean and total count)."""
    if parents is None:
        rows = children.withColumn("prior", F.lit(overall))
    else:
        rows = children.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    # E[(good/n - prior)^2] = prior (1 - prior) (1/n + (1 - 1/n) / (strength + 1))
    p = F.col("prior") * (1 - F.col("prior"))
    spread = rows.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2 - p))
        .alias("between"),
        F.sum(p * (F.col("n") - 1)).alias("within"), F.sum("n").alias("pages")).first()
    share = (spread["between"] or 0.0) / spread["within"] if spread["within"] else 0.0
    # without any spread the prior counts as much as all pages together
    strength = max(1.0, 1 / share - 1 if share > 0 else spread["pages"] or 0)
    return (rows.withColumn("weight", F.col("n") + strength)
            .withColumn("rate", (F.col("good") + strength * F.col("prior")) / F.col("weight")))


def reputations(outcomes: DataFrame, url_column: str = "url",
                good_column: str = "good", suffixes: Sequence[str] = SUFFIXES,
                ) -> tuple[dict[str, DataFrame], float]:
    """Posterior `rate` and `weight` per host, domain and suffix, and the
    overall rate, from one row per labelled page. Rows without a label are
    ignored."""
    host = host_of(F.col(quoted(url_column)))
    counts = stored(outcomes.where(F.col(quoted(good_column)).isNotNull())
                    .select(*(c.alias(k) for k, c in _levels(host, suffixes).items()),
                            F.col(quoted(good_column)).cast("int").alias("good"))
                    .groupBy("host", "domain", "suffix")
                    .agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    total = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = (total["good"] or 0) / total["n"] if total["n"] else LEAST_RATE
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    tops = stored(_shrunk(counts.groupBy("suffix").agg(*sums), None, "suffix", None, overall))
    domains = stored(_shrunk(counts.groupBy("domain", "suffix").agg(*sums), tops,
                             "domain", "suffix", overall))
    hosts = stored(_shrunk(counts, domains, "host", "domain", overall))
    return {"host": hosts, "domain": domains, "suffix": tops}, overall


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits: the url's host is the rule's
    or below it, and its path starts with the rule's. Null if none does."""
    def fits(rule: str) -> Column:
        rule_host, slash, rest = rule.partition("/")
        return ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest), F.lit(None).cast("string"))


def judged(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str],
           url_column: str = "url", good_column: str = "good", bound: float = BOUND,
           least_rate: float = LEAST_RATE, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """`pages` with `host`, `path`, `rule` (the rule that fits, or null),
    `rate` and `lower` (posterior mean and bound of the share of good pages)
    and `verdict`: the rule's, else `allow` if `lower` reaches `least_rate`,
    else `block`. Columns of these names are replaced.

    `rules` maps `host/path` to `allow` or `block`; the longest one wins.
    Unknown hosts get their domain's, suffix's or the overall rate. A null
    url has an empty host and path, and such pages share one reputation.
    `suffixes` lists the public suffixes of more than one label.
    """
    known, overall = reputations(outcomes, url_column, good_column, suffixes)
    made = ("host", "path", "rule", "rate", "lower", "verdict")
    url = F.col(quoted(url_column))
    levels = {f"at {k}": c for k, c in _levels(host_of(url), suffixes).items()}
    keep = [F.col(quoted(c)) for c in pages.columns if c not in made]
    rows = pages.select(*keep, path_of(url).alias("path"), *(c.alias(k) for k, c in levels.items()))
    for level, table in known.items():
        table = table.select(F.col(level).alias(f"at {level}"), F.struct("rate", "weight").alias(f"of {level}"))
        rows = rows.join(table, f"at {level}", "left")
    found = F.coalesce("`of host`", "`of domain`", "`of suffix`")
    rate = F.coalesce(found["rate"], F.lit(overall))
    weight = F.coalesce(found["weight"], F.lit(1.0))
    lower = F.greatest(rate - bound * F.sqrt(rate * (1 - rate) / (weight + 1)), F.lit(0.0))
    host = F.col("at host")
    rule = matching_rule(host, F.col("path"), rules)
    verdict = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest),
                     rules, F.when(F.col("lower") >= least_rate, "allow").otherwise("block"))
    return (rows.select(*keep, host.alias("host"), "path", rule.alias("rule"),
                        rate.alias("rate"), lower.alias("lower"))
            .withColumn("verdict", verdict))
