"""URL filtering by fixed rules and by the reputation of hosts.

Pages with a known outcome tell how often a host serves bad pages. Few outcomes
say little, so each host's rate is drawn towards that of its registered domain,
the domain's towards its suffix and the suffix's towards the whole table, by a
beta prior whose weight is estimated from how much rates differ at that level.
Everything is a DataFrame expression; pages are reduced to hosts before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import attach, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WEIGHTS = (1.0, 1000.0)  # bounds of a prior's weight, in outcomes

#: (verdict, host, path): fits the host and its subdomains where the path starts so; the longest fitting rule wins.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Public suffixes of two labels, under which anyone may register a name. Pass a full list for a crawl of the whole web.
PUBLIC_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "org.nz", "co.za", "co.jp", "ne.jp", "or.jp", "co.kr", "or.kr",
    "com.cn", "net.cn", "org.cn", "com.tw", "com.hk", "com.sg", "com.my", "co.id", "co.th", "com.vn", "com.ph", "co.in", "net.in", "org.in",
    "com.br", "net.br", "org.br", "com.ar", "com.mx", "com.co", "com.pe", "com.tr", "com.ua", "com.pl", "co.il", "org.il", "com.eg", "com.sa", "co.ke", "com.ng",
)


def domain_of(host: Column, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host, port and user name left out.

    The suffix is the longest of ``public_suffixes`` that ends the host, else its last label; the domain has one label
    more. A host that is a suffix itself, or an IP address, is its own domain; an address is its own suffix too.
    """
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$|\.$", "")
    suffix = F.substring_index(name, ".", -1)
    domain = F.substring_index(name, ".", -2)
    by_labels: dict[int, list[str]] = {}
    for known in public_suffixes:
        by_labels.setdefault(known.count(".") + 1, []).append(known)
    for n in sorted(by_labels):
        fits = F.substring_index(name, ".", -n).isin(by_labels[n])
        suffix = F.when(fits, F.substring_index(name, ".", -n)).otherwise(suffix)
        domain = F.when(fits, F.substring_index(name, ".", -n - 1)).otherwise(domain)
    address = name.rlike(r"^([0-9]+\.){3}[0-9]+$|^\[")
    return F.when(address, name).otherwise(domain), F.when(address, name).otherwise(suffix)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; both null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for says, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _shrunk(rates: DataFrame) -> DataFrame:
    """``rates`` (n_labelled, n_bad and the parent's rate ``mean``) with the posterior ``rate`` and its weight ``seen``.

    The prior's weight follows from how far rates lie from their parents' beyond
    what chance explains: squared deviations of n outcomes average
    (1 + (n - 1) / (weight + 1)) / n of their binomial variance.
    """
    rates = stored(rates, "reputation")
    n, p = F.col("n_labelled"), F.col("mean")
    x = rates.where(n > 1).agg(F.sum(n * F.pow(F.col("n_bad") / n - p, 2) / (p * (1 - p)) - 1).alias("over"), F.sum(n - 1).alias("of")).first()
    between = x["over"] / x["of"] if x["of"] else 0
    weight = min(WEIGHTS[1], max(WEIGHTS[0], 1 / between - 1)) if between > 0 else WEIGHTS[1]
    return stored(rates.withColumns({"rate": (F.col("n_bad") + weight * p) / (n + weight), "seen": n + weight}).drop("mean"), "reputation")


def host_reputation(hosts: DataFrame, z: float = 1.64, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Shrunken rates of bad pages for every host.

    ``hosts`` has one row per host with ``n_labelled`` and ``n_bad``; see
    :func:`domain_of` for its registered domain and suffix. Returns all columns
    given, with bad_rate (posterior mean) and bad_at_least (``z`` standard deviations below it). Hosts without outcomes get their domain's rate;
    where the whole domain has none, bad_at_least is 0, so nobody is judged by a suffix alone.
    """
    sums = F.sum("n_labelled").alias("n_labelled"), F.sum("n_bad").alias("n_bad"), F.count("*").alias("n_below")
    domain, suffix = domain_of(F.col("host"), public_suffixes)
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(*sums), "domains")
    suffixes = stored(domains.groupBy("suffix").agg(*sums), "suffixes")
    total = suffixes.agg(F.sum("n_labelled").alias("n"), F.sum("n_bad").alias("bad")).first()
    parent = lambda rates, key: rates.select(key, F.col("rate").alias("mean"), F.col("n_below").alias("n_same"), (F.col("n_labelled") > 0).alias("known"))
    suffixes = _shrunk(suffixes.withColumn("mean", F.lit(((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2))))
    domains = _shrunk(attach(domains, parent(suffixes, "suffix"), "suffix", "n_same").drop("n_same", "known"))
    out = _shrunk(attach(hosts, parent(domains, "domain"), "domain", "n_same").drop("n_same"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("seen") + 1))
    return out.withColumns({"bad_rate": F.col("rate"), "bad_at_least": F.when(F.col("known"), F.greatest(F.lit(0.0), F.col("rate") - z * deviation)).otherwise(0.0)}).drop("rate", "seen", "known", "domain", "suffix")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, most_bad: float = 0.5, public_suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Allow or block every page by its url.

    A fitting rule decides; otherwise a page is blocked when its host's rate of
    bad pages is surely above ``most_bad``. ``outcomes`` has page_id and bad (0 or
    1, null: unknown), at most one row per page. Returns page_id, host, path, rule,
    verdict and bad_rate. A url that is null or has no ``://`` has an empty host,
    which is judged like any other; repeated pages each give a row.
    """
    host, path = split_url(F.col("url"))
    parsed = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    known = parsed.select("page_id", "host").join(outcomes.where("bad is not null").select("page_id", "bad"), "page_id")
    labelled = known.groupBy("host").agg(F.count("*").alias("n_labelled"), F.sum(F.col("bad").cast("long")).alias("n_bad"))
    hosts = parsed.groupBy("host").agg(F.count("*").alias("n_pages")).join(labelled, "host", "left").fillna(0, ["n_labelled", "n_bad"])
    judged = attach(parsed, host_reputation(hosts, public_suffixes=public_suffixes), "host", "n_pages")
    rule, says = matching_rule(rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(says, F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "bad_rate")
