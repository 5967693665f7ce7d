"""URL filter by host reputation, shrunk from host to registered domain to suffix.

Labelled pages give each host good and bad outcomes. Few outcomes say little, so every
level's share is a beta-binomial posterior whose prior comes from the level above: all
pages, suffix, registered domain, host. How strongly a prior pulls is estimated from how
much the groups of its level differ. A host is blocked when even the upper bound of its
posterior is low. Address rules, where one fits, decide first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Verdict and address of each rule: a host and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.uk", "com.au", "com.br", "com.cn", "gov.uk", "ne.jp", "or.kr", "org.uk")


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """Address and verdict of the longest rule that fits, or nulls.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    address, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for say, rule in sorted(rules, key=lambda r: len(r[1])):
        of, slash, start = rule.partition("/")
        fits = ((F.col(host) == of) | F.col(host).endswith(f".{of}")) & F.col(path).startswith(slash + start)
        address = F.when(fits, F.lit(rule)).otherwise(address)
        verdict = F.when(fits, F.lit(say)).otherwise(verdict)
    return address, verdict


def registered_domain(host: str = "host", long_suffixes: Sequence[str] = LONG_SUFFIXES) -> tuple[Column, Column]:
    """The registered domain of a host and the suffix it is under; a number address is its own domain."""
    last = F.substring_index(host, ".", -2)
    long = last.isin(*long_suffixes)
    number = F.col(host).rlike(r"\A[0-9.]+(:[0-9]+)?\z")
    domain = F.when(number, F.col(host)).when(long, F.substring_index(host, ".", -3)).otherwise(last)
    suffix = F.when(number, F.lit("")).when(long, last).otherwise(F.substring_index(host, ".", -1))
    return domain, suffix


def prior_strength(groups: DataFrame) -> float:
    """How many outcomes a level's prior counts for, by the moments of its groups' shares."""
    n, k = F.col("n").cast("double"), F.col("good").cast("double")
    r = groups.where("n > 0").agg(F.count("*").alias("g"), F.sum(n).alias("n"), F.sum(k).alias("k"),
                                  F.sum(n * n).alias("nn"), F.sum(k * k / n).alias("kk")).first()
    if not r.g or not 0 < r.k < r.n:
        return 10.0
    share = r.k / r.n
    spread = (r.kk - r.n * share ** 2) / (share * (1 - share))
    room = r.n - r.nn / r.n - (r.g - 1)
    alike = min(max((spread - (r.g - 1)) / room, 0.002), 0.9) if room > 0 else 0.1
    return 1 / alike - 1


def host_reputations(pages: DataFrame, width: float = 1.64) -> DataFrame:
    """Posterior share of good pages of every host: host, outcomes, reputation, upper.

    ``pages`` has host and good (true, false, or null where no label is known). ``width``
    is the bound's distance from the mean in standard deviations. Without any label all
    hosts are as good as unknown ones, at one half.
    """
    domain, suffix = registered_domain()
    counts = [F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("int")), F.lit(0)).alias("good")]
    hosts = pages.groupBy("host").agg(*counts).withColumn("domain", domain).withColumn("suffix", suffix)
    again = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("domain", "suffix").agg(*again)
    suffixes = domains.groupBy("suffix").agg(*again)
    total = suffixes.agg(*again).first()
    mean = lambda prior, strength: (F.col("good") + strength * prior) / (F.col("n") + strength)
    base = total.good / total.n if total.n else 0.5
    suffixes = suffixes.select("suffix", mean(F.lit(base), prior_strength(suffixes)).alias("prior"))
    domains = (domains.join(suffixes, "suffix")
               .select("domain", "suffix", mean(F.col("prior"), prior_strength(domains)).alias("prior")))
    strength = prior_strength(hosts)
    judged = hosts.join(domains, ["domain", "suffix"]).withColumn("reputation", mean(F.col("prior"), strength))
    deviation = F.sqrt(F.col("reputation") * (1 - F.col("reputation")) / (F.col("n") + strength + 1))
    return judged.select("host", F.col("n").alias("outcomes"), "reputation",
                         F.least(F.lit(1.0), F.col("reputation") + width * deviation).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, least: float = 0.7) -> DataFrame:
    """page_id, url, host, path, rule, verdict and the host's reputation for every page.

    ``pages`` has page_id, url and good (see ``host_reputations``). The verdict is the
    fitting rule's; else ``block`` if the host's upper bound is under ``least``, or
    ``allow``. A null url, or one without ``://``, has an empty host and path.
    """
    split = pages.select("page_id", "url", "good", url_host().alias("host"), url_path().alias("path"))
    rule, verdict = fitting_rule(rules)
    return (split.drop("good").join(host_reputations(split.select("host", "good")), "host")
            .withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("upper") < least, "block").otherwise("allow")))
            .select("page_id", "url", "host", "path", "rule", "verdict", "outcomes", "reputation", "upper"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of every page whose text quotes a labelled document.

    ``pages`` has page_id and text (blocks between empty lines), ``docs`` doc_id and text,
    ``labels`` doc_id and quality. A document is known by its longest line; a page is good
    if the labelled documents it holds are good on average. Returns outcome_id and good,
    one row a page with an outcome.
    """
    mark = lambda line: F.xxhash64(F.regexp_replace(F.trim(line), r"\s+", " "))
    longest = F.array_max(F.transform(F.split("text", "\n"), lambda x: F.struct(F.length(x).alias("n"), x.alias("line"))))
    known = docs.where("text is not null").select("doc_id", mark(longest["line"]).alias("mark"))
    good = (known.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
            .groupBy("mark").agg(F.avg("quality").alias("quality")))
    blocks = pages.select("page_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n\n"), mark))).alias("mark"))
    return (blocks.join(good, "mark").groupBy(F.col("page_id").alias("outcome_id"))
            .agg((F.avg("quality") >= 0.5).alias("good")))
