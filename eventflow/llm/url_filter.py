"""URL filtering: host and path rules first, then a list of exact URLs.

Everything is a column expression. The list may be long: a blocked Bloom
filter of its canonical URLs clears most pages where they are, and an exact
join on the canonical URL checks the few possible hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.blocked_filter import build_filter, with_possible
from eventflow.llm.frames import fresh_name

ALLOW, BLOCK = "allow", "block"

#: (verdict, rule): a rule is a host, which covers its subdomains, and the start of a path.
DEFAULT_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for a null url or one without it."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """The host, with A-Z in lower case; empty if the url has no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path, from its slash up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of one page.

    Drops the scheme, a leading ``www.``, the default port, the fragment,
    ``utm_`` and ``ref`` parameters and closing slashes. Null if there is no
    host.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda part: ~part.rlike(r"^(utm_[^=]*|ref)(=|$)") & (part != ""))
    path = F.regexp_replace(url_path(url), r"/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")))


def _fitting_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for word, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(word)).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules=DEFAULT_RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The verdict is that of the longest fitting rule. Without one, a page is
    blocked if its canonical URL is among those of ``listed`` (a table with a
    ``url`` column) and allowed otherwise. Null and malformed urls have an
    empty host and path, are never listed and are allowed.
    """
    address = F.col(url)
    rule, verdict = _fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = pages.select(
        F.col(page_id).alias("page_id"), url_host(address).alias("host"), url_path(address).alias("path"), canonical_url(address).alias("canonical")
    ).select("*", rule.alias("rule"), verdict.alias("rule_verdict"))
    wanted = listed.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url is not null").distinct()
    possible = fresh_name(parsed, "possible")
    marked = with_possible(parsed, F.col("canonical"), build_filter(wanted, F.col("listed_url")), possible)
    cleared = marked.where(~F.col(possible)).withColumn("listed", F.lit(False))
    checked = (
        marked.where(possible)
        .join(wanted, F.col("canonical") == F.col("listed_url"), "left")
        .withColumn("listed", F.col("listed_url").isNotNull())
        .drop("listed_url")
    )
    return cleared.unionByName(checked).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)).alias("verdict"),
        "listed",
    )
