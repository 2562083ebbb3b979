"""Block or allow page addresses by rules, and carry decisions over to redirect aliases.

A rule names a host and a path. It fits that host and all hosts below it if the address's
path starts with the rule's path; the longest fitting rule wins. Addresses without a rule
take over the decision of their aliases. Addresses are aliases if one redirects to the other
(a refresh tag), names the other as its canonical link, or differs from it only in what
servers usually redirect: the scheme, a leading ``www.``, the fragment, tracking parameters
and a closing slash. Aliases are the connected components of these links. Among the decisions
in a component an allow outweighs all blocks. Without any decision a page is allowed.

Nulls and odd rows: a null address, or one without ``://``, has an empty host and path, fits
no rule, has no alias and is allowed. Repeated rows come back as often as they occur. Columns
other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.tables import read, save

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = r"(?i)(^|&)(utm_\w+|ref|fbclid|gclid)=[^&]*"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it has no scheme."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def alias_key(url: Column) -> Column:
    """What is left of an address without the parts that servers usually redirect; null if no host."""
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    key = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/$", ""), F.lit("?"), F.ltrim(query, F.lit("&")))
    return F.when(host != "", key)


def absolute(link: Column, url: Column) -> Column:
    """A link of the page at ``url`` as a full address."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?://)", 1)
    host, path = host_and_path(url)
    return (
        F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(scheme, host, link))
        .otherwise(F.concat(scheme, host, F.regexp_extract(path, r"^(.*/)", 1), link))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the alias keys of pages and those of their named targets."""
    targets = F.concat(F.regexp_extract_all("html", F.lit(CANONICAL)), F.regexp_extract_all("html", F.lit(REFRESH)))
    return (
        pages.where("html IS NOT NULL AND url IS NOT NULL")
        .select("url", F.explode(targets).alias("link"))
        .select(alias_key(F.col("url")).alias("a"), alias_key(absolute(F.col("link"), F.col("url"))).alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL")
    )


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path`` with the longest fitting ``rule`` and its ``decision``, where one fits.

    Each host meets the rules of itself and of every host above it through an equality join.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    length = F.length("rule_host") + F.length("rule_path")
    return (
        addresses.where("host != ''")
        .distinct()
        .withColumn("rule_host", F.explode(above))
        .join(rules, "rule_host")
        .where(F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-length).alias("order"), "decision", F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", "best.decision")
    )


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    ``rules`` has ``rule_host``, ``rule_path`` and ``decision`` (``allow`` or ``block``).
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    host, path = host_and_path(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path"), alias_key(F.col("url")).alias("key"))
    found = save(places.join(fitting_rules(places.select("host", "path"), rules), ["host", "path"], "left"), "addresses")
    groups = components(alias_links(pages)).withColumnRenamed("node", "key")
    grouped = found.join(groups, "key", "left").withColumn("alias", F.coalesce("root", "key"))
    carried = grouped.where("decision IS NOT NULL").groupBy("alias").agg(F.min("decision").alias("carried"))
    return grouped.join(carried, "alias", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "carried", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by ``RULES`` and by its aliases."""
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, decision string")
    return judged(read(spark, base, "pages"), rules)
