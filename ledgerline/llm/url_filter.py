"""Blocking pages by URL rules, also under their aliases.

URLs that redirect to each other or name each other as canonical form one component of a graph.  A
page that no rule fits takes the decision of its component, in which allow goes before block.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table
from ledgerline.llm.components import connected_components


class Rule(NamedTuple):
    """Fits URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: A list of rules becomes one expression; more than this many are given as a table.
MAX_RULES = 1000
_DECISION = "struct<rule:string,verdict:string>"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits; null if none does."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules: give them as a table (verdict, host, path)")
    longest = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    cases = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest
    ]
    return F.coalesce(*cases, F.lit(None).cast(_DECISION))


def with_rule(rows: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """``rows`` (with ``host`` and ``path``) and ``own``, the decision of :func:`fitting_rule`.

    A table of rules may have any size: each distinct address meets the rules of its host and of the
    domains above it, as equal keys of a join."""
    if not isinstance(rules, DataFrame):
        return rows.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select("verdict", F.col("host").alias("domain"), F.col("path").alias("start"))
    fitting = (
        rows.select("host", "path").distinct()
        .withColumn("domain", F.explode(domains))
        .join(named, "domain")
        .where(F.col("path").startswith(F.col("start")))
    )
    rule = F.concat("domain", "start")
    longest = F.struct(F.length(rule), F.length("domain"), "verdict")  # of two equal rules, block goes before allow
    own = fitting.groupBy("host", "path").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), longest).alias("own"))
    return rows.join(own, ["host", "path"], "left")


def canonical_form(host: Column, path: Column) -> Column:
    """Where sites redirect the usual spellings of an address: no ``www.`` or ``m.``, no index
    page, ``.html`` or final slash."""
    return F.concat(F.regexp_replace(host, r"^(www\.|m\.)+", ""), F.regexp_replace(path, r"(/index)?(\.html?)?/*$", ""))


def _declared(html: Column, host: Column) -> Column:
    """Addresses that a page names in canonical links and refresh redirects, without their scheme."""
    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")),
        F.lit(r"(?i)<(?:link|meta)\b[^>]*(?:\brel=[\"']?canonical|\bhttp-equiv=[\"']?refresh)[^>]*>"),
        F.lit(0),
    )

    def target(tag: Column) -> Column:
        return F.regexp_extract(tag, r"(?i)(?:\bhref=|\burl=)[\"']?\s*([^\"'\s>]+)", 1)

    def whole(url: Column) -> Column:
        here = F.concat(host, F.regexp_extract(url, "^([^?#]*)", 1))
        return F.when(url.contains("://"), F.concat(host_of(url), path_of(url))).when(url.startswith("/"), here)

    return F.filter(F.transform(F.transform(tags, target), whole), lambda x: x.isNotNull())


def url_verdicts(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str | None = "html",
    redirects: DataFrame | None = None,
    usual_redirects: bool = True,
) -> DataFrame:
    """``<id_col>, host, path, rule, verdict`` of every row of ``pages``.

    The longest fitting rule decides; ``rules`` is a short list or a table (``verdict, host, path``).  Pages that no rule fits are judged with their aliases: the
    component over canonical links and refresh redirects in the HTML, with ``usual_redirects`` over those to an
    address's plain spelling, which are assumed and not seen, and over ``redirects`` (columns ``source`` and ``target``, URLs).  If a
    rule allows any alias the page is allowed, else if one blocks any alias it is blocked, else it is
    allowed.  A null URL, or one without ``://``, has an empty host and path, no alias, and is
    allowed.  Null HTML declares no links; repeated rows give repeated results.
    """
    url, host, path = F.col(url_col), F.col("host"), F.col("path")
    html = F.col(html_col) if html_col else F.lit(None).cast("string")
    parts = pages.select(
        F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), html.alias("html")
    )
    address = F.concat(host, path)
    plain = F.array(canonical_form(host, path) if usual_redirects else address)
    links = parts.where(host != "").select(
        address.alias("source"), F.explode(F.concat(_declared(F.col("html"), host), plain)).alias("target")
    )
    if redirects is not None:
        ends = [F.concat(host_of(F.col(c)), path_of(F.col(c))).alias(c) for c in ("source", "target")]
        links = links.unionByName(redirects.select(*ends).where("source != '' AND target != ''"))
    aliases = connected_components(links, "source", "target")
    node_host = F.substring_index("node", "/", 1)
    node_path = F.expr("substring(node, length(substring_index(node, '/', 1)) + 1)")
    decided = with_rule(aliases.select("component", node_host.alias("host"), node_path.alias("path")), rules)
    groups = decided.groupBy("component").agg(F.min("own.verdict").alias("inherited"))  # allow sorts before block
    inherited = aliases.join(groups.where("inherited IS NOT NULL"), "component").select("node", "inherited")
    judged = with_rule(parts.select("id", "host", "path", address.alias("node")), rules)
    return judged.join(inherited, "node", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdict of every page."""
    return url_verdicts(read_table(spark, path, "pages"))
