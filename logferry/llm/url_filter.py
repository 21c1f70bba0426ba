"""URL filtering by rules, and by a tree of path templates where no rule fits.

The paths of a host form a tree of segments. A segment value that is rare at its depth is
replaced by a wildcard, which leaves a few templates a host. A branch whose share of known bad
pages does not differ from that of all its siblings is merged with them, if it has enough known
pages to tell; any other stays apart. Each template is then judged by its share of bad pages among
the known ones, smoothed towards that of the whole table.

Everything is DataFrame operations: counts are aggregated before they are joined, so one host may
hold most of the pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.tables import stored, table

#: A segment is no wildcard if at least this share of a host's pages, and two pages, have it at its depth.
COMMON = 0.02
#: Deviation from the siblings' share of bad pages, in standard deviations, that keeps a branch apart.
DISTINCT = 2.0
#: Known pages that the share of the whole table counts for when a template is judged.
PRIOR_PAGES = 2.0


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, if the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; and from there to ``?``, ``#`` or the end. Both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fit = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.col("path").startswith(rule.path), fit).otherwise(found)
    return found


def with_common(pages: DataFrame, parts: Column, name: str) -> DataFrame:
    """``pages`` with ``common``, those of the array ``parts`` that enough pages of the host have."""
    counted = pages.select("host", F.explode(parts).alias("part")).groupBy("host", "part").count()
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = counted.where("count > 1").join(totals, "host").where(F.col("count") >= COMMON * F.col("pages"))
    # At most fifty values a depth are common, so the list of a host is short.
    return pages.join(stored(common.groupBy("host").agg(F.collect_set("part").alias("common")), name), "host", "left")


def templates(pages: DataFrame) -> DataFrame:
    """``pages`` (``host``, ``path``) with ``template``, the path's segments with rare ones as ``*``.

    A segment is rare if few pages have it at its depth, or few of those with the same template before it.
    """
    pages = pages.withColumn("segments", F.expr("slice(split(path, '/'), 2, greatest(size(split(path, '/')) - 1, 0))"))
    pages = with_common(pages, F.expr("transform(segments, (s, i) -> concat_ws('/', i, s))"), "common-segments")
    pages = pages.withColumn("segments", F.expr("transform(segments, (s, i) -> if(array_contains(common, concat_ws('/', i, s)), s, '*'))")).drop("common")
    pages = with_common(pages, F.expr("transform(segments, (s, i) -> concat_ws('/', slice(segments, 1, i + 1)))"), "common-branches")
    kept = F.expr("transform(segments, (s, i) -> if(array_contains(common, concat_ws('/', slice(segments, 1, i + 1))), s, '*'))")
    return pages.withColumn("template", F.concat_ws("/", kept)).drop("common", "segments")


def judged_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``template``, ``bad_share`` and ``known`` pages from ``pages`` (``host``, ``template``, ``bad``: 1, 0 or null)."""
    counts = stored(pages.groupBy("host", "template").agg(F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "template-counts")
    parent = F.regexp_replace("template", r"[^/*][^/]*((?:/\*)*)$", r"*$1")
    branches = counts.withColumn("parent", parent)
    pooled = stored(branches.groupBy("host", "parent").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad")), "sibling-counts")
    share = F.col("all_bad") / F.greatest("all_known", F.lit(1))
    spread = F.sqrt(F.col("known") * share * (1 - share) + 0.25)
    deviation = F.abs(F.col("bad") - F.col("known") * share) / spread
    # Known pages are enough if they would stand out were they all bad or all good.
    enough = F.col("known") * F.greatest(share, 1 - share) / spread >= DISTINCT
    alike = enough & (deviation < DISTINCT)
    # A template of wildcards may have the name of its siblings' parent without being merged into it.
    branch = F.struct(alike.alias("merged"), F.when(alike, F.col("parent")).otherwise(F.col("template")).alias("name"))
    branches = branches.join(pooled, ["host", "parent"]).withColumn("branch", branch)
    merged = branches.groupBy("host", "branch").agg(F.sum("known").alias("n"), F.sum("bad").alias("b"))
    everywhere = counts.agg(F.sum("known").alias("known"), F.sum("bad").alias("bad")).first()
    prior = (everywhere.bad or 0) / max(1, everywhere.known or 0)
    merged = merged.withColumn("bad_share", (F.col("b") + PRIOR_PAGES * prior) / (F.col("n") + PRIOR_PAGES))
    return branches.select("host", "template", "branch").join(merged.select("host", "branch", "bad_share", F.col("n").alias("known")), ["host", "branch"]).drop("branch")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share`` of every row.

    The longest rule that fits decides; its verdicts also are the labels that templates learn
    from. A template is blocked if it has known pages and more than half of them are, smoothed. A null url
    has an empty host and path and is judged like any other template. Repeated rows stay.
    """
    host, path = host_and_path(F.coalesce(F.col(url_col), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(rules))
    bad = F.when(F.col("fit.verdict").isNotNull(), (F.col("fit.verdict") == "block").cast("int"))
    rows = stored(templates(rows).withColumn("bad", bad), "url-templates")
    shares = stored(judged_templates(rows), "template-shares")
    learned = F.when((F.col("known") > 0) & (F.col("bad_share") > 0.5), "block").otherwise("allow")
    return rows.join(shares, ["host", "template"], "left").select(
        F.col("page").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "template", "bad_share"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(table(spark, data_dir, "pages"))
