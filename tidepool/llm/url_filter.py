"""URL filter from path templates.

Rules judge some pages outright, and these verdicts are labels for the rest. The paths of each host form a
tree whose variable segments become wildcards. Branches with similar labels are judged together, and a
template whose labels are nearly all bad is rejected for its unlabelled pages too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import lower_ascii, stored


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for a host with its subdomains and for paths that start with ``path``."""

    action: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched(rules: list[Rule], value: str) -> Column:
    """``action`` or name of the longest rule that fits; null if none does."""
    def fits(rule: Rule) -> Column:
        return (((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                & F.col("path").startswith(rule.path))

    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(fits(r), r.action if value == "action" else r.host + r.path)
                        for r in longest], F.lit(None).cast("string"))


def _folded(placed: DataFrame, level: int, min_purity: float, smoothing: float) -> DataFrame:
    """``placed`` with ``*`` for the segment at ``level`` of each ``template`` where it is variable.

    That takes labels in several branches below one parent that agree; how many there are in all plays no
    part. A branch agrees if its share of bad labels is near the median of its siblings. Each branch counts once,
    however many labels it has, so one labelled section never speaks for the others. Branches that disagree
    keep their segment, and those without labels join the wildcard.
    """
    segments = F.split("template", "/", -1)
    cut = placed.withColumns({"parent": F.array_join(F.slice(segments, 1, level), "/"),
                              "branch": F.get(segments, F.lit(level))})
    keys = ["host", "parent"]
    branches = (cut.filter("branch is not null").groupBy(*keys, "branch")
                .agg(F.sum("n").alias("own_n"), F.sum("bad").alias("own_bad"))
                .withColumn("share", F.try_divide("own_bad", "own_n")))
    parents = (branches.groupBy(*keys)
               .agg(F.percentile_approx("share", 0.5).alias("median"),
                    F.try_divide(F.sum("own_bad"), F.sum("own_n")).alias("mean"))
               .filter(F.col("median").isNotNull()))
    spread = 2 * F.sqrt(F.col("mean") * (1 - F.col("mean")) / F.col("own_n"))
    agrees = F.when(F.col("own_n") > 0, F.abs(F.col("share") - F.col("median")) <= 1 - min_purity + spread)
    judged = branches.join(parents, keys).withColumn("agrees", agrees)
    agreed = ((F.count_if("agrees") + smoothing / 2) / (F.count("agrees") + smoothing)).alias("agreed")
    # Numbers are a wildcard already, which others can only join if it agrees.
    numbers = F.coalesce(F.bool_and(F.when(F.col("branch") == "*", F.col("agrees"))), F.lit(True)).alias("numbers")
    variable = judged.groupBy(*keys).agg(agreed, numbers).filter((F.col("agreed") >= min_purity) & F.col("numbers"))
    folded = (judged.join(variable, keys, "left_semi").filter(F.coalesce("agrees", F.lit(True)))
              .select(*keys, "branch", F.lit(True).alias("folded")))
    template = F.array_join(F.transform(segments, lambda s, i: F.when(i == level, "*").otherwise(s)), "/")
    return (cut.join(folded, [*keys, "branch"], "left")
            .select("host", "shape", "n", "bad", F.when(F.col("folded"), template).otherwise(F.col("template"))
                    .alias("template")))


def rejected_templates(pages: DataFrame, min_purity: float = 0.9,
                       smoothing: float = 2.0) -> DataFrame:
    """(``host``, ``shape``) of rejected path templates from ``host``, ``path`` and ``label``.

    ``label`` is 1 for a bad page, 0 for a good one and null for an unknown one. A shape is the path with
    ``*`` for numbers and other segments with digits. Next segments whose labels agree become a wildcard as
    well; see ``_folded``. Sibling templates whose shares of bad labels do not differ by two standard errors
    are merged. Purity is the share of bad labels, drawn by ``smoothing``
    labels towards the share among all labels but never above one half, so templates without labels are
    never rejected.
    """
    shapes = stored(pages.groupBy("host", path_shape(F.col("path")).alias("shape"))
                    .agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("bad")),
                    "templates")
    # With fewer labelled branches than this, smoothed agreement can't reach the purity.
    enough = smoothing * (min_purity - 0.5) / (1 - min_purity)
    levels = shapes.filter("n > 0").select("host", F.posexplode(F.split("shape", "/", -1)).alias("level", "segment"))
    wide = (levels.distinct().groupBy("host", "level").count().filter(F.col("count") > enough - 0.5)
            .select("level").distinct().collect())
    placed = shapes.withColumn("template", F.col("shape"))
    for level in sorted(r["level"] for r in wide):
        placed = stored(_folded(placed, level, min_purity, smoothing), "templates")
    # Siblings have the same number of segments and differ only in the last one that is no wildcard.
    parent = F.regexp_replace("template", r"[^/*]++((?:/\*?)*)$", "*$1")
    templates = (placed.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
                 .withColumn("parent", parent))
    families = templates.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    overall = shapes.agg(F.least(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0)),
                                 F.lit(0.5)).alias("prior"))
    share = F.try_divide("all_bad", "all_n")
    apart = F.abs(F.try_divide("bad", "n") - share) > 2 * F.sqrt(share * (1 - share) / F.col("n"))
    merged = (F.col("n") > 0) & ~F.coalesce(apart, F.lit(True))
    prior = overall.first()["prior"]
    purity = ((F.when(merged, F.col("all_bad")).otherwise(F.col("bad")) + smoothing * prior)
              / (F.when(merged, F.col("all_n")).otherwise(F.col("n")) + smoothing))
    rejected = templates.join(families, ["host", "parent"]).filter(purity >= min_purity)
    return (placed.select("host", "shape", "template")
            .join(rejected.select("host", "template"), ["host", "template"], "left_semi")
            .select("host", "shape"))


def path_shape(path: Column) -> Column:
    """A path without a closing slash and with ``*`` for every segment that holds a digit."""
    return F.regexp_replace(F.regexp_replace(path, "/+$", ""), "(?<=/)[^/0-9]*+[0-9][^/]*+", "*")


def judge_urls(pages: DataFrame, rules: list[Rule], min_purity: float = 0.9) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page by its ``url``.

    Columns of those names are replaced. The longest rule that fits decides; ``rule`` is its host and path.
    Other pages are blocked if their path template is rejected. A null url, or one without ``://``, has an
    empty host and path and is allowed. Equal urls get equal verdicts. ``rules`` is a list for people to
    keep, of up to a few hundred entries.
    """
    new = ("host", "path", "rule", "verdict")
    rest = [c for c in pages.columns if c not in new]
    parsed = (pages.select(*rest, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumns({"rule": _matched(rules, "name"), "__action": _matched(rules, "action")}))
    labelled = parsed.select("host", "path", F.when(F.col("__action") == "block", 1).when(
        F.col("__action") == "allow", 0).alias("label"))
    rejected = (rejected_templates(labelled.filter("host <> ''"), min_purity)
                .withColumnRenamed("shape", "__shape").withColumn("__rejected", F.lit("block")))
    return (parsed.withColumn("__shape", path_shape(F.col("path"))).join(rejected, ["host", "__shape"], "left")
            .select(*rest, "host", "path", "rule",
                    F.coalesce("__action", "__rejected", F.lit("allow")).alias("verdict")))
