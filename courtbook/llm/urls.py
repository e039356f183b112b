"""Judge page addresses by rules, and by learned path templates where no rule fits."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from courtbook.session import materialize


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and beginning of the path, like ``example.org/es/``) that fits, else null.

    A rule fits its host and all of its subdomains.
    """
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(pages: DataFrame, siblings: int = 50) -> DataFrame:
    """Add ``template``: the path with its variable segments as ``*``.

    A segment is variable if it has a digit, or if more than ``siblings`` different ones follow the
    same beginning on the same host.
    """
    segments = F.transform(F.split(F.regexp_replace("path", "^/", ""), "/"), lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x))
    tree = pages.withColumn("segments", segments)
    beginning = lambda at: F.array_join(F.slice("segments", 1, at), "/")
    branches = tree.select("host", F.posexplode("segments").alias("at", "segment"), "segments").withColumn("beginning", beginning(F.col("at")))
    wide = (branches.groupBy("host", "at", "beginning").agg(F.approx_count_distinct("segment").alias("n")).where(F.col("n") > siblings)
            .groupBy("host").agg(F.collect_list(F.struct("at", "beginning")).alias("wide")))
    variable = lambda at: F.coalesce(F.array_contains("wide", F.struct(at.alias("at"), beginning(at).alias("beginning"))), F.lit(False))
    template = F.transform("segments", lambda x, at: F.when(variable(at), "*").otherwise(x))
    return tree.join(wide, "host", "left").withColumn("template", F.concat(F.lit("/"), F.array_join(template, "/"))).drop("segments", "wide")


def branch_shares(templates: DataFrame, share: float, strength: float) -> DataFrame:
    """``template`` and its ``share`` of blocked pages, from ``n`` labels of which ``blocked`` are.

    From the root of the tree on, the share of each branch is smoothed with ``strength`` pages of the
    branch that it grows from. So a template without labels has the share of the branch around it.
    """
    segments = F.split(F.substring("template", 2, 1 << 30), "/")
    beginnings = F.transform(segments, lambda _, at: F.array_join(F.slice(segments, 1, at + 1), "/"))
    branches = templates.select("template", "n", "blocked", F.posexplode(beginnings).alias("at", "branch"))
    counts = branches.groupBy("at", "branch").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    path = branches.select("template", "at", "branch").join(counts, ["at", "branch"]).groupBy("template").agg(
        F.sort_array(F.collect_list(F.struct("at", "n", "blocked"))).alias("path"))
    grown = F.aggregate("path", F.lit(share), lambda prior, x: (x["blocked"] + strength * prior) / (x["n"] + strength))
    return path.select("template", grown.alias("share"))


def merge_similar(groups: list[tuple[float, int, int]], errors: float = 2.0) -> list[tuple[float, float]]:
    """Merge groups of branches (share, labels, blocked ones) as long as two neighbours are similar.

    Two groups are similar if their shares of blocked labels lie within so many standard errors. The
    most similar ones merge first. Returns the largest share in each merged group, and its common share.
    """
    def apart(a: tuple[float, int, int], b: tuple[float, int, int]) -> float:
        if not a[1] or not b[1]:
            return 0.0
        common = (a[2] + b[2]) / (a[1] + b[1])
        error = math.sqrt(common * (1 - common) * (1 / a[1] + 1 / b[1]))
        return abs(a[2] / a[1] - b[2] / b[1]) / error if error else 0.0

    groups = sorted(groups)
    while len(groups) > 1:
        distances = [apart(a, b) for a, b in zip(groups, groups[1:])]
        k = distances.index(min(distances))
        if distances[k] > errors:
            break
        a, b = groups[k:k + 2]
        groups[k:k + 2] = [(b[0], a[1] + b[1], a[2] + b[2])]
    return [(last, blocked / n if n else last) for last, n, blocked in groups]


def judge_urls(pages: DataFrame, rules: dict[str, str], strength: float = 5.0) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``template, blocked_share`` of every row.

    ``rules`` maps rules to ``allow`` or ``block``. Pages that a rule decides are the labels of the
    template tree. Over all hosts, templates with similar shares of blocked pages merge, wherever they
    are in the tree, and take their common share. On each host, a template's own labels are smoothed
    with ``strength`` pages of that share. From one half on, its pages are blocked. Null addresses have
    an empty host and path and are judged as such.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    judged = materialize(path_templates(judged).withColumn("by_rule", by_rule), "urls")

    nodes = judged.groupBy("host", "template").agg(F.count("rule").alias("n"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    templates = nodes.groupBy("template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    total = templates.agg(F.sum("blocked").alias("blocked"), F.sum("n").alias("n")).first()
    share = ((total["blocked"] or 0) + 1) / ((total["n"] or 0) + 2)
    shares = branch_shares(templates, share, strength).withColumn("share", F.round("share", 3))
    alike = templates.join(shares, "template").groupBy("share").agg(F.sum("n"), F.sum("blocked")).collect()  # 1001 rows at most
    merged = merge_similar([tuple(row) for row in alike])
    common = F.coalesce(*(F.when(F.col("share") <= last, F.lit(value)) for last, value in merged), F.lit(share))
    nodes = nodes.join(shares.select("template", common.alias("prior")), "template").select(
        "host", "template", ((F.col("blocked") + strength * F.col("prior")) / (F.col("n") + strength)).alias("blocked_share"))
    learned = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    return judged.join(nodes, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", learned).alias("verdict"), "template", "blocked_share")
