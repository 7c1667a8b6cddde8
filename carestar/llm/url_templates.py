"""Judge web addresses by rules and by the path templates of their hosts.

Addresses that a rule covers are labelled examples for the others. Per host, a tree of path segments
is grown level by level. A segment keeps a branch of its own only where it is frequent and its share of
blocked examples differs from that of its siblings; all others, ids and slugs among them, merge into
a wildcard branch. The tree grows until no branch can split any more. A template, a way from the root
to a leaf, is rejected if its smoothed share of blocked examples is too high. Where a template has too
few examples, the nearest branch above it that has enough decides, at last its host as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.raw import read_table

#: Verdict, host and path prefix. A rule also holds for the subdomains of its host; the longest rule wins.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Levels that any tree has; it gets more where longer paths can still split.
LEVELS = 3
#: Examples that a branch of its own needs, and by how many standard errors its share must differ.
MIN_EXAMPLES, MIN_ERRORS = 3, 2.0
#: The overall share counts as so many more examples of each template; the highest share allowed.
PRIOR_EXAMPLES, MAX_BLOCKED = 5.0, 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    cases = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, prefix in longest_first
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _own_branches(paths: DataFrame) -> DataFrame:
    """Segments of the current level whose examples differ from those of their siblings."""
    children = paths.groupBy("host", "template", "segment").agg(F.sum("examples").alias("n"), F.sum("blocked").alias("b"))
    parents = paths.groupBy("host", "template").agg(F.sum("examples").alias("all_n"), F.sum("blocked").alias("all_b"))
    others, others_b = F.col("all_n") - F.col("n"), F.col("all_b") - F.col("b")
    share = (F.col("all_b") + 0.5) / (F.col("all_n") + 1)
    error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / F.greatest(others, F.lit(1))))
    differs = F.abs(F.col("b") / F.col("n") - others_b / F.greatest(others, F.lit(1))) > MIN_ERRORS * error
    # Without other examples there is nothing to merge the branch with.
    frequent = children.where((F.col("n") >= MIN_EXAMPLES) & F.col("segment").isNotNull())
    return frequent.join(parents, ["host", "template"]).where(differs | (others == 0)).select("host", "template", "segment", F.lit(True).alias("own"))


def _levels_needed(paths: DataFrame, segments: Column, levels: int) -> int:
    """``levels``, or as many as the deepest segment needs that may get a branch of its own.

    That takes enough examples, on a host whose examples do not all agree.
    """
    mixed = paths.groupBy("host").agg(F.sum("examples").alias("n"), F.sum("blocked").alias("b")).where("b > 0 AND b < n").select("host")
    longer = paths.where((F.col("examples") > 0) & (F.size(segments) > levels)).join(mixed, "host", "left_semi")
    below = longer.select("host", "examples", F.posexplode(segments).alias("level", "segment")).where((F.col("level") >= levels) & (F.col("segment") != ""))
    frequent = below.groupBy("host", "level", "segment").agg(F.sum("examples").alias("n")).where(F.col("n") >= MIN_EXAMPLES)
    return frequent.agg(F.coalesce(F.max("level") + 1, F.lit(levels))).first()[0]


def _with_shares(grown: DataFrame) -> DataFrame:
    """Update ``blocked_share`` of all addresses whose branch has examples enough for a share of its own."""
    branches = grown.groupBy("host", "template").agg(F.sum("examples").alias("n"), F.sum("blocked").alias("b"))
    share = (F.col("b") + PRIOR_EXAMPLES * F.col("overall")) / (F.col("n") + PRIOR_EXAMPLES)
    enough = branches.where(F.col("n") >= MIN_EXAMPLES)
    updated = F.coalesce(share, F.col("blocked_share"))
    return grown.join(enough, ["host", "template"], "left").withColumn("blocked_share", updated).drop("n", "b")


def path_templates(paths: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``template`` and ``blocked_share`` to ``paths`` (``host, path, examples, blocked``, one row per address).

    The templates have at least ``levels`` levels.
    """
    overall = paths.agg(((F.sum("blocked") + 0.5) / (F.sum("examples") + 1)).alias("overall"))
    grown = paths.crossJoin(F.broadcast(overall)).withColumns({"template": F.lit(""), "blocked_share": F.col("overall")})
    grown = _with_shares(grown)
    segments = F.split(F.regexp_replace("path", r"\A/|\.[a-z]+\z|/\z", ""), "/")
    for level in range(_levels_needed(paths, segments, levels)):
        here = grown.withColumn("segment", F.nullif(F.get(segments, F.lit(level)), F.lit("")))
        branch = F.when(F.col("segment").isNull(), "").when(F.col("own"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        joined = here.join(_own_branches(here), ["host", "template", "segment"], "left")
        joined = joined.withColumn("template", F.concat("template", branch)).drop("segment", "own")
        grown = materialize(_with_shares(joined), "templates")
    return grown


def judge_urls(pages: DataFrame, rules: tuple = RULES, levels: int = LEVELS) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, blocked_share`` per row of ``pages`` (``page_id, url``).

    ``verdict`` is that of the longest rule that fits, else the one of the template. Null addresses
    and those without ``://`` have an empty host and path, and are judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = found.select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"))
    paths = labelled.groupBy("host", "path").agg(
        F.count("ruled").alias("examples"), F.count(F.when(F.col("ruled") == "block", 1)).alias("blocked")
    )
    judged = path_templates(materialize(paths, "paths"), levels).select("host", "path", "template", "blocked_share")
    learnt = F.when(F.col("blocked_share") > MAX_BLOCKED, "block").otherwise("allow")
    return labelled.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "template", "blocked_share"
    )


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the addresses of the ``pages`` table."""
    return judge_urls(read_table(spark, source, "pages"))
