"""URL verdicts: rules on hosts and paths first, gradient-boosted trees for the rest.

The trees see lexical features only: lengths, depth, digit ratio, entropy,
counts of parameters and marks, and how often URLs with the same host suffix were
blocked among the labelled ones.  Everything runs as Spark expressions and Spark
ML.  ``MAX_LABELLED`` bounds the labelled URLs that the trees learn from, and
with them the suffix table that is broadcast.

Defined results: a null URL or one without ``://`` has an empty host and path and
is judged by the trees; with no labelled URLs, or one verdict only, that verdict
(``allow`` if there is none) goes to all URLs without a rule; repeated rows are judged each.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MAX_LABELLED = 50_000
_STEPS = 1 << 30

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, lower-cased, and the path up to ``?`` or ``#``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), *_LOWER), F.regexp_extract(url, _PARTS, 2)


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, else null.

    A rule ``host/path`` fits its host and all subdomains where the URL's path starts with the rule's.
    """
    rule = verdict = None
    for name in sorted(rules, key=len, reverse=True):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule = (F if rule is None else rule).when(fits, F.lit(name))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(rules[name]))
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers read off the URL's text."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda marks: F.length(F.regexp_replace(url, f"[^{marks}]", ""))
    share = lambda char: (F.length(url) - F.length(F.replace(url, char, F.lit("")))) / size
    characters = F.array_distinct(F.filter(F.split(url, ""), lambda char: char != ""))
    return {
        "length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "depth": F.length(F.regexp_replace("path", "[^/]", "")),
        "host_depth": F.length(F.regexp_replace("host", "[^.]", "")),
        "digit_ratio": count("0-9") / size,
        "parameters": count("=&"),
        "marks": count("%_~+-"),
        "entropy": F.aggregate(characters, F.lit(0.0), lambda total, char: total - share(char) * F.log2(share(char))),
    }


def judge(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of each URL; URLs that a rule fits are the trees' labelled samples."""
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(rules)
    rows = (
        pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumns({"rule": rule, "ruled": verdict, "suffix": F.substring_index("host", ".", -1)})
        .withColumns(lexical_features(F.col("url")))
    )
    known = rows.where(F.col("ruled").isNotNull())
    verdicts = {row["ruled"]: row["count"] for row in known.groupBy("ruled").count().collect()}
    columns = ["page_id", "host", "path", "rule"]
    if len(verdicts) < 2:
        return rows.select(*columns, F.coalesce("ruled", F.lit(next(iter(verdicts), ALLOW))).alias("verdict"))
    share = min(1.0, MAX_LABELLED / sum(verdicts.values()))
    sample = known.where(F.pmod(F.xxhash64("url"), F.lit(_STEPS)) < int(share * _STEPS)).withColumn("label", (F.col("ruled") == BLOCK).cast("double"))
    blocked = sample.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias("suffix_blocked"))
    names = [*lexical_features(F.col("url")), "suffix_blocked"]
    usual = verdicts[BLOCK] / sum(verdicts.values())
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    vectors = lambda part: assemble.transform(part.join(F.broadcast(blocked), "suffix", "left").fillna(usual, ["suffix_blocked"]))
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(vectors(sample).select("features", "label"))
    judged = trees.transform(vectors(rows))
    by_trees = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select(*columns, F.coalesce("ruled", by_trees).alias("verdict"))
