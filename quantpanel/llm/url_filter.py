"""URL filters: domain rules, and boosted trees for the URLs no rule decides.

A rule names a host, with all its subdomains, and the start of a path; the
longest fitting rule wins.  The URLs that rules decide are the labelled examples
for gradient-boosted trees on lexical features: length, depth, digit ratio,
character entropy, parameter counts, and how often URLs of the same host suffix
are blocked.  The trees then judge all other URLs.

Everything runs as DataFrame expressions and MLlib.  A null url, or one without
``://``, has an empty host and path and is judged by the trees.  With no labelled
URLs, what no rule blocks is allowed.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.store import read, stored

RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
MAX_LABELLED = 20_000   # labelled URLs that the trees are fitted on
TREES, DEPTH, SEED = 20, 4, 42
SUFFIX_PRIOR = 20.0     # pseudo-count that pulls rare suffixes to an even share
FEATURES = ["url_length", "host_labels", "depth", "digit_ratio", "entropy", "n_params", "param_length",
            "suffix_blocked"]


def url_parts(url: Column) -> dict[str, Column]:
    """Host in lower case and path; both are empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return {"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)}


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits ``host`` and ``path``."""
    fitting = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that a URL's characters give, and its host suffix."""
    url, n = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    times = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))).cast("double")
    repeats = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                          lambda total, c: total + F.when(times(c) > 0, times(c) * F.log2(times(c))).otherwise(0.0))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / n,
        "entropy": F.log2(n.cast("double")) - repeats / n,
        "n_params": F.size(F.array_remove(F.split(query, "&"), "")).cast("double"),
        "param_length": F.length(query).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


class UrlModel:
    """Boosted trees with the suffix statistics they were fitted on."""

    def __init__(self, suffixes: DataFrame, trees: GBTClassificationModel | None = None):
        self.suffixes, self.trees = suffixes, trees

    def judge(self, featured: DataFrame) -> DataFrame:
        """Adds ``blocked``: 1.0 where the trees would block the URL."""
        vectors = self.with_suffixes(featured)
        return self.trees.transform(vectors).withColumnRenamed("prediction", "blocked")

    def with_suffixes(self, featured: DataFrame) -> DataFrame:
        # At most one row per labelled URL, of which there are MAX_LABELLED.
        joined = featured.join(F.broadcast(self.suffixes), "suffix", "left").fillna(
            {"suffix_blocked": 0.5})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def fit_url_model(labelled: DataFrame, limit: int = MAX_LABELLED) -> UrlModel | None:
    """Fit on featured URLs with a ``label`` of 1.0 for blocked ones."""
    columns = [c for c in FEATURES if c != "suffix_blocked"]
    sample = stored(labelled.select("suffix", "label", *columns, F.xxhash64("url").alias("order"))
                    .orderBy("order").limit(limit).coalesce(1), "labelled-urls")
    total, blocked = sample.agg(F.count("*"), F.sum("label")).first()
    if not total:
        return None
    # Both verdicts weigh the same in total, however many URLs the rules give each.
    weight = F.when(F.col("label") == 1, total / max(1.0, 2 * blocked)).otherwise(total / max(1.0, 2 * (total - blocked)))
    sample = sample.withColumn("weight", weight)
    suffixes = stored(sample.groupBy("suffix").agg(
        ((F.sum(F.col("label") * F.col("weight")) + SUFFIX_PRIOR / 2) / (F.sum("weight") + SUFFIX_PRIOR))
        .alias("suffix_blocked")).coalesce(1), "url-suffixes")
    model = UrlModel(suffixes)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    model.trees = trees.fit(model.with_suffixes(sample).select("features", "label", "weight"))
    return model


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    urls = pages.select("page_id", "url").withColumns(url_parts(F.col("url"))).withColumn("match", matching_rule(rules))
    featured = lexical_features(urls)
    label = (F.col("match.verdict") == "block").cast("double")
    model = fit_url_model(featured.where("match IS NOT NULL").withColumn("label", label))
    judged = model.judge(featured) if model else featured.withColumn("blocked", F.lit(0.0))
    by_trees = F.when(F.col("blocked") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", by_trees).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page of the folder."""
    return filter_urls(read(spark, data_dir, "pages"))
