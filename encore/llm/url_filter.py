"""URL filtering: list rules first, then a classifier on character n-grams.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained on a small labelled table of URLs that comes with this package (made-up addresses
of wanted and unwanted kinds) or on one that the caller gives.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from importlib import resources

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_COUNT = 1 << 14
NGRAM_SIZES = (3, 4, 5)
REGULARIZATION = 0.005
#: URLs are blocked from this probability.
THRESHOLD = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    site: str


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule], what: str) -> Column:
    """``site`` or ``verdict`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        site, slash, start = rule.site.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(getattr(rule, what))).otherwise(out)
    return out


def grams(text: Column, mark: str) -> Column:
    """All character n-grams of a text, each with a mark for where it comes from."""
    def of_size(n: int) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))

    return F.concat(*[of_size(n) for n in NGRAM_SIZES])


def with_grams(urls: DataFrame, host: Column, path: Column) -> DataFrame:
    # Numbers tell pages apart, not kinds of pages.
    return urls.withColumn("url_grams", F.concat(grams(F.concat(F.lit("."), host, F.lit(".")), "h"), grams(F.regexp_replace(path, "[0-9]+", "0"), "p")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table of this package: ``url`` and ``label`` (allow or block)."""
    with resources.files(__package__).joinpath("url_labels.csv").open(encoding="utf-8") as f:
        rows = [(r["url"], r["label"]) for r in csv.DictReader(f)]
    return spark.createDataFrame(rows, "url string, label string")


def train(labelled: DataFrame) -> PipelineModel:
    """A classifier from rows of ``url`` and ``label`` ("block" or anything else)."""
    rows = labelled.select(F.col("url"), (F.col("label") == "block").cast("double").alias("url_label")).dropna()
    rows = with_grams(rows, host_of(F.col("url")), path_of(F.col("url"))).coalesce(1)
    return Pipeline(stages=[
        HashingTF(numFeatures=FEATURE_COUNT, binary=True, inputCol="url_grams", outputCol="url_features"),
        LogisticRegression(regParam=REGULARIZATION, featuresCol="url_features", labelCol="url_label", probabilityCol="url_probability",
                           predictionCol="url_prediction", rawPredictionCol="url_raw"),
    ]).fit(rows)


def judge(pages: DataFrame, rules: list[Rule], model: PipelineModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The longest fitting rule decides, else the classifier.  Null URLs and those without
    ``://`` have an empty host and path and are judged by the classifier like any other.
    Repeated rows get equal verdicts, an empty table gives no rows, and other columns of
    ``pages`` are not read.
    """
    from pyspark.ml.functions import vector_to_array

    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    host, path = F.col("host"), F.col("path")
    scored = model.transform(with_grams(parts, host, path))
    learned = F.when(vector_to_array("url_probability")[1] >= THRESHOLD, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", matching_rule(host, path, rules, "site").alias("rule"),
                         F.coalesce(matching_rule(host, path, rules, "verdict"), learned).alias("verdict"))
