"""URL filter: host and path rules first, a trained classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. URL parts, rules, features
and scores are all DataFrame expressions and MLlib stages.

Defined results for odd rows: a null URL or one without ``://`` has an empty
host and path, fits no rule and is judged by the classifier like any other.
Without labelled URLs every other URL is allowed; with labels of one kind only,
that kind is the verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# N-grams that start in one piece of a long text.
PIECE = 256


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the path, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The text after the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or null."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = rule.fits(host, path)
        name = F.when(fits, F.lit(rule.name)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def grams(text: Column, size: int, kind: str) -> Column:
    """The character n-grams of ``text`` between its two end marks.

    A substring is counted off from the start of its text, so long texts are cut into pieces first.
    """
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def starts(of: Column, step: int) -> Column:
        return F.sequence(F.lit(1), F.greatest(F.length(of) - (size - 1), F.lit(1)), F.lit(step))

    pieces = F.transform(starts(marked, PIECE), lambda at: F.substring(marked, at, F.lit(PIECE + size - 1)))
    return F.flatten(F.transform(pieces, lambda piece: F.transform(
        starts(piece, 1), lambda i: F.concat(F.lit(kind), F.substring(piece, i, F.lit(size))))))


def with_grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    found = [grams(F.col(part), n, f"{part} ") for part in ("host", "path") for n in sizes]
    return urls.withColumn("grams", F.concat(*found))


def train(labelled: DataFrame, sizes: tuple[int, ...] = (3, 5), n_features: int = 1 << 16,
          max_rows: int = 20_000) -> PipelineModel | str:
    """Fit the classifier on labelled URLs (columns ``url`` and ``verdict``).

    At most ``max_rows`` distinct URLs are used, those with the smallest
    hashes. Returns the verdict itself when there is at most one kind.
    """
    rows = (labelled.where(F.col("verdict").isin(ALLOW, BLOCK) & F.col("url").isNotNull())
            .groupBy("url").agg(F.max("verdict").alias("verdict"))
            .orderBy(F.xxhash64("url"), "url").limit(max_rows)
            .select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    (F.col("verdict") == BLOCK).cast("double").alias("label")))
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return BLOCK if kinds == [1.0] else ALLOW
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=n_features, binary=True),
              LogisticRegression(maxIter=50, regParam=1e-3)]
    return Pipeline(stages=stages).fit(with_grams(rows, sizes))


def judge(urls: DataFrame, labelled: DataFrame, rules: list[Rule], id_col: str = "page_id",
          url_col: str = "url", sizes: tuple[int, ...] = (3, 5)) -> DataFrame:
    """Host, path, fitting rule and verdict of every URL.

    ``rules`` is a short list kept in the query's expressions; a rule's verdict
    comes before the classifier's.
    """
    url = F.col(url_col)
    parts = urls.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    name, verdict = fitting_rule(rules, F.col("host"), F.col("path"))
    ruled = parts.select("id", "host", "path", name.alias("rule"), verdict.alias("ruled"))
    model = train(labelled, sizes)
    if isinstance(model, str):
        judged = ruled.withColumn("learned", F.lit(model))
    else:
        judged = (model.transform(with_grams(ruled, sizes))
                  .withColumn("learned", F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("ruled", "learned").alias("verdict"))


def labelled_by_rules(urls: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """URLs that a rule decides, as labelled examples for the others."""
    url = F.col(url_col)
    _, verdict = fitting_rule(rules, host_of(url), path_of(url))
    return urls.select(url.alias("url"), verdict.alias("verdict")).where("verdict is not null")
