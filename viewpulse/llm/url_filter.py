"""URL filter: host and path rules, and gradient-boosted trees for the urls that no rule decides.

The trees see lexical features only (lengths, depth, digits, entropy,
parameters) and how often labelled urls with the same suffix were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import read_table, stage

RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
FEATURES = ("url_chars", "host_chars", "labels", "depth", "digit_share", "hyphens", "entropy", "parameters", "suffix_blocked", "suffix_seen")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule (verdict, host, path) fits its host and all subdomains where the path starts with the rule's.
    """
    cases = [
        F.when(
            ((host == h) | host.endswith(f".{h}")) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the lexical features to a table with ``url``."""
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    # Character entropy from the count of each distinct character.
    entropy = F.expr(
        "aggregate(array_distinct(characters), 0D, (a, c) -> a - "
        "(size(filter(characters, x -> x = c)) / size(characters)) * log2(size(filter(characters, x -> x = c)) / size(characters)))"
    )
    return (
        urls.withColumns(
            {
                "url_chars": F.length(url).cast("double"),
                "host_chars": F.length(host).cast("double"),
                "labels": F.size(F.split(host, r"\.")).cast("double"),
                "depth": F.regexp_count(path, F.lit("/")).cast("double"),
                "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
                "hyphens": F.regexp_count(url, F.lit("-")).cast("double"),
                "parameters": F.regexp_count(url, F.lit("[?&][^=&]*=")).cast("double"),
                "suffix": F.substring_index(host, ".", -1),
                "characters": F.split(url, ""),
            }
        )
        .withColumn("entropy", entropy)
        .drop("characters")
    )


@dataclass
class UrlModel:
    """Trees with the suffix table they were trained with; ``constant`` serves where labels hold one class only."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    constant: bool
    rate: float

    def blocked(self, urls: DataFrame) -> DataFrame:
        """``urls`` (any columns, with ``url``) plus boolean ``blocked``."""
        rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"), F.col("url").cast("string").alias("url"))
        if self.trees is None:
            return rows.select("row.*", F.lit(self.constant).alias("blocked"))
        scored = self.trees.transform(_vectors(_lexical(rows), self.suffixes, self.rate))
        return scored.select("row.*", (F.col("prediction") > 0).alias("blocked"))


def _vectors(lexical: DataFrame, suffixes: DataFrame, rate: float) -> DataFrame:
    """Joins the suffix table, which has at most one row per sampled url, and assembles the features."""
    joined = lexical.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": rate, "suffix_seen": 0.0})
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)


def train_url_model(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """Fit trees on labelled urls (``url`` string, ``blocked`` boolean).

    At most ``sample_rows`` rows are used, chosen by a hash of the url; null labels
    are left out.  With one class only the model always answers that class, and
    without labels it blocks nothing.
    """
    known = labelled.where("blocked IS NOT NULL").select(F.col("url").cast("string"), F.col("blocked").cast("double").alias("label"))
    sample = stage(_lexical(known.orderBy(F.xxhash64("url"), "label").limit(sample_rows)), "url-sample")
    totals = sample.agg(F.avg("label").alias("rate"), F.count_distinct("label").alias("classes")).first()
    rate = totals.rate or 0.0
    # Ten pseudo-rows at the overall rate keep rare suffixes near it.
    suffixes = sample.groupBy("suffix").agg(
        ((F.sum("label") + 10 * rate) / (F.count("*") + 10)).alias("suffix_blocked"), F.count("*").cast("double").alias("suffix_seen")
    )
    suffixes = stage(suffixes, "url-suffixes")
    if totals.classes < 2:
        return UrlModel(None, suffixes, rate > 0.5, rate)
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, seed=1).fit(_vectors(sample, suffixes, rate))
    return UrlModel(grown, suffixes, False, rate)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """page_id, url, host, path, rule and verdict (``allow`` or ``block``) of every page.

    The longest fitting rule decides.  The trees decide the rest; they learn from
    ``labelled`` or, without it, from the urls that rules decide.  A null url has
    empty host and path and is judged by the trees; repeated rows are judged each;
    other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = ruled.select("url", (F.col("match.verdict") == "block").alias("blocked"))
    judged = train_url_model(labelled).blocked(ruled)
    verdict = F.coalesce("match.verdict", F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "url", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the url of every page."""
    return judge_urls(read_table(spark, folder, "pages")).drop("url")
