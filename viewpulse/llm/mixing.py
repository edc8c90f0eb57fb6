"""Document rates that bring a corpus to target token weights per domain.

A classifier trained on the labels table gives every document a share in each
domain.  Rates say how often each document should appear; they are at least 0,
bounded so that a scarce domain is not repeated without end, and make the
expected tokens of every domain match its target in the least squares sense.  A
document's rate follows from its own shares and one multiplier per domain, so
nothing but a few sums per step reaches the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import SPACE, read_table, stage

DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.95, "poor": 0.045, "toxic": 0.005}
# Weight of rates near 1 against gaps to the targets, and the steps tried along a direction.
NEARNESS = 1e-5
STRIDES = 4.0 ** -np.arange(8)
log = logging.getLogger(__name__)


def labelled_domain(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Index in DOMAINS of a labelled document, null where its labels are."""
    return F.when(F.col(toxic) == 1, 2).when(F.col(quality) == 0, 1).when(F.col(quality) == 1, 0)


def _words(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, and the distinct words without regard to upper case in ``words``.

    Two extra words mark texts with many capitals or symbols, which tell poor text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.lower(text), SPACE), "")
    shouting = F.regexp_count(text, F.lit(r"\p{Lu}")) * 4 > F.length(text)
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) * 50 > F.length(text)
    marks = F.array_compact(F.array(F.when(shouting, F.lit(" upper")), F.when(symbols, F.lit(" symbols"))))
    listed = documents.select("doc_id", words.alias("words"), marks.alias("marks"))
    return listed.select("doc_id", F.size("words").cast("double").alias("n_words"), F.concat(F.array_distinct("words"), "marks").alias("words"))


def domain_shares(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, features: int = 1 << 16) -> DataFrame:
    """doc_id, n_words and ``shares``, the probability of each domain, for every document.

    The classifier learns from at most ``sample_rows`` labelled documents, chosen
    by a hash of doc_id.  If labels name one domain only, every document lies in
    it; without labels all lie in the first.
    """
    known = labels.select(F.col("doc_id").alias("of"), labelled_domain().cast("double").alias("label")).where("label IS NOT NULL")
    known = known.orderBy(F.xxhash64("of"), "label").limit(sample_rows)
    sample = stage(_words(documents.join(F.broadcast(known), F.col("doc_id") == F.col("of")).select("doc_id", "text")).join(F.broadcast(known), F.col("doc_id") == F.col("of")), "labelled-words")
    domains = [r.label for r in sample.select("label").distinct().collect()]
    if len(domains) < 2:
        only = int(domains[0]) if domains else 0
        return _words(documents).select("doc_id", "n_words", F.array(*[F.lit(float(i == only)) for i in range(len(DOMAINS))]).alias("shares"))
    steps = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="counts", maxIter=30, regParam=1e-3, family="multinomial"),
    ]
    fitted = Pipeline(stages=steps).fit(sample)
    # Domains that no label names have no probability.  "found" is named once only, as the plan scores a text anew for every use.
    shares = F.slice(F.concat("found", F.array_repeat(F.lit(0.0), len(DOMAINS))), 1, len(DOMAINS))
    return fitted.transform(_words(documents)).withColumn("found", vector_to_array("probability")).select("doc_id", "n_words", shares.alias("shares"))


def _sums_at(shares: DataFrame, multipliers: np.ndarray, most: float) -> np.ndarray:
    """Per row of multipliers: all words, the dual's value, each domain's words, and the overlap of domains in documents within bounds."""
    size = len(DOMAINS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(multipliers), 2 + size + size * size))
        for batch in batches:
            words, share = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, size)
            for i, along in enumerate(multipliers @ share.T):
                rate = np.clip(1 + along, 0, most)
                inside = words * ((rate > 0) & (rate < most))
                value = words @ (rate * along - (rate - 1) ** 2 / 2)
                sums[i] += np.concatenate(([words.sum(), value], (rate * words) @ share, ((share * inside[:, None]).T @ share).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    rows = shares.select("n_words", "shares").mapInArrow(run, "sums binary").collect()
    return sum((np.frombuffer(r.sums).reshape(len(multipliers), -1) for r in rows), np.zeros((len(multipliers), 2 + size + size * size)))


def fit_rates(shares: DataFrame, targets: dict[str, float], most: float = 4.0, steps: int = 100, tolerance: float = 1e-3) -> DataFrame:
    """Adds ``rate``, from 0 to ``most``, to a stored table with ``n_words`` and ``shares``.

    ``targets`` gives each domain's share of all words; the total stays as it is
    where the targets can be reached.  Of all rates that reach them, those nearest
    to 1 are taken; where none do, those with the least squared gaps, each weighed
    by its own target.  Newton steps on the dual problem stop when every domain is
    within ``tolerance`` of its target, or of the best that the bounds allow.
    Domains that stay over 1% off their target are logged with the share reached.
    """
    size = len(DOMAINS)
    multipliers = np.zeros(size)
    here = _sums_at(shares, multipliers[None], most)[0]
    total = here[0]
    if total:
        wanted = np.array([targets.get(d, 0.0) for d in DOMAINS]) * total
        scale = np.maximum(wanted, 1e-3 * total)
        pull = NEARNESS * scale

        def value(at: np.ndarray, sums: np.ndarray) -> float:
            return at @ wanted - sums[1] - at @ (pull * at) / 2

        for _ in range(steps):
            slope = wanted - here[2 : 2 + size] - pull * multipliers
            if np.abs(slope / scale).max() <= tolerance:
                break
            direction = np.linalg.solve(here[2 + size :].reshape(size, size) + np.diag(pull), slope)
            tried = multipliers + STRIDES[:, None] * direction
            found = _sums_at(shares, tried, most)
            values = [value(*x) for x in zip(tried, found, strict=True)]
            best = int(np.argmax(values))
            if values[best] <= value(multipliers, here):
                break
            multipliers, here = tried[best], found[best]
        for domain, reached, target, unit in zip(DOMAINS, here[2 : 2 + size], wanted, scale, strict=True):
            if abs(reached - target) > 0.01 * unit:
                log.warning("rates of at most %g bring %s to %.4f of all words, target %.4f", most, domain, reached / total, target / total)
    rate = sum((F.lit(float(m)) * F.get("shares", F.lit(i)) for i, m in enumerate(multipliers)), F.lit(1.0))
    return shares.withColumn("rate", F.least(F.lit(float(most)), F.greatest(F.lit(0.0), rate)))


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_words, shares, rate and ``copies`` of every document.

    ``copies`` is the rate rounded up or down by a hash of doc_id, with the
    rate's fraction as the chance, so it is the same in every run.  Null texts
    have no words and do not affect the fit; repeated rows count each.
    """
    rated = fit_rates(stage(domain_shares(documents, labels), "domain-shares"), targets or TARGETS)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1e6
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear to meet the target weights."""
    rates = mixing_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rates.select("doc_id", "n_words", *[F.get("shares", F.lit(i)).alias(d) for i, d in enumerate(DOMAINS)], "rate", "copies")
