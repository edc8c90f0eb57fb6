"""Near-duplicate documents by SetSketch registers.

A document's set of word shingles is summarised by registers: the smallest of
many exponential hash values, kept as an exponent of a base close to 1.
Registers of a union are the larger ones of both, and equal registers show
similar sets.  Documents that agree in a band of registers are candidates; the
likelihood of all their registers together estimates the similarity, and full
sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.hashing import shingle_hashes, word_hashes
from viewpulse.llm.tables import read_table, stage

BAND, BANDS = 5, 24
REGISTERS = BAND * BANDS
SHINGLE = 5
MEMBERS = 512
# Registers are exponents of BASE; RATE and LIMIT make them cover sets of 1 to 10**18 elements.
BASE, RATE, LIMIT = 1.001, 20.0, 65_534
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers_of(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for lo in range(0, len(elements), 2048):
        np.minimum(smallest, (elements[None, lo : lo + 2048] * _FACTORS[:, None]).min(axis=1), out=smallest)
    exponential = -np.log1p(-np.minimum((smallest.astype(float) + 1) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT + 1).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, from rows of registers and the sizes of both sets."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    p, q = exceeds(u - v * similarity), exceeds(v - u * similarity)
    likelihood = more * np.log(p) + less * np.log(q) + (a.shape[1] - more - less) * np.log(np.clip(1 - p - q, 1e-12, 1))
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the set) and registers; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers = [], [], []
            for text in batch.column(1):
                elements = shingle_hashes(word_hashes(text.as_py() or ""), SHINGLE)
                sizes.append(len(elements))
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if len(elements) else None)
                registers.append(registers_of(elements).tobytes() if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "registers"],
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, registers binary")


def _shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id and ``elements``, the sorted shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                sets = [shingle_hashes(word_hashes(text.as_py() or ""), SHINGLE).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["doc_id", "elements"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, elements binary")


def _likely(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose registers make a similarity of at least ``least`` likely."""

    @F.pandas_udf("double")
    def estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        def rows(column: pd.Series) -> np.ndarray:
            return np.frombuffer(b"".join(column), dtype="<u2").reshape(len(column), -1)

        parts = [slice(lo, lo + 2000) for lo in range(0, len(a), 2000)]
        found = [estimated_similarity(rows(a[s]), rows(b[s]), size_a[s].to_numpy(float), size_b[s].to_numpy(float)) for s in parts]
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc").alias(name), F.col("registers").alias(f"r{name}"), F.col("n_shingles").alias(f"n{name}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.where(estimate("ra", "rb", "na", "nb") >= least).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with 100 * intersection >= percent * union of their full sets."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
            both = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    one = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("ea"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("eb"))
    return pairs.join(one, "a").join(two, "b").where(similar("ea", "eb")).select("a", "b")


def _links_within(members: DataFrame, percent: int) -> DataFrame:
    """Links between members (band, doc, component, elements) of one band that are in different components.

    A band is compared in blocks of at most about ``MEMBERS`` by ``MEMBERS``, each a task's
    matrix product of shingle incidences, so only links leave the task.
    """

    def incidence(members: pd.DataFrame, columns: np.ndarray) -> np.ndarray:
        out = np.zeros((len(members), len(columns)), dtype=np.float32)
        for i, elements in enumerate(members["elements"]):
            values = np.frombuffer(elements, dtype=np.uint64)
            at = np.searchsorted(columns, values)
            inside = at < len(columns)
            out[i, at[inside][columns[at[inside]] == values[inside]]] = 1
        return out

    def compare(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        left, right = members[members["part"] == key[1]], members[members["part"] == key[2]]
        values, times = np.unique(np.frombuffer(b"".join(members["elements"]), dtype=np.uint64), return_counts=True)
        values = values[times > 1]
        both = np.zeros((len(left), len(right)))
        for lo in range(0, len(values), 4096):
            columns = values[lo : lo + 4096]
            both += incidence(left, columns) @ incidence(right, columns).T
        sizes = [part["elements"].str.len().to_numpy() // 8 for part in (left, right)]
        similar = 100 * both >= percent * (sizes[0][:, None] + sizes[1][None, :] - both)
        similar &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]
        a, b = np.nonzero(similar)
        return pd.DataFrame({"a": left["doc"].to_numpy()[a], "b": right["doc"].to_numpy()[b]})

    parts = members.groupBy("band").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("parts"))
    dealt = members.join(parts, "band").withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = dealt.select("band", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "doc", "component", "elements")
    return keyed.groupBy("band", "x", "y").applyInPandas(compare, "a bigint, b bigint").distinct()


def near_duplicate_groups(documents: DataFrame, percent: int = 85, slack: float = 0.2) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Documents with equal sets are
    handled as one.  Within a group that shares a band, members are first
    compared with the one that shares most bands, which joins copies of one text
    without forming all pairs; members still in different components are then
    compared with each other in blocks.  Null and empty texts have no shingles
    and no links.
    """
    sketches = stage(sketch_documents(documents), "sketches")
    classes = stage(
        sketches.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")),
        "distinct-sets",
    )
    width = 2 * BAND
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])
    bands = classes.select("doc", F.explode(keys).alias("band"))
    several = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(bands.join(several, "band"), "shared-bands")
    # The text that others were copied from agrees with more of them than they do with each other.
    standing = stage(shared.groupBy("doc").agg(F.sum("n").alias("standing")), "standing")
    sets = stage(_shingle_sets(documents.select("doc_id", "text").join(standing.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi")), "shingle-sets")

    centres = shared.join(standing, "doc").groupBy("band").agg(F.max(F.struct("standing", "doc")).alias("centre"))
    pairs = shared.join(centres, "band").where("doc != centre.doc").select(F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b"))
    links = stage(_confirmed(_likely(pairs.distinct(), classes, percent / 100 - slack), sets, percent), "centre-links")
    components = stage(connected_components(links), "components").withColumnRenamed("component", "known")

    rows = shared.join(components, F.col("doc") == F.col("node"), "left").select("band", "doc", F.coalesce("known", "doc").alias("component"))
    # Bands of two have been compared already.
    unsettled = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
    members = rows.join(unsettled.where("low != high AND n > 2").select("band"), "band").join(sets, F.col("doc") == F.col("doc_id"))
    more = stage(_links_within(members, percent), "member-links")
    if not more.isEmpty():
        components = stage(connected_components(links.unionByName(more)), "components").withColumnRenamed("component", "known")

    of_set = classes.join(components, classes.doc == components.node, "left").select("set_key", F.coalesce("known", "doc").alias("found"))
    return sketches.join(of_set, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; the one with the smallest id is kept."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
