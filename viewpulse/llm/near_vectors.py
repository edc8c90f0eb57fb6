"""Near-duplicate vectors by sorted projection passes.

The signs of a vector's products with random directions, one after the other,
form its sort key.  Similar vectors agree in most signs, so they often stand
near each other once sorted.  Every pass has directions of its own and compares
each vector with a window of neighbours; links from all passes are joined into
groups.  A pass can miss a pair, so their number follows from the size of the
table.  Finally all members of a group are compared, which counts every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.tables import read_table, stage

BITS = 63
BLOCK = 2048
TASK_ROWS = 65_536
SORTED = ["turn", "label", "width", "key", "node"]
ROWS = "turn int, label binary, width int, key bigint, node bigint, vector binary"


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length 1 from packed components; scaled first, so that no square overflows."""
    rows = np.frombuffer(b"".join(vectors), dtype="<f8").reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and packed components of every row; the last are null if it can have no links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            edges = 8 * lists.offsets.to_numpy()
            data = lists.values.to_numpy(zero_copy_only=False).astype("<f8").tobytes()
            packed = [data[a:b] or None for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])

    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    given = F.when(usable, F.col("embedding").cast("array<double>")).otherwise(F.array().cast("array<double>"))
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string").cast("binary").alias("label"), given)
    return rows.mapInArrow(run, "vec_id bigint, label binary, vector binary")


def passes_needed(rows: int, least: float, window: int, miss: float) -> int:
    """Passes after which a pair of similarity ``least`` has been neighbours with a chance of 1 - ``miss``.

    Two vectors stand within a window if they agree in about as many signs as
    it takes to tell windows apart.
    """
    signs = max(1.0, math.log2(max(rows, 1) / window) + 2)
    together = (1 - math.acos(least) / math.pi) ** signs
    return max(1, math.ceil(math.log(miss) / math.log(1 - min(together, 1 - 1e-9))))


def _sort_keys(classes: DataFrame, passes: int) -> DataFrame:
    """Every vector once per pass, with its sort key there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.int64(1) << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for width, rows in batch.groupby("width"):
                unit = _unit(rows["vector"], width)
                for turn in range(passes):
                    directions = np.random.default_rng([turn, width]).standard_normal((width, BITS))
                    yield rows.assign(turn=turn, key=(unit @ directions > 0) @ places)[[*SORTED, "vector"]]

    return classes.select("node", "label", (F.octet_length("vector") / 8).cast("int").alias("width"), "vector").mapInPandas(run, ROWS)


def _joined(rows: pd.DataFrame, least: float, window: int) -> Iterator[pd.DataFrame]:
    """Rows (a, b) that join sorted rows linked within a window; each row is joined to one other at most per window."""
    for (_, _, width), run in rows.groupby(["turn", "label", "width"], sort=False):
        nodes, unit = run["node"].to_numpy(), _unit(run["vector"], width)
        for lo in range(0, max(1, len(run) - window), window):
            near = unit[lo : lo + 2 * window]
            linked = near @ near.T >= least
            np.fill_diagonal(linked, True)
            first = np.arange(len(near))
            if linked.sum() == len(near):
                continue
            while True:
                lower = np.where(linked, first[None, :], len(near)).min(axis=1)
                if (lower == first).all():
                    break
                first = lower
            moved = np.flatnonzero(first != np.arange(len(near)))
            yield pd.DataFrame({"a": nodes[lo + moved], "b": nodes[lo + first[moved]]})


def _neighbour_links(keyed: DataFrame, tasks: int, least: float, window: int) -> DataFrame:
    """Links (a, b) between neighbours in the order of all rows.

    Each task reads a range of that order and hands on the rows at both ends,
    which are compared with those of the next range.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held, head = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if head < window:
                first = batch[: window - head]
                head += len(first)
                yield first.assign(edge=place)
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            yield from _joined(rows, least, window)
            held = rows[-window:]
        if held is not None:
            yield held.assign(edge=place + 1)

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in run(batches):
            yield found.reindex(columns=["a", "b", "edge", *SORTED, "vector"])

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_joined(rows.sort_values(SORTED, kind="stable"), least, window))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    ordered = keyed.repartitionByRange(tasks, *SORTED).sortWithinPartitions(*SORTED)
    found = stage(ordered.mapInPandas(aligned, f"a bigint, b bigint, edge int, {ROWS}"), "neighbours")
    edges = found.where("edge IS NOT NULL").select("edge", *SORTED, "vector")
    return found.where("a IS NOT NULL").select("a", "b").unionByName(edges.groupBy("edge").applyInPandas(lambda rows: across(rows), "a bigint, b bigint"))


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """node and ``others``: the vectors linked with it that are not equal to it.

    ``members`` holds node, component, copies, width and vector.  Groups of up to
    ``BLOCK`` members share tasks; larger ones are compared block by block, and
    only counts leave a task.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, width), group in rows.groupby(["component", "width"], sort=False):
            mine, theirs = group[group["part"] == group["x"]], group[group["part"] == group["y"]]
            if mine.empty or theirs.empty:
                continue
            linked = _unit(mine["vector"], width) @ _unit(theirs["vector"], width).T >= least
            linked &= mine["node"].to_numpy()[:, None] != theirs["node"].to_numpy()[None, :]
            out.append(pd.DataFrame({"node": mine["node"], "others": linked @ theirs["copies"].to_numpy()}))
            if group["x"].iloc[0] != group["y"].iloc[0]:
                out.append(pd.DataFrame({"node": theirs["node"], "others": linked.T @ mine["copies"].to_numpy()}))
        return pd.concat(out) if out else pd.DataFrame({"node": [], "others": []}, dtype="int64")

    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    tasks = max(1, -(-members.count() // TASK_ROWS))
    dealt = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    keyed = paired.select(
        F.when(F.col("parts") > 1, F.col("component")).alias("alone"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("shared"),
        F.least("part", "other").alias("x"),
        F.greatest("part", "other").alias("y"),
        *["part", "component", "width", "node", "copies", "vector"],
    )
    counted = keyed.groupBy("alone", "shared", "x", "y").applyInPandas(compare, "node bigint, others bigint")
    return counted.groupBy("node").agg(F.sum("others").alias("others"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, window: int = 128, miss: float = 0.001) -> DataFrame:
    """vec_id, n_links and component_id (the smallest vec_id reachable over links) of every row.

    Two rows are linked if their labels are equal and the cosine of their
    ``embedding`` is at least ``least``, in double precision.  A vector that is
    null, empty or zero, or holds a null or non-finite component, or whose label
    is null has no links; nor have vectors of different lengths.  Equal vectors
    are compared as one.  A pair that stands alone at exactly the least
    similarity is missed with a chance of ``miss``; within a group no link is
    missed.  Counting takes time with the square of a group's distinct members.
    Repeated vec_ids are rows of their own.
    """
    packed = stage(packed_vectors(vectors).withColumn("digest", F.md5("vector")), "packed-vectors")
    equal = packed.where("digest IS NOT NULL").groupBy("label", "digest").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("vector").alias("vector"))
    classes = stage(equal.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    n = classes.count()
    passes = passes_needed(n, least, window, miss)
    tasks = max(classes.sparkSession.sparkContext.defaultParallelism, -(-n * passes // TASK_ROWS))
    links = _neighbour_links(_sort_keys(classes, passes), tasks, least, window)
    components = stage(connected_components(links), "components")

    width = (F.octet_length("vector") / 8).cast("int").alias("width")
    members = stage(classes.join(components, "node").select("node", "component", "copies", "smallest", width, "vector"), "members")
    lowest = members.groupBy("component").agg(F.min("smallest").alias("lowest"))
    linked = members.join(_count_links(members, least), "node").join(lowest, "component").select("node", "others", "lowest")
    found = classes.join(linked, "node", "left").where("copies > 1 OR lowest IS NOT NULL")
    found = found.select(
        *[F.col(c).alias(f"of_{c}") for c in ("label", "digest")],
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("lowest", "smallest").alias("component_id"),
    )
    same = (F.col("label") == F.col("of_label")) & (F.col("digest") == F.col("of_digest"))
    alone = packed.where("digest IS NULL").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    rest = packed.where("digest IS NOT NULL").join(found, same, "left")
    return alone.unionByName(rest.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding; the one with the smallest id is kept."""
    groups = near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
