"""Removal of passages that repeat an earlier one, byte for byte.

Every window of ``length`` bytes is represented by the smallest hash among its
seeds, so equal windows have equal seeds wherever they stand.  A run of windows
with one seed is a region.  Of equal regions only the first needs another look;
regions that share a seed but differ are compared by a suffix array: the
Burrows-Wheeler transform extends intervals of common prefixes backwards, one
byte at a time and breadth first, and stops at ``length``.  It starts from the
longest prefixes that sorting the suffixes has compared on its way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.hashing import joined_hashes, span_hashes, window_hashes
from viewpulse.llm.tables import read_table, stage

SEED = 40
TEXTS = 16  # cut into regions at once; more leave the processor's cache
BLOCK_BYTES = 512 << 10  # compared at once; more leave the processor's cache
# A seed with more differing regions than this is compared by window hashes, which any number of tasks can share.
CROWD = 13_107
SPANS = "doc_id bigint, start int, stop int"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    out = values
    while 2 * done <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    return np.minimum(out[: len(out) - (width - done)], out[width - done :]) if done < width else out


def regions_of(texts: list[bytes], length: int, contents: bool = True) -> tuple[np.ndarray, ...]:
    """Every region of texts of at least ``length`` bytes: seed, whether the seed recurs in it, text, first window, windows, content hash.

    Content hashes take much of the time and are left out on request.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    width = min(SEED, length)
    seeds = window_hashes(data, width)
    reach = length + 1 - width
    lowest = _sliding_minimum(seeds, reach)
    # Windows that reach into the next text make regions of their own, which are left out.
    new = np.concatenate(([True], lowest[1:] != lowest[:-1]))
    new[base] = True
    new[(base + sizes + 1 - length)[:-1]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(base, starts, side="right") - 1
    stops = np.append(starts[1:], len(lowest))
    # Seeds in the first window, and those that enter with a later one.
    entering = (seeds[reach - 1 :] == lowest).astype(np.int64)
    later = np.add.reduceat(entering, starts) - entering[starts]
    within = starts + length <= (base + sizes)[text]
    starts, stops, text, later = starts[within], stops[within], text[within], later[within]
    times = later + (np.lib.stride_tricks.sliding_window_view(seeds, reach)[starts] == lowest[starts, None]).sum(axis=1)
    regions = lowest[starts], times > 1, text, starts - base[text], stops - starts
    return (*regions, joined_hashes(data, seeds, width, starts, stops + (length - 1))) if contents else regions


def suffix_ranks(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank of every suffix by at least its first ``depth`` bytes, all ranks different.

    Also numbers that are equal for suffixes with the same first bytes, and how many bytes these are: at most ``depth``.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(7):
        key = (key << np.uint64(9)) | (padded[i : i + len(data)] + np.uint64(1)) * (np.arange(len(data)) + i < len(data))
    known, alike, shared = 7, data, 1
    while True:
        order = np.argsort(key)
        rank = np.empty(len(data), dtype=np.int64)
        if known >= depth:
            rank[order] = np.arange(len(data))
            return rank, alike, shared
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        alike, shared = rank, known
        key = rank << 32
        key[: len(data) - known] |= rank[known:] if known < len(data) else 0
        known *= 2


def repeated_windows(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows (start positions in ``data``) whose ``length`` bytes occur at another of the given starts, with a group number.

    Intervals of suffixes with a common prefix start from the last bytes of each
    window and are extended backwards; an interval left with one suffix is dropped.
    """
    rank, alike, shared = suffix_ranks(data, length)
    suffix = np.empty_like(rank)
    suffix[rank] = np.arange(len(data))
    before = data[suffix - 1]  # the transform; position 0 is never extended
    back = rank[suffix - 1]

    def several(at: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new = np.concatenate(([True], label[1:] != label[:-1]))[: len(at)]
        kept = ~(new & np.append(new[1:], True)[: len(at)])
        return at[kept], np.cumsum(new)[kept]

    at = np.sort(rank[windows + length - shared])
    at, group = several(at, alike[suffix[at]])
    of = np.zeros(len(data), dtype=np.int64)
    alive = np.zeros(len(data), dtype=bool)
    for _ in range(length - shared):
        if not len(at):
            break
        to = back[at]
        of[to] = group * 256 + before[at]
        alive[to] = True
        at = np.flatnonzero(alive)
        alive[at] = False
        at, group = several(at, of[at])
    return suffix[at], group


def _repeats_in_block(texts: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans (doc_id, start, stop) of the regions' windows that also stand earlier in one of them."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    counts = sizes + 1 - length
    region = np.repeat(np.arange(len(texts)), counts)
    windows = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts) + base[region]
    found, group = repeated_windows(data, windows, length)
    region = np.searchsorted(base, found, side="right") - 1
    doc, at = doc_ids[region], starts[region] + found - base[region]
    order = np.lexsort((at, doc, group))
    doc, at, group = doc[order], at[order], group[order]
    # All but the smallest position of each group repeat an earlier one; equal positions are one.
    head = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
    lead = np.flatnonzero(head)[np.cumsum(head) - 1] if len(group) else np.empty(0, dtype=np.int64)
    return _joined_spans(doc, at, length, (doc != doc[lead]) | (at != at[lead]))


def _joined_spans(doc: np.ndarray, at: np.ndarray, length: int, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
    doc, at = doc[chosen], at[chosen]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)))[: len(doc)]
    last = np.append(new[1:], True)[: len(doc)]
    return doc[new], at[new], at[last] + length


def _spans_batch(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["doc_id", "start", "stop"])


def _regions(texts: DataFrame, length: int, contents: bool) -> DataFrame:
    """All regions of all texts, see ``regions_of``; without contents only their seeds and whether these recur."""
    kept = {"seed": "bigint", "recurs": "boolean"} | ({"start": "int", "windows": "int", "content": "bigint", "doc_id": "bigint"} if contents else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            long = batch.filter(pc.greater_equal(pc.binary_length(batch.column(1)), length))
            for lo in range(0, long.num_rows, TEXTS):
                part = long.slice(lo, TEXTS)
                seed, recurs, text, *rest = regions_of(part.column(1).to_pylist(), length, contents)
                columns = [pa.array(seed.view(np.int64)), pa.array(recurs)]
                if contents:
                    start, windows, content = rest
                    columns += [pa.array(start, pa.int32()), pa.array(windows, pa.int32()), pa.array(content.view(np.int64)), part.column(0).take(pa.array(text))]
                yield pa.RecordBatch.from_arrays(columns, names=list(kept))

    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in kept.items()))


def repeated_spans(texts: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, start, stop of bytes covered by a ``length``-byte string that also starts earlier; spans may overlap.

    ``texts`` holds doc_id and ``text`` (binary).
    """
    position = F.struct("doc_id", "start")
    # A seed that recurs within its region may repeat there too.
    kinds_of = F.sum(F.when(F.col("recurs"), 2).otherwise(1)).alias("n")
    several = _regions(texts, length, contents=False).groupBy("seed").agg(kinds_of).where("n > 1").select("seed")
    regions = stage(_regions(texts, length, contents=True).join(several, "seed"), "shared-regions")
    firsts = regions.groupBy("seed", "content").agg(F.min(position).alias("first"), F.first("windows").alias("windows"), F.first("recurs").alias("recurs"), F.count("*").alias("n"))
    firsts = stage(firsts, "distinct-regions")
    copied = regions.join(firsts.where("n > 1").select("seed", "content", "first"), ["seed", "content"]).where(position != F.col("first"))
    copied = copied.select("doc_id", "start", (F.col("start") + F.col("windows") + (length - 1)).cast("int").alias("stop"))

    kinds = firsts.groupBy("seed").agg(kinds_of).where("n > 1").withColumnRenamed("n", "kinds")
    differing = firsts.drop("n").join(kinds, "seed").select(
        F.col("first.doc_id").alias("owner"), F.struct("seed", F.col("first.start").alias("start"), "windows", (F.col("kinds") > CROWD).alias("crowded")).alias("region")
    )
    # A document has no more regions than bytes, so its list is bounded by its text.
    per_document = differing.groupBy("owner").agg(F.collect_list("region").alias("regions"))
    cut = stage(_cut_regions(texts.join(per_document, F.col("doc_id") == F.col("owner")).select("doc_id", "text", "regions"), length), "region-texts")

    crowded = cut.where("text IS NULL").select(F.col("seed").alias("window"), "doc_id", "start")
    leading = crowded.groupBy("window").agg(F.min(position).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    crowded = crowded.join(leading, "window").where(position != F.col("first"))
    crowded = crowded.select("doc_id", "start", (F.col("start") + length).cast("int").alias("stop"))
    return copied.unionByName(_compare_regions(cut.where("text IS NOT NULL"), length)).unionByName(crowded)


def _cut_regions(documents: DataFrame, length: int) -> DataFrame:
    """Texts of the listed regions; a crowded region gives one row per window, with its hash as seed and no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["seed", "doc_id", "start", "text"]
        for batch in batches:
            for doc_id, text, regions in zip(*batch.columns, strict=True):
                doc_id, text, flat = doc_id.as_py(), text.as_py(), regions.values.flatten()
                seed, start, windows, crowded = (c.to_numpy(zero_copy_only=False) for c in flat)
                plain = ~crowded
                pieces = [text[a : a + n + length - 1] for a, n in zip(start[plain].tolist(), windows[plain].tolist(), strict=True)]
                n = len(pieces)
                yield pa.RecordBatch.from_arrays([pa.array(seed[plain]), pa.array([doc_id] * n, pa.int64()), pa.array(start[plain], pa.int32()), pa.array(pieces, pa.binary())], names=names)
                if crowded.any():
                    at = np.concatenate([np.arange(a, a + n) for a, n in zip(start[crowded], windows[crowded], strict=True)])
                    hashes = span_hashes(np.frombuffer(text, dtype=np.uint8), at, at + length).view(np.int64)
                    n = len(at)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array([doc_id] * n, pa.int64()), pa.array(at, pa.int32()), pa.nulls(n, pa.binary())], names=names)

    return documents.mapInArrow(run, "seed bigint, doc_id bigint, start int, text binary")


def _compare_regions(regions: DataFrame, length: int) -> DataFrame:
    """Spans of windows that repeat an earlier one within the regions of their seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, doc_ids, starts, held, last = [], [], [], 0, None
        for batch in batches:
            for seed, doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held >= BLOCK_BYTES and seed != last:
                    yield _spans_batch(*_repeats_in_block(texts, np.array(doc_ids), np.array(starts), length))
                    texts, doc_ids, starts, held = [], [], [], 0
                texts.append(text)
                doc_ids.append(doc_id)
                starts.append(start)
                held, last = held + len(text), seed
        if texts:
            yield _spans_batch(*_repeats_in_block(texts, np.array(doc_ids), np.array(starts), length))

    return regions.repartition("seed").sortWithinPartitions("seed").mapInArrow(run, SPANS)


def cut_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left of every text.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller doc_id, or further up in its own.
    Strings are judged on the input and never cross documents.  Null texts are
    empty, rows without doc_id come back whole, and repeated rows of one document
    are cut alike.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts.where("doc_id IS NOT NULL"), length)
    # Joined spans are bounded by a document's own length.
    per_document = spans.distinct().groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text, out, at, cut, n = text.as_py(), [], 0, 0, 0
                if spans.is_valid:
                    edges = np.stack([c.to_numpy() for c in spans.values.flatten()])
                    stop = -1
                    for a, b in edges[:, np.argsort(edges[0], kind="stable")].T.tolist():
                        a, b = min(a, len(text)), min(b, len(text))
                        if a > stop:
                            out.append(text[at:a])
                            n += a < b
                        at = stop = max(stop, b)
                    cut = len(text) - sum(map(len, out)) - len(text[at:])
                out.append(text[at:])
                sizes.append(len(text))
                removed.append(cut)
                counts.append(n)
                kept.append(b"".join(out))
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, counts)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(per_document, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    left = cut_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
