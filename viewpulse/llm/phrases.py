"""Frequent phrases whose words belong together, counted without loss in counting quotient filters.

A word's id is a hash of language and word, checked to be its own.  The ids of a
phrase are packed side by side and permuted one to one, so that phrases spread
evenly.  The leading bits, the quotient, number a slot of the filter; the slot
keeps the full remainder and a count, so the phrase can be read back.  Every task
fills filters from its texts, and sorted filters of one region are merged across
tasks.

A phrase is no more frequent than its parts.  Words are counted first, then pairs
of frequent words, then triples of frequent pairs.  Tasks know the frequent ones
from a bitmap of fixed size; a wrong bit there costs time only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.hashing import lower_bytes, mix, span_hashes, spans_of
from viewpulse.llm.tables import read_table, stage

LONGEST = 3
BITMAP_BITS = 26
FAN_BITS = 10
REGION_BYTES = 16 << 20  # text whose phrases one merge task holds
FLUSH_WORDS = 1_500_000
PARTS = 32
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
BLANKS = np.isin(np.arange(256), list(b" \t"))
FILTER = "region bigint, slots binary, remainders binary, counts binary"


def _words(texts: list[bytes], languages: list[str], seed: int) -> tuple[np.ndarray, ...]:
    """All words of some texts: bytes of the texts, start and end, id, number of the piece and of the text."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = spans_of(~(BREAKS | BLANKS)[data])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    known = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8, salt=seed.to_bytes(4)).digest()) for name in set(languages)}
    seeds = np.array([known[name] for name in languages], dtype=np.uint64)
    return data, starts, ends, span_hashes(data, starts, ends, seeds[text]), np.cumsum(BREAKS[data])[starts], text


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str]]]:
    """Texts in lower case with their languages, about two megabytes at a time."""
    for batch in batches:
        texts, size, lo = [], 0, 0
        languages = batch.column(0).to_pylist()
        for i, text in enumerate(batch.column(1)):
            texts.append(lower_bytes(text.as_py()))
            size += len(texts[-1])
            if size > 2 << 20 or i == batch.num_rows - 1:
                yield texts, languages[lo : i + 1]
                texts, size, lo = [], 0, i + 1


def _word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """lang, word, id and n of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, languages in _batches(batches):
            data, starts, ends, ids, _, text = _words(texts, languages, seed)
            known, first, counts = np.unique(ids, return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first], ends[first], strict=True)]
            columns = [pa.array([languages[t] for t in text[first]], pa.string()), pa.array(words, pa.binary()), pa.array(known.view(np.int64)), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "id", "n"])

    counted = texts.mapInArrow(run, "lang string, word binary, id bigint, n bigint")
    return counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def permuted(ids: np.ndarray) -> np.ndarray:
    """Phrases (rows of ids) with the first id scrambled by the others; its own inverse."""
    rest = np.zeros(len(ids), dtype=np.uint64)
    for column in ids.T[1:]:
        rest = mix(rest + column)
    return np.column_stack([ids[:, 0] ^ rest, ids[:, 1:]])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    order = np.lexsort(keys.T[::-1])
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1)))[: len(keys)])
    return keys[new], np.add.reduceat(counts[order].astype(np.int64), new) if len(new) else counts[:0].astype(np.int64)


def fill_filter(keys: np.ndarray, counts: np.ndarray, region_bits: int) -> tuple[bytes, bytes, bytes]:
    """Sorted keys of one region as a filter: entries per slot, remainders, counts.

    There are about as many slots as entries.  The number of a slot follows the
    bits of the region and is not stored; what is left of the first id takes as
    few bytes as it needs.
    """
    bits = max(1, len(keys).bit_length())
    rest = 64 - region_bits - bits
    slot = (keys[:, 0] >> np.uint64(rest)) & np.uint64((1 << bits) - 1)
    slots = np.bincount(slot.astype(np.int64), minlength=1 << bits)
    lead = np.ascontiguousarray(keys[:, :1]) & np.uint64((1 << rest) - 1)
    remainders = np.concatenate([lead.view(np.uint8)[:, : -(-rest // 8)], np.ascontiguousarray(keys[:, 1:]).view(np.uint8)], axis=1)
    width = next(w for w in (1, 2, 4, 8) if counts.max(initial=0) < 1 << (8 * w - 1))
    return slots.astype("<u4").tobytes(), remainders.tobytes(), counts.astype(f"<i{width}").tobytes()


def read_filter(region: int, region_bits: int, size: int, slots: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys (of ``size`` ids) and counts that a filter holds."""
    per_slot = np.frombuffer(slots, dtype="<u4")
    n = int(per_slot.sum())
    bits = len(per_slot).bit_length() - 1
    rest = 64 - region_bits - bits
    rows = np.frombuffer(remainders, dtype=np.uint8).reshape(n, -1)
    lead = np.zeros((n, 8), dtype=np.uint8)
    lead[:, : -(-rest // 8)] = rows[:, : -(-rest // 8)]
    top = (np.uint64(region) << np.uint64(bits)) + np.repeat(np.arange(1 << bits, dtype=np.uint64), per_slot)
    first = lead.view("<u8")[:, 0] | (top << np.uint64(rest))
    others = np.ascontiguousarray(rows[:, -(-rest // 8) :]).view("<u8")
    return np.column_stack([first, others]), np.frombuffer(counts, dtype=f"<i{len(counts) // max(1, n) or 1}").astype(np.int64)


def _filters(keys: np.ndarray, counts: np.ndarray, region_bits: int) -> Iterator[tuple]:
    """A filter for every region that has keys."""
    regions = keys[:, 0] >> np.uint64(64 - region_bits)
    edges = np.append(np.flatnonzero(np.concatenate(([True], regions[1:] != regions[:-1]))[: len(regions)]), len(regions))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(regions[a]), *fill_filter(keys[a:b], counts[a:b], region_bits)


def _phrase_counts(texts: DataFrame, seed: int, size: int, frequent: np.ndarray, text_bytes: int, least: int) -> DataFrame:
    """Ids (w0, w1, ...) and count ``n`` of all phrases of ``size`` words found ``least`` times.

    ``frequent`` is the bitmap of words (for pairs) or of pairs.  Filters are
    merged in levels, each of which splits a region in at most 2**FAN_BITS, so
    that the number of filters grows with the text and not with its square.
    """
    bits = max(5, (text_bytes // REGION_BYTES).bit_length())
    levels = [*range(FAN_BITS, bits, FAN_BITS), bits]
    names = ["region", "slots", "remainders", "counts"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate(held)
            found = list(_filters(*_summed(keys, np.ones(len(keys), dtype=np.int64)), levels[0]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*found, strict=True))], names=names)

        for texts, languages in _batches(batches):
            _, _, _, ids, piece, _ = _words(texts, languages, seed)
            n = max(0, len(ids) + 1 - size)
            parts = np.column_stack([ids[i : len(ids) + 1 - size + i] for i in range(size)]) if n else np.empty((0, size), dtype=np.uint64)
            inside = piece[:n] == piece[size - 1 :] if n else np.empty(0, dtype=bool)
            for i in range(2):
                inside &= _in_bitmap(frequent, parts[:, i : i + size - 1])
            held.append(permuted(parts[inside]))
            words += len(ids)
            if words >= FLUSH_WORDS:
                yield from flush()
                held, words = [], 0
        if held:
            yield from flush()

    def merged(rows: pd.DataFrame, region_bits: int) -> tuple[np.ndarray, np.ndarray]:
        found = [read_filter(r.region, region_bits, size, r.slots, r.remainders, r.counts) for r in rows.itertuples()]
        return _summed(np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]))

    def split(before: int, after: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda rows: pd.DataFrame(list(_filters(*merged(rows[names], before), after)), columns=names)

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(rows, levels[-1])
        often = counts >= least
        columns = permuted(keys[often]).view(np.int64).T
        return pd.DataFrame({**{f"w{i}": c for i, c in enumerate(columns)}, "n": counts[often]})

    filters = texts.mapInArrow(scan, FILTER)
    for before, after in zip(levels[:-1], levels[1:], strict=True):
        # A region of a level before the last is too much for one task.
        share = F.pmod(F.xxhash64("counts"), F.lit(1 << (bits - before)))
        filters = filters.withColumn("share", share).groupBy("region", "share").applyInPandas(split(before, after), FILTER)
    return filters.groupBy("region").applyInPandas(counted, ", ".join(f"w{i} bigint" for i in range(size)) + ", n bigint")


def _slots(keys: np.ndarray) -> np.ndarray:
    return (permuted(keys)[:, 0] >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = _slots(keys)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _bitmap(counts: DataFrame, columns: list[str]) -> np.ndarray:
    """2**BITMAP_BITS bits with those of all given words or pairs set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = _slots(np.column_stack([batch[c].to_numpy().view(np.uint64) for c in columns]))
            yield pd.DataFrame({"cell": slot >> 5, "bits": np.int64(1) << (slot & 31)})

    cells = counts.select(*columns).mapInPandas(run, "cell bigint, bits bigint").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (BITMAP_BITS - 5), dtype="<u4")
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint8)


def _score(whole: str, left: Column, right: Column) -> Column:
    """floor(1,000,000 * whole**2 / (left * right)), exact for counts below 10**15."""
    n, left, right = (c.cast("decimal(15,0)") for c in (F.col(whole), left, right))
    return F.call_function("div", n * n * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words of every language, best first.

    A-Z count as a-z.  Texts are split at ``.,;:!?`` and line ends into pieces and
    those at spaces and tabs into words.  A phrase with n occurrences (``a``),
    at least ``least``, is cut into a left part found ``l`` times and a right part
    found ``r`` times; its score is floor(1,000,000 * a * a / (l * r)) for the cut
    that gives the least, the earlier one if equal.  A pair is left out if a triple
    that holds it has at least ``inside_percent`` of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.  Ties
    go to the more frequent phrase, then to the smaller one in byte order.  Rows
    without lang count as ``und``; null and empty texts have no words.
    """
    spark = documents.sparkSession
    texts = documents.where("text IS NOT NULL").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seed = 0
    while True:
        words = stage(_word_counts(texts, seed), "word-counts")
        shared = words.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
        seed += 1
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    often = stage(words.where(F.col("n") >= least).select("id", "lang", F.col("word").cast("string"), F.col("n").alias("f")), "frequent-words")
    pairs = stage(_phrase_counts(texts, seed, 2, _bitmap(often, ["id"]), text_bytes, least), "pair-counts")
    triples = stage(_phrase_counts(texts, seed, 3, _bitmap(pairs, ["w0", "w1"]), text_bytes, least), "triple-counts")

    def word(i: int) -> DataFrame:
        return often.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("f").alias(f"f{i}"), *(["lang"] if i == 0 else []))

    inside = triples.select("w0", "w1", "n").unionByName(triples.select(F.col("w1").alias("w0"), F.col("w2").alias("w1"), "n"))
    longer = inside.groupBy("w0", "w1").agg(F.max("n").alias("longer"))
    alone = pairs.join(longer, ["w0", "w1"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n")))
    two = alone.join(word(0), "w0").join(word(1), "w1").select(
        "lang", F.concat_ws(" ", "word0", "word1").alias("phrase"), F.col("n").alias("a"), F.col("f0").alias("l"), F.col("f1").alias("r"), _score("n", F.col("f0"), F.col("f1")).alias("score")
    )
    left = pairs.withColumnRenamed("n", "left")
    right = pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("n").alias("right"))
    cuts = triples.join(left, ["w0", "w1"]).join(right, ["w1", "w2"]).join(word(0), "w0").join(word(1), "w1").join(word(2), "w2")
    cut = F.least(
        F.struct(_score("n", F.col("f0"), F.col("right")).alias("score"), F.lit(1).alias("k"), F.col("f0").alias("l"), F.col("right").alias("r")),
        F.struct(_score("n", F.col("left"), F.col("f2")).alias("score"), F.lit(2).alias("k"), F.col("left").alias("l"), F.col("f2").alias("r")),
    )
    three = cuts.select("lang", F.concat_ws(" ", "word0", "word1", "word2").alias("phrase"), F.col("n").alias("a"), cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    # The best of each of many parts come first, so that no task orders all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    leading = two.unionByName(three).withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of every language in the documents table."""
    return collocations(read_table(spark, folder, "documents"))
