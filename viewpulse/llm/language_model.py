"""Scores of texts under a hierarchical Pitman-Yor language model.

A restaurant for each word before seats the words that follow it; all of them
share a parent restaurant of single words, whose base is uniform.  Seating is
sampled by Gibbs sweeps: every sweep seats the customers of each pair of words
anew, given the table totals of the sweep before.  Probabilities are averaged
over the last sweeps.

Texts are read once, in parts.  A part lists its distinct pairs for the buckets
that hold them and gets their probabilities back in the same order, so what is
exchanged grows with distinct pairs, not with tokens, and a common pair is one
entry of a part.  Buckets form a grid, by context down and by word across: no
common word or context fills one, and each meets only a row or column of them.
A bucket is one group of rows in Spark, and their number grows with the text.
Totals of words and contexts are summed in buckets of their own, which answer
those that asked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.hashing import batch_word_hashes
from viewpulse.llm.tables import Relay, free_shuffles_early, read_table, restart_stalled_workers, stage

DISCOUNT, STRENGTH = 0.7, 1.0
END = np.uint64(0x5DEECE66D5DEEC00)  # of a text; also what the first word of a text follows
BUCKET_BYTES = 16 << 20
PART_BYTES = 8 << 20
WORDS, CONTEXTS, TABLES, PROBABILITY = range(4)  # what a message is about
PAIRS = "words binary, contexts binary, followers binary, word_at binary, counts binary"
OWNERS = "part bigint, doc_ids binary, times binary, owners binary"
LISTS = "parts binary, sizes binary, steps binary"
MESSAGES = "home int, bucket int, about int, ids binary, numbers binary"
REPLIES = "bucket int, about int, home int, numbers binary, tokens bigint, served bigint, parents bigint, words bigint"
SCORES = "part bigint, bucket int, seen binary, probability binary"


def _bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted keys."""
    lowest = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, lowest), len(keys))


def _hashes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint64)


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Integers from 0 with all their first bytes, then all second ones, as far as any is used: most are small, and runs of zeros compress to nothing."""
    used = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([used]) + np.ascontiguousarray(numbers, dtype="<i8").reshape(-1, 1).view(np.uint8).T[:used].tobytes()


def _unpacked(parts: Iterable[bytes]) -> np.ndarray:
    out = [np.empty(0, dtype="<i8")]
    for part in parts:
        planes = np.frombuffer(part, dtype=np.uint8, offset=1).reshape(part[0], -1)
        numbers = np.zeros((planes.shape[1], 8), dtype=np.uint8)
        numbers[:, : part[0]] = planes.T
        out.append(numbers.view("<i8")[:, 0])
    return np.concatenate(out)


class Pairs(NamedTuple):
    """The pairs of one bucket, by context: its words and contexts once each, and which of them and how many a pair has."""

    words: np.ndarray
    contexts: np.ndarray
    word_at: np.ndarray
    context_at: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, row) -> Pairs:
        followers, word_at, counts = (_unpacked([c]) for c in (row.followers, row.word_at, row.counts))
        return cls(_hashes(row.words), _hashes(row.contexts), word_at, np.repeat(np.arange(len(followers)), followers), counts)


class Totals(NamedTuple):
    """Training tokens; customers, tables and distinct words of the parent restaurant."""

    tokens: int
    served: int
    parents: int
    words: int

    def new_word(self) -> float:
        """Weight of a new table for any one word in the parent restaurant."""
        return (STRENGTH + DISCOUNT * self.parents) / (self.words + 1)


def seat(customers: np.ndarray, new_table: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish when its customers sit down one after the other.

    ``new_table`` weighs a new table against the seats taken.  Beyond 64 customers
    they come in groups of a sixteenth of those seated, with one chance each.
    """
    tables = np.minimum(customers, 1)
    waiting = np.flatnonzero(customers > 1)
    seated = 1
    while len(waiting):
        group = np.minimum(max(1, seated // 16) if seated >= 64 else 1, customers[waiting] - seated)
        weight = new_table[waiting]
        chance = weight / (seated - DISCOUNT * tables[waiting] + weight)
        tables[waiting] += random.binomial(group, chance) if seated >= 64 else random.random(len(waiting)) < chance
        seated += max(1, seated // 16) if seated >= 64 else 1
        waiting = waiting[customers[waiting] > seated]
    return tables


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    return np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])


def _list_pairs(texts: list[bytes], learn: np.ndarray, down: int, across: int) -> tuple[dict[int, tuple[bytes, ...]], bytes, bytes]:
    """Distinct pairs of some texts by bucket, how often each occurs, and the texts it occurs in.

    Pairs are in order of bucket, context and word.  Their counts leave out texts not to learn from.
    """
    words, sizes = batch_word_hashes(texts)
    known, word = np.unique(np.insert(words, np.cumsum(sizes), END), return_inverse=True)
    context = np.roll(word, 1)  # every text follows the end of another
    row, column = (np.repeat(np.arange(n), np.diff(_bucket_edges(known, n))) for n in (down, across))
    pair = ((row[context] * across + column[word]) * len(known) + context) * len(known) + word
    order = np.argsort(pair, kind="stable")
    starts = _runs(pair[order])
    owners = np.repeat(np.arange(len(texts)), sizes + 1)[order]
    counts = np.add.reduceat(learn[owners].astype(np.int64), starts)
    word, context = word[order[starts]], context[order[starts]]
    edges = np.searchsorted(row[context] * across + column[word], np.arange(down * across + 1))
    lists = {}
    for bucket, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if x < y:
            first = _runs(context[x:y])
            own, word_at = np.unique(word[x:y], return_inverse=True)
            followers = np.diff(first, append=y - x)
            lists[bucket] = (known[own].tobytes(), known[context[x:y][first]].tobytes(), *map(_packed, (followers, word_at, counts[x:y])))
    return lists, _packed(np.diff(starts, append=len(order))), _packed(owners)


def _merge_lists(lists: pd.DataFrame) -> tuple[bytes, ...]:
    """All pairs that parts list for one bucket, and where each part's pairs are among them."""
    followers = [_unpacked([f]) for f in lists["followers"]]
    word_at = [_unpacked([w]) for w in lists["word_at"]]
    sizes = np.array([len(w) for w in word_at])
    words, of_word = np.unique(_hashes(b"".join(lists["words"])), return_inverse=True)
    contexts, of_context = np.unique(_hashes(b"".join(lists["contexts"])), return_inverse=True)
    before = np.cumsum(lists["words"].str.len().to_numpy() // 8)
    pair = np.repeat(of_context, np.concatenate(followers)) * len(words)
    pair += of_word[np.concatenate(word_at) + np.repeat(np.append(0, before[:-1]), sizes)]
    pair, at = np.unique(pair, return_inverse=True)
    counts = np.bincount(at, _unpacked(lists["counts"])).astype(np.int64)
    # Both are in the same order, so a part's places only grow.
    first = np.cumsum(sizes) - sizes
    steps = np.diff(at, prepend=0)
    steps[first] = at[first]
    context, word_at = np.divmod(pair, len(words))
    merged = words.tobytes(), contexts.tobytes(), *map(_packed, (np.bincount(context), word_at, counts))
    return *merged, lists["part"].to_numpy().astype(np.int64).tobytes(), _packed(sizes), _packed(steps)


def _places(row) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that lists pairs of a bucket, and where they are among the bucket's."""
    ends = np.cumsum(_unpacked([row.sizes]))
    for part, steps in zip(_ints(row.parts), np.split(_unpacked([row.steps]), ends[:-1]), strict=True):
        yield int(part), np.cumsum(steps)


def _count_pairs(texts: DataFrame, down: int, across: int) -> DataFrame:
    """Training counts of all pairs, one row per bucket that has any; pairs of other texts count 0.

    Rows with a negative bucket say which texts of a part have its pairs.
    ``texts`` holds doc_id, text (binary) and whether to learn from it.
    """
    found = pa.schema([("bucket", pa.int32()), *((c.split()[0], pa.int64() if "bigint" in c else pa.binary()) for c in f"{PAIRS}, {OWNERS}".split(", "))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = turn = TaskContext.get().partitionId()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            starts = _runs(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)
            for lo, hi in zip(starts, [*starts[1:], batch.num_rows], strict=False):
                doc_ids, own, learn = batch.slice(lo, hi - lo).columns
                lists, times, owners = _list_pairs([t or b"" for t in own.to_pylist()], learn.to_numpy(zero_copy_only=False), down, across)
                turn += 1
                part = (task << 32) + turn
                rows = [(b, *columns, part, None, None, None) for b, columns in lists.items()]
                rows.append((-1 - turn % (down * across), *[None] * 5, part, doc_ids.to_numpy().astype(np.int64).tobytes(), times, owners))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), found, strict=True)], schema=found)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return rows.assign(parts=None, sizes=None, steps=None)
        names = [c.split()[0] for c in f"{PAIRS}, {LISTS}".split(", ")]
        return pd.DataFrame([(key[0], *_merge_lists(rows))], columns=["bucket", *names]).assign(part=None, doc_ids=None, times=None, owners=None)

    return texts.mapInArrow(scan, f"bucket int, {PAIRS}, {OWNERS}").groupBy("bucket").applyInPandas(merge, f"bucket int, {PAIRS}, {OWNERS}, {LISTS}")


def _messages(bucket: int, pairs: Pairs, tables: np.ndarray, probability: np.ndarray, buckets: int) -> pd.DataFrame:
    """A bucket's sums for the homes of its words and contexts, and what it keeps for itself."""
    rows = [(bucket, bucket, TABLES, None, _packed(tables)), (bucket, bucket, PROBABILITY, None, probability.astype("<f4").tobytes())]
    for about, known, at in ((WORDS, pairs.words, pairs.word_at), (CONTEXTS, pairs.contexts, pairs.context_at)):
        sums = np.stack([np.bincount(at, x, len(known)) for x in (pairs.counts, tables)], axis=1).astype(np.int64)
        edges = _bucket_edges(known, buckets)
        rows += [(h, bucket, about, known[x:y].tobytes(), _packed(sums[x:y])) for h, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if x < y]
    return pd.DataFrame(rows, columns=["home", "bucket", "about", "ids", "numbers"])


def _answer(messages: DataFrame, totals: Totals | None, turn: int) -> DataFrame:
    """Totals of words (seen, served, parent tables) and contexts (customers, tables), in the order asked."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = [(r.bucket, r.about, r.home, r.numbers, 0, 0, 0, 0) for r in rows[rows["about"] >= TABLES].itertuples()]
        for about in (WORDS, CONTEXTS):
            asked = rows[rows["about"] == about].sort_values("bucket")
            if asked.empty:
                continue
            known, at = np.unique(_hashes(b"".join(asked["ids"])), return_inverse=True)
            numbers = _unpacked(asked["numbers"]).reshape(-1, 2)
            sums = np.stack([np.bincount(at, n, len(known)) for n in numbers.T], axis=1).astype(np.int64)
            own = (0, 0, 0, 0)
            if about == WORDS:
                served = sums[:, 1]
                parents = np.minimum(served, 1) if totals is None else seat(served, np.full(len(served), totals.new_word()), np.random.default_rng([turn, 0, key[0]]))
                sums = np.column_stack([sums, parents])
                own = (int(sums[:, 0].sum()), int(served.sum()), int(parents.sum()), int((served > 0).sum()))
            ends = np.cumsum(asked["ids"].str.len().to_numpy() // 8)
            for bucket, a, b in zip(asked["bucket"], np.append(0, ends[:-1]), ends, strict=True):
                out.append((bucket, about, key[0], _packed(sums[at[a:b]]), *own))
                own = (0, 0, 0, 0)
        return pd.DataFrame(out, columns=["bucket", "about", "home", "numbers", "tokens", "served", "parents", "words"])

    return messages.groupBy("home").applyInPandas(run, REPLIES)


def _learn(counted: DataFrame, buckets: int, sweeps: int, samples: int) -> tuple[DataFrame, Totals]:
    """For each part and bucket, in the order of the part's list, the word's training count and the averaged probability."""
    seating = Relay(counted.sparkSession, "seating")
    lists = counted.where("bucket >= 0")
    pairs = lists.select("bucket", *(c.split()[0] for c in PAIRS.split(", ")))
    samples = min(samples, sweeps + 1)

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = Pairs.read(row)
                yield _messages(row.bucket, own, np.minimum(own.counts, 1), np.zeros(len(own.counts)), buckets)

    def step(turn: int, totals: Totals):
        def run(key: tuple, pair: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
            row = next(pair.itertuples())
            own = Pairs.read(row)
            counts = own.counts
            said = [replies[replies["about"] == about].sort_values("home")["numbers"] for about in range(4)]
            seen, served, parents = _unpacked(said[WORDS]).reshape(-1, 3)[own.word_at].T
            customers, context_tables = _unpacked(said[CONTEXTS]).reshape(-1, 2)[own.context_at].T
            tables, probability = _unpacked(said[TABLES]), np.frombuffer(b"".join(said[PROBABILITY]), dtype="<f4").astype(float)
            alone = (served - DISCOUNT * parents + totals.new_word()) / (STRENGTH + totals.served)
            new_table = (STRENGTH + DISCOUNT * context_tables) * alone
            if turn > sweeps - samples:
                probability = probability + (counts - DISCOUNT * tables + new_table) / (STRENGTH + customers) / samples
            if turn < sweeps:
                return _messages(key[0], own, seat(counts, new_table, np.random.default_rng([turn, 1, key[0]])), probability, buckets)
            probability = probability.astype("<f4")
            rows = [(part, key[0], _packed(seen[at]), probability[at].tobytes()) for part, at in _places(row)]
            return pd.DataFrame(rows, columns=["part", "bucket", "seen", "probability"])

        return run

    messages, totals = pairs.mapInPandas(begin, MESSAGES), None
    for turn in range(sweeps + 1):
        replies = seating.stage(_answer(messages, totals, turn))
        totals = Totals(*(n or 0 for n in replies.agg(*[F.sum(c) for c in Totals._fields]).first()))
        messages = (pairs if turn < sweeps else lists).groupBy("bucket").cogroup(replies.groupBy("bucket")).applyInPandas(step(turn, totals), MESSAGES if turn < sweeps else SCORES)
    scores = stage(messages, "pair-scores")
    seating.end()
    return scores, totals


def score_documents(documents: DataFrame, held_out: Column | None = None, sweeps: int = 3, samples: int = 2, patience: int = 30) -> DataFrame:
    """Log10 probability of every whole text, by the model and by smoothed word counts.

    Learns from the rows where ``held_out`` (a condition on doc_id, by default
    none) is not true.  A-Z count as a-z, words end at ASCII white space, and the
    end of a text is a token, so a null or empty text has one.  Returns doc_id,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score.  Rows without doc_id are left out, and rows that share one are scored
    together.  Without training rows every word has the same probability.
    A task whose Python worker stalls for ``patience`` seconds is tried again.
    """
    spark = documents.sparkSession
    with restart_stalled_workers(spark, patience), free_shuffles_early(spark):
        counted = Relay(spark, "pair-counts")
        scores = stage(_scores(documents, held_out, sweeps, samples, counted), "text-scores")
        counted.end()
        return scores


def _scores(documents: DataFrame, held_out: Column | None, sweeps: int, samples: int, counts: Relay) -> DataFrame:
    learn = F.lit(True) if held_out is None else F.coalesce(~held_out, F.lit(False))
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text"), learn.alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    across = isqrt(max(48, -(-size // BUCKET_BYTES)))
    down = -(-max(48, -(-size // BUCKET_BYTES)) // across)
    counted = counts.stage(_count_pairs(texts, down, across))
    scores, totals = _learn(counted, down * across, sweeps, samples)

    def add(owners: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own, answers = next(owners.itertuples()), answers.sort_values("bucket")
        times, seen = _unpacked([own.times]), _unpacked(answers["seen"])
        probability = np.frombuffer(b"".join(answers["probability"]), dtype="<f4").astype(float)
        doc_ids, texts_of = _ints(own.doc_ids), _unpacked([own.owners])
        values = {"n_tokens": np.ones(len(seen)), "n_known": seen > 0, "seen": np.log10(seen + 1.0), "score": np.log10(probability)}
        return pd.DataFrame({"doc_id": doc_ids} | {c: np.bincount(texts_of, np.repeat(v, times), len(doc_ids)) for c, v in values.items()})

    owners = counted.where("bucket < 0").select("part", "doc_ids", "times", "owners").groupBy("part")
    partial = owners.cogroup(scores.groupBy("part")).applyInPandas(add, "doc_id bigint, n_tokens double, n_known double, seen double, score double")
    scored = partial.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "seen", "score")])
    return scored.select(
        "doc_id",
        F.col("n_tokens").cast("bigint"),
        F.col("n_known").cast("bigint"),
        F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (F.col("seen") - F.col("n_tokens") * F.log10(F.lit(float(totals.tokens + totals.words + 1)))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(read_table(spark, folder, "documents"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
