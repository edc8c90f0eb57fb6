"""Packing documents into training sequences of a fixed window.

Every document is cut into full windows and one shorter tail.  Tails are packed
by counts: short combinations of lengths that fill a window exactly are
enumerated, non-negative least squares says how often to use each against the
histogram of tail lengths, and after rounding down the tails left over are laid
end to end and cut at window borders.  Each task packs its own documents in
blocks of bounded size, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.tables import read_table

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TOKENS = 4_000_000
PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@cache
def load_tokenizer(ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
    """A byte-level BPE encoder from the content of a rank file (base64 token and rank per line) and the added tokens."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=dict(added))


@cache
def window_fillings(window: int) -> np.ndarray:
    """Combinations of two or three lengths that fill the window, one per row; a pair has 0 as its third length.

    Triples are kept shallow: their shortest length is a multiple of a 32nd of the window.
    """
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    step = max(1, window // 32)
    triples = [(a, b, window - a - b) for a in range(step, window // 3 + 1, step) for b in range(a, (window - a) // 2 + 1)]
    return np.array(pairs + triples, dtype=np.int64).reshape(-1, 3)


def fit_repeats(histogram: np.ndarray, fillings: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Repeats x >= 0 of each filling with least squares distance between used and available lengths.

    Multiplicative updates keep x non-negative.  ``histogram[n]`` counts the tails of length n.
    """
    available = histogram.astype(float)
    available[0] = 0.0
    wanted = available[fillings].sum(axis=1)
    x = np.where((available[fillings] > 0).sum(axis=1) == (fillings > 0).sum(axis=1), 1.0, 0.0)
    for _ in range(rounds):
        used = np.bincount(fillings.ravel(), np.repeat(x, 3), minlength=len(histogram))
        used[0] = 0.0
        x *= wanted / np.maximum(used[fillings].sum(axis=1), 1e-9)
    return x


class _Packer:
    """Places the pieces of one task's documents; ``sequence`` counts up from ``first``."""

    def __init__(self, window: int, first: int):
        self.window, self.sequence = window, first
        self.open_sequence, self.filled = -1, 0

    def _take(self, n: int) -> np.ndarray:
        self.sequence += n
        return np.arange(self.sequence - n, self.sequence)

    def pack(self, lengths: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Pieces as (document, start, length, sequence, offset) arrays."""
        w, out = self.window, []
        full = lengths // w
        owner = np.repeat(np.arange(len(lengths)), full)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
        out.append((owner, nth * w, np.full(len(owner), w), self._take(len(owner)), np.zeros(len(owner), dtype=np.int64)))

        tails = lengths % w
        order = np.argsort(tails, kind="stable")
        histogram = np.bincount(tails, minlength=w)
        ends = np.cumsum(histogram)
        next_of, left = ends - histogram, histogram.copy()
        fillings = window_fillings(w)
        repeats = fit_repeats(histogram, fillings)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 1:
                break
            parts = [int(n) for n in fillings[k] if n]
            n = min(int(repeats[k]), *(int(left[p]) // parts.count(p) for p in parts))
            if n < 1:
                continue
            sequences, offset = self._take(n), 0
            for p in parts:
                docs = order[next_of[p] : next_of[p] + n]
                next_of[p] += n
                left[p] -= n
                out.append((docs, lengths[docs] - p, np.full(n, p), sequences, np.full(n, offset)))
                offset += p
        out += self._lay_out([order[next_of[p] : ends[p]] for p in range(w - 1, 0, -1) if next_of[p] < ends[p]], lengths, tails)
        return out

    def _lay_out(self, groups: list[np.ndarray], lengths: np.ndarray, tails: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Put tails end to end behind the open sequence, cutting those that cross a window border."""
        if not groups:
            return []
        w, docs = self.window, np.concatenate(groups)
        size = tails[docs]
        at = self.filled + np.cumsum(size) - size
        end = int(at[-1] + size[-1])
        needed = -(-end // w)
        ids = np.concatenate(([self.open_sequence], self._take(needed - 1))) if self.filled else self._take(needed)
        first = np.minimum(size, w - at % w)
        cut = first < size
        self.open_sequence, self.filled = int(ids[-1]), end % w
        begin = lengths[docs] - size
        return [
            (docs, begin, first, ids[at // w], at % w),
            (docs[cut], (begin + first)[cut], (size - first)[cut], ids[at[cut] // w + 1], np.zeros(int(cut.sum()), dtype=np.int64)),
        ]


def pack_documents(documents: DataFrame, ranks: bytes, window: int = 1024, end_id: int = 0, added: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``window`` tokens.

    ``ranks`` is the content of a tokenizer's rank file and ``added`` its added
    tokens, each a string that is one token wherever it stands in a text.  A
    document's tokens are those of its whole text, then ``end_id``.
    Returns per piece: doc_id, start and length within the document, doc_tokens,
    sequence_id, offset within the sequence and ``ids`` (unsigned little-endian
    32-bit).  A null text counts as empty, so its only token is ``end_id``;
    repeated rows are packed each; other columns are ignored; an empty table has
    no pieces.  At most one sequence per task is not full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(ranks, added)
        packer = _Packer(window, TaskContext.get().partitionId() << 40)
        doc_ids, tokens, held = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(t) for t in tokens], dtype=np.int64)
            for docs, start, length, sequence, offset in packer.pack(lengths):
                for lo in range(0, len(docs), 5_000):
                    s = slice(lo, lo + 5_000)
                    ids = [tokens[d][a : a + n].tobytes() for d, a, n in zip(docs[s], start[s], length[s], strict=True)]
                    columns = [pa.array([doc_ids[d] for d in docs[s]], pa.int64()), start[s], length[s], lengths[docs[s]], sequence[s], offset[s], ids]
                    yield pa.RecordBatch.from_arrays(
                        [c if isinstance(c, pa.Array) else pa.array(c, pa.binary() if c is ids else pa.int64()) for c in columns],
                        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                    )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, end_id).astype("<u4"))
                held += len(ids) + 1
                if held >= BLOCK_TOKENS:
                    yield from flush()
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield from flush()

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def read_ranks(tokenizer_folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Content of a rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def read_added_tokens(tokenizer_folder: str | None = None, name: str = "byte_bpe_50k.json") -> tuple[tuple[str, int], ...]:
    """Added tokens of a tokenizer file with their ids; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        added = json.load(f)["added_tokens"]
    for token in added:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"added token {token['content']!r} depends on the text around it, which is not supported")
    return tuple((token["content"], token["id"]) for token in added)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_ranks(), added=read_added_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
