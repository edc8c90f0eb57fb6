"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from viewpulse.llm import phrases
from viewpulse.llm.phrases import collocations, fill_filter, permuted, read_filter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    found = {}
    for _, text, lang, *_ in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) + 1 - size))
    out = set()
    for lang, counts in found.items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("fan", [2, 10])
def test_phrases_equal_plain_counts(spark, monkeypatch, fan):
    monkeypatch.setattr(phrases, "FAN_BITS", fan)
    rng = random.Random(fan)
    words = ["The", "new", "york", "times", "of", "é", "É", "\xa0", "a-b", "naïve", "x" * 300, "x" * 299 + "y", "\x0b", "in\n"]
    texts = [" ".join(rng.choices(words, weights=[9, 5, 5, 4, 9, 2, 2, 1, 1, 2, 1, 1, 1, 1], k=rng.randint(0, 60))).replace("of the", "of, the") for _ in range(300)]
    texts += [None, "", " \t ", "new york times " * 40, "new york times! New\tYork"]
    rows = [(i, t, rng.choice(["en", "de", None, "und"]), "x", 3) for i, t in enumerate(texts)]
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n int")
    assert {tuple(r) for r in collocations(given, least=4, top=40).collect()} == plain(rows, 4, 40)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


@pytest.mark.parametrize("size", [2, 3])
def test_filters_lose_nothing(size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 1 << 63, (1000, size)).astype(np.uint64)
    assert (permuted(permuted(keys)) == keys).all()
    keys[:, 0] = np.sort(keys[:, 0] >> np.uint64(5) | np.uint64(7 << 59))
    counts = rng.integers(1, 1 << 40, 1000)
    read, again = read_filter(7, 5, size, *fill_filter(keys, counts, 5))
    assert (read[np.argsort(read[:, 0], kind="stable")] == keys).all()
    assert sorted(again) == sorted(counts)
