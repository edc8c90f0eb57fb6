"""Text operators on small made-up rows against plain restatements of what they return."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from viewpulse.llm.components import connected_components
from viewpulse.llm.hashing import batch_word_hashes, window_hashes, word_hashes
from viewpulse.llm.language_model import PAIRS, Pairs, _list_pairs, _merge_lists, _places, score_documents
from viewpulse.llm.mixing import fit_rates, mixing_rates
from viewpulse.llm.near_duplicates import near_duplicate_groups
from viewpulse.llm.packing import load_tokenizer, pack_documents, read_added_tokens, read_ranks
from viewpulse.llm.quality_rules import judged_statistics, text_statistics
from viewpulse.llm.repeated_passages import cut_repeats, suffix_ranks
from viewpulse.llm.stages import cut_repeated_passages, keep_good_documents, keep_one_of_each_group, mix_to_targets

SCHEMA = "doc_id bigint, text string, band string, node bigint"


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, repeats within a text, empty and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(60, 300))) for _ in range(12)]
    passage = " ".join(rng.choices(words, k=40))
    near = plain[0].split()
    near[10] = "changed"
    return [
        *plain, plain[0], plain[0].upper(), " ".join(near), plain[1] + " " + passage, passage + " " + plain[2],
        "ab" * 150, "line of text\n" * 30, "x" * 5000, None, "", " \t\n", "one two", "One TWO", "é ß \x1c 😀 <|endoftext|>",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, text, "clash", None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lowered(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(documents, nothing):
    sets = {}
    for i, text in enumerate(_texts()):
        words = _lowered(text)
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicate_groups(nothing).count() == 0


def test_corpus_keeps_one_of_texts_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 runs of five words, of which the second text changes the last 10 (90 of 110 are shared), the third the last 12 (88 of 112).
    rows = [(1, " ".join(words)), (2, " ".join([*words[:94], *(f"x{i}" for i in range(10))])), (3, " ".join([*(f"y{i}" for i in range(12)), *words[12:]]))]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


def test_repeated_passages_match_every_window(documents, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[i * 3] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(documents).collect()}
    assert found == expected
    assert cut_repeats(nothing).count() == 0


def test_sorted_suffixes_say_which_start_alike():
    text = ("abcde" * 30 + "x" + "abcde" * 30).encode()
    for depth, bytes_alike in ((1, 1), (7, 1), (8, 7), (100, 56)):
        rank, alike, shared = suffix_ranks(np.frombuffer(text, dtype=np.uint8), depth)
        order = np.argsort(rank)
        starts = [text[i : i + depth] for i in order]
        assert starts == sorted(starts) and shared == bytes_alike
        assert len(set(alike.tolist())) == len({text[i : i + shared] for i in order}) == len({(text[i : i + shared], alike[i]) for i in order})


def test_texts_cut_within_a_character_go_on(spark):
    shared = "".join(chr(0x4E00 + i * 7) for i in range(60))
    # The first bytes of "你" and "佰" are equal, so the repeated passage ends within a character.
    rows = [(1, f"one {shared}你 end"), (2, f"two {shared}佰 tail"), (3, "untouched \ufffd text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert left == {1: rows[0][1], 2: "two tail", 3: rows[2][1]}


def test_stages_keep_each_document_once(spark, scratch):
    rng = random.Random(8)
    texts = [" ".join(str(rng.random()) for _ in range(60)) for _ in range(5)]
    # Document 1 is repeated, 2 names two texts, and two texts have no doc_id, one of them repeated.
    rows = [(1, texts[0])] * 3 + [(2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for apply in (keep_good_documents, keep_one_of_each_group, cut_repeated_passages, mix_to_targets):
        left = apply(spark, docs, scratch).collect()
        assert sorted(r.text for r in left) == sorted(texts)
        assert len({r.doc_id for r in left}) == 5 and {1, 2} < {r.doc_id for r in left}


def test_packing_keeps_every_token_once(documents, nothing):
    encoder = load_tokenizer(read_ranks())
    pieces = pack_documents(documents, read_ranks(), window=64).collect()
    for i, text in enumerate(_texts()):
        own = sorted((p for p in pieces if p.doc_id == i * 3), key=lambda p: p.start)
        ids = b"".join(bytes(p.ids) for p in own)
        expected = [*encoder.encode(text or "", disallowed_special=()), 0]
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == expected
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert sum(n < 64 for n in sequences.values()) <= 3
    assert pack_documents(nothing, read_ranks()).count() == 0


def test_added_tokens_are_found_in_texts(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "two  <|endoftext|>\n\n x", "<|endoftext", _texts()[-1]]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), read_ranks(), added=read_added_tokens())
    found = {p.doc_id: [int.from_bytes(p.ids[k : k + 4], "little") for k in range(0, len(p.ids), 4)] for p in pieces.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert 50256 in found[0]


def test_language_model_learns_and_is_a_distribution(documents, nothing):
    held_out = F.col("doc_id") % 6 == 0
    rows = {r.doc_id: r for r in score_documents(documents, held_out).collect()}
    tokens = {i * 3: [*_lowered(t), None] for i, t in enumerate(_texts())}
    counts = Counter(t for i, ts in tokens.items() if i % 6 for t in ts)
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
        assert rows[i].score < 0
    # Probabilities of all known first words and of one unknown word add up to one.
    spark = documents.sparkSession
    firsts = [t for t in counts if t] + ["neverseen"]
    probes = spark.createDataFrame([(10_000 + i, w) for i, w in enumerate(firsts)] + [(20_000, "")], "doc_id bigint, text string")
    both = documents.select("doc_id", "text").unionByName(probes)
    scored = {r.doc_id: r.score for r in score_documents(both, held_out | (F.col("doc_id") >= 10_000)).collect()}
    ends = {w[-1] for w in firsts}
    assert len(ends) > 1 and sum(10 ** scored[10_000 + i] for i in range(len(firsts))) + 10 ** scored[20_000] <= 1.0 + 1e-6
    assert score_documents(nothing).count() == 0


def test_language_model_learns_which_words_follow(spark):
    rng = random.Random(6)
    # All words end alike, and each is followed by one of two others.
    after = {i: (rng.randrange(200), rng.randrange(200)) for i in range(200)}
    rows = []
    for doc_id in range(200):
        word, text = rng.randrange(200), []
        for _ in range(100):
            text.append(f"w{word}e")
            word = rng.choice(after[word])
        rows.append((doc_id, " ".join(text)))
    scores = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).where("doc_id % 5 = 0").collect()
    # Two choices a word are about 0.3 digits, single words about 2.
    assert all(r.score > 0.5 * r.base_score for r in scores)


def test_language_model_lists_a_pair_once_per_part():
    parts = [[(t or "").encode() for t in texts] for texts in (_texts()[:9], _texts()[9:])]
    names = [c.split()[0] for c in PAIRS.split(", ")]
    listed = [_list_pairs(texts, np.arange(len(texts)) % 3 > 0, 1, 1)[0][0] for texts in parts]
    merged = _merge_lists(pd.DataFrame([(*columns, i) for i, columns in enumerate(listed)], columns=[*names, "part"]))
    row = next(pd.DataFrame([merged], columns=[*names, "parts", "sizes", "steps"]).itertuples())
    pairs = Pairs.read(row)
    counts, own = Counter(), [set(), set()]
    for i, texts in enumerate(parts):
        for k, text in enumerate(texts):
            words = [None, *_lowered(text.decode()), None]
            own[i] |= set(zip(words, words[1:], strict=False))
            counts.update({p: n * (k % 3 > 0) for p, n in Counter(zip(words, words[1:], strict=False)).items()})
    assert sorted(pairs.counts) == sorted(counts.values())
    assert [(part, len(set(at))) for part, at in _places(row)] == [(i, len(pairs)) for i, pairs in enumerate(own)]
    # Texts that come again add nothing to what a part sends to the buckets but larger counts.
    once, often = (sum(map(len, _list_pairs(parts[0] * n, np.ones(9 * n, dtype=bool), 1, 1)[0][0])) for n in (1, 20))
    assert often <= 1.1 * once


def test_text_statistics_match_plain_counts(documents):
    for r in text_statistics(documents).collect():
        text = _texts()[r.doc_id // 3] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_quality_rules_learn_from_labels(spark, nothing):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eps"] if i % 3 else ["#$%", "a|b", "***"], k=80)) + f" {i}") for i in range(300)]
    rows = [(i, " ".join(f"{w}{rng.randint(0, 99)}" for w in t.split()), "x", None) for i, t in rows]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(1, None)], "doc_id bigint, quality int")
    judged = {r.doc_id: r.kept for r in judged_statistics(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert judged == {i: i % 3 > 0 for i in range(300)}
    assert judged_statistics(nothing, labels).count() == 0


def test_mixing_reaches_targets_with_rates_in_bounds(spark, documents):
    shares = spark.createDataFrame([(i, 10.0 + i % 7, [0.9, 0.1, 0.0] if i % 4 else [0.05, 0.9, 0.05]) for i in range(200)], "doc_id bigint, n_words double, shares array<double>")
    rated = fit_rates(shares, {"good": 0.6, "poor": 0.39, "toxic": 0.01}).collect()
    total = sum(r.n_words for r in rated)
    reached = [sum(r.rate * r.n_words * r.shares[k] for r in rated) / total for k in range(3)]
    assert reached == pytest.approx([0.6, 0.39, 0.01], abs=0.02)
    assert all(0 <= r.rate <= 4 for r in rated)
    unlabelled = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert mixing_rates(documents, unlabelled).count() == documents.count()


def test_mixing_meets_scarce_targets_and_names_those_out_of_reach(spark, caplog):
    rng = random.Random(4)

    def rated(toxic: float) -> list[float]:
        rows = []
        for i in range(3000):
            odds = [math.exp(rng.gauss(0, 1.5)) * x for x in (0.7, 0.25, toxic)]
            odds[rng.choices(range(3), (0.7, 0.25, toxic))[0]] *= 8
            rows.append((i, float(rng.randint(20, 900)), [x / sum(odds) for x in odds]))
        found = fit_rates(spark.createDataFrame(rows, "doc_id bigint, n_words double, shares array<double>"), {"good": 0.95, "poor": 0.045, "toxic": 0.005}).collect()
        assert all(0 <= r.rate <= 4 for r in found)
        return [sum(r.rate * r.n_words * r.shares[k] for r in found) / sum(r.n_words for r in found) for k in range(3)]

    assert rated(0.05) == pytest.approx([0.95, 0.045, 0.005], rel=0.01)
    assert not caplog.records
    assert rated(0.0001)[2] < 0.004
    assert any("toxic" in r.getMessage() for r in caplog.records)


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 30), (50, 50), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 40: 30}


def test_words_of_many_texts_hash_as_those_of_each():
    hashes, sizes = batch_word_hashes([(t or "").encode() for t in _texts()])
    each = [word_hashes(t) for t in _texts()]
    assert sizes.tolist() == [len(h) for h in each] and (hashes == np.concatenate(each)).all()


def test_words_and_windows_have_their_own_hashes():
    # Two words that agree under every hash that is a polynomial modulo 2**64.
    bits = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    both = f"{bits} {bits.translate(str.maketrans('ab', 'ba'))} {bits}"
    one, two, three = word_hashes(both)
    assert one == three != two
    data = np.frombuffer(both.encode(), dtype=np.uint8)
    windows = window_hashes(data, 100)
    assert len(windows) == len(data) - 99
    assert len(set(windows.tolist())) == len({both[i : i + 100] for i in range(len(windows))})


def test_stages_leave_further_columns_alone(spark, scratch):
    rng = random.Random(9)
    texts = [" ".join(str(rng.random()) for _ in range(60)) for _ in range(60)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(3, texts[3] + "More.", "en", "web", 1), (None, texts[5], "en", "web", 1)]
    extra = ["copy", "copies", "of", "left", "mark", "owner", "rest", "kept", "words", "n_words", "rate", "component_id"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *[F.concat(F.lit(c), F.md5("text")).alias(c) for c in extra])
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    given = {tuple(r) for r in docs.select(extra).collect()}
    for stage in (keep_good_documents, keep_one_of_each_group, cut_repeated_passages, mix_to_targets):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        found = {tuple(r) for r in out.select(extra).collect()}
        assert found <= given
        assert found


def test_pipeline_from_documents_to_sequences(spark, scratch, data_dir):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert sequences
    assert max(r.n for r in sequences) <= 1024
    ids = {r.doc_id for r in spark.read.parquet(f"{scratch}/documents.parquet").select("doc_id").collect()}
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= ids
