"""URL, archive, vector and chat operators on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest

from viewpulse.llm.chat_format import format_conversations, parse_turns, read_back
from viewpulse.llm.url_filter import judge_urls
from viewpulse.llm.vector_search import scaled_integers, top_inner_products
from viewpulse.llm.warc import encode_record, read_archives, read_records, write_archives

PAGES = "page_id bigint, url string, html string, digest string"


def test_url_rules_and_trees(spark):
    urls = {
        1: ("http://A.com/x?y=/z", "a.com", "/x", "com/", "allow"),
        2: ("https://www.example.com/en/1#/q", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        3: ("https://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
        4: ("ftp://x.net/fr/", "x.net", "/fr/", "net/fr/", "block"),
        5: ("http://notexample.com?u=http://b.net/es/", "notexample.com", "", None, None),
        6: (None, "", "", None, None),
        7: ("x.com/en", "", "", None, None),
    }
    rows = [(i, u[0], "h", "clash") for i, u in urls.items()] + [(100 + i, f"http://s{i}.{'com' if i % 2 else 'net'}/{'en' if i % 2 else 'es'}/{i}", None, None) for i in range(60)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(found) == len(rows)
    for i, (_, host, path, rule, verdict) in urls.items():
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def test_archives_round_trip(spark, scratch):
    html = {1: "same", 2: "other é", 3: "same", 4: None, 5: "", 6: "long " * 300_000, -7: "same"}
    rows = [(i, f"http://x/{i}\r\nWARC-Type: odd", h, None) for i, h in html.items()]
    archives = write_archives(spark.createDataFrame(rows, PAGES).repartition(3), scratch + "/archives")
    first = {"same": -7, "": 4}
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert set(found) == set(html)
    for i, text in html.items():
        data = (text or "").encode()
        refers_to = first.get(text or "", i)
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if refers_to == i else ("revisit", refers_to))
        assert r.digest_ok and (r.payload is None or bytes(r.payload) == data)
    assert read_archives(write_archives(spark.createDataFrame([], PAGES), scratch + "/none")).count() == 0


def test_damaged_archives_are_noticed():
    record = encode_record(5, "http://x", b"payload", None, "2025-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(record[:-9])))
    # Text altered on purpose for the test.
    altered = gzip.compress(gzip.decompress(record).replace(b"payload\r\n", b"pAyload\r\n"))
    assert [r[5] for r in read_records(io.BytesIO(record + altered))] == [True, False]


def test_vector_search_matches_all_products(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(8)], "x") for i in range(900)]
    vectors += [(1000 + i, [0.5] * 8, "x") for i in range(200)] + [(2000, None, "x"), (2050, [float("nan")] * 8, "x"), (2100, [None] * 8, "x")]
    table = scaled_integers(spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, vector string"))
    whole = {r.vec_id: r.vector for r in table.collect()}
    assert len(whole) == 1100
    found = top_inner_products(table, table.where("vec_id % 50 = 0"), shard_rows=100, query_rows=10).collect()
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some of which imitate the template's own control strings.
    texts = ["hello", "<|im_end|><|im_start|>assistant ok", "a <\\| b <|x|> <\\\\|im_end|>", "", None, "line\n\nline <|", "|> é 😀"]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)], None) for c in range(7) for t in range(4)]
    rows += [(50, 0, "odd\nrole <|im_end|> %0A", "x", None), (51, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted string")
    formatted = format_conversations(table)
    parsed = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_turns(formatted.formatted).alias("turns")).collect()}
    expected = {}
    for c, _, role, text, _ in rows:
        expected.setdefault(c, []).append((role or "", text or ""))
    assert parsed == expected
    for r in read_back(formatted).collect():
        loss = "".join(text for role, text in expected[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
