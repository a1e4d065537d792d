"""Archives and vector search against exact round trips and brute force, on small made-up rows."""

import gzip
import math

import numpy as np

from lumenset.llm import top_k, warc


def test_nearest_agree_with_all_scores(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(0, 0.1, (900, 16))
    made[300:420] = made[100]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(made)]
    rows += [(900, None), (901, [None] + [0.0] * 15), (902, [math.nan] * 16), (903, [math.inf] + [0.0] * 15), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * made.astype(np.float32).astype(float)).astype(np.int64)
    want = set()
    for q in range(0, 900, 100):
        best = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:10]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in top_k.nearest_to_every_hundredth(table).collect()} == want
    assert top_k.nearest_to_every_hundredth(table.where("vec_id < 0")).collect() == []


def test_repeated_queries_keep_all_their_ranks(spark):
    made = np.random.default_rng(5).normal(0, 0.1, (60, 8))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(made)]
    other = [float(x) for x in -made[0]]
    schema = "vec_id long, embedding array<float>"

    def found(rows):
        return sorted(tuple(r) for r in top_k.nearest_to_every_hundredth(spark.createDataFrame(rows, schema)).collect())

    once = found(rows)
    assert len(once) == 10 and found([*rows, rows[0], rows[0]]) == once
    assert found([*rows, (0, other)]) == sorted(once + found([(0, other), *rows[1:]]))


def test_archived_pages(spark):
    rows = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "u", "WARC/1.1\r\nx" * 9)]
    found = {r.page_id: r for r in warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), warc.payload_digest(payload))


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(1, "u", "one"), (1, "u", "two"), (2, "u", "one"), (3, "u", "a"), (3, "u", "b"), (4, "u", "a"), (5, "u", "b")]
    found = warc.archived_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    refers_to = {(1, "one"): 2, (3, "a"): 4, (3, "b"): 5}
    want = [(page, warc.payload_digest(html.encode()), refers_to.get((page, html), 0)) for page, _, html in rows]
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in found) == sorted(want)


def members(count):
    return [warc._member(warc.record(k, f"http://{k}", b"text %d " % k * 50, None)) + warc._member(b"\r\n\r\n") for k in range(count)]


def test_damaged_members_are_skipped_and_logged():
    # The archive is damaged on purpose: a broken byte, foreign bytes and a cut end.
    parts = members(6)
    broken = bytearray(parts[1])
    broken[40] ^= 255
    data = b"".join([parts[0], bytes(broken), parts[2], b"junk", *parts[3:5], parts[5][:90]])
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "problem" not in r] == [f"urn:page:{k}" for k in (0, 2, 3, 4)]
    gaps = [r for r in found if "problem" in r]
    assert len(gaps) == 3 and all(r["length"] > 0 for r in gaps)
    assert gaps[1]["offset"] == data.index(b"junk") and gaps[1]["length"] == 4


def test_damaged_plain_archives():
    # The second record is cut short on purpose.
    parts = [gzip.decompress(m) for m in members(3)]
    data = parts[0] + parts[1][:-60] + parts[2]
    found = list(warc.salvage(data))
    assert [r["record_id"] for r in found if "problem" not in r] == ["urn:page:0", "urn:page:2"]
    assert [r["offset"] for r in found if "problem" in r] == [len(parts[0])]


def test_damaged_plain_archives_with_packed_payloads():
    # The first bytes are damaged on purpose; two payloads are gzip data themselves.
    parts = [warc.record(k, "u", gzip.compress(b"page %d" % k) if k < 2 else b"page", None) + b"\r\n\r\n" for k in range(4)]
    found = list(warc.salvage(b"XXXX" + b"".join(parts)[4:]))
    assert [r["record_id"] for r in found if "problem" not in r] == [f"urn:page:{k}" for k in (1, 2, 3)]
    assert [(r["offset"], r["length"]) for r in found if "problem" in r] == [(0, len(parts[0]))]


def test_damaged_archives_of_one_member():
    # The archive is cut, or a part of it overwritten, on purpose.
    rng = np.random.default_rng(1)
    parts = [warc.record(k, "u", rng.bytes(3000).hex().encode(), None) + b"\r\n\r\n" for k in range(40)]
    whole = gzip.compress(b"".join(parts))
    half = len(whole) // 2
    for data in (whole[:half], whole[:half] + b"\xff" * 99 + whole[half + 99 :], whole[:half] + b"".join(members(2))):
        found = list(warc.salvage(data))
        ids = [r["record_id"] for r in found if "problem" not in r]
        assert ids[:19] == [f"urn:page:{k}" for k in range(19)] and len(ids) == len({(r["record_id"], r["payload_digest"]) for r in found if "problem" not in r})
        assert [r["offset"] > half - 9000 for r in found if "problem" in r] == [True]
    assert ids[-2:] == ["urn:page:0", "urn:page:1"]
    assert len(list(warc.salvage(whole))) == 40
