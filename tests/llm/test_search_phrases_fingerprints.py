"""Ranked search, phrases and fingerprints against brute force, on small made-up rows and on the odd table."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from test_documents import prose

from lumenset.llm import fingerprints, phrases, ranked_search

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows: nulls, empty and long texts, copies, ties and a row without an id."""
    said = "New York, new york! The quick brown fox.\nThe quick brown fox jumps; Straße ÉCOLE école"
    texts = [None, "", " \t\n", "one", "...!", said, said, said + "\n\n" + said, prose(300, 2), prose(9000, 3), said.upper(), "a b c " * 50]
    rows = [(3 * k, t, ["en", "fr", None][k % 3], "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, said, "en", "extra")], "doc_id long, text string, lang string, score string").repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(f"{ODD}/documents.parquet")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_by_scoring_all(texts, items, top):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    counts = {i: Counter(terms(t)) for i, t in texts}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            lack = 100 - 25 + 25 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * lack))
                for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("shard_bytes", [1, 1 << 24])
def test_search_agrees_with_scoring_every_document(spark, docs, odd, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    made = spark.createDataFrame(
        [(1, "the quick new new york"), (2, "zebra"), (3, None), (4, "École w7 w9 one a b"), (None, "fox"), (2, "zebra"), (5, "?")], "item_id long, text string"
    )
    benchmark = spark.read.parquet(f"{ODD}/benchmark.parquet")
    for table, items, top in ((docs, made, 3), (odd, benchmark, 20)):
        rows = [(r.doc_id, r.text) for r in table.where("doc_id is not null").collect()]
        asked = {(r.item_id, r.text) for r in items.collect() if r.text is not None}
        got = [tuple(r) for r in ranked_search.ranked_documents(table, items, top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == best_by_scoring_all(rows, asked, top)


def test_search_in_an_empty_table(spark, docs):
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert ranked_search.ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0


def phrases_by_counting_all(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        ranked = []
        for p, a in often.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


@pytest.mark.parametrize("slice_bytes", [500, 1 << 22])
def test_phrases_agree_with_counting_all(docs, odd, monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    for table, least, top in ((docs, 2, 40), (odd.repartition(5), 30, 2000)):
        rows = [(r.text, r.lang) for r in table.collect()]
        got = [tuple(r) for r in phrases.collocations(table, least, top=top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == phrases_by_counting_all(rows, least, top)


def test_phrases_of_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_bytes", [2000, 1 << 26])
def test_edited_texts_follow_the_order_of_ids(docs, odd, monkeypatch, part_bytes):
    monkeypatch.setattr(fingerprints, "PART_BYTES", part_bytes)
    for table in (docs, odd):
        texts = sorted((r.doc_id, r.text or "") for r in table.where("doc_id is not null").collect())
        got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in fingerprints.edit_report(table).collect()}
        edited = {}
        for k, (i, text) in enumerate(texts):
            half = len(text) // 2
            new = text[: len(text) - half] + texts[(k + 1) % len(texts)][1][:half]
            edited[i, len(text), hashlib.sha256(new.encode()).hexdigest()] = text, new
        assert set(got) == set(edited)
        prints = defaultdict(set)
        for key, (text, new) in edited.items():
            prints[text].add(got[key].fingerprint)
            prints[new].add(got[key].edited_fingerprint)
            assert 0 <= got[key].near_next <= 1 and 0 <= got[key].near_edited <= 1
        assert all(len(p) == 1 for p in prints.values())
        assert len(set.union(*prints.values())) == len(prints)


def test_edits_are_located(spark):
    old = "\n".join(f"Paragraph {k} of the text. It says {k * k}." for k in range(60))
    lines = old.split("\n")
    new = "\n".join([*lines[:20], "An added line.", *lines[20:40], "Another one.", *lines[41:]])
    versions = [spark.createDataFrame([(1, t), (2, old)], "doc_id long, text string") for t in (old, new)]
    change = fingerprints.changed_paragraphs(*(fingerprints.merkle_trees(v) for v in versions)).collect()
    assert [c.doc_id for c in change] == [1]
    assert [old[s.start : s.start + s.length] for s in change[0].removed] == [lines[40]]
    assert [new[s.start : s.start + s.length] for s in change[0].added] == ["An added line.", "Another one."]
    one, two = (fingerprints.merkle_trees(v).where("doc_id = 1").first().fingerprint for v in versions)
    assert 0.9 < fingerprints.likeness(one, two) < 1
