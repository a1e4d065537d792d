"""Text operators against brute force and reference SQL, on small made-up rows and on the odd table."""

import hashlib
import os
import re

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from lumenset.llm import language_id, line_dedup, mixing, near_dedup, packing, passages, pseudonyms, quality_rules
from lumenset.session import shared_dir

DDL = "doc_id long, text string, lang string, source string, n_chars long, row string"
ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def words(text, fold=False):
    if fold:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n, seed=0):
    """Made-up words that repeat now and then."""
    return " ".join(f"w{(k * k * 7 + seed * 131 + k) % 5003}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented rows: nulls, empty and long texts, copies, near copies and shared lines, with an extra column."""
    base, shared = prose(200, 1), "This very line stands in many documents."
    texts = [
        None, "", " \t\n", "one", "One two", "one two", base, base, base.replace("w7 ", "x "), base.upper(),
        *(f"{prose(40, k)}\n  {shared}\t\n{prose(30, k + 50)}" for k in range(6)), f"{shared}\n{shared}\n{shared.upper()}",
        prose(30_000, 3), "#### $$$$ ||||\n" * 20, "a b c d e " * 40, *(prose(20, 7) + " " + prose(15, 90 + k) for k in range(4)),
    ]
    rows = [(k, t, ["en", "fr", None][k % 3], ["b", "a", None, "c"][k % 4], len(t or ""), "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, base, "en", "a", len(base), "extra")], DDL).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.read.parquet(f"{ODD}/documents.parquet")


def collected(df):
    return {tuple(r) for r in df.collect()}


def texts_of(df):
    return {r.doc_id: r.text for r in df.where("doc_id is not null").select("doc_id", "text").collect()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines_agree_with_sql(spark, odd, docs, tmp_path):
    docs.where("doc_id is not null").coalesce(1).write.parquet(str(tmp_path / "made"))
    for table, path in ((odd, f"{ODD}/documents.parquet"), (docs.where("doc_id is not null"), f"{tmp_path}/made/*.parquet")):
        con = duck(ODD)
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        assert_same(line_dedup.line_report(table), con, line_dedup.LINE_REPORT_SQL)


def brute_groups(texts):
    sets = {}
    for i, text in texts.items():
        w = words(text, fold=True)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_agree_with_all_pairs(docs, odd):
    for table in (docs, odd.where("doc_id < 400")):
        assert collected(near_dedup.near_duplicate_groups(table)) == brute_groups(texts_of(table))


def test_near_copies_in_repeated_rows(spark):
    # Made-up texts: pairs of near copies, with all rows listed twice, or every third one.
    texts = [(2 * k + n, prose(60, k) + end) for k in range(30) for n, end in enumerate(("", " end"))]
    long = [(100, prose(900, 77)), (101, prose(900, 77) + " end")]
    for again in (1, 3):
        rows = [*texts, *long]
        table = spark.createDataFrame([*rows, *rows[::again]], "doc_id long, text string")
        assert collected(near_dedup.near_duplicate_groups(table)) == brute_groups(dict(rows))


def test_long_texts_are_confirmed_on_full_sets(spark):
    long = prose(4000, 5).replace("w", "v")
    near, far = (re.sub(r"v\d+", lambda m, n=n: "x" if hash_of(m[0]) % n == 0 else m[0], long) for n in (40, 8))
    table = spark.createDataFrame([(1, long), (2, near), (3, far)], "doc_id long, text string")
    assert collected(near_dedup.near_duplicate_groups(table)) == brute_groups(texts_of(table))


def test_many_long_near_copies_give_few_pairs(spark):
    # Made-up texts of 900 words; each copy lacks a few words of its own.
    base = prose(900, 11).split()
    texts = {k: " ".join(w for i, w in enumerate(base) if i % 300 != k % 300) for k in range(300)}
    far = {1000 + k: " ".join(w for i, w in enumerate(base) if i % 19 != k) for k in range(12)}
    table = spark.createDataFrame([*texts.items(), *far.items()], "doc_id long, text string")
    assert collected(near_dedup.near_duplicate_groups(table)) == brute_groups(texts | far)


def test_near_copies_are_not_compared_as_all_pairs(spark):
    # Made-up texts of 900 words, too long to be compared at once; each copy lacks about nine words.
    base, n = prose(900, 11).split(), 200
    texts = {k: " ".join(w for i, w in enumerate(base) if hash_of(f"{i} {k}") % 100) for k in range(n)}
    kept = {*stored_files(spark)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert collected(near_dedup.near_duplicate_groups(table)) == brute_groups(texts)
    pairs = [f for f in {*stored_files(spark)} - kept if f.endswith(".parquet") and re.search("/(similar-pairs|pairs-between)", f)]
    assert 0 < spark.read.parquet(*pairs).count() < near_dedup.LISTED * n < n * (n - 1) / 2


def hash_of(text):
    return int(digest(text)[:8], 16)


def test_passages_agree_with_all_runs(docs, odd):
    for table in (docs.where("doc_id is not null"), odd):
        texts, first, want = texts_of(table), {}, set()
        for i in sorted(texts):
            w = words(texts[i])
            for k in range(len(w) - 12):
                first.setdefault(tuple(w[k : k + 13]), i)
        for i, text in texts.items():
            w = words(text)
            gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
            want.add((i, len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone))))
        assert collected(passages.without_repeated_passages(table, digest=True)) == want


def test_measures_of_quality(docs, odd):
    for table in (docs.where("doc_id is not null"), odd):
        for r in quality_rules.quality_report(table).join(table.select("doc_id", "text"), "doc_id").collect():
            w, runs, inside = words(r.text), {}, set()
            for k in range(len(w) - 4):
                runs.setdefault(tuple(w[k : k + 5]), []).append(k)
            for places in runs.values():
                if len(places) > 1:
                    inside |= {k + j for k in places for j in range(5)}
            lines = [x for x in (r.text or "").split("\n") if words(x)]
            want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(inside))
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
            assert r.base_failed == (len(w) < 10 or 100 * len(inside) > 20 * len(w))
            assert not (r.kept and r.base_failed)


def test_quality_ranges_reject_outliers_only(spark):
    plain = [(k, prose(50 + k, k), "en", "s") for k in range(200)]
    noisy = [(1000 + k, prose(50, k).replace(" ", "### "), "en", "s") for k in range(5)]
    table = spark.createDataFrame([*plain, *noisy], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(table).collect()}
    assert kept == {k for k, *_ in plain}


def test_texts_that_say_words_several_times_in_a_row_are_rejected(spark):
    # Made-up texts. The range of a group of any size grows from that of its language.
    plain = [(k, prose(50 + k, k), "en", "st"[k % 40 == 0]) for k in range(200)]
    echoes = [(1000 + k, re.sub(r"(\w+)", r"\1 \1 \1", prose(50, k)), "en", "st"[k % 2]) for k in range(6)]
    table = spark.createDataFrame([*plain, *echoes], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.keep_good(table).collect()} == {k for k, *_ in plain}


def test_mix_meets_targets(odd, docs):
    for table in (odd, docs):
        report = mixing.mix_report(table).join(table.select("doc_id", "source"), "doc_id").collect()
        total = sum(r.size for r in report)
        names = sorted({r.source for r in report}, key=lambda s: (s is None, s or ""))
        size = {s: sum(r.size for r in report if r.source == s) for s in names}
        weight, target, rest = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}, {}, 1.5 * sum(size.values())
        open_names = set(names)
        while full := {s for s in open_names if rest * weight[s] / sum(weight[x] for x in open_names) > 2 * size[s]}:
            target |= {s: 2 * size[s] for s in full}
            rest -= sum(2 * size[s] for s in full)
            open_names -= full
        target |= {s: rest * weight[s] / sum(weight[x] for x in open_names) for s in open_names}
        assert total
        for s in names:
            taken = sum(r.taken for r in report if r.source == s)
            if table is odd:
                assert abs(next(r.target for r in report if r.source == s) - target[s]) < 1e-3
                assert abs(taken - target[s]) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in report)


def test_mixed_texts_hold_what_the_mix_takes(odd):
    taken = mixing.mix_report(odd).agg(F.sum("taken")).first()[0]
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert sum(len(words(r.text)) for r in mixed.select("text").collect()) == taken


def test_packing_places_every_word_once(docs):
    rows = packing.pack_documents(docs).collect()
    assert sum(r.words for r in rows) == sum(len(words(r.text)) for r in docs.collect())
    sequences = {}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.capacity), []).append((r.place, r.words))
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        end = 0
        for place, size in sorted(parts):
            assert place == end
            end += size
        assert end <= capacity == min(n for n in packing.LENGTHS if n >= end)


def test_packed_texts_of_repeated_rows(docs):
    # Made-up rows: all of them three times, and an id that has two texts.
    again = docs.unionByName(docs).unionByName(docs).unionByName(docs.where("doc_id = 4").withColumn("text", F.lit("another text")))
    rows = packing.packed_texts(again).collect()
    assert all(len(words(r.text)) == r.words for r in rows)
    parts = {}
    for r in rows:
        parts.setdefault((r.doc_id, r.start), []).append(r.text)
    for doc in {(r.doc_id, r.text) for r in again.collect() if words(r.text)}:
        spelled = words(doc[1])
        for start in range(0, len(spelled), max(packing.LENGTHS)):
            piece = spelled[start : start + max(packing.LENGTHS)]
            assert sum(words(t) == piece for t in parts[doc[0], start]) == (1 if doc[1] == "another text" else 3)
    places = {(r.sequence_id, r.place) for r in rows}
    assert len(places) == len(rows) == sum(map(len, parts.values()))


def test_texts_are_packed_without_a_copy_of_them(spark, tmp_path):
    # Made-up texts of words that differ, so files can't shrink; each row is there twice.
    rows = [(k, " ".join(digest(f"{k} {j}") for j in range(60))) for k in range(400)]
    spark.createDataFrame([row for row in rows for _ in range(2)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    kept = {*stored_files(spark)}
    assert packing.packed_texts(spark.read.parquet(f"{tmp_path}/docs")).count() == 800
    assert sum(os.path.getsize(path) for path in {*stored_files(spark)} - kept) < 0.1 * sum(len(t) for _, t in rows)


def stored_files(spark):
    for folder, _, files in os.walk(shared_dir(spark).removeprefix("file:")):
        yield from (os.path.join(folder, name) for name in files)


def test_pseudonyms_keep_formats_and_turn_back():
    # All personal data here is made up for the test.
    text = (
        "Card 4111 1111 1111 1111 or 4111111111111111, +1 (017) 555-7713. 144.137.247.239. Born 2024-02-29, "
        'not 2023-02-30, mail bob.42@mail8.example.com, token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce", 1234567890123456'
    )
    new, count = pseudonyms.pseudonymize(text, b"key")
    assert count == 7 and len(new) == len(text.replace("144.137.247.239", re.findall(r"\. ([\d.]+)\. Born", new)[0]))
    for old in ("4111", "555-7713", "144.137", "2024-02-29", "bob.42", "b44e15"):
        assert old not in new
    assert "2023-02-30" in new and "1234567890123456" in new
    spaced, plain = re.search(r"Card ([\d ]+) or (\d+),", new).groups()
    assert spaced.replace(" ", "") == plain and pseudonyms.check_digit(plain[:-1]) == plain[-1]
    assert pseudonyms.pseudonymize(new, b"key", back=True)[0] == text
    assert sorted(pseudonyms.permute(k, 37, b"k", "t") for k in range(37)) == list(range(37))


def test_language_of_held_out_documents(odd):
    report = language_id.language_report(odd).join(odd.select("doc_id", "lang", "text"), "doc_id").collect()
    judged = [r for r in report if r.held_out and r.lang and re.search(r"[^\W\d_]", r.text or "")]
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) > 0
    assert all(0 <= r.score <= 1 for r in report)
    assert all(r.lang_pred == "und" for r in report if not re.search(r"[^\W\d_]", r.text or ""))


def test_rare_languages_are_learned_from_large_tables(spark):
    # Three made-up languages; the third has 20 of 3,020 rows.
    rows = [(k, " ".join(f"{'xyz'[n]}{'abcdef'[(k + j) % 6]}{'pqr'[n]}{'uvw'[j % 3]}" for j in range(12)), ("one", "two", "rare")[n])
            for k, n in enumerate([0, 1] * 1500 + [2] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table, rows=60)
    assert model.languages == ["one", "rare", "two"]
    told = language_id.predict(table.where("lang = 'rare'"), model).select("language.lang").collect()
    assert [r.lang for r in told] == ["rare"] * 20
    shares = language_id.sample_shares({"a": 10_000_000, "b": 500, "c": 20_000}, 20_000)
    assert shares["b"] == 1 and shares["c"] * 20_000 == shares["a"] * 10_000_000 == 9750


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for report in (
        line_dedup.line_report, near_dedup.near_duplicate_groups, passages.without_repeated_passages, quality_rules.quality_report,
        mixing.mix_report, packing.pack_documents, pseudonyms.pseudonymized_documents, language_id.language_report,
    ):
        assert report(none).collect() == []


def test_filters_keep_the_columns(docs):
    for stage in (quality_rules.keep_good, line_dedup.without_repeated_lines, near_dedup.keep_one_of_each, mixing.mixed_documents):
        assert stage(docs).columns == docs.columns


def test_numbers_stay_linked_in_all_layouts():
    # Invented numbers.
    key = pseudonyms.TRIAL_KEY
    phones = ["(617) 555-7713", "617-555-7713", "+1 617-555-7713", "+1 (617) 555-7713", "+1-617-555-7713"]
    new = [pseudonyms.pseudonymize(f"Call {p} now", key)[0] for p in phones]
    assert len({re.sub(r"\D", "", t)[-10:] for t in new}) == 1 and "5557713" not in re.sub(r"\D", "", new[0])
    for text in (*phones, "12/25/1990", "25/12/1990", "1990-12-25", "03.04.2001", "123-45-6789"):
        changed, count = pseudonyms.pseudonymize(f"On {text}, yes", key)
        assert count == 1 and text not in changed
        assert pseudonyms.pseudonymize(changed, key, back=True) == (f"On {text}, yes", 1)
    for text in ("000-12-3456", "13/13/1990", "666-01-0001"):
        assert pseudonyms.pseudonymize(text, key) == (text, 0)


def test_pseudonyms_of_a_table(spark):
    rows = spark.createDataFrame([(1, "Call 617-555-7713"), (2, None), (3, ""), (None, "617-555-7713 again")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonyms.pseudonymized_documents(rows).collect()}
    assert got[1][1] == got[None][1] == 1 and got[1][0][5:] == got[None][0][:12] != "617-555-7713"
    assert got[2][0] is None and got[3] == ("", 0)
