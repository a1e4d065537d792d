"""The pipeline from documents to packed sequences, on made-up documents."""

import corpus_pipeline


def prose(n, seed):
    """Made-up words that hardly repeat."""
    return " ".join(f"w{(k * k * 7 + seed * 131 + k) % 50021}" for k in range(n))


def test_which_documents_remain(spark, tmp_path):
    shared = "This very line stands in many documents."
    texts = {k: f"{prose(80, k)}\n{shared}\n{prose(60, k + 500)}" for k in range(60)}
    texts[60] = prose(20_000, 999)
    # Copies in pairs: a line that three documents share would go before near duplicates are looked for.
    copies = {100: texts[3], 101: texts[5] + " end", 102: "begin " + texts[4]}
    bad = {200: None, 201: "", 202: "too short", 203: "a b c d e " * 40}
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in (texts | copies | bad).items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    groups = [{3, 100}, {5, 101}, {4, 102}]
    left = {r.doc_id for r in pieces}
    assert left <= set(texts) | set(copies)
    assert all(len(left & group) <= 1 for group in groups)
    assert sum(shared.split()[2:5] == r.text.split()[k : k + 3] for r in pieces for k in range(r.words)) <= 2
    assert all(len(r.text.split()) == r.words for r in pieces)

    sequences, whole = {}, " ".join(texts[60].split())
    for r in pieces:
        sequences.setdefault((r.sequence_id, r.capacity), []).append((r.place, r.words))
        assert r.doc_id != 60 or r.text in whole
    for (_, capacity), parts in sequences.items():
        parts.sort()
        assert [place for place, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
