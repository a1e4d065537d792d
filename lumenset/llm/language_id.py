"""Language of texts by error-correcting output codes.

Each language gets a codeword of bits. For each bit, a binary classifier over three-byte runs within
words tells the languages with a 1 from those with a 0. A text's language is the one whose codeword
loses least against the classifiers' margins, each weighted by how well its classifier separates the
languages. Close calls are marked as ambiguous.

The classifiers learn from a bounded sample of labelled rows (`TRAINING_ROWS`), picked by a hash of
the id. Each language has an equal share of it; those with fewer rows give all, and the others share
what is left, so a rare language is learned from a table of any size. The runs are counted by Spark, and only their counts per language, of fixed size, reach the
driver. Texts that are null or hold no letter get `und`, as does everything when there is nothing to
learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.llm.words import by_slices, sliced, split_words
from lumenset.session import ship_package

UNKNOWN = "und"
#: Labelled rows to learn from, on average.
TRAINING_ROWS = 20_000
#: Runs are counted in so many cells.
CELLS = 2**15
#: Languages whose chances differ by less are ambiguous.
CLOSE = 0.2
#: How much the margin of a mean run counts.
SCALE = 4.0


def code_matrix(count: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``count`` languages, as rows.

    Up to six languages get all ways to split them in two; more get random codes that lie far apart.
    """
    if count <= 6:
        splits = np.arange(1, 2 ** max(count - 1, 1))
        return np.array([[1 if k and s >> (k - 1) & 1 else -1 for s in splits] for k in range(count)])
    rng = np.random.default_rng(seed)
    tries = [rng.choice([-1, 1], (count, int(np.ceil(10 * np.log2(count))))) for _ in range(50)]
    return max(tries, key=lambda m: -np.max(m @ m.T - np.eye(count) * m.shape[1]))


def _runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each three-byte run within the words, their edges included, and its word's number."""
    text = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode(), np.uint8)
    edge = text == 32
    word = np.cumsum(edge)[1:-1] - 1
    a, b, c = (text[k : len(text) - 2 + k].astype(np.uint32) for k in range(3))
    cells = ((a * 65536 + b * 256 + c) * np.uint32(2654435761)) >> np.uint32(17)
    inside = ~edge[1:-1]
    return cells[inside] % CELLS, word[inside]


def _word_table(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, the number of each text's words among them, and the texts' offsets."""
    words, offsets = split_words(texts)
    coded = pc.utf8_lower(words).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), offsets


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_slices(batches):
        for lang in batch.column("lang").unique().to_pylist():
            words, codes, _ = _word_table(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            cells, word = _runs(words)
            counts = np.bincount(cells, np.bincount(codes, minlength=len(words))[word] if len(codes) else None, CELLS)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used].astype(np.int64))],
                names=["lang", "cell", "n"],
            )


class Model:
    """Languages, their codewords, and per bit a weight for each cell and one for the classifier."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.codes = code_matrix(len(self.languages))
        shares = np.array([(counts[k] + 0.1) / (counts[k].sum() + 0.1 * CELLS) for k in self.languages]).reshape(-1, CELLS)
        bits = self.codes.shape[1]
        self.weights = np.zeros((CELLS, bits), np.float32)
        self.trust = np.ones(bits)
        for bit in range(bits if len(self.languages) > 1 else 0):
            one = self.codes[:, bit] > 0
            self.weights[:, bit] = np.log(shares[one].mean(axis=0)) - np.log(shares[~one].mean(axis=0))
            margins = shares @ self.weights[:, bit] * self.codes[:, bit]
            self.trust[bit] = max(margins.min(), 0.01)
        self.trust /= self.trust.mean()

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the number of the best language, its chance, and how far the next is behind."""
        words, codes, offsets = _word_table(pc.fill_null(texts, ""))
        cells, word = _runs(words)
        sizes = np.bincount(word, minlength=len(words))
        totals = np.concatenate(([0], np.cumsum(sizes[codes]))) if len(codes) else np.zeros(1)
        n = np.maximum(totals[offsets[1:]] - totals[offsets[:-1]], 1)
        loss = np.zeros((len(texts), len(self.languages)))
        for bit in range(self.codes.shape[1]):
            by_word = np.bincount(word, self.weights[cells, bit], len(words))
            sums = np.concatenate(([0], np.cumsum(by_word[codes]))) if len(codes) else np.zeros(1)
            margin = SCALE * (sums[offsets[1:]] - sums[offsets[:-1]]) / n
            loss += self.trust[bit] * np.logaddexp(0, -margin[:, None] * self.codes[None, :, bit])
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        second = ranked[:, -2] if len(self.languages) > 1 else np.zeros(len(texts))
        return chance.argmax(axis=1), ranked[:, -1], ranked[:, -1] - second


def sample_shares(counts: dict[str, int], rows: int) -> dict[str, float]:
    """The share of each language's rows to learn from, given their ``counts``, for ``rows`` rows together."""
    shares, left = {}, rows
    for k, lang in enumerate(sorted(counts, key=counts.get)):
        # At least one row on average, however many languages there are.
        taken = min(counts[lang], max(left / (len(counts) - k), 1))
        shares[lang], left = taken / counts[lang], left - taken
    return shares


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """A model from ``labelled`` (doc_id, text, lang), or None when no row has a text and a language."""
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null")
    shares = sample_shares({r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}, rows)
    if not shares:
        return None
    taken = labelled.sparkSession.createDataFrame(list(shares.items()), "lang string, share double")
    sample = labelled.join(F.broadcast(taken), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) < F.col("share") * 2**40)
    counted = sample.select("text", "lang").mapInArrow(_count_runs, "lang string, cell int, n long")
    counts: dict[str, np.ndarray] = {}
    for lang, cell, n in counted.groupBy("lang", "cell").agg(F.sum("n")).collect():
        counts.setdefault(lang, np.zeros(CELLS))[cell] = n
    return Model(counts) if counts else None


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` (text and any others) with struct ``language``: ``lang``, ``score`` and ``ambiguous``."""
    ship_package(docs.sparkSession)

    def guess(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model is None:
            best, score, lead = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts))
            names = np.array([UNKNOWN])
        else:
            best, score, lead = model.predict(texts)
            names = np.array(model.languages, object)
        lang = np.where(lettered, names[best], UNKNOWN)
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(~lettered | (lead < CLOSE))],
            names=["lang", "score", "ambiguous"],
        )

    def of(texts: pa.Array) -> pa.Array:
        return sliced(guess)(texts)

    return docs.withColumn("language", F.arrow_udf(of, "struct<lang: string, score: double, ambiguous: boolean>")("text"))


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from three quarters of those that have a label.

    A document is held out of the learning when the CRC-32 of its id, divided by 4, leaves 2.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous"
    )
