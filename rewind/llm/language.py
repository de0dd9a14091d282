"""Language of whole texts by unigram piece models, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, found by a forward
pass, so that no single segmentation has to be right. A text's words multiply up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.llm.pieces import SPACE, Pieces, WordNumbers, by_length, loaded, read_model
from rewind.session import ship_package

#: Documents the models are learned from at most, on average over the hash sample.
SAMPLE_DOCS = 10_000
UNKNOWN = "und"
#: Characters of a word scored at once, as text without spaces has words of any length. What
#: follows is scored given the characters before it, so a cut is no start of a word.
STRETCH, CONTEXT = 24, 16
#: Probability of a character that starts no known piece.
_OTHER = 1e-7


def words_of(text: str | None) -> list[str]:
    """Lower-cased words of a text, each marked as a word start.

    Of a long word, later stretches have no mark and repeat the ``CONTEXT`` characters before them.
    """
    out = []
    for word in (text or "").lower().replace(SPACE, " ").split():
        out.append(SPACE + word[:STRETCH])
        out += [word[at - CONTEXT : at + STRETCH] for at in range(STRETCH, len(word), STRETCH)]
    return out


def stretch_likelihoods(pieces: Pieces, codes: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log-probabilities (stretch, language) of equally long stretches, each given its context."""
    alpha = forward(pieces, codes, p)
    out = np.log(alpha[-1])
    later = codes[:, 0] != ord(SPACE)
    if later.any():
        out[later] -= np.log(alpha[CONTEXT, later])
    return out


def forward(pieces: Pieces, codes: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Summed probabilities of all segmentations: (prefix length, word, language)."""
    n, length = codes.shape
    alpha = np.zeros((length + 1, n, p.shape[1]))
    alpha[0] = 1
    for end in range(1, length + 1):
        alpha[end] = alpha[end - 1] * _OTHER
        for start, ids in pieces.ending_at(codes, end):
            rows = np.flatnonzero(ids >= 0)
            alpha[end, rows] += alpha[start, rows] * p[ids[rows]]
    return alpha


def piece_counts(pieces: Pieces, words: list[str], counts: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over all segmentations of the counted words."""
    out = np.zeros(len(pieces.text))
    for rows, codes in by_length(words):
        alpha = forward(pieces, codes, p)[:, :, 0]
        length = codes.shape[1]
        beta = np.zeros_like(alpha)
        beta[length] = 1
        for end in range(length, 0, -1):
            beta[end - 1] += beta[end] * _OTHER
            for start, ids in pieces.ending_at(codes, end):
                used = np.flatnonzero(ids >= 0)
                step = p[ids[used], 0] * beta[end, used]
                beta[start, used] += step
                np.add.at(out, ids[used], counts[rows[used]] * alpha[start, used] * step / alpha[length, used])
    return out


@dataclass
class LanguageModel:
    """Piece probabilities (piece, language) and the vocabulary file they belong to."""

    languages: list[str]
    p: np.ndarray
    vocabulary: bytes
    numbers: WordNumbers | None = None
    log_p: np.ndarray | None = None

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the known ones."""
        pieces = loaded(self.vocabulary)
        self.numbers = self.numbers or WordNumbers()
        before, words, order, sizes = self.numbers.number(map(words_of, texts))
        log_p = np.zeros((len(words), len(self.languages)))
        for rows, codes in by_length(words):
            for part in range(0, len(rows), 20_000):
                log_p[rows[part : part + 20_000]] = stretch_likelihoods(pieces, codes[part : part + 20_000], self.p)
        self.log_p = log_p = np.concatenate((self.log_p, log_p)) if before else log_p
        ends = np.cumsum(sizes)
        total = np.array([log_p[order[e - n : e]].sum(0) for e, n in zip(ends, sizes, strict=True)]).reshape(len(sizes), -1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        share = np.exp(total - total.max(1, keepdims=True))
        best = share.argmax(1)
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        score = np.where(lettered, 1 / share.sum(1), 0.0)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)], score


def learn(docs: DataFrame, vocabulary: str | None = None, sample_docs: int = SAMPLE_DOCS, passes: int = 2) -> LanguageModel:
    """Learn piece probabilities from ``docs`` (doc_id, text, lang).

    Every language may use an equal part of ``sample_docs`` documents, so that rare languages
    are learned too; of more, a share chosen by a hash of id and text is used. Rows with a
    null text or language are left out. Only piece counts, whose number is
    bounded by the vocabulary, reach the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = read_model(vocabulary)
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().collect()
    if sizes:
        shares = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, sample_docs / len(sizes) / n)))
        known = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    known = known.select("lang", "text")
    size = len(loaded(model).text)
    p: dict[str, np.ndarray] = {}

    for _ in range(passes):
        current = spark.sparkContext.broadcast(p)

        def count(batches, current=current):
            for batch in batches:
                langs = np.array(batch.column(0).to_pylist(), object)
                texts = np.array(batch.column(1).to_pylist(), object)
                for lang in sorted(set(langs)):
                    _, words, order, _ = WordNumbers().number(map(words_of, texts[langs == lang]))
                    start = current.value.get(lang, np.full(size, 1 / size))
                    used = piece_counts(loaded(model), words, np.bincount(order, minlength=len(words)), start[:, None])
                    ids = np.flatnonzero(used)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(used[ids])], ["lang", "piece", "uses"])

        uses = known.mapInArrow(count, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        p = {}
        for lang, rows in uses.groupby("lang"):
            counts = np.full(size, 0.01)
            counts[rows["piece"]] += rows["uses"]
            p[lang] = counts / counts.sum()
    languages = sorted(p)
    return LanguageModel(languages, np.stack([p[x] for x in languages], 1) if p else np.zeros((size, 0)), model)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: rows (doc_id, lang_pred, score).

    ``score`` is the probability of the prediction among the learned languages. A null
    text or one without a letter is ``und`` with score 0. Equal likelihoods go to the
    language first in alphabetical order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = spark.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            for part in range(0, len(batch), 1000):
                rows = batch.slice(part, 1000)
                langs, scores = shared.value.predict(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
