"""Quality scores of documents from surface features of their whole texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewind.llm.additive_model import AdditiveModel, fit
from rewind.llm.shingles import encoded
from rewind.llm.staging import stored
from rewind.session import ship_package

#: Labelled documents that the model is fitted to at most, on average over the hash sample.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

FEATURES = (
    "log_bytes", "upper", "lower", "digits", "spaces", "stops", "exclamations", "symbols",
    "log_words", "word_length", "distinct_words", "top_word", "log_line", "distinct_lines", "end_stops", "symbol_words",
)
_CLASSES = np.zeros((256, 7))
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\n", b".,;:", b"!?")):
    _CLASSES[list(_chars), _k] = 1
_CLASSES[33:127, 6] = 1 - _CLASSES[33:127, :6].sum(1)
_SYMBOLS = tuple(bytes([c]) for c in range(33, 127) if _CLASSES[c, 6] or c in b"!?")


def features(text: str | None) -> list[float]:
    """The values named in FEATURES; all 0 for an empty or null text."""
    data = encoded(text)
    words = data.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts = len(words), Counter(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        np.log(len(data)), *shares, np.log(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        np.log(len(data) / len(lines)), len(set(lines)) / len(lines), sum(x.endswith((b".", b"!", b"?")) for x in lines) / len(lines),
        sum(c for w, c in counts.items() if w.endswith(_SYMBOLS)) / n,
    ]


def _measured(batches):
    for batch in batches:
        values = [features(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "features"])


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, features) of all documents, written once."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return stored(docs.mapInArrow(_measured, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>"), "features")


def train(measured: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model to labelled documents: ``labels`` has doc_id and label (0 or 1).

    Of more than ``sample_rows`` labelled documents, a share chosen by a hash of the id is
    used. Null labels and ids are left out; repeated ids count as often as they occur.
    """
    known = measured.join(labels.select("doc_id", "label").where("label in (0, 1)"), "doc_id")
    share = min(1.0, sample_rows / max(1, known.count()))
    rows = known.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {share * 1_000_000}")).orderBy("doc_id", "label", "features").select("features", "label").toPandas()
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["label"].to_numpy(float))


def score_measured(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Rows (doc_id, score): the probability of label 1 for every measured document."""

    def score(batches):
        for batch in batches:
            x = batch.column(1).values.to_numpy().reshape(len(batch), len(FEATURES)) if len(batch) else np.zeros((0, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return measured.mapInArrow(score, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, that the model scores at ``threshold`` or more."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)

    def score(batches):
        for batch in batches:
            x = np.array([features(t.as_py()) for t in batch.column(at)]).reshape(len(batch), len(FEATURES))
            yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(score, docs.schema)
