"""Benchmark items inside documents, found by MinHash sketches sized to each item.

Whole-set MinHash cannot find a short item in a long document: their similarity is tiny
even when the item is contained entirely. Here the items are partitioned by size, and an
item of a partition keeps as many of its smallest hashes as a document may lack, plus one.
A document that contains enough of the item therefore holds at least one of them, so the
search misses nothing. The exact share of the item's shingles then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rewind.llm.shingles import encoded, shared, shingle_sequences, shingle_sets, word_hashes
from rewind.session import ship_package

#: Words of a shingle. Shorter items are one shingle of all their words.
WORDS = 5
#: Shingles of the items sent to the tasks at once (8 bytes each).
BLOCK_SHINGLES = 1_000_000


class ItemIndex:
    """Sketches and full sets of shingles of ``size`` words of a block of items."""

    def __init__(self, items: list[tuple], contained_pct: int, size: int):
        self.ids, texts = zip(*items, strict=True)
        self.sets, self.pct, self.size = list(shingle_sets(texts, size)), contained_pct, size
        keys, owners = [], []
        for k, s in enumerate(self.sets):
            largest = (1 << len(s).bit_length()) - 1  # of the item's size partition
            sketch = s[: largest * (100 - contained_pct) // 100 + 1]
            keys.append(sketch)
            owners.append(np.full(len(sketch), k))
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.concatenate(owners)[order]
        self.known = np.zeros(1 << 20, bool)
        self.known[self.keys >> np.uint64(44)] = True

    def matches(self, text_shingles: np.ndarray) -> list[tuple[int, int]]:
        """Items contained in a text given its shingles: (position of the item, shingles shared)."""
        probes = text_shingles[self.known[text_shingles >> np.uint64(44)]]
        first, last = np.searchsorted(self.keys, probes), np.searchsorted(self.keys, probes, "right")
        found = {int(k) for a, b in zip(first, last, strict=True) for k in self.owners[a:b]}
        if not found:
            return []
        whole = np.unique(text_shingles)
        both = ((k, shared(self.sets[k], whole)) for k in sorted(found))
        return [(k, n) for k, n in both if 100 * n >= self.pct * len(self.sets[k])]


def item_blocks(items: DataFrame, id_col: str, text_col: str, contained_pct: int) -> Iterator[ItemIndex]:
    """Indexes over all items by words of a shingle, each of a bounded number of shingles (or one longer item)."""
    held, room = defaultdict(list), defaultdict(lambda: BLOCK_SHINGLES)
    for i, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        size = min(WORDS, len(word_hashes([encoded(text)])[0]))
        if not size:
            continue
        held[size].append((i, text))
        room[size] -= len(text) // 2 + 1
        if room[size] <= 0:
            yield ItemIndex(held.pop(size), contained_pct, size)
            del room[size]
    for size, rest in held.items():
        yield ItemIndex(rest, contained_pct, size)


def contained_items(
    docs: DataFrame, items: DataFrame, contained_pct: int = 75, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Items of which a document holds at least ``contained_pct`` per cent of the shingles.

    Returns one row per document row and item: doc_id, item_id, n_item_shingles, n_shared
    and containment. The items are the stated query set: they go to the tasks in blocks of
    bounded size, one pass over the documents each, without a shuffle. Null and wordless
    texts match nothing. An item of under five words matches every document that holds these
    words in a row, so leave out items that are just common words. Either table may be empty;
    other columns are ignored.
    """
    ship_package(docs.sparkSession)
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, n_item_shingles long, n_shared long, containment double"
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    out = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items, item_id, item_text, contained_pct):
        out = out.union(docs.mapInArrow(_listed(docs.sparkSession.sparkContext.broadcast(index), to_arrow_type(items.schema[item_id].dataType)), schema))
    return out


def without_items(docs: DataFrame, items: DataFrame, contained_pct: int = 75, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents, all columns kept, that hold no item as ``contained_items`` finds them."""
    ship_package(docs.sparkSession)
    at = docs.columns.index(text_col)
    for index in item_blocks(items, item_id, item_text, contained_pct):
        docs = docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(index), at), docs.schema)
    return docs


def _listed(index, item_type: pa.DataType) -> Callable:
    def search(batches):
        block = index.value
        for batch in batches:
            rows = [
                (i, block.ids[k], len(block.sets[k]), n, n / len(block.sets[k]))
                for i, seq in zip(batch.column(0).to_pylist(), shingle_sequences((t.as_py() for t in batch.column(1)), block.size), strict=True)
                for k, n in block.matches(seq)
            ]
            if rows:
                ids, items, sizes, both, shares = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, batch.schema.field(0).type), pa.array(items, item_type), pa.array(sizes, pa.int64()), pa.array(both, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "n_item_shingles", "n_shared", "containment"],
                )

    return search


def _clean(index, at: int) -> Callable:
    def search(batches):
        for batch in batches:
            clean = [not index.value.matches(seq) for seq in shingle_sequences((t.as_py() for t in batch.column(at)), index.value.size)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return search
