"""Ranked lexical search of many queries over a corpus, by a pair of trees.

Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
A term weighs floor(1000 * ln((2N + 2) / (2 df + 1))) for N documents with terms, df of them with this one.
A document gives a term that it holds tf times 10^9 tf div (1000 tf + 12 m) points, where m grows from 75
by 25 for a document of average length. A score is the sum of weight times points over a query's terms,
repeats included. All but the weight is integer arithmetic, so ties are real ties.

One pass over the texts writes the counts of the queries' terms, a small table. Each task then
builds a tree over a batch of its documents and meets the tree of the queries with it. A node of
either tree holds the largest value of each coordinate below it, so the product of two nodes is at
least the score of any pair below them. Where it doesn't reach the weakest k-th score of the node's
queries, all of these pairs are left out at once. The ranking is exact.

The queries are read in blocks of about ``BLOCK_ITEMS``, and each block meets all documents. Equal
query rows count once. Null or empty queries and texts have no terms. Documents without an id can't be
named and take no part; rows that repeat an id are documents of their own. Equal scores are ranked by id.
Other columns are ignored. Empty tables give no rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.corpus import ragged, read_documents, scratch_table, texts_of
from wardstat.llm.decontamination import read_benchmark

BLOCK_ITEMS = 4096
FAN = 16
#: Document nodes that are opened together before the next look at the k-th score.
OPENED = 8
#: In UTF-8 all bytes of characters beyond ASCII are 0x80 or more, and ``bytes.lower`` changes A-Z only.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
PART_BYTES = 1 << 20


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of about ``PART_BYTES`` each."""
    data, start = (text or "").encode().lower(), 0
    while start < len(data):
        gap = GAP.search(data, start + PART_BYTES)
        end = gap.start() if gap else len(data)
        yield TERM.findall(data, start, end)
        start = end


class Tree:
    """Sparse rows, and above them nodes that hold the largest value of each coordinate.

    ``levels[0]`` are the rows; node i of a level covers nodes i * FAN to (i + 1) * FAN - 1 of the level below.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.levels = [(starts, terms, values)]
        while len(self.levels[-1][0]) - 1 > FAN:
            self.levels.append(self._above(*self.levels[-1]))

    @staticmethod
    def _above(starts: np.ndarray, terms: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = len(starts) - 1
        keys = (np.repeat(np.arange(nodes) // FAN, np.diff(starts)) << 32) | terms
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        largest = np.maximum.reduceat(values[order], first) if len(first) else values
        keys = keys[first]
        return np.searchsorted(keys >> 32, np.arange(-(-nodes // FAN) + 1)), keys & 0xFFFFFFFF, largest

    def size(self, level: int) -> int:
        return len(self.levels[level][0]) - 1

    def below(self, level: int, nodes: np.ndarray) -> np.ndarray:
        """The children of nodes of ``level``."""
        children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return children[children < self.size(level - 1)]

    def products(self, level: int, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of nodes with a dense vector."""
        starts, terms, values = self.levels[level]
        sizes = starts[nodes + 1] - starts[nodes]
        at = ragged(starts[nodes], sizes)
        sums = np.concatenate([[0], np.cumsum(weights[terms[at]] * values[at])])
        ends = np.cumsum(sizes)
        return sums[ends] - sums[ends - sizes]


class Ranking:
    """The ``k`` best documents of each query so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        top = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[top], ids[top]
        if len(top) == self.k:
            self.least[item] = scores[top[-1]]


class ItemTree(Tree):
    """The tree of the queries: term weights times repeats. Similar queries lie next to each other."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int):
        super().__init__(starts, terms, weights)
        self.dense = np.zeros(vocabulary, np.int64)

    def search(self, docs: Tree, ids: np.ndarray, best: Ranking) -> None:
        """Meet the documents ``docs``, whose ids are ``ids``, and update ``best``."""
        top, doc_top = len(self.levels) - 1, len(docs.levels) - 1
        for node in range(self.size(top)):
            self._meet(top, node, docs, doc_top, np.arange(docs.size(doc_top)), ids, best)

    def _meet(self, level: int, node: int, docs: Tree, doc_level: int, nodes: np.ndarray, ids: np.ndarray, best: Ranking) -> None:
        starts, terms, weights = self.levels[level]
        span = slice(starts[node], starts[node + 1])
        self.dense[terms[span]] = weights[span]
        bounds = docs.products(doc_level, nodes, self.dense)
        self.dense[terms[span]] = 0
        weakest = best.least[node * FAN**level : (node + 1) * FAN**level].min()
        near = bounds >= weakest
        nodes, bounds = nodes[near], bounds[near]
        if not len(nodes):
            return
        if level:
            if doc_level:
                nodes = docs.below(doc_level, nodes)
            for child in self.below(level, np.array([node])):
                self._meet(level - 1, int(child), docs, max(doc_level - 1, 0), nodes, ids, best)
        elif doc_level:
            order = np.argsort(-bounds, kind="stable")
            for start in range(0, len(order), OPENED):
                opened = order[start : start + OPENED]
                opened = opened[bounds[opened] >= best.least[node]]
                if not len(opened):
                    break
                self._meet(0, node, docs, doc_level - 1, docs.below(doc_level, nodes[opened]), ids, best)
        else:
            best.add(node, bounds, ids[nodes])


def _counted(docs: DataFrame, shared) -> DataFrame:
    """Per document its number of terms, and which of the shared terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                counts, length = Counter(), 0
                for part in terms_of(text.as_py()):
                    length += len(part)
                    counts.update(map(number, part))
                counts.pop(None, None)
                lengths.append(length)
                found.append(counts)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            terms = pa.array([t for counts in found for t in counts], pa.int32())
            times = pa.array([n for counts in found for n in counts.values()], pa.int32())
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64())]
            columns += [pa.ListArray.from_arrays(offsets, x) for x in (terms, times)]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "times"])

    return docs.mapInArrow(run, "doc_id long, length long, terms array<int>, times array<int>")


def _flat(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _sparse_tree(
    kind: type[Tree], owners: np.ndarray, rows: int, terms: np.ndarray, values: np.ndarray, shares: np.ndarray, *more: int
) -> tuple[Tree, np.ndarray]:
    """A tree over the rows in the order of the term with the largest of ``shares``, and that order."""
    heaviest = np.full(rows, -1, np.int64)
    order = np.lexsort((shares, owners))
    last = np.flatnonzero(np.diff(owners[order], append=-1))
    heaviest[owners[order[last]]] = terms[order[last]]
    rank = np.argsort(heaviest, kind="stable")
    place = np.empty(rows, np.int64)
    place[rank] = np.arange(rows)
    order = np.argsort(place[owners], kind="stable")
    starts = np.searchsorted(place[owners][order], np.arange(rows + 1))
    return kind(starts, terms[order], values[order], *more), rank


def _ranked_in(counts: DataFrame, shared, k: int) -> DataFrame:
    """Per task and query, the ``k`` best documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, terms, repeats, weights, items, documents, all_terms = shared.value
        weighted = weights[terms] * repeats
        tree, rank = _sparse_tree(ItemTree, owners, items, terms, weighted, weighted, len(weights))
        best = Ranking(items, k)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            lengths = batch.column("length").to_numpy()
            held = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            found, times = _flat(batch.column("terms")), _flat(batch.column("times"))
            size = 75 + 25 * lengths * documents // all_terms
            points = 1_000_000_000 * times // (1000 * times + 12 * size[held])
            docs, order = _sparse_tree(Tree, held, len(ids), found, points, weights[found] * points)
            tree.search(docs, ids[order], best)
        counted = [len(x) for x in best.ids]
        columns = np.repeat(rank, counted), np.concatenate([*best.ids, np.zeros(0, np.int64)]), np.concatenate([*best.scores, np.zeros(0, np.int64)])
        yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each query with a score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    """
    context = docs.sparkSession.sparkContext
    docs = texts_of(docs).filter("doc_id is not null")
    items = items.select("item_id", items["text"].cast("string").alias("text")).distinct()
    blocks = items.count() // BLOCK_ITEMS + 1
    results = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [Counter(t for part in terms_of(row["text"]) for t in part) for row in rows]
        number = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
        counts = scratch_table(_counted(docs, context.broadcast(number)), "term_counts")
        documents, all_terms = counts.filter("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = np.zeros(len(number), np.int64)
        for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        owners = np.repeat(np.arange(len(rows)), [len(w) for w in wanted])
        terms = np.array([number[t] for w in wanted for t in w], np.int64)
        repeats = np.array([n for w in wanted for n in w.values()], np.int64)
        shared = context.broadcast((owners, terms, repeats, weights, len(rows), documents, max(all_terms, 1)))
        best = _ranked_in(counts.filter(F.size("terms") > 0), shared, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = scratch_table(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "ranked")
        names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        results.append(best.join(F.broadcast(names), "item"))
    found = results[0]
    for other in results[1:]:
        found = found.unionByName(other)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def lexical_search_query(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_documents(spark, root), read_benchmark(spark, root))
