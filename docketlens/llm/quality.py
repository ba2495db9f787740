"""Document quality by gradient-boosted trees over statistics of the text.

The statistics of all documents are computed in one pass. Spark's histogram-based
boosted trees learn from those with a label; the fitted trees are then flattened
into arrays of features, thresholds and children, which numpy walks for a whole
batch at once, one step per level of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored
from docketlens.llm.words import Hasher, find_words, sorted_within, text_blocks

TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 20, 4, 64
ACCEPTED = 0.7
SEED = 7

#: Byte classes whose share of a text is a statistic.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".", b",", b"!?", b"%&*$#@^~|<>{}[]\\_=+", b"/:;", b"'\"()-"]
STATISTICS = len(_CLASSES) + 8


def text_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, stats): shares of byte classes, sizes, and how varied the words are."""
    members = np.zeros((len(_CLASSES), 256), dtype=bool)
    for row, chars in zip(members, _CLASSES):
        row[np.frombuffer(chars, np.uint8)] = True
    kind = np.where(members.any(axis=0), members.argmax(axis=0), len(_CLASSES)).astype(np.int64)
    of_class = (kind[:, None] == np.arange(len(_CLASSES))).astype(np.int64)
    hasher = Hasher()
    for batch in batches:
        for texts in text_blocks(batch.column(1)):
            n, data, words = len(texts.offsets) - 1, texts.data, find_words(texts)
            size = np.diff(texts.offsets)
            counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]) @ of_class
            text_of, n_words = words.text_of(), np.diff(words.ptr)
            lengths = (words.ends - words.starts).astype(float)
            total = np.maximum(n_words, 1)
            mean = np.bincount(text_of, lengths, n) / total
            spread = np.sqrt(np.maximum(np.bincount(text_of, lengths**2, n) / total - mean**2, 0))
            hashes = hasher.words(data, words)
            hashes = sorted_within(text_of, hashes)
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (np.diff(text_of) != 0) | (np.diff(hashes) != 0)
            distinct = np.bincount(text_of[new], minlength=n)
            marked = np.bincount(text_of, kind[data[words.ends - 1]] == 8, n) / total if len(text_of) else np.zeros(n)
            capital = np.bincount(text_of, kind[data[words.starts]] == 0, n) / total if len(text_of) else np.zeros(n)
            stats = np.column_stack([counts / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(n_words), mean, spread,
                                     distinct / total, distinct / np.sqrt(total), marked, capital])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, n),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, stats.size + 1, STATISTICS, dtype=np.int32)), pa.array(stats.ravel()))],
                ["doc_id", "stats"])


class Trees:
    """Boosted trees as arrays, one row per tree; a leaf points to itself."""

    def __init__(self, model):
        nodes = []
        for weight, tree in zip(model.treeWeights, model.trees):
            rows: list[list[float]] = []

            def add(node) -> int:
                at = len(rows)
                if node.getClass().getSimpleName() == "LeafNode":
                    rows.append([0, np.inf, at, at, weight * node.prediction()])
                else:
                    rows.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
                    rows[at][2], rows[at][3] = add(node.leftChild()), add(node.rightChild())
                return at

            add(tree._java_obj.rootNode() if hasattr(tree, "_java_obj") else tree._call_java("rootNode"))
            nodes.append(rows)
        longest = max(map(len, nodes))
        table = np.array([rows + [[0, np.inf, 0, 0, 0.0]] * (longest - len(rows)) for rows in nodes])
        self.feature, self.left, self.right = (table[:, :, i].astype(np.int64) for i in (0, 2, 3))
        self.threshold, self.value = table[:, :, 1], table[:, :, 4]
        self.depth = max(tree.depth for tree in model.trees)

    def probability(self, stats: np.ndarray) -> np.ndarray:
        row, tree = np.arange(len(stats))[:, None], np.arange(len(self.feature))
        at = np.zeros((len(stats), len(tree)), dtype=np.int64)
        for _ in range(self.depth):
            left = stats[row, self.feature[tree, at]] <= self.threshold[tree, at]
            at = np.where(left, self.left[tree, at], self.right[tree, at])
        return 1 / (1 + np.exp(-2 * self.value[tree, at].sum(axis=1)))


def _scores(trees: Trees | None, otherwise: float):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch.column(1).flatten().to_numpy().reshape(-1, STATISTICS)
            score = trees.probability(stats) if trees else np.full(len(stats), otherwise)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], ["doc_id", "score"])

    return scores


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from: a fixed quarter."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The probability that each document is of good quality.

    Returns (doc_id, held_out, score, predicted, learned), one row per input row.
    ``labels`` has doc_id and quality (1 good, 0 bad); other values are ignored.
    The trees learn from at most ``training_rows`` labelled documents outside the
    held-out quarter, chosen by a hash of their ids. A null text is empty. With no
    label to learn from all scores are 0.5 and ``learned`` is false, with labels of
    one kind the scores are it.
    """
    stats = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                   .mapInArrow(text_statistics, "doc_id long, stats array<double>"), "text-statistics")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
    learn = (stats.join(known, "doc_id").where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    learn = stored(learn.select(array_to_vector("stats").alias("features"), "label"), "training-rows")
    low, high = learn.agg(F.min("label"), F.max("label")).first()
    trees = None
    if low != high:
        trees = Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.2, seed=SEED).fit(learn))
    scored = stats.mapInArrow(_scores(trees, 0.5 if low is None else low), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"), F.lit(low is not None).alias("learned"))
