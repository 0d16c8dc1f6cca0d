"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted with FTRL-proximal: every weight has a learning rate of its
own, and an L1 penalty holds weights at exactly zero until the evidence for
them is strong. What is left is a short list of weights, sent to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import WordIds, id_runs

FEATURE_BITS = 20
# Bound of the labelled texts that are learned from; more are thinned out evenly by a hash of their ids.
TRAINING_ROWS = 20_000
# Features of fewer training texts are left out.
LEAST_TEXTS = 5
EPOCHS = 8
ALPHA, BETA, L1 = 2.0, 1.0, 8.0
# Toxic texts are rare, so each counts as this many.
POSITIVE_WEIGHT = 2.0
PUNCTUATION = b".,;:!?\"'()[]"
MIX = np.uint64(0x9E3779B97F4A7C15)


class BareWordIds(WordIds):
    """Ids of words without punctuation at their ends."""

    def __missing__(self, word: bytes) -> int:
        bare = word.strip(PUNCTUATION)
        value = super().__missing__(word) if bare == word else self[bare]
        self[word] = value
        return value


def _feature_runs(texts: pa.Array, ids: WordIds) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, texts, features, rows within the run) per run of texts: words, pairs, and pairs with one word between."""
    for first, words, starts in id_runs(texts, ids):
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        features, owners = [words * MIX], [rows]
        for gap in (1, 2):
            together = rows[gap:] == rows[:-gap]
            features.append(((words[:-gap] * MIX + np.uint64(gap)) ^ words[gap:])[together] * MIX)
            owners.append(rows[gap:][together])
        yield first, len(starts) - 1, (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of ``1 << FEATURE_BITS`` features and, last, the bias. An example holds its different features."""
    size = (1 << FEATURE_BITS) + 1
    texts = np.zeros(size, np.int64)
    for own in examples:
        texts[own] += 1
    examples = [np.append(own[texts[own] >= LEAST_TEXTS], np.int32(size - 1)) for own in examples]
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            own = examples[k]
            p = 1 / (1 + np.exp(-np.clip(weights[own].sum(), -35, 35)))
            step = (p - labels[k]) * (POSITIVE_WEIGHT if labels[k] else 1)
            squares = n[own]
            grown = np.sqrt(squares + step * step)
            pull = z[own] + step - (grown - np.sqrt(squares)) / ALPHA * weights[own]
            z[own], n[own] = pull, squares + step * step
            weights[own] = np.where(np.abs(pull) <= L1, 0, (np.sign(pull) * L1 - pull) * ALPHA / (BETA + grown))
    return weights


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its different features."""
    ids = BareWordIds()
    for batch in batches:
        found = []
        for _, texts, features, owners in _feature_runs(batch.column("text"), ids):
            pairs = np.unique(owners << FEATURE_BITS | features)
            rows = np.searchsorted(pairs >> FEATURE_BITS, np.arange(texts + 1))
            own = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            found += [own[a:b] for a, b in zip(rows, rows[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("label"), pa.array(found, pa.list_(pa.int32()))], ["place", "label", "features"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit all rows of the sample, in an order that does not depend on how they arrive."""
    places, labels, examples = [], [], []
    for batch in batches:
        places.append(batch.column("place").to_numpy())
        labels.append(batch.column("label").to_numpy())
        examples += [row.values.to_numpy() for row in batch.column("features")]
    if examples:
        order = np.argsort(np.concatenate(places), kind="stable")
        examples = [examples[k] for k in order]
        weights = fit_ftrl(examples, np.concatenate(labels)[order])
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
          training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model: (features, weights) of all weights that are not zero.

    Rows without a label are left out. At most about ``training_rows`` rows are
    used; one task fits them. No rows, or rows of one label only, still give a
    model, which then knows no toxic words.
    """
    labelled = labelled.where(F.col(label_col).isNotNull())
    share = min(1.0, training_rows / max(1, labelled.select(id_col).count()))
    place = F.xxhash64(F.lit("toxicity"), id_col)
    chosen = labelled.select(place.alias("place"), F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text")) \
        .where(F.pmod("place", F.lit(1 << 20)) < int(share * (1 << 20)))
    examples = staged(chosen.mapInArrow(_examples, "place long, label int, features array<int>"), "toxicity_examples")
    # At most one row per feature comes back, whatever the corpus.
    weights = examples.repartition(1).mapInArrow(_fit, "feature long, weight double").toPandas()
    return weights["feature"].to_numpy(np.int64), weights["weight"].to_numpy(np.float64)


def toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without words. Repeated rows
    are scored alike. Other columns are ignored; an empty table gives an empty
    result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, values = shared.value
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[features] = values
        ids = BareWordIds()
        for batch in batches:
            total = np.full(batch.num_rows, weights[-1])
            for first, _, found, owners in _feature_runs(batch.column(1), ids):
                # A feature counts once per text; most weigh nothing and drop out before the sort.
                weighty = weights[found] != 0
                pairs = np.unique(owners[weighty] << FEATURE_BITS | found[weighty])
                np.add.at(total, first + (pairs >> FEATURE_BITS), weights[pairs & ((1 << FEATURE_BITS) - 1)])
            p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, "doc_id long, score double, predicted int")
