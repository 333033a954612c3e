"""Masked pseudo-likelihood scores from a bidirectional window network.

Every word is predicted from the words on both sides of it, as if it were masked.
The sum of the log-probabilities scores the document: fluent text is predictable,
noise is not. A word's probability is that of its class, given by the network, times
the word's share of the class, taken from counts over the whole corpus. The most
frequent words are classes of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import hash_strings, map_slices, slices, split_words, sum_by_group

#: Words predicted from this many words on each side.
REACH = 2


def hashed_words(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word in lower case, and the number of words of each text."""
    words, codes, counts = split_words(pc.utf8_lower(texts))
    return (hash_strings(words) >> np.uint64(64 - bits)).astype(np.int64)[codes], counts


@dataclass
class WordClasses:
    """Class of every bucket, and the log-share of the bucket in its class."""
    bits: int
    class_of: np.ndarray
    log_share: np.ndarray
    log_prior: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, own: int, shared: int) -> WordClasses:
        """Give the ``own`` most frequent buckets a class each and deal out the rest."""
        class_of = own + np.arange(len(counts)) % shared
        top = np.argsort(-counts, kind="stable")[:own]
        class_of[top] = np.arange(len(top))
        smoothed = counts + 1.0
        totals = np.bincount(class_of, smoothed, own + shared)
        return cls(len(counts).bit_length() - 1, class_of.astype(np.int16),
                   np.log(smoothed / totals[class_of]).astype(np.float32), np.log(totals / totals.sum()).astype(np.float32))


class WindowNetwork:
    """One hidden layer over the classes of the surrounding words.

    All parameters lie in one vector, so that networks trained apart can be averaged.
    """

    def __init__(self, classes: int, hidden: int, values: np.ndarray):
        self.classes, self.hidden, self.values = classes, hidden, values
        shapes = [(2 * REACH, classes + 1, hidden), (hidden,), (hidden, classes), (classes,)]
        cuts = np.cumsum([0, *(int(np.prod(shape)) for shape in shapes)])
        self.parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        self.inputs, self.bias, self.outputs, self.prior = (values[part].reshape(shape) for part, shape in zip(self.parts, shapes))

    @classmethod
    def start(cls, log_prior: np.ndarray, hidden: int) -> WindowNetwork:
        """Small random weights; without context the class shares are predicted."""
        classes, random = len(log_prior), np.random.default_rng(11)
        size = 2 * REACH * (classes + 1) * hidden + hidden + hidden * classes + classes
        network = cls(classes, hidden, random.normal(0, 0.1, size).astype(np.float32))
        network.bias[:] = 0
        network.prior[:] = log_prior
        return network

    def forward(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and unscaled class scores for rows of context classes."""
        total = self.inputs[0][context[:, 0]]
        for i in range(1, 2 * REACH):
            total += self.inputs[i][context[:, i]]
        total += self.bias
        hidden = np.tanh(total, out=total)
        scores = hidden @ self.outputs
        scores += self.prior
        return hidden, scores

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log-probability of each target class."""
        scores = self.forward(context)[1]
        scores -= scores.max()
        chosen = scores[np.arange(len(target)), target]
        return chosen - np.log(np.exp(scores, out=scores).sum(1) + np.float32(1e-30))

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss of predicting ``target``."""
        (hidden, error), rows = self.forward(context), np.arange(len(target))
        error -= error.max(1, keepdims=True)
        np.exp(error, out=error)
        error /= error.sum(1, keepdims=True) * np.float32(len(target))
        error[rows, target] -= np.float32(1 / len(target))
        back = (error @ self.outputs.T) * (1 - hidden ** 2)
        # A product with a 0/1 matrix adds up the rows of each class faster than indexed addition.
        inputs, member = [], np.zeros((len(target), self.classes + 1), np.float32)
        for i in range(2 * REACH):
            member[rows, context[:, i]] = 1
            inputs.append((member.T @ back).ravel())
            member[rows, context[:, i]] = 0
        return np.concatenate([*inputs, back.sum(0), (hidden.T @ error).ravel(), error.sum(0)])


def contexts(classes: np.ndarray, counts: np.ndarray, edge: int, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Classes around the ``chosen`` words; ``edge`` stands for what is outside the text."""
    spaced = np.full(len(classes) + REACH * (len(counts) + 1), edge, np.int16)
    place = np.arange(len(classes)) + REACH * np.repeat(np.arange(1, len(counts) + 1), counts)
    spaced[place] = classes
    place = place[chosen]
    return np.stack([spaced[place + step] for step in (*range(-REACH, 0), *range(1, REACH + 1))], 1)


@dataclass
class MaskedModel:
    words: WordClasses
    network: WindowNetwork


def count_buckets(documents: DataFrame, bits: int) -> np.ndarray:
    """Occurrences of every word bucket in all texts, added up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            total += np.bincount(hashed_words(batch.column("text"), bits)[0], minlength=1 << bits)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def fit_masked_model(documents: DataFrame, *, own_classes: int = 96, shared_classes: int = 32, hidden: int = 32,
                     every: int = 1, rounds: int = 1, rate: float = 3e-3, batch: int = 512, bits: int = 18) -> MaskedModel:
    """Train on all of ``documents`` (``text``).

    Word counts cover every word. In each round every task trains a copy of the
    network on every word of all its texts (with ``every`` above 1, on one in so many);
    the copies are averaged, weighted by the words they saw. What reaches the driver has
    the size of the network and of the bucket counts.
    """
    words = WordClasses.build(count_buckets(documents, bits), own_classes, shared_classes)
    network = WindowNetwork.start(words.log_prior, hidden)
    for _ in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast(MaskedModel(words, network))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words = shared.value.words
            own = WindowNetwork(shared.value.network.classes, hidden, shared.value.network.values.copy())
            mean, square, steps, seen = np.zeros_like(own.values), np.zeros_like(own.values), 0, 0
            for part in (part for whole in batches for part in slices(whole, "text")):
                buckets, counts = hashed_words(part.column("text"), words.bits)
                classes = words.class_of[buckets]
                chosen = np.random.default_rng(len(classes)).permutation(np.arange(seen % every, len(classes), every))
                around, target = contexts(classes, counts, own.classes, chosen), classes[chosen]
                for at in np.array_split(np.arange(len(chosen)), max(1, len(chosen) // batch)) if len(chosen) else ():
                    slope, steps = own.gradient(around[at], target[at]), steps + 1
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    own.values -= rate * (mean / (1 - 0.9 ** steps)) / (np.sqrt(square / (1 - 0.999 ** steps)) + 1e-8)
                seen += len(classes)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own.values))), pa.array(own.values * float(seen), pa.float64()),
                                                  pa.array(np.full(len(own.values), seen))], ["place", "value", "weight"])

        rows = (documents.select("text").mapInArrow(train, "place long, value double, weight long").groupBy("place")
                .agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow())
        values = network.values.copy()
        values[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
        network = WindowNetwork(network.classes, hidden, values)
    return MaskedModel(words, network)


def score_texts(documents: DataFrame, model: MaskedModel, *, at_once: int = 2_048) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` for every row.

    ``log_likelihood`` sums the log-probability of every word given its neighbours;
    ``per_word`` is its mean. A text without words has 0 and null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        words, network = shared.value.words, shared.value.network

        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            buckets, counts = hashed_words(batch.column("text"), words.bits)
            classes = words.class_of[buckets]
            around = contexts(classes, counts, network.classes)
            logs = words.log_share[buckets].astype(np.float64)
            for start in range(0, len(classes), at_once):
                part = slice(start, start + at_once)
                logs[part] += network.log_probability(around[part], classes[part])
            total = sum_by_group(logs, counts)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(total),
                 pa.array(total / np.maximum(counts, 1), mask=counts == 0)], ["doc_id", "n_words", "log_likelihood", "per_word"])
        return score

    return map_slices(documents.select("doc_id", "text"), "text", make,
                      "doc_id long, n_words long, log_likelihood double, per_word double")
