"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each term;
the product of two vectors is the weight of that pair of terms. So a pair that is
toxic only together (an insult and the group it is aimed at) is learned even where
neither term is toxic alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tierline.llm.batches import hash_strings, map_slices, split_words, starts_of, sum_by_group
from tierline.llm.components import stored

#: Hashed terms: whole words, and the beginnings of longer words, which inflected
#: and compound words share.
STEMS = (5, 7)


@dataclass
class FactorizationMachine:
    """Bias, a weight for each hashed term, and a vector for each hashed term."""
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, terms: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-odds of each text, given its terms one text after another."""
        seen = np.flatnonzero(self.weights[terms] != 0)
        owner = np.repeat(np.arange(len(counts)), counts)[seen]
        terms, values, counts = terms[seen], values[seen], np.bincount(owner, minlength=len(counts))
        factors = self.vectors[terms] * values[:, None]
        pairs = sum_by_group(factors, counts) ** 2 - sum_by_group(factors ** 2, counts)
        return self.bias + sum_by_group(self.weights[terms] * values, counts) + pairs.sum(1) / 2


def hashed_terms(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, their values (log of 1 + occurrences)
    and their number per text.

    Words are lower-cased and stripped of everything but letters, so that marks
    put around or inside a word do not hide it.
    """
    words, codes, counts = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")
    length = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    keys = []
    for salt, size in enumerate((None, *STEMS)):
        term = plain if size is None else pc.utf8_slice_codeunits(plain, 0, size)
        hashed = ((hash_strings(term) + np.uint64(salt)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)
        used = (length > 0 if size is None else length > size)[codes]
        keys.append((owner[used] << bits) | hashed.astype(np.int64)[codes[used]])
    terms, times = np.unique(np.concatenate(keys), return_counts=True)
    return terms & ((1 << bits) - 1), np.log1p(times), np.bincount(terms >> bits, minlength=len(counts))


def terms_in_pairs(terms: np.ndarray, counts: np.ndarray, toxic: np.ndarray, neutral: np.ndarray, *, least_texts: int,
                   least_evidence: float = 6.0, most_terms: int = 1024) -> np.ndarray:
    """Those of the ``neutral`` terms that tell toxic texts from others only together with another one.

    Pairs are counted among the ``most_terms`` neutral terms that most toxic texts hold. Many
    pairs are tried, so a pair needs more evidence than a single term.
    """
    with_toxic = np.bincount(terms[np.repeat(toxic, counts)], minlength=len(neutral)) * neutral
    tried = np.sort(np.argsort(-with_toxic, kind="stable")[:most_terms])
    tried = tried[with_toxic[tried] >= least_texts]
    at = np.full(len(neutral), -1, np.int16)
    at[tried] = np.arange(len(tried))
    held, edges, together = at[terms], starts_of(counts), []
    for rows in (np.flatnonzero(toxic), np.flatnonzero(~toxic)):
        total = np.zeros((len(tried), len(tried)), np.float32)
        for part in np.array_split(rows, len(rows) // 1000 + 1):
            table = np.zeros((len(part), len(tried)), np.float32)
            for row, text in enumerate(part):
                found = held[edges[text]:edges[text + 1]]
                table[row, found[found >= 0]] = 1
            total += table.T @ table
        together.append(total)
    sizes = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    overall = (together[0] + together[1] + 1) / (sum(sizes) + 2)
    evidence = np.abs(together[0] / sizes[0] - together[1] / sizes[1]) / np.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1]))
    np.fill_diagonal(evidence, 0)
    return tried[(evidence >= least_evidence).any(1)]


def train(terms: np.ndarray, values: np.ndarray, counts: np.ndarray, labels: np.ndarray, *, bits: int,
          factors: int = 4, epochs: int = 24, rate: float = 0.1, decay: float = 2e-3, batch: int = 64,
          least_texts: int = 5, least_evidence: float = 3.0) -> FactorizationMachine:
    """Fit a factorization machine by AdaGrad on the logistic loss.

    Terms are left out if fewer than ``least_texts`` texts hold them, or if the
    shares of toxic and other texts that hold them differ by less than
    ``least_evidence`` standard errors: the many neutral terms of a long text would
    otherwise drown a single insult. Neutral terms that matter in pairs stay. The rarer
    class is weighted up to at most three times the other.
    """
    random = np.random.default_rng(7)
    toxic = np.repeat(labels == 1, counts)
    n_toxic, n_other = max(1, int((labels == 1).sum())), max(1, int((labels != 1).sum()))
    with_toxic = np.bincount(terms[toxic], minlength=1 << bits)
    with_other = np.bincount(terms[~toxic], minlength=1 << bits)
    overall = (with_toxic + with_other + 1) / (n_toxic + n_other + 2)
    spread = np.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_other))
    evidence = np.abs(with_toxic / n_toxic - with_other / n_other) / spread
    common = with_toxic + with_other >= least_texts
    chosen = common & (evidence >= least_evidence)
    chosen[terms_in_pairs(terms, counts, labels == 1, common & ~chosen, least_texts=least_texts)] = True
    used = chosen[terms]
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[used]
    names, terms = np.unique(terms[used], return_inverse=True)
    values, counts = values[used], np.bincount(owner, minlength=len(counts))
    edges = starts_of(counts)
    share = labels.mean() if len(labels) else 0.0
    boost = min(3.0, (1 - share) / share) if share else 1.0
    bias = float(np.log((share * boost + 1e-3) / (1 - share + 1e-3)))
    weights, vectors = np.zeros(len(names)), random.normal(0, 0.01, (len(names), factors))
    weight_steps, vector_steps, bias_steps = np.full(len(names), 1e-2), np.full(vectors.shape, 1e-2), 1e-2
    for _ in range(epochs if 0 < share < 1 else 0):
        chosen = random.permutation(len(labels))
        for rows in np.array_split(chosen, max(1, len(chosen) // batch)):
            size = counts[rows]
            at = np.repeat(edges[rows] - starts_of(size)[:-1], size) + np.arange(size.sum())
            t, x, row = terms[at], values[at][:, None], np.repeat(np.arange(len(rows)), size)
            scaled = vectors[t] * x
            summed = sum_by_group(scaled, size)
            margin = bias + sum_by_group(weights[t] * x[:, 0], size) + (summed ** 2 - sum_by_group(scaled ** 2, size)).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) * np.where(labels[rows] == 1, boost, 1) / len(rows)
            touched, slot = np.unique(t, return_inverse=True)
            pull = error[row][:, None] * x
            grad_w = np.bincount(slot, pull[:, 0], len(touched)) + decay * weights[touched] / len(rows)
            each = pull * (summed[row] - scaled)
            grad_v = np.stack([np.bincount(slot, each[:, f], len(touched)) for f in range(factors)], 1) + decay * vectors[touched] / len(rows)
            weight_steps[touched] += grad_w ** 2
            vector_steps[touched] += grad_v ** 2
            bias_steps += error.sum() ** 2
            weights[touched] -= rate * grad_w / np.sqrt(weight_steps[touched])
            vectors[touched] -= rate * grad_v / np.sqrt(vector_steps[touched])
            bias -= rate * error.sum() / np.sqrt(bias_steps)
    all_weights, all_vectors = np.zeros(1 << bits, np.float32), np.zeros((1 << bits, factors), np.float32)
    all_weights[names], all_vectors[names] = weights, vectors
    return FactorizationMachine(float(bias), all_weights, all_vectors)


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, most_texts: int = 12_000, bits: int = 18) -> FactorizationMachine:
    """Train on the ``text`` of documents and the ``toxic`` mark (0 or 1) that ``labels`` gives their ``doc_id``.

    At most ``most_texts`` ids are used, those whose hash is least. They are chosen before any
    text is read, so texts are not shuffled, and only hashed terms reach the driver. Ids without a
    mark or a document are ignored. Of rows that repeat an id, one counts.
    """
    marked = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .join(documents.select("doc_id").distinct(), "doc_id", "left_semi"))
    chosen = stored(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts), "labelled-sample")

    def make():
        def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
            terms, values, counts = hashed_terms(batch.column("text"), bits)
            edges = pa.array(starts_of(counts).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(edges, pa.array(terms.astype(np.int32))),
                 pa.ListArray.from_arrays(edges, pa.array(values.astype(np.float32)))], ["doc_id", "toxic", "terms", "x"])
        return hashed

    # The sample has a fixed number of rows, so a broadcast is safe.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (map_slices(texts, "text", make, "doc_id long, toxic long, terms array<int>, x array<float>")
            .groupBy("doc_id").agg(F.min(F.struct("toxic", "terms", "x")).alias("row")).select("doc_id", "row.*").toArrow().sort_by("doc_id"))
    lists = rows.column("terms").combine_chunks()
    return train(lists.flatten().to_numpy(), rows.column("x").combine_chunks().flatten().to_numpy(),
                 pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64), rows.column("toxic").to_numpy(), bits=bits)


def with_toxicity(documents: DataFrame, model: FactorizationMachine, column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that ``text`` is toxic as ``column``.

    Every row and its other columns are kept as they are. A null, empty or
    wordless text gets the score of a text without terms.
    """
    if column in documents.columns:
        raise ValueError(f"the documents already have a column {column!r}; name another one")
    bits = len(model.weights).bit_length() - 1
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            margin = shared.value.margins(*hashed_terms(batch.column("text"), bits))
            return batch.append_column(column, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30)))))
        return score

    schema = StructType([*documents.schema.fields, StructField(column, DoubleType())])
    return map_slices(documents, "text", make, schema)
