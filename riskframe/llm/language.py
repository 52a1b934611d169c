"""Language identification from hashed subwords.

A text is the average of the embeddings of its subwords (two to four bytes, with
A-Z in lower case), followed by a linear softmax. Embeddings and softmax are
trained together by stochastic gradient descent. As both are linear, prediction needs
one row of class scores per subword.

Class probabilities only say which learned language is nearest. Whether a text is in a
learned language at all shows in how common its subwords are there, so that is what
rejection is calibrated on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.shingles import text_chunks

BUCKETS = 1 << 14
SIZES = (2, 3, 4)
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: ASCII characters that are no letters separate words; runs of them count as one space each.
_LOWER[:128][[not chr(c).isalpha() for c in range(128)]] = 32


class LanguageModel(NamedTuple):
    """Class scores per subword bucket, and how common it is in each language, as the log of its share.

    The mean log share of an accepted text's subwords reaches ``threshold`` in some language.
    """

    languages: list[str]
    scores: np.ndarray
    shares: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated class probabilities of each text, and whether it is in a learned language."""
        means = average_scores(texts, np.hstack([self.scores, self.shares]))
        scores, shares = np.hsplit(means, 2)
        return _softmax((scores + self.bias) * self.temperature), shares.max(axis=1) >= self.threshold


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def _subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the subword of each size that starts at each byte."""
    letters = _LOWER[data]
    value = letters[:len(data)]
    for size in range(2, max(SIZES) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ letters[size - 1:]
        if size in SIZES:
            yield (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)


def average_scores(texts: pa.Array, scores: np.ndarray) -> np.ndarray:
    """Mean class scores over the subwords of each whole text; zeros for texts of one byte or none."""
    out = []
    for data, offsets in text_chunks(texts):
        total = np.zeros((len(offsets) - 1, scores.shape[1]))
        count = np.zeros(len(offsets) - 1)
        for size, bucket in zip(SIZES, _subwords(data)):
            ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
            count += ends - offsets[:-1]
            for column in range(scores.shape[1]):
                sums = np.concatenate([[0], np.cumsum(scores[:, column][bucket])])
                total[:, column] += sums[np.minimum(ends, len(bucket))] - sums[np.minimum(offsets[:-1], len(bucket))]
        out.append(total / np.maximum(count, 1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, scores.shape[1]))


def _train(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, width: int, epochs: int,
           rate: float) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    embedding = random.normal(0, 0.1, (BUCKETS, width))
    output, bias = random.normal(0, 0.1, (width, classes)), np.zeros(classes)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for row in random.permutation(len(counts)).tolist():
            bucket, share = counts[row]
            hidden = share @ embedding[bucket]
            error = -_softmax((hidden @ output + bias)[None])[0]
            error[labels[row]] += 1
            embedding[bucket] += step * 30 * share[:, None] * (output @ error)
            output += step * np.outer(hidden, error)
            bias += step * 0.1 * error
    return embedding @ output, bias


def fit_language_model(labelled: DataFrame, sample: int = 2400, lost: float = 0.001, slack: float = 0.5,
                       width: int = 8, epochs: int = 5) -> LanguageModel:
    """Learn from at most about ``sample`` rows of ``labelled`` (text, lang), every language alike.

    Subwords are counted in the tasks, so that the size of the sample is bounded
    whatever the texts' lengths. A quarter of it is kept from training: there the
    temperature is chosen that makes probabilities true, and the threshold: ``slack`` below
    the mean log share that all but a share ``lost`` of the rightly recognised texts
    reach, since a few hundred texts don't show the rarest ones. Rows with a null text or lang,
    or without a letter, teach nothing. Without any other row no language is
    known: every text gets ``und``, and none with a letter is rejected.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER))
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect() if row.lang is not None}
    share = F.lit(0.0)
    for language, count in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, sample / len(sizes) / count)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    # Training depends on the order of the sample, so it must not depend on the order of the rows.
    drawn = drawn.orderBy(F.xxhash64("text"), "lang").limit(2 * sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, shares = [], []
            for text in batch.column("text").to_pylist():
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                bucket, times = np.unique(np.concatenate(list(_subwords(data))), return_counts=True)
                found.append(bucket.astype(np.int32))
                shares.append((times / max(1, times.sum())).astype(np.float32))
            yield pa.record_batch([batch.column("lang"), pa.array(found, pa.list_(pa.int32())),
                                   pa.array(shares, pa.list_(pa.float32()))], ["lang", "bucket", "share"])
    table = drawn.mapInArrow(count, "lang string, bucket array<int>, share array<float>").toArrow()
    if not table.num_rows:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, -np.inf)
    languages = sorted(sizes)
    order = np.random.default_rng(3).permutation(len(table))
    labels = np.array([languages.index(name) for name in table.column("lang").to_pylist()], dtype=np.int64)[order]
    lists = table.column("bucket").combine_chunks()
    bounds, buckets = lists.offsets.to_numpy(), lists.values.to_numpy()
    shares = table.column("share").combine_chunks().values.to_numpy()
    counts = [(buckets[bounds[k]:bounds[k + 1]], shares[bounds[k]:bounds[k + 1]]) for k in order.tolist()]
    kept = len(counts) - len(counts) // 4
    scores, bias = _train(counts[:kept], labels[:kept], len(languages), width, epochs, 0.5)
    test = np.array([share @ scores[bucket] for bucket, share in counts[kept:]]).reshape(-1, len(languages)) + bias
    truth = labels[kept:]

    def loss(temperature: float) -> float:
        chance = _softmax(test * temperature)[np.arange(len(test)), truth]
        return -np.log(np.maximum(chance, 1e-9)).mean()
    temperature = min((0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss) if len(test) else 1.0
    common = np.full((BUCKETS, len(languages)), 0.1 / BUCKETS)
    for (bucket, share), language in zip(counts[:kept], labels[:kept].tolist()):
        common[bucket, language] += share / (labels[:kept] == language).sum()
    common = np.log(common)
    right = [(share @ common[bucket]).max() for (bucket, share), found, language in zip(
        counts[kept:], test.argmax(axis=1).tolist(), truth.tolist()) if found == language]
    threshold = float(np.quantile(right, lost)) - slack if right else -np.inf
    return LanguageModel(languages, scores, common, bias, temperature, threshold)


def _letter(text: Column) -> Column:
    return F.coalesce(text.rlike(HAS_LETTER), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and rejected to every row of ``docs`` (text and any other columns).

    lang_pred is the likeliest learned language of the whole text and score its
    probability. A null text and one without a letter get ``und``, score 0 and are
    rejected; other texts are rejected if they are in no learned language. Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "rejected", "has_letter")
    names = docs.columns
    schema = docs.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(True).alias("rejected")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, known = model.judge(batch.column("text"))
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False)
            best = chance.argmax(axis=1) if len(chance) else np.zeros(0, dtype=np.int64)
            score = np.where(letters, chance.max(axis=1, initial=0), 0.0)
            found = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), letters.tolist())]
            yield pa.record_batch([*batch.columns[:len(names)], pa.array(found, pa.string()), pa.array(score),
                                   pa.array(~(known & letters))],
                                  [*names, "lang_pred", "score", "rejected"])
    return docs.withColumn("has_letter", _letter(F.col("text"))).mapInArrow(run, schema)
