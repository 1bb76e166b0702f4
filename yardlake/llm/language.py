"""Language identification using a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. Inference classifies every byte in
fixed-size windows, without a shuffle, and averages the byte probabilities to score each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.llm import ragged, tasks
from yardlake.llm.gru import PADDING, ByteGru

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 384
_EXCERPT_CHARS = 512
_MIN_SAMPLE_QUOTA = 16
_TRAINING_SHAPE = (32, 64)
_LEARNING_RATE = 0.03


def has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteGru

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, based only on the full text.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        had no training data. Ties are broken by language name. All rows are preserved.
        """
        predict_udf = tasks.batched_udf(
            docs.sparkSession, self._pooled, "struct<lang: string, p: double>"
        )
        text = F.when(has_letter(text_column), F.col(text_column))
        prediction = F.col("lang_pred")
        predicted_df = docs.withColumn("lang_pred", predict_udf(text))
        return predicted_df.withColumns(
            {"score": prediction["p"], "lang_pred": prediction["lang"]}
        )

    def segment(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``lang_spans``, the single-language byte ranges. Null texts have none."""
        spans_schema = "array<struct<start: long, end: long, lang: string>>"
        segment_udf = tasks.batched_udf(docs.sparkSession, self._spans, spans_schema)
        return docs.withColumn("lang_spans", segment_udf(text_column))

    def _pooled(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.to_bytes(texts)
        totals = np.zeros((len(texts), len(self.network.bias)))
        for text_indices, probs, is_byte in self._read(data, offsets):
            np.add.at(totals, text_indices, (probs * is_byte[:, None]).sum(axis=0).T)
        is_known = (np.diff(offsets) > 0) & bool(self.languages)
        scores = (totals.max(axis=1) / np.maximum(np.diff(offsets), 1)).clip(
            0, 1
        ) * is_known
        names = self._names(
            np.where(is_known, totals.argmax(axis=1), len(self.languages))
        )
        return pa.StructArray.from_arrays([names, scores], ["lang", "p"])

    def _spans(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.to_bytes(texts)
        batches = self._read(data, offsets)
        labels = [probs.argmax(axis=1).T[is_byte.T] for _, probs, is_byte in batches]
        labels = np.concatenate([np.zeros(0, np.int64), *labels])
        bounds = np.union1d(np.flatnonzero(ragged.run_start_mask(labels)), offsets)
        base = offsets[
            ragged.offsets_to_row_indices(span_offsets := bounds.searchsorted(offsets))
        ]
        fields = [
            bounds[:-1] - base,
            bounds[1:] - base,
            self._names(labels[bounds[:-1]]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return ragged.from_values(spans, span_offsets)

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text indices, probabilities and non-padding mask for each batch of windows."""
        n_windows = -(-np.diff(offsets) // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = ragged.concat_ranges(offsets[:-1], n_windows, _WINDOW_BYTES)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1], _WINDOW_BYTES
            )
            yield text_indices[batch], self.network.probabilities(
                windows
            ), windows != PADDING

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)


def train(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_size: int = 16_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier over all labels, using one excerpt from each sampled text.

    The sample is stratified with an equal quota per language. It targets up to ``sample_size``
    texts and never reaches twice that. Rows without a label or a letter are ignored, and duplicates
    count once. The model depends only on the texts and labels, not on row order. Raises
    ``ValueError`` if there are too many labels for the sample size.
    """
    labelled_df = docs.select(text_column, F.col(label_column).cast("string")).toDF(
        "text", "lang"
    )
    sample = _sample_training_data(
        labelled_df.filter("lang IS NOT NULL"), sample_size, seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(units, max(len(languages), 1), rng)
    if len(languages) > 1:
        batches = _generate_batches(
            *ragged.to_bytes(sample["text"].combine_chunks()), labels, rng
        )
        network.train(batches, _LEARNING_RATE * np.linspace(2, 0.05, steps).clip(max=1))
    return LanguageModel(tuple(languages), network)


def _sample_training_data(labelled_df: DataFrame, size: int, seed: int) -> pa.Table:
    max_labels = size // _MIN_SAMPLE_QUOTA
    counts = dict(labelled_df.groupBy("lang").count().limit(max_labels + 1).collect())
    if len(counts) > max_labels:
        raise ValueError(
            f"a sample of {size} texts has room for {max_labels} labels, but there are more: "
            f"raise sample_size to at least {_MIN_SAMPLE_QUOTA} texts a label"
        )
    fractions = (
        F.when(F.col("lang") == name, size / len(counts) / n)
        for name, n in counts.items()
    )
    hashed_df = labelled_df.withColumn(
        "draw", F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5
    )
    sampled_df = _extract_excerpts(
        hashed_df.filter(F.col("draw") < F.coalesce(*fractions, F.lit(0.0)))
    )
    sample = (
        sampled_df.distinct()
        .orderBy("draw", "lang")
        .limit(2 * size - len(counts))
        .toArrow()
    )
    # Duplicate texts share a hash, so a label with mostly duplicate rows may not be sampled at all.
    if missing_labels := counts.keys() - set(sample["lang"].to_pylist()):
        fallback = _extract_excerpts(
            hashed_df.filter(F.col("lang").isin(sorted(missing_labels)))
        ).groupBy("lang")
        fallback = fallback.agg(
            F.min_by("text", "draw").alias("text"), F.min("draw").alias("draw")
        )
        fallback = fallback.select(*sample.column_names).toArrow().sort_by("lang")
        sample = pa.concat_tables([sample, fallback.cast(sample.schema)])
    return sample


def _extract_excerpts(labelled_df: DataFrame) -> DataFrame:
    n_starts = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.hash("text"), n_starts) + 1, F.lit(_EXCERPT_CHARS)
    )
    return labelled_df.withColumn("text", excerpt).filter(has_letter("text"))


def _generate_batches(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield labelled batches of random excerpt windows, truncating some to mimic short texts."""
    width, n_windows = _TRAINING_SHAPE
    while True:
        text_indices = rng.integers(len(labels), size=n_windows)
        lengths = np.minimum(
            rng.integers(4, 4 * width, n_windows), np.diff(offsets)[text_indices]
        )
        starts = rng.integers(
            offsets[text_indices],
            offsets[text_indices + 1] - lengths.clip(max=width) + 1,
        )
        yield _extract_windows(data, starts, starts + lengths, width), labels[
            text_indices
        ]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    indices = starts + np.arange(width)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))
