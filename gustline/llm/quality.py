"""Text quality classifier that compares compressed sizes under two zstandard dictionaries."""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName
from gustline.llm.batches import get_lengths, map_texts
from gustline.llm.documents import document_id, text_or_empty
from gustline.sources.tables import create_single_row_table
from gustline.workspace import materialize

ACCEPT_THRESHOLD = 0.3
COMPRESSION_LEVEL = 3

# Compress in windows, because in a long text the preceding content predicts more than the dictionary does.
WINDOW_BYTES = 1024

# Short texts give noisy estimates, so smooth every score with this many bytes of typical text.
PRIOR_BYTES = 128

NUM_FOLDS = 3

# Standard deviation of the normal prior on the slope. At this slope, saving 1% more bytes adds 2 to the log odds.
SLOPE_PRIOR = 200

_MODEL_SCHEMA = "bad_dictionary binary, good_dictionary binary, typical_saving double, slope double, intercept double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits: per label, at most `max_rows` full texts totalling at most `max_bytes`.

    Rows are sampled by a seeded hash of their ids, then used for dictionary training and cross-validated calibration.
    Texts larger than `max_bytes / 16` are excluded from the sample but are still scored normally.
    """

    max_rows: int = 2000
    max_bytes: int = 8 * 2**20
    dictionary_bytes: int = 110 * 2**10
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text by the bytes that the good dictionary saves over the bad one, per byte of text.

    Logistic regression maps this saving rate to the probability of label 1. The text is the only input and is
    never truncated. Null and empty texts get the score of a typical text. Rows are scored independently with no
    shuffle, so duplicates and other columns have no effect. Empty input gives empty output.
    """

    dictionaries: tuple[bytes, bytes]
    typical_saving: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

        Null ids, null labels and ids with conflicting labels are ignored, and duplicate ids count once. If either
        label has fewer than two texts, every score is the smoothed fraction of good labels (0.5 with no labels).
        """
        examples = _select_labelled_examples(docs, labels, config.seed)
        counts = Counter(dict(examples.groupBy("label").count().collect()))
        bad, good = _sample_texts(docs, examples, config)
        if min(len(bad), len(good)) < 2:
            return cls(
                (b"", b""), 0.0, 0.0, float(np.log((counts[1] + 1) / (counts[0] + 1)))
            )

        line_counts = Counter(
            line for text in bad + good for line in set(text.split(b"\n"))
        )

        def train_dicts(held_out_fold: int | None = None) -> tuple[bytes, bytes]:
            subsets = (
                [text for i, text in enumerate(texts) if i % NUM_FOLDS != held_out_fold]
                for texts in (bad, good)
            )
            return tuple(
                _train_dictionary(texts, line_counts, config.dictionary_bytes)
                for texts in subsets
            )

        # Calibrate on out-of-fold savings, so no text is scored by dictionaries trained on it.
        texts = pa.array(bad + good, pa.binary())
        y = np.repeat([0, 1], [len(bad), len(good)])
        folds = np.r_[: len(bad), : len(good)] % NUM_FOLDS
        savings = np.zeros(len(texts))
        for fold in range(NUM_FOLDS):
            savings[folds == fold] = _bytes_saved(
                texts.filter(folds == fold), train_dicts(held_out_fold=fold)
            )
        # Sampling can change the class balance, so reweight to match the full label distribution.
        weights = (np.array([counts[0], counts[1]]) / np.bincount(y) / counts.total())[
            y
        ]
        lengths = get_lengths(texts)
        median = float(
            np.quantile(
                savings / np.maximum(lengths, 1),
                0.5,
                weights=weights,
                method="inverted_cdf",
            )
        )
        return cls(
            train_dicts(),
            median,
            *_fit_logistic(_smoothed_saving_rate(savings, lengths, median), y, weights)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a saved classifier."""
        bad_dict, good_dict, *calibration = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls((bytes(bad_dict), bytes(good_dict)), *calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new `path`, so that later batches are scored on the same scale."""
        values = [*self.dictionaries, self.typical_saving, self.slope, self.intercept]
        create_single_row_table(spark, _MODEL_SCHEMA, values).write.parquet(path)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is of good quality."""
        return map_texts(self._score_batch, text, "double")

    def keep_good(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged."""
        return docs.filter(self.score() >= threshold)

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        rates = _smoothed_saving_rate(
            _bytes_saved(texts, self.dictionaries),
            get_lengths(texts),
            self.typical_saving,
        )
        return pa.array(_sigmoid(self.slope * rates + self.intercept))


def _select_labelled_examples(
    docs: DataFrame, labels: DataFrame, seed: int
) -> DataFrame:
    """Return the ids of documents with an unambiguous `label`, plus a sampling hash (`draw`). No text is read."""
    valid_labels = labels.select(
        document_id(), F.col("quality").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    examples = label_ranges.filter("label = highest").join(
        docs.select(document_id()).distinct(), "doc_id", "semi"
    )
    return materialize(
        examples.select(
            "doc_id", "label", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
        )
    )


def _sample_texts(
    docs: DataFrame, examples: DataFrame, config: TrainingConfig
) -> tuple[list[bytes], list[bytes]]:
    """Collect bad and good texts in sampling hash order, up to the limits in `config`."""
    bad, good = (
        examples.filter(F.col("label") == label).orderBy("draw").limit(config.max_rows)
        for label in (0, 1)
    )
    texts = docs.select(document_id(), text_or_empty().cast("binary").alias("text"))
    sample = (
        texts.join(F.broadcast(bad.union(good)), "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
    )
    # Exclude oversized texts so that no single text dominates the byte budget.
    eligible = sample.filter(F.length("text") <= config.max_bytes // 16)
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    rows = sorted(
        eligible.withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= config.max_bytes)
        .collect()
    )
    return tuple(
        [bytes(row.text) for row in rows if row.label == label] for label in (0, 1)
    )


def _train_dictionary(texts: list[bytes], line_counts: Counter, size: int) -> bytes:
    """Train a dictionary on a few windows of each text, excluding lines that appear in multiple texts.

    A shared passage included in only one dictionary would dominate the score of every text that contains it.
    """
    filtered_texts = (
        b"\n".join(line for line in text.split(b"\n") if line_counts[line] == 1)
        for text in texts
    )
    sampled_windows = (
        windows[:: 1 + len(windows) // 4]
        for windows in map(_split_windows, filtered_texts)
    )
    samples = [
        window for group in zip_longest(*sampled_windows) for window in group if window
    ]
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, split_point=1, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw content dictionary.
        return b"".join(samples)[:size]


def _split_windows(text: bytes) -> list[bytes]:
    """Split the full text into evenly sized windows of at most `WINDOW_BYTES`."""
    count = -(-len(text) // WINDOW_BYTES)
    return [
        text[len(text) * start // count : len(text) * end // count]
        for start, end in pairwise(range(count + 1))
    ]


def _bytes_saved(texts: pa.Array, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        ).compress
        for data in dictionaries
    )
    return np.array(
        [
            sum(
                len(compress_bad(w)) - len(compress_good(w))
                for w in _split_windows(text)
            )
            for text in texts.to_pylist()
        ]
    )


def _smoothed_saving_rate(
    savings: np.ndarray, lengths: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (savings + prior_rate * PRIOR_BYTES) / (lengths + float(PRIOR_BYTES))


def _fit_logistic(
    saving_rates: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. A weak prior keeps the slope finite under perfect separation."""
    features = np.column_stack([saving_rates, np.ones(len(saving_rates))])
    penalty = np.array([1 / SLOPE_PRIOR**2, 0]) / len(saving_rates)

    def loss(coefs: np.ndarray) -> float:
        return (
            weights @ (np.logaddexp(0, features @ coefs) - y * (features @ coefs))
            + penalty @ coefs**2 / 2
        )

    coefs = np.zeros(2)
    while True:
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + np.diag(
            penalty
        )
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (probs - y)) + penalty * coefs
        )[0]
        next_coefs = min(
            (coefs - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_coefs) > loss(coefs) - 1e-12:
            return float(coefs[0]), float(coefs[1])
        coefs = next_coefs


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))
