"""A linear quality classifier over hashed features, trained on the posteriors of :mod:`dewline.llm.weak_labels`."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exists,
    inline,
    lit,
    posexplode,
    signum,
    xxhash64,
)
from pyspark.sql.types import StructType

from dewline.llm.blocks import to_list_array, mix64, run_start_mask, iter_text_blocks
from dewline.llm.frames import limit_arrow_batch_size, stored
from dewline.llm.weak_labels import (
    LABELLERS,
    LabelModel,
    WordProfile,
    fit_label_model,
    compute_word_signals,
)

NUM_FEATURES = 2**15
# Votes are aggregated by pattern. This limit caps the number of distinct patterns at 3**12 = 531,441.
MAX_LABELLERS = 12

_REG_PARAM = 1e-4
_NEGLIGIBLE_WEIGHT = 1e-4


class QualityModel(NamedTuple):
    """The classifier's coefficients and the estimated accuracy of each labeller used to train it."""

    weights: np.ndarray
    intercept: float
    accuracies: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, using all its words. Null or blank text scores 0."""
        weights, intercept = self.weights, self.intercept

        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, block in iter_text_blocks(texts):
                    rows, columns, values = extract_hashed_features(block)
                    log_odds = (
                        np.bincount(rows, weights[columns] * values, len(block))
                        + intercept
                    )
                    has_words = np.bincount(rows, minlength=len(block)) > 0
                    yield pa.array(has_words * (1 + np.tanh(log_odds / 2)) / 2)

        return arrow_udf(predict_proba, "double")(text.cast("string"))


def train_quality_model(
    docs: DataFrame, labellers: Mapping[str, str] = LABELLERS, sample_texts: int = 8_000
) -> QualityModel:
    """Train a quality classifier on the ``text`` column using weak supervision.

    The labellers vote on every distinct text, and their accuracies are estimated from all votes. The classifier
    is then fitted to the posteriors of at most ``sample_texts`` distinct texts, sampled by smallest hash.

    Null and blank texts are skipped, duplicates count once, and texts are never truncated. Other columns are
    ignored. If the votes yield only one class, or the input is empty, every non-blank text gets the same score:
    the estimated fraction of high-quality texts, which is 0.5 when there is no evidence.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give 1 to {MAX_LABELLERS} labellers")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("text").cast("string")).withColumn("key", xxhash64("text"))
    votes = stored(_apply_labellers(texts, labellers), "ballots")
    pattern_counts = votes.groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([row["votes"] for row in pattern_counts], float).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        patterns, np.array([row["count"] for row in pattern_counts], float)
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))
    if len(set(label_model.posterior(patterns) >= 0.5)) < 2:
        prior = label_model.good_share
        return QualityModel(
            np.zeros(NUM_FEATURES), float(np.log(prior / (1 - prior))), accuracies
        )

    sample = texts.join(
        broadcast(votes.orderBy("key").limit(sample_texts)), "key"
    ).distinct()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = estimator.fit(
        stored(_build_soft_label_examples(sample, label_model), "examples")
    )
    return QualityModel(model.coefficients.toArray(), model.intercept, accuracies)


def classify_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``kept`` columns, replacing any existing columns with those names.

    Each row is scored independently of its id and of other rows, and is kept if its score is at least ``threshold``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", model.score(col("text"))).withColumn(
        "kept", col("score") >= threshold
    )


def extract_hashed_features(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features as a sparse matrix in COO format: rows, columns and values.

    The features are words, word shapes, and transitions from one word's suffix to the next word's prefix. Each
    value is ``sqrt(feature count / word count)`` for its text.
    """
    words = WordProfile(texts)
    suffixes = words.second_last * 8 + words.last
    prefixes = (words.first * 8 + words.second) * 2 + words.stuttered
    shapes = (prefixes * 64 + suffixes) * 4 + np.minimum(words.sizes // 3, 3)
    transitions = (
        np.where(run_start_mask(words.owners), 63, np.roll(suffixes, 1)) * 128
        + prefixes
    )
    hashes = np.concatenate(
        [
            words.hashes,
            mix64(
                np.concatenate([2 * shapes + 1, 2 * transitions + 2]).astype(np.uint64)
            ),
        ]
    )
    flat_idx = np.sort(
        np.tile(words.owners, 3) * NUM_FEATURES
        + (hashes % np.uint64(NUM_FEATURES)).astype(np.int64)
    )
    run_starts = np.flatnonzero(run_start_mask(flat_idx))
    rows, columns = np.divmod(flat_idx[run_starts], NUM_FEATURES)
    return (
        rows,
        columns,
        np.sqrt(np.diff(run_starts, append=len(flat_idx)) / words.counts[rows]),
    )


def _apply_labellers(texts: DataFrame, labellers: Mapping[str, str]) -> DataFrame:
    """Return ``key`` and ``votes`` for each distinct non-blank text, dropping texts where all labellers abstain."""
    signals = texts.select("key", inline(array(compute_word_signals(col("text")))))
    votes = array(
        *(
            coalesce(signum(F.expr(expr)).cast("int"), lit(0))
            for expr in labellers.values()
        )
    )
    labelled = signals.filter("words > 0").select("key", votes.alias("votes"))
    return labelled.filter(exists("votes", lambda vote: vote != 0)).distinct()


def _build_soft_label_examples(sample: DataFrame, label_model: LabelModel) -> DataFrame:
    """Expand each text into a positive and a negative training example, weighted by its posterior."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"]):
                rows, columns, values = extract_hashed_features(block)
                feature_counts = np.bincount(rows, minlength=len(block))
                sparse_vectors = pa.record_batch(
                    {
                        "type": np.zeros(len(block), np.int8),
                        "size": np.full(len(block), NUM_FEATURES, np.int32),
                        "indices": to_list_array(
                            columns.astype(np.int32), feature_counts
                        ),
                        "values": to_list_array(values, feature_counts),
                    }
                )
                posteriors = label_model.posterior(
                    batch["votes"][row_slice]
                    .flatten()
                    .to_numpy()
                    .reshape(len(block), -1)
                )
                yield pa.record_batch(
                    {"features": sparse_vectors.to_struct_array(), "good": posteriors}
                )

    featurized = sample.mapInArrow(
        featurize, StructType().add("features", VectorUDT()).add("good", "double")
    )
    weighted_labels = posexplode(array(1 - col("good"), col("good"))).alias(
        "label", "weight"
    )
    return featurized.select("features", weighted_labels).filter(
        col("weight") > _NEGLIGIBLE_WEIGHT
    )
