"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad Click Prediction: a View from
the Trenches", 2013), and the probabilities are calibrated by temperature scaling on a held-out set.
"""

from bisect import bisect_right
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.arrays import run_start_mask
from shoptrail.llm.tables import deduplicate_by_id, text_or_empty
from shoptrail.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    ship_package,
)
from shoptrail.plans.groups import get_top_n_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.5
LONGEST_NGRAM = 3
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
_CHUNK_BYTES = 4 << 20
_EXTRA_CANDIDATES = 100
# The multiplier of 32-bit Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.02, 50, 161)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and FTRL-Proximal hyperparameters.

    At most ``max_examples`` whole documents are sampled by id hash, balanced across labels as far as their counts
    allow, with between one and ``max_per_language`` per label. One in every ``calibrate_every`` examples is held out
    for temperature calibration.
    """

    max_examples: int = 4000
    max_per_language: int = 1000
    calibrate_every: int = 5
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``rows`` maps each feature to its row of ``weights``; most map to the all-zero row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        return values @ self.weights.take(self.rows[features], axis=0)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        probs = _softmax(
            self.logits(*_tf_idf(*_ngram_counts(text), self.idf)).astype(float)
            / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the documents that have an id, a ``lang`` and at least one letter in their ``text``.

    Document frequencies are computed over all such documents, and the weights are fitted on a sample limited by
    ``config``. Rows are deduplicated by id. If no documents qualify, the model has no languages. Every label is
    learned; raises ``ValueError`` if there are more labels than ``config.max_examples``.
    """
    labelled = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(), F.col("lang").cast("string")
    )
    labelled = deduplicate_by_id(labelled.filter(F.isnotnull("lang"))).filter(
        F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled)
    languages, sample = _sample_training_examples(labelled, config)
    train_set, holdout_set = [], []
    for features, counts, lang, rank in zip(
        *(sample[name] for name in ("features", "counts", "lang", "turn"))
    ):
        example = (
            *_tf_idf(features.values.to_numpy(), counts.values.to_numpy(), idf),
            languages.index(lang.as_py()),
        )
        (train_set if rank.as_py() % config.calibrate_every else holdout_set).append(
            example
        )
    weights = _fit_ftrl(train_set, len(languages), config)
    is_nonzero = weights.any(axis=1)
    sparse_weights = np.vstack(
        (np.zeros(len(languages), np.float32), weights[is_nonzero])
    )
    model = LanguageModel(
        languages,
        idf,
        (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32),
        sparse_weights,
    )
    return (
        replace(model, temperature=_fit_temperature(model, holdout_set))
        if holdout_set
        else model
    )


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return a ``(lang_pred, score)`` struct for the full text, or ``und`` and 0 if it is null or has no letters."""
    ship_package(spark)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict(F.make_valid_utf8(text.cast("string")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text.

    Null texts, texts without letters, and all texts if the model has no languages get ``und`` with score 0. Rows with
    a null or duplicate id are scored normally, other columns are ignored, and empty input returns no rows.
    """
    prediction = predict_language(docs.sparkSession, F.col("text"), model)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose predicted language scores above ``min_score``, with all columns unchanged.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        predict_language(docs.sparkSession, F.col("text"), model)["score"] > min_score
    )


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased text's hashed n-grams and their counts. Digits and most punctuation count as spaces."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32), ord("a") - 1
    )
    hashes = [code_points * _HASH_MULTIPLIER]
    for shift in range(1, LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER)
    features = np.sort(np.concatenate(hashes) >> (32 - FEATURE_BITS))
    run_starts = np.flatnonzero(run_start_mask(features))
    return features[run_starts].astype(np.int32), np.diff(
        run_starts, append=len(features)
    ).astype(np.int32)


def _tf_idf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _inverse_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from counts pre-aggregated per task. Index ``FEATURES`` holds the total document count."""

    def count_doc_freqs(batches: Batches) -> Columns:
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[FEATURES] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[_ngram_counts(text.as_py())[0]] += 1
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_batches(
        labelled.select("text"), count_doc_freqs, "feature long, holders long"
    )
    features, counts = (
        partial_counts.groupBy("feature").agg(F.sum("holders")).toArrow().columns
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )


def _sample_training_examples(
    labelled: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], pa.Table]:
    """Return the languages and the n-gram counts of a stratified sample, interleaved by language."""

    def featurise(batches: Batches) -> Columns:
        for batch in split_batches(batches, "text", _CHUNK_BYTES):
            yield batch["lang"], batch["rank_no"], *zip(
                *map(_ngram_counts, batch["text"].to_pylist())
            )

    sizes = dict(
        labelled.groupBy("lang").count().limit(config.max_examples + 1).collect()
    )
    if len(sizes) > config.max_examples:
        raise ValueError(
            f"there are more lang labels than max_examples={config.max_examples}; each needs an example"
        )
    languages = tuple(sorted(sizes))
    caps = range(1, config.max_per_language + 1)
    # Use the largest per-language cap that fits, so capacity unused by rare labels goes to frequent ones.
    quota = bisect_right(
        caps,
        config.max_examples,
        key=lambda cap: sum(min(cap, size) for size in sizes.values()),
    )
    # Only the lowest hashes are sampled. Prefilter to about twice the quota so a large language does not skew one task.
    rates = (
        F.lit(item)
        for lang, size in sizes.items()
        for item in (lang, (2 * quota + _EXTRA_CANDIDATES) / size)
    )
    sample_rate = F.try_element_at(
        F.create_map(*rates).cast("map<string,double>"), "lang"
    )
    candidates = labelled.filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_rate
    ).select("doc_id", "lang")
    sampled_ids = get_top_n_per_group(
        candidates, ["lang"], [F.xxhash64("doc_id")], quota
    ).drop("lang")
    sample = map_batches(
        labelled.join(F.broadcast(sampled_ids), "doc_id"),
        featurise,
        "lang string, turn int, features array<int>, counts array<int>",
    )
    return languages, sample.toArrow().sort_by(
        [("turn", "ascending"), ("lang", "ascending")]
    )


def _fit_ftrl(
    examples: list[Example], num_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights that minimise the cumulative linearised loss plus penalties. L1 leaves most of them exactly 0."""
    linear_sums, squared_sums = np.zeros((2, FEATURES, num_classes), np.float32)

    def solve_weights(linear_sum: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = linear_sum - np.clip(linear_sum, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.beta + np.sqrt(squared_sum)) / config.alpha + config.l2
        )

    for features, values, label in examples * config.epochs:
        z = linear_sums[features]
        n = squared_sums[features]
        weights = solve_weights(z, n)
        error = _softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        new_n = n + gradient**2
        linear_sums[features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.alpha * weights
        )
        squared_sums[features] = new_n
    return solve_weights(linear_sums, squared_sums)


def _fit_temperature(model: LanguageModel, examples: list[Example]) -> float:
    """Find the temperature that minimises cross-entropy. Label smoothing stops perfect accuracy driving it to 0."""
    logits = np.array(
        [model.logits(features, values) for features, values, _ in examples], float
    )
    eps = 1 / (len(examples) + 2)
    targets = (
        np.eye(len(model.languages))[[label for *_, label in examples]] * (1 - eps)
        + eps / logits.shape[1]
    )
    losses = [
        -(targets * np.log(_softmax(logits / temp) + np.finfo(float).tiny)).sum()
        for temp in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
