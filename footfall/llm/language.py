"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): a text is
represented by the mean embedding of its character n-grams, and a linear softmax classifier predicts
the language. It is trained by stochastic gradient descent on a bounded sample. Part of that sample
is held out to calibrate probabilities across text lengths, so that low scores can be rejected.

A softmax only chooses among the training languages and is often overconfident on other languages.
A text is therefore also rejected if most of it contains out-of-vocabulary subwords, meaning those
that appear in no labelled text, whether sampled or not.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import iter_rows, iter_values, mix64, to_batch
from footfall.llm.frames import Batches, balanced_sample, map_batches
from footfall.runtime import materialize

UNDETERMINED = "und"

PREDICTION_SCHEMA = pa.schema(
    [("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)

_MODEL_SCHEMA = pa.schema(
    [
        ("languages", pa.list_(pa.string())),
        ("buckets", pa.binary()),
        ("embeddings", pa.binary()),
        ("weights", pa.binary()),
        ("sharpness", pa.float64()),
        ("half_evidence", pa.float64()),
        ("max_novelty", pa.float64()),
        ("usual_novelty", pa.list_(pa.float64())),
    ]
)

# Each row describes either one text, or one bucket and its min and max text digests in a partition.
_SCAN_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        *(
            (name, pa.int64())
            for name in ("digest", "family", "bucket", "lowest", "highest")
        ),
    ]
)

# In addition to each full text, the model trains on one excerpt of each of these word counts.
_EXCERPT_WORDS = (1, 2, 5, 15)
_CALIBRATION_STRIDE = 5
_CHARACTERS_AT_ONCE = 2**15
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Novelty is measured over phrases of about a dozen words. It is smoothed with a pseudocount of
# in-vocabulary phrases, so that a name or a key does not get a short text rejected.
_PHRASE_SUBWORDS = 200
_CREDITED_PHRASES = 3

# Near-duplicates are detected using shingles of about five words.
_SHINGLE_SUBWORDS = 90


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and rejection thresholds.

    ``max_documents`` caps the size of the labelled sample, which is balanced across languages.

    A text is rejected if the calibrated probability of its predicted language is below
    ``min_confidence``, as in Chow, "On optimum recognition error and reject tradeoff" (1970).

    It is also rejected if its novelty exceeds both ``tolerated_novelty`` and a threshold that texts
    like those in the holdout set exceed with probability at most ``false_alarm_rate``. This check
    is disabled if the rate is 0 or the holdout set is too small to guarantee it. A language whose
    own texts have higher novelty gets a higher, per-language threshold.
    """

    max_documents: int = 2000
    min_confidence: float = 0.6
    tolerated_novelty: float = 0.5
    false_alarm_rate: float = 0.01
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 5
    learning_rate: float = 0.5
    seed: int = 0


class SubwordHasher:
    """Hashes the 2-, 3- and 4-grams of lowercased words, including boundaries, into buckets."""

    def __init__(self, bucket_bits: int):
        self._shift = 32 - bucket_bits
        letters = [
            code_point
            for code_point in range(sys.maxunicode + 1)
            if chr(code_point).isalpha()
        ]
        self._folded = np.zeros(letters[-1] + 2, np.uint32)
        self._folded[letters] = [
            ord(chr(code_point).lower()[0]) for code_point in letters
        ]

    def of(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket IDs of all subwords in ``text``, in order, as arrays of bounded size."""
        padded = f" {text}   "
        for start in range(0, len(padded) - 3, _CHARACTERS_AT_ONCE):
            chunk = padded[start : start + _CHARACTERS_AT_ONCE + 3].encode("utf-32-le")
            codes = self._folded.take(np.frombuffer(chunk, "<u4"), mode="clip")
            first = codes[:-3]
            second = codes[1:-2]
            third = codes[2:-1]
            fourth = codes[3:]
            bigrams = (first * _HASH_FACTOR + second) * _HASH_FACTOR
            trigrams = (bigrams + third) * _HASH_FACTOR
            fourgrams = (trigrams + fourth) * _HASH_FACTOR
            in_word_masks = [
                (first | second) > 0,
                second > 0,
                (second > 0) & (third > 0),
            ]
            hashes = np.column_stack([bigrams, trigrams + 1, fourgrams + 2])[
                np.column_stack(in_word_masks)
            ]
            yield hashes * _HASH_FACTOR >> self._shift


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its size depends only on the training config, not on the corpus.

    Logits are scaled by ``sharpness * n / (n + half_evidence)`` for a text of n subwords, since a
    mean over few subwords is weaker evidence than the same mean over many.

    ``unseen`` is a mask of the buckets that occur in no labelled text. A language's novelty
    threshold is the greater of its entry in ``usual_novelty`` and ``max_novelty``.
    """

    languages: tuple[str, ...]
    subwords: SubwordHasher
    embeddings: np.ndarray
    weights: np.ndarray
    unseen: np.ndarray
    threshold: float
    sharpness: float = 1.0
    half_evidence: float = 0.0
    max_novelty: float = 1.0
    usual_novelty: tuple[float, ...] = ()

    def identify(self, text: Column | str) -> Column:
        """Predict the language of each full text.

        Returns a ``PREDICTION_SCHEMA`` struct: the top ``lang``, its ``score`` and ``rejected``.

        A text that is null or has no letters gets ``und`` with score 0 and is rejected. Ties are
        broken by language name. A model trained without labels also returns ``und`` for all other
        texts, but does not reject them.
        """

        @F.arrow_udf(from_arrow_schema(PREDICTION_SCHEMA))
        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = [
                self.verdict(text.decode(errors="replace"))
                for text in iter_values(texts)
            ]
            return to_batch(predictions, PREDICTION_SCHEMA).to_struct_array()

        return identify_language(text)

    def verdict(self, text: str) -> tuple[str, float, bool]:
        embedding_sum, subword_count, novelty = self.measure(text)
        if not subword_count or not self.languages:
            return UNDETERMINED, 0.0, not subword_count
        probs = self.probabilities(
            self.weights @ (embedding_sum / subword_count), subword_count
        )
        best_index = probs.argmax()
        novelty_threshold = max(self.max_novelty, self.usual_novelty[best_index])
        rejected = probs[best_index] < self.threshold or novelty > novelty_threshold
        return self.languages[best_index], float(probs[best_index]), bool(rejected)

    def measure(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return a text's embedding sum, subword count and *novelty*.

        Novelty is the fraction of phrases that contain an out-of-vocabulary subword. Their count is
        capped at the number of distinct such subwords, so repeating a rare word is not penalized.
        """
        embedding_sum = np.zeros(self.embeddings.shape[1])
        subword_count = 0
        novel_phrase_count = 0
        phrase_count = _CREDITED_PHRASES
        for buckets in self.subwords.of(text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            subword_count += len(buckets)
            unseen_positions = np.flatnonzero(self.unseen.take(buckets))
            novel_phrase_count += min(
                len(set(unseen_positions // _PHRASE_SUBWORDS)),
                len(set(buckets[unseen_positions])),
            )
            phrase_count += math.ceil(len(buckets) / _PHRASE_SUBWORDS)
        return embedding_sum, subword_count, novel_phrase_count / phrase_count

    def probabilities(
        self, logits: np.ndarray, subword_count: np.ndarray | int
    ) -> np.ndarray:
        return _softmax(
            logits
            * self.sharpness
            * subword_count
            / (subword_count + self.half_evidence)
        )


class _Example(NamedTuple):
    language: int
    buckets: np.ndarray
    shares: np.ndarray
    subwords: int


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``; no other column is read.

    Rows with no label or no letters are ignored. All others add their subwords to the vocabulary,
    and the sample includes at most one text per near-duplicate group. The result is independent of
    row order and partitioning.
    """
    hasher = SubwordHasher(config.bucket_bits)
    labelled_df = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    labelled_df = labelled_df.withColumn("digest", F.xxhash64("text"))
    scanned_df = materialize(_scan(labelled_df, hasher, config), "subwords")
    unseen_mask, rare_mask = _find_rare_buckets(scanned_df, config)
    representatives_df = scanned_df.groupBy("lang", "family").agg(
        F.min("digest").alias("digest")
    )
    sampled_keys_df = balanced_sample(
        representatives_df, "lang", config.max_documents, config.seed
    )
    sample_df = (
        labelled_df.join(F.broadcast(sampled_keys_df), ["lang", "digest"])
        .select("lang", "text")
        .distinct()
    )

    def fit_partition(batches: Batches) -> Batches:
        model = _fit(sorted(iter_rows(batches)), hasher, rare_mask, config)
        trained_buckets = np.flatnonzero(model.embeddings.any(axis=1))
        buffers = [
            array.tobytes()
            for array in (
                trained_buckets,
                model.embeddings[trained_buckets],
                model.weights,
            )
        ]
        calibration = (
            model.sharpness,
            model.half_evidence,
            model.max_novelty,
            model.usual_novelty,
        )
        yield to_batch([(model.languages, *buffers, *calibration)], _MODEL_SCHEMA)

    def deserialize_matrix(buffer: bytes) -> np.ndarray:
        return np.frombuffer(buffer, np.float32).reshape(-1, config.dimensions)

    model_rows = map_batches(
        sample_df.repartition(1), fit_partition, _MODEL_SCHEMA
    ).collect()
    if not model_rows:
        return _fit([], hasher, unseen_mask, config)
    (
        (
            languages,
            bucket_bytes,
            embedding_bytes,
            weight_bytes,
            *calibration,
            language_thresholds,
        ),
    ) = model_rows
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    embeddings[np.frombuffer(bucket_bytes, np.intp)] = deserialize_matrix(
        embedding_bytes
    )
    model_args = (
        tuple(languages),
        hasher,
        embeddings,
        deserialize_matrix(weight_bytes),
        unseen_mask,
    )
    return LanguageModel(
        *model_args, config.min_confidence, *calibration, tuple(language_thresholds)
    )


def _scan(
    labelled_df: DataFrame, hasher: SubwordHasher, config: TrainingConfig
) -> DataFrame:
    """Build ``_SCAN_SCHEMA`` rows in one pass over every ``lang``, full ``text`` and ``digest``.

    A text's ``family`` is its minimum shingle hash, which most of its near-duplicates share.
    """

    def scan_partition(batches: Batches) -> Batches:
        min_digests = np.full(2**config.bucket_bits, np.iinfo(np.int64).max)
        max_digests = np.full(2**config.bucket_bits, np.iinfo(np.int64).min)
        for batch in batches:
            text_rows = []
            for lang, text, digest in iter_rows([batch]):
                shingle_hashes = []
                for subword_hashes in filter(len, hasher.of(text)):
                    buckets = subword_hashes.astype(np.intp)
                    min_digests[buckets[min_digests.take(buckets) > digest]] = digest
                    max_digests[buckets[max_digests.take(buckets) < digest]] = digest
                    shingle_hashes.append(_min_shingle_hash(subword_hashes))
                if shingle_hashes:
                    text_rows.append(
                        (lang, digest, min(shingle_hashes), None, None, None)
                    )
            yield to_batch(text_rows, _SCAN_SCHEMA)
        seen_buckets = np.flatnonzero(min_digests <= max_digests)
        null_columns = [
            pa.nulls(len(seen_buckets), data_type)
            for data_type in _SCAN_SCHEMA.types[:3]
        ]
        yield pa.record_batch(
            [
                *null_columns,
                seen_buckets,
                min_digests[seen_buckets],
                max_digests[seen_buckets],
            ],
            schema=_SCAN_SCHEMA,
        )

    return map_batches(labelled_df, scan_partition, _SCAN_SCHEMA)


def _min_shingle_hash(buckets: np.ndarray) -> int:
    prefix_sums = np.cumsum(mix64(buckets.astype(np.uint64))).view(np.int64)
    first_hash = prefix_sums[:_SHINGLE_SUBWORDS][-1]
    return int(
        (prefix_sums[_SHINGLE_SUBWORDS:] - prefix_sums[:-_SHINGLE_SUBWORDS]).min(
            initial=first_hash
        )
    )


def _find_rare_buckets(
    scanned_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: buckets that occur in no text, and buckets that occur in at most one."""
    is_shared = (F.min("lowest") < F.max("highest")).alias("shared")
    bucket_stats = (
        scanned_df.dropna(subset="bucket").groupBy("bucket").agg(is_shared).toArrow()
    )
    capped_doc_counts = np.zeros(2**config.bucket_bits, np.int8)
    capped_doc_counts[bucket_stats["bucket"].to_numpy()] = (
        1 + bucket_stats["shared"].to_numpy()
    )
    return capped_doc_counts == 0, capped_doc_counts <= 1


def _fit(
    sample: list[tuple[str, str]],
    hasher: SubwordHasher,
    rare_mask: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Fit a model, holding out every fifth text per language so even the rarest is trained on.

    Buckets in ``rare_mask`` are treated as unseen, which gives each text its leave-one-out novelty.
    """
    texts_by_language = defaultdict(list)
    for lang, text in sample:
        texts_by_language[lang].append(text)

    rng = np.random.default_rng(config.seed)
    train_examples = []
    holdout_examples = []
    holdout_texts = []
    for language_index, texts in enumerate(texts_by_language.values()):
        holdout_texts += texts[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
        for position, text in enumerate(texts, 1):
            examples = (
                train_examples if position % _CALIBRATION_STRIDE else holdout_examples
            )
            examples.extend(_generate_examples(language_index, text, hasher, rng))

    languages = tuple(texts_by_language)
    embeddings, weights = _run_gradient_descent(train_examples, len(languages), config)
    model_args = languages, hasher, embeddings, weights, rare_mask
    model = LanguageModel(*model_args, config.min_confidence)
    novelty_threshold = _compute_novelty_threshold(model, holdout_texts, config)
    language_thresholds = tuple(
        _compute_language_novelty_threshold(model, texts, config)
        for texts in texts_by_language.values()
    )
    model = replace(
        model, max_novelty=novelty_threshold, usual_novelty=language_thresholds
    )
    return _calibrate(model, holdout_examples) if holdout_examples else model


def _generate_examples(
    language_index: int, text: str, hasher: SubwordHasher, rng: np.random.Generator
) -> Iterator[_Example]:
    """Yield subword frequency examples for the full text and a few random excerpts."""
    words = text.split()
    for num_words in (
        len(words),
        *(length for length in _EXCERPT_WORDS if length < len(words)),
    ):
        start = rng.integers(len(words) - num_words + 1)
        subword_hashes = np.concatenate(
            list(hasher.of(" ".join(words[start : start + num_words])))
        )
        if len(subword_hashes):
            buckets, counts = np.unique(subword_hashes, return_counts=True)
            yield _Example(
                language_index,
                buckets,
                counts.astype(np.float32) / len(subword_hashes),
                len(subword_hashes),
            )


def _run_gradient_descent(
    examples: Sequence[_Example], num_languages: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and softmax weights with SGD.

    Embeddings are initialized to zero, so unseen subwords contribute no signal.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    weights = rng.standard_normal((num_languages, config.dimensions), np.float32)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, example_index in enumerate(shuffled_indices):
        language_index, buckets, frequencies, _ = examples[example_index]
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ bucket_embeddings
        error = _softmax(weights @ mean_embedding)
        error[language_index] -= 1
        error *= config.learning_rate * (1 - step / len(shuffled_indices))
        embeddings[buckets] = bucket_embeddings - np.outer(frequencies, error @ weights)
        weights -= np.outer(error, mean_embedding)
    return embeddings, weights


def _calibrate(model: LanguageModel, examples: Sequence[_Example]) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on the holdout examples."""
    labels = np.array([example.language for example in examples])
    subword_counts = np.array([[example.subwords] for example in examples])
    mean_embeddings = np.array(
        [example.shares @ model.embeddings[example.buckets] for example in examples]
    )
    logits = (mean_embeddings @ model.weights.T).astype(np.float64)

    def compute_log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-12).sum()

    param_grid = product(
        np.geomspace(0.25, 8, 16).tolist(), (0.0, 5.0, 15.0, 50.0, 150.0)
    )
    candidates = (
        replace(model, sharpness=scale, half_evidence=half_evidence)
        for scale, half_evidence in param_grid
    )
    return min(candidates, key=compute_log_loss)


def _compute_novelty_threshold(
    model: LanguageModel, texts: Sequence[str], config: TrainingConfig
) -> float:
    """Return the conformal quantile of the novelty scores, floored at ``tolerated_novelty``.

    Assumes exchangeability: a new text is equally likely to take any rank among ``texts``.
    """
    novelty_scores = [
        *sorted(novelty for *_, novelty in map(model.measure, texts)),
        1.0,
    ]
    rank = math.ceil(len(novelty_scores) * (1 - config.false_alarm_rate))
    return max(novelty_scores[rank - 1], config.tolerated_novelty)


def _compute_language_novelty_threshold(
    model: LanguageModel, texts: Sequence[str], config: TrainingConfig
) -> float:
    """Return one language's conformal novelty quantile, or its maximum if it has too few texts."""
    novelty_scores = sorted(novelty for *_, novelty in map(model.measure, texts))
    rank = math.ceil((len(novelty_scores) + 1) * (1 - config.false_alarm_rate))
    return novelty_scores[min(rank, len(novelty_scores)) - 1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
