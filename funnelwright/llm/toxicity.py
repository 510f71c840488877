"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence string kernel.

The kernel of two sentences is the sum of the string kernels of their words. Its feature space is approximated with a
few hundred single-word landmarks, in which the SVM is linear (Williams and Seeger, "Using the Nyström method to speed
up kernel machines", 2001). A sentence's margin is therefore a sum over its words, and a task scores each word once.

Every sentence of a clean text is a negative example. In a toxic text, the highest-scoring sentences are the positive
examples, and are reselected after each fit (Andrews and others, "Support vector machines for multiple-instance
learning", 2002). Each positive is augmented with an obfuscated copy that has a character inserted into every word.
Example selection runs in Spark and keeps only the hardest negatives that violate the margin, since negatives outside
the margin do not affect the fit.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.frames import unwrap_rows, wrap_rows
from funnelwright.llm.margins import fit_logistic, fit_svm, sigmoid
from funnelwright.llm.samples import sample_texts
from funnelwright.llm.sentences import MAX_SENTENCE_WORDS, Sentences
from funnelwright.llm.string_kernel import Landmarks
from funnelwright.llm.words import split_batches, iter_chunk_slices, find_run_starts
from funnelwright.sources.workspace import materialize, releasing

# Assume one toxic sentence per this many words of a toxic text, and at least one. They are reselected every round.
WORDS_PER_POSITIVE_EXAMPLE = 150
TRAINING_ROUNDS = 4

# Fraction of landmarks reserved for benign words that resemble the toxic ones, so the SVM can tell them apart.
LOOKALIKE_SHARE = 0.25

# Ratio of obfuscated to plain toxic texts assumed during calibration.
OBFUSCATED_SHARE = 0.1

# Approximate maximum number of word scores cached per worker.
WORD_CACHE_SIZE = 500_000

_SAMPLE_TASKS = 8
_JITTER = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM whose sentence margin is ``bias`` plus the landmark kernel values weighted by ``mix``.

    ``odds`` holds the calibration coefficients that map a text's maximum margin and toxic sentence density to log-odds.
    """

    landmarks: Landmarks
    mix: np.ndarray
    bias: float
    odds: np.ndarray | None = None
    _known: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def probability(self, texts: pa.Array) -> np.ndarray:
        features = self.evidence(Sentences.of(texts), len(texts))
        return sigmoid((features * self.odds[:-1]).sum(axis=1) + self.odds[-1])

    def margins(self, sentences: Sentences) -> np.ndarray:
        return (
            sentences.sums(self._word_scores(sentences.vocabulary.to_pylist()))
            + self.bias
        )

    def evidence(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        """Return each text's calibration features: maximum margin and toxic sentences per 100 words, capped at 1."""
        margins = self.margins(sentences)
        text_indices = sentences.owners
        max_margins = np.full(num_texts, -1.0)
        text_starts = find_run_starts(text_indices)
        max_margins[text_indices[text_starts]] = np.maximum.reduceat(
            margins, text_starts
        )
        smoothed_lengths = (
            np.bincount(text_indices, sentences.lengths, num_texts) + MAX_SENTENCE_WORDS
        )
        density = (
            100
            * np.bincount(text_indices, np.clip(margins, 0, 1), num_texts)
            / smoothed_lengths
        )
        return np.column_stack(
            [np.arcsinh(max_margins), np.sqrt(np.minimum(1, density))]
        )

    def _word_scores(self, words: list[str]) -> np.ndarray:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        uncached = [word for word in words if word not in self._known]
        self._known.update(
            zip(
                uncached,
                self.landmarks.kernel(
                    pa.array(uncached, pa.large_string()), self.mix
                ).tolist(),
            )
        )
        return np.fromiter(map(self._known.get, words), float, len(words))


@releasing
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 4_000,
    sample_bytes: int = 16 << 20,
    landmarks: int = 256,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train a model on labelled sentences or whole documents. A label above 0 means toxic.

    Training uses a class-balanced, hash-based sample of at most ``sample_rows`` whole texts and ``sample_bytes`` in
    total. Spark selects the ``landmarks`` and computes the kernels; ``cost`` is the SVM penalty for margin violations.

    Null ids, texts and labels are ignored, texts are deduplicated, and an id with several labels takes the highest.
    Ties between landmarks are broken in code point order. If either class has no words, as with empty input, the model
    scores every text at roughly the fraction of toxic labels, or 0.1 if there are no labels.
    """
    is_toxic = F.max(F.col(label_col).cast("double") > 0).alias("label")
    doc_labels = materialize(
        labels.groupBy(F.col(id_col).alias("id")).agg(is_toxic).dropna(), "verdicts"
    )
    num_toxic, num_labelled = doc_labels.agg(F.count_if("label"), F.count("*")).first()
    prior = (num_toxic + 0.1) / (num_labelled + 1)

    strata = [
        doc_labels.filter(cond).orderBy(F.xxhash64("id")).limit(sample_rows // 2)
        for cond in ("label", "NOT label")
    ]
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).filter(F.col("text").rlike(r"\p{L}"))
    labelled_texts = materialize(
        texts.join(F.broadcast(DataFrame.union(*strata)), "id"), "labelled"
    )
    sample = sample_texts(
        labelled_texts, sample_rows, F.octet_length("text"), sample_bytes
    )
    sample = sample.select(
        F.col("label").cast("boolean").alias("toxic"), "draw", "text"
    )
    sample = materialize(sample.repartition(_SAMPLE_TASKS), "sample")

    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(
            Landmarks.of([]),
            np.zeros(0),
            -1.0,
            np.array([0, 0, np.log(prior / (1 - prior))]),
        )
    selected_landmarks, initial_weights = _choose_landmarks(
        sample, class_counts[True], class_counts[False], landmarks
    )
    svm = _train_svm(
        sample, ToxicityModel(selected_landmarks, initial_weights, 0.0), cost
    )
    return replace(svm, odds=_fit_calibration(sample, svm, prior))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text would be labelled toxic, based on all its sentences.

    The score depends only on the text, so duplicate texts score the same. Null, empty and letterless texts score as
    having no toxic content. All rows are preserved without a shuffle, empty input gives empty output, and an existing
    ``score`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.probability(texts[chunk])
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    return unwrap_rows(wrap_rows(docs, score=score(text_col)), score=F.col("score"))


def _choose_landmarks(
    sample: DataFrame, num_toxic: int, num_clean: int, count: int
) -> tuple[Landmarks, np.ndarray]:
    """Select the words most significantly overrepresented in toxic texts, then their most common benign lookalikes.

    Also returns initial landmark weights, which are used to select the first positive examples.
    """
    chunk_counts = sample.mapInArrow(
        _count_words_by_label, "word string, in_toxic long, in_clean long"
    ).filter("word <> ''")
    word_stats = chunk_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("in_toxic", "in_clean"))
    )
    pooled_rate = (F.col("in_toxic") + F.col("in_clean") + 1) / (
        num_toxic + num_clean + 2
    )
    excess = (F.col("in_toxic") / num_toxic - F.col("in_clean") / num_clean) / F.sqrt(
        pooled_rate * (1 - pooled_rate)
    )
    word_stats = materialize(
        word_stats.withColumn("excess", excess).repartition(_SAMPLE_TASKS), "words"
    )
    top_words = (
        word_stats.orderBy(F.desc("excess"), "word")
        .limit(count - int(LOOKALIKE_SHARE * count))
        .collect()
    )
    toxic_landmarks = Landmarks.of([row.word for row in top_words])
    initial_weights = np.array(
        [max(0, row.excess) ** 4 for row in top_words], np.float32
    )

    @F.arrow_udf("float")
    def similarity(candidates: pa.Array) -> pa.Array:
        return pa.array(toxic_landmarks.kernel(candidates, initial_weights))

    benign_words = word_stats.filter(
        ~F.col("word").isin(*toxic_landmarks.words) & (F.col("in_clean") > 0)
    )
    scored_words = benign_words.select(
        "word", (similarity("word") * F.sqrt("in_clean")).alias("confusion")
    )
    lookalikes = [
        row.word
        for row in scored_words.orderBy(F.desc("confusion"), "word").take(
            count - len(top_words)
        )
    ]
    return Landmarks.of([*toxic_landmarks.words, *lookalikes]), np.pad(
        initial_weights, (0, len(lookalikes))
    )


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each chunk."""
    for batch in split_batches(batches):
        sentences = Sentences.of(batch["text"])
        text_indices = np.repeat(
            sentences.owners, np.diff(sentences.starts, append=len(sentences.words))
        )
        text_indices, word_ids = np.divmod(
            np.unique(text_indices.astype(np.int64) << 32 | sentences.words), 1 << 32
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        counts = (
            np.bincount(word_ids[mask], minlength=len(sentences.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            [sentences.vocabulary.cast(pa.string()), *counts],
            ["word", "in_toxic", "in_clean"],
        )


def _train_svm(sample: DataFrame, model: ToxicityModel, cost: float) -> ToxicityModel:
    """Iteratively refine an initial model. Positive examples are replaced each round, while negatives accumulate."""
    landmarks, negatives = model.landmarks, {}
    eigenvalues, eigenvectors = np.linalg.eigh(
        landmarks.kernel(pa.array(landmarks.words)).astype(float)
    )
    whitening = (eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + _JITTER)).astype(
        np.float32
    )
    for _ in range(TRAINING_ROUNDS):
        examples_df = sample.mapInArrow(
            partial(_build_training_examples, model),
            "toxic boolean, sentence long, kernels binary",
        )
        examples = sorted(examples_df.collect())
        positives = [row.kernels for row in examples if row.toxic]
        negatives |= {row.sentence: row.kernels for row in examples if not row.toxic}
        features = (
            np.frombuffer(
                b"".join([*positives, *negatives.values()]), np.float32
            ).reshape(-1, len(whitening))
            @ whitening
        )
        weights, bias = fit_svm(
            features, np.repeat([1.0, -1.0], [2 * len(positives), len(negatives)]), cost
        )
        model = ToxicityModel(landmarks, (whitening @ weights).astype(np.float32), bias)
    return model


def _build_training_examples(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield landmark kernels for each text's top-scoring sentences, appending the obfuscated kernels for positives."""
    for batch in split_batches(batches):
        sentences = Sentences.of(batch["text"])
        margins = model.margins(sentences)
        text_indices = sentences.owners
        positions = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        examples_per_text = np.maximum(
            1,
            np.bincount(text_indices, sentences.lengths) // WORDS_PER_POSITIVE_EXAMPLE,
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        top_indices = np.lexsort((-margins, text_indices))[
            positions < examples_per_text[text_indices]
        ]
        top_indices = top_indices[is_toxic[top_indices] | (margins[top_indices] > -1)]

        selected = sentences.take(top_indices)
        plain, obfuscated = (
            variant.sums(model.landmarks.kernel(variant.vocabulary))
            for variant in (selected, _obfuscate(selected))
        )
        kernel_pairs = zip(plain, np.hstack([plain, obfuscated]))
        kernels = pa.array(
            (
                pair[toxic].tobytes()
                for pair, toxic in zip(kernel_pairs, is_toxic[top_indices].tolist())
            ),
            pa.binary(),
        )
        sentence_ids = (
            batch["draw"].to_numpy()[text_indices[top_indices]] + positions[top_indices]
        )
        yield pa.record_batch(
            {
                "toxic": is_toxic[top_indices],
                "sentence": sentence_ids,
                "kernels": kernels,
            }
        )


def _obfuscate(sentences: Sentences) -> Sentences:
    obfuscated = (
        f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}"
        for word in sentences.vocabulary.to_pylist()
    )
    return sentences._replace(vocabulary=pa.array(obfuscated, pa.large_string()))


def _fit_calibration(
    sample: DataFrame, model: ToxicityModel, prior: float
) -> np.ndarray:
    """Fit the logistic calibration, reweighting the sample to the class prior and adding obfuscated toxic texts."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences = Sentences.of(batch["text"])
            batch_features = np.hstack(
                [
                    model.evidence(variant, len(batch))
                    for variant in (sentences, _obfuscate(sentences))
                ]
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "evidence": batch_features.tolist()}
            )

    feature_rows = sorted(
        sample.mapInArrow(
            extract_features, "toxic boolean, evidence array<double>"
        ).collect()
    )
    is_toxic, features = map(np.array, zip(*feature_rows))
    plain, obfuscated = np.hsplit(features, 2)
    weights = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    weights = np.append(weights, OBFUSCATED_SHARE * weights[is_toxic])
    return fit_logistic(
        np.concatenate([plain, obfuscated[is_toxic]]),
        np.append(is_toxic, is_toxic[is_toxic]),
        weights,
    )
