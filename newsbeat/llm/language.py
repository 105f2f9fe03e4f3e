"""Language identification with a byte-level recurrent network applied to the full text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsbeat.llm.batches import expand_counts, map_texts, utf8
from newsbeat.llm.frames import with_struct_fields
from newsbeat.llm.gru import PADDING, BidirectionalGRU, train
from newsbeat.operators.distribution import lookup, top_per_group
from newsbeat.workspace import release, stage

UNDETERMINED = "und"

WINDOW_BYTES = 128

_WINDOW_BATCH_SIZE = 256
_EXCERPT_BYTES = 512
_TRAINING_WINDOWS, _TRAINING_BYTES = 48, 48
_UPPERCASE_FRACTION = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and a network with one output per label."""

    languages: tuple[str, ...]
    network: BidirectionalGRU

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all of its bytes.

        Texts are processed in consecutive windows, so one long text uses no more memory than many
        short ones.
        """
        lengths = np.array([len(text) for text in texts])
        text_indices, window_indices = expand_counts(-(-lengths // WINDOW_BYTES))
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            windows = _extract_windows(
                texts,
                text_indices[batch],
                window_indices[batch] * WINDOW_BYTES,
                WINDOW_BYTES,
            )
            masked_probs = self.network.probabilities(windows) * (windows != PADDING).T
            np.add.at(totals, text_indices[batch], masked_probs.sum(axis=1).T)
        return totals / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 500,
    max_docs: int = 100_000,
    hidden_units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on a seeded sample of the documents that have a `lang` and a letter in their `text`.

    The sample is capped at `docs_per_language` documents per language and `max_docs` overall, with
    a 512-byte excerpt taken from a seeded offset in each. Training runs on the driver and weights
    all languages equally. The model is independent of row order. If there are no training
    examples, the model has no languages.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    n_offsets = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0)) + 1
    excerpt = F.substring(
        utf8("text"), (F.pmod("draw", n_offsets) + 1).cast("int"), _EXCERPT_BYTES
    )
    labelled = (
        docs.filter(F.col("lang").isNotNull() & _has_letter())
        .select("lang", "text", sample_hash.alias("draw"))
        .select("lang", "draw", excerpt.alias("excerpt"))
    )
    # Prefilter by hash to a few times the sample size, so no task receives an entire language.
    language_counts = stage(labelled.groupBy("lang").count())
    passes_prefilter = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * docs_per_language + 50
    candidates = lookup(
        labelled, language_counts, ["lang"], rows_per_key="count"
    ).filter(passes_prefilter)
    stratified_sample = top_per_group(candidates, ["lang"], ["draw"], docs_per_language)
    sample = stratified_sample.orderBy("place", "draw", "lang").take(max_docs)
    release(language_counts)

    rng = np.random.default_rng(seed)
    languages = sorted({row.lang for row in sample})
    network = BidirectionalGRU.initial(hidden_units, len(languages), rng)
    if sample:
        label_by_language = {
            language: label for label, language in enumerate(languages)
        }
        examples = [(bytes(row.excerpt), label_by_language[row.lang]) for row in sample]
        batches = _training_batches(examples, steps, rng)
        network = train(network, batches, rate=0.03)
    return LanguageModel(tuple(languages), network)


def _training_batches(
    examples: list[tuple[bytes, int]], steps: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sample class-balanced batches of windows and labels, augmented with some uppercase copies."""
    uppercased = [
        (text.upper(), label)
        for text, label in examples
        if rng.random() < _UPPERCASE_FRACTION
    ]
    texts, labels = zip(*examples, *uppercased, strict=True)
    labels = np.array(labels)
    n_offsets = np.array([max(len(text) - _TRAINING_BYTES, 0) + 1 for text in texts])
    weights = 1 / np.bincount(labels)[labels]
    return [
        (
            _extract_windows(
                texts, indices, rng.integers(n_offsets[indices]), _TRAINING_BYTES
            ),
            labels[indices],
        )
        for indices in rng.choice(
            len(texts), (steps, _TRAINING_WINDOWS), p=weights / weights.sum()
        )
    ]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its mean-pooled probability `score`, using only the full `text`.

    Null texts and texts without letters get `und` and 0, as does every text if the model has no
    languages. Ties go to the first language in code point order. Rows are scored independently.
    """

    def predict(texts: list[bytes]) -> dict:
        probs = np.column_stack([np.zeros(len(texts)), model.pooled(texts)])
        labels = np.array([UNDETERMINED, *model.languages], object)
        return {
            "lang_pred": labels[probs.argmax(axis=1)],
            "score": probs.max(axis=1).round(4),
        }

    eligible_text = F.when(_has_letter() & F.lit(bool(model.languages)), F.col("text"))
    return with_struct_fields(
        docs, map_texts(predict, "lang_pred string, score double", eligible_text)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_windows(
    texts: list[bytes], text_indices: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Extract a right-padded window of `size` bytes for each text index and start offset."""
    positions = zip(text_indices.tolist(), starts.tolist(), strict=True)
    chunks = [texts[index][start : start + size] for index, start in positions]
    windows = np.full((len(chunks), size), PADDING)
    data_mask = np.arange(size) < np.array([len(chunk) for chunk in chunks])[:, None]
    windows[data_mask] = np.frombuffer(b"".join(chunks), np.uint8)
    return windows
