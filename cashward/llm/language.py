"""Language identification with span-level labels for mixed-language text.

Text is split into words at whitespace and script changes. Each word is scored with naive Bayes over
letter n-grams, considering only the languages that use its script. Viterbi decoding, with a penalty
for each language switch, then converts the scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashward.llm.arrays import RaggedArray, run_start_mask
from cashward.llm.frames import PassthroughColumns, expand_struct
from cashward.llm.spelling import (
    NUM_FEATURES,
    MAX_NGRAM_LENGTH,
    NUM_SCRIPTS,
    WordFeatures,
    extract_word_features,
    split_words_by_script,
)
from cashward.llm.tasks import SLICE_BYTES, map_batches, map_column
from cashward.llm.viterbi import decode_labels

UNDETERMINED = "und"

_BYTES_PER_LANGUAGE = NUM_FEATURES * np.dtype(np.float32).itemsize

# Minimum fraction of a language's letters that must be in a script for the language to use it.
_MIN_SCRIPT_SHARE = 0.02

# Weight of the cross-language mean in each language's n-gram frequencies. Avoids zero frequencies.
_SMOOTHING = 0.02

# Score of a word for a language that does not use its script.
_EXCLUDED_SCORE = -1e4

_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language scripts and n-gram log odds, ordered by descending language frequency."""

    languages: tuple[str, ...]
    scripts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_bytes: int = 1 << 30) -> LanguageModel:
        """Fit a model on the full ``text`` of every row that has letters and a ``lang`` label.

        Rows labelled ``und`` are ignored. The model takes half a megabyte per language on the
        driver and on every Python worker. If it would exceed ``max_bytes`` (2,048 languages by
        default), a ValueError reports the required size.
        """
        labelled_df = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
        lang_counts_df = (
            labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        max_languages = max_bytes // _BYTES_PER_LANGUAGE
        languages = [
            row.lang for row in lang_counts_df.limit(max_languages + 1).collect()
        ]
        if len(languages) > max_languages:
            required_bytes = lang_counts_df.count() * _BYTES_PER_LANGUAGE
            raise ValueError(
                f"A model of these languages needs max_bytes={required_bytes}."
            )

        batch_counts_df = map_batches(
            labelled_df,
            partial(_count_features, languages=languages),
            "cell long, occurrences double",
        )
        cells = (
            batch_counts_df.groupBy("cell")
            .agg(F.sum("occurrences").alias("total"))
            .toArrow()
        )
        lang_ids, cols = np.divmod(cells["cell"].to_numpy(), NUM_SCRIPTS + NUM_FEATURES)
        observed_lang_ids, rows = np.unique(lang_ids, return_inverse=True)
        totals = cells["total"].to_numpy()
        is_ngram = cols >= NUM_SCRIPTS
        letter_counts = np.zeros((len(observed_lang_ids), NUM_SCRIPTS))
        letter_counts[rows[~is_ngram], cols[~is_ngram]] = totals[~is_ngram]
        return cls(
            languages=tuple(languages[lang_id] for lang_id in observed_lang_ids),
            scripts=letter_counts
            >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
            weights=_compute_log_odds(
                rows[is_ngram], cols[is_ngram] - NUM_SCRIPTS, totals[is_ngram]
            ),
        )

    def score(self, words: WordFeatures) -> np.ndarray:
        """Return a (languages, words) score matrix. Words in an unknown script score 0 for all."""
        scores = np.empty((len(self.languages), len(words.starts)), np.float32)
        for row, weights in zip(scores, self.weights):
            row[:] = np.add.reduceat(
                weights.take(words.grams).sum(axis=0), words.starts
            )
        uses_script = self.scripts[:, words.script]
        return np.where(uses_script, scores, _EXCLUDED_SCORE) * uses_script.any(axis=0)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, based only on the full ``text``.

    Spans start and end on word boundaries, as code point offsets with exclusive ends. The predicted
    language is the one whose spans contain the most letters; ties go to the more frequent language.
    The score is its fraction of the text's letters times its probability given the words in its
    spans.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. A text in an unknown script gets the most frequent language and score 0.
    Rows are processed independently, so nulls in other columns, duplicate rows and empty input need
    no special handling. Input columns pass through unless they share a name with an added column.
    """
    passthrough = PassthroughColumns(docs, "text")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_column(
        F.col("text"),
        lambda texts: _predict_batch(texts, broadcast_model.value, switch_penalty),
        _PREDICTION_TYPE,
        # A slice holds one score per word and language, so more languages need smaller slices.
        slice_bytes=SLICE_BYTES * 4 // max(4, len(model.languages)),
    )
    result_df = passthrough.rows.select("*", expand_struct(prediction))
    return passthrough.restore(result_df, "lang_pred", "score", "spans")


def _compute_log_odds(
    lang_ids: np.ndarray, ngram_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute per-language n-gram log odds against the cross-language mean, from sparse counts."""

    def smoothed_log(odds: np.ndarray) -> np.ndarray:
        # Each letter is counted once per n-gram length; the division corrects for that.
        return (np.log(odds + _SMOOTHING * (1 - odds)) / MAX_NGRAM_LENGTH).astype(
            np.float32
        )

    totals = np.bincount(lang_ids, counts)
    frequencies = counts / totals[lang_ids]
    mean = np.bincount(ngram_ids, frequencies, NUM_FEATURES) / max(len(totals), 1)
    weights = np.tile(smoothed_log(1.0 * (mean == 0)), (len(totals), 1))
    weights[lang_ids, ngram_ids] = smoothed_log(frequencies / mean[ngram_ids])
    return weights


def _count_features(
    batch: pa.RecordBatch, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each language's letter counts by script and n-gram counts as sparse matrix cells."""
    for language in pc.unique(batch["lang"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        (vocab, word_ids), _, _ = split_words_by_script(RaggedArray.of_bytes(texts))
        features, word_counts = extract_word_features(vocab), np.bincount(
            word_ids.values
        )
        letter_counts = np.bincount(
            features.script, features.letters * word_counts, NUM_SCRIPTS
        )
        col_weights = word_counts.repeat(
            np.diff(features.starts, append=features.grams.shape[1])
        )
        ngram_counts = sum(
            np.bincount(row, col_weights, NUM_FEATURES) for row in features.grams
        )
        ngram_counts[0] = 0
        counts = np.concatenate([letter_counts, ngram_counts], dtype=np.float64)
        cells = np.flatnonzero(counts)
        cell_offset = languages.index(language) * len(counts)
        yield pa.record_batch(
            {"cell": cell_offset + cells, "occurrences": counts[cells]}
        )


def _predict_batch(
    batch: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    texts = RaggedArray.of_bytes(batch)
    (vocab, word_ids), word_starts, word_ends = split_words_by_script(texts)
    features = extract_word_features(vocab)
    scored_idx = np.flatnonzero(
        (features.letters[word_ids.values] > 0) & bool(model.languages)
    )
    words = RaggedArray(
        word_ids.values[scored_idx], np.searchsorted(scored_idx, word_ids.offsets)
    )
    scores = model.score(features).take(words.values, axis=1)
    labels = decode_labels(scores, words.offsets, switch_penalty)
    text_idx = words.owners()

    langs = pa.array([*model.languages, UNDETERMINED])
    known_letters = (features.letters * model.scripts.any(axis=0)[features.script])[
        words.values
    ]
    letter_counts = np.bincount(
        text_idx * len(langs) + labels, known_letters, len(words) * len(langs)
    )
    letter_counts = letter_counts.reshape(len(words), len(langs))
    top_lang = letter_counts.argmax(axis=1)
    total_letters = np.bincount(text_idx, features.letters[words.values], len(words))
    letter_share = letter_counts.max(axis=1) / np.maximum(total_letters, 1)

    first_idx = np.flatnonzero(run_start_mask(text_idx, labels))
    last_idx = np.append(first_idx, len(labels))[1:] - 1
    span_scores = np.add.reduceat(scores, first_idx, axis=1).T
    probability = _top_language_probability(
        span_scores, text_idx[first_idx], labels[first_idx], top_lang
    )
    byte_bounds = word_starts[scored_idx[first_idx]], word_ends[scored_idx[last_idx]]
    starts, ends = _code_point_bounds(texts, *byte_bounds, text_idx[first_idx])
    spans = pa.StructArray.from_arrays(
        [starts, ends, langs.take(labels[first_idx])], ["start", "end", "lang"]
    )
    return pa.StructArray.from_arrays(
        [
            langs.take(np.where(words.lengths > 0, top_lang, len(langs) - 1)),
            letter_share * probability,
            pa.ListArray.from_arrays(np.searchsorted(first_idx, words.offsets), spans),
        ],
        ["lang_pred", "score", "spans"],
    )


def _top_language_probability(
    span_scores: np.ndarray,
    text_idx: np.ndarray,
    labels: np.ndarray,
    top_lang: np.ndarray,
) -> np.ndarray:
    """Return the probability of each text's top language, given the spans with that label."""
    top_idx = np.flatnonzero(labels == top_lang[text_idx])
    margins = np.zeros((len(top_lang), span_scores.shape[1]))
    np.add.at(
        margins,
        text_idx[top_idx],
        span_scores[top_idx] - span_scores[top_idx, labels[top_idx], None],
    )
    return 1 / np.maximum(np.exp(np.minimum(margins, 0)).sum(axis=1), 1)


def _code_point_bounds(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Convert span bounds from byte offsets to code point offsets within each text."""
    continuation_idx = np.flatnonzero(texts.values >> 6 == 0b10)
    offsets = np.stack([starts, ends, texts.offsets[text_idx]])
    offsets -= np.searchsorted(continuation_idx, offsets)
    return offsets[:2] - offsets[2]
