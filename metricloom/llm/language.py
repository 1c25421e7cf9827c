"""Language identification that labels the spans of mixed-language texts.

A term's script determines its candidate languages, which are scored by the term's character n-grams. The Viterbi
algorithm then assigns a language to each word, with a penalty for each language switch, so that a loanword keeps
the language of its sentence while a quoted sentence gets its own span.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, desc, lit

from metricloom.llm.arrays import (
    as_lists,
    as_structs,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from metricloom.llm.tables import uniform_hash, select_id_and_text, valid_text
from metricloom.llm.words import (
    Words,
    as_terms,
    character_ngrams,
    code_points,
    split_words,
    word_starts,
)

UNDETERMINED = "und"
NOT_A_LETTER = r"[^\pL\pM]+"
# The Unicode ranges of the letters of each script.
SCRIPTS = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# All unlisted scripts share one extra index.
SCRIPT_COUNT = len(SCRIPTS) + 1
# A language is a candidate for each script that accounts for at least this fraction of its terms.
MIN_SCRIPT_SHARE = 0.02
ORDERS, BUCKET_BITS = range(1, 5), 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Interpolation weight of the cross-language average in each language's n-gram distribution.
SMOOTHING = 0.05
# Per-term penalties: the maximum for a candidate language, and the fixed value for a language of another script.
WORD_EVIDENCE, RULED_OUT = 8.0, 100.0


@dataclass(frozen=True)
class LanguageModel:
    """Script masks and n-gram bucket log-odds, with one column per language, most frequent first."""

    languages: list[str]
    scripts: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 10_000, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling about `docs_per_language` documents of each language.

    Rows whose `lang` is null or `und` are ignored. Raises `ValueError` if there are more than `max_languages`
    languages. This limit bounds the model size, which is half a megabyte per language.
    """
    labelled = select_id_and_text(docs, valid_text("lang")).filter(
        col("lang") != UNDETERMINED
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    languages = list(doc_counts)
    counts = np.zeros((len(languages), NUM_BUCKETS + SCRIPT_COUNT))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in split_text_batches(batches):
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[language] = totals.get(language, 0) + _feature_counts(texts)
        for language, total in totals.items():
            nonzero = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * len(total) + nonzero,
                    "count": total[nonzero],
                }
            )

    if languages:
        fractions = create_map(
            *(
                lit(x)
                for lang, n in doc_counts.items()
                for x in (lang, docs_per_language / n)
            )
        )
        sample = labelled.filter(
            uniform_hash("doc_id", "text") < fractions[col("lang")]
        )
        cells = (
            sample.mapInArrow(count_features, "cell BIGINT, count DOUBLE")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()

    ngram_counts = counts[:, :NUM_BUCKETS].T
    script_counts = counts[:, NUM_BUCKETS:].T
    freqs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
    mean_freqs = freqs.sum(axis=1, keepdims=True) / max(len(languages), 1)
    weights = np.log(
        SMOOTHING + (1 - SMOOTHING) * freqs / np.where(mean_freqs > 0, mean_freqs, 1)
    ) / len(ORDERS)
    script_mask = script_counts >= np.maximum(
        MIN_SCRIPT_SHARE * script_counts.sum(axis=0), 1
    )
    return LanguageModel(
        languages, script_mask, np.ascontiguousarray(weights, np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `spans` (`lang`, `start`, `end`) for each row.

    Spans use zero-based character offsets. `lang_pred` is the language whose spans contain the most letters, with
    ties going to the more frequent language. `score` is the fraction of all letters in those spans, multiplied by
    the model's confidence in them. Letters in an unknown script add nothing to the score.

    Null texts and texts without letters are labelled `und` with score 0 and no spans, as is every text if the model
    has no languages. Rows with null or duplicate ids are labelled like any other.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            labels = predict_languages(
                batch["text"], LanguageModel(**broadcast_model.value), switch_penalty
            )
            yield pa.record_batch({"doc_id": batch["doc_id"]} | labels)

    spans_type = "ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"
    return select_id_and_text(docs).mapInArrow(
        label_batches,
        f"doc_id BIGINT, lang_pred STRING, score DOUBLE, spans {spans_type}",
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Return the rows, unchanged, in one of `languages` (default: all known) that score at least `min_score`."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    allowed = pa.array(model.languages if languages is None else languages, pa.string())

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            labels = predict_languages(
                batch["text"], LanguageModel(**broadcast_model.value), switch_penalty
            )
            yield batch.filter(
                pc.and_(
                    pc.is_in(labels["lang_pred"], allowed), labels["score"] >= min_score
                )
            )

    sanitised_docs = docs.withColumn("text", valid_text())
    return sanitised_docs.mapInArrow(filter_batches, sanitised_docs.schema)


def predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the `lang_pred`, `score` and `spans` columns for a batch of texts."""
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED],
            np.zeros((SCRIPT_COUNT, 1), bool),
            np.zeros((NUM_BUCKETS, 1), np.float32),
        )
        texts = pa.nulls(len(texts), texts.type)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    texts = pc.if_else(has_letter, texts, "")
    words = split_words(texts)
    languages = pa.array(model.languages)
    n_langs = len(model.languages)
    scores, n_letters, n_known_letters = (
        values[words.codes] for values in _score_words(words.vocabulary, model)
    )
    path = viterbi(scores, words.bounds, switch_penalty)
    text_idx = words.owners

    letter_counts = np.bincount(
        text_idx * n_langs + path, n_known_letters, len(texts) * n_langs
    ).reshape(-1, n_langs)
    best_lang = letter_counts.argmax(axis=1)
    best_lang_words = np.flatnonzero(path == best_lang[text_idx])
    logits = _sum_rows_by_group(
        scores[best_lang_words], text_idx[best_lang_words], len(texts)
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    confidence = odds[np.arange(len(texts)), best_lang] / odds.sum(axis=1)
    coverage = letter_counts.max(axis=1) / np.maximum(
        np.bincount(text_idx, n_letters, len(texts)), 1
    )
    return {
        "lang_pred": pc.if_else(has_letter, languages.take(best_lang), UNDETERMINED),
        "score": np.round(coverage * confidence, 6),
        "spans": _build_spans(texts, words, path, languages),
    }


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each text's highest-scoring sequence of `scores` columns, subtracting `penalty` for each switch.

    Decoding is vectorised across texts. Rows are ordered by word position, longest text first, so each step is
    one contiguous slice.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    row_order = offsets[np.argsort(-lengths, kind="stable")][
        concat_ranges(0, n_active)
    ] + parent_indices(n_active)
    step_offsets = sizes_to_offsets(n_active).tolist()
    # Each row becomes the score of the best path ending in each language, relative to the overall best path.
    path_scores = scores[row_order]
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, stop in zip(step_offsets, step_offsets[1:]):
        step_scores = path_scores[start:stop]
        step_scores += np.maximum(prev_scores[: stop - start], -penalty)
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = step_scores
    labels = path_scores.argmax(axis=1)
    no_switch = path_scores >= -penalty
    text_idx = np.arange(len(lengths))
    for start, middle, stop in reversed(
        list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
    ):
        next_labels = labels[middle:stop]
        rows = slice(start, start + stop - middle)
        np.copyto(
            labels[rows],
            next_labels,
            where=no_switch[rows][text_idx[: stop - middle], next_labels],
        )
    path = np.empty_like(labels)
    path[row_order] = labels
    return path


def _letter_terms(words: pa.Array) -> Words:
    return split_words(as_terms(words, NOT_A_LETTER))


def _detect_scripts(terms: pa.Array) -> np.ndarray:
    """Return the script index of each term's first letter."""
    first_chars = pc.utf8_rpad(pc.utf8_slice_codeunits(terms, 0, 1), 1)
    unique_points, inverse = np.unique(code_points(first_chars)[0], return_inverse=True)
    scripts = np.full(len(unique_points), len(SCRIPTS))
    for script_idx, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            scripts[(unique_points >= first) & (unique_points <= last)] = script_idx
    return scripts[inverse]


def _feature_counts(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count per bucket, followed by the term count per script."""
    words = split_words(texts)
    terms = _letter_terms(words.vocabulary)
    vocab = terms.vocabulary
    word_freqs = np.bincount(words.codes, minlength=len(words.vocabulary))
    term_freqs = np.bincount(terms.codes, word_freqs[terms.owners], len(vocab))
    ngrams = character_ngrams(vocab, ORDERS, BUCKET_BITS)
    counts = sum(
        np.bincount(bucket, term_freqs[term], NUM_BUCKETS) for term, bucket in ngrams
    )
    return np.concatenate(
        [counts, np.bincount(_detect_scripts(vocab), term_freqs, SCRIPT_COUNT)]
    ).astype(np.float64)


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct word's per-language scores, letter count, and count of letters in a known script."""
    terms = _letter_terms(words)
    vocab = terms.vocabulary
    is_candidate = model.scripts[_detect_scripts(vocab)]
    is_known = is_candidate.any(axis=1)
    scores = sum(
        _sum_rows_by_group(model.weights.take(bucket, axis=0), term, len(vocab))
        for term, bucket in character_ngrams(vocab, ORDERS, BUCKET_BITS)
    )
    max_scores = np.where(is_candidate, scores, np.finfo(np.float32).min / 2).max(
        axis=1, keepdims=True
    )
    scores = np.where(
        is_candidate,
        np.maximum(scores - max_scores, -WORD_EVIDENCE),
        -RULED_OUT * is_known[:, None],
    )
    n_letters = pc.utf8_length(vocab).to_numpy()
    word_scores = _sum_rows_by_group(
        scores.astype(np.float32)[terms.codes], terms.owners, len(words)
    )
    return word_scores, terms.total(n_letters), terms.total(n_letters * is_known)


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `rows` into `n_groups` groups. `group_ids` must be sorted in ascending order."""
    sums = np.zeros((n_groups, rows.shape[1]), rows.dtype)
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    sums[group_ids[starts]] = np.add.reduceat(rows, starts)
    return sums


def _build_spans(
    texts: pa.Array, words: Words, path: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Merge consecutive words of the same language into contiguous spans that cover the whole text."""
    text_idx = words.owners
    first_words = np.flatnonzero(
        (np.diff(text_idx, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0)
    )
    parents = text_idx[first_words]
    starts = np.where(
        first_words == words.bounds[parents], 0, word_starts(texts)[first_words]
    )
    ends = np.where(
        np.diff(parents, append=-1) != 0,
        pc.utf8_length(texts).to_numpy()[parents],
        np.roll(starts, -1),
    )
    spans = as_structs(lang=languages.take(path[first_words]), start=starts, end=ends)
    return as_lists(spans, np.searchsorted(first_words, words.bounds))
