"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule to reject a text.

`order_rules` profiles each rule's cost and selectivity on a sample, then orders the rules by rejections per CPU
second. Rule order affects the runtime and `rejected_by`, but never whether a text is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from metricloom.llm.arrays import (
    sizes_to_offsets,
    factorize,
    list_sums,
    concat_ranges,
    split_text_batches,
)
from metricloom.llm.tables import select_id_and_text, sample_by_hash
from metricloom.llm.words import Words, split_words


class Measures:
    """Lazily computed metrics for each text in a batch. Null text is treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("")

    def of_rows(self, indices: np.ndarray) -> "Measures":
        """Return the metrics for the rows at `indices`, reusing cached values."""
        subset = Measures(self.texts.take(indices))
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(subset, name, cached[indices])
            elif isinstance(cached, Words):
                codes = cached.codes[
                    concat_ranges(cached.bounds[indices], cached.counts[indices])
                ]
                setattr(
                    subset,
                    name,
                    Words(
                        cached.vocabulary,
                        codes,
                        sizes_to_offsets(cached.counts[indices]),
                    ),
                )
        return subset

    @cached_property
    def words(self) -> Words:
        return split_words(self.texts)

    @cached_property
    def lines(self) -> Words:
        """Non-blank lines, dictionary-encoded with one code per line."""
        split = pc.split_pattern(self.texts, "\n")
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        non_blank = _matches(encoded.dictionary, r"[^\x20\x09-\x0D]")[codes]
        return Words(
            encoded.dictionary,
            codes[non_blank],
            sizes_to_offsets(non_blank)[split.offsets.to_numpy()],
        )

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self.words.total(pc.utf8_length(self.words.vocabulary).to_numpy())

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return (
            pc.count_substring_regex(self.texts, "[#*$%&|<>]")
            .to_numpy()
            .astype(np.int64)
        )

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.lines.counts - np.bincount(
            _count_words(self.lines)[0], minlength=len(self.texts)
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that repeats within the text, including its first occurrence."""
        codes = self.words.codes
        text_indices = self.words.owners
        starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
        keys = text_indices[starts]
        # A trigram can repeat only if its prefix does, so each step prunes the candidates.
        for step in range(3):
            keys = factorize(keys * len(self.words.vocabulary) + codes[starts + step])
            repeated = np.bincount(keys)[keys] > 1
            starts, keys = starts[repeated], keys[repeated]
        covered = np.zeros(len(codes), bool)
        covered[starts[:, None] + np.arange(3)] = True
        return list_sums(covered, self.words.bounds)

    @cached_property
    def top_word_count(self) -> np.ndarray:
        """Number of occurrences of the most frequent word."""
        max_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(max_counts, *_count_words(self.words))
        return max_counts

    def words_like(self, pattern: str) -> np.ndarray:
        return self.words.total(_matches(self.words.vocabulary, pattern))

    def lines_like(self, pattern: str) -> np.ndarray:
        return self.lines.total(_matches(self.lines.vocabulary, pattern))


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _count_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, word) pair."""
    vocab_size = max(len(words.vocabulary), 1)
    keys, counts = np.unique(
        words.owners * vocab_size + words.codes, return_counts=True
    )
    return keys // vocab_size, counts


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU seconds per sampled text, and its rejection rate among sampled texts that pass earlier rules."""

    rule: Rule
    cost: float
    selectivity: float


RULES = (
    Rule("too_short", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > text.lines.counts),
    Rule("symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule(
        "word_length",
        lambda text: (text.word_chars < 3 * text.n_words)
        | (text.word_chars > 12 * text.n_words),
    ),
    Rule("few_letters", lambda text: text.words_like(r"\pL") < 0.7 * text.n_words),
    Rule(
        "shouting",
        lambda text: 2 * text.words_like(r"^\PL*\p{Lu}{2}\P{Ll}*$") > text.n_words,
    ),
    Rule("one_word", lambda text: text.top_word_count > 0.3 * text.n_words),
    Rule(
        "bullet_list",
        lambda text: text.lines_like(r"^\s*[-*•‣◦]\s") > 0.9 * text.lines.counts,
    ),
    Rule(
        "trailing_off",
        lambda text: 2 * text.lines_like(r"(\.\.\.|…)\s*$") > text.lines.counts,
    ),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 5000,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_size` documents and order the rules by rejections per unit cost.

    Rules are selected greedily based on the texts that pass all earlier rules, so redundant rules rank lower.
    Word splitting and the metrics named in `report` are always computed, so they are excluded from rule costs.
    Rules that reject nothing come last, ordered by cost. An empty sample preserves the input order.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            precomputed = Measures(batch["text"])
            for name in ("words", *report):
                getattr(precomputed, name)
            rejections, seconds = [], []
            for rule in rules:
                measures = precomputed.of_rows(np.arange(len(batch)))
                start_time = time.process_time()
                rejections.append(rule.rejects(measures))
                seconds.append(time.process_time() - start_time)
            patterns, counts = np.unique(
                np.column_stack(rejections), axis=0, return_counts=True
            )
            cpu_times = np.outer(counts / len(batch), seconds)
            yield pa.record_batch(
                {
                    "verdicts": patterns.tolist(),
                    "texts": counts,
                    "seconds": cpu_times.tolist(),
                }
            )

    profile_df = sample_by_hash(
        select_id_and_text(docs), sample_size, "doc_id", "text"
    ).mapInArrow(
        profile_partition,
        "verdicts ARRAY<BOOLEAN>, texts BIGINT, seconds ARRAY<DOUBLE>",
    )
    seconds = array(*(F.sum(col("seconds")[index]) for index in range(len(rules))))
    patterns = (
        profile_df.groupBy("verdicts").agg(F.sum("texts"), seconds).collect()
        if rules
        else []
    )
    if not patterns:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]
    rejections, counts, cpu_times = map(np.array, zip(*patterns))
    return greedy_order(rules, rejections, counts, cpu_times.sum(axis=0) / counts.sum())


def greedy_order(
    rules: Sequence[Rule], rejections: np.ndarray, counts: np.ndarray, costs: np.ndarray
) -> list[RuleEstimate]:
    """Greedily order `rules`, where `counts[i]` texts share the per-rule rejection flags in `rejections[i]`."""
    remaining, estimates = list(range(len(rules))), []
    while remaining:
        rejection_rates = counts @ rejections / max(counts.sum(), 1)
        best = min(
            remaining,
            key=lambda index: (
                -rejection_rates[index] / max(costs[index], 1e-12),
                costs[index],
            ),
        )
        estimates.append(
            RuleEstimate(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        counts = counts * ~rejections[:, best]
    return estimates


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply `rules` in order, evaluating each only on the texts that passed all earlier rules.

    Returns `doc_id`, the metrics named in `report`, `kept` and `rejected_by` for every row, including rows with
    null or duplicate ids. A null or empty text has no words, so the default rules reject it as too short.
    """
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            measures, remaining = Measures(batch["text"]), np.arange(len(batch))
            metric_columns = {name: getattr(measures, name) for name in report}
            failed_rule_index = np.full(len(batch), len(rules))
            for index, rule in enumerate(rules):
                if len(remaining) and (rejected := rule.rejects(measures)).any():
                    failed_rule_index[remaining[rejected]] = index
                    measures, remaining = (
                        measures.of_rows(np.flatnonzero(~rejected)),
                        remaining[~rejected],
                    )
            result_columns = {
                "kept": failed_rule_index == len(rules),
                "rejected_by": rule_names.take(failed_rule_index),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | metric_columns | result_columns
            )

    columns = [
        "doc_id BIGINT",
        *(f"{name} BIGINT" for name in report),
        "kept BOOLEAN",
        "rejected_by STRING",
    ]
    return select_id_and_text(docs).mapInArrow(evaluate_partition, ", ".join(columns))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Order `rules` for these documents with `order_rules`, then run them with `apply_rules`."""
    return apply_rules(
        docs, [estimate.rule for estimate in order_rules(docs, rules, report)], report
    )
