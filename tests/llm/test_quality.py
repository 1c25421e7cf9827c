import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm.quality import (
    RULES,
    Measures,
    Rule,
    apply_rules,
    greedy_order,
    evaluate_quality,
    order_rules,
)
from metricloom.llm.queries import QUALITY_MEASURES, quality_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, generate_words, text


def plain_measures(whole: str | None) -> tuple[int, ...]:
    words = WORD_PATTERN.findall(whole or "")
    lines = [line for line in (whole or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", whole or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aA é#\n\r ", max_size=40), min_size=1, max_size=5))
def test_measures_match_reference_implementation(texts):
    measures = Measures(pa.array(texts, pa.string()))
    assert list(zip(*(getattr(measures, name) for name in QUALITY_MEASURES))) == list(
        map(plain_measures, texts)
    )


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, corpus):
    verdicts = {row.doc_id: row for row in quality_verdicts(spark, corpus).collect()}
    for doc in pq.read_table(f"{corpus}/documents.parquet").to_pylist():
        row, expected = verdicts[doc["doc_id"]], plain_measures(doc["text"])
        assert row[1:6] == expected and row.base_failed == (
            expected[0] < 50 or 2 * expected[4] > expected[0]
        )
        assert not (row.kept and row.base_failed)
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    labelled_verdicts = [
        (label["quality"], verdicts[label["doc_id"]]) for label in labels
    ]
    assert (
        np.mean(
            [
                row.kept
                for high_quality, row in labelled_verdicts
                if high_quality and not row.base_failed
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [row.kept for high_quality, row in labelled_verdicts if not high_quality]
        )
        < 0.1
    )


def test_each_rule_rejects_its_target_case_regardless_of_rule_order(documents):
    words = generate_words(0, 120)
    cases = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "repeated_lines": "\nmenu\nmenu\n".join(
            " ".join(words[i : i + 20]) for i in range(0, 120, 20)
        ),
        "symbols": "# ".join(words),
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "one_word": " buy ".join(words),
        "bullet_list": "\n".join(
            "- " + " ".join(words[i : i + 10]) for i in range(0, 120, 10)
        ),
        "trailing_off": "...\n".join(words),
    }
    docs = documents(*enumerate(cases.values()))
    for rules in (RULES, RULES[::-1]):
        verdicts = sorted(apply_rules(docs, rules).collect())
        assert [(row.kept, row.rejected_by) for row in verdicts] == [
            (name is None, name) for name in cases
        ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    verdicts = np.array([[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool)
    order = greedy_order(
        RULES[:4], verdicts, np.array([50, 10, 40]), np.array([2.0, 1.0, 4.0, 0.5])
    )
    assert [(RULES.index(step.rule), step.selectivity) for step in order] == [
        (1, 0.5),
        (2, 0.2),
        (3, 0.0),
        (0, 0.0),
    ]


def test_expensive_rule_runs_last_and_later_rules_skip_rejected_rows(documents):
    def slow_predicate(measures: Measures) -> np.ndarray:
        start_time = time.process_time()
        while time.process_time() < start_time + 0.05:
            pass
        return measures.n_words < 5

    docs = documents(*((n, text(n, n)) for n in range(20)))
    cheap_rule = Rule("cheap", lambda measures: measures.n_words < 4)
    order = order_rules(docs, [Rule("slow", slow_predicate), cheap_rule])
    assert [(step.rule.name, step.selectivity) for step in order] == [
        ("cheap", 4 / 20),
        ("slow", 1 / 16),
    ]
    probe_rule = Rule(
        "picky",
        lambda measures: np.full(len(measures.texts), measures.n_words.min() < 4),
    )
    assert Counter(
        row.rejected_by for row in apply_rules(docs, [cheap_rule, probe_rule]).collect()
    ) == {"cheap": 4, None: 16}


def test_handles_edge_case_rows_and_empty_table(documents):
    rows = evaluate_quality(
        documents(*enumerate(EDGE_CASE_TEXTS), *[(None, text(1, 80))] * 2),
        report=["n_words"],
    ).collect()
    expected = [
        (n, plain_measures(edge_case)[0], False)
        for n, edge_case in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, 80, True)] * 2
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert evaluate_quality(documents()).collect() == []
