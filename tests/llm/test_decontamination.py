import random
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from metricloom.llm.decontamination import (
    MatchOptions,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from metricloom.llm.hamming import HammingIndex, WindowHasher, window_shape
from metricloom.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, generate_words, text


@pytest.fixture
def items(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "item_id BIGINT, text STRING"
    ).coalesce(1)


def jaccard(left_words: list[str], right_words: list[str]) -> float:
    left, right = (
        set(zip(terms, terms[1:], terms[2:])) for terms in (left_words, right_words)
    )
    return round(len(left & right) / len(left | right), 9)


def make_document_rows(word_lists: list[list[str]]) -> list[tuple[int, str]]:
    return list(enumerate(map(" ".join, word_lists)))


@pytest.mark.parametrize("size", [1, 11, 255, 257])
def test_window_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(0).integers(
        0, 2**64, 900, np.uint64
    ) | np.uint64(0xFF00)
    starts = range(2, 900 - size, 37)
    windows = [features[start : start + size].tolist() for start in starts]
    expected = [
        sum(
            (2 * sum(feature >> bit & 1 for feature in window) > size) << bit
            for bit in range(64)
        )
        for window in windows
    ]
    assert WindowHasher(features, size).fingerprints(starts, size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = np.array([rng.getrandbits(64) for _ in range(100)] * 2, np.uint64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3)))
        for _ in range(3000)
    )
    queries = np.array(
        [int(rng.choice(indexed)) ^ mask for mask in flip_masks], np.uint64
    )
    actual = {
        pair
        for query_ids, match_ids in HammingIndex(indexed, radius).search(queries)
        for pair in zip(query_ids, match_ids)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


def test_window_fits_in_item_at_every_stride_offset():
    for length in range(1, 3000):
        size, stride = window_shape(length)
        assert size % 2 == 1 and size + stride - 1 <= length < 2 * size + 2


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus):
    benchmark = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in benchmark) for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, corpus)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_detects_reformatted_copies_across_lengths_offsets_and_blocks(documents, items):
    lengths = [5, 8, 13, 26, 59, 400]
    cases = [
        (length, prefix_length) for length in lengths for prefix_length in range(17)
    ] + [(59, 65_510), (400, 131_000)]
    filler = generate_words("filler", 131_000)
    docs = enumerate(
        " ".join(filler[:offset])
        + "\n"
        + ", ".join(generate_words(length, length)).upper()
        for length, offset in cases
    )
    benchmark = items(*((length, text(length, length)) for length in lengths))
    matches = find_contamination(
        documents(*docs), benchmark, MatchOptions(block_entries=20_000)
    )
    actual = matches.select(
        "key.doc_id", "item_id", "first_term", "n_terms", "similarity"
    ).collect()
    assert sorted(actual) == [
        (n, length, offset, length, 1.0) for n, (length, offset) in enumerate(cases)
    ]


def test_detects_most_edited_copies_and_ignores_shuffled_copies(documents, items):
    rng = random.Random(0)
    originals = [generate_words(n, 50) for n in range(60)]
    copies = [
        (n, [*generate_words("a", n), *apply_random_edits(words, 1, rng), "end"])
        for n, words in enumerate(originals)
    ]
    shuffled = [
        (100 + n, [words[index ^ 1] for index in range(50)])
        for n, words in enumerate(originals)
    ]
    docs = documents(*((n, " ".join(words)) for n, words in copies + shuffled))
    matches = find_contamination(
        docs, items(*((n, " ".join(words)) for n, words in enumerate(originals)))
    ).collect()
    assert len(matches) >= 54 and all(
        row.key.doc_id == row.item_id and 0.88 < row.similarity < 1 for row in matches
    )


def test_detects_all_copies_meeting_threshold_despite_insertions_and_deletions(
    documents, items
):
    cases = [
        (length, *edit)
        for length in range(15, 60)
        for edit in [(3, 0), (5, 0), (8, 0), (0, 3)]
    ]
    originals, copies, expected = [], [], {}
    for n, (length, num_inserted, num_deleted) in enumerate(cases):
        words, middle = generate_words(n, length), length // 2
        edited = (
            words[:middle]
            + generate_words("inserted", num_inserted)
            + words[middle + num_deleted :]
        )
        copy = (
            generate_words("before", 20 + n % 7) + edited + generate_words("after", 20)
        )
        originals.append(words)
        copies.append(copy)
        if (
            max_similarity := max(
                jaccard(words, copy[offset : offset + length])
                for offset in range(len(copy))
            )
        ) >= 0.5:
            expected[n, n] = max_similarity
    matches = find_contamination(
        documents(*make_document_rows(copies)), items(*make_document_rows(originals))
    ).collect()
    actual = {(row.key.doc_id, row.item_id): row.similarity for row in matches}
    assert len(expected) > 140
    assert [
        pair
        for pair, max_similarity in expected.items()
        if actual.get(pair, 0) < max_similarity
    ] == []


def test_detects_items_shorter_than_a_shingle(documents, items):
    originals = [generate_words(length, length) for length in (5, 6, 20)]
    docs = documents(
        *make_document_rows([["before", *words, "after"] for words in originals])
    )
    matches = find_contamination(
        docs, items(*make_document_rows(originals)), MatchOptions(shingle_terms=8)
    )
    actual = matches.select(
        "key.doc_id", "item_id", "first_term", "n_terms", "similarity"
    ).collect()
    assert sorted(actual) == [
        (n, n, 1, len(words), 1.0) for n, words in enumerate(originals)
    ]


def test_partial_quote_similarity_ignores_surrounding_words(documents, items):
    quotes = [(59, 39), (59, 33), (30, 20), (30, 17), (40, 24), (30, 16), (30, 15)]
    originals = [generate_words(n, length) for n, (length, _) in enumerate(quotes)]
    docs = [
        generate_words("a", 50) + words[5 : 5 + size] + generate_words("b", 50)
        for words, (_, size) in zip(originals, quotes)
    ]
    matches = find_contamination(
        documents(*make_document_rows(docs)), items(*make_document_rows(originals))
    )
    actual = matches.select(
        "key.doc_id", "item_id", "first_term", "n_terms", "similarity"
    ).collect()
    scored_quotes = [
        (n, n, 50, size, round((size - 2) / (length - 2), 9))
        for n, (length, size) in enumerate(quotes)
    ]
    assert sorted(actual) == scored_quotes[:-1]


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_reports_best_matching_span_in_repetitive_text(documents, items, threshold):
    rng = random.Random(0)
    originals = []
    docs = []
    expected = []
    for n in range(120):
        vocabulary = [f"w{n}x{word_id}" for word_id in range(rng.choice([2, 3, 5, 40]))]
        words, doc = rng.choices(vocabulary, k=rng.randint(5, 24)), []
        for _ in range(4):
            offset = rng.randrange(len(words) - 2)
            doc += words[offset : offset + rng.randint(3, 14)]
            doc += rng.choices(
                [*vocabulary, "other"], k=rng.randint(0, 3)
            ) * rng.choice([1, 1, 8])
        originals.append(words)
        docs.append(doc)
        match_offsets = [
            offset
            for offset in range(len(doc) - 2)
            if jaccard(words, doc[offset : offset + 3])
        ]
        spans = [
            (first, last + 3)
            for first in match_offsets
            for last in match_offsets
            if first <= last
        ]
        neg_similarity, first, size = min(
            (-jaccard(words, doc[first:end]), first, end - first)
            for first, end in spans
        )
        if -neg_similarity >= threshold:
            expected.append((n, n, first, size, -neg_similarity))
    matches = find_contamination(
        documents(*make_document_rows(docs)),
        items(*make_document_rows(originals)),
        MatchOptions(min_similarity=threshold),
    )
    assert 30 < len(expected) < len(docs)
    assert (
        sorted(
            matches.select(
                "key.doc_id", "item_id", "first_term", "n_terms", "similarity"
            ).collect()
        )
        == expected
    )


def test_detects_quoted_suffix_of_long_item(documents, items):
    quotes = [
        (length, length * percent // 100)
        for length in range(200, 451, 10)
        for percent in (55, 72)
    ]
    originals = [
        [f"w{n}x{index}" for index in range(length)]
        for n, (length, _) in enumerate(quotes)
    ]
    docs = [
        generate_words("before", 150) + words[-size:] + generate_words("after", 20)
        for words, (_, size) in zip(originals, quotes)
    ]
    matches = find_contamination(
        documents(*make_document_rows(docs)), items(*make_document_rows(originals))
    )
    actual = matches.select("key.doc_id", "item_id", "first_term", "n_terms").collect()
    assert sorted(actual) == [(n, n, 150, size) for n, (_, size) in enumerate(quotes)]


def test_downweights_shingles_shared_across_items(documents, items):
    template = generate_words("template", 30)
    benchmark = items(
        *((n, " ".join(template + generate_words(n, 10))) for n in range(40))
    )
    docs = documents(
        (
            1,
            " ".join(
                generate_words("before", 30) + template + generate_words("other", 30)
            ),
        )
    )
    shared_weight = 28 / (1 + log(40))
    [row] = flag_contaminated(
        docs, benchmark, MatchOptions(min_similarity=0.1)
    ).collect()
    assert row.similarity == pytest.approx(shared_weight / (shared_weight + 10))


def test_handles_edge_case_documents_and_items(documents, items):
    item = text("item", 20)
    benchmark = items(
        (2, item),
        (2, item),
        (1, item),
        (None, text("nameless", 9)),
        (3, None),
        (4, ""),
        (5, "one"),
    )
    contaminated = [
        (20, item),
        (20, item),
        (None, f"{item} {item}"),
        (21, text("nameless", 9)),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (20, "same id, other text"), (None, "no id")]
    docs = documents(*contaminated, *clean)
    flagged = flag_contaminated(docs, benchmark).collect()
    assert len(flagged) == len(contaminated + clean)
    expected = {
        (20, True, 2, 1, 1.0),
        (None, True, 2, 1, 1.0),
        (21, True, 1, None, 1.0),
    }
    assert {tuple(row) for row in flagged if row.contaminated} == expected
    assert set(drop_contaminated(docs, benchmark).collect()) == set(
        documents(*clean).collect()
    )


def test_empty_tables(documents, items):
    assert flag_contaminated(documents((1, "a")), items()).collect() == [
        (1, False, 0, None, 0.0)
    ]
    assert flag_contaminated(documents(), items((1, text(1, 9)))).collect() == []
