import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm.components import connected_components
from metricloom.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    near_duplicates,
    shingle_sets,
    minhash_signatures,
)
from metricloom.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    apply_random_edits,
    generate_words,
    text,
)


def find_component_roots(edges) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, doc_text in texts.items():
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), doc_text or "")
        )
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    roots = find_component_roots(
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id in texts
    )


def test_duplicate_groups_match_brute_force(spark, corpus):
    texts = dict(
        zip(
            *pq.read_table(f"{corpus}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    assert sorted(near_duplicate_groups(spark, corpus).collect()) == brute_force_dedup(
        texts, 4
    )


def test_groups_spanning_multiple_blocks_match_brute_force(documents):
    rng = random.Random(1)
    base = generate_words("base", 150)
    chain = [generate_words("chain", 120)]
    for step in range(150):
        chain.append(apply_random_edits(chain[-1], 2 if step % 10 else 3, rng))
    variants = [
        apply_random_edits(base, rng.choice([0, 1, 1, 2, 3, 4, 6]), rng)
        for _ in range(150)
    ]
    # A Jaccard similarity of 80/100 is exactly at the threshold; 79/99 is just below it.
    boundary_cases = [
        generate_words("at", 104),
        generate_words("at", 84),
        generate_words("below", 103),
        generate_words("below", 83),
    ]
    texts = (
        [" ".join(words) for words in variants + chain + boundary_cases]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a  B\n", "É", "é"]
    )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = near_duplicates(documents(*texts_by_id.items()), MinHash(block_size=12))
    assert sorted(result.collect()) == brute_force_dedup(texts_by_id, 5)


def test_keeps_one_unmodified_row_per_group_and_doc_id(documents):
    docs = documents(
        (2, text(1, 30)),
        (1, text(1, 30)),
        (1, text(1, 30)),
        (3, "a"),
        (3, "b"),
        (4, None),
        (None, "c"),
    )
    deduped = drop_near_duplicates(docs).collect()
    assert sorted(row.doc_id for row in deduped) == [1, 3, 4] and set(deduped) <= set(
        docs.collect()
    )


def test_empty_table_has_no_groups(documents):
    assert near_duplicates(documents()).collect() == []


def test_minhash_agreement_estimates_jaccard_similarity():
    pairs = [
        " ".join(generate_words(seed, length))
        for seed in range(200)
        for length in (104, 84)
    ]
    signatures = minhash_signatures(*shingle_sets(pa.array(pairs), 5), 200)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.8 * 0.2 / 200), rel=0.2)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    result = connected_components(
        spark.createDataFrame(edges * 2, "node BIGINT, other BIGINT").repartition(7)
    )
    assert sorted(result.collect()) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )
