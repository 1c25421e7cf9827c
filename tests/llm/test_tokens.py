import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import encoder as encoders
from metricloom.llm.encoder import BroadcastEncoder
from metricloom.llm.queries import token_file_listing
from metricloom.llm.token_counts import SumTree, apply_edits, build_trees
from metricloom.llm.token_files import (
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    WORD_BPE,
    token_checksum,
    text,
    token_ids,
)

EDIT_SCHEMA = "doc_id BIGINT, edit_id INT, position INT, delete INT, insert STRING"


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encoder_matches_reference_tokenizer_regardless_of_cache_state(
    spark, monkeypatch, name
):
    monkeypatch.setattr(encoders, "REMEMBERED_WORDS", 50)
    encoder = BroadcastEncoder(spark, name).get()
    rng = random.Random(0)
    assert encoder.drops_white_space == encoder.folds_plain_words == (name == WORD_BPE)
    fragments = [
        *"aB's1 \n\t.é́ Σ日",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        " ÀßÿÞ",
        "?! ",
        "×",
    ]
    for _ in range(3):
        texts = EDGE_CASE_TEXTS[:5] + [
            "".join(rng.choices(fragments, k=30)) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts), end_id=7)
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
            token_ids(doc_text, name) + [7] for doc_text in texts
        ]


def test_token_files_contain_full_corpus_in_order(spark, data_root):
    docs = (
        pq.read_table(data_root / "sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    ids = [token_ids(doc["text"]) + [2] for doc in docs]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc["doc_id"], start, len(tokens), token_checksum(tokens))
        for doc, start, tokens in zip(docs, starts, ids)
    ]
    assert (
        sorted(token_file_listing(spark, str(data_root / "sf0.001")).collect())
        == expected
    )


def test_edge_case_rows_round_trip_through_memory_mapped_shards(
    spark, documents, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((n, text(n, 20)) for n in range(10, 30)),
        (29, text(29, 20)),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(
            documents(*rows[::-1], (None, "no place")),
            str(tmp_path),
            WORD_BPE,
            end_id=70_000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (tmp_path / "shard-000000-lost-attempt.bin").write_bytes(b"left by a lost task")
    manifest = read_manifest(spark, str(tmp_path)).orderBy("shard").collect()
    shards = [Shard.open(str(tmp_path), entry.name, entry.dtype) for entry in manifest]
    all_tokens = np.concatenate([shard.tokens for shard in shards])
    assert len(shards) > 1 and isinstance(shards[0].tokens, np.memmap)
    assert all_tokens.tolist() == [
        token for _, doc_text in rows for token in [*token_ids(doc_text), 70_000]
    ]
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert all(
        row.ids == all_tokens[row.start : row.start + row.n_tokens].tobytes()
        for row in stored
    )

    (tmp_path / f"{manifest[0].name}.bin").write_bytes(b"cut!")
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_corpus_round_trips(spark, documents, tmp_path):
    write_token_files(documents(), str(tmp_path), WORD_BPE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_incremental_counts_match_full_recount_after_random_edits(
    spark, documents, name
):
    rng = random.Random(name)
    texts = {
        n: "  \n".join(text(f"{n} {line}", 12) for line in range(n % 15))
        for n in range(120)
    }
    inserts = ["", " ", "\n\n", "'s", "x", "é́ 12", " " * 700, text("long", 200)]
    trees = build_trees(documents(*texts.items()), name)
    for _ in range(2):
        edits = []
        for doc_id, edit_id in (
            (doc_id, edit_id)
            for doc_id in texts
            for edit_id in range(rng.randrange(12))
        ):
            position = rng.randint(0, len(texts[doc_id]))
            delete = rng.choice([0, 1, 3, 400])
            insert = rng.choice(inserts)
            texts[doc_id] = (
                texts[doc_id][:position] + insert + texts[doc_id][position + delete :]
            )
            edits.append((doc_id, edit_id, position, delete, insert))
        trees = apply_edits(
            trees, spark.createDataFrame(edits[::-1], EDIT_SCHEMA), name
        )
    rows = trees.collect()
    assert sorted(row[:3] for row in rows) == [
        (n, doc_text, len(token_ids(doc_text, name))) for n, doc_text in texts.items()
    ]
    for tree in (
        SumTree(sums) for row in rows for sums in (row.char_sums, row.token_sums)
    ):
        assert tree.nodes == SumTree.over(tree.leaves).nodes


def test_edge_case_edits_reencode_only_affected_text(spark, documents):
    trees = build_trees(
        documents(*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a b"), (None, "c")),
        WORD_BPE,
    )
    edits = [
        (0, 1, 99, 99, "new"),
        (0, 1, 99, 99, "new"),
        (0, None, -5, -5, "a "),
        (3, 1, None, None, " two"),
        (3, 2, 0, 4, None),
        (6, 1, 150_000, 5, "once more"),
        (None, 1, 0, 1, "lost"),
        (99, 1, 0, 0, "unknown"),
    ]
    rows = apply_edits(
        trees, spark.createDataFrame(edits, EDIT_SCHEMA), WORD_BPE
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        row.n_tokens == len(token_ids(row.text)) for row in rows
    )
    assert (by_id[0].text, by_id[3].text, by_id[4].encoded_chars) == ("a new", "two", 0)
    assert by_id[6].added_tokens == 1 and 0 < by_id[6].encoded_chars < 300
    assert apply_edits(
        build_trees(documents(), WORD_BPE),
        spark.createDataFrame(edits, EDIT_SCHEMA),
        WORD_BPE,
    ).isEmpty()
