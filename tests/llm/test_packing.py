from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from metricloom.llm.packing import (
    SequenceLimits,
    conversation_examples,
    document_examples,
    pack_examples,
    pack_bins,
)
from metricloom.llm.queries import packed_documents
from metricloom.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_BPE, token_checksum, token_ids


def validate_and_unpack(sequences, limits: SequenceLimits) -> dict:
    """Validate every packed sequence and return each example's ordered (token ID, loss mask) pairs."""
    segments_by_example = defaultdict(list)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        tokens, end = (
            list(
                zip(
                    np.frombuffer(row.input_ids, "<u4").tolist(),
                    row.loss_mask,
                    strict=True,
                )
            ),
            0,
        )
        for segment in row.pieces:
            assert segment.offset == end
            end += segment.length
            segments_by_example[segment.example_id].append(
                (segment.start, tokens[segment.offset : end])
            )
        assert end == row.n_tokens <= limits.tokens and set(tokens[end:]) <= {(0, 0)}
        assert len(tokens) == (end if end.bit_count() == 1 else limits.tokens)
        assert (
            len(row.pieces) <= limits.segments
            and sum(row.loss_mask) == row.loss_tokens <= limits.loss_tokens
        )
    return {
        example_id: [token for _, tokens in sorted(segments) for token in tokens]
        for example_id, segments in segments_by_example.items()
    }


def test_pack_bins_picks_segment_best_aligned_with_remaining_capacity():
    demands = np.array([[6, 1, 5], [4, 1, 4], [4, 1, 0], [6, 1, 1], [1, 1, 0]])
    assert pack_bins(demands, np.array([10, 2, 5])) == [[0, 2], [1, 3], [4]]


def test_packing_preserves_all_tokens_with_high_utilization(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    tokens_by_doc = {doc["doc_id"]: token_ids(doc["text"]) + [1] for doc in docs}
    segments = packed_documents(spark, corpus).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments):
        tokens = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(tokens),
        )
        assert segment.ids_crc32 == token_checksum(
            tokens[segment.start : segment.start + segment.length]
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_conversation_packing_respects_limits_and_masks_non_assistant_turns(
    spark, corpus
):
    expected = defaultdict(list)
    limits = SequenceLimits(tokens=512, segments=3, loss_tokens=300)
    for turn in (
        pq.read_table(f"{corpus}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[turn["conv_id"]] += [
            (token, turn["role"] == "assistant")
            for token in [*token_ids(turn["text"]), 1]
        ]
    examples = conversation_examples(read_table(spark, corpus, "conversations"))
    assert (
        validate_and_unpack(
            pack_examples(examples, WORD_BPE, 1, limits, pool=32).collect(), limits
        )
        == expected
    )


def test_handles_duplicate_turns_nulls_and_empty_examples(spark):
    # These chat turns are synthetic test data.
    turns = [
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, None, None, "a"),
        (None, 0, "assistant", None),
    ]
    examples = conversation_examples(
        spark.createDataFrame(turns, SCHEMAS["conversations"])
    )
    with_empty_examples = examples.union(
        spark.createDataFrame([(2, None), (3, [])], examples.schema.toNullable())
    )
    [a], [b] = token_ids("a"), token_ids("b")
    packed = pack_examples(with_empty_examples, WORD_BPE, 1).collect()
    assert validate_and_unpack(packed, SequenceLimits()) == {
        1: [(a, 0), (1, 0), (b, 1), (1, 1)],
        None: [(1, 1)],
    }


def test_packing_edge_case_documents_is_order_independent(documents):
    def pack_rows(*rows):
        return pack_examples(
            document_examples(documents(*rows, partitions=1)), WORD_BPE, 1
        ).collect()

    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    expected = {
        doc_id: [(token, 1) for token in [*token_ids(doc_text), 1]]
        for doc_id, doc_text in rows
    }
    assert validate_and_unpack(pack_rows(*rows), SequenceLimits()) == expected | {
        3: expected[3] * 2
    }
    assert pack_rows(*rows) == pack_rows(*rows[::-1])
    assert pack_rows() == [] and len(pack_rows((1, "one"))[0].loss_mask) == 2
