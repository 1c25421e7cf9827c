import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm.arrays import hash_strings, split_text_batches
from metricloom.llm.words import split_terms, split_words, word_starts
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN


def decode_words(words) -> list[list[str]]:
    return [
        words.vocabulary.take(codes).to_pylist()
        for codes in np.split(words.codes, words.bounds[1:])[:-1]
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\x00 aé日🚀"), max_size=6))
def test_words_and_offsets_match_reference_regex(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(split_words(array)) == [
        WORD_PATTERN.findall(text or "") for text in texts
    ]
    assert word_starts(array).tolist() == [
        word.start() for text in texts for word in WORD_PATTERN.finditer(text or "")
    ]


def test_terms_ignore_case_and_punctuation_and_split_unspaced_scripts():
    texts = pa.array(["“Don’t”—ÉTÉ, 3.5", "--", "日本go"])
    assert decode_words(split_terms(texts)) == [
        ["don", "t", "été", "3", "5"],
        [],
        ["日", "本", "go"],
    ]


def test_hashes_depend_only_on_full_string_content():
    strings = [
        "",
        "\0",
        "a",
        "a\0",
        "12345678abcdefgh",
        "abcdefgh12345678",
        "x" * 999 + "a",
        "x" * 999 + "b",
    ]
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(strings)
    assert hash_strings(pa.array(strings[::-1])).tolist() == hashes[::-1]


def test_batch_splitting_preserves_rows_and_order():
    batch = pa.record_batch({"text": EDGE_CASE_TEXTS * 2})
    slices = list(split_text_batches([batch, batch[:0]], limit=1000))
    assert len(slices) == 4 and pa.concat_batches(slices) == batch
