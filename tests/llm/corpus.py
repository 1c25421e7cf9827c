"""Synthetic text data and tokenization helpers for the tests."""

import os
import random
import re
import struct
import zlib
from functools import cache

from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "It's 42%:  a b c\x1cd\x00e\x85f <|endoftext|>x ΣΟΦΟΣ İ é ́g 日本語 🚀🚀\r\n\nend ",
    "x" * 70_000,
    "again and " * 30_000,
]


def generate_words(
    seed: int | str, length: int, syllables: str = "ka lo mi ne su ra ti vo be du fa gi"
) -> list[str]:
    """Generate `length` synthetic words of two to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(length)
    ]


def text(seed: int | str, length: int) -> str:
    return " ".join(generate_words(seed, length))


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"new{rng.randrange(10**9)}"
    return edited


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(input_text: str | None, name: str = WORD_BPE) -> list[int]:
    return _load_tokenizer(name).encode(input_text or "", add_special_tokens=False).ids


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
