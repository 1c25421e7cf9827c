"""Encode texts as token IDs using a tokenizer file from the `tokenizers` library."""

import os
import re
from array import array
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from metricloom.llm.arrays import flat_bytes
from metricloom.llm.words import split_words

REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
# A tokenizer drops whitespace if encoding this text gives the same IDs as encoding its words separately.
PROBE_TEXT = "One two  it's\n\n3.5\t(four) \r\nfive\x0bsix\x0cé "
# A plain word is a run of Latin-1 letters, optionally followed by punctuation.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
PUNCTUATION = ".,;:!?"
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{PUNCTUATION}]*)")


class Encoder:
    """Produces exactly the token IDs that `tokenizers` returns for a full text with `add_special_tokens=False`.

    Two fast paths make encoding many times faster, each enabled only if probing the tokenizer shows it is safe. If the
    tokenizer drops whitespace, a word's IDs do not depend on its neighbours, so words are encoded once and cached.
    If it also ignores case and splits off punctuation, the parts of plain words are passed directly to its model.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._tokenize = self.tokenizer.model.tokenize
        self._spellings = {
            ord(character): self._spelling(character)
            for character in LETTERS + PUNCTUATION
        }
        self._known: dict[str, bytes] = {}
        self.drops_white_space = self._encode_each([PROBE_TEXT]) == [
            b"".join(self._encode_each(PROBE_TEXT.split()))
        ]
        self.folds_plain_words = self.drops_white_space and self._folding_agrees()
        self._known = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and offsets, appending `end_id` to each text if given. Nulls are encoded as empty."""
        if self.drops_white_space:
            words = split_words(texts)
            ids, offsets = words.expand(
                *_unpack(self._recall(words.vocabulary.to_numpy(zero_copy_only=False)))
            )
        else:
            ids, offsets = _unpack(self._encode_each(texts.fill_null("").to_pylist()))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, 256)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _recall(self, words: np.ndarray) -> list[bytes]:
        # Evict the newest entries first, since frequent words are cached early.
        while len(self._known) > REMEMBERED_WORDS:
            self._known.popitem()
        get_cached = self._known.get
        fast_encode = self._fold if self.folds_plain_words else self._known.get
        encoded = [get_cached(word) or fast_encode(word) for word in words.tolist()]
        miss_indices = [idx for idx, ids in enumerate(encoded) if ids is None]
        for idx, ids in zip(
            miss_indices, self._encode_each(words[miss_indices].tolist())
        ):
            encoded[idx] = self._remember(words[idx], ids)
        return encoded

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _fold(self, word: str) -> bytes | None:
        """Encode a plain word's lower-cased letters and punctuation separately. Return None for any other word."""
        if not (match := PLAIN_WORD.fullmatch(word)):
            return None
        letters, punctuation = match.groups()
        ids = self._pre_token(letters.lower())
        return ids + self._pre_token(punctuation) if punctuation else ids

    def _pre_token(self, piece: str) -> bytes:
        if ids := self._known.get(piece):
            return ids
        tokens = self._tokenize(piece.translate(self._spellings))
        return self._remember(
            piece, array("I", [token.id for token in tokens]).tobytes()
        )

    def _spelling(self, character: str) -> str:
        """Return the representation of a character that the pre-tokenizer passes to the model."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return (
            character
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(character)
            )
        )

    def _folding_agrees(self) -> bool:
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            LETTERS + PUNCTUATION,
            *(
                f"{letter}a{letter}{mark}"
                for letter in LETTERS
                for mark in ["", *PUNCTUATION]
            ),
        ]
        has_plain_added_token = any(
            set(content) <= set(LETTERS + PUNCTUATION) for content in added_tokens
        )
        return not has_plain_added_token and list(
            map(self._fold, probes)
        ) == self._encode_each(probes)


def _unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(pa.array(packed, pa.large_binary()))
    return data.view(np.uint32), offsets // 4


class BroadcastEncoder:
    """Broadcasts a tokenizer file. Each Python worker builds one `Encoder` from it and reuses it across tasks.

    A relative `path` is resolved against the `TOKENIZER_DIR` environment variable, if it is set.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self._state: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    def get(self) -> Encoder:
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
