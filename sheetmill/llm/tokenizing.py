"""Encode text as token ids using a ``tokenizers`` file, with per-word caching where it is safe."""

import json
import os
import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from sheetmill.llm.ragged import to_list_array
from sheetmill.llm.words import factorize, split_words

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32
# Pipeline steps whose output for a word does not depend on the surrounding text.
_CONTEXT_FREE_STEPS = {
    "NFC",
    "NFD",
    "Lowercase",
    "StripAccents",
    "Digits",
    "Punctuation",
}
_WHITE_SPACE_SPLITTERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
# Common pre-tokenizer for vocabularies with end-of-word markers. It never matches whitespace.
_KEEP_WORD_PARTS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# That pre-tokenizer emits a run of Latin-1 letters and trailing punctuation as separate pieces.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class IdEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self.by_word = _ignores_white_space(config)
        self._knows_plain_words = self.by_word and _keeps_plain_words_whole(config)
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed little-endian uint32 token ids. Nulls yield empty bytes."""
        if not self.by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        words = split_words(texts)
        codes, unique_words = factorize(words.values)
        ids = pa.array(
            self._encode_words(unique_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        return pc.binary_join(
            to_list_array(ids.take(codes), words.sizes), pa.scalar(b"")
        ).to_pylist()

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self._remembered.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            encoded[index] = self._encode_word(words[index])
        return encoded

    def _encode_word(self, word: str) -> bytes:
        if (ids := self._remembered.get(word)) is not None:
            return ids
        if not (plain_match := self._knows_plain_words and _PLAIN_WORD.fullmatch(word)):
            ids = self._encode_whole([word])[0]
        elif (letters := plain_match[1].lower()) != word:
            return self._encode_word(letters) + self._encode_word(plain_match[2])
        else:
            # Call the model directly to skip the pipeline steps that dominate per-word cost.
            tokens = self._model.tokenize(word.translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        # Frequent words appear early, so the cache captures most of them without eviction.
        if (
            len(self._remembered) < _WORD_CACHE_SIZE
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._remembered[word] = ids
        return ids

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table from plain-word letters to their pre-tokenized form."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _keeps_plain_words_whole(config: dict) -> bool:
    """Check whether a plain word's letters reach the model as a single lowercase piece."""
    splitter, *remaining_steps = _get_steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = {
        step["type"] for step in _get_steps(config["normalizer"], "normalizers")
    }
    return (
        normalizers - {"NFC", "Replace"} == {"Lowercase"}
        and splitter == _KEEP_WORD_PARTS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(token["content"][0] in "<[" for token in config["added_tokens"])
    )


def _ignores_white_space(config: dict) -> bool:
    """Check whether the config guarantees that per-word and whole-text encoding give equal ids."""

    def is_context_free(step: dict) -> bool:
        return step["type"] in _CONTEXT_FREE_STEPS or step == _COLLAPSE_WHITE_SPACE

    splitter, *remaining_steps = _get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    return (
        all(map(is_context_free, _get_steps(config["normalizer"], "normalizers")))
        and (splitter["type"] in _WHITE_SPACE_SPLITTERS or splitter == _KEEP_WORD_PARTS)
        and all(
            is_context_free(step) or step["type"] == "ByteLevel"
            for step in remaining_steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
