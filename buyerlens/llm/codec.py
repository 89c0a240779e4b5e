"""A byte-level BPE codec, loaded from a ``tokenizers`` JSON file.

Two configurations are supported: plain byte-level BPE, and BPE with an end-of-word suffix preceded
by a normaliser and a split pattern. Other settings are rejected to avoid encoding mismatches.
"""

import json
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from buyerlens.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    unpack_lists,
)
from buyerlens.llm.merges import Merges

# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabularies map visible Latin-1 bytes to themselves, and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

_NON_LATIN_PATTERN = re.compile("[^\x00-\u0220]")


class Codec:
    """Encodes and decodes batches of texts exactly as the ``tokenizers`` library does."""

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
            "model",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        _require_supported(
            all(
                t["special"] and not any(map(t.get, unsupported_flags))
                for t in added_tokens
            ),
            "added token",
        )
        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), "decoder")

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.size: int = 1 + max([*vocabulary.values(), *self.special_ids.values()])
        self._splitter = _WordSplitter(config)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in _BYTE_TO_CHAR], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in _BYTE_TO_CHAR]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._merges = Merges(np.array(merge_rules, np.int64).reshape(-1, 3))

        # Without a decoder, the library joins the raw tokens with spaces.
        self._between = b"" if decoder else b" "
        to_bytes = _token_to_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(self.size + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "Codec":
        """Load a local file. The vocabulary ships with tasks, so executors don't need the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(
        self, texts: Sequence[str], special: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. BPE merges run once per distinct word.

        If ``special`` is set, special token strings in the text are encoded as special tokens.
        """
        words, word_offsets, special_ids = [], [0], []
        for text in texts:
            for i, part in enumerate(self._special.split(text) if special else [text]):
                if i % 2:
                    words.append(None)
                    special_ids.append(self.special_ids[part])
                else:
                    words += self._splitter.split(part)
            word_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        word_bytes, offsets = unpack_lists(
            dict_encoded.dictionary.view(pa.binary()), "u1"
        )
        byte_ids = self._byte_ids[word_bytes]
        byte_ids[offsets[1:] - 1] = self._last_byte_ids[word_bytes[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(byte_ids, offsets)

        # Append each special token to the distinct words as a single-token entry.
        word_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        word_indices[word_indices < 0] = len(offsets) - 1 + np.arange(len(special_ids))
        tokens = np.append(tokens, np.array(special_ids, np.int32))
        offsets = np.append(offsets, offsets[-1] + 1 + np.arange(len(special_ids)))
        sizes = np.diff(offsets)[word_indices]
        return (
            tokens[concat_ranges(offsets[word_indices], sizes)],
            lengths_to_offsets(sizes)[word_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of token ids to text, keeping special tokens and skipping unknown ids."""
        token_bytes = self._spellings.take(np.minimum(ids.astype(np.int64), self.size))
        valid_offsets = lengths_to_offsets(
            list_sums(np.asarray(token_bytes.is_valid()), offsets)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(valid_offsets, token_bytes.drop_null()),
            self._between,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


class _WordSplitter:
    """The normaliser and the pre-tokenizer: from a text to the words that merges stay within."""

    def __init__(self, config: dict) -> None:
        self._normalisers = list(
            map(
                _build_normaliser,
                _get_component_steps(config["normalizer"], "normalizers"),
            )
        )
        self._pattern = regex.compile(_get_word_pattern(config["pre_tokenizer"]))
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        preprocessing_config = {**config, "added_tokens": [], "model": empty_model}
        self._library = Tokenizer.from_str(json.dumps(preprocessing_config))

    def split(self, text: str) -> list[str]:
        # Python and the tokenizers library use different Unicode versions. They agree on Unicode
        # 3.2 characters, so fall back to the library for texts that contain newer ones.
        non_latin_chars = set(_NON_LATIN_PATTERN.findall(text))
        if any(
            unicodedata.ucd_3_2_0.category(char) == "Cn" for char in non_latin_chars
        ):
            if self._library.normalizer is not None:
                text = self._library.normalizer.normalize_str(text)
            words = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [_token_to_bytes(word).decode() for word, _ in words]
        for normalise in self._normalisers:
            text = normalise(text)
        return self._pattern.findall(text)


def _require_supported(condition: bool, component: str) -> None:
    if not condition:
        raise ValueError(
            f"The tokenizer file has a kind of {component} that is not supported."
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(regex.sub, pattern, step["content"].replace("\\", "\\\\"))
    _require_supported(step["type"] == "Lowercase", "normaliser")
    # The library lowercases each character independently, so the final sigma rule does not apply.
    return lambda text: text.replace("Σ", "σ").lower()


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    *split_steps, last_step = _get_component_steps(pre_tokenizer, "pretokenizers") or [
        {}
    ]
    _require_supported(
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"],
        "pre-tokenizer",
    )
    if last_step.get("use_regex", True):
        _require_supported(not split_steps, "pre-tokenizer")
        return _BYTE_LEVEL_PATTERN
    expected_split = {"type": "Split", "behavior": "Removed", "invert": True}
    _require_supported(
        len(split_steps) == 1 and expected_split.items() <= split_steps[0].items(),
        "pre-tokenizer",
    )
    return split_steps[0]["pattern"]["Regex"]
