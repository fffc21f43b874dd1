"""Text tokenization with a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that its byte-to-Unicode mapping leaves unchanged.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_RUN = 500
_CHUNK_CHARS = 1 << 16
# Byte-level BPE tokens never span the end of a word and the following space, so it is safe to split there.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S) ")


def _is_tiktoken_compatible(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE whose merge order matches its token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    consumes_spaces = any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not is_plain_byte_level
        or consumes_spaces
    ):
        return False
    merged_ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        256 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    added_tokens = {token["content"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): id_
        for token, id_ in vocabulary
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Encoder:
    """Encodes text to the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Ordinary text goes through ``tiktoken``, which produces identical ids four times faster. ``tokenizers`` needs
    far more memory, so it is only a fallback for chunks that contain an added token or a very long run of
    whitespace or non-whitespace characters, and for vocabularies that are not compatible with ``tiktoken``.
    """

    def __init__(self, config_json: str) -> None:
        config = json.loads(config_json)
        self._definition_json = config_json
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _build_tiktoken_encoding(config)
            if _is_tiktoken_compatible(config)
            else None
        )
        self._general: Tokenizer | None = None

    def _is_ordinary(self, text: str) -> bool:
        blocks = (
            text[start : start + _LONG_RUN]
            for start in range(0, len(text) - _LONG_RUN, _LONG_RUN)
        )
        return all(len(block.split(None, 1)) == 2 for block in blocks) and not any(
            map(text.__contains__, self._added)
        )

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode(chunk)
                for chunk in (_iter_chunks(text) if self._fast else [text])
            ]
        )

    def _encode(self, text: str) -> np.ndarray:
        if self._fast and self._is_ordinary(text):
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(
                ID_TYPE, copy=False
            )
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition_json)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )
