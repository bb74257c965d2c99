"""Fast path that passes alphabetic words directly to a tokenizer's BPE model.

The tokenizers library spends more time normalizing and pre-tokenizing these words than applying
merges. If those steps handle each letter independently, their output can be precomputed per letter.
"""

from __future__ import annotations

import json
import unicodedata

from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import CharDelimiterSplit

# Latin, Greek and Cyrillic letters, none of which composes with an adjacent letter under NFC.
_LETTERS = [
    letter
    for letter in map(chr, range(0x500))
    if letter.isalpha() and unicodedata.is_normalized("NFC", letter)
]

# (type, pattern) of the steps that neither split letter sequences nor match specific ones.
_LETTERWISE_STEPS = [
    ("NFC", None),
    ("Lowercase", None),
    ("Replace", {"Regex": r"\s+"}),
    ("Split", {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}),
    ("WhitespaceSplit", None),
    ("ByteLevel", None),
]


class LetterWords:
    """Encodes words made of `letters`, which is empty if the tokenizer has an unsupported step."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        letter_map = _spellings(tokenizer) if _is_letterwise(tokenizer, config) else {}
        self.letters = frozenset(letter_map)
        if letter_map:
            self._spellings = str.maketrans(letter_map | {" ": " "})
            self._tokenizer = Tokenizer(_build_uncached_model(config["model"]))
            self._tokenizer.pre_tokenizer = CharDelimiterSplit(" ")

    def encode(self, texts: list[str]) -> list[Encoding]:
        """Encode texts that contain only `letters` and spaces."""
        inputs = [text.translate(self._spellings) for text in texts]
        return (
            self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
            if inputs
            else []
        )


def _is_letterwise(tokenizer: Tokenizer, config: dict) -> bool:
    normalizer = config["normalizer"]
    splitter = config["pre_tokenizer"]
    if config["model"]["type"] != "BPE" or not normalizer or not splitter:
        return False
    steps = normalizer.get("normalizers", [normalizer]) + splitter.get(
        "pretokenizers", [splitter]
    )
    # A purely alphabetic added token could match inside a word.
    added_tokens = [token["content"] for token in config["added_tokens"]]
    added_tokens += [
        tokenizer.normalizer.normalize_str(token) for token in added_tokens
    ]
    all_supported = all(
        (step["type"], step.get("pattern")) in _LETTERWISE_STEPS for step in steps
    )
    return all_supported and not any(map(str.isalpha, added_tokens))


def _spellings(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters to their pre-tokenized form, skipping those whose form depends on position."""
    normalize = tokenizer.normalizer.normalize_str

    def pre_tokenize(text: str) -> list[str]:
        return [
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        ]

    letter_map = {
        ch: "".join(pre_tokenize(ch)) for ch in _LETTERS if normalize(ch).isalpha()
    }
    return {
        ch: mapped
        for ch, mapped in letter_map.items()
        if pre_tokenize(f"{ch}a{ch}") == [mapped + letter_map["a"] + mapped]
    }


def _build_uncached_model(model: dict) -> BPE:
    """Build a BPE model with caching disabled, for callers that encode each word only once."""
    options = {
        name: value
        for name, value in model.items()
        if name != "type" and value is not None
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in options.pop("merges")
    )
    return BPE(merges=list(map(tuple, pairs)), cache_capacity=0, **options)
