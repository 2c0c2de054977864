"""Reader for byte-level BPE tokenizer files in the tokenizers library format."""

import json
from pathlib import Path
from typing import NamedTuple

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))


class Vocabulary(NamedTuple):
    """Regular and ``special`` token ids keyed by token bytes, and the BPE merges in rank order."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[bytes, int]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a tokenizer file, rejecting anything but plain byte-level BPE. Truncation and padding settings are ignored."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    def decode_token(token: str) -> bytes:
        return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")

    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {decode_token(token): token_id for token, token_id in model["vocab"].items()},
        [(decode_token(left), decode_token(right)) for left, right in merge_pairs],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )
