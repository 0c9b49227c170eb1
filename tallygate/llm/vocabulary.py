"""Byte-level BPE vocabularies, with a compatibility check for adjacent tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoding of
a prefix can therefore be derived from those of shorter prefixes, without replaying any merges.
"""

import base64
import json
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

_NO_MERGE_RANK = math.inf
_SINGLE_BYTE = (-1, None, None)


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer."""

    def __init__(self, ids: Mapping[bytes, int], special_tokens: Sequence[str] = ()):
        self.special_tokens = tuple(special_tokens)
        self.spellings = {token: token_bytes for token_bytes, token in ids.items()}
        # Only tokens reachable by merging: starts with the single bytes and grows with each merge.
        self.ids = {
            token_bytes: token
            for token_bytes, token in ids.items()
            if len(token_bytes) == 1
        }
        if len(self.ids) != 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._origins = dict.fromkeys(self.ids.values(), _SINGLE_BYTE)
        self._merge_ranks: dict[tuple[int, int], int] = {}

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, where each line holds a Base64 token and its rank (its id)."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ranks = {
            base64.b64decode(encoded_token): int(rank) for encoded_token, rank in lines
        }
        vocabulary = cls(ranks)
        for token_bytes in sorted(ranks, key=ranks.get):
            if len(token_bytes) > 1:
                vocabulary._add_merge(
                    *vocabulary._halves(token_bytes), ranks[token_bytes]
                )
        return vocabulary

    @classmethod
    def from_json(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE tokenizer saved by the ``tokenizers`` library."""
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"Not a plain byte-level BPE tokenizer: {path}")
        token_to_id = config["model"]["vocab"]
        char_to_byte = _unicode_to_byte_map()
        special_tokens = [token["content"] for token in config["added_tokens"]]
        ids = {
            bytes(map(char_to_byte.get, token)): token_to_id[token]
            for token in token_to_id.keys() - special_tokens
        }
        vocabulary = cls(ids, special_tokens)
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            vocabulary._add_merge(
                token_to_id[left], token_to_id[right], token_to_id[left + right]
            )
        return vocabulary

    def can_adjoin(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse order, checking at each step that no merge across the token
        boundary would have been applied first. Among equal ranks, the leftmost merge applies first.
        """
        rank_limit = _NO_MERGE_RANK
        while self._merge_ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_prefix is not None:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _add_merge(self, left: int, right: int, token: int) -> None:
        if (
            token in self._origins
            or left not in self._origins
            or right not in self._origins
        ):
            raise ValueError(
                "Each token must be made once, from tokens that were made before it"
            )
        rank = self._merge_ranks[left, right] = len(self._merge_ranks)
        self._origins[token] = (rank, left, right)
        self.ids[self.spellings[token]] = token

    def _halves(self, token_bytes: bytes) -> tuple[int, int]:
        """Return the token pair that ``token_bytes`` encodes to under the merges added so far."""
        for split_index in range(1, len(token_bytes)):
            pair = self.ids.get(token_bytes[:split_index]), self.ids.get(
                token_bytes[split_index:]
            )
            if None not in pair and self.can_adjoin(*pair):
                return pair
        raise ValueError(f"No merge of earlier tokens makes {token_bytes!r}")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type", "BPE") == "BPE"
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )


def _unicode_to_byte_map() -> dict[str, int]:
    """Map vocab characters to bytes. Printable bytes are saved as is, the rest as U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
