"""Byte-level byte-pair token ids, with strings of special tokens read as plain text.

The same vocabulary comes as a rank file, which tiktoken reads and encodes several
times faster, and as a JSON file for tokenizers.  tiktoken cannot match runs of many
hundred thousand blanks; such texts are encoded by tokenizers, with equal ids.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property

#: How the vocabulary's own tokenizer cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space than this are left to tokenizers.
LONG_RUN = 10_000


class ByteTokens:
    """One vocabulary, made on the driver and sent to the workers as bytes."""

    def __init__(self, ranks: bytes, rules: str):
        self.ranks, self.rules = ranks, rules

    @classmethod
    def load(cls, rules_file: str) -> ByteTokens:
        """Read ``<name>.json`` and the ranks beside it, ``<name>.tiktoken``."""
        with open(rules_file, encoding="utf-8") as rules, open(os.path.splitext(rules_file)[0] + ".tiktoken", "rb") as ranks:
            return cls(ranks.read(), rules.read())

    def __reduce__(self):
        return ByteTokens, (self.ranks, self.rules)

    @cached_property
    def texts(self) -> list[bytes]:
        """The bytes of each token by id."""
        return [base64.b64decode(line.split()[0]) for line in sorted(self.ranks.splitlines(), key=lambda line: int(line.split()[1]))]

    @cached_property
    def _fast(self):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={text: i for i, text in enumerate(self.texts)}, special_tokens={})

    @cached_property
    def _slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.rules)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> list[int]:
        """The token ids of a text."""
        if len(text) > LONG_RUN and longest_blank_run(text) > LONG_RUN:
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def longest_blank_run(text: str) -> int:
    """The length of the longest run of white space."""
    longest = run = 0
    for part in text.split():
        start = text.index(part, run)
        longest, run = max(longest, start - run), start + len(part)
    return max(longest, len(text) - run)
