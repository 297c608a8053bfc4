"""Token ids of whole texts by a public vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import tiktoken
from tokenizers import Tokenizer

#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in pieces of about so many characters.
PIECE = 100_000
#: The split pattern always ends a token where white space follows a letter or digit.
BREAK = re.compile(r"\w[ \n]")
#: Longer runs of white space overflow the stack of the fast encoder's pattern matcher.
GAP = re.compile(r"\s{10000}")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts by the files of ``vocabulary`` in ``folder``; names of special tokens count as ordinary text."""

    def __init__(self, folder: str, vocabulary: str):
        self.file = os.path.join(folder, f"{vocabulary}.json")
        ranks = read_ranks(os.path.join(folder, f"{vocabulary}.tiktoken"))
        self.fast = tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def slow(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def parts(self, text: str) -> Iterator[list[int]]:
        """Ids of the whole text in order, a piece at a time; pieces end only where a token must end."""
        at = 0
        while at < len(text):
            found = BREAK.search(text, at + PIECE)
            end = found.end() - 1 if found else len(text)
            piece = text[at:end]
            at = end
            yield self.slow.encode(piece, add_special_tokens=False).ids if GAP.search(piece) else self.fast.encode_ordinary(piece)
