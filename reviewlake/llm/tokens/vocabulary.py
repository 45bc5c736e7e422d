"""A byte-level BPE vocabulary, loaded from a rank file."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

# GPT-2 style pre-tokenization pattern. It splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each token's bytes to its rank, which is both its id and its position in the merge order.

    `pattern` must always split between a visible character and a following space, as all standard patterns do.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file of `<base64 token> <rank>` lines, by default from the directory `$TOKENIZER_DIR`.

        Only the machine that submits the job needs the file.
        """
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )
