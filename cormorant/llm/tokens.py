"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable

#: How the vocabulary's texts are cut before pairs merge: words, numbers and signs
#: with the space before them, contractions, white space.
SPLIT_PATTERN = r""" ?\p{L}+| ?\p{N}+|'(?:[smtd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """The encoding of a rank file (lines of base64 token and rank), loaded once per Python process.

    The marker ``<|endoftext|>`` has the id after the last rank, 50256 in the 50k vocabulary.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": max(ranks.values()) + 1})


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, loaded once per Python process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Turns a text into ids; markers in it count as such.

    The fast library gives up on about a million spaces in a row.  Such a text is encoded by the slower one, which reads
    the same vocabulary from the ``.json`` file beside ``path`` and gives the same ids.
    """
    encoding = load_encoding(path)

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            return load_tokenizer(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids

    return encode
