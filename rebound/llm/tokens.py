"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rebound.llm.text import slices

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose ids a task holds at once, unless a single text is longer.
TOKENIZED_BYTES = 4 << 20
#: tiktoken's splitter can't cross very long runs of white space.
_LONG_BLANK = re.compile(r"\s{10000}")


def default_vocabulary() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def _careful_encoder(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@functools.cache
def encoder(vocabulary: str):
    """A function from a text to its ids, made once per Python worker.

    The ids are those of the ``tokenizers`` library with the vocabulary's JSON file. tiktoken
    makes them about five times faster from the ranks file of the same name beside it. Control
    strings in a text are ordinary text.
    """
    import tiktoken

    with open(f"{vocabulary.removesuffix('.json')}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        if len(text) >= 10_000 and _LONG_BLANK.search(text):
            return _careful_encoder(vocabulary)(text)
        return fast(text)

    return encode


def token_ids(texts: pa.Array, vocabulary: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and ids (unsigned, 32 bits) of each text, slice by slice; null counts as empty."""
    encode = encoder(vocabulary)
    for at, to in slices(texts, TOKENIZED_BYTES):
        yield at, [np.array(encode(text or ""), np.uint32) for text in texts.slice(at, to - at).to_pylist()]
