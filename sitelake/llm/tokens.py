"""Token ids of whole texts by a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE tokenizers split a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Shorter texts can't have so much white space in a row that the split runs out of stack.
LONG_TEXT = 100_000


def added_tokens(tokenizer: str) -> dict[str, int]:
    """The tokens of a ``tokenizers`` JSON document that stand for a whole string of their own."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer).get("added_tokens", ())}


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """The vocabulary of a ``tokenizers`` JSON document as bytes and ids, without added tokens.

    Such files write a byte that has no printable character as one from
    U+0100 on, in the order of the bytes.
    """
    spec = json.loads(tokenizer)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    added = added_tokens(tokenizer)
    return {bytes(map(of.__getitem__, t)): k for t, k in spec["model"]["vocab"].items() if t not in added}


class Encoder:
    """Encodes whole texts. The string of an added token has that token's id."""

    def __init__(self, tokenizer: str) -> None:
        added = added_tokens(tokenizer)
        made = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=byte_ranks(tokenizer), special_tokens=added)
        self.ids = partial(made.encode, allowed_special="all") if added else made.encode_ordinary
        # White space before a word, but for its last character: one part of the split, however long. Before an added
        # token the last character belongs to that part too.
        word = "".join(f"(?!{re.escape(t)})" for t in added) + f"[^{SPACE}]"
        self.long_space = re.compile(f"((?<![{SPACE}])[{SPACE}]{{1000,}})(?=[{SPACE}]{word})")

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        parts = self.long_space.split(text) if len(text) > LONG_TEXT else [text]
        return b"".join(array("I", self.ids(part)).tobytes() for part in parts)


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder, which outlives a task."""
    return Encoder(tokenizer)


def token_pieces(text: Column, tokenizer: str, piece_tokens: int, end_id: int) -> Column:
    """The text's ids plus ``end_id``, cut into binary ``pieces`` of ``piece_tokens`` ids; the first may be shorter.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. Ids are
    little-endian 32-bit integers. A NULL or empty text has ``end_id`` alone.
    ``ranks`` says of each piece how many earlier ones of the task are as
    long. They are counted here because a function of their own would take
    every task a second Python worker.
    """
    end, size = array("I", [end_id]).tobytes(), 4 * piece_tokens

    @F.pandas_udf("pieces array<binary>, ranks array<long>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, seen = encoder(tokenizer).encode, Counter()
        for texts in batches:
            out, ranks = [], []
            for text in texts:
                ids = encode(text or "") + end
                first = len(ids) % size or size
                out.append([ids[:first], *(ids[a:a + size] for a in range(first, len(ids), size))])
                ranks.append([])
                for piece in out[-1]:
                    ranks[-1].append(seen[len(piece)])
                    seen[len(piece)] += 1
            yield pd.DataFrame({"pieces": pd.Series(out, dtype=object), "ranks": pd.Series(ranks, dtype=object)})

    return pieces(text)
