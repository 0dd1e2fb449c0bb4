"""SentencePiece models on the ``tokenizers`` library.

A model file is parsed and rebuilt as a tokenizer: normaliser, marker for
spaces, piece scores or merges, and bytes for characters without a piece. The
original library encodes every new word too, so that a difference shows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARK = "▁"
#: Characters of the words whose ids a worker remembers.
HELD_CHARS = 3_000_000
#: New words that are encoded together.
GROUP = 500


def merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs that a BPE model joins, best piece first.

    The model file has scores for whole pieces alone, so each piece stands
    for all its splits into two pieces.
    """
    pairs = [(-score, piece, cut) for piece, score in scores.items() for cut in range(1, len(piece))
             if piece[:cut] in scores and piece[cut:] in scores]
    order = {piece: k for k, piece in enumerate(scores)}
    pairs.sort(key=lambda p: (p[0], order[p[1]], order[p[1][:p[2]]], order[p[1][p[2]:]]))
    return [(piece[:cut], piece[cut:]) for _, piece, cut in pairs]


def build(model: bytes) -> Tokenizer:
    """A tokenizer that encodes and decodes like the SentencePiece model of the given file content."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer, normal = proto.trainer_spec, proto.normalizer_spec
    kinds = proto.SentencePiece
    if trainer.model_type == trainer.UNIGRAM:
        made = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        plain = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        made = models.BPE({p.piece: k for k, p in enumerate(proto.pieces)}, merges(plain), unk_token=trainer.unk_piece,
                          fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(made)
    steps = [normalizers.Precompiled(normal.precompiled_charsmap)] if normal.precompiled_charsmap else []
    if normal.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if normal.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARK)])
    if trainer.split_by_whitespace and not trainer.treat_whitespace_as_suffix:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE_MARK}+[^{SPACE_MARK}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE_MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
                                          + ([decoders.Strip(" ", 1, 0)] if normal.add_dummy_prefix else []))
    return tokenizer


class PieceEncoder:
    """Encodes texts in batches and remembers the words' ids, as most words come again.

    No piece crosses from a word to the space after it, so single-spaced texts
    are encoded by their words. Texts with other spacing, and models that
    change spaces or characters, are encoded whole.
    """

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal, trainer = proto.normalizer_spec, proto.trainer_spec
        self.tokenizer, self.original = build(model), SentencePieceProcessor(model_proto=model)
        self.starts = np.array([p.piece.startswith(SPACE_MARK) for p in proto.pieces])
        self.by_word = (normal.add_dummy_prefix and not normal.precompiled_charsmap and trainer.split_by_whitespace
                        and not trainer.treat_whitespace_as_suffix and any(p.piece == SPACE_MARK for p in proto.pieces))
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.held = 0

    def _both(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The texts' ids by the rebuilt tokenizer, in several threads, and by the original library."""
        made = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [m.ids for m in made], self.original.encode(texts, num_threads=1)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded as texts of many words and cut where a word starts."""
        groups = [words[at:at + GROUP] for at in range(0, len(words), GROUP)]
        for group, got, want in zip(groups, *self._both([" ".join(g) for g in groups])):
            ids = np.array(got, dtype=np.int32)
            self.known.update(zip(group, (part.tobytes() for part in np.split(ids, np.flatnonzero(self.starts[ids])[1:]))))
            if got != want:
                self.differing.update(w for w, one, other in zip(group, *self._both(group)) if one != other)
        self.held += sum(map(len, words))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Each text's ids, and whether the original library has the same."""
        if self.held > HELD_CHARS:
            self.known, self.differing, self.held = {}, set(), 0
        whole = [not self.by_word or "  " in t or t[:1] in ("", " ") or t[-1] == " " or SPACE_MARK in t for t in texts]
        split = [[] if w else t.split(" ") for t, w in zip(texts, whole)]
        self._learn(list({w for words in split for w in words if w not in self.known}))
        others = zip(*self._both([t for t, w in zip(texts, whole) if w]))
        found = []
        for words, at_once in zip(split, whole):
            if at_once:
                got, want = next(others)
                found.append((np.array(got, dtype=np.int32), got == want))
            else:
                ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)
                found.append((ids, self.differing.isdisjoint(words) if self.differing else True))
        return found

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder, which outlives a task."""
    return PieceEncoder(model)


def encode(text: Column, model: bytes, batch: int = 128) -> Column:
    """A struct of the text's ``ids`` and ``same``: whether the original library gives the same ids.

    ``model`` is the content of a SentencePiece model file. NULL and empty
    texts have no ids.
    """
    @F.pandas_udf("ids array<int>, same boolean")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        rows = [r for at in range(0, len(texts), batch) for r in encoder(model).encode(texts[at:at + batch])]
        return pd.DataFrame(rows, columns=["ids", "same"])

    return encoded(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of an array of ids; NULL and empty arrays give an empty text."""
    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series(encoder(model).decode([[] if r is None else r.tolist() for r in rows]), dtype=object)

    return decoded(ids)
