"""Byte-pair encoding and decoding of whole texts, with forced boundaries.

A merge can only join two neighbouring bytes if some vocabulary token holds
them side by side. Wherever a word has a pair that no token holds, the word is
certain to be cut, so the fragments on both sides are encoded on their own and
their ids concatenated.

The tokenizer is a ``tokenizers`` JSON file of a BPE model with an end-of-word
suffix. Words (up to white space) recur, so each task keeps the ids of those it
has seen.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from etabflow.llm.words import blocks

#: Words whose ids a task remembers; it starts afresh when they are reached.
REMEMBERED_WORDS = 400_000
#: First private-use characters for bytes inside and at the end of a piece.
_INSIDE, _LAST = 0xE000, 0xE100
#: Below this character, letters and digits are the same in every version of
#: Unicode, so the faster of two regular-expression engines may split words.
_SETTLED = "\u0180"
#: White space other than the ASCII characters that end a word.
_INNER_SPACE = re.compile(r"[^\S ]")


def _spelled_bytes() -> list[str]:
    """How byte-level vocabularies spell each byte: printable Latin-1
    characters as themselves, the others as U+0100 and following."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ForcedBoundaryCodec:
    """Encodes and decodes like the tokenizer described by ``definition``."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        model = described["model"]
        suffix = model["end_of_word_suffix"]
        whole = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = whole.normalizer, whole.pre_tokenizer
        self._piece = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._tokens = {i: t for t, i in (model["vocab"] | self._special).items()}

        # The vocabulary spells bytes as letters, and a piece's last one with a
        # suffix. Here each byte has a letter of its own and another one for
        # the end of a piece, so that fragments need no suffix.
        letters = {spelled: byte for byte, spelled in enumerate(_spelled_bytes())}

        def own(token: str) -> str:
            bare = token.removesuffix(suffix)
            codes = [_INSIDE + letters[c] for c in bare]
            if bare != token:
                codes[-1] += _LAST - _INSIDE
            return "".join(map(chr, codes))

        vocabulary = {own(t): i for t, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._fragments = Tokenizer(models.BPE(vocabulary, [(own(a), own(b)) for a, b in merges]))
        self._fragments.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[[i for t, i in vocabulary.items() if ord(t[-1]) >= _LAST]] = True

        # Which letters stand side by side in a token. All other pairs are
        # forced boundaries.
        self._joined = np.zeros((512, 512), bool)
        pairs = np.array([[ord(a), ord(b)] for t in vocabulary for a, b in zip(t, t[1:])]) - _INSIDE
        self._joined[pairs[:, 0], pairs[:, 1]] = True
        self._known: dict[bytes, bytes] = {}

    def _pieces(self, normal: str) -> str:
        """The normalized text with a space more after each piece."""
        if max(normal, default="") < _SETTLED:
            return self._piece.sub(r"\g<0> ", normal)
        out, done = [], 0
        for _, (start, end) in self._splitter.pre_tokenize_str(normal):
            out += [normal[done:end], " "]
            done = end
        return "".join(out) + normal[done:]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words without ASCII white space and remember their ids."""
        joined = b" ".join(words).decode()
        if len(words) == 1:
            normal = self._normalizer.normalize_str(joined).replace(" ", "\n")
        elif _INNER_SPACE.search(joined):
            # Normalized to spaces, such characters would split a word or merge
            # it with its neighbours, so each of these words is encoded alone.
            alone = {w for w in words if _INNER_SPACE.search(w.decode())}
            for word in alone:
                self._learn([word])
            if together := [w for w in words if w not in alone]:
                self._learn(together)
            return
        else:
            normal = self._normalizer.normalize_str(joined)
        symbols = np.frombuffer(self._pieces(normal).encode(), np.uint8)
        space = (symbols == 32) | (symbols == 10)
        ends = np.flatnonzero(space[1:] & ~space[:-1])  # the last byte of each piece
        between_words = np.flatnonzero((symbols[1:] == 32) & space[:-1]) + 1
        word_of_piece = np.searchsorted(between_words, ends)

        letters = symbols.astype(np.int32) + _INSIDE
        letters[ends] += _LAST - _INSIDE
        places = letters - _INSIDE
        cuts = np.flatnonzero(~self._joined[places[:-1], places[1:]] & ~space[1:] & ~space[:-1]) + 1
        letters[space] = 32
        fragments = np.insert(letters, cuts, 32).astype("<u4").tobytes().decode("utf-32-le")
        ids = np.array(self._fragments.encode_batch_fast([fragments], add_special_tokens=False)[0].ids, "<u4")
        piece_ends = np.flatnonzero(self._ends_piece[ids]) + 1
        # Ids before the end of each word: those up to the end of its last piece.
        upto = np.searchsorted(word_of_piece, np.arange(len(words)), "right")
        stops = np.concatenate(([0], piece_ends))[upto].tolist()
        for word, start, end in zip(words, [0, *stops], stops):
            self._known[word] = ids[start:end].tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._split_special.split(text):
            if part in self._special:
                out.append(self._special[part].to_bytes(4, "little"))
                continue
            words = part.encode().split()
            try:
                out.append(b"".join(map(self._known.__getitem__, words)))
            except KeyError:
                if len(self._known) > REMEMBERED_WORDS:
                    self._known.clear()
                self._learn([w for w in set(words) if w not in self._known])
                out.append(b"".join(map(self._known.__getitem__, words)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids; without a decoder of its own, the tokenizer joins
        its tokens by spaces."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(definition: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """Encode the whole text of each row.

    One row per input row: ``document`` (all its columns, so that no name can
    clash), ``ids`` (binary, little-endian unsigned 32-bit integers) and, if
    ``decode`` is set, ``decoded``, the text that the ids stand for. Null and
    empty texts have no ids and decode to an empty text. Special tokens are
    recognised in texts, none is added. An empty table gives an empty result.

    ``tokenizer_file`` is read once, by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for block in blocks(batches):
            ids = [codec.encode(t or "") for t in block["text"].to_pylist()]
            out = {"document": block["document"], "ids": pa.array(ids, pa.binary())}
            if decode:
                out["decoded"] = pa.array([codec.decode(i) for i in ids], pa.string())
            yield pa.record_batch(out)

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs[f"`{text}`"].alias("text"))
    schema = rows.select("document", F.lit(b"").alias("ids"), *[F.lit("").alias("decoded")] * decode).schema
    return rows.mapInArrow(run, schema)
