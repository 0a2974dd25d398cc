"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Patterns find the usual spellings. A linear-chain conditional random field adds
others, such as phone numbers without a country code or addresses written with
"(at)". It labels words by their shape and their neighbours, was trained on the
sentences in ``private_data_examples``, and each span it adds must still hold a
possible number or address.

Most words are certain to be harmless whatever stands beside them: their score
leads by more than the best neighbours could add. They cut a text into short
stretches, and only those are decoded, many at once.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etabflow.llm.private_data_examples import EXAMPLES
from etabflow.llm.words import WHITE_SPACE, WORD_PATTERN, blocks

KINDS = ("email", "ip", "card", "phone")
#: Words whose scores a task remembers; it starts afresh when they are reached.
REMEMBERED_WORDS = 400_000
#: Longer words don't count as cues.
CUE_CHARS = 10
#: Characters of a text that are split into words at once.
PIECE_CHARS = 1 << 20
#: How far pieces reach beyond that, on both sides; more than a span is long.
PIECE_MARGIN = 500

#: Stands for every word of letters that the examples lack.
UNSEEN = "unseenwords"

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


# --- patterns -------------------------------------------------------------------

_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right: from the end, every other digit counts twice."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Look for hosts first, so that long texts without any take no time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARS:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            done = host.end()
            yield start, done
        else:
            done = at
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, in order of start and kind. Matches of one
    kind do not overlap; one that fails its check is dropped."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if len(m[0]) > 11 and _is_card(m[0])]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if _is_phone(m[0])]
    return sorted(spans)


# --- the model ------------------------------------------------------------------

_WORD = re.compile(WORD_PATTERN)
_SPACE = re.compile(f"[{WHITE_SPACE}]")
_MARKED = re.compile(r"\[(email|ip|card|phone) ((?:[^\[\]]|\[\w+\])+)\]")
_EDGES = "\"'<>*#$%&|.,;:!?"
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")


def _core(word: str) -> str:
    """The part of a word that the model looks at."""
    return word[:64].strip(_EDGES)


def _features(core: str) -> list[str]:
    """What the model sees: a word's shape, its number of digits and, if it is
    short and has no digits, the word itself."""
    digits = sum(map(len, _DIGITS.findall(core)))
    shape = _DIGITS.sub(lambda m: "9" * min(len(m[0]), 5), _LETTERS.sub("a", core))
    marks = "".join(sorted({c for c in core if not c.isalnum()}))
    out = ["any", f"shape {shape[:20]}", f"digits {min(digits, 17)}", f"marks {marks[:6]}", f"colons {min(core.count(':'), 3)}"]
    if digits and shape.startswith("9"):
        out.append(f"first {core[0] == '0'} {min(digits, 17)}")
    if not digits and len(core) <= CUE_CHARS:
        out.append(f"word {core.lower()}")
    return out


def labelled_words(examples: str) -> list[tuple[list[str], list[int]]]:
    """Each sentence's words and their labels: 0 harmless, else the kind's place from 1."""
    out = []
    for line in filter(None, examples.splitlines()):
        words, labels, done = [], [], 0
        for mark in [*_MARKED.finditer(line), None]:
            plain = _WORD.findall(line[done : mark.start() if mark else len(line)])
            words += plain
            labels += [0] * len(plain)
            if mark:
                inside = _WORD.findall(mark[2])
                # Punctuation right behind the bracket belongs to the last word.
                tail = re.match(r"[^\s\[]*", line[mark.end() :])[0]
                inside[-1] += tail
                words += inside
                labels += [KINDS.index(mark[1]) + 1] * len(inside)
                done = mark.end() + len(tail)
        out.append((words, labels))
    return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class ChainModel:
    """A linear-chain conditional random field over words.

    A word's score for each label adds up weights of its own features and of
    those of the words before and behind it; ``moves`` scores neighbouring labels.
    """

    def __init__(self, examples: str = EXAMPLES, steps: int = 400, decay: tuple[float, float] = (1e-3, 3e-2)):
        sentences = labelled_words(examples)
        names = sorted({f for words, _ in sentences for w in words for f in _features(_core(w))})
        self.names = {name: i for i, name in enumerate(names)}
        labels = len(KINDS) + 1
        longest = max(len(words) for words, _ in sentences)
        # One place before and behind each sentence has no features.
        seen = np.zeros((len(sentences), longest + 2, len(names)))
        truth = np.zeros((len(sentences), longest), int)
        inside = np.zeros((len(sentences), longest), bool)
        for s, (words, marks) in enumerate(sentences):
            truth[s, : len(words)], inside[s, : len(words)] = marks, True
            for i, word in enumerate(words):
                seen[s, i + 1, [self.names[f] for f in _features(_core(word))]] = 1
        around = np.concatenate([seen[:, 1:-1], seen[:, :-2], seen[:, 2:]], axis=2)[inside]
        one_hot = np.eye(labels)[truth] * inside[..., None]
        both = inside[:, 1:, None, None]
        true_moves = (one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]).sum((0, 1))

        weights = np.zeros((around.shape[1], labels))
        moves = np.zeros((labels, labels))
        means = [np.zeros_like(weights), np.zeros_like(moves)]
        squares = [np.zeros_like(weights), np.zeros_like(moves)]
        for step in range(1, steps + 1):
            scores = np.zeros((len(sentences), longest, labels))
            scores[inside] = around @ weights
            ahead, back = np.empty_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for i in range(1, longest):
                following = _log_sum(ahead[:, i - 1, :, None] + moves, 1) + scores[:, i]
                ahead[:, i] = np.where(inside[:, i, None], following, ahead[:, i - 1])
            for i in range(longest - 2, -1, -1):
                before = _log_sum(moves + (scores[:, i + 1] + back[:, i + 1])[:, None, :], 2)
                back[:, i] = np.where(inside[:, i + 1, None], before, 0)
            whole = _log_sum(ahead[:, -1], 1)[:, None, None]
            likely = np.exp(ahead + back - whole)[inside]
            pairs = ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - whole[..., None]
            expected = np.where(both, np.exp(np.where(both, pairs, 0)), 0).sum((0, 1))
            slopes = [around.T @ (likely - one_hot[inside]), expected - true_moves]
            for k, value in enumerate((weights, moves)):
                slope = slopes[k] / len(sentences) + decay[k] * value
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                value -= 0.1 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
        self.weights = np.split(weights, 3)  # by a word's own features, the one before, the one behind
        self.moves = moves
        # The most that any neighbours can add to a label compared with "harmless".
        gain = moves[:, :, None] + moves[None, :, :] - (moves[:, :1, None] + moves[None, :1, :])
        self.most_gain = np.maximum(gain.max((0, 2)), 0)
        self._known: dict[bytes, int] = {}
        self._rows: dict[str, int] = {}
        self._tables = [np.zeros((1 << 10, labels), np.float32) for _ in range(3)]

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's row in the tables of scores, which grow with new words."""
        known, rows = self._known, self._rows
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            rows.clear()
        for word in {w for w in words if w not in known}:
            core = _core(word.decode())
            if core.isalpha() and (len(core) > CUE_CHARS or f"word {core.lower()}" not in self.names):
                core = UNSEEN
            if core not in rows:
                if len(rows) == len(self._tables[0]):
                    self._tables = [np.concatenate([t, np.zeros_like(t)]) for t in self._tables]
                features = [self.names[f] for f in _features(core) if f in self.names]
                for table, weights in zip(self._tables, self.weights):
                    table[len(rows)] = weights[features].sum(0)
                rows[core] = len(rows)
            known[word] = rows[core]
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def labels(self, words: list[bytes]) -> np.ndarray:
        """The likeliest labels of a text's words, all considered together."""
        found = np.zeros(len(words), np.int8)
        if not words:
            return found
        rows = self._numbers(words)
        own, before, behind = self._tables
        scores = own[rows]
        scores[1:] += before[rows[:-1]]
        scores[:-1] += behind[rows[1:]]
        unsure = np.flatnonzero((scores + self.most_gain >= scores[:, :1])[:, 1:].any(1))
        if not len(unsure):
            return found
        breaks = np.flatnonzero(np.diff(unsure) > 1) + 1
        starts, ends = unsure[np.append(0, breaks)], unsure[np.append(breaks - 1, len(unsure) - 1)] + 1
        for length in np.unique(ends - starts).tolist():
            first = starts[ends - starts == length]
            best = scores[first] + np.where(first[:, None] > 0, self.moves[0], 0)
            came = []
            for i in range(1, length):
                ways = best[:, :, None] + self.moves
                came.append(ways.argmax(1))
                best = ways.max(1) + scores[first + i]
            last = best + np.where(first[:, None] + length < len(words), self.moves[:, 0], 0)
            label = last.argmax(1)
            for i in range(length - 1, -1, -1):
                found[first + i] = label
                if i:
                    label = came[i - 1][np.arange(len(first)), label]
        return found

    def spans(self, text: str) -> list[Span]:
        """Spans of neighbouring words with the same label that hold a possible
        number or address, without the punctuation around them.

        Long texts are cut into pieces that overlap, and a span counts for the
        piece in which it starts.
        """
        out = []
        for start in range(0, len(text), PIECE_CHARS):
            stop = start + PIECE_CHARS
            low = _next_space(text, start - 2 * PIECE_MARGIN) if start else 0
            low, high = min(low, start), _next_space(text, stop + PIECE_MARGIN)
            piece = text[low:high]
            labels = self.labels(piece.encode().split())
            if labels.any():
                places = [m.span() for m in _WORD.finditer(piece)]
                edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
                for a, b in zip(edges, edges[1:]):
                    span = labels[a] and _checked(text, int(labels[a]) - 1, low + places[a][0], low + places[b - 1][1])
                    if span and start <= span[0] < stop:
                        out.append(span)
        return out


def _next_space(text: str, at: int) -> int:
    space = _SPACE.search(text, at) if at < len(text) else None
    return space.start() if space else len(text)


_WRITTEN_EMAIL = re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?:(?:\.|\(dot\)|\[dot\])[\w-]+)+", re.IGNORECASE)


def _checked(text: str, kind: int, start: int, end: int) -> Span | None:
    while start < end and text[start] in _EDGES:
        start += 1
    while start < end and text[end - 1] in _EDGES:
        end -= 1
    found = text[start:end]
    if KINDS[kind] == "email":
        good = _WRITTEN_EMAIL.fullmatch(found)
    elif KINDS[kind] == "ip":
        good = _is_address(found)
    else:
        good = (_is_card if KINDS[kind] == "card" else _is_phone)(found)
    return (start, kind, end) if good else None


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.ip_address(text))
    except ValueError:
        return False


def _clear_of(base: list[Span], added: list[Span]) -> list[Span]:
    """The added spans that overlap none of ``base``, which is in order."""
    starts, ends = [], []
    for start, _, end in base:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    after = [bisect_right(ends, start) for start, _, _ in added]
    return [s for s, i in zip(added, after) if i == len(starts) or starts[i] >= s[2]]


@lru_cache(maxsize=1)
def _model(examples: str) -> ChainModel:
    return ChainModel(examples)


def find_private_data(docs: DataFrame, text: str = "text", examples: str = EXAMPLES) -> DataFrame:
    """The private data in each row's whole text.

    One row per input row: ``document`` (all its columns, so that no name can
    clash), ``found``, what the patterns find, and ``spans``, those and what the
    model adds. Both are arrays of (kind, start, end) in order of start and then
    kind, in code points, ``end`` exclusive. The model adds nothing that
    overlaps a span of the patterns.

    Null and empty texts have no spans. Equal texts have equal spans. Very long
    texts are labelled piece by piece, so memory stays at a few times their size. An
    empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(examples)
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for block in blocks(batches):
            found, spans = [], []
            for value in block["text"].to_pylist():
                base = pattern_spans(value or "")
                added = _clear_of(base, model.spans(value or ""))
                for out, part in ((found, base), (spans, sorted(base + added))):
                    out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in part])
            yield pa.record_batch({"document": block["document"], "found": pa.array(found, span), "spans": pa.array(spans, span)})

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), docs[f"`{text}`"].alias("text"))
    none = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.mapInArrow(run, rows.select("document", none.alias("found"), none.alias("spans")).schema)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
