"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the well-formed ones.  A character-level tagger, trained on
the spans that the patterns find in the corpus, adds what they miss, such as a
phone number without its plus sign.  It reads overlapping windows around digits
and @ signs, without which there is none of these kinds.  Parts that windows cut off
are joined with what the next window sees, and the longest spans of a text win.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns, text_slices
from geocount.llm.bilstm_crf import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
#: At most so many windows train the tagger, half of them with personal data; those with the least hashes of their text.
TRAINING_WINDOWS = 2_000
EPOCHS = 6
#: Windows tagged at a time.
TAGGED = 1024

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
# What the tagger's numbers may consist of, and signs that tie a span to more of the same token before or after it.
_NUMBER = re.compile(r"[+(]?[0-9][0-9 ().-]*[0-9]")
_TIED_BEFORE = re.compile(r"(?:[^\W_]|[0-9][-./:,_]|[_@#$%&=/+])\Z")
_TIED_AFTER = re.compile(r"[^\W_]|[-./:,_][0-9]|[_@#$%&=]")


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a text of the right form can be of its kind."""
    if kind == "email":
        return "@" in text
    if kind == "ip":
        return len(parts := text.split(".")) == 4 and all(re.fullmatch("[0-9]+", p) and len(p.lstrip("0")) < 4 and int(p) <= 255 for p in parts)
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def stands_alone(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a span that no pattern vouches for is a whole token of its kind, and no piece of a longer number or word."""
    if kind in ("card", "phone") and not _NUMBER.fullmatch(text, start, end):
        return False
    return is_valid(kind, text[start:end]) and not _TIED_BEFORE.search(text[max(0, start - 2) : start]) and not _TIED_AFTER.match(text, end)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data: leftmost matches of each kind that don't overlap, without invalid ones."""
    if not _TRIGGER.search(text):
        return []
    spans = [("email", *s) for s in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return spans


def _symbols() -> np.ndarray:
    """Classes of characters: letters by case, digits, other ASCII signs one by one, and the rest."""
    table = np.arange(129)
    table[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = ord("a")
    table[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = ord("A")
    table[[ord(c) for c in "0123456789"]] = ord("0")
    return table


_CLASSES = _symbols()


def _read(text: str) -> np.ndarray:
    return _CLASSES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), 128)]


def _window_starts(text: str) -> list[int]:
    """Starts of windows, half a window apart, that hold a digit or an @."""
    half = WINDOW // 2
    blocks = {m.start() // half for m in _TRIGGER.finditer(text)}
    return sorted({max(0, b - 1) * half for b in blocks} | {b * half for b in blocks})


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in text_slices(batch, 0)):
        texts, tags = [], []
        for text in part.column(0).to_pylist():
            spans = pattern_spans(text or "")
            for kind, start, end in spans:
                begin = max(0, start - (start * 7 + end) % (WINDOW // 2))
                for cut in (0, 1) if kind == "phone" else (0,):  # a phone number is one without its plus sign, too
                    own = text[begin:start] + text[start + cut : end] + text[end : begin + WINDOW + cut]
                    marks = np.zeros(len(own), dtype=np.uint8)
                    for other, a, b in spans:
                        a, b = (a - begin - cut * (a > start), b - begin - cut)
                        if a < len(own) and b > 0:
                            tag = 1 + 2 * KINDS.index(other)
                            marks[max(0, a) : b] = tag + 1
                            if a >= 0:
                                marks[a] = tag
                    texts.append(own)
                    tags.append(marks.tobytes())
            if not spans:
                for start in _window_starts(text or ""):
                    texts.append(text[start : start + WINDOW])
                    tags.append(bytes(len(texts[-1])))
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(tags, pa.binary())], names=["text", "tags"])


def train(docs: DataFrame, text_column: str = "text") -> Tagger | None:
    """Train a tagger on windows around the spans that the patterns find; None if they find nothing."""
    windows = docs.select(text_column).mapInArrow(_training_windows, "text string, tags binary")
    empty = F.ltrim(F.hex("tags"), F.lit("0")) == ""
    sample = lambda rows: rows.orderBy(F.xxhash64("text"), "text").limit(TRAINING_WINDOWS // 2)
    rows = sample(windows.where(~empty)).union(sample(windows.where(empty))).collect()
    if not any(any(r["tags"]) for r in rows):
        return None
    x, y = np.full((WINDOW, len(rows)), 0), np.zeros((WINDOW, len(rows)), dtype=np.int64)
    for i, row in enumerate(rows):
        x[: len(row["text"]), i] = _read(row["text"])
        y[: len(row["text"]), i] = np.frombuffer(row["tags"], dtype=np.uint8)
    tagger = Tagger(len(_CLASSES), 1 + 2 * len(KINDS))
    tagger.train(x, y, EPOCHS)
    return tagger


def _tagged_spans(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Runs of tags of one kind in a window."""
    start = 0
    for i in range(1, len(tags) + 1):
        if i == len(tags) or (tags[i] + 1) // 2 != (tags[start] + 1) // 2 or tags[i] % 2 == 1:
            if tags[start]:
                yield KINDS[(tags[start] - 1) // 2], start, i
            start = i


def _joined(parts: list[tuple[str, int, int, bool]]) -> Iterator[Span]:
    """Spans of one text, with parts that a window cut off joined to what other windows saw of them."""
    last = None
    for kind, a, b, cut in sorted(parts):
        if last and last[0] == kind and a < last[2] and (cut or last[3]):
            last = (kind, last[1], max(b, last[2]), cut if b > last[2] else last[3])
            continue
        if last:
            yield last[:3]
        last = (kind, a, b, cut)
    if last:
        yield last[:3]


def _model_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Valid spans of every text, reconciled over its windows."""
    found: list[set[tuple[str, int, int, bool]]] = [set() for _ in texts]
    windows = [(i, start) for i, text in enumerate(texts) for start in _window_starts(text)]
    for begin in range(0, len(windows), TAGGED):
        some = windows[begin : begin + TAGGED]
        x = np.zeros((WINDOW, len(some)), dtype=np.int64)
        for k, (i, start) in enumerate(some):
            own = _read(texts[i][start : start + WINDOW])
            x[: len(own), k] = own
        for (i, start), tags in zip(some, tagger.tag(x).T):
            if tags.any():
                for kind, a, b in _tagged_spans(tags):
                    a, b = a + start, min(b + start, len(texts[i]))
                    cut_off = (a == start > 0) or (b == start + WINDOW < len(texts[i]))
                    if a < b:
                        found[i].add((kind, a, b, cut_off))
    result = []
    for text, parts in zip(texts, found):
        chosen: list[Span] = []
        for kind, a, b in sorted(set(_joined(list(parts))), key=lambda s: (s[1] - s[2], s)):
            if stands_alone(kind, text, a, b) and all(b <= c or a >= d for _, c, d in chosen):
                chosen.append((kind, a, b))
        result.append(chosen)
    return result


def _find(tagger: Tagger | None, texts: pa.Array) -> list:
    texts = [t or "" for t in texts.to_pylist()]
    known = [pattern_spans(t) for t in texts]
    hints = [i for i, t in enumerate(texts) if tagger and _TRIGGER.search(t)]
    added = dict(zip(hints, _model_spans(tagger, [texts[i] for i in hints]))) if hints else {}
    rows = []
    for i, base in enumerate(known):
        more = [s for s in added.get(i, ()) if all(s[2] <= a or s[1] >= b for _, a, b in base)]
        spans = [(*s, True) for s in base] + [(*s, False) for s in more]
        spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        rows.append([{"kind": k, "start": a, "end": b, "by_pattern": p} for k, a, b, p in spans])
    return [rows]


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("by_pattern", T.BooleanType()),
]))


def find_personal_data(docs: DataFrame, *, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``spans``: kind, start and end in code points, and whether a pattern found it.

    Spans are ordered by kind (as in ``KINDS``) and start.  Those of the patterns
    may overlap between kinds; the tagger adds valid ones that overlap no other.
    Null and empty texts have none.  Rows are read one by one, so repeats get
    equal spans.
    """
    make = partial(partial, _find, train(docs, text_column))
    return add_columns(docs, [text_column], make, T.StructType([T.StructField("spans", SPANS)]), docs.columns if keep is None else keep)
