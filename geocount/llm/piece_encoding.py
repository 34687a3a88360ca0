"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding starts from single characters and keeps an agenda of adjacent symbol
pairs that form a piece of the vocabulary.  The pair with the highest score
merges first (of equal scores the leftmost), and its new neighbours join the
agenda, until no pair is left.  Characters outside the vocabulary become bytes.

Two neighbouring characters that are never neighbours inside a piece can't end
up in one symbol, so a text is cut there and each distinct part is encoded once
per task.  Every part is checked against the sentencepiece library when it is
first met, one library call for each group of rows of an Arrow batch.
"""

from __future__ import annotations

from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geocount.llm.arrow_rows import add_columns

SPACE = "▁"
#: Parts whose encoding a task remembers; beyond this many it starts afresh.
REMEMBERED = 500_000
PLACE_BITS = 40
PLACES = 1 << PLACE_BITS


class EncodingMismatch(RuntimeError):
    """The agenda and the sentencepiece library encode a text differently."""


class MergeVocabulary:
    """Pieces of a merge-type model, with the agenda that applies them."""

    def __init__(self, library: sentencepiece.SentencePieceProcessor):
        size = range(library.get_piece_size())
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        self.ids = {library.id_to_piece(i): i for i in size if not special(i)}
        scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}  # the best score has rank 0
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = set("".join(self.ids))
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}

    def parts(self, text: str) -> list[str]:
        """Cut a text between characters that no piece has as neighbours."""
        cuts = [i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in self.neighbours]
        if not cuts:
            return [text]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are ``SPACE`` already."""
        whole = self.ids.get(text)
        if whole is not None and len(text) == 1:
            return [whole]
        ranks, symbols, last = self.ranks, list(text), len(text)
        after = list(range(1, last + 1))
        before = list(range(-1, last))
        # An entry holds the rank of the merged piece above the place of its left symbol.
        agenda = [(ranks[pair] << PLACE_BITS) + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            rank, left = divmod(heappop(agenda), PLACES)
            right = after[left]
            if right == last or not symbols[left]:
                continue
            merged = symbols[left] + symbols[right]
            if ranks.get(merged) != rank:
                continue  # one side has merged with another symbol meanwhile
            symbols[left], symbols[right] = merged, ""
            right = after[left] = after[right]
            if right < last:
                before[right] = left
                rank = ranks.get(merged + symbols[right])
                if rank is not None:
                    heappush(agenda, (rank << PLACE_BITS) + left)
            left = before[left]
            if left >= 0:
                rank = ranks.get(symbols[left] + merged)
                if rank is not None:
                    heappush(agenda, (rank << PLACE_BITS) + left)
        ids: list[int] = []
        for symbol in symbols:
            if symbol:
                known = self.ids.get(symbol)
                if known is not None:
                    ids.append(known)
                else:
                    ids += [self.bytes[b] for b in symbol.encode()]
        return ids


class _Encoder(dict):
    """Encodings of words by their text; a space before a word belongs to it."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.vocabulary = MergeVocabulary(self.library)
        self.part_ids: dict[str, list[int]] = {}
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self.vocabulary.parts(word):
            known = self.part_ids.get(part)
            if known is None:
                known = self.part_ids[part] = self.vocabulary.encode(part)
                self.fresh.append(part)
            ids += known
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " " or "\n" in self.vocabulary.letters:
            words = [SPACE + text.replace(" ", SPACE)]  # runs of spaces can form pieces
        else:
            words = (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        return list(chain.from_iterable([self[w] for w in words]))

    def check(self) -> None:
        """Compare what was encoded since the last check with the library."""
        if self.fresh:
            lead = self.library.encode("\n")  # a line break keeps the library's own first space apart
            for part, ids in zip(self.fresh, self.library.encode(["\n" + p for p in self.fresh], num_threads=1)):
                if ids != lead + self.part_ids[part]:
                    raise EncodingMismatch(repr(part))
            self.fresh = []
        if len(self.part_ids) > REMEMBERED or len(self) > REMEMBERED:
            self.part_ids.clear()
            self.clear()


def _encode_rows(encoder: _Encoder, texts: pa.Array) -> list:
    end = [encoder.library.eos_id()]
    ids = [encoder.encode(t or "") + end for t in texts.to_pylist()]
    encoder.check()
    return [ids, encoder.library.decode(ids, num_threads=1)]


def encode_pieces(docs: DataFrame, model_file: str, *, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) with ``ids``, the encoded text and an end id, and ``decoded``, the text read back.

    ``model_file`` is a merge-type sentencepiece model on the submitting
    machine; the cluster gets a copy.  Null texts count as empty: their only id
    is the end id.  Rows are encoded one by one, so order and repeats don't
    matter.  Decoding gives the text again, apart from what the model itself
    can't tell apart (a space and its mark U+2581).
    """
    keep = docs.columns if keep is None else keep
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]
    added = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return add_columns(docs, [text_column], lambda: partial(_encode_rows, _Encoder(SparkFiles.get(name))), added, keep)
