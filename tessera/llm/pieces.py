"""Exact byte-pair encoding with a SentencePiece model, for many words at a time.

No piece reaches over the start of a word, and in many models none joins letters to
digits or signs.  So texts are cut there, and each different part of a batch of texts is
encoded once.  Short parts are merged together, one merge of each in a round.

In long ones the merges would take too many rounds.  There, a sequence of pieces is the
encoding exactly if every two neighbours stay apart when their own text is merged anew.
So a long part is encoded from left to right: take the longest piece that begins here and
stands next to the previous one, fall back to shorter pieces, and step back where none
fits.  An automaton finds the pieces, and positions that led nowhere are never tried again.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_right
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Parts of a text to encode one by one, finest first: runs of letters, digits or signs, or words.
# Raised digits count as signs.
_PARTS = (re.compile(rf"{SPACE}*+(?:[^\W\d_¹²³]++|\d++|(?:[^\w{SPACE}]++|[_¹²³]++)++)|{SPACE}+"),
          re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"))
REMEMBERED = 1 << 17  # pairs of pieces that a worker keeps
SHORT, TOGETHER = 32, 8192  # characters of a short part, and parts merged together
NEVER = float("-inf")


def _stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts, each after a space, cut before every run of spaces, and where each text begins among these stretches.

    Marks that stand for a space belong to such a run.  Null and empty texts have no stretch.
    """
    none, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    texts = pc.fill_null(texts.cast(pa.large_string()), none)
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1]]
    first = data == ord(" ")
    first[1:] &= data[:-1] != ord(" ")
    mark = SPACE.encode()
    at = np.flatnonzero(first)
    after_mark = np.logical_and.reduce([data[np.maximum(at - len(mark) + i, 0)] == byte for i, byte in enumerate(mark)])
    first[at[after_mark]] = False
    first[ends[:-1][ends[:-1] < ends[1:]]] = True
    starts = np.append(np.flatnonzero(first), ends[-1])
    cut = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), texts.buffers()[2]])
    return cut, np.searchsorted(starts, ends)


def _joined(lists: pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list for all those between two neighbouring ``bounds``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(pa.array(bounds)), lists.values)


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a serialized SentencePiece BPE model."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in ids]
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in ids if source.is_byte(i)}
        self.ids = {source.id_to_piece(i): i for i in ids if not special[i] and not source.is_byte(i)}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        self.parts = next((parts for parts in _PARTS if all(map(parts.fullmatch, self.ids))), None)
        if self.parts is None:
            raise ValueError("the model has pieces that reach over the start of a word")
        raw = {i: bytes([value]) for value, i in self.bytes.items()} | {
            i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.texts = pa.array([raw.get(i, b"") for i in ids], pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[str, list[str]] = {}  # the last merge that makes a piece
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
                self.halves[piece] = self.merge(piece, 2)
        self.automaton.make_automaton()
        # The next piece to try where one doesn't fit: the longest that it begins with.
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.halves), None)
                        for piece in self.halves}
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self._number_symbols()

    def longest(self, word: str, at: int) -> str:
        """The longest piece that begins at a position, or the character there if none does."""
        end, piece = next(self.automaton.iter_long(word, at), (at, ""))
        return piece if end - len(piece) + 1 == at else word[at]

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Encoding of a short text by the definition: join the best-scored neighbours, leftmost first."""
        parts, score = list(text), self.scores.get
        found = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while len(parts) > until and (best := max(found)) > NEVER:
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(found):
                found[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces anew keeps them apart.

        Their merges are undone from the last one back.  The pieces would join if, at
        some stage, the parts that touch make a piece sooner than they grow on their own.
        """
        score, halves, grows = self.scores.get, self.halves, NEVER
        while True:
            joined = score(left + right)
            if joined is not None and joined > grows:
                return False
            last = len(left) > 1, len(right) > 1
            if not any(last):
                return True
            if last[1] and (not last[0] or score(right) <= score(left)):
                # A merge further left goes first among equals, so a tie joins them.
                grows = math.nextafter(score(right), NEVER)
                right = halves[right][0]
            else:
                grows = score(left)
                left = halves[left][1]

    def split(self, word: str) -> list[str]:
        """Pieces of a word; characters outside the vocabulary stand alone."""
        failed = bytearray(len(word) + 1)
        chosen: list[str] = []
        at, before, piece = 0, "", self.longest(word, 0)
        fits, shorter, longest = self.fits, self.shorter.get, self.longest
        while True:
            if piece is None:
                failed[at] = 1
                piece = chosen.pop()
                at -= len(piece)
                before = chosen[-1] if chosen else ""
                piece = shorter(piece)
            elif failed[at + len(piece)] or (before and not fits(before, piece)):
                piece = shorter(piece)
            else:
                chosen.append(piece)
                at += len(piece)
                if at == len(word):
                    return chosen
                before, piece = piece, longest(word, at)

    def _word(self, word: str) -> list[int]:
        return [i for piece in self.split(word)
                for i in ([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])]

    def _number_symbols(self) -> None:
        """Arrays of all merges.  Symbols are pieces and their characters; 0 is none, and 1 any other character."""
        numbers = {text: i for i, text in enumerate(dict.fromkeys([*self.ids, *"".join(self.ids)]), 2)}
        self.symbol_ids = np.array([-1, -1, *(self.ids.get(text, -1) for text in numbers)], np.int32)
        self.letters = np.ones(sys.maxunicode + 1, np.int32)
        for text, i in numbers.items():
            if len(text) == 1:
                self.letters[ord(text)] = i
        merges = sorted((numbers[piece[:n]] * len(self.symbol_ids) + numbers[piece[n:]], numbers[piece], self.scores[piece])
                        for piece in self.ids for n in range(1, len(piece)) if piece[:n] in numbers and piece[n:] in numbers)
        pairs, merged, scores = zip(*merges, (np.iinfo(np.int64).max, 0, NEVER))
        self.merges, self.merged, self.merge_scores = np.array(pairs, np.int64), np.array(merged, np.int64), np.array(scores)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where pairs of symbols stand in the table of merges; the last place is for those that make no piece."""
        wanted = left * np.int64(len(self.symbol_ids)) + right
        at = np.searchsorted(self.merges, wanted)
        return np.where(self.merges[at] == wanted, at, len(self.merges) - 1)

    def _merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of short words, and their number in each: every round makes the best merge of each word.

        Columns are words, and rows their characters, between two rows without symbols.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        letters = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        symbols = np.zeros((width + 2, len(words)), np.int64)
        symbols[1:-1] = np.where(np.arange(width) < sizes[:, None], self.letters[letters], 0).T
        pairs = self._pairs(symbols[:-1], symbols[1:])
        scores = self.merge_scores[pairs]
        after, before = (np.repeat(np.arange(width + 2)[:, None] + step, len(words), axis=1) for step in (1, -1))
        word = np.arange(len(words))
        while True:
            at = scores[:, word].argmax(axis=0)  # the leftmost among equals
            more = scores[at, word] > NEVER
            at, word = at[more], word[more]
            if not len(word):
                break
            joined = after[at, word]
            symbols[at, word], symbols[joined, word] = self.merged[pairs[at, word]], 0
            scores[joined, word] = NEVER
            following = after[joined, word]
            after[at, word], before[following, word] = following, at
            for left, right in ((before[at, word], at), (at, following)):
                found = self._pairs(symbols[left, word], symbols[right, word])
                pairs[left, word], scores[left, word] = found, self.merge_scores[found]
        symbols = symbols.T
        return symbols[symbols > 0], (symbols > 0).sum(axis=1)

    def encode_words(self, words: list[str]) -> pa.Array:
        """Ids of each word, which begins with its spaces or has none."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        short = bisect_right(order, SHORT, key=lambda i: len(words[i]))
        values, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for at in range(0, short, TOGETHER):
            some = [words[i] for i in order[at:min(at + TOGETHER, short)]]
            symbols, counts = self._merge_together(some)
            ids = self.symbol_ids[symbols]
            if (ids < 0).any():  # characters that are no piece
                parts = np.split(ids, np.cumsum(counts)[:-1])
                for i in np.unique(np.repeat(np.arange(len(some)), counts)[ids < 0]):
                    parts[i] = np.array(self._word(some[i]), np.int32)
                ids, counts = np.concatenate(parts), np.array(list(map(len, parts)))
            values.append(ids)
            sizes.append(counts)
        for i in order[short:]:
            values.append(np.array(self._word(words[i]), np.int32))
            sizes.append(np.array([len(values[-1])]))
        lists = pa.LargeListArray.from_arrays(np.cumsum(np.concatenate(sizes)), np.concatenate(values))
        return lists.take(pa.array(np.argsort(np.array(order, np.int64))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as the library encodes it without begin or end marks; null counts as empty."""
        stretches, bounds = _stretches(texts)
        stretches = stretches.dictionary_encode()
        parts = [self.parts.findall(text.replace(" ", SPACE)) for text in stretches.dictionary.to_pylist()]
        words = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        ids = self.encode_words(words.dictionary.to_pylist()).take(words.indices)
        ids = _joined(ids, np.cumsum([0, *map(len, parts)])).take(stretches.indices)
        return _joined(ids, bounds).cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids; bytes that are no valid UTF-8 become replacement characters."""
        pieces = self.texts.take(ids.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        bounds = ends[np.concatenate([[0], np.cumsum(lengths)])]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pieces.buffers()[2]])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.large_string())
        return pc.replace_substring_regex(texts, "^ ", "").cast(pa.string())  # the mark before the first word


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model; a worker process builds it once."""
    return PieceEncoder(model)


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Ids of the whole text as ``array<int>``; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(model).encode(texts)
    return encode(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Text of an array of ids; a null array gives the empty text."""
    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return encoder(model).decode(values)
    return decode(ids)


def encode_documents(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (the text's encoding) and ``decoded_text``; columns of these names are replaced.

    ``model`` is the content of a SentencePiece BPE model file with byte fallback,
    which keeps blanks as they are and puts one before the text.  Decoding returns
    the text itself, but for U+2581, which stands for a space in such models.
    Rows are encoded one by one: null and empty texts get no ids and the empty
    text, and an empty table gives an empty result.
    """
    encoded = docs.withColumn("ids", encode_pieces(text, model))
    return encoded.withColumn("decoded_text", decode_pieces("ids", model))
