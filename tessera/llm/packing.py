"""Packing tokenized texts into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters for the packing, and there are no more
lengths than tokens in a sequence.  So this histogram is planned in one place, whatever
the size of the corpus:

1. The configuration linear program asks for numbers of sequences, each a set of lengths,
   that together hold the histogram.  Multiplicative weights solve it: a length that the
   sequences found so far hold too rarely gets dearer, one that they hold too often gets
   cheaper.  A knapsack dynamic program finds the best sequences at these prices.
2. The numbers are rounded to whole ones.  Pieces that then remain go where they fit best.

Pieces are then numbered within their length, by buckets, and look up their places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shingles import batches
from tessera.operators.ranking import with_running_total

ROWS_PER_BUCKET = 1000
ROUNDS = 60
# How far the value of a sequence may lie below the best, and the step of the weights.
NEARLY, RATE = 0.003, 0.05
# Times that the program is solved: for all pieces, then for those that rounding left.
PASSES = 2
Pattern = tuple[int, list[tuple[int, int]]]  # a number of equal sequences; the lengths in each, with their copies
RANK_BITS = 44


# -- tokens -----------------------------------------------------------------------

class WordEncoder:
    """Encodes many texts at once by encoding each distinct word once.

    The tokenizer must split texts at ASCII blanks and into runs of letters, digits and other
    characters, ignore case, and mark the last token of each run.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for runs of letters, which are encoded as one text and told apart by the last token of each."""
        text = " ".join(runs.to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(self.ends[ids]) + 1
        # A letter may become several characters in lower case, and then breaks its run.
        return (ids, np.diff(cuts, prepend=0)) if len(cuts) == len(runs) else self._each(runs)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found = words.flatten().dictionary_encode()
        # Marks after a run of letters, and ASCII capitals in it, don't make another word.
        run = pc.ascii_rtrim(found.dictionary, punctuation)
        run = pc.if_else(pc.string_is_ascii(run), pc.ascii_lower(run), run)
        plain = pc.utf8_is_alpha(run)
        run = pc.if_else(plain, run, found.dictionary).dictionary_encode()
        mark = pc.if_else(plain, pc.replace_substring_regex(found.dictionary, r"^.*[^!-/:-@\[-`{-~]", ""), "").dictionary_encode()
        alone = pc.utf8_is_alpha(run.dictionary).to_numpy(zero_copy_only=False)
        encoded = [self._runs(run.dictionary.filter(pa.array(alone))), self._each(run.dictionary.filter(pa.array(~alone))), self._each(mark.dictionary)]
        ids, sizes = (np.concatenate(x) for x in zip(*encoded))
        # Where the parts of each distinct word, and so of each word, lie among the ids.
        place = np.where(alone, np.cumsum(alone) - 1, alone.sum() + np.cumsum(~alone) - 1)
        parts = np.stack([place[run.indices.to_numpy()], len(place) + mark.indices.to_numpy()], axis=1)[found.indices.to_numpy()].ravel()
        starts, lengths = (np.cumsum(sizes) - sizes)[parts], sizes[parts]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.cumsum(pc.list_value_length(words).to_numpy())
        return ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], np.diff(ends[2 * counts], prepend=0)


@lru_cache(1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def cut_texts(docs: DataFrame, tokenizer: str, end: int, capacity: int = 4096, text: str = "text",
              keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The pieces of all texts: the columns ``keys``, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer`` is the content of a tokenizer file as :class:`WordEncoder` needs it.
    A text's ids are followed by the id ``end``.  If they are more than ``capacity``, they
    are cut into pieces of that length, the last of which may be shorter.  ``piece`` counts
    a text's pieces from 0, ``start`` is the number of its ids before the piece, and ``ids``
    are little-endian unsigned 32-bit numbers.

    Null counts as the empty text, whose only id is the end; repeated rows are separate
    texts.  Other columns are left out.
    """
    kinds = [T.StructField(f"_{i}", docs.schema[key].dataType) for i, key in enumerate(keys)]
    schema = T.StructType(kinds + [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                                   T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches(batch, "_text"):
                ids, counts = _encoder(tokenizer).encode(part["_text"])
                ids = np.insert(ids, np.cumsum(counts), end).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[owner] - start, capacity)
                ends = np.concatenate([[0], np.cumsum(length) * 4])
                data = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [*(part[k.name].take(pa.array(owner)) for k in kinds), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), data.cast(pa.binary())], [f.name for f in schema])

    rows = docs.select(*[F.col(key).alias(f"_{i}") for i, key in enumerate(keys)], F.col(text).alias("_text"))
    return rows.mapInArrow(cut, schema).withColumnsRenamed({f"_{i}": key for i, key in enumerate(keys)})


# -- the plan ---------------------------------------------------------------------

def best_fills(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dearest way to fill each number of tokens with lengths of these prices.

    ``prices`` has an entry for each length from 0 up; lengths that can't be had cost minus
    infinity.  Returns per number of tokens the value, the part of it that is used, and a
    length with which to begin.
    """
    capacity = len(prices) - 1
    falling = np.zeros(capacity + 1)  # values from the whole capacity down
    used, first = np.zeros((2, capacity + 1), np.int64)
    for room in range(1, capacity + 1):
        values = prices[1:room + 1] + falling[capacity - room + 1:]
        best = room - values[::-1].argmax()  # the longest of equals, so that few pieces fill a sequence
        less = falling[capacity - room + 1]
        if values[best - 1] > less:
            falling[capacity - room], used[room], first[room] = values[best - 1], room, best
        else:
            falling[capacity - room], used[room], first[room] = less, used[room - 1], first[room - 1]
    return falling[::-1], used, first


def solve_program(stock: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sequences whose contents add up to about the stock, and the fractional number of each.

    ``stock`` counts the pieces of each length from 0 up.  Returns, per round, a row of
    lengths for each sequence (padded with 0) and how often it is taken.
    """
    capacity = len(stock) - 1
    every, lengths = np.arange(capacity + 1), np.flatnonzero(stock)
    weights, covered, found = lengths / capacity, np.zeros(capacity + 1), []
    for turn in range(1, ROUNDS + 1):
        prices = np.full(capacity + 1, -np.inf)
        prices[lengths] = weights
        values, used, first = best_fills(prices)
        # The best sequence with each length.  Those that are nearly the best of all count.
        begin = lengths[weights + values[capacity - lengths] >= values[capacity] * (1 - NEARLY)]
        room, contents = capacity - begin, [begin]
        while room.any():
            room = used[room]
            contents.append(np.where(room > 0, first[room], 0))
            room = room - contents[-1]
        contents = np.sort(np.stack(contents, axis=1), axis=1)
        # Each is taken in proportion to the scarcest of its lengths.
        place = np.broadcast_to(np.arange(contents.shape[1]), contents.shape)
        starts = np.maximum.accumulate(np.where(np.diff(contents, prepend=-1) != 0, place, 0), axis=1)
        times = np.where(contents > 0, stock[contents] / (place - starts + 1), np.inf).min(axis=1)
        held = np.bincount(contents.ravel(), np.repeat(times, contents.shape[1]), capacity + 1)
        times *= every @ stock / (every @ held)
        covered += np.bincount(contents.ravel(), np.repeat(times, contents.shape[1]), capacity + 1)
        if turn > ROUNDS // 4:  # the first prices are still far off
            found.append((contents, times / (ROUNDS - ROUNDS // 4)))
        weights = lengths / capacity * np.exp(-RATE * np.clip(covered[lengths] / (stock[lengths] * turn) - 1, -1, 2))
    return found


def round_program(found: list[tuple[np.ndarray, np.ndarray]], stock: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Whole numbers of the sequences found, as far as the stock allows, and the stock then left."""
    left, plan, total = stock.copy(), [], 0.0
    for contents, times in found:
        # Rounding the running total keeps the sum of many small numbers.
        sums = total + np.cumsum(times)
        whole = np.diff(np.floor(sums), prepend=np.floor(total)).astype(np.int64)
        total = sums[-1]
        for at in np.flatnonzero(whole):
            lengths, copies = np.unique(contents[at][contents[at] > 0], return_counts=True)
            taken = min(int(whole[at]), int((left[lengths] // copies).min()))
            if taken:
                left[lengths] -= taken * copies
                plan.append((taken, list(zip(lengths.tolist(), copies.tolist()))))
    return plan, left


def best_fit(stock: np.ndarray) -> list[Pattern]:
    """Sequences by putting each piece, longest first, where it leaves the least room; equal sequences go together."""
    capacity = len(stock) - 1
    groups: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(stock)[::-1].tolist():
        left = int(stock[length])
        while left:
            room = length + int(filled[length:].argmax())
            if filled[room]:
                times, contents = groups[room].pop()
                filled[room] = bool(groups[room])
            else:
                room, times, contents = capacity, left, []
            copies = min(room // length, left)
            taken = min(times, left // copies)
            left -= taken * copies
            rest = room - copies * length
            groups[rest].append((taken, [*contents, (length, copies)]))
            filled[rest] = True
            if taken < times and contents:
                groups[room].append((times - taken, contents))
                filled[room] = True
    return [pattern for group in groups for pattern in group]


def plan_sequences(stock: np.ndarray) -> list[Pattern]:
    """Sequences that hold exactly the stock, no more of them than best fit alone would need."""
    plan, left = [], stock
    for _ in range(PASSES):
        if left.any():
            more, left = round_program(solve_program(left), left)
            plan += more
    return min(plan + best_fit(left), best_fit(stock), key=lambda plan: sum(times for times, _ in plan))


# -- places -----------------------------------------------------------------------

def pack_rows(rows: DataFrame, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that take up ``length`` tokens of a sequence.

    The rows of a sequence follow each other without gaps from offset 0, and take up no
    more than ``capacity``.  Rows with a null length or none above 0 get no place (nulls), and a length above
    the capacity is an error.  Input columns named like the added ones are replaced.
    ``rows`` is read several times and should be stored.
    """
    rows = rows.drop("sequence_id", "offset")
    sized = rows.where(F.col(length) > 0)
    sizes = sized.groupBy(F.col(length).cast("long").alias("_length")).agg(F.count("*").alias("_pieces"))
    stock = np.zeros(capacity + 1, np.int64)
    counts = sizes.orderBy("_length").limit(capacity + 1).collect()  # a row for each length
    if counts and counts[-1][0] > capacity:
        raise ValueError(f"a row takes up {counts[-1][0]} tokens, more than the {capacity} of a sequence")
    for size, pieces in counts:
        stock[size] = pieces

    # Per pattern and length: the numbers of the pieces that go there, and where it begins.
    places, numbered, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for times, contents in plan_sequences(stock) if counts else []:
        offset = 0
        for size, copies in contents:
            places.append((size << RANK_BITS | int(numbered[size]), sequences, copies, offset))
            numbered[size] += times * copies
            offset += size * copies
        sequences += times
    table = rows.sparkSession.sparkContext.broadcast(np.array(sorted(places), np.int64).reshape(-1, 4).T)

    schema = T.StructType([*rows.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, copies, offset = table.value
        for part in parts:
            size, number = (part[name].to_numpy() for name in ("_length", "_number"))
            at = np.searchsorted(keys, size << RANK_BITS | number, "right") - 1
            turn = number - (keys[at] & (1 << RANK_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-2], pa.array(first[at] + turn // copies[at]), pa.array(offset[at] + turn % copies[at] * size)],
                schema=pa.schema([*list(part.schema)[:-2], ("sequence_id", pa.int64()), ("offset", pa.int64())]))

    order = F.xxhash64(*[c for c in rows.columns])
    known = rows.sparkSession.createDataFrame([(int(s), int(n)) for s, n in counts], "_length long, _pieces long")
    bucketed = (sized.withColumn("_length", F.col(length).cast("long")).join(F.broadcast(known), "_length")
                .withColumn("_bucket", F.pmod(order, F.ceil(F.col("_pieces") / ROWS_PER_BUCKET))))
    numbered_rows = with_running_total(bucketed, ["_length"], "_bucket", [order, *rows.columns], F.lit(1).cast("long"), "_number")
    placed = numbered_rows.select(*rows.columns, "_length", "_number").mapInArrow(place, schema)
    nowhere = rows.where(F.col(length).isNull() | (F.col(length) <= 0))
    return placed.unionByName(nowhere.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")}))
