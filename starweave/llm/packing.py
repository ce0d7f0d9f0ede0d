"""Packing of tokenized documents into sequences of fixed length.

The packing is a cutting-stock problem. Documents longer than a sequence are cut
at whole sequences; the rests are counted by length. Column generation solves
the linear program over patterns (how many rests of each length class share a
sequence): a knapsack over the dual prices finds the next pattern until none can
improve the packing by more than a set gap. Each pattern is used a whole number
of times, rounded down; the few rests left over fill further sequences by exact
subset sums. Documents are ranked within their class, and a document's rank
tells its sequence. The solver sees only the length histogram, which has at most
one row per possible length however many documents there are.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.arrays import EncodedWords, by_size, offsets
from starweave.llm.ranking import rank_within
from starweave.workspace import fresh_dir

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Ids of a ``tokenizers`` file whose words never span white space, computed once per word.

    Words of Latin letters, digits and signs are lower-cased and split here, which
    is much faster than the library's own steps; their parts then go through the
    library's merge model, those of many words in one call. All other words go through
    the whole library, also those with control characters or with letters that are no
    longer simple in lower case.
    """

    FIRST_SIMPLE, LAST_SIMPLE = "!", "ɏ"
    #: Bytes that the table of words may take before it is emptied, and those of an entry besides its text.
    MOST_HELD, ENTRY = 40_000_000, 170

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.whole = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        byte_level = self.whole.pre_tokenizer[1]
        self.visible = {c: byte_level.pre_tokenize_str(chr(c))[0][0]
                        for c in range(ord(self.FIRST_SIMPLE), ord(self.LAST_SIMPLE) + 1)} | {ord(" "): " "}
        # The model marks the last id of each part by a suffix of its text.
        vocabulary, suffix = self.whole.get_vocab(), self.whole.model.end_of_word_suffix
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for text, i in vocabulary.items() if text.endswith(suffix)]] = True
        # The file's own split pattern, with white space spelled out; a space separates words.
        self.split = regex.compile(
            r" |'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\t-\r \x85\xa0\p{L}\p{N}]+").findall
        self.simple = regex.compile(f"[{self.FIRST_SIMPLE}-{self.LAST_SIMPLE}]+").fullmatch
        self.words = EncodedWords(self._encoded, self.MOST_HELD // self.ENTRY)
        self.forget()

    def forget(self) -> None:
        """Free the words met so far."""
        self.words.known, self.held = {}, 0

    def _merged(self, words: list[str]) -> list[bytes]:
        """Ids of simple words in lower case, all by one call of the merge model."""
        parts = self.split(" ".join([*words, ""]))
        text = " ".join(parts).translate(self.visible)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.append(0, np.flatnonzero(self.is_last[ids]) + 1)
        if len(ends) != len(parts) - len(words) + 1:
            raise ValueError("the tokenizer's merge model does not end each part with its suffix")
        spaces = np.array([i for i, part in enumerate(parts) if part == " "], np.int64)
        data, to = ids.tobytes(), (4 * ends[spaces - np.arange(len(words))]).tolist()
        return [data[i:j] for i, j in zip([0, *to], to)]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        self.held += self.ENTRY * len(words) + 3 * sum(map(len, words))
        if not words:
            return []
        lower = b" ".join(words).decode().lower().split(" ")
        rest = [i for i, text in enumerate(lower) if "<|" in text or not self.simple(text)]
        for i in rest:
            lower[i] = ""
        out = self._merged(lower)
        texts = [words[i].decode() for i in rest]
        for i, e in zip(rest, self.whole.encode_batch_fast(texts, add_special_tokens=False)):
            out[i] = struct.pack(f"<{len(e.ids)}I", *e.ids)
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        split = [t.split() for t in texts]
        if self.held > self.MOST_HELD:
            self._keep(set().union(*split))
        return self.words.join(split)

    def _keep(self, words: set[bytes]) -> None:
        """Free all words but these, most of which are frequent: they were met before and are needed now."""
        known = self.words.known
        self.words.known = {w: known[w] for w in words if w in known}
        self.held = self.ENTRY * len(self.words.known) + 3 * sum(map(len, self.words.known))


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int) -> DataFrame:
    """Tokenize each document, append ``end_id`` and cut it at every ``size`` ids.

    One row per piece: doc_id, start, length, ids_crc32 (of the piece's ids) and doc_tokens.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        ids = [i + end for i in _tokenizer(name).encode(texts)]
        rows = [(d, s // 4, min(size, (len(i) - s) // 4), zlib.crc32(i[s:s + 4 * size]), len(i) // 4)
                for d, i in zip(batch.column("doc_id").to_pylist(), ids) for s in range(0, len(i), 4 * size)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*rows)], [f.split()[0] for f in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(
        by_size("text", work, 2_000_000, lambda: _tokenizer(name).forget()), PIECES)


def _fill(lengths: list[int], room: int) -> list[int]:
    """Places in ``lengths`` whose sum is the largest that fits into ``room``."""
    reach, before, mask = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        before.append(reach)
        reach |= (reach << length) & mask
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, []
    for i in range(len(before) - 1, -1, -1):
        if not before[i] >> total & 1:
            taken.append(i)
            total -= lengths[i]
    return taken


def _enter(inverse: np.ndarray, out: int, change: np.ndarray) -> None:
    """Update the inverse of the pattern matrix after column ``out`` took a new pattern."""
    row = inverse[out] / change[out]
    inverse -= np.outer(change, row)
    inverse[out] = row


def _start_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A first solution: patterns filled greedily, each using up one length class.

    Gives the patterns as columns, the inverse of that matrix and the uses of each.
    """
    left = counts.astype(float)
    patterns, uses = np.diag(room // sizes).astype(float), np.zeros(len(sizes))
    inverse = np.diag(1 / np.diag(patterns))
    while len(open_ := np.flatnonzero(left)[::-1]):
        pattern = np.zeros(len(sizes))
        pattern[open_[0]] = 1
        pattern[open_[1:][_fill(sizes[open_[1:]].tolist(), room - int(sizes[open_[0]]))]] = 1
        used = np.flatnonzero(pattern)
        last = used[left[used].argmin()]
        _enter(inverse, last, (inverse * pattern).sum(1))
        patterns[:, last], uses[last] = pattern, left[last]
        left[used] -= uses[last]
    return patterns, inverse, uses


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price, by dynamic programming over the room it takes."""
    best, pick = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes[0]), room + 1):
        fits = np.searchsorted(sizes, r, "right")
        value = best[r - sizes[:fits]] + prices[:fits]
        k = int(value.argmax())
        best[r], pick[r] = (value[k], k) if value[k] > best[r - 1] + 1e-12 else (best[r - 1], -1)
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if pick[r] < 0:
            r -= 1
        else:
            pattern[pick[r]] += 1
            r -= int(sizes[pick[r]])
    return float(best[room]), pattern


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 0.001,
                   rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, covering ``counts`` in few sequences.

    ``sizes`` rises. Column generation with a revised simplex step per round; it
    ends when the dual bound proves the solution within ``gap`` of the optimum or
    within one sequence, or after ``rounds`` with the best solution so far.
    """
    patterns, inverse, uses = _start_patterns(sizes, counts, room)
    for _ in range(rounds if len(sizes) else 0):
        worth, column = _best_pattern(inverse.sum(0), sizes, room)
        bound = max(uses.sum() / max(worth, 1.0), sizes @ counts / room)
        if worth <= 1 + 1e-9 or uses.sum() - bound <= max(1, gap * bound):
            break
        change = (inverse * column).sum(1)
        ratio = np.full(len(uses), np.inf)
        np.divide(uses, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out], patterns[:, out] = step, column
        _enter(inverse, out, change)
    return patterns, uses


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, size: int, grid: int = 8) -> dict[str, np.ndarray]:
    """Sequences for pieces counted by exact length.

    Pieces of a length class (a step of ``grid``) are ranked by length. The plan
    is a list of slots sorted by class and rank: from rank ``rank`` on, each run
    of ``each`` pieces goes to the next sequence after ``sequence``, at places
    from ``place`` on.
    """
    classes = -(-lengths // grid)
    sizes, where = np.unique(classes, return_inverse=True)
    total = np.bincount(where, weights=counts).astype(np.int64)
    used, sequences, slots = np.zeros(len(sizes), np.int64), 0, []
    patterns, uses = solve_patterns(sizes, total, size // grid)
    for pattern, times in zip(patterns.T.astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)):
        held = np.flatnonzero(pattern)
        if len(held):
            times = min(times, int(((total - used)[held] // pattern[held]).min()))
        if times > 0:
            for place, c in zip(offsets(pattern[held]), held):
                slots.append((sizes[c], used[c], pattern[c], sequences, place))
                used[c] += times * pattern[c]
            sequences += times
    left = []  # exact length, class and rank of what the rounded patterns leave, longest first
    for c in range(len(sizes)):
        ranked = np.repeat(lengths[where == c], np.maximum(np.diff(np.maximum(
            offsets(counts[where == c]), used[c])), 0))
        left += [(int(n), int(sizes[c]), int(used[c]) + i) for i, n in enumerate(ranked)]
    left.sort(reverse=True)
    while left:
        first = left.pop(0)
        taken = _fill([n for n, _, _ in left], size - first[0])
        for place, (_, c, rank) in enumerate([first, *(left[i] for i in taken)]):
            slots.append((c, rank, 1, sequences, place))
        for i in taken:  # from the last to the first
            left.pop(i)
        sequences += 1
    slots.sort()
    names = ("class", "rank", "each", "sequence", "place")
    return dict(zip(names, np.array(slots, np.int64).reshape(-1, 5).T))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, size: int = 2048,
                   grid: int = 8) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` ids with little padding.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts
    as empty and gives the end id alone; repeated rows are packed each. Returns
    one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id
    and offset. The pieces are stored once in the shared folder, so texts are
    tokenized only once.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    tokenized_pieces(docs, tokenizer_file, end_id, size).write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = pieces.groupBy("length").count().toPandas().sort_values("length")  # at most ``size`` rows
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    plan = plan_sequences(lengths, counts, size, grid)
    classes = -(-lengths // grid)
    first = offsets(counts)[:-1]
    shift = first - first[np.searchsorted(classes, classes)]  # rank in the class of a length's first piece
    keys = (plan["class"] << 44) + plan["rank"]
    ranked = rank_within(pieces, "length", "rank")
    schema = f"{PIECES}, sequence_id long, place long"

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            rank = rank + shift[np.searchsorted(lengths, length)]
            slot = np.searchsorted(keys, (-(-length // grid) << 44) + rank, "right") - 1
            sequence, at = np.divmod(rank - plan["rank"][slot], plan["each"][slot])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan["sequence"][slot] + sequence), pa.array(plan["place"][slot] + at)],
                [*batch.schema.names[:-1], "sequence_id", "place"])

    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.mapInArrow(place, schema).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
