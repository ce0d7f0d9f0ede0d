"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Words are the stretches between spaces; no vocabulary piece crosses from a
character to a following space, so words merge independently. All distinct
words of a batch lie side by side in one flat symbol array. Each round finds the
best-scored adjacent pair of every word (segmented minimum of the pair ranks),
merges it in all words at once and compacts the array, until no word has a
mergeable pair. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from starweave.llm.arrays import EncodedWords, by_size, offsets

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback and identity normalization.

    The model file only supplies the vocabulary: pieces, scores and kinds.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bos, self.eos = model.bos_id(), model.eos_id()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("the vocabulary has pieces that cross words")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in special:
            self.bytes[i] = bytes([int(pieces[i][3:5], 16)]) if model.is_byte(i) else b""
        if model.unk_id() >= 0:
            self.bytes[model.unk_id()] = " ⁇ ".encode()
        # By code point: the piece of a single character, or a negative mark that keeps the character.
        self.first = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        self._build_pairs(size)
        self.words = EncodedWords(self._encoded)

    def _build_pairs(self, size: int) -> None:
        """Hash table from a pair of adjacent pieces to the piece that joins them."""
        pairs = [(self.ids[p[:k]], self.ids[p[k:]], i) for p, i in self.ids.items()
                 for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids]
        left, right, joined = np.array(pairs, np.int64).reshape(-1, 3).T
        # A merge whose result could at once take part in an equal or better one must not run
        # ahead of it: such pieces are merged only at the leftmost place of a round.
        self.ahead = np.ones(size, bool)
        for side in (left, right):
            self.ahead[side[self.rank[joined] <= self.rank[side]]] = False
        keys = left * size + right
        order = np.argsort(keys)
        self.size, keys, joined = size, keys[order], joined[order]
        self.bits = int(np.ceil(np.log2(len(keys) + 1))) + 2
        self.slots = np.full((1 << self.bits) + 64, -1, np.int64)
        self.joined = np.zeros(len(self.slots), np.int32)
        rest, step = np.arange(len(keys)), 0
        while len(rest):  # each pair takes the first free slot at or after its hash
            at = self._slot(keys[rest]) + step
            free = self.slots[at] < 0
            first = np.zeros(len(rest), bool)
            first[np.unique(at, return_index=True)[1]] = True
            take = free & first
            self.slots[at[take]], self.joined[at[take]] = keys[rest[take]], joined[rest[take]]
            rest, step = rest[~take], step + 1
        self.probes = step

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that joins each pair, or -1."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        at, out = self._slot(keys), np.full(len(keys), -1, np.int32)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            found = self.slots[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.joined[at[hit]]
            go = ~hit & (found >= 0)
            if not go.any():
                break
            open_, at = open_[go], at[go] + 1
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each word.

        ``words`` use the space symbol and hold a space only at their start.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbols, word = self._merge(self.first[points], word)
        outside = np.flatnonzero(symbols < 0)
        raw = [self.byte_ids[list(chr(-1 - s).encode())] for s in symbols[outside].tolist()]
        repeat = np.ones(len(symbols), np.int64)
        repeat[outside] = [len(r) for r in raw]
        ids = np.repeat(symbols, repeat)
        if len(outside):
            ids[np.repeat(symbols < 0, repeat)] = np.concatenate(raw)
        return ids, np.bincount(word, weights=repeat, minlength=len(words)).astype(np.int64)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over flat symbols; ``word`` rises and tells the word of each symbol."""
        done_symbols, done_word = [], []
        joined = self.join(symbols[:-1], symbols[1:]) if len(symbols) > 1 else np.zeros(0, np.int32)
        joined[word[1:] != word[:-1]] = -1
        joined = np.append(joined, np.int32(-1))[: len(symbols)]
        while len(symbols):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank = np.where(joined >= 0, self.rank[joined], NO_MERGE)
            best = np.minimum.reduceat(rank, start)
            length = np.diff(np.append(start, len(symbols)))
            active = np.repeat(best != NO_MERGE, length)
            if not active.all():  # words without a mergeable pair leave the rounds
                done_symbols.append(symbols[~active])
                done_word.append(word[~active])
                symbols, word, joined, rank = (x[active] for x in (symbols, word, joined, rank))
                length, best = length[best != NO_MERGE], best[best != NO_MERGE]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            leftmost = np.append(True, word[at[1:]] != word[at[:-1]])
            # Of overlapping places in a run, every second one counts from the left.
            run = np.append(True, at[1:] != at[:-1] + 1)
            place = np.arange(len(at))
            odd = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 1
            sure = np.minimum.reduceat(self.ahead[joined[at]], np.flatnonzero(leftmost))
            at = at[leftmost | (np.repeat(sure, np.diff(np.append(np.flatnonzero(leftmost), len(at)))) & ~odd)]
            symbols[at] = joined[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            new = np.cumsum(keep)[at] - 1
            joined[at] = joined[at + 1]
            symbols, word, joined = symbols[keep], word[keep], joined[keep]
            for left in (new, new[new > 0] - 1):  # pairs that hold a new symbol
                left = left[left + 1 < len(symbols)]
                same = word[left] == word[left + 1]
                joined[left] = np.where(same, self.join(symbols[left], symbols[left + 1]), -1)
            joined[-1] = -1
        symbols, word = np.concatenate([*done_symbols, symbols]), np.concatenate([*done_word, word])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        words = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        begin, end = np.array([self.bos], "<u4").tobytes(), np.array([self.eos], "<u4").tobytes()
        return [np.frombuffer(begin + body + end, "<u4") for body in self.words.join(words)]

    def _encoded(self, words: list[str]) -> list[bytes]:
        ids, sizes = self.encode_words(words)
        flat, edges = ids.astype("<u4").tobytes(), (4 * offsets(sizes)).tolist()
        return [flat[i:j] for i, j in zip(edges, edges[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the space that encoding puts in front is taken away."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "each-byte")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(name: str) -> PieceCodec:
    return PieceCodec(SparkFiles.get(name) if not os.path.isabs(name) else name)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and give digests of both.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id,
    n_tokens, ids_sha256 and decoded_sha256, one row per input row. A null text
    counts as empty and gives the begin and end ids only.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(name)
        ids = codec.encode([t or "" for t in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(i) for i in ids], pa.int64()),
            pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string()),
            pa.array([hashlib.sha256(codec.decode(i).encode()).hexdigest() for i in ids], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        by_size("text", work, after=lambda: _codec(name).words.known.clear()), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encode_and_decode(spark.read.parquet(f"{base_dir}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
