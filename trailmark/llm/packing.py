"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmark.llm.subwords import encode_texts
from trailmark.llm.text import text_of, written

PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("token_bytes", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
PIECE_DDL = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_bytes binary, leftover boolean"
)
ID_BYTES = 4
# Partitions whose last, partly filled sequences are merged by one task.
FAN_IN = 64


class WordIds:
    """Token ids of words by the tokenizers library, as bytes; about `cached_words` of them are kept."""

    def __init__(self, path: str, cached_words: int = 1_000_000):
        self.library, self.cached_words = Tokenizer.from_file(path), cached_words
        self.library.no_truncation()
        self.library.no_padding()
        self.words: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode the words that are new, all in one call; returns the results by word."""
        if len(self.words) > self.cached_words:
            self.words = {}
        new = [w for w in words if w not in self.words]
        if new:
            encoding = self.library.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            ends = ID_BYTES * np.searchsorted(np.array(encoding.word_ids), np.arange(len(new)), side="right")
            self.words.update(zip(new, (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        return self.words


@lru_cache(maxsize=1)
def worker_word_ids(path: str) -> WordIds:
    """One instance serves all tasks of a Python worker."""
    return WordIds(path)


@dataclass
class Window:
    """A sequence that is being filled: its pieces and the number of tokens in them."""

    pieces: list = field(default_factory=list)
    used: int = 0


class Packer:
    """Packs pieces online with a fixed number of open windows.

    A piece goes whole into the open window that it fills best. If it fits
    none, its beginning fills up the fullest window, which is emitted, and the
    rest goes on as a piece of its own. So emitted sequences have no padding,
    and memory holds `open_windows` sequences, however many documents pass.
    """

    def __init__(self, first_id: int, size: int, open_windows: int):
        self.next_id, self.size = first_id, size
        self.windows = [Window() for _ in range(open_windows)]

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> Iterator[tuple]:
        """Place a piece; yields the rows of each sequence that this completes."""
        while ids:
            length = len(ids) // ID_BYTES
            fitting = [w for w in self.windows if w.used + length <= self.size]
            window = max(fitting or self.windows, key=lambda w: w.used)
            taken = min(length, self.size - window.used)
            window.pieces.append((doc_id, start, taken, doc_tokens, window.used, ids[: taken * ID_BYTES]))
            window.used += taken
            start, ids = start + taken, ids[taken * ID_BYTES :]
            if window.used == self.size:
                yield from self._emit(window, False)
                self.windows[self.windows.index(window)] = Window()

    def finish(self) -> Iterator[tuple]:
        """Pack the open windows into each other; the one left over is marked as such."""
        open_windows, self.windows = self.windows, [Window()]
        for window in open_windows:
            for doc_id, start, _, doc_tokens, _, ids in window.pieces:
                yield from self.add(doc_id, start, doc_tokens, ids)
        yield from self._emit(self.windows[0], True)

    def _emit(self, window: Window, leftover: bool) -> Iterator[tuple]:
        for doc_id, start, length, doc_tokens, offset, ids in window.pieces:
            yield doc_id, start, length, doc_tokens, self.next_id, offset, ids, leftover
        self.next_id += 1


def _batches(rows: Iterator[tuple], size: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a bounded number of rows."""
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), PIECE)], schema=PIECE)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), PIECE)], schema=PIECE)


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    size: int = 4096,
    open_windows: int = 16,
) -> DataFrame:
    """The pieces of all documents, packed into sequences of `size` tokens.

    A document's tokens are the ids of its whole text followed by `end_id`, so
    an empty or missing text has one. Returns one row per piece: doc_id, start
    (the document's tokens before it), length, doc_tokens, sequence_id, offset
    in the sequence and token_bytes (little-endian unsigned 32-bit ids). Each
    partition leaves one partly filled sequence; these are packed again, a
    bounded number to a task, until a single one is left in the whole corpus.
    Repeated rows are packed as often as they occur.
    """

    def pack_texts(batches):
        encoder = worker_word_ids(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 32, size, open_windows)

        def rows():
            for batch in batches:
                doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for doc_id, words in zip(doc_ids, encode_texts(encoder, texts)):
                    ids = b"".join(words) + end
                    yield from packer.add(doc_id, 0, len(ids) // ID_BYTES, ids)
            yield from packer.finish()

        yield from _batches(rows())

    def merge(round_number):
        def pack_again(group, pieces):
            packer = Packer(round_number << 56 | group[0].as_py() << 32, size, open_windows)

            def rows():
                for row in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
                    yield from packer.add(row["doc_id"], row["start"], row["doc_tokens"], row["token_bytes"])
                yield from packer.finish()

            return pa.Table.from_batches(_batches(rows()), schema=PIECE)

        return pack_again

    texts = docs.select("doc_id", text_of().cast("binary").alias("utf8"))
    packed = written(spark, texts.mapInArrow(pack_texts, PIECE_DDL), "packed")
    done = packed.where("NOT leftover")
    round_number = 0
    while True:
        left = packed.where("leftover")
        group = F.shiftright("sequence_id", 32).bitwiseAND(0xFFFFFF)
        tasks = left.agg(F.countDistinct("sequence_id"), F.max(group)).first()
        if tasks[0] <= 1:
            return done.union(left).drop("leftover")
        round_number += 1
        merged = left.groupBy((group / FAN_IN).cast("long").alias("group")).applyInArrow(merge(round_number), PIECE_DDL)
        packed = written(spark, merged, "packed-leftovers")
        done = done.union(packed.where("NOT leftover"))
