"""Finding and removing passages that an earlier document holds already, through a graph of word windows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.text import text_of

TEXTS_AT_ONCE = 1_000
# A task brings the windows of its texts together in lots of this size.
WINDOWS_AT_ONCE = 2_000_000
# Characters of text for each group of window keys; the windows of a group fit into one task.
CHARACTERS_PER_GROUP = 16_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FIELDS = ["first", "second", "third", "fourth"]
PACKED = ", ".join(f"{name} binary" for name in FIELDS)
SPAN = "doc_id long, start long, stop long, source_id long, source_start long"


def pack(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, all first bytes together, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The values that `pack` was given, as int64."""
    size = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size).T).view(np.int64).ravel()


def word_windows(ids: pa.Array, texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, document and first word of each run of `window` words within a text."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    owner = owner[real.to_numpy(zero_copy_only=False)]
    words = flat.filter(real).dictionary_encode()
    spelled = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in spelled), np.uint64, len(spelled))[words.indices.to_numpy()]
    size = max(len(hashes) - window + 1, 0)
    keys = np.zeros(size, np.uint64)
    for i in range(window):
        keys = keys * FACTOR + hashes[i : i + size]
    inside = owner[:size] == owner[window - 1 :]
    place = np.arange(size) - np.searchsorted(owner, owner[:size])
    return keys[inside], ids.to_numpy()[owner[:size][inside]], place[inside]


def sort_windows(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Keys, documents and places in this order, followed by where the first occurrence of each key stands."""
    order = np.argsort(keys)
    keys, docs, places = keys[order], docs[order], places[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    # Most keys occur once; only the others need their occurrences put in order.
    several = np.flatnonzero(~new | ~np.append(new[1:], True)[: len(keys)])
    inner = several[np.lexsort((places[several], docs[several], keys[several]))]
    docs[several], places[several] = docs[inner], places[inner]
    return [keys, docs, places, np.flatnonzero(new)[np.cumsum(new) - 1]]


def _cut(groups: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each group number with its part of the columns, packed; rows are ordered by group."""
    names, starts = np.unique(groups, return_index=True)
    for name, low, high in zip(names.tolist(), starts, np.append(starts[1:], len(groups))):
        # Ordered columns are stored as steps, which are short.
        steps = np.diff(columns[0][low:high], prepend=columns[0].dtype.type(0))
        yield (name, pack(steps), *(pack(c[low:high]) for c in columns[1:]))


def _repeats(docs: np.ndarray, places: np.ndarray, source: np.ndarray, groups: int) -> Iterator[tuple]:
    """Occurrences after that in the first document, with the place of the latter, by groups of documents."""
    later = np.flatnonzero(docs > docs[source])
    group = (docs[later].view(np.uint64) * FACTOR >> np.uint64(33)).astype(np.int64) % groups
    order = np.lexsort((places[later], docs[later], group))
    later = later[order]
    return _cut(group[order], docs[later], places[later], docs[source[later]], places[source[later]])


def _joined(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """The unpacked columns of all rows, one after the other."""
    columns = [[unpack(v) for v in rows[name].to_pylist()] for name in names]
    columns[0] = [np.cumsum(c) for c in columns[0]]
    return [np.concatenate(c or [np.empty(0, np.int64)]) for c in columns]


def repeated_spans(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage of a text that starts in a document with a smaller id as well.

    Every `window` successive words are an edge of a De Bruijn graph, from their
    first words to their last ones. An edge's occurrences meet at its key, and
    those after the first document are repeats. Repeats that follow each other
    both in their document and in the one they are repeated from form a path
    without branches, which becomes one row: doc_id, start and stop (words,
    stop exclusive), source_id and source_start. That a path's edges line up at
    the coordinates in the source confirms a long passage edge by edge; edges
    themselves are told apart by 64-bit keys.

    A text repeats nothing from itself. Missing texts have no words, and
    documents without an id take no part. Rows repeated under one id count once;
    they must have the same text. Other columns are ignored.

    Windows travel as sorted keys, packed for each task and group of keys, and
    of the copies within a lot only the first is sent on. So a passage that very
    many documents share reaches its group once for each lot of texts.
    """
    source = docs.select(F.col(f"`{key}`").cast("long").alias("id"), text_of(f"`{text}`").alias("text"))
    source = source.where("id IS NOT NULL")
    characters = source.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(characters / CHARACTERS_PER_GROUP) or 1

    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, docs, places, first = sort_windows(*(np.concatenate(c) for c in zip(*held)))
        asked = np.flatnonzero(docs <= docs[first])
        group = ((keys[asked] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        open_rows = [(g, False, *packed, None) for g, *packed in _cut(group, keys[asked], docs[asked], places[asked])]
        known = [(g, True, *packed) for g, *packed in _repeats(docs, places, first, groups)]
        columns = [pa.array(c, t) for c, t in zip(zip(*open_rows, *known), [pa.int64(), pa.bool_(), *[pa.binary()] * 4])]
        yield pa.RecordBatch.from_arrays(columns, ["group", "known", *FIELDS])

    def collect(batches):
        held, size = [], 0
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            held.append(word_windows(*batch.columns, window))
            size += len(held[-1][0])
            if size >= WINDOWS_AT_ONCE:
                yield from send(held)
                held, size = [], 0
        if size:
            yield from send(held)

    def compare(rows: pa.Table) -> pa.Table:
        """The repeats found among the windows of one group of keys, beside those already known."""
        keys, docs, places = _joined(rows.filter(pc.invert(rows["known"])), *FIELDS[:3])
        found = list(_repeats(*sort_windows(keys.view(np.uint64), docs, places)[1:], groups))
        columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), *[pa.binary()] * 4])] if found else None
        known = rows.filter(rows["known"]).select(["group", *FIELDS])
        return pa.concat_tables([known, pa.table(columns, known.schema.names)]) if found else known

    def compact(rows: pa.Table) -> pa.Table:
        """Paths of the repeats in one group of documents."""
        columns = _joined(rows, *FIELDS)
        order = np.lexsort((columns[1], columns[0]))
        docs, places, sources, at = (c[order] for c in columns)
        once = np.append(True, (np.diff(docs) != 0) | (np.diff(places) != 0))[: len(docs)]
        docs, places, sources, at = (c[once] for c in (docs, places, sources, at))
        goes_on = (np.diff(docs) == 0) & (np.diff(places) == 1) & (np.diff(sources) == 0) & (np.diff(at) == 1)
        first = np.flatnonzero(np.append(True, ~goes_on))
        last = np.append(first[1:], len(docs)) - 1
        spans = docs[first], places[first], places[last] + window, sources[first], at[first]
        return pa.table([pa.array(s) for s in spans], [f.split()[0] for f in SPAN.split(", ")])

    sent = source.mapInArrow(collect, f"group long, known boolean, {PACKED}")
    repeats = sent.groupBy("group").applyInArrow(compare, f"group long, {PACKED}")
    return repeats.groupBy("group").applyInArrow(compact, SPAN)


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = 13) -> DataFrame:
    """Every document without the words of its repeated passages: doc_id, n_words, n_removed and kept.

    Passages are judged on the texts as given (see `repeated_spans`), not on
    what is left of others. `kept` joins the remaining words with one space.
    Missing texts and documents without an id keep all they have.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = docs.select("doc_id", text_of().cast("binary").alias("utf8")).join(spans, "doc_id", "left")

    def cut(batches):
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            out = []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                size = len(words)
                if gone:
                    stays = np.ones(size, bool)
                    for span in gone:
                        stays[span["start"] : span["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                out.append((size, size - len(words), b" ".join(words)))
            columns = zip(*out) if out else [()] * 3
            made = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary()])]
            made[2] = made[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
