"""Ranked search for words over a corpus: an inverted index in shards, and block-max MaxScore over it."""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark.llm.text import text_of

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TEXTS_AT_ONCE = 1_000
# A shard is closed once it holds this many postings (a term in a document), which take some 100 MB to sort.
POSTINGS_PER_SHARD = 4_000_000
BLOCK_POSTINGS = 128
# Queries are answered in blocks of about this many characters, as their terms are sent to all tasks.
QUERY_CHARACTERS = 4_000_000
# What is known of a block of postings without decompressing it. `end` is where its bytes end.
BLOCK = np.dtype([("last", "<u4"), ("end", "<u4"), ("most", "<u4"), ("shortest", "<u4")])
# The term under which a shard lists its documents; no text holds an empty term.
DOCUMENTS = ""
INDEX = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.string()),
        ("documents", pa.int64()),
        ("occurrences", pa.int64()),
        ("blocks", pa.binary()),
        ("postings", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
    ]
)


def term_codes(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct terms, every occurrence as a position in these, and the text that each occurrence is in."""
    spaced = pa.array([t.translate(TERM_BYTES) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    parts = pc.ascii_split_whitespace(spaced.cast(pa.string()))
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    terms = flat.filter(real).dictionary_encode()
    return terms.dictionary.to_pylist(), terms.indices.to_numpy(), owner[real.to_numpy(zero_copy_only=False)]


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2^32 as bytes of seven bits each, lowest first, and where the bytes of each number end."""
    sizes = 1 + sum((values >= 1 << 7 * i).astype(np.int64) for i in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(5):
        longer = sizes > i
        more = (sizes[longer] > i + 1).astype(np.int64) << 7
        out[ends[longer] - sizes[longer] + i] = (values[longer] >> 7 * i & 127) | more
    return out, ends


def unpack_numbers(packed: np.ndarray) -> np.ndarray:
    """The numbers that `pack_numbers` made these bytes from."""
    ends = np.flatnonzero(packed < 128)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(packed)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


def _slices(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value for each end, in a single array."""
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


class _Shard:
    """Collects the postings of documents and turns them into rows of the index."""

    def __init__(self):
        self.terms: dict[str, int] = {}
        self.postings: list[np.ndarray] = []
        self.ids: list[int | None] = []
        self.lengths: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: pa.Array, texts: pa.Array) -> None:
        terms, codes, owner = term_codes(texts)
        lengths = np.bincount(owner, minlength=len(texts))
        pairs, times = np.unique(codes.astype(np.int64) * len(texts) + owner, return_counts=True)
        numbers = np.fromiter((self.terms.setdefault(t, len(self.terms)) for t in terms), np.int64, len(terms))
        # Documents without a term are not part of the index.
        place = len(self.ids) + np.cumsum(lengths > 0) - 1
        self.postings.append(np.stack([numbers[pairs // len(texts)], place[pairs % len(texts)], times]).astype(np.int32))
        self.ids += ids.filter(pa.array(lengths > 0)).to_pylist()
        self.lengths.append(lengths[lengths > 0])
        self.size += len(pairs)

    def rows(self, number: int) -> pa.RecordBatch:
        term, doc, times = np.hstack(self.postings)
        order = np.argsort(term, kind="stable")
        term, doc, times = term[order], doc[order].astype(np.int64), times[order].astype(np.int64)
        lengths = np.concatenate(self.lengths)
        counts = np.bincount(term, minlength=len(self.terms))
        starts = np.cumsum(counts) - counts
        before = np.append(-1, doc[:-1])
        before[starts] = -1
        data, ends = pack_numbers(np.stack([doc - before, times], 1).ravel())
        ends = ends[1::2]
        list_ends = ends[starts + counts - 1]
        first = np.flatnonzero((np.arange(len(doc)) - starts[term]) % BLOCK_POSTINGS == 0)
        last = np.append(first[1:], len(doc)) - 1
        blocks = np.empty(len(first), BLOCK)
        blocks["last"] = doc[last]
        blocks["end"] = ends[last] - np.append(0, list_ends)[term[first]]
        blocks["most"] = np.maximum.reduceat(times, first)
        blocks["shortest"] = np.minimum.reduceat(lengths[doc], first)
        block_ends = np.cumsum(-(-counts // BLOCK_POSTINGS)) * BLOCK.itemsize
        nothing = pa.nulls(len(counts), INDEX.field("doc_ids").type), pa.nulls(len(counts), INDEX.field("lengths").type)
        lists = [
            pa.array(np.full(len(counts), number)), pa.array(list(self.terms)), pa.array(counts),
            pa.array(np.add.reduceat(times, starts)), _slices(blocks, block_ends), _slices(data, list_ends), *nothing,
        ]
        own = [[number], [DOCUMENTS], [len(self.ids)], [int(lengths.sum())], [None], [None], [self.ids], [lengths]]
        columns = [pa.concat_arrays([pa.array(o, f.type), c]) for o, c, f in zip(own, lists, INDEX)]
        return pa.RecordBatch.from_arrays(columns, schema=INDEX)


def build_index(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shard_postings: int = POSTINGS_PER_SHARD
) -> DataFrame:
    """An inverted index of whole texts, to be stored as a table and searched any number of times.

    Each task turns its documents into shards of bounded size, so building it
    shuffles nothing. A shard has a row for each of its terms, with its postings
    in compressed blocks, and one that lists its documents. A block notes its
    highest count of the term and its shortest document, from which a bound on
    any score follows whatever else is added to the corpus.

    Missing texts and texts without a term are left out. Each repeated row is a
    document of its own. Other columns are ignored.
    """

    def run(batches):
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            shard.add(*batch.columns)
            if shard.size >= shard_postings:
                yield shard.rows(number)
                number, shard = number + 1, _Shard()
        if shard.size:
            yield shard.rows(number)

    source = docs.select(F.col(f"`{key}`").cast("long").alias("id"), text_of(f"`{text}`").alias("text"))
    return source.mapInArrow(
        run,
        "shard long, term string, documents long, occurrences long, blocks binary, postings binary,"
        " doc_ids array<long>, lengths array<int>",
    )


class Ranking:
    """How much an occurrence of a term adds to the score of a document, in whole numbers."""

    def __init__(self, documents: int, words: int):
        self.documents, self.words = documents, words

    def weight(self, holding: int) -> int:
        """The weight of a term that `holding` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def length(self, terms: np.ndarray) -> np.ndarray:
        """A document's length against the average one, which is 100; a quarter of it counts."""
        return 100 - 25 + 25 * terms.astype(np.int64) * self.documents // self.words

    @staticmethod
    def share(times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What `times` occurrences are worth; grows with them and falls with the document's length."""
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 12 * length)


class PostingList:
    """A term's postings in one shard, decompressed as far as they are asked for."""

    def __init__(self, blocks: bytes, postings: bytes, weight: int, ranking: Ranking, lengths: np.ndarray):
        self.blocks, self.postings = np.frombuffer(blocks, BLOCK), np.frombuffer(postings, np.uint8)
        self.weight, self.ranking, self.lengths = weight, ranking, lengths
        self.last = self.blocks["last"].astype(np.int64)
        # The most that a document of each block can get; a last entry stands for documents behind all blocks.
        bounds = weight * ranking.share(self.blocks["most"], ranking.length(self.blocks["shortest"]))
        self.bounds = np.append(bounds, 0)
        self.bound = int(bounds.max())

    def read(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the numbered blocks, and what the term adds to their scores."""
        ends = self.blocks["end"].astype(np.int64)
        starts = np.append(0, ends[:-1])
        if len(numbers) == len(ends):
            packed = self.postings
        else:
            packed = np.concatenate([self.postings[starts[n] : ends[n]] for n in numbers])
        gaps, times = unpack_numbers(packed).reshape(-1, 2).T
        docs = np.cumsum(gaps)
        # All blocks but a list's last are full, so each begins at a multiple of their size.
        at = np.arange(0, len(docs), BLOCK_POSTINGS)
        shift = np.append(-1, self.last[:-1])[numbers] - (docs[at] - gaps[at])
        docs += np.repeat(shift, np.diff(np.append(at, len(docs))))
        return docs, self.weight * self.ranking.share(times, self.lengths[docs])

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.read(np.arange(len(self.blocks)))


def best_documents(lists: list[tuple[int, PostingList]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among its k best for the given terms (with their repeats), and their scores.

    Lists are read whole, the most valuable first, until those left could not
    lift a document to the k-th best score by themselves. From then on, only
    blocks are read in which a document found so far could still get there.
    """
    lists = sorted(lists, key=lambda entry: entry[0] * entry[1].bound, reverse=True)
    # The most that all lists from the i-th on can add together.
    rest = np.append(np.cumsum([n * entry.bound for n, entry in lists[::-1]])[::-1], 0).astype(np.int64)
    scores, least = np.zeros(size, np.int64), 1

    def kth(values: np.ndarray) -> int:
        return max(least, int(np.partition(values, -k)[-k])) if len(values) >= k else least

    essential = 0
    while essential < len(lists) and rest[essential] >= least:
        repeats, entry = lists[essential]
        docs, gains = entry.whole
        scores[docs] += repeats * gains
        least = kth(scores[docs])
        essential += 1
    found = np.flatnonzero((scores > 0) & (scores + rest[essential] >= least))
    for i, (repeats, entry) in enumerate(lists[essential:], essential + 1):
        block = np.searchsorted(entry.last, found)
        reach = scores[found] + repeats * entry.bounds[block] + rest[i]
        found, block = found[reach >= least], block[reach >= least]
        needed = np.unique(block[block < len(entry.last)])
        if len(needed):
            docs, gains = entry.read(needed)
            scores[docs] += repeats * gains
            least = kth(scores[found])
    found = found[scores[found] >= least]
    return found, scores[found]


def search(
    spark: SparkSession, index: DataFrame, queries: DataFrame, k: int = 20, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The k highest-scoring documents of an index for each query text: key, rank, doc_id and score.

    Of equal scores the smaller doc_id comes first, a missing one last. Terms
    repeated in a query count as often. Only documents with a score above 0 are
    returned, so a query without text or known terms has no rows. Equal query
    rows count as one; different texts under one key are ranked separately.

    Queries are answered in blocks of bounded size, each in one pass over the
    posting lists of its terms. Each shard is searched by one task, and the
    shards' best documents are then ranked together.
    """
    asked = queries.select(F.col(f"`{key}`").alias("key"), text_of(f"`{text}`").alias("text")).distinct()
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(characters / QUERY_CHARACTERS))
    number = F.pmod(F.xxhash64("key", "text"), F.lit(blocks))
    results = None
    for block in range(blocks):
        found = _search_block(spark, index, asked.where(number == block).toArrow(), k)
        found = found.withColumn("block", F.lit(block))
        results = found if results is None else results.unionByName(found)
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("key").alias(key), "rank", "doc_id", "score")


def _search_block(spark: SparkSession, index: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best documents of every shard for a few queries: query (its number), key, doc_id and score."""
    keys = asked["key"].combine_chunks()
    terms, codes, owner = term_codes(asked["text"].combine_chunks())
    wanted = spark.createDataFrame([(t,) for t in [DOCUMENTS, *terms]], "term string")
    lists = index.join(F.broadcast(wanted), "term", "left_semi")
    totals = {r.term: r for r in lists.groupBy("term").agg(F.sum("documents").alias("n"), F.sum("occurrences").alias("words")).collect()}
    corpus = totals.pop(DOCUMENTS, None)
    ranking = Ranking(corpus.n, corpus.words) if corpus else None
    weights = {t: ranking.weight(r.n) for t, r in totals.items()}
    asked_terms = [Counter() for _ in range(len(keys))]
    for code, query in zip(codes.tolist(), owner.tolist()):
        asked_terms[query][terms[code]] += 1

    def run(shard: pa.Table) -> pa.Table:
        rows = {r["term"]: r for r in shard.select(["term", "blocks", "postings", "doc_ids", "lengths"]).to_pylist()}
        own = rows.pop(DOCUMENTS)
        ids = np.array([np.iinfo(np.int64).max if i is None else i for i in own["doc_ids"]], np.int64)
        missing = np.array([i is None for i in own["doc_ids"]])
        lengths = ranking.length(np.array(own["lengths"]))
        lists = {
            t: PostingList(r["blocks"], r["postings"], weights[t], ranking, lengths) for t, r in rows.items() if weights[t]
        }
        out = []
        for query, counted in enumerate(asked_terms):
            docs, scores = best_documents([(n, lists[t]) for t, n in counted.items() if t in lists], len(ids), k)
            order = np.lexsort((ids[docs], -scores))[:k]
            docs = docs[order]
            names = pa.array(ids[docs], mask=missing[docs])
            out.append((np.full(len(docs), query), keys.take(pa.array(np.full(len(docs), query))), names, scores[order]))
        columns = [pa.concat_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in column]) for column in zip(*out)]
        return pa.table(columns, names=["query", "key", "doc_id", "score"])

    kind = spark.createDataFrame(asked.slice(0, 0)).schema["key"].dataType.simpleString()
    schema = f"query long, key {kind}, doc_id long, score long"
    if not corpus or not len(keys):
        return spark.createDataFrame([], schema)
    return lists.groupBy("shard").applyInArrow(run, schema)
