"""How probable a text is under a word-pair model kept in log-frequency Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm.repeated_passages import pack, unpack
from trailmark.llm.text import text_of, written

# The end of a text is a token of its own, written as the empty word. It also stands before the first word.
END = b""
# Pair counts are kept in steps of this factor.
STEP = math.sqrt(2)
# Share of the pairs in the probability of a word; the rest is the word's own frequency.
# Chosen on held-out texts that share no passage with others; 0.2 and 0.4 do about as well.
PAIR_SHARE = 0.3
BITS_PER_ENTRY = 12
PROBES = 3
# Texts are kept and scored in lots of about this many bytes.
LOT_BYTES = 12_000_000
# Characters of text for each group of words and pairs; the counts of a group fit into one task.
CHARACTERS_PER_GROUP = 16_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit keys so that any of their bits can be used as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@dataclass
class Tokens:
    """The tokens of a lot of texts.

    `words` and `pairs` are the sorted keys of all different words and pairs of
    neighbouring tokens. `word`, `before` and `pair` give, for every token, the
    places of its word, of the word before it and of their pair. `sizes` has the
    number of tokens of each text.
    """

    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    sizes: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Words of each text with A-Z lower-cased, followed by the end."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    text_of_token = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    sizes = np.bincount(text_of_token[real.to_numpy(zero_copy_only=False)], minlength=len(texts)) + 1
    encoded = flat.filter(real).dictionary_encode()
    spelled = [*encoded.dictionary.cast(pa.binary()).to_pylist(), END]
    words, place = np.unique(np.fromiter((xxhash.xxh64_intdigest(w) for w in spelled), np.uint64, len(spelled)), return_inverse=True)
    word = np.full(sizes.sum(), place[-1])
    inside = np.ones(len(word), bool)
    inside[np.cumsum(sizes) - 1] = False
    word[inside] = place[encoded.indices.to_numpy()]
    # The token before the first one of a text is the end of the text before it.
    before = np.append(place[-1], word[:-1])
    pairs, pair = np.unique(_mix(words[before] * np.uint64(3) + np.uint64(1)) + words[word], return_inverse=True)
    return Tokens(words, pairs, word, before, pair, sizes)


class FrequencyFilter:
    """A Bloom filter from which the approximate count of a key is read by repeated probes.

    A key is inserted once for each level up to that of its count, together with
    the level's number. Its level is found by asking for 1, 2, 3 and so on until
    the answer is no. Keys are never placed too low; a false answer can place
    them too high.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = np.zeros(len(keys), np.int64)
        levels[counts > 0] = np.floor(np.log(counts[counts > 0]) / math.log(STEP) + 1e-9) + 1
        self.bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY + 64, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(keys[levels >= level], level):
                self.bits[place] = True

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        first = _mix(keys ^ _mix(np.array([level + 7], np.uint64)))
        step = _mix(first) | np.uint64(1)
        for i in range(PROBES):
            yield (first + np.uint64(i) * step) % np.uint64(len(self.bits))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 for keys that are not in the filter."""
        out = np.zeros(len(keys), np.int64)
        left, level = np.arange(len(keys)), 0
        while len(left):
            level += 1
            hit = np.ones(len(left), bool)
            for place in self._places(keys[left], level):
                hit &= self.bits[place]
            left = left[hit]
            out[left] = level
        return out


def _count(levels: np.ndarray) -> np.ndarray:
    """The least count of each level; 0 for level 0."""
    return np.where(levels > 0, STEP ** (levels - 1.0), 0.0)


def _make_lots(batches) -> Iterator[pa.RecordBatch]:
    """Rows of many texts each: lot (its number) and texts (ids, whether to learn from them, and texts)."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def row() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in held:
                stream.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()])], ["lot", "texts"])

    for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column("text"))).as_py()
        if size >= LOT_BYTES:
            yield row()
            number, held, size = number + 1, [], 0
    if held:
        yield row()


def _open(texts: bytes) -> pa.Table:
    return pa.ipc.open_stream(texts).read_all().combine_chunks()


def _cut(keys: np.ndarray, groups: int) -> np.ndarray:
    """Where each group's share of sorted keys begins, and where the last ends."""
    group = (keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    return np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))


def _ask(groups: int):
    """The keys of all words and pairs of each lot, with their counts in the texts to learn from, by group."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = _open(texts.as_py())
                t = tokenize(table["text"].combine_chunks())
                learnt = np.repeat(table["training"].to_numpy(zero_copy_only=False), t.sizes)
                out = []
                for keys, tokens in ((t.words, t.word), (t.pairs, t.pair)):
                    counts, cuts = np.bincount(tokens[learnt], minlength=len(keys)), _cut(keys, groups)
                    steps = np.diff(keys, prepend=np.uint64(0))
                    out.append([pack(steps[a:b]) for a, b in zip(cuts, cuts[1:])])
                    out.append([pack(counts[a:b]) for a, b in zip(cuts, cuts[1:])])
                    # The first step of each group leads from the last key of the group before.
                    out.append([int(keys[a - 1].view(np.int64)) if a else 0 for a in cuts[:-1]])
                columns = [pa.array(c) for c in (range(groups), [lot] * groups, *out)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in QUESTION.split(", ")])

    return run


QUESTION = (
    "group long, lot long, words binary, word_counts binary, word_start long, "
    "pairs binary, pair_counts binary, pair_start long"
)
ANSWER = "group long, lot long, words binary, pairs binary, tokens long, different long"


def _answer(questions: pa.Table) -> pa.Table:
    """Exact counts of the words in question, and the levels of the pairs, over all lots.

    The first row also has the group's number of tokens and of different words.
    """
    rows, out = questions.to_pylist(), []
    for kind in ("word", "pair"):
        steps = [unpack(r[kind + "s"]).view(np.uint64) for r in rows]
        keys = [np.cumsum(s) + np.array(r[kind + "_start"]).view(np.uint64) for s, r in zip(steps, rows)]
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        # Sums of whole numbers below 2^53 are exact in doubles.
        totals = np.bincount(place, np.concatenate([unpack(r[kind + "_counts"]) for r in rows]), len(different)).astype(np.int64)
        if kind == "word":
            sums = [int(totals.sum()), int((totals > 0).sum())]
        else:
            totals = FrequencyFilter(different, totals).levels(different)
        out.append([pack(a) for a in np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])])
    first = np.arange(len(rows)) == 0
    columns = [questions["group"], questions["lot"], *out, first * sums[0], first * sums[1]]
    return pa.table(columns, [f.split()[0] for f in ANSWER.split(", ")])


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, pair_share: float = PAIR_SHARE) -> DataFrame:
    """The log10 probability of every whole text, learnt from the rows where `training` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score and score. `base_score` looks at single
    tokens, with 0.1 added to each exact count. `score` takes the word before into
    account: `pair_share` of a word's probability is the share of its pair among
    all that follows the word before it, the rest is what base_score gives it.
    Pairs seen once are part of the model, and no pair or word is too rare for it.

    A missing text is the empty text, which is one end. Repeated rows count and
    are scored each time. Without training texts all tokens have probability 1 in
    both scores. Other columns are ignored.

    Texts are stored in lots. Each lot asks for the keys of its words and pairs,
    packed and sorted, once for each group of keys. The task of a group sums the
    counts that came with the questions, puts those of pairs into a filter and
    answers from there. So what is shuffled grows with the texts alone, and what
    a task holds does not grow with the vocabulary.
    """
    source = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), text_of().alias("text"))
    lots = written(spark, source.mapInArrow(_make_lots, "lot long, texts binary"), "text-lots")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = math.ceil(characters / CHARACTERS_PER_GROUP) or 1
    asked = lots.mapInArrow(_ask(groups), QUESTION).groupBy("group")
    answers = written(spark, asked.applyInArrow(_answer, ANSWER), "text-lot-answers")
    total, different = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()

    def score(lot: pa.Table, replies: pa.Table) -> pa.Table:
        table = _open(lot["texts"][0].as_py())
        t = tokenize(table["text"].combine_chunks())
        replies = replies.sort_by("group")
        words, levels = (np.concatenate([unpack(v) for v in replies[c].to_pylist()]) for c in ("words", "pairs"))
        alone = np.log10(words + 0.1) - math.log10(total + 0.1 * (different + 1))
        before, pair = words[t.before], np.minimum(_count(levels)[t.pair], words[t.before])
        # After a word that was never seen, only the frequencies of single words count.
        share = np.where(before > 0, pair_share, 0.0)
        mixed = np.log10((1 - share) * 10 ** alone[t.word] + share * pair / np.maximum(before, 1))
        text = np.repeat(np.arange(len(t.sizes)), t.sizes)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(t.sizes))

        known = per_text(words[t.word] > 0).astype(np.int64)
        columns = [table["doc_id"], t.sizes.astype(np.int64), known, np.full(len(known), total), per_text(alone[t.word]), per_text(mixed)]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        lots.groupBy("lot")
        .cogroup(answers.groupBy("lot"))
        .applyInArrow(
            score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        )
    )
