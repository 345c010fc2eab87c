"""Subword encoding of whole texts with a word-end BPE vocabulary."""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trailmark.llm.text import map_texts

WORD_END = "</w>"


class WordTrieEncoder:
    """Encodes words by walking a trie, so shared prefixes are encoded once.

    BPE has a useful property: a row of tokens is the encoding of its string
    exactly if each neighbouring pair is the encoding of its own two-token
    string. So the encoding of a prefix is known by its last token alone: what
    stands before is the encoding of a shorter prefix. New words go into a
    trie; a depth-first walk gives each node the last token of its prefix,
    looking up the states above it, and every word ends in a final symbol.
    Each node also has the longest beginning of a token that ends there, which
    tells the few tokens that can be its last one.

    Normalisation and splitting into pieces follow the tokenizer file. The
    ids (little-endian unsigned 32-bit) of about `cached_words` words are kept,
    and as many token pairs and steps (some 200 MB each); after that each starts anew.
    """

    def __init__(self, path: str, cached_words: int = 1_000_000):
        self.library, self.cached_words = Tokenizer.from_file(path), cached_words
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.ranks = {tuple(pair): i for i, pair in enumerate(model["merges"])}
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Beginnings of tokens, and for each with one more character the longest beginning at its end.
        self.beginnings = {token[:n] for token in self.ids for n in range(1, len(self._parts(token)[0]) + 1)} | set(self.ids)
        self.longest: dict[str, str] = {}
        # The tokens at the end of each beginning, longest first, with their numbers of characters.
        self.endings: dict[str, list[tuple[int, str]]] = {}
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.texts = {i: t for t, i in (self.ids | self.special).items()}
        self.words: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode the words that are new; returns the results by word."""
        if len(self.words) > self.cached_words:
            self.words = {}
        if len(self.pairs) > self.cached_words:
            self.pairs = {}
        if len(self.longest) > self.cached_words:
            self.longest = {}
        gc.disable()  # a block makes many small lists, none in cycles; tracing them all would double the time
        try:
            pieces = self._pieces([w for w in words if w not in self.words])
            encoded = self._walk(p for row in pieces.values() for p in row if p not in self.special)
            for word, row in pieces.items():
                ids = [i for p in row for i in ([self.special[p]] if p in self.special else encoded[p])]
                self.words[word] = array("I", ids).tobytes()
        finally:
            gc.enable()
        return self.words

    @staticmethod
    def _parts(token: str) -> tuple[str, str]:
        """A token's characters and its word end, if it has one."""
        core = token.removesuffix(WORD_END) or token
        return core, token[len(core) :]

    def _pieces(self, words: list[bytes]) -> dict[bytes, list[str]]:
        """For each word its special tokens and, of the text between them, the pieces that BPE sees."""
        out: dict[bytes, list[str]] = {w: [] for w in words}
        plain = []
        for word, text in zip(words, (w.decode() for w in words)):
            parts = self.cut.split(text) if self.cut and "<" in text else [text]
            if len(parts) == 1 and text.split() == [text]:
                plain.append((out[word], text))
                continue
            for part in parts:
                out[word] += [part] if part in self.special else [p for p, _ in self._split(part)]
        # Plain words are split together: a gap between two pieces is where the next word starts.
        rows = iter(plain)
        row, end = None, -1
        for piece, (start, stop) in self._split(" ".join(text for _, text in plain)):
            if start != end:
                row = next(rows)[0]
            row.append(piece)
            end = stop
        return out

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))

    def _walk(self, pieces: Iterable[str]) -> dict[str, list[int]]:
        """The ids of every piece, visiting their trie depth first.

        Sorted pieces are the trie's branches in depth-first order; what a piece
        has in common with the one before it is the path that both share.
        `last[i]` is the last token of the current path's first i characters,
        `ends[i]` the longest beginning of a token that ends there.
        """
        out: dict[str, list[int]] = {}
        last: list[str | None] = [None]
        ends = [""]
        longest, endings, pairs = self.longest, self.endings, self.pairs
        before = ""
        for piece in sorted(set(pieces)):
            shared = 0
            for x, y in zip(before, piece):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :], ends[shared + 1 :]
            end = ends[shared]
            stop = len(piece)
            for length, symbol in enumerate((*piece[shared:-1], piece[-1] + WORD_END), shared + 1):
                path = end + symbol
                end = longest.get(path) or self._longest(path)
                for size, token in endings.get(end) or self._endings(end):
                    pair = (last[length - size], token)
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self._merged(*pair) == [t for t in pair if t]
                    if fits:
                        break
                else:
                    raise ValueError(f"no token ends {piece[:length]!r}")
                if length < stop:
                    last.append(token)
                    ends.append(end)
            ids = [self.ids[token]]
            at = stop - size
            while at:
                token = last[at]
                ids.append(self.ids[token])
                at -= len(token)
            ids.reverse()
            out[piece] = ids
            before = piece[:-1]
        return out

    def _longest(self, path: str) -> str:
        """The longest end of `path` with which a token begins; remembered."""
        found = next((path[i:] for i in range(len(path)) if path[i:] in self.beginnings), None)
        if found is None:
            raise ValueError(f"no token ends {path!r}")
        self.longest[path] = found
        return found

    def _endings(self, end: str) -> list[tuple[int, str]]:
        """The tokens that end `end`, longest first, with their numbers of characters; remembered."""
        final = end.endswith(WORD_END)
        tokens = [end[i:] for i in range(len(end)) if end[i:] in self.ids]
        row = self.endings[end] = [(len(self._parts(t)[0]), t) for t in tokens if final == bool(self._parts(t)[1])]
        return row

    def _merged(self, before: str | None, token: str) -> list[str]:
        """The tokens of the two joined strings, by merging the best-ranked pair until none is left."""
        core, ending = self._parts(token)
        row = [*(before or ""), *core]
        row[-1] += ending
        while len(row) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(row, row[1:])))
            if rank == 1 << 30:
                break
            row[i : i + 2] = [row[i] + row[i + 1]]
        return row


# One encoder serves all tasks of a Python worker, with what it has learnt so far.
@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordTrieEncoder:
    return WordTrieEncoder(path)


def encode_texts(encoder, texts: list[bytes], block: int = 500) -> Iterator[list]:
    """What the encoder keeps for each word, text by text; new words are learnt for `block` texts at a time."""
    for i in range(0, len(texts), block):
        rows = [utf8.split() for utf8 in texts[i : i + block]]
        known = encoder.learn(set().union(*rows))
        for words in rows:
            yield [known[w] for w in words]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, the token ids of each whole text and the text they decode to.

    Ids equal those of the tokenizers library without added special tokens;
    special tokens written out in a text keep their ids. Decoding joins the
    tokens' texts with spaces, as the library does for a vocabulary without a
    decoder. An empty or missing text has no ids. `vocabulary` is a tokenizer
    file that every executor can open.
    """

    def start():
        encoder = worker_encoder(vocabulary)

        def convert(batch):
            for words in encode_texts(encoder, batch):
                ids = np.frombuffer(b"".join(words), "<u4")
                yield ids, " ".join(map(encoder.texts.__getitem__, ids.tolist()))

        return convert

    return map_texts(docs, start, "ids array<int>, decoded string")
