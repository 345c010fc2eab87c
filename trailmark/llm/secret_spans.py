"""Secrets in source code, configuration and prose: where they are, and masking them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import map_texts

# Fixed patterns, in the order in which spans with one start are listed. The
# least length is that of group 2 for an assignment, else of the match. A match
# that is too short is dropped, but a later one may not begin inside it.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16),
}
# A secret found by the name it is assigned to; its span is the literal without quotes.
NAMED = "literal"

# Texts are read in two modes. Between assignments the lexer looks for a target: a
# name, what closes a subscript or a quoted key around it, its type if one is
# declared, and an operator. A name starts where no name character stands before
# it. Quantifiers give nothing back, and types are short, so the search stays
# linear in very long words and runs of blanks.
TARGET = re.compile(
    r"""(?<![\w.$-])-{0,2}+(?P<name>[A-Za-z_$][\w.$-]*+)
    ["'`]?+ [\])]*+ [\ \t]*+
    (?: :[\ \t]*+ [\w.<>\[\]|&?*,'\ ]{1,60} (?==[^=>])      # name: Type =
      | (?:\[\]byte|string)[\ \t]*+ (?==[^=>]) )?            # name string =
    (?: [=!]==?+ | := | => | [:=] )""",
    re.ASCII | re.VERBOSE,
)
# After an operator it looks for a value: a string, whose opening may stand on the
# next line, a plain literal or name, or a plain literal that has the next line to itself.
VALUE = re.compile(
    r"""[\ \t]*+ (?:
        (?:\(?\\?\r?\n[\ \t]*+)? [BbRrUuFf]{0,2}
        (?: \"""(?P<long>.*?)\""" | \'\'\'(?P<long_single>.*?)\'\'\'
          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<back>[^`\n]*+)` )
      | (?P<plain>[^\s"'`,;(){}\[\]<>]++)
      | \r?\n[\ \t]*+ (?P<below>[^\s"'`,;(){}\[\]<>:=]++) (?=[\ \t]*+ (?:\r?\n|\Z)) )""",
    re.ASCII | re.VERBOSE | re.DOTALL,
)
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# How much each word of a name says that its value is secret; the words of a name add up.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "pwd": 1.0,
    "pass": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "credential": 1.0,
    "credentials": 1.0,
    "apikey": 1.0,
    "token": 0.8,
    "bearer": 0.8,
    "auth": 0.6,
    "private": 0.5,
    "key": 0.4,
    "access": 0.3,
    "api": 0.3,
}
# Listed words written together, as in secretkey; longer words are tried first. Many other words end in pass.
LISTED = re.compile("|".join(sorted(SENSITIVE.keys() - {"pass"}, key=len, reverse=True)))
JOINED = re.compile(f"(?:{LISTED.pattern})+")
# Words that are part of no other word, so they also count with something after them, as in passwordhash.
UNMISTAKABLE = ("password", "passwd", "passphrase", "credential", "apikey")
# Literals that are a template as a whole, filled in later: ${NAME}, $NAME, {{name}}, {name}, <name>, %(name)s, %NAME%, %s%s.
TEMPLATE = re.compile(
    r"""\$\{(?:env:)?[A-Za-z_][\w.]*\}|\$(?:[A-Z]+(?:_[A-Z0-9]+)*|[a-z]+(?:_[a-z0-9]+)+)|\$?\{\{[A-Za-z_][\w.-]*\}\}"""
    r"""|\{[A-Za-z]+\d*(?:[_.-]\w+)*\}|<%?=?[A-Za-z]+\d*(?:[_.-]\w+)*%?>|%\([A-Za-z_]\w*\)[sdr]|%[A-Z]+(?:_[A-Z0-9]+)*%|(?:%[sdr])+""",
    re.ASCII,
)
# Bits of information from which a literal counts as random in full.
SECRET_BITS = 40
LEAST_SCORE = 0.5


def _word_weight(word: str) -> float:
    """The weight of a listed word, or of listed words inside a joined name.

    A single word inside a name counts at its end, as in dbtoken, but not before
    other letters, as in tokenizer or author.
    """
    if word in SENSITIVE:
        return SENSITIVE[word]
    weight = 0.0
    for run in JOINED.finditer(word):
        if run.end() == len(word) or run[0] not in SENSITIVE or run[0].startswith(UNMISTAKABLE):
            weight += SENSITIVE.get(run[0]) or sum(SENSITIVE[w] for w in LISTED.findall(run[0]))
    return weight


@lru_cache(10_000)
def _name_weight(name: str) -> float:
    return min(1.0, sum(_word_weight(w.lower()) for w in NAME_WORD.findall(name)))


def _randomness(literal: str) -> float:
    """0 to 1 by length and variety of characters; words without a digit count half."""
    if len(literal) < 8 or any(c.isspace() for c in literal) or TEMPLATE.fullmatch(literal):
        return 0.0
    bits = sum(-n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / SECRET_BITS) * (1.0 if any(c.isdigit() for c in literal) else 0.5)


def assignments(text: str) -> Iterator[tuple[str, int, int]]:
    """(name, start, end) of every literal that a name is given or compared with, without quotes.

    A name on the right stands for the literal that it was given before. What
    an innocent name is given is read again from its start, as commands and
    addresses hold assignments of their own.
    """
    constants: dict[str, tuple[int, int]] = {}
    target = TARGET.search(text)
    while target:
        at = target.end()
        value = VALUE.match(text, at)
        if value:
            kind = value.lastgroup
            span = value.span(kind)
            if kind == "plain":
                span = constants.get(value[kind], span)
            constants[target["name"]] = span
            yield target["name"], *span
            at = value.end() if _name_weight(target["name"]) else value.start(kind)
        target = TARGET.search(text, at)


def _assigned_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Literals that reach a sensitive name, directly or through constants assigned before."""
    for name, start, end in assignments(text):
        weight = _name_weight(name)
        if weight and weight * _randomness(text[start:end]) >= LEAST_SCORE:
            yield NAMED, start, end


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in code points, end exclusive, by start and then kind as listed above."""
    spans = []
    for kind, (pattern, least) in PATTERNS.items():
        for m in pattern.finditer(text):
            if len(m[2] if kind == "assign" else m[0]) >= least:
                spans.append((kind, *m.span()))
    spans += dict.fromkeys(_assigned_secrets(text))
    order = [*PATTERNS, NAMED]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, an array of (kind, start, end), for every whole text; none in a missing text.

    Assignments are read in source and configuration syntax: with declared
    types, subscripts, comparisons, string prefixes and values on the next line. A
    literal counts when the name it is assigned to is sensitive and it looks
    random; a name given another name's constant counts for that constant.
    """

    def convert(texts):
        return ((secret_spans(utf8.decode()),) for utf8 in texts)

    return map_texts(docs, lambda: convert, "spans array<struct<kind string, start long, stop long>>")


def mask(text: str, replacement: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping spans become one replacement."""
    out, at = [], 0
    for _, start, stop in secret_spans(text):
        if start >= at:
            out += [text[at:start], replacement]
        at = max(at, stop)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their secrets replaced in `text`, and n_chars, if there is one, counted anew.

    A missing text becomes the empty text; all other columns stay as they are.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")

    def convert(texts):
        return ((mask(utf8.decode()),) for utf8 in texts)

    masked = map_texts(docs, lambda: convert, "masked string", keep=[others])
    new = {"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}
    return masked.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))
