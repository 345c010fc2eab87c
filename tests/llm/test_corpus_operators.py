"""Text operators on small made-up documents, odd ones included, against plain Python versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailmark.llm import (
    exact,
    languages,
    ngram_scores,
    packing,
    quality_rules,
    secret_spans,
    simhash,
    subwords,
    toxicity,
    warc,
)

# Made up for the tests: a missing and an empty text, copies, a repeated row, a missing id, junk and a long text.
LONG = " ".join(f"w{i % 997} and" for i in range(6000))
ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, "The cat sat on the mat.\nThe cat sat on the mat.", "en", "a"),
    (4, "The cat sat on the mat.\nThe cat sat on the mat.", None, None),
    (4, "The cat sat on the mat.\nThe cat sat on the mat.", None, None),
    (5, LONG, "en", "b"),
    (6, LONG + " end", "en", "b"),
    (7, 'api_key = "Zx81kQ02mnB7aa"; x <|endoftext|> é ß \x1c', "de", "b"),
    (None, "no id here", "en", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    extra = {"meta.url": F.lit("u"), "digest": F.lit("x"), "utf8": F.lit(1), "fingerprint": F.lit(2), "node": F.lit(3), "kept": F.lit(None).cast("int")}
    return spark.createDataFrame(ROWS, SCHEMA).withColumns(extra)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_copies(spark, docs):
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.exact_groups(spark, docs).collect())
    assert got[1, 2, 2, False] == got[2, 2, 2, True] == got[3, 4, 3, False] == 1
    assert got[4, 4, 3, True] == 2 and got[None, None, 1, True] == 1 and got.total() == len(ROWS)
    left = exact.drop_exact_copies(spark, docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([2, 4, 5, 6, 7, None])


def test_index_remembers_earlier_deliveries(spark, scratch_dir):
    def digests(*rows):
        return exact.text_digests(spark.createDataFrame(rows, "doc_id long, text string"))

    exact.DigestIndex(spark, "first_run", scratch_dir + "/index").add(digests((1, "a"), (2, "a"), (3, "b")))
    again = exact.DigestIndex(spark, "second_run", scratch_dir + "/index")
    again.add(digests((9, "a"), (8, "c")))
    assert sorted(r.keep_id for r in again.rows().collect()) == [2, 3, 8]


def test_index_opened_with_other_settings_knows_its_texts(spark, scratch_dir):
    texts = exact.text_digests(spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string"))
    exact.DigestIndex(spark, "index_of_8", scratch_dir + "/index").add(texts)
    for partitions in ("4", "16"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            index = exact.DigestIndex(spark, f"index_of_8_again_{partitions}", scratch_dir + "/index")
            index.add(texts)
            assert index.rows().count() == 200
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)


def _simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def test_near_copies(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark, docs).collect()}
    assert all(got[i].fingerprint % (1 << 64) == _simhash(t or "") for i, t, *_ in ROWS)
    assert got[2].component_id == 1 and got[4].component_id == 3 and got[6].component_id == 5
    left = simhash.drop_near_copies(spark, docs)
    assert Counter(r.doc_id for r in left.collect()) == Counter([1, 3, 5, 7, None])


def test_crowded_blocks_lose_no_link(spark):
    """Many fingerprints close to each other: links join exactly what pairs within two bits join."""
    prints = sorted({0, *(1 << i for i in range(40)), *(3 << i for i in range(0, 60, 3)), *(31 << i for i in range(20))})
    links = simhash.near_links(spark, spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = {p: low if r == high else r for p, r in root.items()}
        return root

    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert groups((r.a, r.b) for r in links) == groups(close)
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)


def test_tokens_and_packing(spark, docs, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in ROWS}
    for r in subwords.encode_and_decode(docs, vocabulary).collect():
        assert r.ids == ids[r.doc_id] and r.decoded == library.decode(r.ids, skip_special_tokens=False)
    pieces = packing.pack_documents(spark, docs.repartition(3), vocabulary, end_id=2, size=64, open_windows=2).collect()
    found, used = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        whole = b"".join(i.to_bytes(4, "little") for i in [*ids[p.doc_id], 2])
        assert bytes(p.token_bytes) == whole[4 * p.start : 4 * (p.start + p.length)]
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
        found[p.doc_id] += p.length
    assert found == Counter({i: (len(t) + 1) * (2 if i == 4 else 1) for i, t in ids.items()})
    assert sum(n < 64 for n in used.values()) <= 1 and max(used.values()) <= 64


def test_archive_round_trip(spark, scratch_dir):
    # Made-up payloads; one holds the bytes at which archives are cut into records.
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nb"
    pages = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://b/\r\n", tricky), (4, "u", None), (None, "u", "é"), (3, "http://b/\r\n", tricky)]
    path = scratch_dir + "/archive"
    warc.write_archive(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.metadata.headers.get("page-id"): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(got) == 5 and all(r.request and r.response for r in got.values())
    assert bytes(got["3"].response.payload).decode() == tricky
    assert got["1"].response.record_type == "revisit" and got["1"].metadata.headers["refers-to-page"] == "2"
    for key, html in ((None, "é"), ("1", "x"), ("4", "")):
        assert got[key].response.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_archives_of_any_version(spark, scratch_dir):
    def record(version, n):
        page = f"page {n}\r\n\r\nWARC/1.0\r\n"  # a payload that looks like the start of a record
        head = f"WARC/{version}\r\nWARC-Type: resource\r\nWARC-Record-ID: <{n}>\r\nContent-Length: {len(page)}\r\n\r\n"
        return (head + page + "\r\n\r\n").encode()

    os.makedirs(f"{scratch_dir}/mixed")
    with gzip.open(f"{scratch_dir}/mixed/a.warc.gz", "wb") as archive:
        archive.write(b"".join(record(v, n) for n, v in enumerate(["1.0", "1.0", "1.1", "1.0", "0.18"])))
    rows = warc.read_records(spark, f"{scratch_dir}/mixed").collect()
    assert {r.record_id: r.payload.decode() for r in rows} == {f"<{n}>": f"page {n}\r\n\r\nWARC/1.0\r\n" for n in range(5)}
    assert len(rows) == 5


def test_quality_ledger_and_ablation(spark, docs):
    ledger = quality_rules.rule_ledger(docs)
    got = {r.doc_id: r for r in quality_rules.apply_policy(ledger, 1).collect()}
    assert (got[3].n_words, got[3].n_dup_lines, got[3].n_repeat_words, got[1].n_words) == (12, 1, 0, 0)
    repeated = "a b c d e f g h x a b c d e f g h i"
    row = quality_rules.rule_ledger(spark.createDataFrame([(1, repeated)], "doc_id long, text string")).first()
    assert row.n_repeat_words == 16 and not got[1].kept
    few = {r.rule: r for r in quality_rules.ablation(ledger, 1).collect()}["few_words"]
    assert few.rejected == sum(len((t or "").split()) < 20 for _, t, *_ in ROWS)


def _measures(text):
    """The measurements of a text, in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_a_plain_count(spark):
    # Made-up texts of few different words, so that windows and lines repeat.
    pick = random.Random(3)
    pieces = ["a", "b", "é#", "x<y", " ", " ", "\n", "\n", "\t", "a b a b a b a b a b", "\x0b", "\u00a0"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(120))) for _ in range(200)] + [None, "", " \n "]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: r[1:] for r in ledger.select("doc_id", *names).collect()} == {i: _measures(t) for i, t in enumerate(texts)}


def test_secrets(spark, docs):
    # Made-up credentials.
    text = 'base = "q9Z8x7W6v5U4t3"\npassword = base\nnote: all is well'
    start = text.index("q9Z")
    assert ("literal", start, start + 14) in secret_spans.secret_spans(text)
    assert secret_spans.secret_spans("the key: a nice day, token: of thanks") == []
    masked = secret_spans.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()}[7].startswith("[secret]")


@pytest.mark.parametrize(
    "line",
    [
        'const password: string = "%s";',
        'password: Optional[str] = "%s"',
        'var password string = "%s"',
        'os.environ["DB_PASSWORD"] = "%s"',
        'if password == "%s":',
        'password = b"%s"',
        "password = '''%s'''",
        'db_pass = "%s"',
        'password = (\n    "%s"\n)',
        "password:\n  %s\nuser: someone",
        'run("mysql --password=%s -u someone")',
        "it's here. password = '%s'",
        'base = "%s"\nn: int = 3\npassword = base',
    ],
)
def test_assignment_syntax(line):
    # A made-up password.
    assert secret_spans.mask(line % "Zx81kQ!02mnB7aaQ") == line % "[secret]"


def _fixed_spans(text):
    """Spans of the fixed patterns, found by trying every position."""
    found, letters = [], string.ascii_letters + string.digits + "+/_.=-"
    run = lambda at, allowed: next((i for i in range(at, len(text)) if text[i] not in allowed), len(text))
    at = 0
    while at < len(text):
        low, end = text[at:].lower(), None
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if low.startswith(n)), None)
        if name:
            i = at + len(name)
            i = run(i + (text[i : i + 1] in ("'", '"')), " ")
            if text[i : i + 1] in (":", "="):
                i = run(i + 1, " ")
                i += text[i : i + 1] in ("'", '"')
                end = run(i, letters)
                if end - i >= 12:
                    found.append(("assign", at, end))
                end = end if end > i else None
        at = end or at + 1
    for kind, start, allowed, least in (("access", "AKIA", string.ascii_uppercase + string.digits, 18), ("hex", "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = run(at + len(start), allowed) if text.startswith(start, at) else at
            if end - at >= least:
                found.append((kind, at, end))
            at = end if end > at + len(start) else at + 1
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_fixed_patterns_equal_a_plain_search():
    # Made-up text of pieces that patterns are built from.
    pieces = ["password", "Token", "api_key", "APIKEY", "secret", "passwd", '"', "'", " ", ":", "=", "AKIA", "AB12", "0af9", "deadbeef", "x.y/", "\n", "é"]
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randrange(40)))
        assert [s for s in secret_spans.secret_spans(text) if s[0] != "literal"] == _fixed_spans(text), text


def test_only_whole_templates_are_no_secrets():
    # Made-up credentials.
    for secret in ("$2b$12$Qm7xW1kTz9uYp3", "<x8K!pq92Lm", "%r7Tz!w2Qk9", "{9fK!x2Lq8w", "${A}x81kQ02mnB7"):
        assert secret_spans.mask(f'password = "{secret}"') == 'password = "[secret]"'
    for template in ("${DB_PASSWORD}", "$DB_PASSWORD_2", "{{db_password}}", "<your-password>", "%(password)s", "%s%s%s%s"):
        assert secret_spans.secret_spans(f'password = "{template}"') == []


def test_sensitive_words_in_joined_names():
    # A made-up key.
    for name in ("secretkey", "SECRETKEY", "accesskey", "privatekey", "awssecretkey", "dbpwd", "passwordhash"):
        assert secret_spans.mask(f'{name} = "Zx81kQ!02mnB7aa"') == f'{name} = "[secret]"'
    for name in ("tokenizer", "author", "monkey", "secretary"):
        assert secret_spans.secret_spans(f'{name} = "Zx81kQ!02mnB7aa"') == []


def test_language_model(spark, docs):
    rows = ngram_scores.score_texts(spark, docs, F.coalesce("doc_id", F.lit(0)) != 7).collect()
    tokens = [[*(t or "").encode().lower().split(), b""] for _, t, *_ in ROWS]
    counts = Counter(w for (i, *_), t in zip(ROWS, tokens) if i != 7 for w in t)
    norm = math.log10(counts.total() + 0.1 * (len(counts) + 1))
    expected = sorted(sum(math.log10(counts[w] + 0.1) - norm for w in t) for t in tokens)
    assert sorted(r.base_score for r in rows) == pytest.approx(expected)
    assert all(r.score < 0 and r.train_tokens == counts.total() for r in rows)


def _scores(spark, rows, training):
    table = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: r.score for r in ngram_scores.score_texts(spark, table, training).collect()}


def test_scores_equal_a_plain_pair_model(spark, monkeypatch):
    """Every score from exact counts, with those of pairs rounded down to a level."""
    monkeypatch.setattr(ngram_scores, "CHARACTERS_PER_GROUP", 3000)
    rows = [(i, " ".join(f"w{i * j % 61}" for j in range(1, 30)) + f" only{i} Here{i} only{i}") for i in range(60)]
    rows += [(60, None), (61, ""), (62, "w1 " * 500), (63, "w1 " * 500), (63, "w1 " * 500), (64, "never seen")]
    texts = [(i, [*(t or "").lower().split(), ""]) for i, t in rows]
    learnt = [t for i, t in texts if i % 5 > 0 and i != 64]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(["", *t], t))
    norm = words.total() + 0.1 * (len(words) + 1)

    def follows(a, b):
        alone = (words[b] + 0.1) / norm
        level = math.floor(math.log(pairs[a, b], 2**0.5) + 1e-9) if pairs[a, b] else None
        pair = 0 if level is None else 2 ** (level / 2)
        share = ngram_scores.PAIR_SHARE if words[a] else 0
        return math.log10((1 - share) * alone + share * pair / (words[a] or 1))

    want = {i: sum(follows(a, b) for a, b in zip(["", *t], t)) for i, t in texts}
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = ngram_scores.score_texts(spark, table, (F.col("doc_id") % 5 > 0) & (F.col("doc_id") != 64)).collect()
    # The filter gives a few pairs too high a count.
    assert len(got) == len(rows) and all(r.score >= want[r.doc_id] - 1e-9 for r in got)
    assert sum(r.score == pytest.approx(want[r.doc_id]) for r in got) > 0.8 * len(got)
    assert sum(r.score for r in got) == pytest.approx(sum(want[r.doc_id] for r in got), rel=0.001)


def test_pair_seen_once_counts(spark):
    rows = [(1, "red house"), (2, "green tree"), (3, "red house"), (4, "red tree")]
    got = _scores(spark, rows, F.col("doc_id") < 3)
    assert got[3] > got[4] + 0.1


def test_documents_stay_where_no_language_is_declared(spark):
    rows = [(i, f"the house number {i}", None, "host") for i in range(20)] + [(20, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert languages.drop_unknown_languages(spark, docs).count() == 21


def test_stages_keep_all_columns(spark, docs):
    for left in (languages.drop_unknown_languages(spark, docs), simhash.drop_near_copies(spark, docs, 3, 2)):
        assert left.columns == docs.columns and left.where("`meta.url` = 'u'").count() == left.count() > 0


def test_languages(spark):
    words = {"en": "the house and the water with their mother", "de": "das haus und das wasser mit ihrer mutter"}
    rows = [(i, " ".join(words[k].split()[i % 5 :] * 3), k, f"host{i % 3}") for k in words for i in range(40)]
    rows += [(90, "das haus und das wasser", None, None), (91, None, "en", "host1"), (None, "the water", "en", None)]
    got = languages.identify_documents(spark, spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r for r in got.where("doc_id >= 90 OR doc_id IS NULL").collect()}
    assert (found[90].language, found[91].language, found[None].language) == ("de", "en", "en")
    assert languages.drop_unknown_languages(spark, spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_rare_language_is_learnt(spark):
    words = {"en": "the house and the water with their mother", "es": "la casa y el agua con su madre"}
    rows = [(i, " ".join(words["en"].split()[i % 5 :] * 3), "en", None) for i in range(2000)]
    rows += [(i, " ".join(words["es"].split()[i % 5 :] * 3), "es", None) for i in range(2000, 2012)]
    got = languages.identify_documents(spark, spark.createDataFrame(rows, SCHEMA)).where("doc_id >= 2000").collect()
    assert [(r.language, r.kept) for r in got] == [("es", True)] * 12


def test_toxicity(spark):
    # "blorf" is an invented insult that only toxic texts hold, in several forms.
    rows = [(i, f"word{i % 7} you are a blorf{'en' * (i % 3)}, really" if i % 4 == 0 else f"word{i % 7} you are a friend") for i in range(80)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(61, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, docs, labels, F.col("doc_id") >= 0).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(80)) and got[None] < 0.5


def test_threats_in_any_tense():
    # Made-up threats.
    grammar = toxicity.ClauseGrammar(set())
    for text in ("he killed her", "I am killing you tonight", "she hurts you"):
        assert grammar.clauses(text) == {toxicity.THREAT | toxicity.TARGET}
    assert grammar.clauses("you have skills") == set()


def test_rare_insult_is_learnt(spark):
    # "blorf" and "zwixt" are invented insults; 12 of 1500 toxic texts have only the second.
    rows = [(i, f"you are a {'zwixt' if i < 12 else 'blorf' if i < 1500 else 'friend'}") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, "you are a zwixt")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(3000)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, docs, labels, F.lit(True)).collect()}
    assert got[3000] >= 0.5 > got[2999]


def test_empty_table(spark, vocabulary, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    results = [
        exact.exact_groups(spark, none),
        simhash.near_duplicates(spark, none),
        quality_rules.rule_ledger(none),
        secret_spans.find_secrets(none),
        subwords.encode_and_decode(none, vocabulary),
        packing.pack_documents(spark, none, vocabulary, end_id=2),
        ngram_scores.score_texts(spark, none, F.lit(True)),
        languages.identify_documents(spark, none),
        toxicity.score_toxicity(spark, none, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
