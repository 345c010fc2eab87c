"""Document quality rules: measured once, kept as bits, judged by versioned policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import BLANKS, text_of

WINDOW = 8

# Rules by name: when a document fails. The position of a rule is its bit, so
# new rules are only ever appended.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "stutters": "5 * n_stutters > n_words",
}
# What each version of the policy asks for. Versions stay, so earlier decisions can be repeated.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words", "stutters"),
}


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy version enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def _twins(placed: Column) -> Column:
    """Positions, in text order, of the windows whose hash a neighbour in the list sorted by hash shares."""
    before = F.concat(F.array(F.lit(None).cast("struct<hash: bigint, at: int>")), placed)
    after = F.slice(placed, 2, F.size(placed))
    marked = F.zip_with(F.zip_with(placed, before, _same), F.zip_with(placed, after, _same), _either)
    return F.array_sort(F.filter(marked, lambda at: at.isNotNull()))


def _same(a: Column, b: Column) -> Column:
    return F.when(a["hash"] == b["hash"], a["at"])


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(a, b)


def _covered(starts: Column) -> Column:
    """Words in windows that begin at `starts`: from each start up to the next, at most WINDOW."""
    after = F.slice(starts, 2, F.size(starts))
    return F.aggregate(
        F.zip_with(starts, after, lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(0), lambda total, n: total + n
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements of each whole text and `failures`, a bit for every rule that it fails.

    Words are what stands between white space; a missing text has none. The
    ledger is the only pass over the texts: policies and ablations read it.
    """
    text = text_of()
    words = F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    split = docs.select(
        "doc_id",
        F.when(F.btrim(text, F.lit(BLANKS)) == "", F.array().cast("array<string>")).otherwise(words).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    count = F.size("words")
    following = F.slice("words", 2, count)
    counted = split.select(
        "doc_id",
        count.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(F.zip_with("words", following, lambda a, b: a == b), lambda same: same)).cast("long").alias("n_stutters"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Equal windows are found by a hash of eight words, built from hashes of two and four. Most texts have none;
    # the others have their windows sorted by hash, which makes equal ones neighbours.
    size = 1
    while size < WINDOW:
        later = F.slice("hashes", size + 1, F.greatest(F.size("hashes") - size, F.lit(0)))
        earlier = F.slice("hashes", 1, F.greatest(F.size("hashes") - size, F.lit(0)))
        counted = counted.withColumn("hashes", F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b)))
        size *= 2
    placed = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    measured = (
        counted.withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed))
        .withColumn("repeated", _twins(F.col("placed")))
        .withColumn("n_repeat_words", F.coalesce(_covered(F.col("repeated")), F.lit(0)).cast("long"))
        .drop("hashes", "placed", "repeated")
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """The ledger with `kept`: no rule of the policy version failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy, the documents it rejects and those that only it rejects.

    Documents are first counted by their failure bits, of which there are few
    combinations, so the ledger is read once for all rules.
    """
    mask = policy_mask(version)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[version]))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("failed", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone"),
        )
    )
