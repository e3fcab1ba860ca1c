"""Quality rules, each evaluated once into a ledger of failure bits and measurements.

``ledger`` measures every document once and sets one bit for each rule it fails.
Keep-or-drop decisions are then bit operations on the ledger: ``apply_policy`` masks the bits that a
named policy version enforces, and ``ablation`` counts what each rule decides alone, so trying another policy never
reads the texts again.

Everything is DataFrame expressions. Words are runs of characters other than space and U+0009 to U+000D.
A null text counts as a text without words. All other columns are carried through; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules by bit position. Positions are never reused, so old ledgers stay readable.
RULES = (
    "too_few_words",
    "repeated_passages",
    "many_symbols",
    "odd_word_length",
    "repeated_lines",
    "few_distinct_words",
    "mostly_capitals",
)
#: What each policy version enforces; bits outside a policy are recorded but decide nothing.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": RULES,
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals")
WINDOW = 8


def mask(policy: str) -> int:
    """The bits that a policy version enforces."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur more than once in the text, the first occurrence included.

    Windows are compared by 64-bit hash. Most texts repeat none, which a distinct count shows; only the others sort
    their windows, so that equal ones lie side by side, and add up the words the repeated ones cover.
    """
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Each window with the one before and the one after it in hash order.
        triples = F.arrays_zip(
            ordered.alias("own"),
            F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ordered).alias("before"),
            F.concat(F.slice(ordered, 2, F.size(ordered)), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))).alias("after"),
        )
        repeated = F.filter(triples, lambda t: (t["own"]["h"] == t["before"]["h"]) | (t["own"]["h"] == t["after"]["h"]))
        positions = F.sort_array(F.transform(repeated, lambda t: t["own"]["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            positions, first,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"])

    # The one-element transform binds the hashes to a variable, so that they are computed once.
    return F.transform(F.array(windows), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))[0].cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` that holds every measurement."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def values(w: Column, rows: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.size(F.split(body, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            (F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        )

    both = F.array(F.struct(words.alias("w"), lines.alias("l")))
    return docs.withColumn("measures", F.transform(both, lambda x: values(x["w"], x["l"]))[0])


def failures(m: Column) -> Column:
    """The failure bits, as a long, of a ``measures`` struct.

    Thresholds are wide: they catch symbol noise, shouting and loops, and pass ordinary prose in any language.
    """
    n = m["n_words"]
    tests = {
        "too_few_words": n < 20,
        "repeated_passages": 100 * m["n_repeat_words"] > 30 * n,
        "many_symbols": 10 * m["n_symbols"] > n,
        "odd_word_length": (m["word_chars"] < 2 * n) | (m["word_chars"] > 15 * n),
        "repeated_lines": (m["n_dup_lines"] >= 3) & (15 * m["n_dup_lines"] > n),
        "few_distinct_words": (n >= 50) & (100 * m["n_distinct_words"] < F.least(10 * n, F.lit(5000))),
        "mostly_capitals": 10 * m["n_capitals"] > 3 * m["word_chars"],
    }
    bits = F.lit(0).cast("long")
    for position, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(tests[rule], F.lit(1 << position)).otherwise(0).cast("long"))
    return bits


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``measures`` and the long ``failed_bits``: the whole record that policies read."""
    return measure(docs, text).withColumn("failed_bits", failures(F.col("measures")))


def fails(policy: str) -> Column:
    """Whether a ledger row fails a policy version."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(policy))) != 0


def apply_policy(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Ledger rows with the boolean ``kept``: true if no rule of the policy version fails."""
    return entries.withColumn("kept", ~fails(policy))


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many fail it alone.

    The second figure is what dropping the rule from the policy would bring back. Rows are first counted by their
    bits, so a few counters per task are all that is shuffled.
    """
    enforced = F.col("failed_bits").bitwiseAND(F.lit(mask(policy)))
    counts = entries.groupBy(enforced.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        counts.select("bits", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))
    )


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy version, with their own columns only."""
    judged = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select(
        "_row", F.col("text").alias("text"))
    return apply_policy(ledger(judged), policy).where("kept").select("_row.*")
