"""A ledger of quality rules: each rule is evaluated once and stored as a bit.

Policies name the rules that reject a document.  A new policy, or the question
what one rule contributes, needs only the stored bits, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.text import WHITE_SPACE, let, words

# Rule name -> condition on the measurements under which a document fails it.
# The order fixes each rule's bit, so new rules go to the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 2 * n_dup_lines > n_lines",
    "shouting": "n_letters > 0 and 2 * n_capitals > n_letters",
    "exclaiming": "5 * n_exclamations > n_words",
    "table_cells": "5 * n_bars > n_words",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)",
}

BASE = ("too_short", "repeated_words")

# Policy name and version -> the rules that reject a document.
POLICIES = {
    "base_v1": BASE,
    "prose_v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _without(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` the pattern removes."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def repeat_words(tokens: Column, length: int = 3) -> Column:
    """Words covered by runs of ``length`` words that stand twice or more in the text."""

    def covered(runs: Column) -> Column:
        """``runs`` is sorted by hash, so equal runs are neighbours."""
        same = lambda x, i: (x["run"] == F.get(runs, i - 1)["run"]) | (x["run"] == F.get(runs, i + 1)["run"])
        places = F.sort_array(F.transform(F.filter(runs, same), lambda x: x["at"]))
        reach = lambda p: F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(length)), F.lit(length)))
        return let(places, lambda p: F.aggregate(reach(p), F.lit(0), lambda a, b: a + b))

    def of(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0)).otherwise(let(F.sort_array(pairs), covered))

    def hashes(w: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)])
        return F.transform(F.sequence(F.lit(0), F.size(w) - length), run)

    return F.when(F.size(tokens) < length, F.lit(0)).otherwise(let(tokens, lambda w: let(hashes(w), of))).cast("long")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per document its measurements and ``failures``, one bit for each failed rule.

    A null text counts as empty: no words, and it fails ``too_short``.  Repeated
    rows are measured one by one; columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", text.alias("text"), words(text).alias("w"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("l"))
    measured = base.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        _without(F.col("text"), WHITE_SPACE).alias("white"),
        F.char_length("text").cast("long").alias("chars"),
        _without(F.col("text"), r"[#*$%&|<>]+").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        repeat_words(F.col("w")).alias("n_repeat_words"),
        F.size("l").cast("long").alias("n_lines"),
        _without(F.col("text"), r"\p{L}+").alias("n_letters"),
        _without(F.col("text"), r"\p{Lu}+").alias("n_capitals"),
        _without(F.col("text"), r"!+").alias("n_exclamations"),
        _without(F.col("text"), r"\|+").alias("n_bars"),
    ).withColumn("word_chars", F.col("chars") - F.col("white"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures).drop("white", "chars")


def rejected(policy: str, failures: str = "failures") -> Column:
    """Whether a policy rejects the document that has these failure bits."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail nothing else.

    The second number is what the policy would keep without that rule.
    """
    counted = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return counted.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failed_alone"),
    )
