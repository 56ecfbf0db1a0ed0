"""Quality rules: each rule is evaluated once for each document, and its result
kept as one bit of a ledger; policies then read the bits.

A policy is a versioned choice of rules. Changing it, or asking what each rule
costs, reads only the ledger, never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.frames import BLANKS, WORD, fresh_names, let, with_results

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition on the measurements under which a document fails
#: it. The place in this table is the rule's bit; new rules go to the end.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 5 AND 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: Policy version to the rules it applies.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("too_short", "repetitive"),
    2: ("too_short", "repetitive", "symbols", "repeated_lines", "short_words", "long_words"),
}


def rule_bits(rules: tuple[str, ...]) -> int:
    """The ledger bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(r) for r in rules)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least
    twice, the first occurrence included; each word counts once.

    Sorting the windows puts equal ones side by side. The sort runs on numbers
    that hold half a hash and the position, which leaves few candidates; these
    are sorted again by their words, so the result is exact. What remains is
    the length of the union of the windows.
    """
    def shares(items: Column, same) -> Column:
        return F.filter(items, lambda x, i: F.coalesce(same(x, F.get(items, i - 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False)))

    def window(w: Column, i: Column) -> list[Column]:
        return [F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)]

    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("bigint").alias("n"))
        step = lambda acc, p: F.struct(p.alias("at"), (acc["n"] + F.least(F.lit(3), p - acc["at"])).alias("n"))
        return F.aggregate(positions, start, step, lambda acc: acc["n"])

    def count(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(F.xxhash64(*window(w, i)), 32).bitwiseOR(i.cast("bigint")))
        near = let(F.sort_array(hashed), lambda s: shares(s, lambda a, b: F.shiftright(a, 32) == F.shiftright(b, 32)))
        places = F.transform(near, lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int"))
        exact = let(F.sort_array(F.transform(places, lambda i: F.struct(F.array(*window(w, i)).alias("w"), i.alias("i")))),
                    lambda s: shares(s, lambda a, b: a["w"] == b["w"]))
        return covered(F.sort_array(F.transform(exact, lambda x: x["i"])))

    return let(words, lambda w: F.when(F.size(w) >= 4, count(w)).otherwise(F.lit(0).cast("bigint")))


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, for a text that is not null. Words are runs of
    characters other than ASCII white space; lines are split at line feeds, and
    those without a word are not counted."""
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_lines": F.size(lines).cast("bigint"),
        "n_repeat_words": repeated_words(words),
    }


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with the measurements and ``failures``,
    which has the bit of each rule that the document fails.

    A null text has no words; columns with the names of results are replaced;
    repeated rows are judged one by one. One scan, no shuffle, no Python.
    """
    text, = fresh_names(docs, "whole_text")
    base = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    measured = base.select(*with_results(base, measurements(F.col(text)))).drop(text)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = reduce(lambda a, b: a.bitwiseOR(b), bits).cast("bigint")
    return measured.select(*with_results(measured, {"failures": failures}))


def passes(policy: int) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many the
    policy would keep if this rule alone were dropped.

    The ledger is first summed up by its bits, so at most one row for each
    combination of rules is left to compare with each rule.
    """
    mask = rule_bits(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits((r,))).cast("bigint").alias("bit")) for r in POLICIES[policy]])
    each = patterns.select("bits", "n", F.inline(rules))
    count = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        count(F.col("bits") == 0).alias("kept"),
        count(F.col("bits").bitwiseAND(F.bitwise_not(F.col("bit"))) == 0).alias("kept_without_rule"))
