"""Text quality rules as a short-circuit cascade.

Every rule is a condition that rejects a text. Rules differ in cost (counting
symbols is cheap, finding repeated phrases is not) and in how many texts they
reject. Both are measured on a sample, and the rules are then evaluated in the
order of rejections per cost, each only on texts that no earlier rule rejected.
The order changes the running time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import WHITE, let, text_or_empty, words_of

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 500  # texts on which cost and selectivity are measured,
SAMPLE_CHARS = 50_000  # and their length at most; this bounds what the measurement holds


@dataclass(frozen=True)
class Rule:
    """A named condition over a text's counts (see :func:`with_counts`) that rejects the text."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def count_word_chars(text: Column) -> Column:
    """Code points outside white space."""
    return F.char_length(F.translate(text, WHITE, "")).cast("long")


def count_symbols(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE, "")) > 0)


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def count_repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text, first occurrence included."""
    def windows(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
                            | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)))
        places = F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    def repeats(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(marked), covered))

    return let(windows(words), repeats).cast("long")


def with_counts(text: Column, body: Callable[[Mapping[str, Column]], Column]) -> Column:
    """``body`` over all counts of a text by name; a null text counts as empty.

    The text is cut into words once, and only the counts that ``body`` comes to are computed.
    """
    text = text_or_empty(text)
    return let(words_of(text), lambda words: body({
        "n_words": F.size(words).cast("long"), "word_chars": count_word_chars(text), "n_symbols": count_symbols(text),
        "n_lines": F.size(_lines(text)).cast("long"), "n_dup_lines": count_duplicate_lines(text),
        "n_repeat_words": count_repeated_words(words)}))


#: Rejected: short texts, repetitive texts, texts full of symbols, texts made of the same lines.
RULES = (
    Rule("too_short", lambda n: n["n_words"] < 50),
    Rule("repetitive", lambda n: 100 * n["n_repeat_words"] > 50 * n["n_words"]),
    Rule("symbols", lambda n: 10 * n["n_symbols"] > n["word_chars"]),
    Rule("duplicate_lines", lambda n: 2 * n["n_dup_lines"] > n["n_lines"]),
)


def order_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per cost, both measured on up to ``SAMPLE_ROWS`` texts, best first.

    A cost is the time that a rule adds to a job that does nothing, each job timed when it is warm.
    """
    content = text_or_empty(F.col(text)).alias("text")
    # collected, because Spark then reads no more partitions than it needs
    first = docs.select(content).where(F.char_length("text") <= SAMPLE_CHARS).limit(SAMPLE_ROWS).collect()
    sample = docs.sparkSession.createDataFrame(first, "text string").coalesce(1).persist()

    def measured(rejects: Callable[[Mapping[str, Column]], Column]) -> tuple[int, float]:
        rejected = sample.where(with_counts(F.col("text"), rejects))
        rejected.count()
        began = time.perf_counter()
        return rejected.count(), time.perf_counter() - began

    try:
        _, idle = measured(lambda counts: F.lit(False))
        found = {rule.name: measured(rule.rejects) for rule in rules}
    finally:
        sample.unpersist()
    worth = {name: (rejected + 1) / max(seconds - idle, 0.001) for name, (rejected, seconds) in found.items()}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passes(counts: Mapping[str, Column], ordered: list[Rule]) -> Column:
    """True where no rule rejects; a rule runs only where the earlier ones did not reject."""
    verdict = F.lit(True)
    for rule in reversed(ordered):
        verdict = F.when(rule.rejects(counts), F.lit(False)).otherwise(verdict)
    return verdict


def good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text counts as empty and is rejected as too short. Rows are judged
    one by one, so repeated rows share their verdict.
    """
    ordered = order_rules(docs, text, rules)
    return docs.where(with_counts(F.col(text), lambda counts: passes(counts, ordered)))


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's counts and whether the rules keep it: ``doc_id``, the counts, ``kept``."""
    ordered = order_rules(docs, text, rules)
    counts = with_counts(F.col("text"), lambda counts: F.struct(*(c.alias(name) for name, c in counts.items())))
    # inline() computes each count once, although the verdict and the output both use it
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id", F.inline(F.array(counts)))
    return counted.withColumn("kept", passes({n: F.col(n) for n in counted.columns}, ordered))
