"""Quality rules for documents, checked cheapest rejection first.

Rules differ in what they cost and in how many documents they reject. Both are
estimated on a sample, and the rules are put in order of rejections per second,
so that most bad documents leave before the costly rules run. The order changes
the work, not the verdict. All rules are built from Spark SQL expressions.
"""

from __future__ import annotations

import statistics
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.sources.tables import read_table

SAMPLE_ROWS, TIMINGS = 2000, 5
WINDOW = 5
_BLANK = "[\\x20\\x09-\\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BLANK), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of WINDOW words found twice or more in the text, first occurrences included.

    Each run is one number: its hash, with the lowest bits replaced by its position.
    Equal runs are neighbours once the numbers are sorted.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    bits = F.length(F.bin(F.size(words)))

    def starts(runs: Column) -> Column:
        placed = F.transform(runs, lambda run, i: F.call_function("shiftleft", run, bits).bitwiseOR(i.cast("long")))
        return over(F.sort_array(placed), repeated)

    def repeated(placed: Column) -> Column:
        run = lambda x: F.call_function("shiftright", x, bits)
        twice = F.filter(placed, lambda x, i: (run(x) == run(F.get(placed, i - 1))) | (run(x) == run(F.get(placed, i + 1))))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return over(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask))), covered)

    def covered(starts: Column) -> Column:
        gap = lambda s, i: F.least(F.lit(WINDOW).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW).cast("long")))
        return F.aggregate(F.transform(starts, gap), F.lit(0).cast("long"), lambda a, b: a + b)

    any_repeat = lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), starts(runs)).otherwise(F.lit(0).cast("long"))
    return F.when(F.size(words) > WINDOW, over(runs, any_repeat)).otherwise(F.lit(0).cast("long"))


def over(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return over(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


#: What is reported of every document, from a text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
    "n_dup_lines": lambda text, words: repeated_lines(text),
    "n_repeat_words": lambda text, words: repeated_words(words),
}

#: What only rules look at, and so is worked out only for documents that no rule before has rejected.
RULE_MEASURES = MEASURES | {
    "n_distinct_words": lambda text, words: F.size(F.array_distinct(words)).cast("long"),
    "n_broken_chars": lambda text, words: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[\\x00-\\x08\\x0E-\\x1F\\x7F\\uFFFD]")).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails(value of the measure, number of words)`` holds."""

    name: str
    measure: str
    fails: Callable[[Column, Column], Column]


RULES = (
    Rule("too_short", "n_words", lambda value, n: value < 10),
    Rule("repetitive", "n_repeat_words", lambda value, n: value * 100 > n * 20),
    Rule("symbols", "n_symbols", lambda value, n: value * 10 > n * 3),
    Rule("repeated_lines", "n_dup_lines", lambda value, n: value * 10 > n),
    Rule("odd_words", "word_chars", lambda value, n: (value < n * 2) | (value > n * 20)),
    # Distinct words grow about as the square root of all words; prose has many times that.
    Rule("few_distinct_words", "n_distinct_words", lambda value, n: value * value * 4 < n),
    Rule("broken_characters", "n_broken_chars", lambda value, n: value * 2 > n),
)


def order_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejected documents per second on about SAMPLE_ROWS documents, best first.

    The sample is drawn evenly from all of ``docs``, and only its rows are shuffled. A rule's
    cost is the median of several runs, less that of a run that only reads the sample.
    Rules that reject nothing there come last, as listed.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    texts = docs.select(F.col(text_col).alias("text")).sample(share, seed=7).repartition(8)
    sample = texts.withColumn("words", words_of(F.col("text"))).cache()
    sample.count()

    def run(failed: Column) -> tuple[int, float]:
        times = []
        for _ in range(TIMINGS):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(failed)).first()[0]
            times.append(time.perf_counter() - began)
        return rejected, statistics.median(times)

    idle, rates = run(F.size("words") < 0)[1], {}
    for rule in rules:
        rejected, seconds = run(rule.fails(RULE_MEASURES[rule.measure](F.col("text"), F.col("words")), F.size("words")))
        rates[rule.name] = rejected / max(seconds - idle, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -rates[rule.name])


def _first_failure(rules: list[Rule], value: Callable[[Rule], Column], n_words: Column) -> Column:
    """The name of the first rule that a document fails, else null; later rules are not evaluated."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.fails(value(rule), n_words), F.lit(rule.name))
    return verdict


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns.

    A null text has no words and is rejected as too short. Repeated rows are judged
    alike, and columns of any name pass through.
    """
    text, rules = F.col(text_col), order_rules(docs, text_col)

    # The words are bound once: Spark may copy a filter's expressions, and would split the text for every use.
    def failure(words: Column) -> Column:
        return _first_failure(rules, lambda rule: RULE_MEASURES[rule.measure](text, words), F.size(words))

    return docs.where(over(words_of(text), failure).isNull())


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's measures and verdict, one row per input row.

    ``base_failed`` says that it is too short or repetitive, ``kept`` that it passes
    every rule. Rules on the reported measures cost nothing more and come first. The
    others follow by rejections per second, each only for documents not yet rejected.
    """
    text, words = F.col("text"), F.col("words")
    held = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text")).withColumn("words", words_of(text))
    measured = held.select(id_col, "text", "words", *(make(text, words).alias(name) for name, make in MEASURES.items()))
    value = lambda rule: F.col(rule.measure) if rule.measure in MEASURES else RULE_MEASURES[rule.measure](text, words)
    base = [r for r in RULES if r.name in ("too_short", "repetitive")]
    reported = [r for r in RULES if r.measure in MEASURES]
    ordered = reported + order_rules(docs, text_col, tuple(r for r in RULES if r not in reported))
    return measured.select(
        id_col,
        *MEASURES,
        _first_failure(base, value, F.col("n_words")).isNotNull().alias("base_failed"),
        _first_failure(ordered, value, F.col("n_words")).isNull().alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, data_dir, "documents"))
