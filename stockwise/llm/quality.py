"""Rule-based document quality, as a short-circuit cascade.

Method: every rule's rejections are counted on a sample and its time is
measured, after a run that warms up Spark; rules
then run in order of rejections per second, and a document that one rule
rejects is not shown to the later ones. The order changes the cost only:
a document is kept if no rule rejects it, in whatever order they run.

Everything is built of Spark's own functions. Words are runs of characters
other than ASCII white space.

Results for odd input: a NULL or empty text has no words, counts of zero,
and is rejected for being short; equal rows get equal results; an empty
table gives an empty result; other columns pass through ``keep_documents``
untouched whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.sources.store import cut_lineage, drop_copies

#: Rows of the sample that costs and rejections are estimated on.
SAMPLE_ROWS = 2_000
#: Timed runs of each rule on the sample; the shortest counts.
TIMED_RUNS = 2

#: A text and its words to whether the rule rejects the document.
Rule = Callable[[Column, Column], Column]

_SPACES = "\t\n\x0b\f\r"
_SYMBOLS = r"[#*$%&|<>]"
#: Words of a window in which repetition is looked for.
_WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    for space in _SPACES:  # cheaper than splitting at a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_word_chars(words: Column) -> Column:
    """Characters in words."""
    return F.length(F.array_join(words, "")).cast("long")


def _count(text: Column, pattern: str) -> Column:
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def count_symbols(text: Column) -> Column:
    """Characters that prose hardly uses."""
    return _count(text, _SYMBOLS)


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def count_repeated_words(words: Column) -> Column:
    """Words inside a window of five words found twice or more in the text.

    Windows are compared by a 64-bit hash. Only a text with an equal pair is
    sorted, to find where its repeated windows start; each start adds the
    words that the starts before it have not covered.
    """
    none = F.lit(0).cast("long")

    def of_windows(w: Column) -> Column:
        placed = F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(
            _let(F.sort_array(placed), of_sorted)
        )

    def of_sorted(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))
        starts = F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
        return F.aggregate(
            F.sort_array(starts),
            F.struct(none.alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct(
                (acc["n"] + i + _WINDOW - F.greatest(acc["end"], i)).cast("long").alias("n"),
                (i + _WINDOW).alias("end"),
            ),
            lambda acc: acc["n"],
        )

    hashes = F.transform(
        F.slice(words, 1, F.size(words) - _WINDOW + 1),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + j) for j in range(1, _WINDOW))),
    )
    return F.when(F.size(words) <= _WINDOW, none).otherwise(_let(hashes, of_windows))


def _stutters(words: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False))))


#: Too little text, or a fifth of its words in repeated windows.
BASE_RULES: dict[str, Rule] = {
    "short": lambda text, words: F.size(words) < 10,
    "repetitive": lambda text, words: 100 * count_repeated_words(words) > 20 * F.size(words),
}
#: Tables, markup and code; capitals throughout; stuttering; no real words.
STYLE_RULES: dict[str, Rule] = {
    "symbols": lambda text, words: 10 * count_symbols(text) > F.size(words),
    "capitals": lambda text, words: 2 * _count(text, r"\p{Lu}+") > _count(text, r"\p{L}+"),
    "stutter": lambda text, words: 5 * _stutters(words) > F.size(words),
    "repeated_lines": lambda text, words: 2 * count_repeated_lines(text)
    > F.size(F.split(F.coalesce(text, F.lit("")), "\n")),
}


def rule_order(
    docs: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS, first: dict[str, Rule] | None = None
) -> list[str]:
    """Names of ``rules`` by rejections per second on a sample of ``docs``,
    without the documents that the rules in ``first`` reject."""
    total = docs.count()
    if not total:
        return list(rules)
    text = F.col("text").cast("string")
    sample = docs.select(text.alias("text")).sample(min(1.0, sample_rows / total), seed=7)
    if first:
        sample = sample.where(~_let(words_of(F.col("text")), lambda w: rejects(F.col("text"), w, first, list(first))))
    sample = cut_lineage(sample.coalesce(8))

    def run(rule: Rule) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(_let(words_of(F.col("text")), lambda w: rule(F.col("text"), w)))).first()[0]
        return rejected, time.perf_counter() - began

    timed = {"": lambda text, words: F.size(words) < 0, **rules}
    rejected = {name: run(rule)[0] for name, rule in timed.items()}  # also compiles each query
    rounds = [{name: run(rule)[1] for name, rule in timed.items()} for _ in range(TIMED_RUNS)]
    drop_copies(sample)
    seconds = {name: min(r[name] for r in rounds) for name in timed}
    # Reading and splitting take their time in any case.
    return sorted(rules, key=lambda n: -(rejected[n] + 0.5) / max(seconds[n] - seconds[""], 0.001))


def rejects(text: Column, words: Column, rules: dict[str, Rule], order: Sequence[str]) -> Column:
    """Whether any rule rejects; a rule runs only if those before it did not."""
    found = F.lit(False)
    for name in reversed(order):
        found = F.when(rules[name](text, words), F.lit(True)).otherwise(found)
    return found


def keep_documents(docs: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    ``order`` (of the names in ``BASE_RULES`` and ``STYLE_RULES``) saves the
    sampling where an earlier run of ``rule_order`` has found it.
    """
    rules = BASE_RULES | STYLE_RULES
    order = order or rule_order(docs, rules)
    text = docs["text"].cast("string")
    return docs.where(~_let(words_of(text), lambda words: rejects(text, words, rules, order)))


def describe_documents(docs: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Counts of each document, whether the base rules reject it
    (``base_failed``), and whether the whole cascade keeps it (``kept``)."""
    order = order or rule_order(docs, STYLE_RULES, first=BASE_RULES)
    text, words = F.col("text"), F.col("words")
    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("words", words_of(text))
    counted = counted.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        count_word_chars(words).alias("word_chars"),
        count_symbols(text).alias("n_symbols"),
        count_repeated_lines(text).alias("n_dup_lines"),
        count_repeated_words(words).alias("n_repeat_words"),
        "text",
        "words",
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # The cascade goes on with what the base rules keep.
    kept = F.when(failed, F.lit(False)).otherwise(~rejects(text, words, STYLE_RULES, order))
    return counted.withColumns({"base_failed": failed, "kept": kept}).drop("text", "words")
