"""Quality rules for texts: one table of thresholds, compiled into one Spark projection.

Each measure is a column expression over the text, built from Spark's own functions only, so the
rules run where the table is scanned: no shuffle, no user function. A text is kept when every
measure lies within its bounds.

Defined cases: a null text counts as an empty one; a text without words has ratios of 0 and fails
the length rule; repeated rows get the same verdict; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pseudotrail.llm.words import WORD_BREAK

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "are", "this", "was",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine",
    "le", "la", "les", "des", "et", "que", "dans", "pour", "une", "est", "un", "du",
    "el", "los", "las", "del", "y", "en", "por", "con", "una", "se", "de", "lo",
)

#: Marks of markup, code and tables rather than prose.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` (a field of `text_measures`) lies between the bounds, which are included."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Rules every text must pass before its style is judged.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_ratio", high=0.5))

#: Rules on style; the bounds follow those published for large web corpora.
STYLE_RULES = (
    Rule("mean_word_chars", low=3, high=10),
    Rule("symbol_ratio", high=0.1),
    Rule("exclamation_ratio", high=0.1),
    Rule("capital_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words covered by a run of ``size`` words that the same text holds twice or more.

    Each run becomes one number: its hash above, its place below. Sorting these numbers brings equal
    runs together, and the places of equal neighbours give the covered words.
    """
    def places(runs: Column, bits: Column) -> Column:
        equal = F.filter(F.sequence(F.lit(0), F.size(runs) - 2), lambda i: F.call_function(
            "shiftrightunsigned", F.get(runs, i).bitwiseXOR(F.get(runs, i + 1)), bits) == 0)
        place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        return _let(equal, lambda equal: F.array_sort(F.concat(
            *(F.transform(equal, lambda i: place(F.get(runs, i + k))) for k in (0, 1)))))

    def covered(words: Column, bits: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(words) - size),
            lambda i: F.call_function("shiftleft", F.xxhash64(*(F.get(words, i + k) for k in range(size))), bits)
            .bitwiseOR(i.cast("long")))
        zero = F.lit(0).cast("long")
        return F.aggregate(
            _let(F.sort_array(runs), lambda runs: places(runs, bits)), F.struct(zero.alias("n"), zero.alias("end")),
            lambda seen, at: F.struct((seen["n"] + at + size - F.greatest(at, seen["end"])).alias("n"),
                                      (at + size).alias("end")),
            lambda seen: seen["n"])

    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(_let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: covered(hashes, F.length(F.bin(F.size(words).cast("long"))))))


def text_measures(text: Column) -> Column:
    """Counts and ratios of a text as one struct: words, symbols, stop words, lines and repetition."""
    text = F.coalesce(text, F.lit(""))
    count = lambda marks: F.length(F.regexp_replace(text, f"[^{marks}]+", "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WORD_BREAK), lambda word: word != "")

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - count(r"\x20\x09-\x0D")).alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: word.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            count("!").alias("n_exclamations"),
            count(r"\p{Lu}").alias("n_capitals"))

    def ratios(c: Column) -> Column:
        share = lambda part, whole: F.when(c[whole] > 0, c[part] / c[whole]).otherwise(F.lit(0.0))
        return F.struct(
            *(c[name].alias(name) for name in
              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            share("word_chars", "n_words").alias("mean_word_chars"),
            share("n_symbols", "n_words").alias("symbol_ratio"),
            share("n_exclamations", "n_words").alias("exclamation_ratio"),
            share("n_capitals", "word_chars").alias("capital_ratio"),
            share("n_stop_words", "n_words").alias("stop_word_ratio"),
            share("n_dup_lines", "n_lines").alias("dup_line_ratio"),
            share("n_repeat_words", "n_words").alias("repeat_ratio"))

    return _let(_let(words, lambda w: counts(w, lines)), ratios)


def passes(measures: Column, rules: Sequence[Rule]) -> Column:
    """True where every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            verdict = verdict & (value >= rule.low)
        if rule.high is not None:
            verdict = verdict & (value <= rule.high)
    return verdict


def judge(docs: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES,
          style: Sequence[Rule] = STYLE_RULES, into: str = "quality") -> DataFrame:
    """``docs`` with one more struct column: the measures, ``base_failed`` and ``kept``."""
    def verdict(m: Column) -> Column:
        return F.struct(m.alias("measures"), (~passes(m, base)).alias("base_failed"),
                        passes(m, [*base, *style]).alias("kept"))

    return docs.withColumn(into, _let(text_measures(docs[text]), verdict))
