"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule names a ratio or count of a text, with the least and the greatest
value that passes. :func:`with_rules` turns the table into Spark columns, so
adding or tuning a rule is a change of data, and all rules are evaluated in one
pass over the texts without user functions.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "the be to of and that have with is in it for was on are as by this from at "
    "der die das und ist nicht ein eine zu den mit von auf für im sich "
    "le la les de des du et est un une que qui dans pour sur au "
    "el los las y en una por con para del se no lo "
    "il di che non per sono "
    "o os um uma não com "
    "het een van niet dat"
).split()

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """``measure``, a SQL expression over the measures of a text, has to lie between ``least`` and ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that decide alone whether a text is long and varied enough.
BASE_RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("repeated_windows", "100 * n_repeat_words - 30 * n_words", most=0),
)
#: Further rules on texts that pass the base rules; measures are per word or per line. The stop words are those of
#: languages in Latin letters, so texts in other scripts are not measured by them.
RULES = (
    Rule("word_length", "word_chars / n_words", least=2, most=15),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop_words", "if(2 * n_latin_letters >= word_chars, n_stop_words / n_words, 1)", least=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines / n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines / n_lines", most=0.3),
)

_SPACE = r" \t\n\x0B\f\r"


def _doubled(hashes: str, words: int) -> Column:
    """Hashes of runs of twice as many words, from the column of hashes of runs of ``words`` words."""
    later = F.slice(hashes, words + 1, F.size(hashes))
    both = F.zip_with(hashes, later, lambda a, b: F.shiftleft(a, words).bitwiseXOR(b))
    return F.slice(both, 1, F.greatest(F.size(hashes) - words, F.lit(0)))


def _with_repeated_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the column ``_words``.

    Every step is a column of its own, so that it is computed once per text. Few
    texts repeat even half a window; only those have their windows sorted.
    """
    halves = documents.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w))).withColumn("_two", _doubled("_one", 1)).withColumn("_four", _doubled("_two", 2))
    windows = halves.withColumn("_eight", F.when(F.size(F.array_distinct("_four")) < F.size("_four"), _doubled("_four", 4)))
    ranked = windows.withColumn("_ranked", F.array_sort(F.transform("_eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = F.zip_with("_ranked", F.slice("_ranked", 2, F.size("_eight")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = ranked.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(same))))
    steps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_eight")), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_one", "_two", "_four", "_eight", "_ranked", "_starts")


def with_measures(documents: DataFrame) -> DataFrame:
    """Add the measures that rules refer to, from the column ``text``; null counts as a text without words.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line), n_repeat_words (words in windows of eight that the text holds
    twice or more), n_stop_words (words that are stop words, in any case), n_latin_letters,
    n_bullet_lines and n_ellipsis_lines. Columns that already have these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, rf"\A[{_SPACE}]+|[{_SPACE}]+\z", "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{_SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{_SPACE}]"))
    split = documents.withColumns({"_words": words, "_lines": lines})
    count = lambda pattern: F.size(F.filter("_lines", lambda x: x.rlike(pattern))).cast("long")
    return _with_repeated_words(split).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "n_latin_letters": F.length(F.regexp_replace(text, "[^A-Za-z]+", "")).cast("long"),
            "n_bullet_lines": count(r"^\s*[-*•]"),
            "n_ellipsis_lines": count(r"(\.\.\.|…)\s*$"),
        }
    ).drop("_words", "_lines")


def _broken(rule: Rule) -> Column:
    value = F.expr(rule.measure)
    outside = [value < rule.least] if rule.least is not None else []
    outside += [value > rule.most] if rule.most is not None else []
    return outside[0] | outside[1] if len(outside) == 2 else outside[0]


def with_rules(documents: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``broken_rules`` (names) and ``kept`` to every row.

    A text is kept if it breaks no rule. Texts that fail a base rule are not
    measured against the others.
    """
    names = lambda table: F.filter(F.array(*(F.when(_broken(r), F.lit(r.name)) for r in table)), lambda x: x.isNotNull())
    measured = with_measures(documents).withColumn("_base", names(base))
    broken = F.when(F.size("_base") > 0, F.col("_base")).otherwise(names(rules))
    judged = measured.withColumns({"base_failed": F.size("_base") > 0, "broken_rules": broken}).drop("_base")
    return judged.withColumn("kept", F.size("broken_rules") == 0)
