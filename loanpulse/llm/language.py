"""Language identification in two steps: the language family first, then the language.

A text is described by the mean of its character trigrams' weights, so a linear
model scores it with one table lookup per character. Families are told apart by
linear support vector machines trained one against one, and so are the languages
within a family: related languages share most trigrams, and a model that sees
only them spends its weights on what differs.

Training uses a bounded sample of labelled texts and Spark's own linear SVM;
scoring reads every text whole, in slices, with memory that does not grow with
the text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir

#: Prediction for texts that are null or have no letter.
UNDETERMINED = "und"
#: Families of languages by code; a language outside the table is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
    "semitic": ("ar", "he"),
    "indo-aryan": ("hi", "bn", "ur", "mr"),
}
#: Labelled texts used for training, about so many per language (all, if there are fewer).
SAMPLE_PER_LANGUAGE = 1000
#: Score below which no language stands out: both steps are close to a coin toss.
LEAST_SCORE = 0.26
#: Trigrams are counted in so many hashed columns.
BUCKETS = 4096
#: Characters read at once.
SLICE = 1 << 20

_SCALE = 100.0


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed columns of the text's character trigrams, with a space before and after it, slice by slice."""
    text = f" {text.lower()} "
    for at in range(0, len(text) - 2, SLICE):
        c = np.frombuffer(text[at : at + SLICE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        h = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D)
        yield (h ^ (h >> np.uint32(15))) % np.uint32(BUCKETS)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            counts = sum((np.bincount(t, minlength=BUCKETS) for t in _trigrams(text)), np.zeros(BUCKETS))
            rows.append(counts * (_SCALE / max(1, counts.sum())))
        yield pd.DataFrame({"lang": batch["lang"], "profile": rows})


def family_of(lang: str) -> str:
    """The family of a language code; the code itself if it is in no listed family."""
    return next((family for family, langs in FAMILIES.items() if lang in langs), lang)


@dataclass(frozen=True)
class LanguageModel:
    """Pairwise linear models: ``pairs[k]`` are two classes, column k of ``weights`` votes for the first if positive."""

    languages: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray
    biases: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a letter or a label are left out.

    If no labelled text is left, the model knows no language.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), (), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    sampled = usable.sampleBy("lang", {x: min(1.0, SAMPLE_PER_LANGUAGE / n) for x, n in counts.items()}, seed=17)
    profiles = sampled.mapInPandas(_profiles, "lang string, profile array<double>").select("lang", array_to_vector("profile").alias("features")).checkpoint()
    languages = tuple(sorted(counts))
    families = sorted({family_of(x) for x in languages})
    members = {f: [x for x in languages if family_of(x) == f] for f in families}
    contests = [(a, b, members[a], members[b]) for a, b in itertools.combinations(families, 2)]
    contests += [(a, b, [a], [b]) for f in families for a, b in itertools.combinations(members[f], 2)]
    weights, biases = np.zeros((BUCKETS, len(contests))), np.zeros(len(contests))
    for k, (_, _, first, second) in enumerate(contests):
        rows = profiles.where(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        weights[:, k], biases[k] = model.coefficients.toArray() * _SCALE, model.intercept
    return LanguageModel(languages, tuple(c[:2] for c in contests), weights.astype(np.float32), biases)


def _winner(classes: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
    """The class with most one-against-one wins (ties: the larger sum of margins), and its narrowest win as a probability."""
    if len(classes) == 1:
        return classes[0], 1.0
    against = {c: [m if a == c else -m for (a, b), m in margins.items() if c in (a, b)] for c in classes}
    best = max(classes, key=lambda c: (sum(m > 0 for m in against[c]), sum(against[c])))
    return best, float(1 / (1 + np.exp(-np.clip(2 * min(against[best]), -30, 30))))


def guess_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double>`` for each text; score is from 0 to 1.

    Texts that are null or have no letter get ``und`` and 0, and so do all texts
    if the model knows no language.
    """
    families = sorted({family_of(x) for x in model.languages})
    members = {f: [x for x in model.languages if family_of(x) == f] for f in families}
    columns = {p: k for k, p in enumerate(model.pairs)}
    levels = [families, *members.values()]
    within = [{p: columns[p] for p in itertools.combinations(level, 2)} for level in levels]
    weights, biases = model.weights, model.biases

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if text is None or not families:
                found.append((UNDETERMINED, 0.0))
                continue
            total, n = np.zeros(len(biases)), 0
            for t in _trigrams(text):
                total += np.bincount(t, minlength=BUCKETS) @ weights
                n += len(t)
            margin = total / n + biases
            family, sure = _winner(families, {p: margin[k] for p, k in within[0].items()})
            lang, surer = _winner(members[family], {p: margin[k] for p, k in within[1 + families.index(family)].items()})
            found.append((lang, sure * surer))
        return pd.DataFrame(found, columns=["lang", "score"])

    return guess.asNondeterministic()(F.when(has_letter(text), text))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the column ``text`` alone; see :func:`guess_language`.

    Columns that already have one of these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    guessed = documents.select(*kept, guess_language(F.col("text"), model).alias("_guess"))
    return guessed.select(*kept, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))


def in_known_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` that have a language; columns are unchanged.

    Texts without a letter go, and texts that fit no language better than
    another. A null ``lang``, if there is such a column, is filled in. If the model
    knows no language, all texts with a letter stay.
    """
    columns = [F.coalesce("lang", "_guess.lang").alias("lang") if c == "lang" else F.col(f"`{c}`") for c in documents.columns]
    if not model.languages:
        return documents.where(has_letter(F.col("text")))
    guessed = documents.withColumn("_guess", guess_language(F.col("text"), model))
    return guessed.where((F.col("_guess.lang") != UNDETERMINED) & (F.col("_guess.score") >= LEAST_SCORE)).select(*columns)
