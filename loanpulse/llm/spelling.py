"""Group the spelling variants of a corpus's vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A rare word beside a much more frequent near word is taken as its
variant; following such links leads to the word that a group of variants stems
from.

Near words share what lies before and after the differing character. The
vocabulary is therefore dealt into groups of words that agree outside one
*segment* of their characters, first halves and second halves; groups of more than
``GROUP_WORDS`` words are dealt again by smaller segments until they are small
enough. Every pair of near words meets in exactly one group: the one whose
segment holds the first character at which they differ.

Inside a group, a bit-sliced index holds a bitset over its words for every
(position, letter) of the segment. Reading a word's letters one after the other,
each with a few operations on bitsets, keeps track at once of the words that
agree so far and of those that agree but for one error, with positions shifted by
one for inserted and deleted letters. Numpy does this for all words of a block at
the same time, 64 words to the machine word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir

#: A maximal run of Latin letters.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter and rarer words take no part.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: How many times as frequent as a variant its form is at least.
FORM_RATIO = 5
#: Words in a group that is not dealt further.
GROUP_WORDS = 8192
#: Words whose groups share one index; a larger group has one of its own.
BLOCK_WORDS = 1024
#: Words that one task takes at a time, in whole groups.
TASK_WORDS = 40_000


def lower_ascii(text: str) -> str:
    """Lower-case ``A-Z`` and nothing else."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _counted(texts: pd.Series) -> pd.DataFrame:
    counts: Counter[str] = Counter()
    for text in texts:
        if text:
            counts.update(w for w in RUN.findall(lower_ascii(text)) if len(w) >= LEAST_LENGTH)
    return pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": object, "n": "int64"})


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield _counted(batch["text"])


def vocabulary(documents: DataFrame) -> DataFrame:
    """``(word, n)``: the words of all texts with their number of occurrences."""
    counted = documents.select("text").mapInPandas(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


# ------------------------------------------------------------ one block of words


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as bitsets of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    spare = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, spare)]).view("<u8")


def _near_in_block(letters: np.ndarray, longer: np.ndarray, group: np.ndarray, last: bool) -> np.ndarray:
    """For every word of a block, the bitset of its near words whose first difference lies in the segment.

    ``letters`` has a row per word: the characters of the segment, of which there
    is one more where ``longer`` is set. ``group`` numbers the groups, and
    ``last`` says that the segment ends the word, so that a final letter may be extra.
    """
    size = letters.shape[1] - 1
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    index = [_bits(codes[:, at] == np.arange(len(alphabet))[:, None]) for at in range(size + 1)]
    equal = _bits(group == np.arange(group[-1] + 1)[:, None])[group]
    is_long = _bits(longer[None, :])[0]
    replaced, inserted, deleted = (np.zeros_like(equal) for _ in range(3))
    for at in range(size):
        here = index[at][codes[:, at]]
        inserted = (inserted | equal) & index[at + 1][codes[:, at]]
        deleted = (deleted | equal) & index[at][codes[:, at + 1]]
        replaced = (replaced & here) | (equal & ~here)
        equal = equal & here
    inserted, deleted = (x | equal if last else x & ~equal for x in (inserted, deleted))
    from_short = (replaced & ~is_long) | (inserted & is_long)
    return np.where(longer[:, None], deleted & ~is_long, from_short)


def _near_words(words: pd.DataFrame) -> pd.DataFrame:
    """Number of near words and the most frequent one for every word that has any, over whole groups."""
    words = words.sort_values(["size", "begin", "end", "context", "n", "word"], ascending=[True, True, True, True, False, True], ignore_index=True)
    place = words[["size", "begin", "end"]].to_numpy(np.int64)
    context = words["context"].to_numpy(object)
    new_place = np.append(True, (place[1:] != place[:-1]).any(axis=1))
    first = np.flatnonzero(new_place | np.append(True, context[1:] != context[:-1]))
    sizes = np.diff(np.append(first, len(words)))
    several = sizes > 1
    blocks: list[list[tuple[int, int]]] = []
    held, at_place = BLOCK_WORDS, None
    for start, count in zip(first[several].tolist(), sizes[several].tolist(), strict=True):
        where = tuple(place[start])
        if held + count > BLOCK_WORDS or where != at_place:
            blocks.append([])
            held, at_place = 0, where
        blocks[-1].append((start, count))
        held += count
    text, n = words["word"].to_numpy(object), words["n"].to_numpy(np.int64)
    found = []
    for block in blocks:
        rows = np.concatenate([np.arange(start, start + count) for start, count in block])
        group = np.repeat(np.arange(len(block)), [count for _, count in block])
        length, begin, end = place[rows[0]].tolist()
        longer = np.array([len(w) > length for w in text[rows]])
        parts = [w[begin : end + more] for w, more in zip(text[rows], longer.tolist(), strict=True)]
        letters = np.array(parts, f"<U{end - begin + 1}").view("<u4").reshape(len(rows), -1)
        near = _near_in_block(letters, longer, group, end == length)
        counts = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(counts)
        # Words lie in order of falling frequency within a group, so the lowest bit is the most frequent near word.
        word64 = (near[some] != 0).argmax(axis=1)
        bits = near[some, word64]
        best = rows[64 * word64 + np.bitwise_count((bits & -bits) - np.uint64(1))]
        found.append(pd.DataFrame({"word": text[rows[some]], "n_near": counts[some], "best": text[best], "best_n": n[best]}))
    columns = ["word", "n_near", "best", "best_n"]
    return pd.concat(found)[columns] if found else pd.DataFrame([], columns=columns)


# ------------------------------------------------------------ the whole vocabulary


def _segments(begin: Column, end: Column) -> Column:
    """Both halves of a segment."""
    middle = F.floor((begin + end) / 2).cast("int")
    return F.explode(F.array(F.struct(begin.alias("begin"), middle.alias("end")), F.struct(middle.alias("begin"), end.alias("end"))))


def _dealt(words: DataFrame) -> DataFrame:
    """Deal ``(word, n, size, begin, end)`` to groups of a bounded size; adds ``context``, what a group's words share."""
    settled, left = [], words
    while True:
        halves = left.select("word", "n", "size", _segments(F.col("begin"), F.col("end")).alias("s")).select("word", "n", "size", "s.begin", "s.end")
        # A word of `size` letters and one with a letter more agree before the segment and after it.
        rest = F.substr("word", F.col("end") + F.length("word") - F.col("size") + 1)
        keyed = halves.withColumn("context", F.concat(F.substr("word", F.lit(1), F.col("begin")), rest))
        group = ["size", "begin", "end", "context"]
        large = keyed.groupBy(group).count().where((F.col("count") > GROUP_WORDS) & (F.col("end") - F.col("begin") > 1)).drop("count").checkpoint()
        if large.isEmpty():
            settled.append(keyed)
            break
        settled.append(keyed.join(large, group, "left_anti"))
        left = keyed.join(large, group, "left_semi").drop("context").checkpoint()
    dealt = settled[0]
    for more in settled[1:]:
        dealt = dealt.unionByName(more)
    return dealt


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best, best_n)`` for every word of ``(word, n)`` that has near words.

    ``best`` is the near word of largest ``n``, of several the first in code-point
    order. Words must be distinct and at least ``LEAST_LENGTH`` characters long.
    """
    length = F.length("word")
    roles = F.explode(F.when(length > LEAST_LENGTH, F.array(length, length - 1)).otherwise(F.array(length)))
    given = words.select("word", "n", roles.alias("size")).select("word", "n", "size", F.lit(0).alias("begin"), F.col("size").alias("end"))
    dealt = _dealt(given)
    parts = 1 + 4 * words.count() // TASK_WORDS
    part = F.pmod(F.xxhash64("size", "begin", "end", "context"), F.lit(parts))
    found = dealt.groupBy(part.alias("part")).applyInPandas(lambda rows: _near_words(rows), "word string, n_near long, best string, best_n long")
    first = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), F.col("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("b")).select("word", "n_near", "b.best", "b.best_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: follow ``(word, form)`` to the last; each round doubles the distance covered."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")).checkpoint()


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of the texts with its near words and the form that it is a variant of.

    Words are runs of Latin letters with ``A-Z`` in lower case, of at least
    ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences (``n``). ``n_near`` counts
    a word's near words. ``form`` is the most frequent of them, of several the first
    in code-point order, if it is at least ``FORM_RATIO`` times as frequent as the
    word, else null; ``form_n`` is its frequency. ``root`` is the end of the chain of
    forms, the word itself without one.

    Needs the column ``text``; others are ignored. Null and empty texts have no
    words. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = vocabulary(documents).checkpoint()
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    judged = (
        words.join(near_words(words), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"))
        .checkpoint()
    )
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
