"""Find documents that hold benchmark questions, also with other numbers, names or units.

Texts are reduced to templates first: numbers, units after numbers and names
(capitalised words within a sentence) become placeholders of their type, and
case and punctuation go. Windows of five template words are hashed, and all
windows of all documents are looked up among those of the benchmark. A document
that holds at least ``LEAST_SHARE`` of a question's windows is a candidate. A
question whose template has placeholders is confirmed by its slots: the same
value in the question has to stand for the same value in the document, which
tells a question with new parameters from text that only shares its form. Slots
are judged for each occurrence of the question apart, as a document can hold it
several times with different values, and the best occurrence counts.

Some questions have no template window that says enough: they are shorter than
one, or little else than numbers and names. These are looked for by their exact
words instead, so only copies of them are found, whatever the case and the
punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir
from loanpulse.llm.sizes import broadcast_if_small

#: Words in a template window.
WINDOW_WORDS = 5
#: Share of a question's windows that a document holds at least.
LEAST_SHARE = 0.8
#: Share of the slots that agree with a single replacement of their value.
LEAST_CONSISTENT = 0.8
#: Placeholders that a question's window may hold; windows with more say too little.
MOST_PLACEHOLDERS = 2
#: Units that count as such after a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles metre metres meter meters kilometre kilometres kilometer kilometers inch inches foot feet "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces ml cl l litre litres liter liters gallon gallons "
    "ms s min h sec second seconds minute minutes hour hours day days week weeks month months year years "
    "percent % degree degrees dollar dollars euro euros cent cents usd eur gbp $ € £ mph kmh w kw v a j kj cal kcal hz khz mhz ghz"
).split()

#: What separates exact words: anything else than letters, digits and signs of units, and the change from digits to letters.
_BETWEEN = r"[^\p{L}\p{N}%$€£]+|(?<=[0-9])(?=\p{L})"

_NUMBER, _UNIT, _NAME = "\u0001", "\u0002", "\u0003"


def _marked(text: Column) -> Column:
    """The text with a mark before each number, unit and name, and only spaces between words.

    Texts without a digit, most of a corpus, skip what concerns numbers.
    """
    units = "|".join(sorted((u.replace("$", r"\$") for u in UNITS), key=len, reverse=True))
    text = F.coalesce(text, F.lit(""))
    taken = text.contains(_NUMBER) | text.contains(_UNIT) | text.contains(_NAME)
    text = F.when(taken, F.regexp_replace(text, "[\u0001-\u0003]+", " ")).otherwise(text)
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll}\p{N},;] \p{Lu})\p{Ll}++", _NAME + "$0")
    counted = F.regexp_replace(named, r"[0-9](?<![\p{L}\p{N}][0-9])[0-9]*+(?:[.,:/][0-9]++)*+", f" {_NUMBER}$0 ")
    counted = F.regexp_replace(counted, f"(?i)({_NUMBER}[^ ]++ {{1,2}})({units})(?![\\p{{L}}\\p{{N}}])", f"$1{_UNIT}$2 ")
    counted = F.regexp_replace(counted, "[^a-zA-Z0-9 \\p{L}\\p{N}\u0001-\u0003%$€£.,:/]+", " ")
    counted = F.regexp_replace(counted, "[.,:/]++(?![0-9])|[.,:/]++(?<=[^0-9][.,:/])", " ")
    plain = F.regexp_replace(named, "[^a-zA-Z \\p{L}\\p{N}\u0003%$€£]+", " ")
    return F.when(text.rlike("[0-9]"), counted).otherwise(plain)


def _words(marked: Column) -> Column:
    return F.array_remove(F.split(marked, " "), "")


def _template_words(marked: Column) -> Column:
    """Lower-case words in which each marked word is only its mark."""
    return _words(F.lower(F.regexp_replace(marked, "([\u0001-\u0003])[^ ]*+", "$1")))


def _with_windows(rows: DataFrame) -> DataFrame:
    """Add ``windows``: one hash per window of ``_words``, in text order."""
    shifted = lambda name, by: F.slice(name, by + 1, F.size(name))
    joined = lambda by: lambda a, b: F.shiftleft(a, by).bitwiseXOR(b)
    rows = rows.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    rows = rows.withColumn("_two", F.zip_with("_one", shifted("_one", 1), joined(1)))
    rows = rows.withColumn("_four", F.zip_with("_two", shifted("_two", 2), joined(2)))
    rows = rows.withColumn("_five", F.zip_with("_four", shifted("_one", 4), joined(1)))
    return rows.withColumn("windows", F.slice("_five", 1, F.greatest(F.size("_words") - (WINDOW_WORDS - 1), F.lit(0)))).drop("_one", "_two", "_four", "_five")


def _filled_windows(rows: DataFrame, key: str) -> DataFrame:
    """``(key, window, at, slots, n_words)``: every window with its place and its marked words, in text order."""
    marked = rows.withColumn("_marked", _marked(F.col("text"))).withColumn("_words", _template_words(F.col("_marked"))).withColumn("_raw", _words(F.col("_marked")))
    windows = _with_windows(marked).select(key, "_raw", F.posexplode("windows").alias("at", "window"))
    slots = F.filter(F.slice("_raw", F.col("at") + 1, WINDOW_WORDS), lambda w: w.rlike("^[\u0001-\u0003]"))
    return windows.select(key, "window", "at", slots.alias("slots"), F.size("_raw").alias("n_words"))


def _consistency(pairs: DataFrame, asked: DataFrame, found: DataFrame) -> DataFrame:
    """``(doc_id, item, slot_consistency)`` of each pair's best occurrence.

    An occurrence is what lies at one distance from the question's own places,
    or, as words can be put in or left out, within a question's length of it. It
    has to hold ``LEAST_SHARE`` of the question's windows. The whole document
    counts as one more, for questions that are spread over it.
    """
    shift, length = F.col("at") - F.col("asked_at"), F.col("n_words")
    spans = [(0, F.lit(0)), (1, shift), (2, F.floor(shift / length)), (3, F.floor(shift / length + 0.5))]
    occurrences = F.array(*(F.struct(F.lit(kind).alias("kind"), start.cast("long").alias("start")) for kind, start in spans))
    questions = asked.select("item", "window", F.col("at").alias("asked_at"), F.col("slots").alias("values"), "n_words")
    same = pairs.join(questions, "item").join(found.select("doc_id", "window", "at", "slots"), ["doc_id", "window"])
    same = same.withColumn("occurrence", F.explode(occurrences)).checkpoint()
    one = ["doc_id", "item", "occurrence"]
    held = same.groupBy(*one, "n_words").agg(F.count_distinct("asked_at").alias("held"))
    whole = held.where((F.col("occurrence.kind") == 0) | (F.col("held") >= LEAST_SHARE * (length - (WINDOW_WORDS - 1)))).select(*one)
    swaps = same.select(*one, "window", F.posexplode(F.arrays_zip("values", "slots")).alias("place", "swap")).distinct().groupBy(*one, "swap").count()
    steady = swaps.groupBy(*one, "swap.values").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    each = steady.groupBy(*one).agg((F.sum("most") / F.sum("all")).alias("consistency")).join(whole, one)
    return each.groupBy("doc_id", "item").agg(F.max("consistency").alias("slot_consistency"))


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """``(item, window)``: the distinct windows of each question that say enough to be looked for."""
    rows = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item"), _template_words(_marked(F.col("text"))).alias("_words"))
    windows = _with_windows(rows).select("item", "_words", F.posexplode("windows").alias("at", "window"))
    marks = F.size(F.filter(F.slice("_words", F.col("at") + 1, WINDOW_WORDS), lambda w: w.rlike("^[\u0001-\u0003]")))
    return windows.where(marks <= MOST_PLACEHOLDERS).select("item", "window").distinct()


def _exact_windows(rows: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``(key, n_words, window)``: the hashed runs of exact words, for each of the lengths; ``n_words`` is the whole text's."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _BETWEEN), "")
    one = rows.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("_run"))
    runs = []
    for length in range(1, max(lengths) + 1):
        if length > 1:
            one = one.withColumn("_run", F.zip_with("_run", F.slice("_one", length, F.size("_one")), lambda a, b: F.xxhash64(a, b)))
        else:
            one = one.withColumn("_one", F.col("_run"))
        if length in lengths:
            one = one.withColumn(f"_run{length}", F.slice("_run", 1, F.greatest(F.size("_one") - (length - 1), F.lit(0))))
            runs.append(f"_run{length}")
    return one.select(key, F.size("_one").alias("n_words"), F.explode_outer(F.concat(*runs)).alias("window"))


def _exact_copies(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """``(doc_id, item, share)`` of documents that hold questions ``(item, text)`` in their exact words.

    A question of fewer words than a window is one window as a whole.
    """
    asked = None
    for length in range(1, WINDOW_WORDS + 1):
        fits = F.col("n_words") == length if length < WINDOW_WORDS else F.col("n_words") >= length
        part = _exact_windows(questions, "item", [length]).where(fits & F.col("window").isNotNull()).select("item", "window", F.lit(length).alias("length"))
        asked = part if asked is None else asked.unionByName(part)
    asked = asked.distinct().checkpoint()
    lengths = [r["length"] for r in asked.select("length").distinct().collect()]
    if not lengths:
        return questions.select(F.lit(0).cast("long").alias("doc_id"), "item", F.lit(1.0).alias("share")).where("false")
    known = broadcast_if_small(asked.select("window").distinct().checkpoint())
    seen = _exact_windows(texts, "doc_id", lengths).select("doc_id", "window").join(known, "window").distinct()
    sizes = asked.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    shares = seen.join(asked, "window").groupBy("doc_id", "item").agg(F.count(F.lit(1)).alias("held")).join(sizes, "item")
    return shares.select("doc_id", "item", (F.col("held") / F.col("n")).alias("share")).where(F.col("share") >= LEAST_SHARE)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, slot_consistency)`` for each question that a document holds.

    Clean documents are not in the result. slot_consistency is null where the
    question's template has no placeholder or its exact words were found. Rows that
    repeat an id count as one document; null ids, null texts and questions without
    a word match nothing. A question of a single word is in every document with
    that word.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    questions = _question_windows(benchmark).checkpoint()
    known = broadcast_if_small(questions.select("window").distinct().checkpoint())
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    canonical = texts.select("doc_id", _template_words(_marked(F.col("text"))).alias("_words"))
    # An outer explode: the plain one adds a filter that works out all windows a second time.
    seen = _with_windows(canonical).select("doc_id", F.explode_outer("windows").alias("window")).join(known, "window").distinct().checkpoint()
    sizes = questions.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    shares = seen.join(questions, "window").groupBy("doc_id", "item").agg(F.count(F.lit(1)).alias("held")).join(sizes, "item")
    held = shares.withColumn("share", F.col("held") / F.col("n")).where(F.col("share") >= LEAST_SHARE).select("doc_id", "item", "share").checkpoint()

    asked = _filled_windows(benchmark.select(F.col("item_id").cast("long").alias("item"), "text"), "item").checkpoint()
    open_pairs = held.join(asked.where(F.size("slots") > 0).select("item").distinct(), "item", "left_semi").select("doc_id", "item").checkpoint()
    suspects = broadcast_if_small(open_pairs.select("doc_id").distinct().checkpoint())
    consistency = _consistency(open_pairs, asked, _filled_windows(texts.join(suspects, "doc_id", "left_semi"), "doc_id"))
    judged = held.join(consistency, ["doc_id", "item"], "left").where(f"slot_consistency IS NULL OR slot_consistency >= {LEAST_CONSISTENT}")
    plain = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item"), "text").join(questions, "item", "left_anti")
    copies = _exact_copies(texts, plain).withColumn("slot_consistency", F.lit(None).cast("double"))
    return judged.select("doc_id", "item", "share", "slot_consistency").unionByName(copies).withColumnRenamed("item", "item_id")


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark question; columns are unchanged."""
    found = contaminated_documents(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct().checkpoint()
    return documents.join(broadcast_if_small(found), F.col("doc_id") == F.col("_found"), "left_anti")
