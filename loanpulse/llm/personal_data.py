"""Find personal identifiers by their form and by the words around them.

Emails, IP addresses, card numbers and phone numbers in their usual forms are
found by patterns and checks. They are also the seeds for finding others: words
that stand before many different known identifiers of one kind, and before little
else, form a lexical pattern, and other number-like strings after the same words
are identifiers too (a phone number without its country code, say). These in
turn support further patterns. Patterns and strings are two sides of a graph
whose scores are worked out in rounds until no new identifier appears.

Positions are counted in characters from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir
from loanpulse.llm.arrays import before_each, cuts, let
from loanpulse.llm.sizes import broadcast_if_small

#: Kinds of identifiers, in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
#: What the patterns look like. Repetitions give nothing back, so that time grows with the text only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Different known identifiers that a lexical pattern stands before at least.
LEAST_SUPPORT = 3
#: Share of known identifiers among all that stands after the pattern.
LEAST_CONFIDENCE = 0.6
#: Digits in a string that can be an identifier without an ``@``.
LEAST_DIGITS = 5

SPANS = "array<struct<start int, end int, kind string>>"

#: Neighbouring words with a digit or an ``@``.
_NUMBER_LIKE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"


def _located(text: Column, pattern: str) -> Column:
    """``(start, value, before)`` of each match; ``before`` is the text since the previous match."""
    pairs = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))

    def placed(pairs: Column) -> Column:
        ends = before_each(F.transform(pairs, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["m"]), F.lit(0))), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda p, at: F.struct((at + F.length(p["gap"])).alias("start"), p["m"].alias("value"), p["gap"].alias("before")))

    return F.filter(let(pairs, placed), lambda m: m["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, as the sum of its digits; the total ends in 0."""
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _passes_luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind)


def _sorted(spans: Column) -> Column:
    """Spans by start, then kind as listed, then end."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), _order(s["kind"]).alias("k"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def _base_spans(text: Column) -> Column:
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}

    def spans(kind: str) -> Column:
        good = F.filter(_located(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        found = F.transform(good, lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), F.lit(kind).alias("kind")))
        return F.when(needs[kind], found).otherwise(F.array().cast(SPANS))

    return _sorted(F.concat(*map(spans, KINDS)))


def _occurrences(texts: DataFrame) -> DataFrame:
    """``(doc_id, text_key, start, value, context, kind)`` of number-like strings; kind is null for unknown ones."""
    rows = texts.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text_key", F.explode(_located(F.col("text"), _NUMBER_LIKE)).alias("m"))
    lead = F.length(F.regexp_extract("m.value", r"^[^\p{L}\p{N}+(]*", 0))
    value = F.regexp_replace("m.value", r"^[^\p{L}\p{N}+(]+|[^\p{L}\p{N})]+$", "")
    context = F.lower(F.regexp_extract("m.before", r"(?<!\S)(\S++\s++\S++)\s++\z", 1))
    rows = rows.select("doc_id", "text_key", (F.col("m.start") + lead).alias("start"), value.alias("value"), context.alias("context"))
    rows = rows.where((F.col("context") != "") & (F.col("value").contains("@") | (F.length(_digits(F.col("value"))) >= LEAST_DIGITS)))
    kinds = F.coalesce(*(F.when(_valid(k, F.regexp_extract("value", PATTERNS[k], 0)) & F.col("value").rlike(PATTERNS[k]), F.lit(k)) for k in KINDS))
    return rows.withColumn("kind", kinds)


def _discovered(texts: DataFrame) -> DataFrame:
    """``(doc_id, text_key, added)``: spans of identifiers that only their context gives away."""
    seen = _occurrences(texts).checkpoint()
    edges = seen.groupBy("context", "value").agg(F.min("kind").alias("kind")).checkpoint()
    all_values = edges.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    trusted = edges.where("kind IS NOT NULL").select("value", "kind").distinct().checkpoint()
    unknown = edges.where("kind IS NULL").select("context", "value")
    found, n = None, 0
    while True:
        support = edges.drop("kind").join(trusted, "value").groupBy("context", "kind").agg(F.count(F.lit(1)).alias("hits"))
        sure = F.col("hits") / F.col("n")
        patterns = support.join(all_values, "context").where((F.col("hits") >= LEAST_SUPPORT) & (sure >= LEAST_CONFIDENCE)).select("context", "kind", sure.alias("sure"))
        doubt = F.sum(F.log(F.lit(1.0001) - F.col("sure")))
        votes = unknown.join(patterns, "context").groupBy("value", "kind").agg(doubt.alias("doubt"))
        found = votes.groupBy("value").agg(F.min_by("kind", F.struct("doubt", "kind")).alias("kind")).checkpoint()
        before, n = n, found.count()
        if n == before:
            break
        trusted = trusted.unionByName(found).groupBy("value").agg(F.min("kind").alias("kind")).checkpoint()
    span = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + F.length("value")).cast("int").alias("end"), F.col("kind"))
    return seen.where("kind IS NULL").drop("kind").join(found, "value").groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("added"))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))


def personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)`` per row of ``documents``: spans found by form, and those with all others.

    Null and empty texts have no spans. Other columns are ignored; an empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = _keyed(documents)
    base = texts.select("doc_id", "text_key", _base_spans(F.col("text")).alias("base"))
    added = _discovered(texts).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "added")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    spans = F.concat("base", F.coalesce("added", F.array().cast(SPANS)))
    return base.join(added, same, "left").select("doc_id", "base", _sorted(spans).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def without_personal_data(documents: DataFrame) -> DataFrame:
    """All rows of ``documents`` with each identifier replaced by its kind, such as ``<email>``.

    Columns are unchanged; ``n_chars``, if there is one, follows the new text.
    Null texts stay null.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    added = _discovered(_keyed(documents)).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("added").alias("_found")).checkpoint()
    keyed = documents.withColumn("_text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    if added.isEmpty():
        spanned = keyed.withColumn("_added", F.array().cast(SPANS))
    else:
        ids = broadcast_if_small(added.select(F.col("_id").alias("_with")).distinct().checkpoint())
        hit = keyed.join(ids, F.col("doc_id").eqNullSafe(F.col("_with")), "left_semi")
        rest = keyed.join(ids, F.col("doc_id").eqNullSafe(F.col("_with")), "left_anti").withColumn("_added", F.array().cast(SPANS))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key"))
        joined = hit.join(added, same, "left").withColumn("_added", F.coalesce("_found", F.array().cast(SPANS))).drop("_id", "_key", "_found")
        spanned = rest.unionByName(joined)
    found = spanned.withColumn("_spans", F.when(F.col("text").rlike("[0-9@]"), _sorted(F.concat(_base_spans(F.col("text")), "_added"))))
    reached = before_each(F.transform("_spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    found = found.withColumn("_reached", reached)
    both = F.zip_with("_spans", "_reached", lambda s, r: F.struct(s.alias("s"), r.alias("r")))
    found = found.withColumn("_shown", F.filter(both, lambda p: p["s"]["end"] > p["r"]))
    gaps = F.transform("_shown", lambda p: F.struct(p["r"].alias("start"), F.greatest(p["s"]["start"] - p["r"], F.lit(0)).alias("length")))
    mark = lambda p: F.when(p["s"]["start"] >= p["r"], F.concat(F.lit("<"), p["s"]["kind"], F.lit(">"))).otherwise(F.lit(""))
    parts = F.zip_with("_shown", cuts(F.col("text"), gaps), lambda p, gap: F.concat(gap, mark(p)))
    end = F.array_max(F.transform("_spans", lambda s: s["end"]))
    masked = F.when(F.size("_spans") > 0, F.concat(F.array_join(parts, ""), F.substr(F.col("text"), end + 1))).otherwise(F.col("text"))
    columns = [masked.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    result = found.select(*columns)
    return result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else result
