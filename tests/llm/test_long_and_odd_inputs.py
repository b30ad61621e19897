"""Very long inputs take time in proportion to their length; ids and words stay exact. All texts are made up."""

from __future__ import annotations

import hashlib
import time

import pytest
from pyspark.sql import functions as F

pytest.importorskip("loanpulse.llm")

from loanpulse.llm import chat, personal_data, quality_rules, web_archives


def test_many_numbers_in_one_text(spark):
    numbers = [f"item {k} costs 10.0.0.{k % 256}" for k in range(50_000)]
    rows = spark.createDataFrame([(1, " ".join(numbers), "x")], "doc_id long, text string, added string")
    began = time.time()
    found = personal_data.personal_data(rows).select(personal_data.count_of(F.col("base"), "ip").alias("n"), F.element_at("base", -1)["end"].alias("end")).first()
    assert (found["n"], found["end"]) == (50_000, len(rows.first()["text"]))
    clean = personal_data.without_personal_data(rows).first()
    assert clean["text"] == " ".join(f"item {k} costs <ip>" for k in range(50_000)) and clean["added"] == "x"
    assert time.time() - began < 90


def test_many_turns_in_one_conversation(spark):
    turns = [(7, k, "assistant" if k % 2 else "user", f"turn {k} </turn>") for k in range(100_000)]
    began = time.time()
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    learned = "".join(t[3] for t in turns if t[2] == "assistant")
    assert (found["n_turns"], found["loss_chars"]) == (100_000, len(learned))
    assert found["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert found["turns_sha256"] == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
    assert time.time() - began < 90


def test_long_words_before_a_number_are_read_whole(spark):
    long = "w" * 100
    rows = spark.createDataFrame([(k, f"the {long} code +1 555 010 {k:04d}") for k in range(5)] + [(9, f"the {long} code 5550109"), (10, f"the v{long} code 5550109")], "doc_id long, text string")
    contexts = {r["context"] for r in personal_data._occurrences(personal_data._keyed(rows)).collect()}
    assert contexts == {f"{long} code", f"v{long} code"}


def test_large_ids_beside_a_null(spark, tmp_path):
    big = 9007199254740993
    pages = spark.createDataFrame([(big, None, "same"), (big + 2, None, "same"), (None, None, "other")], "page_id long, url string, html string").coalesce(1)
    records = web_archives.read_archives(web_archives.write_archives(pages, f"file://{tmp_path}/pages"))
    found = {tuple(r) for r in records.select(web_archives.page_of("record_id"), "record_type", web_archives.page_of("refers_to")).collect()}
    assert found == {(big, "revisit", big + 2), (big + 2, "response", None), (None, "response", None)}


def test_unusual_spaces_are_parts_of_words(spark):
    texts = {"a b  ": (3, 3), "a b \u0085": (3, 3), " a b \n": (1, 3), "\n\n": (0, 0)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: (r["n_words"], r["word_chars"]) for r in quality_rules.with_measures(rows).collect()} == texts


def test_stop_words_count_as_a_share(spark):
    keywords = " ".join(f"keyword{k}" for k in range(400))
    greek = " ".join(["η γάτα κάθεται στο χαλί και κοιτάζει το πουλί έξω από το παράθυρο του μικρού σπιτιού κάθε ήσυχο πρωί του χειμώνα"])
    rows = spark.createDataFrame([(1, keywords + " de"), (2, "The CAT And the dog sat with a bird on the mat for an hour as it was raining and cold"), (3, greek)], "doc_id long, text string")
    assert {r["doc_id"]: r["broken_rules"] for r in quality_rules.with_rules(rows).collect()} == {1: ["stop_words"], 2: [], 3: []}
