"""Corpus operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import Counter

import pandas as pd
import pytest

pytest.importorskip("loanpulse.llm")

import corpus_pipeline
from loanpulse.llm import chat, decontamination, language, licences, near_duplicates, packing, personal_data, quality_classifier, quality_rules, web_archives

DOCS = "doc_id long, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def docs(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "en", "a", "extra") for i, t in enumerate(texts, first)], DOCS)


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + k * k * 31 + k) % 9973}" for k in range(n))


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200).split()
    copies = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(5, 200, 9)]
    texts = [" ".join(base), *copies, " ".join(base).upper(), prose(2, 50), "two words", "Two  words", "", None, "  \n"]
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs(spark, texts, 0)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    repeated = docs(spark, texts, 0).unionByName(docs(spark, texts, 0))
    assert near_duplicates.without_near_duplicates(repeated).count() == len(set(group))


def test_near_duplicates_do_not_shuffle_texts(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    texts = docs(spark, [prose(1, 60), prose(1, 60) + " more", prose(2, 60)], 0).select("doc_id", "text")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates._first_shingles(texts, texts.select("doc_id").checkpoint()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_shingles_are_handed_on_in_small_pieces():
    batch = pd.DataFrame({"doc_id": range(1200), "text": [prose(k, 20) for k in range(1200)]})
    for made in (near_duplicates._describe, near_duplicates._shingle_sets):
        pieces = list(made(iter([batch])))
        assert max(map(len, pieces)) <= near_duplicates.PIECE_ROWS
        assert [i for p in pieces for i in p.iloc[:, 0]] == list(range(1200))


def test_corpus_stages_hand_over_few_texts(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    texts = docs(spark, [prose(k, 8) for k in range(2500)]).coalesce(1)
    try:
        corpus_pipeline.in_known_language(spark, texts, "")
        sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long").collect()
    finally:
        spark.conf.set(setting, before)
    assert max(r["n"] for r in sizes) <= 1000 and sum(r["n"] for r in sizes) == 2500


def test_near_duplicates_with_more_ids_than_fit_in_memory(spark, monkeypatch):
    texts = [prose(1, 300), prose(1, 300), prose(1, 300) + " more", prose(2, 300), None]
    expected = near_duplicates.near_duplicate_groups(docs(spark, texts, 0)).collect()
    monkeypatch.setattr(near_duplicates, "is_small", lambda ids: False)
    monkeypatch.setattr(near_duplicates, "broadcast_if_small", lambda ids: ids)
    found = near_duplicates.near_duplicate_groups(docs(spark, texts, 0)).collect()
    assert sorted(found) == sorted(expected) and len({r["component_id"] for r in found}) == 3


def test_a_large_group_of_edited_copies_stays_whole(spark):
    passages = [prose(k, 40) for k in range(60)]
    texts = [" ".join(passages)]
    for copy in range(1000):
        edited = list(passages)
        for k in range(2 + copy % 3):
            edited[(copy * 7 + k * 13 + copy // 60) % 60] = prose(1000 + 4 * copy + k, 40)
        texts.append(" ".join(edited))
    found = near_duplicates.near_duplicate_groups(docs(spark, [*texts, prose(9999, 300)], 0))
    assert {r["component_id"]: r["count"] for r in found.groupBy("component_id").count().collect()} == {0: 1001, 1001: 1}


def test_copies_that_differ_too_much_are_not_compared_pair_by_pair(spark, monkeypatch):
    """A text, copies with 3 changed words that belong to it, and copies with 7 that do not."""
    base = prose(1, 300).split()
    texts = [" ".join(base)]
    for copy in range(120):
        changed = {20 + copy % 11 + k * (270 // (3 + copy % 2 * 4)) for k in range(3 + copy % 2 * 4)}
        texts.append(" ".join(f"new{copy}x{k}" if k in changed else w for k, w in enumerate(base)))
    compared = []
    agreeing = near_duplicates._agreeing
    monkeypatch.setattr(near_duplicates, "_agreeing", lambda pairs, documents: compared.append(pairs.count()) or agreeing(pairs, documents))
    found = near_duplicates.near_duplicate_groups(docs(spark, texts, 0)).collect()
    assert {r["doc_id"] for r in found if r["component_id"] == 0} == {0, *range(1, 121, 2)}
    assert sum(compared[1:]) < 4 * len(texts)


def test_empty_tables_give_empty_results(spark):
    empty = docs(spark, ["x"]).where("false")
    results = [
        near_duplicates.near_duplicate_groups(empty),
        packing.pack(empty, packing.default_tokenizer()),
        personal_data.personal_data(empty),
        decontamination.contaminated_documents(empty, spark.createDataFrame([], "item_id long, text string")),
        quality_rules.with_rules(empty),
        quality_classifier.classify_quality(empty, spark.createDataFrame([], "doc_id long, quality int")),
        licences.scan_licences(empty),
        language.in_known_language(empty, language.train(empty)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_packing_keeps_every_id_once(spark):
    from tokenizers import Tokenizer

    texts = ["", None, "a", prose(3, 3000), "odd   spaces \n here\n\n and  there ", " leading", "same", "línea ünï 漢字", "one page <|endoftext|> next<|endoftext|>", "<|endoftext|"]
    rows = docs(spark, texts).unionByName(docs(spark, ["same"], 7))
    pieces = packing.pack(rows, packing.default_tokenizer(), window_sequences=2).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts, 1):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for p in pieces[pieces.doc_id == doc_id].drop_duplicates("start").sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled.sort_index()[:-1] == packing.SEQUENCE).all()


def test_identifiers_by_form_and_context(spark):
    # Invented names, addresses and numbers.
    known = [f"please call me on +1 (555) 010-{i:04d} today" for i in range(6)]
    texts = [*known, "please call me on 555-010-9999 today", "write to ann@example.com, not 300.1.1.1 or 10.0.0.1.", None, "nothing 42"]
    found = {r["doc_id"]: r["s"] for r in personal_data.personal_data(docs(spark, texts)).select("doc_id", personal_data.listed("spans").alias("s")).collect()}
    assert found[1] == "phone:18:35" and found[7] == "phone:18:30"
    assert found[8] == "email:9:24,ip:43:51" and found[9] == found[10] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs(spark, texts)).collect()}
    assert clean[7] == "please call me on <phone> today" and clean[8] == "write to <email>, not 300.1.1.1 or <ip>." and clean[9] is None


def test_questions_with_other_parameters(spark):
    question = "A train leaves the old station with Anna and 40 people, then Anna counts 12 km of track and sees Anna wave."
    other = question.replace("Anna", "Boris").replace("40", "75").replace("12", "9")
    mixed = other.replace("sees Boris", "sees Clara").replace("then Boris", "then Dora")
    texts = [f"{prose(4, 30)} {question} {prose(5, 30)}", f"{prose(6, 30)}. {other}", mixed, prose(7, 80), None]
    found = decontamination.contaminated_documents(docs(spark, texts), spark.createDataFrame([(1, question), (2, None), (3, "too short")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 1)}


def test_question_beside_its_variants(spark):
    question = "A train leaves the old station with Anna and 40 people, then Anna counts 12 km of track and sees Anna wave."
    variants = [question.replace("Anna", name).replace("40", str(k)).replace("12", str(k + 7)) for k, name in enumerate(["Boris", "Clara", "Dora"], 50)]
    mixed = question.replace("sees Anna", "sees Clara").replace("then Anna", "then Dora")
    texts = [f"{question} {variants[0]}", " ".join([*variants, prose(4, 30), question]), f"{mixed} {mixed}"]
    found = decontamination.contaminated_documents(docs(spark, texts), spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert {(r["doc_id"], r["slot_consistency"]) for r in found.collect()} == {(1, 1.0), (2, 1.0)}


def test_questions_of_few_words_or_many_numbers(spark):
    questions = ["Convert 5 km 300 m to miles", "Compute 17 + 25 - 3 * 4", "Who was Ada?", "Name  seven\nprime numbers", "...", None]
    texts = [*(f"{prose(k, 20)}. {q} {prose(k + 9, 20)}" for k, q in enumerate(questions[:4])), "convert 5km 300m to miles", "Compute 17 + 25 - 4 * 3", "who was it, Ada?", None]
    found = decontamination.contaminated_documents(docs(spark, texts), spark.createDataFrame(list(enumerate(questions, 1)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1)]


def test_rule_measures(spark):
    repeated = " ".join(["one two three four five six seven eight nine ten"] * 3)
    texts = [repeated, "a #b\na #b\n\n|", "", None, "the cat and the dog sat with a bird on the mat for an hour as it was raining and cold"]
    found = {r["doc_id"]: r for r in quality_rules.with_rules(docs(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
    assert (found[2]["n_symbols"], found[2]["n_dup_lines"]) == (3, 1)
    assert [found[i]["kept"] for i in range(1, 6)] == [False, False, False, False, True]


@pytest.mark.parametrize(
    "record",
    [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"prompt": "hi", "response": "yo"}',
        '{"instruction": "hi", "input": "", "output": "yo"}',
    ],
)
def test_layouts_become_the_same_turns(spark, record):
    row = chat.canonical_turns(spark.sql(f"SELECT parse_json('{record}') AS record")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "hi"), ("assistant", "yo")]


def test_formatting_is_reversible(spark):
    # Made-up turns that imitate the format's own marks.
    turns = [("user", r"\</turn> x"), ("assistant", "a\n</turn>\n<turn>user\nb"), ("odd%0A\nrole", None), (None, "\\")]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    row = chat.format_turns(chat.canonical_turns(chat.gather_turns(rows))).withColumns({"back": chat.read_turns("formatted"), "learned": chat.read_learned_text("formatted", "loss_spans")}).first()
    assert [tuple(t) for t in row["back"]] == [(r or "", t or "") for r, t in turns]
    assert row["learned"] == turns[1][1]


def test_archives_round_trip_over_small_ranges(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "same" if i % 3 == 0 else f"page {i} é" * i) for i in range(60)] + [(99, None, None)], "page_id long, url string, html string")
    files = web_archives.write_archives(pages, f"file://{tmp_path}/archives")
    for size in (97, 1 << 20):
        found = {web: r for r in web_archives.read_archives(files, size).collect() for web in [int(r["record_id"][10:-1])]}
        assert len(found) == 61 and found[57]["record_type"] == "response" and found[0]["refers_to"] == "<urn:page:57>"
        assert bytes(found[2]["payload"]).decode() == "page 2 é" * 2 and found[0]["payload_bytes"] == 4


def test_languages_of_held_out_texts(spark):
    # Invented sentences from frequent words of each language.
    words = {"en": "the and of that with this from have which they", "de": "der und nicht mit eine werden auch sich für wird", "fr": "les des une dans pour qui avec sont nous était", "es": "los una para con por como pero más este fue"}
    text = lambda lang, k: " ".join(words[lang].split()[(k * (j + 3) + j * j) % 10] for j in range(12))
    rows = spark.createDataFrame([(text(x, k), x) for x in words for k in range(12)], "text string, lang string")
    new = spark.createDataFrame([(text(x, k), x) for x in words for k in range(20, 25)] + [(None, "und"), ("12 %", "und")], "text string, lang string")
    assert language.with_language(new, language.train(rows)).where("lang <> lang_pred").count() == 0


def test_licence_variants_are_told_apart(spark):
    texts = ["x\nLicensed under CC BY-SA 4.0.\ny", "Released under the MIT license", "no notice", None, "a driving licence test in town"]
    found = {r["doc_id"]: (r["start"], r["licence"], r["exact"]) for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert found == {1: (2, "CC-BY-SA-4.0", True), 2: (0, "MIT (short)", True)}


def test_wrapped_and_neighbouring_notices(spark):
    wrap = lambda name, mark: "\n".join(mark + line for line in textwrap.wrap(licences.NOTICES[name], 50))
    texts = [f"intro\n\n{wrap('MIT', ' * ')}\n\nend", wrap("BSD-3-Clause", "# "), wrap("Apache-2.0", ""), "Released under the MIT License.\nLicensed under CC BY 4.0.", wrap("GPL-3.0-or-later", "// ")]
    found = sorted((r["doc_id"], r["start"], r["licence"], r["exact"]) for r in licences.scan_licences(docs(spark, texts)).collect())
    assert found == [(1, 7, "MIT", True), (2, 0, "BSD-3-Clause", True), (3, 0, "Apache-2.0", True), (4, 0, "MIT (short)", True), (4, 32, "CC-BY-4.0", True), (5, 0, "GPL-3.0-or-later", True)]


def test_notices_that_shorten_a_text_are_compared():
    matcher = licences._Matcher(licences.NOTICES)
    for name, notice in licences.NOTICES.items():
        words = licences._words(notice)
        worn = [w if len(words) < 9 or at % 5 else "changed" for at, w in enumerate(words)]
        assert name in matcher.helpful([*prose(4, 70).split(), *worn, *prose(5, 70).split()]), name
    assert not {"MIT", "BSD-3-Clause", "GPL-3.0-or-later"} & set(matcher.helpful(prose(6, 300).split()))
    assert "MPL-2.0" not in matcher.helpful("released under the mit license".split())
