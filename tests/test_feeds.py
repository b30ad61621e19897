"""Feed validation: hand-made edge records and a brute-force check over the stored feed."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from table_sets import data_root
from loanpulse import schemas
from loanpulse.sinks.publish import TableStore
from loanpulse.sources import feed_load, feeds
from loanpulse.sources.tables import read_table

RECEIVED = dt.datetime(2025, 3, 2, 1, 0, 0)


def _txn(tid, **over):
    body = {
        "transaction_id": tid,
        "customer_id": 100000001,
        "transaction_type": "deposit",
        "amount": 12.5,
        "balance_after": 100.0,
        "currency": "USD",
        "status": "completed",
        "description": "made-up test record",
        "created_at": "2025-03-01T10:00:00",
    }
    body.update(over)
    return {k: v for k, v in body.items() if v is not ...}


def _records(spark, files):
    rows = []
    rid = 1
    for name, bodies in files.items():
        for line, body in enumerate(bodies, start=1):
            text = body if isinstance(body, str) else json.dumps(body)
            rows.append((rid, "transactions", name, line, RECEIVED, text))
            rid += 1
    return spark.createDataFrame(rows, schemas.API_RECORDS)


@pytest.fixture(scope="module")
def edge_records(spark):
    # All records below are made up for the test.
    files = {
        "good.json": [_txn(1), _txn(2, merchant=None, channel="app"), _txn(3, amount="12")],
        "malformed.json": [_txn(4), '{"transaction_id": 5, "cust'],
        "missing.json": [_txn(6, status=...)],
        "badtype.json": [_txn(7, amount="n/a"), _txn(8, amount="12,50"), _txn(9, amount=1.005)],
        "badtime.json": [_txn(10, created_at="2025-02-30T10:00:00")],
        "toolong.json": [_txn(11, currency="X" * 300)],
        "dupkey.json": [_txn(12), _txn(12)],
        "nullkey.json": [_txn(None)],
        "nulls.json": [_txn(13, amount=None, merchant=None)],
    }
    return _records(spark, files)


def test_file_report_edges(edge_records):
    report = {r["file_name"]: r.asDict() for r in feeds.ingest_file_report(edge_records).collect()}
    assert report["good.json"]["accepted"] is True
    assert report["nulls.json"]["accepted"] is True
    assert report["malformed.json"]["n_malformed"] == 1 and not report["malformed.json"]["accepted"]
    assert report["missing.json"]["n_missing_key"] == 1
    assert report["badtype.json"]["n_bad_type"] == 3
    assert report["badtime.json"]["n_bad_type"] == 1
    assert report["toolong.json"]["n_too_long"] == 1
    assert report["dupkey.json"]["n_bad_key"] == 2
    assert report["nullkey.json"]["n_bad_key"] == 1
    for name in ("missing.json", "badtype.json", "badtime.json", "toolong.json", "dupkey.json", "nullkey.json"):
        assert report[name]["accepted"] is False


def test_accepted_rows_are_typed_and_whole_files(edge_records):
    rows = feeds.ingest_transactions(edge_records).collect()
    assert sorted(r["file_name"] for r in rows) == ["good.json"] * 3 + ["nulls.json"]
    by_id = {r["transaction_id"]: r for r in rows}
    assert by_id[3]["amount"] == Decimal("12.00")
    assert by_id[1]["created_at"] == dt.datetime(2025, 3, 1, 10, 0, 0)
    assert by_id[13]["amount"] is None


def test_listing_queries(edge_records):
    missing = {(r["file_name"], r["missing_key"]) for r in feeds.ingest_required_fields(edge_records).collect()}
    assert missing == {("missing.json", "status")}
    problems = {(r["record_id"], r["field"], r["problem"]) for r in feeds.ingest_type_contract(edge_records).collect()}
    assert {p[1:] for p in problems} == {("amount", "type"), ("created_at", "type"), ("currency", "length")}
    keys = {(r["file_name"], r["key_value"], r["occurrences"]) for r in feeds.ingest_primary_key(edge_records).collect()}
    assert keys == {("dupkey.json", 12, 2), ("nullkey.json", None, 1)}


# ---------------------------------------------------------------- brute force over the stored feed

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$")


def _converts(value, dtype):
    if isinstance(value, bool):
        return False
    text = value if isinstance(value, str) else json.dumps(value)
    if dtype in ("long", "int"):
        if not re.fullmatch(r"-?\d+", text):
            return False
        n = int(text)
        bound = 2**63 if dtype == "long" else 2**31
        return -bound <= n < bound
    if dtype.startswith("decimal"):
        p, s = map(int, dtype[8:-1].split(","))
        try:
            d = Decimal(text)
        except InvalidOperation:
            return False
        if not d.is_finite():
            return False
        q = d.quantize(Decimal(1).scaleb(-s))
        return q == d and abs(q) < Decimal(10) ** (p - s)
    if dtype == "timestamp_ntz":
        if not isinstance(value, str) or not _TS.match(value):
            return False
        try:
            dt.datetime.fromisoformat(value.replace(" ", "T"))
            return True
        except ValueError:
            return False
    return True


def _brute_report(rows):
    out = {}
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file_name"]].append(r)
    for name, recs in by_file.items():
        spec = schemas.FEEDS[recs[0]["feed"]]
        types = {f.name: f.dataType.simpleString() for f in spec.fields.fields}
        counts = Counter()
        keyvals = []
        parsed = []
        for r in recs:
            body = r["body"].strip()
            try:
                obj = json.loads(body)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                counts["malformed"] += 1
                parsed.append(None)
                continue
            parsed.append(obj)
            if any(k not in obj for k in spec.required):
                counts["missing"] += 1
            if any(k in obj and obj[k] is not None and not _converts(obj[k], t) for k, t in types.items()):
                counts["type"] += 1
            if any(isinstance(obj.get(k), str) and len(obj[k]) > lim for k, lim in spec.limits.items()):
                counts["long"] += 1
            kv = obj.get(spec.key)
            keyvals.append(int(kv) if kv is not None and _converts(kv, "long") else None)
        key_counts = Counter(k for k in keyvals if k is not None)
        for obj in parsed:
            if obj is None:
                continue
            kv = obj.get(spec.key)
            if kv is None:
                counts["key"] += 1
            elif _converts(kv, "long") and key_counts[int(kv)] > 1:
                counts["key"] += 1
        out[name] = (
            len(recs), counts["malformed"], counts["missing"], counts["type"], counts["long"], counts["key"],
            sum(counts[c] for c in ("malformed", "missing", "type", "long", "key")) == 0,
        )
    return out


def test_report_matches_brute_force(spark):
    records = read_table(spark, str(data_root() / "sf0.1"), "api_records")
    expected = _brute_report([r.asDict() for r in records.collect()])
    actual = {
        r["file_name"]: (r["n_records"], r["n_malformed"], r["n_missing_key"], r["n_bad_type"], r["n_too_long"], r["n_bad_key"], r["accepted"])
        for r in feeds.ingest_file_report(records).collect()
    }
    assert actual == expected


def test_read_feed_files_arrays_and_lines(spark, tmp_path):
    # Made-up feed records written as one JSON array file and one JSON Lines file.
    recs = [_txn(i) for i in (1, 2, 3)]
    (tmp_path / "array.json").write_text(json.dumps(recs, indent=2))
    (tmp_path / "lines.json").write_text("\n".join(json.dumps(r) for r in recs) + "\n")
    records = feeds.read_feed_files(spark, str(tmp_path), "transactions")
    got = sorted((r["file_name"], r["line_no"], json.loads(r["body"])["transaction_id"]) for r in records.collect())
    assert got == [("array.json", i, i) for i in (1, 2, 3)] + [("lines.json", i, i) for i in (1, 2, 3)]
    report = {r["file_name"]: r["accepted"] for r in feeds.ingest_file_report(records).collect()}
    assert report == {"array.json": True, "lines.json": True}


def test_numbers_are_read_from_the_top_level_value(spark):
    # Made-up records: a nested object and a description that mention the amount key.
    nested = {"meta": {"amount": 1.005}, **_txn(30, amount=12.5)}
    body = json.dumps(nested)
    assert body.index('"amount": 1.005') < body.index('"amount": 12.5')
    described = _txn(31, description='note "amount": 99.999 inside text', amount=7.25)
    precise = _txn(32, amount=1.005)
    records = _records(spark, {"nested.json": [body], "described.json": [described], "precise.json": [precise]})
    report = {r["file_name"]: r["n_bad_type"] for r in feeds.ingest_file_report(records).collect()}
    assert report == {"nested.json": 0, "described.json": 0, "precise.json": 1}
    amounts = {r["transaction_id"]: r["amount"] for r in feeds.ingest_transactions(records).collect()}
    assert amounts == {30: Decimal("12.50"), 31: Decimal("7.25")}


def _feed_folder(tmp_path, arrays, lines):
    """Made-up feed files: applications as arrays, transactions as lines."""
    for feed, files in (("loan_applications", arrays), ("transactions", lines)):
        (tmp_path / feed).mkdir(parents=True)
        for name, text in files.items():
            (tmp_path / feed / name).write_text(text)
    return str(tmp_path)


def _application(key, amount="1234567890123456.78"):
    return f'{{"application_id": {key}, "customer_id": 1, "product_id": 2, "requested_amount": {amount}, "credit_score": 700, "annual_income": null, "debt_to_income_ratio": 0.3000, "employment_status": " Employed", "loan_status": "approved", "applied_at": "2025-01-02 03:04:05"}}'


def test_load_replaces_both_tables_or_none(spark, tmp_path, monkeypatch):
    store = TableStore(spark, f"{tmp_path}/tables")
    first = _feed_folder(
        tmp_path / "first",
        {"good.json": f"[{_application(1)},\n{_application(2, '0.10')}]", "cut.json": f"[{_application(3)}, {{]", "none.json": "[]"},
        {"good.json": "\n".join(json.dumps(_txn(k)) for k in (5, 6)) + "\n\n", "twice.json": "\n".join(json.dumps(_txn(k)) for k in (7, 7))},
    )
    feed_load.load_feed_files(spark, first, store)
    rows = sorted((r["raw_table"], r["file_name"], r["record_key"], str(r["amount"])) for r in feed_load.loaded_records(store).collect())
    assert [r[:3] for r in rows] == [("loan_applications", "good.json", 1), ("loan_applications", "good.json", 2), ("transactions", "good.json", 5), ("transactions", "good.json", 6)]
    assert [r[3] for r in rows[:2]] == ["1234567890123456.78", "0.10"]
    report = {(r["feed"], r["file_name"]): (r["n_malformed"], r["n_bad_key"], r["accepted"]) for r in store.read(feed_load.FILE_REPORT).collect()}
    assert report[("loan_applications", "cut.json")] == (1, 0, False) and report[("transactions", "twice.json")] == (0, 2, False)

    second = _feed_folder(tmp_path / "second", {"new.json": f"[{_application(9)}]"}, {"new.json": json.dumps(_txn(9))})
    write = store.write_version

    def fail_late(df, table):
        if table == "raw_account_transactions":
            raise OSError("disk full")
        return write(df, table)

    monkeypatch.setattr(store, "write_version", fail_late)
    with pytest.raises(OSError):
        feed_load.load_feed_files(spark, second, store)
    assert feed_load.loaded_records(store).count() == 4
    monkeypatch.undo()
    feed_load.load_feed_files(spark, second, store)
    assert sorted((r["raw_table"], r["record_key"]) for r in feed_load.loaded_records(store).collect()) == [("loan_applications", 9), ("transactions", 9)]


def test_a_large_file_of_lines_is_split(spark, tmp_path):
    texts = [json.dumps(_txn(k)) if k % 7 else "" for k in range(2000)]
    (tmp_path / "large.json").write_text("\n".join(texts))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        records = feeds.read_feed_files(spark, str(tmp_path), "transactions")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        assert sorted((r["line_no"], r["body"]) for r in records.collect()) == [(k + 1, t) for k, t in enumerate(texts) if t]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
