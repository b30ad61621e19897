"""Token files: an exact round trip, and random access within one file."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest

pytest.importorskip("loanpulse.llm")

from loanpulse.llm import packing, token_files


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_ids_survive_every_width(bits):
    for size in (0, 1, 7, 8, 9, 1000):
        ids = np.random.default_rng(size).integers(0, 1 << bits, size, dtype=np.uint64).astype(np.uint32)
        data = token_files.pack_ids(ids, bits)
        assert len(data) == -(-size // 8) * bits
        assert (token_files.unpack_ids(data, bits)[:size] == ids).all()


class _Kept(io.BytesIO):
    def close(self):
        self.kept = self.getvalue()
        super().close()


class _Opened(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_any_run_of_ids_can_be_read(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 64)
    ids = np.arange(5000, dtype=np.uint32) * 7 % 8191
    out = _Kept()
    writer, cuts = token_files._Writer(out, 13), [0, 1, 2, 700, 764, 765, 5000]
    for doc, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        writer.add(doc * 10, ids[a:b])
    writer.close()
    file = token_files.TokenFile(_Opened(out.kept))
    assert file.documents.tolist() == [0, 10, 20, 30, 40, 50] and file.starts.tolist() == cuts
    for a, b in ((0, 5000), (63, 65), (64, 128), (4990, 5000), (10, 10)):
        assert (file.ids(a, b) == ids[a:b]).all()
    assert (file.document(3) == ids[700:764]).all()


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "RANGE_IDS", 512)
    texts = {9007199254740993: "big id", 4: None, 7: "", 5: "one <|endoftext|> two", -3: "wörd " * 900, 12: "漢字 and  spaces\n"}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "no id", 1), (12, "a copy of the id", 1)], "doc_id long, text string, start int")
    files = token_files.write_token_files(rows.repartition(3), f"file://{tmp_path}/ids", packing.default_tokenizer())
    found = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    order = [(None, "no id"), (-3, texts[-3]), (4, None), (5, texts[5]), (7, ""), (12, "a copy of the id"), (12, texts[12]), (9007199254740993, "big id")]
    at = 0
    for row, (doc_id, text) in zip(found, order, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc_id, at, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        at += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(rows.where("false"), f"file://{tmp_path}/none", packing.default_tokenizer())).count() == 0
