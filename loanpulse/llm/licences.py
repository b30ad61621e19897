"""Find licence notices in documents, also where they are wrapped or stand side by side.

Paragraphs that mention licensing are candidates, whatever their line breaks and
comment marks. Their words are compressed in short stretches, alone and with each
known notice as a raw zstandard dictionary. The notices that save enough bytes are the
candidates: they are compared with the paragraph word by word, at the places that have
pairs of neighbouring words in common with them. Where notices compete for the
same words, the one that explains most of them wins, then the one that helps most to
compress them, so versions and variants of one licence are told apart; all others are
reported. How much a notice helps to compress the lines that hold it is given as a
measure of likeness.
"""

from __future__ import annotations

import difflib
import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "Apache-2.0 (short)": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    "MIT (short)": "Released under the MIT License.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    "BSD-3-Clause (short)": "Use of this source code is governed by a BSD-style license.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-3.0-only (short)": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only (short)": "This work is licensed under the GNU General Public License, version 2.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "Proprietary": "All rights reserved.",
}
#: What a paragraph mentions to be a candidate; line breaks and comment marks can stand between words.
CUES = r"(?i)licen[sc]e|copyright|all[\W_]+rights[\W_]+reserved|permission[\W_]+is[\W_]+hereby|redistribution[\W_]+and[\W_]+use|free[\W_]+software|general[\W_]+public|spdx"
#: Share of a notice's words that a text holds in order, at least.
LEAST_WORDING = 0.7
#: How stretches of words are compressed to choose notices: letters stay as they are, so that only shared wording saves bytes.
CHOICE = {"strategy": 1, "target_length": 1, "min_match": 4, "window_log": 17, "hash_log": 12, "chain_log": 6, "search_log": 1}
#: Share of the bytes that a notice saves on its own wording which it saves on a text, at least, to be compared with it.
LEAST_HELP = 0.1
#: Notices' results that a task remembers.
REMEMBERED = 100_000

FOUND = "doc_id long, start long, length long, licence string, reduction double, exact boolean, missing array<string>, added array<string>"

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _bytes(words: list[str]) -> bytes:
    return " ".join(words).encode("utf-8", "replace")


class _Matcher:
    def __init__(self, notices: dict[str, str]) -> None:
        import zstandard

        raw = zstandard.DICT_TYPE_RAWCONTENT
        settings = {"level": 19, "write_content_size": False, "write_checksum": False}
        self._alone = zstandard.ZstdCompressor(**settings)
        self._with = {k: zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(t.encode(), dict_type=raw), **settings) for k, t in notices.items()}
        self._wording = {k: _words(t) for k, t in notices.items()}
        choice = zstandard.ZstdCompressionParameters(**CHOICE, write_content_size=False, write_checksum=False)
        self._plain = zstandard.ZstdCompressor(compression_params=choice)
        self._primed, self._least = defaultdict(dict), {}
        for name, notice in self._wording.items():
            # Half of a stretch is also part of the next one, so a notice with a third more words between its own lies whole in one.
            half = 1 << max(0, 4 * len(notice) // 3 - 1).bit_length()
            self._primed[half][name] = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(_bytes(notice), dict_type=raw), compression_params=choice)
            # Notices that are too short for a dictionary save nothing and are always compared.
            own = _bytes(notice)
            self._least[name] = LEAST_HELP * (len(self._plain.compress(own)) - len(self._primed[half][name].compress(own)))
        self._counts = {k: Counter(notice) for k, notice in self._wording.items()}
        self._pairs = defaultdict(list)
        for name, notice in self._wording.items():
            for at in range(max(1, len(notice) - 1)):
                self._pairs[tuple(notice[at : at + 2])].append((name, at))
        self._single = any(len(notice) == 1 for notice in self._wording.values())
        self.compare = functools.lru_cache(REMEMBERED)(self._compare)

    def _compare(self, name: str, block: str) -> tuple:
        """(licence, reduction, exact, missing words, added words) of the lines that hold a notice."""
        data, notice, found = block.encode("utf-8", "replace"), self._wording[name], _words(block)
        steps = difflib.SequenceMatcher(None, notice, found, autojunk=False).get_opcodes()
        missing = [w for op, a, b, _, _ in steps if op != "equal" for w in notice[a:b]]
        added = [w for op, _, _, a, b in steps if op != "equal" for w in found[a:b]]
        return name, 1 - len(self._with[name].compress(data)) / len(self._alone.compress(data)), not missing and not added, missing, added

    def helpful(self, words: list[str]) -> dict[str, int]:
        """The notices that help to compress a stretch of the words, with the bytes that each saves at most."""
        saved = {}
        for half, primed in self._primed.items():
            for at in range(0, max(1, len(words) - half), half):
                stretch = _bytes(words[at : at + 2 * half])
                alone = len(self._plain.compress(stretch))
                for name, compressor in primed.items():
                    saved[name] = max(saved.get(name, 0), alone - len(compressor.compress(stretch)))
        return {name: n for name, n in saved.items() if n >= self._least[name]}

    def _places(self, words: list[str]) -> Iterator[tuple[int, int, str, int, int]]:
        """(score, saved bytes, licence, first word, end word) wherever enough of a helpful notice's wording stands."""
        saved = self.helpful(words)
        hits = defaultdict(list)
        for at in range(len(words)):
            for key in (tuple(words[at : at + 2]), (words[at],)) if self._single else (tuple(words[at : at + 2]),):
                for name, place in self._pairs.get(key, ()):
                    if name in saved:
                        hits[name].append((at, at - place))
        for name, found in hits.items():
            notice = self._wording[name]
            margin = 2 + len(notice) // 3
            starts = Counter(start for _, start in found)
            taken = []
            for start, _ in starts.most_common():
                if any(a <= start < b for a, b in taken):
                    continue
                low = max(0, start - margin)
                part = words[low : start + len(notice) + margin]
                if (Counter(part) & self._counts[name]).total() < LEAST_WORDING * len(notice):
                    continue
                same = difflib.SequenceMatcher(None, notice, part, autojunk=False).get_matching_blocks()[:-1]
                # Words that only happen to occur before or after the notice do not belong to it.
                while len(same) > 1 and same[1].b - same[0].b - (same[1].a - same[0].a) > same[0].size:
                    same = same[1:]
                while len(same) > 1 and same[-1].b - same[-2].b - (same[-1].a - same[-2].a) > same[-1].size:
                    same = same[:-1]
                held = sum(m.size for m in same)
                if same and held >= LEAST_WORDING * len(notice):
                    first, end = same[0].b, same[-1].b + same[-1].size
                    taken.append((low + first, low + end))
                    yield held - (len(notice) - held) - (end - first - held), saved[name], name, low + first, low + end

    def notices(self, text: str) -> Iterator[tuple]:
        """(start, length, licence, reduction, exact, missing, added) of each notice in a paragraph, in text order."""
        spans = [m.span() for m in _WORD.finditer(text)]
        used, kept = bytearray(len(spans)), []
        for _, _, name, first, end in sorted(self._places([text[a:b].lower() for a, b in spans]), key=lambda p: (-p[0], -p[1], p[2:])):
            if not any(used[first:end]):
                used[first:end] = b"\1" * (end - first)
                kept.append((first, end, name))
        for first, end, name in sorted(kept):
            start = text.rfind("\n", 0, spans[first][0]) + 1
            stop = text.find("\n", spans[end - 1][1])
            block = text[start : stop if stop >= 0 else len(text)]
            yield start, len(block), *self.compare(name, block)


def scan_licences(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per licence notice found in ``text``, with its place (in characters from 0) and its differences.

    ``exact`` says that the notice's lines have its wording and no other word.
    Documents without a notice have no row; null texts have none. Other columns
    are ignored.
    """
    notices = notices or NOTICES
    lines = documents.where(F.col("text").rlike(CUES)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, cue = _Matcher(notices), re.compile(CUES)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for at, paragraph in _paragraphs(text, cue):
                    rows.extend((doc_id, at + start, *found) for start, *found in matcher.notices(paragraph))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"doc_id": "Int64"})

    return lines.mapInPandas(scan, FOUND)


def _paragraphs(text: str, cue: re.Pattern) -> Iterator[tuple[int, str]]:
    """Runs of lines with words that hold a cue."""
    at, start, end = 0, None, 0
    for line in [*text.split("\n"), ""]:
        if _WORD.search(line):
            start, end = at if start is None else start, at + len(line)
        elif start is not None:
            if cue.search(text, start, end):
                yield start, text[start:end]
            start = None
        at += len(line) + 1
