"""License declarations in documents, found by conditional compression.

A template that explains a passage lets it compress to almost nothing. Around each word
that hints at a license, a passage as long as the template is cut, across line breaks,
and compressed once alone and once with the template as a raw zstandard dictionary. The
exact difference in wording then confirms or rejects it; where several templates hold,
the one that explains most words wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
        "as published by the Free Software Foundation, either version {} of the License")
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu(short: str, name: str, version: str) -> tuple[str, ...]:
    return (f"This work is licensed under the GNU {name} License, version {version}.", _GPL.format(name, version),
            f"\nGNU {name} License\n Version {version}", f"\nGNU {name} License v{version}\n",
            *(f"SPDX-License-Identifier: {short}{end}" for end in ("-only", "-or-later", "+")))


# Public declarations, notices and titles by SPDX identifier. A line break at either end of a text is part of it.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "\nApache License\n Version 2.0", "\nApache License 2.0\n"),
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "\nMIT License\n", "\nThe MIT License\n", "\nThe MIT License (MIT)\n"),
    "GPL-2.0": _gnu("GPL-2.0", "General Public", "2"),
    "GPL-3.0": _gnu("GPL-3.0", "General Public", "3"),
    "LGPL-2.1": _gnu("LGPL-2.1", "Lesser General Public", "2.1"),
    "LGPL-3.0": _gnu("LGPL-3.0", "Lesser General Public", "3"),
    "AGPL-3.0": _gnu("AGPL-3.0", "Affero General Public", "3"),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "\nBSD 2-Clause License\n"),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "\nBSD 3-Clause License\n"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "\nMozilla Public License\n Version 2.0", "\nMozilla Public License Version 2.0\n"),
    **{f"CC-{short}-4.0": (
        f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"\nCreative Commons {name} 4.0 International\n", f"\nCreative Commons {name} 4.0 International Public License\n")
       for short, name in _CREATIVE_COMMONS.items()},
    "CC0-1.0": ("Released under CC0 1.0 Universal.", "\nCC0 1.0 Universal\n", "\nCreative Commons CC0 1.0 Universal\n"),
}
TEMPLATES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in TEMPLATES.items()}
# The grant that opens the first license also opens the second, which adds a clause within so many words.
SHARED_OPENING = ("BSD-2-Clause", "BSD-3-Clause", 150)
CUES = ("(?i)licen[sc]e|permission is hereby|free software|redistribution and use|neither the name of|released under|public domain"
        "|creative commons|cc0")
_WORD = re.compile(r"\w+(?:[+-]\w+|\.\d+)*\+?")
# A change in such a word names another version or another license.
_TELLING = re.compile(r"\d|lesser|affero|share-?alike|non-?commercial|no-?deriv")
_SPDX = "spdx-license-identifier"


class _Words:
    """The words of a text in lower case, with their places and those of the cues among them."""

    def __init__(self, text: str) -> None:
        found = list(_WORD.finditer(text))
        self.text, self.starts, self.words = text, [m.start() for m in found], [m.group().lower() for m in found]
        self.cues = sorted({bisect_right(self.starts, m.start()) - 1 for m in re.finditer(CUES, text)})

    def line(self, word: int) -> tuple[int, int]:
        """The first word of the line that holds ``word``, and the first after it."""
        start, end = self.text.rfind("\n", 0, self.starts[word]) + 1, self.text.find("\n", self.starts[word])
        return bisect_left(self.starts, start), bisect_left(self.starts, end) if end >= 0 else len(self.words)


class TemplateScanner:
    """Matches texts against templates; equal passages are judged once."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least_saving: float, most_changed: float) -> None:
        self._least, self._most, self._seen = least_saving, most_changed, {}
        self._alone = zstandard.ZstdCompressor(level=3, write_content_size=False)
        # Every frame has this many bytes besides its content.
        self._frame = len(self._alone.compress(b""))
        self._templates = []
        for name, texts in templates.items():
            for text in texts:
                found = _Words(text)
                packer = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                    " ".join(found.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                self._templates.append((name, found.words, set(found.words), found.cues, text.startswith("\n"), text.endswith("\n"), packer))

    def scan(self, text: str) -> list[tuple[str, int, float, str]]:
        """(license, line, saving, wording differences) of every declaration in ``text``."""
        doc = _Words(text)
        found = set()
        for cue in doc.cues:
            first, last = doc.line(cue)
            for no, (_, template, _, cues, opens, closes, _) in enumerate(self._templates):
                slack = int(self._most * len(template))
                for at in cues:
                    start, end = max(cue - at - slack, 0), cue - at + len(template) + slack
                    if opens or closes:
                        start, end = cue - at, cue - at + len(template)
                        if start < 0 or end > len(doc.words) or opens and doc.line(start)[0] != start or closes and doc.line(end - 1)[1] != end:
                            continue
                    if hit := self._match(no, doc.words[start:end]):
                        found.add((hit[0], start + hit[1], start + hit[2], no, *hit[3:]))
                # Each license of an expression such as "MIT OR Apache-2.0" is declared.
                if doc.words[cue] == _SPDX == template[0]:
                    for word in range(cue + 3, last, 2):
                        if doc.words[word - 1] not in ("or", "and", "with"):
                            break
                        if hit := self._match(no, [_SPDX, doc.words[word]]):
                            found.add((hit[0], word, word + 1, no, *hit[3:]))
        best: list[tuple[int, int, str, float, str]] = []
        for _, start, end, no, saving, differences in sorted(found, key=lambda x: (-x[0], x[1:])):
            if all(end <= a or start >= b for a, b, *_ in best):
                best.append((start, end, self._templates[no][0], saving, differences))
        opening, whole, reach = SHARED_OPENING
        best.sort()
        clauses = [start for start, _, name, *_ in best if name == whole]
        return [(whole if name == opening and end - start > 10 and any(end <= x <= end + reach for x in clauses) else name,
                 text.count("\n", 0, doc.starts[start]), saving, differences) for start, end, name, saving, differences in best]

    def _match(self, no: int, words: list[str]) -> tuple[int, int, int, float, str] | None:
        """(words explained, start, end, saving, differences) if the template holds within ``words``."""
        _, template, distinct, *_ = self._templates[no]
        # Every missing word is a change, so such a passage fails the comparison of wording in any case.
        if len(distinct.difference(words)) > self._most * len(template):
            return None
        key = no, " ".join(words)
        if key not in self._seen:
            if len(self._seen) > 100_000:
                self._seen.clear()
            self._seen[key] = self._judge(no, words)
        return self._seen[key]

    def _judge(self, no: int, words: list[str]) -> tuple[int, int, int, float, str] | None:
        _, template, *_, packer = self._templates[no]
        data = " ".join(words).encode("utf-8", "surrogatepass")
        saving = 1 - (len(packer.compress(data)) - self._frame) / (len(self._alone.compress(data)) - self._frame)
        if saving < self._least:
            return None
        matcher = SequenceMatcher(None, template, words, autojunk=False)
        blocks = [x for x in matcher.get_matching_blocks() if x.size]
        changes = []
        for tag, a, b, c, d in matcher.get_opcodes():
            # Words before and after the declaration belong to the text around it.
            if a == 0:
                c = max(c, d - (b - a))
            if b == len(template):
                d = min(d, c + (b - a))
            if tag != "equal" and (b > a or d > c):
                changes.append((template[a:b], words[c:d]))
        changed = sum(max(len(a), len(b)) for a, b in changes)
        if changed > self._most * len(template) or any(_TELLING.search(w) for change in changes for side in change for w in side):
            return None
        differences = "; ".join(f"{' '.join(a) or '-'} > {' '.join(b) or '-'}" for a, b in changes)
        return len(template) - 2 * changed, blocks[0].b, blocks[-1].b + blocks[-1].size, saving, differences


def license_declarations(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, least_saving: float = 0.3,
                         most_changed: float = 0.15) -> DataFrame:
    """(doc_id, license, line, saving, differences) for every license declaration in ``docs(doc_id, text, ...)``.

    A declaration may stand anywhere in a line and run over several; line, counted from 0, is where it begins. saving
    is the share of the passage's compressed size that the template explains, at least ``least_saving``; differences
    lists changed wording as "template > text", at most ``most_changed`` of the template's words and no number. A
    template that begins or ends with a line break must begin or end a line. Null and empty texts declare nothing; a
    null doc_id is carried along; repeated rows are reported each time. Other columns are ignored.
    """
    templates = templates or TEMPLATES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = TemplateScanner(templates, least_saving, most_changed)
        for frame in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(frame["doc_id"], frame["text"]) for found in scanner.scan(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "line", "saving", "differences"]).astype({"doc_id": "Int64"})

    # Only texts with a cue leave the JVM.
    return (docs.where(F.col("text").rlike(CUES)).select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(run, "doc_id long, license string, line int, saving double, differences string"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License declarations in all documents."""
    return license_declarations(spark.read.parquet(f"{folder}/documents.parquet"))
