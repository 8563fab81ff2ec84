"""License statements in documents by conditional compression.

Paragraphs that mention licensing are searched for the wording of every
license template, word by word.  Where several templates fit one place, the
one with the fewest differing words wins, then the one that saves most when
the place is compressed with the template as a dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

# License names and the wording of their usual notices.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC0-1.0": ["Released under CC0 1.0 Universal."],
}

MENTION = re.compile(r"licen[sc]e|redistribution and use|permission is hereby|\bCC0\b", re.IGNORECASE)
EMPTY_LINES = re.compile(r"\n\s*\n")
WORDS = re.compile(r"\w+(?:[.-]\w+)*")


def candidate_blocks(text: str) -> Iterator[tuple[int, str]]:
    """(start, block) of each run of non-empty lines that mentions licensing."""
    if not MENTION.search(text):
        return
    start = 0
    for gap in [*EMPTY_LINES.finditer(text), None]:
        end = gap.start() if gap else len(text)
        if MENTION.search(text, start, end):
            yield start, text[start:end]
        start = gap.end() if gap else end


def differences(template: list[str], block: list[str]) -> tuple[int, list[str], int, int]:
    """Words of the template that are missing, each changed place as
    ``-missing +found`` within the part of the block that the template covers,
    and the first word of that part and the one after its last."""
    matches = [o for o in SequenceMatcher(None, template, block, autojunk=False).get_opcodes()]
    same = [i for i, o in enumerate(matches) if o[0] == "equal"]
    if not same:
        return len(template), [], 0, 0
    missing, changes = 0, []
    for i, (kind, a, b, c, d) in enumerate(matches):
        if kind != "equal":
            missing += b - a
            if b > a or same[0] < i < same[-1]:  # text around the template does not count
                found = block[c:d] if same[0] < i < same[-1] else []
                missing += max(0, len(found) - (b - a))
                changes.append(" ".join([f"-{w}" for w in template[a:b]] + [f"+{w}" for w in found]))
    return missing, changes, matches[same[0]][3], matches[same[-1]][4]


class Template:
    """A notice's words, cut into one piece more than words may differ: at
    least one piece is then unchanged wherever the notice stands."""

    def __init__(self, license: str, text: str, tolerance: float, options: dict) -> None:
        self.license, self.words = license, WORDS.findall(text.lower())
        self.allowed = int(tolerance * len(self.words))
        cuts = [len(self.words) * i // (self.allowed + 1) for i in range(self.allowed + 2)]
        self.pieces = [(a, f" {' '.join(self.words[a:b])} ") for a, b in zip(cuts, cuts[1:]) if b > a]
        self.compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **options)

    def places(self, joined: str, words: list[str]) -> Iterator[tuple[int, int, int, list[str]]]:
        """(first word, word after the last, differing words, differences) of
        each place in ``words`` with the notice's wording."""
        seen = set()
        for offset, piece in self.pieces:
            at, counted, word = joined.find(piece), 0, 0
            while at >= 0:
                word += joined.count(" ", counted, at)
                counted = at
                if word - offset not in seen:
                    seen.add(word - offset)
                    low = max(0, word - offset - self.allowed)
                    missing, changes, first, last = differences(
                        self.words, words[low:word - offset + len(self.words) + self.allowed])
                    # A missing number means another version.
                    if missing <= self.allowed and not any(re.search(r"(^|\s)-\S*\d", c) for c in changes):
                        yield low + first, low + last, missing, changes
                at = joined.find(piece, at + 1)


class LicenseMatcher:
    def __init__(self, templates: dict[str, list[str]], tolerance: float) -> None:
        options = {"level": 19, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.alone = zstandard.ZstdCompressor(**options)
        self.templates = [Template(name, text, tolerance, options) for name, texts in templates.items() for text in texts]

    def match(self, block: str) -> list[dict]:
        """The license statements of the block in order, each at a place of its own."""
        spans = [m.span() for m in WORDS.finditer(block)]
        words = [block[a:b].lower() for a, b in spans]
        joined = f" {' '.join(words)} "
        found = []
        for template in self.templates:
            for first, last, missing, changes in template.places(joined, words):
                start, end = spans[first][0], spans[last - 1][1]
                end += block[end:end + 1] == "."
                data = block[start:end].encode()
                reduction = 1 - len(template.compressor.compress(data)) / len(self.alone.compress(data))
                found.append((missing, -reduction, first, last, {
                    "start": start, "block": block[start:end], "license": template.license, "reduction": reduction,
                    "n_different": missing, "differences": changes}))
        taken, statements = bytearray(len(words)), []
        for _, _, first, last, statement in sorted(found, key=lambda x: x[:4]):
            if not any(taken[first:last]):
                taken[first:last] = b"\1" * (last - first)
                statements.append(statement)
        return sorted(statements, key=lambda s: s["start"])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, tolerance: float = 0.1) -> DataFrame:
    """License statements of the documents (doc_id, text), one row each.

    ``start`` and ``block``, the place and text of the statement; ``license``;
    ``reduction``, the share of the compressed size that the template saves;
    ``n_different`` and ``differences``, the words in which the statement departs
    from the template, at most ``tolerance`` of its length.  The whole text is
    read.  A null or empty text has no statement; repeated rows are reported
    one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = [("start", pa.int64()), ("block", pa.string()), ("license", pa.string()), ("reduction", pa.float64()),
              ("n_different", pa.int32()), ("differences", pa.list_(pa.string()))]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, tolerance)
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), *fields])
            ids, texts = batch.columns
            rows = []
            for i, text in enumerate(texts):
                for start, block in candidate_blocks(text.as_py() or ""):
                    for found in matcher.match(block):
                        rows.append({"doc_id": ids[i].as_py(), **found, "start": start + found["start"]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, start long, block string, license string, reduction double, n_different int, "
              "differences array<string>")
