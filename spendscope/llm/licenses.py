"""License scans by conditional compression.

A stretch of text that repeats a license notice compresses much better when the notice is given
to the compressor as a dictionary. Around every word that hints at a license, a block of as many words
as a template can span is compressed alone and with each template. Templates that save enough are then compared
word by word, those that save most first. A notice may differ in a few words, but not in those that
tell its license from a neighbouring one, such as a version number. Where stretches overlap, the template
that saves the most bytes names the license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:")
_BSD_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.")
_BSD_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
               "following disclaimer in the documentation and/or other materials provided with the distribution.")

# Short public notices by SPDX identifier.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "Apache-1.1": (
        "Licensed under the Apache Software License, Version 1.1.",
        "This software is distributed under the terms of the Apache Software License, Version 1.1, a copy of which "
        "is included with this distribution in the file LICENSE."),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 2 of the License, "
        "or (at your option) any later version."),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation, either version 2.1 of the License, "
        "or (at your option) any later version."),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        f"{_BSD} 1. {_BSD_SOURCE} 2. {_BSD_BINARY}"),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        f"{_BSD} 1. {_BSD_SOURCE} 2. {_BSD_BINARY} 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission."),
    # The first sentence alone doesn't tell the two apart.
    "BSD-2-Clause OR BSD-3-Clause": ("Released under the BSD License.", _BSD),
}
HINT = r"(?i)licen[sc]|copyright|permission is hereby|redistribut"
_HINT = re.compile(HINT)
# A line may end after a word's hyphen; signs that open the next line, as in comments, aren't part of the word.
_BREAK = re.compile(r"\n[^\w\n]*")
_WORD = re.compile(r"\w+(?:(?:[./]|-(?:\n[^\w\n]*)?)\w+)*")


def _dictionaries(templates: dict[str, tuple[str, ...]]) -> list:
    return [(name, notice, _WORD.findall(notice.lower()), zstandard.ZstdCompressor(
        level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
        for name, notices in templates.items() for notice in notices]


def closest_stretch(wanted: list[str], found: list[str]) -> tuple[int, int, list[str], list[str]]:
    """(start, stop, missing, added) of the stretch of ``found`` that has the fewest words to change.

    Missing words stand in ``wanted`` only, added words in the stretch only.
    """
    codes = {word: i for i, word in enumerate(dict.fromkeys(wanted))}
    text = np.array([codes.get(word, -1) for word in found])
    places = np.arange(len(found) + 1)
    costs = np.zeros((len(wanted) + 1, len(found) + 1), np.int64)
    for i, word in enumerate(wanted):
        row = costs[i] + 1
        row[1:] = np.where(text == codes[word], np.minimum(row[1:], costs[i, :-1]), row[1:])
        costs[i + 1] = np.minimum.accumulate(row - places) + places
    i, j = len(wanted), int(np.argmin(costs[-1]))
    stop, missing, added = j, [], []
    while i:
        if j and wanted[i - 1] == found[j - 1] and costs[i, j] == costs[i - 1, j - 1]:
            i, j = i - 1, j - 1
        elif costs[i, j] == costs[i - 1, j] + 1:
            i -= 1
            missing.append(wanted[i])
        else:
            j -= 1
            added.append(found[j])
    return j, stop, missing[::-1], added[::-1]


def telling_words(notices: list[tuple[str, list[str]]], most: int = 4) -> list[set[str]]:
    """For each (license, words), the words that tell it from other licenses' notices differing in ``most`` words or fewer."""
    telling = [set() for _ in notices]
    for i, (name, wanted) in enumerate(notices):
        for j, (other, words) in enumerate(notices):
            if name != other and len(set(wanted) ^ set(words)) <= most:
                _, _, missing, added = closest_stretch(wanted, words)
                for k in (i, j):
                    telling[k].update(missing, added)
    return telling


def notice_finder(templates: dict[str, tuple[str, ...]], least_saved: float = 0.3, most_changed: float = 0.15):
    """A function that lists the license notices of one text.

    A notice may miss or add at most ``most_changed`` of its template's words, none of them a telling one, and the
    template must save ``least_saved`` of the notice's compressed size. Found notices never overlap.
    """
    listed = _dictionaries(templates)
    telling = telling_words([(name, wanted) for name, _, wanted, _ in listed])
    plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
    known = [(name, wanted, int(most_changed * len(wanted)), compressor, tells, len(plain.compress(notice.encode())))
             for (name, notice, wanted, compressor), tells in zip(listed, telling)]

    def savings(block: str, compressor) -> tuple[int, int]:
        data = block.encode("utf-8", "surrogatepass")
        alone = len(plain.compress(data))
        return alone - len(compressor.compress(data)), alone

    def find(text: str) -> list[tuple]:
        """(line, license, block, saved bytes, saved share, missing words, added words) in the text's order."""
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [_BREAK.sub("", text[a:b]).lower() for a, b in spans]
        ends = np.array([b for _, b in spans])
        hints = np.unique(np.searchsorted(ends, [m.start() for m in _HINT.finditer(text)], side="right")).tolist()
        notices, passed = {}, [0] * len(known)
        for hint in hints:
            ranked = []
            for i, (_, wanted, most, compressor, _, size) in enumerate(known):
                reach = len(wanted) + most
                start, stop = max(passed[i], hint - reach + 1), min(hint + reach, len(words))
                if start <= hint < stop:
                    saved, _ = savings(text[spans[start][0]:spans[stop - 1][1]], compressor)
                    if saved >= least_saved * size / 2:  # the words around the notice may take some of the saving
                        ranked.append((-saved, i, start, stop))
            for _, i, start, stop in sorted(ranked):
                name, wanted, most, compressor, tells, _ = known[i]
                # A stretch beside the hint is another notice; the hint's own may still lie before or after it.
                while start <= hint < stop:
                    a, b, missing, added = closest_stretch(wanted, words[start:stop])
                    if len(missing) + len(added) > most:
                        break
                    a, b = a + start, b + start
                    block = text[spans[a][0]:spans[b - 1][1]]
                    saved, alone = savings(block, compressor)
                    if saved >= least_saved * min(alone, len(" ".join(wanted))) and not tells.intersection(missing + added):
                        notices[a, b, name] = (saved, alone, block, missing, added)
                    if a > hint:
                        stop = a
                    else:
                        start = passed[i] = b
        taken, rows = np.zeros(len(words), dtype=bool), []
        for (a, b, name), (saved, alone, block, missing, added) in sorted(
                notices.items(), key=lambda x: (-x[1][0], x[0])):
            if not taken[a:b].any():
                taken[a:b] = True
                rows.append((a, (text.count("\n", 0, spans[a][0]), name, block, saved, saved / alone, missing, added)))
        return [row for _, row in sorted(rows, key=lambda x: x[0])]

    return find


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per license notice found: id, first line, license, block and wording differences.

    Whole texts are scanned; texts without any hint never leave the JVM. Null and empty texts
    have no notices. Every notice of a text gives a row, also where several stand in one line.
    """
    chosen = templates or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = notice_finder(chosen)
        for batch in batches:
            rows = [(key, *notice) for key, text in zip(batch.column("id").to_pylist(), batch.column("text"))
                    for notice in find(text.as_py())]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                list(zip(*rows)) or [()] * 8,
                (batch.schema.field("id").type, pa.int32(), pa.string(), pa.string(), pa.int32(), pa.float64(),
                 pa.list_(pa.string()), pa.list_(pa.string())))], names=names)

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    names = ["id", "line", "license", "block", "saved_bytes", "saved_share", "missing_words", "added_words"]
    hinted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter(
        F.col("text").rlike(HINT))
    return hinted.mapInArrow(scan, f"id {kind}, line int, license string, block string, saved_bytes int, "
                                   "saved_share double, missing_words array<string>, added_words array<string>"
                             ).withColumnRenamed("id", id_column)


def scan_documents(spark, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
