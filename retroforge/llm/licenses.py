"""Find licence notices in texts, also when words were changed, added or left out.

Fingerprints of the notices (winnowed hashes of word pairs) form an inverted
index.  Where enough hashes of a text fall on nearly the same alignment with a
notice, the two are aligned word by word within a band around it.  The phrases that
tell a notice from those of other licences must stand in the text unchanged, and
where notices of several licences match the same words, the best one counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from retroforge.llm.common import documents, map_texts, whole_text
from retroforge.llm.decontaminate import winnow
from retroforge.llm.textarrays import NOT_ALPHANUMERIC, gram_hashes, text_bytes, words

#: Licences by their identifiers, each with a notice that grants it.  Phrases between
#: asterisks (name, version, clause) tell the licence from others.
NOTICES = (
    ("MIT", "Released under the *MIT* License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and *associated "
            "documentation files* (the \"Software\"), to *deal in the Software* without restriction"),
    ("Apache-2.0", "Licensed under the *Apache* License, Version *2.0*."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.*apache.org/licenses/LICENSE-2.0*"),
    ("GPL-3.0", "This work is licensed under the *GNU General Public License*, version *3*."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU General "
                "Public License* as published by the Free Software Foundation, either *version 3* of the License, or (at your "
                "option) any later version."),
    ("BSD", "*Redistribution and use in source and binary forms*, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under *CC BY-NC 4.0*."),
    ("CC-BY-4.0", "This work is licensed under a Creative *Commons Attribution 4.0* International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative *Commons Attribution-ShareAlike 4.0* International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative *Commons Attribution-NonCommercial 4.0* International License."),
    ("CC0-1.0", "To the extent possible under law, the author has *waived all copyright and related or neighboring rights* to "
                "this work."),
    ("BSD", "Released under the *BSD* License."),
    ("GPL-2.0", "This work is licensed under the *GNU General Public License*, version *2*."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the *GNU General "
                "Public License* as published by the Free Software Foundation; either *version 2* of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the *GNU Lesser "
                 "General Public License* as published by the Free Software Foundation; either *version 2.1* of the License, "
                 "or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Lesser "
                 "General Public License* as published by the Free Software Foundation, either *version 3* of the License, "
                 "or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the *GNU Affero "
                 "General Public License* as published by the Free Software Foundation, either *version 3* of the License, "
                 "or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the *Eclipse Public "
                "License* *2.0* which is available at"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose *with or without fee is hereby "
            "granted, provided that* the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and *unencumbered software* released into the *public domain*."),
    ("BSL-1.0", "Distributed under the *Boost Software License*, Version *1.0*."),
)

PAIR, NEIGHBOURS = 2, 2
BAND = 6

#: Share of a notice's fingerprints that makes a candidate, and of its words that makes a match.
LEAST_HASHES, LEAST_COVERAGE = 0.3, 0.75


@dataclass
class NoticeIndex:
    """Words and telling phrases of each notice, and its kept hashes in order with their notice and place."""

    words: list[list[int]]
    phrases: list[list[list[int]]]
    hashes: np.ndarray
    notice: np.ndarray
    place: np.ndarray
    kept: np.ndarray


def index_notices(texts: list[str]) -> NoticeIndex:
    rows, all_words, phrases = [], [], []
    for number, text in enumerate(texts):
        hashes = words(pa.array([text]), NOT_ALPHANUMERIC).hashes
        all_words.append(hashes.tolist())
        phrases.append([words(pa.array([p]), NOT_ALPHANUMERIC).hashes.tolist() for p in text.split("*")[1::2]])
        grams = gram_hashes(hashes, PAIR)
        rows += [(grams[p], number, p) for p in np.flatnonzero(winnow(grams, NEIGHBOURS))]
    rows.sort()
    notice = np.array([r[1] for r in rows])
    return NoticeIndex(all_words, phrases, np.array([r[0] for r in rows], np.uint64), notice, np.array([r[2] for r in rows]),
                       np.bincount(notice, minlength=len(texts)))


def align(notice: list[int], text: list[int], shift: int) -> tuple[int, int, int]:
    """Matched words of the best local alignment, and the span of text words it covers.

    Word ``i`` of the notice may stand at ``i + shift``, give or take BAND.  A
    match counts 2, a changed, missing or added word -1.
    """
    best, before = (0, 0, 0, 0), {}
    for i, word in enumerate(notice):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)):
            score, matched, start = before.get(j - 1, (0, 0, j))
            if score <= 0:
                score, matched, start = 0, 0, j
            options = [(score + 2, matched + 1, start) if text[j] == word else (score - 1, matched, start)]
            for other in (before.get(j), row.get(j - 1)):
                if other:
                    options.append((other[0] - 1, *other[1:]))
            row[j] = max(options)
            if row[j][:2] > best[:2]:
                best = (*row[j], j + 1)
        before = row
    return best[1], best[2], best[3]


def has_phrases(phrases: list[list[int]], text: list[int]) -> bool:
    """Whether the words of each phrase stand side by side in the text."""
    return all(any(text[i:i + len(p)] == p for i in range(len(text) - len(p) + 1)) for p in phrases)


def best_licenses(matches: list[tuple[int, float, int, int, int]], names: list[str], size: int) -> list[tuple]:
    """Matches (words matched, coverage, notice, first and last word) without those that share
    words with a better match of another licence."""
    numbers = {name: i for i, name in enumerate(dict.fromkeys(names), 1)}
    taken, kept = np.zeros(size, np.int32), []
    for match in sorted(matches, key=lambda m: (-m[0], -m[1], *m[2:])):
        number, span = numbers[names[match[2]]], taken[match[3]:match[4]]
        if ((span == 0) | (span == number)).all():
            span[:] = number
            kept.append(match)
    return kept


def find_notices(batch: pa.RecordBatch, index: NoticeIndex, names: list[str]) -> pa.RecordBatch:
    found = words(batch.column("text"), NOT_ALPHANUMERIC)
    grams = gram_hashes(found.hashes, PAIR)
    places = np.flatnonzero(winnow(grams, NEIGHBOURS))
    low = np.searchsorted(index.hashes, grams[places])
    high = np.searchsorted(index.hashes, grams[places], "right")
    entry = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
    at = np.repeat(places, high - low)
    notice, shift = index.notice[entry], at - index.place[entry]
    # Hashes on one alignment, give or take the band, for each text and notice.
    span = len(found.hashes) + 2 * BAND + max(map(len, index.words))
    lane = notice * 2 * span + shift + span // 2
    lane.sort()
    near = np.searchsorted(lane, lane + BAND, "right") - np.searchsorted(lane, lane)
    lanes = lane[near >= np.ceil(index.kept[lane // (2 * span)] * LEAST_HASHES)]
    matches, free = [], {}
    for value in np.unique(lanes).tolist():
        number, first = value // (2 * span), value % (2 * span) - span // 2
        length = len(index.words[number])
        text = int(np.searchsorted(found.first, min(max(first + length // 2, 0), len(found.hashes) - 1), "right")) - 1
        begin, end = int(found.first[text]), int(found.first[text + 1])
        low_word, high_word = max(begin, first - BAND, free.get(number, 0)), min(end, first + length + 2 * BAND)
        if low_word >= high_word:
            continue
        part = found.hashes[low_word:high_word].tolist()
        matched, a, b = align(index.words[number], part, first + BAND // 2 - low_word)
        if matched >= LEAST_COVERAGE * length and has_phrases(index.phrases[number], part[a:b]):
            free[number] = low_word + b
            matches.append((matched, matched / length, number, low_word + a, low_word + b))
    data, offsets = text_bytes(batch.column("text"))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    rows = []
    for _, coverage, number, a, b in best_licenses(matches, names, len(found.hashes)):
        text = int(np.searchsorted(found.first, a, "right")) - 1
        origin = points[offsets[text]]
        rows.append((text, names[number], coverage, int(points[found.starts[a]] - origin),
                     int(points[found.ends[b - 1]] - origin)))
    rows.sort()
    text, license_, coverage, start, end = zip(*rows) if rows else ([], [], [], [], [])
    return pa.record_batch({
        "doc_id": batch.column("doc_id").take(pa.array(text, pa.int64())), "license": pa.array(license_, pa.string()),
        "coverage": pa.array(coverage, pa.float64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Licence notices in ``docs``: doc_id, license, coverage (share of the notice's
    words matched), start and end (code points), one row for each notice found.

    Null and empty texts have none; repeated rows have theirs repeated; other columns are ignored.
    """
    index, names = index_notices([text for _, text in notices]), [name for name, _ in notices]
    return map_texts(docs.select("doc_id", whole_text().alias("text")), lambda batch: find_notices(batch, index, names),
                     "doc_id long, license string, coverage double, start int, end int")


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, data_dir))
