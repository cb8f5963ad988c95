"""Scanning texts for licence notices.

A text's five-word shingles are laid out in blocks, and every two adjacent blocks form
a window, so that a notice lies inside one wherever it stands. MinHash values of the
windows retrieve notices whose values they share; the exact share of the notice's
shingles in the window then decides. Only texts with enough shingles of any notice are
searched. Punctuation and comment marks are no words, so notices in source files count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from importlib import resources

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.batches import bound_batches
from gridwx.llm.words import NOT_ALPHANUMERIC, distinct, shingles, text_slices, words

_GNU = "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Public licence notices by name. Several texts may share a name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("GPL-2.0", _GNU.format("This program", "General Public License", "2")),
    ("LGPL-2.1", _GNU.format("This library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("This program", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("This program", "Affero General Public License", "3")),
    *((f"CC-{code}-{v}", f"Licensed under CC {code} {v}.") for code in _CREATIVE_COMMONS for v in ("3.0", "4.0")),
    *((f"CC-{code}-4.0", f"licensed under a Creative Commons {title} 4.0 International License") for code, title in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-3.0", f"licensed under a Creative Commons {title} 3.0 Unported License") for code, title in _CREATIVE_COMMONS.items()),
]

#: Greatest odds that a window with a notice shares none of its MinHash values.
MISS = 1e-6

_RNG = np.random.default_rng(6)
_FACTORS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)


#: Bits of a shingle hash that tell whether any notice may have it.
_SIFT_BITS = 22


@cache
def full_texts() -> list[tuple[str, str]]:
    """Whole licence texts by name."""
    files = resources.files("gridwx.llm").joinpath("license_texts").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


@dataclass
class _Notices:
    """Notices of one size class: up to ``block`` shingles, more than half of it."""

    block: int
    names: list[str]
    sets: list[np.ndarray]
    bands: int

    def values(self, band: int) -> np.ndarray:
        return np.array([(s * _FACTORS[band] + _SHIFTS[band]).min() for s in self.sets])


def size_classes(notices: list[tuple[str, str]], share: float) -> list[_Notices]:
    """Group notices by size and give each class enough one-value bands for ``MISS``."""
    sets = []
    for part in text_slices(pa.array([text for _, text in notices], pa.string())):
        values, offsets = distinct(*shingles(words(part, NOT_ALPHANUMERIC)))
        sets += [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    out: dict[int, _Notices] = {}
    for (name, _), own in zip(notices, sets):
        if len(own):
            block = 1 << (len(own) - 1).bit_length()
            group = out.setdefault(block, _Notices(block, [], [], 0))
            group.names.append(name)
            group.sets.append(own)
            alike = share * len(own) / (2 * block + (1 - share) * len(own))  # least Jaccard similarity with its window
            group.bands = min(256, max(group.bands, int(np.ceil(np.log(MISS) / np.log(1 - alike)))))
    return [out[k] for k in sorted(out)]


def _search(values: np.ndarray, offsets: np.ndarray, group: _Notices, share: float) -> list[tuple[int, int, float]]:
    """(text, number of the notice, share of it) for all windows that hold a notice of the class."""
    counts = -(-np.diff(offsets) // group.block)
    owner = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[:-1][owner] + nth * group.block
    if not len(starts):
        return []
    follows = np.append(owner[1:] == owner[:-1], False)
    candidates = np.zeros((len(starts), len(group.sets)), bool)
    scratch = np.empty_like(values)
    for band in range(group.bands):
        np.multiply(values, _FACTORS[band], out=scratch)
        scratch += _SHIFTS[band]
        least = np.minimum.reduceat(scratch, starts)
        least[:-1] = np.where(follows[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
        for k, value in enumerate(group.values(band)):
            candidates[:, k] |= least == value
    found = []
    for window, k in zip(*np.nonzero(candidates)):
        end = min(starts[window] + 2 * group.block, offsets[owner[window] + 1])
        contained = np.isin(group.sets[k], values[starts[window] : end]).mean()
        if contained >= share:
            found.append((int(owner[window]), int(k), float(contained)))
    return found


def _named(found: dict[tuple[int, int], float], classes: list[_Notices], values: np.ndarray) -> dict[str, float]:
    """Greatest share by name, without notices of which the text has only what a better matching one also says."""
    rows = []
    for (g, k), share in found.items():
        own = classes[g].sets[k]
        rows.append((classes[g].names[k], share, own, own[np.isin(own, values)]))
    best: dict[str, float] = {}
    for name, share, _, hits in rows:
        if not any(other > share and n != name and np.isin(hits, own).all() for n, other, own, _ in rows):
            best[name] = max(share, best.get(name, 0.0))
    return best


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, share: float = 0.8) -> DataFrame:
    """Add ``licenses``: the notices in each whole text, by name, with the greatest share found.

    A notice counts where a window holds at least ``share`` of its five-word shingles
    (words of letters, digits and non-ASCII characters, A-Z counting as a-z), unless all
    that the text has of it belongs to another notice that matches better. One with fewer
    than five words is one shingle and matches only a text of just these words. A null,
    empty or wordless text has an empty list. All rows and columns stay; an old
    ``licenses`` is replaced. Short notices and whole licence texts are the default.
    """
    bound_batches(docs)
    classes = size_classes(NOTICES + full_texts() if notices is None else notices, share)

    @F.pandas_udf("array<struct<name:string,share:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        known = np.zeros(1 << _SIFT_BITS, bool)
        for group in classes:
            for own in group.sets:
                known[own >> np.uint64(64 - _SIFT_BITS)] = True
        out: list[dict[str, float]] = [{} for _ in range(len(texts))]
        for part in text_slices(pa.array(texts, pa.large_string(), from_pandas=True)):
            values, offsets = shingles(words(part, NOT_ALPHANUMERIC))
            hits = np.diff(np.concatenate([[0], np.cumsum(known[values >> np.uint64(64 - _SIFT_BITS)])])[offsets])
            found: dict[int, dict[tuple[int, int], float]] = {}
            for g, group in enumerate(classes):
                rows = np.flatnonzero(hits >= max(1, share * min(map(len, group.sets)) - 1e-6))
                if not len(rows):
                    continue
                some = np.concatenate([values[offsets[r] : offsets[r + 1]] for r in rows])
                ends = np.concatenate([[0], np.cumsum(np.diff(offsets)[rows])])
                for row, k, contained in _search(some, ends, group, share):
                    own = found.setdefault(int(rows[row]), {})
                    own[g, k] = max(contained, own.get((g, k), 0.0))
            for row, own in found.items():
                out[part.first + row] = _named(own, classes, values[offsets[row] : offsets[row + 1]])
        return pd.Series([[{"name": k, "share": v} for k, v in sorted(x.items())] for x in out])

    return docs.drop("licenses").withColumn("licenses", scan(F.col("text").cast("string")))
