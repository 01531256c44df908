"""Licence notices in documents, found by similarity with known notices and licence texts.

Texts and templates are lower-cased and reduced to letters and digits, so line breaks do not count,
and compared by the Dice coefficient of their sets of word pairs. Any run of a text's words can be a
notice. Most templates are ruled out because the whole text has too few of their pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib.resources import files
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from aerocast.llm.tables import in_batches

_GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as published by "
    "the Free Software Foundation, either version {3} of the License, or (at your option) any later version."
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Licence -> notices by which it is declared, as published with each licence, and titles of licence texts.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU Affero General Public License Version 3, 19 November 2007",
        _GNU.format("program", ":", "Affero ", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("program", ";", "", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("program", ":", "", "3")],
    "ISC": ["Licensed under the ISC License."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", _GNU.format("library", ";", "Lesser ", "2.1")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", _GNU.format("library", ":", "Lesser ", "3")],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
} | {
    f"CC-{short}-4.0": [
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    ]
    for short, name in _CREATIVE_COMMONS.items()
}


def known_templates() -> dict[str, list[str]]:
    """TEMPLATES and the full licence texts that come with this package."""
    templates = {name: list(texts) for name, texts in TEMPLATES.items()}
    for file in files("aerocast.llm").joinpath("licences").iterdir():
        templates[file.name.removesuffix(".txt")].append(file.read_text("utf-8"))
    return templates


_WORD = re.compile(r"[^\W_]+")


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class Templates:
    """Templates by the word pairs they hold."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        pairs = [(name, word_pairs(text)) for name, texts in sorted(templates.items()) for text in texts]
        # With sizes a and b the coefficient is at most 2 min(a, b) / (a + b).
        ratio = least / (2 - least)
        self.known = [(name, frozenset(p), len(set(p)) * ratio - 1e-9, int(len(p) / ratio) + 1) for name, p in pairs if p]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, (_, own, _, _) in enumerate(self.known):
            for pair in own:
                self.holders.setdefault(pair, []).append(i)
        self.pairs = frozenset(self.holders)

    def find(self, text: str) -> list[tuple[float, str, int]]:
        """(similarity, licence, line) of the notices in a text, best first; of overlapping ones only the best."""
        pairs = word_pairs(text)
        held = Counter(chain.from_iterable(map(self.holders.get, self.pairs.intersection(pairs))))
        likely = [self.known[i] for i, n in held.items() if n >= self.known[i][2]]
        if not likely:
            return []
        last: dict[tuple[str, str], int] = {}
        before = np.empty(len(pairs), np.int64)  # where each pair came last
        for i, pair in enumerate(pairs):
            before[i] = last.get(pair, -1)
            last[pair] = i
        found = []
        for name, own, fewest, longest in likely:
            hit = np.fromiter((p in own for p in pairs), bool, len(pairs))
            # A notice that starts inside a run of the template's pairs only gains from the whole run.
            starts = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            total = np.append(0, np.cumsum(hit))
            ends = np.minimum(starts + longest, len(pairs))
            for a, b in zip(starts.tolist(), ends.tolist()):
                if total[b] - total[a] >= fewest:
                    new = before[a:b] < a
                    score = 2 * np.cumsum(new & hit[a:b]) / (np.cumsum(new) + len(own))
                    end = int(score.argmax())
                    if score[end] >= self.least:
                        found.append((-float(score[end]), -len(own), name, a, a + end + 2))
        taken, best = np.zeros(len(pairs) + 1, bool), []
        for score, _, name, a, b in sorted(found):
            if not taken[a:b].any():
                taken[a:b] = True
                best.append((-score, name, a))
        if not best:
            return []
        lowered = text.lower()
        lines, line, at = {}, 0, 0
        wanted = {a for _, _, a in best}
        for i, word in enumerate(_WORD.finditer(lowered)):
            if i in wanted:
                line, at = line + lowered.count("\n", at, word.start()), word.start()
                lines[i] = line
        return sorted(((score, name, lines[a]) for score, name, a in best), key=lambda m: (-m[0], m[1], m[2]))


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per input row: doc_id, licence and similarity of its best match, and all matches.

    A notice may stand anywhere, inside a line or over several. `matches` holds licence, similarity
    and the number of the line where the notice starts, from 0. Null and empty texts and texts
    without a notice have a null licence and similarity and no matches. Equal similarities are
    decided by the licence's name, then by the line. Repeated rows give repeated results.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        templates: notices by licence; by default `known_templates()`.
        least: Dice coefficient from which on a run of words counts as a notice.
    """
    known = docs.sparkSession.sparkContext.broadcast(Templates(known_templates() if templates is None else templates, least))

    def convert(columns: dict) -> dict:
        found = [known.value.find(text or "") for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"], "licence": [f[0][1] if f else None for f in found], "similarity": [f[0][0] if f else None for f in found],
            "matches": [[{"licence": n, "similarity": s, "line": i} for s, n, i in f] for f in found],
        }

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, licence string, similarity double, matches array<struct<licence:string,similarity:double,line:int>>"
    return in_batches(docs.select("doc_id", "text"), schema, convert)
