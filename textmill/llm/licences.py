"""Licence notices in documents, by likeness to known texts.

A document is split into sentences and normalised to lower-case words. Runs of
neighbouring sentences that mostly consist of a template's word pairs are
compared with that template by the Dice coefficient of their word pairs, whole
and in stretches about as long as the template. Each stretch goes to the
template that is most like it; of stretches that overlap, the one with most
agreement beyond the least coefficient stays.

Templates are the usual ways to name a licence, the notices that licensors ask
authors to use, and the full texts in ``licence_texts``. Those hold what tells
a licence from its relatives; they are for comparison, not for reuse. The full
Creative Commons licences other than CC0 are not among them.

Defined results: a NULL or empty text has no notices; repeated rows each get
theirs; an empty table gives an empty table; other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences, with the article they take in a sentence.
NAMES = {
    "Apache-1.1": ["the Apache Software License, Version 1.1", "the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"],
    "MIT": ["the MIT License", "the MIT licence", "MIT"],
    "ISC": ["the ISC License", "the ISC licence"],
    "BSD": ["the BSD License", "the BSD licence", "a BSD-style license"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License"],
    "BSD-4-Clause": ["the BSD 4-Clause License", "the 4-Clause BSD License", "the Original BSD License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "the MPL 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0", "the Eclipse Public License v1.0", "the EPL 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0", "the EPL 2.0"],
    "EUPL-1.1": ["the European Union Public Licence, version 1.1", "the EUPL 1.1"],
    "EUPL-1.2": ["the European Union Public Licence, version 1.2", "the EUPL 1.2"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": ["the Unlicense"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib License"],
    "Artistic-1.0": ["the Artistic License 1.0"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
}
GNU = {"GPL": ("", ["1", "2", "3"]), "LGPL": ("Lesser ", ["2.1", "3"]), "AGPL": ("Affero ", ["3"])}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.1": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
STATEMENTS = ["Licensed under {}.", "Released under {}.", "Distributed under {}.", "This work is licensed under {}.",
              "This project is licensed under the terms of {}.", "This software is released under {}."]
#: Notices that are neither a name in a statement nor a full text.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
SENTENCE = re.compile(r"[^\n.!?;:]+(?:[.!?;:](?!\s)[^\n.!?;:]*)*[.!?;:]*")
WORD = re.compile(r"[a-z0-9]+")
MATCHES = "array<struct<licence: string, start: bigint, end: bigint, dice: double>>"


def known_texts() -> dict[str, list[str]]:
    """All templates by licence."""
    names, texts = defaultdict(list, {name: list(known) for name, known in NAMES.items()}), defaultdict(list)
    for short, (kind, versions) in GNU.items():
        for version in versions:
            name, title = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {kind}General Public License"
            names[name] += [f"the {title}, version {version}", f"the {title} v{version}.0", f"the {short} version {version}", f"the {short}v{version}", f"the {short} {version}.0"]
            for work in ("program", "library"):
                start = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {title}"
                texts[name] += [f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
                                f"{start} as published by the Free Software Foundation, version {version} of the License.",
                                f"{start} version {version} as published by the Free Software Foundation."]
    for code, title in COMMONS.items():
        for version, kind in COMMONS_VERSIONS.items():
            names[f"CC-{code}-{version}"] += [f"CC {code} {version}", f"a Creative Commons {title} {version} {kind} License", f"the Creative Commons {title} {version} License"]
    for name, known in names.items():
        texts[name] += [statement.format(title) for title in known for statement in STATEMENTS] + [f"SPDX-License-Identifier: {name}"]
    for name, known in NOTICES.items():
        texts[name] += known
    for file in (files("textmill.llm") / "licence_texts").iterdir():
        texts[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return dict(texts)


def pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


class TemplateIndex:
    """Templates by word pair, and the coefficient from which a stretch counts as one of them."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.templates: list[tuple[str, set[tuple[str, str]], int]] = []
        self.where: dict[tuple[str, str], list[int]] = defaultdict(list)
        for name, texts in templates.items():
            for words in dict.fromkeys(tuple(WORD.findall(text.lower())) for text in texts):
                for pair in pairs(words):
                    self.where[pair].append(len(self.templates))
                self.templates.append((name, pairs(words), len(words)))
        self.where = dict(self.where)

    def large_enough(self, n_words: int, n_known: int) -> bool:
        """Whether ``n_words`` words, which have fewer pairs, can be like a template of ``n_known`` pairs, by size alone."""
        return 2 * min(n_words, n_known) >= self.least * (n_words + n_known) or n_words > n_known

    def notices(self, text: str) -> list[dict]:
        """The best template for each stretch of sentences, in code points with the end exclusive."""
        sentences: list[tuple[int, int, list[str]]] = []
        sharing: dict[int, list[int]] = defaultdict(list)
        last = ""
        for m in SENTENCE.finditer(text):
            words = WORD.findall(m[0].lower())
            if not words:
                continue
            own = pairs(words) or {(last, words[0])}
            last = words[-1]
            if sum(pair in self.where for pair in own) * 2 >= len(own):
                hits = Counter(t for pair in own for t in self.where.get(pair, ()))
                for t, n in hits.items():
                    if n * 2 >= len(own):
                        sharing[t].append(len(sentences))
            sentences.append((m.start(), m.end(), words))
        likest: dict[tuple[int, int], tuple[float, float, str]] = {}
        for t, at in sharing.items():
            name, known, n_words = self.templates[t]
            first = 0
            for i in range(1, len(at) + 1):
                if i == len(at) or at[i] != at[i - 1] + 1:
                    if not self.large_enough(sum(len(words) for *_, words in sentences[at[first] : at[i - 1] + 1]), len(known)):
                        first = i
                        continue
                    for a, b, common, size in stretches(sentences, at[first], at[i - 1], known, n_words):
                        dice = 2 * common / (size + len(known))
                        if dice >= self.least:
                            match = dice, 2 * common - self.least * (size + len(known)), name
                            likest[a, b] = max(match, likest.get((a, b), match))
                    first = i
        best: list[tuple[int, int, str, float]] = []
        for (a, b), (dice, _, name) in sorted(likest.items(), key=lambda item: (-item[1][1], item[0])):
            place = bisect_left(best, (a,))
            if (place == 0 or best[place - 1][1] < a) and (place == len(best) or b < best[place][0]):
                best.insert(place, (a, b, name, dice))
        return [{"licence": name, "start": sentences[a][0], "end": sentences[b][1], "dice": dice} for a, b, name, dice in best]


def stretches(sentences: list[tuple[int, int, list[str]]], first: int, last: int, known: set[tuple[str, str]], n_words: int) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of the run ``first`` to ``last``: their ends, distinct pairs in common with ``known``, and distinct pairs.

    A window moves over the run, so that each sentence enters and leaves once.
    """
    counts: Counter = Counter()
    left, size, common = first, 0, 0
    for right in range(first, last + 1):
        words = sentences[right][2]
        for pair in zip([sentences[right - 1][2][-1], *words] if right > left else words, words if right > left else words[1:]):
            counts[pair] += 1
            common += counts[pair] == 1 and pair in known
        size += len(words)
        yield left, right, common, len(counts)
        while size > n_words and left < right:
            words = sentences[left][2]
            for pair in zip(words, [*words[1:], sentences[left + 1][2][0]]):
                counts[pair] -= 1
                if not counts[pair]:
                    del counts[pair]
                    common -= pair in known
            size -= len(words)
            left += 1
            yield left, right, common, len(counts)
    if left > first:
        have = pairs([word for *_, words in sentences[first : last + 1] for word in words])
        yield first, last, len(have & known), len(have)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row for each notice: ``doc_id, licence, start, end, dice``."""
    index = TemplateIndex(templates or known_texts(), least)

    @F.pandas_udf(MATCHES)
    def notices(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: index.notices(text or ""))

    return docs.select(F.col(id_col).alias("doc_id"), F.explode(notices(F.col(text_col))).alias("m")).select("doc_id", "m.*")
