"""Find licence statements in documents.

Licence texts and the short notices that refer to them are compared with every
passage of their own length: the Dice coefficient over word bigrams, after case
and punctuation are dropped.  A template is only looked at in documents that
hold enough bigrams for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.decontaminate import word_hashes, words_of

_GNU = (
    "This {kind} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
    "Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: {0}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "{1}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " {2}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
_BSD_ADVERTS = (
    " {2}All advertising materials mentioning features or use of this software must display the following acknowledgement: This product "
    "includes software developed by the organization."
)
_NUMBERS, _BULLETS = ("1. ", "2. ", "3. ", "4. "), ("", "", "", "")


def _gnu(licence: str, name: str, version: str, kinds: tuple[str, ...]) -> list[tuple[str, str]]:
    """The long notice of a GNU licence for each kind of work, and the short one."""
    long = [(licence, _GNU.format(kind=k, name=name, version=version)) for k in kinds]
    return [*long, (licence, f"This work is licensed under the GNU {name}, version {version}.")]


def _creative_commons() -> list[tuple[str, str]]:
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    found = []
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[c] for c in code.split("-"))
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            found.append((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License."))
            found.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
    return found


#: (SPDX identifier, text) of licences and of the notices by which works name them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
            "this permission notice shall be included in all copies or substantial portions of the Software."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *_gnu("LGPL-2.0", "Library General Public License", "2", ("library", "program")),
    *_gnu("LGPL-2.1", "Lesser General Public License", "2.1", ("library", "program")),
    *_gnu("LGPL-3.0", "Lesser General Public License", "3", ("library", "program")),
    *_gnu("AGPL-3.0", "Affero General Public License", "3", ("program",)),
    *(("BSD-2-Clause", _BSD.format(*n)) for n in (_NUMBERS, _BULLETS)),
    *(("BSD-3-Clause", (_BSD + _BSD_NAMES).format(*n)) for n in (_NUMBERS, _BULLETS)),
    *(("BSD-4-Clause", (_BSD + _BSD_ADVERTS + _BSD_NAMES.replace("{2}", "{3}")).format(*n)) for n in (_NUMBERS, _BULLETS)),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
                "accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                "available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "Licensed under the Eclipse Public License, Version 1.0."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, Version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file "
                "except in compliance with the License."),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License (the \"License\"). "
                 "You may not use this file except in compliance with the License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
             "redistribute it freely, subject to the following restrictions"),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("EUPL-1.2", "Licensed under the European Union Public Licence, Version 1.2."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def bigrams(hashes: np.ndarray) -> np.ndarray:
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[1:] >> np.uint64(7))


def dice(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the shared bigrams, repeats included, as a part of all."""
    shared = sum((Counter(a.tolist()) & Counter(b.tolist())).values())
    return 2 * shared / max(1, len(a) + len(b))


@dataclass(frozen=True)
class Scanner:
    """Templates as sorted bigrams, with a bit table that rules out most words of a corpus."""

    licences: list[str]
    grams: list[np.ndarray]
    table: np.ndarray
    known: np.ndarray

    @classmethod
    def of(cls, templates: list[tuple[str, str]]) -> Scanner:
        grams = [bigrams(word_hashes(words_of(text))) for _, text in templates]
        table = np.zeros(1 << 16, bool)
        table[(np.concatenate(grams) >> np.uint64(48)).astype(np.int64)] = True
        return cls([name for name, _ in templates], grams, table, np.unique(np.concatenate(grams)))

    def best(self, text: np.ndarray, least: float) -> dict[str, tuple[float, int]]:
        """Highest similarity of each licence found among a text's bigrams, and the word where it starts."""
        maybe = np.flatnonzero(self.table[(text >> np.uint64(48)).astype(np.int64)])
        maybe = maybe[np.isin(text[maybe], self.known)]
        found: list[tuple[float, int, int, str]] = []
        for name, wanted in zip(self.licences, self.grams, strict=True):
            # Two sides of the same length are this similar only if they share this many bigrams.
            needed = least * len(wanted)
            if len(maybe) < needed:
                continue
            places = maybe[np.isin(text[maybe], wanted)]
            if len(places) < needed:
                continue
            # Passages as long as the template, from each shared bigram on.
            inside = np.searchsorted(places, places + len(wanted)) - np.arange(len(places))
            rated = [(dice(text[p : p + len(wanted)], wanted), -p) for p in places[inside >= needed].tolist()]
            if rated and max(rated)[0] >= least:
                rating, start = max(rated)
                found.append((rating, -start, len(wanted), name))
        # Licences worded alike match the same passage. The one counts that explains most of it: words
        # shared less words missing, so that a common preface gives way to the clauses that follow it.
        kept: dict[str, tuple[float, int]] = {}
        taken: list[tuple[int, int]] = []
        for rating, start, size, name in sorted(found, key=lambda f: (-f[2] * (2 * f[0] - 1), -f[0], f[3])):
            if name not in kept and all(start >= b or start + size <= a for a, b in taken):
                kept[name] = (rating, start)
                taken.append((start, start + size))
        return kept


def find_licences(
    docs: DataFrame, similarity: float = 0.8, templates: tuple[tuple[str, str], ...] = TEMPLATES, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, licence, similarity, first_word): one row per licence that a document states.

    ``first_word`` counts the document's words before the statement.  A text
    that is NULL, empty or without a statement gives no row.
    """
    scanner = Scanner.of(list(templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                words = [words_of(t) for t in texts]
                grams = bigrams(np.append(word_hashes([w for own in words for w in own]), np.uint64(0)))
                begin = 0
                for doc, own in zip(ids, words, strict=True):
                    found = scanner.best(grams[begin : begin + max(len(own) - 1, 0)], similarity)
                    rows.extend((doc, name, *rating) for name, rating in sorted(found.items()))
                    begin += len(own)
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64())
            names = ["doc_id", "licence", "similarity", "first_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = "doc_id long, licence string, similarity double, first_word long"
    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(scan, schema)
