"""Find licence notices in documents and name their family.

A softmax regression over words and word pairs is trained on the driver from the notices below,
varied, and from ordinary paragraphs of the corpus as the unknown class.  Scoring is a plan of
built-in functions: each distinct paragraph is scored once, by a join with the table of weights,
and a prediction counts as confirmed when its words also match a notice of that family, and match
it better than those of the others.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.session import written

#: Notices by family, as projects and publishers state them.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Released under the BSD 3-Clause License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "Creative Commons": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License, CC BY-SA 4.0.",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    "All rights reserved": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved. No part of this publication may be reproduced without permission.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
    ),
    "Boost": (
        "Distributed under the Boost Software License, Version 1.0. See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "For more information, please refer to https://unlicense.org",
    ),
    "Eclipse": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
        "The accompanying program is provided under the terms of this Eclipse Public License. Any use, reproduction or distribution of the program constitutes recipient's acceptance of this agreement.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (),
    "Artistic": (),
    "CDDL": ("The contents of this file are subject to the terms of the Common Development and Distribution License. You may not use this file except in compliance with the License.",),
    "EUPL": (),
    "Open Font": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.",),
    "WTFPL": ("Do What The Fuck You Want To Public License", "You just do what the fuck you want to."),
}
#: Names, versions and SPDX identifiers under which notices refer to a licence.
NAMES = {
    "MIT": (("MIT License", "", "MIT"),),
    "Apache": (("Apache License", "2.0", "Apache-2.0"),),
    "GPL": (("GNU General Public License", "3", "GPL-3.0-or-later"), ("GNU General Public License", "2", "GPL-2.0-only"), ("GNU GPL", "3", "GPL-3.0-only")),
    "BSD": (("BSD License", "", "BSD-3-Clause"), ("BSD 2-Clause License", "", "BSD-2-Clause")),
    "MPL": (("Mozilla Public License", "2.0", "MPL-2.0"),),
    "ISC": (("ISC License", "", "ISC"),),
    "zlib": (("zlib License", "", "Zlib"), ("zlib/libpng License", "", "zlib-acknowledgement")),
    "Boost": (("Boost Software License", "1.0", "BSL-1.0"),),
    "Unlicense": (("Unlicense", "", "Unlicense"),),
    "Eclipse": (("Eclipse Public License", "2.0", "EPL-2.0"), ("Eclipse Public License", "1.0", "EPL-1.0")),
    "LGPL": (("GNU Lesser General Public License", "3", "LGPL-3.0-or-later"), ("GNU Lesser General Public License", "2.1", "LGPL-2.1-only"), ("GNU LGPL", "3", "LGPL-3.0-only")),
    "AGPL": (("GNU Affero General Public License", "3", "AGPL-3.0-or-later"), ("GNU AGPL", "3", "AGPL-3.0-only")),
    "Artistic": (("Artistic License", "2.0", "Artistic-2.0"),),
    "CDDL": (("Common Development and Distribution License", "1.0", "CDDL-1.0"),),
    "EUPL": (("European Union Public Licence", "1.2", "EUPL-1.2"), ("EUPL", "1.2", "EUPL-1.1")),
    "Open Font": (("SIL Open Font License", "1.1", "OFL-1.1"),),
    "WTFPL": (("WTFPL", "2", "WTFPL"),),
}
#: Wordings that are alike for all licences, so that only the name tells two of them apart.
WORDINGS = (
    "Licensed under the {name}, version {version}.",
    "This work is licensed under the {name}, version {version}.",
    "Released under the {name} {version}.",
    "This file is subject to the terms of the {name}, v. {version}.",
    "SPDX-License-Identifier: {spdx}",
)
GNU_WORDINGS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the {name} for more details.",
    "You should have received a copy of the {name} along with this program. If not, see http://www.gnu.org/licenses/",
)
for _family, _names in NAMES.items():
    NOTICES[_family] += tuple(dict.fromkeys(
        wording.format(name=name, version=version, spdx=spdx) if version else wording.partition(", v")[0].format(name=name, version="", spdx=spdx)
        for name, version, spdx in _names
        for wording in WORDINGS + (GNU_WORDINGS if name.endswith("General Public License") else ())
    ))
FAMILIES = (*NOTICES, "unknown")
#: Share of a notice's or the paragraph's word pairs that must match to confirm a prediction.
CONFIRMED = 0.5
#: Words in a larger share of the ordinary paragraphs are common.
COMMON = 0.01


def grams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))


def grams_of(text: Column) -> Column:
    """The same distinct words and word pairs as a Spark expression."""
    words = F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


#: What sets a line of a comment apart from its text.
COMMENT_MARKS = r"^\s*(?://+|/\*+|\*+/|\*+|#+|--+|;+|%+|<!--+)?\s*|\s*(?:\*+/|--+>)?\s*$"
#: Lines are wrapped at some width between these.
NARROWEST, WIDEST = 64, 100


def paragraphs_of(text: Column) -> Column:
    """The paragraphs of a text, without comment marks, as structs of first line (from 0) and notice.

    A line goes on in the next one if it breaks off inside a sentence.  One that ends with a sentence
    does so if the line before it broke off and the next word had no room left in it.  Longer lines than ``WIDEST`` aren't wrapped: each is a paragraph.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, COMMENT_MARKS, ""))

    breaks_off = lambda line: (F.length(line) >= 40) & ~F.substring(line, -1, 1).isin(*".:;!?")

    def goes_on(before: Column, line: Column, following: Column) -> Column:
        width = F.greatest(F.length(line), F.length(following))
        full = F.length(line) + 1 + F.length(F.substring_index(following, " ", 1)) > F.greatest(width, F.lit(NARROWEST))
        return (line != "") & (following != "") & (width <= WIDEST) & (breaks_off(line) | (full & breaks_off(before)))

    def split(lines: Column) -> Column:
        at = lambda n: F.coalesce(F.get(lines, n), F.lit(""))
        ends = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda n: (n == F.size(lines)) | ~goes_on(at(n - 2), at(n - 1), at(n)))
        starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
        return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("paragraph"), F.array_join(F.slice(lines, a + 1, b - a), " ").alias("notice")))

    # Naming the lines in a lambda works them out once.
    return F.element_at(F.transform(F.array(lines), split), 1)


class Model(NamedTuple):
    grams: list[str]
    weights: np.ndarray  # a row for each gram, a column for each family
    bias: np.ndarray


def sampled_texts(documents: DataFrame, text_col: str, most: int, most_bytes: int) -> list[str]:
    """At most ``most`` distinct texts of the whole table, drawn by their hash, whatever the order of rows."""
    share = min(1.0, 2 * most / max(1, documents.count()))
    text, place = F.col(text_col).alias("text"), F.xxhash64(text_col)
    drawn = documents.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30))).where(F.octet_length(text_col) <= most_bytes)
    return [r.text for r in drawn.select(text, place.alias("place")).distinct().orderBy("place", "text").limit(most).collect()]


def train(
    documents: DataFrame, text_col: str = "text", *, seed: int = 2, steps: int = 300, sample_documents: int = 400, sample_bytes: int = 20_000
) -> Model:
    """Fit the classifier, then calibrate it on held-out paragraphs.

    Paragraphs of the corpus stand for the unknown class unless over half of their word pairs are
    in a notice.  Words common in them, and pairs of such words, tell nothing and are left out.
    They come from a sample of at most ``sample_documents`` texts of at most ``sample_bytes`` bytes
    each; a larger one knows more ordinary wordings and takes more of the driver's memory.  Calibration divides all scores by the temperature with the least held-out loss.
    """
    rng = np.random.default_rng(seed)
    known = {g for texts in NOTICES.values() for t in texts for g in grams(t)}
    texts = sampled_texts(documents, text_col, sample_documents, sample_bytes)
    lines = sorted({p for text in texts for p in text.split("\n") if p.strip()})
    pairs = lambda found: [g for g in found if " " in g]
    plain = [g for g in map(grams, lines) if 2 * sum(x in known for x in pairs(g)) <= len(pairs(g))]
    seen = Counter(w for g in plain for w in g if " " not in w)
    common = {w for w, n in seen.items() if n > max(3, COMMON * len(plain))}
    rows = [(g, len(NOTICES)) for g in plain]
    for family, texts in enumerate(NOTICES.values()):
        for text in texts:
            words = text.split()
            for _ in range(max(8, 120 // len(texts))):  # quoted in part, or within other text
                a = int(rng.integers(0, max(1, len(words) // 3)))
                varied = words[a:] if rng.random() < 0.5 else [w for w in words if rng.random() > 0.1]
                around = plain[rng.integers(len(plain))][:6] if plain and rng.random() < 0.3 else []
                rows.append(([*grams(" ".join(varied)), *around], family))
    vocabulary = {g: n for n, g in enumerate(sorted(g for g in known if not common.issuperset(g.split())))}
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for n, (found, _) in enumerate(rows):
        x[n, [vocabulary[g] for g in found if g in vocabulary]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[[f for _, f in rows]]
    # Each class weighs the same, however many paragraphs it has.
    weight = (1 / np.maximum(y.sum(0), 1))[y.argmax(1)]
    held = rng.random(len(rows)) < 0.2
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    fitted, wanted, weighs = x[~held], y[~held], weight[~held, None]
    for _ in range(steps):
        d = (softmax(fitted @ w + b) - wanted) * weighs
        w -= 0.5 * (fitted.T @ d + 1e-4 * w)
        b -= 0.5 * d.sum(0)
    scores = x[held] @ w + b
    loss = lambda t: -(np.log(softmax(scores / t) + 1e-12) * y[held] * weight[held, None]).sum()
    temperature = min(np.geomspace(0.05, 5, 40), key=loss)
    return Model(list(vocabulary), w / temperature, b / temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def scan(documents: DataFrame, model: Model | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in whole texts: (``id_col``, paragraph int, notice, family, probability, similarity, confirmed).

    A paragraph is a line with those in which it goes on (see ``paragraphs_of``), numbered by its
    first line from 0.  Rows are returned where some family is likelier
    than unknown; ``similarity`` is the largest share of word pairs in common with a notice of
    the family, of the shorter side, and ``confirmed`` says whether it reaches a half and no
    other family's notice matches the same words as well.  Null and empty texts have no notices; repeated rows are reported each; further columns are ignored.
    """
    spark = documents.sparkSession
    model = model or train(documents, text_col)
    lines = documents.select(F.col(id_col), F.inline(paragraphs_of(F.col(text_col))))
    # Without a word that speaks for a family more than for unknown, a paragraph is unknown.
    margin = model.weights[:, :-1] - model.weights[:, -1:]
    # Each pair of the model has a word that the model knows by itself.
    telling = sorted({w for g, m in zip(model.grams, margin) if m.max() > 0 for w in g.split()} & set(model.grams))
    words = F.split(F.lower("notice"), "[^a-z0-9]+")
    lines = lines.where(F.arrays_overlap(words, F.array(*map(F.lit, telling))))
    # The tables of weights and notices have the size of the list above.
    weights = F.broadcast(spark.createDataFrame(
        [(g, [float(x) for x in w]) for g, w in zip(model.grams, model.weights)], "gram string, weights array<double>"
    ))
    sums = F.array(*(F.sum(F.col("weights")[k]) + float(model.bias[k]) for k in range(len(FAMILIES))))
    scored = (
        lines.select("notice").distinct()
        .select("notice", F.explode(grams_of(F.col("notice"))).alias("gram"))
        .join(weights, "gram").groupBy("notice").agg(sums.alias("scores"))
    )
    top = F.array_max("scores")
    best = scored.select(
        "notice",
        F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("scores", top).cast("int")).alias("family"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s - top))).alias("probability"),
    ).where(F.col("family") != "unknown")
    templates = F.broadcast(spark.createDataFrame(
        [([(f, [g for g in grams(t) if " " in g]) for f, ts in NOTICES.items() for t in ts],)],
        "templates array<struct<of: string, pairs: array<string>>>",
    ))
    own = F.filter(grams_of(F.col("notice")), lambda g: g.contains(" "))
    matches = F.transform("templates", lambda t: F.struct(
        t["of"].alias("of"), F.array_intersect(t["pairs"], "own").alias("shared"),
        F.least(F.size(t["pairs"]), F.size("own")).alias("shorter"),
    ))
    matched = best.withColumn("own", own).crossJoin(templates).withColumn("matches", matches)
    of_family = F.filter("matches", lambda m: m["of"] == F.col("family"))
    matched = matched.select(
        "notice", "family", "probability", "matches",
        F.array_max(F.transform(of_family, lambda m: F.size(m["shared"]) / F.greatest(F.lit(1), m["shorter"]))).alias("similarity"),
        F.array_max(F.transform(of_family, lambda m: F.struct(F.size(m["shared"]).alias("n"), m["shared"].alias("shared")))).alias("closest"),
    )
    # A line may name two licences: only a notice that matches the same words is a rival.
    rivalled = F.exists("matches", lambda m: (m["of"] != F.col("family")) & (F.size(m["shared"]) >= F.col("closest.n")) & (
        2 * F.size(F.array_intersect(m["shared"], F.col("closest.shared"))) > F.col("closest.n")
    ))
    # Joined from a plain table, a notice that much of the corpus carries can be split.
    named = written(
        matched.select("notice", "family", "probability", "similarity", ((F.col("similarity") >= CONFIRMED) & ~rivalled).alias("confirmed")),
        "licence-notices",
    )
    return lines.join(named, "notice").select(
        id_col, "paragraph", "notice", "family", "probability", "similarity", "confirmed"
    )
