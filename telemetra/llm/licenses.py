"""License scans by MinHash over overlapping text windows, in DataFrame operations only.

Notices are one-line references, file headers and full license texts. Those of similar
length share windows of twice that length, each half over the next one, so that every
notice lies whole in a window. Windows and notices are sets of three-word shingles; of a
window only the shingles that some notice has are looked at. Each band is one MinHash
value; with the bands used here, a window that holds the required share of a notice agrees
with it in one band at least with a probability above 0.999. The share of the notice's
shingles that the window really holds then decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.tables import read

#: Short notices by SPDX identifier, as they stand in files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted under this license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
_PROGRAM = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
#: Other usual references and the standard file headers.
HEADERS = {
    "Apache-2.0": [
        "under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-clause BSD license", "under the Simplified BSD License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License", "under the 3-clause BSD license", "under the New BSD License"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["under a Creative Commons Attribution 4.0", "under the Creative Commons Attribution 4.0", "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International", "Licensed under CC BY-SA 4.0"],
    "ISC": ["under the ISC License"],
    "MIT": ["under the MIT License", "terms of the MIT License", "under an MIT license", "under MIT license"],
    "MPL-2.0": [
        "under the Mozilla Public License, version 2.0", "under the Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    **{
        key: [
            f"{_PROGRAM.format(name)}, either version {version} of the License, or (at your option) any later version",
            f"{_PROGRAM.format(name)}; either version {version} of the License",
            f"{_PROGRAM.format(name)}, version {version}",
            f"{_PROGRAM.format(name + ' version ' + version)}",
            f"under the GNU {name}, version {version}", f"under the terms of the GNU {name} version {version}",
            f"under the GNU {name} v{version}", f"under the GNU {name} v{key.split('-')[1]}",
        ]
        for key, (name, version) in _GNU.items()
    },
}
#: Full texts, without the names of copyright holders; versions stand in their first line.
_TEXTS = Path(__file__).with_name("license_texts")
SHINGLE = 3
#: Phrases that a text must hold to have a notice with them: licenses may differ in a version or this name only.
_TELLING = re.compile("[0-9]|^gnu ")
_BREAK = r"[^\p{L}\p{N}]+"


def known_notices() -> dict[str, list[str]]:
    """All built-in notices by SPDX identifier: references, file headers and full texts."""
    found = defaultdict(list)
    for key, text in NOTICES.items():
        found[key].append(text)
    for key, texts in HEADERS.items():
        found[key] += texts
    for file in sorted(_TEXTS.glob("*.txt")):
        found[file.stem].append(file.read_text(encoding="utf-8"))
    for key, texts in found.items():
        texts.append(f"SPDX-License-Identifier: {key}")
    return dict(found)


def bands_for(window: int, notice: int, recall: float = 0.999) -> int:
    """Single MinHash values of which one agrees with this probability for a held notice."""
    return math.ceil(math.log(1 - recall) / math.log(1 - notice / window)) if notice < window else 1


def _phrases_of(text: str) -> list[str]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [" ".join(tokens[i : i + SHINGLE]) for i in range(max(1, len(tokens) - SHINGLE + 1))]


def key_words(notices: list[set[str]], least: float) -> dict[str, int]:
    """Words and word pairs, each with the length from which on texts are looked through for it.

    Every text that holds the share ``least`` of a notice's phrases has one of them: the
    notice's phrases without any are fewer than that. The text is also as long at least as the
    first words of so many phrases, which begin at different places.
    """
    chosen: dict[str, int] = {}
    for phrases in sorted(notices, key=len):
        enough = max(1, math.ceil(least * len(phrases) - 1e-9))
        shortest = sum(sorted(len(p.split()[0]) + 1 for p in phrases)[:enough]) - 1
        for key in chosen:
            if any(key in p for p in phrases):
                chosen[key] = min(chosen[key], shortest)
        left = {p for p in phrases if not any(key in p for key in chosen)}
        while len(left) >= enough:
            held = defaultdict(int)
            for phrase in left:
                for word in set(phrase.split()):
                    held[word] += 1
            if max(map(len, held)) < 6:  # short words stand in most texts, pairs of them do not
                held = {" ".join(p.split()[:2]): 1 for p in left}
            # Long ones are rarer in other texts.
            key = max(held, key=lambda key: (min(held[key], len(phrases) / 8) * len(key) ** 2, key))
            chosen[key] = shortest
            left = {p for p in left if key not in p}
    return chosen


def _shingles(text: Column) -> Column:
    """Hashes of the phrases of a text, in order."""

    def hashed(tokens: Column) -> Column:
        rest = [F.slice(tokens, k, F.size(tokens)) for k in range(2, SHINGLE + 1)]
        phrases = tokens
        for later in rest:
            phrases = F.zip_with(phrases, later, lambda a, b: F.concat_ws(" ", a, b))
        return F.transform(F.slice(phrases, 1, F.greatest(F.size(tokens) - SHINGLE + 1, F.lit(1))), lambda p: F.xxhash64(p))

    # As the element of an array, the words of a text are split only once.
    return F.get(F.transform(F.array(F.filter(F.split(F.lower(text), _BREAK), lambda w: w != "")), hashed), 0)


def _bands(shingles: Column, bands: int) -> Column:
    def band(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(k)))))

    return F.array(*[band(k) for k in range(bands)])


def scan(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, least: float = 0.8) -> DataFrame:
    """One row per document and license: ``doc_id``, ``license``, ``held`` and ``word``.

    ``notices`` has one or more texts of any length for each license. ``held`` is the largest
    share of a notice's shingles found in one window, ``least`` or more, and all of those with
    a number or a GNU license's name in the notice's first line; ``word`` is the first word of
    that window. Case and punctuation do not matter. Null and empty texts hold no notice.
    A text that holds the notices of several licenses has a row for each.
    """
    rows, bands = [], 1
    for key, texts in (known_notices() if notices is None else notices).items():
        for text in dict.fromkeys([texts] if isinstance(texts, str) else texts):
            phrases = _phrases_of(text)
            wanted = set(phrases)
            # A tenth more than the notice's length leaves room for words put in between.
            span = 1 << math.ceil(math.log2(1.1 * len(phrases)))
            enough = max(1, math.ceil(least * len(wanted) - 1e-9))
            bands = max(bands, bands_for(2 * span + len(wanted) - enough, enough))
            telling = [p for p in _phrases_of(text.strip().split("\n")[0]) if _TELLING.search(p)]
            rows.append((key, span, enough, sorted(wanted), telling))
    spark = docs.sparkSession
    kind = T.StructType.fromDDL("license string, span int, enough int, wanted array<string>, telling array<string>")
    hashes = {name: F.transform(name, lambda p: F.xxhash64(p)) for name in ("wanted", "telling")}
    known = spark.createDataFrame(rows, kind).withColumns(hashes)
    terms = known.select("span", F.explode("wanted").alias("shingle")).groupBy("shingle").agg(F.collect_set("span").alias("spans"))
    known = known.withColumn("bands", _bands(F.col("wanted"), bands)).withColumnRenamed("span", "of_span")

    keys = key_words([set(row[3]) for row in rows], least)

    def hinted(text: Column) -> Column:
        found = F.lit(False)
        for key, length in keys.items():
            held = text.rlike(key.replace(" ", _BREAK)) if " " in key else text.contains(key)
            found = found | ((F.length(text) >= length) & held)
        return found

    # Rows that share an id are told apart by their texts.
    met = (
        docs.filter(F.exists(F.array(F.lower("text")), hinted)).select("doc_id", F.xxhash64("text").alias("text"), F.posexplode(_shingles(F.col("text"))).alias("place", "shingle"))
        .join(F.broadcast(terms), "shingle")
        .select("doc_id", "text", "place", "shingle", F.explode("spans").alias("span"))
    )
    last = F.floor(F.col("place") / F.col("span")).cast("int")
    windows = (
        met.select("doc_id", "text", "span", "shingle", F.explode(F.array(last, last - 1)).alias("window")).filter("window >= 0")
        .groupBy("doc_id", "text", "span", "window").agg(F.collect_set("shingle").alias("shingles"))
    )
    fewest = {span: min(row[2] for row in rows if row[1] == span) for span in {row[1] for row in rows}}
    possible = F.lit(False)
    for span, count in fewest.items():
        possible = possible | ((F.col("span") == span) & (F.size("shingles") >= count))
    windows = windows.filter(possible).withColumn("bands", _bands(F.col("shingles"), bands))
    # The notices are a fixed, short list.
    pairs = windows.alias("w").join(
        F.broadcast(known.alias("k")),
        (F.col("span") == F.col("of_span")) & (F.size("shingles") >= F.col("enough")) & F.arrays_overlap("w.bands", "k.bands"),
    )
    held = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    return (
        pairs.filter(F.size(F.array_except("telling", "shingles")) == 0)
        .select("doc_id", "license", (F.col("window") * F.col("span") + 1).alias("word"), held.alias("held"))
        .filter(F.col("held") >= least)
        .groupBy("doc_id", "license")
        .agg(F.max("held").alias("held"), F.max_by("word", F.struct("held", -F.col("word"))).alias("word"))
    )


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan(read(spark, folder, "documents"))
