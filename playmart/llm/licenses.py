"""Find licence notices in texts: MinHash bands propose templates, shingle containment decides.

Texts and templates are cut into lower-case words and shingles, five words long
by default. A window starts at every shingle, so windows overlap. It spans up to
WIDEST shingles, fewer for short templates. A band is the smallest value that one
hash function gives to a window's shingles, and a window proposes each template
that has a window with an equal band.

Windows are never wider than the longest run of shingles that must be left in a
text with the wanted containment, after words were changed, added or left out. Such
a run is a window of both, so it collides in every band: nothing is lost there.
Only copies with their parts in another order depend on chance. With half of a
window's shingles in common, 4 bands miss it once in 16 times.

Notices of sibling licences share most of their words. Of templates that overlap
in a text, only the ones with the largest containment count, so two licences with
equal containment are both reported.

A null or shorter text holds no notice, and an empty table has none. Rows with
equal ids count as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Shingles that a window spans at most, a power of two.
WIDEST = 8

#: Words in a part of a text, besides those that it shares with its neighbours.
PART_WORDS = 256

#: The shortest wording that names each licence, by which a text is known to carry it.
NOTICES = [
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
]

#: Licences whose notices differ from that of GPL-3.0 in a word or two: name, kind and version.
GNU_SIBLINGS = [
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
]

#: Common notices in full, by SPDX name, of which a text may also have a changed copy.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    *[
        (name, f"This work is licensed under the GNU {kind}General Public License, version {version}.")
        for name, kind, version in GNU_SIBLINGS
    ],
    *[
        (
            name,
            f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind}General Public License as published by the Free Software Foundation; either version {version} of the License",
        )
        for name, kind, version in GNU_SIBLINGS
        for what in (["library", "program"] if kind == "Lesser " else ["program"])
    ],
]


def template_table(spark: SparkSession, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The templates as a table of (license, text)."""
    return spark.createDataFrame(templates or TEMPLATES, "license string, text string")


def word_hashes(text: Column) -> Column:
    """One hash for each lower-case word, a run of letters, combining marks and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def shingle_hashes(words: Column, length: int) -> Column:
    """One hash for each run of ``length`` words; none if there are fewer words."""
    places = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    return F.transform(places, lambda word, at: F.xxhash64(word, *[F.get(words, at + k) for k in range(1, length)]))


def window_width(shingles: int, min_containment: float) -> int:
    """Shingles in a window of a template with so many: the largest power of two that any near copy has in one run."""
    kept = max(1, int(shingles * min_containment))
    return min(WIDEST, 1 << (kept.bit_length() - 1))


def _drawn(shingle: Column, band: int) -> Column:
    """The value that the band's hash function gives to a shingle."""
    # Multiples of the golden ratio of 64 bits are spread evenly.
    return shingle.bitwiseXOR(F.lit((band * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63)))


def _parts(texts: DataFrame, overlap: int) -> DataFrame:
    """Texts of (doc_id, words) in parts that share ``overlap`` words: also ``base``, the place of the part's first word, and ``own``, where its own words begin."""

    def part(own: Column) -> Column:
        base = F.greatest(own - overlap, F.lit(0))
        return F.struct(base.alias("base"), (own - base).alias("own"), F.slice("words", base + 1, own - base + PART_WORDS + overlap).alias("words"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PART_WORDS))
    # Every text has a part. The plain form would first filter by their number, and for that split the text once more.
    return texts.select("doc_id", F.explode_outer(F.transform(starts, part)).alias("part")).select("doc_id", "part.*")


def _with_shingles(parts: DataFrame, length: int, wanted: set[int]) -> DataFrame:
    """The parts that have a wanted shingle, with all their shingles.

    Equal bands are drawn from equal shingles, so no other part has a band of a template.
    """
    shingles = F.lit(sorted(wanted)).cast("array<long>")
    return parts.withColumn("shingles", shingle_hashes(F.col("words"), length)).where(F.arrays_overlap("shingles", shingles))


def _bands(texts: DataFrame, widths: list[int], bands: int, known: dict[tuple[int, int], list[int]] | None = None) -> DataFrame:
    """One row per window, width and band: the other columns, and ``at``, the place of the shingle with the smallest value.

    With ``known``, only windows that begin in the part's own words, and only
    the values that it lists for a width and band.
    """
    others = texts.columns
    rows = texts.select("*", F.posexplode("shingles").alias("from", "first"))
    if known is not None:
        rows = rows.where((F.col("from") >= F.col("own")) & (F.col("from") < F.col("own") + PART_WORDS))

    def smallest(width: int, band: int) -> Column:
        values = [_drawn(F.get("shingles", F.col("from") + k), band) for k in range(width)]
        return F.least(*values) if width > 1 else values[0]

    def kept(width: int, band: int) -> Column:
        whole = F.col("from") + width <= F.size("shingles")
        return whole if known is None else whole & smallest(width, band).isin(known[width, band])

    kinds = [(width, band) for width in widths for band in range(bands)]
    # Most windows have no band in common with a template, and leave before anything is built for them.
    rows = rows.where(reduce(Column.__or__, [kept(*kind) for kind in kinds], F.lit(False)))
    drawn = [
        F.when(kept(*kind), F.struct(F.lit(kind[0]).alias("width"), F.lit(kind[1]).alias("band"), smallest(*kind).alias("value")))
        for kind in kinds
    ]
    rows = rows.select(*others, "from", F.explode(F.array_compact(F.array(*drawn))).alias("drawn")).select(*others, "from", "drawn.*")
    window = F.slice("shingles", F.col("from") + 1, F.col("width"))

    def place(band: int) -> Column:
        return F.array_position(F.transform(window, lambda shingle: _drawn(shingle, band)), F.col("value"))

    places = F.coalesce(*[F.when(F.col("band") == band, place(band)) for band in range(bands)])
    return rows.withColumn("at", (F.col("from") + places - 1).cast("int")).drop("from")


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    bands: int = 4,
    min_containment: float = 0.8,
) -> DataFrame:
    """One row per document and licence: (doc_id, license, containment, verbatim, first_word, n_places).

    ``containment`` is the share of the best template's shingles that stand
    together in the text, and ``verbatim`` tells whether some template stands there
    word for word. ``first_word`` is where the first copy begins, and ``n_places``
    counts copies. ``templates`` has the columns license and text; it is a list
    kept by people, and its bands become literals of the plan. A template of fewer
    than ``shingle_words`` words is an error.
    """
    words = templates.select("license", word_hashes(F.col("text")).alias("template")).distinct().collect()
    if any(len(row["template"]) < shingle_words for row in words):
        raise ValueError(f"a licence template has fewer than {shingle_words} words")
    spark = documents.sparkSession
    by_width: dict[int, list] = {}
    for row in words:
        by_width.setdefault(window_width(len(row["template"]) - shingle_words + 1, min_containment), []).append(row)
    ids = documents.select(F.col(doc_id).alias("doc_id"), word_hashes(F.col(text)).alias("words"))
    longest = max((len(row["template"]) for row in words), default=0)
    parts = _parts(ids, 2 * longest + WIDEST + shingle_words)

    kind = "license string, template array<long>"
    tables = [
        _bands(spark.createDataFrame(rows, kind).withColumn("shingles", shingle_hashes(F.col("template"), shingle_words)), [width], bands)
        for width, rows in by_width.items()
    ]
    asked = [row for table in tables for row in table.collect()]
    known: dict[tuple[int, int], list[int]] = {}
    for row in asked:
        known.setdefault((row["width"], row["band"]), []).append(row["value"])
    fields = f"{kind}, wanted array<long>, width int, band int, value long, template_at int"
    by_band = spark.createDataFrame([tuple(row) for row in asked], fields)
    texts = _with_shingles(parts, shingle_words, {shingle for row in asked for shingle in row["shingles"]})

    length = F.size("template")
    begin = F.col("at") - F.col("template_at")
    # Words may have been added or left out before the place where the windows met.
    slack = F.ceil(length * (1 - min_containment)).cast("int")
    span = F.slice("shingles", F.greatest(begin - slack, F.lit(0)) + 1, F.size("wanted") + 2 * slack)
    wanted = F.array_distinct("wanted")
    hits = (
        _bands(texts, sorted(by_width), bands, known)
        .join(F.broadcast(by_band), ["width", "band", "value"])
        .select(
            "doc_id", "license", (F.col("base") + begin).alias("begin"), (F.col("base") + begin + length).alias("end"),
            (F.size(F.array_intersect(wanted, span)) / F.size(wanted)).alias("containment"),
            ((begin >= 0) & (F.slice("words", F.greatest(begin, F.lit(0)) + 1, length) == F.col("template"))).alias("verbatim"),
        )
        .where(F.col("containment") >= min_containment)
        .distinct()
    )

    def beaten(hit: Column) -> Column:
        return F.exists(
            "hits",
            lambda o: (o["license"] != hit["license"]) & (o["begin"] < hit["end"]) & (hit["begin"] < o["end"])
            & (o["containment"] > hit["containment"]),
        )

    return (
        hits.groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", "begin", "end", "containment", "verbatim")).alias("hits"))
        .select("doc_id", F.explode(F.filter("hits", lambda hit: ~beaten(hit))).alias("hit"))
        .groupBy("doc_id", "hit.license")
        .agg(
            F.max("hit.containment").alias("containment"),
            F.max("hit.verbatim").alias("verbatim"),
            F.greatest(F.min("hit.begin"), F.lit(0)).alias("first_word"),
            F.count_distinct("hit.begin").alias("n_places"),
        )
    )
