"""Find licence statements in documents, paragraph by paragraph.

A logistic regression over hashed word pairs and words names the licence
family of each paragraph. It is trained on the templates below with words
missing, and on statements of other licences and ordinary paragraphs of the
corpus as the unknown class. A threshold calibrated on further ordinary
paragraphs separates the families from text of no known licence. A prediction
counts only if the paragraph shares enough word pairs with a template of that
family and has words that name it. Those words also tell the licence itself:
its kind, its terms and its version.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE = "none"
# Licence families and sentences that state them.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "The Apache Software License, Version 1.1.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GPL version 2.",
        "Released under the GPLv2.",
        "Released under the GPLv3.",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "creative-commons": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without permission.",
    ],
}
# Statements of licences that belong to no family above.
OTHERS = [
    "Licensed under the Eclipse Public License, version 2.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Released under the ISC License.",
    "Released under the Artistic License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the zlib License.",
]
# Words, in lower case and without signs between them, one of which every statement of a family has.
NAMES = {
    "apache": "apache",
    "mit": "mit|permission is hereby granted free of charge",
    "gpl": "gnu|[al]?gpl(v?[0-9])?",
    "bsd": "bsd|redistribution and use in source",
    "mpl": "mozilla|mpl",
    "creative-commons": "creative commons|cc by",
    "all-rights-reserved": "all rights reserved",
}
# A version number follows one of these words.
VERSION = r"(?:version|v|licen[cs]e|gpl|mpl|apache|by|nc|nd|sa|attribution|commercial|alike|derivatives|derivs) ?v?([0-9])(?: ([0-9]))?\b"
WORD = r"[\p{L}\p{N}]+"
FEATURES = 1 << 14
VARIANTS = 60


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _pairs(found: Column) -> Column:
    """Neighbouring words, joined by a space."""
    n = F.greatest(F.size(found) - 1, F.lit(0))
    return F.zip_with(F.slice(found, 1, n), F.slice(found, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def _grams(text: Column) -> Column:
    """Words and pairs of neighbouring words. The words are bound to a name, or Spark would take them from the text for each mention."""
    return F.transform(F.array(words(text)), lambda found: F.concat(found, _pairs(found)))[0]


def paragraphs(docs: DataFrame, wanted: Column | None = None) -> DataFrame:
    """doc_id, paragraph (from 0), its text and grams. Paragraphs without words are left out.

    Each line is a paragraph, but one of 40 to 100 characters that doesn't end a
    sentence goes on in the next line, as in text wrapped at a fixed width.
    ``wanted``, a condition on text, is tested before words are looked for.
    """
    unwrapped = F.regexp_replace("text", r"(?m)^([^\n]{39,99}[^\s.!?:;])\n(?=\S)", "$1 ")
    lines = docs.select("doc_id", F.posexplode(F.split(unwrapped, "\n")).alias("paragraph", "text"))
    if wanted is not None:
        lines = lines.where(wanted)
    return lines.where(F.lower("text").rlike(WORD)).withColumn("grams", _grams(F.col("text")))


def license_name(family: Column, text: Column) -> Column:
    """The licence that a statement of ``family`` names, such as lgpl-2.1 or cc-by-sa-4.0; without a version if it states none."""
    said = F.concat_ws(" ", words(text))

    def has(pattern: str) -> Column:
        return said.rlike(rf"\b({pattern})\b")

    gnu = F.when(has("affero|agpl(v?[0-9])?"), "agpl").when(has("lesser|library general|lgpl(v?[0-9])?"), "lgpl").otherwise("gpl")
    terms = {"nc": "by nc|non ?commercial", "nd": "(by|nc) nd|no ?deriv(ative)?s", "sa": "(by|nc) sa|share ?alike"}
    commons = F.concat(F.lit("cc-by"), *[F.when(has(p), f"-{term}").otherwise("") for term, p in terms.items()])
    kind = F.when(family == "gpl", gnu).when(family == "creative-commons", commons).otherwise(family)
    major, minor = F.regexp_extract(said, VERSION, 1), F.regexp_extract(said, VERSION, 2)
    version = F.when((major != "") & family.isin("apache", "gpl", "mpl", "creative-commons"), F.concat(major, F.lit("."), F.when(minor == "", "0").otherwise(minor)))
    return F.concat_ws("-", kind, version)


def _training_lines(docs: DataFrame, ordinary: int) -> DataFrame:
    """Variants of every template, those of other licences included, and at most ``ordinary`` paragraphs of the corpus that resemble none."""
    spark = docs.sparkSession
    names = list(TEMPLATES)
    rows = [(names.index(family) + 1.0, text) for family, texts in TEMPLATES.items() for text in texts] + [(0.0, text) for text in OTHERS]
    seeds = spark.range(len(rows) * VARIANTS).select((F.col("id") % VARIANTS).alias("variant"), (F.col("id") / VARIANTS).cast("int").alias("row"))
    pick = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("row") + 1)
    own = seeds.select("variant", pick([label for label, _ in rows]).alias("label"), words(pick([t for _, t in rows])).alias("words"))
    # The first variant is the template itself; others miss about one word in eight.
    missing = lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64(w, i, F.col("variant")), F.lit(8)) > 0)
    own = own.withColumn("words", F.filter("words", missing))
    stated = own.select("label", F.concat("words", _pairs(F.col("words"))).alias("grams"), F.lit(True).alias("made"))
    telling = F.array(*[F.lit(w) for w in ("license", "licensed", "licence", "licenced", "copyright", "permission", "redistribution", "rights reserved")])
    part = F.pmod(F.xxhash64("text"), F.lit(64)) == 0
    plain = paragraphs(docs, part).where(~F.arrays_overlap("grams", telling))
    sample = plain.select(F.lit(0.0).alias("label"), "grams", F.lit(False).alias("made")).limit(ordinary)
    return stated.unionAll(sample)


def train(docs: DataFrame, ordinary: int = 4000) -> tuple[PipelineModel, float]:
    """The classifier and the least probability of a family that counts.

    At most ``ordinary`` paragraphs of the corpus are used for either. The threshold
    lies above the family probability of nearly all ordinary paragraphs.
    """
    lines = _training_lines(docs, 2 * ordinary).withColumn("fold", F.pmod(F.xxhash64("grams"), F.lit(2))).checkpoint()
    learn = lines.where("made or fold = 0")
    steps = [
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, probabilityCol="chance", predictionCol="best"),
    ]
    model = Pipeline(stages=steps).fit(learn)
    held = model.transform(lines.where("not made and fold = 1")).select((1 - vector_to_array("chance")[0]).alias("family"))
    high = held.agg(F.percentile_approx("family", 0.999, 10_000)).first()[0]
    return model, min(0.9, max(0.5, high or 0.0))


def scan(docs: DataFrame, shared: float = 0.5) -> DataFrame:
    """Licence statements of every whole text: doc_id, paragraph, family, license, probability, similarity and text.

    ``similarity`` is the share of a template's word pairs that the paragraph has,
    for the closest template of the family; it must reach ``shared``. A single
    pair in common, such as "all rights", doesn't count. NULL and empty texts
    have no rows.
    """
    model, least = train(docs)
    chance = vector_to_array("chance")
    names = F.array(F.lit(NONE), *[F.lit(name) for name in TEMPLATES])
    guessed = model.transform(paragraphs(docs)).select("doc_id", "paragraph", "text", "grams", F.col("best").cast("int").alias("best"), chance.alias("chance"))
    likely = guessed.where((F.col("best") > 0) & (1 - F.col("chance")[0] >= least))
    overlap = F.lit(0.0)
    for number, texts in enumerate(TEMPLATES.values(), 1):
        parts = [_pairs(words(F.lit(t))) for t in texts]
        common = [F.size(F.array_intersect("grams", p)) for p in parts]
        closest = F.greatest(F.lit(0.0), *[F.when(n > 1, n / F.size(F.array_distinct(p))) for n, p in zip(common, parts)])
        overlap = F.when(F.col("best") == number, closest).otherwise(overlap)
    family = names[F.col("best")]
    named = likely.select("doc_id", "paragraph", family.alias("family"), F.col("chance")[F.col("best")].alias("probability"), overlap.alias("similarity"), "text")
    said = F.concat_ws(" ", words(F.col("text")))
    stated = F.lit(False)
    for name, pattern in NAMES.items():
        stated = stated | ((F.col("family") == name) & said.rlike(rf"\b({pattern})\b"))
    confirmed = named.where((F.col("similarity") >= shared) & stated)
    return confirmed.select("doc_id", "paragraph", "family", license_name(F.col("family"), F.col("text")).alias("license"), "probability", "similarity", "text")
