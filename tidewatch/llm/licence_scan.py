"""Find licence notices, on one line or wrapped over several, with a trained classifier.

Lines that together resemble a template of a licence family are a possible notice.
A logistic regression over word one- and two-grams tells the licence
families from ordinary text. A possible notice counts if the classifier predicts the
same family with a probability above what nearly all held-out ordinary lines reach.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.decontamination import plain_words
from tidewatch.llm.text import let
from tidewatch.sources.tables import ensure_checkpoint_dir, read_table

#: Creative Commons licences by the terms they add up, in short and in full.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Usual wording of licence notices by family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "isc": (
        "Released under the ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "bsd": (
        "Released under the BSD 2-Clause License",
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "gpl": (
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "lgpl": (
        "licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "agpl": (
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
} | {
    f"cc-{short.lower()}": (
        f"Licensed under CC {short} 4.0",
        f"licensed under a Creative Commons {full} 4.0 International License",
        f"SPDX-License-Identifier: CC-{short}-4.0",
    )
    for short, full in CREATIVE_COMMONS.items()
}
FAMILIES = tuple(TEMPLATES)
#: Wording that tells a family from those with nearly the same notices. A notice lacks none of its template's.
TELLING = {"gpl": ("GNU General",), "lgpl": ("GNU Lesser General",), "agpl": ("GNU Affero General",)} | {
    f"cc-{short.lower()}": (f"{short} 4", f"{full} 4") for short, full in CREATIVE_COMMONS.items()
}
#: Word pairs that deny a licence; ``t`` ends "isn't".
DENIALS = [f"{no} {word}" for no in ("not", "never", "nor", "longer", "t") for word in ("licensed", "released", "covered", "under")]
#: Ordinary sentences that use the words of licence notices.
ORDINARY = (
    "He lost his driving licence for a year",
    "The software was released in May and the new version is free",
    "The general public was admitted under the terms of the agreement",
    "She was granted permission to copy the documents in the file",
    "The common use of source material is subject to the following conditions",
    "All copies of the book were sold by the publisher",
)
#: Training rows that must hold a word n-gram before it counts as a feature.
LEAST_ROWS = 3
#: Variants of each template in the training rows.
VARIANTS = 40
#: At most this many paragraphs of the corpus are training rows, as ordinary text.
ORDINARY_SAMPLE = 4000
#: Share of held-out ordinary paragraphs that stay below the least probability.
HELD_BACK = 0.999
#: Share of a template's word pairs that a notice must hold.
LEAST_RESEMBLANCE = 0.8


def template_words(template: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in template.lower()).split()


def template_pairs(template: str) -> list[str]:
    tokens = template_words(template)
    return sorted({f"{a} {b}" for a, b in zip(tokens, tokens[1:])})


def telling_pairs(family: str, template: str) -> list[str]:
    """The template's word pairs that a notice of the family must hold."""
    telling = {pair for wording in TELLING.get(family, ()) for pair in template_pairs(wording)}
    return sorted(telling.intersection(template_pairs(template)))


def sure_pairs() -> list[str]:
    """Word pairs of which every notice holds at least one.

    From each template come one more pair than a notice may lack, the longest first.
    Pairs that change with the licence's version are not among them.
    """
    sure = set()
    for template in (t for templates in TEMPLATES.values() for t in templates):
        pairs = template_pairs(template)
        may_lack = sum(n / len(pairs) >= LEAST_RESEMBLANCE for n in range(len(pairs)))
        lasting = [p for p in pairs if "international" not in p and not any(map(str.isdigit, p))]
        sure |= set(sorted(lasting, key=lambda p: (-len(p), p))[: may_lack + 1])
    return sorted(sure)


#: Words of the longest template. A notice has fewer between its first and its last line.
LONGEST = max(len(template_words(t)) for templates in TEMPLATES.values() for t in templates)
ALL_PAIRS = sorted({p for templates in TEMPLATES.values() for t in templates for p in template_pairs(t)})
SURE_PAIRS = sure_pairs()
#: Matches the lower-case text of every document with a notice.
SURE_PATTERN = "(?<![a-z0-9])(?:" + "|".join(p.replace(" ", r"[^\p{L}\p{N}]+") for p in SURE_PAIRS) + ")"


def word_pairs(tokens: Column) -> Column:
    pairs = lambda held: F.transform(F.slice(held, F.lit(2), F.greatest(F.size(held) - 1, F.lit(0))), lambda w, i: F.concat(F.get(held, i), F.lit(" "), w))
    return let(tokens, pairs)


def may_hold_notice(text: Column) -> Column:
    """Whether the text holds a sure pair. Most texts lack even the longer word of each, which is faster to see."""
    longer = sorted({max(pair.split(), key=len) for pair in SURE_PAIRS})
    some = lambda t: reduce(or_, (t.contains(w) for w in longer))
    return F.exists(F.array(F.lower(text)), lambda t: some(t) & t.rlike(SURE_PATTERN))


def as_newest_version(text: Column) -> Column:
    """The text with older versions of Creative Commons licences named like version 4.0."""
    older = r"(?i)(\b(?:by|sa|nd|nc|attribution|sharealike|noderivatives|noderivs|noncommercial)[^\p{L}\p{N}]+)[1-3]\.[05]\b"
    return F.regexp_replace(F.regexp_replace(text, older, "$14.0"), r"(?i)\b0 unported\b", "0 International")


def sample_paragraphs(docs: DataFrame, most: int, seed: int) -> DataFrame:
    """``words`` of up to ``most`` lines that have any, drawn from all documents by hash.

    Only lines with a small hash are sorted. How small follows from the number of
    documents, so as many lines reach the sort whatever the size of the corpus.
    """
    share = min(1.0, 4 * most / max(1, docs.count()))
    largest = min(2**63 - 1, int(share * 2**64) - 2**63)
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("place", "line"))
    lines = lines.withColumn("hash", F.xxhash64(F.lit(seed), "doc_id", "place", "line")).where((F.col("hash") <= largest) & F.col("line").rlike(r"[\p{L}\p{N}]"))
    return lines.orderBy("hash").limit(most).select(plain_words(F.col("line")).alias("words"))


def with_grams(rows: DataFrame) -> DataFrame:
    return rows.withColumn("grams", F.concat("words", word_pairs(F.col("words"))))


def resemblance(tokens: Column) -> Column:
    """Per family, the largest share of a template's word pairs that the words hold; 0 without the telling ones."""

    def shares(held: Column) -> Column:
        n_held = lambda pairs: F.size(F.array_intersect(F.lit(pairs), held))

        def share(family: str, template: str) -> Column:
            pairs, telling = template_pairs(template), telling_pairs(family, template)
            found = n_held(pairs) / F.lit(len(pairs))
            return F.when(n_held(telling) == len(telling), found).otherwise(0.0) if telling else found

        return F.array(*(F.array_max(F.array(*(share(f, t) for t in templates))) for f, templates in TEMPLATES.items()))

    return let(F.array_intersect(F.lit(ALL_PAIRS), word_pairs(tokens)), shares)


def last_lines(lines: Column) -> Column:
    """Per line and family, the first line up to which the lines from this one on resemble a template; null if none.

    A line without words ends the search, and so do as many words as the longest template has.
    """

    def of_line(k: Column) -> Column:
        def until_gap(ahead: Column) -> Column:
            gap = F.array_position(F.transform(ahead, F.size), 0).cast("int")
            return F.when(gap > 0, F.slice(ahead, F.lit(1), gap - 1)).otherwise(ahead)

        def ends(window: Column) -> Column:
            between = lambda n: F.size(F.flatten(F.slice(window, F.lit(2), F.greatest(n - 2, F.lit(0)))))
            lengths = F.filter(F.sequence(F.lit(1), F.size(window)), lambda n: between(n) < LONGEST)
            shares = F.transform(lengths, lambda n: resemblance(F.flatten(F.slice(window, F.lit(1), n))))

            def first(of_length: Column) -> Column:
                place = lambda f: F.array_position(F.transform(of_length, lambda s: F.get(s, f) >= LEAST_RESEMBLANCE), True).cast("int")
                return F.transform(F.sequence(F.lit(0), F.lit(len(FAMILIES) - 1)), lambda f: k + F.nullif(place(f), F.lit(0)) - 1)

            return let(shares, first)

        possible = lambda window: F.arrays_overlap(word_pairs(F.flatten(window)), F.lit(SURE_PAIRS))
        window = let(F.slice(lines, k + 1, F.lit(LONGEST + 1)), until_gap)
        return let(window, lambda w: F.when((F.size(w) > 0) & possible(w), ends(w)))

    return F.transform(F.sequence(F.lit(0), F.size(lines) - 1), of_line)


def possible_notices(last: Column) -> Column:
    """``family, first, last`` of each run of lines that resembles a family's template, from :func:`last_lines`.

    A run starts as late and ends as early as it can. Runs of one family don't overlap.
    """

    def of_family(f: Column) -> Column:
        end = lambda k: F.get(F.get(last, k), f)

        def add(runs: Column, k: Column) -> Column:
            free = F.coalesce(F.get(runs, F.size(runs) - 1)["last"] < k, F.lit(True))
            starts = end(k).isNotNull() & ~end(k).eqNullSafe(end(k + 1)) & free
            run = F.struct(f.alias("family"), k.alias("first"), end(k).alias("last"))
            return F.when(starts, F.concat(runs, F.array(run))).otherwise(runs)

        none = F.array().cast("array<struct<family:int,first:int,last:int>>")
        held = F.filter(F.sequence(F.lit(0), F.size(last) - 1), lambda k: end(k).isNotNull())
        return F.aggregate(held, none, add)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(len(FAMILIES) - 1)), of_family))


@dataclass
class LicenceModel:
    """A fitted classifier and the least probability at which a family counts."""

    grams: CountVectorizerModel
    classifier: LogisticRegressionModel
    least_probability: float


def train_licence_model(docs: DataFrame, seed: int = 7) -> LicenceModel:
    """Fit on variants of the templates and a bounded sample of the corpus's paragraphs.

    Variants lose words and gain neighbours at random. Paragraphs that resemble
    a template are left out of the sample. A fifth of the ordinary rows is held out to
    set the least probability.
    """
    spark, rng = docs.sparkSession, random.Random(seed)
    ordinary = sample_paragraphs(docs, ORDINARY_SAMPLE, seed)
    ordinary = ordinary.where(F.array_max(resemblance(F.col("words"))) < 0.5).select("words", F.lit(len(FAMILIES)).alias("label")).checkpoint()
    filler = [w for row in ordinary.limit(200).collect() for w in row.words[:20]] or ["text"]
    rows = []
    for label, templates in enumerate([*TEMPLATES.values(), ORDINARY]):
        for template in templates:
            tokens = template_words(template)
            for _ in range(VARIANTS):
                some = lambda: rng.choices(filler, k=rng.choice((0, 0, 2, 8)))
                rows.append((some() + [w for w in tokens if rng.random() > 0.05] + some(), label))
    examples = spark.createDataFrame(rows, "words array<string>, label int")
    held_out = F.pmod(F.xxhash64("words"), F.lit(5)) == 0
    training = with_grams(examples.union(ordinary.where(~held_out))).coalesce(1).cache()
    grams = CountVectorizer(binary=True, minDF=LEAST_ROWS, inputCol="grams", outputCol="features").fit(training)
    classifier = LogisticRegression(maxIter=60, regParam=1e-4, family="multinomial").fit(grams.transform(training))
    training.unpersist()
    model = LicenceModel(grams, classifier, 0.5)
    best = classified(ordinary.where(held_out), model).agg(F.percentile("probability", F.lit(HELD_BACK))).first()[0]
    return LicenceModel(grams, classifier, max(0.5, best or 0.0))


def classified(rows: DataFrame, model: LicenceModel) -> DataFrame:
    """Add the likeliest family's number and its probability; being unknown competes, too."""
    classifier = model.classifier.copy().setProbabilityCol("_p").setRawPredictionCol("").setPredictionCol("")
    scored = classifier.transform(model.grams.transform(with_grams(rows)))
    # Made by a generator, the probabilities are computed once and not again in each filter on them.
    families = F.explode(F.array(F.slice(vector_to_array("_p"), 1, len(FAMILIES))))
    scored = scored.select(*rows.columns, families.alias("_families"))
    scored = scored.withColumn("probability", F.array_max("_families"))
    return scored.withColumn("family", (F.array_position("_families", F.col("probability")) - 1).cast("int")).drop("_families")


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, paragraph, licence, probability, resemblance`` for each licence notice.

    ``paragraph`` is the line on which the notice starts, counted from 0. ``docs`` has ``doc_id, text``;
    other columns are not used. Null and empty texts have no notices; repeated rows give repeated results.
    Lines that deny a licence ("not licensed under ...") hold no notice.
    """
    lines = F.transform(F.split(as_newest_version(F.col("text")), "\n"), plain_words)
    possible = docs.where(may_hold_notice(F.col("text"))).select("doc_id", lines.alias("lines"))
    runs = possible.select("doc_id", "lines", F.explode(let(last_lines(F.col("lines")), possible_notices)).alias("run"))
    # Made by a generator, the words are computed once and not again in each later use.
    tokens = F.flatten(F.slice("lines", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + 1))
    word_before = F.slice(F.coalesce(F.get("lines", F.col("run.first") - 1), F.array().cast("array<string>")), F.lit(-1), F.lit(1))
    notices = runs.select("doc_id", "run", word_before.alias("before"), F.explode(F.array(tokens)).alias("words"))
    notices = notices.where(~F.arrays_overlap(word_pairs(F.concat("before", "words")), F.lit(DENIALS))).drop("before")
    confirmed = classified(notices, model).where((F.col("probability") > model.least_probability) & (F.col("family") == F.col("run.family")))
    licence = F.get(F.lit(list(FAMILIES)), F.col("family")).alias("licence")
    return confirmed.select("doc_id", F.col("run.first").alias("paragraph"), licence, "probability", F.get(resemblance(F.col("words")), F.col("family")).alias("resemblance"))


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the templates and the corpus, then scan all documents."""
    docs = read_table(spark, tables_dir, "documents")
    ensure_checkpoint_dir(spark)
    return scan_licences(docs, train_licence_model(docs))
