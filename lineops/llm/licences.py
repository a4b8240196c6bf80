"""Finding licences by canonical digest: whole texts, and lines that state a licence, joined to known digests."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm.columns import text_or_empty

#: Spellings that licence matching treats as equal, after lower-casing and with punctuation as blanks.
SAME_WORDS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization", "favour": "favor",
    "fulfilment": "fulfillment", "non commercial": "noncommercial", "per cent": "percent", "copyright owner": "copyright holder",
    "organisation": "organization", "whilst": "while", "http": "https",
}

#: Licences whose short statements are looked for, by the names that people write.
NAMES = {
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license v3 0", "agpl version 3", "agplv3"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0", "epl 2 0"],
    "GPL-2.0": ["gnu general public license version 2", "gpl version 2", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gpl version 3", "gplv3"],
    "ISC": ["isc license"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1", "lgpl version 2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgplv3"],
    "MIT": ["mit license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mpl 2 0"],
    "OFL-1.1": ["sil open font license version 1 1", "sil open font license 1 1"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib license"],
}
#: SPDX tags of GNU licences also say whether later versions may be chosen.
TAGS = {k: [k, f"{k}-only", f"{k}-or-later"] if "GPL" in k else [k] for k in NAMES}
OPENINGS = ["", "licensed", "released", "distributed", "available", "this work is licensed", "this file is licensed",
            "this software is licensed", "this project is licensed", "this document is licensed"]


def canonical(text: Column) -> Column:
    """A text reduced to the words that matter for its licence; line feeds stay, to allow a look at lines.

    Lower case; no copyright lines, no "all rights reserved"; every run of punctuation and blanks as one
    blank; one spelling for words that licences spell in several ways.
    """
    out = F.lower(text)
    out = F.regexp_replace(out, r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\p{L}\n]*(?:\(c\)|©|\d{4}|<).*$", "")
    out = F.regexp_replace(out, r"all rights reserved|[^\p{L}\p{N}\n]+", " ")
    # One pass per word would read each text fifteen times; a text without any of them is left after one.
    found = F.regexp_like(out, F.lit(r"\b(?:" + "|".join(SAME_WORDS) + r")\b"))
    spelled = out
    for word, same in SAME_WORDS.items():
        spelled = F.regexp_replace(spelled, rf"\b{word}\b", same)
    return F.when(found, spelled).otherwise(out)


def flat(canonical_text: Column) -> Column:
    return F.trim(F.regexp_replace(canonical_text, r"[ \n]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest, licence`` of the full texts in the package and of the short statements; a few hundred rows."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8"))
             for f in sorted(resources.files("lineops.llm").joinpath("licences").iterdir(), key=lambda f: f.name)]
    full = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in texts])
    names = F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(n).alias("name")) for k, all_ in NAMES.items() for n in all_])
    one = spark.range(1)
    statements = (one.select(F.inline(names)).select("*", F.explode(F.array(*map(F.lit, OPENINGS))).alias("o"))
                  .select("licence", F.explode(F.array(
                      F.concat_ws(" under ", F.nullif("o", F.lit("")), "name"),
                      F.concat_ws(" under the ", F.nullif("o", F.lit("")), "name"))).alias("text")))
    tags = one.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("licence"), F.lit(f"SPDX-License-Identifier: {tag}").alias("text")) for k, all_ in TAGS.items() for tag in all_])))
    return (one.select(F.inline(full)).unionByName(statements).unionByName(tags)
            .select(F.sha2(flat(canonical(F.col("text"))), 256).alias("digest"), "licence").distinct())


def licence_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents whose whole text, or a line of it, is a known licence or statement of one.

    One row per document and licence: ``doc_id, licence, whole_text, n_lines``. Null and empty texts match
    nothing. ``known`` holds one row per digest and is small by nature.
    """
    units = docs.select("doc_id", canonical(text_or_empty()).alias("text")).select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text"))),
        F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))),
    )).alias("u"))
    flat_units = units.select("doc_id", "u.whole", flat(F.col("u.text")).alias("text")).where("text != ''")
    return (flat_units.select("doc_id", "whole", F.sha2("text", 256).alias("digest"))
            .join(F.broadcast(known), "digest").groupBy("doc_id", "licence")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents state or consist of."""
    return licence_matches(spark.read.parquet(f"{root}/documents.parquet"), known_licences(spark))
