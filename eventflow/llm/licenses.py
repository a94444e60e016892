"""Finding licence texts by digest.

A text is brought to a canonical form (lower case, no punctuation, no copyright lines, one
spelling for equivalent words) and its digest is looked up among the digests of known licence
texts.  Both the whole document and each of its lines are looked up, because a corpus holds
licences as documents of their own and as one-line notices below other text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read

# (SPDX identifier, notice) for the one-line notices; whole licence texts are in known_licenses/, in
# files named after the identifier and, where a licence has several wordings, "_" and the wording.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
)
# What follows this line, advice on applying the licence, is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Spellings that licence texts use for the same word.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "favour": "favor", "organisation": "organization",
    "merchantibility": "merchantability", "noncommercial": "non commercial",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners",
}


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` without the differences that do not change a licence.

    Copyright lines, blank lines and lines of punctuation become empty.
    """
    notice = r"^[\W_]*(?:copyright[ \t:]*(?:\(c\)|©|\d|[<\[{])|\(c\)|©|all rights reserved[\W_]*$)"
    marks = r"[\x00-/:-`{-\xBF\u2000-\u206F\u3000-\u303F]+"

    def respelled(line: Column) -> Column:
        usual_form, respell = line, F.lit(False)
        for variant, usual in EQUIVALENT.items():
            usual_form = F.regexp_replace(usual_form, rf"\b{variant}\b", usual)
            respell = respell | line.contains(variant)
        return F.when(respell, usual_form).otherwise(line)

    def canonical(line: Column) -> Column:
        copyrighted = (line.contains("copyright") | line.contains("(c)") | line.contains("©")
                       | line.contains("all rights reserved")) & line.rlike(notice)
        return F.when(copyrighted, "").otherwise(F.trim(F.regexp_replace(line, marks, " ")))

    return F.transform(F.transform(F.split(F.lower(text), "\n"), canonical), respelled)


def _whole(lines: Column) -> Column:
    # Respelled again, because the two words can stand on different lines.
    return F.replace(F.array_join(F.filter(lines, lambda line: line != ""), " "),
                     F.lit("copyright holder"), F.lit("copyright owner"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, digest`` of every known text; a small table that ships with the library."""
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8"))
             for f in resources.files(__package__).joinpath("known_licenses").iterdir()
             if f.name.endswith(".txt")]
    texts += [(name, text.partition(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in texts if END_OF_TERMS in text]
    untitled = [(name, text.partition("\n")[2]) for name, text in texts]
    known = spark.createDataFrame([*NOTICES, *texts, *untitled], "license string, text string")
    return known.select("license", F.sha2(_whole(canonical_lines(F.col("text"))), 256).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licenses, whole_text`` for every document.

    ``licenses`` lists the licences found, sorted, and is empty where none is; ``whole_text`` is
    true where the entire document is one of them.  Null and empty texts hold no licence.  Rows
    that share a ``doc_id`` are scanned together; other columns are ignored.
    """
    lines = docs.select("doc_id", F.inline(F.array(F.struct(canonical_lines(F.col("text")).alias("lines")))))
    found = (lines.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), "lines")).alias("at", "form"))
             .filter("form <> ''")
             .select("doc_id", (F.col("at") == 0).alias("whole"), F.sha2("form", 256).alias("digest"))
             .join(known, "digest")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                    F.bool_or("whole").alias("whole_text")))
    return (docs.select("doc_id").distinct().join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("whole_text", F.lit(False)).alias("whole_text")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document holds."""
    return scan_licenses(read(spark, tables_dir, "documents"), known_licenses(spark))
