"""Find licence names, notices and texts with ordered signature rules.

Texts are read as plain words. Every rule is a regular expression over a few
consecutive words and is tried only where its first word, the keyword, occurs.
Rules are ordered: a detection is dropped if its words lie within those of a
longer one, or if an earlier rule found the very same words. Everything is a DataFrame expression; no Python runs on the data.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.session import materialize

#: ASCII characters that separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words that a rule may look at, from its keyword on.
REACH = 24

#: Phrases that count wherever their words stand, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names of licences as they are written in texts: label, then expression. The
#: first word has to be a plain word.
NAMES = [
    ("agpl-3.0", r"gnu affero general public licen[sc]e( version)?( v?3( 0)?)?"),
    ("agpl-3.0", r"agpl( v?3( 0)?)?( only| or later)?"),
    ("lgpl-3.0", r"gnu lesser general public licen[sc]e version 3( 0)?"),
    ("lgpl-2.1", r"gnu lesser general public licen[sc]e( version 2( 1)?)?"),
    ("lgpl-2.0", r"gnu library general public licen[sc]e( version 2( 0)?)?"),
    ("lgpl", r"lgpl( v?[23]( [01])?)?( only| or later)?"),
    ("gpl-3.0", r"gnu general public licen[sc]e( as published by the free software foundation( either)?)?( version| v) ?3( 0)?"),
    ("gpl-2.0", r"gnu general public licen[sc]e( as published by the free software foundation( either)?)?( version| v) ?2( 0)?"),
    ("gpl", r"gnu general public licen[sc]e"),
    ("gpl-3.0", r"gpl v?3( 0)?( only| or later)?"),
    ("gpl-2.0", r"gpl v?2( 0)?( only| or later)?"),
    ("gpl-3.0", r"gplv3"),
    ("gpl-2.0", r"gplv2"),
    ("gfdl", r"gnu free documentation licen[sc]e( version 1( [123])?)?"),
    ("apache-2.0", r"apache (software )?licen[sc]e (version |v )?2( 0)?"),
    ("apache-1.1", r"apache (software )?licen[sc]e (version |v )?1( [01])?"),
    ("apache-2.0", r"apache 2( 0)?"),
    ("apache", r"apache (software )?licen[sc]e"),
    ("mit", r"mit licen[sc]e"),
    ("mit", r"mit"),
    ("mit-0", r"mit no attribution"),
    ("x11", r"x11 licen[sc]e"),
    ("isc", r"isc licen[sc]e"),
    ("isc", r"isc"),
    ("0bsd", r"0bsd"),
    ("bsd-4-clause", r"bsd 4 clause( licen[sc]e)?"),
    ("bsd-3-clause", r"bsd 3 clause( licen[sc]e)?"),
    ("bsd-2-clause", r"bsd 2 clause( licen[sc]e)?"),
    ("bsd-3-clause", r"new bsd licen[sc]e"),
    ("bsd-2-clause", r"simplified bsd licen[sc]e"),
    ("bsd", r"bsd licen[sc]e"),
    ("mpl-2.0", r"mozilla public licen[sc]e( version| v)? 2( 0)?"),
    ("mpl-1.1", r"mozilla public licen[sc]e( version| v)? 1( [01])?"),
    ("mpl-2.0", r"mpl 2( 0)?"),
    ("epl-2.0", r"eclipse public licen[sc]e( version| v)? 2( 0)?"),
    ("epl-1.0", r"eclipse public licen[sc]e( version| v)? 1( 0)?"),
    ("epl", r"epl [12]( 0)?"),
    ("cddl", r"common development and distribution licen[sc]e( version)?( 1( [01])?)?"),
    ("eupl", r"european union public licen[sc]e( version)?( 1( [012])?)?"),
    ("artistic-2.0", r"artistic licen[sc]e( version)? 2( 0)?"),
    ("boost-1.0", r"boost software licen[sc]e( version)?( 1( 0)?)?"),
    ("zlib", r"zlib licen[sc]e"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl( version)?( 2( 0)?)?"),
    ("python-2.0", r"python software foundation licen[sc]e( version)?( 2( 0)?)?"),
    ("postgresql", r"postgresql licen[sc]e"),
    ("ofl-1.1", r"sil open font licen[sc]e( version)?( 1( [01])?)?"),
    ("odbl-1.0", r"open database licen[sc]e( v?1( 0)?)?"),
    ("cc0-1.0", r"cc0( 1( 0)?)?"),
    ("cc-by-nc-nd", r"cc by nc nd( [1-4]( [05])?)?"),
    ("cc-by-nc-sa", r"cc by nc sa( [1-4]( [05])?)?"),
    ("cc-by-nc", r"cc by nc( [1-4]( [05])?)?"),
    ("cc-by-nd", r"cc by nd( [1-4]( [05])?)?"),
    ("cc-by-sa", r"cc by sa( [1-4]( [05])?)?"),
    ("cc-by-4.0", r"cc by 4( 0)?"),
    ("cc-by-3.0", r"cc by 3( 0)?"),
    ("cc-by", r"cc by"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4]( [05])?)?"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike( [1-4]( [05])?)?"),
    ("cc-by-nc", r"creative commons attribution non ?commercial( [1-4]( [05])?)?"),
    ("cc-by-sa", r"creative commons attribution share ?alike( [1-4]( [05])?)?"),
    ("cc-by", r"creative commons attribution( [1-4]( [05])?)?"),
]

#: Characteristic sentences of licence texts and notices, which need no name:
#: label, expression and confidence. Each starts at a plain word that is rare in
#: other texts. Sentences that several licences share have the family's label.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 0.95),
    ("isc", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted", 0.9),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", 0.9),
    ("bsd-3-clause", r"neither the names? of .{1,80}? nor the names of (its|their|any) contributors may be used", 0.95),
    ("bsd-4-clause", r"advertising materials mentioning features or use of this software must display", 0.95),
    ("zlib", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it", 0.95),
    ("boost-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", 0.95),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement", 0.95),
    ("unlicense", r"unencumbered software released into the public domain", 0.95),
    ("wtfpl", r"fuck you want to public licen[sc]e", 0.95),
    ("apache-2.0", r"contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 0.9),
    ("gpl", r"redistribute it and or modify it under the terms of the gnu general public licen[sc]e", 0.95),
    ("lgpl", r"redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[sc]e", 0.95),
    ("agpl-3.0", r"redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e", 0.95),
]

#: Words that introduce a licence's name, and the confidence they give.
LEADS = [
    (r"spdx license identifier ", 1.0),
    (r"licensed under (the )?(terms of )?(the )?", 0.95),
    (r"released under (the )?(terms of )?(the )?", 0.95),
    (r"distributed under (the )?(terms of )?(the )?", 0.95),
    (r"available under (the )?(terms of )?(the )?", 0.9),
    (r"", 0.7),
]

#: Names that are also ordinary words and need a lead.
NEED_LEAD = {"mit", "isc"}


def signature_rules() -> list[tuple[int, str, str, str, float, bool]]:
    """All rules in order: number, label, keyword, expression, confidence, base."""
    rules = [(label, phrase.split()[0], phrase, 0.6, True) for phrase, label in BASE_PHRASES.items()]
    rules += [(label, sentence.split(" ")[0], sentence, confidence, False) for label, sentence, confidence in SENTENCES]
    for lead, confidence in LEADS:
        for label, name in NAMES:
            if lead or name not in NEED_LEAD:
                rules.append((label, (lead or name).split(" ")[0].split("(")[0], lead + name, confidence, False))
    return [(i, label, keyword, f"^(?:{regex})(?= |$)", confidence, base) for i, (label, keyword, regex, confidence, base) in enumerate(rules)]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def keyword_mentions(docs: DataFrame, keywords: list[str], id_col: str, text_col: str) -> DataFrame:
    """Per row its id, number of words, and the words from each keyword on."""
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SEPARATORS), "")
    # The cheap test also lets words through that only Unicode lower-cases to
    # a keyword; the rules see ASCII lower case and don't match these.
    places = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(keywords), i)))
    around = F.transform(places, lambda i: F.struct(i.cast("long").alias("first"), ascii_lower(F.array_join(F.slice("words", i + 1, REACH), " ")).alias("words")))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), around.alias("mentions")
    )


def detect(mentions: DataFrame) -> DataFrame:
    """Every place where a rule matches: row, first, last, rule, label, score, base."""
    fields = ("rule", "label", "keyword", "regex", "score", "base")
    listed = json.dumps([dict(zip(fields, rule)) for rule in signature_rules()])
    schema = "array<struct<rule int, label string, keyword string, regex string, score double, base boolean>>"
    rules = mentions.sparkSession.range(1).select(F.inline(F.from_json(F.lit(listed), schema)))
    found = mentions.select("row", F.inline("mentions")).withColumn("keyword", F.substring_index("words", " ", 1))
    # The rules are a fixed list of a few hundred rows.
    match = F.regexp_substr("words", F.col("regex"))
    return found.join(F.broadcast(rules), "keyword").withColumn("match", match).where("match is not null").select(
        "row", "first", (F.col("first") + F.size(F.split("match", " ")) - 1).alias("last"), "rule", "label", "score", "base"
    )


def suppress_contained(found: DataFrame) -> DataFrame:
    """Drop detections whose words all belong to one that comes before them.

    Detections are ordered by first word, then the longer, then the earlier
    rule, so one that contains another always comes first.
    """
    before = Window.partitionBy("row").orderBy("first", F.desc("last"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    return found.withColumn("reached", reached).where("last > reached").drop("reached")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each row's text names or quotes.

    Columns: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score (the confidence in the clearest detection, 0 without one).
    A null or empty text has no words and no labels; repeated rows are
    scanned each on its own.
    """
    keywords = sorted({rule[2] for rule in signature_rules()})
    mentions = materialize(keyword_mentions(docs, keywords, id_col, text_col), "licence-mentions")
    found = materialize(detect(mentions), "licence-detections")
    kept = found.where("base").unionByName(suppress_contained(found.where("not base")))
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(which)), ",")
    base = lambda value: F.when(F.col("base"), value)
    per_row = kept.groupBy("row").agg(
        F.count_if("base").alias("n_base"), F.min(base(F.col("first"))).alias("first_word"), F.max(base(F.col("first"))).alias("last_word"),
        labels(base(F.col("label"))).alias("base_labels"), labels("label").alias("labels"), F.max("score").alias("score"),
    )
    return mentions.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in all documents."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
