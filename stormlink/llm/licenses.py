"""Licence notices in texts, found by an ordered list of signature rules.

Rules know licences by name, by SPDX identifier and short form, and by telling sentences of
their bodies. A text that holds no rule's keyword is done after one cheap test. In the others,
words are lower-cased and joined by single spaces, so a notice matches whatever its line breaks
and punctuation. Each rule has a keyword, and its pattern runs only where the keyword stands.
Where detections overlap, one that lies inside another of the same or a higher priority goes:
"gpl" inside "gnu lesser general public license version 3" is no finding of its own.

All of it is column expressions; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword, and the licence's name as written in running text (lower case, words only).
LICENCES = (
    ("apache-1.1", "apache", r"apache( software)? license( version)? 1 1"),
    ("apache-2.0", "apache", r"apache( software)? license( version)? v?2( 0)?"),
    ("apache", "apache", r"apache( software)? license"),
    ("mit", "mit", r"mit( x11)? license|mit"),
    ("mit-0", "mit", r"mit no attribution( license)?|mit 0"),
    ("bsd-2-clause", "bsd", r"(simplified |freebsd )?bsd 2 clause( license)?|2 clause bsd( license)?|simplified bsd license"),
    ("bsd-3-clause", "bsd", r"(new |modified )?bsd 3 clause( license)?|3 clause bsd( license)?|(new|revised|modified) bsd license"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause( license)?|4 clause bsd( license)?|original bsd license"),
    ("bsd", "bsd", r"bsd( style)? licen[cs]e"),
    ("gpl-1.0", "gnu", r"gnu general public license( as published by the free software foundation)?( version| v)? ?1( 0)?"),
    ("gpl-2.0", "gnu", r"gnu general public license( as published by the free software foundation)?( version| v)? ?2( 0)?"),
    ("gpl-3.0", "gnu", r"gnu general public license( as published by the free software foundation)?( version| v)? ?3( 0)?"),
    ("gpl-2.0", "gpl", r"gpl( version)? v?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl( version)? v?3( 0)?( only| or later)?"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public license( version)? v?2 1"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public license( version)? v?3( 0)?"),
    ("lgpl", "lesser", r"(gnu )?lesser general public license"),
    ("lgpl-2.0", "library", r"(gnu )?library general public license( version)? v?2( 0)?"),
    ("lgpl-2.1", "lgpl", r"lgpl( version)? v?2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl( version)? v?3( 0)?( only| or later)?"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public license( version)? v?3( 0)?"),
    ("agpl", "affero", r"(gnu )?affero general public license"),
    ("agpl-3.0", "agpl", r"agpl( version)? v?3( 0)?( only| or later)?"),
    ("agpl", "agpl", r"agpl"),
    ("gfdl", "documentation", r"(gnu )?free documentation license"),
    ("mpl-1.1", "mozilla", r"mozilla public license( version)? v?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license( version)? v?2( 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-2.0", "mpl", r"mpl( version)? v?2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license( version)? v?1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license( version)? v?2( 0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution license( version)? ?(v?1( 0)?)?"),
    ("cddl-1.0", "cddl", r"cddl( version)? v?1( 0)?"),
    ("cddl-1.1", "cddl", r"cddl( version)? v?1 1"),
    ("cddl", "cddl", r"cddl"),
    ("cddl-1.0", "common", r"common development and distribution license( cddl)?( version)? v?1( 0)?"),
    ("cddl-1.1", "common", r"common development and distribution license( cddl)?( version)? v?1 1"),
    ("cddl", "common", r"common development and distribution license"),
    ("cpl-1.0", "common", r"common public license"),
    ("eupl-1.2", "european", r"european union public licen[cs]e"),
    ("isc", "isc", r"isc license"),
    ("zlib", "zlib", r"zlib( libpng)? license"),
    ("libpng", "libpng", r"libpng license"),
    ("boost-1.0", "boost", r"boost software license( version)? ?(v?1( 0)?)?"),
    ("artistic-1.0", "artistic", r"artistic license( version)? v?1( 0)?"),
    ("artistic-2.0", "artistic", r"artistic license( version)? v?2( 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2.0", "python", r"python software foundation license|psf license"),
    ("php-3.01", "php", r"php license"),
    ("ruby", "ruby", r"ruby s? ?license"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("openssl", "openssl", r"openssl license"),
    ("unicode", "unicode", r"unicode license( agreement)?"),
    ("ofl-1.1", "font", r"(sil )?open font license( version)? ?(1 1)?"),
    ("odbl-1.0", "database", r"open (data commons open )?database license"),
    ("odc-by", "attribution", r"open data commons attribution license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("sspl-1.0", "server", r"server side public license"),
    ("busl-1.1", "business", r"business source license( version)? ?(1 1)?"),
    ("elastic-2.0", "elastic", r"elastic license( version)? ?(2( 0)?)?"),
    ("upl-1.0", "universal", r"universal permissive license"),
    ("afl-3.0", "academic", r"academic free license"),
    ("ecl-2.0", "educational", r"educational community license"),
    ("cc0-1.0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd( [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa( [1-4] [05])?"),
    ("cc-by", "commons", r"creative commons attribution( [1-4] [05])?( international)?( license)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike( [1-4] [05])?( international)?( license)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial( [1-4] [05])?( international)?( license)?"),
    ("public-domain", "domain", r"(in|into|to) the public domain|public domain dedication"),
)
#: Label, keyword, and the licence's SPDX identifier or short form (lower case, words only).
SHORT_FORMS = (
    ("apache-1.1", "apache", r"apache ?v?1 1"),
    ("apache-2.0", "apache", r"apache ?v?2( 0)?"),
    ("apache-2.0", "asl", r"asl ?v?2( 0)?"),
    ("gpl-1.0", "gpl", r"(gnu )?gpl ?v?1( 0)?( only| or later)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?v?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?v?3( 0)?( only| or later)?"),
    ("lgpl-2.0", "lgpl", r"(gnu )?lgpl ?v?2( 0)?( only| or later)?"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?v?2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?v?3( 0)?( only| or later)?"),
    ("agpl-3.0", "agpl", r"(gnu )?agpl ?v?3( 0)?( only| or later)?"),
    ("gfdl", "gfdl", r"(gnu )?gfdl( ?v?1 [1-3])?( only| or later)?"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2( 0)?"),
    ("epl-1.0", "epl", r"epl ?v?1( 0)?"),
    ("epl-2.0", "epl", r"epl ?v?2( 0)?"),
    ("cpl-1.0", "cpl", r"cpl ?v?1( 0)?"),
    ("eupl-1.1", "eupl", r"eupl ?v?1 1"),
    ("eupl-1.2", "eupl", r"eupl( ?v?1 2)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("boost-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("sspl-1.0", "sspl", r"sspl( ?v?1( 0)?)?"),
    ("ofl-1.1", "ofl", r"ofl 1 1"),
    ("odbl-1.0", "odbl", r"odbl( 1 0)?"),
    ("odc-by", "odc", r"odc by( 1 0)?"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("upl-1.0", "upl", r"upl 1 0"),
    ("afl-3.0", "afl", r"afl 3 0"),
    ("ecl-2.0", "ecl", r"ecl 2 0"),
    ("osl-3.0", "osl", r"osl 3 0"),
    ("artistic-1.0", "artistic", r"artistic 1 0"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("python-2.0", "psf", r"psf (license|2 0)"),
    ("php-3.01", "php", r"php 3 01"),
    ("elastic-2.0", "elastic", r"elastic 2 0"),
)
#: Short forms that are also common words or names; they count only with a form around them.
WORDS_IN_FORMS = (
    ("apache", "apache", r"apache"), ("isc", "isc", r"isc"), ("zlib", "zlib", r"zlib"), ("libpng", "libpng", r"libpng( 2 0)?"), ("bsd", "bsd", r"bsd"), ("gpl", "gpl", r"(gnu )?gpl"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"), ("mpl", "mpl", r"mpl"), ("python-2.0", "python", r"python 2 0"), ("postgresql", "postgresql", r"postgresql"), ("openssl", "openssl", r"openssl"),
    ("ruby", "ruby", r"ruby"), ("ncsa", "ncsa", r"ncsa"), ("unicode", "unicode", r"unicode( dfs 201[56]| 3 0)"), ("public-domain", "domain", r"public domain"),
)
_PUBLISHED = "general public license as published by the free software foundation either version"
#: Label, keyword, and a sentence that stands in the licence's body or in its standard notice.
BODIES = (
    ("mit", "hereby", r"permission is hereby granted free of charge( to any person obtaining a copy)?"),
    ("boost-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse", r"neither the names? of( [^ ]+){1,15} may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", rf"gnu {_PUBLISHED} 2"),
    ("gpl-3.0", "gnu", rf"gnu {_PUBLISHED} 3"),
    ("lgpl-2.1", "lesser", rf"gnu lesser {_PUBLISHED} 2 1"),
    ("lgpl-3.0", "lesser", rf"gnu lesser {_PUBLISHED} 3"),
    ("agpl-3.0", "affero", rf"gnu affero {_PUBLISHED} 3"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", r"do what the f[a-z]+ you want to public license"),
    ("python-2.0", "psf", r"psf is making python( [^ ]+){0,4} available to licensee"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license version 1 1"),
)
_GRANT = r"(licensed|released|distributed|available|provided|published|covered|redistributed) (under|by|on)( the)?( terms of)?( the)? "

#: A whole version such as "2" or "2 0" ends here; in "apache 2 4 41" another number follows, so it is some other version.
_WHOLE_VERSION = r"( 0|(?! [0-9]{1,2} ))"
#: A mere name ends in a full version, "v2", or a number after "license" or "version"; "the epl 2 results" names no licence.
_CLEAR_END = r"(?:(?<![a-z] [0-9])|(?<=(?:licen[cs]e|version) [0-9]))"
#: Priority, confidence and pattern around a name: an identifier line, a grant, the mere name.
FORMS = ((3, 1.0, "spdx license identifier ({})"), (2, 0.9, "(?:" + _GRANT + "|licen[cs]e (is )?(the )?)({})"), (1, 0.6, "({})" + _CLEAR_END))
#: Names too common as words to count without a form around them.
ONLY_IN_FORMS = ("mit",)
NOTICES = (
    ("copyright", "copyright", r"copyright( c)?( (19|20)[0-9]{2})+"),
    ("proprietary", "proprietary", r"(proprietary and confidential|confidential and proprietary)"),
    ("reserved", "reserved", r"all rights reserved"),
    ("gpl", "general", r"general public license"),
)


def telling() -> str:
    """A pattern that every text with a rule's keyword or a basic phrase matches; keywords begin a word."""
    words = {word for table in (LICENCES, SHORT_FORMS, WORDS_IN_FORMS, BODIES, NOTICES) for _, word, _ in table} | {phrase.split()[0] for phrase in PHRASES if phrase != "all rights reserved"}
    rests = {first: "|".join(sorted(w[1:] for w in words if w[0] == first)) for first in sorted({w[0] for w in words})}
    return "(?i)(?<![a-z0-9])(?:" + "|".join(f"{first}(?:{rest})" for first, rest in rests.items()) + ")"


def _rules() -> Column:
    """All rules as one list of ``(label, priority, confidence, keyword, pattern)``."""
    around = lambda form, name: form.replace("{}", name.replace("( 0)?", _WHOLE_VERSION))
    rows = [(label, priority, sure, word, around(form, "mit license" if priority == 1 and label in ONLY_IN_FORMS else name)) for priority, sure, form in FORMS for label, word, name in LICENCES]
    rows += [(label, priority, sure, word, around(form, name)) for priority, sure, form in FORMS for label, word, name in SHORT_FORMS]
    rows += [(label, priority, sure, word, around(form, name)) for priority, sure, form in FORMS if priority > 1 for label, word, name in WORDS_IN_FORMS]
    rows += [(label, 2, 0.9, word, pattern) for label, word, pattern in BODIES]
    rows += [(label, 1, 0.5, word, pattern) for label, word, pattern in NOTICES]
    names = ("label", "priority", "confidence", "keyword", "pattern")
    return F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))) for row in rows))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """First and last word of each match in ``words``, which has a space before and after each word."""
    whole = F.concat(F.lit(" (?:"), pattern, F.lit(")(?= )"))
    parts = F.arrays_zip(F.split(words, whole, -1).alias("gap"), F.regexp_extract_all(words, whole, F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, last: int>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        first, size = state["at"] + _spaces(part["gap"]), F.coalesce(_spaces(part["hit"]), F.lit(0))
        place = F.struct(first.alias("first"), (first + size - 1).alias("last"))
        return F.struct((first + size).alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(place))).alias("found"))

    return F.aggregate(parts, start, add, lambda state: state["found"])


def _labelled_places(words: Column, phrase: str, label: str) -> Column:
    return F.transform(_places(words, F.lit(phrase)), lambda p: F.struct(p["first"].alias("first"), F.lit(label).alias("label")))


def _uncovered(detections: Column) -> Column:
    """Detections that don't lie inside one of the same or a higher priority."""
    ordered = F.array_sort(F.transform(detections, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("back"), (-d["priority"]).alias("rank"), d["label"].alias("label"), d["confidence"].alias("confidence"))))
    ends = [F.lit(-1).alias(f"end{p}") for p in (1, 2, 3)]
    start = F.struct(*ends, F.array().cast("array<struct<label: string, confidence: double>>").alias("kept"))

    def add(state: Column, d: Column) -> Column:
        last, priority = -d["back"], -d["rank"]
        reach = F.when(priority == 3, state["end3"]).when(priority == 2, state["end2"]).otherwise(state["end1"])
        moved = [F.when(priority >= p, F.greatest(state[f"end{p}"], last)).otherwise(state[f"end{p}"]).alias(f"end{p}") for p in (1, 2, 3)]
        own = F.array(F.struct(d["label"].alias("label"), d["confidence"].alias("confidence")))
        return F.struct(*moved, F.when(last > reach, F.concat(state["kept"], own)).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(ordered, start, add, lambda state: state["kept"])


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word count, places of the basic phrases, and labels of each whole text.

    ``n_base`` counts all places of ``PHRASES``; ``first_word`` and ``last_word`` are the
    smallest and largest word index at which one begins, null without any. ``labels`` adds
    what the signature rules find, and ``score`` is the confidence of the surest detection.
    Null and empty texts have no words, empty labels and a score of 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.when(text.rlike(telling()), F.concat(F.lit(" "), F.regexp_replace(lower, f"^{SEPARATORS}|{SEPARATORS}$", ""), F.lit(" "))).otherwise(F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"), F.regexp_replace(words, SEPARATORS, " ").alias("words"))

    base = F.concat(*(_labelled_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()))
    present = F.filter(_rules(), lambda r: F.contains(F.col("words"), r["keyword"]))
    detected = F.flatten(F.transform(present, lambda r: F.transform(_places(F.col("words"), r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), r["priority"].alias("priority"), r["label"].alias("label"), r["confidence"].alias("confidence")))))
    none = lambda kind: F.array().cast(kind)
    found = rows.select(
        "id", "n_words",
        F.when(F.col("words") != "", base).otherwise(none("array<struct<first: int, label: string>>")).alias("base"),
        F.when(F.col("words") != "", _uncovered(detected)).otherwise(none("array<struct<label: string, confidence: double>>")).alias("rules"))
    listed = lambda *columns: F.array_join(F.array_sort(F.array_distinct(reduce(lambda a, b: F.concat(a, b), columns))), ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first").cast("bigint").alias("first_word"), F.array_max("base.first").cast("bigint").alias("last_word"),
        listed(F.col("base.label")).alias("base_labels"), listed(F.col("base.label"), F.col("rules.label")).alias("labels"),
        F.coalesce(F.array_max("rules.confidence"), F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read_table(spark, folder, "documents"))
