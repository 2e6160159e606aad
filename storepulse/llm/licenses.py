"""License statements in texts, found by ordered signature rules.

A text is first reduced to its lower-cased words. Only texts with a keyword that every license
statement has are looked at further, and a rule runs only where its own keyword occurs. Where places
overlap, a place inside another one is dropped unless its rule ranks higher: "mit license" inside
"released under the mit license" says nothing new, a bare "cc by" inside "cc by nc 4 0" would be wrong.

A null text counts as an empty one; a text without words has no places and null positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are always reported, whatever else is found around them.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}

# One of these is in every statement that a rule can find, except in "released under MIT" and its like.
GATES = ("licen", "cc by", "cc0", "public domain", "creative commons", "gpl", "all rights reserved", "copyright",
         "apache", "bsd", " mpl ", " epl ", "permission is hereby granted", "permission to use copy",
         "redistribution and use in source")

# Label, keyword, and how the license is named in lower-cased words. Versions follow the name.
LICENSES = [
    ("agpl-3.0", "affero", "gnu affero general public license(?: as published by the free software foundation)?"),
    ("lgpl", "lesser", "gnu lesser general public license"),
    ("lgpl", "library", "gnu library general public license"),
    ("gfdl", "free documentation", "gnu free documentation license"),
    ("gpl", "general public", "gnu general public license"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "gplv", "(?:gnu )?gplv[1-3](?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lgplv", "(?:gnu )?lgplv[23](?: [01])?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl", "agplv", "(?:gnu )?agplv[13](?: 0)?"),
    ("apache", "apache", "apache (?:software )?license"),
    ("apache", "apache", "apache(?: version)? v?2 0"),
    ("mit", "mit", "(?:mit|expat) licen[cs]e"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause) bsd licen[cs]e"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause) bsd licen[cs]e"),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause(?: licen[cs]e)?|(?:4|four) clause bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause(?: licen[cs]e)?|(?:3|three) clause bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause(?: licen[cs]e)?|(?:2|two) clause bsd)"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("edl", "eclipse", "eclipse distribution licen[cs]e"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"),
    ("ipl", "ibm", "ibm public licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("cecill", "cecill", "cecill(?: free software)? licen[cs]e"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("psf", "python", "python(?: software foundation)? licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "what the", "do what the [a-z]+ you want to public licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("ncsa", "ncsa", "university of illinois ncsa open source licen[cs]e"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e"),
    ("osl", "open software", "open software licen[cs]e"),
    ("afl", "academic", "academic free licen[cs]e"),
    ("odbl", "database", "open (?:data commons open )?database licen[cs]e"),
    ("odc-by", "open data commons", "open data commons attribution licen[cs]e"),
    ("pddl", "open data commons", "open data commons public domain dedication(?: and licen[cs]e)?"),
    ("sspl", "server side", "server side public licen[cs]e"),
    ("busl", "business source", "business source licen[cs]e"),
    ("elastic", "elastic", "elastic licen[cs]e"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "creative commons attribution"),
    ("cc0", "cc0", "(?:creative commons )?cc0"),
    ("cc0", "creative commons", "creative commons zero"),
    ("public-domain", "public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("proprietary", "all rights reserved", "all rights reserved"),
]

# SPDX identifiers in lower-cased words, by label.
IDENTIFIERS = {
    "agpl": "agpl [13] 0(?: only| or later)?", "lgpl": "lgpl [23] [01](?: only| or later)?",
    "gpl": "gpl [1-3] 0(?: only| or later)?", "gfdl": "gfdl 1 [1-3](?: only| or later)?", "apache": "apache [12] [01]",
    "mit": "mit(?: 0)?", "bsd-4-clause": "bsd 4 clause", "bsd-3-clause": "bsd 3 clause", "bsd-2-clause": "bsd 2 clause",
    "0bsd": "0bsd", "isc": "isc", "mpl": "mpl [12] [01]", "epl": "epl [12] 0", "cddl": "cddl 1 [01]", "cpl": "cpl 1 0",
    "ipl": "ipl 1 0", "eupl": "eupl 1 [0-2]", "cecill": "cecill(?: [12] [01]| b| c)?", "artistic": "artistic [12] 0",
    "psf": "(?:psf|python) 2 0", "ruby": "ruby", "php": "php 3 01?", "openssl": "openssl", "zlib": "zlib",
    "libpng": "libpng(?: 2 0)?", "boost": "bsl 1 0", "unlicense": "unlicense", "wtfpl": "wtfpl", "postgresql": "postgresql",
    "ncsa": "ncsa", "ms-pl": "ms pl", "ms-rl": "ms rl", "ofl": "ofl 1 [01]", "osl": "osl [1-3] [01]", "afl": "afl [1-3] [0-2]",
    "odbl": "odbl 1 0", "odc-by": "odc by 1 0", "pddl": "pddl 1 0", "sspl": "sspl 1 0", "busl": "busl 1 1",
    "elastic": "elastic 2 0", "cc0": "cc0 1 0", "cc-by": "cc by [1-4] [05]", "cc-by-sa": "cc by sa [1-4] [05]",
    "cc-by-nd": "cc by nd [1-4] [05]", "cc-by-nc": "cc by nc [1-4] [05]", "cc-by-nc-sa": "cc by nc sa [1-4] [05]",
    "cc-by-nc-nd": "cc by nc nd [1-4] [05]"}

# These also name software, so they count only where an SPDX line has them.
AMBIGUOUS = {"psf", "ruby", "php", "openssl", "zlib", "libpng", "postgresql", "elastic"}

# Passages that tell a license by its own text: label, keyword and pattern.
BSD_TEXT = "redistribution and use in source and binary forms with or without modification are permitted"
UP_TO = "(?: (?!advertising )[^ ]+){0,200}?"
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                              " is hereby granted provided that the above copyright notice"),
    ("0bsd", "hereby granted", "permission to use copy modify and or distribute this software for any purpose with or without fee"
                               " is hereby granted(?! provided)"),
    ("bsd-4-clause", "advertising materials", f"{BSD_TEXT}{UP_TO} advertising materials{UP_TO} (?:neither )?the name"),
    ("bsd-3-clause", "endorse or promote", f"{BSD_TEXT}{UP_TO} endorse or promote"),
    ("bsd-2-clause", "source and binary forms", BSD_TEXT),
]

# Licenses with versions. A number behind another name, as in "MIT License 2019", is something else.
VERSIONED = {"agpl", "lgpl", "gpl", "gfdl", "apache", "mpl", "epl", "edl", "cddl", "cpl", "ipl", "eupl", "cecill", "artistic",
             "psf", "php", "boost", "ofl", "osl", "afl", "odbl", "odc-by", "pddl", "sspl", "busl", "elastic", "cc0", "cc-by",
             "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd"}

# Identifiers that say enough without any words before them.
UNMISTAKABLE = {"mpl", "epl", "gpl", "lgpl", "agpl"}

# Ways to state a license, the strongest first: rank, what stands before the name, what follows it.
GRANT = "(?:licen[cs]ed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of the )?"
VERSION = "(?: international| unported| generic)?(?: licen[cs]e)?(?: version| v)? v?([0-9](?: [0-9]{1,2})?)"
STATEMENTS = [(1, "spdx licen[cs]e identifier ", f"(?:{VERSION})?"), (2, GRANT, VERSION), (3, "", VERSION),
              (4, GRANT, ""), (5, "", "")]

# How sure each rank is that the text is under that license.
CONFIDENCE = {1: 1.0, 2: 0.95, 3: 0.85, 4: 0.8, 5: 0.6}


def rules() -> list[tuple[int, str, str, str]]:
    """Every (rank, label, keyword, pattern), the ones that win first."""
    made = [(rank, label, keyword, f" {before}{name}{after}(?= )")
            for rank, before, after in STATEMENTS for label, keyword, name in LICENSES
            if label in VERSIONED or VERSION not in after]
    made += [(2, label, keyword, f" {text}(?= )") for label, keyword, text in TEXTS]
    listed = "|".join(IDENTIFIERS.values())
    for label, name in IDENTIFIERS.items():
        # The second identifier of "MIT OR Apache-2.0" has the first one before it.
        made += [(1, label, "spdx", f" spdx licen[cs]e identifier {name}(?= )"),
                 (1, label, "spdx", f" (?:{listed}) (?:or|and) {name}(?= )")]
        if label not in AMBIGUOUS:
            made.append((2, label, "licen", f" (?:{GRANT}|licen[cs]e ){name}(?= )"))
            made.append((2, label, " under ", f" {GRANT}{name}(?= )"))
        if label in UNMISTAKABLE:
            made.append((3, label, label, f" {name}(?= )"))
    return made + [(5, "other", "licen", f" {GRANT}(?:an?|this|the following) (?:[a-z]+ ){{0,3}}licen[cs]e(?= )")]


def _literal(rows: list[tuple], fields: str) -> Column:
    """A constant array of structs."""
    names = fields.split()
    return F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row))) for row in rows))


# Places where rule ``r`` matches ``passage``, in words: a word is counted by the space before it.
_PLACES = """
aggregate(
  zip_with(regexp_extract_all(passage, r.pattern, 0), split(passage, r.pattern, -1), (hit, skipped) -> named_struct(
    'hit', CAST(length(hit) - length(replace(hit, ' ', '')) AS BIGINT),
    'skipped', CAST(length(skipped) - length(replace(skipped, ' ', '')) AS BIGINT),
    'version', regexp_extract(hit, ' (?:[a-z]*v)?([0-9]+(?: [0-9]+)?)(?: only| or later)?$', 1))),
  named_struct('at', 0L, 'found',
    CAST(array() AS ARRAY<STRUCT<first: BIGINT, after: BIGINT, rank: INT, label: STRING, version: STRING>>)),
  (s, x) -> IF(x.hit IS NULL, s, named_struct('at', s.at + x.skipped + x.hit, 'found', concat(s.found, array(
    named_struct('first', s.at + x.skipped, 'after', s.at + x.skipped + x.hit, 'rank', r.rank, 'label', r.label,
                 'version', x.version)))))).found
"""

# Walks the places from left to right, longer ones first; ``reach[k]`` is the furthest end so far among ranks
# up to k + 1. A place that ends before it is inside a place that ranks at least as high.
_SUPPRESS = """
aggregate(
  array_sort(places, (a, b) -> CASE WHEN a.first <> b.first THEN CAST(sign(a.first - b.first) AS INT)
    WHEN a.after <> b.after THEN CAST(sign(b.after - a.after) AS INT) ELSE a.rank - b.rank END),
  named_struct('reach', array_repeat(0L, 5), 'kept',
    CAST(array() AS ARRAY<STRUCT<first: BIGINT, after: BIGINT, rank: INT, label: STRING, version: STRING>>)),
  (s, x) -> IF(s.reach[x.rank - 1] >= x.after, s, named_struct(
    'reach', transform(s.reach, (e, k) -> IF(k >= x.rank - 1, greatest(e, x.after), e)),
    'kept', concat(s.kept, array(x))))).kept
"""


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, base, licenses``: both are lists of ``first, after, rank, label, version``.

    ``first`` is the number of the place's first word in the text and ``after`` that of the word behind
    it, counted from 0. ``base`` has every place of the base phrases, ``licenses`` the places that win.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), upper, lower),
                                    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    base = _literal([(5, label, f" {phrase}(?= )") for phrase, label in BASE_PHRASES.items()], "rank label pattern")
    ruled = F.filter(_literal(rules(), "rank label keyword pattern"), lambda r: F.contains(F.col("passage"), r.keyword))
    nothing = F.lit(None)
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | F.contains(F.col("passage"), F.lit(gate))
    named = "|".join(name for label, name in IDENTIFIERS.items() if label not in AMBIGUOUS)
    gated = gated | F.col("passage").rlike(f" under (?:the )?(?:terms of the )?(?:{named}) ")
    return (documents.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.concat(F.lit(" "), words, F.lit(" ")).alias("passage"))
            .select("doc_id", "passage", gated.alias("gated"), F.when(F.col("passage") == "  ", 0).otherwise(
                F.length("passage") - F.length(F.replace("passage", F.lit(" "), F.lit(""))) - 1)
                .cast("long").alias("n_words"))
            .withColumn("base_rules", F.when(F.col("gated"), base).otherwise(nothing))
            .withColumn("rules", F.when(F.col("gated"), ruled).otherwise(nothing))
            .withColumn("places", F.expr(f"flatten(transform(rules, r -> {_PLACES}))"))
            .select("doc_id", "n_words", F.expr(f"flatten(transform(base_rules, r -> {_PLACES}))").alias("base"),
                    F.expr(_SUPPRESS).alias("licenses")))


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: its size, the places of the base phrases, and the labels that hold.

    ``labels`` joins the base labels with those of the winning places, which name the version where the
    text does (``apache-2.0``). ``score`` is the confidence of the strongest place, 0 without any.
    """
    found = find_licenses(documents)
    none = F.array().cast("array<string>")
    base = F.coalesce(F.transform("base", lambda x: x.label), none)
    version = F.expr("""transform(licenses, x -> IF(coalesce(x.version, '') = '', x.label,
                        concat(x.label, '-', replace(x.version, ' ', '.'))))""")
    confidence = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))
    strongest = F.array_min(F.transform("licenses", lambda x: x.rank))
    return found.select(
        "doc_id", "n_words", F.greatest(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda x: x["first"])).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce(version, none))), ",").alias("labels"),
        F.coalesce(F.element_at(confidence, strongest), F.lit(0.0)).alias("score"))
