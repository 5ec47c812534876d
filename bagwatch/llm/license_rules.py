"""Signature rules for licence statements, in order of priority.

Every rule is ``(label, keyword, pattern, score)`` over a text's words, lower
case and separated by single blanks.  ``keyword`` must occur in the text before
the pattern is tried.  Families with versions list each version as its own
rule, before the rule for the family without a version.
"""

from __future__ import annotations

Rule = tuple[str, str, str, float]

#: Phrases that are always reported, wherever they stand.
BASE: list[Rule] = [
    ("cc-by", "cc by", "cc by", 0.8),
    ("gpl", "general public license", "general public license", 0.8),
    ("reserved", "all rights reserved", "all rights reserved", 0.5),
]

#: label, keyword, names of the licence, versions
FAMILIES = [
    ("agpl", "affero", ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "affero gpl"], ["1", "3"]),
    ("agpl", "agpl", ["gnu agpl", "agpl"], ["1", "3"]),
    ("lgpl", "lesser", ["gnu lesser general public licen[cs]e", "lesser general public licen[cs]e", "lesser gpl"], ["2 1", "3"]),
    ("lgpl", "library general", ["gnu library general public licen[cs]e", "library general public licen[cs]e"], ["2"]),
    ("lgpl", "lgpl", ["gnu lgpl", "lgpl"], ["2", "2 1", "3"]),
    ("gpl", "general public licen", ["gnu general public licen[cs]e", "general public licen[cs]e"], ["1", "2", "3"]),
    ("gpl", "gpl", ["gnu gpl", "gpl"], ["1", "2", "3"]),
    ("gfdl", "free documentation", ["gnu free documentation licen[cs]e", "free documentation licen[cs]e"], ["1 1", "1 2", "1 3"]),
    ("apache", "apache", ["apache software licen[cs]e", "apache licen[cs]e", "apache"], ["1 0", "1 1", "2 0", "2"]),
    ("mpl", "mozilla", ["mozilla public licen[cs]e"], ["1 0", "1 1", "2 0"]),
    ("mpl", "mpl", ["mpl"], ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", ["eclipse public licen[cs]e"], ["1 0", "2 0"]),
    ("epl", "epl", ["epl"], ["1 0", "2 0"]),
    ("eupl", "european union", ["european union public licen[cs]e"], ["1 0", "1 1", "1 2"]),
    ("eupl", "eupl", ["eupl"], ["1 0", "1 1", "1 2"]),
    ("cddl", "common development", ["common development and distribution licen[cs]e"], ["1 0", "1 1"]),
    ("cddl", "cddl", ["cddl"], ["1 0", "1 1"]),
    ("cpl", "common public", ["common public licen[cs]e"], ["1 0"]),
    ("osl", "open software", ["open software licen[cs]e"], ["1 0", "2 0", "2 1", "3 0"]),
    ("afl", "academic free", ["academic free licen[cs]e"], ["1 1", "2 0", "2 1", "3 0"]),
    ("artistic", "artistic", ["perl artistic licen[cs]e", "artistic licen[cs]e", "artistic"], ["1 0", "2 0"]),
    ("bsl", "boost", ["boost software licen[cs]e"], ["1 0"]),
    ("ofl", "open font", ["sil open font licen[cs]e", "open font licen[cs]e"], ["1 0", "1 1"]),
    ("ms-pl", "microsoft", ["microsoft public licen[cs]e", "microsoft reciprocal licen[cs]e"], []),
    ("psf", "python", ["python software foundation licen[cs]e", "python licen[cs]e"], ["2"]),
    ("php", "php", ["php licen[cs]e"], ["3 0", "3 01"]),
    ("zpl", "zope", ["zope public licen[cs]e"], ["1 1", "2 0", "2 1"]),
    ("odbl", "open database", ["open database licen[cs]e", "open data commons open database licen[cs]e"], ["1 0"]),
    ("odc-by", "open data commons", ["open data commons attribution licen[cs]e"], ["1 0"]),
    ("sspl", "server side", ["server side public licen[cs]e"], ["1"]),
    ("busl", "business source", ["business source licen[cs]e"], ["1 0", "1 1"]),
    ("wtfpl", "wtfpl", ["wtfpl"], ["1", "2"]),
]

#: Creative Commons terms: label, how they are written in words
TERMS = [
    ("cc-by-nc-nd", ["by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"]),
    ("cc-by-nc-sa", ["by nc sa", "attribution non ?commercial share ?alike"]),
    ("cc-by-nd", ["by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"]),
    ("cc-by-sa", ["by sa", "attribution share ?alike"]),
    ("cc-by-nc", ["by nc", "attribution non ?commercial"]),
    ("cc-by", ["by", "attribution"]),
]
TERM_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Statements without versions
STATEMENTS: list[Rule] = [
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 1.0),
    ("cc0", "creative commons zero", "creative commons zero", 1.0),
    ("mit", "mit licen", "(?:the |under the )?mit licen[cs]e", 1.0),
    ("mit", "mit x11", "mit x11 licen[cs]e", 1.0),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "isc licen", "isc licen[cs]e", 1.0),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("bsd", "bsd", "(?:new |revised |simplified |modified )?bsd(?: [0234] clause)? licen[cs]e", 1.0),
    ("bsd", "bsd", "bsd [0234] clause", 1.0),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", 1.0),
    ("unlicense", "unlicense", "(?:the )?unlicense", 1.0),
    ("unlicense", "public domain", "released into the public domain", 0.9),
    ("public-domain", "public domain", "public domain", 0.6),
    ("beerware", "ware licen", "beer ?ware licen[cs]e", 1.0),
    ("no-warranty", "without warrant", "without warrant(?:y|ies) of any kind", 0.4),
    ("proprietary", "proprietary", "proprietary and confidential", 0.7),
    ("proprietary", "without permission", "may not be (?:reproduced|copied|distributed) without permission", 0.7),
    ("copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]", 0.4),
    ("licensed", "licen", "(?:is |are )?licen[cs]ed under(?: the)?(?: terms of)?", 0.3),
]


def license_rules() -> list[Rule]:
    """All rules, the most specific first."""
    rules: list[Rule] = []
    for label, keyword, names, versions in FAMILIES:
        for name in names:
            for version in sorted(versions, key=len, reverse=True):
                rules.append((f"{label}-{version.replace(' ', '.')}", keyword, f"{name} (?:version |v )?v?{version}(?: or (?:any )?later(?: version)?)?", 1.0))
        rules += [(label, keyword, name, 0.8) for name in names if " " in name or name == keyword != "apache"]
    for label, forms in TERMS:
        for name, keyword in (("cc", "cc by"), ("creative commons", "creative commons")):
            for form in forms if keyword != "cc by" else forms[:1]:
                for version in TERM_VERSIONS:
                    rules.append((f"{label}-{version.replace(' ', '.')}", keyword, f"{name} {form} {version}(?: international| unported)?", 1.0))
                rules.append((label, keyword, f"{name} {form}", 0.8))
    return rules + STATEMENTS
