"""Licence scans by sentence rules.

The sentences of a text are normalised and searched for known licence
sentences, whatever the layout; what remains is a short sequence of sentence
identifiers. Ordered rules then say which sequences make which licence.
Everything is column expressions: no shuffle, and only texts that mention a
licence are split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load

# Names under which a notice such as "Licensed under the MIT License" may refer to a licence (SPDX identifiers).
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "0BSD"],
    "AFL-3.0": ["Academic Free License v3.0", "Academic Free License, version 3.0", "AFL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache 2.0", "Apache 2", "Apache License 2"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License", "BSL-1.0"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "Common Development and Distribution License, Version 1.0", "CDDL-1.0"],
    "ECL-2.0": ["Educational Community License, Version 2.0", "ECL-2.0"],
    "EUPL-1.2": ["European Union Public Licence v1.2", "European Union Public Licence 1.2", "EUPL v1.2", "EUPL-1.2"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT", "MIT/X11 License", "Expat License"],
    "MS-PL": ["Microsoft Public License", "MS-PL"],
    "NCSA": ["University of Illinois/NCSA Open Source License", "NCSA"],
    "ODbL-1.0": ["Open Database License v1.0", "Open Database License", "ODbL-1.0", "ODbL"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1", "SIL Open Font License", "OFL-1.1"],
    "PostgreSQL": ["PostgreSQL License"],
    "PSF-2.0": ["Python Software Foundation License", "PSF License", "PSF-2.0"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["Do What The F*ck You Want To Public License", "WTFPL"],
    "Zlib": ["zlib License", "zlib/libpng License", "Zlib"],
}
# Licences whose versions are written in many ways: their names and their versions.
VERSIONED_NAMES = {
    "AGPL": (["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
}
VERSION_FORMS = ["{}", "v{}", "v {}", "version {}", "{} License"]
# Creative Commons licences: the terms after "BY", as in the identifier and in words.
CREATIVE_COMMONS = {
    "": "Attribution",
    "-SA": "Attribution-ShareAlike",
    "-NC": "Attribution-NonCommercial",
    "-ND": "Attribution-NoDerivatives",
    "-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def license_names() -> dict[str, str]:
    """Every known name of a licence, normalised, with the licence's SPDX identifier."""
    names = {name: spdx for spdx, known in LICENSE_NAMES.items() for name in known}
    for family, (known, versions) in VERSIONED_NAMES.items():
        for version in versions:
            for written in {version, version.removesuffix(".0")}:
                names |= {f"{name} {form.format(written)}": f"{family}-{version}" for name in known for form in VERSION_FORMS}
                names |= {f"{name}v{written}": f"{family}-{version}" for name in known}
    for terms, words in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            for name in (f"CC BY{terms} {version}", f"Creative Commons {words} {version}", f"Creative Commons BY{terms} {version}"):
                names |= {f"{name}{end}": f"CC-BY{terms}-{version}" for end in ("", " License", " International", " International License", " Unported License")}
    return {_plain_name(name): spdx for name, spdx in names.items()}


# Sentences of the licence texts, by identifier, without the parts that differ between copies, such as the holder's name.
LICENSE_SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl-terms": "under the terms of the GNU General Public License as published by the Free Software Foundation",
    "library-gpl-terms": "under the terms of the GNU Library General Public License as published by the Free Software Foundation",
    "lgpl-terms": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl-terms": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "version-2": "version 2 of the License",
    "version-2.1": "version 2.1 of the License",
    "version-3": "version 3 of the License",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Which sequences of sentence identifiers make a licence. A sequence is used
# up by the first rule that it fits, so longer texts stand first.
SEQUENCE_RULES = [
    (["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], "BSD-3-Clause"),
    (["bsd-grant", "bsd-source", "bsd-binary"], "BSD-2-Clause"),
    (["mit-grant", "mit-notice"], "MIT"),
    (["apache-grant", "apache-use"], "Apache-2.0"),
    (["apache-grant"], "Apache-2.0"),
    (["isc-grant"], "ISC"),
    (["gpl-terms", "version-2"], "GPL-2.0"),
    (["gpl-terms", "version-3"], "GPL-3.0"),
    (["library-gpl-terms", "version-2"], "LGPL-2.0"),
    (["lgpl-terms", "version-2.1"], "LGPL-2.1"),
    (["lgpl-terms", "version-3"], "LGPL-3.0"),
    (["agpl-terms", "version-3"], "AGPL-3.0"),
    (["mpl-terms"], "MPL-2.0"),
    (["public-domain"], "Unlicense"),
    (["boost-grant"], "BSL-1.0"),
]

# Words before the licence names of a notice, and those that may stand before each name.
NOTICES = ["licensed under", "released under", "distributed under", "available under", "modify it under", "spdx license identifier"]
JOINTS = r"(?:(?:the|a|an|terms|of|either|both|under|and|or) )*"
# A notice after one of these says the opposite.
DENIALS = ["not", "never", "cannot be", "isn t", "aren t", "no longer", "not be"]
# "License: MIT", as package descriptions and file heads write it.
FIELD = r"(?i)\blicen[cs]e\s*:"
# Every known sentence and notice holds one of these; other texts are skipped.
MENTION = "(?i)" + "|".join(["licen[cs]", "redistribut", "permission", "unencumbered", *(n.replace(" ", r"[^\p{L}\p{N}]+") for n in NOTICES)])
# A line without letters and digits, such as an empty line of a comment block, ends a sentence too.
SENTENCE_END = r"(?<=[.!?;])\s+|\n[^\p{L}\p{N}]*\n"


def _plain(text: Column) -> Column:
    """Lower-case words with single spaces; points and plus signs count inside words only."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}.+]|[.+](?![\p{L}\p{N}]))++", " "))


def _plain_name(text: str) -> str:
    """What ``_plain`` makes of a known sentence or name."""
    return " ".join(re.findall(r"[^\W_]+(?:[.+][^\W_]+)*", text.lower()))


def _lookup(names: dict[str, str]) -> Column:
    """A constant map from normalised text to identifier."""
    return F.create_map(*[F.lit(x) for pair in names.items() for x in pair])


def license_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences in ``text``, in order.

    A notice that names licences ("Released under the MIT License or the
    Apache License 2.0.") gives ``=`` and the SPDX identifier of each. Null,
    empty and unlicensed texts give an empty array.
    """
    texts = {_plain_name(sentence): name for name, sentence in LICENSE_SENTENCES.items()}
    spdx = license_names()
    name = rf"(?<![^ ])(?:{'|'.join(re.escape(n) for n in sorted(spdx, key=len, reverse=True))})(?![^ ])"
    notice = rf"(?<!\b(?:{'|'.join(DENIALS)}) )(?:{'|'.join(NOTICES)}) {JOINTS}{name}(?: {JOINTS}{name})*"
    # Layouts break sentences at other places, so a known sentence may run across the bars between sentences; a notice may not.
    known = "|".join("[ |]+".join(map(re.escape, t.split())) for t in texts)
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{known})(?![\p{{L}}\p{{N}}])|{notice}"

    def identify(match: Column) -> Column:
        sentence = F.try_element_at(_lookup(texts), F.regexp_replace(match, "[ |]+", " "))
        named = F.transform(F.regexp_extract_all(match, F.lit(name), F.lit(0)), lambda n: F.concat(F.lit("="), F.try_element_at(_lookup(spdx), n)))
        return F.when(sentence.isNotNull(), F.array(sentence)).otherwise(named)

    plain = F.array_join(F.transform(F.split(F.regexp_replace(text, FIELD, f" {NOTICES[0]} "), SENTENCE_END), _plain), " | ")
    found = F.flatten(F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), identify))
    return F.when(text.rlike(MENTION), found).otherwise(F.array().cast("array<string>"))


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, licenses, sentences`` for every row of ``df``.

    ``licenses`` holds the SPDX identifiers that the ordered rules or notices
    give, sorted and distinct; ``sentences`` the recognised identifiers.
    """
    found = df.select(F.col(id_col), license_sentences(F.col(text_col)).alias("sentences"))
    rest, by_rule = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")), []
    for rule, spdx in SEQUENCE_RULES:
        sequence = F.lit(f" {'  '.join(rule)} ")
        by_rule.append(F.when(F.contains(rest, sequence), F.lit(spdx)))
        rest = F.replace(rest, sequence, F.lit(""))
    named = F.transform(F.filter("sentences", lambda i: i.startswith("=")), lambda i: F.ltrim(i, F.lit("=")))
    all_found = F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*by_rule)), named))))
    return found.select(id_col, F.coalesce(all_found, F.array().cast("array<string>")).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted by every document."""
    return scan_licenses(load(spark, data_dir, "documents"))
