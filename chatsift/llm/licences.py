"""Recognises software and content licences by their sentences."""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.llm.shared import slices

# Sentences of licence texts and notices, by a name of their own.
SENTENCES = {
    "mit-title": "The MIT License (MIT)",
    "mit-short-title": "MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
# Licences as ordered sentences; of two that begin alike, the longer one counts.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-short-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("Unlicense", ["unlicense"]),
]
for version in ("2", "3"):
    for kind, name in (("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License")):
        SENTENCES[f"{kind}-{version}-notice"] = f"This work is licensed under the {name}, version {version}."
        RULES.append((f"{kind}-{version}.0", [f"{kind}-{version}-notice"]))
for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        SENTENCES[f"CC-{terms}-{version}-notice"] = f"Licensed under CC {terms} {version}."
        RULES.append((f"CC-{terms}-{version}", [f"CC-{terms}-{version}-notice"]))


def add(licence: str, name: str, sentence: str) -> None:
    """A sentence that states a licence by itself."""
    SENTENCES[name] = sentence
    RULES.append((licence, [name]))


# Titles of the full texts, and the notices that these recommend. What comes before "you can" names the program.
for licence, name, version, date in (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
):
    terms, publisher = f"you can redistribute it and/or modify it under the terms of the {name}", "as published by the Free Software Foundation"
    add(licence, f"{licence}-title", f"{name} Version {version}, {date}")
    add(licence, f"{licence}-or-later", f"{terms} {publisher}, either version {version} of the License, or (at your option) any later version.")
    add(licence, f"{licence}-only", f"{terms} {publisher}, version {version} of the License.")
    add(licence, f"{licence}-only-short", f"{terms} {publisher}, version {version}.")
    add(licence, f"{licence}-only-named", f"{terms} version {version} {publisher}.")
for version, reach in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
        licence, name = f"CC-{terms}-{version}", f"Creative Commons {'-'.join(words[t] for t in terms.split('-'))} {version} {reach}"
        add(licence, f"{licence}-title", f"{name} License")
        add(licence, f"{licence}-public-title", f"{name} Public License")
        add(licence, f"{licence}-work-short", f"This work is licensed under CC {terms} {version}.")
        for article in ("a", "the"):
            add(licence, f"{licence}-work-{article}", f"This work is licensed under {article} {name} License.")
            add(licence, f"{licence}-licensed-{article}", f"Licensed under {article} {name} License.")

add("CC0-1.0", "cc0-title", "CC0 1.0 Universal")
add("CC0-1.0", "cc0-notice", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.")
add("BSL-1.0", "boost-title", "Boost Software License - Version 1.0 - August 17th, 2003")
add("BSL-1.0", "boost-notice", "Distributed under the Boost Software License, Version 1.0.")
add("BSL-1.0", "boost-file-notice", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt")
RULES += [("MIT", ["mit-title"]), ("MIT", ["mit-short-title"])]
# Identifiers in source files, and what projects write about themselves.
for licence in sorted({licence for licence, _ in RULES}):
    endings = ("", "-only", "-or-later") if "GPL" in licence else ("",)
    for ending in endings:
        add(licence, f"{licence}-identifier{ending}", f"SPDX-License-Identifier: {licence}{ending}")
for licence, title in (
    ("MIT", "MIT License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"), ("MPL-2.0", "Mozilla Public License 2.0"), ("BSL-1.0", "Boost Software License 1.0"),
    ("GPL-3.0", "GNU General Public License v3.0"), ("GPL-2.0", "GNU General Public License v2.0"), ("AGPL-3.0", "GNU Affero General Public License v3.0"),
):
    add(licence, f"{title}-project", f"This project is licensed under the {title}.")
    for file in ("LICENSE", "LICENSE.md", "LICENSE.txt", "[LICENSE](LICENSE)", "[LICENSE.md](LICENSE.md)", "[LICENSE.txt](LICENSE.txt)"):
        add(licence, f"{title}-project-{file}", f"This project is licensed under the {title} - see the {file} file for details.")

PARTS = re.compile(r"[^\n]*?(?:[.!?:;](?=\s)|\n|\Z)")


def normalised(text: str) -> str:
    """Letters and digits of a sentence in lower case, one space between words."""
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@cache
def known_sentences() -> tuple[dict[str, str], set[str], re.Pattern]:
    """Names by normalised sentence, all beginnings of whole words, and what a sentence can start with."""
    names = {normalised(s): name for name, s in SENTENCES.items()}
    beginnings = {" ".join(w[:k]) for w in map(str.split, names) for k in range(1, len(w) + 1)}
    firsts = "|".join(sorted({s.split()[0] for s in names}))
    return names, beginnings, re.compile(rf"(?i)[\W_\d]*(?:[a-z]\W+)?(?:{firsts})\b")


# Names whose owner differs from text to text; they are read as in the published wording.
OWNERS = [
    (re.compile(r"(?i)\bneither\s+the\s+names?\s+of\s[^;]{1,200}?\snor\s+the\s+names\s+of\s+(?:its|their|any|other)\s+contributors\b"),
     "Neither the name of the copyright holder nor the names of its contributors"),
    (re.compile(r"(?i)\bto\s+the\s+extent\s+possible\s+under\s+law,\s[^;]{1,200}?\shas\s+waived\b"), "To the extent possible under law, the author has waived"),
]


def sentence_names(text: str) -> list[str]:
    """Names of the known sentences in a text, in order; a sentence may run over several lines."""
    for owner, published in OWNERS:
        text = owner.sub(published, text)
    names, beginnings, start = known_sentences()
    found, so_far = [], ""
    for part in PARTS.findall(text):
        if not so_far and not start.match(part):
            continue
        words = re.sub(r"^\d+ ", "", normalised(part)) if not so_far else normalised(part)  # list numbers
        if not words:
            continue
        so_far = f"{so_far} {words}" if f"{so_far} {words}" in beginnings else words
        if so_far in names:
            found.append(names[so_far])
            so_far = ""
        elif so_far not in beginnings:
            so_far = ""
    return found


def licences_of(names: list[str]) -> list[str]:
    """Licences whose sentences follow each other in ``names``; the longest rule at each place wins."""
    found, at = [], 0
    while at < len(names):
        fits = [(len(own), licence) for licence, own in RULES if names[at : at + len(own)] == own]
        size, licence = max(fits, default=(1, None))
        found += [licence] if licence else []
        at += size
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with the licences stated in each whole text, and the known licence sentences in order.

    Adds licences (distinct, sorted) and licence_sentences. Texts of any length are read whole. Null and empty texts state none;
    repeated rows are read each; columns with the new names are replaced; an empty table gives no rows.
    """

    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            names = [sentence_names(t or "") for t in batch.column("text").to_pylist()]
            kind = pa.list_(batch.schema.field("licences").type.value_type)
            new = [pa.array([sorted(set(licences_of(n))) for n in names], kind), pa.array(names, kind)]
            new = [a.cast(batch.schema.field(c).type) for a, c in zip(new, ("licences", "licence_sentences"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], batch.schema.names)

    empty = F.array().cast("array<string>")
    own = docs.select(*[c for c in docs.columns if c not in ("licences", "licence_sentences")],
                      empty.alias("licences"), empty.alias("licence_sentences"))
    return own.mapInArrow(run, own.schema)
