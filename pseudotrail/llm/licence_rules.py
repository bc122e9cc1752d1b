"""Licence scan: known licence sentences, then rules on their order.

Texts are normalised to lower-case letters and digits, with marks where a sentence may start or end. Known
sentences are found between such marks, however their lines are wrapped, indented or commented, and
become identifiers; a licence is found when the identifiers of one of its rules follow one another,
other sentences between them allowed. SPDX tags name their licences themselves. All of it is one
projection of Spark's own functions, so a scan needs no shuffle.

Defined cases: null and empty texts hold no licence; repeated rows get equal results; other columns
pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of licence notices, by identifier.
SENTENCES = {
    1: "Licensed under the Apache License, Version 2.0",
    2: 'Licensed under the Apache License, Version 2.0 (the "License")',
    3: "you may not use this file except in compliance with the License",
    4: "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    5: "Released under the MIT License",
    6: "Licensed under the MIT License",
    7: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       'documentation files (the "Software"), to deal in the Software without restriction, including without '
       "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
       "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    8: "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
       "of the Software",
    9: "This work is licensed under the GNU General Public License, version 3",
    10: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    11: "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    12: "Licensed under CC BY-NC 4.0",
    13: "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    14: "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    15: "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    16: "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    17: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version",
    18: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License version 2 as published by the Free Software Foundation",
    19: "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; version 2 of the License",
    20: "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version",
    21: "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
    22: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
    23: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version",
    24: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    25: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    26: "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    27: "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted",
    28: "This is free and unencumbered software released into the public domain",
    29: "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    30: "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following",
    31: "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    32: "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    # Headings of whole licence texts.
    40: "Apache License Version 2.0, January 2004",
    41: "GNU General Public License Version 2, June 1991",
    42: "GNU General Public License Version 3, 29 June 2007",
    43: "GNU Lesser General Public License Version 2.1, February 1999",
    44: "GNU Lesser General Public License Version 3, 29 June 2007",
    45: "GNU Affero General Public License Version 3, 19 November 2007",
    46: "Mozilla Public License Version 2.0",
    47: "Eclipse Public License - v 2.0",
    48: "European Union Public Licence v. 1.2",
    49: "The Artistic License 2.0",
    50: "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
}

#: Licence and the identifiers that must follow one another.
RULES = (
    ("Apache-2.0", (1,)), ("Apache-2.0", (2, 3)), ("Apache-2.0", (3, 4)),
    ("MIT", (5,)), ("MIT", (6,)), ("MIT", (7, 8)),
    ("GPL-3.0", (9,)), ("GPL-3.0-or-later", (10, 11)),
    ("CC-BY-NC-4.0", (12,)), ("CC-BY-NC-4.0", (13,)),
    ("BSD-2-Clause", (14, 15)), ("BSD-3-Clause", (14, 15, 16)),
    ("GPL-2.0-or-later", (17,)), ("GPL-2.0", (18,)), ("GPL-2.0", (19,)), ("LGPL-2.1-or-later", (20,)),
    ("LGPL-3.0-or-later", (21,)), ("LGPL-3.0-or-later", (22,)), ("AGPL-3.0-or-later", (23,)), ("MPL-2.0", (24,)),
    ("ISC", (25,)), ("ISC", (26,)), ("0BSD", (27,)), ("Unlicense", (28,)),
    ("Zlib", (29,)), ("BSL-1.0", (30,)), ("EPL-2.0", (31,)), ("EPL-1.0", (32,)),
    ("Apache-2.0", (40,)), ("GPL-2.0", (41,)), ("GPL-3.0", (42,)), ("LGPL-2.1", (43,)), ("LGPL-3.0", (44,)),
    ("AGPL-3.0", (45,)), ("MPL-2.0", (46,)), ("EPL-2.0", (47,)), ("EUPL-1.2", (48,)), ("Artistic-2.0", (49,)),
    ("Apache-2.0", (50,)),
)

#: How notices of one line begin, and what they then call each licence.
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
            "This project is licensed under", "This software is licensed under", "This software is released under")
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License", "the terms of the MIT License"),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPLv3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPLv3"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License v2.0"),
    "EUPL-1.2": ("the EUPL, Version 1.2", "the EUPL 1.2"),
    "Artistic-2.0": ("the Artistic License 2.0",),
    "Zlib": ("the zlib License",),
} | {f"CC-{short}-4.0": (f"CC {short} 4.0", f"a Creative Commons {long} 4.0 International License") for short, long in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))}


def _normalised(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


_listed = {_normalised(sentence) for sentence in SENTENCES.values()}
for _name, _sentence in [(name, f"{opening} {called}") for name, all_called in NAMES.items() for called in all_called
                         for opening in OPENINGS]:
    if _normalised(_sentence) not in _listed:
        _number = max(100, max(SENTENCES) + 1)
        SENTENCES[_number] = _sentence
        RULES += ((_name, (_number,)),)

#: A line end within a sentence: the next line goes on in lower case, after its indent and comment marks.
_WRAP = r"\n[ \t]*+(?:[#*/;%>|!-]++[ \t]*+)?+(?=[a-z])"

_SPDX = r"SPDX-License-Identifier:[ \t]*\(*([\w.+-]+(?:[ \t()]+(?:OR|AND|WITH)[ \t(]+[\w.+-]+)*)"


def sentence_ids(text: Column, sentences: Mapping[int, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in the order of the text."""
    known = {_normalised(sentence): number for number, sentence in sentences.items()}
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    plain = F.lower(F.regexp_replace(text, _WRAP, " "))
    plain = F.regexp_replace(F.regexp_replace(plain, r"[.!?;:]\s", "\n"), r"[^a-z0-9\n]+", " ")
    # Any holder may stand in the place of the one the table names.
    plain = F.regexp_replace(plain, r"neither the name of [a-z0-9 \n]{1,200}?[ \n]nor the names of",
                             "neither the name of the copyright holder nor the names of")
    # Longer sentences first, as some begin with others.
    either = "|".join(sentence.replace(" ", r"[ \n]+") for sentence in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(plain, F.lit(rf"(?<![a-z0-9] ?)(?:{either})(?= ?(?:\n|$))"), F.lit(0))
    ids = F.transform(found, lambda s: F.element_at(table, F.regexp_replace(s, r"[ \n]+", " ")))
    # Every sentence holds one of a few telling words; most texts hold none and are passed over.
    telling = {next((w for w in s.split() if w.startswith("licen")), max(s.split(), key=len)) for s in known}
    held = reduce(Column.__or__, (F.lower(text).contains(word) for word in sorted(telling)))
    return F.when(held, ids).otherwise(F.array().cast("array<int>"))


def tagged_licences(text: Column) -> Column:
    """Licences that SPDX tags name, without exceptions to them."""
    tags = F.transform(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)),
                       lambda tag: F.split(F.regexp_replace(tag, r"[ \t()]+WITH[ \t(]+[\w.+-]+", ""), r"[ \t()]+(?:OR|AND)[ \t(]+"))
    return F.flatten(tags)


def _in_order(rule: Sequence[int]) -> str:
    """Pattern of the rule's identifiers in a list of them; a repeated first identifier begins a notice anew."""
    return rf"(?<= ){rule[0]} " + "".join(rf"(?:(?!{rule[0]} )[0-9]+ )*?{number} " for number in rule[1:])


def _within(short: Sequence[int], long: Sequence[int]) -> bool:
    rest = iter(long)
    return len(short) < len(long) and all(number in rest for number in short)


def licences(ids: Column, rules: Sequence[tuple[str, Sequence[int]]] = RULES) -> Column:
    """Licences of which a rule matches the identifiers, sorted by name.

    A notice counts for the longest rule that it matches: sentences of a longer rule aren't read again as a shorter one.
    """
    alone = {rule[0]: name for name, rule in rules if len(rule) == 1}
    table = F.create_map(*(F.lit(x) for pair in alone.items() for x in pair)) if alone else None
    named = F.transform(F.filter(ids, lambda k: k.isin(*alone)), lambda k: F.element_at(table, k)) if alone else F.array()
    written = F.concat(F.lit(" "), F.array_join(ids.cast("array<string>"), " "), F.lit(" "))
    matches = []
    for name, rule in rules:
        if len(rule) > 1:
            longer = sorted((other for _, other in rules if _within(rule, other)), key=len, reverse=True)
            left = reduce(lambda text, other: F.regexp_replace(text, _in_order(other), ""), longer, written)
            matches.append(F.when(left.rlike(_in_order(rule)), F.lit(name)))
    found = F.array_sort(F.array_union(named, F.array_compact(F.array(*matches)).cast("array<string>")))
    return F.when(F.size(ids) > 0, found).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame, text: str = "text", into: str = "licence_scan") -> DataFrame:
    """``docs`` with one more struct column: ``sentences`` (identifiers) and ``licences`` (names)."""
    whole = F.coalesce(docs[text], F.lit(""))
    ids = F.transform(F.array(sentence_ids(whole)), lambda ids: F.struct(
        ids.alias("sentences"), F.array_sort(F.array_union(licences(ids), tagged_licences(whole))).alias("licences")))
    return docs.withColumn(into, ids[0])
