"""License notices in texts, found by ordered signature rules.

Each rule is a regular expression over a text's words.  A rule is only tried on
texts that hold its keyword.  Where detections overlap, one that lies within
another of the same or a higher priority is dropped, so ``Apache License
version 2`` isn't reported as a bare mention of Apache as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.bpe import in_groups
from pitwall.llm.words import LETTERS_AND_DIGITS

#: Phrases whose every occurrence is reported, whatever it overlaps.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label: names in texts; versions in use (none: the licence has no versions).
LICENSES = {
    "mit": ("mit|expat", ""), "isc": ("isc", ""), "zlib": ("zlib|zlib libpng", ""), "unlicense": ("unlicense", ""),
    "wtfpl": ("wtfpl|do what the fuck you want to public", "2"), "beerware": ("beerware|beer ware", ""),
    "bsd-2-clause": ("bsd 2 clause|simplified bsd|2 clause bsd|freebsd", ""),
    "bsd-3-clause": ("bsd 3 clause|modified bsd|new bsd|3 clause bsd", ""), "bsd-4-clause": ("bsd 4 clause|original bsd", ""),
    "0bsd": ("0bsd|zero clause bsd", ""), "apache": ("apache|apache software", "1 0|1 1|2|2 0"),
    "gpl": ("gpl|gnu gpl|gnu general public", "1|2|3|2 0|3 0"), "lgpl": ("lgpl|gnu lgpl|gnu lesser general public|gnu library general public", "2|3|2 0|2 1|3 0"),
    "agpl": ("agpl|gnu agpl|gnu affero general public", "1|3|3 0"), "gfdl": ("gfdl|gnu fdl|gnu free documentation", "1 1|1 2|1 3"),
    "mpl": ("mpl|mozilla public", "1 0|1 1|2 0"), "epl": ("epl|eclipse public", "1 0|2 0"), "edl": ("eclipse distribution", "1 0"),
    "cddl": ("cddl|common development and distribution", "1 0|1 1"), "cpl": ("common public", "1 0"), "ipl": ("ibm public", "1 0"),
    "eupl": ("eupl|european union public", "1 0|1 1|1 2"), "artistic": ("artistic|perl artistic", "1 0|2 0"),
    "bsl": ("boost software|boost", "1 0"), "busl": ("busl|business source", "1 1"), "sspl": ("sspl|server side public", "1"),
    "elastic": ("elastic", "2 0"), "psf": ("psf|python software foundation", "2"), "php": ("php", "3 0|3 01"), "ruby": ("ruby", ""),
    "openssl": ("openssl", ""), "postgresql": ("postgresql", ""), "curl": ("curl", ""), "ncsa": ("ncsa|university of illinois ncsa", ""),
    "ms-pl": ("ms pl|microsoft public", ""), "ms-rl": ("ms rl|microsoft reciprocal", ""), "osl": ("osl|open software", "1 0|2 0|2 1|3 0"),
    "afl": ("afl|academic free", "1 2|2 0|2 1|3 0"), "ofl": ("ofl|sil ofl|sil open font", "1 0|1 1"), "vim": ("vim", ""),
    "upl": ("universal permissive", "1 0"), "cecill": ("cecill", "1 0|1 1|2 0|2 1"), "mulan": ("mulan psl|mulan permissive software", "1|2"),
    "odbl": ("odbl|open database", "1 0"), "odc-by": ("odc by|open data commons attribution", "1 0"), "pddl": ("pddl", "1 0"),
    "cc0": ("cc0|creative commons zero", "1 0"), "cc-by": ("cc by|creative commons attribution", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-sa": ("cc by sa|creative commons attribution sharealike|creative commons attribution share alike", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-nd": ("cc by nd|creative commons attribution noderivs|creative commons attribution noderivatives", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-nc": ("cc by nc|creative commons attribution noncommercial", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-nc-sa": ("cc by nc sa|creative commons attribution noncommercial sharealike", "1 0|2 0|2 5|3 0|4 0"),
    "cc-by-nc-nd": ("cc by nc nd|creative commons attribution noncommercial noderivs", "1 0|2 0|2 5|3 0|4 0"),
    "rail": ("openrail|bigscience openrail m|creativeml openrail m", ""), "llama": ("llama community|llama 2 community|llama 3 community", ""),
}

#: Kinds of signature: the words around a name, the rule's priority, and how far a match speaks for a notice.
LICENSE = "(?:licen[cs]e|licen[cs]es)"
KINDS = (
    ("identifier", "spdx license identifier {name}(?: {version})?(?: only| or later)?", 4, 1.0),
    ("grant", "(?:licen[cs]ed|released|distributed|available|published|covered)(?: \\S+){{0,3}} under (?:the )?(?:terms of (?:the )?)?"
              "{name}(?: {license})?(?: version| v)?(?: {version})?", 3, 0.9),
    ("versioned", "{name}(?: {license})?(?: version| v)? {version}", 2, 0.8),
    ("named", "{name} {license}", 1, 0.6),
)

#: Rules for notices that name no licence.
GENERAL = (("all-rights-reserved", "all rights reserved", "reserved", 2, 0.7), ("public-domain", "(?:in|into|to) the public domain", "domain", 2, 0.7),
           ("proprietary", "proprietary and confidential", "proprietary", 2, 0.8),
           ("copyright", "(?:copyright|copr)(?: c| ©)? (?:19|20)\\d\\d", "copyright", 1, 0.5),
           ("no-commercial-use", "(?:not for|no) commercial use", "commercial", 2, 0.7))

#: Sentences by which licence texts are known that needn't name the licence.
BODIES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "neither the names? of (?:\\S+ ){1,15}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("postgresql", "for any purpose without fee and without a written agreement is hereby granted"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
)

#: Licences whose version is often written in the same word, as in GPLv2.
JOINED = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl", "osl", "afl")


@dataclass(frozen=True)
class Rule:
    name: str
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    weight: float
    notice: bool = False


@lru_cache(maxsize=1)
def signature_rules() -> dict[bytes, list[Rule]]:
    """All rules in order of priority, by keyword."""
    compiled = lambda text: re.compile(f" {text}(?= )".encode())
    rules = [Rule("notice", label, max(phrase.split(), key=len).encode(), compiled(phrase), 5, 1.0, True)
             for phrase, label in NOTICES.items()]
    rules += [Rule("general", label, word.encode(), compiled(text), priority, weight) for label, text, word, priority, weight in GENERAL]
    rules += [Rule("body", label, max(filter(str.isalpha, text.split()), key=len).encode(), compiled(text), 3, 0.9) for label, text in BODIES]
    for label in JOINED:
        for version in LICENSES[label][1].split("|"):
            number, *rest = version.split()
            rules += [Rule("joined", label, word.encode(), compiled(" ".join([word, *rest])), 2, 0.8) for word in (f"{label}v{number}", label + number)]
    for label, (names, versions) in LICENSES.items():
        for name in names.split("|"):
            for kind, text, priority, weight in KINDS:
                if versions or "{version}" not in text or "(?: {version})?" in text:
                    pattern = text.format(name=name, license=LICENSE, version=f"(?:{versions})" if versions else "-")
                    rules.append(Rule(kind, label, max(name.split(), key=len).encode(), compiled(pattern), priority, weight))
    by_keyword = defaultdict(list)
    for rule in sorted(rules, key=lambda r: -r.priority):
        by_keyword[rule.keyword].append(rule)
    return dict(by_keyword)


def find_licenses(text: str) -> tuple[int, list[tuple[Rule, int, int]]]:
    """The number of words, and (rule, first word, last word) of each detection that stands."""
    words = text.encode().translate(LETTERS_AND_DIGITS).split()
    rules = signature_rules()
    keywords = rules.keys() & set(words)
    if not keywords:
        return len(words), []
    line = b" " + b" ".join(words) + b" "
    spaces = [m.start() for m in re.finditer(b" ", line)]
    found = [(rule, bisect_left(spaces, m.start()), bisect_left(spaces, m.end()) - 1)
             for k in keywords for rule in rules[k] for m in rule.pattern.finditer(line)]
    # In this order whatever can suppress a detection stands before it.  Kept ones are looked up by blocks of 64 words.
    kept, nearby = [], defaultdict(list)
    for rule, first, last in sorted(found, key=lambda d: (-d[0].priority, d[1] - d[2], d[1], d[0].label)):
        inside = any(a <= first and last <= b for a, b in nearby[first // 64])
        if rule.notice or not inside:
            kept.append((rule, first, last))
            for block in range(first // 64, last // 64 + 1):
                nearby[block].append((first, last))
    return len(words), sorted(kept, key=lambda d: (d[1], d[2], d[0].label))


DETECTION = pa.struct([("rule", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                       ("weight", pa.float64()), ("notice", pa.bool_())])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words and detections of every row, in order of their place.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z.  A null text counts as empty and has no detections.  Every row is
    scanned, rows with a null or repeated id too.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def scan(batches):
        for batch in batches:
            at = 0
            for group in in_groups([t or "" for t in batch.column("text").to_pylist()]):
                found = [find_licenses(t) for t in group]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(group)), pa.array([n for n, _ in found], pa.int64()),
                    pa.array([[(r.name, r.label, a, b, r.weight, r.notice) for r, a, b in own] for _, own in found], pa.list_(DETECTION))],
                    names=["doc_id", "n_words", "detections"])
                at += len(group)

    return rows.mapInArrow(scan, "doc_id long, n_words long, detections array<struct<rule:string,label:string,"
                                 "first_word:long,last_word:long,weight:double,notice:boolean>>")
