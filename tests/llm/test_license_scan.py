import re

from visitstar.llm import license_scan

from .samples import documents


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text):
    words = words_of(text)
    places, base = [], set()
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        base |= {label} if found else set()
    similar, best = set(), 0.0
    for notice in license_scan.NOTICES:
        template = set(notice.text.split())
        length = int(len(notice.text.split()) / license_scan.CONTAINMENT + 1e-9)
        for start in range(max(1, len(words) - length + 1)):
            run = set(words[start : start + length])
            share = len(run & template) / len(template)
            if share >= license_scan.CONTAINMENT and run >= set(notice.needs) and not run & set(notice.bars):
                similar.add(notice.label)
                best = max(best, share)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | similar)), 1.0 if places else best,
    )


TEXTS = [
    "Released UNDER the\nMIT-License, twice: under the mit license.",
    "cc by nc cc by nc by nc",
    "This work is licensed under the GNU General Public License, v. 3",
    "licensed under GNU general public license",
    "Mİt under the mİt license",
    None,
    "",
    "the " * 50,
]


def compare(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    got = license_scan.scan_licenses(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert tuple(r)[1:] == expected(rows[r.doc_id]), r


def test_labels_match_brute_force(spark, data_root):
    compare(documents(spark, TEXTS))
    compare(spark.read.parquet(f"{data_root}/odd/documents.parquet").where("doc_id is not null"))
    assert license_scan.scan_licenses(documents(spark, [])).count() == 0


RIGHT_LABELS = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "This work is licensed under the GNU General Public License, version 2.": "",
    "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "Released under the MIT license.": "mit",
    "Released under the Apache license.": "",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Licensed under the Mozilla Public License, version 2.0": "mpl-2",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY 4.0.": "",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Text by us, CC BY-SA 4.0": "cc-by-sa",
    "SPDX-License-Identifier: MIT": "mit",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "GNU Affero General Public License version 3": "agpl-3",
    "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
    "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.": "gpl-3",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
    "provided that": "isc",
    "Everyone is free to use this program, and you can share or modify it at your option": "",
    "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted": "bsd",
    "word " * 33 + "Licensed under\nthe GNU Lesser\nGeneral Public License": "lgpl",
    "Licensed and public: " + "the GNU in general " * 9 + "is under no lesser license": "",
}


def test_each_notice_has_its_one_label(spark):
    got = license_scan.scan_licenses(documents(spark, list(RIGHT_LABELS), ids=list(range(len(RIGHT_LABELS))))).collect()
    assert [r.labels for r in sorted(got)] == list(RIGHT_LABELS.values())
