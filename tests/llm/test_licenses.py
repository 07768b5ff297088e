"""License phrases and similar notices against plain Python."""

from __future__ import annotations

import random
import re

from cdclake.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def plain_phrases(text):
    words, places = re.findall(WORD, lower(text)), []
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({name for _, name in places})


def plain_notices(text):
    best, labels, lines = 0.0, set(), lower(text).split("\n")
    for i in range(len(lines)):
        words = set(re.findall(WORD, "\n".join(lines[i:i + licenses.BLOCK_LINES])))
        for label, template, must, never in licenses.TEMPLATES:
            wanted = set(licenses.template_words(template))
            share = len(wanted & words) / len(wanted)
            if share >= licenses.THRESHOLD and words.issuperset(must.split()) and words.isdisjoint(never.split()):
                labels.add(label)
                best = max(best, share)
    return labels, best


def test_scan_equals_plain_python(spark):
    rng, texts = random.Random(1), [None, "", "mit", "MIT  License", "the MITLicense mit license\nMIT\nLICENSE!", "cc-by CC BY, cc by-nc", "é apache licenseé apache license",
                                    "gnu general public license " * 50]
    for _, template, _, _ in licenses.TEMPLATES * 3:
        words = template.split()
        for _ in range(rng.randint(0, 3)):
            words.pop(rng.randrange(len(words)))
        words.insert(rng.randrange(len(words) + 1), rng.choice(["the", "mit", "und"]))
        texts.append("Some prose with the license.\n" + " ".join(words) + rng.choice([".", "\nMore under the terms of it."]))
    texts += texts[8:12]
    docs = spark.createDataFrame([(i % 9, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, labels string")
    rows = licenses.scan_licenses(docs, ["doc_id", "text"]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base, (labels, best) = plain_phrases(r.text), plain_notices(r.text)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base, r.text
        assert r.labels == sorted(labels | set(base[4])) and r.score == (1.0 if base[1] else best), r.text


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id bigint, text string"), ["doc_id"]).count() == 0


NOTICES = {
    "Licensed under CC BY 4.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License": "cc-by-nc",
    "Licensed under a Creative Commons\nAttribution-NoDerivatives 4.0 License": "cc-by-nd",
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal': "mit",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": "isc",
    "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that the following\nconditions are met:": "bsd",
    "you can redistribute it and/or modify it under the terms of\nthe GNU Lesser General Public License; this library is free software": "lgpl",
    "The permit was granted free of charge.\nAny person may copy the files.": "",
}


def test_each_notice_gets_its_own_label_only(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs, ["text"]).collect():
        assert ",".join(row.labels) == NOTICES[row.text], row.text


def test_position_rules_out_blocks_with_too_few_common_words(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(["sa", "cc", "by"], "sa", 3), (["sa", "cc", "by"], "cc", 3), (["cc"], "cc", 1)], "known array<string>, word string, need int")
    assert [r[0] for r in rows.select(licenses.can_reach(*map(F.col, rows.columns))).collect()] == [True, False, True]
