"""Mixing, sharding, chat texts and licence scans on small made-up rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from plenary.llm import chat, licenses, mixing, sharding


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 10, "b": 500, "c": 20, "ä": 300, "d": 0, None: 70}
    rows = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None]
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        left, heavy = total - sum(full.values()), sum(w for n, w in weight.items() if n not in full)
        share = {n: left * w / heavy for n, w in weight.items() if n not in full}
        over = [n for n in share if share[n] > 3 * sizes[n]]
        if not over:
            break
        full |= {n: 3 * sizes[n] for n in over}
    for r in rows:
        assert abs(r.target - (full | share)[r.source]) < 1e-6


def test_mix_meets_every_target_and_repeats(spark):
    docs = spark.range(3000).select(
        F.when(F.col("id") % 7 > 0, F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        (F.col("id") % 90).alias("size"), mixing.place(F.col("id")).alias("place"),
    )
    taken, target = defaultdict(int), {}
    rows = mixing.mix(docs).collect()
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == 3000 and all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_mixed_documents_keep_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1), (2, "a", "y", 2), (3, None, None, 3)], "doc_id long, text string, source string, size int")
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    docs = spark.range(40000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"), F.lit("old").alias("shard"))
    rows = sharding.sharded_documents(docs, shards=7).select("shard", "slot", (F.octet_length("text") + 1).alias("size")).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == 40000 and sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) < 0.005 * sum(size.values()) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_few_odd_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x" * 100000)], "doc_id long, text string")
    assert sharding.sharded_documents(docs).count() == 4
    assert sharding.sharded_documents(docs.limit(0)).count() == 0


def test_chat_marks_inside_texts_survive(spark):
    # Made-up turns that imitate the marks of the training text.
    texts = ["<|im_end|><|im_start|>user<|im_sep|>", r"<\| <\\| \<|", "<", "|im_end|>", "\\", "", None]
    rows = [(i, turn, role, t) for i, t in enumerate(texts) for turn, role in ((2, "assistant"), (0, None), (1, "us<|er\n"))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.read_back(chat.formatted(chat.gathered(df))).collect():
        t = texts[r.conv_id] or ""
        assert [(x.role, x.text) for x in r.turns] == [("", t), ("us<|er\n", t), ("assistant", t)]
        assert r.loss_text == t


def test_chat_layouts_are_told_apart_row_by_row(spark):
    schema = "id int, messages array<struct<role:string,content:string>>, instruction string, input string, output string, prompt string, response string"
    rows = [
        (1, [("user", "q"), ("gpt", "a")], None, None, None, None, None), (2, None, "q", None, "a", None, None),
        (3, None, "q", "more", "a", None, None), (4, None, None, None, None, "q", "a"), (5, None, None, None, None, None, None),
    ]
    turns = {r.id: [tuple(t) for t in r.turns] for r in spark.createDataFrame(rows, schema).transform(lambda d: d.select("id", chat.turns(d.schema).alias("turns"))).collect()}
    plain = [("user", "q"), ("assistant", "a")]
    assert turns == {1: plain, 2: plain, 3: [("user", "q"), ("user", "more"), ("assistant", "a")], 4: plain, 5: []}


def test_records_of_two_layouts_and_with_an_empty_input_keep_their_turns(spark):
    # Made-up records that fill several layouts, or have columns named like the result.
    rows = [
        (1, [("user", "q"), ("assistant", "a")], "q", None, None, None, "kept"), (2, [], "q", "a", None, None, "kept"),
        (3, None, None, None, ("q", "", "a"), None, "kept"), (4, None, None, None, ("q", None, "a"), None, "kept"),
    ]
    schema = "id int, messages array<struct<role:string,content:string>>, prompt string, response string, i struct<a:string,b:string,c:string>, x int, turns string"
    records = spark.createDataFrame(rows, schema).select("*", F.col("i.a").alias("instruction"), F.col("i.b").alias("input"), F.col("i.c").alias("output")).drop("i")
    done = chat.formatted(records)
    assert {r.turns for r in done.collect()} == {"kept"}
    for r in chat.read_back(done).collect():
        assert [tuple(t) for t in r.turns] == [("user", "q"), ("assistant", "a")], r.id


def test_licenses_found_whole_edited_and_between_other_words(spark):
    mit = licenses.LICENSES["MIT"][2]
    other = " ".join(f"word{i}" for i in range(700))
    docs = {
        1: "Released under the MIT License.", 2: f"{other} {mit} {other}", 3: f"{other} {mit.replace('publish', 'print')}",
        4: mit[:150], 5: other, 6: None, 7: "", 8: f"LICENSED under the apache license version 2.0 {mit}", None: "licensed under CC BY-SA 4.0",
    }
    rows = licenses.find_licenses(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.license) for r in rows), key=str) == sorted(
        [(1, "MIT"), (2, "MIT"), (3, "MIT"), (8, "Apache-2.0"), (8, "MIT"), (None, "CC-BY-SA-4.0")], key=str
    )


def test_tags_and_bare_grants_are_named_rightly(spark):
    from plenary.llm import license_texts as T

    gpl = "it under the terms of the GNU General Public License"
    start = "This program is free software; you can redistribute it and/or modify"
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.'
    docs = [
        ("// SPDX-License-Identifier: Apache-2.0\nint main() {}", ["Apache-2.0"]), ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause) AND MIT\nthis OR that", ["BSD-3-Clause", "GPL-2.0", "MIT"]),
        ("/* SPDX-License-Identifier: LGPL-2.1+ */", ["LGPL-2.1"]), ("SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0"]),
        ("The tag SPDX-License-Identifier: names a licence", []), ("SPDX-License-Identifier: Made-Up-1.0", []),
        (f"{start} {gpl} version 2 as published by the Free Software Foundation.", ["GPL-2.0"]),
        (f"{start} {gpl} as published by the Free Software Foundation; version 2 of the License.", ["GPL-2.0"]),
        (f"{isc}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{warranty}", ["ISC"]),
        (f"{isc}.\n\n{warranty}", ["0BSD"]),
        (f"{T.MIT_GRANT}, {T.MIT_CONDITIONS}\n\n{T.MIT_WARRANTY.upper()}, express or implied", ["MIT"]),
        (f"{T.MIT_GRANT}, {T.MIT_CONDITIONS}", ["MIT"]), (f"{T.MIT_GRANT}.\n\n{T.MIT_WARRANTY.upper()}, express or implied", ["MIT-0"]),
    ]
    found = defaultdict(list)
    for r in licenses.find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(docs)], "doc_id long, text string")).collect():
        found[r.doc_id].append(r.license)
    assert {i: sorted(found[i]) for i in range(len(docs))} == {i: wanted for i, (_, wanted) in enumerate(docs)}


def test_related_licenses_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
        "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:\n{}Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.\n{}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution.\n"
    )
    names = "{}Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    gpl2, gpl3 = gnu.format("program", "General Public", "2"), gnu.format("program", "General Public", "3")
    docs = [
        (gpl2, ["GPL-2.0"]), (gpl3, ["GPL-3.0"]), (f"{gpl2}\n{gpl3}", ["GPL-2.0", "GPL-3.0"]),
        (gnu.format("library", "Lesser General Public", "2.1"), ["LGPL-2.1"]), (gnu.format("library", "Lesser General Public", "3"), ["LGPL-3.0"]),
        (gnu.format("program", "Affero General Public", "3"), ["AGPL-3.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        (bsd.format("1. ", "2. "), ["BSD-2-Clause"]), (bsd.format("* ", "* ") + names.format("* ", "the University"), ["BSD-3-Clause"]),
        (bsd.format("1. ", "2. ") + names.format("3. ", "the copyright holder"), ["BSD-3-Clause"]),
    ]
    found = defaultdict(list)
    for r in licenses.find_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(docs)], "doc_id long, text string")).collect():
        found[r.doc_id].append(r.license)
    assert {i: sorted(found[i]) for i in range(len(docs))} == {i: wanted for i, (_, wanted) in enumerate(docs)}
