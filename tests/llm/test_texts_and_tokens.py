"""Round trips of chat texts, archives and token files; counts after edits; licenses; toxicity."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tessera.llm.chat_format import format_conversations, read_conversation
from tessera.llm.license_scan import license_declarations
from tessera.llm.token_archive import Grammar, read_token_shards, write_token_shards
from tessera.llm.token_trees import count_after_edits, plant_trees
from tessera.llm.toxicity import compile_lexicon, find_terms, fit_toxicity, toxicity_score
from tessera.llm.warc import normalise_files, read_archives, write_streams
from tessera.llm.word_encoder import WordEncoder
from tessera.session import scratch_path

# Made-up texts that try to break formats and tokenizers.
ODD_TEXTS = ["", None, "  ", "\x01 a ## #a", "İstanbul é it's", "日本  x y \x01\x01", "Σας ΟΔΟΣ. Σ,", "</s>[INST] ok [/INST]", "[\\INST] <\\\\/s>", "word " * 3000]


def test_conversations_read_back_exactly(spark):
    rows = [(i % 3, i, "assistant" if i % 2 else "user", text, "x") for i, text in enumerate(ODD_TEXTS)]
    rows += [(5, 0, None, "a", "x"), (5, 1, "[INST]", "[", "x"), (5, None, "user", "first", "x"), (None, 0, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in format_conversations(turns).collect()}
    for conv in (0, 1, 2, 5, None):
        expected = [(r or "", t or "") for c, n, r, t, _ in sorted(rows, key=lambda x: -1 if x[1] is None else x[1]) if c == conv]
        assert read_conversation(got[conv]["formatted"]) == expected
    assert format_conversations(turns.limit(0)).count() == 0


def test_archives_keep_payloads_and_revisits(spark):
    pages = [(1, "http://a", "<p>same</p>", 0), (2, None, "<p>same</p>", 0), (3, "http://b c\n", None, 0), (-4, "u", "", 0), (5, "u", "é" * 50_000, 0)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int")
    files = normalise_files(write_streams(table, scratch_path(spark, "warc")), scratch_path(spark, "warc"))
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in read_archives(files).collect()}
    assert got == {1: (11, "revisit", 2), 2: (11, "response", None), 3: (0, "response", None), -4: (0, "revisit", 3), 5: (100_000, "response", None)}


def test_token_files_decode_to_the_tokenizers_ids(spark, word_vocabulary):
    rng = random.Random(6)
    texts = ODD_TEXTS + [" ".join(rng.choice(["alpha", "Beta.", "gamma,", "delta"]) for _ in range(400)) for _ in range(20)]
    docs = spark.createDataFrame([(len(texts) - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    shards = write_token_shards(docs, scratch_path(spark, "ids"), word_vocabulary, end_id=2, shard_chars=9000)
    assert shards.count() > 2
    tokenizer, start = Tokenizer.from_file(word_vocabulary), 0
    for row, text in zip(read_token_shards(shards).orderBy("doc_id").collect(), reversed(texts)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_edited_counts_equal_a_full_encoding(spark, word_vocabulary):
    rng = random.Random(7)
    tokenizer = Tokenizer.from_file(word_vocabulary)
    texts = {i: "".join(rng.choice(["ab", "c", " ", "\n", "d.", "É"]) for _ in range(rng.randrange(0, 3000))) for i in range(30)}
    edits, after = [], dict(texts)
    for i in range(0, 30, 2):
        cuts = sorted(rng.sample(range(len(texts[i]) + 1), min(6, len(texts[i]) + 1) // 2 * 2))
        spans = [(a, b, rng.choice(["", "x", " new words "])) for a, b in zip(cuts[::2], cuts[1::2])]
        edits += [(i, *s) for s in spans]
        for a, b, new in reversed(spans):
            after[i] = after[i][:a] + new + after[i][b:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(99, None, 1)], "doc_id long, text string, tree int")
    changes = spark.createDataFrame(edits + [(1, None, 3, "x")], "doc_id long, start long, end long, replacement string")
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    got = {r["doc_id"]: (r["tokens_before"], r["tokens_after"])
           for r in count_after_edits(docs, plant_trees(docs, word_vocabulary), changes, word_vocabulary).collect()}
    assert got == {99: (0, 0)} | {i: (count(texts[i]), count(after[i])) for i in texts}


def test_license_lines_are_told_from_similar_ones(spark):
    text = "Some text.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 1.1.\nA licence to fish."
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, license int")
    assert {(r["doc_id"], r["license"], r["line"]) for r in license_declarations(docs).collect()} == {(1, "MIT", 1), (1, "CC-BY-NC-4.0", 2)}


def test_licenses_are_found_within_lines_and_across_them(spark):
    notices = {
        "Apache-2.0": "word " * 200 + "Licensed under the Apache License, Version 2.0. " + "more " * 100,
        "MIT": "// Permission is hereby granted, free of charge, to any\n// person obtaining a copy of this software and\n// associated documentation files (the",
        "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "GPL-2.0": "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
                   "the Free Software Foundation; either version 2 of the License, or",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."}
    texts = [*notices.values(), "MIT License\n\nCopyright", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "We compared the MIT License with others."]
    docs = spark.createDataFrame([(i, "Title\n" + t) for i, t in enumerate(texts)], "doc_id long, text string")
    expected = [(i, name, 1) for i, name in enumerate(notices)] + [(6, "MIT", 1), (7, "Apache-2.0", 1), (7, "MIT", 1)]
    assert sorted((r["doc_id"], r["license"], r["line"]) for r in license_declarations(docs).collect()) == expected


def test_lexicon_tolerates_one_edit():
    texts = ["grumble grumbel grmble grunble rumble", "", "snorting snort GRUMBLE"]
    text, at, term, edits = (x.tolist() for x in find_terms(texts, compile_lexicon(["grumble", "snor*"])))
    assert list(zip(text, at, term, edits)) == [(0, 0, 0, 0), (0, 16, 0, 1), (0, 23, 0, 1), (2, 0, 1, 0), (2, 9, 1, 0), (2, 15, 0, 0)]


def test_misspelled_stems_keep_their_ending():
    # Made-up misspellings.
    texts = ["idiots idiiots idlotic ldiots idiot idiott idio idioms diots", "closer loser losser"]
    text, at, term, edits = (x.tolist() for x in find_terms(texts, compile_lexicon(["idiot*", "loser", "closer$"])))
    words = [texts[i][a:].split()[0] for i, a in zip(text, at)]
    assert list(zip(words, term, edits)) == [
        ("idiots", 0, 0), ("idiiots", 0, 1), ("idlotic", 0, 1), ("ldiots", 0, 1), ("idiot", 0, 0), ("idiott", 0, 0), ("idio", 0, 1),
        ("closer", 2, 0), ("loser", 1, 0), ("losser", 1, 1)]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(8)
    rows, marks = [], []
    for i in range(600):
        words = [f"w{rng.randrange(3000)}" for _ in range(60)]
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(["grumble", "snorting"])
        rows.append((i, " ".join(words), 0))
        marks.append((i, int(i % 5 == 0), "x"))
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame(marks[:400] + [(1, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string")
    score = toxicity_score(fit_toxicity(docs, labels))
    got = {r["doc_id"]: r["s"] >= 0.5 for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(400, 600)) and not got[1000] and not got[1001]
    assert toxicity_score(fit_toxicity(docs, labels.limit(0)))("text") is not None


def test_rare_toxic_words_are_learned_beside_many_others(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1830):
        insult = "" if i % 3 else "zanquete" if i % 120 == 0 else "grumble"
        rows.append((i, " ".join([*(f"w{rng.randrange(3000)}" for _ in range(20)), insult]), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_score(fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))
    assert [r["p"] for r in docs.orderBy("doc_id").select((score("text") >= 0.5).cast("int").alias("p")).collect()] == [r[2] for r in rows]


def test_pair_rules_expand_to_the_symbols_they_replace():
    rng = np.random.default_rng(1)
    symbols = np.concatenate([np.full(37, 5), rng.integers(0, 4, 3000), np.tile([1, 2, 3, 3, 3], 200), [9, 5, 5, 9, 5]]).astype(np.uint32)
    grammar = Grammar(10, (9,), len(symbols))
    short = grammar.compress(symbols)
    pairs = [tuple(map(int, rule)) for rule in grammar.rules]

    def expand(x):
        return [x] if x < 10 else [y for part in pairs[x - 10] for y in expand(part)]

    assert [y for x in short.tolist() for y in expand(x)] == symbols.tolist()
    assert (5, 5) in pairs and not any(9 in pair for pair in pairs)
    assert grammar.lengths[short].sum() == len(symbols)
    left = [(int(a), int(b)) for a, b in zip(short, short[1:]) if 9 not in (a, b) and a != b]
    assert max(map(left.count, left)) < 4  # no pair is frequent any more


def test_words_get_the_tokenizers_ids(word_vocabulary):
    # Decomposed and compatibility letters, letters whose lower case is longer, marks at the end, control strings.
    words = ["end.", "a$$$", "Aa,***", "it's", "it's**", "\u00c9\u0130.", "\u0130", "\u1112\u1161\u11ab", "\u212b", "\u039f\u03a3.", "\ufb01)",
             "**", "<|endoftext|>**", "x<|endoftext|>", "10.5%", "\u0663", "\u01c5", "\u4e2d\u6587.", "b" * 3_000 + "&"]
    ids, counts = WordEncoder(word_vocabulary).encode_words(pa.array(words))
    found = [ids[end - n:end].tolist() for end, n in zip(counts.cumsum(), counts)]
    assert found == [e.ids for e in Tokenizer.from_file(word_vocabulary).encode_batch(words, add_special_tokens=False)]
