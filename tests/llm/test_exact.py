"""Operators with exact results, against plain Python over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from invented import prose
from mercatus.llm import (decontamination, licenses, line_frequency, near_duplicates, packing, sharding,
                          substring_dedup)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def same(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_benchmark_passages(spark, docs, rows):
    long = rows[16][1]
    items = [("a", long[10:300]), ("b", "two words"), ("c", "one"), ("d", None), ("e", "..."), ("a", rows[5][1][:200]),
             ("f", "words that stand in no document at all or ever will be there")]
    got = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOW))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = WORD.findall((text or "").translate(LOW)), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        want.append((doc_id, len(words), len(hit), len(found),
                     hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    same(got, want)
    assert sum(w[-1] for w in want) > 3


def test_simhash_groups(docs, rows):
    prints = near_duplicates.fingerprints(docs)
    got = prints.join(near_duplicates.near_duplicate_groups(prints), "simhash").select("doc_id", "simhash", "component_id")
    marks = []
    for _, text, *_ in rows:
        words = SPACED.findall((text or "").translate(LOW))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in group}
    same(got.collect(), [(r[0], m - (1 << 64) if m >> 63 else m, least[g]) for r, m, g in zip(rows, marks, group)])
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)


def test_large_groups_of_near_fingerprints_stay_connected(spark):
    centre = 0x0123456789ABCDEF
    near = [centre ^ (1 << i) ^ (1 << j) for i in range(40) for j in range(i)]
    prints = spark.createDataFrame([(i, v) for i, v in enumerate([*near, centre ^ (0xFFFFF << 20)])],
                                   "doc_id long, simhash long")
    groups = near_duplicates.near_duplicate_groups(prints)
    assert sorted(r["count"] for r in groups.groupBy("component_id").count().collect()) == [1, len(near)]


def test_text_measures(docs, rows):
    want = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        often = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if often[tuple(words[i:i + 3])] > 1 for k in range(3)}
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(again), len(words) < 50 or 2 * len(again) > len(words)))
    got = line_frequency.judged(docs)
    same(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
         .collect(), want)


def test_documents_made_of_shared_lines_are_rejected(spark):
    shared = "\n".join(f"line {chr(97 + i) * 3} of the page frame with several more words in it" for i in range(8))
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"{shared}\n{own(i)}", "host") for i in range(25)]
    # copies of one text don't make its lines boilerplate
    rows += [(100 + i, " ".join(f"copied{chr(97 + k % 26)}{k}" for k in range(70)), "host") for i in range(25)]
    kept = {r.doc_id for r in line_frequency.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .where("kept").collect()}
    assert kept == set(range(100, 125))


def test_shared_lines_are_removed_from_documents(spark):
    def own(i, n):
        # words of letters alone, different in each text
        digest = hashlib.sha512(str(i).encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))
        return " ".join(digest[k:k + 4] for k in range(n))

    footer = "all pages of this host end with these words"
    rows = [(i, f"{own(i, 40)}\n\n{footer}\n{own(-i - 1, 40)}\n{footer}", None) for i in range(25)]
    # without the shared line too few words are left
    rows += [(100 + i, f"{own(100 + i, 38)}\n{footer}\n{footer}", None) for i in range(5)]
    docs = spark.createDataFrame([*rows, rows[0], (200, None, "other")], "doc_id long, text string, source string")
    got = line_frequency.judged(docs).select("doc_id", "remaining_text", "n_boilerplate_words", "base_failed", "kept")
    want = [(i, text.replace(f"\n{footer}", ""), 18, False, i < 100) for i, text, _ in [*rows, rows[0]]]
    same(got.collect(), [*want, (200, None, 0, True, False)])


def test_texts_that_fail_as_a_whole_are_not_kept(spark):
    """A footer that repeats within each text makes it fail, though the rest would pass."""
    own = lambda i: " ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}{'xyz'[i % 3] * (i + 1)}" for k in range(60))
    footer = "\n".join(["read the terms of use before you go on with this page"] * 8)
    docs = spark.createDataFrame([(i, f"{own(i)}\n{footer}", "host") for i in range(25)], "doc_id long, text string, source string")
    got = line_frequency.judged(docs).select("doc_id", "remaining_text", "base_failed", "kept")
    same(got.collect(), [(i, own(i), True, False) for i in range(25)])


def test_copies_of_a_text_do_not_hide_shared_lines(spark):
    texts = ["menu\none", "menu\ntwo", "three", *["copied"] * 10]
    docs = spark.createDataFrame([(i, text, "host") for i, text in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = line_frequency.boilerplate_lines(line_frequency.text_measures(docs), max_texts=1, max_share=0.4)
    same(found.collect(), [("=host", xxhash.xxh64_intdigest(b"menu", 42) - (1 << 64) * (
        xxhash.xxh64_intdigest(b"menu", 42) >> 63))])


def test_tables_of_numbers_are_not_shared_lines(spark):
    table = lambda i: "\n".join(f"{1000 * i + 7 * k} | {k}.{i} | {i * k + 3}" for k in range(20))
    rows = [(i, f"{table(i)}\nPage {i} of the report", "host") for i in range(25)]
    got = line_frequency.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    same(got.select("doc_id", "remaining_text", "kept").collect(), [(i, table(i), True) for i in range(25)])


def test_repeated_strings_are_removed(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    often = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if often[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append((doc_id, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)))
    got = substring_dedup.without_repeats(docs).select("doc_id", "n_bytes", F.size("spans"), "kept").collect()
    same([(*r[:3], bytes(r[3])) for r in got], want)


def test_repeated_strings_among_many_surroundings_of_one_passage(spark):
    # all texts share 190 bytes; some pairs share 8 or 30 more on one side or both
    passage = (prose(1, 60).replace("\n", " ") * 2)[:190]
    side = lambda i: hashlib.sha512(str(i).encode()).hexdigest() * 2
    texts = [side(i) + passage + side(-i - 1) for i in range(40)]
    texts += [side(100 + i) + side(i)[-a:] + passage + side(-i - 1)[:b] + side(200 + i)
              for i, (a, b) in enumerate([(8, 1), (1, 30), (5, 5), (4, 5), (30, 8), (9, 1), (1, 9), (7, 1)])]
    often = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in enumerate(texts):
        gone = {i + k for i in range(len(text) - 199) if often[text[i:i + 200]] > 1 for k in range(200)}
        want.append((doc_id, "".join(c for i, c in enumerate(text) if i not in gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for group_bytes in (1, 3000, substring_dedup.GROUP_BYTES):
        got = substring_dedup.without_repeats(docs, group_bytes=group_bytes).select("doc_id", "kept").collect()
        same([(r.doc_id, bytes(r.kept).decode()) for r in got], want)
    assert 8 <= sum(len(kept) < len(text) for (_, kept), text in zip(want, texts)) < len(texts)


def test_licence_phrases_and_notices(spark, docs):
    text = ("Some code. Licensed under the Apache License, Version 2.0! cc by CC-BY, the gnu General\nPublic License; "
            "all rights reserved")
    row = spark.createDataFrame([(1, text), (2, "apache version of the license"), (3, None)], "doc_id long, text string")
    found, notices = licenses.notices_in(row)
    got = {r.doc_id: r for r in found.collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (4, 10, 19)
    assert sorted(got[1].base_labels) == ["cc-by", "gpl", "reserved"] and got[3].n_words == 0
    assert [(r.label, r.start, r.score) for r in notices.collect()] == [("apache-2.0", 2, 1.0)]
    assert licenses.notices_in(docs)[0].count() == docs.count()


def test_licence_titles_are_found_at_the_start_of_a_text_too(spark):
    titles = ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "Apache License Version 2.0, January 2004",
              "License version 2.0 of something else"]
    texts = [*titles, *[f"These terms hold: {title}" for title in titles], *["licensed under the"] * 20]
    found, notices = licenses.notices_in(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    same(notices.join(found, "row").select("doc_id", "label", "start", "score").collect(),
         [(0, "gpl-3.0", -3, 6 / 9), (1, "apache-2.0", -3, 5 / 8), (3, "gpl-3.0", 0, 6 / 9), (4, "apache-2.0", 0, 5 / 8)])


def test_licences_of_one_family_are_told_apart(spark):
    header = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
              "option) any later version.")
    texts = {"gpl-2.0": ["Licensed under the GNU General Public License, version 2", header.format("General", 2)],
             "gpl-3.0": [header.format("General", 3)], "agpl-3.0": [header.format("Affero General", 3)],
             "lgpl-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1", header.format("Lesser General", 2.1),
                          "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
             "lgpl-3.0": ["licensed under the GNU Lesser General Public License version 3", header.format("Lesser General", 3)],
             "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
             None: ["under the terms of the General Public License", "a version 3 of the license"]}
    rows = [(i, text, label) for i, (label, text) in enumerate((name, t) for name, many in texts.items() for t in many)]
    found, notices = licenses.notices_in(spark.createDataFrame(rows, "doc_id long, text string, label string"))
    got = notices.join(found, "row").select("doc_id", "label").distinct().collect()
    same(got, [(i, label) for i, _, label in rows if label])


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    want = Counter((r[0], tuple([*encode(r[1] or "", add_special_tokens=False).ids, 0])) for r in rows)
    pieces = packing.pack_documents(docs, with_ids=True).collect()
    places = {}
    for p in pieces:
        assert zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p.ids)) == p.ids_crc32 and len(p.ids) == p.length
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in places.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.CAPACITY
    single = Counter((p.doc_id, tuple(p.ids)) for p in pieces if p.piece == 0 and p.doc_id not in (3, 28, 29))
    assert all(want[k] == n for k, n in single.items())
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    assert len(places) <= -(-sum(p.length for p in pieces) // packing.CAPACITY) + 1


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer

    text = "a" + " \n" * 600_000 + "b"
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    got = packing.pack_documents(docs, with_ids=True).where("doc_id = 1").orderBy("piece").collect()
    assert [i for p in got for i in p.ids] == [*encode(text, add_special_tokens=False).ids, 0]


def test_zero_bytes_are_part_of_words(spark):
    text = "one\0two three \0 four five six"
    words = text.split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    mark = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    got = near_duplicates.fingerprints(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().simhash
    assert got % (1 << 64) == mark


def test_shards(docs):
    got = sharding.shuffled(docs, bucket_bytes=500).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    grown = docs.select(sharding.shard_of("doc_id", 16).alias("a"), sharding.shard_of("doc_id", 17).alias("b"))
    assert grown.where("a != b AND b != 16").count() == 0


def test_shards_do_not_depend_on_the_number_of_partitions(spark, docs):
    places = []
    for n in (3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        got = sharding.shuffled(docs, shards=3, bucket_bytes=2000).collect()
        places.append(sorted((r.shard, r.slot, str(r.doc_id), str(r.text)) for r in got))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert places[0] == places[1]


def test_files_of_a_shard_hold_its_slots_in_order(spark, docs, tmp_path):
    sharding.write_shards(sharding.shuffled(docs, shards=2, bucket_bytes=2000), str(tmp_path / "shards"))
    for folder in (tmp_path / "shards").glob("shard=*"):
        slots = [r.slot for file in sorted(folder.glob("*.parquet")) for r in spark.read.parquet(str(file)).collect()]
        assert slots == list(range(len(slots)))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (decontamination.benchmark_hits(none, items), near_duplicates.one_of_each_group(none),
                   line_frequency.judged(none), substring_dedup.without_repeats(none), packing.pack_documents(none),
                   sharding.shuffled(none), licenses.notices_in(none)[0]):
        assert result.count() == 0
