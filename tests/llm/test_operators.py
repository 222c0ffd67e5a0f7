"""Text operators against brute force and exact round trips, on small rows with odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from loanlens.llm import decontaminate, fm_index, licences, packing, personal, quality, simhash, suffixes, winnowing

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a"), (904, "naïve 東京 😀"), (905, "same text here"), (906, "same text here")]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_packing_round_trip(documents, prose):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rows = [*ODD, (1, prose(1, 900)), (2, prose(2, 5)), (3, "one<|endoftext|>two"), (4, prose(4, 300))]
    pieces = packing.pack(documents(*rows), folder, length=64).collect()
    exact = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        assert own[0].start == 0 and sum(p.length for p in own) == own[0].doc_tokens == len(ids)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(filled[s] == 64 for s in range(len(filled) - 1))


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.2])
def test_edited_benchmark_items_are_found(spark, documents, prose, rate):
    items = [(i, prose(500 + i, 30)) for i in range(20)]
    docs = [*ODD, (100, prose(100, 400))]
    for i, text in items:
        words = text.split()
        for k in range(int(30 * rate)):
            words[(k * 7 + i) % 30] = "changed"
        docs.append((i, f"{prose(i, 50)}. {' '.join(words).upper()}! {prose(i + 50, 20)}"))
    table = spark.createDataFrame([*items, (77, None), (78, ""), (79, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(*docs), table).collect()}
    assert found <= {(i, i) for i, _ in items}
    assert len(found) == 20
    kept = decontaminate.drop_contaminated(documents(*docs), table)
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in found}


@pytest.mark.parametrize("size", [8, 10, 12, 15, 20])
def test_short_items_with_evenly_spread_edits_are_found(spark, documents, prose, size):
    items = [(i, prose(700 + i, size)) for i in range(40)]
    docs = []
    for i, text in items:
        words = text.split()
        for k in range(size // 5):
            words[(k * 5 + i) % size] = "changed"
        docs.append((i, f"{prose(i, 30)} {' '.join(words)} {prose(i + 50, 20)}"))
    found = decontaminate.find_leaks(documents(*docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_recall_of_edited_items(prose):
    """Of items with a fifth of their words replaced, dropped or added, 99 % are candidates, and most of any length."""
    draw, every = random.Random(1), 0
    for size in (8, 10, 12, 15, 20, 30, 50):
        items = [(i, prose(1000 * size + i, size)) for i in range(100)]
        index, met = decontaminate.Index.of(items, 0.8), 0
        for i, text in items:
            words = text.split()
            for k in range(size // 5):
                at = draw.randrange(len(words))
                words[at : at + draw.choice([0, 1, 1])] = draw.choice([[], ["changed"], ["changed"]])
            hashes = decontaminate.word_hashes(decontaminate.words_of(f"{prose(i, 30)} {' '.join(words)} {prose(i + 50, 20)}"))
            met += i in index.candidates(hashes, np.array([len(hashes)]))[:, 1]
        assert met >= 95, size
        every += met
    assert every >= 693


def test_common_words_are_no_leak(spark, documents, prose):
    items = spark.createDataFrame([(1, "Yes"), (2, "The answer"), (3, prose(7, 12))], "item_id long, text string")
    docs = documents((1, f"Yes. {prose(1)}"), (2, f"{prose(2)} the answer {prose(3)}"), (3, f"{prose(4)} {prose(7, 12)}"), (4, None))
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [1, 2, 4]
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()) == [(1, 1), (2, 2), (3, 3)]


def test_stages_keep_any_column(spark, prose):
    names = ["doc_id", "text", "_id", "_text", "_terms", "row", "key", "meta.url", "n_chars"]
    # A made-up address for the test.
    rows = [(i, f"{prose(i)} zed@host.example.org", "a", "b", "c", "d", "e", "f", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{c}` {'long' if c in ('doc_id', 'n_chars') else 'string'}" for c in names))
    items = spark.createDataFrame([(1, prose(2))], "item_id long, text string")
    for kept, count in ((personal.redact(docs), 3), (simhash.keep_one_of_each(docs), 3), (decontaminate.drop_contaminated(docs, items), 2)):
        assert kept.columns == names
        assert [tuple(r)[2:8] for r in kept.collect()] == [tuple("abcdef")] * count


def test_many_matches_in_one_text(documents):
    """Made-up addresses; the time grows with their number, not with its square."""
    text = "é " + " ".join(f"u{i}@host.example.org, 10.0.0.1" for i in range(20_000))
    rows = documents((1, text))
    found = personal.find_personal_data(rows).select("text", "spans").first()
    assert len(found.spans) == 40_000
    assert [found.text[s.start : s.stop] for s in found.spans[-2:]] == ["u19999@host.example.org", "10.0.0.1"]
    assert personal.redact(rows).first().text == "é " + " ".join(["[EMAIL], [IP]"] * 20_000)


def test_short_and_unspaced_items_are_found(spark, documents, prose):
    items = [(1, "Who wrote the stone bridge?"), (2, "日本で一番高い山は何ですか。"), (3, "ประเทศไทยมีกี่จังหวัด")]
    docs = [
        (1, f"{prose(1)} who wrote the stone bridge {prose(2)}"), (2, "問題：日本で一番高い山は何ですか？答えは富士山です。"),
        (3, f"ถาม ประเทศไทยมีกี่จังหวัด {prose(3)}"), (4, f"{prose(1)} who wrote the wooden bridge {prose(2)}"), (5, "日本の山"),
    ]
    found = decontaminate.find_leaks(documents(*docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]


def test_an_item_cut_off_at_the_start_of_a_document_is_found(spark, documents, prose):
    item = prose(800, 50)
    rows = [(1, prose(1)), (2, f"{' '.join(item.split()[9:])} {prose(2)}"), (3, prose(3))]
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_leaks(documents(*rows).coalesce(1).orderBy("doc_id").coalesce(1), table).collect()
    assert [(r.doc_id, r.edits) for r in found] == [(2, 9)]


def test_licences_are_told_apart(documents, prose):
    rows = [
        (1, f"{prose(1)}\nThis work is licensed under the GNU General Public License, version 3.\n{prose(2)}"),
        (2, licences.TEMPLATES[2][1].upper()), (3, prose(3, 500)), *ODD,
    ]
    found = [(r.doc_id, r.licence, r.similarity) for r in licences.find_licences(documents(*rows)).collect()]
    assert sorted(found) == [(1, "GPL-3.0", 1.0), (2, "MIT", 1.0)]


def test_close_licences_are_told_apart(documents, prose):
    gnu = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by " \
          "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    preface = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following " \
              "conditions are met:"
    two = preface + " 1. Redistributions of source code must retain the copyright notice, this list of conditions and the following " \
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following " \
        "disclaimer in the documentation and/or other materials provided with the distribution."
    three = two + " 3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products " \
        "derived from this software without specific prior written permission."
    texts = {
        "LGPL-2.1": "This library " + gnu.format("Lesser", "2.1"), "AGPL-3.0": "This program " + gnu.format("Affero", "3"),
        "GPL-2.0": "This program " + gnu.format("", "2"), "BSD-2-Clause": two, "BSD-3-Clause": three,
        "EPL-2.0": "Licensed under the Eclipse Public License, Version 2.0.", "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    }
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    rows = [(i, f"{prose(i)}\n{text}\n{end}\n{prose(i + 50)}") for i, text in enumerate(texts.values())]
    found = licences.find_licences(documents(*rows)).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(texts))


def without_repeats(rows, window, keep_first):
    """Brute force: what is left of each sequence, and how much went."""
    seen, first = {}, {}
    for i, x in sorted(rows):
        for a in range(len(x) - window + 1):
            seen[x[a : a + window]] = seen.get(x[a : a + window], 0) + 1
            first.setdefault(x[a : a + window], (i, a))
    left = {}
    for i, x in rows:
        gone = set()
        for a in range(len(x) - window + 1):
            key = x[a : a + window]
            if seen[key] > 1 and not (keep_first and first[key] == (i, a)):
                gone.update(range(a, a + window))
        left[i] = [s for k, s in enumerate(x) if k not in gone]
    return left


def passages(prose):
    shared = prose(7, 30)
    return [
        *ODD, (1, f"{prose(1, 40)} {shared} {prose(2, 9)}"), (2, f"{shared} {prose(3, 30)} {shared}"), (3, prose(4, 80)), (4, prose(4, 80)),
        (5, prose(4, 80).replace("er ", "est ", 2)), (6, "tick " * 60), (7, f"{prose(5, 3)} {shared[5:-9]}"),
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes_match_brute_force(documents, prose, keep_first):
    rows = passages(prose)
    want = without_repeats([(i, (t or "").encode()) for i, t in rows], 50, keep_first)
    got = by_id(suffixes.drop_repeats(documents(*rows), 50, keep_first))
    assert {i: bytes(r.kept) for i, r in got.items()} == {i: bytes(x) for i, x in want.items()}
    assert all(r.n_bytes == r.n_removed + len(r.kept) for r in got.values())


def test_repeated_words_match_brute_force(documents, prose, monkeypatch):
    rows = passages(prose)
    want = without_repeats([(i, tuple((t or "").encode().split())) for i, t in rows], 12, False)
    want = {i: b" ".join(x).decode() for i, x in want.items()}
    assert {i: r.kept for i, r in by_id(fm_index.drop_repeats(documents(*rows), 12)).items()} == want
    # The way for anchors too frequent for one shard gives the same.
    whole = fm_index.repeated_spans
    monkeypatch.setattr(fm_index, "repeated_spans", lambda *a: whole(*a, runs_per_shard=1))
    assert {i: r.kept for i, r in by_id(fm_index.drop_repeats(documents(*rows), 12)).items()} == want


def test_longest_previous_factor():
    text = np.frombuffer(b"abracadabra", np.uint8).astype(np.int64)
    order, ranks = suffixes.suffix_array(text, len(text))
    assert suffixes.longest_previous_factor(order, ranks).tolist() == [0, 0, 0, 1, 0, 1, 0, 4, 3, 2, 1]


def test_winnowing_guarantee(documents, prose):
    shared = prose(9, winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(1, f"{prose(1, 40)} {shared} {prose(2, 30)}"), (2, f"{shared} {prose(3, 50)}"), (3, prose(4, 50)), *ODD]
    got = by_id(winnowing.compare_with_edits(documents(*rows)))
    assert set(got[1].fingerprint.split()) & set(got[2].fingerprint.split())
    assert not set(got[1].fingerprint.split()) & set(got[3].fingerprint.split())
    assert got[905].fingerprint == got[906].fingerprint and got[906].near_next == 1
    texts = {i: t or "" for i, t in rows}
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, [*order[1:], order[0]], strict=True):
        third = len(texts[doc]) // 3
        edited = texts[doc][: len(texts[doc]) - third] + texts[after][:third]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("limit", [1, 20_000])
def test_simhash_groups_match_brute_force(documents, prose, limit):
    rows = [*ODD, *((i, prose(i // 6, 120).replace("er ", "est ", i % 6)) for i in range(60))]
    got = by_id(simhash.near_duplicates(documents(*rows), bucket_limit=limit))
    prints = {i: simhash.simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in got.items()} == group


def test_one_row_of_each_group_stays(spark, documents, prose):
    rows = [(None, prose(1)), (None, prose(2)), (3, prose(2)), (4, prose(4)), (4, prose(4)), (4, prose(5)), (None, prose(6)), (None, prose(6))]
    docs = documents(*rows)
    kept = simhash.keep_one_of_each(docs)
    want = [(None, prose(1)), (3, prose(2)), (4, prose(4)), (4, prose(5)), (None, prose(6))]
    assert sorted((r.doc_id, r.text) for r in kept.fillna(-1).collect()) == sorted((i or -1, t) for i, t in want)
    assert kept.columns == docs.columns
    # A leak is dropped and its neighbours stay, although none has an id.
    items = spark.createDataFrame([(1, prose(6))], "item_id long, text string")
    clean = decontaminate.drop_contaminated(kept, items)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in want[:-1])


def test_personal_data_matches_plain_patterns(documents, prose):
    # Made-up addresses and numbers for the test.
    text = "anna.b@mail.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 and 4111111111111112, call +1 202 555-0123 or +1 2"
    rows = [*ODD, (1, f"naïve 😀 {prose(1)} {text}"), (2, "1 " * 9000)]
    found = personal.find_personal_data(documents(*rows)).collect()
    got = {r.doc_id: [(r.text[s.start : s.stop], personal.KINDS[s.rank]) for s in r.spans] for r in found}
    assert got[1] == [
        ("anna.b@mail.example.org", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 202 555-0123", "phone"),
    ]
    assert not any(found for doc, found in got.items() if doc != 1)


def test_words_that_give_an_address_away_are_removed(documents, prose):
    # A made-up name that always stands beside the same made-up address.
    rows = [(i, f"{prose(i, 20)} quillfeather zed@host.example.org {prose(i + 70, 20)}") for i in range(8)]
    rows += [(50, f"Later Quillfeather left. {prose(50)}"), *((i, prose(i)) for i in range(100, 200)), *ODD]
    docs = documents(*rows)
    clean = by_id(personal.redact(docs))
    assert clean[50].text.startswith("Later [TERM] left.")
    assert "[EMAIL]" in clean[3].text and "zed@" not in clean[3].text
    assert all(clean[i].text == t for i, t in rows if i >= 100)
    assert personal.redact(docs).columns == docs.columns


def test_copies_do_not_hide_a_name(documents, prose):
    # A made-up name and address in a page copied 300 times and in five more texts.
    rows = [(1000 + i, f"{prose(9, 20)} marrowby ann@host.example.org {prose(10, 20)}") for i in range(300)]
    rows += [(10 + i, f"{prose(i + 20, 20)} marrowby ann@host.example.org {prose(i + 90, 20)}") for i in range(5)]
    rows += [(i, prose(i)) for i in range(100, 400)]
    assert not any("marrowby" in r.text for r in personal.redact(documents(*rows)).collect())


def test_names_beside_rarely_met_addresses_are_removed(documents, prose):
    # A made-up name that stands beside the same made-up address in two texts.
    rows = [(i, f"{prose(i, 20)} quillfeather zed@host.example.org {prose(i + 70, 20)}") for i in range(2)]
    rows += [(i, prose(i)) for i in range(100, 400)]
    clean = by_id(personal.redact(documents(*rows)))
    assert not any("quillfeather" in r.text for r in clean.values())
    assert all(clean[i].text == text for i, text in rows[2:])


def test_quality_rules_hold_on_unseen_texts(spark, documents, prose):
    def text(i):
        return prose(i) if i % 2 else re.sub(" ", "### ", prose(i))

    measured = quality.with_statistics(documents(*((i, text(i)) for i in range(400)), *ODD))
    labelled = measured.where("doc_id < 200").selectExpr("*", "int(doc_id % 2) AS label")
    scores = by_id(measured.withColumn("score", quality.train_rules(labelled).score()))
    assert all((scores[i].score > 0.5) == bool(i % 2) for i in range(200, 400))
    assert all(0 <= r.score <= 1 for r in scores.values())
    alone = measured.withColumn("score", quality.train_rules(labelled.where("label = 5")).score())
    assert {r.score for r in alone.collect()} == {0.5}


def test_empty_tables(spark, documents):
    none = documents((1, "x")).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    jobs = [
        packing.pack(none, os.environ["TOKENIZER_DIR"]), decontaminate.find_leaks(none, items), licences.find_licences(none),
        suffixes.drop_repeats(none), fm_index.drop_repeats(none), winnowing.compare_with_edits(none), simhash.near_duplicates(none),
        personal.find_personal_data(none), personal.redact(none),
    ]
    assert [j.count() for j in jobs] == [0] * len(jobs)
