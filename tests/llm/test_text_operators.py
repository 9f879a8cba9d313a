"""Corpus operators on small made-up texts, against plain versions of what they compute."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from pricelens.llm import passages
from pricelens.llm.language import fit_language_model, identify_language
from pricelens.llm.packing import pack_documents, packing_plan
from pricelens.llm.quality import WordSlots, fit_grade_model, grade_documents, text_slots
from pricelens.llm.sentencepieces import decode_pieces, encode_and_decode, encode_pieces
from pricelens.llm.simhash import fingerprint, near_duplicates
from pricelens.llm.suffixes import repeated_starts
from pricelens.llm.url_filter import filter_urls, fit_url_model
from pricelens.llm.warc import audit_replicas, warc_records

DOCS = "doc_id long, text string"
# Made up for the tests: nulls, blanks, marks, odd white space, a repeated row and one long text.
ODD = [(1, None), (2, ""), (3, "  \n "), (4, "!!! ?"), (5, "Été, \x1c it's  a test."), (6, "x " * 30_000), (7, "same"),
       (7, "same"), (None, "no id")]


def texts(count, seed=5):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé ") for _ in range(r.randrange(2, 9))) for _ in range(50)]
    parts = [" ".join(r.choice(words) for _ in range(12)) for _ in range(6)] + ["x" * 40, "ab " * 30]
    return [(i, "".join(r.choice(parts) if r.random() < 0.4 else r.choice(words) for _ in range(r.randrange(12))))
            for i in range(count)]


def without_repeats(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted((i, (t or "").encode()) for i, t in rows):
        gone = bytearray(len(text))
        for start in range(len(text) - length + 1):
            string = text[start:start + length]
            if string in seen:
                gone[start:start + length] = b"\1" * length
            seen.add(string)
        kept = bytes(c for c, x in zip(text, gone, strict=True) if not x)
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone, strict=False))
        out[doc_id] = len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()
    return out


@pytest.mark.parametrize("length", [1, 3, 8])
def test_suffix_index_finds_every_repeated_string(length):
    r = random.Random(length)
    for _ in range(60):
        strings = [bytes(r.choice(b"ab\0") for _ in range(r.randrange(40))) for _ in range(r.randrange(1, 6))]
        text, start, count = repeated_starts(strings, length)
        found = {(t, s + i) for t, s, n in zip(text, start, count, strict=True) for i in range(n)}
        seen, wanted = set(), set()
        for t, string in enumerate(strings):
            for s in range(len(string) - length + 1):
                if string[s:s + length] in seen:
                    wanted.add((t, s))
                seen.add(string[s:s + length])
        assert found == wanted


@pytest.mark.parametrize("frequent", [2000, 3])
def test_repeated_passages_go_to_the_byte(spark, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    rows = texts(200) + [(200 + i, t) for i, t in texts(40)] + [(300, None), (301, "")]
    found = passages.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(4), 20).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == without_repeats(rows, 20)


def test_repeated_passages_keep_odd_rows(spark):
    found = passages.remove_repeats(spark.createDataFrame(ODD, DOCS), 100).collect()
    # All of the periodic text repeats but the first letter and the space after it.
    assert sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in found) == sorted(
        (i or 0, 2 if i == 6 else len((t or "").encode())) for i, t in ODD)
    assert passages.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = ODD + [(10 + i, t) for i, t in texts(80)]
    found = pack_documents(spark.createDataFrame(rows, DOCS), path, 64).collect()
    ids = {}
    for r in sorted(found, key=lambda r: (r.doc_id or 0, r.start)):
        assert len(r.token_ids) == 4 * r.length and r.length <= 64
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    for doc_id, text in rows:
        if doc_id != 7:
            assert ids[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_packing_plan_fills_sequences():
    plan = packing_plan({7: 10, 3: 10, 5: 4}, 10)
    assert sum(times for times, _ in plan) == 12


def test_simhash_groups_match_all_pairs(spark):
    rows = texts(150) + [(400 + i, t + " end") for i, t in texts(60)] + [(900 + i, t) for i, t in ODD[:6]]
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" for r in found)


def test_language_of_unseen_texts(spark):
    words = {"aa": "wona tari melu soka bine", "bb": "krzt schlo fjord gnax pfiff"}
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(words[lang].split(), k=8)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = fit_language_model(spark.createDataFrame(rows[:80], DOCS + ", lang string"))
    found = identify_language(spark.createDataFrame(rows[80:], DOCS + ", lang string"), model).collect()
    assert all(x.lang_pred == rows[x.doc_id][2] and 0 <= x.score <= 1 for x in found)
    odd = {x.doc_id: x.lang_pred for x in identify_language(spark.createDataFrame(ODD, DOCS), model).collect()}
    assert [odd[i] for i in (1, 2, 3, 4)] == ["und"] * 4
    empty = fit_language_model(spark.createDataFrame([], DOCS + ", lang string"))
    assert identify_language(spark.createDataFrame(ODD, DOCS), empty).where("lang_pred = 'und'").count() == len(ODD)


def test_grades_order_unseen_texts(spark):
    words = [["vile", "rude"], ["dull", "flat"], ["clear", "sound"]]
    r = random.Random(4)
    rows = [(i, " ".join(r.choices(words[i % 3] + ["the", "of", "and"], k=12)), i % 3) for i in range(400)]
    model = fit_grade_model(spark.createDataFrame(rows[:300], DOCS + ", grade int"))
    found = grade_documents(spark.createDataFrame(rows[300:], DOCS + ", grade int"), model, wanted_grade=2).collect()
    assert np.mean([x.selected == (x.doc_id % 3 == 2) for x in found]) > 0.9
    assert grade_documents(spark.createDataFrame(ODD, DOCS), model).count() == len(ODD)


def test_features_do_not_depend_on_texts_read_before():
    slots = WordSlots()
    text = "clear and sound words that many other documents use"
    alone = text_slots(text, slots).tolist()
    # Enough made-up words that most hash slots are shared.
    text_slots(" ".join(f"{i:x}" for i in range(400_000)), slots)
    assert text_slots(text, slots).tolist() == alone


def test_urls_by_rule_and_by_model(spark):
    rows = [("http://good.org/news/story", True), ("http://bad.biz/xxx999", False)] * 40 + [(None, None)]
    model = fit_url_model(spark.createDataFrame(rows, "url string, accepted boolean"))
    rules = {"net/": False, "example.net/en/": True}
    urls = [None, "", "x.net/", "ftp://A.Example.NET/en/a?b", "http://example.net/fr", "http://fine.org/news/tale",
            "http://worse.biz/xxx123"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, rules, model).collect()}
    assert [found[i].rule for i in range(7)] == [None, None, None, "example.net/en/", "net/", None, None]
    assert [found[i].verdict for i in (3, 4, 5, 6)] == ["allow", "block", "allow", "block"]
    assert (found[3].host, found[3].path, found[2].host) == ("a.example.net", "/en/a", "")


def test_sentencepiece_ids_match_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t) for i, t in ODD if i != 7] + [(10 + i, t) for i, t in texts(40)]
    encoded = encode_pieces(spark.createDataFrame(rows, DOCS), model)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert all(list(ids[i] or []) == library.encode(t or "") for i, t in rows)
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()}
    assert all((decoded[i] or "") == library.decode(library.encode(t or "")) for i, t in rows)
    both = {r.doc_id: r for r in encode_and_decode(spark.createDataFrame(rows, DOCS), model).collect()}
    assert {i: r.token_ids for i, r in both.items()} == ids and {i: r.text for i, r in both.items()} == decoded


def test_fixity_audit_names_damaged_records(spark):
    record = b"WARC/1.1\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    assert [at for at, _ in warc_records(record * 3)] == [0, len(record), 2 * len(record)]
    rows = [(f"f{i % 3}", 5000 * i, f"record {i}".encode()) for i in range(300)]
    # Damage made up for the test: one record changed, one lost, one added.
    other = [(f, o, b"changed" if o == 250_000 else r) for f, o, r in rows if o != 500_000] + [("f9", 0, b"new")]
    schema = "warc_file string, offset long, record binary"
    found = audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert {(r.offset, r.status) for r in found} == {(250_000, "altered"), (500_000, "missing"), (0, "extra")}
    assert audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(rows, schema)).count() == 0


def test_url_scores_rest_on_exact_counts(spark):
    r = random.Random(6)
    # Made-up URLs with far more contexts than a small table holds.
    rows = [("".join(r.choices("abcdefghijklmnop/.", k=30)), i % 2 == 0) for i in range(6000)]
    urls = spark.createDataFrame(rows, "url string, accepted boolean")
    seen = Counter()
    for url, side in urls.where("pmod(xxhash64(url), 10) != 0").collect():
        for i in range(len(url)):
            for n in range(min(i, 5) + 1):
                seen.update([(side, url[i - n:i]), (side, url[i - n:i], url[i])])

    def score(url):
        gain = 0
        for i in range(len(url)):
            chance = {True: 1 / 256, False: 1 / 256}
            for n in range(min(i, 5) + 1):
                chance = {s: (seen[s, url[i - n:i], url[i]] + 2 * p) / (seen[s, url[i - n:i]] + 2)
                          for s, p in chance.items()}
            gain += np.log(chance[True] / chance[False])
        return gain / len(url)

    some = [url for url, _ in rows[:50]] + ["zz", "a"]
    assert np.allclose(fit_url_model(urls).scores([u.encode() for u in some]), [score(u) for u in some])


def test_rows_that_share_an_id_keep_their_own_text(spark):
    r = random.Random(9)
    # Made up: two different texts under one id, one of which repeats an earlier document.
    shared, own = ("".join(r.choices("abcdefgh ", k=n)) for n in (300, 400))
    rows = [(1, shared), (5, own), (5, own[:50] + shared), (None, own), (None, shared + "!")]
    found = passages.remove_repeats(spark.createDataFrame([(*row, 0, "x") for row in rows],
                                                          DOCS + ", number int, kept string"), 100).collect()
    kept = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found)
    assert kept[0] == (0, "") and kept[1][0] == 0 and len(kept[1][1]) == 1
    assert kept[2] == (1, shared)
    assert [k for _, k in kept[3:]] in ([own[:50], own], [own, own[:50]], [own[50:], own[:50]], [own[:50], own[50:]])


def test_cuts_can_keep_whole_characters(spark):
    rows = [(1, "é" + "ab" * 30), (2, "è" + "ab" * 30 + "ü"), (3, "x" + "ab" * 30 + "û")]
    found = passages.remove_repeats(spark.createDataFrame(rows, DOCS), 20, whole_characters=True).collect()
    assert {row.doc_id: bytes(row.kept).decode()[:1] for row in found} == {1: "é", 2: "è", 3: "x"}
    assert all(bytes(row.kept).decode()[-1] in "abüû" for row in found)


def test_language_ignores_numerals_and_other_columns(spark):
    rows = [(i % 40, "wona tari melu" if i % 2 else "krzt schlo fjord", "ab"[i % 2], 5, "h") for i in range(200)]
    labelled = spark.createDataFrame(rows, DOCS + ", lang string, n int, h string")
    odd = spark.createDataFrame([(1, "½"), (2, "² ①"), (3, "wona"), (4, "7 _ ٣")], DOCS)
    found = {row.doc_id: row.lang_pred for row in identify_language(odd, fit_language_model(labelled)).collect()}
    assert found == {1: "und", 2: "und", 3: "b", 4: "und"}


@pytest.mark.parametrize("ratings", [[], [0, 1], [2], [None]])
def test_grades_without_some_or_all_ratings(spark, ratings):
    rows = [(i, f"word{i % 5} the", grade) for i, grade in enumerate(ratings * 30)]
    model = fit_grade_model(spark.createDataFrame(rows, DOCS + ", grade int"))
    found = grade_documents(spark.createDataFrame(ODD, DOCS), model, wanted_grade=2).collect()
    assert len(found) == len(ODD) and all(0 <= row.chance <= 1 for row in found)


def test_damaged_gzip_members_are_records_too():
    import gzip

    members = [gzip.compress(f"WARC/1.1 record {i}".encode() * 50) for i in range(20_000)]
    places = np.cumsum([0, *map(len, members)])
    # Damage made up for the test.
    broken = bytearray(members[7])
    broken[len(broken) // 2] ^= 255
    members[7] = bytes(broken)
    found = dict(warc_records(b"".join(members) + b"end"))
    assert list(found) == places.tolist()
    assert found[places[7]] == members[7] and found[places[-1]] == b"end"
    assert all(found[places[i]] == gzip.decompress(members[i]) for i in (0, 6, 8, 19_999))


def test_records_that_share_an_offset_raise_no_alarm(spark):
    rows = [("f", 0, b"one"), ("f", 0, b"two"), ("f", 9, b"three"), ("f", 9, b"three")]
    schema = "warc_file string, offset long, record binary"
    other = rows[:2] + [("f", 9, b"changed")]
    found = audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)).collect()
    assert [(row.offset, row.status) for row in found] == [(9, "altered")]


def test_pieces_match_the_library_next_to_literal_markers(spark):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    r = random.Random(11)
    rows = [(0, "a▁ 2")] + [(i, "".join(r.choices(["a", "▁", " ", "2", "é", ".", "the"], k=r.randrange(1, 9))))
                            for i in range(1, 2000)]
    ids = {row.doc_id: list(row.token_ids) for row in encode_pieces(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [t for i, t in rows if ids[i] != library.encode(t)] == []


@pytest.mark.parametrize("rows", [[], ODD])
def test_corpus_operators_take_empty_tables_and_clashing_columns(spark, rows):
    names = ["n", "row", "piece", "length", "count", "anchor", "key", "start", "h", "lang_pred", "score", "token_ids",
             "fingerprint", "component_id", "grade", "url", "offset", "number", "row_id", "text_", "word", "rank"]
    docs = spark.createDataFrame([(*row, *["x"] * len(names)) for row in rows], f"{DOCS}, {', '.join(f'{n} string' for n in names)}")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path.replace("word_bpe_49k.json", "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    model = fit_language_model(docs.withColumn("lang", docs["n"]))
    for found in (pack_documents(docs, path), passages.remove_repeats(docs), identify_language(docs, model),
                  near_duplicates(docs), encode_and_decode(docs, pieces)):
        assert found.select("doc_id").distinct().count() == len({i for i, _ in rows})
