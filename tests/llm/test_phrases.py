"""Phrase mining against a plain count of every phrase of small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm import phrases
from pricelens.llm.phrases import mine_phrases
from pricelens.llm.tries import DoubleArrayTrie
from pricelens.llm.words import split_words, text_parts

DOCS = "doc_id long, text string, lang string, n long, word string, score string"


def plain_phrases(rows, min_count, max_words, top):
    texts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        found = texts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, found in texts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        inner = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inner[part] = max(inner[part], a)
        best = []
        for p, a in frequent.items():
            if inner[p] < a:
                score, _, left, right = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]],
                                             found[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up_texts(count=400):
    r = random.Random(3)
    words = ["a", "b", "É", "of", "The", "x-y", " z", "q\x1c"]
    fixed = ["New York City hall", "a b a b a", "of The of", "b\tb  b"]
    rows = [(i, "".join(r.choice(fixed if r.random() < 0.3 else words) + r.choice(["  ", " ", " ", ". ", ",", "\n"])
                        for _ in range(r.randrange(30))), r.choice(["en", "en", "de", None]), 1, "w", "s")
            for i in range(count)]
    return rows + rows[:9] + [(None, None, "en", 1, "w", "s"), (3, "", "fr", 1, "w", "s"), (4, "a b " * 5000, "en", 1, "w", "s")]


@pytest.mark.parametrize("most", [5_000_000, 30, 3])
def test_phrases_match_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", most)
    rows = made_up_texts()
    found = mine_phrases(spark.createDataFrame(rows, DOCS).repartition(3), min_count=8, top=40).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, 8, 5, 40)
    assert len(found) > 80


def test_scores_are_exact_beyond_64_bits(spark):
    found = spark.createDataFrame([("en", "a", 1, 3 * 10**12), ("en", "b", 1, 3 * 10**12 + 1), ("en", "a b", 2, 3 * 10**12)],
                                  "lang string, phrase string, size int, a long")
    row = phrases._scored(found, spark.createDataFrame([("en", 9 * 10**15 + 7)], "lang string, n long")).first()
    assert row.score == 1000 * 3 * 10**12 * (9 * 10**15 + 7) // (3 * 10**12 * (3 * 10**12 + 1))


def test_empty_tables_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_trie_finds_the_phrases_added_to_it():
    r = np.random.default_rng(2)
    for n_words in (3, 40):
        trie, phrases_of = DoubleArrayTrie(n_words), {w + 1: (w,) for w in range(n_words)}
        for length in (2, 3, 4):
            parents = [s for s, p in phrases_of.items() if len(p) == length - 1]
            pairs = np.array([(s, w) for s in parents for w in range(n_words) if r.random() < 0.3 or w == s % 3])
            new = trie.add(pairs[:, 0], pairs[:, 1])
            assert len(set(new)) == len(new)
            assert not phrases_of.keys() & set(new.tolist())
            phrases_of |= {int(n): (*phrases_of[s], int(w)) for n, (s, w) in zip(new, pairs, strict=True)}
        text = r.integers(-1, n_words, 2000)
        known = {p: s for s, p in phrases_of.items()}
        for length in (1, 2, 3, 4):
            wanted = [known.get(tuple(text[i:i + length].tolist()), -1) if i + length <= len(text) else -1
                      for i in range(len(text))]
            assert trie.walk(text, length).tolist() == wanted


def test_words_are_split_like_a_plain_split():
    r = random.Random(1)
    for _ in range(200):
        texts = [None if r.random() < 0.1 else "".join(r.choice("aB .,\té\n") for _ in range(r.randrange(12)))
                 for _ in range(r.randrange(6))]
        wanted = [[re.findall(rb"[^ \t]+", p) for p in re.split(rb"[.,\n]", (t or "").encode().lower())] for t in texts]
        found = []
        for part in text_parts(pa.array([None, *texts], pa.string()).slice(1), 9):
            words = split_words(part, b" \t", b".,\n", lower=True)
            names = words.distinct.to_pylist()
            for a, b in zip(words.ends, words.ends[1:], strict=False):
                found.append([(names[c], bool(x)) for c, x in zip(words.codes[a:b], words.begins[a:b], strict=True)])
        assert found == [[(w, i == 0) for piece in t for i, w in enumerate(piece)] for t in wanted]
