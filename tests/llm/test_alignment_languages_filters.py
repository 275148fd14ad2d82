"""Token alignment, language profiles and the filter audit against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm.filter_interactions import filter_interactions, failure_cells
from eventlens.llm.language_profiles import identify_languages
from eventlens.llm.token_alignment import KINDS, Incidence, row_products, token_alignment, token_links

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def dense(m):
    out = np.zeros((len(m.starts) - 1, m.width), int)
    out[m.rows(), m.columns] = 1
    return out


def test_row_products_equal_the_dense_product():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = (Incidence.of_members(rng.integers(0, 5, rng.integers(0, 9)), 5) for _ in range(2))
        left, right = Incidence.of_spans(rng.integers(1, 4, 6)), a.transposed()
        for x, y in ((b, right), (left, Incidence.of_members(rng.integers(0, 3, left.width), 3))):
            rows, columns, values = row_products(x, y)
            got = np.zeros((len(x.starts) - 1, y.width), int)
            got[rows, columns] = values
            assert (got == dense(x) @ dense(y)).all()


@pytest.mark.parametrize("kind", KINDS)
def test_links_equal_a_comparison_of_all_tokens(kind):
    rng = random.Random(2)
    for _ in range(50):
        cuts = [sorted({*rng.sample(range(1, 30), rng.randint(0, 20)), 30}) for _ in range(2)]
        spans = [list(zip([0, *c], c)) for c in cuts]
        shared = sorted(set(cuts[0]) & set(cuts[1]))
        group = lambda end: next(i for i, s in enumerate(shared) if end <= s)
        linked = {"overlap": lambda a, b: a[0] < b[1] and b[0] < a[1], "end": lambda a, b: a[1] == b[1],
                  "group": lambda a, b: group(a[1]) == group(b[1])}[kind]
        sizes = [np.array([e - s for s, e in x]) for x in spans]
        assert list(zip(*map(np.ndarray.tolist, token_links(*sizes, kind)))) == [
            (i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if linked(a, b)]


@needs_tokenizers
def test_aligned_documents_equal_plain_python(spark):
    folder = Path(os.environ["TOKENIZER_DIR"])
    first = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    texts = ["It's  a   test.\n\n Isn't it?\n", None, "", " ", "\n", "tab\t\tx  \t y ", "<|endoftext|> <s>\r\n x", "▁lost ▁",
             "日本語 テキスト  です é ﬁ ½", "a\0b c", "It's a test.", "unusual wordings " * 400]
    byte_of = {chr(b): b for r in ((0x21, 0x7F), (0xA1, 0xAD), (0xAE, 0x100)) for b in range(*r)}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in byte_of)}
    found = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        parts = ([bytes(map(byte_of.get, first.id_to_token(i))) for i in a],
                 [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else
                  second.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ends = [np.cumsum(list(map(len, p))).tolist() for p in parts]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [["".join(f"{i}," for i, e in zip(ids, own) if lo < e <= hi)[:-1] for ids, own in zip((a, b), ends)]
                  for lo, hi in zip([0, *shared], shared)]
        links = [(a[ends[0].index(e)], b[ends[1].index(e)]) for e in shared]
        found.append((a, b, links, hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    expected = [(i, len(a), len(b), len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                 sum(counts[x] for x in links), digest) for i, (a, b, links, digest) in enumerate(found)]
    files = (folder / "byte_bpe_50k.json").read_text("utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    assert sorted(tuple(r) for r in token_alignment(docs, *files).collect()) == expected
    assert token_alignment(docs.limit(0), *files).count() == 0


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with different syllables.
    rng = random.Random(5)
    syllables = {"xa": ["tha", "ing", "oul", "ent"], "xb": ["schä", "zug", "keit", "ver"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 60)))
    rows = [(i, text(lang), lang) for i in range(200) for lang in [rng.choice(["xa", "xb"])]]
    rows += [(200, None, "xa"), (201, "", "xa"), (202, "12 !? \n", "xb"), (203, text("xa") * 3000, None), (204, "語" * 5000, None),
             (205, text("xb"), None), (205, text("xb"), None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    got = identify_languages(docs, docs["doc_id"] % 4 == 2).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    pred = {r.doc_id: r.lang_pred for r in got}
    assert all(pred[i] == lang for i, _, lang in rows[:200])
    assert [pred[i] for i in range(200, 206)][:4] == ["und", "und", "und", "xa"] and pred[205] == "xb" and pred[204] in syllables
    assert {r.lang_pred for r in identify_languages(docs, docs["doc_id"] > -1).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs["doc_id"] == 1).count() == 0


def test_filter_audit_equals_every_order_by_hand(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    pool = [" ".join(word() for _ in range(n)) for n in (99, 100, 150)]
    pool += [pool[1] + " #", pool[2].upper(), "same " * 120, "", "A", "\t\n", "$", "long " + word() * 50_000]
    rows = [(i, rng.choice([*pool, None]), rng.choice(["en", "de", "", None])) for i in range(150)] + [(3, pool[2], "en"), (3, pool[2], "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 140, 2)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, mask string").repartition(5)
    marks = spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int")
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    failed = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": any(j < i and (t or "") == text for j, t, _ in rows)}
        failed.append((i, lang or "", {f for f, x in fails.items() if x}))
    expected, removed = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in failed if p == part]
            for step, name in enumerate(order, 1):
                out = [i for i, f in left if name in f]
                all_fail = [f for _, p, f in failed if p == part and name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed[part, name] += len(out)
                expected[part, "".join(order), step] = (len(left), len(out), len(all_fail) - len(out), all_fail.count({name}),
                                                        sum(i in good for i in out), sum(i in toxic for i in out))
    got = filter_interactions(failure_cells(docs, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(got) == len(expected)
    assert filter_interactions(failure_cells(docs.limit(0), marks.limit(0)), "ABCDE").count() == 0
