"""Corpus operators against plain Python on small rows.

All texts here are made up for the tests.  The shared rows hold the odd
cases: NULL and empty texts, a very long one, repeated rows, ties and an
extra column named like a result.
"""

import collections
import math
import random
import re
import zlib

import pytest
import xxhash

from eventlens.llm import (decontamination, language_model, line_templates, mixing, near_duplicates,
                           quality_classifier, quality_rules, shards, text_metrics)
from eventlens.llm.common import cut_lineage, small_side
from eventlens.llm.components import components
from eventlens.llm.running_totals import places

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(25, 90)) for _ in range(60)]
    found = [(i, t, "en" if i % 3 else "de", f"s{i % 4}", "x") for i, t in enumerate(texts)]
    copies = [(100 + i, texts[0], "en", "s0", "x") for i in range(15)]
    near = [(200 + i, texts[1] + f" ending{i}", "en", "s1", "x") for i in range(4)]
    odd = [(300, None, None, None, None), (301, "", "en", None, "x"), (302, " \n\t ", None, "s1", "x"),
           (None, "no id here", "en", "s2", "x"), (303, sentence(rng, 20_000), "en", "s3", "x"),
           (5, texts[5], "en", "s1", "x"), (5, texts[5], "en", "s1", "x")]
    return found + copies + near + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return cut_lineage(spark.createDataFrame(rows, SCHEMA).repartition(4))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text, k=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    parts = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            best = min(label[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance)
            changed, label[i] = changed or best < label[i], min(best, label[i])
    return label


def test_near_duplicate_groups_equal_brute_force(docs, rows):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.fingerprint, r.component_id)
                 for r in near_duplicates.near_duplicate_groups(docs, 4, 4).collect())
    prints = [plain_simhash(r[1]) for r in rows]
    label = plain_groups(prints, 4)
    smallest = {g: min((r[0] for r, x in zip(rows, label) if x == g and r[0] is not None), default=None) for g in label}
    assert got == sorted((r[0] is None, r[0] or 0, f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, label))


@pytest.mark.parametrize("distance,node_rows", [(4, 8192), (4, 7), (2, 50), (0, 50)])
def test_fingerprint_links_keep_every_group(spark, distance, node_rows):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (2**64 - 1)
                     for c in centres for _ in range(25)})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "value long"), distance, node_rows)
    part = {r.node: r.component for r in components(links).collect()}
    expected = plain_groups(values, distance)
    groups = {}
    for v, g in zip(signed, expected):
        groups.setdefault(g, set()).add(part.get(v, v))
    assert all(len(x) == 1 for x in groups.values())
    assert len({min(x) for x in groups.values()}) == len(groups)


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(docs, 4, 4)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(0) == 1 and ids.count(5) == 1 and not set(range(100, 115)) & set(ids)
    assert near_duplicates.drop_near_duplicates(no_docs, 4, 4).count() == 0


@pytest.mark.parametrize("most", [{"max_rows": 0}, {"max_bytes": 0}])
def test_tables_too_large_to_broadcast_give_the_same_documents(docs, monkeypatch, most):
    expected = sorted(map(str, near_duplicates.drop_near_duplicates(docs, 4, 4).collect()))
    monkeypatch.setattr(near_duplicates, "small_side", lambda df: small_side(df, **most))
    assert sorted(map(str, near_duplicates.drop_near_duplicates(docs, 4, 4).collect())) == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 2001)], "src long, dst long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 2000: 2000, 2001: 2000}


def test_benchmark_words_equal_brute_force(spark, docs, rows, no_docs):
    item = " ".join(rows[7][1].split()[2:22])
    items = [("a", item.upper()), ("b", item), ("c", "ab, cd ef."), (None, rows[8][1]), ("e", None), ("f", "!!"),
             ("g", " ".join(rows[9][1].split()[:13])), ("h", rows[10][1].split()[3])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        w = word.findall((text or "").lower())
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(name)
    expected = []
    for doc_id, text, *_ in rows:
        w, hit, ids = word.findall((text or "").lower()), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        expected.append((str(doc_id), len(w), len(hit), sorted(ids - {None}), bool(hit) and 20 * len(hit) >= len(w)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated)
           for r in decontamination.contamination(docs, bench).collect()]
    assert sorted(got) == sorted(expected)
    clean = decontamination.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not x[4] for x in expected)
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(no_docs, bench).count() == 0


def test_shards_balance_bytes_and_keep_equal_texts(docs, rows, no_docs):
    small = docs.where("doc_id is null or doc_id <> 303")
    got = shards.assign_shards(small, 4, whole_share=0.5).collect()
    assert len(got) == len(rows) - 1
    bytes_of, slots, where = {}, {}, {}
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        bytes_of[r.shard] = bytes_of.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        if r.text != rows[0][1]:  # its copies fill over half a shard, so they are cut
            where.setdefault(r.text, set()).add(r.shard)
    assert max(bytes_of.values()) < 1.4 * min(bytes_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    assert shards.assign_shards(no_docs, 4).count() == 0


def test_a_text_longer_than_a_shard_is_alone(docs, rows):
    long_text = next(r[1] for r in rows if r[0] == 303)
    got = shards.assign_shards(docs, 4).collect()
    assert len(got) == len(rows)
    own = next(r.shard for r in got if r.doc_id == 303)
    bytes_of = collections.Counter()
    for r in got:
        bytes_of[r.shard] += r["size"]
    share = sum(bytes_of.values()) / 4
    assert len(long_text) <= bytes_of.pop(own) < len(long_text) + 0.1 * share
    assert all(b < 1.1 * share for b in bytes_of.values())


def test_sources_with_a_long_common_beginning_are_split(spark):
    rng = random.Random(8)
    # Equal lengths and languages leave only the sources to split by.
    rows = [(i, "".join(rng.choices("abc ", k=90)), "en", f"archive.example/part-{i % 8:02d}") for i in range(400)]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8)
    homes = collections.defaultdict(collections.Counter)
    for r in got.collect():
        homes[r.source][r.shard] += 1
    assert all(max(c.values()) > 0.9 * sum(c.values()) for c in homes.values())


@pytest.mark.parametrize("n", [0, 1, 500])
def test_places_of_names_equal_a_sort(spark, n):
    names = [f"host{i * 7919 % 1000}" for i in range(n)] * 2
    got = places(spark.createDataFrame([(x,) for x in names], "name string"), "name", "at").collect()
    assert sorted((r.at, r.name) for r in got) == list(enumerate(sorted(set(names))))


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 50)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 3225 words by weights 5, 2, 1, 5: a and the unnamed source stop at twice their size.
    assert got == pytest.approx({"a": 200.0, "b": 1950.0, "c": 975.0, None: 100.0})
    assert all(got[s] <= 2 * n + 1e-6 for s, n in (("a", 100), ("b", 1000), ("c", 1000), (None, 50)))


def test_mix_reaches_targets_and_repeats(docs, no_docs):
    plan = mixing.mix_plan(docs)
    got = plan.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    by = {}
    for r in got:
        assert len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions)
        total = by.setdefault(r.source, [0, r.target, 0])
        total[0] += r["size"] * len(r.positions)
        total[2] = max(total[2], r["size"])
    assert all(abs(taken - target) <= most for taken, target, most in by.values())
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.mix_plan(docs.repartition(7)).collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.positions) for r in plan.collect())
    assert mixing.mix_documents(no_docs).count() == 0


def test_text_counts_equal_plain_definitions():
    text = "one two three four\n" * 3 + "ünï #5 *\n \n" + "a b c d e f g h i\na b c d e f g h"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
    assert text_metrics.count_text(text, 8) == (len(words), sum(map(len, words)), 2, 6, 2, len(hit))
    assert text_metrics.count_text(None, 8) == (0,) * 6


def test_quality_rules_drop_outliers_only(spark, docs, rows, no_docs):
    junk = spark.createDataFrame([(900, " ".join(f"w{i}###" for i in range(40)), "en", "s1", "x")], SCHEMA)
    verdicts = {r.doc_id: r for r in quality_rules.quality_verdicts(docs.unionByName(junk)).collect()}
    assert not verdicts[900].kept and not verdicts[900].base_failed
    assert verdicts[300].base_failed and verdicts[301].base_failed and not verdicts[300].kept
    assert all(verdicts[i].kept for i in range(60))
    kept = quality_rules.drop_low_quality(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 4
    assert quality_rules.drop_low_quality(no_docs).count() == 0


def test_repetition_is_judged_by_its_group(spark, docs):
    rng = random.Random(4)
    phrase, line = sentence(rng, 10), sentence(rng, 3)
    words = " ".join([sentence(rng, 40), phrase, sentence(rng, 40), phrase])
    lines = "\n".join(x for _ in range(3) for x in (sentence(rng, 12), line, sentence(rng, 12)))
    repeating = spark.createDataFrame([(901, words, "en", "s1", "x"), (902, lines, "en", "s1", "x")], SCHEMA)
    verdicts = {r.doc_id: r for r in quality_rules.quality_verdicts(docs.unionByName(repeating)).collect()}
    assert not any(verdicts[i].base_failed or verdicts[i].kept for i in (901, 902))


def plain_model(texts, order):
    """Probability of a word after the words before it, by the smoothing rule, from plain counts."""
    counts = collections.Counter()
    for text in texts:
        words = [*(text or "").lower().split(), None]
        counts.update(tuple(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    singles = [n for gram, n in counts.items() if len(gram) == 1]

    def probability(before, word):
        if not before:
            return (counts[(word,)] + 0.1) / (sum(singles) + 0.1 * (len(singles) + 1))
        shorter = probability(before[1:], word)
        if not counts[before]:
            return shorter
        weight = language_model.BACKOFF * counts[before] ** -language_model.BACKOFF_FALL
        return (1 - weight) * counts[(*before, word)] / counts[before] + weight * shorter
    return probability, [gram[0] for gram in counts if len(gram) == 1]


@pytest.mark.parametrize(("order", "block_words"), [(3, 50), (3, 1_000_000), (2, 1000), (1, 1000), (4, 300)])
def test_text_scores_equal_a_plain_backoff_model(spark, docs, rows, order, block_words):
    rng = random.Random(1)
    phrases = [(400 + i, " ".join(rng.choice(("Red fox runs", "old dog sleeps", "red fox eats")) for _ in range(20)),
                None, None, None) for i in range(30)]
    every = [r for r in [*rows, *phrases] if r[0] is not None and r[0] != 303]
    table = spark.createDataFrame(every, SCHEMA).repartition(3)
    got = language_model.score_texts(table, table["doc_id"] % 5 == 0, order, block_words).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in every)
    training = [r[1] for r in every if r[0] % 5]
    probability, known = plain_model(training, order)
    texts = {r[0]: r[1] for r in every}
    for r in got:
        words = (*(texts[r.doc_id] or "").lower().split(), None)
        score = sum(math.log10(probability(words[max(i - order + 1, 0):i], w)) for i, w in enumerate(words))
        base = sum(math.log10(probability((), w)) for w in words)
        assert (r.score, r.base_score) == (pytest.approx(score), pytest.approx(base))
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in set(known) for w in words))
        assert r.held_out == (r.doc_id % 5 == 0)
    assert {r.train_tokens for r in got} == {sum(len((t or "").split()) + 1 for t in training)}


def test_probabilities_after_a_context_add_up_to_one():
    probability, known = plain_model(["a b a c", "a b b", "c a b"], 3)
    for before in ((), ("a",), ("a", "b"), ("b", "b")):
        assert sum(probability(before, w) for w in [*known, "unseen"]) == pytest.approx(1.0)


def test_text_scores_take_odd_rows(spark, docs, no_docs, rows):
    assert language_model.score_texts(no_docs, no_docs["doc_id"] == 1).count() == 0
    assert language_model.score_texts(docs, docs["doc_id"] >= 0).count() == len(rows)
    got = language_model.score_texts(docs, docs["doc_id"] == 300).where("doc_id is null or doc_id in (300, 303)").collect()
    assert {r.doc_id: r.n_tokens for r in got} == {None: 4, 300: 1, 303: 20_001}


def test_recurring_templates_are_dropped(spark, no_docs):
    rng = random.Random(5)
    notice = "page {} of this site may not be copied by {} without permission"
    made_up = [(i, "\n".join([sentence(rng, 12), notice.format(i, "x" * (i + 1)), sentence(rng, 9)])) for i in range(12)]
    rows = [*made_up, (50, None), (51, "")] + [(60 + i, "only the copies\nshare all these lines") for i in range(9)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in made_up:
        lines = text.split("\n")
        assert got[i].text == "\n".join([lines[0], lines[2]]) and (got[i].n_lines, got[i].n_dropped) == (3, 1)
    assert got[50].text is None and got[51].text == "" and got[60].n_dropped == 0
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def dropped_lines(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    return [[x for x in t.split("\n") if x not in got[i].split("\n")] for i, t in enumerate(texts)]


def test_short_lines_that_share_only_their_beginning_stay(spark):
    rng = random.Random(6)
    texts = [f"This is a {sentence(rng, 1 + i % 2)}{i}x\nthis very line recurs\nCopyright 2020 Example" for i in range(20)]
    assert dropped_lines(spark, texts) == [["this very line recurs", "Copyright 2020 Example"]] * 20


def test_several_lines_of_one_text_count_once(spark):
    rng = random.Random(7)
    log = "\n".join(f"the job has copied file {w} to the store" for w in sentence(rng, 8).split())
    others = [f"the job has {sentence(rng, 6)}" for _ in range(8)]
    assert dropped_lines(spark, [log, *others]) == [[]] * 9


def test_long_passages_recur_from_two_texts_on(spark):
    rng = random.Random(8)
    passage, short = sentence(rng, 51), sentence(rng, 50)
    texts = [f"{sentence(rng, 9)}\n{passage}\n{short}" for _ in range(2)] + [sentence(rng, 60)]
    assert sorted(dropped_lines(spark, texts)) == [[], [], [passage]]


def test_one_of_several_near_copies_keeps_its_long_lines(spark):
    # Made-up paragraphs; each copy has its own word in the same place of each, and ends with a line of its own.
    rng = random.Random(9)
    paragraphs = [sentence(rng, 60).split() for _ in range(3)]
    change = lambda words, i: " ".join([*words[:20], f"changed{'abcd'[i]}", *words[21:]])
    texts = ["\n".join([*(change(p, i) for p in paragraphs), sentence(rng, 12)]) for i in range(4)]
    got = dropped_lines(spark, texts)
    assert sorted(map(len, got)) == [0, 3, 3, 3]


@pytest.mark.parametrize("seed", range(3))
def test_recurring_lines_equal_plain_python(spark, seed):
    # Made-up lines from few words, so that templates of all kinds arise.
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "c", "7", "x" + rng.choice("pqrstuvw") * 3])
    texts = sorted({"\n".join(" ".join(["s", "t", *(word() for _ in range(rng.randint(2, 5)))]) for _ in range(rng.randint(1, 4))) for _ in range(200)})
    lines = [(t, at, [re.sub(".*[0-9].*", "<*>", w) for w in x.split()], x) for t, text in enumerate(texts) for at, x in enumerate(text.split("\n"))]
    users = lambda of: {k: len({t for t, *_, in group}) for k, group in of.items()}

    def by(key):
        groups = {}
        for row in lines:
            for k in key(row):
                groups.setdefault(k, []).append(row)
        return users(groups)
    leaf = lambda row: (len(row[2]), *row[2][:3])
    fixed = {k for k, n in by(lambda row: [(leaf(row), i, w) for i, w in enumerate(row[2]) if w != "<*>"]).items() if n >= 5}
    template = lambda row: (leaf(row), *[w if (leaf(row), i, w) in fixed else None for i, w in enumerate(row[2])])
    same = {k for k, n in by(lambda row: [row[3]]).items() if n >= 5}

    def telling(row):
        words = template(row)[1:]
        share = sum(w is not None for w in words) / len(words)
        behind = [w is not None for w in words[3:]]
        return share >= 0.6 and (share == 1 or behind and sum(behind) / len(behind) >= 0.6 or row[3] in same)
    often = {k for k, n in by(lambda row: [template(row)] if telling(row) else []).items() if n >= 5}
    expected = {(t, at) for t, at, words, x in lines if telling((t, at, words, x)) and template((t, at, words, x)) in often}
    got = line_templates.recurring_lines(spark.createDataFrame(list(enumerate(texts)), "key long, text string"))
    assert {tuple(r) for r in got.collect()} == expected and 0 < len(expected) < len(lines)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 80) if i % 3 else "BUY!! " * rng.randint(30, 90) + sentence(rng, 5), int(i % 3 > 0))
            for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(labelled, labelled.where("doc_id < 400"))
    test = labelled.where("doc_id >= 400").select("quality", model.score(labelled["text"]).alias("score")).collect()
    assert sum((r.score >= 0.7) == r.quality for r in test) / len(test) > 0.95
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(odd["text"])).collect())
    blank = quality_classifier.train(labelled, labelled.limit(0))
    assert [r[0] for r in odd.select(blank.score(odd["text"])).collect()] == [0.5, 0.5]


def test_dictionaries_learn_from_the_later_part_of_long_texts(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 5000) + " what marks good texts" * (i % 2) * 2000, i % 2) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert all(len(r[1]) > quality_classifier.SAMPLE_CHARS for r in rows)
    model = quality_classifier.train(labelled, labelled)
    assert b"marks good" in model.good and b"marks good" not in model.bad


def test_crc_split_matches_python(spark):
    from eventlens.llm.jobs import _remainder
    got = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", _remainder(10).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.doc_id).encode()) % 10 for r in got)
