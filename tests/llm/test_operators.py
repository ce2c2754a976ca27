"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retainlab.llm import bpe, decontamination, exact_dedup, language, near_dedup, passage_dedup, sharding, token_counts, toxicity, url_filter

SCHEMA = "doc_id long, text string, id string, `key` string, low int"
rng = random.Random(7)
WORDS = ["".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def prose(n: int, source: random.Random = rng) -> str:
    return " ".join(source.choice(WORDS) for _ in range(n))


def texts() -> list[str | None]:
    base, passage = prose(120), prose(50)
    edited = []
    for i in range(60):
        words = base.split()
        for _ in range(i % 7):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        edited.append(" ".join(words))
    odd = [None, None, "", " ", "\n\t ", "a", "a b c", "a b c", "a " * 80, "É   x　 y  z", "tab\there\r\n\r\n  now", "it's <|endoftext|> I'LL 123,4", "日本語 テキスト 😀 👍🏽", "x" * 300]
    return [*odd, *edited, *(f"{prose(30)} {passage} {prose(9)}" for _ in range(5)), prose(30_000), *(prose(rng.randint(1, 90)) for _ in range(40))]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(i, x, "clash", "clash", 1) for i, x in enumerate(texts())]
    return [*found, found[20], found[20], (None, "no id", None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def order(found) -> list:
    return sorted((tuple((x is not None, x) for x in row) for row in found), key=repr)


def test_token_counts_and_round_trip_equal_the_tokenizer(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    words, chunks = f"{folder}/word_bpe_49k.json", f"{folder}/byte_bpe_50k.json"
    count = Tokenizer.from_file(words)
    want = [(r[0], len((r[1] or "").encode()), len(count.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert order(r[:3] for r in token_counts.count_tokens(docs, words).collect()) == order(want)
    coder = Tokenizer.from_file(chunks)
    found = bpe.encode_and_decode(docs, chunks).collect()
    assert order((r.doc_id, r.ids, r.decoded) for r in found) == order((r[0], coder.encode(r[1] or "", add_special_tokens=False).ids, r[1] or "") for r in rows)


def test_exact_copies_keep_one_row_of_the_largest_id(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    largest = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    found = exact_dedup.find_copies(docs).collect()
    assert order((r.doc_id, r.keep_id, r.group_size) for r in found) == order((r[0], largest[r[1] or ""], len(groups[r[1] or ""])) for r in rows)
    assert order([r.keep_id] for r in found if r.kept) == order([x] for x in largest.values())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert order([r.doc_id] for r in kept.collect()) == order([x] for x in largest.values())


def test_near_copies_have_the_components_of_all_similar_pairs(docs, rows):
    def shingles(text):
        words = (text or "").split()
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset([text])

    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if len(x & sets[j]) >= 0.8 * len(x | sets[j]):
                label = [label[j] if k == label[i] else k for k in label]
    classes = defaultdict(list)
    for r, k in zip(rows, label):
        classes[k].append(r[0])
    want = [(i, max((x for x in ids if x is not None), default=None), len(ids)) for ids in classes.values() for i in ids]
    assert order(near_dedup.find_near_copies(docs).collect()) == order(want)
    assert near_dedup.drop_near_copies(docs).count() == len(classes)


def test_signatures_agree_as_often_as_weighted_sets_do():
    source = np.random.default_rng(1)
    elements = source.integers(0, 2**63, 300).astype(np.uint64)
    found = []
    for _ in range(20):
        a, b = source.uniform(0, 3, (2, 300))
        x, y = near_dedup.signatures(np.tile(elements + np.uint64(len(found)), 2), np.array([0, 300, 600]), np.concatenate([a, b]))
        found.append((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found)) < 0.03
    first = np.array([0, 100, 300])
    assert (near_dedup.signatures(elements, first) == near_dedup.signatures(elements, first, np.ones(300))).all()


def test_repeated_passages_go_and_nothing_else(docs, rows):
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    want = []
    for i, words in split:
        gone = {k for at in range(len(words) - 34) if seen[tuple(words[at : at + 35])] > 1 for k in range(at, at + 35)}
        want.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    assert order(passage_dedup.remove_repeats(docs).collect()) == order(want)


def test_leaks_are_found_with_a_fifth_of_the_words_replaced(spark):
    item = prose(30).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    half = item[:12] + prose(18).split()
    rows = [(1, f"{prose(20)} {' '.join(item).upper()}. {prose(5)}"), (2, f"{prose(20)} {' '.join(changed)}"), (3, " ".join(half)), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "short item")], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.doc_id == 1} == {(1, 9, 20)}
    assert {r.doc_id for r in found} == {1, 2}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_at_the_edges_of_a_text_and_for_short_items(spark):
    long, short = prose(60).split(), "seven quite rare words stand right here".split()
    rows = [
        (1, " ".join(long[30:50]) + " " + prose(40)), (2, prose(40) + " " + " ".join(long[10:30])), (3, " ".join(long[20:40])), (4, " ".join(long[30:48]) + " " + prose(40)),
        (5, f"{prose(9)} {' '.join(short)} {prose(9)}"), (6, f"{prose(9)} {' '.join(short[:3])} other {' '.join(short[4:])}"), (7, " ".join(short[1:])), (8, " ".join(short[:5])), (9, f"{prose(5)} Tiny, item"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(short)), (3, "tiny item"), (4, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.same, 2), r.first_word) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): (0.8, 0), (2, 1): (0.8, 35), (3, 1): (0.8, 0), (5, 2): (1.0, 9), (6, 2): (0.86, 9), (7, 2): (0.86, 0), (9, 3): (1.0, 5)}


def test_toxic_words_are_learned_from_labels(spark):
    # Made-up insults stand for toxic text.
    source = random.Random(3)
    rows = []
    for i in range(1500):
        words = prose(60, source).split()
        if i % 4 == 0:
            for bad in ("grumblewort", "snotrag", "vilefink"):
                words[source.randrange(60)] = bad
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*[r[:2] for r in rows], (9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = toxicity.score_documents(docs, labels).collect()
    held = [(r.predicted, int(r.doc_id % 4 == 0)) for r in found if r.held_out and r.doc_id < 9000]
    assert len(found) == 1502 and all(0 <= r.score <= 1 for r in found)
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_clean_documents_stay_when_toxic_labels_are_few_or_absent(spark):
    # A made-up insult stands for toxic text.
    source = random.Random(5)
    rows = [(i, prose(60, source) + (" grumblewort" * 5 if i % 40 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    few = spark.createDataFrame([(i, int(i % 40 == 0)) for i, _ in rows], "doc_id long, toxic int")
    for labels in (few, few.where("toxic = 0"), few.where("toxic = 1"), few.limit(0)):
        assert toxicity.drop_toxic(docs, labels).where("doc_id % 40 != 0").count() >= 185


def test_a_rare_class_is_drawn_whole_from_many_labels(spark, monkeypatch):
    # A made-up insult stands for toxic text.
    monkeypatch.setattr(toxicity, "MOST_LABELLED", 400)
    monkeypatch.setattr(toxicity, "LEAST_OF_CLASS", 100)
    source = random.Random(6)
    rows = [(i, prose(30, source) + (" grumblewort" * 3 if i % 50 == 0 else ""), int(i % 50 == 0)) for i in range(4000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = labelled.select("toxic", toxicity.score(labelled.text, toxicity.fit(labelled)).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in found) >= 0.99 * len(found)


def test_shards_are_even_and_rebalancing_moves_little(docs, spark):
    many = spark.createDataFrame([(i, prose(20)) for i in range(3000)], "doc_id long, text string")
    found = sharding.shard_by_bytes(many).collect()
    size, places = Counter(), defaultdict(list)
    for r in found:
        size[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) < 0.02 * max(size.values())
    assert all(sorted(x) == list(range(len(x))) for x in places.values())
    assert sharding.shard_by_bytes(docs).count() == docs.count()
    sizes = sharding.slot_sizes(sharding.measure(many))
    old = sharding.edit_map(sizes, 16)
    moved = old.alias("a").join(sharding.edit_map(sizes, 17, old).alias("b"), ["slot", "part"]).where("a.shard != b.shard").count()
    assert 0 < moved < 0.15 * old.count()


def test_only_a_text_larger_than_a_shard_is_split(spark):
    small = [prose(12) for _ in range(200)]
    rows = [*(x for x in small for _ in range(5)), *[prose(12)] * 1500]
    found = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), shards=4, slots=16).collect()
    shards, size = defaultdict(set), Counter()
    for r in found:
        shards[rows[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert len(found) == len(rows) and len(shards[rows[-1]]) > 1
    assert all(len(shards[x]) == 1 for x in small)
    assert max(size.values()) < 1.3 * min(size.values())


def test_entries_only_count_while_they_are_active(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    changes = spark.createDataFrame([("bad.example", "spam", day(5), True), ("bad.example", "spam", day(9), False), ("bad.example", "spam", day(9), True), (None, "spam", day(1), True)], "domain string, category string, at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://www.BAD.example/x", day(4)), (2, "http://www.bad.example:80/x", day(5)), (3, "https://u@bad.example", day(9)), (4, "http://notbad.example/", day(6)), (5, None, day(6)), (6, "http://bad.example", None)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id for r in url_filter.judge(captures, changes).collect() if r.blocked} == {2}


def test_language_follows_text_markup_and_host(spark):
    samples = {"en": "the house and the garden with that other thing which they have", "de": "das haus und der garten mit dem anderen ding das sie haben"}
    labelled = spark.createDataFrame([(lang, " ".join(random.Random(i).sample(t.split(), 9))) for i in range(40) for lang, t in samples.items()], "lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.de/1", f"<p>{samples['de']}</p>"), (2, "http://a.de/2", "<html lang='de-AT'><p></p>"), (3, None, f"<script>{samples['de']}</script>{samples['en']}"), (4, None, None)], "page_id long, url string, html string")
    found = {r.page_id: r.lang for r in language.identify(pages, labelled).collect()}
    assert (found[1], found[2], found[3], len(found)) == ("de", "de", "en", 4)


def test_a_language_declared_behind_a_long_comment_counts(spark):
    labelled = spark.createDataFrame([("en", "the house and the garden"), ("de", "das haus und der garten")], "lang string, text string")
    pages = spark.createDataFrame([(1, None, f"<!--{'x' * 9000}--><html lang='de'><p></p>")], "page_id long, url string, html string")
    assert [(r.declared, r.lang) for r in language.identify(pages, labelled).collect()] == [("de", "de")]


def test_every_language_is_learned_from_however_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LABELLED", 0.01)
    monkeypatch.setattr(language, "LEAST_OF_LANGUAGE", 0.01)
    labelled = spark.createDataFrame([("de" if i % 500 == 0 else "en", f"text number {i}") for i in range(2000)], "lang string, text string")
    assert language.fit(labelled)[0] == ["de", "en"]


def test_empty_tables_give_empty_results(spark, docs):
    none, folder = docs.limit(0), os.environ["TOKENIZER_DIR"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        token_counts.count_tokens(none, f"{folder}/word_bpe_49k.json"), bpe.encode_and_decode(none, f"{folder}/byte_bpe_50k.json"), exact_dedup.find_copies(none),
        near_dedup.find_near_copies(none), passage_dedup.remove_repeats(none), sharding.shard_by_bytes(none), toxicity.score_documents(none, labels),
    ]
    assert [x.count() for x in results] == [0] * len(results)
