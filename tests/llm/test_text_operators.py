"""The text operators against brute-force versions, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farebox.llm import (
    decontamination, fitting, line_dedup, personal_data, quality_classifier, quality_rules, revisits, segmentations, simhash, token_ids,
    toxicity)
from farebox.llm.components import connected_components

WORDS = "river stone window garden morning letter bridge winter silver market shadow harbour candle forest mirror".split()
DOCS = "doc_id bigint, text string, score double, fp bigint, id string, line int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty and very long texts, repeated rows, and columns with names that the operators use themselves."""
    texts = [(1, prose(1, 60)), (2, ""), (3, None), (4, " \n\t "), (5, prose(5, 30_000)), (6, prose(1, 60)), (7, "one"),
             (7, "one"), (None, prose(9, 40)), (8, "a  b\n\n  c   ünï 漢字 🙂"), (9, "<|endoftext|> x")]
    return spark.createDataFrame([(i, t, 0.5, 1, "x", 2) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_components_match_a_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)] + [(None, 1), (500, 500)]
    parent = {x: x for pair in links if None not in pair for x in pair}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in links:
        if a is not None:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: root(x) for x in parent}


# SimHash

def slow_fingerprint(text: str | None, size: int) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


@pytest.mark.parametrize("text", [None, "", "One", "one Two", "É a b\x0bc d e A a b", prose(2, 500)])
def test_fingerprint_matches_its_definition(text):
    assert simhash.text_fingerprint(text, 3) == slow_fingerprint(text, 3)


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("crowd", [2, 64])
def test_near_links_join_all_close_fingerprints(spark, distance, crowd):
    rng = random.Random(distance)
    prints = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(6)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp bigint"), distance, crowd)
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    parent = {p: p for p in signed}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a, b in near:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    assert got == {p: root(p) for pair in near for p in pair}


def test_near_duplicate_groups_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["component_id"]].append(r["doc_id"])
    assert len(rows) == odd_docs.count()
    assert sorted(groups[1]) == [1, 6] and sorted(groups[2]) == [2, 3, 4] and groups[7] == [7, 7] and groups[None] == [None]
    assert simhash.near_duplicate_groups(no_docs).count() == 0


# Line deduplication

def test_edit_similarity_matches_the_distance_table():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(5)
    for _ in range(500):
        a, b = ("".join(rng.choices("abé", k=rng.randrange(9))) for _ in range(2))
        assert line_dedup.edit_similarity(a, b) == pytest.approx(1 - distance(a, b) / max(len(a), len(b), 1))
        most = rng.randrange(6)
        assert not line_dedup.few_edits(a, b, most, anchor=2) or distance(a, b) <= most


def test_repeated_lines_go_and_first_ones_stay(spark, odd_docs, no_docs):
    line, other = prose(20, 30), prose(21, 30)
    edited = line.upper().replace(" ", ", ", 3) + "!"
    docs = spark.createDataFrame([
        (1, f"{line}\nshort line\n{other}"), (2, f"short line\n{edited}\nnew"), (3, other), (4, None), (5, ""),
    ], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["text"], r["n"]) for r in line_dedup.remove_repeated_lines(docs, removed_col="n").collect()}
    assert got == {1: (f"{line}\nshort line\n{other}", 0), 2: ("new", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}
    out = line_dedup.remove_repeated_lines(odd_docs)
    assert out.columns == odd_docs.columns and out.count() == odd_docs.count()
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def test_edited_lines_are_found_as_by_comparing_all_pairs(spark):
    rng = random.Random(8)
    lines = [prose(100 + i, rng.choice([2, 4, 7, 8, 12, 20, 45])) for i in range(120)]
    for line in lines[:100]:
        words = line.split()
        at = rng.randrange(len(words))
        words[at] = rng.choice([words[at] + "x", words[at][1:], rng.choice(WORDS)])
        lines.append(" ".join(words))
    rng.shuffle(lines)
    plain = [b" ".join(line_dedup.normalised_lines(t)[0]).decode() for t in lines]
    root = list(range(len(lines)))
    for y in range(len(lines)):
        for x in range(y):
            if line_dedup.edit_similarity(plain[x], plain[y]) >= 0.8:
                old, new = root[y], root[x]
                root = [new if r == old else r for r in root]
    first = {r: root.index(r) for r in root}
    expected = {i for i, r in enumerate(root) if first[r] != i}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    got = {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()}
    assert got <= expected and len(got) >= 0.9 * len(expected) > 60


def test_texts_passed_over_are_never_similar():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abc ", k=rng.randrange(1, 12))) for _ in range(150)]
    linked = list(range(len(texts)))
    for x, y in line_dedup.link_similar(texts, np.zeros(len(texts)), 0.8):
        linked = [linked[x] if r == linked[y] else r for r in linked]
    for y in range(len(texts)):
        for x in range(y):
            assert linked[x] == linked[y] or line_dedup.edit_similarity(texts[x], texts[y]) < 0.8


def test_distance_stops_early_only_where_it_is_settled():
    rng = random.Random(5)
    for _ in range(300):
        a = "".join(rng.choices("abcd ", k=rng.randint(60, 400)))
        cut, moved = rng.randint(0, len(a) // 4), rng.randint(0, len(a) // 8)
        b = "".join(c for c in a[cut:] if rng.random() > 0.05) + a[:moved]
        exact = line_dedup.edit_similarity(a, b)
        assert (line_dedup.edit_similarity(a, b, 0.8) >= 0.8) == (exact >= 0.8)


def test_texts_of_other_letters_need_no_distance(monkeypatch):
    # Made-up texts that share half of their runs of three characters, in which the other letters differ.
    texts = ["abcdefghij" * 20 + "klmnopqrst" * 20, "abcdefghij" * 20 + "uvwxyz0123" * 20]
    monkeypatch.setattr(line_dedup, "edit_similarity", lambda *_: pytest.fail("compared"))
    assert line_dedup.link_similar(texts, np.zeros(2), 0.8) == []


def test_texts_that_meet_twice_are_compared_once():
    base = prose(3, 60)
    texts = [f"{base} {word}" for word in ("one", "two", "three")]
    # The first two also meet in group 7, which compares them.
    assert line_dedup.link_similar(texts, np.zeros(3), 0.8, [[7], [7], []]) == [(0, 2), (1, 2)]
    assert line_dedup.link_similar(texts[:2], np.zeros(2), 0.8, [[7], [7, 8]]) == []
    assert line_dedup.link_similar(texts[:2], np.zeros(2), 0.8, [[7], [8]]) == [(0, 1)]


def test_comparisons_are_spread_over_all_tasks(spark):
    # Few bytes may take long to compare, so small partitions stay apart.
    docs = spark.createDataFrame([(i, f"the quick brown fox jumps over {i * 'very '}lazy dogs") for i in range(9)], "doc_id long, text string")
    lines = line_dedup._occurrences(docs).select("hash", "blocks")
    links = line_dedup._similar_lines(lines, docs, 0.8, 256)
    assert links.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_crowded_blocks_keep_every_link(spark):
    base = prose(30, 80).split()
    lines = [" ".join(base[:-1] + [f"{base[-1]}{chr(97 + i)}"]) for i in range(26)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id bigint, text string")
    few, many = (line_dedup.repeated_lines(docs, chunk=c).count() for c in (4, 256))
    assert few == many > 0


# Classifiers

def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    bad = ["wretchling", "gloomfiend", "muckbrain", "sourtoad"]  # invented insults
    rows = []
    for i in range(400):
        words = prose(i + 100, 80).split()
        if i % 4 == 0:
            words[10:60:12] = random.Random(i).choices(bad, k=5)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    tested = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("p")).collect()
    assert [r for r in tested if (r["p"] >= 0.3) != r["toxic"]] == []
    assert all(0 <= r["p"] <= 1 for r in odd_docs.select(toxicity.toxicity_score(F.col("text"), model).alias("p")).collect())
    unlearned = toxicity.fit_toxicity(no_docs, docs.select("doc_id", "toxic").limit(0))
    assert docs.select(toxicity.toxicity_score(F.col("text"), unlearned).alias("p")).where("p > 0.01").count() == 0


def test_quality_from_positives_only(spark, odd_docs, no_docs):
    def junk(i):
        return " ".join(w + random.Random(i).choice(["###", "$$$", " |"]) for w in prose(i, 50).split())

    rows = [(i, junk(i) if i % 5 == 0 else prose(i, 50 + i % 40), int(i % 5 != 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit_quality(docs, docs.where("quality = 1 and doc_id < 1000"))
    assert 0.7 < model.prior < 0.9
    tested = docs.where("doc_id >= 1000").select("quality", quality_classifier.quality_score(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == r["quality"] for r in tested]) > 0.98
    assert odd_docs.select(quality_classifier.quality_score(F.col("text"), model).alias("p")).where("p between 0 and 1").count() == 11
    unlearned = quality_classifier.fit_quality(no_docs, no_docs)
    assert docs.limit(3).select(quality_classifier.quality_score(F.col("text"), unlearned).alias("p")).distinct().first()["p"] == 0.5


# Quality rules

def slow_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark, odd_docs):
    texts = [prose(1, 30) + "\n" + prose(1, 30) + " $$ | x", "a " * 40, "b\n\n b\nb \nb", "w " + "1 2 3 4 5 6 7 8 9 " * 2, "🙂#\u0085é"]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame([(99, t) for t in texts], "doc_id bigint, text string"))
    rows = quality_rules.text_counts(docs, keep=("text",)).collect()
    for r in rows:
        assert slow_counts(r["text"]) == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])


def test_cutoffs_are_proved_by_exact_bounds(spark, odd_docs, no_docs):
    from math import comb

    rows = [(i, "# " * (i % 500 == 0) + prose(i, 25), "en" if i < 2500 else None) for i in range(2600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").unionAll(
        spark.createDataFrame([(9999, "### " * 9 + prose(3, 9), "en")], "doc_id bigint, text string, lang string"))
    labels = docs.where("doc_id < 9999").select("doc_id", F.lit(1).alias("quality"))
    judged = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs, labels, allowed=0.05).collect()}
    assert not judged[9999]["passed"] and "symbols" in judged[9999]["broken"]
    assert sum(not r["passed"] for i, r in judged.items() if i < 9999) <= 0.05 * 2600
    assert all(judged[i]["passed"] for i in range(2500, 2600))  # 100 labels prove nothing
    tail = spark.range(1).select(F.exp(quality_rules._binomial_tail(F.lit(4), F.lit(60), 0.1)).alias("p")).first()["p"]
    assert tail == pytest.approx(sum(comb(60, k) * 0.1 ** k * 0.9 ** (60 - k) for k in range(5)))
    odd = quality_rules.apply_quality_rules(odd_docs.withColumn("lang", F.lit(None).cast("string")), labels)
    assert odd.where("passed").count() == odd_docs.count()
    assert quality_rules.apply_quality_rules(no_docs.withColumn("lang", F.lit("en")), labels).count() == 0


# Token files

def test_simple_8b_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([], dtype=np.uint64), np.zeros(1000), np.array([2 ** 64 - 1, 0, 2 ** 60, 2 ** 60 - 1, 5], dtype=np.uint64),
                rng.integers(0, 50_000, 200_000), rng.integers(0, 2, 70_000), 2 ** rng.integers(0, 63, 5000)):
        ids = np.asarray(ids, dtype=np.uint64)
        assert (token_ids.unpack(*token_ids.pack(ids), len(ids)) == ids).all()


def test_token_file_holds_the_tokenizers_ids(spark, odd_docs, no_docs, out_dir):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    assert 50256 in plain.encode("<|endoftext|> x", add_special_tokens=False).ids
    token_ids.write_token_file(odd_docs, out_dir, file, end_id=2)
    rows = sorted(token_ids.read_token_file(spark, out_dir).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    texts, start = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}, 0
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert ids == plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2] and r["start"] == start
        start += len(ids)
    token_ids.write_token_file(no_docs, out_dir + "-empty", file)
    assert token_ids.read_token_file(spark, out_dir + "-empty").count() == 0


# Personal data (made-up addresses and numbers)

def test_personal_data_formats(spark, odd_docs, no_docs):
    text = "é a.b@c.example x@y 10.0.0.256 1.2.3.4 card 4111 1111 1111 1111 or 4111111111111112, +1 (212) 555-0100"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.strict_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    rows = [(i, f"{prose(i, 9)} +1 (212) 555-{i:04d} {prose(i, 5)} {i + 10 ** 9} x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = personal_data.fit_span_model(docs)
    strict, spans = personal_data.span_finder(model)("please call (212) 555-0177 now")
    assert strict == [] and spans == [(12, 3, 26)]
    shown = spark.createDataFrame([("mail a@b.example or +1 212 555 0100.",)], "t string").withColumn(
        "s", personal_data.personal_spans(F.col("t"), model)).select(personal_data.redact(F.col("t"), F.col("s.spans"))).first()[0]
    assert shown == "mail <email> or <phone>."
    assert odd_docs.select(personal_data.personal_spans(F.col("text"), personal_data.fit_span_model(no_docs)).alias("s")).where(
        "size(s.spans) = 0").count() == odd_docs.count()


def test_strict_formats_match_their_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(6)
    for text in ["a@b.c_d@e.f", "a@b.c.@d.e"] + ["".join(rng.choice("ab1.@_-% ") for _ in range(40)) for _ in range(20_000)]:
        found = personal_data.strict_spans(text)
        assert [(s, e) for s, k, e in found if k == 0] == [m.span() for m in email.finditer(text)]
        assert [(s, e) for s, k, e in found if k == 1] == [m.span() for m in ip.finditer(text)]


@pytest.mark.parametrize("text", ["7" * 1_000_000, "@" + "a" * 1_000_000, "+1 212 555 0100 " * 60_000])
def test_long_runs_take_linear_time(text):
    start = time.process_time()
    personal_data.examples(text)
    assert time.process_time() - start < 60


def test_samples_are_found_among_any_number_of_rows(spark):
    rows = spark.range(200_000)
    assert 1700 < rows.where(fitting.hashed_share("id", 0.01)).count() < 2300
    assert rows.where(fitting.hashed_share("id", 1.0)).count() == 200_000
    # 8,000 of 100 billion rows; the bound of the comparison must not round down to nothing.
    bound = re.findall(r"\d+", str(fitting.hashed_share("id", 8000 / 1e11)))[-1]
    assert int(bound) / 2 ** 63 == pytest.approx(8e-8)


# Benchmark decontamination

def test_reworked_questions_are_found(spark, odd_docs, no_docs):
    item = "A baker named Ruth sells 12 loaves for 3 dollars each, then Ruth gives 12 loaves away and counts what is left."
    changed = item.replace("Ruth", "Omar").replace("12", "40").replace("3 dollars", "7 euros")
    mixed = changed.replace("gives 40", "gives 41").replace("then Omar", "then Lena")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    docs = spark.createDataFrame([
        (1, prose(1, 50) + " " + item + " " + prose(2, 50)), (2, "so " + changed), (3, mixed), (4, prose(4, 80)), (None, item),
        (5, " ".join(item.split()[:8]))], "doc_id bigint, text string")
    got = {r["doc_id"]: r["item_id"] for r in decontamination.leaked_items(docs, bench).collect()}
    assert got == {1: 1, 2: 1, None: 1}
    assert decontamination.leaked_items(odd_docs, bench).count() == 0
    assert decontamination.leaked_items(no_docs, bench).count() == decontamination.leaked_items(docs, bench.limit(0)).count() == 0


# Sampled segmentations

@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_segmentations_decode_to_their_text(odd_docs, no_docs, model_file):
    rows = segmentations.sampled_segmentations(odd_docs, model_file, k=3)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    seen = collections.defaultdict(set)
    for r in rows.withColumn("back", segmentations.decoded(F.col("ids"), model_file)).collect():
        assert r["back"] == texts[r["doc_id"]] and 0 <= r["inclusion"] <= 1
        seen[r["doc_id"]].add(tuple(r["ids"]))
    assert len(seen[1]) == 3 and seen[2] == seen[3] == {()}
    assert segmentations.sampled_segmentations(no_docs, model_file).count() == 0


def test_crowded_hash_table_finds_every_key():
    rng = random.Random(5)
    entries = {rng.randrange(1 << 40): i for i in range(5000)}
    keys, values = segmentations._hash_table(entries)
    slots, known = segmentations._look_up(keys, np.array([*entries, *range(1 << 40, (1 << 40) + 5000)]))
    assert known.tolist() == [True] * len(entries) + [False] * 5000
    assert values[slots[known]].tolist() == list(entries.values())


def test_characters_without_a_piece_are_spelled_in_bytes(model_file):
    vocabulary = segmentations.load_vocabulary(model_file)
    text = "a\u00ff\u4e9c b\U0001f9ff\U00010348c \x01"
    for (found,) in segmentations.sample_segmentations([text] * 3, np.arange(3), vocabulary, k=1):
        assert segmentations.decode_ids(found[0].tolist(), vocabulary) == text


def test_samples_follow_the_exact_distribution(model_file):
    vocabulary, n = segmentations.load_vocabulary(model_file), 20_000
    (every,) = segmentations.sample_segmentations(["hey"], np.arange(1), vocabulary, 50)
    exact = {tuple(ids): np.exp(p) for ids, p, _ in every}
    assert sum(exact.values()) == pytest.approx(1)
    first, drawn = collections.Counter(), collections.Counter()
    for some in segmentations.sample_segmentations(["hey"] * n, np.arange(n), vocabulary, 2):
        first[tuple(some[0][0])] += 1
        drawn.update(tuple(ids) for ids, _, _ in some)
    for ids, p in exact.items():
        both = p + sum(q * p / (1 - q) for other, q in exact.items() if other != ids)
        assert first[ids] / n == pytest.approx(p, abs=0.01) and drawn[ids] / n == pytest.approx(both, abs=0.01)


# Archive revisits (made-up crawl records)

def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    page = "http://www.Site.example:80/a/?b=2&a=1&utm_source=x#top"
    rows = [
        ("r1", page, day(0), "response", 200, {"ETag": '"1"', "Content-Length": "5", "Age": "1"}, "old"),
        ("r2", "https://site.example/a?a=1&b=2", day(50), "response", 200, {"etag": '"2"', "Content-Length": "6"}, "new"),
        ("v1", page, day(49), "revisit", 304, {"ETag": 'W/"1"', "Content-Length": "0", "Age": "9"}, None),
        ("v2", page, day(200), "revisit", 304, {"ETag": '"1"'}, None), ("v3", page, day(-1), "revisit", 304, None, None),
        ("v4", None, day(1), "revisit", 304, {}, None), ("v5", page, None, "revisit", 304, {}, None),
        ("v6", page, day(50), "revisit", 304, {}, None)]
    records = spark.createDataFrame(
        rows, "record_id string, url string, date timestamp, type string, status int, headers map<string,string>, body string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r["outcome"], r["refers_to"], r["body"]) for k, r in got.items()} == {
        "v1": ("resolved", "r1", "old"), "v2": ("changed", "r2", None), "v3": ("missing", None, None),
        "v4": ("missing", None, None), "v5": ("missing", None, None), "v6": ("resolved", "r2", "new")}
    assert got["v1"]["headers"] == {"etag": 'W/"1"', "content-length": "5", "age": "9"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
