"""Each operator against a plain computation, and on odd and empty tables."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kiln.llm import (benchmark_leaks, components, language_model, licenses, line_windows, mixing, near_duplicates,
                      quality, secrets, token_files, toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string"


def _toxic_model(spark):
    rows = [(i, f"word{i % 7} other thing " + ("vilestuff horrid" if i % 2 else "plain"), i % 2) for i in range(400)]
    return toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


OPERATORS = {
    "language model": lambda s, d: language_model.language_scores(d),
    "line windows": lambda s, d: line_windows.remove_repeated_lines(d),
    "licenses": lambda s, d: licenses.license_findings(d),
    "secrets": lambda s, d: secrets.find_secrets(d, secrets.train_ratio(secrets.labelled_strings(d))),
    "quality": lambda s, d: quality.quality_verdicts(d),
    "good documents": lambda s, d: quality.keep_good_documents(d),
    "tokens": lambda s, d: token_files.stored_tokens(d, TOKENIZER),
    "mixing": lambda s, d: mixing.mixing_rates(d, d),
    "mixed documents": lambda s, d: mixing.mixed_documents(d, d),
    "toxicity": lambda s, d: toxicity.toxicity_scores(d, _toxic_model(s)),
    "near duplicates": lambda s, d: near_duplicates.near_duplicate_groups(d),
    "one per group": lambda s, d: near_duplicates.keep_one_per_group(d),
    "benchmark": lambda s, d: benchmark_leaks.benchmark_leaks(d, d.where("doc_id < 9").selectExpr("doc_id item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd_docs, name):
    ids = {r[0] for r in OPERATORS[name](spark, odd_docs).collect()}
    assert ids <= {None, *range(1, 11)} and ids
    assert OPERATORS[name](spark, odd_docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    draw, texts = random.Random(3), []
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(40)]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(40)] = f"x{draw.randrange(9999)}"
            texts.append(" ".join(copy))
    sets = [set(zip(w, w[1:])) for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, shingle=2).collect()
    assert {r["id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_repeated_rows_of_a_kept_document_leave_one(spark):
    text, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"x{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, other), (3, other), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = near_duplicates.keep_one_per_group(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3, 4]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 90: 90, 91: 90}


def test_repeated_passages_keep_their_first_place(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ne\ny"), (3, "b\nc"), (4, "q\na\nb\nc\nq")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: (r["text"], r["n_removed"]) for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("x\ny", 4), 3: ("b\nc", 0), 4: ("q\nq", 3)}


def _without_repeats(texts: dict[int, str]) -> dict[int, list[str]]:
    """The words that stay, by comparing whole windows of text in order."""
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        lines = []
        for line in (x.split() for x in text.split("\n")):
            keys = [(xxhash.xxh64_intdigest(w, 42) + 2**63) % 2**64 for w in line]
            cuts = [k for k in range(3, len(line) - 3)
                    if keys[k] < min(keys[k - 3:k]) and keys[k] <= min(keys[k + 1:k + 4])]
            lines += [line[a:b] for a, b in itertools.pairwise([0, *cuts, len(line)]) if b > a]
        gone = set()
        for k in range(len(lines) - 2):
            window = tuple(map(tuple, lines[k:k + 3]))
            gone |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        left[i] = [w for k, part in enumerate(lines) if k not in gone for w in part]
    return left


def test_repeated_passages_equal_a_plain_search(spark):
    draw, texts = random.Random(8), {}
    passages = [" ".join(f"p{k}x{draw.randrange(60)}" for _ in range(70)) for k in range(6)]
    for i in range(150):
        parts = [" ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(30))) for _ in range(5)]
        parts.insert(draw.randrange(6), draw.choice(passages))
        texts[i] = "".join(part + draw.choice([" ", "\n"]) for part in parts).rstrip()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["id"]: r["text"].split() for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found == _without_repeats(texts)
    assert sum(map(len, found.values())) < 0.65 * sum(len(t.split()) for t in texts.values())


def test_repeated_runs_of_words_are_removed_inside_lines(spark):
    """Of a run of 50 words only the ends may stay, and nothing else is touched."""
    draw = random.Random(4)
    own = [[f"d{i}w{draw.randrange(9999)}" for _ in range(150)] for i in range(40)]
    run = [f"r{k}n{draw.randrange(9999)}" for k in range(90)]
    rows, at = [(0, " ".join(own[0] + run + own[0][::-1]))], {}
    for i in range(1, 40):
        at[i], part = draw.randrange(150), run[(start := draw.randrange(40)):start + 50]
        rows.append((i, " ".join(own[i][:at[i]] + part + own[i][at[i]:])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r["text"].split() for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found.pop(0) == rows[0][1].split()
    kept = [sum(w[0] == "r" for w in words) for words in found.values()]
    assert all([w for w in words if w[0] == "d"] == own[i] for i, words in found.items())
    assert max(kept) <= 35 and sum(kept) / len(kept) < 20


def test_repeated_lines_go_whole(spark):
    run = "\n".join(" ".join(f"r{k}n{i}" for i in range(30)) for k in range(3))
    rows = [(0, run), (1, f"head line\n{run}\nlast line"), (2, f"head\n\n{run}"), (3, f"{run}\n"), (4, run)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in line_windows.remove_repeated_lines(docs).collect()}
    assert found == {0: (run, 3, 0), 1: ("head line\nlast line", 5, 3), 2: ("head\n", 5, 3), 3: ("", 4, 4), 4: ("", 3, 3)}


def test_license_places_labels_and_edited_notice(spark):
    rows = [(1, "All rights reserved, CC-BY; all rights reserved"), (2, "cc  by nc"),
            (3, "Licensed under the old Apache License, Version 2"), (4, "all the rights are reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: ([tuple(p) for p in r["places"]], r["labels"]) for r in licenses.license_findings(docs).collect()}
    assert found[1] == ([(0, 3, "reserved"), (3, 5, "cc-by"), (5, 8, "reserved")], ["cc-by", "reserved"])
    assert found[2][0] == [(0, 2, "cc-by")]
    assert found[3] == ([], ["apache"])
    assert found[4] == ([], [])


def test_secret_forms_and_random_strings(spark, sf_dir):
    # Made up for the test: none of these is a real credential.
    key, unknown = "AKIA" + "Q7" * 8, "zX9qL2vB7nK4tR8wJ3pY6mD1"
    text = f'é password: "abc12" token=abcdef {key} {unknown} internationalization_of_everything2'
    ordinary = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ratio = secrets.train_ratio(secrets.labelled_strings(ordinary))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secrets.find_secrets(docs, ratio).first()["spans"]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans] == [
        ("assign", "token=abcdef"), ("access", key), ("random", unknown)]


def test_random_strings_are_told_from_identifiers_with_digits(spark, sf_dir):
    # Drawn or made up for the test: none of these is a real credential.
    ratio = secrets.train_ratio(secrets.labelled_strings(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    drawn = [s for s in secrets.random_strings(2000, seed=9) if secrets.UNKNOWN.fullmatch(s)]
    found = sum(secrets.looks_random(s, ratio, 0.5) for s in drawn)
    assert found >= 0.95 * len(drawn) > 1500
    ordinary = ["invoice-0000012345", "backup_2023-11-05_final", "chapter12-section34-page56", "customer_order_000017",
                "release-20240131-candidate2", "international_standard_9001"]
    assert [s for s in ordinary if secrets.looks_random(s, ratio, 0.5)] == []


def test_variants_of_a_license_are_told_apart(spark):
    rows = [(1, "Licensed under CC BY 4.0"), (2, "licensed under CC BY-NC 4.0"), (3, "Licensed under cc by sa 4.0"),
            (4, "licensed under cc-by-nc"), (5, None)]
    found = licenses.license_findings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["labels"] for r in found} == {
        1: ["cc-by"], 2: ["cc-by", "cc-by-nc"], 3: ["cc-by", "cc-by-sa"], 4: ["cc-by"], 5: []}


def test_repeated_windows_equal_a_plain_count():
    draw = random.Random(1)
    for _ in range(200):
        words = [b"%d" % draw.randrange(3) for _ in range(draw.randrange(30))]
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert quality.repeated_window_words(words) == len(covered)


def test_hosts_with_many_failures_lose_doubtful_documents(spark):
    good, doubtful = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}#" for i in range(20))
    rows = [(i, good, None, "clean") for i in range(200)] + [(900, doubtful, None, "clean")]
    rows += [(1000 + i, doubtful if i % 2 else good, None, "dirty") for i in range(100)]
    kept = {r["doc_id"] for r in quality.keep_good_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {*range(200), 900, *range(1000, 1100, 2)}


def test_documents_without_an_id_are_judged(spark):
    good, copy = (" ".join(f"{c}{i}" for i in range(30)) for c in "gc")
    docs = spark.createDataFrame([(1, copy, None, "s"), (None, copy, None, "s"), (None, good, None, "s"),
                                  (None, "too short", None, "s")], DOCS)
    passed = corpus_pipeline.quality_rules(spark, docs, "")
    assert sorted(r["text"] for r in passed.collect()) == [copy, copy, good]
    kept = {r["text"]: r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, passed, "").collect()}
    assert set(kept) == {copy, good} and kept[copy] == 1


def test_tokens_equal_the_tokenizer_and_files_hold_them(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(TOKENIZER)
    texts = ["a  b", "a   b\n  c", " lead", "", "it's <|endoftext|> x", "é  b \t c", "same same same"]
    want = [[*plain.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = token_files.write_tokens(docs, f"{spark.sparkContext.getCheckpointDir()}/round-trip", TOKENIZER)
    rows = token_files.read_tokens(spark, folder).orderBy("start").collect()
    assert [r["ids"] for r in rows] == want
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, want[:-1])]).tolist()


def test_reading_tokens_back_frees_the_memory_of_encoding():
    one = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([0]), pa.array([2]), pa.array([[5, 0]], pa.list_(pa.int32()))],
                                     names=["doc_id", "start", "n_tokens", "ids"])
    token_files.encode(["some words"], TOKENIZER, 0)
    assert token_files._pieces.cache_info().currsize == 1
    found, = token_files._digested(iter([one]))
    assert found.column(3).to_pylist() == [zlib.crc32(np.array([5, 0], "<u4").tobytes())]
    assert token_files._pieces.cache_info().currsize == 0


def test_mix_meets_its_targets(spark):
    rows = [(i, ("the and of " if i % 4 else "der und von ") * 10, "en" if i % 4 else "de", "s") for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mixing_rates(docs, docs, {"en": 0.5, "de": 0.5}).withColumn("w", F.expr("n_words * rate"))
    en, de = found.select(F.sum(F.expr("w * memberships['en']")), F.sum(F.expr("w * memberships['de']"))).first()
    assert abs(en - de) < 0.02 * de


def test_leaks_survive_edits_and_clean_texts_stay(spark):
    item = [f"q{i}" for i in range(30)]
    edited = [w if i % 6 else f"new{i}" for i, w in enumerate(item)]
    filler = [f"f{i}" for i in range(100)]
    rows = [(1, " ".join(filler + item + filler)), (2, " ".join(filler + edited).upper()), (3, " ".join(filler)),
            (4, " ".join(filler + item[:5]))]
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                            spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    best = {r["id"]: (r["item_id"], r["first_word"], r["end_word"]) for r in found.collect()}
    assert set(best) == {1, 2} and best[1] == (5, 100, 130)


def test_a_few_words_of_an_item_are_no_leak(spark):
    filler = [f"f{i}" for i in range(100)]
    long, short = [f"q{i}" for i in range(203)], ["what", "is", "this", "thing"]
    rows = [(1, " ".join(filler + long[-3:] + filler)), (2, " ".join(filler + short + filler)),
            (3, " ".join(filler + long + filler)), (4, " ".join(short))]
    items = spark.createDataFrame([(5, " ".join(long)), (6, " ".join(short))], "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r["id"], r["item_id"]) for r in found} == {(3, 5), (4, 6)}


def test_language_scores_equal_plain_counts_and_beat_them(spark):
    draw = random.Random(5)
    texts = [" ".join(f"{'ab'[i % 2]}{draw.randrange(20)}" for _ in range(60)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_model.language_scores(docs, ~language_model.held_out(), rate=0.3).withColumn(
        "held_out", language_model.held_out()).collect()
    held = {r["id"] for r in found if r["held_out"]}
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in [*t.split(), "\n"])
    total = sum(counts.values())
    for r in found:
        words = [*texts[r["id"]].split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(words)
    assert sum(r["score"] - r["base_score"] for r in found if r["held_out"]) > 0


def test_context_tells_rare_words_apart(spark):
    """Each of 4,000 equally rare words follows a word of its own; only the order of words differs between texts."""
    draw = random.Random(6)
    pairs = [(f"a{i}", f"b{i}") for i in range(4000)]
    common = [f"c{i}" for i in range(1100)]
    texts = [" ".join([*common, *(w for pair in draw.sample(pairs, 400) for w in pair)]) for _ in range(300)]
    words = texts[0].split()[1100:]
    swapped = " ".join([*common, *(w for a, b in zip(words[::2], [*words[3::2], words[1]], strict=True) for w in (a, b))])
    docs = spark.createDataFrame([*enumerate(texts), (1000, swapped)], "doc_id long, text string").repartition(2)
    scores = language_model.language_scores(docs, F.col("id") < 1000, rate=0.3)
    found = {r["id"]: r for r in scores.where("id in (0, 1000)").collect()}
    assert found[0]["base_score"] == pytest.approx(found[1000]["base_score"])
    assert found[0]["score"] > found[1000]["score"] + 50


def test_common_words_are_bounded_by_a_count(spark):
    counts = spark.createDataFrame([(b"w%d" % i, 1 + 1000 // (i + 1)) for i in range(500)], "word binary, c long")
    assert language_model.common_words(counts, 500).count() == 500
    found = {bytes(r["word"]): r["c"] for r in language_model.common_words(counts, 100).collect()}
    assert 80 <= len(found) <= 100 and set(found) == {b"w%d" % i for i in range(len(found))}
    assert language_model.common_words(counts.limit(0)).count() == 0


def test_steps_add_up_the_changes_of_rows_that_repeat():
    draw = np.random.default_rng(5)
    rows = np.minimum(draw.zipf(1.3, 4096), 8192) - 1
    values = draw.random((4096, 33), np.float32)
    distinct, count, sums = language_model._summed(values, rows)
    expected = np.zeros((8192, 33))
    np.add.at(expected, rows, values)
    assert distinct.tolist() == sorted(set(rows.tolist()))
    assert count.tolist() == np.bincount(rows)[distinct].tolist()
    assert np.allclose(sums, expected[distinct], rtol=1e-4)
    assert language_model._widest(values).tolist() == values.max(axis=1).tolist()


def test_toxic_words_and_their_compounds_score_higher(spark):
    texts = ["plain other thing", "a vilestuff thing", "a horrid other vilestuff", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r["id"]: r["score"] for r in toxicity.toxicity_scores(docs, _toxic_model(spark)).collect()}
    assert min(score[1], score[2]) > max(score[0], score[3])
    assert re.fullmatch(rb".*vilestuff.*", _toxic_model(spark)[0])


def test_large_group_near_the_threshold_needs_few_pairs(spark, monkeypatch):
    """Edited copies of one text: some are linked with it, others only with each other or with none."""
    draw = random.Random(11)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(300):
        copy = list(base)
        for _ in range(draw.choice([0, 2, 4, 6, 8, 9])):
            copy[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        rows.append((i, copy))
    rows += [(1000 + i, [*rows[i][1][:-1], "end"]) for i in range(0, 300, 10)]
    sets = {i: set(itertools.pairwise(words)) for i, words in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = {i: i for i in sets}
    for _ in sets:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            break
    compared, plain = [], near_duplicates.pairs_left_open
    monkeypatch.setattr(near_duplicates, "pairs_left_open", lambda *a: compared.append(plain(*a)) or compared[-1])
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, shingle=2).collect()
    assert len(set(least.values())) > 10
    assert {r["id"]: r["component_id"] for r in found} == least
    assert 10 * compared[0].count() < len(rows) * (len(rows) - 1) // 2


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch, scratch_dir):
    """A task would hold all 32 MB at once if a batch were bounded by its number of rows alone."""
    def noted(batches):
        for i, batch in enumerate(batches):
            with open(f"{scratch_dir}/{os.getpid()}-{i}", "w") as file:
                file.write(str(batch.nbytes))
            yield batch

    plain = near_duplicates.sketches
    monkeypatch.setattr(near_duplicates, "sketches",
                        lambda docs, *a: plain(docs.mapInArrow(noted, "id long, text binary"), *a))
    docs = spark.range(32, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("same word "), 100_000).alias("text"))
    found = near_duplicates.near_duplicate_groups(docs).collect()
    sizes = [int(open(f"{scratch_dir}/{name}").read()) for name in os.listdir(scratch_dir)]
    assert {r["component_id"] for r in found} == {0} and len(found) == 32
    assert sum(sizes) >= 32_000_000 and max(sizes) < 8_000_000
