"""The text operators against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import io
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm import (decontamination, fingerprints, language_id, line_dedup, lm_scoring, near_dedup, pieces,
                         queries, substring_dedup, toxicity, warc)
from stratus.llm.cells import connect
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, key long"


def table(spark, texts, langs=None):
    """Documents with ids from 0, and two extra columns named like internal ones."""
    rows = [(n, text, langs[n] if langs else "en", None, None, "extra", 7) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, edited copies, a shared passage, and odd values."""
    chance = random.Random(3)
    words = [f"w{n}" for n in range(3000)]
    plain = [" ".join(chance.choices(words, k=chance.randint(40, 150))) for _ in range(40)]
    passage = " ".join(chance.choices(words, k=50))
    edited = plain[0].split()
    edited[20] = "changed"
    return [*plain, plain[0], plain[0], " ".join(edited), f"{plain[1]} {passage}", f"{passage} {plain[2]}",
            "x " * 5000, None, "", " \n\t", "one two", "One two", "é" * 50]


def test_passages_match_brute_force(spark, texts):
    split = [(text or "").encode().split() for text in texts]
    counts = Counter(tuple(words[n:n + 35]) for words in split for n in range(len(words) - 34))
    expected = {}
    for number, words in enumerate(split):
        covered = {m for n in range(len(words) - 34) if counts[tuple(words[n:n + 35])] > 1 for m in range(n, n + 35)}
        expected[number] = b" ".join(word for n, word in enumerate(words) if n not in covered).decode()
    for max_group in (substring_dedup.MAX_GROUP, 2):
        found = substring_dedup.remove_repeated_passages(table(spark, texts), max_group=max_group)
        assert {row[0]: row[1] for row in found.select("document.doc_id", "kept_text").collect()} == expected


def test_near_duplicates_match_brute_force(spark, texts):
    sets = [set(near_dedup.shingles((text or "").encode()).tolist()) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_dedup.find_near_duplicates(table(spark, texts)).collect()
    assert {row.id: row.component_id for row in found} == dict(enumerate(group))
    assert {row.id for row in found if row.kept} == set(group)
    assert {row.id: row.n_shingles for row in found} == {n: len(s) for n, s in enumerate(sets)}


def variants(count: int, common: int, own: int, seed: int) -> list[str]:
    """Texts that each have ``own`` words of their own at random places of ``common`` shared ones."""
    chance = random.Random(seed)
    found = []
    for number in range(count):
        words = [f"b{n}" for n in range(common)]
        for place in chance.sample(range(common), own):
            words[place] = f"c{number}.{place}"
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 100])
def test_copies_join_through_their_original(spark, block, monkeypatch):
    """Copies that resemble one original but not each other, in crowded regions and in groups of several blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = [" ".join(f"b{n}" for n in range(300)), *variants(1500, 300, 7, 5)]
    sets = [near_dedup.shingles(text.encode()) for text in texts]
    linked = near_dedup.similar(sets, 75)
    assert linked[0].all() and linked.mean() < 0.1
    assert {row.component_id for row in near_dedup.find_near_duplicates(table(spark, texts)).collect()} == {0}


def test_texts_of_one_template_stay_apart(spark):
    chance = random.Random(6)
    texts = [" ".join([*(f"t{n}" for n in range(100)), *(f"w{chance.random()}" for _ in range(60))]) for _ in range(1500)]
    assert all(row.kept for row in near_dedup.find_near_duplicates(table(spark, texts)).collect())


def test_similarity_of_sets_is_exact():
    chance = np.random.default_rng(1)
    sets = [np.unique(chance.integers(0, limit, size)).astype(np.uint64) for limit in (20, 9000) for size in (1, 15, 40, 9000, 30000)]
    for percent in (30, 75, 100):
        found = near_dedup.similar(sets, percent)
        assert all(found[a, b] == (100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b])))
                   for a in range(len(sets)) for b in range(len(sets)) if a != b)


def test_groups_of_stored_documents_match_all_pairs(spark):
    """Recall on a thousand documents: no link of the comparison of all pairs is missing."""
    documents = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    rows = documents.orderBy("doc_id").collect()
    filled = [(row["doc_id"], shingles) for row in rows if len(shingles := near_dedup.shingles((row["text"] or "").encode()))]
    groups = connect(near_dedup.similar([shingles for _, shingles in filled], 75))
    expected = {row["doc_id"]: row["doc_id"] for row in rows} | {filled[n][0]: filled[first][0] for n, first in enumerate(groups)}
    assert {row.id: row.component_id for row in near_dedup.find_near_duplicates(documents).collect()} == expected


def test_contamination_covers_every_shared_window_in_blocks(spark, texts):
    items = spark.createDataFrame([(1, " ".join(texts[3].split()[5:25])), (2, "One, TWO!"), (3, None), (4, ""),
                                   (None, " ".join(texts[4].split()[:12]))], "item_id long, text string")
    results = []
    for block in (decontamination.MAX_BLOCK_WORDS, 5):
        found = decontamination.find_contamination(table(spark, texts), items, max_block_words=block)
        results.append({row[0]: (row.spans, row["items"], row.contaminated) for row in
                        found.select("document.doc_id", "spans", "items", "contaminated").collect()})
    assert results[0] == results[1]
    assert results[0][3] == ([[5, 25]], ["1"], True)
    assert results[0][4] == ([[0, 12]], [], True)
    assert results[0][texts.index("one two")] == ([[0, 2]], ["2"], True)
    assert results[0][7] == ([], [], False)


def test_short_benchmark_items_drop_only_documents_equal_to_them(spark, tmp_path):
    # Made-up benchmark items and documents.
    long = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, "yes"), (2, "New York"), (3, long)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = table(spark, ["yes, we went to New York", "new york!", "yes " * 12, f"so {long}", "New York New York", None])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {row.doc_id for row in kept.collect()} == {0, 2, 4, 5}


def test_lines_keep_their_first_occurrence(spark):
    found = line_dedup.remove_repeated_lines(table(spark, ["a\nb\nc\nd", "x\n a\nb \nc\ny", "a\nb", None, "", "\n\n\n\n"]))
    assert [row[0] for row in found.orderBy("document.doc_id").select("kept_text").collect()] == [
        "a\nb\nc\nd", "x\ny", "a\nb", None, "", "\n\n\n\n"]


def test_fingerprints_ignore_order_and_combine(spark):
    rows = spark.createDataFrame([("a\nb\nc", "c\na\nb", "a\nc", "b")], "one string, two string, less string, part string")
    one, two, less, part = (fingerprints.fingerprint(F.col(name)) for name in rows.columns)
    same, added, removed, near = rows.select(one == two, fingerprints.combine(less, part) == one,
                                             fingerprints.combine(one, part, -1) == less,
                                             fingerprints.likeness(one, two)).first()
    assert same and added and removed and near == 1


def test_edited_copies_take_from_the_next_document(spark, texts):
    found = fingerprints.compare_with_edits(table(spark, texts)).select("document.doc_id", "edited_text").collect()
    values = [text or "" for text in texts]
    for number, edited in found:
        cut = len(values[number]) // 4
        assert edited == values[number][:len(values[number]) - cut] + values[(number + 1) % len(values)][:cut]


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(n, f"http://host/{n}\r\nx", f"<p>page {n % 90} é</p>" * 300, "extra") for n in range(200)]
    pages += [(200, None, None, ""), (201, "u", "", "")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, id string"), str(tmp_path))
    found = {row.page_id: row for row in warc.read_archives(spark, archives).collect()}
    largest = {html or "": number for number, _, html, _ in pages}
    for number, _, html, _ in pages:
        payload, row = html or "", found[number]
        assert (row.payload_bytes, row.payload_digest) == (len(payload.encode()), warc.digest_of(payload.encode()))
        first = largest[payload] == number
        assert (row.record_type, row.refers_to) == (("response", None) if first else ("revisit", largest[payload]))
        assert row.payload == (payload if first else None)


def test_archive_starts_with_its_dictionary():
    records = [warc.build_record(n, "u", f"{n} {random.Random(n).random()} text ".encode() * 600, None) for n in range(100)]
    target = io.BytesIO()
    warc.write_archive(target, records)
    assert target.getvalue()[:4] == b"\x5d\x2a\x4d\x18"
    assert list(warc.read_archive(io.BytesIO(target.getvalue()))) == records


def test_segmentations_are_the_best_and_decode_exactly():
    vocabulary = pieces.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))

    def every(word):
        if not word:
            return [(0.0, ())]
        heads = [(n, vocabulary.pieces[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in vocabulary.pieces]
        return [(piece[0] + score, piece[1] + tail) for n, piece in heads for score, tail in every(word[n:])]

    for word in (" there", " token", "ing"):
        expected = sorted((score for score, _ in every(word)), reverse=True)[:4]
        assert [score for score, _ in vocabulary.segment(word, 4)] == pytest.approx(expected)
    encoder = pieces.Encoder(vocabulary, 3)
    for text in ("Plain words, twice.\n\n  Spaced\tout ", "▁ é 漢字 🎉", "", " ", "a" * 3000):
        found = encoder.encode(text)
        assert all(vocabulary.decode(ids) == text for _, ids in found if text)
        assert [score for score, _ in found] == sorted((score for score, _ in found), reverse=True)


def test_languages_are_recognised_in_held_out_documents(spark):
    found = queries.document_languages(spark, tables_dir("sf0.01"))
    truth = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark):
    models = language_id.fit(table(spark, ["the cat and the dog"] * 6 + ["der hund und die katze"] * 6, ["en"] * 6 + ["de"] * 6))
    found = language_id.identify_languages(table(spark, ["the dog", "die katze", None, "", "123 !"]), models)
    assert [row[0] for row in found.orderBy("document.doc_id").select("language").collect()] == ["en", "de", "und", "und", "und"]


def test_toxicity_ranks_held_out_documents(spark):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet")
    rows = queries.document_toxicity(spark, tables_dir("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = (rows.score[rows.toxic == value].to_numpy() for value in (1, 0))
    assert ((toxic[:, None] > clean).mean() + (toxic[:, None] == clean).mean() / 2) > 0.9


def test_toxicity_without_examples_is_constant(spark):
    labels = spark.createDataFrame([(0, 0), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, ["a", None]), labels)
    assert {row.score for row in toxicity.score_toxicity(table(spark, ["a", None]), model).collect()} == {0.0}


def test_scores_favour_texts_like_the_target(spark):
    marked = table(spark, ["red green blue"] * 20 + ["one two three"] * 20).withColumn("good", F.col("doc_id") < 20)
    models = lm_scoring.fit_models(marked, "text", "good")
    found = lm_scoring.score_documents(table(spark, ["green blue", "two three", None, "!"]), models)
    scores = [row[0] for row in found.orderBy("document.doc_id").select("difference").collect()]
    assert scores[0] < scores[1] and scores[2:] == [None, None]


def test_counted_texts_score_like_others(spark):
    chance = random.Random(11)
    good, plain = [f"g{n}" for n in range(400)], [f"p{n}" for n in range(400)]
    made = [" ".join(chance.choices(good + plain[:200] if n % 2 else plain, k=80)) for n in range(400)]
    # Only half of the good texts are marked as such.
    marked = table(spark, [*made, None]).withColumn("good", F.expr("doc_id % 4 = 1"))
    models = lm_scoring.fit_models(marked, "text", "good")
    found = lm_scoring.score_documents(marked, models, is_target="good").select("document.doc_id", "difference").collect()
    scores = [np.array([row.difference for row in found if row.doc_id < 400 and row.doc_id % 4 == n]) for n in range(4)]
    above = (scores[1][:, None] < scores[3]).mean()
    assert 0.35 < above < 0.65
    assert max(scores[3]) < min(scores[0])


def test_short_words_are_searched_together_as_one_by_one():
    vocabulary = pieces.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    chance = random.Random(2)
    words = {"".join(chance.choices("abcdeinorst ABC19,.'é漢😀\x00", k=chance.randint(1, 40))) for _ in range(3000)}
    assert vocabulary.best_of_all(list(words)) == {word: vocabulary.best(word) for word in words}
    assert vocabulary.best_of_all([]) == {}


@pytest.mark.parametrize("records", [[b"one"], [b"same" * 5000] * 60, [bytes([n]) for n in range(80)]])
def test_small_archives_have_a_dictionary_too(records):
    records = [warc.build_record(n, None, text, None) for n, text in enumerate(records)]
    target = io.BytesIO()
    warc.write_archive(target, records)
    assert target.getvalue()[:4] == b"\x5d\x2a\x4d\x18"
    assert list(warc.read_archive(io.BytesIO(target.getvalue()))) == records


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    from stratus.llm import words

    text = " ".join(f"Word{n}" for n in range(500)).encode()
    whole = words.split_words(text, lower=True)
    monkeypatch.setattr(words, "_BLOCK", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, words.split_words(text, lower=True)))


@pytest.mark.parametrize("count", [0, 1])
def test_pipeline_takes_tiny_tables(spark, tmp_path, count):
    folder = str(tmp_path)
    table(spark, ["some words in a line"] * count).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == count


def test_pipeline_keeps_one_copy_and_drops_leaks(spark, tmp_path, texts):
    folder = str(tmp_path)
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[5])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert 5 not in kept and {1, 2, 3, 4, 6}.issubset(kept) and len(kept & {0, 40, 41, 42}) == 1
