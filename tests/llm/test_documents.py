"""Document operators on small made-up tables, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantflow.llm import class_ngrams, decontamination, exact_dedup, language_id, near_dedup, packing, prefix_counts, quality, token_files
from plantflow.llm.common import tokenizer_file
from plantflow.llm.word_encoding import WordEncoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
# Column names that operators also use for themselves.
SCHEMA = "doc_id BIGINT, text STRING, length INT, word STRING, component STRING, block INT, range INT"
DRAW = random.Random(4)
SYLLABLES = ["the", "on", "ing", "wh", "é", "ßa", "or", "ti", "es", "re", "an", "qu"]


def prose(words: int) -> str:
    return " ".join("".join(DRAW.choices(SYLLABLES, k=DRAW.randint(1, 4))) for _ in range(words))


LONG = prose(3000)
ITEM = prose(40)
# Made up: nulls, empties, copies, near copies, a benchmark passage, odd white space and control strings.
TEXTS = {
    1: None, 2: "", 3: " \n ", 4: LONG, 5: LONG, 6: LONG.replace("the", "that", 3), 7: "one", 8: "one", 9: "two  words\x1c here\n",
    10: f"{prose(30)} {ITEM}, {prose(30)}", 11: "<|endoftext|> don't 123 中文 İ", 12: "x" * 30_000, 13: prose(100).upper() + "!!",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i, "w", None, 0, 1) for i, t in TEXTS.items()]
    rows += [(8, "one", 0, None, "c", None, None), (None, "one", 1, "w", "c", 1, 1), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_file("byte_bpe_50k.json")


def library_ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def all_results(spark, table, scratch):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, "short")], "item_id BIGINT, text STRING")
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(table, f"{scratch}/tokens", path)
    labelled = table.select("text", F.lit(1).alias("quality"), F.lit("xx").alias("lang"))
    pieces = language_id.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))
    return {
        "scores": class_ngrams.score_texts(table.withColumn("training", F.col("doc_id") < 9), "training"),
        "counts": prefix_counts.prefix_token_counts(table, tokenizer_file("word_bpe_49k.json")),
        "quality": quality.score_quality(table, quality.train_quality(labelled)),
        "near": near_dedup.near_duplicates(table),
        "exact": exact_dedup.mark_exact_copies(table),
        "tokens": token_files.read_token_digests(spark, f"{scratch}/tokens"),
        "language": language_id.identify_languages(table, language_id.train_language_model(labelled, pieces)),
        "packed": packing.pack_documents(table, path).filter("piece = 0"),
        "leaks": decontamination.find_benchmark_items(table, benchmark),
    }


def test_every_row_of_an_odd_table_has_a_result(spark, docs, scratch_dir):
    for name, result in all_results(spark, docs, scratch_dir).items():
        assert result.count() == (1 if name == "leaks" else docs.count()), name


def test_an_empty_table_gives_no_rows(spark, docs, scratch_dir):
    for name, result in all_results(spark, docs.limit(0), scratch_dir).items():
        assert result.count() == 0, name


def test_word_encoder_equals_the_library(byte_file):
    encoder = WordEncoder(byte_file)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "'s", "1", ".", "!!", "<|endoftext|>", "\x1c", "\xa0", "中", "\r\n"]
    for _ in range(3000):
        text = "".join(DRAW.choices(parts, k=DRAW.randint(0, 12)))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


def test_counts_hold_at_every_prefix():
    counter = prefix_counts.PrefixCounter(tokenizer_file("word_bpe_49k.json"))
    count = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    text = "The thingouhe, won't\n " + prose(20) + " end."
    steps = counter.steps(text)
    assert [prefix_counts.tokens_before(steps, n) for n in range(len(text) + 1)] == [count(text[:n]) for n in range(len(text) + 1)]
    longest = prefix_counts.longest_prefix(steps, 10)
    assert count(text[:longest]) <= 10 < count(text[: longest + 1])
    for odd in ("<|endoftext|>a", "İ x̀", "中文 12", "\x1c", ""):
        assert prefix_counts.tokens_before(counter.steps(odd)) == count(odd)


def test_words_of_many_texts_count_as_they_do_alone():
    path = tokenizer_file("word_bpe_49k.json")
    texts = [prose(40), prose(40).title(), "the\nthe, ßathe ßathé -- the", "don't 12 <|endoftext|>the 中文 " + "the" * 30, ""]
    counter = prefix_counts.PrefixCounter(path)
    counter.learn(texts)
    assert {run for text in texts[:2] for run in text.lower().split(" ")} <= set(counter.plain_runs)
    assert [counter.steps(text) for text in texts] == [prefix_counts.PrefixCounter(path).steps(text) for text in texts]


def test_wavelet_matrix_answers_like_a_list():
    values = np.array([DRAW.randrange(0, 9) ** 3 for _ in range(777)], np.uint32)
    matrix = token_files.WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist()
    for at in range(0, 777, 13):
        value = int(values[at])
        assert matrix.access(at) == value
        assert matrix.rank(value, at) == (values[:at] == value).sum()
        assert matrix.select(value, matrix.rank(value, at)) == at
    assert matrix.rank(7, 777) == 0 and matrix.rank(1 << 20, 777) == 0


def test_token_files_hold_all_ids_in_order(spark, docs, byte_file, scratch_dir):
    known = docs.filter("doc_id <> 8")
    token_files.write_token_files(known, f"{scratch_dir}/tokens", byte_file, shard_tokens=500)
    start = 0
    for row in token_files.read_token_digests(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = np.array([*library_ids(byte_file, TEXTS[row["doc_id"]]), 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_loses_no_token_and_leaves_no_gap(docs, byte_file):
    sequences, texts = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs.filter("doc_id <> 8"), byte_file, capacity=256).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        texts[row["doc_id"]].append((row["piece"], row["ids"]))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    for doc_id, pieces in texts.items():
        ids = np.frombuffer(b"".join(bytes(ids) for _, ids in sorted(pieces)), "<u4").tolist()
        assert ids == [*library_ids(byte_file, TEXTS[doc_id]), 2]


def test_packing_plan_is_near_the_least_number_of_sequences():
    lengths = [DRAW.randint(1, 100) for _ in range(5000)]
    plan = packing.plan_places({n: lengths.count(n) for n in set(lengths)}, 100)
    assert plan["count"].sum() == len(lengths)
    assert (plan["sequence"] + plan["count"]).max() <= 1.02 * sum(lengths) / 100 + 1


def test_largest_id_of_equal_texts_stays(docs):
    rows = {r["doc_id"]: r for r in exact_dedup.mark_exact_copies(docs.filter("doc_id <> 8 OR length = 8")).filter("doc_id IS NOT NULL").collect()}
    assert [(rows[i]["keep_id"], rows[i]["group_size"], rows[i]["kept"]) for i in (1, 2, 4, 5, 7)] == [(2, 2, False), (2, 2, True), (5, 2, False), (5, 2, True), (8, 2, False)]
    assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_copies(docs.filter("doc_id IN (4, 5, 6)")).collect()) == [5, 6]


def test_filters_drop_rows_and_not_ids(spark, scratch_dir):
    near = LONG.replace("the", "that", 3)
    rows = [(None, "one"), (None, "two"), (None, "two"), (1, "one"), (2, "three"), (2, "one"), (3, "four"), (3, "four")]
    rows += [(4, LONG), (None, near), (4, "five"), (None, f"six {ITEM}"), (5, f"seven {ITEM}"), (5, "eight"), (6, "12 34"), (6, "nine")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("lang", F.lit("xx"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = [(None, "two"), (2, "one"), (2, "three"), (3, "four"), (4, LONG), (4, "five"), (5, "eight"), (6, "nine")]
    for _, function in corpus_pipeline.STAGES[:4]:
        docs = function(spark, docs, scratch_dir)
    assert docs.columns == ["doc_id", "text", "lang"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted((i or 0, t) for i, t in left)


def test_copies_across_many_ranges_form_one_group(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_dedup.mark_exact_copies(table).filter("group_size > 1").select("keep_id", "group_size").distinct().collect()
    assert [tuple(r) for r in found] == [(2999, 2000)]


def test_near_copies_equal_brute_force(spark):
    texts = []
    for family in range(12):
        words = prose(120).split()
        for _ in range(8):
            words = [("new" if DRAW.random() < 0.008 else w) for w in words]
            texts.append(" ".join(words))
    sets = [set(near_dedup.shingle_set(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_benchmark_item_is_found_with_small_changes(spark):
    changed = ITEM.replace("on", "om", 2).replace(" ", ", ").capitalize()
    rows = [(1, f"{prose(50)} {ITEM} {prose(9)}"), (2, f"{prose(80)} {changed}. {prose(9)}"), (3, prose(200))]
    benchmark = spark.createDataFrame([(5, ITEM)], "item_id INT, text STRING")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 5, 0), (2, 5, 2)]


def edited(letters: np.ndarray, edits: int) -> np.ndarray:
    """``letters`` with random changes, insertions and deletions."""
    changed = letters.tolist()
    for _ in range(edits):
        at = DRAW.randrange(len(changed))
        removed, added = DRAW.choice([(1, 1), (1, 0), (0, 1)])
        changed[at : at + removed] = DRAW.choices(letters.tolist(), k=added)
    return np.array(changed, np.uint16)


@pytest.mark.parametrize("length", [40, 64, 100, 200])
def test_benchmark_items_are_found_up_to_the_allowed_edits(length):
    items = [decontamination.plain_letters(prose(length))[:length] for _ in range(100)]
    around = [decontamination.plain_letters(prose(40)) for _ in items]
    for share in (0.05, 0.1, 0.15, 0.2):
        texts = [np.concatenate([a, edited(item, int(share * length)), a]) for a, item in zip(around, items)]
        found = {(t, i): e for t, i, e in decontamination._found_in(decontamination.ItemIndex(list(range(100)), items, 0.2), texts)}
        true = {(n, n): decontamination.edits_within(item, text) for n, (item, text) in enumerate(zip(items, texts))}
        assert all(found[pair] == true[pair] for pair in true if pair in found)
        assert sum(pair in found for pair in true) >= decontamination.RECALL * len(true)


def test_short_benchmark_items_are_found_at_every_place(spark):
    # Made-up questions and sentences.
    items = ["Why?", "Who was Ada?", "What is the boiling point?", "Name the largest of the five oceans.", "水在几度沸腾", "一年有多少天", "..."]
    texts = [f"{prose(9)} {'x' * shift} {item} {prose(9)}" for item in items[:4] for shift in range(1, 9)]
    texts += ["why", "请问水在几度沸腾呢", "问:一年有多少天?", "whyever whowas ada", "", "!"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id BIGINT, text STRING")
    found = decontamination.find_benchmark_items(table, benchmark).collect()
    wanted = [(n, n // 8, 0) for n in range(32)] + [(32, 0, 0), (33, 4, 0), (34, 5, 0)]
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == wanted


def test_class_model_is_a_distribution_and_beats_unigrams(spark):
    line = lambda: " ".join(DRAW.choice(w) for w in (["a", "one"], ["red", "green", "blue"], ["cat", "dog"]) * 10)
    table = spark.createDataFrame([(i, line(), i % 5 > 0) for i in range(300)], "doc_id BIGINT, text STRING, learn BOOLEAN")
    rows = class_ngrams.score_texts(table, "learn").filter("NOT training").collect()
    assert all(r["score"] > r["base_score"] and r["n_tokens"] == r["n_known"] == 31 for r in rows)
    assert np.mean([r["perplexity"] for r in rows]) < 3.2  # 12 ** (1/3), or 2.3, is the least possible


def test_segmentations_are_summed():
    model = language_id.PieceModel(["xx"], ["a", "ab", "b"], np.array([[0.5], [0.2], [0.25], [0.05]]))
    # "aab" is a+a+b or a+ab.
    assert np.exp(model.word_scores(["aab"]))[0, 0] == pytest.approx(0.5 * 0.5 * 0.25 + 0.5 * 0.2)


def test_language_of_held_out_documents(spark, sf001):
    found = language_id.language_id_job(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang IS NOT NULL").select("doc_id", "lang")
    right = found.filter("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = quality.quality_job(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_quality_sample_reaches_the_smallest_hashes(spark):
    known = spark.range(900).select((F.col("id") % 3 == 0).cast("int").alias("quality"), F.concat(F.lit("text "), F.col("id")).alias("text"))
    last_range, totals = quality._smallest_hashes(known.withColumn("text_hash", F.xxhash64("text")), 50)
    assert totals == {0: 600, 1: 300}
    hashes = known.select("quality", F.shiftright(F.xxhash64("text"), 48)).collect()
    for label in (0, 1):
        assert last_range[label] == sorted(h for q, h in hashes if q == label)[49]
