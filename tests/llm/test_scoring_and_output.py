"""Classifiers on held-out texts, shards, the mix, and token files read back."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskloom.llm import boosting, mixing, quality_model, quality_rules, sharding, simple8b, token_files
from riskloom.llm.scratch import Scratch
from tests.llm.data import ODD, SCHEMA, odd_rows, rows, texts, words


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: sentences are good, the same with marks behind the words are bad."""
    rng = random.Random(5)
    good = [words(rng, 40) for _ in range(300)]
    made = [(i, " ".join(w + "$#" for w in t.split()) if i % 4 == 0 else t, int(i % 4 != 0)) for i, t in enumerate(good)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_classifier_tells_held_out_texts_apart(judged):
    docs, labels = judged
    held = quality_model.score_documents(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(held) > 30
    assert all(r["predicted"] == r["quality"] for r in held)


def test_held_out_labels_do_not_matter(judged):
    docs, labels = judged
    turned = labels.select("doc_id", (1 - labels["quality"]).alias("quality")).where(quality_model.held_out())
    mixed = labels.where(~quality_model.held_out()).unionByName(turned)
    assert np.array_equal(quality_model.train(docs, labels), quality_model.train(docs, mixed))


def test_quality_rules_keep_good_texts(judged):
    docs, labels = judged
    out = quality_rules.judge(docs, labels).join(labels, "doc_id").collect()
    assert all(r["kept"] == bool(r["quality"]) for r in out)


def test_document_statistics():
    assert quality_rules.statistics("a b c d e x a b c d e\n\n#1 |\n#1 |")[:5] == [15, 17, 4, 1, 10]
    assert quality_rules.statistics("a a a a a a")[:5] == [6, 6, 0, 0, 6]
    assert quality_rules.statistics(None) == [0] * 8


def test_trees_obey_their_constraint():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = (x[:, 0] + 0.4 * np.sin(9 * x[:, 1]) + rng.normal(0, 0.2, 2000) > 0.7).astype(int)
    trees = boosting.fit(x, y, [1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(trees.score(line)) >= 0).all()
    assert ((trees.score(x) > 0.5) == y).mean() > 0.85


def test_shards_differ_by_one_row_and_slots_have_no_gap(spark):
    docs = spark.createDataFrame(odd_rows() + rows(texts(), 100), SCHEMA)
    out = sharding.assign_shards(docs, 7).toPandas()
    sizes = out.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 7
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])


def test_a_new_shard_moves_few_keys_when_there_is_slack():
    counts = {c: 5 for c in range(4096)}

    def owners(shards):
        rooms = [int(1.25 * 4096 * 5 / shards)] * shards
        runs = sharding.deal(counts, sharding.ring(shards, 64, 4096), rooms)
        assert sum(r["high"] - r["low"] for r in runs) == 4096 * 5
        return {(r["cell"], k): r["shard"] for r in runs for k in range(r["low"], r["high"])}

    before, after = owners(10), owners(11)
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    made = [(i, words(rng, rng.randint(5, 60)), "abcd"[min(i % 10, 3)] if i % 11 else None) for i in range(800)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    plan = mixing.mixture_plan(docs).toPandas()
    assert plan["size"].tolist() and (plan["taken"] <= 2 * plan["size"]).all()
    per = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per["target"].sum() == pytest.approx(1.5 * per["size"].sum())
    assert (per["target"] <= 2 * per["size"] + 1e-6).all()
    assert (abs(per["taken"] - per["target"]) <= 0.02 * per["target"] + 30).all()
    taken = {r["doc_id"]: r["count"] for r in mixing.mix_sources(docs).groupBy("doc_id").count().collect()}
    assert taken == {r.doc_id: r.copies for r in plan.itertuples() if r.copies}


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(0, rng.integers(1, 200), rng.integers(0, 12))
        values = rng.integers(0, 2**63, lengths.sum(), dtype=np.uint64) * np.uint64(2) >> rng.integers(rng.integers(0, 63), 64, lengths.sum()).astype(np.uint64)
        packed, firsts = simple8b.encode(values, lengths)
        assert (simple8b.decode(packed, firsts, lengths) == values).all()


def test_token_files_hold_the_library_s_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    hard = ["Don't stop... <|ENDOFTEXT|> now", "<|endoftext|>x", "ΣΑΣ İx 한국어 ١٢", "a\x1c. «b». c d\x85e", "É.É. ǅ ŉ. 3.14, x_y."]
    collection = texts() + [t for t in ODD if t] + hard
    path = Scratch(spark, "test-tokens").path("blocks")
    token_files.write_token_files(spark.createDataFrame(rows(collection), SCHEMA).repartition(4), path, file)
    got = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, text in enumerate(collection):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text[:50]
        start += len(ids)
