"""Every operator on empty tables, odd rows and columns with clashing names."""

import os

import pytest

from riskloom.llm import (
    collocations,
    decontamination,
    fuzzy_lines,
    lexical_search,
    mixing,
    passages,
    quality_model,
    quality_rules,
    repeated_bytes,
    secrets,
    sharding,
    simhash,
    token_files,
)
from riskloom.llm.scratch import Scratch
from tests.llm.data import SCHEMA, odd_rows


def tokens(docs, labels, benchmark):
    path = Scratch(docs.sparkSession, "test-tokens").path("blocks")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(docs.sparkSession, path)


ONE_ROW_EACH = {
    "quality scores": lambda d, lab, b: quality_model.score_documents(d, lab),
    "tokens": tokens,
    "near duplicates": lambda d, lab, b: simhash.near_duplicates(d),
    "shards": lambda d, lab, b: sharding.assign_shards(d, 5),
    "quality rules": lambda d, lab, b: quality_rules.judge(d, lab),
    "repeated bytes": lambda d, lab, b: repeated_bytes.remove_repeated(d),
    "similar lines": lambda d, lab, b: fuzzy_lines.similar_lines(d),
    "mixture": lambda d, lab, b: mixing.mixture_plan(d),
    "secrets": lambda d, lab, b: secrets.secret_report(d),
}
SAME_COLUMNS = {
    "keep good": lambda d, lab, b: quality_model.keep_good(d, lab),
    "one per group": lambda d, lab, b: simhash.keep_one_per_group(d),
    "keep clean": lambda d, lab, b: decontamination.keep_clean(d, b),
    "mix": lambda d, lab, b: mixing.mix_sources(d),
}
FINDINGS = {
    "passages": lambda d, lab, b: passages.repeated_passages(d),
    "leaks": lambda d, lab, b: decontamination.find_leaks(d, b),
    "secret spans": lambda d, lab, b: secrets.find_secrets(d),
    "phrases": lambda d, lab, b: collocations.mine_phrases(d),
    "search": lambda d, lab, b: lexical_search.search(d, b.where("item_id > 1")),
}


@pytest.fixture(scope="module")
def tables(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "a passage that nobody has copied"), (2, None), (3, ""), (3, "")], "item_id long, text string")
    return labels, benchmark


@pytest.mark.parametrize("name", [*ONE_ROW_EACH, *SAME_COLUMNS, *FINDINGS])
def test_empty_table(spark, tables, name):
    nothing = spark.createDataFrame([], SCHEMA)
    assert (ONE_ROW_EACH | SAME_COLUMNS | FINDINGS)[name](nothing, tables[0].limit(0), tables[1].limit(0)).count() == 0


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_get_one_result_each(spark, tables, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)
    got = sorted((r["doc_id"] for r in ONE_ROW_EACH[name](docs, *tables).collect()), key=str)
    assert got == sorted((r[0] for r in odd_rows()), key=str)


@pytest.mark.parametrize("name", SAME_COLUMNS)
def test_filters_keep_the_columns(spark, tables, name):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    kept = SAME_COLUMNS[name](docs, *tables)
    assert kept.dtypes == docs.dtypes
    assert {tuple(r) for r in kept.collect()} <= set(odd_rows())


@pytest.mark.parametrize("name", FINDINGS)
def test_odd_rows_have_no_findings(spark, tables, name):
    docs = spark.createDataFrame([r for r in odd_rows() if (r[0] or 12) >= 12], SCHEMA)
    assert FINDINGS[name](docs, *tables).count() == 0
