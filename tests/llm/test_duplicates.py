"""The duplicate finders against brute-force versions over small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.llm import decontamination, fuzzy_lines, passages, repeated_bytes, simhash
from riskloom.llm.components import connected_components
from riskloom.llm.grams import grams
from riskloom.llm.scratch import Scratch
from tests.llm.data import ODD, SCHEMA, rows, texts, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(texts() + ODD), SCHEMA).repartition(3)


def components(nodes, linked):
    """The smallest node that each node reaches."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if group[a] != group[b] and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_connected_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test-components")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(100 + i, 100) for i in range(30)]


def test_every_close_pair_shares_a_covering_table():
    for most in (1, 2, 3):
        masks = simhash.covering_masks(most)
        assert len(masks) == 2 ** (most + 1) - 1
        step = 1 if most < 3 else 7
        for i in range(0, 64, step):
            for j in range(i, 64, step):
                differ = {i, j, 63} if most == 3 else {i, j} if most == 2 else {i}
                assert any(not any(m >> b & 1 for b in differ) for m in masks)


def test_near_duplicates_match_brute_force(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    prints = {i: simhash.fingerprint(t, 3) for i, t in enumerate(texts() + ODD)}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    group = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r["component_id"] for i, r in got.items()} == group


@pytest.mark.parametrize("most", [1, 2, 3])
def test_crowded_buckets_are_linked_through_midpoints(spark, most):
    prints = [0] + [1 << i for i in range(30)] + [(1 << i) | (3 << 40) for i in range(30)] + [(1 << i) | (1 << 50) for i in range(0, 30, 3)]
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    groups = dict(map(tuple, connected_components(simhash._links_by_midpoint(table, most), Scratch(spark, "test-midpoints")).collect()))
    want = components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= most)
    assert {n: groups.get(n, n) for n in want} == want


@pytest.mark.parametrize("together", [50_000, 20])
def test_repeated_bytes_match_brute_force(docs, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "TOGETHER", together)
    raw = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    times = Counter(t[i:i + 200] for t in raw.values() for i in range(len(t) - 199))
    want = {}
    for doc, t in raw.items():
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if times[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[doc] = (len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    assert any(w[1] for w in want.values())
    got = repeated_bytes.remove_repeated(docs, 200).drop("kept").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_similar_lines_match_brute_force(docs):
    short = docs.sparkSession.createDataFrame(rows(["les.\n}\n Les. \n\n42", "}\n42\n--\n--"], 200), SCHEMA)
    docs = docs.unionByName(short)
    lines = [(r["doc_id"], i, x) for r in docs.orderBy("doc_id").collect() for i, x in enumerate(fuzzy_lines.normal_lines(r["text"]))
             if any(c.isalnum() for c in x.decode())]
    sets = [set(grams(x).tolist()) or {x} for *_, x in lines]
    group = components(range(len(lines)), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    want = {(lines[i][0], lines[i][1]) for i, g in group.items() if i != g}
    got = {(r["doc_id"], i) for r in fuzzy_lines.similar_lines(docs).collect() for i in r["dropped"]}
    assert want and got == want


def test_near_copies_are_found_among_many_lines_of_one_template(spark):
    rng = random.Random(5)
    template, made = words(rng, 30)[:80], []
    for i in range(400):
        own = "".join(rng.choice("abdeilmnorstu") for _ in range(18))
        made += [(i, f"{template} {own}"), (1000 + i, f"{template} {own[:-3]}#{own[-2:]}")]
    got = fuzzy_lines.similar_lines(spark.createDataFrame(made, "doc_id long, text string").repartition(3)).where("n_dropped = 1").collect()
    assert {r["doc_id"] for r in got} == set(range(1000, 1400))


def test_shared_passages_are_found_and_others_are_not(docs):
    got = passages.repeated_passages(docs).collect()
    pairs = {(r["doc_id"], r["match_doc_id"]) for r in got}
    assert {(i, 9) for i in range(19, 60, 10)} <= pairs
    words = {r["doc_id"]: (r["text"] or "").lower().split() for r in docs.collect()}
    for r in got:
        assert r["n_words"] >= 50 and r["match_doc_id"] < r["doc_id"] and r["similarity"] >= 0.8
        if r["similarity"] == 1:
            mine, other = (words[r[d]][r[f]:r[f] + r[n]] for d, f, n in (
                ("doc_id", "first_word", "n_words"), ("match_doc_id", "match_first_word", "match_n_words")))
            assert mine == other


def test_a_passage_with_very_many_copies_is_reported_for_each(spark):
    common = " ".join(f"word{i}" for i in range(80))
    made = [(i, f"{' '.join(f'own{i}x{j}' for j in range(30))} {common} end{i}") for i in range(300)]
    got = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"] for r in got} == set(range(1, 300))
    assert all(r["match_doc_id"] < r["doc_id"] and (r["first_word"], r["n_words"]) == (30, 80) for r in got)


def test_an_exact_copy_is_found_behind_an_earlier_text_that_is_only_similar(spark):
    made = []
    for i in range(60):
        passage = [f"p{i}x{j}" for j in range(60)]
        similar = [*passage[:20], "other", *passage[21:40], "words", *passage[41:]]
        for k, p in enumerate((similar, passage, passage)):
            made.append((100 * k + i, " ".join([f"a{i}x{k}x{j}" for j in range(40)] + p + [f"z{i}x{k}x{j}" for j in range(40)])))
    got = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string").repartition(4)).collect()
    assert {tuple(r)[:6] for r in got} == {(200 + i, 40, 60, 100 + i, 40, 60) for i in range(60)}


def test_near_copies_are_found_behind_an_earlier_text_that_is_only_similar(spark):
    rng, made = random.Random(3), []
    for i in range(200):
        passage = [f"p{i}x{j}" for j in range(60)]
        places = rng.sample(range(5, 55), 3)
        similar, edited = list(passage), list(passage)
        similar[places[0]], similar[places[1]], edited[places[2]] = "other", "words", "edited"
        for k, p in enumerate((similar, passage, edited)):
            made.append((1000 * k + i, " ".join([f"a{i}x{k}x{j}" for j in range(40)] + p + [f"z{i}x{k}x{j}" for j in range(40)])))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    got = sorted(map(tuple, passages.repeated_passages(docs.repartition(4)).collect()))
    assert sum(r[0] >= 2000 and r[3] == r[0] - 1000 for r in got) >= 0.95 * 200
    assert got == sorted(map(tuple, passages.repeated_passages(docs.repartition(1)).collect()))


def test_every_copy_within_a_document_is_reported(spark):
    common = [f"word{i}" for i in range(60)]
    made = [(1, " ".join(common)), (2, " ".join([*common, *(f"own{i}" for i in range(500)), *common]))]
    got = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:3] for r in got) == [(2, 0, 60), (2, 560, 60)]


def test_a_passage_is_found_whose_opening_words_also_occur_before_it():
    passage = [b"p%d" % i for i in range(50)]
    earlier = passages.shingles([*passage[:7], *(b"m%d" % i for i in range(48)), *passage, b"end"])
    later = passages.shingles([b"start", *passage, b"other"])
    assert passages.common_passages(earlier, later, 46, 0.8) == [(1, 46, 55, 46, 1.0)]


def test_edited_benchmark_passages_are_found(spark, docs):
    passage = "Seven grey herons stood along the canal while the mill wheel turned slowly in the rain."
    edited = passage.replace("grey", "gray").replace("mill wheel", "millwheel").upper().replace(" ", "\n ")
    near = passage.replace("herons stood along the canal", "boats went down a river")
    made = spark.createDataFrame([(1000, f"Before. {passage} After."), (1001, edited), (1002, near), (1003, passage[:40])], "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (6, "An entirely different passage about a lighthouse keeper and the sea.")], "item_id long, text string")
    leaks = decontamination.find_leaks(docs.select("doc_id", "text").unionByName(made), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.collect()) == [(1000, 5), (1001, 5)]
    assert leaks.where(F.col("doc_id") == 1001).first()["edits"] == 2


def fewest_edits(passage, text):
    """The fewest edits that turn the passage into any piece of the text."""
    row = list(range(len(passage) + 1))
    best = row[-1]
    for c in text:
        last, row[0] = row[0], 0
        for i, p in enumerate(passage, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (p != c))
        best = min(best, row[-1])
    return best


@pytest.mark.parametrize("piece", [1_000_000, 90])
def test_leaks_match_edit_distances_of_short_and_accented_passages(monkeypatch, piece):
    monkeypatch.setattr(decontamination, "PIECE", piece)
    rng = random.Random(9)
    letters = "abdeilmnorstu éàüñ"
    passages = ["".join(rng.choice(letters) for _ in range(n)).strip().ljust(n, "x") for n in (8, 9, 10, 14, 19, 20, 22, 30, 31, 45, 60, 75, 120)]
    indexes = decontamination.index_passages(list(range(len(passages))), passages)
    found = 0
    for _ in range(250):
        item = rng.randrange(len(passages))
        copy = list(passages[item])
        for _ in range(rng.randint(0, len(copy) // 10 + 1)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], ["q"], [copy[at], "z"]])
        text = " ".join(f"{words(rng, 12)} {''.join(copy)} {words(rng, 12)}".upper().lower().split())
        want = {i: d for i, p in enumerate(map(str.split, passages)) if (d := fewest_edits(" ".join(p), text)) <= len(" ".join(p)) // 10}
        got = {index.ids[i]: edits for index in indexes for i, (edits, _) in index.find(decontamination.normal_characters(text)).items()}
        assert got == want
        found += len(want)
    assert found > 100


def test_rows_without_an_id_are_decontaminated_by_their_text(spark):
    passage = "Seven grey herons stood along the canal while the mill wheel turned."
    docs = spark.createDataFrame([(None, f"x {passage}", 1), (None, "clean", 2), (3, None, 3), (4, passage, 4), (4, "another text", 5)], "doc_id long, text string, n long")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r["n"] for r in decontamination.keep_clean(docs, items).collect()) == [2, 3, 5]
