"""The corpus operators on small tables that the tests build, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import bpe, embeddings, html, likelihood, mixing, neardup, personal, quality, shards, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n string, bucket string, size string, rank string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, edits, nulls, empty, very long and repeated rows; and columns with clashing names."""
    draw = random.Random(2)
    words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(60, 200))) for _ in range(60)]
    for k in range(0, 20, 2):
        edited = texts[k].split()
        edited[len(edited) // 2] = "edited"
        texts += [texts[k], " ".join(edited)]
    texts += [None, "", " \n ", "one two", "one two", " ".join(draw.choices(words, k=60_000)), "#*$ " * 80]
    rows = [(k, t, None if k % 9 == 4 else "en", None if k % 7 == 3 else f"s{k % 3}", len(t or ""), "x", "x", "x", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA).repartition(4)


def test_near_duplicates_equal_comparing_all_pairs(docs):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    lowest = {k: k for k in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    got = neardup.group_near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), lowest[k]) for k in sets}
    assert len(got) == docs.count()


def test_sharding_moves_rows_only_into_the_new_shard(docs):
    rows = shards.shard_documents(docs, 7).collect()
    assert len(rows) == docs.count()
    assert all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    keys = np.arange(-(2**62), 2**62, 2**47)
    counts = np.bincount(shards.jump_hash(keys, 10))
    assert len(counts) == 10 and counts.min() > 0.9 * counts.mean()


def test_mix_meets_targets(docs):
    rows = mixing.mix_documents(docs).collect()
    sizes = {r["doc_id"]: len((r["text"] or "").split()) for r in docs.collect()}
    assert all(r["size"] == sizes[r["doc_id"]] and r["taken"] == r["times"] * r["size"] and r["times"] <= 3 for r in rows)
    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    assert abs(sum({r["source_size"]: r["target"] for r in rows}.values()) - total) < 1
    assert abs(sum(r["taken"] for r in rows) - total) <= 2 * longest


def test_urls_follow_the_longest_rule(spark):
    given = {
        "https://www.EXAMPLE.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/"), "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://b.com": ("b.com", "", None), "http://b.com/x#y": ("b.com", "/x", "com/"), "x.com/en": ("", "", None), None: ("", "", None), "": ("", "", None),
        "ftp://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    }
    rows = spark.createDataFrame([(k, u) for k, u in enumerate(given)], "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in urls.judge_urls(rows).collect()}
    assert got == dict(enumerate(given.values()))


def test_urls_of_unseen_hosts_are_judged_by_more_than_hyphens(spark):
    """The hosts are made up for the test and none of them is among the labelled ones."""
    wanted = """https://coffee-roasters.example/about https://trains.example/timetable/2024 https://old-town-hall.example/en/12
        https://www.mountain-rescue.example/volunteer?page=2 http://birdwatching.example/de/9.html https://kids-science-lab.example/experiments/volcano
        https://tax-office.example/forms/a1 https://maths.example/proofs/primes https://www.bread-and-butter.example/fr/77 http://sailing.example/#top"""
    unwanted = """https://royalcasino.example/en/12 https://nudegirls.example/about http://onlineroulette.example/de/9.html
        https://www.escortlist.example/fr/77 https://lotterywinners.example/2024 https://poker-night.example/?page=2 https://hardporn.example/#top
        http://n4.c81.example/t/88121/7?a=19022&b=3&c=71&d=5 https://bingohall.example/forms/a1 https://pillstore.example/volunteer"""
    hosts = [(u, "allow") for u in wanted.split()] + [(u, "block") for u in unwanted.split()]
    rows = spark.createDataFrame([(k, u) for k, (u, _) in enumerate(hosts)], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(rows, rules=()).collect()}
    wrong = [(u, v) for k, (u, v) in enumerate(hosts) if got[k] != v]
    assert len(wrong) <= 2, wrong


def test_urls_of_ordinary_sites_whose_names_contain_unwanted_words_are_allowed(spark):
    hosts = ["www.cambridge.org/core/books", "www.sussex.ac.uk/study", "www.betterhealth.gov.au/", "www.scampi-recipes.example/en/3"]
    rows = spark.createDataFrame([(k, f"https://{h}", "x") for k, h in enumerate(hosts)] * 2, "page_id long, url string, suffix string")
    got = urls.judge_urls(rows, rules=()).collect()
    assert [r["host"] for r in got if r["verdict"] != "allow"] == [] and len(got) == 2 * len(hosts)


def test_quality_counts_equal_plain_python(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in quality.judge_quality(docs).collect():
        t = texts[r["doc_id"]]
        words = t.split()
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_symbols"] == sum(t.count(c) for c in "#*$%&|<>")
        assert not (r["base_failed"] and r["kept"])


def test_loss_bands_reject_labelled_bad_documents_that_pass_the_base_rules(spark, data_dir):
    folder = data_dir / "sf0.01"
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).filter("not base_failed")
    rows = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("quality", "kept").collect()
    good, bad = ([r["kept"] for r in rows if r["quality"] == label] for label in (1, 0))
    assert sum(bad) <= 0.2 * len(bad) and sum(good) >= 0.97 * len(good)


def test_embedding_links_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((150, 16))
    near = base[:40] + 0.1 * draw.standard_normal((40, 16))
    vectors = np.concatenate([base, near, base[:10], 3 * base[:5]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows = [(k, v) for k, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["vec_id"]: r for r in embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = sum(got[k]["n_links"] for k in range(len(vectors)))
    assert len(got) == len(rows) and 0.98 * (linked.sum() - len(vectors)) <= found <= linked.sum() - len(vectors)
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(len(vectors), len(rows)))


def test_likelihood_prefers_word_order_it_has_seen(spark):
    draw = random.Random(1)
    line = lambda: " ".join(draw.choice(["the cat sat", "a dog ran", "my fish swam"]) for _ in range(200))
    rows = [(k, line()) for k in range(60)]
    mixed = rows[0][1].split()
    draw.shuffle(mixed)
    rows += [(100, " ".join(mixed)), (101, None), (102, "")]
    got = {r["doc_id"]: r for r in likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100]["mean_log_likelihood"] < got[0]["mean_log_likelihood"] - 0.3
    assert (got[101]["n_words"], got[101]["log_likelihood"], got[102]["mean_log_likelihood"]) == (0, 0.0, None)


def test_likelihood_tells_known_words_from_unknown_ones_of_the_same_shape(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("etaoinshrdlu", k=8))
    frequent, known = [word() for _ in range(300)], [word() for _ in range(300)]
    line = lambda other: " ".join(other() if k % 4 == 0 else draw.choice(frequent) for k in range(400))
    rows = [(k, line(lambda: draw.choice(known))) for k in range(100)] + [(k, line(word)) for k in range(100, 105)]
    got = {r["doc_id"]: r["mean_log_likelihood"] for r in likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert max(got[k] for k in range(100, 105)) < min(got[k] for k in range(100)) - 2 / 4


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for made in (
        neardup.group_near_duplicates(none), shards.shard_documents(none, 3), mixing.mix_documents(none), quality.judge_quality(none),
        bpe.decode_documents(bpe.encode_documents(none)), personal.find_personal_data(none), likelihood.score_documents(none),
        html.extract_text(pages), urls.judge_urls(pages), embeddings.link_embeddings(vectors),
    ):
        assert made.count() == 0


def test_pipeline_passes_each_stage_its_predecessors_documents(docs, spark, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rest = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, rest, str(tmp_path)).checkpoint()
        assert rest.columns == docs.columns and rest.count() > 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == rest.count()


def test_pipeline_keeps_rows_without_id_and_one_of_equal_rows(docs, spark):
    import corpus_pipeline

    kept = corpus_pipeline.keep_one_copy(spark, corpus_pipeline.keep_good(spark, docs, ""), "").limit(3).collect()
    first, second, third = (row.asDict() for row in kept)
    rows = [first] * 3 + [second | {"doc_id": None}, third | {"doc_id": first["doc_id"]}]
    odd = spark.createDataFrame([tuple(row[c] for c in docs.columns) for row in rows], docs.schema)
    single = corpus_pipeline.keep_one_copy(spark, odd, "")
    by_id = lambda frame: sorted(str(row["doc_id"]) for row in frame.collect())
    assert by_id(single) == sorted(["None", str(first["doc_id"])])  # rows that share an id are one document
    # One source alone is taken whole, each row once.
    assert by_id(corpus_pipeline.mix(spark, odd.withColumn("source", F.lit("x")), "")) == by_id(odd)
    assert by_id(corpus_pipeline.redact(spark, odd, "")) == by_id(odd)
