"""The text operators against brute-force versions, on small made-up rows and a table with odd rows."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import plain_llm as plain
from tradewire.llm import (
    contamination, packing, quality, queries, repeats, secret_scan, sharding, simhash, token_files, tokens, toxicity, vector_search,
)
from tradewire.sources.tables import read_table

PASSAGE = " ".join(f"word{i}" for i in range(60))
# Made up for the tests, secrets included: null and empty texts, copies, repeated rows and ids.
ROWS = [
    (1, PASSAGE), (2, f"start {PASSAGE} end"), (3, PASSAGE), (3, PASSAGE), (4, None), (5, ""), (6, "  \n\t "), (None, PASSAGE),
    (7, PASSAGE.upper()), (8, "a  b   c\n\nd 's I'd <|endoftext|> é 日本"), (9, "same same same " * 30), (9, "other text"),
    (10, "password = 'hunter22x' AKIA" + "A1B2" * 5 + " " + "0af9" * 8), (11, "Token: ab token=abcdef secret=token:abcdef"),
    (12, "x " * 30_000), (13, PASSAGE.replace("word30", "changed")), (14, "é日 api_key:\"qwertz-123\" " + "f" * 23),
]
ITEMS = [(1, " ".join(f"word{i}" for i in range(20, 45))), (2, "other text"), (3, None), (4, ""), (4, "never there at all"), (None, "same same")]


@pytest.fixture(scope="module", params=["rows", "table", "empty"])
def docs(request, spark, odd_dir):
    if request.param == "table":
        return read_table(spark, odd_dir, "documents")
    rows = ROWS if request.param == "rows" else []
    # Columns that clash with names the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *(F.lit(1).alias(c) for c in ("start", "spans", "print", "size", "items", "n", "row_number"))
    )


@pytest.fixture
def pairs(docs):
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def bag(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def ids_of(name, texts, end):
    t = Tokenizer.from_file(queries.tokenizer_path(name))
    t.encode_special_tokens = True
    return [e.ids + [end] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, pairs, workdir):
    path = os.path.join(workdir, "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_path("byte_bpe_50k.json"))
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    want = ids_of("byte_bpe_50k.json", [t for _, t in pairs], 0)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == Counter((i, np.array(x, "<u4").tobytes()) for (i, _), x in zip(pairs, want))
    assert [r["start"] for r in got] == [sum(r["n_tokens"] for r in got[:k]) for k in range(len(got))]
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in pairs), key=lambda i: (i is not None, i))


def test_texts_with_runs_of_spaces_are_encoded_whole_and_not_remembered():
    encoder = tokens.TokenEncoder(tokens.read_definition(queries.tokenizer_path("byte_bpe_50k.json")))
    texts = [f"made  up text{i} with{i}, two  spaces" for i in range(500)]
    ids, lengths = encoder.encode(pa.array(texts), 0)
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == ids_of("byte_bpe_50k.json", texts, 0)
    assert len(encoder.slots) <= 1


def test_a_full_cache_is_emptied():
    encoder = tokens.TokenEncoder(tokens.read_definition(queries.tokenizer_path("word_bpe_49k.json")), keep=5_000)
    for k in range(4):
        texts = [f"it's word{i}, Cafés {'x' * i}, B.İ. one" for i in range(20 * k, 20 * k + 20)]
        ids, lengths = encoder.encode(pa.array(texts), 1)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == ids_of("word_bpe_49k.json", texts, 1)
    assert len(encoder.slots) < 100


@pytest.mark.parametrize("ids", [[], [0] * 700, [15, 2**64 - 1, 15], list(range(5000)), [1] * 61 + [2**40] * 3 + [0] * 130])
def test_packed_words_give_any_range_back(ids):
    words, marks = token_files.pack(np.array(ids, np.uint64))
    for a, b in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (max(0, len(ids) - 1), len(ids))):
        assert token_files.unpack(words, marks, a, b).tolist() == ids[a:b]


def test_packing_covers_every_id_once(docs, pairs):
    got = packing.pack_documents(docs, queries.tokenizer_path("word_bpe_49k.json")).collect()
    assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 2048 and r["offset"] == 0 for r in got)
    assert len({r["sequence_id"] for r in got}) == len(got)
    by_doc = {}
    for r in sorted(got, key=lambda r: r["start"]):
        by_doc.setdefault((r["doc_id"], r["doc_tokens"]), Counter())[(r["start"], bytes(r["ids"]))] += 1
    want = {}
    for (i, _), x in zip(pairs, ids_of("word_bpe_49k.json", [t for _, t in pairs], 1)):
        _, start, length = packing.cut_lengths(np.array([len(x)]), 2048)
        own = want.setdefault((i, len(x)), Counter())
        own.update((int(a), np.array(x[a : a + n], "<u4").tobytes()) for a, n in zip(start, length))
    assert by_doc == want


def test_repeats_match_brute_force(docs, pairs):
    assert bag(repeats.remove_repeats(docs), "doc_id", "n_words", "n_removed", "kept") == Counter(plain.without_repeats(pairs, 13))


def test_colliding_windows_hide_no_repeat(docs, pairs):
    got = repeats.remove_repeats(docs, key_bytes=3)
    assert bag(got, "doc_id", "n_words", "n_removed", "kept") == Counter(plain.without_repeats(pairs, 13))


def test_near_duplicates_match_brute_force(docs, pairs):
    assert bag(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id") == Counter(plain.near_groups(pairs, 3, 2))


def test_one_row_of_each_group_stays(docs):
    groups = simhash.near_duplicates(docs).select("group_print", "component_id").distinct().collect()
    kept = simhash.keep_first(docs)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(g["component_id"] for g in groups)
    assert set(kept.columns) == set(docs.columns) - {"row_number"}


def test_secrets_match_brute_force(docs, pairs):
    found = secret_scan.find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"] != "private_key")
    assert bag(found, "doc_id", secret_scan.span_text(base)) == Counter((i, plain.secrets(t)) for i, t in pairs)
    hidden = found.select("doc_id", secret_scan.masked(F.col("text"), F.col("spans"), "<secret>").alias("text"))
    assert not [t for _, t in hidden.collect() if plain.secrets(t)]


def test_a_text_with_many_secrets(spark):
    # Made up for the test: secrets that overlap, touch and follow each other, beside wide characters.
    lines = [f"é😀 token={i:07d} {i:032x}password=AKIA{'B' * (i % 40)} " + "x" * (i % 1500 if i % 97 == 0 else 3) for i in range(20_000)]
    docs = spark.createDataFrame([(1, " ".join(lines))], "doc_id long, text string")
    found = secret_scan.find_secrets(docs)
    row = found.select("text", "spans", secret_scan.span_text(F.col("spans")), secret_scan.masked(F.col("text"), F.col("spans"), "<>")).first()
    assert row[2] == plain.secrets(row[0]) and len(row[1]) > 40_000
    at, kept = 0, []
    for start, _, end, _ in row[1]:
        if start >= at:
            kept.append(row[0][at:start])
        at = max(at, end)
    assert row[3] == "<>".join([*kept, row[0][at:]])


# Made up for the tests: lines that look like the base64 text of a key.
KEY_LINES = ["MIIEabcd+/" * 6 + "Wxyz", "Qrst0123/+" * 6 + "AbCd", "Zz9+Kw=="]
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"


@pytest.mark.parametrize("key", [
    "\n".join([BEGIN, *KEY_LINES, END]),
    "\r\n".join([BEGIN, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *KEY_LINES, END]),
    "\\n".join([BEGIN, *KEY_LINES, END]),
    " ".join([BEGIN, *KEY_LINES, END]),
    "\n".join([BEGIN, *KEY_LINES]),
    "\n".join([BEGIN, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *KEY_LINES]),
    "\n    ".join([BEGIN, *KEY_LINES]),
    "\\n".join([BEGIN, *KEY_LINES]),
    " ".join([BEGIN, *KEY_LINES]),
    '\\n" +\n  "'.join([BEGIN, *KEY_LINES]),
    "\n".join([BEGIN, *KEY_LINES * 20_000, END]),
    BEGIN,
], ids=["lines", "headers", "escaped", "one line", "no end", "headers, no end", "indented, no end", "escaped, no end", "one line, no end", "quoted, no end", "long", "marker"])
def test_masking_removes_whole_private_keys(spark, key):
    docs = spark.createDataFrame([(1, f"before {key}\nSome words after it."), (2, f"{BEGIN}\n{key}\n\nWords, -----")], "doc_id long, text string")
    found = secret_scan.find_secrets(docs, (secret_scan.PRIVATE_KEY,))
    hidden = dict(found.select("doc_id", secret_scan.masked(F.col("text"), F.col("spans"), "<secret>")).collect())
    assert hidden == {1: "before <secret>\nSome words after it.", 2: "<secret>\n<secret>\n\nWords, -----"}


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert len(secret_scan.trigram_query(secret_scan.ASSIGN.pattern)) == 6


def test_benchmark_hits_match_brute_force(spark, docs, pairs, odd_dir):
    items = ITEMS + [tuple(r) for r in read_table(spark, odd_dir, "benchmark").select("item_id", "text").collect()]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = Counter((i, n, k, tuple(s)) for i, n, k, s in plain.hits(pairs, items, 13))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    try:
        for size in (usual, "-1"):  # with small tables sent to all tasks, and with every join shuffled
            spark.conf.set(limit, size)
            got = contamination.benchmark_hits(docs, table).select("doc_id", "n_words", "n_hit", "items").collect()
            assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in got) == want
    finally:
        spark.conf.set(limit, usual)


def test_benchmark_hits_with_rare_layouts(spark):
    # Made up: items shorter than a shingle, overlapping and repeated passages, and copies of an item.
    letters = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    texts = [(1, " ".join(letters)), (2, " ".join(letters + letters)), (3, "B.A.N \x00 a-b"), (4, "ab " * 50), (5, "x\U0001f600y Z"), (5, None)]
    items = [(1, " ".join(letters[2:20])), (1, " ".join(letters[5:21])), (2, "a"), (3, "A b"), (10, "ab " * 20), (None, "y z a"), (7, "x\U0001f600y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text_key", F.lit("kept")).withColumn("n", F.lit(1))
    got = contamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == [*docs.columns, "n_words", "n_hit", "items"]
    assert {r["text_key"] for r in got.collect()} == {"kept"}
    want = Counter((i, n, k, tuple(s)) for i, n, k, s in plain.hits(texts, items, 13))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got.collect()) == want
    none = contamination.benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0 and none.count() == len(texts)


def test_shards_are_even_and_keep_groups_together(docs, pairs):
    got = sharding.assign_shards(docs, shards=5).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len((t or "").encode()) + 16) for i, t in pairs)
    slots, shards, sizes = {}, {}, Counter()
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        shards.setdefault((r["size"], r["text_crc32"]), set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    if len(got) == 1000:
        assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_best_fit_prefers_the_tightest_bin():
    bins = sharding.BinTree([10, 5, 7])
    assert [bins.put(s) for s in (6, 5, 9, 1)] == [2, 1, 0, 0]


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-99, 99, 12).tolist()) for i in range(90)] + [(90 + i, [7] * 12) for i in range(9)]
    odd = [(200, None), (201, [1, None]), (202, []), (None, [9] * 12), (203, [10**12] * 12)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<bigint>")
    whole = rows + [(202, [0] * 12), (203, [10**12] * 12)]
    asked = [r for r in whole if r[0] % 10 == 0]
    got = vector_search.nearest_vectors(vectors, vectors.where("id % 10 = 0"), k=5, block_rows=40)
    assert bag(got, "query_id", "rank", "vec_id", "score") == Counter(plain.best(asked, whole, 5))
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def area_under_curve(scores, labels):
    order = np.argsort(np.argsort(scores)) + 1
    ones = labels.sum()
    return (order[labels == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(labels) - ones))


def made_up_documents(spark, label):
    """Invented words; `label` says what marks the positive documents."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1200):
        words = [f"w{rng.zipf(1.3) % 5000}" for _ in range(40)]
        bad = i % 3 == 0
        if bad and label == "toxic":
            words[rng.integers(40)] = ("vile", "scummy")[i % 2]
        if not bad and label == "quality":
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(bad)))
    rows += [(5000, None, None), (5001, "", 1), (5002, "odd", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_on_held_out_documents(spark):
    docs = made_up_documents(spark, "toxic")
    model = toxicity.train(docs, docs.where("doc_id % 4 > 0").select("doc_id", "label"))
    held = toxicity.score(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id").where("label IS NOT NULL").collect()
    assert area_under_curve(np.array([r["score"] for r in held]), np.array([r["label"] for r in held])) > 0.95
    assert all(0 <= r["score"] <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs, toxicity.train(docs, docs.limit(0).select("doc_id", "label"))).count() == 1203


def test_quality_on_held_out_documents(spark):
    docs = made_up_documents(spark, "quality")
    labels = docs.where("doc_id % 4 > 0").select("doc_id", "label")
    held = quality.score_documents(docs, labels).where("doc_id % 4 = 0").join(docs, "doc_id").where("label IS NOT NULL").collect()
    assert area_under_curve(np.array([r["score"] for r in held]), np.array([r["label"] for r in held])) > 0.95
    kept = quality.keep_good(docs, labels, 0.5)
    assert kept.columns == docs.columns and kept.where("doc_id < 5000 AND label = 1").count() >= 390
    assert quality.score_documents(docs, docs.limit(0).select("doc_id", "label")).count() == 1203


def test_word_cache_does_not_change_ids():
    definition = tokens.read_definition(queries.tokenizer_path("byte_bpe_50k.json"))
    texts = pa.array([t or "" for _, t in ROWS])
    small, large = tokens.TokenEncoder(definition, keep=3), tokens.TokenEncoder(definition)
    for _ in range(2):
        assert small.encode(texts, 0)[0].tolist() == large.encode(texts, 0)[0].tolist()


def encoded(name, texts, end):
    ids, counts = tokens.TokenEncoder(tokens.read_definition(queries.tokenizer_path(name))).encode(pa.array(texts), end)
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_tokens_that_join_white_space_are_found():
    texts = ["x \u00a0 \u00a0 y", "\u00a0 \u00a0", "x \u3000 y\n z", "plain words \u00a0here"]
    assert encoded("byte_bpe_50k.json", texts, 0) == ids_of("byte_bpe_50k.json", texts, 0)


def test_marks_after_letters_that_lower_case_or_decompose():
    texts = ["KAPI\u0130, AB\u0130. \u0130!", "\u0915\u0958, \ufb1d; caf\u00e9, word,"]
    assert encoded("word_bpe_49k.json", texts, 1) == ids_of("word_bpe_49k.json", texts, 1)
