"""The named jobs over a small table folder with odd rows, against brute-force versions of what they return."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain_llm as plain
from tests.llm.test_text_operators import bag, ids_of
from tradewire.llm import queries
from tradewire.sources.tables import read_table


@pytest.fixture(scope="module")
def pairs(spark, odd_dir):
    return [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]


def test_token_digests(spark, odd_dir, pairs):
    got = sorted(queries.token_file_digests(spark, odd_dir).collect(), key=lambda r: r["start"])
    ids = ids_of("byte_bpe_50k.json", [t for _, t in pairs], 0)
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == Counter((i, len(x), plain.crc(x)) for (i, _), x in zip(pairs, ids))
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    known = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert known == sorted(known)


def test_digests_without_repeats(spark, odd_dir, pairs):
    want = Counter((i, n, gone, plain.sha(kept)) for i, n, gone, kept in plain.without_repeats(pairs, 13))
    assert bag(queries.repeats_removed(spark, odd_dir), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_shards(spark, odd_dir, pairs):
    got = queries.balanced_shards(spark, odd_dir).collect()
    data = [(i, (t or "").encode()) for i, t in pairs]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in data)
    assert {(r["law"], r["grown_shard"]) for r in got} == {("bytes", None)} and {r["shard"] for r in got} <= set(range(40))
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicate_components(spark, odd_dir, pairs):
    got = bag(queries.near_duplicate_groups(spark, odd_dir), "doc_id", "fingerprint", "component_id")
    assert got == Counter(plain.near_groups(pairs, 3, 2))


def test_packed_pieces(spark, odd_dir, pairs):
    got = queries.packed_sequences(spark, odd_dir).collect()
    ids = {}
    for (i, _), x in zip(pairs, ids_of("word_bpe_49k.json", [t for _, t in pairs], 1)):
        ids.setdefault((i, len(x)), []).append(x)
    for r in got:
        same = ids[r["doc_id"], r["doc_tokens"]]
        assert r["ids_crc32"] in {plain.crc(x[r["start"] : r["start"] + r["length"]]) for x in same}
    assert sum(r["length"] for r in got) == sum(len(x) for same in ids.values() for x in same)


@pytest.mark.parametrize("job, folds, fold", [(queries.toxicity_scores, 3, 1), (queries.quality_scores, 4, 2)])
def test_scores_name_their_fold(spark, odd_dir, pairs, job, folds, fold):
    got = job(spark, odd_dir).collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in got) == Counter(
        (i, i is not None and zlib.crc32(str(i).encode()) % folds == fold) for i, _ in pairs
    )
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)


def test_top_products_of_whole_numbers(spark, odd_dir):
    rows = read_table(spark, odd_dir, "embeddings").select("vec_id", "embedding").collect()
    whole = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    want = Counter(plain.best([r for r in whole if r[0] % 50 == 0], whole, 5))
    assert bag(queries.top_inner_products(spark, odd_dir), "query_id", "rank", "vec_id", "score") == want


def test_secret_counts_and_digests(spark, odd_dir, pairs):
    want = Counter()
    for i, text in pairs:
        spans = plain.secrets(text)
        want[(i, *(spans.count(f"{kind}:") for kind in ("assign", "access", "hex")), plain.sha(spans))] += 1
    assert bag(queries.secrets_found(spark, odd_dir), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_contaminated_documents(spark, odd_dir, pairs):
    items = [tuple(r) for r in read_table(spark, odd_dir, "benchmark").select("item_id", "text").collect()]
    want = Counter(
        (i, n, hit, len(found), plain.sha(",".join(found)), hit > 0 and 20 * hit >= n) for i, n, hit, found in plain.hits(pairs, items, 13)
    )
    got = queries.contaminated_documents(spark, odd_dir)
    assert bag(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want
