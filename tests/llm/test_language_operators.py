"""Quality rules, spelling variants and tokenizer alignment against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tests.llm import plain_llm as plain
from tradewire.llm import alignment, queries, spelling, text_rules
from tradewire.sources.tables import read_table

# Made up for the tests: odd white space, repeats, signs, accents and texts beyond one tokenizer.
TEXTS = [
    None, "", " ", "\n", "one", "a b a b a b a b", "x | y | # z <b> 50%", "line\nline\n line\n\n \nline", "é ß ÿ 日本語 🙂   nbsp",
    "two  spaces   three ", " lead", "<s> </s> <unk> <|endoftext|>", "▁ a▁b", "tab\tand\r\nreturn\n", "don't, it's. 3.14 naïve café " * 5,
    "word " * 3000, "zero\0byte", "a b a b a b a b",
]


@pytest.fixture(scope="module", params=["rows", "table", "empty"])
def docs(request, spark, odd_dir):
    if request.param == "table":
        return read_table(spark, odd_dir, "documents")
    rows = [(i if i != 4 else None, t, ("en", "de", None)[i % 3]) for i, t in enumerate(TEXTS)] if request.param == "rows" else []
    # Columns that clash with names the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").select(
        "*", *(F.lit(1).alias(c) for c in ("n_words", "kept", "links", "groups", "n_a", "feature"))
    )


def test_rule_counts_equal_plain_ones(docs):
    texts = Counter(r["text"] for r in docs.select("text").collect())
    got = text_rules.judge(docs).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert Counter(r["text"] for r in got) == texts
    for r in got:
        n, *_, repeated = want = plain.rule_counts(r["text"])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (n < 50 or 2 * repeated > n)
        assert not (r["base_failed"] and r["kept"])


def test_documents_far_from_their_language_are_rejected(spark):
    rng = random.Random(3)
    common, rare = ["the", "of", "and", "to", "in"], [f"word{chr(97 + i % 26)}{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n))

    rows = [(i, text(200), "en") for i in range(200)]
    rows += [(1000, text(200).upper(), "en"), (1001, " ".join(rng.sample(rare, 200)), "en"), (1002, " ".join("$%" for _ in range(100)), "en")]
    judged = text_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {1000, 1001, 1002}


def test_distance_runs_from_equal_to_nothing_in_common():
    p = np.array([[0.5, 0.5, 0], [1.0, 0, 0], [0.5, 0.5, 0]])
    q = np.array([[0.5, 0.5, 0], [0, 0, 1.0], [0.5, 0, 0.5]])
    m = 0.5 * np.log2(0.5 / 0.5) * 2 + 0.5  # half of each side's weight lies where the other has none
    assert text_rules.distance(p, q) == pytest.approx([0, 1, np.sqrt(m)])


def test_spelling_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): 10 ** rng.randint(0, 5) + rng.randint(0, 3) for _ in range(250)}
    words |= {"aab": 7, "ab": 70, "aaab": 1, "日本": 5, "日木": 50}
    given = spark.createDataFrame([*words.items(), (None, 3), ("", 4), ("nocount", None)], "word string, n long")
    got = Counter(tuple(r) for r in spelling.group_spellings(given, 10).collect())
    assert got == Counter(plain.spellings(words, 10))
    assert any(f is not None and f != r for _, f, r, *_ in got)  # some forms have forms themselves
    assert spelling.group_spellings(given.limit(0)).count() == 0


def test_letter_runs_fold_only_ascii_capitals(spark):
    text = "ÀBCdef ghi-Jklmnop ÉÉ ab1cd x×y Straße"
    got = spark.createDataFrame([(text,)], "t string").select(spelling.letter_runs(F.col("t"), 3)).first()[0]
    assert got == ["Àbcdef", "ghi", "jklmnop", "x×y", "straße"]


def tokens_of(texts):
    """(A tokens, B tokens) with their bytes for each text, empty where they don't spell it."""
    a = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    a_bytes = alignment.byte_level_tokens(a.get_vocab())
    b = SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    b_bytes = alignment.piece_tokens(b)
    for t in texts:
        x = [(i, a_bytes[i]) for i in a.encode(f" {t}", add_special_tokens=False).ids] if t else []
        y = [(i, b_bytes[i]) for i in b.encode(t)] if t else []
        want = f" {t}".encode()
        spelled = all(b"".join(s for _, s in side) == want for side in (x, y))
        yield (x, y) if t and spelled else ([], [])


def test_byte_level_tokens_spell_what_the_decoder_gives():
    a = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    decoder, vocabulary = decoders.ByteLevel(), a.get_vocab()
    found = alignment.byte_level_tokens(vocabulary)
    for name in list(vocabulary)[:3000]:
        assert decoder.decode([name]) == found[vocabulary[name]].decode(errors="replace")


@pytest.mark.parametrize("block", [alignment.PAIRS_PER_BLOCK, 40])
def test_alignment_equals_a_walk_over_both_token_lists(docs, block):
    texts = [r["text"] for r in docs.select("text").collect()]
    if block == 40:
        docs, texts = docs.limit(12), [r["text"] for r in docs.limit(12).collect()]
    groups = [plain.aligned(a, b) for a, b in tokens_of(texts)]
    links = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    highest = {}
    for (_, b), n in links.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter()
    for own in groups:
        counts = [(links[a[-1], b[-1]], b[-1]) for a, b in own]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        want[sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own), written,
             sum(n == highest[b] for n, b in counts), sum(n for n, _ in counts)] += 1
    got = alignment.align_tokenizers(
        docs, queries.tokenizer_path("byte_bpe_50k.json"), queries.tokenizer_path("piece_bpe_32k.model"), pairs_per_block=block
    ).select("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_cuts_are_found_far_from_the_middle():
    a, b = np.arange(1, 101), np.array([1, *range(200, 400, 2)])
    a = np.concatenate([a, [399]])  # both texts end at 399; the only other shared end is 1
    b = np.append(b[b < 399], 399)
    a_cut, b_cut = alignment.shared_cuts(a, b, np.array([len(a)]), np.array([len(b)]))
    assert np.flatnonzero(a_cut).tolist() == [0, len(a) - 1] and np.flatnonzero(b_cut).tolist() == [0, len(b) - 1]
