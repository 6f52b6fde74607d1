"""Quality rules: counts per document, and its distance from what is usual in its language.

Two histograms describe a text: of character classes, and of the language's most common words.
Each is compared with the same histogram of the whole language by Jensen-Shannon distance, which
runs from 0 (equal) to 1 (nothing in common).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import (
    SPACES, Words, byte_classes, lookup, mix, run_hashes, saved, schema_with, split_words, text_bytes, text_offsets, text_pieces,
    with_columns,
)

WORD_BYTES = byte_classes(SPACES, fold_case=False)
LINE_BYTES = byte_classes(b"\n", fold_case=False)
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COMMON_WORDS = 100
# Classes of characters, told by their first byte: small and capital letters, digits, spaces, line
# ends and controls, punctuation, other ASCII signs, and characters of two, three and four bytes.
CLASSES = 10
CLASS_OF = np.full(256, 6, np.uint8)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", [*range(9), *range(10, 32), 127], b".,;:!?'\"()-")):
    CLASS_OF[list(_bytes)] = _k
CLASS_OF[0x80:0xC0] = CLASSES  # within a character
CLASS_OF[0xC0:0xE0], CLASS_OF[0xE0:0xF0], CLASS_OF[0xF0:] = 7, 8, 9


@dataclass(frozen=True)
class Rules:
    """Documents with fewer than `least_words` words, or a share of words in repeated three-word
    windows above `most_repeated`, fail at once. The others are rejected when a histogram's
    distance from the language is above its limit; that of the common words counts from
    `least_for_words` words on, as few words make it uncertain. A language needs `language_words`
    words in the corpus to be a reference, and the `most_languages` largest are used; other
    documents are compared with all references together."""

    least_words: int = 50
    most_repeated: float = 0.5
    most_class_distance: float = 0.3
    most_word_distance: float = 0.5
    least_for_words: int = 50
    language_words: int = 10_000
    most_languages: int = 200


def class_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the share of its characters in each class."""
    n, sizes = len(texts), np.diff(text_offsets(texts))
    place = np.repeat(np.arange(n, dtype=np.int32) * (CLASSES + 1), sizes) + CLASS_OF[text_bytes(texts)]
    counts = np.bincount(place, minlength=n * (CLASSES + 1)).reshape(n, -1)[:, :CLASSES]
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def counted(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """How many flags are set between each border and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[borders])


def duplicates(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one of the same text, and which equal any other one."""
    own = mix(keys + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, at, n = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return later, n[at] > 1


def base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts of each text."""
    data, offsets = text_bytes(texts), text_offsets(texts)
    lines = split_words(texts, LINE_BYTES)
    filled = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_text = lines.text_of[filled]
    again, _ = duplicates(lines.hashes[filled], line_text)
    text, runs = words.text_of, run_hashes(words.hashes, 3)
    at = np.flatnonzero(text[: len(runs)] == text[2:]) if len(runs) else np.zeros(0, np.int64)
    _, twice = duplicates(runs[at], text[at])
    repeated = np.zeros(len(text), bool)
    for k in range(3):
        repeated[at[twice] + k] = True
    starts_character = (data & 0xC0) != 0x80
    return {
        "n_words": np.diff(words.first),
        "word_chars": counted(starts_character & (WORD_BYTES[data] != 0), offsets),
        "n_symbols": counted(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=len(texts)),
        "n_repeat_words": counted(repeated, words.first),
    }


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the rows of two arrays of shares."""
    middle = np.maximum((p + q) / 2, 1e-300)
    terms = p * np.log2(np.maximum(p, 1e-300) / middle) + q * np.log2(np.maximum(q, 1e-300) / middle)
    return np.sqrt(np.clip(terms.sum(1) / 2, 0, 1))


def language_counts(docs: DataFrame) -> DataFrame:
    """Per language (lang) and feature, its sum over all documents. Features: word hashes
    (is_word) with their number, and character classes with the sum of their shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            texts = piece.column("text")
            words, shares = split_words(texts, WORD_BYTES), class_shares(texts)
            coded = piece.column("lang").dictionary_encode()
            lang, names = np.asarray(coded.indices), coded.dictionary
            of_word = lang[words.text_of]
            for k in range(len(names)):
                keys, n = np.unique(words.hashes[of_word == k], return_counts=True)
                features = np.concatenate([keys.view(np.int64), np.arange(CLASSES)])
                is_word = np.arange(len(features)) < len(keys)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.DictionaryArray.from_arrays(np.full(len(features), k, np.int32), names).dictionary_decode(),
                    "is_word": pa.array(is_word), "feature": pa.array(features),
                    "n": pa.array(np.concatenate([n, shares[lang == k].sum(0)]).astype(np.float64)),
                })

    sums = docs.mapInArrow(count, "lang string, is_word boolean, feature long, n double")
    return sums.groupBy("lang", "is_word", "feature").agg(F.sum("n").alias("n"))


@dataclass
class References:
    """The languages' histograms: character-class shares, and shares of the common words with all
    others last. Row 0 is all languages together. A word's key joins its hash and language."""

    languages: dict[str, int]
    classes: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    places: np.ndarray

    @staticmethod
    def key(hashes: np.ndarray, language: np.ndarray | int) -> np.ndarray:
        return mix(hashes + np.asarray(language).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def learn_references(docs: DataFrame, rules: Rules) -> References:
    """Histograms of the languages of `docs` (text, lang), over all documents."""
    counts = saved(language_counts(docs), "language_counts")
    # The first words of each language are found within each task, before any row moves.
    order = Window.partitionBy("lang", "is_word").orderBy(F.desc("n"), "feature")
    first = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_WORDS)
    totals = counts.groupBy("lang", "is_word").agg(F.sum("n").alias("total"))
    rows = first.join(totals, ["lang", "is_word"]).toPandas()  # 110 rows for each language
    sizes = rows[rows.is_word].groupby("lang").total.first().sort_values(ascending=False, kind="stable")
    chosen = [lang for lang, total in sizes.items() if total >= rules.language_words][: rules.most_languages]
    groups = [(0, rows), *((i + 1, rows[rows.lang == lang]) for i, lang in enumerate(chosen))]
    classes, words = np.zeros((len(groups), CLASSES)), np.zeros((len(groups), COMMON_WORDS + 1))
    words[:, -1] = 1
    keys, places = [], []
    for i, own in groups:
        of_class = own[~own.is_word].groupby("feature").n.sum()
        classes[i, of_class.index] = of_class / max(of_class.sum(), 1e-300)
        top = own[own.is_word].groupby("feature").n.sum().sort_values(ascending=False, kind="stable")[:COMMON_WORDS]
        share = top.to_numpy() / max(own[own.is_word].groupby("lang").total.first().sum(), 1)
        words[i, : len(top)], words[i, -1] = share, 1 - share.sum()
        keys.append(References.key(top.index.to_numpy(np.int64).view(np.uint64), i))
        places.append(np.arange(len(top)))
    keys, places = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(keys)
    return References({lang: i + 1 for i, lang in enumerate(chosen)}, classes, words, keys[order], places[order])


def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add to documents (text, lang, ...) their counts n_words, word_chars (characters in words),
    n_symbols, n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words
    in three-word windows found more than once); base_failed; class_distance and word_distance
    from the language; and kept.

    Words are separated by ASCII white space. A null text has no words and fails. A null language
    counts as one of its own. Repeated rows are judged alike, and all count for the references.
    Other columns are kept; those named like a new one are replaced.
    """
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, class_distance double, word_distance double, kept boolean"
    )
    docs = docs.drop(*[part.split()[0] for part in added.split(", ")])
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    references = docs.sparkSession.sparkContext.broadcast(
        learn_references(docs.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang")), rules)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = references.value
        for piece in text_pieces(batches):
            texts = piece.column("text")
            words = split_words(texts, WORD_BYTES)
            out = base_counts(texts, words)
            n = out["n_words"]
            row = np.array([known.languages.get(name or "", 0) for name in piece.column("lang").cast(pa.string()).to_pylist()], np.int64)
            at, hit = lookup(known.keys, References.key(words.hashes, row[words.text_of]))
            place = np.where(hit, known.places[at] if len(known.places) else 0, COMMON_WORDS)
            counts = np.bincount(words.text_of * (COMMON_WORDS + 1) + place, minlength=len(n) * (COMMON_WORDS + 1))
            shares = counts.reshape(len(n), -1) / np.maximum(n, 1)[:, None]
            out["base_failed"] = (n < rules.least_words) | (out["n_repeat_words"] > rules.most_repeated * n)
            out["class_distance"] = distance(class_shares(texts), known.classes[row])
            out["word_distance"] = distance(shares, known.words[row])
            unusual = (out["class_distance"] > rules.most_class_distance) | (
                (n >= rules.least_for_words) & (out["word_distance"] > rules.most_word_distance)
            )
            out["kept"] = ~out["base_failed"] & ~unusual
            yield with_columns(piece, **{name: pa.array(values) for name, values in out.items()})

    return docs.mapInArrow(measure, schema_with(docs, added))
