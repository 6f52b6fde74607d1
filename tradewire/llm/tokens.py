"""Token ids of whole texts from tokenizer files of the `tokenizers` and `sentencepiece` libraries."""

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradewire.llm.batches import ragged

MARKS = ".,;:!?"
# Words of these letters stay one word when a tokenizer normalizes them.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
WORDS_PER_CALL = 200
BYTES_PER_WORD = 200


def strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and their lengths."""
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths


class WordCache:
    """Encodes texts, sending each distinct word to the tokenizer once.

    A tokenizer that starts a new piece at every space after a character gives a text the ids of
    its start and of every later word with its space. Texts in which `whole` matches hold runs
    that can be one token across a space; they are encoded in one piece and not remembered. Once
    the remembered words take about `keep` bytes, they are forgotten before the next batch.
    """

    whole: str

    def __init__(self, keep: int = 192 << 20):
        self.keep = keep
        self._forget()

    def encode_starts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, or of the first words of texts, and how many each has."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow a space, and how many each has."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.held = 0
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def slots_of(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of the distinct words are kept."""
        slots = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            ids, lengths = self.encode_words(new)
            # Encoding may have added parts of these words.
            slots[missing] = np.arange(len(new)) + len(self.lengths)
            self.slots.update(zip(new, slots[missing].tolist()))
            self.held += sum(map(len, new)) + BYTES_PER_WORD * len(new)
            self.starts, self.lengths, self.pool = self._with(ids, lengths)
        return slots

    def _with(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The remembered starts, lengths and ids, followed by more."""
        starts = len(self.pool) + np.cumsum(lengths) - lengths
        return tuple(map(np.concatenate, ((self.starts, starts), (self.lengths, lengths), (self.pool, ids))))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by `end_id` if given, and the number of ids of
        each text with that one. The array holds no nulls."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if self.held > self.keep:
            self._forget()
        in_one = pc.match_substring_regex(texts, self.whole)
        parts = pc.split_pattern(pc.if_else(in_one, "", texts), " ")
        first = np.asarray(parts.offsets).astype(np.int64) - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        slot = self.slots_of(strings(coded.dictionary))[np.asarray(coded.indices)]
        heads = [t if w else t.partition(" ")[0] for t, w in zip(strings(texts), in_one.to_pylist())]
        slot[first[:-1]] = len(self.lengths) + np.arange(len(heads))
        starts, known, pool = self._with(*self.encode_starts(heads))
        lengths = known[slot]
        counts = np.add.reduceat(lengths, first[:-1])
        ids = pool[ragged(starts[slot], lengths)]
        if end_id is None:
            return ids, counts
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


class TokenEncoder(WordCache):
    """Byte-level and word-end BPE tokenizers of the `tokenizers` library, from a file's text."""

    # A space after white space of any kind; control characters count as such.
    whole = r"[\pZ\pC] "

    def __init__(self, definition: str, keep: int = 192 << 20):
        super().__init__(keep)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.closes = any(name.endswith("</w>") for name in vocabulary)
        border = np.zeros(max(vocabulary.values()) + 1, bool)
        border[[i for name, i in vocabulary.items() if (name.endswith("</w>") if self.closes else name.startswith("Ġ"))]] = True
        self.border = border
        self.mark_ids = self.encode_starts(list(MARKS))[0]

    def encode_starts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A mark after an ASCII letter is always split off, so "word," needs no encoding beside
        # "word". Other letters may end in a combining mark once normalized, which stays with it.
        marked = [i for i, w in enumerate(words) if w[-1:] in MARKS and w[-2:-1].isascii() and w[-2:-1].isalpha()]
        bare = list(dict.fromkeys(words[i][:-1] for i in marked))
        slot = dict(zip(bare, self.slots_of(bare).tolist()))
        with_mark = set(marked)
        rest = [i for i in range(len(words)) if i not in with_mark]
        simple = [i for i in rest if LETTERS.fullmatch(words[i])]
        known = set(simple)
        other = [i for i in rest if i not in known]
        kept = np.array([slot[words[i][:-1]] for i in marked], np.int64)
        ends = self.mark_ids[[MARKS.index(words[i][-1]) for i in marked]]
        lengths = self.lengths[kept]
        found = [
            (np.insert(self.pool[ragged(self.starts[kept], lengths)], np.cumsum(lengths), ends), lengths + 1),
            self._joined([words[i] for i in simple]),
            self.encode_starts([f" {words[i]}" for i in other]),
        ]
        ids, lengths = map(np.concatenate, zip(*found))
        order = np.argsort(np.array(marked + simple + other, np.int64))
        starts = np.cumsum(lengths) - lengths
        return ids[ragged(starts[order], lengths[order])], lengths[order]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of plain letters, many to a call: their first or last token is marked."""
        calls = [" " + " ".join(words[i : i + WORDS_PER_CALL]) for i in range(0, len(words), WORDS_PER_CALL)]
        ids, _ = self.encode_starts(calls)
        at = np.flatnonzero(self.border[ids])
        if len(at) != len(words):
            return self.encode_starts([f" {w}" for w in words])
        return ids, np.diff(at, prepend=-1) if self.closes else np.diff(at, append=len(ids))


class PieceEncoder(WordCache):
    """BPE models of the `sentencepiece` library, which add a space before each text, from a
    model file's bytes."""

    whole = "^ | $|  "

    def __init__(self, model: bytes, keep: int = 192 << 20):
        super().__init__(keep)
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            self.whole = " "  # a piece may cross from one word to the next

    def encode_starts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat(self.processor.encode(texts, num_threads=1))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.encode_starts(words)


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder per Python worker, kept between its tasks."""
    return TokenEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text. The vocabulary bounds its size, so it travels with the tasks
    and executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def ids_column(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ids as binary values of little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
    data = np.ascontiguousarray(ids, "<u4")
    if ends[-1] < 1 << 31:
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return pa.array([data[a // 4 : b // 4].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
