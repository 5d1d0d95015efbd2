"""Word-by-word encoding with a tokenizer whose tokens never cross white space.

The tokenizers library encodes each distinct word once; texts are then put together from
the words' ids. That gives the ids of encoding whole texts, since the tokenizer's
normalizer and splitter treat every run between spaces by itself.
"""

from __future__ import annotations

import os
import re
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from pyspark.sql import SparkSession

from .columns import kept_in_worker

#: The id put after every document.
END_ID = 1
REMEMBERED = 4_000_000  # characters of words, with their ids in some 20 MB
TEXTS_AT_ONCE = 2_000_000  # characters
_WORDS_A_CALL = 2000
_WORDS_A_TEXT = 30  # longer texts take the library more time a word
#: A mark right after a letter or digit: the tokenizer always cuts between the two. Only the
#: capital i with a dot differs, since a part of its lower case is no letter.
_MARK = r"([^\PLİ]|\pN)([.,;:!?])"
#: Words of Latin letters; those in lower case are what the tokenizer's normalizer and splitter leave as they are.
_LATIN = re.compile("[a-zß-öø-ɏ]+")


def lower_text(text: str) -> str:
    """A text in lower case where that gives the same ids.

    The tokenizer composes characters first and lowers them one by one, so texts where
    ``str.lower`` could differ stay as they are, as do those that may spell a special token.
    """
    if "Σ" not in text and "<|" not in text and is_normalized("NFC", text):
        lower = text.lower()
        if is_normalized("NFC", lower):
            return lower
    return text


def split_words(texts: list[str]) -> pa.ListArray:
    """The parts of each text that are encoded each by itself."""
    spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " ")
    return pc.split_pattern(pc.replace_substring_regex(spaced, _MARK, r"\1 \2"), " ")


class WordEncoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # The same model without the steps that leave lower-case Latin words as they are.
        self.latin = Tokenizer(self.tokenizer.model)
        self.latin.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        # Known words with their ids, in flat arrays: as Python objects they take many times the memory.
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words of letters only, found in one call; each ends with an end-of-word token."""
        texts = [" ".join(words[at: at + _WORDS_A_TEXT]) for at in range(0, len(words), _WORDS_A_TEXT)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for e in found for i in e.ids], "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
        if len(ends) != len(words):
            return self._library(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, new: pa.Array) -> None:
        """Put words behind the known ones."""
        latin, letters, others = [], [], []
        words = new.to_pylist()
        for word in words:
            if _LATIN.fullmatch(word) and word.islower():
                latin.append(word)
            else:
                (letters if word.isalpha() and "Σ" not in word else others).append(word)
        found: dict[str, bytes] = {}
        for kind, encode in ((latin, lambda part: self._encode_words(part, self.latin)),
                             (letters, lambda part: self._encode_words(part, self.tokenizer)), (others, self._library)):
            for at in range(0, len(kind), _WORDS_A_CALL):
                part = kind[at: at + _WORDS_A_CALL]
                found.update(zip(part, encode(part)))
        ids = [found[word] for word in words]
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words at these places, one after the other, and where each word's ids end."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; a word that they hold many times is looked up once."""
        split = split_words(texts)
        coded = split.flatten().dictionary_encode()
        places = pc.index_in(coded.dictionary, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        if new.any():
            places[new] = len(self.words) + np.arange(new.sum())
            self._learn(coded.dictionary.filter(pa.array(new)))
        ids, ends = self._ids_at(places[coded.indices.to_numpy()])
        if pc.sum(pc.utf8_length(self.words), min_count=0).as_py() > REMEMBERED:  # the words in use now are the frequent ones
            self.ids, self.ends = self._ids_at(places)
            self.words = coded.dictionary
        bounds = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed little-endian unsigned 32-bit ids of each text, without an end id; null is empty."""
        out: list[bytes] = []
        held: list[str] = []
        size = 0
        for text in texts:
            text = text.as_py() or ""
            held.append(lower_text(text))
            size += len(text)
            if size > TEXTS_AT_ONCE:
                out += self._encode_texts(held)
                held, size = [], 0
        return out + self._encode_texts(held)


def share_tokenizer(spark: SparkSession, path: str):
    """Send a tokenizer file to the executors; its size is that of the vocabulary."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def shared_encoder(shared) -> WordEncoder:
    """The encoder of a shared tokenizer file, built once in each worker."""
    return kept_in_worker(hash(shared.value), lambda: WordEncoder(shared.value))
