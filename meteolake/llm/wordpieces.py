"""Fast exact tokenization for tokenizers that lower-case words and drop white space.

Such a tokenizer never merges across white space, so a text's tokens are
those of its chunks between white space, one after another.  Which vocabulary
strings encode alone as one token is proven once, before any text is read;
they are looked up.  Of the other chunks, each is encoded once and
remembered: plain words and runs of punctuation go to a merge table in one
batch, anything else (digits, apostrophes, special tokens, other scripts)
through the whole tokenizer.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The pre-token pattern that the path for plain words relies on.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Stands for the end of a word in the merge table; no chunk that goes there holds it.
END = "\0"
_WORD_THEN_MARKS = re.compile(rb"([A-Za-z\x80-\xff]*)([!-/:-@\[-`{-~]*)")
#: Letters below this one are classified alike by Python and the tokenizer.
_LATIN_END = "ɐ"


def letter_bytes() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}


class Vocabulary(NamedTuple):
    """What tasks need to encode texts; its size is that of the vocabulary."""

    tokenizer: Tokenizer
    ranks: dict[bytes, int]  # ids by token, in merge order
    whole: dict[bytes, int]  # ids of the words proven to be one token
    unproven: frozenset[str]  # words that are in the vocabulary, yet encode otherwise


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer's JSON file and prove its whole tokens; ValueError if it isn't of the supported kind.

    A vocabulary entry may be out of reach of the merges, so every one that
    ends a word is encoded, and proven if it comes back as itself.
    Truncation and padding are switched off.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(tokenizer.to_str())
    splits = [part.get("pattern", {}).get("Regex") for part in (settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
    suffix, ids = tokenizer.model.end_of_word_suffix, tokenizer.get_vocab(with_added_tokens=False)
    merged = [ids["".join(pair)] for pair in settings["model"]["merges"]]
    if WORD_PATTERN not in splits or not suffix or merged != sorted(merged):
        raise ValueError(f"{path}: a tokenizer with word ends that splits texts at white space is needed")
    letters = letter_bytes()
    ranks, whole, unproven = {}, {}, set()
    for entry, token in ids.items():
        word = bytes(letters[letter] for letter in entry.removesuffix(suffix))
        ranks[word + END.encode() * entry.endswith(suffix)] = token
        if entry.endswith(suffix):
            if [found.id for found in tokenizer.model.tokenize(entry.removesuffix(suffix))] != [token]:
                unproven.add(word.decode(errors="replace"))
            elif (parts := _plain(word)) and "".join(parts).encode() == word:
                whole[word] = token
    return Vocabulary(tokenizer, ranks, whole, frozenset(unproven))


def _plain(chunk: bytes) -> tuple[str, str] | None:
    """The lower-case word and the punctuation after it, if that is all the chunk is."""
    if not (parts := _WORD_THEN_MARKS.fullmatch(chunk)):
        return None
    try:
        word = parts[1].decode()
    except UnicodeDecodeError:
        return None
    if not word.isascii() and not (
        word.isalpha() and max(word) < _LATIN_END and "İ" not in word and unicodedata.is_normalized("NFC", word)
    ):
        return None
    return word.lower(), parts[2].decode()


class ChunkTokens:
    """Encodes texts (UTF-8) into little-endian 32-bit ids, remembering up to about ``limit`` chunks."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 700_000):
        self.tokenizer, ranks, self.whole, self.unproven = vocabulary
        self.limit = limit
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[token for word, token in ranks.items() if word.endswith(END.encode())]] = True
        self._start_anew()

    def _start_anew(self) -> None:
        self.known = {word: token.to_bytes(4, "little") for word, token in self.whole.items()}
        self.words = {"": b""}

    def encode(self, texts: Iterable[bytes], slice_bytes: int = 4_000_000) -> Iterator[bytes]:
        """The ids of each text; about ``slice_bytes`` of texts are in hand at once."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= slice_bytes:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        split = [text.split() for text in texts]
        if len(self.known) > self.limit:
            self._start_anew()
        self._learn(set().union(*split).difference(self.known))
        ids = self.known.__getitem__
        return [b"".join(map(ids, chunks)) for chunks in split]

    def _learn(self, chunks: set[bytes]) -> None:
        plain = {}
        for chunk in chunks:
            if parts := _plain(chunk):
                plain[chunk] = parts
            else:
                self.known[chunk] = self._ids(self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids)
        new = {part for parts in plain.values() for part in parts}.difference(self.words)
        for word in new & self.unproven:
            self.words[word] = self._ids(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if merged := list(new - self.unproven):
            ids = np.array(self.merges.encode_ordinary(END.join(merged) + END), np.uint32)
            data, start = ids.astype("<u4").tobytes(), 0
            for word, end in zip(merged, (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), strict=True):
                self.words[word] = data[start:end]
                start = end
        for chunk, (word, marks) in plain.items():
            self.known[chunk] = self.words[word] + self.words[marks]

    @staticmethod
    def _ids(tokens: list[int]) -> bytes:
        return np.array(tokens, "<u4").tobytes()
