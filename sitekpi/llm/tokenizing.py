"""Exact tokenization by pieces: cut texts where no token can cross, encode each new piece once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

from sitekpi.llm.arrow import slices

# Characters of a long text that are split into pieces at a time.
SEGMENT_CHARS = 1_000_000

# Words that an encoder keeps the values of, about 150 bytes each.
KNOWN_WORDS = 400_000

# White space as the tokenizers' patterns define it: ASCII, then the rest.
_ASCII = r"\t-\r "
_WIDE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(f"[{_ASCII}{_WIDE}]*[^{_ASCII}{_WIDE}]+|[{_ASCII}{_WIDE}]+")
_CUT = re.compile(f"(?<=[^{_ASCII}{_WIDE}])(?=[{_ASCII}{_WIDE}])")
# White space before a space: no cut between them.
_ASCII_RUNS = ("  ", "\n ", "\t ", "\r ", "\v ", "\f ")
_WIDE_RUN = re.compile(f"[{_WIDE}] ")
# Lower-case letters of western European languages. None of them changes under normalization.
_LATIN = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def safe_pieces(text: str) -> list[str]:
    """Pieces whose token lists, put together, are the whole text's.

    A cut lies between a character and the white space after it: the tokenizers' split
    patterns never match across such a place and never look ahead over it.
    """
    if "\0" in text or any(x in text for x in _ASCII_RUNS) or (not text.isascii() and _WIDE_RUN.search(text)):
        return _PIECE.findall(text)
    if "\n" in text and not ("\n\n" in text or any(x + "\n" in text for x in " \t\r\v\f") or text[0] == "\n"):
        text = text.replace("\n", "\0\n")
    return text.replace(" ", "\0 ").split("\0")


def safe_segments(text: str, most: int) -> list[str]:
    """``text`` cut at safe places into segments of about ``most`` characters."""
    parts, start = [], 0
    while len(text) - start > most and (cut := _CUT.search(text, start + most)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class PieceEncoder:
    """Token ids of pieces for a tokenizer definition (the content of its .json file).

    Pieces seen before are looked up, and so are words seen before with another case or mark.
    About ``remember`` bytes of pieces are kept; as frequent ones come early, the rest are rare
    and encoded again when they return.
    """

    def __init__(self, definition: str, lengths_only: bool = False, remember: int = 150_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lengths_only, self.remember, self.known, self.passing = lengths_only, remember, {}, ()
        self.marks, self.words = {}, {}
        if getattr(self.tokenizer.model, "end_of_word_suffix", None):
            marks = {m: self._values([m])[0] for m in ".,"}
            words = "an other. word, THIS déjà Übergröße. piñón, ÿ".split()
            found = [self._word(w.lower(), marks, {}) for w in words]
            if None not in found and reduce(add, found) == self._values([" ".join(words)])[0]:
                self.marks = marks

    def _values(self, pieces: list[str]) -> list:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [len(e) for e in found] if self.lengths_only else [array("I", e.ids).tobytes() for e in found]

    def _word(self, word: str, marks: dict, words: dict):
        """Value of a lower-case word in Latin letters with at most one mark after it, straight from the BPE model; None for others.

        ``words`` holds the values of the words without marks, and gets new ones.
        """
        mark = marks.get(word[-1:])
        if mark is not None:
            word = word[:-1]
        value = words.get(word)
        if value is None:
            if word.isascii() and word.isalpha():
                letters = word
            elif _LATIN.fullmatch(word):
                letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            else:
                return None
            found = self.tokenizer.model.tokenize(letters)
            value = words[word] = len(found) if self.lengths_only else array("I", [t.id for t in found]).tobytes()
        return value if mark is None else value + mark

    def _encode(self, pieces: list[str]) -> dict:
        found, others, words = {}, pieces, self.words
        if self.marks:
            others = []
            for p in pieces:
                word = p.strip(" \n").lower()
                value = words.get(word)
                if value is None:
                    value = self._word(word, self.marks, words)
                if value is None:
                    others.append(p)
                else:
                    found[p] = value
            while len(words) > KNOWN_WORDS:  # the latest ones, which are rare
                words.popitem()
        found.update(zip(others, self._values(others)))
        return found

    def lookup(self, pieces: set[str]) -> dict:
        """A mapping that holds every one of ``pieces`` until the next call: its token count, or its ids as unsigned 32-bit integers."""
        for p in self.passing:
            del self.known[p]
        new = self._encode(list(pieces.difference(self.known)))
        size = 230 * len(new) + 2 * sum(map(len, new))  # a piece, its ids and its place in the dictionary
        if size <= self.remember:
            self.remember -= size
            self.passing = ()
        else:
            self.passing = new
        self.known.update(new)
        return self.known


@lru_cache(maxsize=2)
def piece_encoder(definition: str, lengths_only: bool = False) -> PieceEncoder:
    """The encoder of this worker process: the tasks that it runs one after another share what was looked up."""
    return PieceEncoder(definition, lengths_only)


def encoded_slices(encoder: PieceEncoder, texts: list[str | None]) -> Iterator[list[tuple[int, int | bytes]]]:
    """Per slice of the texts: (index of the text, its token count or ids), in text order.

    A long text comes as several entries, cut at safe places.
    """
    total = sum if encoder.lengths_only else b"".join
    parts = [(i, s) for i, t in enumerate(texts) if t for s in safe_segments(t, SEGMENT_CHARS)]
    for start, end in slices([s for _, s in parts], 4 * SEGMENT_CHARS):
        split = [(i, safe_pieces(s)) for i, s in parts[start:end]]
        known = encoder.lookup(set().union(*(p for _, p in split)))
        yield [(i, total(map(known.__getitem__, p))) for i, p in split]


def read_definition(spark, path: str) -> str:
    """The content of a tokenizer file: a path on this machine, or a URL that Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()
