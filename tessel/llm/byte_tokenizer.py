"""Fast token ids of whole texts for byte-level byte-pair vocabularies."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

#: Words remembered by each Python worker.
CACHED_WORDS = 400_000
_MARKS = ".,;:!?)]\""


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in such vocabularies: printable
    ones of Latin-1 stand for themselves, others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class ByteTokenizer:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For tokenizers that split a text into words with at most one space before
    them, marks and white space, and then merge bytes within each. Such a text
    may be cut at every single space or line end between other characters, so
    frequent words are encoded once. Texts with other white space or with
    special tokens are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        # Ids by word with the one space before it left out, and by run of marks.
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """Ids of letters and the space before them, which are merged as one."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(space + word)]).tobytes()

    def _word(self, word: str) -> bytes | None:
        """Ids of a word after a space, or with the line end it begins with.
        None if the text cannot be cut around it."""
        if word.isalpha():
            return self._letters(word, self.letters[0x20])
        if not word.strip() or word[-1].isspace():
            return None
        line = word[0] == "\n"
        core = word[line:].rstrip(_MARKS)
        if core.isalpha():
            marks = word[line + len(core) :]
            for text in ("\n", marks):
                if text not in self.marks:
                    self.marks[text] = self._whole(text)
            if line:
                return self.marks["\n"] + self._letters(core, "") + self.marks[marks]
            ids = self.words.get(core)
            if ids is None:
                ids = self.words[core] = self._letters(core, self.letters[0x20])
            return ids + self.marks[marks]
        return self._whole(word if line else " " + word)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._whole(text)
        body = text[:-1] if text[-1:] in (" ", "\n") else text
        first, *rest = body.replace("\n", " \n").split(" ")
        if not first or first[-1].isspace():
            return self._whole(text)
        out, known = [self._whole(first)], self.words
        for word in rest:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                    self.marks.clear()
                ids = self._word(word)
                if ids is None:
                    return self._whole(text)
                known[word] = ids
            out.append(ids)
        if body is not text:
            out.append(self._whole(text[-1]))
        return b"".join(out)


@lru_cache(1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)
