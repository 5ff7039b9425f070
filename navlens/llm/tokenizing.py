"""Fast exact encoding of texts word by word with a tokenizers file.

Texts repeat most of their words, so the ids of a word are kept once they are
known. A word of letters alone goes straight to the merge step; every other
string is encoded by the tokenizer as it stands.
"""

from __future__ import annotations

import unicodedata

from tokenizers import Tokenizer

KNOWN_WORDS = 400_000
_MARKS = ".,;:!?%#&$*()|\""


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the rest take the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordEncoder:
    """Ids of single words, each preceded by ``lead`` as in running text."""

    def __init__(self, spec: str, lead: str = ""):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lead = lead
        self._spelled_lead = self._spell(lead)
        self._tokenize = self.tokenizer.model.tokenize
        pre = self.tokenizer.pre_tokenizer
        # Letters go to the merge step only if the tokenizer keeps them in one byte-level piece.
        sample = f"{lead}wörd"
        self._direct = pre is not None and [p for p, _ in pre.pre_tokenize_str(sample)] == [self._spell(sample)]

    @staticmethod
    def _spell(text: str) -> str:
        if text.isascii() and text.isalpha():
            return text
        return text.encode().decode("latin-1").translate(BYTE_LETTERS)

    def text(self, text: str) -> list[int]:
        """Ids of a whole text, by the tokenizer alone."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word(self, word: str) -> list[int]:
        if self._direct and word.isalpha() and unicodedata.is_normalized("NFC", word):
            return [t.id for t in self._tokenize(self._spelled_lead + self._spell(word))]
        return self.text(self.lead + word)


def closing_marks(word: str) -> int:
    """Where the marks begin that follow a word of letters alone; 0 if it is no such word.

    Byte-level tokenizers with the usual patterns split there.
    """
    end = len(word.rstrip(_MARKS))
    return end if 0 < end < len(word) and word[:end].isalpha() else 0


def special_strings(spec: str) -> list[str]:
    """The strings that the tokenizer treats as tokens of their own wherever they stand."""
    return [t.content for t in Tokenizer.from_str(spec).get_added_tokens_decoder().values()]
