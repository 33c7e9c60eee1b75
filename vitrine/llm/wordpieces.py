"""Token ids of whole texts by a word-level BPE tokenizer that drops white space.

White space always ends a token, so a text's ids are the ids of its words one after
another. Frequent words are looked up in a table that each Python worker keeps;
new ones go to the tokenizer.
"""

from __future__ import annotations

import functools
import struct

from tokenizers import Tokenizer

#: Words that a worker remembers; when full, the table starts anew.
MOST_WORDS = 700_000

#: The characters by which a byte-level vocabulary writes the bytes that don't print.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(_UNPRINTED)}
#: Below this character, lower-casing is the same everywhere and letters are composed.
_LATIN_END = "ɐ"
#: The one letter whose lower case ends in a combining mark, which goes with what follows.
_LEAVES_A_MARK = "İ"


class WordIds(dict):
    """Word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lower_cases = '"Lowercase"' in tokenizer_json

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and word[-2] != _LEAVES_A_MARK:
            ids = self[word[:-1]] + self[word[-1]]
        elif self.lower_cases and word.isalpha() and max(word) < _LATIN_END:
            if not word.islower():
                ids = self[word.lower()]
            else:
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
                found = [token.id for token in self.tokenizer.model.tokenize(letters)]
                ids = struct.pack(f"<{len(found)}I", *found)
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) < 100:
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null text."""
        if len(self) > MOST_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The table of this Python worker."""
    return WordIds(tokenizer_json)
