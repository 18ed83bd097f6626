"""Token ids of whole texts, with the tokenizer's own results kept per word."""

from __future__ import annotations

import os
import re
from array import array

from .common import per_worker

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it.  The tokenizers used here never join a word with the space that follows.
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: The word alone, for a tokenizer that drops white space.
_BARE = re.compile(f"[^{_SPACE}]+")

#: Letters that are one character in every Unicode normal form used here.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ÿ"
#: Letters with at most one space before them.
_PLAIN = re.compile(f" ?[{_LETTERS}]+")
#: Words in which letters, digits and other signs are encoded apart, as no apostrophe binds them.
_MIXED = re.compile(f" ?[!-&(-~{_LETTERS}]+")
_RUN = re.compile(f" ?(?:[{_LETTERS}]+|[0-9]+|[^ 0-9{_LETTERS}]+)")

#: Distinct words whose ids a Python worker keeps.
KEPT_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordIds(dict):
    """Word with its leading white space -> little-endian 32-bit ids, encoded when first asked for."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings in a text stay ordinary text
        self.control = {token.content: array("I", [k]).tobytes() for k, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.control_strings = re.compile("|".join(map(re.escape, sorted(self.control, key=len, reverse=True))) or "(?!)")
        same = lambda a, b: self.tokenizer.encode(a, add_special_tokens=False).ids == self.tokenizer.encode(b, add_special_tokens=False).ids
        self.lower, self.words = same("A", "a"), _BARE if same(" a\n", "a") else _CHUNK
        # A plain word is one unit of the model, which can be asked directly: much faster, with equal ids.
        self.model, as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = {k: as_bytes.pre_tokenize_str(chr(k))[0][0] for k in range(32, 256) if _PLAIN.fullmatch(chr(k) + "a")}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if _PLAIN.fullmatch(word):
            plain = word.lower() if self.lower else word
            plain = plain.replace(" ", self.signs[32]) if plain.isascii() else plain.translate(self.signs)
            ids = array("I", [token.id for token in self.model.tokenize(plain)]).tobytes()
        elif _MIXED.fullmatch(word) and len(runs := _RUN.findall(word)) > 1:
            ids = b"".join(map(self.__getitem__, runs))
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


def id_encoder(path: str, control_ids: bool = False):
    """A function from a text to its ids as little-endian 32-bit numbers; null counts as empty.

    Where a text holds one of the tokenizer's control strings, such as an
    end-of-text mark, ``control_ids`` gives it that token's id; otherwise it is
    encoded like any other text.

    Equal to encoding the whole text at once, as tests check: a text is cut only
    where white space begins, where no token of the byte-pair tokenizers crosses.
    """
    known = per_worker(("word ids", path), lambda: _WordIds(path))
    plain = lambda text: b"".join(map(known.__getitem__, known.words.findall(text or "")))

    def with_control_ids(text: str | None) -> bytes:
        ids, at = [], 0
        for found in known.control_strings.finditer(text or ""):
            ids += [plain(text[at : found.start()]), known.control[found[0]]]
            at = found.end()
        return b"".join([*ids, plain(text[at:])]) if at else plain(text)

    return with_control_ids if control_ids else plain
