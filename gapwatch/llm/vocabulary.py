"""Whole-text tokenisation: token ids, and values of pieces looked up once.

Byte-level BPE splits a text into pre-tokens before it merges anything, and a
pre-token takes at most the one space before it.  A text whose white space is
single (or stands before a lone space) can therefore be cut in front of every
space, and each piece tokenised by itself, with the same result.  Most pieces
repeat, so a task remembers them in a bounded cache.  Any other text, and any
text that holds a special token's string, goes through the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np

#: A space between white space, or after white space at the end of a text.
_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")

#: Marks that end a piece as a token of their own, after a letter up to ``LETTERS``
#: (below it, every Unicode version agrees on what a letter is).
MARKS, LETTERS = frozenset(".,;:!?"), "\u0530"

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces that one Python worker remembers (about 200 bytes each).
CACHE_PIECES = 500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def special_strings(path: str) -> list[str]:
    import json

    with open(path, encoding="utf-8") as file:
        return [t["content"] for t in json.load(file).get("added_tokens", [])]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


def pre_tokenizer(path: str) -> Callable[[str], list[str]]:
    """A function that cuts a text as the tokenizer does.

    Texts with signs that newer Unicode versions may class otherwise are cut by
    the library itself, which is slower.
    """
    import regex
    from tokenizers import Tokenizer

    cut = regex.compile(PRE_TOKEN).findall
    library = Tokenizer.from_file(path).pre_tokenizer

    def pre_tokens(text: str) -> list[str]:
        if text.isascii() or max(text) < LETTERS:
            return cut(text)
        return [text[a:b] for _, (a, b) in library.pre_tokenize_str(text)]

    return pre_tokens


class PieceCache:
    """Values of texts, put together from values of pieces by ``join``.

    ``encode`` gives the values of pieces not seen before.  A word and the mark
    after it are looked up apart, as most words occur with several marks.
    """

    def __init__(
        self, encode: Callable[[list[str]], list], join: Callable, specials: list[str], most: int = CACHE_PIECES
    ):
        self.encode, self.join, self.specials, self.most = encode, join, specials, most
        self.marks = dict(zip(MARKS, encode(list(MARKS))))
        self.first: dict[str, object] = {}
        self.inner: dict[str, object] = {}

    def _fill(self, cache: dict, pieces: set[str], lead: str) -> None:
        missing = pieces - cache.keys()
        if len(cache) + len(missing) > self.most:
            # Common pieces came first; those that came last are mostly rare.
            while len(cache) > self.most // 2:
                cache.popitem()
            missing = pieces - cache.keys()
        marked = [p for p in missing if p[-1:] in MARKS and p[-2:-1].isalpha() and p[-2] < LETTERS]
        plain = list((missing.difference(marked) | {p[:-1] for p in marked}) - cache.keys())
        if plain:
            cache.update(zip(plain, self.encode([lead + p for p in plain])))
        cache.update((p, self.join([cache[p[:-1]], self.marks[p[-1]]])) for p in marked)

    def look_up(self, texts: list[str]) -> list:
        split = [
            None if _RUN.search(t) or any(s in t for s in self.specials) else t.split(" ") for t in texts
        ]
        whole = [i for i, s in enumerate(split) if s is None]
        self._fill(self.first, {s[0] for s in split if s}, "")
        inner: set[str] = set()
        for s in split:
            if s:
                inner.update(s[1:])
        self._fill(self.inner, inner, " ")
        get, join = self.inner.__getitem__, self.join
        out = [None if s is None else join([self.first[s[0]], *map(get, s[1:])]) for s in split]
        for i, value in zip(whole, self.encode([texts[i] for i in whole]) if whole else []):
            out[i] = value
        return out


#: Signs from which on Unicode versions may disagree about letters, without the
#: common dashes, quotes and spaces.
_UNSETTLED = re.compile("[\u0530-\u1fff\u2070-\U0010ffff]")

_open: dict[str, Callable[[list[str]], list[bytes]]] = {}


def token_ranks(path: str) -> dict[bytes, int] | None:
    """Bytes of every token of a byte-level BPE file with its id, if the ids are
    also the order of its merges."""
    import json

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids = model["vocab"]
    made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(b <= a for a, b in zip(made, made[1:])):
        return None
    values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    tokens = {*values, *("".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"])}
    return {bytes(values[c] for c in token): ids[token] for token in tokens}


def id_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Texts to their token ids as little-endian unsigned 32-bit integers.

    The ids are those the tokenizers library gives for the whole text without
    added special tokens.  Where the order of merges is that of the ids, most
    texts are merged by ranks instead, which gives the same ids in half the time.
    """
    if path not in _open:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, ranks = Tokenizer.from_file(path), token_ranks(path)
        specials = {s: tokenizer.token_to_id(s) for s in special_strings(path)}
        by_rank = ranks and tiktoken.Encoding(path, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=specials)

        def encode(text: str) -> bytes:
            if by_rank is None or not (text.isascii() or _UNSETTLED.search(text) is None):
                return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            return by_rank.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()

        _open[path] = lambda texts: list(map(encode, texts))
    return _open[path]
