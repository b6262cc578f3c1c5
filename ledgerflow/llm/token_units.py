"""Token ids of tokenizers vocabulary files, computed fast enough for whole corpora.

The files are read as they are; their merges run in tiktoken, which takes a fraction of the
time of the tokenizers library and gives the same ids (tests compare both).
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

#: Pre-tokens of byte-level vocabularies: a word keeps the space before it.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that only the library itself splits: special tokens, the dotted capital I, control characters and white space beyond spaces, tabs and line ends.
UNUSUAL = r"[\x{0130}\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\xa0\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{206f}\x{3000}\x{feff}]|<\|"
#: What keeps a text from being just words, each perhaps with a full stop or comma after it.
NOT_PLAIN = r"[^\pL\s.,]|[.,]\S"
#: What stands between words: English contractions, runs of other characters, and digits one by one.
BETWEEN_WORDS = r"('(?:s|t|re|ve|m|ll|d)|[^\pL\pN\s]+|\pN)"

#: A place in a text where no token of a byte-level vocabulary continues.
SAFE_CUT = regex.compile(r"[\p{L}\p{N}](?=[ \n])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder, by default the one that TOKENIZER_DIR names here.

    Called where the file is read, so that each machine can keep its files in its own place.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _vocabulary(path: str) -> tuple[dict[str, int], dict[str, int], str]:
    """Tokens with their ids, special tokens with theirs, and the word-end mark of a file."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    tokens = {t: i for t, i in stored["model"]["vocab"].items() if t not in special}
    return tokens, special, stored["model"].get("end_of_word_suffix") or ""


def row_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts have about max_bytes together; a longer text is alone in its range."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, end
        start = end


def safe_parts(text: str, max_chars: int) -> list[str]:
    """A long text in parts of about max_chars, cut only where no byte-level token continues.

    A part ends with a letter or digit and the next one starts with a space or line feed.
    Without such a place a part grows until there is one.
    """
    parts, start = [], 0
    while len(text) - start > max_chars and (cut := SAFE_CUT.search(text, start + max_chars)):
        parts.append(text[start:cut.end()])
        start = cut.end()
    return [*parts, text[start:]]


class ByteLevelCounter:
    """Counts the tokens of a byte-level vocabulary file, special strings as special tokens."""

    def __init__(self, path: str, part_chars: int = 1 << 16):
        tokens, special, _ = _vocabulary(path)
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in tokens.items()}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)
        self.part_chars = part_chars

    def lengths(self, texts: list[str]) -> list[int]:
        """Token counts of a batch of texts; only lengths are kept."""
        parts = [safe_parts(t, self.part_chars) for t in texts]
        flat = self.encoding.encode_batch([p for ps in parts for p in ps], num_threads=1, allowed_special="all",
                                          disallowed_special=())
        sizes = iter(map(len, flat))
        return [sum(islice(sizes, len(ps))) for ps in parts]


@cache
def _composable() -> str:
    """A pattern of the characters that normal form C may replace: marks, Hangul parts, and those it changes by themselves."""
    changed = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000 and not unicodedata.is_normalized("NFC", chr(c))]
    return r"[\pM\x{1100}-\x{11ff}" + "".join(f"\\x{{{c:x}}}" for c in changed) + "]"


def _composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode normal form C."""
    maybe = pc.match_substring_regex(texts, _composable())
    if not pc.any(maybe).as_py():
        return texts
    return pc.replace_with_mask(texts, maybe, pa.array([unicodedata.normalize("NFC", t) for t in texts.filter(maybe).to_pylist()],
                                                       texts.type))


class WordEndEncoder:
    """Ids of a vocabulary file whose tokens mark word ends and whose texts are lower-cased.

    Arrow splits a batch of texts into words and numbers the distinct ones; each of those is
    merged once and remembered. At most max_words are kept; beyond that the later, rarer half
    is forgotten, which costs time and never changes a result.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        tokens, _, mark = _vocabulary(path)
        symbols = _byte_symbols()
        ranks, self.ends = {}, np.zeros(max(tokens.values()) + 1, bool)
        for token, i in tokens.items():
            ends = token.endswith(mark) and token != mark
            ranks[bytes(symbols[c] for c in (token[:-len(mark)] if ends else token)) + b" " * ends] = i
            self.ends[i] = ends
        # a space stands for the word end: its merge with a word's last byte comes before all others
        self.encoding = tiktoken.Encoding("word_end", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}  # white space around a text leaves empty words

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The packed ids of each distinct word."""
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for at in range(0, len(new), 4096):
            part = new[at:at + 4096]
            ids = self.encoding.encode_to_numpy(" ".join([words[i] for i in part]) + " ").astype("<u4")
            packed, start = ids.tobytes(), 0
            for i, end in zip(part, ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()):
                self.known[words[i]] = found[i] = packed[start:end]
                start = end
        if len(self.known) > self.max_words:
            self.known = dict(islice(self.known.items(), self.max_words // 2))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        texts = pc.fill_null(texts, "")
        unusual = pc.match_substring_regex(texts, UNUSUAL)
        low = pc.utf8_lower(_composed(pc.if_else(unusual, "", texts)))
        plain = pc.invert(pc.match_substring_regex(low, NOT_PLAIN))
        spaced = pc.replace_substring(pc.replace_substring(low, ".", " ."), ",", " ,")
        mixed = pc.replace_substring_regex(pc.if_else(plain, "", low), BETWEEN_WORDS, r" \1 ")
        words = pc.ascii_split_whitespace(pc.if_else(plain, spaced, mixed))
        lists, numbered = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        packed = self._ids_of(numbered.dictionary.to_pylist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        flat, starts = np.frombuffer(b"".join(packed), "<u4"), np.cumsum(sizes) - sizes
        word = numbered.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        ids = flat[np.repeat(starts[word] - ends + sizes[word], sizes[word]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[lists - lists[0]].tolist()
        out = [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)).tolist():
            out[i] = pack_ids(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids)
        return out


def pack_ids(ids: np.ndarray | list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return np.asarray(ids, dtype="<u4").tobytes()
