"""Encoding texts into the pieces of a sentencepiece BPE model and decoding them again.

The model file gives pieces and scores. A text is cut into words at spaces, and the distinct new
words of a batch are merged together: their characters lie in one flat array of symbols, each
round finds the best pair of every word, joins all its occurrences from the left and closes the
gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.token_units import row_slices, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"  # stands for a space in pieces
NO_PAIR = np.iinfo(np.int32).max

codecs.register_error("replace_each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))


class PieceModel:
    """Pieces, scores and merges of a BPE model with byte fallback that leaves characters as they are."""

    def __init__(self, path: str, max_words: int = 400_000):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(count)]
        self.byte_ids = np.array([i for i in range(count) if model.is_byte(i)], np.int32)
        if len(self.byte_ids) != 256 or any(map(model.is_unused, range(count))) or model.normalize(" \u00bd  a ") != f"{SPACE * 2}\u00bd{SPACE * 2}a{SPACE}":
            raise ValueError(f"{path} is no BPE model with byte fallback, a leading space and unchanged characters")
        self.texts = [b"" if model.is_control(i) else " \u2047 ".encode() if model.is_unknown(i)
                      else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.is_control = [model.is_control(i) for i in range(count)]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([value])
        self.spaced = {i for i, t in enumerate(self.texts) if t.startswith(b" ") and not model.is_unknown(i) and not model.is_byte(i)}
        special = {i for i in range(count) if model.is_control(i) or model.is_unknown(i)} | set(self.byte_ids.tolist())
        self._index_merges({p: i for i, p in enumerate(pieces) if i not in special}, model)
        self.known: dict[str, bytes] = {}
        self.max_words = max_words
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.symbols):
            self.word = re.compile(r"(?s).+")
            return
        # spaces in a long run join from the left, so where full pieces repeat it is cut after each
        full = SPACE * max(len(p) for p in self.symbols if not p.strip(SPACE))
        repeats = self.merge([full * 4])[0] == self.merge([full])[0] * 4
        self.word = re.compile(f"{full}(?={full})|" * repeats + f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _index_merges(self, symbols: dict[str, int], model) -> None:
        """Sorted tables of characters, neighbouring characters and mergeable pairs."""
        self.symbols = symbols
        self.size = model.get_piece_size() + 1  # the last symbol stands for characters without a piece
        scores = sorted({model.get_score(i) for i in symbols.values()}, reverse=True)
        place = {s: r for r, s in enumerate(scores)}
        rank = {i: place[model.get_score(i)] for i in symbols.values()}
        chars = sorted((ord(p), i) for p, i in symbols.items() if len(p) == 1)
        self.codes, self.code_ids = (np.array(c, np.int64) for c in zip(*chars))
        pairs = sorted((symbols[p[:k]] * self.size + symbols[p[k:]], i) for p, i in symbols.items()
                       for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pairs, self.products = (np.array(c, np.int64) for c in zip(*pairs))
        self.ranks = np.array([rank[i] for _, i in pairs], np.int32)
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for p in symbols for a, b in zip(p, p[1:])}), np.int64)
        # a merge whose result joins on at once, before others of the same rank, is done one at a time
        self.alone = np.zeros(len(scores), bool)
        for pair, i in pairs:
            for part in divmod(pair, self.size):
                if rank[i] <= rank[part]:
                    self.alone[rank[part]] = True

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining each pair of symbols."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_PAIR), self.products[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word as packed 32-bit numbers, merged in rounds over all words at once."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        symbols = np.where(self.codes[at] == codes, self.code_ids[at], self.size - 1)
        word_starts = np.cumsum([0, *map(len, words)])
        # no piece spans two characters that are neighbours in none
        near = codes[:-1] << 32 | codes[1:]
        found = np.minimum(np.searchsorted(self.neighbours, near), len(self.neighbours) - 1)
        first = np.concatenate([[True], self.neighbours[found] != near])
        first[word_starts[:-1]] = True
        position = np.arange(len(codes))
        final = np.full(len(codes), -1, np.int64)  # the id of the piece that starts at a character

        ranks, results = self._pair_ranks(symbols, np.append(symbols[1:], 0))
        ranks[np.append(first[1:], True)] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(first)
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            busy = np.repeat(best < NO_PAIR, sizes)
            done = ~busy
            final[position[done]] = symbols[done]
            symbols, position, first, ranks, results = (a[busy] for a in (symbols, position, first, ranks, results))
            if not len(symbols):
                break
            best, sizes = best[best < NO_PAIR], sizes[best < NO_PAIR]
            hit = ranks == np.repeat(best, sizes)
            # of overlapping pairs every second one is joined, from the left
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            hit &= (index - run) % 2 == 0
            if (alone := self.alone[best]).any():
                count = np.cumsum(hit)
                before = np.append(0, count)[np.cumsum(sizes) - sizes]
                hit &= ~np.repeat(alone, sizes) | (count - np.repeat(before, sizes) == 1)
            symbols = np.where(hit, results, symbols)
            kept = ~np.append(False, hit[:-1])
            changed = (hit | np.append(hit[1:], False))[kept]
            symbols, position, first, ranks, results = (a[kept] for a in (symbols, position, first, ranks, results))
            new = np.flatnonzero(changed)
            ranks[new], results[new] = self._pair_ranks(symbols[new], np.append(symbols[1:], 0)[new])
            ranks[np.append(first[1:], True)] = NO_PAIR
        return self._packed(final, codes, word_starts)

    def _packed(self, final: np.ndarray, codes: np.ndarray, word_starts: np.ndarray) -> list[bytes]:
        """Ids of each word; characters without a piece become the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(final == self.size - 1)
        if len(unknown):
            spelled = [chr(c).encode() for c in codes[unknown].tolist()]
            repeats = np.ones(len(final), np.int64)
            repeats[unknown] = [len(b) for b in spelled]
            word_starts = np.append(0, np.cumsum(repeats))[word_starts]
            final, byte = np.repeat(final, repeats), np.repeat(final == self.size - 1, repeats)
            final[byte] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        ends = np.append(0, np.cumsum(final >= 0))[word_starts] * 4
        packed = final[final >= 0].astype("<i4").tobytes()
        return [packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Each distinct word is merged once and remembered, up to max_words."""
        split = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new)))
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > self.max_words:
            self.known = dict(islice(self.known.items(), self.max_words // 2))
        return packed

    def decode(self, ids: list[int]) -> str:
        """The text of some ids: without the leading space, and with a mark for each stray byte."""
        first = next((i for i in ids if not self.is_control[i]), None)
        spelled = b"".join(map(self.texts.__getitem__, ids))
        return spelled[first in self.spaced:].decode("utf-8", "replace_each_byte")


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once by each Python worker."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str = MODEL,
                 folder: str | None = None, batch_bytes: int = 1 << 20) -> DataFrame:
    """Every text as the ids that the sentencepiece library gives it, without begin and end ids.

    model is a BPE file with byte fallback in folder (default: the folder that TOKENIZER_DIR
    names on each worker). Returns id_col and piece_ids, one row per input row, repeated rows
    and null ids included; a null or empty text has no ids. Other input columns are dropped.
    No rows are shuffled. A run of letters without any space is merged as one word, which takes
    longer the longer it is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_model(tokenizer_file(model, folder))
        for batch in batches:
            for start, end in row_slices(batch.column(1), batch_bytes):
                packed = encoder.encode(batch.column(1)[start:end].to_pylist())
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], ids], names=["id", "piece_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, piece_ids array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, ids_col: str = "piece_ids", model: str = MODEL, folder: str | None = None) -> DataFrame:
    """All rows with decoded_text, the text that the sentencepiece library decodes from their ids.

    Null or no ids give an empty text; bytes that form no character become U+FFFD each. An
    input column named decoded_text is replaced.
    """
    kept = encoded.drop("decoded_text")
    place = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_model(tokenizer_file(model, folder))
        for batch in batches:
            texts = pa.array([decoder.decode(ids or []) for ids in map(pa.ListScalar.as_py, batch.column(place))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded_text"])

    schema = type(kept.schema)([*kept.schema.fields]).add("decoded_text", "string")
    return kept.mapInArrow(run, schema)
