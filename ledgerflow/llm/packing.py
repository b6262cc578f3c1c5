"""Packing token ids into training sequences of equal length by multiway differencing."""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.token_units import WordEndEncoder, pack_ids, row_slices, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
PIECES = ("id {id}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def difference_partition(sizes: list[int], parts: int) -> list[list[int]]:
    """Indices of sizes in at most `parts` groups of nearly equal sums (Karmarkar-Karp).

    Every size starts as a partial partition of its own. The two partial partitions with the
    largest imbalance are merged again and again, the largest groups of one with the smallest
    of the other, so that their imbalances cancel. Groups that stay empty are left out.
    """
    # (minus imbalance, tie breaker, ascending sums, groups in that order); absent groups sum to 0
    heap = [(-size, i, [size], [[i]]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, groups = heapq.heappop(heap)
        _, _, more, joining = heapq.heappop(heap)
        if len(sums) < len(more):
            sums, groups, more, joining = more, joining, sums, groups
        free = parts - len(sums)
        for size, group in sorted(zip(more, joining), key=lambda x: -x[0])[:free]:
            at = bisect_left(sums, size)
            sums.insert(at, size)
            groups.insert(at, group)
        rest = sorted(zip(more, joining), key=lambda x: -x[0])[free:]
        if len(rest) == 1:  # the smallest group takes it and finds its new place
            (size, group), least, taker = rest[0], sums.pop(0), groups.pop(0)
            at = bisect_left(sums, least + size)
            sums.insert(at, least + size)
            groups.insert(at, taker + group)
        elif rest:
            for i, (size, group) in enumerate(rest):
                sums[i] += size
                groups[i] += group
            order = sorted(range(len(sums)), key=sums.__getitem__)
            sums, groups = [sums[i] for i in order], [groups[i] for i in order]
        low = sums[0] if len(sums) == parts else 0
        heapq.heappush(heap, (low - sums[-1], tie, sums, groups))
    return heap[0][3] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of indices whose sums are nearly equal and at most capacity.

    Starts with the fewest windows that could hold everything; while the fullest one exceeds
    the capacity, the window count rises.
    """
    total = sum(sizes)
    parts = -(-total // capacity)
    while parts:
        groups = difference_partition(sizes, parts)
        fullest = max(sum(sizes[i] for i in g) for g in groups)
        if fullest <= capacity:
            return groups
        parts += max(1, parts * (fullest - capacity) // (4 * capacity))
    return []


def power_lengths(total: int) -> list[int]:
    """total as a sum of different powers of two, largest first."""
    return [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]


class _Packer:
    """Turns the documents of one task into pieces with their place in a sequence.

    Pieces gather until they fill `windows` sequences; the memory in use is that block.
    """

    def __init__(self, capacity: int, max_piece: int, windows: int, slack: int, first_id: int):
        self.capacity, self.max_piece, self.slack = capacity, max_piece, slack
        self.block_tokens = windows * (capacity - slack)
        self.next_id = first_id
        self.pieces: list[tuple] = []  # (id, start, length, ids, document tokens)
        self.tokens = 0

    def place(self, members: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, length, ids, total in members:
            yield doc, start, length, ids, total, self.next_id, offset
            offset += length
        self.next_id += 1

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            yield from self.place([(doc, start, self.capacity, ids[4 * start:4 * (start + self.capacity)], total)])
            start += self.capacity
        while start < total:
            length = min(self.max_piece, total - start, self.block_tokens - self.tokens)
            self.pieces.append((doc, start, length, ids[4 * start:4 * (start + length)], total))
            start += length
            self.tokens += length
            if self.tokens == self.block_tokens:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        pieces, self.pieces, self.tokens = self.pieces, [], 0
        for group in fill_windows([p[2] for p in pieces], self.capacity):
            yield from self.place([pieces[i] for i in group])

    def finish(self) -> Iterator[tuple]:
        """The last, incomplete block: what exceeds its full windows goes to sequences whose
        lengths are powers of two, which need no padding."""
        full = self.tokens // self.capacity
        spare = self.tokens - full * (self.capacity - self.slack) if full else self.tokens
        if full:
            spare = min(self.tokens, -(-spare // 64) * 64)
        for length in power_lengths(spare):
            members, need = [], length
            while need:
                doc, start, n, ids, total = self.pieces.pop()
                taken = min(n, need)
                members.append((doc, start, taken, ids[:4 * taken], total))
                if taken < n:
                    self.pieces.append((doc, start + taken, n - taken, ids[4 * taken:], total))
                need -= taken
            yield from self.place(members)
        yield from self.flush()


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   end_id: int = 1, max_piece: int = 512, windows: int = 256, slack: int = 2,
                   vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """Every token id of every document, followed by end_id, in sequences of at most capacity ids.

    Returns one row per piece of a document: its first id's position in the document (start),
    length, token_ids (little-endian unsigned 32-bit numbers), doc_tokens, and its place:
    sequence_id and offset, gapless from 0 in each sequence. Stretches of capacity ids become
    sequences of their own. The rest is cut into pieces of at most max_piece ids, and blocks of
    `windows` sequences are balanced by multiway differencing, `slack` ids below the capacity.
    Each task packs the documents it reads, so nothing is shuffled and a lost task packs the
    same again; what a task has left at its end fills sequences with lengths of powers of two.

    A null or empty text is a document of end_id alone. Repeated rows and null ids are
    documents of their own. An empty table gives no rows. Other input columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEndEncoder(tokenizer_file(vocabulary, folder))
        packer = _Packer(capacity, max_piece, windows, slack, TaskContext.get().partitionId() << 33)
        end = pack_ids([end_id])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        def placed() -> Iterator[tuple]:
            for batch in batches:
                for first, last in row_slices(batch.column(1), 1 << 23):
                    docs_here = batch.column(0)[first:last].to_pylist()
                    for doc, ids in zip(docs_here, encoder.encode(batch.column(1)[first:last])):
                        yield from packer.add(doc, ids + end)
            yield from packer.finish()

        rows: list[tuple] = []
        for row in placed():
            rows.append(row)
            if len(rows) == 2000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(rows.schema["id"].dataType)] + [pa.int64(), pa.int64(), pa.binary()] + [pa.int64()] * 3
    packed = rows.mapInArrow(run, PIECES.format(id=rows.schema["id"].dataType.simpleString()))
    return packed.withColumnRenamed("id", id_col)
