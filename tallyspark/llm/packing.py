"""Documents packed into training sequences of a fixed number of tokens, by a histogram of lengths.

Documents are cut into pieces of at most a sequence's length. How pieces go together depends only on how many there
are of each length, so the packing is worked out on that histogram: it never has more entries than a sequence has
tokens, however many documents there are. Lengths are placed longest first, each time into the packs that hold
least. All packs with the same contents are one entry with a count, so that millions are filled at once.

Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import give_back_memory, ragged_ranges, text_slices
from tallyspark.llm.bpe import ChunkEncoder, load_tokenizer, word_tokenizer_path
from tallyspark.llm.tables import numbered
from tallyspark.sources.tables import read_table

#: Tokens of a full sequence, and the token that ends a document.
SEQUENCE_TOKENS, END_ID = 4096, 2


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, with ``end_id`` after them, cut into pieces of at most ``size``.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``doc_tokens`` (of the
    whole document) and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text is one piece that holds
    only ``end_id``. Rows with a null or repeated id are documents of their own. Other columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_tokenizer(tokenizer_path))
        for part, data, offsets in text_slices(batches, "text"):
            ids, counts = encoder.encode(data, offsets)
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            totals = counts + 1
            pieces = -(-totals // size)
            which = np.repeat(np.arange(len(totals)), pieces)
            starts = ragged_ranges(np.zeros(len(totals), np.int64), pieces) * size
            lengths = np.minimum(totals[which] - starts, size)
            ends = pa.array(np.r_[0, np.cumsum(lengths) * 4].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(pa.array(which)),
                    pa.array(starts),
                    pa.array(lengths),
                    pa.array(totals[which]),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends.buffers()[1], pa.py_buffer(ids)]),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )
        del encoder
        give_back_memory()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack_lengths(histogram: dict[int, int], size: int) -> np.ndarray:
    """Places for ``histogram[length]`` pieces of each length in sequences of ``size`` tokens.

    One row per run of pieces with the same place in their packs: length, rank of the first piece, pieces in each pack,
    number of the first pack, and tokens there before the piece. Longest lengths go first, into the packs that hold
    least; new packs are opened only when no open one has room.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    open_packs: list[tuple[int, int, int]] = []  # minus the room, number of the first pack, packs alike
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                room, first, packs = heapq.heappop(open_packs)
                room = -room
                if packs > left:
                    heapq.heappush(open_packs, (-room, first + left, packs - left))
                    packs = left
                level = -open_packs[0][0] if open_packs else 0
                each = max(1, min((room - level) // length, left // packs))
            else:
                room, first, each = size, opened, min(size // length, left)
                packs = left // each
                opened += packs
            runs.append((length, rank, each, first, size - room))
            rank, left = rank + packs * each, left - packs * each
            if room > each * length:
                heapq.heappush(open_packs, (each * length - room, first, packs))
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, so that those of a sequence follow each other without a gap.

    ``length`` is the number of tokens of a piece, 1 to ``size``. All other columns stay as they are, but for those with the new
    names, which are replaced. Only the histogram of lengths, at most ``size`` rows, is brought to the driver. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ranked = numbered(pieces, ["length"], [], "offset").drop("size")
    histogram = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = pack_lengths(histogram, size)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # Where the runs of each length begin, so that one search finds the run of a piece.
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].cast(pa.int64()).to_numpy(), batch["offset"].to_numpy()
            run = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            pack_number, place_there = np.divmod(rank - run[:, 1], run[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 3] + pack_number), pa.array(run[:, 4] + place_there * length)],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """One row per sequence of ``packed`` pieces with ``ids``: ``sequence_id``, ``n_tokens`` and the joined ``ids``.

    Shorter sequences are filled up to ``size`` with ``pad_id``, except those whose length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    padded = F.rpad("ids", F.lit(4 * size), F.lit(pad_id.to_bytes(4, "little")))
    return whole.withColumn("ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of all ``documents`` lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), word_tokenizer_path())
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
