"""Byte-pair encoding and decoding of whole corpora, with the encodings of repeated chunks reused.

Texts are cut into chunks at white space and between letters and marks, and words of over ``LONG`` characters also
where a rolling hash of the last bytes says so. Cuts depend on the content alone, so documents that share text share chunks. A task
encodes each distinct chunk once, keeps the result under the chunk's hash, and puts texts together from these.

A tokenizer that drops white space and parts letters from marks treats what lies between as separate texts, so
such cuts change nothing. Inside a long word a cut may fall into a token. There, neighbouring chunks are encoded
again as one until that gives the same ids as the chunks on their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.arrowtext import few_rows, give_back_memory, list_array, prefix_hashes, ragged_ranges, span_hashes, text_slices, words
from tallyspark.sources.tables import read_table

#: Characters above which a word is cut, the bytes that decide on a cut, and the mean distance between cuts as a power of 2.
LONG, SEEN, CUT_BITS = 96, 16, 6
#: Token ids that a task keeps for reuse; beyond, it starts anew.
KEPT_IDS = 2 << 20
#: Characters that the tokenizer always parts from letters beside them. An apostrophe can belong to the letters
#: after it, and a bar to a special token.
MARKS = b"0123456789!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
#: A character that texts hardly ever hold and that has a token of its own; it goes between chunks encoded at once.
BETWEEN = "\x01"

_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[list(MARKS)] = 2


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in the file ``path``, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def hash_chunks(word: bytes) -> list[bytes]:
    """``word`` cut where the hash of the last ``SEEN`` bytes ends in zeros, never inside a character."""
    data = np.frombuffer(word, np.uint8)
    at = np.arange(SEEN, len(data) - SEEN)
    hashes = span_hashes(prefix_hashes(data), at - SEEN, at)
    cuts = at[(hashes & np.uint64((1 << CUT_BITS) - 1) == 0) & (data[at] & 0xC0 != 0x80)]
    cuts = cuts[np.r_[True, np.diff(cuts) >= SEEN][: len(cuts)]]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]


def _letter_ends(data: np.ndarray) -> np.ndarray:
    """Where an ASCII letter and a mark of ``MARKS`` meet."""
    kind = _KINDS[data]
    return np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1


class ChunkEncoder:
    """Encodes texts with ``tokenizer`` and remembers the ids of each chunk."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.between = tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        vocabulary, suffix = tokenizer.get_vocab(), getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.used = np.empty(1 << 16, np.int32), 0
        self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _together(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``chunks``, joined, and how many each has. Many chunks are encoded as one text, which takes a third of the time."""
        flat, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for at in range(0, len(chunks), 2048):
            some = chunks[at : at + 2048]
            ids = np.array(self._plain([" ".join(some)])[0], np.int32)
            lasts = np.flatnonzero(self.ends_word[ids])
            # A chunk of letters has one last token or more, so with as many as chunks each has one.
            if len(lasts) != len(some) or not all(map(str.isalpha, some)):
                ids = np.array(self._plain([f" {BETWEEN} ".join(some)])[0], np.int32)
                ends = np.flatnonzero(ids == self.between[0])
                ids, lasts = np.delete(ids, ends), np.r_[ends, len(ids)] - np.arange(len(some)) - 1
            flat.append(ids)
            counts.append(np.diff(lasts, prepend=-1))
        return np.concatenate(flat), np.concatenate(counts)

    def encode_long(self, word: bytes) -> list[int]:
        """The ids of one word, from those of its chunks.

        Neighbours whose ids change when they are encoded as one become one chunk, until none do. Each round encodes
        only what the last one joined, all neighbours of a run at once, so the time grows with the length of the word.
        """
        chunks = [c.decode() for c in hash_chunks(word)]
        ids = self._plain(chunks)
        open_joins = [True] * (len(chunks) - 1)
        while any(open_joins):
            tried = [i for i, is_open in enumerate(open_joins) if is_open]
            pairs = self._plain([chunks[i] + chunks[i + 1] for i in tried])
            crossed = {i for i, pair in zip(tried, pairs) if pair != ids[i] + ids[i + 1]}
            runs: list[list[int]] = []
            for i in range(len(chunks)):
                if i and i - 1 in crossed:
                    runs[-1].append(i)
                else:
                    runs.append([i])
            joined = iter(self._plain(["".join(chunks[i] for i in run) for run in runs if len(run) > 1]))
            ids = [next(joined) if len(run) > 1 else ids[run[0]] for run in runs]
            chunks = ["".join(chunks[i] for i in run) for run in runs]
            open_joins = [len(a) > 1 or len(b) > 1 for a, b in zip(runs, runs[1:])]
        return [i for part in ids for i in part]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each has."""
        found = words(data, offsets, breaks=_letter_ends(data), lower=False)
        coded = pa.array(found.hashes).dictionary_encode()
        keys, which = coded.dictionary.to_numpy().tolist(), coded.indices.to_numpy()
        if self.used > KEPT_IDS:
            self._forget()
        numbers = np.fromiter(map(self.number.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            example = np.empty(len(keys), np.int64)
            example[which] = np.arange(len(which))
            raw = data.tobytes()
            spans = [raw[a:b] for a, b in zip(found.starts[example[new]].tolist(), found.ends[example[new]].tolist())]
            kinds: tuple[list[int], ...] = [], [], []
            texts = [s.decode() for s in spans]
            for i, text in enumerate(texts):
                kinds[2 if len(text) > LONG or BETWEEN in text else 1 - text.isalpha()].append(i)
            for some in kinds[:2]:
                numbers[new[some]] = self._keep(*self._together([texts[i] for i in some]))
            for i in kinds[2]:
                ids = self.encode_long(spans[i]) if BETWEEN not in texts[i] else self._plain([texts[i]])[0]
                numbers[new[i]] = self._keep(np.array(ids, np.int32), np.array([len(ids)]))[0]
            self.number.update(zip((keys[i] for i in new.tolist()), numbers[new].tolist()))
        numbers = numbers[which]
        counts = self.counts[numbers]
        total = np.r_[0, np.cumsum(counts)]
        return self.ids[ragged_ranges(self.starts[numbers], counts)], np.diff(total[found.first])

    def _keep(self, flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Store the ids of some chunks and return the chunks' numbers."""
        while self.used + len(flat) > len(self.ids):
            self.ids = np.r_[self.ids, np.empty_like(self.ids)]
        self.ids[self.used : self.used + len(flat)] = flat
        self.starts = np.r_[self.starts, self.used + np.cumsum(counts) - counts]
        self.counts = np.r_[self.counts, counts]
        self.used += len(flat)
        return np.arange(len(self.counts) - len(counts), len(self.counts))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` for each row of ``docs``, without the tokens that mark a text's ends.

    The file ``tokenizer_path`` must exist on all executors and hold a tokenizer that drops white space and
    parts letters from marks. Texts are encoded whole. A null or empty text has no ids. Rows keep their id, null or repeated; other columns are ignored.
    An empty table gives an empty result.
    """

    return _texts(docs).mapInArrow(_encoded(tokenizer_path), "doc_id long, token_ids array<int>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _encoded(tokenizer_path: str) -> Callable:
    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_tokenizer(tokenizer_path))
        for part, data, offsets in text_slices(batches, "text"):
            ids, counts = encoder.encode(data, offsets)
            yield pa.RecordBatch.from_arrays([part["doc_id"], list_array(ids, counts, pa.int32())], names=["doc_id", "token_ids"])
        del encoder
        give_back_memory()

    return encoded


def _id_lists(batch: pa.RecordBatch) -> list[np.ndarray]:
    lists = batch["token_ids"]
    flat, ends = lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``text`` for each row of ``encoded`` (``doc_id``, ``token_ids``); null ids give an empty text."""

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for part in few_rows(batches):
            texts = tokenizer.decode_batch([x.tolist() for x in _id_lists(part)], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, "doc_id long, text string")


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``docs`` and decode the ids, and keep digests by which two encodings of a corpus can be compared.

    For each row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers)
    and ``decoded_sha256`` (of the decoded text in UTF-8). Odd rows count as for ``encode``.
    """
    encoded = _encoded(tokenizer_path)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in few_rows(encoded(batches)):
            ids = _id_lists(batch)
            texts = (tokenizer.decode(x.tolist(), skip_special_tokens=False) for x in ids)
            columns = [
                batch["doc_id"],
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def word_tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``."""
    return token_digests(read_table(spark, data_dir, "documents"), word_tokenizer_path())
