"""Token ids of a corpus in compressed binary blocks, in document order.

A token folder holds two Parquet tables:

* ``frequencies``: the static table (symbol, n) that all blocks share;
* ``blocks``: one row for each run of whole documents, with the ids as rANS
  words, checkpoints for parallel decoding, a CRC-32 of the ids, and the number
  of ids before the block.  Blocks are independent, so readers take them in any
  order and on any number of machines.

Ids are symbols of a fixed vocabulary; every document ends with an end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geocount.llm.arrow_rows import text_slices
from geocount.llm.rans import FrequencyTable, decode, encode
from geocount.llm.stored import stored

#: Ids after which a block ends with the document that reaches them.
BLOCK_IDS = 1 << 18
MAX_LANES = 1024
#: Symbols of each lane between two checkpoints.
CHECKPOINT_STEPS = 64
#: A Python process remembers the ids of so many words, and of as many older ones.
REMEMBERED = 600_000

_RAW = "part int, block long, doc_ids array<bigint>, sizes array<int>, ids binary"
_BLOCKS = (
    "start long, n_ids int, doc_ids array<bigint>, sizes array<int>, crc32 long, "
    "checkpoints array<struct<word: int, states: binary>>, words binary"
)


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, encoded with a tokenizers definition when first met.

    For tokenizers that drop white space and never join words across it.  Once
    full, it forgets the words that were not met since it was last full.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.older = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():  # letters and marks are split anyway
                ids = self[word[:-1]] + self[word[-1]]
            else:
                ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """The words of this Python process: its next tasks go on with what the earlier ones have met."""
    return WordIds(tokenizer)


def _raw_blocks(file_name: str, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode sorted documents and gather runs of them."""
    words = _word_ids(Path(SparkFiles.get(file_name)).read_text(encoding="utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()
    doc_ids, texts, size, block, part = [], [], 0, 0, 0

    def row() -> pa.RecordBatch:
        sizes = [len(t) // 4 for t in texts]
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        narrow = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        columns = [[part], [block], [doc_ids], [sizes], [narrow.tobytes()]]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["part", "block", "doc_ids", "sizes", "ids"]
        )

    for batch in chain.from_iterable(text_slices(b, 1) for b in batches):
        for doc_id, text, part in zip(*(c.to_pylist() for c in batch.columns)):
            doc_ids.append(doc_id)
            texts.append(words.encode(text or "") + end)
            size += len(texts[-1]) // 4
            if size >= BLOCK_IDS:
                yield row()
                doc_ids, texts, size, block = [], [], 0, block + 1
    if texts:
        yield row()


def _ids(raw: bytes, sizes: list[int]) -> np.ndarray:
    return np.frombuffer(raw, dtype="<u2" if len(raw) < 4 * sum(sizes) else "<u4").astype(np.uint32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for raw, sizes in zip(batch.column("ids").to_pylist(), batch.column("sizes").to_pylist()):
            new = np.bincount(_ids(raw, sizes), minlength=len(total))
            new[: len(total)] += total
            total = new
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["symbol", "n"])


def _encode_blocks(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = FrequencyTable(counts)
    schema = pa.schema([
        ("start", pa.int64()), ("n_ids", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("crc32", pa.int64()),
        ("checkpoints", pa.list_(pa.struct([("word", pa.int32()), ("states", pa.binary())]))), ("words", pa.binary()),
    ])
    for batch in batches:
        for block in batch.to_pylist():
            ids = _ids(block["ids"], block["sizes"])
            made = encode(ids, table, max(1, min(MAX_LANES, len(ids) // CHECKPOINT_STEPS)), CHECKPOINT_STEPS)
            checkpoints = [{"word": w, "states": s.astype("<u8").tobytes()} for w, s in zip(made.offsets, made.states)]
            yield pa.RecordBatch.from_pylist([{
                "start": block["start"], "n_ids": len(ids), "doc_ids": block["doc_ids"], "sizes": block["sizes"],
                "crc32": zlib.crc32(ids.astype("<u4").tobytes()), "checkpoints": checkpoints, "words": made.words.astype("<u4").tobytes(),
            }], schema=schema)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text with a tokenizers file and write a token folder in ascending order of the document ids.

    Null texts count as empty and give their end id only.  Documents without an
    id come first; rows that repeat an id follow each other.  An empty table
    gives a folder without blocks.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    file_name = tokenizer_file.rstrip("/").rpartition("/")[2]
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    in_order = rows.repartitionByRange(ranges, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    raw = stored(
        in_order.withColumn("part", F.spark_partition_id()).mapInArrow(partial(_raw_blocks, file_name, end_id), _RAW), "token-blocks"
    )
    seen = raw.select("sizes", "ids").mapInArrow(_count, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    counts = np.zeros(Tokenizer.from_file(tokenizer_file).get_vocab_size() + end_id + 1, dtype=np.int64)
    for row in seen.collect():  # at most one row for each id of the vocabulary
        counts[row["symbol"]] = row["n"]
    frequencies = [(i, int(n)) for i, n in enumerate(counts)]
    spark.createDataFrame(frequencies, "symbol long, n long").coalesce(1).write.parquet(f"{path}/frequencies")

    sizes = raw.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each range of documents
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    in_part = Window.partitionBy("part").orderBy("block")
    starts = sizes.join(before, "part").select("part", "block", (F.col("before") + F.sum("n").over(in_part) - F.col("n")).alias("start"))
    encoded = raw.join(starts, ["part", "block"]).mapInArrow(partial(_encode_blocks, counts), _BLOCKS)
    encoded.write.option("compression", "none").parquet(f"{path}/blocks")


def _decode_blocks(counts: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = FrequencyTable(counts)
    for block in chain.from_iterable(b.slice(i, 1).to_pylist() for b in batches for i in range(b.num_rows)):
        words, n, parts = np.frombuffer(block["words"], dtype="<u4"), block["n_ids"], []
        for i, checkpoint in enumerate(block["checkpoints"]):
            states = np.frombuffer(checkpoint["states"], dtype="<u8").astype(np.uint64)
            step = len(states) * CHECKPOINT_STEPS
            parts.append(decode(words[checkpoint["word"] :], states, table, min(step, n - i * step)))
        ids = np.concatenate(parts).astype("<u4")
        if zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError(f"the block at id {block['start']} is damaged: its checksum differs")
        ends = np.cumsum(block["sizes"])
        begins = ends - block["sizes"]
        yield pa.RecordBatch.from_arrays([
            pa.array(block["doc_ids"], pa.int64()), pa.array(begins + block["start"]), pa.array(block["sizes"], pa.int64()),
            pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
        ], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  Fails on a block whose
    checksum doesn't match.
    """
    rows = spark.read.parquet(f"{path}/frequencies").orderBy("symbol").collect()  # as long as the vocabulary
    counts = np.array([r["n"] for r in rows], dtype=np.int64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(partial(_decode_blocks, counts), "doc_id long, start long, n_tokens long, ids binary")
