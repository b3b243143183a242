"""Token ids stored as entropy-coded blocks that decode independently.

Documents are tokenized in ascending id order and cut into blocks of whole
documents. One frequency table, counted over all ids, serves every block: a
static range asymmetric numeral system codes each id in close to its
information content. Within a block the ids are dealt over interleaved lanes,
each with its own coder state, so one array operation codes or decodes a whole
row of ids. Checkpoints hold the lane states at regular steps; a reader may
start at any of them, and several readers may share a block. A checksum guards
each block.

Block layout, little-endian: a header (``_HEADER``: magic, ids, lanes, steps
between checkpoints, 32-bit words, crc32 of what follows), one word position
(uint32) and the lane states (uint64) per checkpoint, then the words (uint32).
Blocks are stored as rows of Parquet files with their documents' ids and
lengths, in folders by ascending id range, so any store Spark reads will do.

Null texts count as empty and give only the end id. Rows with equal or null
document ids keep separate entries, null ids first, equal ones by text. An
empty table gives an empty archive.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder, tokenizer_file
from tidemark.llm.worktables import written
from tidemark.session import new_run_folder
from tidemark.sources.tables import read_table

#: Ids a block aims at; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 18
LANES = 1024
CHECKPOINT_STEPS = 128
#: Frequencies add up to 2 ** SCALE_BITS, so at most so many distinct ids.
SCALE_BITS = 20

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_HEADER = struct.Struct("<4sIIIII")
_MAGIC = b"TRB1"


class FrequencyTable:
    """Slots of the coder's range for each id; rarer ids than one slot get one."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        size = 1 << SCALE_BITS
        if len(ids) > size:
            raise ValueError(f"{len(ids)} distinct ids; the coder takes {size}")
        share = np.maximum(1, counts * (size / max(1, counts.sum()))).astype(np.int64)
        while len(share) and (over := int(share.sum()) - size):
            # The commonest ids lose or gain the rounding, where it costs least.
            top = np.argsort(-share, kind="stable")[: max(1, min(abs(over), len(share) // 8))]
            change = np.minimum(share[top] - 1, max(1, over // len(top))) if over > 0 else -max(1, -over // len(top))
            share[top] -= change
            if over < 0 and share.sum() > size:
                share[top[0]] -= share.sum() - size
        self.frequency = np.zeros(int(ids.max()) + 1 if len(ids) else 1, np.uint64)
        self.frequency[ids] = share
        self.first = np.cumsum(self.frequency) - self.frequency
        self.slots = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Code ids; every one of them must have a frequency."""
    n = len(ids)
    lanes = max(1, min(LANES, n))
    steps = -(-n // lanes)
    frequency, first = table.frequency[ids], table.first[ids]
    state = np.full(lanes, _LOW, np.uint64)
    chunks: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    marks: dict[int, np.ndarray] = {}
    for step in range(steps - 1, -1, -1):
        f, c = frequency[step * lanes : (step + 1) * lanes], first[step * lanes : (step + 1) * lanes]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        chunks[step] = x[full].astype(np.uint32)
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(f)] = (quotient << _SCALE) + (x - quotient * f) + c
        if step % CHECKPOINT_STEPS == 0:
            marks[step] = state.copy()
    ends = np.cumsum([0, *map(len, chunks)])
    words = np.concatenate(chunks) if chunks else np.zeros(0, np.uint32)
    body = b"".join(struct.pack("<I", ends[step]) + marks[step].astype("<u8").tobytes() for step in sorted(marks)) + words.astype("<u4").tobytes()
    return _HEADER.pack(_MAGIC, n, lanes, CHECKPOINT_STEPS, len(words), zlib.crc32(body)) + body


def decode_block(data: bytes, table: FrequencyTable, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """Ids from one checkpoint on, up to ``checkpoints`` of them (default: the rest)."""
    magic, n, lanes, every, n_words, checksum = _HEADER.unpack_from(data)
    if magic != _MAGIC or zlib.crc32(memoryview(data)[_HEADER.size :]) != checksum:
        raise ValueError("damaged token block")
    steps = -(-n // lanes)
    n_marks = -(-steps // every)
    words = np.frombuffer(data, "<u4", n_words, _HEADER.size + n_marks * (4 + 8 * lanes))
    if not n or checkpoint >= n_marks:
        return np.zeros(0, np.uint32)
    at = _HEADER.size + checkpoint * (4 + 8 * lanes)
    (word,) = struct.unpack_from("<I", data, at)
    state = np.frombuffer(data, "<u8", lanes, at + 4).copy()
    last = steps if checkpoints is None else min(steps, (checkpoint + checkpoints) * every)
    out = np.empty(min(n, last * lanes) - checkpoint * every * lanes, np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    done = 0
    while done < len(out):
        x = state[: min(lanes, len(out) - done)]
        slot = x & mask
        ids = table.slots[slot]
        x = table.frequency[ids] * (x >> _SCALE) + slot - table.first[ids]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[word : word + len(low)]
        word += len(low)
        state[: len(x)] = x
        out[done : done + len(x)] = ids
        done += len(x)
    return out


_RAW = "range int, block int, offset long, doc_ids array<long>, lengths array<long>, ids binary"


def _tokenized_blocks(tokenizer_path: str, end_id: int):
    """Blocks of raw ids from one partition's documents, in the order given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        part = TaskContext.get().partitionId()
        schema = pa.schema([("range", pa.int32()), ("block", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])
        docs, lengths, pieces, held, block, offset = [], [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((part, block, offset, docs, lengths, b"".join(pieces)), schema.types, strict=True)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                ids, counts = encode([t or "" for t in some.column(1).to_pylist()])
                ends = np.cumsum(counts)
                for doc, end, count in zip(some.column(0).to_pylist(), ends.tolist(), counts.tolist(), strict=True):
                    docs.append(doc)
                    lengths.append(count + 1)
                    pieces += [ids[end - count : end].astype("<u4").tobytes(), struct.pack("<I", end_id)]
                    held += count + 1
                    if held >= BLOCK_TOKENS:
                        yield row()
                        offset, block = offset + held, block + 1
                        docs, lengths, pieces, held = [], [], [], 0
        if docs:
            yield row()

    return run


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])


def write_archive(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> FrequencyTable:
    """Tokenize ``doc_id, text`` rows and write their coded blocks to ``folder``.

    Returns the frequency table, which is also written below the folder. The
    driver sees one count per vocabulary entry and one per id range, no rows.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")
    raw = written(ordered.mapInArrow(_tokenized_blocks(tokenizer_path, end_id), _RAW), "token-ids")
    counted = raw.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id")
    counted.coalesce(1).write.parquet(f"{folder}/frequencies")
    table = read_frequencies(spark, folder)
    sizes = raw.groupBy("range").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("range").collect()
    before, starts = 0, {}
    for size in sizes:
        starts[size["range"]] = before
        before += size["n"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, offset = batch.column(0)[i].as_py(), batch.column(2)[i].as_py()
                data = encode_block(np.frombuffer(batch.column(5)[i].as_buffer(), "<u4"), table)
                columns = [batch.column(0).slice(i, 1), pa.array([starts[part] + offset], pa.int64()), batch.column(3).slice(i, 1), batch.column(4).slice(i, 1), pa.array([data], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "start", "doc_ids", "lengths", "data"])

    coded = raw.mapInArrow(code, "range int, start long, doc_ids array<long>, lengths array<long>, data binary")
    coded.write.option("compression", "none").partitionBy("range").parquet(f"{folder}/blocks")
    return table


def read_frequencies(spark: SparkSession, folder: str) -> FrequencyTable:
    rows = spark.read.schema("id long, n long").parquet(f"{folder}/frequencies").collect()
    return FrequencyTable(np.array([r["id"] for r in rows], np.int64), np.array([r["n"] for r in rows], np.int64))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of an archive: ``doc_id, start, ids`` (little-endian uint32 bytes).

    ``start`` counts the ids of all documents before this one.
    """
    return _decoded(spark, folder, "ids binary", lambda ids: ids.tobytes())


def archive_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of an archive its place, length and the crc32 of its decoded ids."""
    return _decoded(spark, folder, "ids_crc32 long", zlib.crc32)


def _decoded(spark: SparkSession, folder: str, column: str, made) -> DataFrame:
    table = read_frequencies(spark, folder)
    kind = {"binary": pa.binary(), "long": pa.int64()}[column.split()[1]]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = decode_block(batch.column(3)[i].as_py(), table).astype("<u4")
                lengths = batch.column(2)[i].values.to_numpy()
                ends = np.cumsum(lengths)
                found = [made(np.ascontiguousarray(ids[end - n : end])) for end, n in zip(ends, lengths, strict=True)]
                start = batch.column(0)[i].as_py() + ends - lengths
                yield pa.RecordBatch.from_arrays([batch.column(1)[i].values, pa.array(start, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, kind)], ["doc_id", "start", "n_tokens", column.split()[0]])

    blocks = spark.read.schema("start long, doc_ids array<long>, lengths array<long>, data binary, range int").parquet(f"{folder}/blocks").drop("range")
    return blocks.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")


def document_token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` as a token archive and return what is read back from it:
    doc_id, start, n_tokens (with the end id) and the crc32 of the ids."""
    folder = new_run_folder(spark, "token-archive")
    write_archive(read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return archive_checksums(spark, folder)
