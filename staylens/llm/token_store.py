"""Token files: documents as token ids, each compressed on its own with one shared dictionary.

Training jobs read short documents at random. Compressing them one by one allows
that, and a zstandard dictionary trained on serialized ids makes up for the context
that a short document lacks. A store is a folder with two tables: ``dictionary`` and
``blocks``. A block holds the compressed documents one after the other, with the
offsets at which they begin, their ids, their token counts and the hash of the
dictionary they need. Token ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staylens.llm.words import CachedEncoder, character_runs
from staylens.session import ship_package, work_dir

#: The dictionary is trained on at most this many documents, cut to this many ids each.
SAMPLE_DOCS = 2_000
SAMPLE_IDS = 2_048
DICTIONARY_BYTES = 112_640

#: A block is closed when its compressed documents reach this size.
BLOCK_BYTES = 1 << 20

END_ID = 0

BLOCK_ARROW = pa.schema(
    {
        "part": pa.int32(),
        "first_start": pa.int64(),
        "dictionary_sha256": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "payload": pa.binary(),
    }
)
BLOCKS = from_arrow_schema(BLOCK_ARROW)

_encoders: dict[str, CachedEncoder] = {}


def library_encoder(definition: str, runs: tuple[np.ndarray, np.ndarray]) -> CachedEncoder:
    """This Python process's encoder, which has the tokenizers library encode each distinct word."""
    if definition not in _encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((i for word in ids for i in word), np.int64, int(lengths.sum())), lengths

        added = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        _encoders[definition] = CachedEncoder(encode_words, added, runs)
    return _encoders[definition]


def serialized(encoder: CachedEncoder, texts: list[str | None]) -> list[bytes]:
    """The ids of each text with the end id, as bytes."""
    ids, counts = encoder.encode(texts)
    ends = np.cumsum(counts)
    with_end = np.insert(ids, ends, END_ID).astype("<u4")
    ends = (ends + np.arange(1, len(ends) + 1)) * 4
    data = with_end.tobytes()
    return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if len(ends) else []


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; too few or too uniform samples are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def written(docs: DataFrame, tokenizer: str, folder: str | None = None) -> str:
    """Writes the whole table in ascending ``doc_id`` order and returns the store's folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null ids come
    first, repeated rows are all written, a null text is an empty one, and an empty
    table gives an empty store. The folder must not exist yet; without one, a fresh
    folder in the shared work folder is used.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or f"{work_dir(spark)}/tokens/{uuid.uuid4().hex}"
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    runs = character_runs()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")

    # Ids are drawn first, so that only the sample's texts reach the driver.
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()
    sample = docs.filter(F.col("doc_id").isin([row["doc_id"] for row in drawn if row["doc_id"] is not None]))
    texts = [row[0] for row in sample.select(F.substring("text", 1, 4 * SAMPLE_IDS)).limit(SAMPLE_DOCS).collect()]
    samples = [ids[: 4 * SAMPLE_IDS] for ids in serialized(library_encoder(definition, runs), texts)]
    dictionary = train_dictionary(samples)
    sha256 = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(sha256, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(
        f"{folder}/dictionary"
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        part, start = TaskContext.get().partitionId(), 0

        def block(first: int, ids: list, counts: list, frames: list) -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            values = [part, first, sha256, ids, counts, offsets, b"".join(frames)]
            return pa.RecordBatch.from_pylist([dict(zip(BLOCKS.names, values, strict=True))], BLOCK_ARROW)

        for batch in batches:
            first, size, ids, counts, frames = start, 0, [], [], []
            documents = serialized(library_encoder(definition, runs), batch["text"].to_pylist())
            for doc_id, data in zip(batch["doc_id"].to_pylist(), documents, strict=True):
                frames.append(compressor.compress(data))
                ids.append(doc_id)
                counts.append(len(data) // 4)
                start += counts[-1]
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block(first, ids, counts, frames)
                    first, size, ids, counts, frames = start, 0, [], [], []
            if ids:
                yield block(first, ids, counts, frames)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(compress, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")
    return folder


def tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Reads documents back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_bytes``.

    With ``doc_ids`` only the blocks that hold them are read, and only those documents
    are decompressed. A block that names another dictionary than the store's is an error.
    """
    ship_package(spark)
    stored_dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    sha256, dictionary = stored_dictionary["sha256"], bytes(stored_dictionary["dictionary"])
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    # One row per writing task: how many ids the tasks before it wrote.
    sizes = blocks.select("part", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before, offsets = 0, {}
    for row in sorted(sizes.groupBy("part").agg(F.sum("n").alias("n")).collect()):
        offsets[row["part"]] = before
        before += row["n"]

    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<bigint>")))

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row] for name in BLOCKS.names}
                if block["dictionary_sha256"].as_py() != sha256:
                    raise ValueError(f"block needs dictionary {block['dictionary_sha256']}, the store has {sha256}")
                ids, counts = block["doc_ids"].as_py(), block["counts"].as_py()
                starts = np.cumsum([0, *counts[:-1]]) + block["first_start"].as_py() + offsets[block["part"].as_py()]
                at, payload = block["offsets"].as_py(), memoryview(block["payload"].as_buffer())
                chosen = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[i] for i in chosen], pa.int64()),
                        pa.array(starts[chosen], pa.int64()),
                        pa.array([counts[i] for i in chosen], pa.int64()),
                        pa.array([decompressor.decompress(payload[at[i] : at[i + 1]]) for i in chosen], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "token_bytes"],
                )

    return blocks.mapInArrow(decompress, "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary")
