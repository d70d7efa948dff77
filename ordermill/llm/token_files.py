"""Read and write a corpus as compact binary files of token ids, in ascending `doc_id` order.

Token ids are replaced by their corpus-wide frequency rank, so most take one byte in the `varbyte`
encoding. All integers are little-endian. Folder layout:

    ranks.bin       the token id for each rank, as uint32
    shards/*.bin    a file signature, then blocks of whole documents:
                    3 x uint64   document count, token count and data size in bytes
                    per document id (int64), non-null id flag (uint8), token count (uint32)
                    the control bytes, then the data bytes
    manifest/       Parquet: each shard's file, document count, token count and offset (`start`)

Each task attempt writes its own file. The manifest is written last and determines which files are
committed, so a lost executor or an aborted job never leaves a corpus that returns incorrect data.
"""

import re
import struct
from functools import partial
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, shiftright

from ordermill.llm import varbyte
from ordermill.llm.frames import (
    select_id_and_text,
    estimate_partition_count,
    with_shuffle_reuse,
)
from ordermill.llm.tasks import (
    MEGABYTE,
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from ordermill.llm.tokenizing import ID_TYPE, SLICE_BYTES, encode_texts
from ordermill.operators.ranking import running_totals
from ordermill.operators.sizes import get_shuffle_partitions
from ordermill.sources.storage import Location
from ordermill.sources.workspace import materialize

_SIGNATURE = b"OMTOKEN1"
_BLOCK_HEADER = struct.Struct("<3Q")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_SHARD_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_BLOCK_BYTES = MEGABYTE
_MIN_DOC_ID = -(2**63)


def write_token_files(
    documents: DataFrame,
    folder: Location,
    tokenizer: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize `documents`, append `end_id` to each, and write them to a new or empty `folder`.

    Executors access the folder through `pyarrow.fs`. The default is one shard per shuffle partition
    or per 256 MB of input, whichever gives more. Texts are tokenized once, and only token ids are
    shuffled rather than the text.

    Every row is written, including duplicates. Null `doc_id`s sort first, and rows with the same
    `doc_id` are adjacent. Null or empty text is stored as just `end_id`. Empty input produces a
    corpus with no shards. Other columns are ignored.
    """
    if folder.names():
        raise FileExistsError(f"{folder.uri} is not empty")
    texts = select_id_and_text(documents)
    shards = shards or max(
        get_shuffle_partitions(texts), estimate_partition_count(texts, 256 * MEGABYTE)
    )
    tokenize = partial(
        _tokenize_batches,
        tokenizer=tokenizer,
        end_id=end_id,
        bounds=_compute_shard_bounds(texts, shards),
    )
    tokenized = map_batches(
        texts, tokenize, "shard int, doc_id long, width int, ids binary"
    )
    partitioned = with_shuffle_reuse(tokenized.repartitionById(shards, col("shard")))

    id_of_rank = _rank_ids_by_frequency(partitioned)
    (folder / "shards").make_folder()
    (folder / "ranks.bin").write_bytes(id_of_rank.tobytes())
    write_shard = partial(
        _write_shard, folder=_shards_uri(folder), id_of_rank=id_of_rank
    )
    shard_stats = materialize(
        map_batches(
            partitioned.sortWithinPartitions("doc_id", "ids"),
            write_shard,
            _SHARD_SCHEMA,
        )
    )
    sum_columns = {"end": col("n_tokens")}
    with_offsets = running_totals(
        shard_stats, ["shard"], sum_columns, stretch=shiftright("shard", 10)
    )
    manifest = with_offsets.select(
        *shard_stats.columns, (col("end") - col("n_tokens")).alias("start")
    )
    manifest.write.parquet((folder / "manifest").uri)


def read_token_files(folder: Location) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A corrupt or truncated shard fails the job.
    """
    manifest = folder.spark.read.parquet((folder / "manifest").uri)
    id_of_rank = np.frombuffer((folder / "ranks.bin").read_bytes(), ID_TYPE)
    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    read_shards = partial(
        _read_shards, folder=_shards_uri(folder), id_of_rank=id_of_rank
    )
    partitioned = manifest.repartitionById(n_shards, col("shard"))
    return map_batches(
        partitioned, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shards_uri(folder: Location) -> str:
    """Return the shard folder URI for Arrow: percent-encoded, with `s3a`/`s3n` mapped to `s3`."""
    return re.sub(
        "^s3[an]:", "s3:", quote((folder / "shards").absolute_uri(), safe=":/@")
    )


def _compute_shard_bounds(texts: DataFrame, shards: int) -> np.ndarray:
    """Compute the `doc_id` boundaries between shards from approximate quantiles.

    Spark's range partitioning would run tokenization an extra time to sample them.
    """
    doc_ids = coalesce("doc_id", lit(_MIN_DOC_ID))
    probabilities = lit(np.arange(1, shards + 1) / shards)
    quantiles = texts.agg(
        percentile_approx(doc_ids, probabilities, max(1000, 10 * shards))
    ).first()[0]
    return np.array((quantiles or [])[:-1], np.int64)


def _tokenize_batches(
    batches: Batches, tokenizer: str, end_id: int, bounds: np.ndarray
) -> Batches:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        ids, offsets = encode_texts(tokenizer, batch["text"], end_id)
        compact_ids = ids.astype("<u2") if ids.max() < 1 << 16 else ids
        doc_ids = batch["doc_id"].fill_null(_MIN_DOC_ID).to_numpy()
        first_shard = np.searchsorted(bounds, doc_ids)
        last_shard = np.searchsorted(bounds, doc_ids, "right")
        # Distribute a skewed doc_id that spans several shards round-robin across them.
        shard = first_shard + np.arange(len(doc_ids)) % (last_shard - first_shard + 1)
        yield pa.record_batch(
            {
                "shard": shard.astype(np.int32),
                "doc_id": batch["doc_id"],
                "width": np.full(len(doc_ids), compact_ids.itemsize, np.int32),
                "ids": to_binary_array(compact_ids, offsets),
            }
        )


def _unpack_ids_and_lengths(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(batch["ids"])
    widths = batch["width"].to_numpy()
    boundaries = [0, *(np.flatnonzero(np.diff(widths)) + 1), len(widths)]
    runs = [
        data[offsets[start] : offsets[stop]].view(f"<u{widths[start]}")
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    return np.concatenate(runs), np.diff(offsets) // widths


def _rank_ids_by_frequency(tokenized: DataFrame) -> np.ndarray:
    """Return distinct token ids, most frequent first. The vocabulary size bounds the result."""

    def count_ids(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids", 4 * _BLOCK_BYTES):
            counts = np.bincount(
                _unpack_ids_and_lengths(batch)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": seen_ids, "uses": totals[seen_ids]})

    counts = map_batches(
        tokenized.select("width", "ids"), count_ids, "id long, uses long"
    )
    totals = counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ranked = totals.sort_by([("uses", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(ID_TYPE)


def _write_shard(batches: Batches, folder: str, id_of_rank: np.ndarray) -> Batches:
    blocks = split_batches(batches, "ids", _BLOCK_BYTES)
    if (block := next(blocks, None)) is None:
        return
    rank_of_id = np.zeros(id_of_rank.max() + 1, ID_TYPE)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
    shard = block["shard"][:1]
    filename = f"{shard[0].as_py():07d}-{uuid4().hex}.bin"
    fs, path = FileSystem.from_uri(folder)
    n_documents = n_tokens = 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        file.write(_SIGNATURE)
        while block is not None:
            ids, lengths = _unpack_ids_and_lengths(block)
            control, data = varbyte.encode(rank_of_id.take(ids))
            index = np.empty(len(block), _DOCUMENT_DTYPE)
            index["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
            index["has_id"] = block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            index["length"] = lengths
            header = _BLOCK_HEADER.pack(len(block), len(ids), len(data))
            file.write(b"".join([header, index.tobytes(), control, data]))
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
            block = next(blocks, None)
    yield pa.record_batch(
        {
            "shard": shard,
            "file": [filename],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(batches: Batches, folder: str, id_of_rank: np.ndarray) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_stream(f"{path}/{shard['file']}") as file:
            if file.read(len(_SIGNATURE)) != _SIGNATURE:
                raise ValueError(f"{shard['file']} is not a token file")
            start = shard["start"]
            while start < shard["start"] + shard["n_tokens"]:
                index, ranks = _read_block(file)
                offsets = lengths_to_offsets(index["length"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            index["doc_id"].copy(), mask=~index["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(id_of_rank.take(ranks), offsets),
                    }
                )
                start += len(ranks)


def _read_block(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    def read_array(count: int, dtype: np.dtype = np.dtype(np.uint8)) -> np.ndarray:
        content = file.read(count * dtype.itemsize)
        if len(content) < count * dtype.itemsize:
            raise EOFError("a token file is shorter than the manifest says")
        return np.frombuffer(content, dtype)

    n_documents, n_ids, data_bytes = _BLOCK_HEADER.unpack(
        read_array(_BLOCK_HEADER.size)
    )
    index = read_array(n_documents, _DOCUMENT_DTYPE)
    control = read_array(varbyte.control_size(n_ids))
    return index, varbyte.decode(control, read_array(data_bytes), n_ids)
