"""Shuffle 64-bit integer columns as binary packets to avoid Spark's per-row overhead.

The first column holds the hash keys. Shards are equal-width ranges of the key space, so a single
sort both groups equal keys and splits the columns into one packet per shard.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from kerbtime.llm.hashing import string_buffers
from kerbtime.llm.words import to_list_array, find_run_starts

# `part` identifies the packet type to the shard; each entry of `columns` holds `size` values.
PACKET_SCHEMA = "shard int, part int, size int, columns array<binary>"


def repartition_by_shard(packets: DataFrame, shards: int) -> DataFrame:
    """Repartition packets into one partition per shard."""
    return packets.repartitionById(shards, "shard")


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys in ascending order, along with their original indices."""
    # Sorting hashes with their indices in the low bits is several times faster than `argsort`.
    index_mask = (1 << len(keys).bit_length()) - 1
    indices = keys & ~index_mask
    indices |= np.arange(len(keys))
    indices.sort()
    indices &= index_mask
    keys = keys.take(indices)
    if (keys[1:] < keys[:-1]).any():
        indices = indices[np.argsort(keys, kind="stable")]
        keys.sort(kind="stable")
    return keys, indices


def pack(
    shards: int, part: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Range-partition the keys and columns into one packet per non-empty shard."""
    if (keys[1:] < keys[:-1]).any():
        keys, indices = sort_keys(keys)
        columns = [column[indices] for column in columns]
    lower_bounds = ((np.arange(shards) << 32) // shards - 2**31) << 32
    sizes = np.diff(np.searchsorted(keys, lower_bounds), append=len(keys))
    non_empty = np.flatnonzero(sizes)
    return split_into_packets(
        non_empty, np.full(len(non_empty), part), sizes[non_empty], [keys, *columns]
    )


def split_into_packets(
    shards: np.ndarray,
    parts: np.ndarray,
    sizes: np.ndarray,
    columns: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Split columns into consecutive packets of the given sizes, downcasting to save space."""
    cells = pa.concat_arrays([_encode_column(column, sizes) for column in columns])
    row_major_indices = (
        np.arange(len(cells)).reshape(len(columns), len(sizes)).T.ravel()
    )
    headers = (pa.array(column, pa.int32()) for column in (shards, parts, sizes))
    packed = to_list_array(
        cells.take(row_major_indices), np.full(len(sizes), len(columns))
    )
    return pa.record_batch([*headers, packed], ["shard", "part", "size", "columns"])


def unpack(batches: Iterable[pa.RecordBatch], width: int) -> list[np.ndarray]:
    """Decode the packets and concatenate them into `width` columns."""
    chunks = [[np.empty(0, np.int64)] for _ in range(width)]
    for packets in batches:
        for index, column_chunks in enumerate(chunks):
            cells = pc.list_element(packets["columns"], index)
            column_chunks.append(_decode_column(cells, packets["size"].to_numpy()))
    return [np.concatenate(chunks.pop(0)) for _ in range(width)]


def unpack_part(packets: pa.RecordBatch, part: int, width: int) -> list[np.ndarray]:
    """Decode only the packets tagged with `part` into `width` columns."""
    return unpack([packets.filter(pc.equal(packets["part"], part))], width)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `keys` in the ascending `sorted_keys`.

    Return the indices of the matches in `keys` and the corresponding indices in `sorted_keys`.
    """
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_keys[:-1], keys)
    matched = np.flatnonzero(sorted_keys[positions] == keys)
    return matched, positions[matched]


def compress_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise ascending keys and their counts to Parquet, at about six bytes per entry."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"key": keys, "count": counts}),
        sink,
        use_dictionary=False,
        write_statistics=False,
        column_encoding={"key": "DELTA_BINARY_PACKED", "count": "BYTE_STREAM_SPLIT"},
        compression={"key": "none", "count": "zstd"},
    )
    return sink.getvalue().to_pybytes()


def decompress_counts(compressed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the keys and counts written by `compress_counts`."""
    table = pq.ParquetFile(pa.BufferReader(compressed.as_buffer())).read(
        use_threads=False
    )
    return table["key"].to_numpy(), table["count"].to_numpy()


def _encode_column(column: np.ndarray, sizes: np.ndarray) -> pa.Array:
    if column.min(initial=0) >= 0:
        column = column.astype(np.min_scalar_type(column.max(initial=0)))
    offsets = pa.array(np.cumsum(np.append(0, sizes)) * column.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(column))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _decode_column(cells: pa.Array, sizes: np.ndarray) -> np.ndarray:
    dtype_by_width = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.int64}
    widths = pc.binary_length(cells).to_numpy() // sizes
    if len(distinct_widths := np.unique(widths)) == 1:
        return string_buffers(cells)[0].view(dtype_by_width[distinct_widths[0]])
    column = np.empty(sizes.sum(), np.int64)
    for width in distinct_widths:
        data, _ = string_buffers(cells.filter(widths == width))
        column[np.repeat(widths == width, sizes)] = data.view(dtype_by_width[width])
    return column
