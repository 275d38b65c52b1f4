"""Binary file format for token shards. A training loop can read it without Spark.

    ids         concatenated token ids of all documents, as little-endian unsigned integers of 2 or 4 bytes
    boundaries  Elias-Fano: the start offset of each document, followed by the final end offset
    doc ids     Elias-Fano: deltas from the first doc id
    footer      see `_FOOTER`

The token ids start at byte 0, so they can be memory-mapped directly. Documents with a null id come first in a file.
"""

import struct

import numpy as np
import pyarrow as pa
from pyarrow import fs

from barflow.llm.elias_fano import EliasFano
from barflow.llm.tasks import lengths_to_offsets

_MAGIC = b"BFTOKEN1"

# First doc id, byte sizes of the two Elias-Fano sections, bytes per token id, and magic bytes.
_FOOTER = "<qIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class ShardWriter:
    """Streams documents, sorted by ascending doc id, to a new shard. The file is valid only after `finish` returns."""

    def __init__(self, uri: str, id_bytes: int):
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        self._file = filesystem.open_output_stream(path, compression=None)
        self._id_bytes = id_bytes
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._file.write(ids.astype(f"<u{self._id_bytes}"))
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        doc_ids = np.concatenate(self._doc_ids)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = EliasFano.encode(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        deltas = EliasFano.encode((doc_ids - first_id).view(np.uint64)).to_bytes()
        with self._file as file:
            file.write(boundaries + deltas)
            file.write(
                struct.pack(
                    _FOOTER,
                    first_id,
                    len(boundaries),
                    len(deltas),
                    self._id_bytes,
                    _MAGIC,
                )
            )


class ShardReader:
    """Provides random access to a shard's documents by index. Use as a context manager."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := self._file.read_at(_FOOTER_BYTES, footer_offset)
        ).endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a finished token shard")
        self._first_id, boundary_bytes, delta_bytes, self._id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        index = self._file.read_at(
            boundary_bytes + delta_bytes, footer_offset - boundary_bytes - delta_bytes
        )
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._distances = EliasFano.from_bytes(index[boundary_bytes:])

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`."""
        return self.ids(*self.offsets(index, index + 1))

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of the documents in [start, stop), followed by the last one's end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        data = self._file.read_at(
            int(end - start) * self._id_bytes, int(start) * self._id_bytes
        )
        return np.frombuffer(data, f"<u{self._id_bytes}")

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        n_nulls = len(self) - self._distances.size
        values = (
            self._distances.select(
                max(0, start - n_nulls), max(0, stop - n_nulls)
            ).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(values), pa.int64()), pa.array(values)]
        )
