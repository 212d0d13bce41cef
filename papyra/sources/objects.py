"""Objects under text keys in any store that has an address: a folder, S3, Google Cloud Storage or HDFS."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs

from papyra.session import local_path

CHUNK = 8 << 20


class ObjectStore:
    """Objects are named by a hash of their key, so keys may hold any text, of any length, and keys that differ only in
    case stay apart on every store.  With ``plain`` the key itself is the name below the address."""

    def __init__(self, address: str, plain: bool = False):
        self.files, self.base = fs.FileSystem.from_uri(local_path(address).rstrip("/"))
        self.plain = plain

    def path(self, key: str) -> str:
        name = hashlib.sha256(key.encode()).hexdigest()
        return f"{self.base}/{key if self.plain else f'{name[:2]}/{name}'}"

    def read(self, key: str) -> Iterator[bytes]:
        """The object's bytes in pieces."""
        return self._read(self.path(key))

    def _read(self, path: str) -> Iterator[bytes]:
        with self.files.open_input_stream(path) as stream:
            while piece := stream.read(CHUNK):
                yield piece

    def write(self, key: str, pieces: Iterable[bytes]) -> tuple[int, str]:
        """Store an object and return its length and SHA-256, both of what the store gives back.

        It is written and verified under a name of its own and then moved, so a failure leaves no part of it and
        an older object under the key stays whole."""
        path = self.path(key)
        part = f"{path}.part-{uuid.uuid4().hex}"
        self.files.create_dir(path.rpartition("/")[0], recursive=True)
        try:
            sent, (size, found) = hashlib.sha256(), (0, hashlib.sha256())
            with self.files.open_output_stream(part) as stream:
                for piece in pieces:
                    sent.update(piece)
                    stream.write(piece)
            for piece in self._read(part):
                size += len(piece)
                found.update(piece)
            if found.digest() != sent.digest():
                raise OSError(f"{key}: the store returns other bytes than it was given")
            self.files.move(part, path)
        except BaseException:
            if self.files.get_file_info(part).type != fs.FileType.NotFound:
                self.files.delete_file(part)
            raise
        return size, found.hexdigest()
