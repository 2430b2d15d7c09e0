"""SHA-256 document keys and a SHA-256 hasher that can be resumed across tasks."""

from __future__ import annotations

import ctypes
import ctypes.util

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_key(text: Column | str = "text") -> Column:
    """Return the SHA-256 key of a text. Grouping by this key avoids shuffling the full text."""
    return F.sha2(text, 256).alias("doc_key")


class ResumableSha256:
    """OpenSSL SHA-256 wrapper that, unlike ``hashlib``, exposes its intermediate state."""

    _STATE_BYTES = 112

    def __init__(self, state: bytes | None = None):
        self._openssl = ctypes.CDLL(ctypes.util.find_library("crypto"))
        self._state = ctypes.create_string_buffer(state or b"", self._STATE_BYTES)
        if state is None:
            self._openssl.SHA256_Init(self._state)

    @property
    def state(self) -> bytes:
        return self._state.raw

    def update(self, data: bytes) -> None:
        self._openssl.SHA256_Update(self._state, data, ctypes.c_size_t(len(data)))

    def hexdigest(self) -> str:
        digest = ctypes.create_string_buffer(32)
        self._openssl.SHA256_Final(digest, ctypes.create_string_buffer(self.state))
        return digest.raw.hex()
