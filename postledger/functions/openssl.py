"""ECDSA verification using the system OpenSSL, which is several times faster than pure Python."""

import ctypes

from postledger.functions import p256

_LIBRARY_NAMES = ("libcrypto.so.3", "libcrypto.so.1.1")

_POINTER = ctypes.c_void_p
_BYTES = ctypes.c_char_p
_SIZE = ctypes.c_size_t

# Return and argument types of the libcrypto functions used here.
_PROTOTYPES = {
    "d2i_PUBKEY": (_POINTER, [_POINTER, _POINTER, ctypes.c_long]),
    "EVP_PKEY_CTX_new": (_POINTER, [_POINTER, _POINTER]),
    "EVP_PKEY_verify_init": (ctypes.c_int, [_POINTER]),
    "EVP_PKEY_verify": (ctypes.c_int, [_POINTER, _BYTES, _SIZE, _BYTES, _SIZE]),
    "EVP_PKEY_CTX_free": (None, [_POINTER]),
    "EVP_PKEY_free": (None, [_POINTER]),
    "ERR_clear_error": (None, []),
}


class Verifier:
    """OpenSSL-backed verifier that returns the same results as ``p256.Verifier``."""

    def __init__(self, library_name: str) -> None:
        self._library = ctypes.CDLL(library_name)
        for name, (restype, argtypes) in _PROTOTYPES.items():
            function = getattr(self._library, name)
            function.restype, function.argtypes = restype, argtypes

    def verify(
        self, public_key: str, signatures: list[str], digests: list[bytes]
    ) -> list[bool]:
        """Verify each signature against its SHA-256 digest using ``public_key``."""
        if p256.decode_key(public_key) is None:
            return [False] * len(signatures)
        library = self._library
        der = p256.from_base64(public_key)
        key = library.d2i_PUBKEY(None, ctypes.byref(_BYTES(der)), len(der))
        context = library.EVP_PKEY_CTX_new(key, None)
        try:
            if library.EVP_PKEY_verify_init(context) != 1:
                raise RuntimeError("OpenSSL cannot verify with a valid P-256 key")
            return [
                library.EVP_PKEY_verify(context, sig, len(sig), digest, len(digest))
                == 1
                for sig, digest in zip(
                    map(p256.from_base64, signatures), digests, strict=True
                )
            ]
        finally:
            library.EVP_PKEY_CTX_free(context)
            library.EVP_PKEY_free(key)
            library.ERR_clear_error()


def find_verifier() -> Verifier | None:
    """Return an OpenSSL verifier, or None if the library is not available."""
    for name in _LIBRARY_NAMES:
        try:
            return Verifier(name)
        except OSError:
            continue
    return None
