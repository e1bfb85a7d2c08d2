"""Validators for the checksums embedded in some credential formats, used to filter out false positives."""

import hashlib
import string
import zlib
from functools import reduce

# Alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator coefficients for the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_valid_crc32(token: str) -> bool:
    """Check that the last six characters of ``prefix_body`` are the Base62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_valid_base58_checksum(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(token, BASE58)
    data = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_valid_bech32_checksum(token: str) -> bool:
    """Check the Bech32 checksum of ``<hrp>1<data>``, where ``hrp`` is the human-readable part."""
    hrp, _, data = token.lower().rpartition("1")
    hrp_bytes = hrp.encode()
    remainder = 1
    for symbol in [
        *(byte >> 5 for byte in hrp_bytes),
        0,
        *(byte & 31 for byte in hrp_bytes),
        *map(BECH32.index, data),
    ]:
        top_bits, remainder = divmod(remainder << 5 | symbol, 1 << 30)
        for bit, coefficient in enumerate(BECH32_GENERATOR):
            remainder ^= coefficient * (top_bits >> bit & 1)
    return remainder == 1
