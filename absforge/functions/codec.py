"""Length-prefixed example records: the binary shard format of the dataset.

A shard is a sequence of records. Each record is an 8-byte little-endian signed length L followed
by L bytes of a serialized example message with the public layout

    Example   { Features features = 1; }
    Features  { map<string, Feature> feature = 1; }
    Feature   { BytesList bytes_list = 1; }
    BytesList { repeated bytes value = 1; }

carrying two byte features, 'abstract' and 'article'. These helpers are the per-record codec used
inside Arrow batches on the executors; they never see more than one batch at a time.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

# The 8-byte little-endian signed length in front of every record.
RECORD_LENGTH = struct.Struct("<q")
_LEN = RECORD_LENGTH


class ShardFormatError(ValueError):
    """A shard ends inside a record or holds a record that does not decode."""

    def __init__(self, path: str, offset: int, reason: str):
        super().__init__(f"bad record in shard {path} at byte offset {offset}: {reason}")
        self.path = path
        self.offset = offset
        self.reason = reason


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        byte = n & 0x7F
        n >>= 7
        if n:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def _field(tag: int, payload: bytes) -> bytes:
    """A length-delimited protobuf field."""
    return bytes((tag << 3 | 2,)) + _varint(len(payload)) + payload


def _feature_entry(key: bytes, value: bytes) -> bytes:
    feature = _field(1, _field(1, value))            # Feature.bytes_list -> BytesList.value
    return _field(1, _field(1, key) + _field(2, feature))   # map entry {key, value}


def encode_example(article: bytes, abstract: bytes) -> bytes:
    """Serialize one example message; the 'abstract' entry comes first."""
    features = _feature_entry(b"abstract", abstract) + _feature_entry(b"article", article)
    return _field(1, features)


def encode_record(article: str, abstract: str) -> bytes:
    """One length-prefixed record for an article and its abstract (UTF-8)."""
    payload = encode_example(article.encode("utf-8"), abstract.encode("utf-8"))
    return _LEN.pack(len(payload)) + payload


def _read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    shift = 0
    value = 0
    while True:
        if pos >= end or shift > 63:
            raise ValueError("truncated varint")
        byte = buf[pos]
        pos += 1
        value |= (byte & 0x7F) << shift
        if not byte & 0x80:
            return value, pos
        shift += 7


def _fields(buf: bytes, start: int, end: int) -> Iterator[tuple[int, int, object]]:
    """Yield (field number, wire type, value) over buf[start:end]; value is (s, e) for bytes."""
    pos = start
    while pos < end:
        key, pos = _read_varint(buf, pos, end)
        number, wire = key >> 3, key & 7
        if number == 0:
            raise ValueError("field number 0")
        if wire == 0:
            value, pos = _read_varint(buf, pos, end)
            yield number, wire, value
        elif wire == 1:
            pos += 8
            yield number, wire, None
        elif wire == 5:
            pos += 4
            yield number, wire, None
        elif wire == 2:
            size, pos = _read_varint(buf, pos, end)
            if pos + size > end:
                raise ValueError("truncated field")
            yield number, wire, (pos, pos + size)
            pos += size
        else:
            raise ValueError(f"unsupported wire type {wire}")
        if pos > end:
            raise ValueError("truncated field")


def decode_example(buf: bytes, start: int = 0, end: int | None = None) -> dict[str, list[bytes]]:
    """Decode the byte features of one example message into {name: [values]}."""
    end = len(buf) if end is None else end
    features: dict[str, list[bytes]] = {}
    for number, wire, span in _fields(buf, start, end):
        if number != 1 or wire != 2:
            continue
        for fnum, fwire, entry in _fields(buf, *span):
            if fnum != 1 or fwire != 2:
                continue
            key, values = b"", []
            for enum, ewire, part in _fields(buf, *entry):
                if enum == 1 and ewire == 2:
                    key = buf[part[0]:part[1]]
                elif enum == 2 and ewire == 2:
                    values = []
                    for bnum, bwire, blist in _fields(buf, *part):
                        if bnum == 1 and bwire == 2:
                            values = [buf[slice(*value)] for vn, vw, value in _fields(buf, *blist)
                                      if vn == 1 and vw == 2]
            features[key.decode("utf-8")] = values
    return features


def iter_records(path: str, data: bytes) -> Iterator[tuple[int, int, str, str]]:
    """Yield (record_idx, offset, article, abstract) of a shard; raise ShardFormatError if bad."""
    pos, idx, end = 0, 0, len(data)
    while pos < end:
        if pos + 8 > end:
            raise ShardFormatError(path, pos, "cut inside the length prefix")
        (size,) = _LEN.unpack_from(data, pos)
        if size < 0 or pos + 8 + size > end:
            raise ShardFormatError(path, pos, "cut inside the record")
        try:
            feats = decode_example(data, pos + 8, pos + 8 + size)
            article, abstract = feats["article"], feats["abstract"]
            if len(article) != 1 or len(abstract) != 1:
                raise ValueError("feature is not a single value")
            row = (idx, pos, article[0].decode("utf-8"), abstract[0].decode("utf-8"))
        except (ValueError, KeyError, UnicodeDecodeError) as exc:
            raise ShardFormatError(path, pos, f"undecodable example ({exc})") from None
        yield row
        pos += 8 + size
        idx += 1


def count_records(path: str, data: bytes) -> int:
    """Number of records, walking length prefixes only; raise ShardFormatError if cut."""
    pos, n, end = 0, 0, len(data)
    while pos < end:
        if pos + 8 > end:
            raise ShardFormatError(path, pos, "cut inside the length prefix")
        (size,) = _LEN.unpack_from(data, pos)
        if size < 0 or pos + 8 + size > end:
            raise ShardFormatError(path, pos, "cut inside the record")
        pos += 8 + size
        n += 1
    return n


def check_shard(path: str, data: bytes) -> tuple[int, bool, int | None]:
    """(complete good records before the first bad one, valid, offset of the first bad record)."""
    count = 0
    try:
        for _ in iter_records(path, data):
            count += 1
    except ShardFormatError as err:
        return count, False, err.offset
    return count, True, None
