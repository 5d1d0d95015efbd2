"""Decoding bare Avro datums of string records, batch by batch.

Spark's built-in ``from_avro`` needs the separate spark-avro package. Where it
is absent this decoder runs inside ``mapInArrow``: each Arrow batch of payloads
is decoded with vectorized numpy (no per-row Python on valid UTF-8), so the
work is partitioned and scheduled by Spark like any other narrow operator.

A payload is readable when it is exactly the given number of strings, each a
zigzag varint byte length (not negative) followed by that many valid UTF-8
bytes, with no bytes left over. Anything else is reported with a reason:
``null``, ``empty`` or ``malformed``.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import EVENT_FIELDS

# Ship this module's functions to Python workers by value, so executors do not
# need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS = "decode_error"

#: Decode outcomes by code: readable (null reason), then the three reasons.
_REASONS = pa.array([None, "null", "empty", "malformed"], type=pa.string())

_MAX_VARINT = 10


class UnreadablePayload(ValueError):
    """Raised in strict mode when a payload cannot be decoded."""


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Read one unsigned varint at ``pos`` for every row still ``ok``.

    Returns ``(value, header_len, ok)``; rows whose varint runs past ``end``,
    over ten bytes, or past 64 bits are no longer ok.
    """
    n = len(pos)
    value = np.zeros(n, dtype=np.uint64)
    hdr = np.zeros(n, dtype=np.int64)
    done = np.zeros(n, dtype=bool)
    last = len(data) - 1
    for k in range(_MAX_VARINT):
        active = ok & ~done
        if not active.any():
            break
        inside = pos + k < end
        ok = ok & ~(active & ~inside)
        active &= inside
        idx = np.where(active, pos + k, 0)
        b = data[np.minimum(idx, last)] if last >= 0 else np.zeros(n, dtype=np.uint8)
        b = b.astype(np.uint64)
        if k == _MAX_VARINT - 1:
            # The tenth byte may only carry the 64th bit; more would overflow a long.
            ok = ok & ~(active & (b > 1))
            active &= b <= 1
        value |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        finished = active & (b < 0x80)
        hdr = np.where(finished, k + 1, hdr)
        done |= finished
    return value, hdr, ok & done


def _gather(data: np.ndarray, starts: np.ndarray, lens: np.ndarray):
    """Concatenate ``data[starts[i]:starts[i] + lens[i]]`` for every row; returns (offsets, bytes)."""
    off = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lens, out=off[1:])
    total = int(off[-1])
    if not total:
        return off, np.zeros(0, dtype=np.uint8)
    idx = np.repeat(starts - off[:-1], lens) + np.arange(total, dtype=np.int64)
    return off, data[idx]


def _utf8_ok(starts: np.ndarray, lens: np.ndarray, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per-row UTF-8 validity of one field, checked for the rows in ``rows``.

    All candidate rows are validated at once as an Arrow string array; only a
    batch that holds invalid text falls back to checking its rows one by one.
    """
    good = np.ones(len(starts), dtype=bool)
    off, buf = _gather(data, starts[rows], lens[rows])
    arr = pa.Array.from_buffers(pa.string(), len(rows), [None, pa.py_buffer(off.astype(np.int32).tobytes()),
                                                          pa.py_buffer(buf.tobytes())])
    try:
        arr.validate(full=True)
        return good
    except pa.ArrowInvalid:
        pass
    for i in rows:
        try:
            data[starts[i]:starts[i] + lens[i]].tobytes().decode("utf-8")
        except UnicodeDecodeError:
            good[i] = False
    return good


def decode_binary_array(arr: pa.Array, n_fields: int, want: list[int] | None = None):
    """Decode a binary Arrow array of records of ``n_fields`` strings.

    Every field is validated, but only the fields at the indices in ``want``
    (default: all) are materialized. Returns ``(fields, status)``: a list of
    string arrays, one per wanted field, null where the row is unreadable, and a
    string array of reasons (null where readable).
    """
    want = list(range(n_fields)) if want is None else list(want)
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_large_binary(arr.type):
        arr = arr.cast(pa.binary())
    n = len(arr)
    off_buf = arr.buffers()[1]
    if n and off_buf is not None:
        offsets = np.frombuffer(off_buf, dtype=np.int32)[arr.offset:arr.offset + n + 1].astype(np.int64)
    else:
        offsets = np.zeros(n + 1, dtype=np.int64)
    buf = arr.buffers()[2]
    data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.zeros(0, dtype=np.uint8)
    # Work on this array's own byte range only (a slice shares its parent's buffer).
    base = int(offsets[0]) if n else 0
    data = data[base:int(offsets[-1])] if n else data[:0]
    offsets = offsets - base
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, dtype=bool)
    start, end = offsets[:-1], offsets[1:]
    nonempty = end > start
    ok = valid & nonempty
    pos = start.copy()
    f_start, f_len = [], []
    for _ in range(n_fields):
        v, hdr, ok = _read_varints(data, pos, end, ok)
        negative = (v & np.uint64(1)) == 1
        length = (v >> np.uint64(1)).astype(np.int64)
        s = pos + hdr
        ok = ok & ~negative & (length >= 0) & (length <= end - s)
        length = np.where(ok, length, 0)
        s = np.where(ok, s, 0)
        f_start.append(s)
        f_len.append(length)
        pos = np.where(ok, s + length, pos)
    ok = ok & (pos == end)
    # UTF-8: only rows with a byte >= 0x80 in their payload need a check.
    high = np.zeros(n, dtype=bool)
    if len(data) and (data >= 0x80).any():
        csum = np.zeros(len(data) + 1, dtype=np.int32)
        np.cumsum(data >= 0x80, out=csum[1:])
        high = (csum[end] - csum[start]) > 0
    cand = np.nonzero(ok & high)[0]
    if len(cand):
        for s, ln in zip(f_start, f_len):
            ok &= _utf8_ok(s, ln, data, cand)
    fields = []
    for i in want:
        s, ln = f_start[i], f_len[i]
        ln = np.where(ok, ln, 0)
        out_off, out_data = _gather(data, s, ln)
        mask = pa.py_buffer(np.packbits(ok, bitorder="little").tobytes())
        fields.append(pa.Array.from_buffers(
            pa.string(), n, [mask, pa.py_buffer(out_off.astype(np.int32).tobytes()),
                             pa.py_buffer(out_data.tobytes())], null_count=int(n - ok.sum())))
    code = np.where(ok, 0, np.where(~valid, 1, np.where(~nonempty, 2, 3))).astype(np.int8)
    status = _REASONS.take(pa.array(code))
    return fields, status


def _decoder(value_index: int, n_fields: int, want: list[int], names: list[str], strict: bool,
             ident: list[int], return_value: bool):
    def run(batches):
        for batch in batches:
            fields, status = decode_binary_array(batch.column(value_index), n_fields, want)
            if strict and status.null_count != len(status):
                bad = int(np.nonzero(np.asarray(status.is_valid()))[0][0])
                where = ", ".join(f"{batch.schema.names[i]}={batch.column(i)[bad].as_py()}" for i in ident)
                raise UnreadablePayload(
                    f"unreadable payload ({status[bad].as_py()}) at {where or f'row {bad}'}")
            keep = [i for i in range(batch.num_columns) if return_value or i != value_index]
            cols = [batch.column(i) for i in keep] + fields + [status]
            yield pa.RecordBatch.from_arrays(cols, names=[batch.schema.names[i] for i in keep] + list(names)
                                             + [STATUS])
    return run


def decode_records(df: DataFrame, value: str = "value", fields: tuple[str, ...] = EVENT_FIELDS,
                   on_error: str = "skip", ident: tuple[str, ...] = ("partition", "offset"),
                   select: list[str] | None = None, keep_value: bool = True) -> DataFrame:
    """Add one string column per record field decoded from binary ``value``.

    Every field is checked; ``select`` limits the columns produced (default:
    all ``fields``), so large fields a job does not use never leave the worker,
    and with ``keep_value=False`` the payload column is not sent back either.

    ``on_error`` decides what happens to unreadable payloads:

    * ``"fail"``  -- the first one fails the job, naming its ``ident`` columns;
    * ``"skip"``  -- their rows are dropped;
    * ``"keep"``  -- their rows stay, fields null, with the reason in
      ``decode_error`` (null for readable rows).

    All columns of ``df`` pass through the Python worker, so select only what
    the caller needs before decoding.
    """
    if on_error not in ("fail", "skip", "keep"):
        raise ValueError(f"on_error must be fail, skip or keep, not {on_error!r}")
    select = list(fields) if select is None else list(select)
    unknown = [f for f in select if f not in fields]
    if unknown:
        raise ValueError(f"unknown record fields {unknown}")
    names = [f for f in fields if f in select]
    want = [list(fields).index(f) for f in names]
    passed = [f for f in df.schema.fields if keep_value or f.name != value]
    out_schema = T.StructType(passed
                              + [T.StructField(f, T.StringType(), True) for f in names]
                              + [T.StructField(STATUS, T.StringType(), True)])
    idx = df.columns.index(value)
    ident_idx = [df.columns.index(c) for c in ident if c in df.columns]
    out = df.mapInArrow(_decoder(idx, len(fields), want, names, on_error == "fail", ident_idx, keep_value),
                        out_schema)
    if on_error == "keep":
        return out
    return out.where(F.col(STATUS).isNull()).drop(STATUS)
