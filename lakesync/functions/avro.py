"""Avro binary encoding of flat records, framed for a schema registry.

A framed message is byte 0, the schema id as 4 big-endian bytes, then the
record in Avro's binary encoding: each field in schema order, a string as
its zig-zag varint byte length and UTF-8 bytes, a float as 4 little-endian
IEEE-754 bytes, a boolean as one byte.

Spark's own ``to_avro``/``from_avro`` are used when the Avro data source is
on the classpath; otherwise a vectorised pandas UDF handles these flat
records of primitives, one Arrow batch at a time.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARK_TYPES = {"string": T.StringType(), "float": T.FloatType(), "boolean": T.BooleanType()}


def avro_schema_json(fields: Sequence[tuple[str, str]], name: str = "Record") -> str:
    """The Avro record schema (all fields required) as JSON text."""
    return json.dumps({"type": "record", "name": name, "fields": [{"name": n, "type": k} for n, k in fields]})


def _python_encoder(fields: Sequence[tuple[str, str]]):
    """A pandas UDF encoding one record per row.

    Everything it uses is defined inside, so executors need no copy of this
    package: the function ships by value.
    """
    kinds = [k for _, k in fields]

    def varint(n: int) -> bytes:
        z = (n << 1) ^ (n >> 63)
        out = bytearray()
        while z > 0x7F:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        out.append(z)
        return bytes(out)

    def encode_column(values, kind):
        if kind == "string":
            encoded = [v.encode("utf-8") for v in values]
            return [varint(len(b)) + b for b in encoded]
        if kind == "float":
            return [struct.pack("<f", v) for v in values.astype("float32")]
        if kind == "boolean":
            return [b"\x01" if v else b"\x00" for v in values]
        raise ValueError(f"unsupported Avro field kind {kind!r}")

    @F.pandas_udf(T.BinaryType())
    def encode(rec: pd.DataFrame) -> pd.Series:
        cols = [encode_column(rec.iloc[:, i], kinds[i]) for i in range(len(kinds))]
        return pd.Series([b"".join(parts) for parts in zip(*cols)], dtype=object)

    return encode


def encode_record(fields: Sequence[tuple[str, str]], use_spark_avro: bool | None = None) -> Column:
    """Avro binary of the named columns (which must be non-NULL) as one record."""
    rec = F.struct(*[F.col(n).cast(SPARK_TYPES[k]) for n, k in fields])
    if use_spark_avro is None:
        use_spark_avro = spark_avro_available()
    if use_spark_avro:
        from pyspark.sql.avro.functions import to_avro

        return to_avro(rec, avro_schema_json(fields))
    return _python_encoder(fields)(rec)


def decode_record(body: Column, fields: Sequence[tuple[str, str]], use_spark_avro: bool | None = None) -> Column:
    """The record decoded from Avro binary as a struct; NULL when it does not decode."""
    if use_spark_avro is None:
        use_spark_avro = spark_avro_available()
    if use_spark_avro:
        from pyspark.sql.avro.functions import from_avro

        return from_avro(body, avro_schema_json(fields), {"mode": "PERMISSIVE"})
    kinds = [k for _, k in fields]
    names = [n for n, _ in fields]
    schema = T.StructType([T.StructField(n, SPARK_TYPES[k]) for n, k in fields])

    def read_varint(buf: bytes, pos: int):
        shift = result = 0
        while True:
            b = buf[pos]
            pos += 1
            result |= (b & 0x7F) << shift
            if b < 0x80:
                break
            shift += 7
        return (result >> 1) ^ -(result & 1), pos

    def decode_one(buf: bytes):
        pos, out = 0, []
        for kind in kinds:
            if kind == "string":
                n, pos = read_varint(buf, pos)
                if n < 0 or pos + n > len(buf):
                    raise ValueError("string runs past the end")
                out.append(buf[pos:pos + n].decode("utf-8"))
                pos += n
            elif kind == "float":
                out.append(struct.unpack_from("<f", buf, pos)[0])
                pos += 4
            elif kind == "boolean":
                if buf[pos] not in (0, 1):
                    raise ValueError("not a boolean")
                out.append(buf[pos] == 1)
                pos += 1
        if pos != len(buf):
            raise ValueError("trailing bytes")
        return out

    @F.pandas_udf(schema)
    def decode(values: pd.Series) -> pd.DataFrame:
        rows = []
        for v in values:
            try:
                rows.append(decode_one(bytes(v)) if v is not None else [None] * len(kinds))
            except (IndexError, ValueError, struct.error, UnicodeDecodeError):
                rows.append([None] * len(kinds))
        return pd.DataFrame(rows, columns=names)

    return decode(body)


def frame(body: Column, schema_id: int) -> Column:
    """Prefix Avro bytes with the registry header: byte 0 and the 4-byte schema id."""
    header = bytes([0]) + schema_id.to_bytes(4, "big")
    return F.concat(F.lit(header), body)


def unframe(value: Column) -> Column:
    """The Avro bytes after the 5-byte registry header."""
    return F.substring(value, 6, 2147483647)


def spark_avro_available() -> bool:
    """Whether Spark's Avro data source is on the classpath."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        return False
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False
