"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marginwatch.sources.store import shared_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage, so a lost executor costs at most the tasks of the running
    stage. The table stays until the folder is cleaned by its owner. ``options`` are those of the
    Parquet writer.
    """
    path = f"{shared_dir(df.sparkSession)}/corpus/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_doc(docs: DataFrame) -> Column:
    """All columns of a row as one struct ``doc``, so that no name clashes with a computed one."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc")


def with_text(docs: DataFrame, text: Column, text_col: str = "text") -> Column:
    """The struct ``doc`` with another text; a column ``n_chars`` follows the new length."""
    fields = []
    for name in docs.columns:
        if name == text_col:
            fields.append(text.alias(name))
        elif name == "n_chars":
            fields.append(F.length(text).cast(docs.schema[name].dataType).alias(name))
        else:
            fields.append(F.col(f"doc.`{name}`").alias(name))
    return F.struct(*fields)


def bytes_crc32(text: Column) -> Column:
    return F.crc32(F.encode(text, "UTF-8"))


def joined_sha256(rows: DataFrame, separator: str) -> DataFrame:
    """Per ``key`` the SHA-256 (``digest``, lower-case hex) of its ``piece`` texts, joined in the order of ``place``.

    A key's pieces pass through its task one by one and are never held together. Equal places are
    taken in the order of their pieces; a null piece counts as empty.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            keys, done = [], []
            for key, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist(), strict=True):
                if digest is None or key != last:
                    if digest is not None:
                        keys.append(last)
                        done.append(digest.hexdigest())
                    last, digest = key, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update((piece or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["key"].type), pa.array(done, pa.string())], ["key", "digest"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch["key"].type), pa.array([digest.hexdigest()])], ["key", "digest"])

    dealt = rows.repartition("key").sortWithinPartitions("key", "place", "piece").select("key", "piece")
    return dealt.mapInArrow(digests, StructType([dealt.schema["key"], StructField("digest", StringType())]))
