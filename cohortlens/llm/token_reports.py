"""Jobs that encode the documents table with a byte-level BPE vocabulary."""

from __future__ import annotations

import hashlib
import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.bpe import FragmentEncoder, encode_texts
from cohortlens.llm.corpus_reports import corpus_table
from cohortlens.llm.packing import pack_texts
from cohortlens.llm.token_shards import read_shards, write_shards
from cohortlens.session import checkpoint_dir


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _digests(encoder: FragmentEncoder, ids: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    spans = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    listed = [hashlib.sha256(",".join(map(str, s.tolist())).encode()).hexdigest() for s in spans]
    decoded = [hashlib.sha256(encoder.decode(s).encode()).hexdigest() for s in spans]
    return [pa.array(np.diff(offsets)), pa.array(listed, pa.string()), pa.array(decoded, pa.string())]


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; count and digest the ids and the text.

    Two tokenizers agree on a corpus exactly if these digests do, which makes
    the table a cheap check before a vocabulary or library is changed.
    """
    docs = corpus_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary_path(), reader=_digests,
                        schema="n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every document's ids in binary shards, then read each back by its key.

    The shards lie in the shared checkpoint folder.  The result gives each
    document's place in the token stream and a checksum of its ids.
    """
    folder = f"{checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    docs = corpus_table(spark, data_dir, "documents")
    manifest = write_shards(docs, vocabulary_path(), folder).checkpoint()
    return read_shards(manifest, folder, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of up to 2,048, 4,096 or 8,192 tokens."""
    return pack_texts(corpus_table(spark, data_dir, "documents"), vocabulary_path())
