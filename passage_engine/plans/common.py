"""Shared pieces of the jobs: table readers, the default encoder and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.backends.parser import FormFeedTextParser, PyMuPdfParser
from passage_engine.operators.index import METADATA_COLUMNS, VECTOR_COLUMNS
from passage_engine.session import scratch_path
from passage_engine.sources.tables import read_table

DIMENSION = 64


ENCODER_DIR_SETTING = "passage_engine.encoder.onnx_dir"
GENERATOR_SETTING = "passage_engine.generator.model"
PARSER_SETTING = "passage_engine.parser"
PARSERS = {"text": FormFeedTextParser, "pymupdf": PyMuPdfParser}


def default_encoder() -> HashingEncoder:
    return HashingEncoder(DIMENSION)


def model_encoder(spark: SparkSession):
    """The sentence encoder named by ``passage_engine.encoder.onnx_dir``, else the hashing encoder."""
    from passage_engine.backends.encoder import OnnxSentenceEncoder

    model_dir = spark.conf.get(ENCODER_DIR_SETTING, None)
    return OnnxSentenceEncoder(model_dir) if model_dir else default_encoder()


def named_encoder(spark: SparkSession, name: str):
    """The encoder that an index names; raises LookupError when this session doesn't have it."""
    kind, _, dim = name.rpartition("-")
    if kind == "hashing" and dim.isdigit():
        return HashingEncoder(int(dim))
    encoder = model_encoder(spark)
    if encoder.name != name:
        raise LookupError(f"the index was made with encoder {name!r}; {ENCODER_DIR_SETTING} offers {encoder.name!r}")
    return encoder


def model_generator(spark: SparkSession):
    """The language model named by ``passage_engine.generator.model``, else the extractive stand-in."""
    from passage_engine.backends.generator import ExtractiveGenerator, TransformersGenerator

    name = spark.conf.get(GENERATOR_SETTING, None)
    return TransformersGenerator(name) if name else ExtractiveGenerator()


def document_parser(spark: SparkSession):
    """The parser named by ``passage_engine.parser``: ``text`` (the default) or ``pymupdf``."""
    name = spark.conf.get(PARSER_SETTING, "text")
    if name not in PARSERS:
        raise LookupError(f"{PARSER_SETTING} is {name!r}; known parsers: {', '.join(PARSERS)}")
    return PARSERS[name]()


def chunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_vectors")


def saved_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The saved index; reading fails at once if either table is missing or malformed."""
    vectors = read_table(spark, data_dir, "index_vectors", VECTOR_COLUMNS)
    metadata = read_table(spark, data_dir, "index_metadata", METADATA_COLUMNS)
    return vectors, metadata


def write_side_table(df: DataFrame, spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` (overwrite) under ``target`` or a fresh shared folder and read it back."""
    path = target or scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
