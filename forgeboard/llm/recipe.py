"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from forgeboard.llm.additive_model import AdditiveModel
from forgeboard.llm.mixing import Mix, MixConfig, cyclic_weights, mix_sources
from forgeboard.llm.packing import pack_best_fit, tokenize_and_chunk
from forgeboard.llm.quality_classifier import fit_classifier
from forgeboard.llm.tokenizing import Vocabulary

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)

SEQUENCE_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_VOCABULARY = "byte_bpe_50k.json"
STORAGE_END_ID = 0


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of ids held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    return fit_classifier(docs, labels.where(~is_held_out()))


def build_training_mix(docs: DataFrame) -> Mix:
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS), MIX_CONFIG)


def build_packed_tokens(docs: DataFrame) -> DataFrame:
    """Return packed chunks with their token ``ids``, partitioned by sequence and in offset order."""
    packed = pack_best_fit(_pieces(docs), SEQUENCE_TOKENS)
    return packed.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, with its token ids replaced by a checksum."""
    chunks = _pieces(docs)
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _pieces(docs: DataFrame) -> DataFrame:
    return tokenize_and_chunk(
        docs, Vocabulary.load(PACKING_VOCABULARY), SEQUENCE_TOKENS, PACKING_END_ID
    )
