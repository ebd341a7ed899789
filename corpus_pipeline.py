"""From raw documents to token ids, in five stages.

Toxic documents go, then exact copies, then near copies. What stays is interleaved so
that every stretch keeps the sources' target weights, and is encoded in that order. Sorting
the result by ``position`` and ``doc_id`` restores it, however the files are read. The ids
are decoded again, and the decoded text's digest is kept beside them.
Each stage's result is stored before the next one reads it, so a lost executor never
costs more than one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import exact_dedup, mixing, near_duplicates, sentencepiece_codec, toxicity
from ledgerline.llm.common import read_corpus
from ledgerline.session import new_run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_corpus(spark, base_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mix_with_positions(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    texts = docs.select("doc_id", "source", "position", "text")
    coded = sentencepiece_codec.encode_texts(texts, sentencepiece_codec.read_model())
    return coded.select("row.doc_id", "row.source", "row.position", "ids", "decoded_sha256", "n_corrected")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep.

    Null and empty texts count as one text, of which one document stays, and have the end id
    only. Rows with a null ``doc_id`` are kept like others. Empty tables give an empty result.
    """
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = read_corpus(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
