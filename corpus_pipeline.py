"""From raw documents to training tokens: toxic texts, near-duplicates and benchmark leaks go, the
rest is encoded. Every stage works on all that the stage before it kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlab.llm import tables
from feedlab.llm.bpe import encode_texts, word_tokenizer
from feedlab.llm.decontaminate import find_leaks
from feedlab.llm.minhash import without_near_duplicates
from feedlab.llm.toxicity import find_passages, train_on_tables


def packed(docs: DataFrame) -> DataFrame:
    """Every document's text and, as one column beside it, all others, so that none of them is replaced
    and no text is sent to the workers twice."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text")


def unpacked(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select("document.*", "text").select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less likely toxic than not, by a model of the labelled ones among them. Null and empty
    texts stay."""
    model = train_on_tables(spark, tables_dir, docs)
    return unpacked(find_passages(packed(docs), model, keep_text=True).where("toxicity < 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles: that with
    the smallest id. Repeated rows stay once; null and empty texts are no copies of each other."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, null and empty texts among them."""
    found = find_leaks(packed(docs), tables.read(spark, tables_dir, "benchmark", "item_id", "text"))
    return unpacked(found.where(F.size("leaks") == 0), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, and the text that they decode to, in place of the text. Null and empty
    texts have no ids."""
    return encode_texts(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`, each written as Parquet and read again by the next."""
    docs = tables.read(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
