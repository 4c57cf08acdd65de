"""Predefined queries that run the corpus operators over a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Each query covers its whole
table. Queries that train a model hold out a fixed fraction of the documents for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, lit, substring, transform

from fluebook.llm import (
    language_id,
    main_text,
    mixing,
    packing,
    quality,
    search,
    suffix_tree,
)
from fluebook.llm.exact_dedup import find_exact_duplicates
from fluebook.llm.near_dedup import find_near_duplicates
from fluebook.llm.sketches import SimilarityConfig
from fluebook.llm.token_files import read_token_files, write_token_files
from fluebook.llm.tokenizing import ID_TYPE, TextEncoder
from fluebook.sources.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_MIX = mixing.MixConfig(budget=1.5, max_repeats=2)
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on an 80% split."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = suffix_tree.fit_suffix_tree(docs.filter(~held_out))
    return suffix_tree.score_texts(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document adds to a mix of 150% of the corpus, including repeats."""
    docs = _table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    weights = mixing.cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    mixed_df = mixing.assign_copies(sizes_df, weights, col("size"), SOURCE_MIX)
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return metadata for each piece."""
    docs = _table(spark, data_dir, "documents")
    sequences = packing.pack_documents(
        docs, load_text_encoder(spark), WINDOW, with_doc_tokens=True
    )

    def with_checksum(piece: Column) -> Column:
        byte_offset = piece["offset"] * ID_TYPE.itemsize
        num_bytes = piece["length"] * ID_TYPE.itemsize
        return piece.withField(
            "ids_crc32", crc32(substring("ids", byte_offset + 1, num_bytes))
        )

    return sequences.select(
        "sequence_id", inline(transform("pieces", with_checksum))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and return their metadata."""
    output_dir = scratch_folder(spark)
    write_token_files(
        _table(spark, data_dir, "documents"), load_text_encoder(spark), output_dir
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find the top 20 other vectors by quantized inner product."""
    vectors = search.quantize(_table(spark, data_dir, "embeddings"), scale=64)
    top_k_df = search.top_inner_products(
        vectors.filter("id % 20 = 0"), vectors, 20, skip_own_id=True
    )
    return top_k_df.withColumnRenamed("id", "vec_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = _table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(main_text.fit_extractor(pages), pages)
    return extracted_df.selectExpr(
        "page_id", "url", "main_text AS text", "bigint(length(main_text)) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on a 75% split."""
    docs = _table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language_id.fit_language_filters(docs.filter(~held_out))
    return language_id.identify_languages(model, docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on an 80% split of the labels."""
    docs = _table(spark, data_dir, "documents")
    score = col("quality_score")
    return quality.score_quality(fit_quality_model(docs, data_dir), docs).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        _table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.LineCRF:
    """Fit the quality model for ``docs``, excluding the held-out labels."""
    labels = _table(docs.sparkSession, data_dir, "labels")
    return quality.fit_line_crf(docs, labels.filter(~_in_fold(0, of=5)))


def load_text_encoder(spark: SparkSession) -> TextEncoder:
    """Load the tokenizer for these queries from ``$TOKENIZER_DIR``."""
    return TextEncoder.from_file(spark, TOKENIZER_FILE, END_ID)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
