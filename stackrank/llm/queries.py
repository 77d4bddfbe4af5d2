"""Jobs over the tables of a corpus, each with its production parameters.

Every function takes a session and the folder with the tables, and returns one row for each document, page or query with
counts and checksums in place of texts and ids. The operators behind them return the texts, ids and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.llm import cover_tree, minhash, page_archive, packing, personal_data, piece_scan, quality, simhash, token_counts, token_files
from stackrank.llm.files import new_shared_folder
from stackrank.llm.pieces import read_tokenizer, tokenizer_path

#: Near duplicates: words of a shingle, and bits that two fingerprints may differ in.
SHINGLE_WORDS, RADIUS = 4, 4
#: Overlapping documents: words of a shingle, and hundredths of all shingles that two documents must share.
SET_WORDS, SET_PERCENT = 2, 80
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
#: Pseudonyms differ with the key; a production job passes its own secret one.
SAMPLE_KEY = "corpus-sample"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts behind the verdicts."""
    judged = quality.judge_quality(_table(spark, tables, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return personal_data.pseudonymise(_table(spark, tables, "documents"), SAMPLE_KEY)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest document."""
    groups = simhash.group_near_duplicates(_table(spark, tables, "documents"), SHINGLE_WORDS, RADIUS)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, tables, "documents"), read_tokenizer(tokenizer_path("word_bpe_49k.json")), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files, and checks what the files hold."""
    folder = new_shared_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, tables, "documents"), read_tokenizer(tokenizer_path("byte_bpe_50k.json")), folder)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encodes all documents into sentence pieces, decodes them, and compares the texts: n_pieces and `restored`."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = read_tokenizer(tokenizer_path("piece_bpe_32k.model"))
    folder = new_shared_folder(spark, "sentence-pieces")
    piece_scan.encode_texts(docs, model).write.parquet(folder)
    decoded = piece_scan.decode_texts(spark.read.parquet(folder), model)
    return decoded.select(F.col("id").alias("doc_id"), "n_pieces", (F.col("digest") == F.xxhash64("text")).alias("restored"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return cover_tree.top_k(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to WARC archives, with repeated pages as revisits, and lists what the archives hold."""
    folder = new_shared_folder(spark, "page-archive")
    page_archive.write_archive(_table(spark, tables, "pages"), folder)
    stored = page_archive.read_archive(spark, folder)
    digest = F.when(F.col("warc_type") == "response", F.sha1("payload")).otherwise(F.substring("payload_digest", 6, 40))
    size = F.when(F.col("warc_type") == "response", F.octet_length("payload")).otherwise(F.col("payload_length").cast("long"))
    return stored.select("page_id", size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"), F.col("warc_type").alias("record_type"), F.col("refers_to_page").alias("refers_to"))


def overlapping_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share four fifths of their word pairs: the group of each one, and whether it is the one to keep."""
    groups = minhash.group_near_duplicates(_table(spark, tables, "documents"), SET_WORDS, SET_PERCENT)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
