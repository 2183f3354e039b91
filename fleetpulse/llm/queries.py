"""The text operators applied to whole stored tables: each takes (spark, data_dir)."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import new_work_dir, stage
from fleetpulse.llm.byte_pairs import decode_ids, encode_texts
from fleetpulse.llm.decontamination import contaminated_pairs
from fleetpulse.llm.kneser_ney import judge_fluency
from fleetpulse.llm.language import predict_language
from fleetpulse.llm.lattice_score import score_documents
from fleetpulse.llm.ngram_join import near_duplicates
from fleetpulse.llm.page_text import extract_text
from fleetpulse.llm.passages import without_repeats
from fleetpulse.llm.quality_rules import judge_quality
from fleetpulse.llm.token_files import read_token_files, write_token_files
from fleetpulse.llm.tasks import with_results
from fleetpulse.llm.spelling import spelling_variants
from fleetpulse.llm.toxicity import held_out, score_toxicity
from fleetpulse.llm.whitening import fixed_point, whiten
from fleetpulse.sources.tables import read_table


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fixed seventh of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score_documents(docs.select("doc_id", "text", "lang", (~apart).alias("_learned")), "_learned")
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fluency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity under a model of trusted text, the language's threshold and the verdict for every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return judge_fluency(docs, labels, keep=["doc_id", "lang"]).select("row.doc_id", "row.lang", "perplexity", "threshold", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = score_toxicity(docs, labels, keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"), keep=["page_id", "url"]).select("row.page_id", "row.url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item they hold."""
    return contaminated_pairs(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def id_checksums(ids: pa.ListArray) -> dict:
    """The crc32 of each list of ids as little-endian 32-bit integers."""
    ends = ids.offsets.to_numpy()
    values = np.ascontiguousarray(ids.values.to_numpy(), "<u4")
    return {"ids_crc32": np.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], np.int64)}


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC files, read them back, and give each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    found = with_results(read_token_files(spark, path), lambda: id_checksums, "ids_crc32 long", ["doc_id", "start", "n_tokens"], "ids")
    return found.select("row.*", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    found = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), keep=["doc_id"])
    return found.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes decoded from them."""
    found = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"]))
    return found.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; the labels of a fixed quarter are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_language(docs, docs.where(~held_out()), keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components of all embeddings, one row for each component."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    found, model, error = whiten(vectors.where(F.col("vector").isNotNull()), "vector", 32, keep=["vec_id"])
    shares = model.variances / model.trace if model else []
    return found.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*[F.lit(float(x)) for x in shares]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def long_words(docs: DataFrame) -> DataFrame:
    """Counts of words of seven letters and more that occur twice or more.

    To have misspellings of known origin, one word in 31 (by a checksum of the
    document's id and the word) loses one of its letters.
    """
    found = F.regexp_extract_all("text", F.lit("([A-Za-z\\u00C0-\\u00FF]{7,})"))
    lower = F.transform(found, lambda x: F.translate(x, string.ascii_uppercase, string.ascii_lowercase))
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(lower).alias("run"))
    check = F.crc32(F.concat("id", F.lit(":"), "run"))
    at = (check % F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    words = runs.select(F.when(check % 31 == 0, cut).otherwise(F.col("run")).alias("word"))
    return words.where(F.char_length("word") >= 7).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every long word of all documents with its likely right spelling."""
    return spelling_variants(stage(long_words(read_table(spark, data_dir, "documents")), "long-words"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    found = without_repeats(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
