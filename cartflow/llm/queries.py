"""The text operators over the tables of a dataset folder, each job ``(spark, folder) -> DataFrame``.

Jobs return ids, counts and digests; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.catalog import delete_at_exit, shared_folder
from cartflow.llm import benchmarks, bpe, chat, divergence, lines, mixing, quality, repeats, shards, simhash, urls, warc
from cartflow.operators.joins import materialize
from cartflow.sources.dataset import read_table

URL_RULES = (
    urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"),
)
SHARDS = 40
GOOD_SCORE = 0.3
VOTERS = 8_192


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_out=False)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make each record readable alone, and read the archives back."""
    root = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    delete_at_exit(spark, root)
    warc.write_archives(read_table(spark, data_dir, "pages", spread_out=False), f"{root}/streams")
    warc.normalise_archives(spark, f"{root}/streams", f"{root}/normal")
    records = warc.read_archives(spark, f"{root}/normal").select("page_id", "record_type", "payload_digest", "refers_to", F.length("payload").cast("long").alias("stored"))
    full = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("stored").alias("full"))
    revisits = records.filter("record_type = 'revisit'").join(full, "refers_to")
    columns = ["payload_digest", "record_type", "refers_to"]
    return records.filter("record_type = 'response'").select("page_id", F.col("stored").alias("payload_bytes"), *columns).unionByName(
        revisits.select("page_id", F.col("full").alias("payload_bytes"), *columns))


def summarise_replies(turns: DataFrame) -> DataFrame:
    """Format conversations into training examples and read back from them what was said and trained on."""
    examples = chat.format_replies(turns)
    whole = F.concat("prompt", F.coalesce("target", F.lit("")))
    said = chat.trained_text(F.col("target"))
    gathered = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("last"), F.sum(F.char_length(whole)).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", said.alias("text"))))).alias("replies"))
    turn = F.transform(chat.parse_turns(F.col("last")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = gathered.select("conv_id", turn.alias("turns"), F.array_join("replies.text", "").alias("trained"), "formatted_chars")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the votes of the labelled documents in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels", spread_out=False).filter(~held_out() & F.col("quality").isNotNull())
    # The voters are chosen before their texts are fetched: at most VOTERS small rows, so no text moves.
    chosen = F.broadcast(labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(VOTERS))
    known = _documents(spark, data_dir).select("doc_id", "text").join(chosen, "doc_id")
    return quality.score(docs, quality.fit(docs, known, voters=VOTERS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its labelled neighbours."""
    scored = scored_documents(spark, _documents(spark, data_dir).select("doc_id", "text"), data_dir)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and digest what is left."""
    left = repeats.remove_repeated_passages(_documents(spark, data_dir).select("doc_id", "text"))
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(lines.SPACES)), "[ \t-\r]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that hold test items, copied or edited."""
    return benchmarks.find_test_items(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark", spread_out=False))


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, by the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return bpe.encode(docs.select("doc_id", "text"), _ranks()).select("doc_id", "ids")


def _digested(coded: DataFrame) -> DataFrame:
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    return _digested(bpe.decode(encode_documents(_documents(spark, data_dir)), _ranks()))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into shards of equal bytes; copies of a text stand next to each other."""
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = _documents(spark, data_dir).select(
        "doc_id", (F.length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.sha1(raw).alias("text_sha1"))
    placed = shards.contiguous_shards(sized, "size", ["text_sha1", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = urls.judge_urls(read_table(spark, data_dir, "pages", spread_out=False).select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document, clean it by lines and judge what is left."""
    judged = lines.judge_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of each language by their frequent terms."""
    return divergence.compare_sources(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words the mix takes of each document."""
    size = F.coalesce(F.regexp_count("text", F.lit("[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = materialize(_documents(spark, data_dir).select("doc_id", "source", size.alias("size")))
    return mixing.mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))
