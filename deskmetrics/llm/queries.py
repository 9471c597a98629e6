"""Corpus queries as functions of (spark, tables_dir).

``tables_dir`` holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``.
Every function reads its whole table and returns one row per document or page.
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm import (
    language_models,
    license_scan,
    merkle_log,
    neighbour_quality,
    page_text,
    phrases,
    quality_rules,
    scaled_sketch,
    simhash_groups,
    source_mix,
    token_codec,
    token_shards,
)
from deskmetrics.llm import repeated_passages as repeated
from deskmetrics.llm.words import word_count
from deskmetrics.operators.materialize import computed_once
from deskmetrics.sources.scratch import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture with weights 5, 2, 1 takes.

    The mixture has 150% of the corpus' words and repeats no document more than
    twice; ``taken`` counts repeats.
    """
    docs = _table(spark, tables_dir, "documents")
    sized = computed_once(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                      source_mix.draw(F.col("doc_id"), F.col("text")).alias("draw")))
    mixture = source_mix.mixed(sized, source_mix.mix_thresholds(sized), F.col("draw"))
    return mixture.select("doc_id", "size", "source_size", "target",
                          (F.col("size") * F.col("copies")).alias("taken"))


def _tokenizer(name: str) -> str:
    """The text of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = _tokenizer("byte_bpe_50k.json")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", token_codec.encode(F.col("text"), definition).alias("ids"))
    decoded = encoded.select("doc_id", "ids", token_codec.decode(F.col("ids"), definition).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the base filter and the learned rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    counted = computed_once(docs.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c"))
                            .select("doc_id", "c.*"))
    rules = quality_rules.fit_rules(counted, _table(spark, tables_dir, "labels"))
    failed = quality_rules.base_failed()
    return counted.select("doc_id", *quality_rules.COUNTS[:5], failed.alias("base_failed"),
                          (~failed & quality_rules.verdict(rules)).alias("kept"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from a model that never saw the held-out quarter's labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = neighbour_quality.fit_neighbours(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", neighbour_quality.quality_score(model, docs).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = _table(spark, tables_dir, "documents")
    marked = computed_once(docs.select("doc_id", simhash_groups.simhash(F.col("text")).alias("mark")))
    return simhash_groups.near_groups(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def license_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence statements; ``licenses`` has each licence once, null without any."""
    docs = _table(spark, tables_dir, "documents")
    scanned = docs.select("doc_id", license_scan.license_statements(F.col("text")).alias("statements"))
    names = F.array_distinct(F.transform("statements", lambda s: s["license"]))
    return scanned.select("doc_id", F.when(F.size("statements") > 0, F.array_join(names, ",")).alias("licenses"),
                          F.size("statements").alias("n_statements"), "statements")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text, with the templates of its site removed."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = page_text.page_text(pages, computed_once(page_text.site_templates(pages)))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How like every document's fingerprint is to an edited version's and to the next document's.

    The edited version has its last third replaced by the start of the next
    document in descending order of ids.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, order = scaled_sketch.with_next(docs, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    followed = (placed.withColumn("follower", F.coalesce(F.lead("text").over(order), F.lit("")))
                .withColumn("hashes", scaled_sketch.sketch(F.col("text")))
                .withColumn("next_hashes", F.lead("hashes").over(order)).where(~F.col("_guest")))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("follower", F.lit(1), third))
    compared = followed.select("doc_id", size.cast("bigint").alias("n_chars"), "hashes", "next_hashes", edited.alias("edited"))
    compared = compared.withColumn("edited_hashes", scaled_sketch.sketch(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        scaled_sketch.written(F.col("hashes")).alias("fingerprint"),
        scaled_sketch.written(F.col("edited_hashes")).alias("edited_fingerprint"),
        scaled_sketch.likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        scaled_sketch.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus' token ids to shards and report every document as the shards hold it."""
    path = fresh_folder(spark, "tokens")
    token_shards.write_shards(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), 1, path)
    return token_shards.shard_documents(token_shards.read_shards(spark, path))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes that an earlier one has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return repeated.without_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans") / 2, F.lit(0)).cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree of its source and of the corpus, with a trial of its proof.

    The trial puts each document back under the root. For about a fifth of the
    documents, chosen by a checksum of their ids, it uses a text in lower case
    instead, which the proof must refuse unless the text stays the same.
    """
    docs = _table(spark, tables_dir, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", F.col("source").alias("tree"), merkle_log.row_digest(*before, F.col("text")).alias("digest"),
                         F.when(tampered, merkle_log.row_digest(*before, lowered)).alias("tried"))
    layers = merkle_log.build(merkle_log.numbered(leaves, "tree", [F.col("doc_id"), F.col("digest")]), ["doc_id", "tried"])

    sources = merkle_log.roots(layers).select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest")
    corpus = merkle_log.build(merkle_log.numbered(sources, "tree", [F.col("source").asc_nulls_first()]), ["source"])
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    top = merkle_log.roots(corpus).select("tree", F.col("digest").alias("root"), no_steps.alias("proof"))
    subroots = merkle_log.proofs(corpus, top).select(F.col("source").alias("tree"), "root", F.col("digest").alias("subroot"), "proof")

    proven = merkle_log.proofs(layers, computed_once(subroots))
    tried = proven.withColumn("folded_root", merkle_log.folded(F.coalesce("tried", "digest"), F.col("proof")))
    return tried.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                        merkle_log.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words that hold together most."""
    found = phrases.collocations(_table(spark, tables_dir, "documents").select("text", "lang"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language from models that never saw the held-out quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = language_models.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_models.language(models, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
