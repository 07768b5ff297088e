"""Jobs over the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.

Each job is a function (spark, tables) that applies one operator of this package
to a whole table and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdclake.llm import byte_bpe, decontaminate, html_text, language_model, licenses, personal_data, quality_model, quality_rules, simhash, similar_vectors, warc
from cdclake.llm.labelled import fold
from cdclake.session import materialize, run_dir
from cdclake.sources.tables import read_table

def quality_rule_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text statistics, the fixed base rules and the verdict of the learned rules."""
    docs = read_table(spark, tables, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, tables, "labels"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return quality_rules.with_statistics(docs, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & quality_rules.verdict(rules)).alias("kept"),
        quality_rules.fired_rule(rules).alias("rejected_by"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score; fold 0 never serves for fitting."""
    docs = read_table(spark, tables, "documents")
    trees = quality_model.fit_quality(docs, read_table(spark, tables, "labels"), where=fold() != 0)
    return quality_model.score_quality(docs, trees, ["doc_id"]).select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= quality_model.GOOD_FROM).cast("int").alias("predicted"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint over 4-word shingles and its group at 4 bits or fewer."""
    marked = simhash.with_fingerprints(read_table(spark, tables, "documents"), 4, ["doc_id"])
    marked = materialize(marked, f"{run_dir(spark, 'fingerprints')}/documents")
    return simhash.near_duplicate_groups(marked, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's overlap with benchmark items, in windows of 13 words."""
    found = decontaminate.find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's token count and digests of its token ids and of the bytes they decode to."""
    done = byte_bpe.encode_and_decode(read_table(spark, tables, "documents"), byte_bpe.read_vocabulary(), ["doc_id"])
    return done.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(read_table(spark, tables, "pages"), keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Each web page as it is found in archives written without repeated payloads."""
    folder = f"{run_dir(spark, 'archives')}/warc"
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    records = materialize(warc.read_archives(spark, folder), f"{run_dir(spark, 'archives')}/records")
    return warc.resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log10 probability under a word model and a byte model; fold 1 never serves for counting."""
    docs = read_table(spark, tables, "documents")
    corpus = language_model.count_corpus(docs.where(~fold().eqNullSafe(F.lit(1))))
    return language_model.score_texts(docs, corpus, ["doc_id"]).select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"), F.col("byte_score").alias("score"))


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's license phrases and similar notices."""
    return licenses.scan_licenses(read_table(spark, tables, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score")


def personal_data_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's personal data: counts of the fixed kinds and the places of all."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"), ["doc_id"])
    # the function given to filter takes one argument only: a second one would be the index
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def similar_vector_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's links to others of its label and its group; one vector of each group is kept."""
    found = similar_vectors.near_duplicate_vectors(read_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
