"""The operators on the tables of a folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import (
    decontaminate, host_quality, line_dedup, main_text, mixing, near_duplicates, passages, similar_texts, token_alignment, toxicity, url_templates, warc,
)
from wearline.llm.text import written


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Sites whose pages are blocked or allowed whatever their templates say.
SITE_RULES = [
    url_templates.Rule("block", "net/"),
    url_templates.Rule("allow", "example.net/en/"),
    url_templates.Rule("block", "example.com/de/"),
    url_templates.Rule("allow", "org/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every page.

    A page's address ends in the number of its document, whose label says
    whether it is toxic or of low quality.
    """
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    document = F.expr(r"try_cast(nullif(regexp_extract(url, '^[^?#]*/([0-9]+)[^/?#]*/?([?#]|$)', 1), '') as bigint)")
    pages = _table(spark, data_dir, "pages").select("page_id", "url", document.alias("doc_id"))
    return url_templates.judge_urls(pages.join(labels, "doc_id", "left"), SITE_RULES)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, the failure rate of its host (its source) and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    measured = written(host_quality.measure(docs).drop("text"), "host-quality")
    return host_quality.judge(measured, host_quality.host_verdicts(measured)).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "measures.base_failed", "kept", "source", "host_rate",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat 13-word windows of benchmark items, and which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, data_dir, "benchmark")).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when the sources are mixed to weights 1, 2, 3 in turn."""
    units = mixing.mix(_table(spark, data_dir, "documents"))
    rows = units.select("*", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document; the one with the smallest id is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = near_duplicates.group_near_duplicates(docs).select("row.doc_id", "n_shingles", "component_id")
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def similar_text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links between sets of 3-word shingles that agree to 90 %."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_texts.group_similar_texts(docs).select("row.doc_id", "n_shingles", "component_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under two tokenizers, and how usual the links between them are in the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, *token_alignment.default_files())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    slim = written(aligned.select("row.doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "link_a", "link_b"), "aligned-tokens")
    return token_alignment.rate_links(slim)


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that keeps a line, without the lines that nearly repeat earlier ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("row.*", "n_lines", "n_dropped")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of low quality and that it is toxic, the second given the first."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    labels, chain = labels.withColumn("low_quality", 1 - F.col("quality")), ["low_quality", "toxic"]
    scored = toxicity.score(docs, toxicity.train(docs, labels, chain), chain)
    return scored.select(
        "doc_id", F.col("toxicity.low_quality").alias("p_low_quality"), F.col("toxicity.toxic").alias("p_toxic"),
        (F.col("toxicity.toxic") >= 0.5).alias("toxic"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and report the records read back from them."""
    path = warc.write_archives(_table(spark, data_dir, "pages"))
    # A record is named by its page, if that has an id, and a number of its own; references name the page alone.
    page = lambda c, own: F.expr(f"cast(nullif(regexp_extract({c}, '^<{warc.URN}(-?[0-9]+)?{own}>$', 1), '') as bigint)")
    records = written(
        warc.reassemble(warc.read_records(spark, path)).select(
            page("record_id", "-[0-9]+").alias("page_id"), F.octet_length("payload").cast("long").alias("n"),
            F.substring_index("digest", ":", -1).alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to", "").alias("refers_to"),
        ),
        "warc-records",
    )
    # A revisit has the payload of the responses with its digest.
    sizes = records.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("n").alias("payload_bytes"))
    return records.join(sizes, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = main_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
